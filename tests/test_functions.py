import json
import math
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType
from replaylake.functions.json_text import parse_json_strict
from replaylake.functions.numbers import round_half_up, round_half_even
from replaylake.functions.slots import CyclicBins
from replaylake.schemas import LONG, record
from tests.compare import assert_rows_equal


def evaluate(spark, expression, values: list, data_type: str) -> list:
    df = spark.range(1).select(
        F.explode(F.lit(values).cast(f"array<{data_type}>")).alias("x")
    )
    return [
        row[0] for row in df.withColumn("y", F.col("x")).select(expression).collect()
    ]


def test_rounding_scales_double_before_rounding(spark):
    values = [1.005, 0.125, -0.125, 0.375]
    assert evaluate(spark, round_half_up("x"), values, "double") == [
        1.0,
        0.13,
        -0.13,
        0.38,
    ]
    assert evaluate(spark, round_half_even("x"), values, "double") == [
        1.0,
        0.12,
        -0.12,
        0.38,
    ]


def test_parse_json_strict_accepts_only_single_complete_value_of_expected_type(spark):
    # Synthetic, deliberately malformed JSON.
    malformed = [
        '[{"a":1},{"a":',
        '[{"a":1}]]',
        "[][]",
        "[],[]",
        "[{'a':1}]",
        '[{"a":1},]',
        '[{"b":NaN}]',
    ]
    non_arrays = ['{"a":1}', '"[]"', "null", "", None]
    parsed_col = parse_json_strict("x", ArrayType(record(a=LONG)))["a"]
    results = evaluate(
        spark, parsed_col, [' [{"a":1},{}]\n', "[]", *malformed, *non_arrays], "string"
    )
    assert results == [[1, None], []] + [None] * (len(malformed) + len(non_arrays))


def test_parse_json_strict_matches_json_loads_on_injected_suffixes(spark):
    # Synthetic, deliberately malformed JSON.
    values = ['{"a":1}', '[{"a":1}]', "[]", '{"b":[{}]}']
    injections = [
        '],"x":[1',
        '],"closed":true} junk',
        ']],"x":[1',
        '],"x":[]}}',
        ']},"values":{"x":[',
        '],"x":[',
    ]
    fragments = [*injections, *values, *' \n,:"\\[]{}1']
    texts = [
        "".join(parts)
        for size in range(4)
        for parts in product(values, *[fragments] * size)
    ]

    def try_parse_json(text: str):
        try:
            return json.loads(text)
        except ValueError:
            return None

    is_valid_cols = [
        parse_json_strict("x", schema).isNotNull()
        for schema in (record(a=LONG), ArrayType(record(a=LONG)))
    ]
    actual_df = spark.createDataFrame(pa.table({"x": texts})).select(
        "x", *is_valid_cols
    )
    assert_rows_equal(
        actual_df,
        [
            (
                text,
                isinstance(try_parse_json(text), dict),
                isinstance(try_parse_json(text), list),
            )
            for text in texts
        ],
    )


def test_interval_covers_each_cyclic_bin_at_most_once(spark):
    covered_bins = evaluate(
        spark,
        CyclicBins(10.0, 4).covering(F.lit(-5), "x"),
        [-1.0, 10.0, math.inf],
        "double",
    )
    assert covered_bins == [[3], [3, 0, 1], [3, 0, 1, 2]]
