"""Small test corpora. All text is synthetic."""

import random
import zlib

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
)

# Names that the operators use for their intermediate and output columns.
CONFLICTING_COLUMN_NAMES = "key row digest item score size kept count rank toxic target position length shard verdict".split()


def generate_text(
    seed: int, num_words: int, syllables: str = "ka lo mi ne su ta ri po de gu vi ba"
) -> str:
    rng = random.Random(seed)
    choices = syllables.split()
    return " ".join(
        "".join(rng.choices(choices, k=rng.randint(1, 3))) for _ in range(num_words)
    )


def documents(
    spark: SparkSession, rows: list[tuple], num_partitions: int = 3
) -> DataFrame:
    """Build a DataFrame from ``(doc_id, text[, lang[, source]])`` rows, adding columns to expose name collisions."""
    table = pa.Table.from_pylist(
        [dict(zip(DOCUMENT_SCHEMA.names, row)) for row in rows], DOCUMENT_SCHEMA
    )
    return with_conflicting_columns(
        spark.createDataFrame(table).repartition(num_partitions)
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    extra_columns = {name: F.lit("extra") for name in CONFLICTING_COLUMN_NAMES}
    return df.withColumns(
        {**extra_columns, "tags": F.create_map(F.lit("kind"), F.lit(1))}
    )


def edge_case_documents() -> list[tuple]:
    """Return rows covering nulls in every column, blank and very long texts, duplicate rows and a duplicate ID."""
    return [
        (901, None),
        (902, ""),
        (903, " \t\n"),
        (None, generate_text(904, 90), "en", "web"),
        (None, None),
        (905, generate_text(905, 120), "en", "web"),
        (905, generate_text(905, 120), "en", "web"),
        (905, generate_text(906, 120), None, "books"),
        (-907, "É \x00 漢字 🙂"),
        (908, generate_text(908, 450_000), "en", None),
    ]


def run_sql(query: str, data_dir: str) -> list[tuple]:
    with duckdb.connect() as connection:
        connection.create_function(
            "crc32", lambda text: zlib.crc32(text.encode()), [str], int
        )
        connection.sql(
            f"CREATE VIEW documents AS FROM read_parquet('{data_dir}/documents.parquet')"
        )
        return connection.sql(query).fetchall()


def brute_force_components(ids: list, is_linked) -> list[tuple]:
    """Return ``(id, smallest ID in its component, degree)`` per row, given an edge predicate on two row indices."""
    neighbors = [
        [j for j in range(len(ids)) if j != i and is_linked(i, j)]
        for i in range(len(ids))
    ]
    component_ids: dict[int, int | None] = {}
    for start in sorted(
        range(len(ids)), key=lambda node: (ids[node] is None, ids[node] or 0)
    ):
        stack = [start]
        while stack:
            if (node := stack.pop()) not in component_ids:
                component_ids[node] = ids[start]
                stack += neighbors[node]
    return [
        (ids[node], component_ids[node], len(neighbors[node]))
        for node in range(len(ids))
    ]
