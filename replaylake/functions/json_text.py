"""Strict JSON parsing: anything other than exactly one well-formed value matching the schema yields null."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType

from replaylake.schemas import STRING, record

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "damage",
}


def parse_json_strict(text: Column | str, schema: DataType) -> Column:
    """Parse ``text`` as ``schema``, returning null on truncated input, a schema mismatch or trailing content.

    Plain ``from_json`` returns partial results for malformed input, ignores content after the first value
    and accepts an object as a one-element array. Wrapping the text in an envelope turns each of these into a syntax
    or type error, so a single pass both validates and parses. The text is placed between two sentinel keys derived
    from its own hash, which it cannot contain. Input that escapes the envelope is detected because it either splits
    the sentinels across objects or inserts a key between them.
    """
    envelope_schema = record(values=MapType(STRING, ArrayType(schema)), damage=STRING)

    def parse_envelope(sentinel: Column) -> Column:
        def extract_single_value(parsed: Column) -> Column:
            keys_match = F.map_keys(parsed["values"]) == F.array(
                sentinel, F.concat(sentinel, F.lit("."))
            )
            values = F.get(F.map_values(parsed["values"]), 0)
            return F.when(
                keys_match & parsed["damage"].isNull() & (F.array_size(values) == 1),
                F.get(values, 0),
            )

        envelope = F.concat(
            F.lit('{"values":{"'),
            sentinel,
            F.lit('":['),
            text,
            F.lit('],"'),
            sentinel,
            F.lit('.":[]}}'),
        )
        return _bind_once(
            F.from_json(envelope, envelope_schema, _STRICT_JSON_OPTIONS),
            extract_single_value,
        )

    return _bind_once(F.md5(text), parse_envelope)


def _bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to ``value``, evaluating ``value`` only once even if it is referenced several times."""
    return F.get(F.transform(F.array(value), func), 0)


def prevent_inlining(value: Column) -> Column:
    """Wrap an expensive expression in a select so the optimizer does not inline it into downstream filters."""
    return F.explode(F.array(value))
