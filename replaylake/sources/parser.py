"""Run a replay parser over staged replays in parallel across the cluster.

Decoding the binary replay format is delegated to a third-party parser. This module calls any such parser on one
file at a time and converts the result into a row of the declared nested schema.
"""

from collections.abc import Callable, Mapping
from pkgutil import resolve_name
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType, DataType, MapType, StringType, StructType

from replaylake.schemas import (
    LONG,
    REPLAY_RECORD_SCHEMA,
    STRING,
    get_field_types,
    record,
)
from replaylake.sources.task_files import map_files, resolve, repartition_by_cores

PARSE_RESULT_SCHEMA = record(
    requested_match_id=LONG, error=STRING, **get_field_types(REPLAY_RECORD_SCHEMA)
)

# A callable that takes a replay path or URI and returns the parsed match, or its import path as ``module:function``.
Parser = Callable[[str], Any] | str


def parse_replays(
    replays_df: DataFrame, parser: Parser, tasks_per_core: int = 4
) -> DataFrame:
    """Parse the replay for each (``match_id``, ``uri``) row, returning one nested row or an ``error`` per replay.

    The parser receives a local path for files on a mounted file system, otherwise the URI. Its result may expose
    fields as attributes, dictionary keys or tuple elements; missing fields are null. Parsing takes minutes
    per file, so files are distributed over many small tasks and each record is emitted immediately.
    I/O and memory errors do not indicate a bad replay, so they fail the task and let Spark retry it.
    """
    record_type = to_arrow_type(REPLAY_RECORD_SCHEMA)

    def parse(match_id: int, uri: str) -> dict:
        parser_fn = resolve_name(parser) if isinstance(parser, str) else parser
        try:
            match = _conform_to_type(
                parser_fn(resolve(uri)[1] if uri.startswith("file:") else uri),
                REPLAY_RECORD_SCHEMA,
            )
            pa.scalar(match, record_type)
            return {"requested_match_id": match_id, **match}
        except (OSError, MemoryError):
            raise
        except Exception as error:
            return {
                "requested_match_id": match_id,
                "error": f"{type(error).__name__}: {error}",
            }

    repartitioned_df = repartition_by_cores(
        replays_df.select("match_id", "uri"), tasks_per_core
    )
    return map_files(repartitioned_df, parse, PARSE_RESULT_SCHEMA, rows_per_batch=1)


def _conform_to_type(value: Any, data_type: DataType) -> Any:
    """Recursively convert parser output to plain lists and dicts matching ``data_type``. Log entries become strings."""
    if value is None:
        return None
    if isinstance(data_type, StructType):
        if isinstance(value, (tuple, list)) and not hasattr(value, "_fields"):
            value = dict(zip(data_type.names, value, strict=True))
        get_field = (
            value.get
            if isinstance(value, Mapping)
            else lambda name: getattr(value, name, None)
        )
        return {
            field.name: _conform_to_type(get_field(field.name), field.dataType)
            for field in data_type
        }
    if isinstance(data_type, ArrayType):
        return [_conform_to_type(element, data_type.elementType) for element in value]
    if isinstance(data_type, MapType):
        return [
            (str(key), _conform_to_type(element, data_type.valueType))
            for key, element in value.items()
        ]
    return str(value) if isinstance(data_type, StringType) else value
