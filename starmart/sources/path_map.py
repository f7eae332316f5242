"""Mappings from table columns to the JSONPaths of their values in a source record."""

import json
import re

from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starmart.schemas import LOG_JSONPATHS_SCHEMA
from starmart.sources.records import is_parquet_source
from starmart.storage.files import Location

# Path segments (object keys and array indexes) from the record root to a value.
JsonPath = tuple[str | int, ...]

_PATH_SEGMENT_PATTERN = r"""\['([^']*)'\]|\["([^"]*)"\]|\.(\w+)|\[([0-9]{1,9})\]"""


def parse_path(expression: str) -> JsonPath | None:
    """Parse ``$['key']``, ``$.key.inner`` or ``$['key'][0]`` into segments; else return None."""
    if not re.fullmatch(rf"\$(?:{_PATH_SEGMENT_PATTERN})+", expression):
        return None
    segments = tuple(
        int(index) if index else single_quoted or double_quoted or dotted
        for single_quoted, double_quoted, dotted, index in re.findall(
            _PATH_SEGMENT_PATTERN, expression
        )
    )
    return segments if isinstance(segments[0], str) else None


def build_default_path_map(schema: StructType) -> dict[str, JsonPath]:
    """Map each column to the top-level JSON key of the same name."""
    return {name: (name,) for name in schema.fieldNames()}


def read_path_map(
    spark: SparkSession, location: str, schema: StructType
) -> dict[str, JsonPath]:
    """Read a JSONPath mapping and match its paths to the schema's columns by position.

    The source is a ``{"jsonpaths": [...]}`` file or a Parquet table with ``column_no`` and
    ``json_path``. Columns with a missing or invalid path are omitted, so they load as null.
    """
    if is_parquet_source(location):
        mapping_df = spark.read.schema(LOG_JSONPATHS_SCHEMA).parquet(location)
        by_position = dict(
            mapping_df.filter(F.col("column_no").between(1, len(schema))).collect()
        )
    else:
        expressions = json.loads(Location(spark, location).read_text())["jsonpaths"]
        by_position = dict(enumerate(expressions, start=1))
    paths = {
        name: parse_path(by_position.get(position) or "")
        for position, name in enumerate(schema.fieldNames(), start=1)
    }
    return {name: path for name, path in paths.items() if path}
