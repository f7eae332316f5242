"""Row-by-row Python reference implementation of the load rules, used to verify the Spark loader."""

import json
import math

from pyspark.sql.types import StructField, StructType

from starmart.schemas import (
    DOUBLE,
    INT,
    LOGDATA_SCHEMA,
    SONGS_SCHEMA,
    get_byte_limit,
    is_required,
    is_text,
)
from tests.support import LOG_KEYS, read_table_as_dicts

SOURCES = {
    "logdata": ("log_lines", LOGDATA_SCHEMA, LOG_KEYS),
    "songs": ("song_files", SONGS_SCHEMA, {name: name for name in SONGS_SCHEMA.names}),
}


def load_reference_rows(
    data_dir: str, target_table: str
) -> tuple[list[dict], list[tuple]]:
    """Return the accepted and quarantined rows for a staging table loaded from `data_dir`."""
    source_table, schema, json_keys = SOURCES[target_table]
    accepted, rejected = [], []
    for record in read_table_as_dicts(data_dir, source_table):
        outcome, detail = classify_record(record["body"], schema, json_keys)
        if outcome == "accepted":
            accepted.append(detail)
        elif outcome != "skipped":
            lineage = (target_table, record["file_path"], record.get("line_no", 1))
            rejected.append((*lineage, outcome, detail, record["body"]))
    return accepted, rejected


def classify_record(
    body: str, schema: StructType, json_keys: dict[str, str]
) -> tuple[str, dict | str | None]:
    """Return the outcome with the parsed row if accepted, otherwise the invalid column, if any."""
    if not body.strip():
        return "skipped", None
    try:
        record = json.loads(body, parse_constant=int)
    except ValueError:
        return "malformed", None
    if not isinstance(record, dict):
        return "malformed", None
    row = {
        field.name: _coerce_value(field, record.get(json_keys[field.name]))
        for field in schema
    }
    checks = {
        "bad_type": _has_bad_type,
        "missing_required": _is_missing_required,
        "too_long": _is_too_long,
    }
    for outcome, is_invalid in checks.items():
        for field in schema:
            if is_invalid(field, row[field.name]):
                return outcome, field.name
    return "accepted", row


def _coerce_value(field: StructField, value):
    if is_text(field) and value is not None and not isinstance(value, str):
        return json.dumps(value, separators=(",", ":"), ensure_ascii=False)
    return (
        float(str(value)) if field.dataType == DOUBLE and type(value) is int else value
    )


def _has_bad_type(field: StructField, value) -> bool:
    if value is None or is_text(field):
        return False
    if field.dataType == DOUBLE:
        return type(value) not in (int, float) or math.isinf(value)
    bound = 2**31 if field.dataType == INT else 2**63
    return type(value) is not int or not -bound <= value < bound


def _is_missing_required(field: StructField, value) -> bool:
    return value is None and is_required(field)


def _is_too_long(field: StructField, value) -> bool:
    return (
        is_text(field)
        and value is not None
        and len(value.encode()) > get_byte_limit(field)
    )
