"""Parse raw JSON records into typed rows and report validation errors.

Spark enforces neither required columns nor byte limits, and its JSON reader ignores trailing
text and doesn't report which value failed to parse. These checks run in a single pass. Valid
records are parsed once. Corrupt records are reparsed to identify the error, as are records with
a number in a string column, since the parser would not preserve the original literal.
"""

import secrets
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

from starmart.schemas import DOUBLE, get_byte_limit, is_required, is_text
from starmart.sources.path_map import JsonPath
from starmart.sources.records import with_line_numbers

ACCEPTED = "accepted"
SKIPPED = "skipped"
MALFORMED = "malformed"
BAD_TYPE = "bad_type"
MISSING_REQUIRED = "missing_required"
TOO_LONG = "too_long"
REJECT_REASONS = [MALFORMED, BAD_TYPE, MISSING_REQUIRED, TOO_LONG]

# Sentinels are generated randomly on each run so they cannot collide with record content.
_END_MARK, _NUMBER_START, _NUMBER_END = (f"m{secrets.token_hex(8)}" for _ in range(3))
# Captures everything up to the next number outside a string, then the number itself.
_NEXT_NUMBER_PATTERN = r'\G((?:"(?:[^"\\]++|\\.)*+"|[^"0-9-]++)*+)(-?[0-9][0-9.eE+-]*+)'
# Prefixes of values that the parser may have reserialized, directly or from a variant.
_RESERIALIZED_PATTERN = r'^(?:[\[{]|-?[0-9]+\.|"-?Infinity|0$)'
_RESERIALIZED_VARIANT_PATTERN = r"^[-0-9\[{I]"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "damage",
}


def validate_records(
    records_df: DataFrame, schema: StructType, paths: Mapping[str, JsonPath]
) -> DataFrame:
    """Validate raw records, adding the table's columns, ``outcome`` and ``column_name``.

    The outcome is the first match among: skipped (whitespace only), malformed (not exactly one
    JSON object), bad_type (invalid value for a numeric column), missing_required, too_long (in
    UTF-8 bytes) and accepted. ``column_name`` is the first column in the schema with that error.
    ``body`` is set to null for accepted records, since the parsed columns hold the content.

    Non-string values in a string column are stored as compact JSON, with numbers as written.

    Materialize the result before filtering by outcome. Otherwise Spark pushes the filter down
    and duplicates the parse expression for every check.
    """
    key_types = _resolve_key_types(schema, paths)
    parsed_as_text = _parse_json_body(dict.fromkeys(key_types, StringType()))
    field_exprs = []
    for field in schema:
        value, is_present = _extract_field_sql(field, paths.get(field.name), key_types)
        field_exprs += [
            f"{value} AS {field.name}",
            f"{is_present} AS _has_{field.name}",
        ]
    well_formed = (
        f"({_is_single_object_sql('_typed')} OR {_is_single_object_sql('_text')})"
    )
    raw_cols = records_df.columns
    typed_df = (
        records_df.withColumn("_typed", _parse_json_body(key_types))
        .withColumn("_text", F.when(F.col("_typed.damage").isNotNull(), parsed_as_text))
        .selectExpr(
            *raw_cols,
            f"NOT ({well_formed} AND is_valid_utf8(body)) AS _malformed",
            *field_exprs,
        )
    )
    return (
        _preserve_numeric_literals(typed_df, schema, paths)
        .selectExpr(
            *raw_cols, *schema.fieldNames(), f"{_first_error_sql(schema)} AS _verdict"
        )
        .selectExpr(*raw_cols, *schema.fieldNames(), "_verdict.*")
        .withColumn("body", F.when(~is_accepted(), F.col("body")))
    )


def is_accepted() -> Column:
    """Return a predicate matching records that passed validation."""
    return F.col("outcome") == ACCEPTED


def get_rejected_records(validated_df: DataFrame, target: str) -> DataFrame:
    """Return the rejected records for the staging table ``target`` as quarantine rows."""
    return (
        with_line_numbers(validated_df)
        .filter(F.col("outcome").isin(REJECT_REASONS))
        .select(
            F.lit(target).alias("target"),
            "file_path",
            "line_no",
            F.col("outcome").alias("reason"),
            "column_name",
            "body",
        )
    )


def _preserve_numeric_literals(
    typed_df: DataFrame, schema: StructType, paths: Mapping[str, JsonPath]
) -> DataFrame:
    """Reparse string columns with all numbers quoted if any may hold a reserialized number."""
    key_types = _resolve_key_types(schema, paths)
    text_fields = [field for field in schema if is_text(field) and field.name in paths]
    conditions, replacements = ["false"], {}
    for field in text_fields:
        path = paths[field.name]
        pattern = (
            _RESERIALIZED_PATTERN
            if key_types[path[0]] == StringType()
            else _RESERIALIZED_VARIANT_PATTERN
        )
        conditions.append(f"{field.name} RLIKE r'{pattern}'")
        quoted, _ = _extract_field_sql(field, path, key_types, "_quoted")
        original_text = (
            f"""regexp_replace({quoted}, '"?{_NUMBER_START}|{_NUMBER_END}"?', '')"""
        )
        replacements[field.name] = F.expr(
            f"if(_quoted IS NULL, {field.name}, {original_text})"
        )

    body = F.regexp_replace(
        "body", _NEXT_NUMBER_PATTERN, f'$1"{_NUMBER_START}$2{_NUMBER_END}"'
    )
    types = {
        k: dtype if dtype == VariantType() else StringType()
        for k, dtype in key_types.items()
    }
    needs_reparse = F.expr(f"NOT _malformed AND ({' OR '.join(conditions)})")
    return typed_df.withColumn(
        "_quoted", F.when(needs_reparse, _parse_json_body(types, body))
    ).withColumns(replacements)


def _resolve_key_types(
    schema: StructType, paths: Mapping[str, JsonPath]
) -> dict[str, DataType]:
    """Return the data type used to parse each top-level key.

    This is the target column's type, or a variant if the key holds nested values or maps to
    columns of different types.
    """
    types: dict[str, DataType] = {}
    for name, (key, *subpath) in paths.items():
        dtype = schema[name].dataType
        types[key] = (
            VariantType() if subpath or types.get(key, dtype) != dtype else dtype
        )
    return types


def _parse_json_body(
    key_types: Mapping[str, DataType], body: Column | str = "body"
) -> Column:
    """Parse the body into a struct of ``objects`` and the corrupt-record field ``damage``.

    ``objects`` holds the body followed by an end sentinel. Spark stops reading after the first
    JSON value, so the sentinel is needed to detect trailing content. A value of the wrong type
    populates ``damage`` and reads as null. Keys are renamed by position because JSON keys are
    case-sensitive and Spark field names are not.
    """

    def build_envelope_schema(array_name: str, keys: Sequence[str]) -> StructType:
        fields = map(StructField, keys, [*key_types.values(), StringType()])
        return (
            StructType()
            .add(array_name, ArrayType(StructType([*fields])))
            .add("damage", "string")
        )

    wrapped = F.concat(
        F.lit(f'{{"{_END_MARK}":['), body, F.lit(f',{{"{_END_MARK}":""}}]}}')
    )
    parsed = F.from_json(
        wrapped,
        build_envelope_schema(_END_MARK, [*key_types, _END_MARK]),
        _STRICT_JSON_OPTIONS,
    )
    key_aliases = [f"key_{index}" for index in range(len(key_types))]
    return parsed.cast(build_envelope_schema("objects", [*key_aliases, "end_mark"]))


def _is_single_object_sql(parsed_col: str) -> str:
    return (
        f"{parsed_col}.damage IS NULL AND get({parsed_col}.objects, 0) IS NOT NULL"
        f" AND get({parsed_col}.objects, 1).end_mark IS NOT NULL AND size({parsed_col}.objects) = 2"
    )


def _extract_field_sql(
    field: StructField,
    path: JsonPath | None,
    key_types: Mapping[str, DataType],
    parsed_col: str = "_typed",
) -> tuple[str, str]:
    """Build SQL for a column's value (null on type mismatch) and its presence in the source."""
    value = f"CAST(NULL AS {field.dataType.simpleString()})"
    is_present = "false"
    if path:
        key, *subpath = path
        key_alias = f"key_{list(key_types).index(key)}"
        value = f"get({parsed_col}.objects, 0).{key_alias}"
        is_present = (
            f"{value} IS NOT NULL OR get(_text.objects, 0).{key_alias} IS NOT NULL"
        )
        if key_types[key] != field.dataType:
            value, is_present = _extract_variant_sql(field, value, subpath)
    if field.dataType == DOUBLE:
        # A literal that overflows a double is parsed as infinity.
        value = f"if(abs({value}) < double('inf'), {value}, NULL)"
    return value, is_present


def _extract_variant_sql(
    field: StructField, variant: str, segments: Sequence[str | int]
) -> tuple[str, str]:
    path = (
        "".join(map(_format_variant_path_segment, segments))
        .replace("\\", "\\\\")
        .replace("'", "\\'")
    )
    extracted = f"try_variant_get({variant}, '${path}')"
    actual_type = f"substring_index(schema_of_variant({extracted}), '(', 1)"
    value = f"try_cast({extracted} AS {field.dataType.simpleString()})"
    if not is_text(field):
        allowed_types = (
            "'BIGINT', 'DECIMAL', 'DOUBLE'" if field.dataType == DOUBLE else "'BIGINT'"
        )
        value = f"if({actual_type} IN ({allowed_types}), {value}, NULL)"
    return value, f"{actual_type} <> 'VOID'"


def _format_variant_path_segment(step: str | int) -> str:
    if isinstance(step, int):
        return f"[{step}]"
    return f'["{step}"]' if "'" in step else f"['{step}']"


def _first_error_sql(schema: StructType) -> str:
    """Build SQL for a struct containing a record's ``outcome`` and ``column_name``."""
    numeric_cols = [field.name for field in schema if not is_text(field)]
    required_cols = [field.name for field in schema if is_required(field)]
    limits = {
        field.name: get_byte_limit(field) for field in schema if get_byte_limit(field)
    }
    checks = [
        (r"_malformed AND body RLIKE r'(?U)\A\s*\z'", SKIPPED, None),
        ("_malformed", MALFORMED, None),
        *((f"{name} IS NULL AND _has_{name}", BAD_TYPE, name) for name in numeric_cols),
        *((f"{name} IS NULL", MISSING_REQUIRED, name) for name in required_cols),
        *(
            (f"octet_length({name}) > {limit}", TOO_LONG, name)
            for name, limit in limits.items()
        ),
    ]
    cases = " ".join(
        f"WHEN {condition} THEN {_outcome_struct_sql(*error)}"
        for condition, *error in checks
    )
    return f"CASE {cases} ELSE {_outcome_struct_sql(ACCEPTED, None)} END"


def _outcome_struct_sql(outcome: str, column_name: str | None) -> str:
    name = f"'{column_name}'" if column_name else "string(NULL)"
    return f"named_struct('outcome', '{outcome}', 'column_name', {name})"
