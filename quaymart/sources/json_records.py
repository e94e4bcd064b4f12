"""Decode JSON records into raw string columns, and encode cleaned values as JSON."""

from __future__ import annotations

import secrets
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quaymart.model.record import MESSAGE_FIELDS, Field, FieldKind

IS_CORRUPT = "is_corrupt"

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "error",
}

# The key is random so that a payload cannot inject JSON that closes and reopens its wrapper object.
_SENTINEL = f"seal_{secrets.token_hex(8)}"

# Unquoted values that Spark's parser mishandles: it rejects NaN and reformats decimals as doubles.
_REFORMATTED_NUMBER_PATTERN = (
    r"-?(?:0|[1-9]\d*+)(?:\.\d++(?:[eE][+-]?\d++)?|[eE][+-]?\d++)|-0"
)
_LOSSY_VALUE_PATTERN = (
    rf"(?<=[:,\[\s])(?:NaN|{_REFORMATTED_NUMBER_PATTERN})(?=\s*+[,}}\]])"
)
_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'
_NEXT_LOSSY_VALUE_PATTERN = rf'\G((?:{_STRING_PATTERN}|(?!{_LOSSY_VALUE_PATTERN})[^"])*+)({_LOSSY_VALUE_PATTERN})'

# A number can lose precision as a double only if it has an exponent, or eight digits on one side of the decimal point.
_PRECISION_LOSS_PATTERN = r"[.eE](?<=\d.)(?:(?<!\.)[+-]?\d|\d{8}|(?<=\d{8}\.))"
_MAYBE_REFORMATTED_PATTERN = r'(?:\d\.\d++(?:E-?\d++)?|Infinity"|\|0)\|'


def decode_objects(
    df: DataFrame,
    json_col: str,
    column_map: Mapping[str, str],
    text_keys: Sequence[str],
) -> DataFrame:
    """Extract each JSON key in ``column_map`` into its mapped string column, and add ``is_corrupt``.

    A row is corrupt unless ``json_col`` holds exactly one JSON object (unquoted NaN is allowed).
    Corrupt rows get null values. Keys are case-sensitive and unknown keys are ignored.
    Numbers keep their exact value, and those under ``text_keys`` also keep their original formatting.

    The few rows that the strict parser rejects or may alter are reparsed with the affected
    values quoted, which is much cheaper than quoting them in every row.
    """
    parsed = F.col("_parsed")
    items = parsed[_SENTINEL]
    is_well_formed = (
        parsed.error.isNull() & (F.size(items) == 2) & F.get(items, 1)[_SENTINEL]
    ).eqNullSafe(True)
    texts = F.concat_ws(
        "|",
        F.lit(""),
        *(F.expr(f"get(_parsed.{_SENTINEL}, 0).{key}") for key in text_keys),
        F.lit(""),
    )
    is_lossless = (
        is_well_formed
        & ~texts.rlike(_MAYBE_REFORMATTED_PATTERN)
        & ~F.col(json_col).rlike(_PRECISION_LOSS_PATTERN)
    )
    quoted = F.regexp_replace(json_col, _NEXT_LOSSY_VALUE_PATTERN, '$1"$2"')
    return (
        df.withColumn("_parsed", _parse_json(F.col(json_col), column_map))
        .withColumn(
            "_parsed",
            F.when(is_lossless, parsed).otherwise(_parse_json(quoted, column_map)),
        )
        .withColumn(
            "_object", F.explode(F.array(F.when(is_well_formed, F.get(items, 0))))
        )
        .selectExpr(
            *df.columns,
            f"_object IS NULL AS {IS_CORRUPT}",
            *(f"_object.{key} AS {column}" for key, column in column_map.items()),
        )
    )


def _parse_json(json_col: Column, keys: Mapping[str, str]) -> Column:
    """Parse ``json_col`` in an array ending with a sentinel, to detect trailing content that ``from_json`` ignores."""
    fields_ddl = ", ".join(f"{key}: string" for key in keys)
    wrapped = F.concat(
        F.lit(f'{{"{_SENTINEL}":['), json_col, F.lit(f',{{"{_SENTINEL}":true}}]}}')
    )
    return F.from_json(
        wrapped,
        f"{_SENTINEL} array<struct<{fields_ddl}, {_SENTINEL}: boolean>>, error string",
        _STRICT_JSON_OPTIONS,
    )


def encode_record() -> Column:
    """Serialize a row's cleaned values, including nulls, as a single-line JSON object keyed by source name."""
    struct_args = ", ".join(
        f"'{field.source}', {_json_value_expr(field)}" for field in MESSAGE_FIELDS
    )
    return F.to_json(
        F.expr(f"named_struct({struct_args})"), {"ignoreNullFields": "false"}
    )


def _json_value_expr(field: Field) -> str:
    if field.domain.kind is not FieldKind.TIME:
        return field.name
    # The cast drops trailing zeros from fractional seconds; date_format would apply the session time zone.
    iso_timestamp = f"replace(string({field.name}), ' ', 'T')"
    return f"rpad({iso_timestamp}, IF(extract(SECOND FROM {field.name}) % 1 = 0, 19, 26), '0')"
