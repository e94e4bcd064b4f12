"""Parse raw rows into typed records and flag the cells that fail validation."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quaymart.functions.cells import CellParser
from quaymart.model.record import FIELDS, RejectReason, Field

FAULTS = "faults"
IS_VALID = f"{FAULTS} = ''"

_RAW_COLUMNS = frozenset(field.column for field in FIELDS)


def get_cell_rules(
    raw_df: DataFrame, fields: Sequence[Field] = FIELDS
) -> dict[Field, CellParser]:
    """Return the parser for each field's raw column. Raise ``ValueError`` if a column is missing."""
    column_types = dict(raw_df.dtypes)
    missing_columns = [
        field.column for field in fields if field.column not in column_types
    ]
    if missing_columns:
        raise ValueError(f"the input lacks the columns {', '.join(missing_columns)}")
    return {
        field: CellParser(field.domain, column_types[field.column]) for field in fields
    }


def group_fields_by_rule(
    raw_df: DataFrame, fields: Sequence[Field] = FIELDS
) -> dict[CellParser, list[Field]]:
    """Group ``fields`` by their parser."""
    fields_by_parser = defaultdict(list)
    for field, parser in get_cell_rules(raw_df, fields).items():
        fields_by_parser[parser].append(field)
    return fields_by_parser


def clean(raw_df: DataFrame, fields: Sequence[Field]) -> DataFrame:
    """Select the passthrough columns, followed by the parsed ``fields`` under their cleaned names."""
    value_exprs = [
        f"{parser.value(field.column)} AS {field.name}"
        for field, parser in get_cell_rules(raw_df, fields).items()
    ]
    return raw_df.selectExpr(*_get_passthrough_columns(raw_df), *value_exprs)


def validate(raw_df: DataFrame, fields: Sequence[Field] = FIELDS) -> DataFrame:
    """Parse whole records like ``clean`` and add ``faults``: ``column:reason`` pairs, empty for a valid record.

    Only cells that parse to null are checked for errors.
    """
    parsers = get_cell_rules(raw_df, fields)
    passthrough_columns = _get_passthrough_columns(raw_df)
    value_exprs = (
        f"{parser.value(field.column)} AS _{field.name}"
        for field, parser in parsers.items()
    )
    fault_exprs = (
        f"IF(_{field.name} IS NULL, '{field.column}:' || {parser.fault(field.column)}, NULL)"
        for field, parser in parsers.items()
        if parser.domain.can_refuse
    )
    return raw_df.selectExpr("*", *value_exprs).selectExpr(
        *passthrough_columns,
        *(f"_{field.name} AS {field.name}" for field in fields),
        f"concat_ws(',', {', '.join(fault_exprs)}) AS {FAULTS}",
    )


def single_fault(reason: RejectReason, column: str) -> Column:
    """Return a ``faults`` literal for a single validation error."""
    return F.lit(f"{column}:{reason.value}")


def explode_faults() -> str:
    """Return SQL that explodes ``faults`` into (column, reason) rows. A valid record gives one with a null reason."""
    return f"explode(str_to_map({FAULTS}, ',', ':'))"


def fault_reasons() -> Column:
    """Return a record's distinct reject reasons as a sorted, comma-separated string."""
    return _extract_from_faults(r":(\w+)")


def faulty_fields() -> Column:
    """Return the names of a record's invalid raw columns as a sorted, comma-separated string."""
    return _extract_from_faults(r"(\w+):")


def _extract_from_faults(pattern: str) -> Column:
    return F.array_join(
        F.sort_array(F.array_distinct(F.regexp_extract_all(FAULTS, F.lit(pattern)))),
        ",",
    )


def _get_passthrough_columns(raw_df: DataFrame) -> list[str]:
    return [f"`{column}`" for column in raw_df.columns if column not in _RAW_COLUMNS]
