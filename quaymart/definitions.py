"""Reference SQL for each query, written in the DuckDB dialect against views named after the input tables.

The statements live in the ``sql`` directory next to each query's code. They are written for
readability, not scale, and the tests validate the Spark jobs against them. A ``{{name}}``
placeholder expands to another statement or to a column list generated from the record's fields.
"""

from __future__ import annotations

import re
from pathlib import Path

from quaymart.model.record import FIELDS, Field


def _field_traits_sql(field: Field) -> str:
    domain = field.domain
    return f"('{field.column}', '{domain.kind.name}', {domain.max_length or 0}, {domain.can_refuse})"


def _typed_value_sql(field: Field) -> str:
    sql_type = field.domain.sql_type.removesuffix("_ntz")
    return f"any_value(clean) FILTER (field = '{field.column}')::{sql_type} AS {field.name}"


_COLUMN_LISTS = {
    "field_traits": ", ".join(map(_field_traits_sql, FIELDS)),
    "typed_values": ", ".join(map(_typed_value_sql, FIELDS)),
    "json_cells": ", ".join(
        f"object ->> '{field.source}' AS {field.column}" for field in FIELDS
    ),
}


def load_sql_definition(name: str) -> str:
    """Load ``<name>.sql`` and recursively expand its placeholders."""
    (path,) = Path(__file__).parent.glob(f"*/sql/{name}.sql")
    template = path.read_text(encoding="utf-8")
    return re.sub(
        r"\{\{(\w+)}}",
        lambda match: _COLUMN_LISTS.get(match[1])
        or f"({load_sql_definition(match[1])})",
        template,
    )
