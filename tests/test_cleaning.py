"""Tests for parsing and validating raw cells. All values are synthetic, and many are deliberately malformed."""

import math
import random
from datetime import datetime
from decimal import ROUND_HALF_UP, Decimal

import pytest

from quaymart.model.record import FIELDS, FIELD_BY_NAME, RejectReason, get_fields
from quaymart.model.star import TABLES
from quaymart.operators.cleaning import validate, clean, fault_reasons, faulty_fields
from quaymart.operators.rows import create_literal_df
from quaymart.sources.sheet import read_raw_sheet, read_sheet, get_sheet_path
from quaymart.sources.star import Star
from tests.builders import write_sheet
from tests.comparing import collect_sorted_rows

MISSING_VALUES = [None, "", "   ", "none", " NaN ", "NaT", "NONE"]

# For each field, map raw values to the expected cleaned value or reject reason.
TEXT_CELLS = {
    "call_key": {
        "0": 0,
        " +12 ": 12,
        "-7.9": -7,
        "1.5e3": 1500,
        "9223372036854775807.9": 2**63 - 1,
        "9223372036854775808": RejectReason.BAD_TYPE,
        "12L": RejectReason.BAD_TYPE,
        **dict.fromkeys(MISSING_VALUES, RejectReason.NULL_CALL_KEY),
    },
    "gate_moves": {
        "2147483647.9": 2**31 - 1,
        "-2147483648.9": -(2**31),
        "2147483648": RejectReason.BAD_TYPE,
        "-.5": 0,
        "5.": 5,
        "1e-999999999": 0,
        "0e999": 0,
        "1e999999999": RejectReason.BAD_TYPE,
        "١٢": RejectReason.BAD_TYPE,
        "\t12": RejectReason.BAD_TYPE,
        "12\n": RejectReason.BAD_TYPE,
        **dict.fromkeys(MISSING_VALUES),
    },
    "loa": {
        "1.005": Decimal("1.01"),
        "-1.005": Decimal("-1.01"),
        "1.00499999999999999999999999999999999999999999": Decimal("1.00"),
        " 2.5E1 ": Decimal(25),
        "99999999.994": Decimal("99999999.99"),
        "99999999.995": RejectReason.DECIMAL_OVERFLOW,
        "1e400": RejectReason.DECIMAL_OVERFLOW,
        **dict.fromkeys(
            ["Infinity", "inf", "1,5", "-", ".", "1e", "0x10", "1d"],
            RejectReason.BAD_TYPE,
        ),
        **dict.fromkeys(MISSING_VALUES),
    },
    "delay_weight": {
        "0.00005": Decimal("0.0001"),
        "1000000": RejectReason.DECIMAL_OVERFLOW,
    },
    "country_code": {
        " x ": " x ",
        "null": "null",
        "\tnan": "\tnan",
        "😀😀😀😀😀": "😀😀😀😀😀",
        "ABCDEF": RejectReason.VARCHAR_OVERFLOW,
        "      nan      ": None,
        **dict.fromkeys(MISSING_VALUES),
    },
    "imo": {
        "12345678.0": "12345678",
        "123.00": "123.00",
        " 123.0": " 123.0",
        "1" * 20 + ".0": "1" * 20,
    },
    "is_specific_call": {
        **dict.fromkeys(["true", " T ", "YES", "y", "1"], True),
        **dict.fromkeys(["False", "f", "No", "n", "0"], False),
        **dict.fromkeys(["maybe", "1.0", "yeſ"], RejectReason.BAD_TYPE),
        **dict.fromkeys(MISSING_VALUES),
    },
    "arrived_at": {
        "2024-02-29": datetime(2024, 2, 29),
        " 2024-03-10 02:30 ": datetime(2024, 3, 10, 2, 30),
        "2024-12-31T23:59:59.5Z": datetime(2024, 12, 31, 23, 59, 59, 500_000),
        "2024-12-31T23:59-19:00": datetime(2024, 12, 31, 23, 59),
        **dict.fromkeys(
            [
                "2023-02-29",
                "2024-1-1",
                "2024-01-01Z",
                "2024-01-01 24:00",
                "2024-01-01 10",
                "today",
            ]
        ),
        "2024-01-01 10:00:00.1234567": None,
    },
    "terminal_site_key": {"x": None},
}
DOUBLE_CELLS = {
    "gate_moves": {
        -1.9: -1,
        2147483647.5: 2**31 - 1,
        3e9: RejectReason.BAD_TYPE,
        math.inf: RejectReason.BAD_TYPE,
        math.nan: None,
    },
    "loa": {
        1.005: Decimal("1.01"),
        1e300: RejectReason.DECIMAL_OVERFLOW,
        -math.inf: RejectReason.BAD_TYPE,
        math.nan: None,
    },
    "imo": {12345678.0: "12345678", 1.5: "1.5", math.nan: None},
}


def get_cleaning_outcomes(spark, name, cells, raw_type):
    """Return each cell's reject reason or cleaned value, asserting that ``validate`` and ``clean`` agree on values."""
    field = FIELD_BY_NAME[name]
    raw_df = create_literal_df(
        spark, list(enumerate(cells)), f"at int, {field.column} {raw_type}"
    )
    raw_df = raw_df if name == "call_key" else raw_df.selectExpr("*", "1L AS call_key")
    validated_df = validate(
        raw_df, get_fields("call_key", name) if name != "call_key" else [field]
    )
    rows = collect_sorted_rows(validated_df.select("at", name, fault_reasons()))
    assert [row[:2] for row in rows] == collect_sorted_rows(clean(raw_df, [field]))
    return [RejectReason(reasons) if reasons else value for _, value, reasons in rows]


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize("name", TEXT_CELLS)
def test_cleans_text_cells(spark, configure, name, ansi):
    configure(
        {
            "spark.sql.ansi.enabled": ansi,
            "spark.sql.session.timeZone": "America/New_York",
        }
    )
    cells = TEXT_CELLS[name]
    assert (
        dict(zip(cells, get_cleaning_outcomes(spark, name, cells, "string"))) == cells
    )


@pytest.mark.parametrize("name", DOUBLE_CELLS)
def test_cleans_double_cells(spark, name):
    assert get_cleaning_outcomes(spark, name, DOUBLE_CELLS[name], "double") == list(
        DOUBLE_CELLS[name].values()
    )


def test_double_is_rounded_from_shortest_decimal_representation(spark):
    rng = random.Random(1)
    cells = [
        rng.randrange(-(10**digits), 10**digits, 5) / 1000
        for digits in range(2, 11)
        for _ in range(200)
    ]
    expected = [
        Decimal(repr(cell)).quantize(Decimal("0.01"), ROUND_HALF_UP) for cell in cells
    ]
    assert get_cleaning_outcomes(spark, "loa", cells, "double") == expected


def test_validate_reports_distinct_reject_reasons_and_invalid_fields(spark, tmp_path):
    sheet = write_sheet(
        tmp_path,
        {"loa": "x", "gate_moves": "x", "countrycode": "too long", "arvl_dt": "x"},
    )
    assert collect_sorted_rows(
        validate(read_sheet(spark, sheet)).select(fault_reasons(), faulty_fields())
    ) == [
        (
            "bad_type,null_call_key,varchar_overflow",
            "call_key,countrycode,gate_moves,loa",
        )
    ]


def test_validation_error_lists_missing_columns(spark, tiny):
    with pytest.raises(ValueError, match="lacks the columns imo, status"):
        validate(read_raw_sheet(spark, tiny).drop("imo", "status"))


def test_declared_schemas_match_stored_tables(spark, tiny):
    assert spark.read.parquet(get_sheet_path(spark, tiny)).columns == [
        "row_no",
        *(field.column for field in FIELDS),
    ]
    for table in TABLES:
        assert (
            spark.read.parquet(f"{tiny}/{table.name}.parquet").dtypes
            == Star(spark, tiny).read(table).dtypes
        )
