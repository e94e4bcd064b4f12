"""Tests for message, flat file and workbook sources. All input is synthetic, much of it deliberately corrupted."""

import csv
import gzip
import json
from datetime import datetime

from quaymart.model.record import FIELDS
from quaymart.operators.cleaning import fault_reasons
from quaymart.operators.rows import create_literal_df
from quaymart.sources.flat_files import read_csv, read_json_lines, read_sheet_csv
from quaymart.sources.messages import (
    MESSAGE_SCHEMA,
    KafkaTopic,
    validate_messages,
    from_kafka,
)
from quaymart.sources.workbooks import unpack_workbooks
from quaymart.sources.xlsx import first_tab_rows
from quaymart.storage.scratch import Scratch
from tests.builders import make_record_workbook, make_workbook
from tests.comparing import collect_sorted_rows

EDGE_CASE_STRINGS = [
    " spaces ",
    'quote " and, comma',
    "back\\slash\\",
    "two\nlines",
    "cr\r\nlf",
    "Ål😀",
    "#hash",
    "\\N",
]


def decode_payloads(spark, payloads, *columns):
    messages_df = create_literal_df(
        spark, list(enumerate(payloads)), "at int, payload string"
    )
    return [
        row[1:]
        for row in collect_sorted_rows(
            validate_messages(messages_df).select("at", fault_reasons(), *columns)
        )
    ]


def test_payload_must_be_single_json_object(spark):
    valid = '{"Call_Key": 1}'
    payloads = [
        None,
        "",
        " ",
        "null",
        "7",
        '"text"',
        "[]",
        f"[{valid}]",
        valid[:-1],
        valid + "x",
        valid + valid,
    ]
    payloads += [
        f"{valid},{valid}",
        valid + ",",
        "{'Call_Key': 1}",
        '{"Call_Key": 1,}',
        '{"Call_Key": Infinity}',
    ]
    payloads += [
        valid + ",null]} junk",
        valid + "]}",
        valid + '],"items":[' + valid,
        valid + ",{}]}",
    ]
    assert decode_payloads(spark, payloads, "call_key") == [
        ("corrupt_json", None)
    ] * len(payloads)


def test_json_values_are_parsed_from_their_text(spark):
    cases = {
        "{}": ("null_call_key", None, None),
        '{"call_key": 1}': ("null_call_key", None, None),
        ' {"Call_Key": "12", "IMO": 9123456, "other": {"IMO": "x"}} ': (
            "",
            12,
            "9123456",
        ),
        '{"Call_Key": 1.9, "IMO": 12345678.0}': ("", 1, "12345678"),
        '{"Call_Key": 0, "LOA": NaN, "IMO": "a: NaN, \\"b\\""}': ("", 0, 'a: NaN, "b"'),
        '{"Call_Key": 1, "Gate_Moves": [1]}': ("bad_type", 1, None),
        '{"Call_Key": true}': ("bad_type", None, None),
    }
    assert decode_payloads(spark, cases, "call_key", "imo") == list(cases.values())


def test_unquoted_and_quoted_numbers_parse_identically(spark):
    numbers = [
        "9007199254740993.0",
        "1e400",
        "-1E400",
        "12.50",
        "1.00499999999999999999",
        "1e2",
        "0.00001",
        "-0",
        "7",
    ]
    entries = [
        (key, number)
        for key in ("Call_Key", "LOA", "BerthID", "Gate_Moves")
        for number in numbers
    ]
    unquoted, quoted = (
        decode_payloads(
            spark,
            [template % entry for entry in entries],
            "call_key",
            "loa",
            "berth_id",
            "gate_moves",
        )
        for template in ('{"%s": %s}', '{"%s": "%s"}')
    )
    assert unquoted == quoted
    assert (
        unquoted[0][1] == 9007199254740993
        and [row[3] for row in unquoted[18:27]] == numbers
    )


def test_large_payload_with_unquoted_nan_is_fully_parsed(spark):
    payload = json.dumps(
        {
            "note": '\\"' * 100_000,
            "list": [1] * 100_000,
            "LOA": float("nan"),
            "Call_Key": 5,
        }
    )
    assert decode_payloads(spark, [payload], "call_key") == [("", 5)]


def test_kafka_records_get_unique_offsets_across_partitions(spark):
    kafka_df = spark.sql(
        "SELECT *, TIMESTAMP '2025-01-01' AS timestamp "
        "FROM VALUES (0, 5L, X'7B7D'), (1, 5L, X'FF'), (0, 6L, NULL) AS records (partition, offset, value)"
    )
    messages_df = from_kafka(kafka_df)
    assert messages_df.dtypes == spark.createDataFrame([], MESSAGE_SCHEMA).dtypes
    assert [row[1:] for row in collect_sorted_rows(messages_df)] == [
        (datetime(2025, 1, 1), text) for text in ("{}", "�", None)
    ]
    assert messages_df.select("msg_offset").distinct().count() == 3
    assert (
        KafkaTopic("broker.invalid:9092", "calls").source_options("latest", 8)[
            "startingOffsets"
        ]
        == "latest"
    )


def test_csv_preserves_special_characters_and_separates_malformed_lines(
    spark, tmp_path
):
    with open(tmp_path / "export.csv", "w", encoding="utf-8", newline="") as file:
        writer = csv.DictWriter(
            file, ["row_no", *(field.column for field in FIELDS)], lineterminator="\n"
        )
        writer.writeheader()
        writer.writerows(
            {"row_no": i, "vesselname": text, "loa": "long"}
            for i, text in enumerate(EDGE_CASE_STRINGS)
        )
        file.write("not,a,record\n")
    with Scratch(spark) as scratch:
        rows_df, malformed_df, _ = read_sheet_csv(spark, str(tmp_path), scratch)
        assert collect_sorted_rows(rows_df, "row_no", "vesselname") == list(
            enumerate(EDGE_CASE_STRINGS)
        )
        assert collect_sorted_rows(malformed_df, "line") == [("not,a,record",)]


def test_csv_maps_columns_by_header_and_rejects_only_files_with_missing_columns(
    spark, tmp_path
):
    columns = [field.source for field in FIELDS]
    exports = {
        "b [2024].csv": (columns[::-1], EDGE_CASE_STRINGS, "\n"),
        "a.csv": (["Remarks, any", *columns], ["first"], "\r\n"),
        "c.csv": (
            [name.lower() if name == "IMO" else name for name in columns],
            ["lost"],
            "\n",
        ),
        "d.csv": (columns, [], "\n"),
    }
    for file_name, (header, vessels, line_terminator) in exports.items():
        with open(tmp_path / file_name, "w", encoding="utf-8-sig", newline="") as file:
            writer = csv.DictWriter(file, header, lineterminator=line_terminator)
            writer.writeheader()
            writer.writerows(
                {"VesselName": vessel, "Call_Key": 5} for vessel in vessels
            )
    (tmp_path / "e empty.csv").touch()
    with Scratch(spark) as scratch:
        rows_df, malformed_df, rejected_df = read_csv(spark, str(tmp_path), scratch)
        expected_rows = [
            (0, 1, "first", "5"),
            *((1, i, text, "5") for i, text in enumerate(EDGE_CASE_STRINGS, 1)),
        ]
        assert (
            collect_sorted_rows(rows_df, "file_no", "row_no", "vesselname", "call_key")
            == expected_rows
            and malformed_df.isEmpty()
        )
        reasons = [
            ("c.csv", "missing_columns: IMO"),
            ("e empty.csv", f"missing_columns: {', '.join(columns)}"),
        ]
        assert collect_sorted_rows(rejected_df, "file_name", "reason") == reasons
        assert read_csv(spark, str(tmp_path / "c.csv"), scratch).rows.isEmpty()


def test_csv_header_is_validated_without_reading_entire_file(spark, tmp_path):
    columns = [field.source for field in FIELDS]
    valid_csv = f"\ufeff{','.join(columns)}\n7{',' * (len(columns) - 1)}\n"
    missing_column_csv = "\n\r\n" + "\n".join(
        [",".join(columns[1:]), *map(str, range(200_000))]
    )
    (tmp_path / "100% whole.csv.gz").write_bytes(gzip.compress(valid_csv.encode()))
    # Deliberately truncate the file so that reading it to the end fails.
    (tmp_path / "cut.csv.gz").write_bytes(
        gzip.compress(missing_column_csv.encode())[:-1000]
    )
    with Scratch(spark) as scratch:
        rows_df, _, rejected_df = read_csv(spark, str(tmp_path), scratch)
        assert collect_sorted_rows(rows_df, "row_no", "call_key") == [(1, "7")]
        assert collect_sorted_rows(rejected_df, "file_name", "reason") == [
            ("cut.csv.gz", "missing_columns: Call_Key")
        ]


def test_json_lines_preserves_special_characters_and_separates_malformed_lines(
    spark, tmp_path
):
    lines = [
        json.dumps({"row_no": i, "vesselname": text, "loa": "long"})
        for i, text in enumerate(EDGE_CASE_STRINGS)
    ]
    (tmp_path / "export.json").write_text("\n".join([*lines, "", "not,a,record", "{}"]))
    with Scratch(spark) as scratch:
        rows_df, malformed_df = read_json_lines(spark, str(tmp_path), scratch)
        assert collect_sorted_rows(rows_df, "row_no", "vesselname") == list(
            enumerate(EDGE_CASE_STRINGS)
        )
        assert collect_sorted_rows(malformed_df, "line") == [("not,a,record",), ("{}",)]


def test_parses_all_workbook_cell_types():
    content = make_workbook(
        '<row r="2"><c r="A2" t="s"><v>1</v></c><c r="C2" t="b"><v>1</v></c><c t="e"><v>#N/A</v></c></row>'
        '<row r="3"><c r="A3" s="1"/><c r="B3" t="s"><v>0</v></c></row>'
        '<row r="9"><c s="1"><v>45657.999999</v></c><c s="2"><v>45292.5</v></c><c s="3"><v>2.5</v></c>'
        '<c r="AA9"><v>1.0049999999999999</v></c><c t="str"><f>A1</f><v> x </v></c></row>',
        strings="<si><t/></si><si><r><t>Sea </t></r><r><t>Tern</t></r><rPh><t>hint</t></rPh></si>",
        styles=(
            '<numFmts><numFmt numFmtId="164" formatCode="yyyy-mm-dd"/>'
            '<numFmt numFmtId="165" formatCode="[Red]0.0 &quot;days&quot;"/></numFmts>'
            '<cellXfs><xf numFmtId="0"/><xf numFmtId="22"/><xf numFmtId="164"/><xf numFmtId="165"/></cellXfs>'
        ),
    )
    assert dict(first_tab_rows(content)) == {
        2: {1: "Sea Tern", 3: "true", 4: "NaN"},
        9: {
            1: "2025-01-01 00:00:00",
            2: "2024-01-01 12:00:00",
            3: "2.5",
            27: "1.005",
            28: " x ",
        },
    }


def test_workbook_escapes_are_decoded_once():
    shared_strings = "<si><t>a_x000D_b _x005F_x000D_ _xD83D__xDE00_ _x12_</t></si>"
    content = make_workbook(
        '<row><c t="s"><v>0</v></c><c t="str"><v>_x0009_</v></c></row>',
        strings=shared_strings,
    )
    assert dict(first_tab_rows(content)) == {1: {1: "a\rb _x000D_ 😀 _x12_", 2: "\t"}}


def test_workbook_supports_1904_date_system():
    styles = '<cellXfs><xf numFmtId="14"/></cellXfs>'
    settings = '<workbookPr date1904="1"/>'
    content = make_workbook(
        "<row><c><v>1</v></c></row>", styles=styles, settings=settings
    )
    assert dict(first_tab_rows(content)) == {1: {1: "1904-01-02 00:00:00"}}


def test_workbooks_are_fully_parsed_or_fully_rejected(spark):
    records = [
        {field.column: f"{field.column} <{i}> ø" for field in FIELDS} for i in range(3)
    ]
    uploads = [
        make_record_workbook(records[0], {}, records[1]),
        make_record_workbook(records[2], fields=FIELDS[::-1]),
        make_record_workbook(),
        make_record_workbook(*records, fields=FIELDS[1:]),
        make_record_workbook(*records)[:-40],
        make_record_workbook(*records * 100, ending="<row>"),
        make_workbook(""),
        b"",
    ]
    schema = "file_id bigint, file_name string, file_bytes binary"
    files_df = create_literal_df(
        spark,
        [(i, "upload.xlsx", content) for i, content in enumerate(uploads)],
        schema,
    )
    with Scratch(spark) as scratch:
        rows_df, rejected_df = unpack_workbooks(files_df, scratch)
        assert collect_sorted_rows(rows_df, "file_id", "row_no") == [
            (0, 2),
            (0, 4),
            (1, 2),
        ]
        assert collect_sorted_rows(rows_df, *records[0]) == [
            tuple(record.values()) for record in records
        ]
        reasons = {
            i: reason.partition(":")[0]
            for i, reason in collect_sorted_rows(rejected_df, "file_id", "reason")
        }
    assert reasons == {
        3: "missing_columns",
        4: "unreadable",
        5: "unreadable",
        6: "missing_columns",
        7: "unreadable",
    }
