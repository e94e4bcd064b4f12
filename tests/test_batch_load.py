"""Tests for batch load fault tolerance, idempotency and file ingestion."""

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from quaymart.definitions import load_sql_definition
from quaymart.jobs.batch_loads import batch_warehouse_load, workbook_warehouse_load
from quaymart.jobs.dimensions import build_call_dimension
from quaymart.jobs.marts import read_facts_for_affected_months
from quaymart.loading import members as member_loading
from quaymart.loading.batch import LoadMode, RawBatch, run_batch_load
from quaymart.loading.facts import with_natural_keys
from quaymart.loading.increment import Increment, load_increment
from quaymart.loading.staging import SERIAL, stage_records
from quaymart.loading.warehouse import Warehouse
from quaymart.model.rejects import QUARANTINE
from quaymart.model.star import CALL, DIMENSIONS, FACT, PORT, TABLES
from quaymart.plans.warehouse_audits import warehouse_row_counts
from quaymart.sources.sheet import read_raw_sheet, get_sheet_path
from quaymart.sources.star import Star
from quaymart.storage.scratch import Scratch, materialize
from tests.builders import make_record_workbook, write_sheet, write_tables
from tests.comparing import assert_matches_definition, collect_sorted_rows, run_sql
from tests.odd_tables import generate_edge_case_tables

RECORDS = (
    {
        "call_key": 1,
        "call_id": "A",
        "imo": "9000001",
        "shipowner_id": "O1",
        "port_name": "Dunmere",
        "berthid": "B1",
    },
    {"call_key": 2, "call_id": "A", "imo": "9000002"},
    {"call_key": 3, "imo": "9000003", "loa": "12 approx"},
    {
        "call_key": 0,
        "imo": "9000001.0",
        "shipowner_id": "O2",
        "arvl_dt": "2024-12-31 23:00",
    },
)


@pytest.fixture
def sheet(tmp_path):
    return write_sheet(tmp_path / "in", *RECORDS)


@pytest.fixture
def location(tmp_path):
    return str(tmp_path / "warehouse")


def test_load_reports_row_counts_and_rerun_is_noop(spark, sheet, location, tmp_path):
    report = run_batch_load(spark, sheet, location)
    assert (report.outcome, report.rows_read, report.rows_refused) == ("loaded", 4, 2)
    assert report.rows_written == dict(
        collect_sorted_rows(warehouse_row_counts(spark, location))
    )
    quarantine_df = Warehouse(spark, location).read(QUARANTINE)
    assert collect_sorted_rows(quarantine_df, "row_no", "loa", "reasons") == [
        (2, None, "call_id_conflict"),
        (3, "12 approx", "bad_type"),
    ]

    mtimes_before = {path: path.stat().st_mtime_ns for path in tmp_path.rglob("*")}
    assert (
        run_batch_load(spark, str(tmp_path / "not even there"), location).outcome
        == "skipped"
    )
    assert {
        path: path.stat().st_mtime_ns for path in tmp_path.rglob("*")
    } == mtimes_before


def test_each_dimension_build_appends_to_quarantine(spark, location, tmp_path):
    for rows in (RECORDS[:2], [{"call_key": 9, "call_id": "A"}]):
        write_sheet(tmp_path / "in", *rows)
        assert collect_sorted_rows(
            build_call_dimension(spark, str(tmp_path / "in"), location), "call_key"
        ) == [(1,)]
    assert collect_sorted_rows(Star(spark, location).read(QUARANTINE), "call_key") == [
        ("2",),
        ("9",),
    ]


def test_large_load_reads_only_candidates_during_dimension_updates(
    spark, sheet, location, as_if_large, monkeypatch
):
    column_counts = []

    def spy_on(name, df_arg_index):
        original = getattr(member_loading, name)

        def spy(*args):
            column_counts.extend(
                len(spark.read.parquet(file).columns)
                for file in args[df_arg_index].inputFiles()
            )
            return original(*args)

        monkeypatch.setattr(member_loading, name, spy)

    spy_on("settle", 0)
    spy_on("_add", 1)
    run_batch_load(spark, sheet, location)
    assert len(column_counts) >= len(DIMENSIONS) and max(column_counts) < 10


def test_reading_non_adjacent_months_prunes_other_partitions(spark, location, tmp_path):
    rows = (
        {"call_key": year, "arvl_dt": f"{year}-05-05"} for year in range(2020, 2025)
    )
    run_batch_load(
        spark, write_sheet(tmp_path / "in", *rows, {"call_key": 0}), location
    )
    for file in (tmp_path / "warehouse").glob("*/fact*/*/*/*.parquet"):
        if file.parent.name not in ("arrival_month=202005", "arrival_month=202405"):
            file.write_bytes(b"deliberately corrupted for the test")
    months_df = spark.sql("VALUES (2020, 5), (2024, 5) AS months (year, month)")
    assert collect_sorted_rows(
        read_facts_for_affected_months(months_df, Star(spark, location)), "call_key"
    ) == [(2020,), (2024,)]
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        Star(spark, location).facts.collect()


def test_load_recovers_from_task_failures(spark, odd, location):
    @F.udf("boolean")
    def fail_on_first_attempt(row_no):
        if row_no % 50 == 0 and TaskContext.get().attemptNumber() == 0:
            raise OSError("made-up loss of an executor")
        return True

    sheet_df = materialize(read_raw_sheet(spark, odd).repartition(4))
    batch = RawBatch(sheet_df.filter(fail_on_first_attempt("row_no")))
    warehouse = Warehouse.open(spark, location)
    with Scratch(spark) as scratch:
        report = load_increment(
            warehouse,
            Increment("only", batch.checked(), {QUARANTINE: batch.positioned}),
            scratch,
        )
    assert (
        report.rows_read
        == report.rows_refused + report.rows_written[FACT.name]
        == sheet_df.count()
    )
    assert_matches_definition(
        with_natural_keys(warehouse.facts, warehouse), "batch_warehouse_load", odd
    )
    assert_matches_definition(warehouse.read(QUARANTINE), "sheet_quarantine", odd)


def test_loads_of_different_formats_share_one_quarantine(
    spark, tiny, location, tmp_path
):
    export_dir = tmp_path / "exports"
    export_dir.mkdir()
    (export_dir / "north.json").write_text(
        '{"row_no": 1, "call_key": -1, "operation_time": "long"}'
    )
    (export_dir / "south.json").write_text('{"row_no": 1, "call_key": -2}')
    first_report = run_batch_load(
        spark, get_sheet_path(spark, tiny), location, tables=[CALL]
    )
    assert run_batch_load(
        spark, str(export_dir), location, LoadMode.APPEND, "json", [CALL]
    ).rows_written == {CALL.name: 1}
    quarantined = collect_sorted_rows(
        Star(spark, location).read(QUARANTINE), "file_id", "operation_time"
    )
    assert len(quarantined) == first_report.rows_refused + 1 and quarantined[0] == (
        f"file:{export_dir}/north.json",
        "long",
    )


def test_failed_full_reload_preserves_existing_warehouse(spark, tiny, location):
    count_before = (
        Warehouse.copy_of(Star(spark, tiny), location, [PORT]).read(PORT).count()
    )
    with pytest.raises(ValueError, match="lacks the columns"):
        run_batch_load(
            spark, f"{tiny}/dim_port.parquet", location, LoadMode.FULL_RELOAD
        )
    assert Star(spark, location).read(PORT).count() == count_before > 0


def test_load_rejects_plain_tables_as_target(spark, sheet, tmp_path):
    with pytest.raises(ValueError, match="plain tables"):
        run_batch_load(spark, sheet, str(tmp_path / "in"), LoadMode.APPEND)


def test_parses_full_reload_flag():
    assert {LoadMode.from_switch(text) for text in ("true", "TRUE", "1", "Yes")} == {
        LoadMode.FULL_RELOAD
    }
    assert {LoadMode.from_switch(text) for text in (None, "", "0", "false", "on")} == {
        LoadMode.INITIAL
    }


def test_false_full_reload_flag_leaves_warehouse_unchanged(
    spark, tiny, sheet, location, tmp_path
):
    count_before = Warehouse.copy_of(Star(spark, tiny), location, [FACT]).facts.count()
    assert (
        batch_warehouse_load(
            spark, str(tmp_path / "in"), location, full_reload="false"
        ).count()
        == count_before
    )


def test_serials_are_unique_and_nearly_contiguous_across_partitions(spark):
    with Scratch(spark) as scratch:
        staged = stage_records(spark.range(1003, numPartitions=20), scratch)
        serials = {
            serial
            for (serial,) in collect_sorted_rows(staged.numbered_from(500), SERIAL)
        }
    assert len(serials) == staged.count == 1003
    assert (
        serials <= set(range(500, 500 + staged.serials)) and staged.serials < 1003 + 20
    )


def test_workbook_load_counts_match_equivalent_sheet_load(spark, tmp_path):
    rows = sorted(
        generate_edge_case_tables()["operation_sheet"], key=lambda row: row["row_no"]
    )
    uploads = [
        *(
            make_record_workbook(*rows[start : start + 90])
            for start in range(0, len(rows), 90)
        ),
        b"no workbook",
    ]
    files = [
        {"file_id": i, "file_name": "upload.xlsx", "file_bytes": upload}
        for i, upload in enumerate(uploads)
    ]
    input_dir = write_tables(tmp_path, operation_sheet=rows, workbook_files=files[::-1])
    expected = {
        table: rows_after
        for table, _, rows_after in run_sql(
            load_sql_definition("batch_full_reload"), input_dir
        )[1]
    }
    expected |= {
        "files_refused": 1,
        "rows_read": len(rows),
        "rows_quarantined": len(rows) - expected[FACT.name],
    }
    assert (
        dict(collect_sorted_rows(workbook_warehouse_load(spark, input_dir))) == expected
    )


def test_every_sample_workbook_row_is_loaded_or_quarantined(spark, sample):
    counts = dict(collect_sorted_rows(workbook_warehouse_load(spark, sample)))
    assert counts["rows_read"] == counts[FACT.name] + counts["rows_quarantined"]
    assert counts[FACT.name] > 0.9 * counts["rows_read"] and all(
        counts[table.name] for table in TABLES
    )
