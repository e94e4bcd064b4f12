"""End-to-end CLI tests, from workbook ingestion to the dashboard tables."""

import pytest

from quaymart.cli import FULL_RELOAD_ENV_VAR, main
from quaymart.loading.warehouse import Warehouse
from quaymart.model.rejects import MALFORMED_LINES
from quaymart.storage.folders import Folder
from quaymart.streaming.filters import get_slow_operations_table
from tests.builders import make_record_workbook, write_sheet
from tests.comparing import collect_sorted_rows

SAMPLE_PORT_CALL = {
    "port_name": "Dunmere",
    "imo": "9000001",
    "arvl_dt": "2025-01-01 08:00",
    "operation_time": 4,
}


@pytest.fixture
def run(spark, capsys):
    def run_command(*args):
        main(list(map(str, args)), spark)
        return capsys.readouterr().out

    return run_command


def test_warehouse_workflow_end_to_end(spark, run, tmp_path):
    warehouse = tmp_path / "warehouse"
    topic = tmp_path / "topic"
    dashboard_dir = tmp_path / "boards"
    (tmp_path / "history.xlsx").write_bytes(
        make_record_workbook({**SAMPLE_PORT_CALL, "call_key": 1})
    )
    run("load", tmp_path / "history.xlsx", warehouse, "--format", "xlsx")

    slow_call = {**SAMPLE_PORT_CALL, "call_key": 2, "operation_time": 9}
    run("replay", write_sheet(tmp_path / "today", slow_call, slow_call), topic)
    run("drop-resends", topic, dashboard_dir)
    deduplicated_path = dashboard_dir / "unique_messages.parquet"
    run("watch", deduplicated_path, warehouse, dashboard_dir)
    assert collect_sorted_rows(
        get_slow_operations_table(Folder(spark, dashboard_dir)).read(),
        "call_key",
        "difference",
    ) == [(2, 5.0)]

    run("stream", deduplicated_path, warehouse, "--progress", tmp_path / "progress")
    run("compact", warehouse, warehouse)
    run("report", warehouse, "port_summary", "--output", tmp_path / "summary")
    summary_df = spark.read.parquet(str(tmp_path / "summary"))
    assert collect_sorted_rows(
        summary_df, "total_calls", "unique_vessels", "avg_total_operation_hours"
    ) == [(2, 1, 6.5)]
    assert "Wednesday" in run("sql", warehouse, "SELECT day_name FROM dim_date")

    run(
        "live",
        deduplicated_path,
        dashboard_dir,
        "--tables",
        "vessel_status",
        "feed_health",
    )
    assert "Dunmere" in run("board", dashboard_dir, "vessel_status")


def test_env_var_enables_full_reload(spark, run, tiny, tmp_path, monkeypatch):
    run("compact", tiny, tmp_path / "warehouse")
    (tmp_path / "export.json").write_text('{"row_no": 1, "call_key": 7}\nnot a record')
    monkeypatch.setenv(FULL_RELOAD_ENV_VAR, "Yes")
    run("load", tmp_path / "export.json", tmp_path / "warehouse", "--format", "json")
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    assert collect_sorted_rows(warehouse.facts, "call_key") == [(7,)]
    assert collect_sorted_rows(warehouse.read(MALFORMED_LINES), "line") == [
        ("not a record",)
    ]
