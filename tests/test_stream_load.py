"""Tests for the streaming job's guarantees across micro-batches, restarts and compactions."""

import pytest

from quaymart.jobs.stream_loads import batch_then_stream_report
from quaymart.loading.batch import LoadMode, run_batch_load
from quaymart.loading.compaction import compact
from quaymart.plans.warehouse_audits import uniqueness_audit
from quaymart.sources.star import Star
from tests.builders import make_message, write_tables


@pytest.fixture
def location(tmp_path):
    return str(tmp_path / "warehouse")


def test_stream_progress_survives_compaction_and_resets_on_full_reload(
    spark, tmp_path, location
):
    input_path = write_tables(
        tmp_path / "in",
        operation_sheet=[{"row_no": 1, "call_key": "1", "port_name": "Dunmere"}],
        operation_messages=[
            make_message(offset, call_key=offset, port_name="Dunmere")
            for offset in (2, 3)
        ],
    )

    def load_and_count_facts():
        return batch_then_stream_report(spark, input_path, location).first().fact_rows

    assert load_and_count_facts() == 3
    compact(compact(Star(spark, location), location), location)
    assert load_and_count_facts() == 3
    run_batch_load(
        spark, f"{input_path}/operation_sheet.parquet", location, LoadMode.FULL_RELOAD
    )
    assert (Star(spark, location).facts.count(), load_and_count_facts()) == (1, 3)
