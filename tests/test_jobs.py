"""Tests comparing each table-writing job with its SQL definition, plus invariants for columns the SQL omits."""

import json

import pytest

from quaymart.catalog import STANDARD_REPORTS
from quaymart.definitions import load_sql_definition
from quaymart.jobs import (
    batch_loads,
    dimensions,
    exchange,
    maintenance,
    marts,
    stream_loads,
)
from quaymart.loading.warehouse import Warehouse
from quaymart.model.record import MESSAGE_FIELDS
from quaymart.model.rejects import DEAD_LETTERS, QUARANTINE
from quaymart.model.star import FACT
from quaymart.operators.cleaning import validate
from quaymart.plans.warehouse_audits import referential_audit
from quaymart.sources.messages import validate_messages
from quaymart.sources.sheet import read_raw_sheet
from quaymart.sources.star import Star
from quaymart.storage.folders import Folder
from quaymart.storage.scratch import Scratch
from quaymart.storage.tables import read_table
from tests.comparing import assert_matches_definition, collect_sorted_rows, run_sql

LOAD_JOBS = (
    batch_loads.batch_warehouse_load,
    batch_loads.batch_incremental_load,
    stream_loads.stream_warehouse_load,
    dimensions.sheet_quarantine,
    dimensions.extend_surrogate_keys,
    maintenance.remove_duplicate_facts,
    marts.incremental_mart_refresh,
)

# Surrogate key column by job, preceded by the column that scopes its uniqueness, if any.
SURROGATE_KEYS_BY_JOB = {
    batch_loads.batch_warehouse_load: ("fact_key",),
    stream_loads.stream_warehouse_load: ("fact_key",),
    stream_loads.stream_dimension_upsert: ("dimension", "member_key"),
    dimensions.build_vessel_dimension: ("vessel_key",),
    dimensions.build_berth_dimension: ("berth_key",),
    dimensions.build_flat_dimensions: ("dimension", "member_key"),
}


def assert_job_output_matches_expected(spark, job, location):
    result_df = job(spark, location)
    assert_matches_definition(result_df, job.__name__, location)
    if job in SURROGATE_KEYS_BY_JOB:
        keys = collect_sorted_rows(result_df, *SURROGATE_KEYS_BY_JOB[job])
        assert len({key for key in keys if None not in key}) == len(keys)


@pytest.mark.parametrize("job", LOAD_JOBS)
def test_load_on_sample_data(spark, sample, job):
    assert_job_output_matches_expected(spark, job, sample)


@pytest.mark.parametrize("job", LOAD_JOBS)
def test_load_on_edge_cases_using_large_table_code_paths(
    spark, odd, as_if_large, configure, job
):
    configure({"spark.sql.session.timeZone": "America/New_York"})
    assert_job_output_matches_expected(spark, job, odd)


@pytest.mark.parametrize("job", LOAD_JOBS)
def test_load_on_empty_tables(spark, empty, job):
    assert_job_output_matches_expected(spark, job, empty)


def test_concurrent_loads_cause_no_duplicates_or_data_loss(spark, odd, tmp_path):
    audit_df = stream_loads.concurrent_batch_and_stream_load(spark, odd, str(tmp_path))
    assert set(collect_sorted_rows(audit_df, "clashing_keys", "doubled_members")) == {
        (0, 0)
    }
    assert set(
        collect_sorted_rows(referential_audit(spark, str(tmp_path)), "orphan_rows")
    ) == {(0,)}
    warehouse = Warehouse(spark, str(tmp_path))
    rejected_count = sum(
        warehouse.read(name).count() for name in (QUARANTINE, DEAD_LETTERS)
    )
    input_count_query = "SELECT count(DISTINCT msg_offset) + (SELECT count(*) FROM operation_sheet) FROM operation_messages"
    assert [(warehouse.facts.count() + rejected_count,)] == run_sql(
        input_count_query, odd
    )[1]


def test_republishing_overwrites_all_marts_and_keeps_empty_ones(
    spark, tiny, empty, tmp_path
):
    for location in (tiny, empty):
        counts = dict(
            collect_sorted_rows(marts.publish_marts(spark, location, str(tmp_path)))
        )
        names = [report.__name__ for report in STANDARD_REPORTS]
        assert counts == {
            name: len(run_sql(load_sql_definition(name), location)[1]) for name in names
        }
        assert_matches_definition(
            marts.read_mart(spark, str(tmp_path), "port_summary"),
            "port_summary",
            location,
        )
        assert (
            spark.sql("SELECT * FROM fact_port_operations").count()
            == counts["operation_details"]
        )


def test_fact_deduplication_is_idempotent(spark, odd, tmp_path):
    removed_count = maintenance.remove_duplicate_facts(
        spark, odd, str(tmp_path)
    ).count()
    deduplicated_df = read_table(Folder(spark, tmp_path).table(FACT.name))
    assert (
        removed_count > 0
        and deduplicated_df.count() + removed_count == Star(spark, odd).facts.count()
    )
    with Scratch(spark) as scratch:
        assert maintenance.find_duplicate_facts(deduplicated_df, scratch).isEmpty()


def test_published_messages_decode_to_cleaned_sheet_values(spark, odd):
    published_df = exchange.publish_operation_events(spark, odd)
    for (payload,) in collect_sorted_rows(published_df, "payload"):
        assert "\n" not in payload and list(json.loads(payload)) == [
            field.source for field in MESSAGE_FIELDS
        ]
    columns = ["row_no", *(field.name for field in MESSAGE_FIELDS)]
    decoded_df = validate_messages(published_df.select("row_no", "payload"))
    assert collect_sorted_rows(decoded_df, *columns) == collect_sorted_rows(
        validate(read_raw_sheet(spark, odd)), *columns
    )
