"""Tests that wide record and fact rows avoid whole-stage codegen and unnecessary scans and shuffles."""

import re
from contextlib import ExitStack

import pytest
from pyspark.sql import DataFrameWriter
from quaymart.jobs.repairs import reload_quarantined_rows
from quaymart.loading.batch import run_batch_load
from quaymart.loading.compaction import compact
from quaymart.loading.screening import ScreeningResult
from quaymart.loading.warehouse import Warehouse
from quaymart.model.star import FACT
from quaymart.operators import joins
from quaymart.session import CODEGEN_MAX_FIELDS_KEY, MAX_CODEGEN_FIELDS, wide_rows
from quaymart.sources.star import Star
from quaymart.storage.scratch import Scratch
from tests.builders import make_message, write_sheet, write_tables
from tests.comparing import collect_sorted_rows


@pytest.fixture
def fused(monkeypatch):
    """For each Parquet write of full records or facts, record whether whole-stage codegen would apply at that width."""
    codegen_flags = []
    original_parquet = DataFrameWriter.parquet

    def parquet_spy(writer, *args, **kwargs):
        df = writer._df
        if len(df.columns) >= len(FACT.columns):
            probe_df = df.sparkSession.range(1).selectExpr(
                *(f"id + {i}" for i in range(len(df.columns)))
            )
            codegen_flags.append(
                probe_df._jdf.queryExecution()
                .executedPlan()
                .nodeName()
                .startswith("WholeStageCodegen")
            )
        original_parquet(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", parquet_spy)
    return codegen_flags


def test_overlapping_contexts_restore_session_config(spark):
    session = spark.newSession()
    first_context = ExitStack()
    first_context.enter_context(wide_rows(session))
    with pytest.raises(ValueError, match="stopped"), wide_rows(session):
        first_context.close()
        assert session.conf.get(CODEGEN_MAX_FIELDS_KEY) == str(MAX_CODEGEN_FIELDS)
        raise ValueError("stopped")
    assert session.conf.get(CODEGEN_MAX_FIELDS_KEY, None) is None

    session.conf.set(CODEGEN_MAX_FIELDS_KEY, "100")
    with wide_rows(session):
        assert session.conf.get(CODEGEN_MAX_FIELDS_KEY) == "100"
    assert session.conf.get(CODEGEN_MAX_FIELDS_KEY, None) == "100"


def test_batch_load_skips_codegen_for_wide_rows(spark, tmp_path, fused):
    run_batch_load(
        spark,
        write_sheet(tmp_path / "in", {"call_key": 1}),
        str(tmp_path / "warehouse"),
    )
    assert set(fused) == {False}


def test_copy_and_compaction_skip_codegen_for_wide_rows(spark, tmp_path, fused):
    input_path = write_tables(
        tmp_path / "in", fact_port_operations=[{"fact_key": 1, "call_key": 5}]
    )
    location = str(tmp_path / "warehouse")
    compacted = compact(Warehouse.copy_of(Star(spark, input_path), location), location)
    assert collect_sorted_rows(compacted.facts, FACT.key, "call_key") == [(1, 5)]
    assert fused == [False, False]


def test_stream_loads_and_corrections_skip_codegen_for_wide_rows(
    spark, tmp_path, fused
):
    corrections = [{"correction_id": 1, **make_message(1, call_key=5)}]
    input_path = write_tables(
        tmp_path, operation_messages=[make_message(1)], message_corrections=corrections
    )
    assert collect_sorted_rows(
        reload_quarantined_rows(spark, input_path), "outcome", "call_key"
    ) == [("loaded", 5)]
    assert set(fused) == {False}


def count_shuffled_rows(plan, column: str) -> int:
    """Count the rows written by shuffles that include ``column`` in an executed plan."""
    shuffles_column = (
        plan.nodeName() == "Exchange" and column in plan.schema().fieldNames()
    )
    rows_written = (
        plan.metrics().apply("shuffleRecordsWritten").value() if shuffles_column else 0
    )
    return rows_written + sum(
        count_shuffled_rows(plan.children().apply(i), column)
        for i in range(plan.children().size())
    )


def test_rejected_records_are_found_without_shuffling_valid_records(
    spark, as_if_large, configure
):
    configure({"spark.sql.adaptive.enabled": "false"})
    ids_df = spark.range(5000)
    position_expr = "named_struct('file_no', id % 3, 'row_no', id) AS position"
    records_df = ids_df.selectExpr(
        position_expr,
        "id AS call_key",
        "IF(id % 100 = 0, 'loa:bad_type', '') AS faults",
    )
    with Scratch(spark) as scratch:
        screening = ScreeningResult(
            records_df, spark.range(7, 8).toDF("call_key"), scratch
        )
        rejected_df = screening.refused(
            scratch.save(ids_df.selectExpr(position_expr, "id AS cell"))
        )
        reasons = sorted((row.cell, row.reasons) for row in rejected_df.collect())
    assert reasons == sorted(
        [(7, "call_id_conflict"), *((i, "bad_type") for i in range(0, 5000, 100))]
    )
    assert (
        51
        <= count_shuffled_rows(rejected_df._jdf.queryExecution().executedPlan(), "cell")
        < 60
    )


@pytest.mark.parametrize(
    "words", [1, joins.SIEVE_WORDS], ids=["full sieve", "sparse sieve"]
)
def test_selective_join_matches_inner_join(spark, as_if_large, monkeypatch, words):
    monkeypatch.setattr(joins, "SIEVE_WORDS", words)
    large_df = spark.range(3000).selectExpr("int(nullif(id % 2000, 7)) AS key", "id")
    small_df = spark.range(-70, 2500, 7).selectExpr(
        "nullif(id, 14) AS key", "id AS label"
    )
    assert collect_sorted_rows(
        joins.selective_join(large_df, small_df, "key")
    ) == collect_sorted_rows(large_df.join(small_df, "key"))
