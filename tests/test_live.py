"""Tests that live tables and filters give correct final results regardless of micro-batch boundaries and restarts."""

from functools import partial
from shutil import copytree, ignore_patterns

import pytest

from quaymart.definitions import load_sql_definition
from quaymart.operators.rows import create_literal_df
from quaymart.sources.messages import MESSAGE_SCHEMA, FolderTopic
from quaymart.storage.folders import Folder
from quaymart.storage.scratch import Scratch
from quaymart.storage.tables import UpsertTable
from quaymart.streaming import filters, live
from quaymart.streaming.feed import Feed
from quaymart.streaming.ledger import OffsetLedger
from tests.builders import NOON, publish_messages, make_message, write_tables
from tests.comparing import assert_matches_definition, collect_sorted_rows, run_sql
from tests.odd_tables import generate_edge_case_tables

parametrize_streaming_jobs = pytest.mark.parametrize(
    "job",
    [
        live.stream_progress_counts,
        live.live_window_kpis,
        live.live_delay_alerts,
        live.live_vessel_status,
        live.live_call_sessions,
        filters.stream_drop_resends,
        filters.live_vs_history,
    ],
)


@pytest.fixture
def run_after(spark, tmp_path):
    """Return a function that publishes more messages and restarts a job from its checkpoint."""

    def publish_and_run(job, messages):
        publish_messages(tmp_path / "in" / "operation_messages.parquet", messages)
        return job(spark, str(tmp_path / "in"), str(tmp_path / "out"))

    return publish_and_run


@parametrize_streaming_jobs
def test_job_on_sample_data(spark, sample, job):
    assert_matches_definition(job(spark, sample), job.__name__, sample)


@parametrize_streaming_jobs
def test_job_on_empty_feed(spark, empty, job):
    assert_matches_definition(job(spark, empty), job.__name__, empty)


@parametrize_streaming_jobs
def test_job_on_edge_case_messages_with_two_restarts(
    odd, tmp_path, run_after, as_if_large, configure, job
):
    configure({"spark.sql.session.timeZone": "America/New_York"})
    copytree(odd, tmp_path / "in", ignore=ignore_patterns("operation_messages*"))
    messages = generate_edge_case_tables()["operation_messages"]
    for batch in (messages[:90], messages[90:200], messages[200:]):
        result_df = run_after(job, batch)
    assert_matches_definition(result_df, job.__name__, odd)


def test_on_time_calls_clear_delay_alert(run_after):
    delayed_calls = [
        make_message(offset, port_name="Dunmere", status="delayed")
        for offset in range(5)
    ]
    assert run_after(live.live_delay_alerts, delayed_calls).count() == 6
    assert run_after(
        live.live_delay_alerts,
        [make_message(9 + i, port_name="Dunmere") for i in range(6)],
    ).isEmpty()


def test_late_message_merges_two_sessions(run_after):
    separate_df = run_after(
        live.live_call_sessions,
        [make_message(1, 0, call_key=7), make_message(2, 60, call_key=7)],
    )
    assert collect_sorted_rows(separate_df, "messages") == [(1,), (1,)]
    merged_df = run_after(live.live_call_sessions, [make_message(3, 30, call_key=7)])
    assert collect_sorted_rows(merged_df, "session_start", "messages") == [(NOON, 3)]


def test_replayed_micro_batch_is_counted_once(run_after, monkeypatch):
    original_upsert = UpsertTable.upsert

    def upsert_and_crash(table, rows, revision):
        original_upsert(table, rows, revision)
        raise OSError("made-up crash")

    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="made-up crash"
    ):
        patch.setattr(UpsertTable, "upsert", upsert_and_crash)
        run_after(live.stream_progress_counts, [make_message(1)])
    counts_df = run_after(
        live.stream_progress_counts, [make_message(1), make_message(2)]
    )
    assert collect_sorted_rows(counts_df, "deliveries", "messages") == [(3, 2)]


def test_duplicate_burst_is_read_once_without_streaming_state(spark, tmp_path):
    publish_messages(
        tmp_path / "topic",
        [make_message(1, call_key=1, port_name="Dunmere", arvl_dt="2020-01-01")] * 5000,
    )
    query = live.WINDOW_KPIS.start(
        Feed(FolderTopic(str(tmp_path / "topic"))), Folder(spark, tmp_path)
    )
    query.awaitTermination()
    assert (query.lastProgress.numInputRows, query.lastProgress.stateOperators) == (
        5000,
        [],
    )
    assert collect_sorted_rows(
        live.WINDOW_KPIS.read(Folder(spark, tmp_path)), "messages", "calls"
    ) == [(1, 1)]


def test_ledger_accepts_late_offsets_once_and_prunes_history_reads(spark, tmp_path):
    def record_batch(batch_id, *offsets):
        deliveries_df = create_literal_df(
            spark, [(offset, NOON, None) for offset in offsets], MESSAGE_SCHEMA
        )
        with Scratch(spark) as scratch:
            new_df = (
                OffsetLedger(Folder(spark, tmp_path))
                .enter(deliveries_df, batch_id, scratch)
                .new
            )
            scanned_dirs = {
                file.split("/")[-2]
                for file in new_df.inputFiles()
                if tmp_path.name in file
            }
            return [
                offset for (offset,) in collect_sorted_rows(new_df, "msg_offset")
            ], len(scanned_dirs)

    assert record_batch(0, 10, 12, 12) == ([10, 12], 0)
    assert record_batch(1) == ([], 0)
    assert record_batch(2, 20, 21) == ([20, 21], 0)
    assert record_batch(3, 21, 30) == ([30], 1)
    assert record_batch(4, -5, 10, 11) == record_batch(4, -5, 10, 11) == ([-5, 11], 3)
    assert record_batch(5, 11, 30, 31) == ([31], 4)


def test_payload_deduplication_does_not_read_previous_output(spark, tmp_path):
    feed = Feed(FolderTopic(str(tmp_path / "topic")))
    output = Folder(spark, tmp_path / "out")
    publish_messages(
        tmp_path / "topic", [make_message(2, call_key=1), make_message(1, call_key=1)]
    )
    filters.start_payload_deduplication(feed, output).awaitTermination()
    for file in (tmp_path / "out/unique_messages.parquet").rglob("*.parquet"):
        file.write_bytes(b"deliberately corrupted for the test")
    publish_messages(
        tmp_path / "topic",
        [
            make_message(1, call_key=1),
            make_message(3, call_key=1),
            make_message(4, call_key=2),
        ],
    )
    filters.start_payload_deduplication(feed, output).awaitTermination()
    output_table = filters.get_unique_messages_table(output)
    assert collect_sorted_rows(
        output_table.read(output_table.parts()[-1]), "msg_offset"
    ) == [(4,)]


@pytest.mark.parametrize(
    "table", [live.WINDOW_KPIS, live.CALL_SESSIONS], ids=lambda table: table.name
)
def test_aggregates_are_correct_after_compaction(spark, tmp_path, monkeypatch, table):
    monkeypatch.setattr(live, "UpsertTable", partial(UpsertTable, max_parts=2))
    payload = {
        "call_key": 1,
        "port_name": "Dunmere",
        "arvl_dt": "2020-01-01",
        "operation_time": 2,
        "operating_time": 0.5,
    }
    for offset in range(4):
        publish_messages(tmp_path / "topic", [make_message(offset, **payload)])
    table.start(
        Feed(FolderTopic(str(tmp_path / "topic"), 1)), Folder(spark, tmp_path)
    ).awaitTermination()
    (row,) = table.read(Folder(spark, tmp_path)).collect()
    assert (row.messages, row[-1]) == (4, 2.0)


def test_table_is_readable_while_stream_is_running(spark, tmp_path):
    output = Folder(spark, tmp_path)
    publish_messages(tmp_path / "topic", [])
    query = live.FEED_HEALTH.start(
        Feed(FolderTopic(str(tmp_path / "topic")), interval="100 milliseconds"), output
    )
    try:
        for offset in (1, 2):
            publish_messages(tmp_path / "topic", [make_message(offset)])
            query.processAllAvailable()
            assert query.isActive and collect_sorted_rows(
                live.FEED_HEALTH.read(output), "messages"
            ) == [(offset,)]
    finally:
        query.stop()


def test_stream_leaves_session_config_unchanged(spark, run_after):
    conf_before = spark.conf.getAll
    run_after(live.live_vessel_status, [make_message(1)])
    assert spark.conf.getAll == conf_before


def test_table_is_empty_before_first_message(spark, tmp_path):
    status_df = live.VESSEL_STATUS.read(Folder(spark, tmp_path))
    assert status_df.columns[0] == "imo" and status_df.isEmpty()


def test_daily_approx_distinct_counts_are_within_tolerance_after_restart(
    tmp_path, run_after
):
    bulk_messages = [
        make_message(1000 + i, port_name="Dunmere", call_key=i % 2500, imo=i % 900)
        for i in range(3000)
    ]
    messages = generate_edge_case_tables()["operation_messages"] + bulk_messages
    run_after(live.live_approx_distinct, messages[::2])
    estimates = collect_sorted_rows(
        run_after(live.live_approx_distinct, messages[1::2])
    )
    statement = f"""
        SELECT port_name, received_at::DATE, sum(deliveries), count(DISTINCT call_key), count(DISTINCT imo)
        FROM ({load_sql_definition("message_records")}) WHERE port_name IS NOT NULL GROUP BY ALL ORDER BY ALL"""
    exact_rows = run_sql(
        statement, write_tables(tmp_path / "all", operation_messages=messages)
    )[1]
    assert [row[:3] for row in estimates] == [row[:3] for row in exact_rows]
    for estimate, exact_row in zip(estimates, exact_rows):
        assert estimate[3:] == pytest.approx(exact_row[3:], rel=0.05, abs=2)
