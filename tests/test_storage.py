"""Tests for atomic writes and the lock that serializes concurrent loads."""

import os
import threading
import time
from types import SimpleNamespace

import pytest

from quaymart.concurrency import run_concurrently
from quaymart.operators.rows import create_literal_df
from quaymart.storage.folders import Folder
from quaymart.storage.scratch import Scratch, get_shared_folder
from quaymart.storage.tables import (
    AppendTable,
    UpsertTable,
    read_table,
    replace_table,
    write_rows,
)
from quaymart.storage.turns import take_turn
from tests.comparing import collect_sorted_rows


@pytest.fixture
def folder(spark, tmp_path):
    return Folder(spark, tmp_path)


def create_failing_df(spark):
    return spark.range(100, numPartitions=1).selectExpr(
        "IF(id < 99, id, raise_error('made-up failure')) AS id"
    )


def test_failed_append_leaves_no_partial_output(spark, folder, tmp_path):
    table = AppendTable(folder, "id bigint")
    table.append(spark.range(3), "first")
    with pytest.raises(Exception, match="made-up failure"):
        table.append(create_failing_df(spark), "second")
    assert table.read().count() == 3 and os.listdir(tmp_path) == ["part=first"]


def test_uncommitted_part_is_not_visible_to_readers(spark, folder):
    table = AppendTable(folder, "id bigint")
    with table.new_part("first") as staging_folder:
        write_rows(spark.range(3), staging_folder)
        assert table.read().isEmpty()
    assert table.read().count() == 3


def test_existing_part_cannot_be_overwritten(spark, folder):
    table = AppendTable(folder)
    assert table.append(spark.range(3), "first") == 3 and table.parts() == ["first"]
    with pytest.raises(FileExistsError):
        table.append(spark.range(5), "first")
    assert table.read().count() == 3


def test_failed_replace_keeps_current_version(spark, folder):
    replace_table(folder, spark.range(2))
    replace_table(folder, spark.range(3))
    with pytest.raises(Exception, match="made-up failure"):
        replace_table(folder, create_failing_df(spark))
    assert read_table(folder).count() == 3


def test_upserts_keep_latest_row_per_key_across_full_snapshots(spark, folder):
    table = UpsertTable(folder, ["key"], max_parts=2)
    expected = {}
    for revision, changes in enumerate(
        [{"a": 1, None: 2}, {"a": None}, {"b": 3}, {None: 4}, {"b": 5}]
    ):
        table.upsert(
            create_literal_df(spark, list(changes.items()), "key string, value int"),
            revision,
        )
        expected |= changes
        assert (
            dict(collect_sorted_rows(table.read())) == expected
            and table.last_revision() == revision
        )


def test_scratch_space_uses_checkpoint_dir_and_is_cleaned_up(spark):
    with Scratch(spark) as scratch:
        (file_path,) = scratch.save(spark.range(1, numPartitions=1)).inputFiles()
        assert (
            spark.conf.get("spark.checkpoint.dir") in file_path
            and Folder(spark, file_path).exists()
        )
    assert not Folder(spark, file_path).exists()


def test_cluster_requires_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(cluster_session)


def test_lock_enforces_mutual_exclusion(spark, folder, tmp_path):
    events = []

    def run_with_lock():
        with take_turn(folder):
            events.append("enter")
            time.sleep(0.05)
            events.append("leave")

    run_concurrently(spark, [run_with_lock] * 6)
    assert events == ["enter", "leave"] * 6 and not os.listdir(tmp_path)


def test_stale_lock_expires(folder):
    start = time.monotonic()
    (folder / "claim-of-a-dead-load").create()
    with take_turn(folder, lease_seconds=1):
        assert time.monotonic() - start > 0.9


def test_lease_is_renewed_while_lock_is_held(spark, folder):
    events, lock_acquired = [], threading.Event()

    def hold_lock():
        with take_turn(folder, lease_seconds=3):
            lock_acquired.set()
            time.sleep(4.5)
            events.append("holder")

    def wait_for_lock():
        lock_acquired.wait(60)
        with take_turn(folder, lease_seconds=3):
            events.append("rival")

    run_concurrently(spark, [hold_lock, wait_for_lock])
    assert events == ["holder", "rival"]
