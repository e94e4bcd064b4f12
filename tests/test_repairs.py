"""Tests for corrections and dimension member merges against hand-computed results."""

import pytest

from quaymart.jobs.repairs import (
    load_after_member_merge,
    merge_members,
    read_corrections,
)
from quaymart.jobs.stream_loads import load_sheet_then_messages
from quaymart.loading.batch import LoadMode, run_batch_load
from quaymart.loading.compaction import compact
from quaymart.loading.corrections import apply_corrections
from quaymart.loading.warehouse import Warehouse
from quaymart.model.rejects import DEAD_LETTERS, MERGED_MEMBERS, QUARANTINE
from quaymart.model.star import BERTH, FACT, PORT, VESSEL
from quaymart.sources.star import Star
from tests.builders import NOON, make_message, write_sheet, write_tables
from tests.comparing import collect_sorted_rows


def test_corrections_replace_rejected_records_exactly_once(spark, tmp_path):
    input_path = write_tables(
        tmp_path / "in",
        operation_sheet=[
            {"row_no": 1, "call_key": "1"},
            *({"row_no": row_no} for row_no in (2, 3, 4)),
        ],
        operation_messages=[make_message(1), make_message(2)],
        sheet_corrections=[
            {"correction_id": 1, "row_no": 1, "call_key": "11"},
            {"correction_id": 2, "row_no": 2, "call_key": "12"},
            {"correction_id": 3, "row_no": 2, "call_key": "12", "loa": "long"},
            {"correction_id": 4, "row_no": 3, "call_key": "13", "call_id": "X"},
        ],
        message_corrections=[
            {"correction_id": 1, **make_message(1, call_key=21, call_id="X")},
            {"correction_id": 2, **make_message(2, call_key=22)},
        ],
    )
    location = str(tmp_path / "warehouse")
    warehouse = load_sheet_then_messages(spark, input_path, location)
    outcomes_df = apply_corrections(warehouse, *read_corrections(spark, input_path))
    assert collect_sorted_rows(
        outcomes_df.join(warehouse.facts, FACT.key, "left"),
        *outcomes_df.columns[:4],
        "call_key",
    ) == [
        ("message", 1, "refused", "call_id_conflict", None),
        ("message", 2, "loaded", None, 22),
        ("sheet", 1, "ignored", None, None),
        ("sheet", 2, "superseded", None, None),
        ("sheet", 3, "refused", "bad_type", None),
        ("sheet", 4, "loaded", None, 13),
    ]

    for version in (warehouse, compact(warehouse, location)):
        parts_before = version.table(FACT).parts()
        apply_corrections(version, *read_corrections(spark, input_path))
        assert version.table(FACT).parts() == parts_before
        assert collect_sorted_rows(version.read(FACT), "call_key") == [
            (1,),
            (13,),
            (22,),
        ]
        assert collect_sorted_rows(version.read(QUARANTINE), "row_no", "reasons") == [
            (2, "bad_type"),
            (4, "null_call_key"),
        ]
        dead_letters = collect_sorted_rows(
            version.read(DEAD_LETTERS), "msg_offset", "received_at", "reasons"
        )
        assert dead_letters == [(1, NOON, "call_id_conflict")]


def test_merge_keeps_member_with_most_facts(spark, tmp_path):
    foreign_keys = [(1, 1), (2, 2), (None, 2), (99, None)]
    input_path = write_tables(
        tmp_path / "in",
        dim_vessel=[
            {"vessel_key": key, "imo": imo} for key, imo in enumerate(["7", "9", "8"])
        ],
        dim_port=[
            {"port_key": key, "port_name": name}
            for key, name in enumerate(["Other", "Ålby", " åLBY"])
        ],
        dim_berth=[{"berth_key": 1, "berth_id": "B1", "port_key": 1}],
        fact_port_operations=[
            {"fact_key": key, "vessel_key": vessel, "port_key": port}
            for key, (vessel, port) in enumerate(foreign_keys)
        ],
    )
    location = str(tmp_path / "warehouse")
    Warehouse.copy_of(Star(spark, input_path), location)
    clusters_df = spark.sql(
        "VALUES ('9', '8'), ('8', '8') AS clusters (imo, cluster_id)"
    )
    merge_members(spark, location, clusters_df)
    star = Star(spark, location)
    assert collect_sorted_rows(star.facts, FACT.key, VESSEL.key, PORT.key) == [
        (0, 2, 2),
        (1, 2, 2),
        (2, None, 2),
        (3, 99, None),
    ]
    assert collect_sorted_rows(star.read(BERTH), BERTH.key, PORT.key) == [(1, 2)]
    assert collect_sorted_rows(star.read(VESSEL), "imo") == [("7",), ("8",)]
    assert collect_sorted_rows(
        star.read(MERGED_MEMBERS), "natural_key", "main_natural_key"
    ) == [("9", "8"), ("Ålby", " åLBY")]

    merge_members(spark, location, clusters_df)
    assert Star(spark, location).folder.path == star.folder.path


def test_merged_imo_resolves_to_surviving_member_after_chained_merges(spark, tmp_path):
    input_path = write_tables(
        tmp_path / "in",
        dim_vessel=[{"vessel_key": key, "imo": str(key)} for key in (7, 8, 9)],
    )
    location = str(tmp_path / "warehouse")
    Warehouse.copy_of(Star(spark, input_path), location)
    for imo_pair in ("'8', '9'", "'7', '8'"):
        merge_members(
            spark,
            location,
            spark.sql(f"SELECT explode(array({imo_pair})) AS imo, 'one' AS cluster_id"),
        )
    sheet_path = write_sheet(
        tmp_path / "later", {"call_key": 1, "imo": "9"}, {"call_key": 2, "imo": "8"}
    )
    run_batch_load(spark, sheet_path, location, LoadMode.APPEND)
    star = Star(spark, location)
    assert collect_sorted_rows(
        star.read(MERGED_MEMBERS), "natural_key", "main_natural_key"
    ) == [("8", "7"), ("9", "7")]
    assert collect_sorted_rows(star.read(VESSEL), "imo") == [("7",)]
    assert collect_sorted_rows(star.facts, "call_key", VESSEL.key) == [(1, 7), (2, 7)]


def test_new_facts_and_berths_for_merged_port_use_surviving_member(spark, tmp_path):
    input_path = write_tables(
        tmp_path / "in",
        dim_port=[
            {"port_key": 1, "port_name": "Ålby"},
            {"port_key": 2, "port_name": "ÅLBY"},
        ],
        fact_port_operations=[{"fact_key": 1, "port_key": 1}],
        operation_sheet=[
            {"row_no": 1, "call_key": "1", "port_name": "ÅLBY", "berthid": "B1"},
            {"row_no": 2, "call_key": "2", "port_name": "Other"},
        ],
    )
    location = str(tmp_path / "warehouse")
    assert collect_sorted_rows(
        load_after_member_merge(spark, input_path, location)
    ) == [("dim_port", "ÅLBY", "Ålby", 1, 2, False)]
    star = Star(spark, location)
    assert collect_sorted_rows(star.read(PORT), "port_name") == [("Other",), ("Ålby",)]
    assert collect_sorted_rows(star.read(BERTH), "berth_id", PORT.key) == [("B1", 1)]


@pytest.mark.parametrize("tables", ["sample", "odd"])
def test_load_does_not_recreate_merged_members(spark, request, tables):
    merged_members = load_after_member_merge(
        spark, request.getfixturevalue(tables)
    ).collect()
    assert not any(
        row.is_member_again or row.main_facts_after < row.main_facts_before
        for row in merged_members
    )
    assert tables == "odd" or any(
        row.main_facts_after > row.main_facts_before for row in merged_members
    )
