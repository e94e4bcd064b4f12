"""Report tests on eight synthetic facts with hand-computed results: ties, null ordering, rounding and orphan keys."""

from decimal import Decimal
from functools import partial

import pytest

from quaymart.plans import overview, ports, terminal, vessels
from tests.builders import write_tables
from tests.comparing import collect_sorted_rows

KEYS = (
    "call_key",
    "vessel_key",
    "port_key",
    "service_key",
    "berth_key",
    "containers_handled",
    "status",
)
MEASURES = ("operation_time", "delay_weight", "idle_time_before_ops", "berth_prdvty")

# 99 is an orphan foreign key with no matching dimension row.
FACTS = [
    ((1, 1, 1, 1, 1, 10, "delayed"), ("1.00", "0.3", "0", "5.00")),
    ((1, 1, 1, 1, 1, 10, "delayed"), ("1.01", "0.3001", "0", "5.01")),
    ((2, 1, 2, None, 2, None, "Delayed"), ("-1.00", "0.6", "1", None)),
    ((3, 2, 2, 99, 99, None, "delayed"), ("-1.01", "-0.1", "1", None)),
    ((4, 2, 3, 1, None, 5, "non delayed"), ("3.00", "0.8", None, "5.01")),
    ((5, 3, 4, 1, None, 1, None), (None, None, "2", "1.00")),
    ((6, 99, 3, 1, None, 1, "delayed"), ("4.00", "0.7999", "0", "5.01")),
    ((7, None, 99, None, None, 100, "delayed"), ("9.00", None, "0", "9.00")),
]

ORDERED_REPORT_CASES = {
    "port summary": (
        ports.port_summary,
        [
            ("aby", 2, 2, None, -1.01, -1.01, 1, 50.0),
            ("Aby", 1, 1, 20, 1.01, 1.01, 2, 200.0),
            ("Cove", 2, 2, 6, 3.5, 3.5, 1, 50.0),
            ("Dun", 1, 1, 1, None, None, 0, 0.0),
        ],
    ),
    "a tie at the cut": (
        partial(vessels.most_active_vessels, top=1),
        [(1, "Tern", "10", None, 2, 5, 1.0)],
    ),
    "shared ranks": (
        vessels.most_active_vessels,
        [
            (1, "Tern", "10", None, 2, 5, 1.0),
            (1, "Tern", "9", None, 2, 20, 0.34),
            (3, "Skua", "2", None, 1, 1, None),
        ],
    ),
    "most delayed": (
        partial(vessels.most_delayed_vessels, min_calls=2),
        [("Tern", "9", 2, 2, 100.0, 0.4), ("Tern", "10", 2, 1, 50.0, 0.35)],
    ),
    "against the rounded port average": (
        partial(vessels.vessel_vs_port_average, top=4, min_calls=1),
        [
            ("Skua", "2", "Dun", 1, None, None, None),
            ("Tern", "9", "aby", 1, -1.0, -1.01, 0.01),
            ("Tern", "10", "aby", 1, -1.01, -1.01, 0.0),
            ("Tern", "9", "Aby", 1, 1.01, 1.01, -0.01),
        ],
    ),
    "efficiency with nulls last": (
        partial(vessels.efficiency_index_ranking, min_calls=1),
        [(1, "Tern", "9", "Aby", 1.34), (2, "Tern", "10", "Cove", None)],
    ),
    "null and unknown services together": (
        vessels.service_performance,
        [(None, None, 3, 2, 100, 2.33, 9.0, 2), ("S1", None, 4, 4, 27, 2.25, 4.21, 3)],
    ),
    "the edges of the delay bands": (
        overview.delay_distribution,
        [
            ("High (0.8+)", 1, 16.67),
            ("Medium (0.6-0.8)", 2, 33.33),
            ("Low (0.3-0.6)", 2, 33.33),
            ("Very Low (0.0-0.3)", 1, 16.67),
        ],
    ),
}


@pytest.fixture(scope="module")
def location(tmp_path_factory):
    facts = []
    for fact_key, (keys, measures) in enumerate(FACTS):
        values = dict(zip(MEASURES, (text and Decimal(text) for text in measures)))
        facts.append(
            dict(
                zip(KEYS, keys),
                fact_key=fact_key,
                berth_operation_time=values["operation_time"],
                **values,
            )
        )
    vessel_rows = [("9", "Tern"), ("10", "Tern"), ("2", "Skua")]
    return write_tables(
        tmp_path_factory.mktemp("worked"),
        fact_port_operations=facts,
        dim_port=[
            {"port_key": key, "port_name": name}
            for key, name in enumerate(["Aby", "aby", "Cove", "Dun"], 1)
        ],
        dim_vessel=[
            {"vessel_key": key, "imo": imo, "vessel_name": name}
            for key, (imo, name) in enumerate(vessel_rows, 1)
        ],
        dim_service=[{"service_key": 1, "service_id": "S1"}],
        dim_berth=[{"berth_key": key, "berth_id": f"B{key}"} for key in (1, 2, 3)],
    )


@pytest.mark.parametrize("case", ORDERED_REPORT_CASES)
def test_report_returns_expected_rows_in_order(spark, location, case):
    report, expected_rows = ORDERED_REPORT_CASES[case]
    assert report(spark, location).collect() == expected_rows


def test_ports_with_equal_rounded_productivity_share_rank(spark, location):
    ranking = collect_sorted_rows(
        ports.port_productivity_ranking(spark, location),
        "rank",
        "port_name",
        "avg_berth_productivity",
    )
    assert ranking == [
        (1, "aby", None),
        (2, "Aby", 5.01),
        (2, "Cove", 5.01),
        (4, "Dun", 1.0),
    ]


def test_stddev_is_null_for_single_value(spark, location):
    berth_stats = collect_sorted_rows(terminal.berth_comparison(spark, location))
    assert berth_stats == [
        ("B1", 1, 1.01, 1.0, 1.01, 0.01),
        ("B2", 1, -1.0, -1.0, -1.0, None),
    ]
