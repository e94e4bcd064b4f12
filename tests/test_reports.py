"""Query plan tests for reports: column pruning, predicate pushdown, top-N limits and join strategy."""

import re

import pytest

from quaymart.catalog import SOURCE_REPORTS, STANDARD_REPORTS, WAREHOUSE_REPORTS
from quaymart.plans import overview, ports, vessels

parametrize_reports = pytest.mark.parametrize(
    "report", (*STANDARD_REPORTS, *WAREHOUSE_REPORTS, *SOURCE_REPORTS)
)


def get_query_plan(df, capsys) -> str:
    df.explain("formatted")
    return capsys.readouterr().out


def test_report_prunes_unused_columns(spark, tiny, capsys):
    schemas = re.findall(
        r"ReadSchema: (.*)", get_query_plan(ports.port_idle_time(spark, tiny), capsys)
    )
    assert sorted(re.findall(r"(\w+):", schema) for schema in schemas) == [
        ["call_key", "port_key"],
        [
            "port_key",
            "idle_time_before_ops",
            "idle_time_after_ops",
            "anchorage_time_in_hours",
        ],
        ["port_key", "port_name"],
    ]


def test_filter_is_pushed_down_to_scan(spark, tiny, capsys):
    assert "GreaterThan(containers_handled,0)" in get_query_plan(
        overview.container_type_distribution(spark, tiny), capsys
    )


@pytest.mark.parametrize(
    "report",
    [
        overview.delay_statistics,
        overview.productivity_averages,
        overview.export_summary,
    ],
)
def test_multi_metric_report_scans_each_column_once(spark, tiny, capsys, report):
    schemas = re.findall(
        r"ReadSchema: (.*)", get_query_plan(report(spark, tiny), capsys)
    )
    columns = re.findall(r"(\w+):", "".join(schemas))
    assert len(columns) == len(set(columns)) > 2


def test_ranking_applies_limit_before_window(spark, tiny, capsys):
    plan = get_query_plan(vessels.most_active_vessels(spark, tiny), capsys)
    assert plan.index("Window") < plan.index("TakeOrderedAndProject")


def test_large_dimensions_are_not_broadcast(spark, tiny, as_if_large, capsys):
    assert "Broadcast" not in get_query_plan(
        overview.operation_details(spark, tiny), capsys
    )
