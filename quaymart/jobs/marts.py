"""Stores the standard reports as tables for dashboards, and keeps the monthly trend current."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial
from itertools import groupby

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quaymart.catalog import STANDARD_REPORTS, Report
from quaymart.concurrency import run_concurrently
from quaymart.loading.batch import RawBatch
from quaymart.loading.screening import screen_call_conflicts
from quaymart.loading.staging import stage_records
from quaymart.model.star import ARRIVAL_KEY, ARRIVAL_MONTH, CALL, DATE, FACT
from quaymart.operators.rows import create_literal_df, union_all
from quaymart.plans.common import with_arrival_month
from quaymart.plans.trends import monthly_figures
from quaymart.sources.sheet import read_raw_sheet
from quaymart.sources.star import Star
from quaymart.storage.folders import Folder
from quaymart.storage.scratch import Scratch, get_output_folder
from quaymart.storage.tables import UpsertTable, read_table, replace_table

_MONTH_COLUMNS = ("year", "month")
_TREND_INPUTS = ("call_key", "containers_handled", "operation_time", "status")
_MAX_KEY_RANGES = 64


def publish_marts(
    spark: SparkSession, location: str, output: str | None = None
) -> DataFrame:
    """Write the 24 standard reports in place of their earlier versions, and count their rows as read back.

    Afterwards ``spark.sql`` knows the nine warehouse tables by name.
    """
    star = Star(spark, location)
    marts = get_output_folder(spark, "marts", output)
    star.register_views()

    def publish(report: Report) -> DataFrame:
        written = replace_table(
            marts.table(report.__name__), report(spark, star.folder.path)
        )
        return written.selectExpr(f"'{report.__name__}' AS mart", "1L AS row_count")

    rows = run_concurrently(
        spark, (partial(publish, report) for report in STANDARD_REPORTS)
    )
    zeros = create_literal_df(
        spark,
        [(report.__name__, 0) for report in STANDARD_REPORTS],
        "mart string, row_count bigint",
    )
    return (
        union_all([zeros, *rows])
        .groupBy("mart")
        .agg(F.sum("row_count").alias("row_count"))
    )


def read_mart(spark: SparkSession, output: str, name: str) -> DataFrame:
    """The current version of a published report."""
    return read_table(Folder(spark, output).table(name))


class MonthlyTrendMart:
    """The monthly trend as a table in which a refresh writes only the months that new facts touch.

    Each method that writes returns the number of its revision.
    """

    def __init__(self, output: Folder):
        self._table = UpsertTable(output.table("current_monthly_trend"), _MONTH_COLUMNS)

    def read(self) -> DataFrame:
        """One row per month, with the ``revision`` that last wrote it."""
        return self._table.read()

    def publish(self, star: Star) -> int:
        """Write every month of ``star``."""
        return self._write(with_arrival_month(star.facts, star))

    def refresh_after(self, star: Star, load_ids: Sequence[str]) -> int:
        """Recompute the months to which these finished loads of ``star`` have added facts."""
        added = union_all(star.table(FACT).read(load_id) for load_id in load_ids)
        return self._write(
            read_facts_for_affected_months(with_arrival_month(added, star), star)
        )

    def refresh_with(self, star: Star, records: DataFrame) -> int:
        """Recompute the months of clean ``records`` as they are with these records added to ``star`` as facts."""
        added = records.selectExpr(
            "year(arrived_at) AS year", "month(arrived_at) AS month", *_TREND_INPUTS
        )
        added = added.dropna(subset=_MONTH_COLUMNS)
        return self._write(
            read_facts_for_affected_months(added, star).unionByName(added)
        )

    def _write(self, rows: DataFrame) -> int:
        revision = self._table.last_revision() + 1
        self._table.upsert(
            monthly_figures(rows).withColumn("revision", F.lit(revision)), revision
        )
        return revision


def read_facts_for_affected_months(rows: DataFrame, star: Star) -> DataFrame:
    """The stored facts of the months that ``rows`` touch. They are needed again, as distinct calls do not add up.

    The folders of other months are not opened. In files that lie in no month's folder, the ranges
    of the months' date keys let the scan skip row groups.
    """
    touched = (
        rows.select(*_MONTH_COLUMNS).distinct().withColumn("is_touched", F.lit(True))
    )
    calendar = star.read(DATE, "cal_year", "cal_month").toDF(
        ARRIVAL_KEY, *_MONTH_COLUMNS
    )
    # The calendar has one row per day, however many facts there are.
    days = (
        calendar.join(touched, list(_MONTH_COLUMNS), "left")
        .select(ARRIVAL_KEY, *_MONTH_COLUMNS, "is_touched")
        .collect()
    )
    runs = [
        list(run)
        for is_touched, run in groupby(sorted(days), lambda day: day.is_touched)
        if is_touched
    ]
    wanted = [day[:3] for run in runs for day in run]

    folder = F.regexp_extract(
        "_metadata.file_path", f"/{ARRIVAL_MONTH}=([^/]+)/[^/]+$", 1
    )
    in_folders = folder.isin(
        "", *{str(100 * year + month) for _, year, month in wanted}
    )
    ranges = _coalesce_ranges([(run[0][0], run[-1][0]) for run in runs])
    in_ranges = " OR ".join(
        f"{ARRIVAL_KEY} >= {low} AND {ARRIVAL_KEY} <= {high}" for low, high in ranges
    )
    months = F.broadcast(
        create_literal_df(
            star.spark, wanted, f"{ARRIVAL_KEY} bigint, year int, month int"
        )
    )
    facts = star.facts.filter(in_folders).filter(in_ranges or "false")
    return facts.join(months, ARRIVAL_KEY).select(*_MONTH_COLUMNS, *_TREND_INPUTS)


def _coalesce_ranges(ranges: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """At most ``_MAX_KEY_RANGES`` ranges that cover the given ascending ones, and leave out the widest gaps."""
    if len(ranges) <= _MAX_KEY_RANGES:
        return ranges
    by_gap = sorted(
        range(1, len(ranges)), key=lambda at: ranges[at - 1][1] - ranges[at][0]
    )
    starts = [0, *sorted(by_gap[: _MAX_KEY_RANGES - 1])]
    return [
        (ranges[start][0], ranges[end - 1][1])
        for start, end in zip(starts, [*starts[1:], len(ranges)])
    ]


def incremental_mart_refresh(
    spark: SparkSession, location: str, output: str | None = None
) -> DataFrame:
    """Publish the stored monthly trend, then refresh it for the loadable rows of the sheet."""
    star = Star(spark, location)
    mart = MonthlyTrendMart(get_output_folder(spark, "marts", output))
    sheet = RawBatch(read_raw_sheet(spark, location))
    with Scratch(spark) as scratch:

        def loadable_rows() -> DataFrame:
            staged = stage_records(
                sheet.checked(), scratch, ("arrived_at", *_TREND_INPUTS)
            )
            return screen_call_conflicts(
                staged.records, scratch, star.read(CALL)
            ).loadable()

        _, loadable = run_concurrently(
            spark, [lambda: mart.publish(star), loadable_rows]
        )
        revision = mart.refresh_with(star, loadable)
    return (
        mart.read()
        .withColumn("refreshed", F.col("revision") == revision)
        .drop("revision")
    )
