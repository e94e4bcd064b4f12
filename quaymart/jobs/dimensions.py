"""Individual batch load steps for building only the quarantine table or selected dimensions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quaymart.concurrency import run_concurrently
from quaymart.loading.batch import LoadMode, RawBatch, load_batch
from quaymart.loading.screening import screen_call_conflicts
from quaymart.loading.staging import POSITION, stage_records
from quaymart.loading.warehouse import Warehouse
from quaymart.model.record import get_fields
from quaymart.model.rejects import QUARANTINE
from quaymart.model.star import (
    BERTH,
    CALL,
    DATE,
    EQUIPMENT,
    PORT,
    SERVICE,
    SHIP_OWNER,
    VESSEL,
    Dimension,
)
from quaymart.operators.cleaning import clean
from quaymart.operators.joins import anti_join, look_up
from quaymart.operators.ordered import OrderedGroups
from quaymart.operators.rows import get_first_per_key, union_all
from quaymart.sources.sheet import ROW_NO, read_raw_sheet, get_sheet_path
from quaymart.sources.star import Star
from quaymart.storage.scratch import Scratch, get_output_folder
from quaymart.storage.tables import replace_table

LOADABLE = "loadable"
FLAT_DIMENSIONS = (SHIP_OWNER, PORT, SERVICE, EQUIPMENT)
GROWING_DIMENSIONS = (VESSEL, BERTH, EQUIPMENT)


def sheet_quarantine(
    spark: SparkSession, location: str, output: str | None = None
) -> DataFrame:
    """Split the sheet into a typed ``loadable`` table and a raw ``quarantine`` table, and return the reject reasons."""
    folder = get_output_folder(spark, "screened_sheet", output)
    batch = RawBatch(read_raw_sheet(spark, location))
    with Scratch(spark) as scratch:
        screening = screen_call_conflicts(
            stage_records(batch.checked(), scratch).records, scratch
        )
        quarantine_df, _ = run_concurrently(
            spark,
            [
                lambda: replace_table(
                    folder.table(QUARANTINE.name), screening.refused(batch.positioned)
                ),
                lambda: replace_table(
                    folder.table(LOADABLE), screening.loadable().drop(POSITION)
                ),
            ],
        )
    return quarantine_df.select(ROW_NO, "reasons", "bad_fields")


def build_date_dimension(
    spark: SparkSession, location: str, output: str | None = None
) -> DataFrame:
    """Build the date dimension from the loadable rows' four timestamp columns, with surrogate keys from 1 in date order."""
    return (
        _build_dimensions(spark, location, output, [DATE])
        .read(DATE)
        .select(DATE.natural_key, DATE.key, *DATE.attributes)
    )


def build_call_dimension(
    spark: SparkSession, location: str, output: str | None = None
) -> DataFrame:
    """Build the call dimension, unique by key and by ID. Rows of a call whose ID is taken by another are quarantined."""
    return _build_dimensions(spark, location, output, [CALL]).read(CALL)


def build_vessel_dimension(
    spark: SparkSession, location: str, output: str | None = None
) -> DataFrame:
    """Build the vessel dimension from first-seen attributes and join each vessel to its owner."""
    return _with_parent_attributes(
        _build_dimensions(spark, location, output, [SHIP_OWNER, VESSEL]), VESSEL
    )


def build_berth_dimension(
    spark: SparkSession, location: str, output: str | None = None
) -> DataFrame:
    """Build the berth dimension from first-seen attributes and join each berth to the port where it first appeared."""
    berths_df = _with_parent_attributes(
        _build_dimensions(spark, location, output, [PORT, BERTH]), BERTH
    )
    return berths_df.withColumnRenamed("country_code", "port_country_code")


def build_flat_dimensions(
    spark: SparkSession, location: str, output: str | None = None
) -> DataFrame:
    """Build the owner, port, service and equipment dimensions from first-seen attributes and return their union."""
    warehouse = _build_dimensions(spark, location, output, FLAT_DIMENSIONS)
    return union_all(
        warehouse.read(dimension).selectExpr(
            f"'{dimension.name}' AS dimension",
            f"{dimension.natural_key} AS natural_key",
            f"{dimension.key} AS member_key",
            *(
                f"{name} AS attribute_{index}"
                for index, name in enumerate(dimension.attributes, start=1)
            ),
        )
        for dimension in FLAT_DIMENSIONS
    )


def extend_surrogate_keys(spark: SparkSession, location: str) -> DataFrame:
    """Assign consecutive surrogate keys to the sheet's new vessels, berths and equipment, in sheet order.

    Keys are computed as a running sum that starts at the maximum existing key and adds one per new member.
    """
    star = Star(spark, location)
    sheet_df = read_raw_sheet(spark, location)

    def build_key_increments(dimension: Dimension) -> DataFrame:
        natural_key = dimension.natural_key
        existing_df = star.read(dimension)
        cleaned_df = clean(sheet_df, get_fields(natural_key))
        new_df = anti_join(
            get_first_per_key(cleaned_df, [natural_key], ROW_NO),
            existing_df,
            natural_key,
            cleaned_df,
        ).dropna()
        max_key_df = existing_df.selectExpr(
            "false AS is_new", f"coalesce(max({dimension.key}), 0) AS step"
        )
        increments_df = new_df.selectExpr(
            "true AS is_new",
            "1L AS step",
            f"{natural_key} AS natural_key",
            f"{ROW_NO} AS first_row_no",
        )
        return union_all([max_key_df, increments_df]).withColumn(
            "dimension", F.lit(dimension.name)
        )

    ordered_groups = OrderedGroups.of(
        union_all(map(build_key_increments, GROWING_DIMENSIONS)),
        ["dimension"],
        ["is_new", "first_row_no"],
    )
    members_df = ordered_groups.with_sum_before("last_key", "step").rows.filter(
        "is_new"
    )
    return members_df.selectExpr(
        "dimension", "natural_key", "first_row_no", "last_key + 1 AS member_key"
    )


def _build_dimensions(
    spark: SparkSession,
    location: str,
    output: str | None,
    dimensions: Sequence[Dimension],
) -> Warehouse:
    warehouse = Warehouse.open(
        spark, get_output_folder(spark, "dimensions", output).path
    )
    load_batch(
        warehouse, get_sheet_path(spark, location), LoadMode.APPEND, tables=dimensions
    )
    return warehouse


def _with_parent_attributes(star: Star, dimension: Dimension) -> DataFrame:
    parent = dimension.parent
    members_df = look_up(star.read(dimension), {parent.key: star.read(parent)})
    return members_df.select(
        dimension.natural_key, dimension.key, *dimension.attributes, *parent.attributes
    )
