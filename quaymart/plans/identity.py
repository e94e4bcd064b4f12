"""Vessel attribute history and entity resolution.

These reports read the sheet because the first-write-wins vessel dimension tracks neither history nor aliases.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quaymart.operators.components import COMPONENT, with_connected_components
from quaymart.operators.joins import look_up
from quaymart.operators.ordered import OrderedGroups
from quaymart.sources.sheet import ROW_NO, read_sheet_values
from quaymart.storage.scratch import materialize

TRACKED_COLUMNS = ("vessel_name", "country_code", "ship_owner_id")
MATCH_COLUMNS = ("vessel_name", "radio_code")


def vessel_attribute_history(spark: SparkSession, location: str) -> DataFrame:
    """Build SCD Type 2 vessel history in arrival order. A change of name, flag or owner starts a new version."""
    sheet_rows = read_sheet_values(
        spark, location, "imo", "arrived_at", *TRACKED_COLUMNS
    ).dropna(subset=["imo", "arrived_at"])
    snapshots = sheet_rows.select(
        "imo", "arrived_at", ROW_NO, F.struct(*TRACKED_COLUMNS).alias("state")
    )
    change_flag = (~F.col("state").eqNullSafe(F.col("previous.state"))).cast("int")
    versions = (
        OrderedGroups.of(snapshots, ["imo"], ["arrived_at", ROW_NO])
        .with_previous("previous", "state")
        .with_sum_before("earlier_changes", change_flag)
        .rows.groupBy(
            "imo", (F.col("earlier_changes") + change_flag).alias("version_no"), "state"
        )
        .agg(F.min("arrived_at").alias("valid_from"), F.count("*").alias("row_count"))
    )
    versions = materialize(versions)
    next_versions = versions.selectExpr(
        "imo", "version_no - 1 AS version_no", "valid_from AS valid_to"
    )
    history = versions.join(next_versions, ["imo", "version_no"], "left")
    return history.select(
        "imo", "version_no", "state.*", "valid_from", "valid_to", "row_count"
    )


def vessel_identity_clusters(spark: SparkSession, location: str) -> DataFrame:
    """Cluster IMO numbers that refer to the same vessel by matching transitively on both name and radio code.

    The cluster ID is the lowest IMO number in the cluster; ``main_imo`` is the one with the most rows.
    """
    sheet_rows = read_sheet_values(spark, location, "imo", *MATCH_COLUMNS).dropna(
        subset="imo"
    )
    identity_counts = materialize(sheet_rows.groupBy("imo", *MATCH_COLUMNS).count())
    complete_identities = identity_counts.dropna()
    # Linking each IMO number to one representative per match key gives the same components as linking all pairs.
    representatives = complete_identities.groupBy(*MATCH_COLUMNS).agg(
        F.min("imo").alias("anchor")
    )
    edges = (
        look_up(complete_identities, {MATCH_COLUMNS: representatives}, "inner")
        .select("imo", "anchor")
        .filter("imo != anchor")
    )
    vertices = materialize(
        with_connected_components(
            identity_counts.groupBy("imo").agg(F.sum("count").alias("rows")),
            "imo",
            edges,
        )
    )
    clusters = vertices.groupBy(COMPONENT).agg(
        F.min("imo").alias("cluster_id"),
        F.count("imo").alias("cluster_size"),
        F.min(F.struct(-F.col("rows"), "imo")).imo.alias("main_imo"),
    )
    return look_up(vertices, {COMPONENT: clusters}).select("imo", *clusters.columns[1:])
