"""Jobs that stream a message backlog into the warehouse, standalone or combined with the batch load."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quaymart.concurrency import run_concurrently
from quaymart.loading.batch import LoadMode, run_batch_load
from quaymart.loading.facts import with_natural_keys
from quaymart.loading.warehouse import Warehouse, get_max_key
from quaymart.model.rejects import DEAD_LETTERS
from quaymart.model.star import (
    BERTH,
    CALL,
    EQUIPMENT,
    FACT,
    PORT,
    SERVICE,
    SHIP_OWNER,
    TABLES,
    VESSEL,
    Dimension,
    Table,
)
from quaymart.operators.joins import look_up
from quaymart.operators.rows import union_all
from quaymart.plans.ports import build_port_dashboard
from quaymart.plans.warehouse_audits import uniqueness_audit
from quaymart.sources.messages import OFFSET
from quaymart.sources.sheet import get_sheet_path
from quaymart.sources.star import Star
from quaymart.storage.folders import Folder
from quaymart.storage.scratch import get_output_folder
from quaymart.streaming.feed import Feed
from quaymart.streaming.load import start_stream_load

# Label column for each dimension in the combined member listing.
MEMBER_LABEL_COLUMNS = {
    SHIP_OWNER: "ship_owner_name",
    VESSEL: "vessel_name",
    PORT: "country_code",
    BERTH: "berth_custom_grouping",
    SERVICE: "service_name",
    EQUIPMENT: "eqp_type_custom",
}


def stream_warehouse_load(
    spark: SparkSession, location: str, output: str | None = None
) -> DataFrame:
    """Stream the messages into a copy of the stored warehouse and return the new facts with natural keys."""
    source_star = Star(spark, location)
    warehouse = _stream_into_copy(source_star, location, output, TABLES)
    new_facts_df = warehouse.facts.filter(
        F.col(FACT.key) > get_max_key(source_star.facts, FACT.key)
    )
    return with_natural_keys(new_facts_df, warehouse)


def stream_dimension_upsert(
    spark: SparkSession, location: str, output: str | None = None
) -> DataFrame:
    """Upsert the stream into copies of the stored dimensions and list their existing and new members."""
    source_star = Star(spark, location)
    warehouse = _stream_into_copy(
        source_star, location, output, (*MEMBER_LABEL_COLUMNS, CALL)
    )
    return union_all(
        _list_dimension_members(source_star, warehouse, dimension)
        for dimension in MEMBER_LABEL_COLUMNS
    )


def stream_dead_letters(
    spark: SparkSession, location: str, output: str | None = None
) -> DataFrame:
    """Return the messages the stored warehouse would reject, with their raw payloads and rejection reasons."""
    warehouse = _stream_into_copy(Star(spark, location), location, output, (CALL,))
    return warehouse.read(DEAD_LETTERS).select(
        OFFSET, "received_at", "payload", "reasons"
    )


def load_sheet_then_messages(
    spark: SparkSession, location: str, output: str | None = None
) -> Warehouse:
    """Load the sheet, then stream the messages into the same warehouse. Reruns add only new messages."""
    target_dir = get_output_folder(spark, "warehouse", output)
    run_batch_load(spark, get_sheet_path(spark, location), target_dir.path)
    _run_stream_load(location, target_dir, TABLES)
    return Warehouse(spark, target_dir.path)


def batch_then_stream_report(
    spark: SparkSession, location: str, output: str | None = None
) -> DataFrame:
    """Run the pipeline end to end: load the sheet and the messages, then summarise the warehouse by port."""
    warehouse = load_sheet_then_messages(spark, location, output)
    return build_port_dashboard(warehouse, fact_rows=F.count("*")).drop(
        "avg_berth_operation_hours"
    )


def concurrent_batch_and_stream_load(
    spark: SparkSession, location: str, output: str | None = None
) -> DataFrame:
    """Run both loads concurrently on one warehouse, then audit it for duplicate members and key collisions.

    Input parsing and fact writes run in parallel; only dimension inserts are serialised.
    """
    target_dir = get_output_folder(spark, "warehouse", output)
    run_concurrently(
        spark,
        [
            lambda: run_batch_load(
                spark, get_sheet_path(spark, location), target_dir.path, LoadMode.APPEND
            ),
            lambda: _run_stream_load(location, target_dir, TABLES),
        ],
    )
    return uniqueness_audit(spark, target_dir.path)


def _run_stream_load(
    location: str, target_dir: Folder, tables: Sequence[Table]
) -> None:
    feed = Feed.backlog(target_dir.spark, location)
    checkpoint_dir = Warehouse.open(target_dir.spark, target_dir.path).progress()
    start_stream_load(
        target_dir.spark, feed, target_dir.path, checkpoint_dir.path, tables
    ).awaitTermination()


def _stream_into_copy(
    source_star: Star, location: str, output: str | None, tables: Sequence[Table]
) -> Warehouse:
    target_dir = get_output_folder(source_star.spark, "warehouse", output)
    warehouse = Warehouse.copy_of(source_star, target_dir.path, tables)
    _run_stream_load(location, target_dir, tables)
    return warehouse


def _list_dimension_members(
    source_star: Star, warehouse: Warehouse, dimension: Dimension
) -> DataFrame:
    existing_keys_df = source_star.read(dimension).selectExpr(
        dimension.key, "true AS was_stored"
    )
    members_df = warehouse.read(dimension).join(existing_keys_df, dimension.key, "left")
    parent = dimension.parent
    if parent:
        parent_lookup = {parent.key: warehouse.read(parent, parent.natural_key)}
        members_df = look_up(
            members_df, parent_lookup, source=warehouse.read(dimension)
        )
    return members_df.selectExpr(
        f"'{dimension.name}' AS dimension",
        f"{dimension.natural_key} AS natural_key",
        f"{dimension.key} AS member_key",
        "was_stored IS NULL AS is_new",
        f"{MEMBER_LABEL_COLUMNS[dimension]} AS member_label",
        f"string({parent.natural_key if parent else 'NULL'}) AS parent_id",
    )
