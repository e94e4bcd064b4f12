"""Warehouse repair jobs: apply corrected records and merge duplicate vessel and port dimension members."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quaymart.jobs.stream_loads import load_sheet_then_messages
from quaymart.loading.batch import LoadMode, run_batch_load
from quaymart.loading.compaction import compact
from quaymart.loading.corrections import apply_corrections
from quaymart.loading.facts import with_natural_keys
from quaymart.loading.warehouse import Warehouse
from quaymart.model.rejects import CORRECTION_ID, MERGED_MEMBERS
from quaymart.model.star import BERTH, CALL, FACT, PORT, VESSEL, Dimension, Table
from quaymart.operators.joins import look_up
from quaymart.operators.rows import conform_to_schema, union_all
from quaymart.operators.sizes import broadcast_if_small
from quaymart.plans.identity import vessel_identity_clusters
from quaymart.session import wide_rows
from quaymart.sources.sheet import get_sheet_path
from quaymart.sources.star import Star
from quaymart.storage.folders import Folder
from quaymart.storage.scratch import Scratch, materialize, get_output_folder

CORRECTION_TABLES = ("sheet_corrections", "message_corrections")

_OUTPUT_COLUMNS = (
    "call_key",
    "call_id",
    "imo",
    "port_name",
    "arrival_date",
    "containers_handled",
    "operation_time",
)


def read_corrections(spark: SparkSession, location: str) -> list[DataFrame]:
    """Read the sheet corrections and message corrections stored at ``location``."""
    return [
        spark.read.parquet(Folder(spark, location).table(name).path)
        for name in CORRECTION_TABLES
    ]


def reload_quarantined_rows(
    spark: SparkSession, location: str, output: str | None = None
) -> DataFrame:
    """Load the sheet and the messages, then apply their corrections twice to demonstrate idempotency.

    Returns each correction's first outcome and, if it loaded, its fact row and the fact count for that call.
    """
    warehouse = load_sheet_then_messages(spark, location, output)
    outcomes_df = apply_corrections(warehouse, *read_corrections(spark, location))
    apply_corrections(warehouse, *read_corrections(spark, location))

    facts_df = warehouse.read(FACT)
    with wide_rows(spark):
        new_facts_df = materialize(
            facts_df.join(
                broadcast_if_small(outcomes_df.select(FACT.key).dropna()),
                FACT.key,
                "semi",
            )
        )
    fact_counts_df = facts_df.groupBy(CALL.key).agg(F.count("*").alias("call_facts"))
    enriched_df = look_up(
        with_natural_keys(new_facts_df, warehouse),
        {CALL.key: fact_counts_df},
        source=new_facts_df,
    )
    report_df = look_up(
        outcomes_df,
        {FACT.key: enriched_df.select(FACT.key, *_OUTPUT_COLUMNS, "call_facts")},
    )
    return report_df.select(
        "source", CORRECTION_ID, "outcome", "reasons", *_OUTPUT_COLUMNS, "call_facts"
    )


def merge_members(
    spark: SparkSession, location: str, vessel_clusters_df: DataFrame
) -> DataFrame:
    """Merge vessels by cluster (imo, cluster_id) and ports by trimmed, case-insensitive name.

    A group's canonical member is the one with the most facts, with ties broken by lowest natural key.
    Duplicates are removed, their facts and berths are remapped to it, and ``merged_members`` records
    the mapping so that later loads resolve to it too. If anything is merged, the warehouse is rewritten
    with ``compact``. Returns every pre-merge member with its fact count and canonical member.
    """
    star = Star(spark, location)
    vessels_df = star.read(VESSEL).join(
        vessel_clusters_df.select("imo", "cluster_id"), "imo", "left"
    )
    unclustered_key = F.when(F.isnull("cluster_id"), F.col(VESSEL.key))
    grouped_members = {
        VESSEL: vessels_df.withColumn(
            "group", F.struct("cluster_id", unclustered_key.alias("loner"))
        ),
        PORT: star.read(PORT).withColumn("group", F.lower(F.trim("port_name"))),
    }
    members_df = materialize(
        union_all(
            _with_canonical_member(star, dimension, df)
            for dimension, df in grouped_members.items()
        )
    )
    with Scratch(spark) as scratch:
        merges_df, merge_count = scratch.save_counted(
            conform_to_schema(
                members_df.filter("member_key != main_key"), MERGED_MEMBERS.schema
            )
        )
        if merge_count:
            key_mappings = {
                dimension.key: merges_df.filter(
                    F.col("dimension") == dimension.name
                ).selectExpr(
                    f"member_key AS {dimension.key}",
                    f"main_key AS main_{dimension.key}",
                )
                for dimension in grouped_members
            }
            updated_tables = {
                table: _remap_foreign_keys(star, table, key_mappings)
                for table in (FACT, BERTH)
            }
            updated_tables |= {
                table: star.read(table).join(key_mappings[table.key], table.key, "anti")
                for table in grouped_members
            }
            compact(
                star,
                location,
                updated_tables
                | {
                    MERGED_MEMBERS: _resolve_merge_chains(
                        star.read(MERGED_MEMBERS), merges_df
                    )
                },
            )
    return members_df


def merge_dimension_members(
    spark: SparkSession, location: str, output: str | None = None
) -> DataFrame:
    """Append the sheet to a warehouse copy, merge duplicate members, and report fact counts before and after."""
    target_path = get_output_folder(spark, "warehouse", output).path
    Warehouse.copy_of(Star(spark, location), target_path)
    run_batch_load(spark, get_sheet_path(spark, location), target_path, LoadMode.APPEND)
    members_df = merge_members(
        spark, target_path, vessel_identity_clusters(spark, location)
    )
    merged_star = Star(spark, target_path)

    def get_key_references(table: Table, dimension: Dimension, role: str) -> DataFrame:
        label_exprs = (f"'{dimension.name}' AS dimension", f"true AS {role}")
        return merged_star.read(table).selectExpr(
            f"{dimension.key} AS member_key", *label_exprs
        )

    reference_dfs = [get_key_references(BERTH, PORT, "berth")]
    for dimension in (VESSEL, PORT):
        reference_dfs += [
            get_key_references(dimension, dimension, "member"),
            get_key_references(FACT, dimension, "fact"),
        ]
    join_keys = ["dimension", "member_key"]
    roles = ("member", "fact", "berth")
    counts_df = (
        union_all(reference_dfs)
        .groupBy(*join_keys)
        .agg(*(F.count(role).alias(role) for role in roles))
    )
    return members_df.join(counts_df, join_keys, "left").selectExpr(
        "dimension",
        "natural_key",
        "main_natural_key",
        "facts AS facts_before",
        "zeroifnull(member) > 0 AS is_kept",
        "zeroifnull(fact) AS facts_after",
        f"IF(dimension = '{PORT.name}', zeroifnull(berth), NULL) AS berths_after",
    )


def load_after_member_merge(
    spark: SparkSession, location: str, output: str | None = None
) -> DataFrame:
    """Merge duplicate members in a warehouse copy, then append the sheet to show that merges persist across loads.

    Returns each merged natural key with its canonical member, that member's fact counts before and
    after the load, and whether the load reinserted the duplicate.
    """
    target_path = get_output_folder(spark, "warehouse", output).path
    Warehouse.copy_of(Star(spark, location), target_path)
    merge_members(spark, target_path, vessel_identity_clusters(spark, location))
    star = Star(spark, target_path)
    # Materialize first: within one plan, Spark treats two scans of a directory as identical even if their files differ.
    counts_before_df = materialize(
        _count_facts_per_member(star.read(FACT), "main_facts_before")
    )
    run_batch_load(spark, get_sheet_path(spark, location), target_path, LoadMode.APPEND)
    join_keys = ("dimension", "main_key")
    counts_df = _count_facts_per_member(star.read(FACT), "main_facts_after").join(
        counts_before_df, list(join_keys), "left"
    )
    members_df = union_all(
        star.read(dimension).selectExpr(
            f"'{dimension.name}' AS dimension",
            f"{dimension.natural_key} AS natural_key",
            "true AS is_member",
        )
        for dimension in (VESSEL, PORT)
    )
    lookups = {
        join_keys: counts_df,
        ("dimension", "natural_key"): members_df.distinct(),
    }
    return look_up(star.read(MERGED_MEMBERS), lookups).selectExpr(
        "dimension",
        "natural_key",
        "main_natural_key",
        "zeroifnull(main_facts_before) AS main_facts_before",
        "zeroifnull(main_facts_after) AS main_facts_after",
        "is_member IS TRUE AS is_member_again",
    )


def _count_facts_per_member(facts_df: DataFrame, count_column: str) -> DataFrame:
    stack_args = ", ".join(
        f"'{dimension.name}', {dimension.key}" for dimension in (VESSEL, PORT)
    )
    unpivoted_df = facts_df.selectExpr(
        f"stack(2, {stack_args}) AS (dimension, main_key)"
    )
    return unpivoted_df.groupBy(*unpivoted_df.columns).agg(
        F.count("*").alias(count_column)
    )


def _resolve_merge_chains(
    existing_merges_df: DataFrame, new_merges_df: DataFrame
) -> DataFrame:
    """Combine existing and new merges, flattening transitive mappings so loads never have to resolve a chain."""
    successors_df = new_merges_df.selectExpr(
        "dimension",
        "member_key AS main_key",
        "struct(main_key, main_natural_key) AS successor",
    )
    resolved_df = look_up(
        existing_merges_df, {("dimension", "main_key"): successors_df}
    ).withColumns(
        {
            name: F.coalesce(f"successor.{name}", name)
            for name in ("main_key", "main_natural_key")
        }
    )
    return resolved_df.select(new_merges_df.columns).union(new_merges_df)


def _with_canonical_member(
    star: Star, dimension: Dimension, grouped_df: DataFrame
) -> DataFrame:
    members_df = grouped_df.join(
        star.facts.groupBy(dimension.key).count(), dimension.key, "left"
    ).selectExpr(
        f"'{dimension.name}' AS dimension",
        f"{dimension.key} AS member_key",
        f"{dimension.natural_key} AS natural_key",
        "zeroifnull(count) AS facts",
        "group",
    )
    canonical = F.min(F.struct(-F.col("facts"), "natural_key", "member_key"))
    canonical_df = members_df.groupBy("group").agg(
        canonical.member_key.alias("main_key"),
        canonical.natural_key.alias("main_natural_key"),
    )
    return look_up(members_df, {"group": canonical_df}).drop("group")


def _remap_foreign_keys(
    star: Star, table: Table, key_mappings: dict[str, DataFrame]
) -> DataFrame:
    lookups = {
        key: mapping_df
        for key, mapping_df in key_mappings.items()
        if key in table.columns
    }
    remapped_df = look_up(star.read(table), lookups).withColumns(
        {key: F.coalesce(f"main_{key}", key) for key in lookups}
    )
    return remapped_df.select(*table.columns)
