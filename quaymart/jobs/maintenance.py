"""Warehouse maintenance jobs: fact deduplication and file compaction."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quaymart.loading.compaction import compact
from quaymart.model.star import CALL, FACT
from quaymart.operators.joins import look_up
from quaymart.operators.sizes import broadcast_if_small
from quaymart.plans.warehouse_audits import compare_tables
from quaymart.sources.star import Star
from quaymart.storage.scratch import Scratch, get_output_folder
from quaymart.storage.tables import replace_table

REMOVED_FACTS = "removed_facts"


def find_duplicate_facts(facts_df: DataFrame, scratch: Scratch) -> DataFrame:
    """Return facts that match a lower-keyed fact on all other columns, with the lowest key as ``kept_fact_key``.

    The first pass shuffles only one hash per fact. The few facts that share a hash are then compared in full.
    """
    value_columns = ", ".join(FACT.columns[1:])
    hashed_df = facts_df.selectExpr(
        FACT.key,
        f"xxhash64({value_columns}) AS digest",
        f"struct({value_columns}) AS content",
    )
    duplicate_hashes_df = scratch.save(
        hashed_df.groupBy("digest").count().filter("count > 1").select("digest")
    )
    candidates_df = scratch.save(
        look_up(hashed_df, {"digest": duplicate_hashes_df}, "semi")
    )
    dedup_keys = ("digest", "content")
    originals_df = candidates_df.groupBy(*dedup_keys).agg(
        F.min(FACT.key).alias("kept_fact_key")
    )
    joined_df = look_up(candidates_df, {dedup_keys: originals_df}, "inner")
    return joined_df.filter(f"{FACT.key} != kept_fact_key").select(
        FACT.key, "kept_fact_key", f"content.{CALL.key}"
    )


def remove_duplicate_facts(
    spark: SparkSession, location: str, output: str | None = None
) -> DataFrame:
    """Write the fact table without the duplicates caused by reprocessing, and return the removed duplicates."""
    facts_df = Star(spark, location).facts
    folder = get_output_folder(spark, "cleaned_facts", output)
    with Scratch(spark) as scratch:
        duplicates_df = replace_table(
            folder.table(REMOVED_FACTS), find_duplicate_facts(facts_df, scratch)
        )
    replace_table(
        folder.table(FACT.name),
        facts_df.join(
            broadcast_if_small(duplicates_df.select(FACT.key)), FACT.key, "anti"
        ),
    )
    return duplicates_df


def compact_warehouse(
    spark: SparkSession, location: str, output: str | None = None
) -> DataFrame:
    """Compact a warehouse's files with facts sorted by date, and return a comparison to verify that no rows changed."""
    source = Star(spark, location)
    return compare_tables(
        source.read,
        compact(source, get_output_folder(spark, "warehouse", output).path).read,
    )
