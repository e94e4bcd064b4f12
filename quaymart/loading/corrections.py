"""Loads corrected versions of quarantined rows and dead letters.

A correction fully replaces its rejected record. The replacement is revalidated and becomes a fact
or a new rejected record within one increment, so every record is always exactly one of the two.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quaymart.loading.increment import REPLACES, Increment, load_increment
from quaymart.loading.staging import POSITION
from quaymart.loading.warehouse import Warehouse
from quaymart.model.rejects import (
    CORRECTION_ID,
    DEAD_LETTERS,
    QUARANTINE,
    REJECT_KEY,
    REPLACED_REJECTS,
    RejectTable,
)
from quaymart.model.star import FACT
from quaymart.operators.cleaning import validate
from quaymart.operators.joins import look_up
from quaymart.operators.rows import union_all
from quaymart.session import wide_rows
from quaymart.sources.messages import OFFSET, validate_messages
from quaymart.sources.sheet import FILE_ID, ROW_NO
from quaymart.storage.scratch import Scratch, materialize


@dataclass(frozen=True)
class _CorrectionSource:
    """A source's reject table, the predicate selecting its correctable records, and the column identifying a record."""

    name: str
    rejects: RejectTable
    scope: str
    place: str


# Corrections are treated as a single source, in this order.
_SHEET_SOURCE = _CorrectionSource("sheet", QUARANTINE, f"{FILE_ID} IS NULL", ROW_NO)
_MESSAGE_SOURCE = _CorrectionSource("message", DEAD_LETTERS, "true", OFFSET)


def apply_corrections(
    warehouse: Warehouse, sheet_df: DataFrame, messages_df: DataFrame
) -> DataFrame:
    """Apply corrected sheet rows and messages, each with a ``correction_id`` that increases in submission order.

    Returns each correction's ``source``, id, ``outcome``, ``reasons`` and ``fact_key``. The outcome is
    ``superseded`` if a later correction targets the same record, ``ignored`` if that record is not
    rejected, and otherwise ``loaded`` or ``refused``. Reapplying the same corrections is a no-op.
    """
    corrections = {_SHEET_SOURCE: sheet_df, _MESSAGE_SOURCE: messages_df}
    with wide_rows(warehouse.spark), Scratch(warehouse.spark) as scratch:
        matched_df = scratch.save(
            union_all(
                _match_to_rejects(warehouse, source, df)
                for source, df in corrections.items()
            )
        )
        pending_df = matched_df.filter(
            f"is_latest AND {REPLACES} IS NOT NULL AND applied IS DISTINCT FROM {CORRECTION_ID}"
        )
        if not pending_df.isEmpty():
            load_increment(
                warehouse, _build_increment(warehouse, corrections, pending_df), scratch
            )
        return materialize(_get_outcomes(warehouse, matched_df))


def _match_to_rejects(
    warehouse: Warehouse, source: _CorrectionSource, corrections_df: DataFrame
) -> DataFrame:
    """Join each correction to the rejected record it targets and the correction last ``applied`` to that record."""
    grouped_rejects = (
        warehouse.read(source.rejects).filter(source.scope).groupBy(source.place)
    )
    latest_rejects_df = grouped_rejects.agg(
        F.max(REJECT_KEY).alias(REPLACES),
        F.max_by(CORRECTION_ID, REJECT_KEY).alias("applied"),
    )
    keys_df = corrections_df.select(CORRECTION_ID, source.place)
    targets_df = (
        keys_df.groupBy(source.place)
        .agg(F.max(CORRECTION_ID).alias("latest"))
        .join(latest_rejects_df, source.place, "left")
    )
    return look_up(keys_df, {source.place: targets_df}).selectExpr(
        f"'{source.name}' AS source",
        CORRECTION_ID,
        f"{CORRECTION_ID} = greatest(latest, applied) AS is_latest",
        REPLACES,
        "applied",
    )


def _build_increment(
    warehouse: Warehouse,
    corrections: dict[_CorrectionSource, DataFrame],
    pending_df: DataFrame,
) -> Increment:
    originals = {}
    for rank, (source, df) in enumerate(corrections.items()):
        source_pending_df = pending_df.filter(F.col("source") == source.name).select(
            CORRECTION_ID, REPLACES
        )
        position = F.struct(
            F.lit(rank).alias("rank"), F.col(source.place).alias("place")
        )
        originals[source.rejects] = df.join(
            source_pending_df, CORRECTION_ID
        ).withColumn(POSITION, position)
    validated_df = union_all(
        [validate(originals[QUARANTINE]), validate_messages(originals[DEAD_LETTERS])]
    )
    received_at_df = warehouse.read(DEAD_LETTERS).selectExpr(
        f"{REJECT_KEY} AS {REPLACES}", "received_at"
    )
    originals[DEAD_LETTERS] = originals[DEAD_LETTERS].join(received_at_df, REPLACES)
    return Increment(
        warehouse.table(FACT).next_part("corrections-"), validated_df, originals
    )


def _get_outcomes(warehouse: Warehouse, matched_df: DataFrame) -> DataFrame:
    successors_df = warehouse.read(REPLACED_REJECTS).toDF(REPLACES, "successor")
    current_key = F.when(F.col("is_latest"), F.coalesce("successor", REPLACES))
    resolved_df = look_up(matched_df, {REPLACES: successors_df}).withColumn(
        REJECT_KEY, current_key
    )
    rejected_df = union_all(
        warehouse.read(table).select(REJECT_KEY, "reasons")
        for table in (QUARANTINE, DEAD_LETTERS)
    )
    return look_up(resolved_df, {REJECT_KEY: rejected_df}).selectExpr(
        "source",
        CORRECTION_ID,
        f"""CASE WHEN NOT is_latest THEN 'superseded' WHEN {REJECT_KEY} IS NULL THEN 'ignored'
            WHEN reasons IS NULL THEN 'loaded' ELSE 'refused' END AS outcome""",
        "reasons",
        f"IF(reasons IS NULL, {REJECT_KEY}, NULL) AS {FACT.key}",
    )
