"""Split staged records into loadable and rejected records.

A record is rejected if it has an invalid cell, or if its call uses a call id that belongs to another
call. A call takes its id from its first valid record, and the first call to use an id keeps it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quaymart.loading.staging import POSITION
from quaymart.model.record import RejectReason
from quaymart.model.star import CALL
from quaymart.operators.cleaning import (
    FAULTS,
    IS_VALID,
    fault_reasons,
    faulty_fields,
    single_fault,
)
from quaymart.operators.joins import anti_join, selective_join, look_up
from quaymart.operators.rows import get_first_per_key
from quaymart.operators.sizes import broadcast_if_small, is_broadcastable
from quaymart.storage.scratch import Scratch


@dataclass(frozen=True)
class ScreeningResult:
    """Staged records and the keys of the calls rejected for a call id conflict."""

    records: DataFrame
    lost_calls: DataFrame
    scratch: Scratch

    def loadable(self) -> DataFrame:
        """Return the valid, conflict-free records in a form that is cheap to re-read for each target table."""
        loadable_df = look_up(
            self.records.filter(IS_VALID).drop(FAULTS),
            {CALL.key: self.lost_calls},
            "anti",
        )
        return (
            loadable_df
            if is_broadcastable(self.lost_calls)
            else self.scratch.save(loadable_df)
        )

    def refused(self, raw_df: DataFrame, *extra_columns: str) -> DataFrame:
        """Return the rejected rows of ``raw_df`` with ``reasons``, ``bad_fields`` and ``extra_columns`` added."""
        validated_df = self.records.selectExpr(
            *sorted({POSITION, FAULTS, CALL.key, *extra_columns})
        )
        conflicts_df = look_up(
            validated_df.filter(IS_VALID), {CALL.key: self.lost_calls}, "semi"
        )
        rejects_df = (
            validated_df.filter(f"NOT {IS_VALID}")
            .unionByName(
                conflicts_df.withColumn(
                    FAULTS, single_fault(RejectReason.CALL_ID_CONFLICT, "call_id")
                )
            )
            .select(
                POSITION,
                fault_reasons().alias("reasons"),
                faulty_fields().alias("bad_fields"),
                *extra_columns,
            )
        )
        if not is_broadcastable(rejects_df):
            # Rejects are rare. Materialize them for an accurate size estimate, which can avoid shuffling the input.
            rejects_df = self.scratch.save(rejects_df)
        return selective_join(raw_df, rejects_df, POSITION).drop(POSITION)


def screen_call_conflicts(
    records: DataFrame, scratch: Scratch, stored_calls: DataFrame | None = None
) -> ScreeningResult:
    """Check staged ``records`` for call id conflicts with each other and with ``stored_calls``."""
    resolved_calls = settle(get_call_candidates(records), scratch, stored_calls)
    return ScreeningResult(
        records, get_rejected_call_keys(resolved_calls, scratch), scratch
    )


def get_call_candidates(records: DataFrame) -> DataFrame:
    """Return the first valid record of each call, with its position and the available call columns."""
    call_columns = [column for column in CALL.columns if column in records.columns]
    return get_first_per_key(
        records.filter(IS_VALID).selectExpr(POSITION, *call_columns),
        [CALL.key],
        POSITION,
    )


def settle(
    candidates: DataFrame,
    scratch: Scratch,
    stored_calls: DataFrame | None,
    prior_rejects: DataFrame | None = None,
) -> DataFrame:
    """Return the candidates not yet stored, flagged with ``has_won``. Calls in ``prior_rejects`` stay rejected."""
    existing_calls = (
        None
        if stored_calls is None
        else scratch.save(_find_matching_calls(stored_calls, candidates))
    )
    new_calls = anti_join(candidates, existing_calls, CALL.key)
    eligible_calls = anti_join(
        new_calls, prior_rejects, CALL.key, candidates
    ).selectExpr(POSITION, CALL.key, "call_id")
    # A call with a null id cannot conflict, so give it its own deduplication group.
    keyed_calls = eligible_calls.withColumn(
        "alone", F.when(F.isnull("call_id"), F.col(CALL.key))
    )
    accepted_calls = anti_join(
        get_first_per_key(keyed_calls, ["call_id", "alone"], POSITION),
        existing_calls,
        "call_id",
        candidates,
    )
    resolved_calls = new_calls.join(
        accepted_calls.selectExpr(CALL.key, "true AS has_won"), CALL.key, "left"
    )
    return scratch.save(resolved_calls.fillna({"has_won": False}))


def get_rejected_call_keys(resolved_calls: DataFrame, scratch: Scratch) -> DataFrame:
    """Return the rejected call keys. They are few, but may need materializing for an accurate size estimate."""
    rejected_keys = resolved_calls.filter("NOT has_won").selectExpr(CALL.key)
    return (
        rejected_keys
        if is_broadcastable(rejected_keys)
        else scratch.save(rejected_keys)
    )


def _find_matching_calls(stored_calls: DataFrame, candidates: DataFrame) -> DataFrame:
    """Return the stored calls that match a candidate on call key or call id, using a single scan."""

    def matches_candidate(column: str) -> Column:
        return F.col(column).isin(
            broadcast_if_small(candidates.selectExpr(column).distinct(), candidates)
        )

    return stored_calls.selectExpr(CALL.key, "call_id").filter(
        matches_candidate(CALL.key) | matches_candidate("call_id")
    )
