"""Loads one increment of records, such as a whole sheet or a micro-batch of messages.

Every step is idempotent and the facts are committed last, so a load that fails at any point
can be completed by rerunning it with the same load id.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import DataFrame

from quaymart.concurrency import run_concurrently
from quaymart.loading.facts import write_facts
from quaymart.loading.members import (
    insert_new_calls,
    insert_new_members,
    get_dimension_inputs,
)
from quaymart.loading.screening import ScreeningResult, screen_call_conflicts
from quaymart.loading.staging import SERIAL, stage_records
from quaymart.loading.warehouse import Warehouse
from quaymart.model.rejects import (
    REJECTED_CALLS,
    REJECT_KEY,
    REPLACED_REJECTS,
    RejectTable,
)
from quaymart.model.star import CALL, FACT, TABLES, Dimension, Table
from quaymart.operators.joins import anti_join
from quaymart.storage.folders import Folder
from quaymart.storage.scratch import Scratch

log = logging.getLogger(__name__)

# Column on a corrected record that holds the key of the rejected record it replaces.
REPLACES = "replaces"


@dataclass(frozen=True)
class Increment:
    """Records to load: ``checked`` holds their cleaned values and ``faults``, and ``originals`` the raw input.

    Both have a unique ``position``. Originals are keyed by the table they are written to if
    rejected. ``set_aside`` is written unchanged. With ``lasting_losses``, a call rejected for a
    conflict in an earlier increment that also set this flag stays rejected.
    """

    load_id: str
    checked: DataFrame
    originals: Mapping[RejectTable, DataFrame]
    set_aside: Mapping[RejectTable, DataFrame] = field(default_factory=dict)
    lasting_losses: bool = False


@dataclass(frozen=True)
class LoadReport:
    """Row counts for a load. ``rows_written`` is keyed by table name, and is empty if the load was skipped.

    ``set_aside`` counts the input that produced no records, such as rejected files and malformed lines.
    """

    load_id: str
    rows_read: int = 0
    rows_refused: int = 0
    rows_written: dict[str, int] = field(default_factory=dict)
    set_aside: dict[str, int] = field(default_factory=dict)

    @property
    def outcome(self) -> str:
        return "loaded" if self.rows_written else "skipped"

    def __str__(self) -> str:
        write_summary = "".join(
            f", {row_count} to {table}"
            for table, row_count in (self.rows_written | self.set_aside).items()
        )
        return f"{self.load_id} {self.outcome}: {self.rows_read} read, {self.rows_refused} refused{write_summary}"


def load_increment(
    warehouse: Warehouse,
    increment: Increment,
    scratch: Scratch,
    tables: Sequence[Table] = TABLES,
) -> LoadReport:
    """Write rejected records to the reject tables and load the rest into ``tables``.

    All passes over the records run outside the warehouse lock, so they do not block other loads.
    """
    load_id = increment.load_id
    dimensions = [table for table in tables if isinstance(table, Dimension)]
    staged = stage_records(
        increment.checked,
        scratch,
        None if FACT in tables else get_dimension_inputs(dimensions),
    )
    with warehouse.turn():
        records_df = staged.numbered_from(warehouse.reserve_keys(staged.serials))
    previously_rejected_df = (
        warehouse.stored(REJECTED_CALLS) if increment.lasting_losses else None
    )
    rows_written, rejected_input_counts = {}, {}
    if CALL in tables:
        rows_written[CALL.name], rejected_calls_df = insert_new_calls(
            warehouse, records_df, scratch, previously_rejected_df
        )
        screening = ScreeningResult(records_df, rejected_calls_df, scratch)
    else:
        screening = screen_call_conflicts(records_df, scratch, warehouse.stored(CALL))

    def write_rejects() -> int:
        for table, df in increment.set_aside.items():
            rejected_input_counts[table.name] = warehouse.set_aside(table, df, load_id)
        if REPLACES in records_df.columns:
            warehouse.set_aside(
                REPLACED_REJECTS,
                records_df.select(REPLACES, SERIAL).toDF(REJECT_KEY, "successor"),
                load_id,
            )
        if increment.lasting_losses:
            _record_rejected_calls(
                warehouse,
                anti_join(screening.lost_calls, previously_rejected_df, CALL.key),
                load_id,
            )
        rejects_by_table = {
            table: screening.refused(df, SERIAL)
            for table, df in increment.originals.items()
        }
        return sum(
            warehouse.set_aside(
                table, df.withColumnRenamed(SERIAL, REJECT_KEY), load_id
            )
            for table, df in rejects_by_table.items()
        )

    def load_valid_records(part: Folder) -> None:
        loadable_df = screening.loadable()
        rows_written.update(
            insert_new_members(
                warehouse,
                loadable_df,
                scratch,
                [table for table in dimensions if table is not CALL],
            )
        )
        if FACT in tables:
            rows_written[FACT.name] = write_facts(loadable_df, warehouse, part)
        part.create()

    with warehouse.table(FACT).new_part(load_id) as part:
        rows_rejected, _ = run_concurrently(
            warehouse.spark, [write_rejects, partial(load_valid_records, part)]
        )
    report = LoadReport(
        load_id, staged.count, rows_rejected, rows_written, rejected_input_counts
    )
    log.info("%s", report)
    return report


def _record_rejected_calls(
    warehouse: Warehouse, rejected_calls_df: DataFrame, load_id: str
) -> None:
    """Persist rejected calls, if any. Most increments have none, so this avoids empty files for later loads to open."""
    if not rejected_calls_df.isEmpty():
        warehouse.set_aside(REJECTED_CALLS, rejected_calls_df, load_id)
