"""Stage typed records on disk for downstream steps, so the input is parsed and validated only once."""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from quaymart.operators.cleaning import FAULTS
from quaymart.storage.scratch import Scratch

# A record's unique position in source order.
POSITION = "position"

# A record's surrogate key, taken from the warehouse's key sequence.
SERIAL = "serial"

# A record's partition id and its row index in that partition (the low 33 bits of monotonically_increasing_id).
_PARTITION_ID = "_task"
_ROW_INDEX = "_slot"
_ROW_LOCATION_EXPRS = (
    f"spark_partition_id() AS {_PARTITION_ID}",
    f"monotonically_increasing_id() & {2**33 - 1} AS {_ROW_INDEX}",
)


@dataclass(frozen=True)
class StagedRecords:
    """``count`` validated records, written from ``tasks`` partitions of at most ``slots`` rows each."""

    _placed: DataFrame
    count: int
    tasks: int
    slots: int

    @property
    def records(self) -> DataFrame:
        return self._placed.drop(_PARTITION_ID, _ROW_INDEX)

    @property
    def serials(self) -> int:
        """The size of the key range the records need. Uneven partitions leave gaps in it."""
        return self.tasks * self.slots

    def numbered_from(self, first_key: int) -> DataFrame:
        """Return the records with a unique ``serial``, assigned without a sort, shuffle or extra pass."""
        serial_expr = (
            f"{first_key}L + {_PARTITION_ID} * {self.slots}L + {_ROW_INDEX} AS {SERIAL}"
        )
        return self._placed.selectExpr(
            f"* EXCEPT ({_PARTITION_ID}, {_ROW_INDEX})", serial_expr
        )


def stage_records(
    validated_df: DataFrame, scratch: Scratch, columns: Collection[str] | None = None
) -> StagedRecords:
    """Write ``validated_df`` to scratch space, optionally pruned to ``columns`` plus those that screening needs."""
    selected_columns = (
        ["*"]
        if columns is None
        else sorted({POSITION, FAULTS, "call_key", "call_id", *columns})
    )
    observation = Observation()
    indexed_df = validated_df.selectExpr(
        *selected_columns, *_ROW_LOCATION_EXPRS
    ).observe(
        observation,
        F.expr("count(*) AS count"),
        F.expr(f"coalesce(max({_PARTITION_ID}) + 1, 0) AS tasks"),
        F.expr(f"coalesce(max({_ROW_INDEX}) + 1, 0) AS slots"),
    )
    return StagedRecords(scratch.save(indexed_df), **observation.get)
