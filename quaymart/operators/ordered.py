"""Running totals, ranks and lags over skewed groups.

A window function sends each group to one task, and the placeholder vessel or the busiest port
can account for a third of the rows. Here the rows are range-partitioned evenly, splitting large
groups as needed. Each partition is processed independently, then combined with one carry-in
value that aggregates the group's earlier partitions. The partitions are materialized first,
because their boundaries come from a sample and must not change between the two reads.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from quaymart.storage.scratch import materialize

_SLICE = "_slice"
_CARRY = "_carry"


@dataclass(frozen=True)
class OrderedGroups:
    """Rows ordered within groups, with methods that add aggregates over the preceding rows."""

    _sliced: DataFrame
    _one_slice_per_task: DataFrame
    _group: Sequence[str]
    _order: Sequence[str]

    @classmethod
    def of(
        cls, df: DataFrame, group_by: Sequence[str], order_by: Sequence[str]
    ) -> OrderedGroups:
        """Range-partition ``df``. ``group_by`` must be non-null, and ``order_by`` (ascending) unique within a group."""
        partitioned_df = materialize(
            df.repartitionByRange(*group_by, *order_by).withColumn(
                _SLICE, F.spark_partition_id()
            )
        )
        # A window's own hash partitioning could send several range partitions of a hot group to the same task.
        return cls(
            partitioned_df,
            partitioned_df.repartitionById(len(partitioned_df.inputFiles()), _SLICE),
            group_by,
            order_by,
        )

    @property
    def rows(self) -> DataFrame:
        return self._sliced.drop(_SLICE)

    def with_sum_before(self, name: str, value: Column | str) -> OrderedGroups:
        """Add the sum of ``value`` over the group's preceding rows (0 for the first row)."""
        return self._with(
            name,
            value,
            F.sum,
            lambda local_sum, carry: F.zeroifnull(local_sum) + F.zeroifnull(carry),
        )

    def with_max_before(self, name: str, value: Column | str) -> OrderedGroups:
        """Add the maximum ``value`` over the group's preceding rows (null for the first row)."""
        return self._with(name, value, F.max, F.greatest)

    def with_previous(self, name: str, *columns: str) -> OrderedGroups:
        """Add a struct of the previous row's ordering columns and ``columns`` (null for the first row)."""
        return self.with_max_before(name, F.struct(*self._order, *columns))

    def _with(
        self,
        name: str,
        value: Column | str,
        aggregate: Callable[[Column | str], Column],
        merge: Callable[[Column, Column], Column],
    ) -> OrderedGroups:
        partition_columns = [_SLICE, *self._group]
        # Only a group continuing from an earlier partition has a carry-in, so there is at most one row per partition.
        carry_df = (
            self._sliced.groupBy(*partition_columns)
            .agg(aggregate(value).alias(_CARRY))
            .withColumn(
                _CARRY,
                aggregate(_CARRY).over(_preceding_rows_window(self._group, [_SLICE])),
            )
            .filter(F.col(_CARRY).isNotNull())
        )
        result_df = (
            self._one_slice_per_task.withColumn(
                name,
                aggregate(value).over(
                    _preceding_rows_window(partition_columns, self._order)
                ),
            )
            .join(F.broadcast(carry_df), partition_columns, "left")
            .withColumn(name, merge(F.col(name), F.col(_CARRY)))
            .drop(_CARRY)
        )
        return replace(self, _sliced=result_df, _one_slice_per_task=result_df)


def _preceding_rows_window(
    partition_by: Sequence[str], order_by: Sequence[str]
) -> WindowSpec:
    return (
        Window.partitionBy(*partition_by)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
