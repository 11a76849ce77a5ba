"""Running aggregates over ordered groups of any size.

A window function processes each group in a single task. This module first range-partitions rows by
(group, order) into evenly sized slices, so a large group spans many slices. Windows run within each
slice, and carry-over values from earlier slices are merged in from a table of two rows per slice.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from ordermill.functions.numbers import null_to_zero
from ordermill.scratch import materialize_with_metrics

_SLICE = "_slice"
_GROUP = "_group"


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate over the rows preceding the current row in its group."""

    value: Column
    over_earlier: Callable[[Column, WindowSpec], Column]
    of_slice: Callable[[Column, Column], Column]
    combine: Callable[[Column, Column], Column]


def _preceding_rows_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def sum_before(value: Column) -> RunningAggregate:
    """Build a running sum over the preceding rows, which is 0 for the first row."""
    return RunningAggregate(
        value,
        over_earlier=lambda column, window: F.sum(column).over(
            _preceding_rows_frame(window)
        ),
        of_slice=lambda column, order: F.sum(column),
        combine=lambda partial, carry: null_to_zero(partial) + null_to_zero(carry),
    )


def min_before(value: Column) -> RunningAggregate:
    """Build a running minimum over the preceding rows, ignoring nulls."""
    return RunningAggregate(
        value,
        over_earlier=lambda column, window: F.min(column).over(
            _preceding_rows_frame(window)
        ),
        of_slice=lambda column, order: F.min(column),
        combine=F.least,
    )


def previous_value(value: Column) -> RunningAggregate:
    """Build a one-row lag. `value` must be non-null, so wrap nullable values in a struct."""
    return RunningAggregate(
        value,
        over_earlier=lambda column, window: F.lag(column).over(window),
        of_slice=F.max_by,
        combine=F.coalesce,
    )


@dataclass(frozen=True)
class OrderedRows:
    """Grouped rows with an ascending sort key that is unique within each group.

    `is_placed` indicates that each slice is already in its own partition.
    """

    sliced: DataFrame
    group: Sequence[str]
    order: Sequence[str]
    slice_count: int
    is_placed: bool = False

    @classmethod
    def of(
        cls,
        df: DataFrame,
        group: Sequence[str],
        order: Sequence[str],
        split: bool = True,
    ) -> OrderedRows:
        """Range-partition `df` into slices. Use `split=False` only if each group fits one task."""
        if not split:
            return cls(df.withColumn(_SLICE, F.lit(0)), group, order, 1)
        # Range boundaries come from a sample, so materialize the slices to keep them stable.
        partitioned_df = df.repartitionByRange(*group, *order).withColumn(
            _SLICE, F.spark_partition_id()
        )
        sliced_df, metrics = materialize_with_metrics(
            partitioned_df, last=null_to_zero(F.max(_SLICE))
        )
        return cls(sliced_df, group, order, metrics["last"] + 1)

    @property
    def rows(self) -> DataFrame:
        """The rows with the running aggregates added so far."""
        return self.sliced.drop(_SLICE)

    def with_running(self, **columns: RunningAggregate) -> OrderedRows:
        """Add one column per running aggregate."""
        slice_window = Window.partitionBy(_SLICE, *self.group).orderBy(*self.order)
        # Hash partitioning by slice ID would give some tasks several slices and others none.
        partitioned_df = self.sliced
        if self.slice_count > 1 and not self.is_placed:
            partitioned_df = partitioned_df.repartitionById(self.slice_count, _SLICE)
        partial_df = partitioned_df.withColumns(
            {
                name: agg.over_earlier(agg.value, slice_window)
                for name, agg in columns.items()
            }
        )
        if self.slice_count == 1:
            carry_cols = dict.fromkeys(columns, F.lit(None))
        else:
            carry_df = F.broadcast(self._carries(columns))
            partial_df = partial_df.withColumn(_GROUP, self._group()).join(
                carry_df, [_SLICE, _GROUP], "left"
            )
            carry_cols = {name: F.col("_carried")[name] for name in columns}
        combined_cols = {
            name: agg.combine(F.col(name), carry_cols[name])
            for name, agg in columns.items()
        }
        result_df = partial_df.withColumns(combined_cols).drop(_GROUP, "_carried")
        return replace(self, sliced=result_df, is_placed=True)

    def _group(self) -> Column:
        return F.struct(*self.group) if self.group else F.lit(0)

    def _carries(self, columns: dict[str, RunningAggregate]) -> DataFrame:
        """Compute carry-over values per slice. Only a slice's last group can span into the next."""
        df = self.sliced.withColumn(_GROUP, self._group())
        if self.group:
            boundary_groups = (
                df.groupBy(_SLICE).agg(F.max(_GROUP).alias(_GROUP)).select(_GROUP)
            )
            df = df.join(F.broadcast(boundary_groups), _GROUP, "left_semi")
        sort_key = F.struct(*self.order)
        slice_aggregates = df.groupBy(_GROUP, _SLICE).agg(
            *[
                agg.of_slice(agg.value, sort_key).alias(name)
                for name, agg in columns.items()
            ]
        )
        group_window = Window.partitionBy(_GROUP).orderBy(_SLICE)
        carry_cols = [
            agg.over_earlier(F.col(name), group_window).alias(name)
            for name, agg in columns.items()
        ]
        return slice_aggregates.select(
            _SLICE, _GROUP, F.struct(*carry_cols).alias("_carried")
        )


def build_validity_periods(
    entries: OrderedRows,
    state: Sequence[str],
    time: str,
    number: str,
    **measures: Column,
) -> DataFrame:
    """Collapse consecutive entries with equal `state` into numbered validity periods.

    Returns the group, `number` counting from 1, the state, `valid_from` (the `time` of the
    period's first entry), `valid_to` (the next period's `valid_from`) and the sum of each measure.
    """
    current_state = F.struct(*state)
    starts_period = ~current_state.eqNullSafe(F.col("_previous"))
    numbered_df = (
        entries.with_running(_previous=previous_value(current_state))
        .with_running(_opened=sum_before(starts_period.cast("int")))
        .rows.withColumn(
            number, (F.col("_opened") + starts_period.cast("int")).cast("int")
        )
    )
    # An entry that starts a period also ends the previous one, so one aggregation finds both bounds.
    ends_previous = starts_period & (F.col(number) > 1)
    period_offsets = F.when(ends_previous, F.array(F.lit(0), F.lit(1))).otherwise(
        F.array(F.lit(0))
    )
    in_period = F.col("_back") == 0
    return (
        numbered_df.withColumn("_back", F.explode(period_offsets))
        .groupBy(*entries.group, (F.col(number) - F.col("_back")).alias(number))
        .agg(
            *[F.max(F.when(in_period, F.col(name))).alias(name) for name in state],
            F.max(F.when(in_period & starts_period, F.col(time))).alias("valid_from"),
            F.max(F.when(~in_period, F.col(time))).alias("valid_to"),
            *[
                F.sum(F.when(in_period, value)).alias(name)
                for name, value in measures.items()
            ],
        )
    )
