"""Skew-tolerant running totals, row numbers and lag values over groups of any size.

A window function processes each group in a single task. This module range-partitions rows by
group and sort key instead, so large groups are split across evenly sized partitions (slices).
Each slice is aggregated independently, then combined with the group's carry-over from the
preceding slices.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from cuadre.operators.joins import lookup
from cuadre.sources.scratch import materialize_measured

_SLICE_COLUMN = "_slice"
_SLICE_POSITION_COLUMN = "_place_in_slice"
_GLOBAL_GROUP_COLUMN = "_only_group"

# monotonically_increasing_id stores the row index within a partition in its low 33 bits.
_MAX_ROWS_PER_SLICE = 2**33


@dataclass(frozen=True)
class PrecedingAggregate:
    """An aggregate of ``value`` over the preceding rows in a group, excluding the current row.

    ``over_rows`` is the window function and ``of_slice`` the equivalent grouped aggregate.
    ``combine`` merges the result within the current slice with the carry-over from earlier slices.
    """

    value: Column
    over_rows: Callable[[Column], Column]
    of_slice: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]

    @classmethod
    def total(cls, value: Column) -> PrecedingAggregate:
        """Sum of the preceding values, or 0 if there are none."""
        return cls(
            value,
            F.sum,
            F.sum,
            lambda local, carry: F.zeroifnull(local) + F.zeroifnull(carry),
        )

    @classmethod
    def count(cls) -> PrecedingAggregate:
        """Number of preceding rows."""
        return cls.total(F.lit(1))

    @classmethod
    def maximum(cls, value: Column) -> PrecedingAggregate:
        """Maximum of the preceding values, or null if there are none."""
        return cls(value, F.max, F.max, F.greatest)

    @classmethod
    def latest(cls, value: Column) -> PrecedingAggregate:
        """Last non-null preceding value, or null if there is none."""
        return cls(
            value,
            lambda column: F.last(column, ignorenulls=True),
            lambda column: F.max_by(
                column, F.when(column.isNotNull(), F.col(_SLICE_POSITION_COLUMN))
            ),
            F.coalesce,
        )


@dataclass(frozen=True)
class OrderedGroups:
    """Rows sorted within groups. Create with ``of`` and read the result from ``rows``."""

    _sliced: DataFrame
    _groups: Sequence[str]
    _cut_groups: DataFrame
    _slices: int
    _one_task_per_slice: bool = False

    @classmethod
    def of(
        cls, df: DataFrame, group_cols: Sequence[str], *order_by: Column | str
    ) -> OrderedGroups:
        """Sort and materialize ``df``. With no ``group_cols``, the whole table is one group.

        Range boundaries are sampled, so the slices must be materialized: a retried task has to
        read the same rows that its slice's aggregates were computed from.
        """
        ordered = df.repartitionByRange(*group_cols, *order_by).sortWithinPartitions(
            *group_cols, *order_by
        )
        if not group_cols:
            ordered = ordered.withColumn(_GLOBAL_GROUP_COLUMN, F.lit(0))
            group_cols = [_GLOBAL_GROUP_COLUMN]
        indexed = ordered.withColumns(
            {
                _SLICE_COLUMN: F.spark_partition_id(),
                _SLICE_POSITION_COLUMN: F.monotonically_increasing_id()
                % _MAX_ROWS_PER_SLICE,
            }
        )
        sliced, max_slice_id = materialize_measured(
            indexed, "slices", F.max(_SLICE_COLUMN)
        )
        # A group that spans slices contains the first row of a slice, so one row per slice is
        # enough to identify all such groups.
        first_rows = sliced.where(
            (F.col(_SLICE_POSITION_COLUMN) == 0) & (F.col(_SLICE_COLUMN) > 0)
        )
        return cls(
            sliced, group_cols, first_rows.select(*group_cols), (max_slice_id or 0) + 1
        )

    @property
    def rows(self) -> DataFrame:
        return self._sliced.drop(
            _SLICE_COLUMN, _SLICE_POSITION_COLUMN, _GLOBAL_GROUP_COLUMN
        )

    def where(self, condition: Column) -> OrderedGroups:
        """Filter rows, preserving their order."""
        return replace(self, _sliced=self._sliced.where(condition))

    def with_earlier(self, **aggregates: PrecedingAggregate) -> OrderedGroups:
        """Add one column per named aggregate, computed over the preceding rows in each group."""
        slice_window = _before(
            Window.partitionBy(*self._groups, _SLICE_COLUMN).orderBy(
                _SLICE_POSITION_COLUMN
            )
        )
        output_cols = {
            name: agg.combine(
                agg.over_rows(agg.value).over(slice_window), F.col(f"_far_{name}")
            )
            for name, agg in aggregates.items()
        }
        carry_aggs = {f"_far_{name}": agg for name, agg in aggregates.items()}
        result = (
            self._with_earlier_slices(carry_aggs)
            .withColumns(output_cols)
            .drop(*carry_aggs)
        )
        return replace(self, _sliced=result, _one_task_per_slice=True)

    def _with_earlier_slices(
        self, aggregates: dict[str, PrecedingAggregate]
    ) -> DataFrame:
        """Add each aggregate's carry-over: its value over the group's rows in earlier slices."""
        if self._slices == 1:
            return self._sliced.withColumns(dict.fromkeys(aggregates, F.lit(None)))
        boundary_groups = F.broadcast(self._cut_groups)
        boundary_rows = lookup(
            self._sliced, boundary_groups, self._groups, "left_semi", match_nulls=True
        )
        keys = [*self._groups, _SLICE_COLUMN]
        # Only a slice's first and last groups can cross a boundary: at most two rows per slice.
        per_slice = boundary_rows.groupBy(keys).agg(
            *(agg.of_slice(agg.value).alias(name) for name, agg in aggregates.items())
        )
        carry_window = _before(Window.partitionBy(*self._groups).orderBy(_SLICE_COLUMN))
        carry_over = per_slice.withColumns(
            {
                name: agg.over_rows(F.col(name)).over(carry_window)
                for name, agg in aggregates.items()
            }
        )
        df = self._sliced
        if not self._one_task_per_slice:
            df = df.repartitionById(self._slices, _SLICE_COLUMN)
        return lookup(df, F.broadcast(carry_over), keys, match_nulls=True)


def with_rank(
    df: DataFrame,
    output_col: str,
    group_cols: Sequence[str],
    score: Column,
    id_col: str,
) -> DataFrame:
    """Add each row's rank within its group by ascending ``score``. Ties share a rank.

    ``id_col`` is a secondary sort key that lets large ties be split across slices.
    """
    ordered = OrderedGroups.of(
        df.withColumn("_score", score), group_cols, "_score", id_col
    )
    current_score = F.struct("_score")
    rank_at_change = F.when(
        ~current_score.eqNullSafe(F.col("_previous")), F.col("_ahead") + 1
    )
    ranked = ordered.with_earlier(
        _ahead=PrecedingAggregate.count(),
        _previous=PrecedingAggregate.latest(current_score),
    )
    ranked = ranked.with_earlier(_tie=PrecedingAggregate.maximum(rank_at_change))
    return ranked.rows.select(
        *df.columns, F.coalesce(rank_at_change, "_tie").alias(output_col)
    )


def _before(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)
