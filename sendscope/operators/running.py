"""Skew-aware running aggregates over ordered groups.

A window processes each group in a single task, so ``Groups`` first detects heavy (skewed) groups.
Regular groups use a plain window. Heavy groups are range-partitioned into slices that are processed
in parallel, and each slice is then merged with the aggregate of the preceding slices. Both paths
return the same values, so skew detection affects only performance.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from sendscope.operators.joins import lookup_join
from sendscope.session import get_parallelism
from sendscope.sources.workspace import materialize

HEAVY_ROWS_SETTING = "spark.sendscope.heavyGroupRows"
DEFAULT_HEAVY_ROWS = 50_000
_SAMPLED_ROWS_PER_HEAVY_GROUP = 50
_SLICE_COLUMN = "_slice"


@dataclass(frozen=True)
class RunningAggregate:
    """A cumulative aggregate that can be resumed from a partial result."""

    value: Column
    fold: Callable[[Column], Column]
    resume: Callable[[Column, Column], Column]
    include_current: bool = True
    order_matters: bool = False

    def over(self, window: WindowSpec) -> Column:
        frame_end = Window.currentRow if self.include_current else -1
        return self.fold(self.value).over(
            window.rowsBetween(Window.unboundedPreceding, frame_end)
        )


def running_sum(value: Column) -> RunningAggregate:
    """Build a running sum of a non-null ``value``, including the current row."""
    return RunningAggregate(
        value, F.sum, lambda prefix, partial: partial + F.coalesce(prefix, F.lit(0))
    )


def running_max(value: Column, include_current: bool = True) -> RunningAggregate:
    """Build a running maximum of ``value``; null until there is a non-null value."""
    return RunningAggregate(value, F.max, F.greatest, include_current)


def running_last(value: Column, include_current: bool = True) -> RunningAggregate:
    """Build a forward fill of the last non-null ``value``; null until there is one."""
    return RunningAggregate(
        value,
        fold=lambda values: F.last(values, ignorenulls=True),
        resume=lambda prefix, partial: F.coalesce(partial, prefix),
        include_current=include_current,
        order_matters=True,
    )


@dataclass(frozen=True)
class Groups:
    """A grouping by ``keys``, with the hashes of the groups detected as heavy."""

    keys: tuple[str, ...]
    heavy: tuple[int, ...]

    @classmethod
    def of(cls, df: DataFrame, *keys: str) -> "Groups":
        """Detect heavy groups by sampling the key columns. With no keys, all rows form one group.

        Pass the cheapest table with the same key distribution, such as the raw event log. One of
        the largest groups is heavy if it reaches the threshold configured on the session or, if
        none is set, both the default threshold and the average row count per task.
        """
        configured = df.sparkSession.conf.get(HEAVY_ROWS_SETTING, None)
        threshold = int(configured or DEFAULT_HEAVY_ROWS)
        fraction = min(1.0, _SAMPLED_ROWS_PER_HEAVY_GROUP / threshold)
        sampled = df.select(*keys).sample(fraction, seed=0)
        sizes = (
            sampled.groupBy(_group_hash(keys))
            .count()
            .filter(F.col("count") >= threshold * fraction)
        )
        # At most task_count groups can reach the average row count per task.
        task_count = get_parallelism(df.sparkSession)
        heavy_groups = sizes.orderBy(F.desc("count")).take(task_count)
        if heavy_groups and not configured:
            rows_per_task = sampled.count() / task_count
            heavy_groups = [
                (group_hash, size)
                for group_hash, size in heavy_groups
                if size >= rows_per_task
            ]
        return cls(keys, tuple(group_hash for group_hash, _ in heavy_groups))

    def refined(self, df: DataFrame, *keys: str) -> "Groups":
        """Subdivide the groups by ``keys``; only a heavy group can have a heavy subgroup."""
        subgroup_keys = (*self.keys, *keys)
        return (
            Groups.of(df, *subgroup_keys) if self.heavy else Groups(subgroup_keys, ())
        )

    def colocate(self, df: DataFrame) -> DataFrame:
        """Repartition by group if none is heavy, so that later steps share a single shuffle."""
        return df if self.heavy else df.repartition(*self.keys)

    def running(
        self,
        df: DataFrame,
        order: Sequence[str],
        backwards: bool = False,
        **columns: RunningAggregate,
    ) -> DataFrame:
        """Add running ``columns`` per group in ``order``, nulls first; ``backwards`` reverses it."""
        sort_cols = [F.desc(name) if backwards else F.asc(name) for name in order]
        window = Window.partitionBy(*self.keys).orderBy(*sort_cols)
        window_exprs = {name: agg.over(window) for name, agg in columns.items()}
        if not self.heavy:
            return df.withColumns(window_exprs)
        is_heavy = _group_hash(self.keys).isin(*self.heavy)
        slices = self._cut_into_slices(df.filter(is_heavy), sort_cols)
        prefixes = self._carry_over(slices, order, backwards, columns)
        slice_window = Window.partitionBy(*self.keys, _SLICE_COLUMN).orderBy(*sort_cols)
        partials = slices.withColumns(
            {name: agg.over(slice_window) for name, agg in columns.items()}
        )
        heavy_df = lookup_join(
            partials, F.broadcast(prefixes), [*self.keys, _SLICE_COLUMN]
        ).withColumns(
            {
                name: agg.resume(F.col("_carried")[name], F.col(name))
                for name, agg in columns.items()
            }
        )
        regular_df = df.filter(~is_heavy).withColumns(window_exprs)
        return regular_df.unionByName(heavy_df.drop(_SLICE_COLUMN, "_carried"))

    def _cut_into_slices(self, df: DataFrame, sort_cols: list[Column]) -> DataFrame:
        """Range-partition into numbered, evenly sized slices, breaking ties by source partition."""
        partitioned = df.withColumn(
            _SLICE_COLUMN, F.spark_partition_id()
        ).repartitionByRange(
            4 * get_parallelism(df.sparkSession), *self.keys, *sort_cols, _SLICE_COLUMN
        )
        return materialize(
            partitioned.withColumn(_SLICE_COLUMN, F.spark_partition_id())
        )

    def _carry_over(
        self,
        slices: DataFrame,
        order: Sequence[str],
        backwards: bool,
        columns: dict[str, RunningAggregate],
    ) -> DataFrame:
        """Compute each slice's prefix aggregates over all preceding slices of its group.

        Slices are ranges, so the row count is at most the number of slices plus heavy groups.
        """

        def aggregate_slice(agg: RunningAggregate) -> Column:
            if not agg.order_matters:
                return agg.fold(agg.value)
            last_by = F.min_by if backwards else F.max_by
            return last_by(agg.value, F.when(agg.value.isNotNull(), F.struct(*order)))

        totals = slices.groupBy(*self.keys, _SLICE_COLUMN).agg(
            *(aggregate_slice(agg).alias(name) for name, agg in columns.items())
        )
        prefix_window = Window.partitionBy(*self.keys).orderBy(_SLICE_COLUMN)
        prefix_window = prefix_window.rowsBetween(Window.unboundedPreceding, -1)
        prefix_exprs = [
            agg.fold(F.col(name)).over(prefix_window).alias(name)
            for name, agg in columns.items()
        ]
        return totals.select(
            *self.keys, _SLICE_COLUMN, F.struct(*prefix_exprs).alias("_carried")
        )


def _group_hash(keys: Sequence[str]) -> Column:
    return F.xxhash64(F.lit("group"), *keys)
