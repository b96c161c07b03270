"""Maintain a daily metrics table from incremental loads of the event log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sendscope.functions.events import RECIPIENT_KEY
from sendscope.functions.numbers import sum_columns
from sendscope.operators.joins import lookup_join, union_all
from sendscope.plans.performance.daily_metrics import (
    CAMPAIGN_DAY,
    MEASURES,
    daily_event_totals,
    first_click_days,
)
from sendscope.sources.partitioned import PartitionedTable, Partitioning
from sendscope.sources.workspace import (
    find_completed_folders,
    materialize,
    store,
    make_unique_name,
)


class IncrementalDailyMetrics:
    """Daily campaign metrics stored in ``folder`` and updated without reprocessing earlier events.

    A state table tracks each recipient's first click date, so a late-arriving earlier click can
    reattribute the unique click to the correct date. Each load reads and writes only the affected
    partitions: time periods for the metrics and campaign ranges for the first clicks.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        partitioning: Partitioning = Partitioning(),
    ):
        measures_ddl = ", ".join(f"{name} bigint" for name in MEASURES)
        self._spark = spark
        self._finished_loads = f"{folder}/loads"
        self._metrics = PartitionedTable(
            spark,
            f"{folder}/metrics",
            f"date date, {measures_ddl}, campaign_id bigint, last_changed_load int",
            CAMPAIGN_DAY,
            partitioning.by_time("date"),
        )
        self._first_clicks = PartitionedTable(
            spark,
            f"{folder}/first_clicks",
            "campaign_id bigint, contact_id bigint, date date",
            RECIPIENT_KEY,
            partitioning.by_campaign(),
        )

    def read(self) -> DataFrame:
        """Return the current metrics, with the ID of the last load that changed each row."""
        return self._metrics.read()

    def last_load(self) -> int | None:
        """Return the last completed load ID, or None. Resume interrupted runs from the next ID."""
        marker_paths = find_completed_folders(self._spark, f"{self._finished_loads}/*")
        return max(
            (int(path.rpartition("/")[2].split("_")[0]) for path in marker_paths),
            default=None,
        )

    def apply_load(self, events: DataFrame, load_id: int) -> None:
        """Upsert the metric rows affected by ``events``, skipping loads that already completed.

        Load IDs must be consecutive. Metrics are derived from the first-click state before the
        load and written before that state is updated, so an interrupted load is safe to retry.
        """
        last_load_id = self.last_load()
        if last_load_id is not None and load_id > last_load_id + 1:
            raise ValueError(f"load {last_load_id + 1} must come before load {load_id}")
        if last_load_id is not None and load_id <= last_load_id:
            return
        clicks = first_click_days(events).withColumn("unique_clicks", F.lit(1))
        summary = materialize(union_all(daily_event_totals(events), clicks))
        is_click = F.col("unique_clicks").isNotNull()
        first_click_updates = materialize(
            self._first_click_moves(summary.filter(is_click))
        )
        deltas = union_all(
            summary.filter(~is_click), _compute_unique_click_deltas(first_click_updates)
        )
        updated_metrics = _apply_metric_deltas(
            self._metrics.read(self._metrics.partitions_of(deltas)), deltas
        )
        updated_metrics = materialize(
            updated_metrics.withColumn("last_changed_load", F.lit(load_id))
        )
        self._metrics.upsert(updated_metrics, load_id)
        self._first_clicks.upsert(first_click_updates, load_id)
        store(
            self._spark.range(0),
            f"{self._finished_loads}/{make_unique_name(str(load_id))}",
        )

    def _first_click_moves(self, clicks: DataFrame) -> DataFrame:
        """Return first clicks that are new or predate the stored one. Null dates sort first."""
        existing = self._first_clicks.read(self._first_clicks.partitions_of(clicks))
        previous_clicks = existing.select(
            *RECIPIENT_KEY, F.struct("date").alias("known")
        )
        click_date = F.col("date")
        previous_date = F.col("known.date")
        is_earlier = (click_date < previous_date) | (
            click_date.isNull() & previous_date.isNotNull()
        )
        return lookup_join(clicks, previous_clicks, RECIPIENT_KEY).filter(
            F.col("known").isNull() | is_earlier
        )


def _compute_unique_click_deltas(first_click_updates: DataFrame) -> DataFrame:
    """Emit a +1 unique click delta for each update's new date and -1 for its old date, if any."""
    delta_values = F.when(F.col("known").isNull(), F.lit([1])).otherwise(F.lit([1, -1]))
    delta_date = F.when(F.col("unique_clicks") > 0, F.col("date")).otherwise(
        F.col("known.date")
    )
    deltas = first_click_updates.withColumn("unique_clicks", F.explode(delta_values))
    return deltas.select(delta_date.alias("date"), "campaign_id", "unique_clicks")


def _apply_metric_deltas(existing: DataFrame, deltas: DataFrame) -> DataFrame:
    """Add ``deltas`` to the ``existing`` metrics and return only the new or changed rows."""
    is_existing = F.col("last_changed_load").isNotNull()
    change_flags = [
        ~F.sum(name).eqNullSafe(F.sum(F.when(is_existing, F.col(name))))
        for name in MEASURES
    ]
    return (
        union_all(existing, deltas)
        .fillna(0, MEASURES)
        .groupBy(*CAMPAIGN_DAY)
        .agg(*sum_columns(*MEASURES), F.greatest(*change_flags).alias("differs"))
        .filter("differs")
    )
