"""Frequency capping for the send schedule."""

from collections import deque
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sendscope.functions.lists import list_length
from sendscope.operators.ranking import top_per_group
from sendscope.plans.audiences.schedule import RUN_DATES, send_schedule
from sendscope.session import get_parallelism
from sendscope.sources.dataset import Dataset

_PRIORITY_COLUMNS = ("campaign_id", "list_position")
_SENDS_PER_TASK = 1_000_000


def throttled_send_schedule(
    campaigns: DataFrame, cap: int = 3, days: int = 7
) -> DataFrame:
    """Keep as many sends as possible, at most ``cap`` per contact in any ``days``-day window.

    Each contact's sends are accepted greedily in order of day, campaign and list position. Only
    list entries are shuffled; they are exploded into daily sends within the contact's partition.
    No day can keep more than ``cap`` sends, so entries are pre-filtered to ``cap`` per contact and
    date range. The calendar therefore bounds the rows sorted and scanned for one contact. Null list
    entries are ignored.
    """

    def prune_and_repartition(entries: DataFrame) -> DataFrame:
        members = entries.filter("contact_id IS NOT NULL")
        candidates = top_per_group(
            members, ["contact_id", *RUN_DATES], _PRIORITY_COLUMNS, cap
        )
        return candidates.drop("place").repartition(
            _estimate_task_count(campaigns), "contact_id"
        )

    def apply_frequency_cap(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        recent_sends = deque([(None, 0)] * cap, maxlen=cap)
        for batch in batches:
            epoch_days = batch["send_date"].cast(pa.int32()).to_pylist()
            sends = zip(batch["contact_id"].to_pylist(), epoch_days)
            accepted_indices = []
            for row_index, (contact, day) in enumerate(sends):
                earlier_contact, earlier_day = recent_sends[0]
                if earlier_contact != contact or day - earlier_day >= days:
                    recent_sends.append((contact, day))
                    accepted_indices.append(row_index)
            yield batch.take(pa.array(accepted_indices, pa.int64()))

    schedule = send_schedule(campaigns, prune_and_repartition)
    contact_day_keys = ["contact_id", "send_date"]
    daily_capped = top_per_group(
        schedule, contact_day_keys, _PRIORITY_COLUMNS, cap
    ).drop("place")
    # This matches the ranking window's sort order, so Spark only sorts once.
    sorted_sends = daily_capped.sortWithinPartitions(
        *contact_day_keys, *_PRIORITY_COLUMNS
    )
    return sorted_sends.mapInArrow(apply_frequency_cap, schedule.schema)


def _estimate_task_count(campaigns: DataFrame) -> int:
    """Estimate the task count from planned sends, as Spark sees only the far fewer list entries."""
    active_days = F.greatest(F.datediff("end_date", "start_date") + 1, F.lit(0))
    send_count = (
        campaigns.agg(F.sum(active_days.cast("long") * list_length())).first()[0] or 0
    )
    return max(
        get_parallelism(campaigns.sparkSession), send_count // _SENDS_PER_TASK + 1
    )


def run_throttled_send_schedule(
    spark: SparkSession, data_dir: str, cap: int = 3, days: int = 7
) -> DataFrame:
    """Keep as many planned sends as a frequency cap allows."""
    return throttled_send_schedule(Dataset(spark, data_dir).campaigns, cap, days)
