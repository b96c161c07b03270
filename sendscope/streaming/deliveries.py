"""Streaming reconciliation of send and delivery events."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sendscope.functions.events import (
    DELIVERED,
    RECIPIENT_KEY,
    SENT,
    is_event_type,
    event_time_if_type,
)
from sendscope.functions.times import time_bucket_start
from sendscope.operators.events import filter_events, deduplicate_events
from sendscope.operators.joins import lookup_join, union_all
from sendscope.sources.dataset import Dataset
from sendscope.sources.partitioned import TOMBSTONE_COLUMN, PremergedTable
from sendscope.sources.workspace import materialize
from sendscope.streaming.base import StreamJob

DEADLINE_MINUTES = 60
_DEADLINE = timedelta(minutes=DEADLINE_MINUTES)
_SLOT_KEYS = (*RECIPIENT_KEY, "slot")


class UndeliveredSends(StreamJob):
    """Track sends with no delivery in the following hour. Events may arrive out of order.

    Events are bucketed into one-hour slots. A send is confirmed if the last delivery in its slot is
    at or after the send time, or the first delivery in the next slot meets the deadline. Delivery
    state is therefore just two timestamps per recipient and slot, regardless of volume.
    """

    def __init__(self, spark: SparkSession, folder: str | None = None):
        super().__init__(spark, folder)
        key_ddl = "campaign_id bigint, contact_id bigint, slot timestamp_ntz"
        times_ddl = "last_own timestamp_ntz, first_next timestamp_ntz"
        partition = self.partitioning.by_time("slot")
        self.deliveries = PremergedTable(
            spark,
            f"{self.folder}/deliveries",
            f"{key_ddl}, {times_ddl}",
            _SLOT_KEYS,
            partition,
        )
        self.waiting = self.table(
            "waiting",
            f"event_id string, {key_ddl}, sent_at timestamp_ntz",
            partition,
            *_SLOT_KEYS,
            "event_id",
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        events = filter_events(
            stream, SENT, DELIVERED, having=[*RECIPIENT_KEY, "event_date"]
        )
        slot = time_bucket_start("event_date", DEADLINE_MINUTES)
        return events.drop("metadata").withColumn("slot", slot)

    def apply_batch(self, batch: DataFrame, batch_id: int) -> None:
        slot_events = _assign_events_to_slots(batch)
        by_partition = slot_events.groupBy(self.deliveries.partition)
        partitions = dict(by_partition.agg(F.bool_or(_has_delivery())).collect())
        updated_partitions = [
            partition for partition, has_delivery in partitions.items() if has_delivery
        ]
        slots = self._touched_slots(slot_events, set(partitions), updated_partitions)
        self.deliveries.upsert(slots.filter("to_write"), batch_id)

        sends = deduplicate_events(
            filter_events(batch, SENT),
            *_SLOT_KEYS,
            F.col("event_date").alias("sent_at"),
        )
        pending_sends = union_all(
            sends.withColumn(TOMBSTONE_COLUMN, F.lit(False)),
            self.waiting.read(updated_partitions).withColumn(
                TOMBSTONE_COLUMN, F.lit(True)
            ),
        )
        sent_at = F.col("sent_at")
        is_confirmed = (F.col("last_own") >= sent_at) | (
            F.col("first_next") <= sent_at + _DEADLINE
        )
        # Insert new sends that are unconfirmed, and delete stored sends that are now confirmed.
        is_change = is_confirmed.eqNullSafe(True) == F.col(TOMBSTONE_COLUMN)
        changes = lookup_join(
            pending_sends, slots.filter("in_batch"), _SLOT_KEYS
        ).filter(is_change)
        # Materialize first because an upsert scans its input three times.
        self.waiting.upsert(
            materialize(changes.select(pending_sends.columns)), batch_id
        )

    def _touched_slots(
        self,
        slot_events: DataFrame,
        partitions: set[str],
        updated_partitions: list[str],
    ) -> DataFrame:
        """Merge new and stored delivery times for the batch's slots, flagged as ``in_batch``.

        Also return the other slots in ``updated_partitions``, as those partitions will be rewritten.
        """
        stored = self.deliveries.read(partitions)
        return materialize(
            union_all(slot_events.withColumn("in_batch", F.lit(True)), stored)
            .groupBy(*_SLOT_KEYS)
            .agg(
                F.max("last_own").alias("last_own"),
                F.min("first_next").alias("first_next"),
                F.bool_or("in_batch").alias("in_batch"),
            )
            .withColumn(
                "to_write",
                _has_delivery() & self.deliveries.partition.isin(updated_partitions),
            )
            .filter("in_batch OR to_write")
        )

    def result(self) -> DataFrame:
        return self.waiting.read().drop("slot")


def _has_delivery() -> Column:
    return F.coalesce("last_own", "first_next").isNotNull()


def _assign_events_to_slots(batch: DataFrame) -> DataFrame:
    """Assign each event to its own slot, and each delivery to the previous slot as well."""
    slot = F.col("slot")
    slots = F.when(is_event_type(DELIVERED), F.array(slot, slot - _DEADLINE)).otherwise(
        F.array(slot)
    )
    is_own_slot = F.col("sighted") == slot
    return batch.withColumn("sighted", F.explode(slots)).select(
        *RECIPIENT_KEY,
        F.when(is_own_slot, event_time_if_type(DELIVERED)).alias("last_own"),
        F.when(~is_own_slot, event_time_if_type(DELIVERED)).alias("first_next"),
        F.col("sighted").alias("slot"),
    )


def run_stream_undelivered_sends(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Report the emails that were not delivered within an hour."""
    return UndeliveredSends(spark, folder).backfill(Dataset(spark, data_dir))
