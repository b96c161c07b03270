"""Sessionization of each contact's opens and clicks with a 30-minute inactivity gap."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sendscope.functions.events import (
    CLICK,
    ENGAGEMENT_EVENT_TYPES,
    OPEN,
    RECIPIENT_KEY,
    is_event_type,
)
from sendscope.functions.numbers import sum_columns
from sendscope.functions.times import time_bucket_start
from sendscope.operators.events import filter_events
from sendscope.operators.joins import lookup_join, union_all
from sendscope.operators.running import Groups, running_max
from sendscope.sources.dataset import Dataset
from sendscope.sources.workspace import materialize
from sendscope.streaming.base import StreamJob
from sendscope.streaming.inputs import deduplicate_event_stream

SESSION_GAP_MINUTES = 30
_SESSION_GAP = timedelta(minutes=SESSION_GAP_MINUTES)
_PARTIAL_SESSION_KEYS = (*RECIPIENT_KEY, "slot")


class EngagementSessions(StreamJob):
    """Track all sessions, including active ones. A late event can extend a session or merge two.

    Spark's built-in session windows require a watermark, which would drop late events. Instead,
    events are bucketed into gap-sized slots, so a contact's events in one slot share a session.
    Each session is stored as one part per slot and campaign, tagged with the session start time.
    """

    def __init__(self, spark: SparkSession, folder: str | None = None):
        super().__init__(spark, folder)
        self.parts = self.table(
            "session_parts",
            "campaign_id bigint, contact_id bigint, slot timestamp_ntz,"
            " session_start timestamp_ntz, last_event_at timestamp_ntz,"
            " opens bigint, click_count bigint",
            self.partitioning.by_time("slot"),
            *_PARTIAL_SESSION_KEYS,
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        events = filter_events(
            stream, *ENGAGEMENT_EVENT_TYPES, having=["contact_id", "event_date"]
        )
        return deduplicate_event_stream(events).select(
            *RECIPIENT_KEY,
            time_bucket_start("event_date", SESSION_GAP_MINUTES).alias("slot"),
            F.col("event_date").alias("session_start"),
            F.col("event_date").alias("last_event_at"),
            is_event_type(OPEN).cast("long").alias("opens"),
            is_event_type(CLICK).cast("long").alias("click_count"),
        )

    def apply_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Update partitions near the new events, reading more if a changed session extends further."""
        partitions = set()
        required = self._periods_around(batch, -_SESSION_GAP, timedelta(), _SESSION_GAP)
        while not required <= partitions:
            partitions |= required
            updates = materialize(
                self._changed_parts(batch, self.parts.read(partitions))
            )
            required = self._periods_around(updates, _SESSION_GAP)
        if partitions:
            self.parts.upsert(updates, batch_id)

    def _periods_around(self, parts: DataFrame, *offsets: timedelta) -> set[str]:
        slots = F.array(*(F.col("slot") + offset for offset in offsets))
        return self.parts.partitions_of(parts.select(F.explode(slots).alias("slot")))

    @staticmethod
    def _changed_parts(batch: DataFrame, stored: DataFrame) -> DataFrame:
        stored = lookup_join(
            stored, batch.select("contact_id").distinct(), "contact_id", "left_semi"
        )
        parts = materialize(
            union_all(batch.withColumn("is_fresh", F.lit(True)), stored)
            .groupBy(*_PARTIAL_SESSION_KEYS)
            .agg(
                F.min("session_start").alias("start"),
                F.max("last_event_at").alias("last_event_at"),
                *sum_columns("opens", "click_count"),
                F.bool_or("is_fresh").alias("is_fresh"),
            )
        )
        is_change = F.col("is_fresh") | (F.col("session_start") != F.col("start"))
        return _with_session_start(parts).filter(is_change)

    def result(self) -> DataFrame:
        return (
            self.parts.read()
            .groupBy("contact_id", "session_start")
            .agg(
                F.max("last_event_at").alias("session_end"),
                *sum_columns("opens", "click_count"),
                F.count_distinct("campaign_id").alias("campaign_count"),
            )
        )


def _with_session_start(parts: DataFrame) -> DataFrame:
    """Assign the same session start to ``[start, last_event_at]`` intervals at most one gap apart."""
    contacts = Groups.of(parts, "contact_id")
    previous_end = running_max(F.col("last_event_at"), include_current=False)
    is_within_gap = (F.col("start") <= F.col("reached") + _SESSION_GAP).eqNullSafe(True)
    return contacts.running(
        contacts.running(parts, ["start"], reached=previous_end).withColumn(
            "continues", is_within_gap
        ),
        ["start", "continues"],
        session_start=running_max(F.when(~F.col("continues"), F.col("start"))),
    )


def run_stream_engagement_sessions(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Group each contact's streaming opens and clicks into engagement sessions."""
    return EngagementSessions(spark, folder).backfill(Dataset(spark, data_dir))
