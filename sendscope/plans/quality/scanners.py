"""Detect mail scanners, which click many links right after delivery and inflate click metrics."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sendscope.functions.events import (
    CLICK,
    DELIVERED,
    RECIPIENT_KEY,
    click_target,
    is_event_type,
    event_time_if_type,
)
from sendscope.functions.numbers import sum_columns
from sendscope.operators.events import filter_events, deduplicate_events
from sendscope.operators.joins import union_all
from sendscope.operators.running import Groups, running_last, running_max, running_sum
from sendscope.sources.dataset import Dataset

BURST_WINDOW = timedelta(seconds=60)

# Tie-break order for markers with the same timestamp.
_BEFORE, _DELIVERY, _AFTER = range(3)


def _build_timeline_marker(
    timestamp: Column, phase: Column | int, clicks: int = 0, targets: Column | int = 0
) -> Column:
    fields = {"at": timestamp, "phase": phase, "clicks": clicks, "targets": targets}
    return F.struct(*(F.lit(value).alias(name) for name, value in fields.items()))


def detect_scanner_click_bursts(
    events: DataFrame, burst_window: timedelta = BURST_WINDOW, min_targets: int = 3
) -> DataFrame:
    """Return deliveries with at least ``min_targets`` distinct targets clicked in ``burst_window``.

    Uses a sweep line instead of joining deliveries to clicks. A click counts toward deliveries in
    the preceding interval, so it emits start and end markers for that interval, and running sums
    over the markers give the counts per delivery. A target's interval starts no earlier than its
    previous click, so each target is counted only once.
    """
    required_cols = [*RECIPIENT_KEY, "event_date"]
    filtered_events = filter_events(events, DELIVERED, CLICK, having=required_cols)
    filtered_events = filtered_events.withColumn(
        "target", F.when(is_event_type(CLICK), click_target())
    )
    recipient_groups = Groups.of(events, *RECIPIENT_KEY)
    timeline = recipient_groups.refined(filtered_events, "target").running(
        deduplicate_events(
            recipient_groups.colocate(filtered_events),
            *required_cols,
            "event_type",
            "target",
        ),
        ["event_date"],
        previous=running_last(event_time_if_type(CLICK), include_current=False),
    )

    event_time = F.col("event_date")
    previous_click_time = F.col("previous")
    interval_start = event_time - burst_window
    has_target = F.col("target").isNotNull().cast("int")
    target_phase = F.when(previous_click_time >= interval_start, _AFTER).otherwise(
        _BEFORE
    )
    click_markers = F.array(
        _build_timeline_marker(interval_start, _BEFORE, clicks=1),
        _build_timeline_marker(
            F.greatest(interval_start, previous_click_time),
            target_phase,
            targets=has_target,
        ),
        _build_timeline_marker(event_time, _AFTER, clicks=-1, targets=-has_target),
    )
    markers = F.when(is_event_type(CLICK), click_markers).otherwise(
        F.array(_build_timeline_marker(event_time, _DELIVERY))
    )
    running_counts = recipient_groups.running(
        timeline.select("event_id", *required_cols, F.inline(markers)),
        ["at", "phase"],
        click_count=running_sum(F.col("clicks")),
        target_count=running_sum(F.col("targets")),
        last_click_at=running_max(F.when(F.col("clicks") > 0, event_time)),
    )
    bursts = running_counts.filter(
        (F.col("phase") == _DELIVERY) & (F.col("target_count") >= min_targets)
    )
    return bursts.select(
        "event_id",
        *RECIPIENT_KEY,
        event_time.alias("delivered_at"),
        "click_count",
        "target_count",
        "last_click_at",
    )


def compute_human_click_metrics(
    events: DataFrame, burst_window: timedelta = BURST_WINDOW
) -> DataFrame:
    """Count clicks and clickers per campaign, both including and excluding scanner bursts."""
    required_cols = [*RECIPIENT_KEY, "event_date"]
    clicks = filter_events(events, CLICK, having=required_cols)
    bursts = detect_scanner_click_bursts(events, burst_window).select(
        *RECIPIENT_KEY, "delivered_at", F.col("delivered_at").alias("event_date")
    )
    # Burst rows have a null event id here, so they sort before clicks with the same timestamp.
    timeline = Groups.of(clicks, *RECIPIENT_KEY).running(
        union_all(deduplicate_events(clicks, *required_cols), bursts),
        ["event_date", "event_id"],
        burst_at=running_last(F.col("delivered_at")),
    )
    is_human = F.col("burst_at").isNull() | (
        F.col("event_date") > F.col("burst_at") + burst_window
    )
    return (
        timeline.dropna(subset=["event_id"])
        .groupBy(*RECIPIENT_KEY)
        .agg(
            F.count("*").alias("click_count"),
            F.count_if(is_human).alias("human_clicks"),
        )
        .groupBy("campaign_id")
        .agg(
            *sum_columns("click_count", "human_clicks"),
            F.count("*").alias("clickers"),
            F.count_if(F.col("human_clicks") > 0).alias("human_clickers"),
        )
        .withColumn("scanner_share", 1 - F.col("human_clicks") / F.col("click_count"))
    )


def run_scanner_click_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect click bursts that immediately follow a delivery."""
    return detect_scanner_click_bursts(Dataset(spark, data_dir).events)


def run_human_click_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each campaign's clicks and clickers, excluding mail scanner activity."""
    return compute_human_click_metrics(Dataset(spark, data_dir).events)
