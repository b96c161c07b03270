"""Per-send email outcomes.

Events have no join key to their send, so the two are matched by timestamp. This uses an ordered
scan of each recipient's events, because joining sends to events would grow quadratically.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sendscope.functions.events import (
    CLICK,
    DELIVERED,
    EVENT_TYPES,
    OPEN,
    OPTOUT,
    RECIPIENT_KEY,
    SENT,
    SPAM,
    has_event_type,
    is_event_type,
    event_time_if_type,
    event_type_counts,
)
from sendscope.functions.numbers import sum_columns
from sendscope.functions.times import seconds_between
from sendscope.operators.events import filter_events, deduplicate_events
from sendscope.operators.ordered import exact_medians, with_trailing_sum
from sendscope.operators.running import Groups, running_last
from sendscope.sources.dataset import Dataset
from sendscope.sources.workspace import materialize

RESPONSE_WINDOW = timedelta(hours=24)
FATIGUE_WINDOW = timedelta(hours=168)
MAX_FATIGUE_LEVEL = 10


def _build_event_timeline(
    events: DataFrame, groups: Groups, *event_types: str
) -> DataFrame:
    """Return deduplicated events of the given types, flagging non-sends as ``is_response``.

    Events with a null recipient key or timestamp are dropped.
    """
    required_cols = [*RECIPIENT_KEY, "event_date"]
    filtered_events = groups.colocate(
        filter_events(events, *event_types, having=required_cols)
    )
    return deduplicate_events(filtered_events, *required_cols, "event_type").withColumn(
        "is_response", ~is_event_type(SENT)
    )


def _match_sends_to_responses(
    timeline: DataFrame, recipient_groups: Groups, **event_types: str
) -> DataFrame:
    """Return sends with the timestamp of the first event of each type in the response window."""
    next_event_times = {
        name: running_last(event_time_if_type(event_type))
        for name, event_type in event_types.items()
    }
    with_next_events = recipient_groups.running(
        timeline, ["event_date", "is_response"], backwards=True, **next_event_times
    )
    deadline = F.col("event_date") + RESPONSE_WINDOW
    return with_next_events.filter(is_event_type(SENT)).withColumns(
        {name: F.when(F.col(name) <= deadline, F.col(name)) for name in event_types}
    )


def build_email_outcomes(events: DataFrame) -> DataFrame:
    """Return one row per send, aggregating the events between it and the recipient's next send."""
    recipient_groups = Groups.of(events, *RECIPIENT_KEY)
    attributed_events = recipient_groups.running(
        _build_event_timeline(events, recipient_groups, *EVENT_TYPES),
        ["event_date", "is_response", "event_id"],
        send_id=running_last(F.when(is_event_type(SENT), F.col("event_id"))),
    )
    return (
        attributed_events.dropna(subset=["send_id"])
        .groupBy(F.col("send_id").alias("event_id"), *RECIPIENT_KEY)
        .agg(
            F.min("event_date").alias("sent_at"),
            has_event_type(DELIVERED).alias("delivered"),
            has_event_type(SPAM).alias("spam"),
            has_event_type(OPTOUT).alias("opted_out"),
            *event_type_counts(opens=OPEN, click_count=CLICK),
            F.min(event_time_if_type(OPEN)).alias("first_open_at"),
            F.min(event_time_if_type(CLICK)).alias("first_click_at"),
        )
    )


def compute_send_time_performance(events: DataFrame) -> DataFrame:
    """Compute the 24-hour open rate and median open delay by send weekday and hour."""
    group_cols = ["send_weekday", "send_hour"]
    recipient_groups = Groups.of(events, *RECIPIENT_KEY)
    timeline = _build_event_timeline(events, recipient_groups, SENT, OPEN)
    delay_counts = materialize(
        _match_sends_to_responses(timeline, recipient_groups, opened_at=OPEN)
        .groupBy(
            (F.weekday("event_date") + 1).alias("send_weekday"),
            F.hour("event_date").alias("send_hour"),
            seconds_between(F.col("event_date"), F.col("opened_at"))
            .cast("double")
            .alias("delay"),
        )
        .count()
    )
    opened_count = F.when(F.col("delay").isNotNull(), F.col("count")).otherwise(0)
    medians = exact_medians(delay_counts, group_cols, "delay", "median_delay_seconds")
    return (
        delay_counts.groupBy(*group_cols)
        .agg(F.sum("count").alias("sends"), F.sum(opened_count).alias("opened"))
        .withColumn("open_rate", F.col("opened") / F.col("sends"))
        .join(medians, group_cols, "left")
    )


def compute_mail_fatigue_curve(events: DataFrame) -> DataFrame:
    """Compute open and opt-out rates by the number of sends to the contact in the prior week."""
    contact_groups = Groups.of(events, "contact_id")
    sends = _match_sends_to_responses(
        _build_event_timeline(events, contact_groups, SENT, OPEN, OPTOUT),
        contact_groups.refined(events, "campaign_id"),
        opened=OPEN,
        opted_out=OPTOUT,
    )
    counts_by_timestamp = sends.groupBy("contact_id", "event_date").agg(
        F.count("*").alias("sends"),
        F.count("opened").alias("opened"),
        F.count("opted_out").alias("opted_out"),
    )
    trailing_counts = with_trailing_sum(
        counts_by_timestamp, contact_groups, "sends", FATIGUE_WINDOW, include_start=True
    )
    prior_sends = F.least(
        F.col("trailing_sum") - F.col("sends"), F.lit(MAX_FATIGUE_LEVEL)
    )
    return (
        trailing_counts.groupBy(prior_sends.cast("int").alias("prior_sends"))
        .agg(*sum_columns("sends", "opened", "opted_out"))
        .withColumn("open_rate", F.col("opened") / F.col("sends"))
        .withColumn("optout_rate", F.col("opted_out") / F.col("sends"))
    )


def run_email_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one outcome record per email sent."""
    return build_email_outcomes(Dataset(spark, data_dir).events)


def run_send_time_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report open rate and median open delay by send time."""
    return compute_send_time_performance(Dataset(spark, data_dir).events)


def run_mail_fatigue_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report open and opt-out rates by send frequency."""
    return compute_mail_fatigue_curve(Dataset(spark, data_dir).events)
