"""Rolling-window metrics. Events are aggregated to daily grain before any window is applied."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sendscope.functions.events import (
    CLICK,
    DELIVERED,
    OPEN,
    RECIPIENT_KEY,
    SENT,
    SPAM,
    event_type_counts,
)
from sendscope.functions.numbers import sum_columns
from sendscope.functions.times import event_day
from sendscope.operators.events import filter_events, deduplicate_events
from sendscope.operators.expand import explode_days
from sendscope.operators.joins import lookup_join, union_all
from sendscope.sources.dataset import Dataset

DAYS_PER_WEEK = 7
_EVENT_TYPES_BY_WEEKLY_METRIC = {
    "sent_7d": SENT,
    "delivered_7d": DELIVERED,
    "opens_7d": OPEN,
    "clicks_7d": CLICK,
}


def _count_daily_events(events: DataFrame, **event_types: str) -> DataFrame:
    valid_events = filter_events(events, having=["campaign_id", "event_date"])
    distinct_events = deduplicate_events(
        valid_events, "campaign_id", event_day().alias("date"), "event_type"
    )
    return distinct_events.groupBy("campaign_id", "date").agg(
        *event_type_counts(**event_types)
    )


def compute_rolling_weekly_metrics(events: DataFrame) -> DataFrame:
    """Compute rolling seven-day event counts and distinct clickers per campaign and day.

    The output covers every day from a campaign's first event to its last. Each metric is a running
    sum of deltas: a value is added when it enters the window and subtracted when it expires. A
    clicker's interval ends after a week or on their next click date, whichever comes first.
    """
    metric_cols = [*_EVENT_TYPES_BY_WEEKLY_METRIC, "clickers_7d"]
    expiry_date = F.date_add("date", DAYS_PER_WEEK)
    next_click_date = F.lead("date").over(
        Window.partitionBy(*RECIPIENT_KEY).orderBy("date")
    )
    clicker_intervals = (
        filter_events(events, CLICK, having=[*RECIPIENT_KEY, "event_date"])
        .select(*RECIPIENT_KEY, event_day().alias("date"))
        .distinct()
        .withColumns(
            {"leaves": F.least(expiry_date, next_click_date), "clickers_7d": F.lit(1)}
        )
    )
    count_intervals = _count_daily_events(
        events, **_EVENT_TYPES_BY_WEEKLY_METRIC
    ).withColumn("leaves", expiry_date)
    is_interval_start = F.col("sign") > 0
    deltas = (
        union_all(count_intervals, clicker_intervals)
        .withColumn("sign", F.explode(F.lit([1, -1])))
        .withColumn(
            "on", F.when(is_interval_start, F.col("date")).otherwise(F.col("leaves"))
        )
        .groupBy("campaign_id", "on")
        .agg(
            F.bool_or(is_interval_start).alias("has_events"),
            *(
                F.sum(F.zeroifnull(name) * F.col("sign")).alias(name)
                for name in metric_cols
            ),
        )
    )
    campaign_window = Window.partitionBy("campaign_id")
    cumulative_window = campaign_window.orderBy("on")
    last_event_date = F.max(F.when(F.col("has_events"), F.col("on"))).over(
        campaign_window
    )
    running_totals = deltas.select(
        "campaign_id",
        "on",
        F.least(
            F.date_sub(F.lead("on").over(cumulative_window), 1), last_event_date
        ).alias("until"),
        *(F.sum(name).over(cumulative_window).alias(name) for name in metric_cols),
    )
    open_rate = F.try_divide("opens_7d", "delivered_7d").alias("open_rate_7d")
    daily_metrics = explode_days(running_totals, "date", "on", "until")
    return daily_metrics.select("campaign_id", "date", *metric_cols, open_rate)


def detect_spam_spike_days(
    events: DataFrame, baseline_days: int = 28, factor: int = 3, min_reports: int = 2
) -> DataFrame:
    """Return campaign days whose spam rate exceeds ``factor`` times the sender's trailing rate."""
    daily_counts = _count_daily_events(
        filter_events(events, SPAM, DELIVERED), spam=SPAM, delivered=DELIVERED
    )
    following_day_bounds = {
        "first": F.date_add("date", 1),
        "last": F.date_add("date", baseline_days),
    }
    sender_totals = (
        daily_counts.groupBy("date")
        .agg(*sum_columns("spam", "delivered"))
        .withColumns(following_day_bounds)
    )
    baselines = (
        explode_days(sender_totals.drop("date"), "date", "first", "last")
        .groupBy("date")
        .agg(
            F.sum("spam").alias("base_spam"), F.sum("delivered").alias("base_delivered")
        )
    )
    # Compare the rates by cross-multiplying decimals to avoid rounding and overflow.
    campaign_spam, baseline_spam = (
        F.col(name).cast("decimal(19,0)") for name in ("spam", "base_spam")
    )
    is_spike = (
        campaign_spam * F.col("base_delivered")
        > baseline_spam * F.col("delivered") * factor
    )
    candidate_days = daily_counts.filter(
        (F.col("spam") >= min_reports) & (F.col("delivered") > 0)
    )
    return (
        lookup_join(candidate_days, baselines, "date", "inner")
        .filter(is_spike)
        .select(
            *daily_counts.columns,
            F.try_divide("spam", "delivered").alias("spam_rate"),
            F.try_divide("base_spam", "base_delivered").alias("baseline_rate"),
        )
    )


def run_rolling_weekly_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report rolling seven-day metrics per campaign, including days with no events."""
    return compute_rolling_weekly_metrics(Dataset(spark, data_dir).events)


def run_spam_spike_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag days on which a campaign's spam rate spikes above the sender's trailing baseline."""
    return detect_spam_spike_days(Dataset(spark, data_dir).events)
