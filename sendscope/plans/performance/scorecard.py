"""Campaign performance and cost metrics, overall and by day."""

from pyspark.sql import DataFrame, SparkSession, Window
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
    event_type_counts,
)
from sendscope.functions.lists import audience, list_length
from sendscope.functions.numbers import sum_columns, valid_cost_or_null
from sendscope.functions.times import event_day
from sendscope.operators.events import filter_events, deduplicate_events
from sendscope.operators.expand import explode_days
from sendscope.sources.dataset import Dataset

_EVENT_TYPES_BY_METRIC = {
    "sent": SENT,
    "delivered": DELIVERED,
    "opens": OPEN,
    "click_count": CLICK,
    "optouts": OPTOUT,
    "spam": SPAM,
}


def build_campaign_scorecard(campaigns: DataFrame, events: DataFrame) -> DataFrame:
    """Compute each campaign's distinct events, openers, clickers, rates and cost per clicker."""
    valid_events = filter_events(events, *EVENT_TYPES, having=["campaign_id"])
    has_contact_id = F.col("contact_id").isNotNull()
    totals = (
        deduplicate_events(valid_events, *RECIPIENT_KEY, "event_type")
        .groupBy(*RECIPIENT_KEY)
        .agg(*event_type_counts(**_EVENT_TYPES_BY_METRIC))
        .groupBy("campaign_id")
        .agg(
            *sum_columns(*_EVENT_TYPES_BY_METRIC),
            F.count_if(has_contact_id & (F.col("opens") > 0)).alias("openers"),
            F.count_if(has_contact_id & (F.col("click_count") > 0)).alias("clickers"),
        )
    )
    count_cols = [*_EVENT_TYPES_BY_METRIC, "openers", "clickers"]
    return (
        campaigns.select(
            "campaign_id", "cost", list_length(audience()).alias("list_size")
        )
        .join(totals, "campaign_id", "left")
        .fillna(0, count_cols)
        .select(
            "campaign_id",
            "list_size",
            *count_cols,
            F.try_divide("delivered", "sent").alias("delivery_rate"),
            F.try_divide("clickers", "openers").alias("click_to_open"),
            F.try_divide(valid_cost_or_null(), "clickers").alias("cost_per_clicker"),
        )
    )


def compute_campaign_pacing(campaigns: DataFrame, events: DataFrame) -> DataFrame:
    """Compute cumulative spend, reach and distinct clickers for each day of each campaign.

    The budget is spread evenly across days. Events before the start date count toward the first day.
    """
    schedules = campaigns.select(
        "campaign_id", "start_date", "end_date", valid_cost_or_null().alias("budget")
    )
    daily_new_contacts = (
        filter_events(events, DELIVERED, CLICK, having=[*RECIPIENT_KEY, "event_date"])
        .groupBy(*RECIPIENT_KEY, "event_type")
        .agg(event_day(F.min("event_date")).alias("date"))
        .groupBy("campaign_id", "date")
        .agg(*event_type_counts(reached=DELIVERED, clickers=CLICK))
        .join(schedules, "campaign_id")
        .groupBy("campaign_id", F.greatest("date", "start_date").alias("date"))
        .agg(*sum_columns("reached", "clickers"))
    )
    cumulative_window = Window.partitionBy("campaign_id").orderBy("date")
    day_number = F.datediff("date", "start_date") + 1
    duration_days = F.datediff("end_date", "start_date") + 1
    return (
        explode_days(schedules, "date")
        .join(daily_new_contacts, ["campaign_id", "date"], "left")
        .select(
            "campaign_id",
            "date",
            day_number.alias("day_number"),
            (F.col("budget") * day_number / duration_days).alias("spend_to_date"),
            F.sum(F.zeroifnull("reached"))
            .over(cumulative_window)
            .alias("reached_to_date"),
            F.sum(F.zeroifnull("clickers"))
            .over(cumulative_window)
            .alias("clickers_to_date"),
        )
        .withColumn(
            "cost_per_clicker", F.try_divide("spend_to_date", "clickers_to_date")
        )
    )


def run_campaign_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report funnel totals, rates and cost per clicker for each campaign."""
    dataset = Dataset(spark, data_dir)
    return build_campaign_scorecard(dataset.campaigns, dataset.events)


def run_campaign_pacing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each campaign's cumulative spend, reach and clickers by day."""
    dataset = Dataset(spark, data_dir)
    return compute_campaign_pacing(dataset.campaigns, dataset.events)
