"""Cohort retention and opt-out survival. Windows run over monthly or daily aggregates, not events."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sendscope.functions.events import (
    ENGAGEMENT_EVENT_TYPES,
    OPTOUT,
    SENT,
    has_event_type,
    event_time_if_type,
)
from sendscope.functions.texts import category
from sendscope.functions.times import event_day, month_start
from sendscope.operators.events import filter_events
from sendscope.operators.joins import lookup_join
from sendscope.sources.dataset import Dataset


def cohort_retention(events: DataFrame) -> DataFrame:
    """Compute the share of each cohort (by month of first send) that opens or clicks per month."""
    first_send_month = F.min(F.when(F.col("mailed"), F.col("month")))
    months_since = F.rint(F.months_between("month", "cohort_month")).cast("int")
    return (
        filter_events(
            events, SENT, *ENGAGEMENT_EVENT_TYPES, having=["contact_id", "event_date"]
        )
        .groupBy("contact_id", month_start().alias("month"))
        .agg(
            has_event_type(SENT).alias("mailed"),
            has_event_type(*ENGAGEMENT_EVENT_TYPES).alias("active"),
        )
        .withColumn(
            "cohort_month", first_send_month.over(Window.partitionBy("contact_id"))
        )
        .filter(F.col("month") >= F.col("cohort_month"))
        .groupBy("cohort_month", "month")
        .agg(
            F.count_if(F.col("month") == F.col("cohort_month")).alias("joined"),
            F.count_if("active").alias("active_contacts"),
        )
        .select(
            "cohort_month",
            months_since.alias("months_since"),
            F.sum("joined")
            .over(Window.partitionBy("cohort_month"))
            .alias("cohort_size"),
            "active_contacts",
        )
        .filter(F.col("active_contacts") > 0)
        .withColumn("retention", F.col("active_contacts") / F.col("cohort_size"))
    )


def subscription_spans(events: DataFrame) -> DataFrame:
    """Return each contact's days from first send to opt-out, or to their last event if censored."""
    dated_events = filter_events(events, having=["contact_id", "event_date"])
    spans = dated_events.groupBy("contact_id").agg(
        F.min(event_time_if_type(SENT)).alias("first_sent_at"),
        F.max("event_date").alias("last_seen_at"),
    )
    optouts = (
        lookup_join(filter_events(dated_events, OPTOUT), spans, "contact_id", "inner")
        .filter(
            F.col("event_date").between(F.col("first_sent_at"), F.col("last_seen_at"))
        )
        .groupBy("contact_id")
        .agg(F.min("event_date").alias("left_at"))
    )
    end_time = F.coalesce("left_at", "last_seen_at")
    return (
        spans.dropna()
        .join(optouts, "contact_id", "left")
        .select(
            "contact_id",
            F.datediff(event_day(end_time), event_day("first_sent_at")).alias(
                "duration_days"
            ),
            F.col("left_at").isNotNull().alias("opted_out"),
        )
    )


def optout_survival(contacts: DataFrame, events: DataFrame) -> DataFrame:
    """Compute the Kaplan-Meier subscription survival curve for each acquisition source."""
    source_window = Window.partitionBy("source")
    conditional_survival = 1 - F.col("optouts") / F.col("at_risk")
    return (
        subscription_spans(events)
        .join(
            contacts.select("contact_id", category("source").alias("source")),
            "contact_id",
        )
        .groupBy("source", "duration_days")
        .agg(F.count("*").alias("ending"), F.count_if("opted_out").alias("optouts"))
        .withColumn(
            "at_risk",
            F.sum("ending").over(source_window.orderBy(F.desc("duration_days"))),
        )
        .filter(F.col("optouts") > 0)
        .select("source", "duration_days", "at_risk", "optouts")
        .withColumn(
            "survival",
            F.product(conditional_survival).over(
                source_window.orderBy("duration_days")
            ),
        )
    )


def run_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly cohort retention based on opens and clicks."""
    return cohort_retention(Dataset(spark, data_dir).events)


def run_optout_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how long contacts stay subscribed, by acquisition source."""
    data = Dataset(spark, data_dir)
    return optout_survival(data.contacts, data.events)
