"""Engagement by contact segment. Events are aggregated per contact before any join."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sendscope.functions.events import CLICK, DELIVERED, OPEN, click_cta
from sendscope.functions.numbers import sum_columns
from sendscope.functions.texts import category
from sendscope.functions.times import month_start
from sendscope.operators.events import (
    count_events_per_contact,
    filter_events,
    deduplicate_events,
)
from sendscope.operators.joins import lookup_join
from sendscope.sources.dataset import Dataset

CTA_KINDS = ("text", "link", "image", "video", "button")


def build_segment_engagement_cube(
    events: DataFrame, contacts: DataFrame, prospects: DataFrame
) -> DataFrame:
    """Build a cube of deliveries, opens, clicks and clickers by industry, department and device.

    Each contact belongs to exactly one segment, so distinct clicker counts are also additive.
    """
    dimensions = ("industry", "department", "device")
    measures = ("delivered", "opens", "click_count")
    per_contact = count_events_per_contact(
        events, delivered=DELIVERED, opens=OPEN, click_count=CLICK
    )
    enriched = lookup_join(
        per_contact.join(contacts, "contact_id", "left"), prospects, "prospect_id"
    )
    is_clicker = F.col("contact_id").isNotNull() & (F.col("click_count") > 0)
    return (
        enriched.groupBy(*(category(name).alias(name) for name in dimensions))
        .agg(*sum_columns(*measures), F.count_if(is_clicker).alias("clickers"))
        .cube(*dimensions)
        .agg(*sum_columns(*measures, "clickers"))
        .withColumn("click_rate", F.try_divide("click_count", "delivered"))
    )


def build_cta_device_pivot(events: DataFrame, contacts: DataFrame) -> DataFrame:
    """Count clicks per month and device, with one column per call-to-action type."""
    cta = F.when(click_cta().isin(*CTA_KINDS), click_cta()).otherwise("other")
    pivot_cols = {f"{kind}_clicks": kind for kind in (*CTA_KINDS, "other")}
    clicks = filter_events(events, CLICK, having=["event_date"])
    per_contact = (
        deduplicate_events(
            clicks, "contact_id", month_start().alias("click_month"), cta.alias("cta")
        )
        .groupBy("contact_id", "click_month")
        .agg(
            *(
                F.count_if(F.col("cta") == kind).alias(name)
                for name, kind in pivot_cols.items()
            )
        )
    )
    return (
        lookup_join(per_contact, contacts, "contact_id")
        .groupBy("click_month", category("device").alias("device"))
        .agg(*sum_columns(*pivot_cols))
    )


def run_segment_engagement_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break engagement down by industry, department and device."""
    data = Dataset(spark, data_dir)
    return build_segment_engagement_cube(data.events, data.contacts, data.prospects)


def run_cta_device_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate monthly clicks by device and call to action."""
    data = Dataset(spark, data_dir)
    return build_cta_device_pivot(data.events, data.contacts)
