"""Approximate distinct contact counts from mergeable HyperLogLog sketches."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from sendscope.functions.events import DELIVERED, ENGAGEMENT_EVENT_TYPES
from sendscope.functions.times import event_day, month_start
from sendscope.operators.events import filter_events
from sendscope.operators.expand import range_array
from sendscope.operators.joins import lookup_join
from sendscope.schemas import DATE, STRING, TableSpec, column
from sendscope.sources.catalog import Namespace
from sendscope.sources.dataset import Dataset

REACH_SKETCHES = TableSpec(
    "reach_sketches",
    "Mergeable summaries of the contacts reached, one per template and month",
    (
        column("template", STRING, "Layout the emails were built from"),
        column("reach_month", DATE, "First day of the month of delivery"),
        column("sketch", BinaryType(), "HyperLogLog sketch of the contact ids"),
    ),
)

# 2^14 registers: at most 16 KB per sketch, with a standard error of 0.8%.
HLL_PRECISION = 14
ACTIVITY_WINDOW_DAYS = (1, 7, 30)


def _build_contact_sketch() -> Column:
    return F.hll_sketch_agg("contact_id", HLL_PRECISION).alias("sketch")


def reach_sketches(events: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Build an HLL ``sketch`` of contacts with a delivery, per template and month.

    Events are pre-aggregated into per-campaign sketches to avoid joining or shuffling the raw log.
    """
    campaign_sketches = (
        filter_events(events, DELIVERED, having=["contact_id", "event_date"])
        .groupBy("campaign_id", month_start().alias("reach_month"))
        .agg(_build_contact_sketch())
    )
    templates = campaigns.select("campaign_id", "template").dropna()
    return (
        lookup_join(campaign_sketches, templates, "campaign_id", "inner")
        .groupBy("template", "reach_month")
        .agg(F.hll_union_agg("sketch").alias("sketch"))
    )


def roll_up_reach(sketches: DataFrame) -> DataFrame:
    """Estimate reach by template and month. A null dimension marks a subtotal row."""
    reach = F.hll_sketch_estimate(F.hll_union_agg("sketch"))
    return sketches.cube("template", "reach_month").agg(reach.alias("reach"))


def approx_active_contacts(events: DataFrame) -> DataFrame:
    """Estimate contacts who opened or clicked in the trailing 1, 7 and 30 days, per active day."""
    estimates = [
        F.hll_sketch_estimate(
            F.hll_union_agg(F.when(F.col("age") < days, F.col("sketch")))
        )
        for days in ACTIVITY_WINDOW_DAYS
    ]
    return (
        filter_events(
            events, *ENGAGEMENT_EVENT_TYPES, having=["contact_id", "event_date"]
        )
        .groupBy(event_day().alias("day"))
        .agg(_build_contact_sketch())
        .withColumn("age", F.explode(range_array(F.lit(max(ACTIVITY_WINDOW_DAYS)))))
        .groupBy(F.date_add("day", "age"))
        .agg(*estimates)
        .toDF("date", *(f"active_{days}d" for days in ACTIVITY_WINDOW_DAYS))
        .filter(F.col("active_1d") > 0)
    )


def run_approx_reach_rollup(
    spark: SparkSession, data_dir: str, namespace: str | None = None
) -> DataFrame:
    """Publish reach sketches per template and month, and derive all totals from them."""
    dataset = Dataset(spark, data_dir)
    target_namespace = Namespace.named_or_new(spark, namespace)
    sketches = reach_sketches(dataset.events, dataset.campaigns)
    return roll_up_reach(target_namespace.publish_table(sketches, REACH_SKETCHES))


def run_approx_active_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily, weekly and monthly active contacts."""
    return approx_active_contacts(Dataset(spark, data_dir).events)
