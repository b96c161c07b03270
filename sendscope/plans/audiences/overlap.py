"""Audience overlap and scheduling collisions between campaigns."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sendscope.operators.audiences import DistinctAudiences
from sendscope.operators.expand import audience_members
from sendscope.operators.pairs import count_shared_groups
from sendscope.sources.dataset import Dataset


def audience_overlap(campaigns: DataFrame) -> DataFrame:
    """Compute Jaccard similarity and containment for each pair of campaigns that share members."""
    audiences = DistinctAudiences.of(campaigns)
    pairs = count_shared_groups(audiences.members(), "contact_id", "audience_id")
    shared = F.col("shared")
    return audiences.campaign_pairs(pairs).withColumns(
        {
            "jaccard": shared / (F.col("size_a") + F.col("size_b") - shared),
            "containment": shared / F.least("size_a", "size_b"),
        }
    )


def campaign_collisions(campaigns: DataFrame) -> DataFrame:
    """Find the maximal date ranges in which a contact is in two or more active campaigns.

    Starts and ends are pre-aggregated per contact and day, so a contact's window partition has at
    most one row per calendar day, regardless of how many lists they are on.
    """
    valid_campaigns = campaigns.filter(F.col("start_date") <= F.col("end_date"))
    boundaries = F.posexplode(F.array(F.date_add("end_date", 1), "start_date")).alias(
        "is_start", "day"
    )
    daily_changes = (
        audience_members(valid_campaigns, "start_date", "end_date")
        .select("contact_id", boundaries)
        .groupBy("contact_id", "day")
        .agg(
            F.sum("is_start").alias("starts"),
            F.sum(2 * F.col("is_start") - 1).alias("change"),
        )
    )
    window = Window.partitionBy("contact_id").orderBy("day")
    active_count = F.col("level")
    is_run_start = active_count - F.col("change") < 2
    return (
        daily_changes.withColumn("level", F.sum("change").over(window))
        .withColumn("until", F.date_sub(F.lead("day").over(window), 1))
        .filter(active_count >= 2)
        .withColumn("first_day", F.max(F.when(is_run_start, F.col("day"))).over(window))
        .groupBy("contact_id", "first_day")
        .agg(
            F.max("until").alias("last_day"),
            F.max(active_count).alias("peak_campaigns"),
            F.sum(F.when(is_run_start, active_count).otherwise(F.col("starts"))).alias(
                "campaign_count"
            ),
        )
    )


def run_audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much the lists of any two campaigns overlap."""
    return audience_overlap(Dataset(spark, data_dir).campaigns)


def run_campaign_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the periods in which a contact is in multiple active campaigns."""
    return campaign_collisions(Dataset(spark, data_dir).campaigns)
