"""Formal complaint rates relative to delivered email volume."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sendscope.functions.events import DELIVERED, RECIPIENT_KEY
from sendscope.operators.events import filter_events, deduplicate_events
from sendscope.operators.expand import audience_members
from sendscope.operators.joins import lookup_join
from sendscope.sources.dataset import Dataset


def complaint_types() -> Column:
    """Return an issue's distinct types, trimmed and upper-cased; ``UNSPECIFIED`` if it has none."""
    cleaned = F.transform("complaint_type", lambda label: F.upper(F.trim(label)))
    types = F.array_except(cleaned, F.array(F.lit(""), F.lit(None)))
    return F.when(F.array_size(types) > 0, types).otherwise(
        F.array(F.lit("UNSPECIFIED"))
    )


def complaint_rates(
    issues: DataFrame, campaigns: DataFrame, events: DataFrame
) -> DataFrame:
    """Compute complaint counts and rates per 1,000 deliveries, by campaign and type.

    Also counts complainants, both in total and those not on the campaign's mailing list.
    """
    complaints = issues.select(
        *RECIPIENT_KEY, F.explode(complaint_types()).alias("complaint_type")
    )
    members = audience_members(campaigns).select(
        *RECIPIENT_KEY, F.lit(True).alias("listed")
    )
    is_off_list = F.col("contact_id").isNotNull() & F.col("listed").isNull()
    complaint_counts = (
        lookup_join(
            complaints.groupBy(*complaints.columns).count(), members, RECIPIENT_KEY
        )
        .groupBy("campaign_id", "complaint_type")
        .agg(
            F.sum("count").alias("complaints"),
            F.count("contact_id").alias("complainants"),
            F.count_if(is_off_list).alias("off_list_complainants"),
        )
    )
    deliveries = deduplicate_events(
        filter_events(events, DELIVERED), "campaign_id"
    ).groupBy("campaign_id")
    delivery_counts = campaigns.join(deliveries.count(), "campaign_id", "left").select(
        "campaign_id", F.zeroifnull("count").alias("delivered")
    )
    return lookup_join(
        complaint_counts, delivery_counts, "campaign_id", "inner"
    ).withColumn("per_thousand", F.try_divide(1000 * F.col("complaints"), "delivered"))


def run_complaint_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report complaints per campaign and type."""
    data = Dataset(spark, data_dir)
    return complaint_rates(data.issues, data.campaigns, data.events)
