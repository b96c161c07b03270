"""Rank companies by engagement to prioritize sales outreach."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sendscope.functions.events import CLICK
from sendscope.functions.texts import category
from sendscope.operators.events import count_events_per_contact
from sendscope.operators.ranking import top_per_group
from sendscope.sources.dataset import Dataset


def top_accounts_by_industry(
    prospects: DataFrame, contacts: DataFrame, events: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return the top companies per industry, ranked by unique clickers, then by total clicks."""
    accounts = (
        contacts.join(
            count_events_per_contact(events, clicks=CLICK), "contact_id", "left"
        )
        .groupBy("prospect_id")
        .agg(
            F.count("*").alias("contact_count"),
            F.count("clicks").alias("clickers"),
            F.sum("clicks").alias("click_count"),
        )
        .filter(F.col("clickers") > 0)
        .join(prospects.withColumn("industry", category("industry")), "prospect_id")
    )
    sort_order = [F.desc("clickers"), F.desc("click_count"), "prospect_id"]
    return top_per_group(accounts, ["industry"], sort_order, top_n).select(
        "industry",
        "place",
        "prospect_id",
        "name",
        "contact_count",
        "clickers",
        "click_count",
        (F.col("clickers") / F.col("contact_count")).alias("clicker_share"),
    )


def run_top_accounts_by_industry(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the ten most engaged companies in each industry."""
    data = Dataset(spark, data_dir)
    return top_accounts_by_industry(data.prospects, data.contacts, data.events)
