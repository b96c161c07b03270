"""First-touch, last-touch and linear attribution of engaged companies to campaigns."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sendscope.functions.events import CLICK, RECIPIENT_KEY
from sendscope.operators.events import filter_events, deduplicate_events
from sendscope.operators.joins import lookup_join
from sendscope.sources.dataset import Dataset


def get_contacts_with_known_company(
    contacts: DataFrame, prospects: DataFrame
) -> DataFrame:
    """Return ``contact_id`` and ``prospect_id`` for contacts whose company is in ``prospects``."""
    contact_keys = contacts.select("contact_id", "prospect_id")
    return lookup_join(
        contact_keys, prospects.select("prospect_id"), "prospect_id", "left_semi"
    )


def compute_click_attribution(
    events: DataFrame, contacts: DataFrame, prospects: DataFrame
) -> DataFrame:
    """Return each campaign's engaged company count and first-touch, last-touch and linear credit."""
    columns = [*RECIPIENT_KEY, "event_date"]
    clicks = deduplicate_events(filter_events(events, CLICK, having=columns), *columns)
    sort_key = F.struct("event_date", "event_id")
    touches = (
        lookup_join(
            clicks,
            get_contacts_with_known_company(contacts, prospects),
            "contact_id",
            "inner",
        )
        .groupBy("prospect_id", "campaign_id")
        .agg(
            F.count("*").alias("own"),
            F.min(sort_key).alias("first"),
            F.max(sort_key).alias("last"),
        )
    )
    company_stats = touches.groupBy("prospect_id").agg(
        F.sum("own").alias("all"),
        F.min_by("campaign_id", "first").alias("first_campaign"),
        F.max_by("campaign_id", "last").alias("last_campaign"),
    )
    return (
        lookup_join(touches, company_stats, "prospect_id")
        .groupBy("campaign_id")
        .agg(
            F.count("*").alias("companies"),
            F.count_if(F.col("campaign_id") == F.col("first_campaign")).alias(
                "first_touch"
            ),
            F.count_if(F.col("campaign_id") == F.col("last_campaign")).alias(
                "last_touch"
            ),
            F.sum(F.col("own") / F.col("all")).alias("linear_credit"),
        )
    )


def run_click_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute engaged companies to campaigns using first-touch, last-touch and linear models."""
    data = Dataset(spark, data_dir)
    return compute_click_attribution(data.events, data.contacts, data.prospects)
