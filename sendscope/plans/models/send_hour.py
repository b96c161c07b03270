"""Send-time optimization based on the hour of day at which each contact opens email."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sendscope.functions.events import OPEN
from sendscope.functions.times import midnight
from sendscope.operators.events import filter_events, deduplicate_events
from sendscope.sources.dataset import Dataset
from sendscope.sources.workspace import materialize

HOURS = range(24)


def best_send_hour(
    contacts: DataFrame, events: DataFrame, cutoff: date, prior_opens: float = 5.0
) -> DataFrame:
    """Return each contact's most likely open hour and its probability from opens before ``cutoff``.

    Counts are smoothed with ``prior_opens`` pseudocounts that follow the global hourly distribution.
    This avoids overfitting short histories, and contacts with no history get the most popular hour.
    """
    past_opens = filter_events(events, OPEN).filter(
        F.col("event_date") < midnight(cutoff)
    )
    hourly_opens = materialize(
        deduplicate_events(past_opens, "contact_id", F.hour("event_date").alias("hour"))
        .groupBy("contact_id", "hour")
        .agg(F.count("*").alias("opens"))
        .join(contacts, "contact_id", "left_semi")
    )
    totals = dict(hourly_opens.groupBy("hour").sum("opens").collect())
    smoothed_totals = [totals.get(hour, 0) + 1 for hour in HOURS]
    prior = [prior_opens * opens / sum(smoothed_totals) for opens in smoothed_totals]

    # Of the hours in which a contact has no opens, only the global mode can rank first.
    fallback = contacts.select("contact_id", F.lit(prior.index(max(prior))), F.lit(0))
    weight = F.col("opens") + F.get(F.lit(prior), "hour")
    return (
        hourly_opens.union(fallback)
        .groupBy("contact_id")
        .agg(
            F.sum("opens").alias("opens_seen"),
            F.min_by("hour", F.struct(-weight, "hour")).alias("best_hour"),
            (F.max(weight) / (F.sum("opens") + prior_opens)).alias("chance"),
        )
    )


def run_best_send_hour(
    spark: SparkSession, data_dir: str, cutoff: date = date(2024, 7, 1)
) -> DataFrame:
    """Estimate the hour at which each contact is most likely to open email."""
    data = Dataset(spark, data_dir)
    return best_send_hour(data.contacts, data.events, cutoff)
