"""Streaming alerts: spam spikes for senders and qualified leads for sales."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sendscope.functions.events import CLICK, DELIVERED, SPAM, event_type_counts
from sendscope.functions.times import time_bucket_start, week_start
from sendscope.operators.events import filter_events
from sendscope.operators.expand import range_array
from sendscope.operators.joins import lookup_join
from sendscope.operators.ranking import top_per_group
from sendscope.sources.dataset import Dataset
from sendscope.sources.partitioned import TOMBSTONE_COLUMN
from sendscope.sources.workspace import materialize
from sendscope.streaming.base import StreamJob
from sendscope.streaming.inputs import deduplicate_event_stream

SPAM_WINDOW_HOURS = 6
MIN_SPAM_REPORTS = 2
DELIVERIES_PER_SPAM_REPORT = 20
LEAD_CLICKERS = 3
_HOUR = timedelta(hours=1)
_COMPANY_WEEK_KEYS = ("prospect_id", "week_start")


class SpamAlerts(StreamJob):
    """Alert when spam reports reach 5% of a campaign's deliveries in a six-hour window.

    Windows slide hourly. An alert is retracted if later deliveries bring the rate below 5%.
    """

    output_mode = "update"

    def __init__(self, spark: SparkSession, folder: str | None = None):
        super().__init__(spark, folder)
        self.alerts = self.table(
            "alerts",
            "campaign_id bigint, window_start timestamp_ntz, window_end timestamp_ntz,"
            " spam bigint, delivered bigint",
            self.partitioning.by_time("window_start"),
            "campaign_id",
            "window_start",
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        window_start = time_bucket_start("event_date", 60) - F.col("hours_in") * F.lit(
            _HOUR
        )
        return (
            deduplicate_event_stream(
                filter_events(
                    stream, SPAM, DELIVERED, having=["campaign_id", "event_date"]
                )
            )
            .withColumn("hours_in", F.explode(range_array(F.lit(SPAM_WINDOW_HOURS))))
            .groupBy("campaign_id", window_start.alias("window_start"))
            .agg(*event_type_counts(spam=SPAM, delivered=DELIVERED))
            .filter(F.col("spam") >= MIN_SPAM_REPORTS)
            .withColumn("window_end", F.col("window_start") + SPAM_WINDOW_HOURS * _HOUR)
        )

    def apply_batch(self, batch: DataFrame, batch_id: int) -> None:
        is_below_threshold = F.col("spam") * DELIVERIES_PER_SPAM_REPORT < F.col(
            "delivered"
        )
        self.alerts.upsert(
            batch.withColumn(TOMBSTONE_COLUMN, is_below_threshold), batch_id
        )

    def result(self) -> DataFrame:
        return self.alerts.read()


class LeadAlerts(StreamJob):
    """Alert when three distinct contacts at a company click in one week, as of the third's click."""

    output_mode = "update"

    def __init__(
        self, contacts: DataFrame, prospects: DataFrame, folder: str | None = None
    ):
        super().__init__(contacts.sparkSession, folder)
        self._employers = contacts.select("contact_id", "prospect_id").dropna()
        self._companies = prospects.select("prospect_id", "name", "industry")
        self.clickers = self.table(
            "clickers",
            "prospect_id bigint, week_start date, contact_id bigint, clicked_at timestamp_ntz",
            self.partitioning.by_time("week_start"),
            *_COMPANY_WEEK_KEYS,
            "contact_id",
        )
        self.alerts = self.table(
            "alerts",
            "prospect_id bigint, week_start date, name string, industry string, clickers bigint,"
            " qualified_at timestamp_ntz",
            self.partitioning.by_time("week_start"),
            *_COMPANY_WEEK_KEYS,
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return (
            filter_events(stream, CLICK, having=["contact_id", "event_date"])
            .groupBy("contact_id", week_start().alias("week_start"))
            .agg(F.min("event_date").alias("clicked_at"))
        )

    def apply_batch(self, batch: DataFrame, batch_id: int) -> None:
        updates = materialize(
            lookup_join(batch, self._employers, "contact_id", "inner")
        )
        self.clickers.upsert(updates, batch_id)
        stored = self.clickers.read(self.clickers.partitions_of(updates))
        clickers = lookup_join(
            stored, updates.select(*_COMPANY_WEEK_KEYS), _COMPANY_WEEK_KEYS, "left_semi"
        )
        counts = clickers.groupBy(*_COMPANY_WEEK_KEYS).agg(
            F.count("*").alias("clickers")
        )
        qualified = (
            top_per_group(clickers, _COMPANY_WEEK_KEYS, ["clicked_at"], LEAD_CLICKERS)
            .filter(F.col("place") == LEAD_CLICKERS)
            .withColumnRenamed("clicked_at", "qualified_at")
            .join(counts, list(_COMPANY_WEEK_KEYS))
        )
        self.alerts.upsert(
            lookup_join(qualified, self._companies, "prospect_id", "inner"), batch_id
        )

    def result(self) -> DataFrame:
        return self.alerts.read()


def run_stream_spam_alerts(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Raise an alert when spam reaches five percent of deliveries within six hours."""
    return SpamAlerts(spark, folder).backfill(Dataset(spark, data_dir))


def run_stream_lead_alerts(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Raise a lead alert when three contacts at one company click in the same week."""
    dataset = Dataset(spark, data_dir)
    return LeadAlerts(dataset.contacts, dataset.prospects, folder).backfill(dataset)
