"""Response rates by template and subject-line word."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sendscope.functions.events import (
    CLICK,
    DELIVERED,
    OPEN,
    RECIPIENT_KEY,
    has_event_type,
)
from sendscope.functions.numbers import sum_columns, z_score
from sendscope.functions.texts import words
from sendscope.operators.events import filter_events
from sendscope.operators.joins import global_aggregate
from sendscope.sources.dataset import Dataset
from sendscope.sources.workspace import materialize


def _count_responses(
    events: DataFrame, response_type: str, output_col: str
) -> DataFrame:
    """Count each campaign's delivered recipients and, in ``output_col``, how many responded."""
    return (
        filter_events(events, DELIVERED, response_type, having=RECIPIENT_KEY)
        .groupBy(*RECIPIENT_KEY)
        .agg(
            has_event_type(DELIVERED).alias("reached"),
            has_event_type(response_type).alias("responded"),
        )
        .filter("reached")
        .groupBy("campaign_id")
        .agg(
            F.count("*").alias("recipients"), F.count_if("responded").alias(output_col)
        )
    )


def compare_template_click_rates(campaigns: DataFrame, events: DataFrame) -> DataFrame:
    """Compare each template's click rate with all others pooled, using a two-proportion z-score."""
    template_stats = materialize(
        _count_responses(events, CLICK, "clickers")
        .join(campaigns.dropna(subset=["template"]), "campaign_id")
        .groupBy("template")
        .agg(
            F.count("*").alias("campaign_count"), *sum_columns("recipients", "clickers")
        )
    )
    template_counts = [F.col(name) for name in ("clickers", "recipients")]
    other_counts = [
        F.col("all")[name] - F.col(name) for name in ("clickers", "recipients")
    ]
    totals = global_aggregate(
        template_stats, F.struct(*sum_columns("recipients", "clickers"))
    )
    return template_stats.withColumn("all", totals).select(
        *template_stats.columns,
        F.try_divide(*template_counts).alias("click_rate"),
        F.try_divide(*other_counts).alias("others_rate"),
        z_score(*template_counts, *other_counts).alias("z_score"),
    )


def compute_subject_word_open_rates(
    campaigns: DataFrame, events: DataFrame, min_campaigns: int = 2
) -> DataFrame:
    """Compute the open rate for each subject-line word and its lift over the overall open rate."""
    subjects = campaigns.select("campaign_id", "subject_line")
    campaign_stats = materialize(
        _count_responses(events, OPEN, "openers").join(subjects, "campaign_id")
    )
    open_rate = F.sum("openers") / F.sum("recipients")
    return (
        campaign_stats.withColumn(
            "word", F.explode(F.array_distinct(words("subject_line")))
        )
        .groupBy("word")
        .agg(
            F.count("*").alias("campaign_count"),
            *sum_columns("recipients", "openers"),
            open_rate.alias("open_rate"),
        )
        .filter(F.col("campaign_count") >= min_campaigns)
        .withColumn(
            "lift",
            F.try_divide("open_rate", global_aggregate(campaign_stats, open_rate)),
        )
    )


def run_template_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether each template's click rate differs from that of the others."""
    data = Dataset(spark, data_dir)
    return compare_template_click_rates(data.campaigns, data.events)


def run_subject_word_open_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show which subject-line words are associated with higher or lower open rates."""
    data = Dataset(spark, data_dir)
    return compute_subject_word_open_rates(data.campaigns, data.events)
