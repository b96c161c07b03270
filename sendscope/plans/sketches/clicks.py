"""Click delay quantiles and heavy-hitter links, computed with fixed-size sketches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sendscope.functions.events import CLICK, RECIPIENT_KEY, SENT, click_target
from sendscope.functions.times import seconds_between
from sendscope.operators.events import filter_events
from sendscope.operators.joins import lookup_join, global_aggregate
from sendscope.sources.dataset import Dataset
from sendscope.sources.workspace import materialize

DELAY_QUANTILES = {"p50_seconds": 0.5, "p90_seconds": 0.9, "p99_seconds": 0.99}


def approx_click_delay_quantiles(
    events: DataFrame, campaigns: DataFrame, rank_error: float = 0.0005
) -> DataFrame:
    """Estimate per-template quantiles of the delay from a recipient's first send to the next click."""
    valid_events = filter_events(events, having=[*RECIPIENT_KEY, "event_date"])
    first_sends = (
        filter_events(valid_events, SENT)
        .groupBy(*RECIPIENT_KEY)
        .agg(F.min("event_date").alias("sent_at"))
    )
    delays = (
        lookup_join(
            filter_events(valid_events, CLICK), first_sends, RECIPIENT_KEY, "inner"
        )
        .filter(F.col("event_date") >= F.col("sent_at"))
        .groupBy(*RECIPIENT_KEY)
        .agg(
            seconds_between(F.min("sent_at"), F.min("event_date"))
            .cast("double")
            .alias("delay")
        )
    )
    quantiles = F.percentile_approx(
        "delay", list(DELAY_QUANTILES.values()), round(1 / rank_error)
    )
    return (
        lookup_join(delays, campaigns, "campaign_id", "inner")
        .groupBy("template")
        .agg(
            F.count("*").alias("pairs"),
            *(
                quantiles[index].alias(name)
                for index, name in enumerate(DELAY_QUANTILES)
            ),
        )
    )


def approx_heavy_targets(events: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Return targets that account for at least ``min_share`` of clicks with a non-null target.

    The first pass finds candidates using a few hundred counters per task, with no false negatives.
    The second pass counts those candidates and groups all other targets under a single null key,
    so infrequent targets are never shuffled.
    """
    targets = (
        filter_events(events, CLICK).select(click_target().alias("target")).dropna()
    )
    candidates = targets.freqItems(["target"], support=min_share * 0.9).scalar()
    candidate_or_null = F.when(
        F.array_contains(candidates, F.col("target")), F.col("target")
    )
    counts = materialize(
        targets.select(candidate_or_null.alias("target")).groupBy("target").count()
    )
    return (
        counts.dropna()
        .withColumnRenamed("count", "estimated_clicks")
        .withColumn("all_clicks", global_aggregate(counts, F.sum("count")))
        .filter(F.col("estimated_clicks") / F.col("all_clicks") >= min_share)
    )


def run_approx_click_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate click delay quantiles per template."""
    dataset = Dataset(spark, data_dir)
    return approx_click_delay_quantiles(dataset.events, dataset.campaigns)


def run_approx_heavy_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most clicked links without counting infrequent links individually."""
    return approx_heavy_targets(Dataset(spark, data_dir).events)
