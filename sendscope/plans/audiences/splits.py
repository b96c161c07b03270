"""Audience sampling, A/B test assignment and A/B test results."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sendscope.functions.draws import DEFAULT_SEED, Draws
from sendscope.functions.events import CLICK, RECIPIENT_KEY
from sendscope.functions.lists import audience, list_length
from sendscope.functions.numbers import z_score
from sendscope.functions.times import event_day
from sendscope.operators.events import filter_events
from sendscope.operators.expand import explode_recipients
from sendscope.operators.joins import lookup_join
from sendscope.operators.sampling import (
    Population,
    sample_audience,
    with_shuffled_index,
)
from sendscope.sources.dataset import Dataset


def ab_split_audiences(
    campaigns: DataFrame, holdout_one_in: int = 10, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Assign each distinct list member an ``arm``: an exact holdout share, then a and b evenly.

    Members are indexed in id order and the indices are permuted, so arm sizes are exact without
    ranking an entire audience in one task.
    """
    audiences = campaigns.select(
        "campaign_id", F.sort_array(audience()).alias("mailing_list")
    )
    size = F.col("audience_size")
    shuffled = with_shuffled_index(
        explode_recipients(
            audiences.withColumn("audience_size", list_length()), "audience_size"
        ),
        "list_position",
        size,
        Draws(seed, "campaign_id").bits("test arm"),
    )
    holdout_size = F.floor(size / holdout_one_in)
    arm = (
        F.when(F.col("index") < holdout_size, "holdout")
        .when(F.col("index") < holdout_size + F.ceil((size - holdout_size) / 2), "a")
        .otherwise("b")
    )
    return shuffled.select("campaign_id", "contact_id", size, arm.alias("arm"))


def ab_test_results(assignments: DataFrame, events: DataFrame) -> DataFrame:
    """Count members and clickers per campaign and arm, with the z-score of arm a against arm b.

    ``assignments`` must be the ones actually used for sending. The analysis is intention-to-treat:
    contacts count in their assigned arm whether or not the email reached them.
    """
    clickers = (
        filter_events(events, CLICK)
        .select(*RECIPIENT_KEY, F.lit(True).alias("clicked"))
        .distinct()
    )
    return _compare_arms(assignments.join(clickers, list(RECIPIENT_KEY), "left"))


def ab_split_balance(
    assignments: DataFrame, campaigns: DataFrame, events: DataFrame
) -> DataFrame:
    """Check split balance by comparing the arms on clicks in any campaign before this one starts.

    A split is ``balanced`` unless arms a and b differ by three standard errors or more. An
    unbalanced split should be re-randomised with another seed before any email is sent.
    """
    clicks = filter_events(events, CLICK, having=["contact_id"]).groupBy("contact_id")
    first_clicks = clicks.agg(F.min(event_day()).alias("first_click"))
    with_start_date = lookup_join(
        assignments, campaigns.select("campaign_id", "start_date"), "campaign_id"
    )
    has_prior_click = F.col("first_click") < F.col("start_date")
    arm_stats = _compare_arms(
        lookup_join(with_start_date, first_clicks, "contact_id").withColumn(
            "clicked", has_prior_click
        )
    )
    return arm_stats.withColumn("balanced", F.abs(F.zeroifnull("z_score")) < 3)


def _compare_arms(members: DataFrame) -> DataFrame:
    counts = [
        F.count_if((F.col("arm") == arm) & condition).alias(f"{arm}_{name}")
        for arm in ("holdout", "a", "b")
        for name, condition in (
            ("members", F.lit(True)),
            ("clickers", F.col("clicked")),
        )
    ]
    z_score_cols = map(F.col, ("a_clickers", "a_members", "b_clickers", "b_members"))
    return (
        members.groupBy("campaign_id")
        .agg(*counts)
        .withColumn("z_score", z_score(*z_score_cols))
    )


def run_ab_split_audiences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split every audience into a holdout group and two equal test arms."""
    return ab_split_audiences(Dataset(spark, data_dir).campaigns)


def run_ab_split_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each campaign's test arms are balanced on prior clickers."""
    data = Dataset(spark, data_dir)
    return ab_split_balance(
        ab_split_audiences(data.campaigns), data.campaigns, data.events
    )


def run_sample_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample a new random audience for each campaign, the same size as its current list."""
    data = Dataset(spark, data_dir)
    contacts = Population.of(data.contacts, "contact_id")
    return sample_audience(data.campaigns, contacts, list_length(), DEFAULT_SEED)
