"""Lookalike audiences: personalised PageRank on the graph of contacts and clicked campaigns."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sendscope.functions.events import CLICK, RECIPIENT_KEY
from sendscope.functions.texts import category
from sendscope.operators.events import filter_events
from sendscope.operators.joins import broadcast_if_small, lookup_join
from sendscope.sources.dataset import Dataset
from sendscope.sources.workspace import materialize

_STEPS_PER_CHECKPOINT = 3


def lookalike_scores(
    events: DataFrame,
    contacts: DataFrame,
    seed_source: str = "referral",
    steps: int = 10,
    damping: float = 0.85,
) -> DataFrame:
    """Score each contact who clicked by personalised PageRank from the seed contacts.

    Each iteration distributes contact scores evenly to their campaigns, then campaign scores evenly
    to their contacts. The restart probability at the seeds is ``1 - damping``.
    """
    clicks = (
        filter_events(events, CLICK, having=RECIPIENT_KEY)
        .select(*RECIPIENT_KEY)
        .distinct()
    )
    seed_flags = contacts.select(
        "contact_id", (category("source") == seed_source).alias("is_seed")
    )
    edges = materialize(lookup_join(clicks, seed_flags, "contact_id", "inner"))
    seed_id = F.when(F.col("is_seed"), F.col("contact_id"))
    campaign_count, contact_count, seed_count = edges.agg(
        *map(F.count_distinct, (*RECIPIENT_KEY, seed_id))
    ).first()
    initial_score = F.col("is_seed").cast("double") / max(seed_count, 1)

    def aggregate_scores(df: DataFrame, score: Column) -> DataFrame:
        agg_exprs = [score.alias("score"), (score / F.count("*")).alias("share")]
        return df.groupBy("contact_id", "is_seed").agg(*agg_exprs)

    scores = aggregate_scores(edges, initial_score)
    for step in range(1, steps + 1):
        contribs = broadcast_if_small(
            scores.select("contact_id", "share"), contact_count
        )
        by_campaign = lookup_join(edges, contribs, "contact_id").groupBy("campaign_id")
        contribs = broadcast_if_small(
            by_campaign.agg(F.avg("share").alias("share")), campaign_count
        )
        incoming = lookup_join(edges, contribs, "campaign_id")
        scores = aggregate_scores(
            incoming, damping * F.sum("share") + (1 - damping) * initial_score
        )
        if step % _STEPS_PER_CHECKPOINT == 0:
            scores = materialize(scores)
    return scores.drop("share")


def run_lookalike_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score contacts by their proximity to referred contacts in the click graph."""
    data = Dataset(spark, data_dir)
    return lookalike_scores(data.events, data.contacts)
