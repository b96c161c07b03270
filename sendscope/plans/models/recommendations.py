"""Campaign recommendations using collaborative filtering on contact engagement.

Contacts are clustered by MinHash, following Das et al., "Google News Personalization" (2007): the
more two histories overlap, the more likely they are to share a cluster. This avoids pairwise
comparison of contacts or campaigns, so cost is linear in the engagements regardless of skew.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sendscope.functions.events import ENGAGEMENT_EVENT_TYPES, RECIPIENT_KEY
from sendscope.operators.events import filter_events
from sendscope.operators.expand import fan_out
from sendscope.operators.joins import lookup_join
from sendscope.operators.ranking import top_per_group
from sendscope.operators.running import Groups, running_sum
from sendscope.sources.dataset import Dataset
from sendscope.sources.workspace import materialize

# Pseudocount added to each cluster's size so that small clusters do not get overconfident scores.
_SHRINKAGE = 5


def get_distinct_engagements(events: DataFrame) -> DataFrame:
    """Return the distinct campaigns that each contact opened or clicked."""
    return (
        filter_events(events, *ENGAGEMENT_EVENT_TYPES, having=RECIPIENT_KEY)
        .select(*RECIPIENT_KEY)
        .distinct()
    )


def hold_out_latest_campaign(engagements: DataFrame, min_history: int = 3) -> DataFrame:
    """Hold out each contact's highest campaign id for model evaluation.

    Contacts with fewer than ``min_history`` engagements are left unchanged.
    """
    histories = engagements.groupBy("contact_id").agg(
        F.max("campaign_id").alias("campaign_id"), F.count("*").alias("length")
    )
    holdout = histories.filter(F.col("length") >= min_history)
    return engagements.join(holdout, list(RECIPIENT_KEY), "left_anti")


def recommend_campaigns(
    engagements: DataFrame, top_n: int = 5, num_hashes: int = 8
) -> DataFrame:
    """Recommend up to ``top_n`` campaigns per contact, excluding those already engaged with.

    A campaign's score is its highest smoothed engagement rate across the contact's clusters. A
    global cluster contains all contacts, so every campaign has a score. Only the top ``top_n`` plus
    history length ranks of each cluster are searched, as the best unseen campaigns must be there.
    """
    engagements = materialize(engagements)
    minhashes = [
        F.min(F.xxhash64(F.lit(seed), "campaign_id")) for seed in range(num_hashes)
    ]
    global_cluster = F.lit(None)
    contacts = engagements.groupBy("contact_id").agg(
        F.array(*minhashes, global_cluster).alias("clusters"),
        (F.count("*") + top_n).alias("depth"),
    )
    lookup_keys = fan_out(contacts, "contact_id", "depth", "ahead").select(
        "contact_id",
        F.explode("clusters").alias("cluster"),
        (F.col("ahead") + 1).alias("rank"),
    )
    candidates = (
        lookup_join(
            lookup_keys,
            _rank_campaigns_by_cluster(engagements, contacts),
            ["cluster", "rank"],
            "inner",
        )
        .groupBy(*RECIPIENT_KEY)
        .agg(F.max("score").alias("score"))
        .join(engagements, list(RECIPIENT_KEY), "left_anti")
    )
    order_by = [F.desc("score"), F.desc("campaign_id")]
    top_campaigns = top_per_group(candidates, ["contact_id"], order_by, top_n)
    return top_campaigns.select("contact_id", "place", "campaign_id", "score")


def _rank_campaigns_by_cluster(
    engagements: DataFrame, contacts: DataFrame
) -> DataFrame:
    """Return the ``score`` and ``rank`` of every campaign within each cluster."""
    cluster = F.explode("clusters").alias("cluster")
    cluster_sizes = (
        contacts.select(cluster).groupBy("cluster").agg(F.count("*").alias("size"))
    )
    cluster_engagements = lookup_join(engagements, contacts, "contact_id").select(
        cluster, "campaign_id"
    )
    counts = lookup_join(
        cluster_engagements.groupBy("cluster", "campaign_id").count(),
        cluster_sizes,
        "cluster",
    )
    scores = materialize(
        counts.withColumn("score", F.col("count") / (F.col("size") + _SHRINKAGE))
    )
    return Groups.of(scores, "cluster").running(
        scores, ["score", "campaign_id"], backwards=True, rank=running_sum(F.lit(1))
    )


def run_campaign_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend five campaigns to each contact, holding out their latest campaign."""
    engagements = materialize(get_distinct_engagements(Dataset(spark, data_dir).events))
    return recommend_campaigns(hold_out_latest_campaign(engagements))
