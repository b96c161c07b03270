"""Cluster campaigns into families by exact audience similarity, without comparing all pairs.

Identical audiences are deduplicated first. The rest are compared only if they share one of their
rarest members, which is the prefix filter of Xiao et al., "Efficient Similarity Joins for Near
Duplicate Detection" (2008). When many audiences share such a member, each is first compared with a
pivot audience, so that comparisons within the resulting clusters can be skipped.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sendscope.operators.audiences import DistinctAudiences
from sendscope.operators.components import connected_components, with_root
from sendscope.operators.joins import lookup_join, union_all
from sendscope.operators.pairs import find_large_groups, generate_cooccurrences
from sendscope.operators.running import Groups, running_sum
from sendscope.sources.dataset import Dataset
from sendscope.sources.workspace import materialize


def cluster_campaigns(
    campaigns: DataFrame, threshold: Fraction = Fraction(1, 2)
) -> DataFrame:
    """Assign each campaign a family: its connected component at Jaccard >= ``threshold``."""
    audiences = DistinctAudiences.of(campaigns)
    prefix_members = materialize(_select_prefix_members(audiences.members(), threshold))
    large_groups = find_large_groups(prefix_members, ["contact_id"])
    edges = []
    if not large_groups.isEmpty():
        pivot_pairs = _with_pivot(
            lookup_join(prefix_members, large_groups, "contact_id", "left_semi"),
            threshold,
        )
        pivot_clusters = connected_components(
            _filter_similar_pairs(pivot_pairs, audiences, threshold)
        )
        prefix_members = materialize(
            _prune_intra_cluster_pairs(prefix_members, pivot_clusters)
        )
        edges.append(pivot_clusters.toDF("a", "b"))
    edges.append(
        _filter_similar_pairs(
            _generate_candidate_pairs(prefix_members, threshold), audiences, threshold
        )
    )
    families = connected_components(union_all(*edges))

    labeled = with_root(audiences.campaigns, families, "audience_id", "family_id")
    sizes = labeled.groupBy("family_id").agg(F.count("*").alias("family_size"))
    reach = (
        with_root(audiences.members(), families, "audience_id", "family_id")
        .groupBy("family_id")
        .agg(F.count_distinct("contact_id").alias("family_reach"))
    )
    totals = sizes.join(reach, "family_id", "left").fillna(0, "family_reach")
    return lookup_join(labeled.select("campaign_id", "family_id"), totals, "family_id")


def _meets_ratio(count: Column, min_ratio: Fraction, total: Column) -> Column:
    return count * min_ratio.denominator >= total * min_ratio.numerator


def _select_prefix_members(members: DataFrame, threshold: Fraction) -> DataFrame:
    """Select each audience's prefix, with members ordered by ascending frequency.

    The first member shared by two similar audiences must be in both prefixes. ``rest`` counts the
    members from the current one onward. In the smaller audience of a similar pair, the first
    shared member must be in an even shorter prefix, which ``leads`` flags.
    """
    with_frequency = lookup_join(
        members, members.groupBy("contact_id").count(), "contact_id"
    )
    ranked = Groups.of(members, "audience_id").running(
        with_frequency.filter(F.col("count") > 1),
        ["count", "contact_id"],
        backwards=True,
        rest=running_sum(F.lit(1)),
    )
    remaining, size = F.col("rest"), F.col("size")
    in_short_prefix = _meets_ratio(remaining, 2 * threshold / (1 + threshold), size)
    return (
        ranked.filter(_meets_ratio(remaining, threshold, size))
        .withColumn("leads", in_short_prefix)
        .drop("count")
    )


def _with_pivot(members: DataFrame, threshold: Fraction) -> DataFrame:
    """Pair each audience with one pivot audience per member, if they pass the size filter."""
    pivot = F.min(F.struct("audience_id", "size"))
    pivots = members.groupBy("contact_id").agg(pivot.alias("pivot"))
    size_cols = ("size", "pivot.size")
    return (
        lookup_join(members, pivots, "contact_id")
        .filter(_meets_ratio(F.least(*size_cols), threshold, F.greatest(*size_cols)))
        .select(F.col("pivot.audience_id").alias("a"), F.col("audience_id").alias("b"))
        .distinct()
    )


def _prune_intra_cluster_pairs(members: DataFrame, clusters: DataFrame) -> DataFrame:
    """Per member, move ``leads`` to the audiences outside its largest family if that flags fewer.

    Any pair that could still merge two families has an audience outside the largest one.
    """
    labeled = with_root(members, clusters, "audience_id", "family_id")
    contact_stats = (
        labeled.groupBy("contact_id", "family_id")
        .agg(F.count("*").alias("audiences"), F.count_if("leads").alias("leading"))
        .groupBy("contact_id")
        .agg(
            F.max(F.struct("audiences", "family_id"))["family_id"].alias("largest"),
            (F.sum("audiences") - F.max("audiences")).alias("outsiders"),
            F.sum("leading").alias("leading"),
        )
        .filter(F.least("outsiders", "leading") > 0)
    )
    leads_override = F.when(
        F.col("outsiders") < F.col("leading"), F.col("family_id") != F.col("largest")
    )
    candidates = lookup_join(labeled, contact_stats, "contact_id", "inner")
    return candidates.withColumn(
        "leads", leads_override.otherwise(F.col("leads"))
    ).select(members.columns)


def _generate_candidate_pairs(
    prefix_members: DataFrame, threshold: Fraction
) -> DataFrame:
    """Generate pairs that share a prefix member with enough members left to reach ``threshold``."""
    entries = prefix_members.withColumn(
        "entry", F.struct("audience_id", "size", "rest")
    )
    combined_size = F.col("a.size") + F.col("b.size")
    return (
        generate_cooccurrences(entries, ["contact_id"], "entry", leads=F.col("leads"))
        .filter(
            _meets_ratio(
                F.least("a.rest", "b.rest"), threshold / (1 + threshold), combined_size
            )
        )
        .select(F.col("a.audience_id").alias("a"), F.col("b.audience_id").alias("b"))
        .distinct()
    )


def _filter_similar_pairs(
    pairs: DataFrame, audiences: DistinctAudiences, threshold: Fraction
) -> DataFrame:
    overlaps = audiences.compare(pairs)
    return overlaps.filter(
        _meets_ratio(F.col("shared"), threshold, F.col("either"))
    ).select("a", "b")


def run_campaign_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group campaigns that reuse largely the same audience."""
    return cluster_campaigns(Dataset(spark, data_dir).campaigns)
