"""Deduplicate campaign audiences in preparation for overlap comparisons."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sendscope.functions.lists import audience, list_as_text, list_length
from sendscope.operators.expand import (
    BLOCK_SIZE,
    explode_recipients,
    fan_out,
    repartition_for_fan_out,
)
from sendscope.operators.joins import lookup_join, union_all
from sendscope.operators.pairs import generate_cooccurrences
from sendscope.sources.workspace import materialize


@dataclass(frozen=True)
class DistinctAudiences:
    """Maps each campaign to an ``audience_id``, the smallest campaign id with the same members.

    Only that canonical campaign retains the sorted member list. Empty audiences are never treated
    as duplicates.
    """

    campaigns: DataFrame

    @classmethod
    def of(cls, campaigns: DataFrame) -> "DistinctAudiences":
        lists = campaigns.select(
            "campaign_id", F.sort_array(audience()).alias("mailing_list")
        )
        lists = lists.withColumns(
            {"size": list_length(), "digest": F.sha2(list_as_text(), 256)}
        )
        by_digest = lists.filter(F.col("size") > 0).groupBy("digest")
        joined = lookup_join(
            lists, by_digest.agg(F.min("campaign_id").alias("first")), "digest"
        )
        audience_id = F.coalesce("first", "campaign_id")
        canonical_list = F.when(
            audience_id == F.col("campaign_id"), F.col("mailing_list")
        )
        columns = (
            audience_id.alias("audience_id"),
            "size",
            canonical_list.alias("mailing_list"),
        )
        return cls(materialize(joined.select("campaign_id", *columns)))

    def members(self) -> DataFrame:
        """Return ``audience_id``, ``size`` and ``contact_id`` per distinct audience and member."""
        entries = explode_recipients(self.campaigns, "audience_id", "size")
        return entries.select("audience_id", "size", "contact_id")

    def compare(self, pairs: DataFrame) -> DataFrame:
        """Compute intersection (``shared``) and union (``either``) sizes for audience pairs.

        Only pairs where ``a`` and ``b`` overlap are returned. Both audiences are hashed into the
        same number of small buckets and the per-bucket overlaps are summed, so no row has to hold
        a full list. Bucket counts are powers of two, so each audience is bucketed in only a few ways.
        """
        sized_pairs = self._with_sizes(pairs)
        log2_buckets = F.ceil(
            F.log2(F.greatest("size_a", "size_b", F.lit(BLOCK_SIZE)) / BLOCK_SIZE)
        )
        sized_pairs = materialize(
            sized_pairs.withColumn("pieces", F.pow(2, log2_buckets).cast("long"))
        )
        bucket_counts = sized_pairs.select(
            F.explode(F.array("a", "b")).alias("audience_id"), "pieces"
        ).distinct()
        buckets = materialize(
            lookup_join(self.members(), bucket_counts, "audience_id", "inner")
            .groupBy(
                "audience_id", "pieces", F.pmod(F.xxhash64("contact_id"), "pieces")
            )
            .agg(F.collect_list("contact_id"))
        )
        bucket_pairs = fan_out(sized_pairs, "b", "pieces", "piece")
        for side in ("a", "b"):
            side_buckets = buckets.toDF(side, "pieces", "piece", f"list_{side}")
            bucket_pairs = lookup_join(
                bucket_pairs, side_buckets, [side, "pieces", "piece"], "inner"
            )
        intersection_size = F.sum(F.size(F.array_intersect("list_a", "list_b")))
        union_size = F.max(F.col("size_a") + F.col("size_b")) - intersection_size
        return bucket_pairs.groupBy("a", "b").agg(
            intersection_size.alias("shared"), union_size.alias("either")
        )

    def campaign_pairs(self, pairs: DataFrame) -> DataFrame:
        """Expand audience pairs to campaign pairs, adding all pairs with identical audiences.

        ``pairs`` holds audiences ``a`` and ``b`` and their ``shared`` member count. The result has
        ``campaign_a`` < ``campaign_b``, both audience sizes and that count. Sizes are packed into
        a struct with the campaign ids to avoid another shuffle to look them up.
        """
        campaign_struct = F.struct("campaign_id", "size").alias("campaign")
        campaigns = self.campaigns.select("audience_id", campaign_struct)
        pairs = pairs.select("a", "b", "shared")
        for side in ("a", "b"):
            pairs = lookup_join(
                repartition_for_fan_out(pairs, "a", "b"),
                campaigns.toDF(side, "campaign"),
                side,
                "inner",
            )
            pairs = pairs.drop(side).withColumnRenamed("campaign", side)
        ordered_pairs = pairs.withColumns(
            {"a": F.least("a", "b"), "b": F.greatest("a", "b")}
        )
        same_audience_pairs = generate_cooccurrences(
            campaigns, ["audience_id"], "campaign"
        )
        return union_all(ordered_pairs, same_audience_pairs).select(
            F.col("a.campaign_id").alias("campaign_a"),
            F.col("b.campaign_id").alias("campaign_b"),
            F.col("a.size").alias("size_a"),
            F.col("b.size").alias("size_b"),
            F.coalesce("shared", "a.size").alias("shared"),
        )

    def _with_sizes(self, pairs: DataFrame) -> DataFrame:
        for side in ("a", "b"):
            sizes = self.campaigns.select("campaign_id", "size").toDF(
                side, f"size_{side}"
            )
            pairs = lookup_join(pairs, sizes, side)
        return pairs
