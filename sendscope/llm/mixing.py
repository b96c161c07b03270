"""Mix sources to target weights, in blocks apportioned by the Sainte-Laguë method.

Each source's documents are concatenated in a seeded order, repeated for the maximum number of
epochs and split into blocks of a fixed word count. A source's k-th block has the quotient
target / (2k + 1), and the blocks with the highest quotients are selected. They are assigned to
shards in quotient order, so every shard has integer quotas close to the overall mix.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sendscope.llm.corpus import WORD_PATTERN, read_table, stored, sanitized_text
from sendscope.operators.expand import fan_out
from sendscope.operators.joins import broadcast_if_small, lookup_join
from sendscope.operators.running import Groups, running_sum
from sendscope.session import get_parallelism
from sendscope.sources.workspace import materialize

MAX_BLOCK_WORDS = 2048
_MIN_BLOCKS_PER_TARGET = 200
_MAX_SMALL_BLOCKS = 1_000_000


@dataclass(frozen=True)
class MixPlan:
    """A sampling plan for a weighted mix of sources.

    - ``layout``: per document, its ``size`` and its word ``offset`` within its source;
    - ``targets``: per source, its ``source_size`` and ``target``;
    - ``quotas``: per source and ``shard``, the ``first_block`` and the number of ``blocks``.
    """

    layout: DataFrame
    targets: DataFrame
    quotas: DataFrame
    block_words: int
    most_epochs: int

    def pieces(self) -> DataFrame:
        """Return the document spans (``first_word``, ``words``) in each ``shard`` and ``block``."""
        non_empty = self._with_targets().filter(F.col("size") > 0)
        epochs = non_empty.withColumn(
            "epoch", F.explode(F.lit(list(range(self.most_epochs))))
        )
        start = F.col("epoch") * F.col("source_size") + F.col("offset")
        end = start + F.col("size")
        blocks = F.sequence(
            _int_div(start, self.block_words), _int_div(end - 1, self.block_words)
        )
        span_start = F.greatest(start, F.col("block") * self.block_words)
        span_end = F.least(end, (F.col("block") + 1) * self.block_words)
        spans = epochs.withColumn("block", F.explode(blocks)).select(
            "doc_id",
            "source",
            "offset",
            "epoch",
            "block",
            (span_start - start).alias("first_word"),
            (span_end - span_start).alias("words"),
        )
        quota_blocks = F.sequence(
            "first_block", F.col("first_block") + F.col("blocks") - 1
        )
        selected = self.quotas.select(
            "source", "shard", F.explode(quota_blocks).alias("block")
        )
        return lookup_join(spans, selected, ["source", "block"], "inner")

    def summary(self) -> DataFrame:
        """Return each document's ``size``, ``source_size``, ``target`` and total words ``taken``."""
        totals = (
            self.pieces().groupBy("source", "offset").agg(F.sum("words").alias("taken"))
        )
        return lookup_join(self._with_targets(), totals, ["source", "offset"]).select(
            "doc_id",
            "size",
            "source_size",
            "target",
            F.zeroifnull("taken").alias("taken"),
            "source",
        )

    def _with_targets(self) -> DataFrame:
        return lookup_join(self.layout, self.targets, "source")


def mix_sources(
    documents: DataFrame,
    weights: DataFrame,
    fraction: float = 1.0,
    max_epochs: int = 3,
    block_words: int | None = None,
    shard_blocks: int = 4096,
    seed: int = 42,
) -> MixPlan:
    """Plan a mix of ``fraction`` times the corpus word count, by the ``weight`` of each ``source``.

    No word is sampled more than ``max_epochs`` times; a source's shortfall is redistributed to the
    others by weight. Null counts as its own source, and sources without a positive weight are
    excluded. Each row is a separate document, and documents without words are never sampled. Ties
    go to the source that sorts first. Unless ``block_words`` is given, blocks are sized to meet the
    smallest target within about half a percent, provided that needs at most a million blocks.
    """
    layout = stored(_compute_offsets(documents, seed), "mix_layout")
    targets = materialize(_compute_targets(layout, weights, fraction, max_epochs))
    active = targets.filter(F.col("target") > 0)
    total, min_target = (
        value or 0 for value in active.agg(F.sum("target"), F.min("target")).first()
    )
    if block_words is None:
        ideal_size = max(min_target / _MIN_BLOCKS_PER_TARGET, total / _MAX_SMALL_BLOCKS)
        block_words = max(1, min(MAX_BLOCK_WORDS, int(ideal_size)))
    available_blocks = _int_div(
        F.col("source_size") * max_epochs + block_words - 1, block_words
    )
    sources = active.select("source", "target", available_blocks.alias("available"))
    quotas = allocate_quotas(sources, round(round(total) / block_words), shard_blocks)
    return MixPlan(
        layout,
        broadcast_if_small(targets),
        materialize(quotas),
        block_words,
        max_epochs,
    )


def allocate_quotas(
    sources: DataFrame, num_blocks: int, shard_blocks: int
) -> DataFrame:
    """Apportion ``num_blocks`` into shard quotas by source ``target``, capped at ``available``."""
    candidates = fan_out(sources, "source", "available", "block").select(
        "source",
        "block",
        ((2 * F.col("block") + 1) / F.col("target")).alias("inverse_quotient"),
    )
    sort_keys = ["inverse_quotient", "source"]
    ranked = Groups.of(candidates).running(
        candidates, sort_keys, seat=running_sum(F.lit(1))
    )
    selected = ranked.filter(F.col("seat") <= num_blocks)
    return selected.groupBy(
        "source", _int_div(F.col("seat") - 1, shard_blocks).alias("shard")
    ).agg(F.min("block").alias("first_block"), F.count("*").alias("blocks"))


def cyclic_weights(
    documents: DataFrame, cycle: tuple[float, ...] = (1, 2, 3)
) -> DataFrame:
    """Assign the ``cycle`` weights round-robin to the sources in code-point order, nulls last."""
    sources = documents.select(
        "source", F.col("source").isNull().alias("unnamed")
    ).distinct()
    sources = materialize(sources)
    ranked = Groups.of(sources).running(
        sources, ["unnamed", "source"], rank=running_sum(F.lit(1))
    )
    weight = F.lit(list(cycle))[((F.col("rank") - 1) % len(cycle)).cast("int")]
    return ranked.select("source", weight.alias("weight"))


def _compute_offsets(documents: DataFrame, seed: int) -> DataFrame:
    """Compute each document's word offset within its source, ordered by a seeded hash.

    The hash's leading bits split each source into buckets (``lane``) that are summed in parallel.
    """
    word_count = F.regexp_count(sanitized_text(), F.lit(WORD_PATTERN)).cast("long")
    sort_key = F.xxhash64(F.lit(seed), "doc_id", "text")
    sizes = documents.select(
        "doc_id", "source", word_count.alias("size"), sort_key.alias("draw")
    )
    bucket_bits = (4 * get_parallelism(documents.sparkSession)).bit_length()
    sizes = stored(sizes, "mix_sizes").withColumn(
        "lane", F.shiftright("draw", 64 - bucket_bits)
    )

    def sum_preceding(partition_cols: list[str], order_col: str) -> Column:
        window = Window.partitionBy(*partition_cols).orderBy(order_col)
        return F.zeroifnull(
            F.sum("size").over(window.rowsBetween(Window.unboundedPreceding, -1))
        )

    buckets = sizes.groupBy("source", "lane").agg(F.sum("size").alias("size"))
    buckets = buckets.select(
        "source", "lane", sum_preceding(["source"], "lane").alias("before_lane")
    )
    local_offsets = sizes.withColumn(
        "in_lane", sum_preceding(["source", "lane"], "draw")
    )
    offset = F.when(F.col("size") > 0, F.col("before_lane") + F.col("in_lane"))
    return lookup_join(local_offsets, buckets, ["source", "lane"]).select(
        "doc_id", "source", "size", offset.alias("offset")
    )


def _compute_targets(
    layout: DataFrame, weights: DataFrame, fraction: float, max_epochs: int
) -> DataFrame:
    """Compute each source's target word count, proportional to its weight up to its cap.

    Sources reach their caps in order of cap / weight. Capping any prefix of that order gives a
    lower bound on the words per unit of weight for the remaining sources. The bound is exact for
    the correct prefix, so the maximum over all prefixes is used.
    """
    sizes = layout.groupBy("source").agg(F.sum("size").alias("source_size"))
    weight = F.col("weight")
    cap = F.col("source_size") * max_epochs
    positive = weights.filter((weight > 0) & ~F.isnan(weight)).groupBy("source")
    sources = materialize(
        lookup_join(sizes, positive.agg(F.sum(weight).alias("weight")), "source")
    )
    total_words, total_weight = sources.agg(F.sum("source_size"), F.sum(weight)).first()
    weighted = sources.filter(weight.isNotNull()).withColumn("runs_out", cap / weight)
    cumulative = Groups.of(weighted).running(
        weighted,
        ["runs_out", "source"],
        caps=running_sum(cap),
        weights=running_sum(weight),
    )
    remaining_words = fraction * (total_words or 0) - (F.col("caps") - cap)
    remaining_weight = (total_weight or 0) - F.col("weights") + weight
    words_per_weight = (
        cumulative.agg(F.max(remaining_words / remaining_weight)).first()[0] or 0.0
    )
    target = F.least(cap.cast("double"), words_per_weight * F.zeroifnull(weight))
    return sources.select("source", "source_size", target.alias("target"))


def _int_div(dividend: Column, divisor: int) -> Column:
    return F.call_function("div", dividend, F.lit(divisor))


def run_source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the words sampled per document, with source weights cycling through 1, 2, 3."""
    documents = read_table(spark, data_dir, "documents")
    return mix_sources(documents, cyclic_weights(documents)).summary()
