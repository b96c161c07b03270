"""A compact suppression list filter for sending systems.

This is a blocked Bloom filter: all bits for an id fall in one 64-bit word. Building it is a grouped
bitwise OR and probing it is an equi-join, so no single node has to hold the whole filter.
"""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from sendscope.functions.events import NEGATIVE_EVENT_TYPES
from sendscope.operators.events import filter_events
from sendscope.operators.joins import global_aggregate, union_all
from sendscope.schemas import BIGINT, TableSpec, column
from sendscope.sources.catalog import Namespace
from sendscope.sources.dataset import Dataset
from sendscope.sources.workspace import materialize

SUPPRESSION_FILTER = TableSpec(
    "suppression_filter",
    "Bloom filter of the contacts who must not be mailed",
    (
        column(
            "first_word", BIGINT, "Number of the row's first word within the filter"
        ),
        column("words", ArrayType(BIGINT), "Consecutive 64-bit words of the filter"),
    ),
)

# 20 bits of space and 7 set bits per id give a false positive rate of about 1 in 500.
FILTER_BITS_PER_ID = 20
SET_BITS_PER_ID = 7
WORDS_PER_ROW = 4096
_MIN_FILTER_WORDS = 64


def _compute_word_index(word_count: Column | int) -> Column:
    return F.pmod(F.xxhash64(F.lit("word"), "contact_id"), F.lit(word_count))


def _build_bit_mask() -> Column:
    id_hash = F.xxhash64(F.lit("bits"), "contact_id")
    mask = F.lit(0).cast("long")
    for i in range(SET_BITS_PER_ID):
        bit_index = F.shiftright(id_hash, 6 * i).bitwiseAND(63).cast("int")
        mask = mask.bitwiseOR(
            F.call_function("shiftleft", F.lit(1).cast("long"), bit_index)
        )
    return mask


def get_suppressed_ids(contacts: DataFrame, events: DataFrame) -> DataFrame:
    """Return the distinct ids of contacts who are flagged, opted out or reported spam."""
    suppressed = union_all(
        contacts.filter("opted_out"), filter_events(events, *NEGATIVE_EVENT_TYPES)
    )
    return suppressed.select("contact_id").dropna().distinct()


def build_bloom_filter(ids: DataFrame) -> DataFrame:
    """Build a Bloom filter from distinct ids, as rows of ``words`` at offset ``first_word``."""
    ids = materialize(ids)
    word_count = max(
        math.ceil(ids.count() * FILTER_BITS_PER_ID / 64), _MIN_FILTER_WORDS
    )
    zero_words = ids.sparkSession.range(word_count).select("id", F.lit(0).cast("long"))
    id_masks = ids.select(_compute_word_index(word_count), _build_bit_mask())
    word_index = F.col("number")
    return (
        zero_words.union(id_masks)
        .toDF("number", "word")
        .groupBy(word_index)
        .agg(F.bit_or("word").alias("word"))
        .groupBy((word_index - word_index % WORDS_PER_ROW).alias("first_word"))
        .agg(
            F.sort_array(F.collect_list(F.struct(word_index, "word")))["word"].alias(
                "words"
            )
        )
    )


def screen_contacts(contacts: DataFrame, bloom_filter: DataFrame) -> DataFrame:
    """Flag each ``contact_id`` in the filter as ``blocked``, with occasional false positives."""
    words = bloom_filter.select(
        "first_word", F.posexplode("words").alias("place", "word")
    )
    words = words.select((F.col("first_word") + F.col("place")).alias("number"), "word")
    word_count = global_aggregate(bloom_filter, F.sum(F.size("words")))
    probes = contacts.select(
        "contact_id", _compute_word_index(word_count).alias("number")
    )
    blocked = F.bitwise_not("word").bitwiseAND(_build_bit_mask()) == 0
    return probes.join(words, "number", "left").select(
        "contact_id", blocked.alias("blocked")
    )


def run_approx_suppression_screen(
    spark: SparkSession, data_dir: str, namespace: str | None = None
) -> DataFrame:
    """Publish the suppression filter and screen all contacts using only the published table."""
    dataset = Dataset(spark, data_dir)
    target = Namespace.named_or_new(spark, namespace)
    bloom_filter = build_bloom_filter(
        get_suppressed_ids(dataset.contacts, dataset.events)
    )
    return screen_contacts(
        dataset.contacts, target.publish_table(bloom_filter, SUPPRESSION_FILTER)
    )
