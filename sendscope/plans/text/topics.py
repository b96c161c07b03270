"""Topic modelling of free-text feedback.

A topic is a set of words that tend to co-occur. Spark builds a sparse word correlation graph, whose
size is linear in the corpus, and greedily extracts topics from it, strongest first. Unlike LDA,
this needs only a few passes over the text and no random initialization.
"""

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sendscope.functions.texts import words
from sendscope.operators.joins import (
    broadcast_if_small,
    lookup_join,
    global_aggregate,
    union_all,
)
from sendscope.sources.dataset import Dataset
from sendscope.sources.workspace import materialize

TOPIC_LABEL_WORDS = 5
_MIN_WORD_LENGTH = 3
# Two words co-occur if at most this many positions apart among a comment's distinct content words.
_COOCCURRENCE_WINDOW = 12
# Shrinkage constant: a correlation supported by this many comments is halved.
_EVIDENCE_THRESHOLD = 10
# Minimum weight for a word to belong to a topic, as a fraction of the topic's highest weight.
_MEMBERSHIP_THRESHOLD = 0.3


def compute_feedback_topics(feedbacks: DataFrame, topics: int = 8) -> DataFrame:
    """Return each topic's top words and ``share`` for every campaign that has comments.

    Distinct comments have equal weight, split across topics in proportion to their matching words.
    A campaign's shares sum to 1, or are null if none of its comments matches a topic.
    """
    stop_words = F.lit(StopWordsRemover.loadDefaultStopWords("english"))
    content_words = F.array_except(words("feedbacks"), stop_words)
    terms = F.filter(
        content_words, lambda word: word.rlike(rf"\p{{L}}{{{_MIN_WORD_LENGTH}}}")
    )
    deduplicated = feedbacks.filter(F.col("feedbacks") != "").distinct()
    comment_id = F.monotonically_increasing_id().alias("comment")
    comments = materialize(
        deduplicated.select("campaign_id", comment_id, terms.alias("terms"))
    )
    topic_dfs = discover_topics(comments, topics)
    top_words = (
        topic_df.orderBy(F.desc("weight"), "word").take(TOPIC_LABEL_WORDS)
        for topic_df in topic_dfs
    )
    labels = F.lit([", ".join(row.word for row in rows) for rows in top_words] or [""])

    comments = comments.dropna(subset=["campaign_id"])
    campaigns = comments.groupBy("campaign_id").agg(F.count("*").alias("comments"))
    exploded_labels = F.posexplode(labels).alias("topic", "words")
    campaign_topics = campaigns.select("campaign_id", exploded_labels, "comments")
    if not topic_dfs:
        return campaign_topics.withColumn("share", F.lit(None).cast("double"))
    with_mixtures = campaign_topics.join(
        _compute_topic_mixtures(comments, topic_dfs), "campaign_id", "left"
    )
    return with_mixtures.select(
        *campaign_topics.columns, F.get("mix", "topic").alias("share")
    )


def discover_topics(comments: DataFrame, max_topics: int) -> list[DataFrame]:
    """Find up to ``max_topics`` topics in ``terms``, each a DataFrame of ``word`` and ``weight``.

    Each topic is seeded from the word with the strongest edges. A word's weight is the strength of
    its edges to that anchor's neighbourhood. A topic's words are excluded from later topics.
    """
    edges = _compute_word_correlations(comments)
    topic_dfs = []
    while len(topic_dfs) < max_topics:
        strengths = edges.groupBy("word").agg(
            _sum_as_decimal(F.col("tie") ** 2).alias("strength")
        )
        anchor = strengths.orderBy(F.desc("strength"), "word").first()
        if anchor is None:
            break
        anchor_edges = edges.filter(F.col("word") == anchor.word)
        self_loop = anchor_edges.groupBy(F.col("word").alias("other")).agg(
            F.max("tie").alias("tie")
        )
        neighbourhood = union_all(
            anchor_edges.drop("word"), self_loop
        ).withColumnRenamed("tie", "nearness")
        edges_by_word = lookup_join(edges, neighbourhood, "other", "inner").groupBy(
            "word"
        )
        weights = edges_by_word.agg(
            _sum_as_decimal(F.col("tie") * F.col("nearness")).alias("weight")
        )
        weights = materialize(weights)
        min_weight = _MEMBERSHIP_THRESHOLD * weights.agg(F.max("weight")).first()[0]
        topic_dfs.append(weights.filter(F.col("weight") >= min_weight))
        for endpoint in ("word", "other"):
            edges = lookup_join(
                edges,
                topic_dfs[-1].select(F.col("word").alias(endpoint)),
                endpoint,
                "left_anti",
            )
        edges = materialize(edges)
    return topic_dfs


def _compute_word_correlations(comments: DataFrame) -> DataFrame:
    """Build a symmetric edge list of co-occurring, positively correlated word pairs."""
    tokens = comments.select("terms", F.posexplode("terms").alias("place", "word"))
    pairs = tokens.select(
        "word", F.explode(F.slice("terms", F.col("place") + 2, _COOCCURRENCE_WINDOW))
    )
    endpoints = F.least("word", "col").alias("word"), F.greatest("word", "col").alias(
        "other"
    )
    cooccurrences = pairs.groupBy(*endpoints).count().filter(F.col("count") > 1)
    comment_count = global_aggregate(comments, F.count("*"))
    word_probs = (
        tokens.groupBy("word").count().select("word", F.col("count") / comment_count)
    )
    for endpoint in ("word", "other"):
        cooccurrences = lookup_join(
            cooccurrences,
            word_probs.toDF(endpoint, f"{endpoint}_share"),
            endpoint,
            "inner",
        )
    p_a = F.col("word_share")
    p_b = F.col("other_share")
    pair_count = F.col("count")
    correlation = F.try_divide(
        pair_count / comment_count - p_a * p_b,
        F.sqrt(p_a * (1 - p_a) * p_b * (1 - p_b)),
    )
    edges = cooccurrences.withColumn(
        "tie", correlation * pair_count / (pair_count + _EVIDENCE_THRESHOLD)
    ).filter("tie > 0")
    reversed_edge = F.struct(F.col("other").alias("word"), F.col("word").alias("other"))
    return materialize(
        edges.select(F.inline(F.array(F.struct("word", "other"), reversed_edge)), "tie")
    )


def _compute_topic_mixtures(
    comments: DataFrame, topic_dfs: list[DataFrame]
) -> DataFrame:
    """Compute the topic distribution (``mix``) of each campaign with a comment matching a topic."""
    topic_words = (
        topic_df.select("word", F.lit(i).alias("topic"))
        for i, topic_df in enumerate(topic_dfs)
    )
    tokens = comments.select("campaign_id", "comment", F.explode("terms").alias("word"))
    matched_tokens = lookup_join(
        tokens, broadcast_if_small(union_all(*topic_words)), "word", "inner"
    )
    shares = [
        F.count_if(F.col("topic") == i) / F.count("*") for i in range(len(topic_dfs))
    ]
    comment_mixtures = matched_tokens.groupBy("campaign_id", "comment").agg(
        F.array(*shares).alias("vote")
    )
    mean_shares = [
        _sum_as_decimal(F.col("vote")[i]) / F.count("*") for i in range(len(topic_dfs))
    ]
    return comment_mixtures.groupBy("campaign_id").agg(
        F.array(*mean_shares).alias("mix")
    )


def _sum_as_decimal(value: Column) -> Column:
    """Sum as decimals so that the result is deterministic regardless of row order."""
    return F.sum(value.cast("decimal(13,12)")).cast("double")


def run_feedback_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Discover topics in feedback and compute each campaign's topic distribution."""
    return compute_feedback_topics(Dataset(spark, data_dir).feedbacks)
