"""Sentiment classification of feedback as good, neutral or bad."""

import math

from pyspark.ml.feature import NGram
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sendscope.functions.numbers import sum_columns
from sendscope.functions.texts import words
from sendscope.operators.joins import broadcast_if_small, lookup_join, union_all
from sendscope.operators.learning import PREDICTION_DECIMALS, is_held_out
from sendscope.sources.dataset import Dataset
from sendscope.sources.workspace import materialize

SENTIMENTS = ("good", "neutral", "bad")


def _extract_terms(texts: DataFrame, *keep_cols: str) -> DataFrame:
    """Explode distinct unigrams and bigrams into ``term``. Bigrams tell "not bad" from "bad"."""
    with_bigrams = NGram(n=2, inputCol="_words", outputCol="_pairs").transform(
        texts.withColumn("_words", words("feedbacks"))
    )
    return with_bigrams.select(
        *keep_cols, F.explode(F.array_union("_words", "_pairs")).alias("term")
    )


def classify_sentiment(
    examples: DataFrame, texts: DataFrame, smoothing: float = 0.5
) -> DataFrame:
    """Classify distinct texts with naive Bayes, adding ``predicted`` and ``confidence`` columns.

    The model is a DataFrame with one row per training term and no cap on vocabulary size. With no
    valid training examples, every text is classified as neutral with uniform probability.
    """
    train_df = examples.filter(
        (F.col("feedbacks") != "") & F.col("sentiment").isin(*SENTIMENTS)
    )
    class_counts = dict(sorted(train_df.groupBy("sentiment").count().collect()))
    if not class_counts:
        fallback = {
            "predicted": F.lit("neutral"),
            "confidence": F.lit(1 / len(SENTIMENTS)),
        }
        return texts.withColumns(fallback)

    smoothed_counts = [
        (F.count_if(F.col("sentiment") == label) + smoothing).alias(label)
        for label in class_counts
    ]
    model = materialize(
        _extract_terms(train_df, "sentiment").groupBy("term").agg(*smoothed_counts)
    )
    totals = model.agg(*sum_columns(*class_counts)).first()
    keyed_texts = materialize(texts.withColumn("_text", F.md5("feedbacks")))
    matched_terms = lookup_join(
        _extract_terms(keyed_texts, "_text"), broadcast_if_small(model), "term", "inner"
    )
    # Sum as decimals so that the result does not depend on row order.
    log_likelihoods = matched_terms.groupBy("_text").agg(
        *(
            F.sum(F.log(F.col(c) / totals[c]).cast("decimal(18,12)")).alias(c)
            for c in class_counts
        )
    )
    scores = {
        c: F.zeroifnull(c).cast("double") + math.log(count)
        for c, count in class_counts.items()
    }
    candidates = [
        F.struct(score.alias("score"), F.lit(c).alias("name"))
        for c, score in scores.items()
    ]
    best = F.array_max(F.array(*candidates))
    confidence = 1 / sum(F.exp(score - best["score"]) for score in scores.values())
    return keyed_texts.join(log_likelihoods, "_text", "left").select(
        *texts.columns,
        best["name"].alias("predicted"),
        F.round(confidence, PREDICTION_DECIMALS).alias("confidence"),
    )


def classify_feedback_sentiment(labels: DataFrame, feedbacks: DataFrame) -> DataFrame:
    """Classify distinct feedback and held-out texts; ``uses`` counts occurrences in feedback."""
    held_out = is_held_out("label_id")
    occurrences = union_all(
        feedbacks.select("feedbacks", F.lit(1).alias("uses")),
        labels.filter(held_out).select("feedbacks", F.lit(0).alias("uses")),
    )
    texts = (
        occurrences.filter(F.col("feedbacks") != "")
        .groupBy("feedbacks")
        .agg(*sum_columns("uses"))
    )
    return classify_sentiment(labels.filter(~held_out), texts)


def run_feedback_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a sentiment classifier on the hand-labelled comments and classify all feedback."""
    dataset = Dataset(spark, data_dir)
    return classify_feedback_sentiment(dataset.feedback_labels, dataset.feedbacks)
