"""Tests for text generation, sentiment classification and topic modeling."""

import io
import json
import uuid
from random import Random
from urllib.error import HTTPError

import pytest
from pyspark.sql import functions as F
from sendscope.plans.text import generation, sentiment, topics
from sendscope.schemas import FEEDBACK_LABELS, FEEDBACKS
from sendscope.sources.hosted_model import (
    TOKEN_ENV_VAR,
    URL_SETTING,
    create_hosted_backend,
)
from tests.building import table
from tests.comparing import assert_rows, collect_sorted_rows

# The URL, token and all model responses in this file are fake test values.
URL = "https://model.example/chat"
TOKEN = "made-up-token"


def test_hosted_backend_sends_request_and_retries_only_transient_errors(monkeypatch):
    monkeypatch.setenv(TOKEN_ENV_VAR, TOKEN)
    requests, statuses = [], [503, 200, 401]

    def fake_send(request, timeout):
        requests.append(request)
        if (status := statuses.pop(0)) != 200:
            raise HTTPError(URL, status, "refused", {}, None)
        return io.BytesIO(b'{"choices": [{}, {"message": {"content": "Hi"}}]}')

    backend = create_hosted_backend(URL, "small", pauses=(0, 0), send=fake_send)
    assert backend(1, "Write", 0.9, 256)[-1] == "Hi"
    assert requests[1].get_header("Authorization") == f"Bearer {TOKEN}"
    assert json.loads(requests[1].data) == {
        "messages": [{"role": "user", "content": "Write"}],
        "temperature": 0.9,
        "max_tokens": 256,
        "model": "small",
    }
    with pytest.raises(HTTPError):
        backend(2, "Write", 0.9, 256)
    assert len(requests) == 3


def test_hosted_model_generates_subject_line_and_feedback_per_campaign(spark):
    def fake_send(request, timeout):
        kind = "subject_line" if b"subject" in request.data else "feedback"
        return io.StringIO(json.dumps({"choices": [{"message": {"content": kind}}]}))

    campaigns = spark.range(2).toDF("campaign_id")
    texts = generation.generate_campaign_texts(
        campaigns, create_hosted_backend(URL, send=fake_send)
    )
    assert_rows(
        texts,
        [(key, kind, kind, None) for key in (0, 1) for kind in generation.PRESETS],
    )


def test_missing_endpoint_returns_empty_text_with_error_message(spark, awkward):
    texts = generation.run_generate_text_with_hosted_model(
        spark, awkward.folder
    ).collect()
    assert len(texts) == 2 * awkward.campaigns.count()
    assert all(row.generated_text == "" and URL_SETTING in row.error for row in texts)


@pytest.mark.parametrize("scale, accuracy", [("sf0.01", 0.75), ("sf0.1", 0.9)])
def test_sentiment_accuracy_on_held_out_labels(sample, scale, accuracy):
    dataset = sample(scale)
    predictions = sentiment.run_feedback_sentiment(dataset.spark, dataset.folder)
    held_out = dataset.feedback_labels.where(
        "label_id % 5 = 0 AND feedbacks != ''"
    ).dropna()
    rows = held_out.join(predictions, "feedbacks", "left").toPandas()
    assert (rows.predicted == rows.sentiment).mean() >= accuracy


def test_sentiment_covers_every_text_and_ignores_held_out_labels(awkward):
    labels = awkward.feedback_labels
    result = sentiment.classify_feedback_sentiment(labels, awkward.feedbacks).toArrow()
    text_counts = (
        awkward.feedbacks.where("feedbacks != ''").groupBy("feedbacks").count()
    )
    assert_rows(result.select(["feedbacks", "uses"]), text_counts.collect())
    relabeled = labels.withColumn(
        "sentiment", F.expr("if(label_id % 5 = 0, 'neutral', sentiment)")
    )
    assert collect_sorted_rows(
        sentiment.classify_feedback_sentiment(relabeled, awkward.feedbacks)
    ) == collect_sorted_rows(result)


@pytest.mark.parametrize(
    "kept, predicted", [("sentiment = 'bad'", "bad"), ("false", "neutral")]
)
def test_sentiment_with_single_class_or_empty_training_set(awkward, kept, predicted):
    result = sentiment.classify_feedback_sentiment(
        awkward.feedback_labels.where(kept), awkward.feedbacks
    )
    assert {row.predicted for row in result.collect()} == {predicted}


def test_sentiment_uses_rare_terms_in_large_vocabulary(spark):
    common = " ".join(f"a{i}" for i in range(15_000))
    examples = [
        (1, common, "good"),
        (2, common, "bad"),
        (3, "zest", "good"),
        (4, "zilch", "bad"),
    ]
    texts = table(spark, "feedbacks string", [("Zest",), ("zilch",)])
    result = sentiment.classify_sentiment(
        table(spark, FEEDBACK_LABELS, examples), texts
    )
    assert_rows(result, [("Zest", "good", 0.75), ("zilch", "bad", 0.75)])


def test_recovers_known_topics_from_synthetic_feedback(spark):
    rng = Random(6)
    topic_words = [
        "price invoice billing budget fees",
        "parcel courier depot box van",
        "app sync phone tap icon",
    ]
    topic_words = [words.split() for words in topic_words]
    noise_words = ["really", "the", "today", "nice", "and", "42"]
    comments = [
        (
            key % 3,
            " ".join(rng.sample(topic_words[key % 3], 3) + rng.sample(noise_words, 2)),
            key,
        )
        for key in range(300)
    ]
    comments += [(7, "👍", 1), (None, "price", 1), (8, None, 1)]
    topic_shares = topics.compute_feedback_topics(
        table(spark, FEEDBACKS, comments), topics=3
    ).toPandas()
    totals = topic_shares.groupby("campaign_id").share.sum(min_count=1)
    assert totals.to_dict() == pytest.approx(
        {0: 1, 1: 1, 2: 1, 7: float("nan")}, nan_ok=True
    )
    dominant_topics = topic_shares[topic_shares.share > 0.95].sort_values("campaign_id")
    assert [set(label.split(", ")) for label in dominant_topics.words] == list(
        map(set, topic_words)
    )


def test_detects_rare_topic_among_more_frequent_words(spark):
    rng = Random(8)
    common_words = [f"word{i}" for i in range(600)]
    comments = [
        (1, " ".join(rng.sample(common_words, 20)), key) for key in range(3_000)
    ]
    comments += [(2, "battery fire smoke recall danger", key) for key in range(40)]
    topic_shares = topics.compute_feedback_topics(
        table(spark, FEEDBACKS, comments), topics=1
    )
    topic_label = "battery, danger, fire, recall, smoke"
    assert_rows(
        topic_shares, [(1, 0, topic_label, 3_000, None), (2, 0, topic_label, 40, 1.0)]
    )


def test_topics_on_edge_case_data_are_deterministic_across_partition_counts(awkward):
    expected = collect_sorted_rows(topics.compute_feedback_topics(awkward.feedbacks))
    assert expected
    assert (
        collect_sorted_rows(
            topics.compute_feedback_topics(awkward.feedbacks.repartition(5))
        )
        == expected
    )
