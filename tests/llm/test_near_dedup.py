"""Tests for near-duplicate clustering against brute force, and MinHash pruning error rates."""

import math
import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from sendscope.llm.minhash import MinHash
from sendscope.llm.near_dedup import drop_near_duplicates, cluster_near_duplicates
from tests.comparing import assert_rows
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    documents,
    lower_ascii,
    generate_text,
    split_words,
    words,
)


def cluster_brute_force(texts: list[str]) -> list[tuple]:
    shingles = []
    for text in texts:
        doc_words = split_words(lower_ascii(text))
        shingles.append(
            {
                tuple(doc_words[i : i + 5])
                for i in range(max(len(doc_words) - 4, bool(doc_words)))
            }
        )
    cluster_ids = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if shingles[a] and 4 * len(shingles[a] & shingles[b]) >= 3 * len(
            shingles[a] | shingles[b]
        ):
            min_id, max_id = sorted((cluster_ids[a], cluster_ids[b]))
            cluster_ids = [
                min_id if label == max_id else label for label in cluster_ids
            ]
    return [(i, len(shingles[i]), cluster_ids[i]) for i in range(len(texts))]


def apply_random_edits(
    original_words: list[str], n_edits: int, rng: random.Random
) -> str:
    edited_words = list(original_words)
    for i in sorted(rng.sample(range(len(edited_words)), n_edits)):
        edited_words[i] = str(rng.random())
    return " ".join(edited_words)


def test_clustering_is_transitive_and_threshold_is_inclusive(spark):
    chain_words = words(400, "chain")
    texts = [
        generate_text(104, 1),
        generate_text(79, 1),
        generate_text(104, 2),
        generate_text(78, 2),
        "Few WORDS",
        "few\n words",
        "few words É",
        "few words é",
        *(" ".join(chain_words[i : i + 100]) for i in range(0, 120, 10)),
    ]
    clusters_df = cluster_near_duplicates(documents(spark, enumerate(texts)))
    expected = [0, 0, 2, 3, 4, 4, 6, 7, *[8] * 12]
    assert_rows(clusters_df.select("doc_id", "component_id"), enumerate(expected))


@pytest.mark.parametrize("tile_size", [256, 1])
def test_clustering_matches_brute_force_with_skewed_buckets(spark, tile_size):
    rng = random.Random(3)
    original_words = words(120, "original")
    passage = generate_text(60, "passage")
    texts = [
        apply_random_edits(original_words, rng.randint(2, 5), rng) for _ in range(60)
    ]
    texts += [
        f"{passage} {generate_text(rng.randint(6, 40), seed // 2)}"
        for seed in range(50)
    ]
    texts += [texts[0]] * 40
    rng.shuffle(texts)
    expected = cluster_brute_force(texts)
    assert 5 < len({row[2] for row in expected}) < 100
    input_df = documents(spark, enumerate(texts))
    assert_rows(cluster_near_duplicates(input_df, tile_size=tile_size), expected)


def test_keeps_one_row_per_cluster(spark):
    input_df = documents(spark, EDGE_CASE_ROWS)
    deduped_df = drop_near_duplicates(input_df)
    assert deduped_df.schema == input_df.schema
    expected = [row for i, row in enumerate(EDGE_CASE_ROWS) if i not in (4, 6)]
    assert_rows(deduped_df.select(input_df.columns[:5]), expected)


def test_pruning_respects_configured_miss_probability():
    minhash = MinHash(miss_probability=1e-3)
    survival_probs = np.ones(1)
    batch_pmf = [
        math.comb(30, matches) * 0.75**matches * 0.25 ** (30 - matches)
        for matches in range(31)
    ]
    for n_compared in range(30, 241, 30):
        survival_probs = np.convolve(survival_probs, batch_pmf)
        survival_probs[: minhash.fewest_matches(n_compared)] = 0
    assert 1e-5 < 1 - survival_probs.sum() <= 1e-3


@pytest.mark.parametrize("shared_words, survivors", [(79, 200), (44, 0)])
def test_minhash_estimates_jaccard_similarity_and_prunes_dissimilar_pairs(
    shared_words, survivors
):
    minhash = MinHash()

    def compute_signatures(n_words: int) -> np.ndarray:
        texts = [generate_text(n_words, seed).encode() for seed in range(200)]
        sketches = next(minhash.sketch([pa.record_batch({"text": texts})]))
        return np.array(
            [list(signature) for signature in sketches["signature"].to_pylist()]
        )

    left = compute_signatures(104)
    right = compute_signatures(shared_words)
    similarity = (shared_words - 4) / 100
    estimates = (left == right).mean(axis=1)
    assert estimates.mean() == pytest.approx(similarity, abs=0.015)
    assert estimates.std() == pytest.approx(
        math.sqrt(similarity * (1 - similarity) / 240), rel=0.2
    )
    assert (
        sum(len(minhash.survivors(signature, right)) for signature in left) == survivors
    )
