"""Tests for randomized audiences, and for iterative jobs against Python reference results."""

from collections import Counter, defaultdict
from datetime import date, datetime
from itertools import pairwise
from random import Random

import numpy as np
import pytest

from sendscope.jobs import load_reference_sql
from sendscope.operators.pairs import LARGE_GROUP_THRESHOLD_SETTING
from sendscope.plans.audiences import families, lookalikes, overlap, reach_plan, splits
from sendscope.plans.performance.journeys import compute_template_removal_effects
from sendscope.plans.sketches.similar_audiences import approx_similar_audiences
from sendscope.schemas import CAMPAIGNS, EVENT_LOG
from tests.building import table, write_dataset
from tests.comparing import (
    assert_matches_sql,
    assert_rows,
    assert_shares,
    collect_sorted_rows,
)


def make_campaign_rows(lists):
    return [
        {"campaign_id": key, "mailing_list": members}
        for key, members in enumerate(lists)
    ]


def test_ab_split_has_exact_arm_sizes_and_is_independent_of_id_and_list_order(spark):
    lists = [None, [], [None], *([None, *range(size), 0] for size in range(1, 120))]
    split_df = splits.ab_split_audiences(
        table(spark, CAMPAIGNS, make_campaign_rows(lists))
    )
    arms = split_df.toPandas()
    for size, group in arms.groupby("audience_size"):
        treated = size - size // 10
        assert sorted(group.contact_id) == list(range(size))
        assert Counter(group.arm) == Counter(
            holdout=size // 10, a=(treated + 1) // 2, b=treated // 2
        )
    assert_shares(arms.arm[arms.contact_id < arms.audience_size / 2], Counter(arms.arm))
    reordered = make_campaign_rows([members and members[::-1] for members in lists])
    assert_rows(
        splits.ab_split_audiences(table(spark, CAMPAIGNS, reordered)),
        collect_sorted_rows(split_df),
    )


def test_ab_results_report_clicker_counts_and_z_scores(spark, awkward):
    clicked = {
        row[1:3] for row in awkward.events.where("event_type = 'click'").collect()
    }
    outcomes = defaultdict(lambda: {"holdout": [], "a": [], "b": []})
    for row in splits.ab_split_audiences(awkward.campaigns).collect():
        outcomes[row.campaign_id][row.arm].append(row[:2] in clicked)
    expected = []
    for campaign, arms in outcomes.items():
        a, b = arms["a"], arms["b"]
        variance = np.var(a + b) * (1 / len(a) + 1 / len(b)) if b else 0
        z = float((np.mean(a) - np.mean(b)) / variance**0.5) if variance else None
        expected.append(
            (campaign, *(agg(arm) for arm in arms.values() for agg in (len, sum)), z)
        )
    arms = splits.ab_split_audiences(awkward.campaigns)
    assert_rows(splits.ab_test_results(arms, awkward.events), expected)


def test_ab_split_is_unbalanced_when_prior_clickers_are_in_one_arm(spark):
    members = [
        (campaign, key, "ab"[key % 2]) for campaign in (1, 2) for key in range(16)
    ]
    campaigns = [
        {"campaign_id": day, "start_date": date(2024, 3, day)} for day in (1, 2)
    ]
    clicks = [
        (str(key), 9, key, "click", datetime(2024, 3, 1)) for key in range(0, 16, 2)
    ]
    balance_df = splits.ab_split_balance(
        table(spark, "campaign_id bigint, contact_id bigint, arm string", members),
        table(spark, CAMPAIGNS, campaigns),
        table(spark, EVENT_LOG, clicks),
    )
    assert_rows(
        balance_df,
        [(1, 0, 0, 8, 0, 8, 0, None, True), (2, 0, 0, 8, 8, 8, 0, 4.0, False)],
    )


@pytest.mark.parametrize("crowd", [256, 5])
def test_campaign_families_with_many_near_duplicates(spark, tmp_path, configure, crowd):
    rng = Random(4)
    near_duplicates = [[*range(10), 100 + key] for key in range(30)]
    sliding = [list(range(200 + 3 * step, 209 + 3 * step)) for step in range(20)]
    low_overlap = [[0, 500 + key] for key in range(20)]
    random_lists = [rng.sample(range(25), rng.randint(1, 14)) for _ in range(120)]
    lists = rng.sample(
        near_duplicates + sliding + low_overlap + random_lists + [[], []], 192
    )
    data = write_dataset(spark, tmp_path, {CAMPAIGNS: make_campaign_rows(lists)})
    configure({LARGE_GROUP_THRESHOLD_SETTING: crowd})
    job = families.run_campaign_families
    assert_matches_sql(job(spark, data.folder), load_reference_sql(job), data.folder)


def test_audience_pairs_with_large_lists_and_skewed_contact_key(
    spark, tmp_path, configure
):
    short_lists = [[0, 50_000 + key // 2, 60_000 + key // 3] for key in range(60)]
    lists = [list(range(20_000)), list(range(14_000)), list(range(6_999)), *short_lists]
    data = write_dataset(spark, tmp_path, {CAMPAIGNS: make_campaign_rows(lists)})
    configure({LARGE_GROUP_THRESHOLD_SETTING: 8})
    for job in (overlap.run_audience_overlap, families.run_campaign_families):
        assert_matches_sql(
            job(spark, data.folder), load_reference_sql(job), data.folder
        )
    non_identical_df = approx_similar_audiences(data.campaigns).where(
        "estimated_similarity < 1"
    )
    assert_rows(non_identical_df, [(0, 1, 20_000, 14_000, 0.7)])


def test_greedy_reach_plan(spark, awkward):
    mailable = {
        row.contact_id for row in awkward.contacts.collect() if not row.opted_out
    }
    campaigns = awkward.campaigns.collect()
    audiences = {
        row.campaign_id: mailable & set(row.mailing_list or ()) for row in campaigns
    }
    expected, covered = [], set()
    for step in range(1, 11):
        best_id = min(audiences, key=lambda key: (-len(audiences[key] - covered), key))
        if gain := len(audiences[best_id] - covered):
            covered |= audiences[best_id]
            expected.append(
                (step, best_id, len(audiences[best_id]), gain, len(covered))
            )
    assert 1 < len(expected) < 10
    assert_rows(reach_plan.run_greedy_reach_plan(spark, awkward.folder), expected)


def test_lookalike_scores(spark, awkward):
    sources = {row.contact_id: row.source or "" for row in awkward.contacts.collect()}
    clicks = awkward.events.where(
        "event_type = 'click' AND campaign_id IS NOT NULL"
    ).collect()
    edges = {
        (row.contact_id, row.campaign_id) for row in clicks if row.contact_id in sources
    }
    contacts, campaigns = (sorted(set(ids)) for ids in zip(*edges))
    matrix = np.array(
        [[(contact, key) in edges for key in campaigns] for contact in contacts]
    )
    seeds = [sources[contact].strip().lower() == "referral" for contact in contacts]
    scores = prior = np.array(seeds) / sum(seeds)
    for _ in range(10):
        scores = (
            0.85 * matrix @ ((scores / matrix.sum(1)) @ matrix / matrix.sum(0))
            + 0.15 * prior
        )
    expected = zip(contacts, seeds, scores.tolist())
    assert_rows(lookalikes.run_lookalike_scores(spark, awkward.folder), expected)

    unseeded_df = lookalikes.lookalike_scores(
        awkward.events, awkward.contacts, "nobody", steps=1
    )
    assert_rows(unseeded_df, [(contact, False, 0.0) for contact in contacts])


def compute_expected_journeys(data):
    templates = {row.campaign_id: row.template for row in data.campaigns.collect()}
    timelines = defaultdict(set)
    for event in data.events.dropna(subset=["contact_id", "event_date"]).collect():
        template = templates.get(event.campaign_id)
        if template is not None and event.event_type in ("sent", "click"):
            is_click = event.event_type == "click"
            timelines[event.contact_id].add(
                (event.event_date, event.event_id, is_click, template)
            )
    for timeline in map(sorted, timelines.values()):
        clicks = [time for time, _, is_click, _ in timeline if is_click]
        end = clicks[0] if clicks else timeline[-1][0]
        if sends := [
            name for time, _, is_click, name in timeline if not is_click and time <= end
        ]:
            yield ["start", *sends, "won" if clicks else "lost"]


@pytest.mark.parametrize("scale", [None, "sf0.001"])
def test_template_removal_effects(awkward, sample, scale):
    data = sample(scale) if scale else awkward
    transitions = Counter(
        pair
        for journey in compute_expected_journeys(data)
        for pair in pairwise(journey)
    )
    visits = Counter(source for source, _ in transitions.elements())

    def conversion_probability(removed):
        probs = Counter()
        for _ in range(2_000):
            probs, previous = Counter(won=1), probs
            for (source, target), count in transitions.items():
                probs[source] += (
                    (source != removed) * count / visits[source] * previous[target]
                )
        return probs["start"]

    base = conversion_probability(None)
    ablated = {
        template: conversion_probability(template)
        for template in visits.keys() - {"start"}
    }
    expected = [
        (name, visits[name], base, prob, 1 - prob / base)
        for name, prob in ablated.items()
    ]
    assert_rows(compute_template_removal_effects(data.events, data.campaigns), expected)


def test_removal_effects_with_2000_connected_templates(spark):
    """Contact k receives templates k, k + 1 and k + 2 (mod 2000), then clicks. The Markov chain
    advances with probability 2/3, starts at a uniformly random template and visits any given one
    with probability 3/2000. Every path ends in a click."""
    campaigns_df = spark.range(2_000).selectExpr(
        "id AS campaign_id", "string(id) AS template"
    )
    events_df = spark.range(8_000).selectExpr(
        "string(id) AS event_id",
        "(id div 4 + id % 4) % 2000 AS campaign_id",
        "id div 4 AS contact_id",
        "if(id % 4 = 3, 'click', 'sent') AS event_type",
        "make_timestamp_ntz(2024, 1, 1, int(id % 4), 0, 0) AS event_date",
    )
    effects_df = compute_template_removal_effects(events_df, campaigns_df).drop(
        "template"
    )
    assert_rows(effects_df, [(3, 1.0, 0.9985, 0.0015)] * 2_000)


def test_removal_effects_without_clicks(awkward):
    sends_df = awkward.events.where("event_type = 'sent'")
    effects_df = compute_template_removal_effects(sends_df, awkward.campaigns).drop(
        "template", "visits"
    )
    assert set(collect_sorted_rows(effects_df)) == {(0.0, 0.0, None)}
