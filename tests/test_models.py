"""Tests for model performance against baselines on holdout data, data leakage and determinism."""

from collections import Counter, defaultdict
from datetime import date, datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from sendscope.operators.learning import predict_amount, predict_chance
from sendscope.plans.models import (
    forecast,
    recommendations,
    response,
    revenue,
    send_hour,
)
from sendscope.schemas import CAMPAIGNS, EVENT_LOG
from tests.building import table
from tests.comparing import assert_rows, connect_duckdb, collect_sorted_rows

CUTOFF = date(2024, 7, 1)


@pytest.fixture(scope="module")
def data(sample):
    return sample("sf0.1")


def compute_roc_auc(labels, scores):
    positives = labels.sum()
    negatives = (~labels).sum()
    return (
        (scores.rank()[labels].sum() - positives * (positives + 1) / 2)
        / positives
        / negatives
    )


def before(events_df, cutoff):
    return events_df.where(F.to_date("event_date") < cutoff)


def test_click_propensity_auc_and_calibration(data):
    pdf = response.run_click_propensity(data.spark, data.folder).toPandas()
    assert compute_roc_auc(pdf.clicked, pdf.score) >= 0.62
    assert pdf.score.mean() == pytest.approx(pdf.clicked.mean(), abs=0.05)


def test_click_propensity_ignores_events_after_cutoff(awkward):
    args = (awkward.campaigns, awkward.contacts, awkward.prospects, CUTOFF)
    scored = response.predict_click_propensity(awkward.events, *args).toArrow()
    known_df = before(awkward.events, CUTOFF).union(
        awkward.events.where("event_type = 'sent'")
    )
    point_in_time_df = response.predict_click_propensity(known_df, *args).drop(
        "clicked"
    )
    assert collect_sorted_rows(point_in_time_df) == collect_sorted_rows(
        scored.drop_columns("clicked")
    )
    assert all(0 <= score <= 1 for score in scored["score"].to_pylist())
    recipients_sql = """
        SELECT campaign_id, contact_id, bool_or(event_type = 'click')
        FROM email_events JOIN campaigns USING (campaign_id) JOIN contacts USING (contact_id)
        WHERE start_date >= '2024-07-01' GROUP BY ALL HAVING bool_or(event_type = 'sent')
    """
    expected = connect_duckdb(awkward.folder).sql(recipients_sql).fetchall()
    assert_rows(scored.drop_columns("score"), expected)


def test_optout_risk_auc_and_calibration(data):
    pdf = (
        response.run_optout_risk(data.spark, data.folder)
        .where("mailed AND held_out")
        .toPandas()
    )
    assert compute_roc_auc(pdf.objected, pdf.risk) >= 0.62
    assert pdf.risk.mean() == pytest.approx(pdf.objected.mean(), abs=0.03)


def test_optout_risk_ignores_held_out_contacts(awkward):
    def predict_risks(events_df):
        scored_df = response.predict_optout_risk(
            awkward.contacts, awkward.prospects, events_df
        )
        return collect_sorted_rows(scored_df.select("contact_id", "risk"))

    expected = predict_risks(awkward.events)
    assert len(expected) == awkward.contacts.count()
    assert all(0 <= risk <= 1 for _, risk in expected)
    assert predict_risks(awkward.events.where("contact_id % 5 != 0")) == expected


@pytest.mark.parametrize("scale, most", [("sf0.01", 0.9), ("sf0.1", 0.6)])
def test_revenue_estimates_beat_mean_baseline(sample, scale, most):
    pdf = revenue.impute_prospect_revenue(sample(scale).prospects).toPandas().dropna()
    train_mean = pdf.known_revenue[~pdf.held_out].mean()
    holdout = pdf[pdf.held_out]
    mae = (holdout.estimated_revenue - holdout.known_revenue).abs().mean()
    assert mae <= most * (train_mean - holdout.known_revenue).abs().mean()


def test_revenue_estimates_ignore_held_out_and_invalid_revenues(awkward):
    def estimate_revenues(revenue_expr):
        df = awkward.prospects.withColumn("annual_revenue", F.expr(revenue_expr))
        return [
            row[-1]
            for row in sorted(collect_sorted_rows(revenue.impute_prospect_revenue(df)))
        ]

    expected = estimate_revenues("annual_revenue")
    assert all(0 < estimate < 2_000 for estimate in expected)
    assert estimate_revenues("if(prospect_id % 5 = 0, 1e9, annual_revenue)") == expected
    assert set(estimate_revenues("double('nan')")) == {None}


@pytest.mark.parametrize("predict", [predict_chance, predict_amount])
def test_rare_term_affects_predictions_despite_many_more_frequent_terms(spark, predict):
    df = spark.range(2_000).selectExpr(
        "id < 150 AS rare",
        "double(id < 150 OR id % 7 = 0) AS label",
        "transform(sequence(0, 59), n -> if(n = 0 AND id < 150, 'rare', string(10 * n + id % 10)))"
        " AS terms",
    )
    means = dict(predict(df, df).groupBy("rare").avg("prediction").collect())
    assert means[True] > 2 * means[False]


def test_best_send_hour_beats_most_popular_hour_baseline(data):
    preds = {
        row[0]: row
        for row in send_hour.run_best_send_hour(data.spark, data.folder).collect()
    }
    sql = """
        SELECT DISTINCT ON (event_id) contact_id, hour(event_date), event_date < '2024-07-01'
        FROM email_events JOIN contacts USING (contact_id)
        WHERE event_type = 'html_open' AND event_date IS NOT NULL
    """
    opens = connect_duckdb(data.folder).sql(sql).fetchall()
    counts = Counter(contact for contact, _, is_train in opens if is_train)
    assert all(
        row.opens_seen == counts[key] and 0 < row.chance < 1
        for key, row in preds.items()
    )
    baseline_hour = Counter(
        hour for _, hour, is_train in opens if is_train
    ).most_common(1)[0][0]
    holdout = [(contact, hour) for contact, hour, is_train in opens if not is_train]
    hits = sum(preds[contact].best_hour == hour for contact, hour in holdout)
    assert hits >= 1.5 * sum(hour == baseline_hour for _, hour in holdout)


def test_best_send_hour_ignores_opens_after_cutoff(awkward):
    expected = collect_sorted_rows(
        send_hour.best_send_hour(awkward.contacts, awkward.events, CUTOFF)
    )
    assert len(expected) == awkward.contacts.count()
    train_df = before(awkward.events, CUTOFF)
    assert_rows(send_hour.best_send_hour(awkward.contacts, train_df, CUTOFF), expected)


def count_model_and_baseline_hits(data):
    sql = """
        SELECT contact_id, list(DISTINCT campaign_id ORDER BY campaign_id) FROM email_events
        WHERE event_type IN ('html_open', 'click')
          AND contact_id IS NOT NULL AND campaign_id IS NOT NULL
        GROUP BY contact_id
    """
    histories = dict(connect_duckdb(data.folder).sql(sql).fetchall())
    holdout = {
        key: history.pop() for key, history in histories.items() if len(history) >= 3
    }
    popularity = Counter(key for history in histories.values() for key in history)
    ranking = sorted(popularity, key=lambda key: (-popularity[key], key))
    candidates = {
        key: [c for c in ranking if c not in seen] for key, seen in histories.items()
    }

    recommended = defaultdict(list)
    result_df = recommendations.run_campaign_recommendations(data.spark, data.folder)
    for row in sorted(result_df.collect()):
        assert row.place == len(recommended[row.contact_id]) + 1
        recommended[row.contact_id].append(row)
    for contact, eligible in candidates.items():
        scores = [row.score for row in recommended[contact]]
        assert scores == sorted(scores, reverse=True)
        selected = {row.campaign_id for row in recommended[contact]}
        assert selected <= set(eligible) and len(selected) == len(scores) == min(
            5, len(eligible)
        )
    hits = sum(
        key in [row.campaign_id for row in recommended[c]] for c, key in holdout.items()
    )
    return hits, sum(key in candidates[contact][:5] for contact, key in holdout.items())


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_recommendations_beat_popularity_baseline(sample, scale):
    model_hits, baseline_hits = count_model_and_baseline_hits(sample(scale))
    assert model_hits >= 1.5 * baseline_hits


@pytest.mark.usefixtures("everything_is_heavy")
def test_highly_engaged_contacts_are_recommended_remaining_campaigns(awkward):
    count_model_and_baseline_hits(awkward)


def test_forecast_error_is_within_tolerance_of_baseline(data):
    pdf = forecast.run_forecast_daily_events(data.spark, data.folder).toPandas()
    errors = pdf[["forecast", "baseline"]].sub(pdf.actual, axis=0).abs().sum()
    assert errors.forecast <= 1.2 * errors.baseline


def test_forecast_trains_on_three_year_old_campaign(spark):
    start = date(2024, 12, 4)
    past_start = date(2021, 12, 1)
    campaigns = [
        {
            "campaign_id": size,
            "start_date": day,
            "end_date": day,
            "mailing_list": list(range(size)),
        }
        for day, size in ((past_start, 4), (start, 40))
    ]
    sends_df = table(
        spark, EVENT_LOG, [(key, 4, 1, "sent", datetime(2021, 12, 1)) for key in "abc"]
    )
    result_df = forecast.forecast_daily_events(
        sends_df, table(spark, CAMPAIGNS, campaigns), start
    )
    assert_rows(result_df.where("forecast > 0"), [("sent", start, 0, 0.0, 15.0)])


def test_forecast_reports_exact_counts_and_ignores_future_events(awkward):
    start = date(2024, 12, 4)
    sql = "SELECT DISTINCT ON (event_id) event_type, event_date::DATE FROM email_events"
    counts = Counter(connect_duckdb(awkward.folder).sql(sql).fetchall())
    expected = []
    for event_type in forecast.FORECAST_TYPES:
        for step in range(28):
            day = start + timedelta(step)
            history = [
                counts[event_type, start + timedelta(n)]
                for n in range(step % 7 - 56, 0, 7)
            ]
            expected.append(
                (event_type, day, counts[event_type, day], sum(history) / 8)
            )
    result = forecast.forecast_daily_events(
        awkward.events, awkward.campaigns, start
    ).toArrow()
    assert_rows(result.drop_columns("forecast"), expected)
    assert min(result["forecast"].to_pylist()) >= 0
    point_in_time_df = forecast.forecast_daily_events(
        before(awkward.events, start), awkward.campaigns, start
    )
    assert_rows(
        point_in_time_df.drop("actual"),
        collect_sorted_rows(result.drop_columns("actual")),
    )
