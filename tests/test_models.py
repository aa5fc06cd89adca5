"""Tests that the models beat simple baselines on held-out events and have no target leakage."""

import itertools
from collections import Counter

import numpy as np
import pytest

from brocante.functions.times import DAY, HOUR
from brocante.models.categories import predict_categories
from brocante.models.forecast import forecast_activity
from brocante.models.propensity import get_first_intents, predict_purchases
from brocante.models.segments import segment_users
from brocante.plans.models import queries
from tests.builders import (
    make_clean_events_df,
    make_event,
    micros_at,
    timestamp_at,
    table,
)
from tests.compare import query_rows, collect_sorted_rows


def test_propensity_ranks_future_purchases_and_is_calibrated(spark, medium_dir):
    actual = collect_sorted_rows(queries.purchase_propensity_model(spark, medium_dir))
    outcomes_sql = """
        SELECT user_id, product_id, intent_at, bool_or(
            action_type = 'ACHAT' AND timestamp_ts BETWEEN intent_at AND intent_at + INTERVAL 1 DAY)
        FROM (
            SELECT *, min(timestamp_ts) FILTER (action_type = 'VOUT')
                OVER (PARTITION BY user_id, product_id) AS intent_at
            FROM clean_events)
        WHERE intent_at >= '2026-03-12' AND intent_at < '2026-03-15'
        GROUP BY ALL"""
    assert [row[:4] for row in actual] == query_rows(medium_dir, outcomes_sql)
    bought, probability = (np.array([row[index] for row in actual]) for index in (3, 4))
    assert np.mean(probability[bought, None] > probability[None, ~bought]) >= 0.58
    assert probability.mean() == pytest.approx(bought.mean(), abs=0.06)


def test_intent_features_use_only_past_events(spark):
    past = [
        make_event(0, "ACHAT", product_id="p2"),
        make_event(DAY),
        make_event(DAY + 60, "VOUT", price=None),
    ]
    future = [
        make_event(DAY + 61),
        make_event(DAY + 62, "VOUT"),
        make_event(2 * DAY + 60, "ACHAT"),
    ]
    before_df, after_df = (
        get_first_intents(make_clean_events_df(spark, rows))
        for rows in (past, past + future)
    )
    assert collect_sorted_rows(before_df.drop("bought")) == collect_sorted_rows(
        after_df.drop("bought")
    )
    assert (before_df.first().bought, after_df.first().bought) == (False, True)


def test_propensity_defaults_to_one_half_without_history(spark):
    result_df = predict_purchases(
        make_clean_events_df(spark, [make_event(5, "VOUT")]),
        timestamp_at(0),
        timestamp_at(DAY),
    )
    assert collect_sorted_rows(result_df) == [("u1", "p1", micros_at(5), False, 0.5)]


def test_forecast_beats_mean_baseline(spark, medium_dir):
    counts_sql = """
        SELECT product_cat, date_trunc('hour', timestamp_ts) AS hour, hour < '2026-03-12', count(*)
        FROM valid_events
        WHERE product_cat IS NOT NULL AND timestamp_ts >= '2026-03-02'
        GROUP BY ALL"""
    train_totals, hourly_counts = Counter(), Counter()
    for category, hour, is_train, count in query_rows(medium_dir, counts_sql):
        train_totals[category] += is_train * count
        hourly_counts[category, hour] = count
    actual = collect_sorted_rows(queries.hourly_activity_forecast(spark, medium_dir))
    assert Counter(row[0] for row in actual) == dict.fromkeys(+train_totals, 96)
    assert all(
        count == hourly_counts[name, hour] and prediction >= 0
        for name, hour, count, prediction in actual
    )
    squared_error = sum((count - prediction) ** 2 for _, _, count, prediction in actual)
    assert squared_error <= 0.75 * sum(
        (count - train_totals[name] / 240) ** 2 for name, _, count, _ in actual
    )


def test_forecast_does_not_train_on_prediction_window(spark):
    events_df = make_clean_events_df(
        spark,
        [make_event(0), make_event(0, product_cat=None), *[make_event(DAY + HOUR)] * 5],
    )
    result_df = forecast_activity(
        events_df, timestamp_at(0), timestamp_at(DAY), timestamp_at(DAY + 2 * HOUR)
    )
    assert [row[2:] for row in collect_sorted_rows(result_df)] == [(0, 1.0), (5, 0.0)]


def test_segments_have_low_variance_and_assign_users_to_nearest_centroid(
    spark, medium_dir
):
    actual = collect_sorted_rows(queries.user_segments_model(spark, medium_dir))
    counts_sql = """
        SELECT user_id, count_if(action_type = 'AIME')::INT, count_if(action_type = 'VOUT')::INT,
            count_if(action_type = 'ACHAT')::INT, count(DISTINCT product_id)
        FROM clean_events
        GROUP BY ALL"""
    assert [row[:5] for row in actual] == query_rows(medium_dir, counts_sql)
    points = np.log1p([row[1:5] for row in actual])
    segments = np.array([row[5] for row in actual])
    assert set(segments) == set(range(5))
    centroids = np.array(
        [points[segments == segment].mean(axis=0) for segment in range(5)]
    )
    distances = np.linalg.norm(points[:, None] - centroids[None, :], axis=2)
    assigned_distances = distances[np.arange(len(points)), segments]
    assert [row[6] for row in actual] == pytest.approx(assigned_distances)
    assert np.mean(distances.argmin(axis=1) == segments) >= 0.95
    assert (assigned_distances**2).sum() <= 0.3 * (
        (points - points.mean(axis=0)) ** 2
    ).sum()


@pytest.mark.parametrize("users", [[], ["a", "b"]])
def test_segmentation_handles_fewer_distinct_points_than_segments(spark, users):
    result_df = segment_users(
        make_clean_events_df(spark, [make_event(user_id=user) for user in users])
    )
    assert collect_sorted_rows(result_df.select("user_id", "segment", "distance")) == [
        (u, 0, 0.0) for u in users
    ]


def test_category_model_beats_majority_class_baseline(spark, medium_dir):
    actual = collect_sorted_rows(queries.product_category_model(spark, medium_dir))
    listings_sql = """
        SELECT product_id, price_bands.product_cat
        FROM listings LEFT JOIN price_bands USING (product_cat)
        WHERE product_id IN (SELECT product_id FROM clean_events)"""
    assert [row[:2] for row in actual] == query_rows(medium_dir, listings_sql)
    label_counts = Counter(row[1] for row in actual if row[1] is not None)
    assert all(
        prediction in label_counts and 0 <= confidence <= 1
        for _, _, prediction, confidence in actual
    )
    correct_count = sum(label == prediction for _, label, prediction, _ in actual)
    assert correct_count - max(label_counts.values()) >= 0.2 * label_counts.total()


def test_mislabeled_listing_does_not_vote_for_its_own_category(spark):
    labels = {
        "p1": "Jardin",
        "p2": "Jardin",
        "p3": "Jardin",
        "misfiled": "Mode",
        "blank": None,
    }
    events_df = make_clean_events_df(
        spark, [make_event(product_id=product, price=None) for product in labels]
    )
    listings_df = table(spark, "product_id string, product_cat string", labels.items())
    categories_df = table(spark, "product_cat string", [("Jardin",), ("Mode",)])
    actual = {
        row[0]: row[2:]
        for row in collect_sorted_rows(
            predict_categories(events_df, listings_df, categories_df)
        )
    }
    assert actual["misfiled"] == ("Jardin", 1.0)
    assert actual["blank"] == ("Jardin", pytest.approx(0.75))


@pytest.mark.parametrize("label", ["Auto", "Jardin", "Mode", None])
def test_prediction_for_listing_without_votes_ignores_its_own_label(spark, label):
    labels = {"p1": "Jardin", "p2": "Mode", "alone": label}
    events = [
        make_event(user_id=name, product_id=name, seller_id=name, price=4.0**n)
        for n, name in enumerate(labels)
    ]
    listings_df = table(spark, "product_id string, product_cat string", labels.items())
    categories_df = table(
        spark, "product_cat string", [("Auto",), ("Jardin",), ("Mode",)]
    )
    actual = collect_sorted_rows(
        predict_categories(
            make_clean_events_df(spark, events), listings_df, categories_df
        )
    )
    assert actual[0] == ("alone", label, "Jardin", 0.0)
