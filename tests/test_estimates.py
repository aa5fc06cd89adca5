"""Check that sketches and samples match exact results within their stated error bounds."""

import bisect
import math
from collections import Counter, defaultdict

import pytest

from brocante.operators.sketches import SAMPLE_RATES, sample_graph_edges
from brocante.plans.graph.queries import graph_edge_sample
from brocante.plans.inputs import DELIVERY_STARTS, read_clean_interactions
from brocante.plans.reports.queries import kpis_unique_approx, price_quantiles_approx
from brocante.sources.feed import stream_feed
from brocante.sources.replay import Deliveries
from brocante.sources.tables import read_table
from brocante.streaming import sketches
from brocante.streaming.backtest import replay_with_restarts
from brocante.streaming.jobs import JobFolders
from tests.builders import make_event, write_feed_file
from tests.compare import query_rows, collect_sorted_rows

EXACT_COUNTS_SQL = """
    count(*), count(DISTINCT user_id), count(DISTINCT product_id), count(DISTINCT seller_id)"""


def assert_distinct_counts_close(approx_rows, exact_rows):
    assert [row[:-3] for row in approx_rows] == [row[:-3] for row in exact_rows]
    for approx_row, exact_row in zip(approx_rows, exact_rows):
        assert approx_row[-3:] == pytest.approx(exact_row[-3:], rel=0.03)


def test_daily_sketches_estimate_distinct_counts_over_longer_periods(spark, odd_dir):
    exact_sql = f"""
        SELECT event_day, span, {EXACT_COUNTS_SQL}
        FROM (SELECT DISTINCT timestamp_ts::DATE AS event_day FROM clean_events),
            (VALUES ('day', 0), ('week', 6), ('to_date', 99999)) AS spans(span, days), clean_events
        WHERE timestamp_ts::DATE BETWEEN event_day - days AND event_day
        GROUP BY ALL"""
    assert_distinct_counts_close(
        collect_sorted_rows(kpis_unique_approx(spark, odd_dir)),
        query_rows(odd_dir, exact_sql),
    )


def test_window_distinct_counts_survive_restarts(spark, odd_dir):
    job = sketches.uniques_job()
    folders = JobFolders.scratch(spark)
    deliveries = Deliveries(
        read_table(spark, odd_dir, "interactions"), DELIVERY_STARTS[1:2]
    )
    replay_with_restarts(job, deliveries, folders)
    approx_df = (
        job.store(spark, folders.output)
        .read(sketches.WINDOW_UNIQUES)
        .drop("window_end")
    )
    exact_sql = f"""
        SELECT time_bucket(INTERVAL 30 MINUTE, timestamp_ts) - to_minutes(back), {EXACT_COUNTS_SQL}
        FROM clean_events, (VALUES (0), (30)) AS offsets(back)
        GROUP BY ALL"""
    assert_distinct_counts_close(
        collect_sorted_rows(approx_df), query_rows(odd_dir, exact_sql)
    )


def test_detects_hot_keys_when_cardinality_exceeds_sketch_capacity(spark, tmp_path):
    users = (
        [f"rare{n}" for n in range(38_000)]
        + [""] * 1881
        + ["warm"] * 80
        + ["tepid"] * 39
    )
    job = sketches.hot_key_job()
    folders = JobFolders.scratch(spark)
    for batch_users in (users[::2], users[::-2]):
        write_feed_file(tmp_path, *[make_event(user_id=user) for user in batch_users])
        store = job.catch_up(stream_feed(spark, str(tmp_path)), folders)
    actual = collect_sorted_rows(store.read(sketches.HOT_KEYS))
    expected = {"": 1881, "warm": 80, "p1": len(users), "s1": len(users)}
    assert {row[1]: row[2] for row in actual} == pytest.approx(
        expected, abs=0.001 * len(users)
    )
    assert {row[3] for row in actual} == {len(users)}


def test_price_quantiles_are_within_rank_error_bound(spark, odd_dir):
    prices = defaultdict(list)
    prices_sql = (
        "SELECT product_cat, action_type, price FROM valid_events WHERE isfinite(price)"
    )
    for category, action, price in query_rows(odd_dir, prices_sql):
        bisect.insort(prices[category, action], price)
    actual = collect_sorted_rows(price_quantiles_approx(spark, odd_dir))
    assert {row[:2]: row[2] for row in actual} == {
        key: len(group) for key, group in prices.items()
    }
    for category, action, count, *estimates in actual:
        group = prices[category, action]
        for quantile, estimate in zip((0.05, 0.5, 0.95, 0.99), estimates, strict=True):
            assert bisect.bisect_left(group, estimate) <= (quantile + 0.005) * count + 1
            assert (
                bisect.bisect_right(group, estimate) >= (quantile - 0.005) * count - 1
            )


def test_edge_sample_matches_per_relationship_rates(spark, odd_dir):
    edges = set(query_rows(odd_dir, "SELECT * FROM distinct_edges"))
    sample = collect_sorted_rows(graph_edge_sample(spark, odd_dir))
    assert len(edges & {row[:3] for row in sample}) == len(sample)
    sample_counts = Counter(row[2:] for row in sample)
    for relationship, count in Counter(edge[2] for edge in edges).items():
        rate = SAMPLE_RATES[relationship]
        assert abs(
            sample_counts[relationship, 1 / rate] - count * rate
        ) <= 4 * math.sqrt(count * rate)


def test_sample_retains_edges_as_input_grows_and_varies_by_seed(spark, odd_dir):
    events_df = read_clean_interactions(spark, odd_dir)
    sample = set(collect_sorted_rows(sample_graph_edges(events_df)))
    earlier_events_df = events_df.filter(
        events_df.landed_at < DELIVERY_STARTS[1]
    ).repartition(3)
    assert set(collect_sorted_rows(sample_graph_edges(earlier_events_df))) < sample
    assert set(collect_sorted_rows(sample_graph_edges(events_df, seed=1))) != sample
