"""Streaming jobs restarted between deliveries produce the same tables as a single batch run."""

import pytest

from brocante.plans.definitions import load_sql_definitions
from brocante.plans.inputs import DELIVERY_STARTS
from brocante.sources import store as storage
from brocante.sources.replay import Deliveries
from brocante.sources.tables import read_table
from brocante.streaming import events, graph, intents, products, users, windows
from brocante.streaming.backtest import replay_with_restarts
from brocante.streaming.jobs import JobFolders
from tests.compare import assert_same, run_duckdb_query


@pytest.fixture
def replay(spark, odd_dir, monkeypatch):
    """Provide a function that runs a job once per delivery, compacting every second batch, and returns its output path."""
    monkeypatch.setattr(storage, "MERGE_SIZES", (2, 1))

    def replay_job(job, delivery_starts=DELIVERY_STARTS[::2]):
        folders = JobFolders.scratch(spark)
        deliveries = Deliveries(
            read_table(spark, odd_dir, "interactions"), delivery_starts
        )
        replay_with_restarts(job, deliveries, folders)
        return folders.output

    return replay_job


@pytest.fixture
def expected(odd_dir):
    return lambda name: run_duckdb_query(odd_dir, load_sql_definitions()[name])


@pytest.mark.parametrize(
    ("job", "table", "definition"),
    [
        (events.dedup_job(), events.UNIQUE_EVENTS, "stream_events_dedup"),
        (products.trending_job(), products.TRENDING, "stream_trending_products"),
        (products.product_state_job(), products.PRODUCT_STATE, "stream_product_state"),
        (users.burst_job(), users.BURSTS, "stream_user_bursts"),
        (intents.match_job(), intents.MATCHES, "stream_intent_purchases"),
        (
            intents.abandonment_job(),
            intents.ABANDONED_INTENTS,
            "stream_abandoned_intents",
        ),
    ],
    ids=lambda value: getattr(value, "name", None),
)
def test_table_survives_restarts(spark, replay, expected, job, table, definition):
    assert_same(job.store(spark, replay(job)).read(table), expected(definition))


def test_graph_and_kpis_survive_restarts(spark, replay, expected):
    job = graph.graph_job()
    store = job.store(spark, replay(job))
    assert_same(store.read(graph.VERTICES), expected("graph_vertices"))
    assert_same(store.read(graph.EDGES), expected("graph_edges"))
    assert_same(graph.read_current_kpis(store), expected("kpis_overall"))


def test_category_hours_survive_restarts(spark, odd_dir, replay, expected):
    job = products.category_job(read_table(spark, odd_dir, "listings"))
    category_hours_df = job.store(spark, replay(job)).read(products.CATEGORY_HOURS)
    assert_same(category_hours_df, expected("stream_category_windows"))


def test_sessions_survive_restarts(spark, replay, expected):
    job = users.session_job()
    sessions_df = users.read_sessions(job.store(spark, replay(job)))
    assert_same(sessions_df, expected("stream_user_sessions"))
    assert sessions_df.filter("user_id = 'bridged'").count() == 1
