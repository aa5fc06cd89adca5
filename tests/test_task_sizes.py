"""Task count scales with input size while task size stays bounded. These tests use synthetic events."""

import json

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from brocante import sizing
from brocante.functions.times import SlidingWindow
from brocante.operators.events import clean_events
from brocante.operators.graph_tables import daily_growth, explode_event_edges
from brocante.operators.kpis import kpis_per_window
from brocante.operators.upserts import merge_edges
from brocante.session import overrides
from brocante.sources.replay import Deliveries, deliver_feed
from brocante.sources.store import Store
from brocante.streaming import graph, jobs
from tests.builders import make_event, timestamp_at
from tests.compare import collect_sorted_rows
from tests.metrics import measure_max_task_rows

NUM_EVENTS = 4000
EVENTS = [
    make_event(n, user_id=f"u{n}", product_id=f"p{n % 20}", seller_id=f"s{n % 20}")
    for n in range(NUM_EVENTS)
]
NUM_PARTITIONS = 12


@pytest.fixture
def stored(spark, tmp_path, monkeypatch):
    """Provide a function that writes rows to one Parquet file and lowers the size limits so the file exceeds them."""

    def write_input(rows):
        path = tmp_path / "recorded" / "rows.parquet"
        path.parent.mkdir()
        pq.write_table(pa.Table.from_pylist(rows), path, row_group_size=100)
        for limit_name in ("TASK_BYTES", "PARTITION_BYTES"):
            monkeypatch.setattr(
                sizing, limit_name, path.stat().st_size // NUM_PARTITIONS
            )
        return spark.read.parquet(str(path.parent))

    with overrides(
        spark, {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "1b"}
    ):
        yield write_input


def catch_up(job, history_df, root):
    stream_df = history_df.sparkSession.readStream.schema(history_df.schema).parquet(
        f"{root}/recorded"
    )
    return job.catch_up(stream_df, jobs.JobFolders.under(str(root)))


def test_preserves_lower_session_max_partition_bytes(spark):
    for setting, expected in {
        "64k": 65536,
        "1000": 1000,
        "1GB": sizing.TASK_BYTES,
    }.items():
        with overrides(spark, {"spark.sql.files.maxPartitionBytes": setting}):
            assert sizing.get_task_size_settings(spark)[
                "spark.sql.files.maxPartitionBytes"
            ] == str(expected)


def test_graph_job_splits_large_history_across_tasks(
    spark, stored, tmp_path, monkeypatch
):
    history_df = stored(EVENTS * 2)
    monkeypatch.setattr(jobs, "HISTORY_BYTES_PER_PARTITION", sizing.PARTITION_BYTES)
    job = graph.graph_job().sized_for(history_df)
    assert (
        measure_max_task_rows(spark, lambda: catch_up(job, history_df, tmp_path))
        < 1.1 * NUM_EVENTS
    )
    sizes_df = graph.get_cumulative_sizes(job.store(spark, f"{tmp_path}/output"))
    assert collect_sorted_rows(
        sizes_df.select("total_events", "vertex_count", "edge_count")
    ) == [(2 * NUM_EVENTS, NUM_EVENTS + 40, NUM_EVENTS + 20)]


def test_replayed_delivery_is_split_across_tasks(spark, stored, monkeypatch):
    monkeypatch.setattr(
        "brocante.sources.replay.DELIVERED_ROWS_PER_FILE", NUM_EVENTS // NUM_PARTITIONS
    )
    history_df = stored(EVENTS * 2)
    monkeypatch.setattr(jobs, "HISTORY_BYTES_PER_PARTITION", sizing.PARTITION_BYTES)
    job = graph.graph_job([graph.EDGE_STEP]).sized_for(history_df)

    def replay_history():
        deliveries = Deliveries(history_df, [])
        assert list(deliveries) == [1]
        job.catch_up(deliveries.stream(), jobs.JobFolders.scratch(spark))

    assert measure_max_task_rows(spark, replay_history) < 1.1 * NUM_EVENTS


def test_snapshot_job_splits_large_batch_across_tasks(
    spark, stored, tmp_path, monkeypatch
):
    history_df = stored(EVENTS * 2)
    job = graph.snapshot_job()
    monkeypatch.setattr(graph, "EVENTS_PER_PARTITION", 2 * NUM_EVENTS // NUM_PARTITIONS)
    assert (
        measure_max_task_rows(spark, lambda: catch_up(job, history_df, tmp_path))
        < 1.1 * NUM_EVENTS
    )
    sizes_df = graph.get_snapshot_sizes(job.store(spark, f"{tmp_path}/output"))
    assert collect_sorted_rows(
        sizes_df.select("total_events", "vertex_count", "edge_count")
    ) == [(2 * NUM_EVENTS, NUM_EVENTS + 40, NUM_EVENTS + 20)]


def test_window_kpis_split_large_input_across_tasks(spark, stored):
    events_df = clean_events(stored(EVENTS))
    original_conf = spark.conf.getAll
    assert (
        measure_max_task_rows(
            spark,
            lambda: kpis_per_window(events_df, SlidingWindow(2000, 1000)).collect(),
        )
        < NUM_EVENTS / 2
    )
    assert spark.conf.getAll == original_conf


def test_daily_growth_splits_large_input_across_tasks(spark, stored):
    events_df = clean_events(stored(EVENTS))
    assert (
        measure_max_task_rows(spark, lambda: daily_growth(events_df).collect())
        < NUM_EVENTS / 2
    )


def test_large_delivery_is_written_to_multiple_files(
    spark, stored, tmp_path, monkeypatch
):
    lines = list(map(json.dumps, EVENTS))
    feed_lines_df = stored(
        [
            {
                "file_name": f"f{n // 5}",
                "line_no": n,
                "landed_at": timestamp_at(n),
                "line": lines[n],
            }
            for n in range(NUM_EVENTS)
        ]
    )
    monkeypatch.setattr(
        "brocante.sources.replay.DELIVERED_LINES_PER_FILE", NUM_EVENTS // NUM_PARTITIONS
    )
    assert (
        measure_max_task_rows(
            spark, lambda: list(deliver_feed(feed_lines_df, [], f"{tmp_path}/feed"))
        )
        < NUM_EVENTS / 2
    )
    written_lines = [
        line
        for path in (tmp_path / "feed").glob("events_*")
        for line in path.read_text().splitlines()
    ]
    assert sorted(written_lines) == sorted(lines)


def test_merge_edges_splits_large_input_across_tasks(spark, stored, tmp_path):
    edges_df = clean_events(stored(EVENTS * 2)).select(explode_event_edges())
    store = Store(spark, f"{tmp_path}/edges", "merge")
    assert (
        measure_max_task_rows(spark, lambda: merge_edges(store, edges_df))
        < 1.1 * NUM_EVENTS
    )
    assert collect_sorted_rows(
        merge_edges(store, edges_df).groupBy("outcome").count()
    ) == [("matched", NUM_EVENTS + 20)]
