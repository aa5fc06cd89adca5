"""Tests that the output directory stays consistent for all readers across batches, crashes and rebuilds."""

import json
from dataclasses import replace

import pytest
from pyspark.errors import StreamingQueryException

from brocante import application, dashboard
from brocante.functions.times import MINUTE
from brocante.plans.feed.queries import marketplace_stream_job
from brocante.plans.maintenance import queries as maintenance
from brocante.plans.streams import queries as streams
from brocante.schema import TABLE_ALIASES
from brocante.sources import publishing
from brocante.sources import store as storage
from brocante.sources.ownership import ForeignOutputError
from brocante.sources.snapshots import describe_output
from brocante.streaming import graph
from tests.builders import make_event, write_feed_file, micros_at, make_raw_events_df
from tests.compare import collect_sorted_rows
from tests.installation import InstallationFolders

OVERLAPPING_EVENTS = [
    make_event(0, user_id="b", product_cat="Sports"),
    make_event(1, user_id="a", product_cat="Jardin"),
    make_event(40, user_id="b", product_cat="Sports"),
]
EXPECTED_TABLES = {
    "vertices": [
        ("a", "USER", "a"),
        ("b", "USER", "b"),
        ("p1", "PRODUCT", "p1 - Jardin"),
        ("s1", "SELLER", "s1"),
    ],
    "edges": [("a", "p1", "AIME"), ("b", "p1", "AIME"), ("s1", "p1", "PROPOSE")],
    "kpis": [(3, 0, 0.0, 2, 1, 1)],
}


def crash(*_):
    raise RuntimeError("made-up crash")


def read_graph_tables(site):
    tables = {name: site.shown(name) for name in TABLE_ALIASES}
    assert tables == {name: site.shown(alias) for name, alias in TABLE_ALIASES.items()}
    return tables


def read_window_counts(site):
    return [(row[0], row[2]) for row in site.shown("windows")]


def test_overlapping_batches_are_deduplicated_with_or_without_compaction(
    spark, tmp_path, monkeypatch
):
    payloads = []
    for compaction_threshold in (16, 2):
        monkeypatch.setattr(storage, "MERGE_SIZES", (compaction_threshold, 1))
        site = InstallationFolders.under(spark, tmp_path / str(compaction_threshold))
        for event in OVERLAPPING_EVENTS:
            write_feed_file(site.feed, event)
        site.catch_up(files_per_batch=1)
        assert read_graph_tables(site) == EXPECTED_TABLES
        assert read_window_counts(site) == [
            (micros_at(-30), 2),
            (micros_at(0), 3),
            (micros_at(30), 1),
        ]
        assert len(list((site.output / "edges").glob("*.parquet"))) == 2
        assert len(list((site.output / "windows").glob("*.parquet"))) == 1
        assert [
            row[2]
            for row in collect_sorted_rows(describe_output(spark, str(site.output)))
        ] == [3, 1, 4, 3]
        payloads.append(
            json.loads(
                next(
                    dashboard.poll_dashboard(spark, str(site.output), max_edges=1)
                ).to_json()
            )
        )
    assert payloads[0] == payloads[1]
    assert [node["label"] for node in payloads[0]["nodes"]] == ["a", "p1 - Jardin"]


def test_batch_without_updates_does_not_rewrite_vertex_or_edge_files(site):
    write_feed_file(site.feed, *OVERLAPPING_EVENTS)
    site.catch_up()
    original_files = {
        path
        for name in ("vertices", "edges")
        for path in (site.output / name).glob("*.parquet")
    }
    write_feed_file(
        site.feed, *OVERLAPPING_EVENTS, make_event(user_id="c", product_cat="Jardin")
    )
    write_feed_file(site.feed, make_event(action="VIEW"))
    site.catch_up(files_per_batch=1)
    assert all(path.exists() for path in original_files)
    assert site.status()[:8] == (7, 0, 0.0, 3, 1, 1, 5, 4)


def test_cleanup_deletes_superseded_files_from_current_run_only(site, monkeypatch):
    monkeypatch.setattr(storage, "MERGE_SIZES", (3, 1))
    job = replace(graph.graph_job(), grace=0)
    for events in (OVERLAPPING_EVENTS[:1], OVERLAPPING_EVENTS[1:]):
        for event in events:
            write_feed_file(site.feed, event)
        job.catch_up(site.stream(files_per_batch=1), site.folders)
    retained = {
        name: sorted(path.name for path in (site.output / "_log" / name).iterdir())
        for name in ("kpis", "edges")
    }
    assert retained == {"kpis": ["batch=0", "batch=2"], "edges": ["_merged", "batch=0"]}
    assert len(list((site.output / "_retired" / "kpis").glob("*.parquet"))) == 1
    assert read_graph_tables(site) == EXPECTED_TABLES and site.status()[:8] == (
        *EXPECTED_TABLES["kpis"][0],
        4,
        3,
    )


def test_recorded_feed_is_processed_in_four_batches(spark, medium_dir, caplog):
    with caplog.at_level("INFO", "brocante"):
        marketplace_stream_job(spark, medium_dir)
    assert (
        sum(message.startswith("graph: committed") for message in caplog.messages) == 4
    )


def test_crash_during_write_publishes_nothing_and_restart_recovers(site):
    failing_job = graph.graph_job(
        [graph.VERTEX_STEP, graph.EDGE_STEP._replace(write=crash), graph.KPI_STEP]
    )
    for events in (OVERLAPPING_EVENTS[:1], OVERLAPPING_EVENTS[1:]):
        before = read_graph_tables(site), site.status()
        write_feed_file(site.feed, *events)
        with pytest.raises(StreamingQueryException, match="made-up crash"):
            failing_job.catch_up(site.stream(), site.folders)
        assert (read_graph_tables(site), site.status()) == before
        graph.graph_job().catch_up(site.stream(), site.folders)
    assert read_graph_tables(site) == EXPECTED_TABLES


def test_restart_publishes_batch_committed_before_crash(site, monkeypatch):
    write_feed_file(site.feed, *OVERLAPPING_EVENTS)
    with monkeypatch.context() as patched, pytest.raises(StreamingQueryException):
        patched.setattr(publishing.PublishedFolder, "show", crash)
        graph.graph_job().catch_up(site.stream(), site.folders)
    graph.graph_job().catch_up(site.stream(), site.folders)
    assert read_graph_tables(site) == EXPECTED_TABLES


def test_rebuild_between_runs_restores_late_events_without_double_counting(site):
    for event in (make_event(10 * MINUTE), make_event(0, user_id="late")):
        write_feed_file(site.feed, event)
        site.catch_up()
    assert len(site.shown("windows")) == 2
    write_feed_file(site.feed, make_event(10 * MINUTE + 1, "ACHAT"))
    site.rebuild()
    assert site.status() == (3, 1, 10.0, 2, 1, 1, 4, 4, micros_at(10 * MINUTE), 2)
    for total in (4, 5):
        write_feed_file(site.feed, make_event(10 * MINUTE + 2))
        site.catch_up()
        assert site.status() == (
            total,
            1,
            10.0,
            2,
            1,
            1,
            4,
            4,
            micros_at(10 * MINUTE),
            total - 1,
        )
    assert [count for _, count in read_window_counts(site)] == [1, 1, 4, 4]
    assert [len(rows) for rows in read_graph_tables(site).values()] == [4, 4, 1]


def test_failed_rebuild_and_other_jobs_do_not_modify_live_tables(
    site, small_dir, monkeypatch
):
    write_feed_file(site.feed, *OVERLAPPING_EVENTS)
    site.catch_up()
    before = read_window_counts(site), site.status()
    write_feed_file(site.feed, make_event(99))
    monkeypatch.setattr(
        application, "BUILDERS", graph.BUILDERS | {graph.EDGES: lambda events: events}
    )
    with pytest.raises(Exception, match="UNRESOLVED_COLUMN"):
        site.rebuild()
    for job in (maintenance.window_log_compact, maintenance.windows_backfill_upsert):
        with pytest.raises(ForeignOutputError, match="belongs to the windows job"):
            job(site.spark, small_dir, work_dir=str(site.output))
    assert (read_window_counts(site), site.status()) == before and read_graph_tables(
        site
    ) == EXPECTED_TABLES


def test_status_reads_tables_written_by_three_separate_streams(spark, tmp_path):
    site = InstallationFolders.under(spark, tmp_path / "work")
    for events in (OVERLAPPING_EVENTS[:1], OVERLAPPING_EVENTS[1:]):
        make_raw_events_df(spark, events).write.parquet(
            f"{tmp_path}/interactions.parquet", mode="append"
        )
        for job in (
            streams.stream_graph_vertices,
            streams.stream_graph_edges,
            streams.stream_kpis_cumulative,
        ):
            job(spark, str(tmp_path), work_dir=f"{tmp_path}/work")
    assert read_graph_tables(site) == EXPECTED_TABLES
    assert site.status() == (*EXPECTED_TABLES["kpis"][0], 4, 3, None, 0)
