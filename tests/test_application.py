"""End-to-end application tests, from input files to output tables."""

import pytest
from pyspark.errors import StreamingQueryException

from brocante import application
from brocante.functions.times import MINUTE
from brocante.schema import TABLE_ALIASES
from brocante.streaming import graph, windows
from brocante.streaming.events import clean_event_job
from brocante.streaming.jobs import JobFolders, supervise
from tests.builders import make_event, write_feed_file, micros_at
from tests.compare import collect_sorted_rows


def test_application_starts_with_empty_input_and_resumes(site):
    site.catch_up()
    assert site.status() == (0, 0, 0.0, 0, 0, 0, 0, 0, None, 0)
    # The malformed line is synthetic test data.
    write_feed_file(
        site.feed,
        make_event(0),
        make_event(1, "ACHAT"),
        make_event(2, user_id=None),
        "{broken",
    )
    site.catch_up()
    assert site.status() == (2, 1, 10.0, 1, 1, 1, 3, 3, micros_at(0), 3)
    write_feed_file(site.feed, make_event(3, "ACHAT", user_id="u2"), make_event(4))
    site.catch_up()
    assert site.status() == (4, 2, 20.0, 2, 1, 1, 4, 4, micros_at(0), 5)
    for name, row_count in {"vertices": 4, "edges": 4, "kpis": 1}.items():
        assert len(site.shown(name)) == row_count and site.shown(
            TABLE_ALIASES[name]
        ) == site.shown(name)


def test_write_failure_stops_both_queries_and_raises(site):
    write_feed_file(site.feed, make_event())
    site.output.mkdir()
    (site.output / "graph_edges").write_text("a file where the table's folder belongs")
    with pytest.raises(StreamingQueryException):
        application.run(
            site.spark, str(site.feed), *map(str, (site.output, site.checkpoints))
        )
    assert not site.spark.streams.active
    assert site.status()[:8] == (0, 0, 0.0, 0, 0, 0, 0, 0)


def test_late_events_update_graph_but_not_closed_windows(site):
    write_feed_file(site.feed, make_event(0), make_event(10 * MINUTE))
    site.catch_up()
    write_feed_file(
        site.feed,
        *[
            make_event(s, user_id=f"late{s}")
            for s in (15, 7 * MINUTE + 45, 8 * MINUTE + 20)
        ],
    )
    site.catch_up()
    windows_df = (
        windows.window_job().store(site.spark, str(site.output)).read(windows.WINDOWS)
    )
    expected = {-30: 1, 0: 1, 450: 2, 480: 1, 570: 1, 600: 1}
    assert dict(
        collect_sorted_rows(windows_df.select("window_start", "nb_events"))
    ) == {micros_at(start): count for start, count in expected.items()}
    assert site.status()[:4] == (5, 0, 0.0, 4)


def test_watermark_evicts_expired_window_state(site):
    write_feed_file(site.feed, *[make_event(30 * n) for n in range(100)])
    query = windows.window_job().start(site.stream(), site.folders)
    supervise(query)
    assert query.lastProgress.stateOperators[0].numRowsTotal == 6


def test_batch_replay_is_idempotent(site):
    job = graph.graph_job()
    write_feed_file(site.feed, make_event(0, "ACHAT"))
    job.catch_up(site.stream(), site.folders)
    # Simulate a crash after the tables were committed but before Spark updated its commit log.
    for commit_file in (site.checkpoints / job.name / "commits").iterdir():
        commit_file.unlink()
    write_feed_file(site.feed, make_event(1, "ACHAT"))
    job.catch_up(site.stream(), site.folders)
    store = job.catch_up(site.stream(), site.folders)
    assert collect_sorted_rows(graph.read_current_kpis(store)) == [
        (2, 2, 20.0, 1, 1, 1)
    ]


def test_output_tables_reject_job_with_different_checkpoint(site, tmp_path):
    job = graph.graph_job([graph.EDGE_STEP])
    write_feed_file(site.feed, make_event())
    job.catch_up(site.stream(), site.folders)
    with pytest.raises(StreamingQueryException, match="ForeignOutputError"):
        job.catch_up(
            site.stream(), JobFolders(str(site.output), str(tmp_path / "other"))
        )


def test_appends_clean_events_exactly_once_and_respects_files_per_batch(site):
    job = clean_event_job()
    for num_files in (3, 1):
        for _ in range(num_files):
            write_feed_file(site.feed, make_event(), make_event(action="VIEW"))
        query = job.start(site.stream(files_per_batch=2), site.folders)
        supervise(query)
    assert query.lastProgress.batchId == 2
    assert job.read(site.spark, str(site.output)).count() == 4


def test_rebuild_overwrites_existing_output(site, tmp_path):
    site.spark.range(9).write.parquet(
        str(site.output / "graph_edges" / "by_another_tool")
    )
    write_feed_file(tmp_path / "earlier", make_event(500, user_id="gone"))
    write_feed_file(site.feed, make_event(0), make_event(1, seller_id=None))
    for input_dir in (tmp_path / "earlier", site.feed):
        application.rebuild(site.spark, str(input_dir), str(site.output))
    row_counts = {
        path.name: len(site.shown(path.name)) for path in site.output.glob("[!_]*")
    }
    expected = {"windows": 2, "vertices": 3, "edges": 2, "kpis": 1}
    assert row_counts == expected | {
        alias: expected[name] for name, alias in TABLE_ALIASES.items()
    }
