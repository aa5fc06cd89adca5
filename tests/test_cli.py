"""Tests for the command-line interface."""

import json
import time
from types import SimpleNamespace

import pytest

from brocante import application, cli, dashboard
from brocante.session import overrides
from brocante.sources.snapshots import publish
from brocante.streaming import jobs
from brocante.streaming.events import clean_event_job
from tests.builders import make_event, write_feed_file, table


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda master, settings: spark)


def run(site, *options):
    dirs = {"input": site.feed, "output": site.output, "checkpoint": site.checkpoints}
    cli.main(
        ["run", *[f"--{name}-dir={path}" for name, path in dirs.items()], *options]
    )


def pages(site, capsys, *options):
    cli.main(["dashboard", f"--output-dir={site.output}", *options])
    return [json.loads(line) for line in capsys.readouterr().out.splitlines()]


def test_run_without_options_uses_default_directories(spark, monkeypatch):
    calls = []
    monkeypatch.setattr(application, "run", lambda *args, **kwargs: calls.append(args))
    cli.main(["run"])
    assert calls == [(spark, "data/input_json", "output", "checkpoints")]


def test_run_uses_default_batch_size_trigger_interval_and_shuffle_partitions(
    site, monkeypatch
):
    captured = {}

    def capture_progress(windows_query, graph_query):
        graph_query.processAllAvailable()
        captured["trigger"] = graph_query._jsq.streamingQuery().trigger().intervalMs()
        captured["batches"] = [
            progress for progress in graph_query.recentProgress if progress.numInputRows
        ]

    monkeypatch.setattr(jobs, "supervise", capture_progress)
    for file_index in range(7):
        write_feed_file(
            site.feed, *[make_event(n, user_id=f"u{file_index}-{n}") for n in range(50)]
        )
    with overrides(site.spark, {"spark.sql.shuffle.partitions": "200"}):
        site.spark.conf.unset("spark.sql.shuffle.partitions")
        run(site)
    assert captured["trigger"] == 5000
    assert [progress.numInputRows for progress in captured["batches"]] == [250, 100]
    (state,) = captured["batches"][0].stateOperators
    assert state.numShufflePartitions == 4 and "rocksdbGetCount" in state.customMetrics
    assert all(
        len(list((site.output / name).glob("*.parquet"))) <= 2
        for name in ("vertices", "edges", "kpis")
    )


def test_runs_stream_and_prints_dashboard(site, capsys):
    write_feed_file(site.feed, make_event(0, "ACHAT", price=1234.5))
    run(site, "--once", "--no-aliases", "--also", "clean_events")
    assert clean_event_job().read(site.spark, str(site.output)).count() == 1
    assert not (site.output / "graph_edges").exists()
    (page,) = pages(site, capsys, "--max-edges=1", "--layout-steps=1")
    assert page["kpis"]["revenue"] == "1 234.50 €"
    assert [node["id"] for node in page["nodes"]] == ["p1", "s1"]
    assert all(abs(node[axis]) <= 1 for node in page["nodes"] for axis in "xy")
    assert [edge["hover"] for edge in page["edges"]] == ["s1 → p1<br>PROPOSE"]
    assert page["windows"][0]["window_start"] == "2026-03-02T10:00:00.000Z"
    assert "preview" not in page


def test_per_batch_mode_publishes_only_latest_batch_to_tables_and_aliases(site):
    for events in ([make_event(0), make_event(1)], [make_event(2, user_id="u2")]):
        write_feed_file(site.feed, *events)
        run(site, "--once", "--per-batch")
    for name in ("vertices", "graph_vertices"):
        assert [row[0] for row in site.shown(name)] == ["p1", "s1", "u2"]
    assert site.shown("kpis") == site.shown("dashboard_kpis") == [(1, 0, 0.0, 1, 1, 1)]
    assert site.status()[:8] == (1, 0, 0.0, 1, 1, 1, 3, 2) and site.status()[-1] == 3


def test_dashboard_sleeps_between_refreshes_and_loads_new_output(
    site, capsys, monkeypatch
):
    sleep_durations = []

    def fake_sleep(seconds):
        sleep_durations.append(seconds)
        write_feed_file(site.feed, make_event())
        site.rebuild()

    monkeypatch.setattr(
        dashboard, "time", SimpleNamespace(monotonic=time.monotonic, sleep=fake_sleep)
    )
    printed_pages = pages(site, capsys, "--every=600", "--times=3")
    assert [page["kpis"]["total_events"] for page in printed_pages] == ["0", "1", "2"]
    assert len(sleep_durations) == 2 and all(
        500 < duration < 600 for duration in sleep_durations
    )


def test_dashboard_previews_tables_when_graph_is_unavailable(site, capsys):
    publish(
        table(site.spark, "name string", [(f"v{n:02}",) for n in range(12)]),
        str(site.output),
        "vertices",
    )
    (page,) = pages(site, capsys)
    assert page["preview"] == {
        "vertices": {
            "row_count": 12,
            "columns": ["name"],
            "first_rows": [{"name": f"v{n:02}"} for n in range(10)],
        },
        "edges": {"row_count": 0, "columns": [], "first_rows": []},
    }


def test_job_commands_support_listing_save_to_and_work_dir(
    spark, small_dir, tmp_path, capsys
):
    cli.main(["jobs"])
    assert "kpis_overall" in capsys.readouterr().out
    cli.main(
        ["job", "kpis_overall", f"--data-dir={small_dir}", f"--save-to={tmp_path}/kpis"]
    )
    cli.main(
        [
            "job",
            "stream_kpis_cumulative",
            f"--data-dir={small_dir}",
            f"--work-dir={tmp_path}",
        ]
    )
    batch_df, stream_output_df = (
        spark.read.parquet(f"{tmp_path}/{name}").drop("revenue")
        for name in ("kpis", "output/kpis")
    )
    assert batch_df.collect() == stream_output_df.collect()
    with pytest.raises(SystemExit, match="keeps no tables"):
        cli.main(
            ["job", "kpis_overall", f"--data-dir={small_dir}", f"--work-dir={tmp_path}"]
        )
