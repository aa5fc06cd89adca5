"""Tests for fault-tolerant loading of the output directory and preparation of dashboard data."""

import math

import pytest

from brocante import dashboard
from brocante.operators import serving
from brocante.schema import EDGE_SCHEMA, KPI_SCHEMA, VERTEX_SCHEMA
from brocante.sources.snapshots import (
    read_first_non_empty,
    publish,
    read_tolerant,
    write_snapshot,
)
from brocante.streaming import graph
from tests.builders import make_clean_events_df, make_event, table
from tests.compare import collect_sorted_rows

EMPTY_PAGE = ("0", "0", "0.00 €", "0", "0", "0", 0, 0, 0, None)


def summary(spark, output_dir):
    (row,) = collect_sorted_rows(
        dashboard.build_dashboard(
            dashboard.load_output(spark, str(output_dir))
        ).summary()
    )
    return row


def test_reads_nested_files_by_column_name_and_skips_corrupt_files(spark, tmp_path):
    write_snapshot(table(spark, VERTEX_SCHEMA, [("a", "USER", "a")]), f"{tmp_path}/one")
    write_snapshot(
        table(spark, "type string, id string", [("SELLER", "b")]), f"{tmp_path}/x/y"
    )
    # Both invalid files are synthetic test data.
    (tmp_path / "broken.parquet").write_text("not Parquet")
    (tmp_path / "notes.txt").write_text("not a table")
    expected = [("a", "USER", "a"), ("b", "SELLER", None)]
    for schema in (VERTEX_SCHEMA, None):
        result_df = read_tolerant(spark, str(tmp_path), schema).select(
            "id", "type", "label"
        )
        assert collect_sorted_rows(result_df) == expected
    assert (
        collect_sorted_rows(read_tolerant(spark, f"{tmp_path}/missing", VERTEX_SCHEMA))
        == []
    )


def test_reads_files_with_conflicting_column_types(spark, tmp_path):
    write_snapshot(
        table(spark, "id bigint, size int", [(1, 2)]), f"{tmp_path}/a folder"
    )
    write_snapshot(
        table(spark, "id string, size double, type string", [("x", 0.5, "USER")]),
        f"{tmp_path}/b",
    )
    write_snapshot(table(spark, "id bigint", [(3,)]), f"{tmp_path}/c")
    inferred_schema_df = read_tolerant(spark, str(tmp_path)).select("id", "size")
    assert collect_sorted_rows(inferred_schema_df) == [
        ("1", 2.0),
        ("3", None),
        ("x", 0.5),
    ]
    explicit_schema_df = read_tolerant(spark, str(tmp_path), VERTEX_SCHEMA)
    assert collect_sorted_rows(explicit_schema_df) == [
        ("1", None, None),
        ("3", None, None),
        ("x", "USER", None),
    ]


def test_reads_first_non_empty_directory(spark, tmp_path):
    edges_df = table(spark, EDGE_SCHEMA, [("a", "b", "AIME")])
    names = ["missing", "graph_edges", "edges"]
    publish(edges_df, str(tmp_path), "edges")
    assert read_first_non_empty(spark, str(tmp_path), names)[0] == "graph_edges"
    write_snapshot(edges_df.limit(0), f"{tmp_path}/graph_edges")
    assert read_first_non_empty(spark, str(tmp_path), names)[0] == "edges"


def test_missing_output_directory_shows_zeros(spark, tmp_path):
    assert summary(spark, tmp_path / "missing") == EMPTY_PAGE


def test_graph_with_missing_columns_is_not_shown(spark, tmp_path):
    vertices_df = publish(
        table(spark, "id string", [("a",), ("b",)]), str(tmp_path), "vertices"
    )
    edges_df = publish(
        table(spark, EDGE_SCHEMA, [("a", "b", "AIME")]), str(tmp_path), "edges"
    )
    with pytest.raises(serving.MissingColumnsError, match="type, label"):
        serving.build_graph_view(vertices_df, edges_df)
    assert summary(spark, tmp_path) == EMPTY_PAGE


def test_uncommitted_batch_is_not_shown(spark, tmp_path):
    job = graph.snapshot_job()
    store = job.store(spark, str(tmp_path))
    with store.next_batch() as batch:
        job.update(make_clean_events_df(spark, [make_event()]), batch)
    with store.next_batch() as batch:
        job.update(
            make_clean_events_df(spark, [make_event(), make_event(user_id="u2")]), batch
        )
        assert summary(spark, tmp_path) == (
            "1",
            "0",
            "0.00 €",
            "1",
            "1",
            "1",
            3,
            2,
            0,
            None,
        )
    assert summary(spark, tmp_path) == (
        "2",
        "0",
        "0.00 €",
        "2",
        "1",
        "1",
        4,
        3,
        0,
        None,
    )


def test_formats_kpis_with_thousands_separator_and_missing_values_as_zero(spark):
    rows = [(1234567, None, -1234.5, 0, 999, 1000), (1, 1, math.nan, 1, 1, 1)]
    assert collect_sorted_rows(serving.format_kpis(table(spark, KPI_SCHEMA, rows))) == [
        ("1 234 567", "0", "-1 234.50 €", "0", "999", "1 000"),
        ("1", "1", "0.00 €", "1", "1", "1"),
    ]
