"""Tests for incrementally updated tables and the batch jobs that write to them."""

import pytest

from brocante.functions.times import DAY
from brocante.operators import upserts
from brocante.operators.graph_tables import build_edges, build_vertices
from brocante.operators.incremental import append_new_rows
from brocante.operators.versions import keep_latest_by_key
from brocante.operators.windows import aggregate_window_activity
from brocante.schema import EDGE_SCHEMA, VERTEX_SCHEMA
from brocante.sources import publishing
from brocante.sources import store as storage
from brocante.sources.archive import archive_delivery, describe_archive, read_archive
from brocante.sources.ownership import ForeignOutputError
from brocante.sources.store import Store, Table
from tests.builders import (
    make_clean_events_df,
    make_event,
    micros_at,
    timestamp_at,
    table,
)
from tests.compare import assert_same, collect_sorted_rows

PRICES = Table(
    "prices", "id string, price double, deleted boolean", fold=keep_latest_by_key("id")
)
SIGHTINGS = Table("sightings", "id string, seen_at timestamp", day_of="seen_at")


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path), "job")


def write_prices(store, *rows):
    with store.next_batch() as batch:
        batch.write(PRICES, table(store.spark, PRICES.schema, rows))


def test_new_store_is_empty(store):
    assert store.batch_count() == 0
    assert (
        collect_sorted_rows(store.read(PRICES))
        == collect_sorted_rows(store.log(PRICES))
        == []
    )


def test_failed_batch_is_not_visible_and_is_overwritten_on_retry(store):
    write_prices(store, ("a", 1.0, False))
    with pytest.raises(RuntimeError), store.next_batch() as batch:
        batch.write(PRICES, table(store.spark, PRICES.schema, [("lost", 9.0, False)]))
        raise RuntimeError
    assert collect_sorted_rows(store.read(PRICES)) == [("a", 1.0)]
    assert store.log(PRICES).count() == 1
    write_prices(store, ("b", 2.0, False))
    assert collect_sorted_rows(store.read(PRICES)) == [("a", 1.0), ("b", 2.0)]


def test_job_cannot_write_to_table_owned_by_another_job(store):
    write_prices(store, ("a", 1.0, False))
    with pytest.raises(ForeignOutputError):
        write_prices(Store(store.spark, store.root, "other"), ("b", 2.0, False))
    assert collect_sorted_rows(store.read(PRICES)) == [("a", 1.0)]


def test_compaction_preserves_updates_and_deletes_and_reduces_directory_count(
    store, monkeypatch
):
    monkeypatch.setattr(storage, "MERGE_SIZES", (4, 2, 1))
    changes = [
        ("a", 1.0, False),
        ("b", 2.0, False),
        ("a", 3.0, False),
        ("b", None, True),
    ]
    expected = {}
    for key, price, deleted in [
        *changes,
        ("c", 5.0, False),
        ("a", None, True),
        ("b", 7.0, False),
    ]:
        write_prices(store, (key, price, deleted))
        expected[key] = price
        assert dict(collect_sorted_rows(store.read(PRICES))) == {
            k: v for k, v in expected.items() if v
        }
    assert (
        len({path.rpartition("/")[0] for path in store.read(PRICES).inputFiles()}) == 3
    )
    assert store.log(PRICES).count() == store.batch_count() == 7


def test_small_published_files_are_compacted(store, monkeypatch):
    monkeypatch.setattr(publishing, "FILES_TO_JOIN", 3)
    names_table = Table("names", "id string", published=True)
    file_counts = []
    for name in "abcde":
        with store.next_batch() as batch:
            batch.write(names_table, table(store.spark, names_table.schema, [(name,)]))
        published_df = store.spark.read.parquet(f"{store.root}/names")
        file_counts.append(len(published_df.inputFiles()))
    assert file_counts == [1, 2, 3, 1, 2] and collect_sorted_rows(published_df) == [
        (name,) for name in "abcde"
    ]


def test_append_new_rows_deduplicates_across_days_and_compactions(store, monkeypatch):
    monkeypatch.setattr(storage, "MERGE_SIZES", (2, 1))
    for rows in ([("a", 0), (None, DAY)], [], [(None, DAY), ("a", DAY), ("a", DAY)]):
        with store.next_batch() as batch:
            timestamped_rows = [(key, timestamp_at(seconds)) for key, seconds in rows]
            appended_df = append_new_rows(
                batch, SIGHTINGS, table(store.spark, SIGHTINGS.schema, timestamped_rows)
            )
    assert collect_sorted_rows(appended_df) == [("a", micros_at(DAY))]
    assert store.read(SIGHTINGS).count() == 3


def test_window_backfill_is_idempotent(spark, store):
    existing_df = aggregate_window_activity(
        make_clean_events_df(spark, [make_event(0)])
    )
    recomputed_df = aggregate_window_activity(
        make_clean_events_df(spark, [make_event(30), make_event(31)])
    )
    upserts.seed_table(store, upserts.WINDOW_VERSIONS, existing_df)
    first_df = upserts.upsert_windows(store, recomputed_df)
    assert [(row[2], row[-1]) for row in collect_sorted_rows(first_df)] == [
        (1, "kept"),
        (2, "replaced"),
        (2, "inserted"),
    ]
    assert_same(
        upserts.upsert_windows(store, recomputed_df).drop("origin"),
        first_df.drop("origin"),
    )


def test_vertex_upsert_is_idempotent(spark, store):
    existing_rows = [("p1", "PRODUCT", None), ("u1", "USER", "u1"), ("u2", None, None)]
    upserts.seed_table(
        store, upserts.VERTEX_VERSIONS, table(spark, VERTEX_SCHEMA, existing_rows)
    )
    vertices_df = build_vertices(make_clean_events_df(spark, [make_event()]))
    first_df = upserts.upsert_vertices(store, vertices_df)
    assert [row[-1] for row in collect_sorted_rows(first_df)] == [
        "updated",
        "inserted",
        "unchanged",
        "kept",
    ]
    second_df = upserts.upsert_vertices(store, vertices_df)
    assert [row[-1] for row in collect_sorted_rows(second_df)] == ["unchanged"] * 3 + [
        "kept"
    ]
    assert_same(second_df.drop("outcome"), first_df.drop("outcome"))


def test_edge_merge_is_idempotent(spark, store):
    existing_df = table(spark, EDGE_SCHEMA, [("u1", "p1", "AIME"), ("u1", "p1", None)])
    upserts.seed_table(store, upserts.DISTINCT_EDGES, existing_df)
    edges_df = build_edges(make_clean_events_df(spark, [make_event()]))
    outcomes = [
        [row[3] for row in collect_sorted_rows(upserts.merge_edges(store, edges_df))]
        for _ in range(2)
    ]
    assert outcomes == [["inserted", "matched", "kept"], ["matched", "matched", "kept"]]


def test_archive_delivery_is_idempotent(spark, tmp_path):
    deliveries = {
        1: [make_event(0), make_event(0)],
        2: [make_event(5), make_event(DAY)],
    }
    for delivery_id in (1, 2, 2, 1):
        events_df = make_clean_events_df(spark, deliveries[delivery_id])
        archive_delivery(
            events_df.withColumn("landed_at", events_df.timestamp_ts),
            str(tmp_path),
            delivery_id,
        )
    daily_counts_df = describe_archive(read_archive(spark, str(tmp_path))).select(
        "event_day", "nb_events"
    )
    assert collect_sorted_rows(daily_counts_df) == [
        (timestamp_at(0).date(), 3),
        (timestamp_at(DAY).date(), 1),
    ]
