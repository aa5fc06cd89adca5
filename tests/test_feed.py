"""Tests for reading and writing the JSON Lines feed. The corrupt lines are synthetic."""

import json
import math

from brocante.operators.events import clean_events
from brocante.operators.feed_quality import quarantine, get_rejected_lines
from brocante.session import overrides
from brocante.sources.feed import read_feed, write_feed
from brocante.sources.replay import restore_feed
from brocante.sources.store import Store
from tests.builders import (
    make_clean_events_df,
    make_event,
    write_feed_file,
    timestamp_at,
    table,
)
from tests.compare import collect_sorted_rows


def test_hidden_files_and_blank_lines_are_ignored(spark, tmp_path):
    write_feed_file(tmp_path, make_event(), "", " \t")
    write_feed_file(tmp_path, make_event(user_id="draft"), name=".events.json.tmp")
    write_feed_file(tmp_path, make_event(user_id="draft"), name="_events.json")
    assert collect_sorted_rows(read_feed(spark, str(tmp_path)).select("user_id")) == [
        ("u1",)
    ]


def test_malformed_line_is_read_as_null_row(spark, tmp_path):
    valid_line = json.dumps(make_event())
    write_feed_file(
        tmp_path,
        valid_line[:-1],
        valid_line[:60],
        "{not json",
        "{'user_id': 'u1'}",
        "12",
        '"text"',
        "null",
    )
    feed_df = read_feed(spark, str(tmp_path))
    assert collect_sorted_rows(feed_df) == [(None,) * 8] * 7
    assert feed_df.count() == 7


def test_invalid_bytes_and_deep_nesting_do_not_affect_next_line(spark, tmp_path):
    lines = [
        b'{"user_id": "\xff\xfe',
        b"\x00\x00\x00{",
        b'{"a":' * 50_000,
        b"9" * 50_000,
    ]
    (tmp_path / "events.json").write_bytes(
        b"\n".join([*lines, json.dumps(make_event()).encode()])
    )
    assert collect_sorted_rows(read_feed(spark, str(tmp_path)).select("user_id")) == [
        ("u1",),
        *[(None,)] * 4,
    ]


def test_type_mismatch_does_not_affect_other_fields(spark, tmp_path):
    write_feed_file(
        tmp_path,
        make_event(price="12.5"),
        make_event(user_id=42, price=3),
        {"User_Id": "x", "price": True},
    )
    actual = collect_sorted_rows(
        read_feed(spark, str(tmp_path)).select("user_id", "product_id", "price")
    )
    assert actual == [("42", "p1", 3.0), ("u1", "p1", None), (None, None, None)]


def test_number_in_string_field_keeps_original_format(spark, tmp_path):
    write_feed_file(
        tmp_path,
        r'{"user_id": 1.50, "seller_id" :1e3 , "user_city": "\"user_id\": 2.0,", "price": 1.50}',
    )
    result_df = read_feed(spark, str(tmp_path)).select(
        "user_id", "seller_id", "user_city", "price"
    )
    assert collect_sorted_rows(result_df) == [("1.50", "1e3", '"user_id": 2.0,', 1.5)]


def test_each_line_is_either_clean_or_quarantined(spark, tmp_path):
    valid_line = json.dumps(make_event(0, "ACHAT"))
    lines = [
        f" {valid_line}\r",
        f"[{valid_line}, {valid_line}]",
        f"[{valid_line}]",
        "[]",
        f"{valid_line} junk",
    ]
    write_feed_file(tmp_path, *lines)
    rows = [("a", *line) for line in enumerate(lines)]
    captured_df = table(spark, "file_name string, line_no bigint, line string", rows)
    assert clean_events(read_feed(spark, str(tmp_path))).count() == 1
    assert collect_sorted_rows(
        get_rejected_lines(captured_df).select("line_no", "reason")
    ) == [(n, "malformed") for n in (1, 2, 3, 4)]


def test_restore_feed_preserves_all_lines_regardless_of_partition_count(
    spark, tmp_path
):
    rows = [
        (f"e{n}", line_no, timestamp_at(n), f"{n}.{line_no}")
        for n in range(6)
        for line_no in (2, 1)
    ]
    rows += [
        ("e0", 3, timestamp_at(0), " "),
        (".e.tmp", 1, timestamp_at(0), "half"),
        ("_e", 1, timestamp_at(5), "held"),
    ]
    captured_df = table(
        spark,
        "file_name string, line_no bigint, landed_at timestamp, line string",
        rows,
    )
    for partitions in ("1", "7"):
        with overrides(spark, {"spark.sql.shuffle.partitions": partitions}):
            restore_feed(captured_df, str(tmp_path / partitions), periods=3)
        paths = sorted(
            (tmp_path / partitions).glob("*.json"),
            key=lambda path: (path.stat().st_mtime, path.name),
        )
        assert [(path.name[0], path.read_text()) for path in paths] == [
            (".", "half\n"),
            ("e", "0.1\n0.2\n \n1.1\n1.2\n"),
            ("e", "2.1\n2.2\n3.1\n3.2\n"),
            ("_", "held\n"),
            ("e", "4.1\n4.2\n5.1\n5.2\n"),
        ]


def test_feed_round_trip_converts_to_utc_and_preserves_strings(spark, tmp_path):
    city = 'Sète "port"\t\\ \U0001f30a\n'
    events = [
        make_event(timestamp="2026-03-08T03:30:00+01", user_city=city, price=1.236),
        make_event(user_city="", product_cat=None, price=math.nan),
    ]
    write_feed(make_clean_events_df(spark, events), str(tmp_path))
    result_df = read_feed(spark, str(tmp_path)).select(
        "timestamp", "user_city", "product_cat", "price"
    )
    assert collect_sorted_rows(result_df) == [
        ("2026-03-02T10:00:00Z", "", None, None),
        ("2026-03-08T02:30:00Z", city, "Maison", 1.24),
    ]
    assert any(
        "Sète" in path.read_text(encoding="utf-8") for path in tmp_path.glob("*.json")
    )


def test_quarantine_does_not_duplicate_reprocessed_lines(spark, tmp_path):
    lines = [("a", 1, "{"), ("a", 2, json.dumps(make_event())), ("b", 1, "{")]
    new_lines = [("c", 1, json.dumps(make_event(user_id=None)))]
    schema = "file_name string, line_no bigint, line string"
    store = Store(spark, str(tmp_path), "quarantine")
    quarantine(store, table(spark, schema, lines))
    assert collect_sorted_rows(
        quarantine(store, table(spark, schema, lines + new_lines)).drop("line")
    ) == [
        ("a", 1, "malformed", False),
        ("b", 1, "malformed", False),
        ("c", 1, "missing_user", True),
    ]
