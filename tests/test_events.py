"""Tests for event-time parsing, event validation and cleaning, and the four core tables."""

import pytest
from pyspark.sql import functions as F

from brocante.functions.times import SlidingWindow, parse_event_time
from brocante.operators.events import clean_events, valid_events
from brocante.operators.graph_tables import build_edges, build_vertices
from brocante.operators.kpis import compute_kpis, kpis_per_window
from brocante.operators.windows import aggregate_window_activity
from tests.builders import (
    make_clean_events_df,
    make_event,
    micros_at,
    make_raw_events_df,
    table,
)
from tests.compare import collect_sorted_rows


def test_parses_only_feed_timestamp_format(spark):
    expected = {
        "2026-03-02T10:00:00Z": micros_at(0),
        "2026-03-02T12:00:00+02": micros_at(0),
        "2026-03-02T06:30:00-0330": micros_at(0),
        "2026-03-02T12:00:00+02:00": None,
        "2026-03-02T10:00:00": None,
        "2026-03-02T10:00:00.123Z": None,
        "2026-03-02 10:00:00Z": None,
        "2026-03-02T9:00:00Z": None,
        "2026-02-30T10:00:00Z": None,
        "2026-13-02T10:00:00Z": None,
        "2026-03-02T24:00:00Z": None,
        "2026-03-02T10:60:00Z": None,
        "2026-03-02T10:00:60Z": None,
        "2026-03-02T10:00:00+19": None,
        "2026-03-02T10:00:00+1801": None,
        "2026-03-02T10:00:00+0160": None,
        "2026-03-02T10:00:00Z\n": None,
        " 2026-03-02T10:00:00Z": None,
        "": None,
        None: None,
    }
    input_df = table(spark, "text string", [(text,) for text in expected])
    assert (
        dict(
            collect_sorted_rows(
                input_df.select("text", parse_event_time(F.col("text")))
            )
        )
        == expected
    )


def test_event_with_null_id_is_valid_but_not_clean(spark):
    invalid_action_events = [
        make_event(action=action) for action in ("VIEW", "aime", " AIME", "", None)
    ]
    events_df = make_raw_events_df(
        spark,
        [make_event(user_id=""), make_event(seller_id=None), *invalid_action_events],
    )
    assert valid_events(events_df).count() == 2
    assert collect_sorted_rows(clean_events(events_df).select("user_id")) == [("",)]


def test_event_falls_in_two_half_open_windows(spark):
    events_df = make_clean_events_df(
        spark,
        [make_event(29), make_event(30, "ACHAT"), make_event(90, "ACHAT", price=None)],
    )
    assert collect_sorted_rows(
        aggregate_window_activity(events_df).drop("window_end")
    ) == [
        (micros_at(-30), 1, 1, 0, 0, 0.0),
        (micros_at(0), 2, 1, 0, 1, 10.0),
        (micros_at(30), 1, 0, 0, 1, 10.0),
        (micros_at(60), 1, 0, 0, 1, None),
        (micros_at(90), 1, 0, 0, 1, None),
    ]


def test_window_kpis_allow_duration_not_divisible_by_slide(spark):
    seconds = range(0, 200, 7)
    events_df = make_clean_events_df(
        spark, [make_event(second, user_id=f"u{second % 3}") for second in seconds]
    )
    result_df = kpis_per_window(events_df, SlidingWindow(50, 20)).select(
        "window_start", "total_events"
    )
    expected = {
        start: sum(start <= s < start + 50 for s in seconds)
        for start in range(-40, 200, 20)
    }
    assert dict(collect_sorted_rows(result_df)) == {
        micros_at(start): count for start, count in expected.items()
    }


@pytest.mark.parametrize("slide", [0, 61])
def test_sliding_window_rejects_out_of_range_slide(slide):
    with pytest.raises(ValueError):
        SlidingWindow(60, slide)


def test_vertex_uses_highest_priority_type_and_min_label(spark):
    events = [
        make_event(product_cat="Sports"),
        make_event(product_cat="Jardin", seller_id="u1"),
        make_event(product_id="s1", product_cat=None),
    ]
    assert collect_sorted_rows(build_vertices(make_clean_events_df(spark, events))) == [
        ("p1", "PRODUCT", "p1 - Jardin"),
        ("s1", "PRODUCT", "s1"),
        ("u1", "USER", "u1"),
    ]


def test_deduplicates_edges_by_endpoints_and_relationship(spark):
    events_df = make_clean_events_df(
        spark, [make_event(0), make_event(1), make_event(2, "ACHAT")]
    )
    assert collect_sorted_rows(build_edges(events_df)) == [
        ("s1", "p1", "PROPOSE"),
        ("u1", "p1", "ACHAT"),
        ("u1", "p1", "AIME"),
    ]


def test_compute_kpis_returns_one_row_for_empty_input(spark):
    assert collect_sorted_rows(compute_kpis(make_clean_events_df(spark, []))) == [
        (0, None, None, 0, 0, 0)
    ]
