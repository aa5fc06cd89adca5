"""Check jobs on small synthetic inputs against hand-computed results, covering ties, nulls and boundary values."""

import json
import math
from datetime import date

import pytest

from brocante.functions.times import DAY, HOUR
from brocante.plans.registry import get_all_jobs
from brocante.schema import EVENT_COLUMNS
from brocante.sources.tables import TABLE_SCHEMAS
from tests.builders import make_event, micros_at, timestamp_at, table
from tests.compare import collect_sorted_rows

FIRST, SECOND, THIRD = (date(2026, 3, day) for day in (2, 3, 4))
# Seconds from the base timestamp in tests.builders to the next midnight.
MIDNIGHT = 14 * HOUR
SCHEMAS = TABLE_SCHEMAS | {
    "events": "ts timestamp, user_id bigint, event_type string, value double, props string",
    "customer": "c_custkey bigint, c_nationkey int",
    "nation": "n_nationkey int, n_name string",
    "part": "p_partkey bigint, p_type string",
    "lineitem": "l_partkey bigint, l_suppkey bigint",
}


@pytest.fixture
def run(spark, tmp_path):
    """Provide a function that runs a job on events and named input tables and returns the sorted result rows.

    An event's optional ``landed`` field is its arrival time in seconds from the base timestamp.
    """

    def run_job(job_name, events=(), /, **tables):
        if events:
            tables["interactions"] = [
                (timestamp_at(e.get("landed", 0)), *map(e.get, EVENT_COLUMNS))
                for e in events
            ]
        for name, rows in tables.items():
            table(spark, SCHEMAS[name], rows).write.parquet(
                f"{tmp_path}/{job_name}/{name}.parquet"
            )
        return collect_sorted_rows(
            get_all_jobs()[job_name](spark, f"{tmp_path}/{job_name}")
        )

    return run_job


def test_catalog_conflicts(run):
    conflicts = {"product_cat": "maison", "seller_id": "s2"}
    events = [
        make_event(0),
        make_event(1, product_cat=None),
        make_event(2, **conflicts),
        make_event(5, **conflicts),
        make_event(7, product_id="p9"),
    ]
    assert run("catalog_conflicts", events, listings=[("p1", "Maison", "s1")]) == [
        ("p1", "category", "maison", "Maison", 2, micros_at(2), micros_at(5)),
        ("p1", "seller", "s2", "s1", 2, micros_at(2), micros_at(5)),
        ("p9", "unlisted", "", "", 1, micros_at(7), micros_at(7)),
    ]


def test_price_band_violations(run):
    events = [
        make_event(0, "ACHAT", price=price)
        for price in (4.5, 5.0, 20.0, 21.0, None, math.inf)
    ]
    events += [
        make_event(price=99.0),
        make_event(0, "ACHAT", product_cat=None, user_id=None),
    ]
    assert run(
        "price_band_violations", events, price_bands=[("Maison", 5.0, 20.0)]
    ) == [
        ("Maison", True, 7, 2, 1, 2, 25.5),
        (None, False, 1, 0, 0, 0, 0.0),
    ]


def test_idle_listings(run):
    cutoff = MIDNIGHT + 9 * DAY
    events = [
        make_event(cutoff - 1, "ACHAT", user_id=None),
        make_event(0),
        make_event(cutoff, product_id="p2"),
    ]
    listings = [("p1", "Maison", "s1"), ("p2", "Mode", "s1"), ("p3", None, None)]
    assert run("idle_listings", events, listings=listings) == [
        ("p1", "Maison", "s1", 2, micros_at(cutoff - 1), True),
        ("p3", None, None, 0, None, False),
    ]


def test_category_top_products(run):
    events = [
        make_event(0, "ACHAT", product_id=product_id) for product_id in "abcdefghijkl"
    ]
    events += [
        make_event(product_id="l"),
        make_event(product_id="unsold"),
        make_event(MIDNIGHT, "ACHAT", price=None),
    ]
    result = run(
        "category_top_products",
        events,
        listings=[("p1", "Mode", "s1"), ("a", None, "s1")],
    )
    assert "".join(row[3] for row in sorted(result[:10])) == "labcdefghi"
    assert (result[0], result[10:]) == (
        (FIRST, None, 1, "l", 2, 1, 10.0),
        [(SECOND, "Mode", 1, "p1", 1, 1, 0.0)],
    )


def test_seller_scorecard_and_buyer_links(run):
    events = [
        make_event(0, "ACHAT"),
        make_event(0, "ACHAT", product_id="p2"),
        make_event(0, "ACHAT", user_id="u2", price=None),
    ]
    events += [make_event(0, "ACHAT", user_id="u3", seller_id="s2")] * 3 + [
        make_event(0, "VOUT", user_id="u2", seller_id="s3")
    ]
    assert run("seller_scorecard", events) == [
        ("s1", 2, 2, 2, 0, 0, 3, 20.0, 1),
        ("s2", 1, 1, 1, 0, 0, 3, 30.0, 1),
        ("s3", 1, 1, 0, 0, 1, 0, 0.0, 3),
    ]
    assert run("buyer_seller_links", events) == [
        ("u1", "s1", 2, 2, 20.0, 2 / 3, True),
        ("u2", "s1", 1, 1, 0.0, 1 / 3, False),
        ("u3", "s2", 3, 1, 30.0, 1.0, True),
    ]


def test_purchase_funnel(run):
    step_times_by_user = {
        "instant": (0, 0, 0),
        "slow": (0, 5, 31),
        "bought_early": (0, 9, 8),
        "wanted_early": (5, 4, 9),
    }
    actions = ("AIME", "VOUT", "ACHAT")
    events = [
        make_event(*step, user_id=user)
        for user, times in step_times_by_user.items()
        for step in zip(times, actions)
    ]
    events += [
        make_event(product_id="p9"),
        make_event(0, "ACHAT", user_id="never_liked"),
    ]
    assert run("purchase_funnel", events, listings=[("p1", "Mode", "s1")]) == [
        ("Mode", 4, 3, 2, 0.5, 15.5),
        (None, 1, 0, 0, 0.0, None),
    ]


def test_user_retention_cohorts(run):
    events = [
        make_event(0),
        make_event(MIDNIGHT - 1, user_id="u2"),
        make_event(MIDNIGHT, user_id="u3"),
    ]
    assert run(
        "user_retention_cohorts", events + [make_event(2 * DAY, "ACHAT")] * 2
    ) == [
        (FIRST, 0, 2, 2, 0, 1.0),
        (FIRST, 2, 2, 1, 1, 0.5),
        (SECOND, 0, 1, 1, 0, 1.0),
    ]


def test_window_activity_spikes(run):
    events = (
        [make_event(0)] * 200
        + [make_event(100)] * 10
        + [make_event(200)] * 10
        + [make_event(DAY, "ACHAT")] * 9
    )
    assert [(row[0], *row[2:]) for row in run("window_activity_spikes", events)] == [
        (micros_at(-30), 200, 0, 0),
        (micros_at(0), 200, 0, 0),
        (micros_at(60), 10, 0, 200),
        (micros_at(90), 10, 0, 200),
    ]


def test_watermark_delay_losses(run):
    events = [
        make_event(180),
        make_event(-DAY),
        make_event(0, "ACHAT", landed=1),
        make_event(30, "ACHAT", price=None, landed=1),
    ]
    assert sorted(run("watermark_delay_losses", events)) == [
        (0, 4, 2, 0, 10.0),
        (30, 4, 2, 0, 10.0),
        (120, 4, 1, 1, 10.0),
        *[(delay, 4, 0, 0, 0.0) for delay in (600, 3600, 86400)],
    ]


def test_window_kpi_reconciliation(run):
    events = [
        make_event(action=None, timestamp="soon"),
        make_event(action="achat", user_id=None),
    ]
    events += [
        make_event(0, "ACHAT", seller_id=None),
        make_event(0, "ACHAT", user_id="", landed=MIDNIGHT),
    ]
    assert run("window_kpi_reconciliation", events) == [
        (FIRST, 3, 1, 1, 1, 0, 10.0, 0.0),
        (SECOND, 1, 0, 0, 0, 1, 0.0, 10.0),
    ]


def test_kpis_by_city_category(run):
    assert run(
        "kpis_by_city_category",
        [
            make_event(),
            make_event(0, "ACHAT", user_city=None, price=None, product_id="p2"),
        ],
    ) == [
        ("all", None, None, 2, 1, 0.0, 1, 2, 1),
        ("category", None, "Maison", 2, 1, 0.0, 1, 2, 1),
        ("city", "Lyon", None, 1, 0, 0.0, 1, 1, 1),
        ("city", None, None, 1, 1, None, 1, 1, 1),
        ("city_category", "Lyon", "Maison", 1, 0, 0.0, 1, 1, 1),
        ("city_category", None, "Maison", 1, 1, None, 1, 1, 1),
    ]


def test_kpis_from_batch_log(run):
    kpis = [
        (1, 2, 1, 5.0, 9, 9, 9),
        (3, 0, None, None, 0, 0, 0),
        (4, 1, 0, 0.0, 9, 9, 9),
    ]
    vertices = [
        (1, "a", "USER"),
        (2, "unfinished", "USER"),
        (4, "a", "USER"),
        (4, "a", "SELLER"),
        (4, "b", "user"),
    ]
    assert run(
        "kpis_from_batch_log",
        stored_kpis=kpis,
        stored_vertices=[(*vertex, None) for vertex in vertices],
    ) == [
        (1, 2, 1, 5.0, 1, 0, 0),
        (3, 2, 1, 5.0, 1, 0, 0),
        (4, 3, 1, 5.0, 1, 0, 1),
    ]


def test_feed_file_audit(run):
    early_line = json.dumps(make_event(0))
    late_line = json.dumps(make_event(9, user_id=None))
    lines_by_file = {
        "b": [early_line, "{", late_line],
        "c": [early_line, "", "{", late_line],
        "a": [late_line, "{", early_line],
    }
    lines_by_file |= {"d": ["{}"], "_e": [early_line]}
    feed_lines = [
        (name, line_no, timestamp_at(0), line)
        for name, lines in lines_by_file.items()
        for line_no, line in enumerate(lines)
    ]
    expected_stats = (3, 1, 2, micros_at(0), micros_at(9))
    assert run("feed_file_audit", feed_lines=feed_lines) == [
        ("a", *expected_stats, None),
        ("b", *expected_stats, None),
        ("c", *expected_stats, "b"),
        ("d", 1, 0, 0, None, None, None),
    ]


def test_events_from_clickstream(run, eager_salting):
    clicks = [(timestamp_at(0), 7, "purchase", 2.5, '{"k": 3}')] * 20 + [
        (None, None, "signup", None, "{'k': 3}")
    ] * 20
    lookups = {
        "customer": [(7, 1)],
        "nation": [(1, "PERU")],
        "part": [(3, "TIN")],
        "lineitem": [(3, 12), (3, 4)],
    }
    assert run("events_from_clickstream", events=clicks, **lookups) == [
        *[
            (
                "2026-03-02T10:00:00Z",
                "usr_0007",
                "PERU",
                "prod_00003",
                "TIN",
                "sel_0004",
                "ACHAT",
                2.5,
            )
        ]
        * 20,
        *[(None, None, None, None, None, None, "SIGNUP", None)] * 20,
    ]


def test_snapshot_consistency_audit(run):
    kpis = [(2, 0, None, None, 0, 0, 0)] + [
        (batch_id, 1, 0, 0.0, 1, 1, 0) for batch_id in (3, 4, 5, 6)
    ]
    vertices = [
        (batch_id, vertex_id, None, None)
        for batch_id in (1, 4, 5, 6)
        for vertex_id in "aab"
    ]
    edges = [
        (3, "a", "b", None),
        (5, "a", "c", None),
        (6, "a", "b", None),
        (6, "a", "b", None),
        (6, "a", "b", "AIME"),
    ]
    assert run(
        "snapshot_consistency_audit",
        stored_kpis=kpis,
        stored_vertices=vertices,
        stored_edges=edges,
    ) == [
        (1, 2, 0, 0, None, "no_kpis"),
        (2, 0, 0, 0, 0, "empty"),
        (3, 0, 1, 1, 2, "no_vertices"),
        (4, 2, 0, 0, 2, "no_edges"),
        (5, 2, 1, 1, 2, "mismatch"),
        (6, 2, 2, 0, 2, "ok"),
    ]


def test_dangling_edges_and_preview(run):
    edges = [
        (1, "a", "A", None),
        (1, "a", "A", None),
        (3, "a", "A", None),
        (3, "a", "A", "AIME"),
    ]
    edges += [
        (2, "x", "a", "AIME"),
        (2, "x", "y", "AIME"),
        *[(0, "a", "a", "VOUT")] * 6,
    ]
    graph_tables = {"stored_edges": edges, "stored_vertices": [(9, "a", None, None)]}
    assert run("graph_dangling_edges", **graph_tables) == [
        ("a", "A", "AIME", "dst", 1, 3),
        ("a", "A", None, "dst", 2, 3),
        ("x", "a", "AIME", "src", 1, 2),
        ("x", "y", "AIME", "both", 1, 2),
    ]
    preview = sorted(run("dashboard_graph_preview", **graph_tables))
    assert preview[:2] + preview[9:] == [
        ("edges", 1, 12, "src,dst,relationship", "a", "A", "AIME"),
        ("edges", 2, 12, "src,dst,relationship", "a", "A", None),
        ("edges", 10, 12, "src,dst,relationship", "a", "a", "VOUT"),
        ("vertices", 1, 1, "id,type,label", "a", None, None),
    ]


def test_window_log_compact(run):
    old_row = (2, timestamp_at(0), timestamp_at(60), 9, 9, 0, 0, 5.0)
    new_row = (7, timestamp_at(0), timestamp_at(60), 1, 0, 0, 1, None)
    result = run("window_log_compact", stored_windows=[new_row, old_row, new_row])
    assert result == [(micros_at(0), micros_at(60), 1, 0, 0, 1, None, 7, 2)]


def test_collapsed_edges_and_degrees(run):
    events = [
        make_event(0, "ACHAT"),
        make_event(1),
        make_event(2),
        make_event(3, user_id="p1"),
    ]
    assert run("graph_edges_collapsed", events) == [
        ("p1", "p1", "AIME", 1, 1, micros_at(3), micros_at(3)),
        ("s1", "p1", "PROPOSE", 1, 4, micros_at(0), micros_at(3)),
        ("u1", "p1", "ACHAT", 2, 3, micros_at(0), micros_at(2)),
    ]
    assert run("graph_vertex_degrees", events) == [
        ("p1", "USER", 1, 4, 1, 2),
        ("s1", "SELLER", 1, 0, 0, 1),
        ("u1", "USER", 2, 0, 0, 1),
    ]


def test_daily_growth_and_churn(run):
    events = [
        make_event(MIDNIGHT - 1),
        make_event(MIDNIGHT, "VOUT"),
        make_event(MIDNIGHT, "VOUT", user_id="s1"),
    ]
    growth = run("graph_growth_daily", events)
    assert len(growth) == 14 and {
        row[1]: row[2:] for row in growth if row[0] == SECOND
    } == {
        **dict.fromkeys(["PRODUCT", "SELLER", "AIME", "PROPOSE"], (0, 1)),
        **{"USER": (1, 2), "VOUT": (2, 2), "ACHAT": (0, 0)},
    }
    assert run("graph_daily_churn", events) == [
        (FIRST, "AIME", 1, 0, 0),
        (FIRST, "PROPOSE", 1, 0, 0),
        (SECOND, "AIME", 0, 0, 1),
        (SECOND, "PROPOSE", 0, 1, 0),
        (SECOND, "VOUT", 2, 0, 0),
        (THIRD, "PROPOSE", 0, 0, 1),
        (THIRD, "VOUT", 0, 0, 2),
    ]


def test_seller_neighborhood(run):
    events = [
        make_event(),
        make_event(product_id="p2", seller_id="s2"),
        make_event(user_id="u2", product_id="p2", seller_id="s2"),
    ]
    assert run("graph_seller_neighborhood", events) == [
        ("s1", "p1", "PROPOSE", 0, 1),
        ("u1", "p1", "AIME", 2, 1),
        ("u1", "p2", "AIME", 2, 3),
    ]


def test_category_affinity(run):
    events = [
        make_event(product_cat="Camping"),
        make_event(user_id="x", product_id="x", seller_id="x", product_cat="camping"),
    ]
    # The seed vertex's score follows the recurrence s = 1 - 0.85 * s from s = 1; its two neighbors split the remainder.
    seed_score = (1 + 0.85**21) / 1.85
    neighbor_score = pytest.approx((1 - seed_score) / 2)
    assert run("graph_category_affinity", events) == [
        ("p1", True, pytest.approx(seed_score)),
        ("s1", False, neighbor_score),
        ("u1", False, neighbor_score),
        ("x", False, 0.0),
    ]


def test_hubs_and_authorities(run):
    events = [
        make_event(0, "ACHAT"),
        make_event(0, "ACHAT", seller_id="u1"),
        *[make_event(0, "ACHAT", user_id="u2")] * 2,
    ]
    # The HITS scores on this bipartite path graph are ratios of Fibonacci numbers.
    high_score = pytest.approx((5**0.5 - 1) / 2)
    low_score = pytest.approx((3 - 5**0.5) / 2)
    assert run("graph_hubs_authorities", [*events, make_event(user_id="u3")]) == [
        ("BUYER", "u1", high_score),
        ("BUYER", "u2", low_score),
        ("SELLER", "s1", high_score),
        ("SELLER", "u1", low_score),
    ]
