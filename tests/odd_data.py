"""Build a dataset with edge-case rows. All added rows, including corrupt ones, are synthetic."""

from __future__ import annotations

import json
import math
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from brocante.functions.times import DAY, HOUR, MINUTE
from brocante.schema import ACTIONS, EVENT_COLUMNS
from tests.builders import make_event, timestamp_at

UNCHANGED_TABLES = (
    "price_bands",
    "stored_kpis",
    "customer",
    "nation",
    "part",
    "lineitem",
)


def write_edge_case_dataset(source_dir: str, output_dir: Path) -> str:
    """Copy tables from ``source_dir`` to ``output_dir``, appending edge-case rows to most."""
    extra_rows_by_table = {
        "interactions": _make_interactions(),
        "feed_lines": _make_feed_lines(),
        "listings": [
            {"product_id": "p1"},
            {"product_id": "", "product_cat": "", "seller_id": ""},
        ],
        "stored_vertices": _make_stored_vertices(),
        "stored_edges": _make_stored_edges(),
        "stored_windows": _make_stored_windows(),
        "events": _make_clicks(),
        **{name: [] for name in UNCHANGED_TABLES},
    }
    for name, rows in extra_rows_by_table.items():
        source_table = pq.read_table(f"{source_dir}/{name}.parquet")
        extra_table = pa.Table.from_pylist(rows, source_table.schema)
        pq.write_table(
            pa.concat_tables([source_table, extra_table]),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def _make_landed_event(
    seconds: int, action: str = "AIME", delay: int = 0, **fields: object
) -> dict:
    return {
        "landed_at": timestamp_at(seconds + delay),
        **make_event(seconds, action, **fields),
    }


def _make_interactions() -> list[dict]:
    rng = random.Random(7)
    null_field_events = [
        _make_landed_event(60, "ACHAT", **{name: None}) for name in EVENT_COLUMNS
    ]
    price_edge_cases = [
        _make_landed_event(DAY + n, action, price=price, product_id="priced")
        for n, (action, price) in enumerate(
            [("ACHAT", -1.0), ("ACHAT", 0.0), ("AIME", math.nan), ("VOUT", math.inf)]
        )
    ]
    id_edge_cases = [
        _make_landed_event(
            90, "ACHAT", user_id="alone", product_id="alone", seller_id="alone"
        ),
        _make_landed_event(91, user_id="p1", product_id="u1", seller_id="u1"),
        _make_landed_event(
            92, "ACHAT", user_id="", product_id="", seller_id="s1", product_cat=""
        ),
        _make_landed_event(93, user_id="\U0001f600", product_id="￮", seller_id=" s1"),
    ]
    late_arrival_cases = [
        _make_landed_event(0, user_id="bridged"),
        _make_landed_event(HOUR, user_id="bridged"),
        _make_landed_event(30 * MINUTE, delay=8 * DAY, user_id="bridged"),
        _make_landed_event(0, "VOUT", delay=12 * DAY, user_id="slow"),
        _make_landed_event(DAY, "ACHAT", user_id="slow"),
        _make_landed_event(DAY + 1, "ACHAT", user_id="slow"),
        _make_landed_event(5, "VOUT", user_id="withdrawn"),
        _make_landed_event(9, "ACHAT", delay=11 * DAY, user_id="withdrawn"),
        _make_landed_event(
            -60 * 365 * DAY - 7, "ACHAT", delay=60 * 365 * DAY, price=None
        ),
    ]
    epoch_events = [
        _make_landed_event(0, timestamp=text)
        for text in (
            "1969-12-31T23:59:10Z",
            "1969-12-31T23:59:59Z",
            "1970-01-01T00:00:00Z",
        )
    ]
    duplicates = [
        _make_landed_event(3 * DAY, "ACHAT", delay=n * HOUR, user_id="echo")
        for n in range(200)
    ]
    skewed_events = [
        _make_landed_event(
            rng.randrange(13 * DAY),
            rng.choice(ACTIONS),
            delay=rng.choice([0, 0, 0, 90, 4 * DAY]),
            user_id=rng.choice(["busy", f"usr_{rng.randrange(100):04d}"]),
            product_id=rng.choice(["wanted", f"prod_{rng.randrange(150):05d}"]),
        )
        for _ in range(2000)
    ]
    return (
        2 * (null_field_events + price_edge_cases)
        + id_edge_cases
        + late_arrival_cases
        + epoch_events
        + duplicates
        + skewed_events
    )


def _make_feed_lines() -> list[dict]:
    offset_seconds = 14 * DAY - 9 * HOUR
    lines = [
        json.dumps(make_event(offset_seconds, "ACHAT", price="12")),
        json.dumps(make_event(offset_seconds, "ACHAT", price=7, user_id=42)),
        json.dumps(
            make_event(offset_seconds, user_city='"Sète"\t\\', extra={"deep": [1, 2]})
        ),
        json.dumps(make_event(offset_seconds, seller_id=None)),
        json.dumps(make_event(offset_seconds, "ACHAT", price="NaN")),
        json.dumps(make_event(offset_seconds), indent=1),
        json.dumps(make_event(offset_seconds))[:-1],
        "\ufeff" + json.dumps(make_event(offset_seconds)),
        "{}",
        "null",
        "17",
        " \t",
        "not json",
    ]
    lines_by_file = {
        "odd_a.json": lines,
        "odd_b.json": ["", *lines],
        "odd_c.json": lines[::-1],
        "odd_blank.json": [""],
        "_odd.json": lines,
        ".odd.json.tmp": lines,
    }
    return [
        {
            "file_name": name,
            "line_no": line_no,
            "landed_at": timestamp_at(offset_seconds),
            "line": line,
        }
        for name, file_lines in lines_by_file.items()
        for line_no, line in enumerate(file_lines, 1)
    ]


def _make_stored_vertices() -> list[dict]:
    rows = [
        ("x", None, None),
        ("y", "USER", None),
        ("y", "USER", "why"),
        ("y", None, "a"),
    ]
    return [dict(zip(("id", "type", "label"), row), batch_id=10**12) for row in rows]


def _make_stored_edges() -> list[dict]:
    rows = [
        ("x", "y", None),
        ("x", "y", "other"),
        ("y", "x", None),
        ("z", "x", "AIME"),
    ] * 2
    return [
        dict(zip(("src", "dst", "relationship"), row), batch_id=10**12) for row in rows
    ]


def _make_stored_windows() -> list[dict]:
    window = {
        "window_start": timestamp_at(20 * DAY),
        "window_end": timestamp_at(20 * DAY + MINUTE),
    }
    counts = dict.fromkeys(["nb_events", "nb_aime", "nb_vout", "nb_achat"], 1)
    return [
        {"batch_id": 1, **window, **counts, "nb_events": 9, "revenue": 5.0},
        {"batch_id": 2, **window, **counts, "revenue": None},
    ]


def _make_clicks() -> list[dict]:
    props = ['{"k": -3}', '{"k": 123456}', '{"k": "7"}', '{"k": 1.5}', "{}", "{", None]
    props += [
        "{'k': 5}",
        '{"k": 5} junk',
        '{"k": 5}{}',
        '{"k": 5}, {}',
        '[{"k": 5}]',
        ' {"k": 5} ',
    ]
    return [{"event_id": 0}] + [
        {"event_id": 0, "user_id": -5, "event_type": "View", "props": text}
        for text in props
    ]
