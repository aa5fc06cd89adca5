"""Builders for synthetic test data: small DataFrames, events and feed files."""

from __future__ import annotations

import json
from collections.abc import Iterable
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from brocante.operators.events import clean_events
from brocante.schema import EVENT_COLUMNS, EVENT_SCHEMA, parse_column_types

START = datetime(2026, 3, 2, 10, tzinfo=timezone.utc)


def timestamp_at(seconds: int) -> datetime:
    """Return the timestamp ``seconds`` after `START`."""
    return START + timedelta(seconds=seconds)


def micros_at(seconds: int) -> int:
    """Return `timestamp_at` in epoch microseconds, matching the output of `collect_sorted_rows`."""
    return int(timestamp_at(seconds).timestamp()) * 1_000_000


def make_event(
    seconds: int = 0, action: str | None = "AIME", **overrides: object
) -> dict:
    """Build a clean event ``seconds`` after `START`, then apply any field ``overrides``."""
    return {
        "timestamp": timestamp_at(seconds).strftime("%Y-%m-%dT%H:%M:%SZ"),
        "user_id": "u1",
        "user_city": "Lyon",
        "product_id": "p1",
        "product_cat": "Maison",
        "seller_id": "s1",
        "action_type": action,
        "price": 10.0,
        **overrides,
    }


def table(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a small DataFrame, using Arrow to avoid starting a Python worker."""
    rows = list(rows)
    columns = {
        name: [row[i] for row in rows]
        for i, name in enumerate(parse_column_types(schema))
    }
    return spark.createDataFrame(pa.table(columns), schema)


def make_raw_events_df(spark: SparkSession, events: Iterable[dict]) -> DataFrame:
    return table(
        spark, EVENT_SCHEMA, [[e[name] for name in EVENT_COLUMNS] for e in events]
    )


def make_clean_events_df(spark: SparkSession, events: Iterable[dict]) -> DataFrame:
    return clean_events(make_raw_events_df(spark, events))


def write_feed_file(folder: Path, *lines: dict | str, name: str | None = None) -> None:
    """Atomically write a JSON Lines file to a feed folder."""
    folder.mkdir(parents=True, exist_ok=True)
    name = name or f"events_{len(list(folder.iterdir())):04d}.json"
    temp_path = folder / f".{name}.tmp"
    serialized_lines = [
        line if isinstance(line, str) else json.dumps(line) for line in lines
    ]
    temp_path.write_text("\n".join(serialized_lines) + "\n", encoding="utf-8")
    temp_path.rename(folder / name)
