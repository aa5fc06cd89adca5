"""Inputs shared across jobs."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from brocante.operators.events import clean_events, valid_events
from brocante.sources.tables import read_table

# Delivery boundaries for replaying the interactions by arrival time.
DELIVERY_STARTS = tuple(
    datetime(2026, 3, day, tzinfo=timezone.utc) for day in (5, 9, 13)
)
# Delivery boundaries for replaying the captured feed.
FEED_DELIVERY_STARTS = tuple(
    datetime(2026, 3, 16, *hour_minute, tzinfo=timezone.utc)
    for hour_minute in ((1, 30), (3, 0), (4, 30))
)


def read_valid_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the recorded events that have a parseable timestamp and a known action type."""
    return valid_events(read_table(spark, data_dir, "interactions"))


def read_clean_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the valid recorded events that have user, product and seller IDs."""
    return clean_events(read_table(spark, data_dir, "interactions"))
