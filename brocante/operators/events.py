"""Event validation and filtering.

A *valid* event has a parseable timestamp and a known action; activity windows count these. A *clean*
event also has non-null user, product and seller ids; the graph and the KPIs require all three.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from brocante.functions.columns import evaluate_once, explode_rows
from brocante.functions.times import parse_event_time
from brocante.schema import ACTIONS, EVENT_COLUMNS, ROLE_FIELDS

CANONICAL_COLUMNS = ("timestamp", "timestamp_ts", *EVENT_COLUMNS[1:])

BAD_TIMESTAMP = "bad_timestamp"
UNKNOWN_ACTION = "unknown_action"
MISSING_ID_REASONS = {
    field: f"missing_{role.lower()}" for role, field in ROLE_FIELDS.items()
}


def with_event_time(events: DataFrame) -> DataFrame:
    """Add ``timestamp_ts``, the parsed event time, which is null if ``timestamp`` cannot be parsed."""
    return events.withColumn(
        "timestamp_ts", evaluate_once(parse_event_time(F.col("timestamp")))
    )


def valid_events(events: DataFrame) -> DataFrame:
    """Filter a batch or streaming DataFrame to valid events and add ``timestamp_ts``."""
    known_action_events = events.filter(F.col("action_type").isin(*ACTIONS))
    return with_event_time(known_action_events).filter(
        F.col("timestamp_ts").isNotNull()
    )


def filter_non_null_ids(events: DataFrame) -> DataFrame:
    """Keep events with non-null user, product and seller ids. Empty strings are accepted as ids."""
    return events.filter(
        " AND ".join(f"{field} IS NOT NULL" for field in ROLE_FIELDS.values())
    )


def clean_events(events: DataFrame) -> DataFrame:
    """Filter a batch or streaming DataFrame to clean events and add ``timestamp_ts``."""
    return valid_events(filter_non_null_ids(events))


def defect() -> Column:
    """Return the first validation failure for a row from `with_event_time`, or null if the row is clean."""
    return F.coalesce(
        F.when(F.col("timestamp_ts").isNull(), BAD_TIMESTAMP),
        F.when(F.col("action_type").isin(*ACTIONS), None).otherwise(UNKNOWN_ACTION),
        *[
            F.when(F.col(field).isNull(), reason)
            for field, reason in MISSING_ID_REASONS.items()
        ],
    )


def explode_roles() -> Column:
    """Explode each event into three (``type``, ``id``) rows: user, product and seller."""
    return explode_rows(
        *[{"type": role, "id": F.col(field)} for role, field in ROLE_FIELDS.items()]
    )
