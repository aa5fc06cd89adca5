"""Shared event aggregations that keep metric definitions consistent across reports."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from brocante.schema import INTENT, LIKE, PURCHASE


def is_action(action: str) -> Column:
    """Check whether an event has the given action code."""
    return F.col("action_type") == action


def count_action(action: str) -> Column:
    """Count the events with the given action code."""
    return F.count_if(is_action(action))


def action_counts() -> list[Column]:
    """Count likes, intents and purchases as ``nb_aime``, ``nb_vout`` and ``nb_achat``."""
    return [
        count_action(LIKE).alias("nb_aime"),
        count_action(INTENT).alias("nb_vout"),
        count_action(PURCHASE).alias("nb_achat"),
    ]


def revenue() -> Column:
    """Sum purchase prices, returning null if every event is a purchase with a null price.

    Likes and intents also have a price, but do not count toward revenue.
    """
    return F.sum(F.when(is_action(PURCHASE), F.col("price")).otherwise(0.0))


def total_revenue() -> Column:
    """Sum non-null purchase prices, returning 0 if there are none."""
    return F.zeroifnull(revenue())


def activity_metrics() -> list[Column]:
    """Return the activity aggregates: total event count, counts by action, and revenue."""
    return [
        F.count("*").alias("nb_events"),
        *action_counts(),
        revenue().alias("revenue"),
    ]


def sum_columns(*names: str) -> list[Column]:
    """Sum each column, keeping its name, to roll up partial aggregates."""
    return [F.sum(name).alias(name) for name in names]


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(F.abs(value) < math.inf, value)
