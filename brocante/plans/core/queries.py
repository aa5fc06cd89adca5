"""Batch jobs that run each pipeline stage over the recorded interactions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from brocante.functions.times import DAY, HOUR, SlidingWindow
from brocante.operators.events import CANONICAL_COLUMNS
from brocante.operators.graph_tables import build_edges, build_vertices
from brocante.operators.kpis import compute_kpis
from brocante.operators.windows import aggregate_window_activity
from brocante.plans.inputs import read_clean_interactions, read_valid_interactions


def events_valid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid events used for window aggregation, with parsed timestamps."""
    return read_valid_interactions(spark, data_dir).select(*CANONICAL_COLUMNS)


def events_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the clean events used for the graph and KPIs, with parsed timestamps."""
    return read_clean_interactions(spark, data_dir).select(*CANONICAL_COLUMNS)


def windows_by_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate activity in one-minute windows sliding every 30 seconds, including late events."""
    return aggregate_window_activity(read_valid_interactions(spark, data_dir))


def windows_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate activity in one-day windows sliding every 12 hours."""
    return aggregate_window_activity(
        read_valid_interactions(spark, data_dir), SlidingWindow(DAY, 12 * HOUR)
    )


def graph_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one vertex per distinct user, product and seller."""
    return build_vertices(read_clean_interactions(spark, data_dir))


def graph_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct directed edges for likes, intents, purchases and offers."""
    return build_edges(read_clean_interactions(spark, data_dir))


def kpis_overall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the six KPIs over the full event history as a single row."""
    return compute_kpis(read_clean_interactions(spark, data_dir))
