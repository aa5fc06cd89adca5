"""Build small, display-ready tables from logs of any size."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brocante.functions.columns import ascending, explode_rows, position_in_order
from brocante.functions.display import (
    edge_style,
    format_kpi,
    node_style,
    finite_or_zero,
)
from brocante.operators.graph_tables import get_endpoint_ids
from brocante.operators.ordering import top_n_per_group, top_n_rows
from brocante.operators.versions import keep_latest_by_key, get_latest_vertices
from brocante.schema import (
    EDGE_COLUMNS,
    EDGE_SCHEMA,
    KPI_NAMES,
    KPI_SCHEMA,
    RELATIONSHIP_PRECEDENCE,
    VERTEX_COLUMNS,
    VERTEX_SCHEMA,
    WINDOW_COLUMNS,
    WINDOW_KEY,
    WINDOW_SCHEMA,
)
from brocante.sources.tables import conform_to_schema

MAX_EDGES = 100
MAX_WINDOWS = 20
PREVIEW_ROWS = 10


class MissingColumnsError(ValueError):
    """Raised when a table is missing columns required to display it."""


class GraphView(NamedTuple):
    """A subgraph with the color, size and hover text of each node and edge."""

    nodes: DataFrame
    edges: DataFrame


def require_columns(
    df: DataFrame, table_name: str, required_columns: Sequence[str]
) -> None:
    """Raise `MissingColumnsError` if any required column is missing."""
    missing = [name for name in required_columns if name not in df.columns]
    if missing:
        raise MissingColumnsError(f"the {table_name} table lacks {', '.join(missing)}")


def get_latest_edges(edge_log: DataFrame, limit: int = MAX_EDGES) -> DataFrame:
    """Return the first ``limit`` distinct rows of the log, latest batch first.

    These rows fall within the latest ``limit`` batches, so older batches are pruned at scan time.
    """
    latest_batches = (
        edge_log.select("batch_id").distinct().orderBy(F.desc("batch_id")).limit(limit)
    )
    (min_batch_id,) = latest_batches.agg(F.min("batch_id")).first()
    return (
        edge_log.filter(F.col("batch_id") >= min_batch_id)
        .select("batch_id", *EDGE_COLUMNS)
        .distinct()
        .orderBy(F.desc("batch_id"), *ascending(*EDGE_COLUMNS))
        .limit(limit)
    )


def build_graph_view(
    vertex_log: DataFrame, edge_log: DataFrame, max_edges: int = MAX_EDGES
) -> GraphView:
    """Build a styled subgraph from the latest edges.

    Nodes are the edge endpoints found in the vertex log. Edges with a missing endpoint are
    dropped, and parallel edges are deduplicated by relationship precedence.
    """
    require_columns(vertex_log, "vertices", VERTEX_COLUMNS)
    require_columns(edge_log, "edges", EDGE_COLUMNS)
    latest_edges = _materialize_panel(
        get_latest_edges(to_batch_log(edge_log, EDGE_SCHEMA), max_edges)
    )
    vertex_versions = to_batch_log(vertex_log, VERTEX_SCHEMA).join(
        F.broadcast(get_endpoint_ids(latest_edges)), "id", "left_semi"
    )
    nodes = _materialize_panel(
        get_latest_vertices(vertex_versions)
        .fillna({"type": "UNKNOWN"})
        .withColumn("label", F.coalesce("label", "id"))
    )
    for endpoint in ("src", "dst"):
        latest_edges = latest_edges.join(
            nodes.select(F.col("id").alias(endpoint)), endpoint, "left_semi"
        )
    precedence_order = [
        position_in_order(F.col("relationship"), RELATIONSHIP_PRECEDENCE),
        *ascending("relationship"),
    ]
    edges = top_n_per_group(latest_edges, ["src", "dst"], precedence_order, 1).select(
        *EDGE_COLUMNS
    )
    return GraphView(
        nodes.withColumns(node_style()),
        edges.fillna({"relationship": ""}).withColumns(edge_style()),
    )


def get_latest_windows(window_log: DataFrame, limit: int = MAX_WINDOWS) -> DataFrame:
    """Return the current metrics for the latest windows, with their rank in ``position``."""
    current_windows = keep_latest_by_key(*WINDOW_KEY)(
        to_batch_log(window_log, WINDOW_SCHEMA)
    ).select(*WINDOW_COLUMNS)
    return top_n_rows(current_windows, [F.desc(name) for name in WINDOW_KEY], limit)


def get_latest_kpis(kpi_log: DataFrame) -> DataFrame:
    """Return exactly one row with the latest batch's KPIs, using null for missing values."""
    latest_aggs = [F.max_by(name, "batch_id").alias(name) for name in KPI_NAMES]
    return to_batch_log(kpi_log, KPI_SCHEMA).agg(*latest_aggs)


def format_kpis(kpis: DataFrame) -> DataFrame:
    """Format each KPI value for display on its tile."""
    return kpis.select(*[format_kpi(name).alias(name) for name in KPI_NAMES])


def build_kpi_tiles(kpis: DataFrame) -> DataFrame:
    """Unpivot one KPI row into six tile rows with ``kpi``, ``value`` and ``display`` columns."""
    tiles = [
        {
            "kpi": name,
            "value": finite_or_zero(F.col(name)).cast("double"),
            "display": format_kpi(name),
        }
        for name in KPI_NAMES
    ]
    return kpis.select(explode_rows(*tiles))


def preview(
    batch_log: DataFrame,
    table_name: str,
    columns: Sequence[str],
    limit: int = PREVIEW_ROWS,
) -> DataFrame:
    """Return a log's first rows, latest batch first, with its row count and column names."""
    return top_n_rows(
        batch_log, [F.desc("batch_id"), *ascending(*columns)], limit
    ).select(
        F.lit(table_name).alias("table_name"),
        "position",
        batch_log.agg(F.count("*")).scalar().alias("row_count"),
        F.lit(",".join(columns)).alias("column_names"),
        *[F.col(name).alias(f"value_{index}") for index, name in enumerate(columns, 1)],
    )


def to_batch_log(df: DataFrame, schema: str) -> DataFrame:
    """Conform a table to ``schema`` plus ``batch_id``, which defaults to 0 for plain snapshots."""
    batch_log = df if "batch_id" in df.columns else df.withColumn("batch_id", F.lit(0))
    return conform_to_schema(batch_log, f"batch_id bigint, {schema}")


def _materialize_panel(panel: DataFrame) -> DataFrame:
    """Materialize a panel on the driver. Its row count must be bounded by a display limit."""
    return panel.sparkSession.createDataFrame(panel.toArrow(), panel.schema)
