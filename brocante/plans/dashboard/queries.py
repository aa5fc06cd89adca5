"""Build the dashboard panels from the stored output of a previous run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from brocante import dashboard
from brocante.operators import serving
from brocante.operators.kpis import compute_kpis
from brocante.plans.inputs import read_clean_interactions
from brocante.schema import EDGE_COLUMNS, VERTEX_COLUMNS, folder_names
from brocante.sources.tables import read_table


def dashboard_refresh(
    spark: SparkSession, data_dir: str, max_edges: int = serving.MAX_EDGES
) -> DataFrame:
    """Load the four output tables, build every panel, and return a one-row dashboard summary."""

    def get_table_folders(table_name: str) -> list[str]:
        return [*folder_names(table_name), f"stored_{table_name}.parquet"]

    tables = dashboard.load_output(spark, data_dir, get_table_folders)
    return dashboard.build_dashboard(tables, max_edges).summary()


def dashboard_graph_nodes(
    spark: SparkSession, data_dir: str, max_edges: int = serving.MAX_EDGES
) -> DataFrame:
    """Return the nodes of the displayed subgraph, with color, size and hover text."""
    return _load_graph_view(spark, data_dir, max_edges).nodes


def dashboard_graph_edges(
    spark: SparkSession, data_dir: str, max_edges: int = serving.MAX_EDGES
) -> DataFrame:
    """Return the edges of the displayed subgraph, one per (src, dst), with color and hover text."""
    return _load_graph_view(spark, data_dir, max_edges).edges


def dashboard_latest_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 latest windows with their current metrics."""
    return serving.get_latest_windows(read_table(spark, data_dir, "stored_windows"))


def dashboard_kpi_tiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the six KPI tiles from the full event history."""
    return serving.build_kpi_tiles(
        compute_kpis(read_clean_interactions(spark, data_dir))
    )


def dashboard_graph_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the debug view: row count, column names and first ten rows of the vertex and edge tables."""
    vertices, edges = (
        serving.preview(
            read_table(spark, data_dir, f"stored_{table_name}"), table_name, columns
        )
        for table_name, columns in (
            ("vertices", VERTEX_COLUMNS),
            ("edges", EDGE_COLUMNS),
        )
    )
    return vertices.unionByName(edges)


def _load_graph_view(
    spark: SparkSession, data_dir: str, max_edges: int
) -> serving.GraphView:
    vertices = read_table(spark, data_dir, "stored_vertices")
    return serving.build_graph_view(
        vertices, read_table(spark, data_dir, "stored_edges"), max_edges
    )
