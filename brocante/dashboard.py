"""Load the output tables and build the small DataFrames displayed on the dashboard."""

from __future__ import annotations

import logging
import time
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from brocante.graph.layout import force_layout
from brocante.graph.links import to_undirected
from brocante.operators import serving
from brocante.schema import EDGE_SCHEMA, VERTEX_SCHEMA, folder_names
from brocante.session import run_concurrently
from brocante.sources.ownership import get_table_owner
from brocante.sources.snapshots import read_first_non_empty
from brocante.sources.store import Store, Table
from brocante.sources.tables import create_empty_table
from brocante.streaming.graph import EDGES, KPIS, VERTICES
from brocante.streaming.windows import WINDOWS

logger = logging.getLogger(__name__)

REFRESH_SECONDS = 5

_JSON_OPTIONS = {"timeZone": "UTC", "ignoreNullFields": "false"}


@dataclass(frozen=True)
class Dashboard:
    """Dashboard panel data: one row of formatted KPIs, a styled subgraph and the latest windows.

    ``tables`` holds the full output tables that the panels are derived from.
    """

    kpis: DataFrame
    nodes: DataFrame
    edges: DataFrame
    windows: DataFrame
    tables: dict[str, DataFrame]

    def summary(self) -> DataFrame:
        """Return one row with the formatted KPIs, panel row counts and latest window start."""
        metrics = {
            "node_count": self.nodes.agg(F.count("*")),
            "edge_count": self.edges.agg(F.count("*")),
            "window_count": self.windows.agg(F.count("*")),
            "newest_window_start": self.windows.agg(F.max("window_start")),
        }
        scalars = [
            metric_df.scalar().alias(name) for name, metric_df in metrics.items()
        ]
        return self.kpis.select("*", *scalars)

    def with_layout(self, steps: int = 20) -> Dashboard:
        """Return a copy with ``x`` and ``y`` coordinates for every node, including isolated ones."""
        links = to_undirected(
            self.edges.select("src", "dst").union(self.nodes.select("id", "id"))
        )
        return replace(
            self, nodes=self.nodes.join(force_layout(links, steps).drop("degree"), "id")
        )

    def to_json(self) -> str:
        """Serialize all panels to one JSON object, whose size is bounded by the display limits.

        If the graph is empty, include a ``preview`` of the vertex and edge tables for debugging.
        """
        panels = {"nodes": self.nodes, "edges": self.edges, "windows": self.windows}
        fields = [F.struct(*self.kpis.columns).alias("kpis")]
        fields += [_collect_rows(df).alias(name) for name, df in panels.items()]
        if self.nodes.isEmpty():
            previews = [
                _preview_table(self.tables[name]).alias(name)
                for name in ("vertices", "edges")
            ]
            fields.append(F.struct(*previews).alias("preview"))
        return self.kpis.select(F.to_json(F.struct(*fields), _JSON_OPTIONS)).first()[0]


def load_output(
    spark: SparkSession,
    output_dir: str,
    folders_of: Callable[[str], Sequence[str]] = folder_names,
) -> dict[str, DataFrame]:
    """Load each output table from its first non-empty candidate folder.

    Tables committed by a job are read as of that job's latest commit, so they form a consistent
    snapshot and stay readable while the job is running.
    """
    owners = {
        table: get_table_owner(spark, output_dir, table.name)
        for table in (VERTICES, EDGES, KPIS, WINDOWS)
    }
    stores = {
        job: Store(spark, output_dir, job).pinned()
        for job in set(owners.values()) - {None}
    }

    def load_table(table: Table) -> tuple[str, DataFrame]:
        store = stores.get(owners[table])
        if store and store.batch_count():
            return table.name, store.current(table)
        return (
            table.name,
            read_first_non_empty(spark, output_dir, folders_of(table.name))[1],
        )

    return dict(
        run_concurrently(spark, *[partial(load_table, table) for table in owners])
    )


def build_dashboard(
    tables: dict[str, DataFrame], max_edges: int = serving.MAX_EDGES
) -> Dashboard:
    """Build all panels from the `load_output` tables. The graph is empty if required columns are missing."""
    try:
        graph = serving.build_graph_view(tables["vertices"], tables["edges"], max_edges)
    except serving.MissingColumnsError as error:
        logger.info("showing no graph: %s", error)
        spark = tables["edges"].sparkSession
        graph = serving.build_graph_view(
            create_empty_table(spark, VERTEX_SCHEMA),
            create_empty_table(spark, EDGE_SCHEMA),
        )
    return Dashboard(
        kpis=serving.format_kpis(serving.get_latest_kpis(tables["kpis"])),
        nodes=graph.nodes,
        edges=graph.edges,
        windows=serving.get_latest_windows(tables["windows"]),
        tables=tables,
    )


def poll_dashboard(
    spark: SparkSession,
    output_dir: str,
    seconds: float = REFRESH_SECONDS,
    max_edges: int = serving.MAX_EDGES,
) -> Iterator[Dashboard]:
    """Poll an output folder indefinitely, yielding a dashboard immediately and then at most every ``seconds``."""
    while True:
        next_refresh = time.monotonic() + seconds
        yield build_dashboard(load_output(spark, output_dir), max_edges)
        time.sleep(max(next_refresh - time.monotonic(), 0))


def _collect_rows(df: DataFrame) -> Column:
    return df.agg(F.sort_array(F.collect_list(F.struct("*")))).scalar()


def _preview_table(df: DataFrame) -> Column:
    """Return a struct with the row count, column names and first rows of a table with any schema."""
    strings_df = df.select(*[F.col(f"`{name}`").cast("string") for name in df.columns])
    preview_df = strings_df.orderBy(
        F.struct(*[F.col(f"`{name}`") for name in df.columns])
    ).limit(serving.PREVIEW_ROWS)
    return F.struct(
        df.agg(F.count("*")).scalar().alias("row_count"),
        F.lit(df.columns).cast("array<string>").alias("columns"),
        (
            _collect_rows(preview_df) if df.columns else F.array().cast("array<string>")
        ).alias("first_rows"),
    )
