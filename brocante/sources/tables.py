"""Read input tables from a data folder. Each is a Parquet file or folder named ``<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brocante.schema import (
    EDGE_SCHEMA,
    EVENT_SCHEMA,
    KPI_SCHEMA,
    VERTEX_SCHEMA,
    WINDOW_SCHEMA,
    parse_column_types,
)

TABLE_SCHEMAS = {
    "interactions": f"landed_at timestamp, {EVENT_SCHEMA}",
    "feed_lines": "file_name string, line_no bigint, landed_at timestamp, line string",
    "listings": "product_id string, product_cat string, seller_id string",
    "price_bands": "product_cat string, min_price double, max_price double",
    "stored_vertices": f"batch_id bigint, {VERTEX_SCHEMA}",
    "stored_edges": f"batch_id bigint, {EDGE_SCHEMA}",
    "stored_kpis": f"batch_id bigint, {KPI_SCHEMA}",
    "stored_windows": f"batch_id bigint, {WINDOW_SCHEMA}",
}

# Input bytes per core in each micro-batch of a streamed table.
BATCH_BYTES_PER_CORE = 256 * 1024 * 1024


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table, using the declared schema for marketplace tables and inferring it for others."""
    reader = (
        spark.read.schema(TABLE_SCHEMAS[name]) if name in TABLE_SCHEMAS else spark.read
    )
    return reader.parquet(f"{data_dir}/{name}.parquet")


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table's files in place as a stream, in micro-batches sized to the cluster."""
    batch_bytes = BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
    return (
        spark.readStream.schema(TABLE_SCHEMAS[name])
        .options(recursiveFileLookup=True, maxBytesPerTrigger=batch_bytes)
        .parquet(f"{data_dir}/{name}.parquet")
    )


def create_empty_table(spark: SparkSession, schema: str) -> DataFrame:
    """Create a table the optimizer knows is empty, so joins and unions with it are optimized away."""
    return conform_to_schema(spark.range(1).limit(0).drop("id"), schema)


def conform_to_schema(df: DataFrame, schema: str) -> DataFrame:
    """Select and cast columns to match ``schema``. Missing columns and failed casts become null."""
    existing_columns = set(df.columns)
    return df.select(
        *[
            (F.col(name) if name in existing_columns else F.lit(None))
            .try_cast(dtype)
            .alias(name)
            for name, dtype in parse_column_types(schema).items()
        ]
    )
