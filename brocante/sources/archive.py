"""Event archive, partitioned by event day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brocante.functions.measures import total_revenue
from brocante.functions.times import utc_day
from brocante.schema import EVENT_SCHEMA, parse_column_types

ARCHIVE_SCHEMA = f"landed_at timestamp, timestamp_ts timestamp, {EVENT_SCHEMA}, event_day date, delivery bigint"


def archive_delivery(events: DataFrame, folder: str, delivery: int) -> None:
    """Write one delivery's events to ``event_day=<day>/delivery=<number>`` partitions.

    Each delivery has its own subpartition per day, so late events are added without rewriting
    the day, and reloading a delivery overwrites only its own partitions.
    """
    (
        events.withColumns(
            {"event_day": utc_day("timestamp_ts"), "delivery": F.lit(delivery)}
        )
        .select(*parse_column_types(ARCHIVE_SCHEMA))
        .hint("rebalance", "event_day")
        .write.option("partitionOverwriteMode", "dynamic")
        .parquet(folder, mode="overwrite", partitionBy=["event_day", "delivery"])
    )


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Read all archived events. Filtering on ``event_day`` prunes partitions."""
    return spark.read.schema(ARCHIVE_SCHEMA).parquet(folder)


def describe_archive(archive: DataFrame) -> DataFrame:
    """Return each day's event count, late-arrival count, latest landing time and revenue."""
    return archive.groupBy("event_day").agg(
        F.count("*").alias("nb_events"),
        F.count_if(utc_day("landed_at") > F.col("event_day")).alias("nb_landed_later"),
        F.max("landed_at").alias("last_landed_at"),
        total_revenue().alias("revenue"),
    )
