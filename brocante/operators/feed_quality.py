"""Data quality checks on the feed, per line, per file and per day."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brocante.functions.measures import is_action
from brocante.functions.times import utc_day
from brocante.operators.events import (
    BAD_TIMESTAMP,
    MISSING_ID_REASONS,
    UNKNOWN_ACTION,
    defect,
    with_event_time,
)
from brocante.operators.incremental import append_new_rows
from brocante.operators.joins import salted_join
from brocante.operators.ordering import with_position
from brocante.schema import ACTIONS, PURCHASE
from brocante.scratch import checkpointed
from brocante.sources.feed import decode_lines
from brocante.sources.store import Store, Table

QUARANTINE = Table(
    "quarantine",
    "file_name string, line_no bigint, line string, reason string, counts_in_windows boolean",
)


def get_rejected_lines(feed_lines: DataFrame) -> DataFrame:
    """Return the lines excluded from the graph, each with its first rejection reason."""
    reason = F.when(F.col("is_object"), defect()).otherwise("malformed")
    return (
        with_event_time(decode_lines(feed_lines))
        .select("file_name", "line_no", "line", reason.alias("reason"))
        .filter(F.col("reason").isNotNull())
        .withColumn(
            "counts_in_windows", F.col("reason").isin(*MISSING_ID_REASONS.values())
        )
    )


def quarantine(store: Store, feed_lines: DataFrame) -> DataFrame:
    """Append rejected lines that are not already quarantined, and return the full quarantine table."""
    with store.next_batch() as batch:
        append_new_rows(batch, QUARANTINE, get_rejected_lines(feed_lines))
    return store.read(QUARANTINE)


def audit_files(feed_lines: DataFrame) -> DataFrame:
    """Report each file's line counts and event time range; ``copy_of`` names the first file it duplicates.

    Duplicates are detected with a 128-bit fingerprint of line contents and positions. It is an XOR
    of per-line hashes, so a whole file is never collected into a single task.
    """
    hash_columns = {
        "hash_a": F.xxhash64(F.lit(1), "line"),
        "hash_b": F.xxhash64(F.lit(2), "line"),
    }
    lines = (
        with_event_time(decode_lines(feed_lines))
        .withColumns(hash_columns)
        .withColumn(
            "valid_at",
            F.when(F.col("action_type").isin(*ACTIONS), F.col("timestamp_ts")),
        )
        .select("file_name", "line_no", "is_object", "valid_at", *hash_columns)
    )
    file_stats = checkpointed(
        with_position(checkpointed(lines), "line_no", ["file_name"])
        .groupBy("file_name")
        .agg(
            F.count("*").alias("nb_lines"),
            F.count_if(~F.col("is_object")).alias("nb_malformed"),
            F.count("valid_at").alias("nb_valid"),
            F.min("valid_at").alias("oldest_event"),
            F.max("valid_at").alias("newest_event"),
            *[
                F.bit_xor(F.xxhash64("position", name)).alias(name)
                for name in hash_columns
            ],
        )
    )
    originals = file_stats.groupBy(*hash_columns).agg(
        F.min("file_name").alias("original")
    )
    return (
        salted_join(file_stats, originals, list(hash_columns))
        .withColumn("copy_of", F.nullif("original", "file_name"))
        .drop("original", *hash_columns)
    )


def reconcile_ingestion_counts(interactions: DataFrame) -> DataFrame:
    """Break down each day's ingested rows by outcome: dropped, counted in windows only, or clean."""
    defect_reason = F.col("defect")
    is_windows_only = defect_reason.isin(*MISSING_ID_REASONS.values())
    is_clean = defect_reason.isNull()
    purchase_price = F.when(is_action(PURCHASE), F.col("price"))
    return (
        with_event_time(interactions)
        .withColumn("defect", defect())
        .groupBy(utc_day("landed_at").alias("landed_day"))
        .agg(
            F.count("*").alias("nb_rows"),
            F.count_if(defect_reason == BAD_TIMESTAMP).alias("nb_bad_timestamp"),
            F.count_if(defect_reason == UNKNOWN_ACTION).alias("nb_unknown_action"),
            F.count_if(is_windows_only).alias("nb_windows_only"),
            F.count_if(is_clean).alias("nb_clean"),
            F.zeroifnull(F.sum(F.when(is_windows_only, purchase_price))).alias(
                "windows_only_revenue"
            ),
            F.zeroifnull(F.sum(F.when(is_clean, purchase_price))).alias(
                "clean_revenue"
            ),
        )
    )
