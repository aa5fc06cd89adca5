"""Replay historical data, unchanged, to jobs that read from a live folder."""

from __future__ import annotations

import math
import time
from collections.abc import Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from brocante.functions.columns import translate
from brocante.operators.joins import salted_join
from brocante.scratch import create_scratch_folder, materialize_to_parquet
from brocante.session import get_shuffle_partitions
from brocante.sizing import small_tasks
from brocante.sources import files
from brocante.sources.feed import HIDDEN_FILE_PREFIXES

FEED_PERIODS = 20
LINES_PER_FILE = 5_000_000
# A row group is read by a single task, and without a cap Parquet would put millions of events in one.
DELIVERED_ROWS_PER_FILE = 200_000
# Each file is sorted by a single task. A delivery is read as one batch, so many small files are fine.
DELIVERED_LINES_PER_FILE = 100_000


def restore_feed(
    feed_lines: DataFrame,
    folder: str,
    periods: int = FEED_PERIODS,
    lines_per_file: int = LINES_PER_FILE,
) -> str:
    """Write a captured feed to a folder so that a stream reads its lines in landing order.

    The landing time range is split into ``periods`` equal intervals. Each interval's small files are
    compacted into one file, or several for a large feed. Blank lines are preserved, and in-progress
    files are compacted into files with the same hidden prefix. The output is deterministic.
    """
    spark = feed_lines.sparkSession
    landed_ms = F.unix_millis("landed_at")
    line_count, min_ms, max_ms = feed_lines.agg(
        F.count("*"), F.min(landed_ms), F.max(landed_ms)
    ).first()
    files.make_folder(spark, folder)
    if not line_count:
        return folder
    num_buckets = math.ceil(line_count / periods / lines_per_file)
    temp_dir = f"{create_scratch_folder(spark)}/packed"
    period = F.floor((landed_ms - min_ms) / ((max_ms - min_ms) // periods + 1))
    file_index = period * num_buckets + F.pmod(
        F.xxhash64("file_name"), F.lit(num_buckets)
    )
    hidden_prefix = translate(
        F.substring("file_name", 1, 1),
        {prefix: prefix for prefix in HIDDEN_FILE_PREFIXES},
        "",
    )
    (
        feed_lines.withColumn(
            "name", F.format_string(f"%sevents_{min_ms}_%d", hidden_prefix, file_index)
        )
        .repartition(max(get_shuffle_partitions(spark), num_buckets), "name")
        .sortWithinPartitions("name", "landed_at", "file_name", "line_no")
        # An embedded line feed would split the record; a carriage return is equivalent in JSON.
        .select("name", F.replace("line", F.lit("\n"), F.lit("\r")))
        .write.partitionBy("name")
        .text(temp_dir)
    )

    def move_partition(partition: str) -> None:
        name = partition.removeprefix("name=")
        for index, file in enumerate(
            files.sizes(spark, f"{temp_dir}/{partition}", "part-*")
        ):
            files.set_modification_time(
                spark,
                f"{temp_dir}/{partition}/{file}",
                now_ms + int(name.rpartition("_")[2]),
            )
            files.rename(
                spark, f"{temp_dir}/{partition}/{file}", f"{folder}/{name}_{index}.json"
            )

    now_ms = time.time_ns() // 1_000_000
    with ThreadPoolExecutor() as pool:
        list(pool.map(move_partition, files.sizes(spark, temp_dir, "name=*")))
    return folder


def in_delivery(number: int, boundaries: Sequence[datetime]) -> Column:
    """Check whether a row landed in delivery ``number`` (1-based). Each boundary starts a new delivery."""
    landed_at = F.col("landed_at")
    condition = F.lit(True)
    if number > 1:
        condition &= landed_at >= boundaries[number - 2]
    if number <= len(boundaries):
        condition &= landed_at < boundaries[number - 1]
    return condition


class Deliveries:
    """Partitions a table by ``landed_at`` into deliveries that are streamed one at a time.

    Each iteration moves the next non-empty delivery into the watched folder with a single rename
    and yields its number.
    """

    def __init__(self, rows: DataFrame, boundaries: Sequence[datetime]) -> None:
        self._spark = rows.sparkSession
        self._schema = rows.schema
        self._root = create_scratch_folder(self._spark)
        numbers = range(1, len(boundaries) + 2)
        delivery = F.coalesce(*[F.when(in_delivery(n, boundaries), n) for n in numbers])
        writer = rows.withColumn("delivery", delivery).write.option(
            "maxRecordsPerFile", DELIVERED_ROWS_PER_FILE
        )
        # The partitioned write sorts each task's rows by delivery.
        with small_tasks(rows):
            writer.parquet(f"{self._root}/waiting", partitionBy="delivery")
        files.make_folder(self._spark, f"{self._root}/watched")
        self.numbers = [
            n for n in numbers if files.exists(self._spark, self._waiting(n))
        ]

    def stream(self) -> DataFrame:
        """Read the watched folder as a stream."""
        reader = self._spark.readStream.schema(self._schema)
        return reader.parquet(f"{self._root}/watched", recursiveFileLookup=True)

    def __iter__(self) -> Iterator[int]:
        for number in self.numbers:
            files.rename(
                self._spark, self._waiting(number), f"{self._root}/watched/{number}"
            )
            yield number

    def _waiting(self, number: int) -> str:
        return f"{self._root}/waiting/delivery={number}"


def deliver_feed(
    feed_lines: DataFrame, boundaries: Sequence[datetime], folder: str
) -> Iterator[int]:
    """Restore a captured feed one delivery at a time, yielding each delivery's number even if it is empty.

    A file belongs to the delivery in which its first line landed.
    """
    landing_times = feed_lines.groupBy("file_name").agg(
        F.min("landed_at").alias("landed_at")
    )
    with small_tasks(feed_lines):
        lines_df = materialize_to_parquet(
            salted_join(feed_lines.drop("landed_at"), landing_times, "file_name")
        )
    for number in range(1, len(boundaries) + 2):
        delivery_df = lines_df.filter(in_delivery(number, boundaries))
        restore_feed(
            delivery_df, folder, periods=1, lines_per_file=DELIVERED_LINES_PER_FILE
        )
        yield number
