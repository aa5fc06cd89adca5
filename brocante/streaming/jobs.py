"""Start, resume and supervise streaming jobs."""

from __future__ import annotations

import json
import logging
import math
from collections.abc import Callable, Mapping, Sequence
from contextlib import AbstractContextManager, ExitStack
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from brocante.scratch import create_scratch_folder
from brocante.session import (
    default_settings,
    is_local,
    overrides,
    get_shuffle_partitions,
)
from brocante.sizing import get_input_bytes, get_task_size_settings
from brocante.sources import files
from brocante.sources.housekeeping import RetentionCleaner
from brocante.sources.ownership import ForeignOutputError
from brocante.sources.publishing import Transform
from brocante.sources.store import Batch, Store

logger = logging.getLogger(__name__)

# For state that grows with key cardinality: store it on disk and checkpoint only the changelog.
ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
# Shuffle partition count for a stream in local mode, unless the session sets its own.
LOCAL_PARTITIONS = 4
# About a million historical events.
HISTORY_BYTES_PER_PARTITION = 16 * 1024 * 1024
# Ten minutes at the default trigger interval.
RETENTION_BATCHES = 120

# A streaming query's session disables adaptive execution, which batch writes need to size their files.
# Spark's default Parquet timestamp type has no statistics, which would prevent page skipping on lookups.
_BATCH_WRITE_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}


@dataclass(frozen=True)
class JobFolders:
    """Output and checkpoint locations for jobs. The two must be used as a pair."""

    output: str
    checkpoints: str

    @classmethod
    def under(cls, root: str) -> JobFolders:
        """Return the ``output`` and ``checkpoints`` subfolders of ``root``."""
        return cls(f"{root}/output", f"{root}/checkpoints")

    @classmethod
    def scratch(cls, spark: SparkSession) -> JobFolders:
        """Create temporary folders for a run whose tables need not outlive the application."""
        return cls.under(create_scratch_folder(spark))


@dataclass(frozen=True)
class AppendJob:
    """A streaming job that appends finalized rows exactly once to the Parquet table ``name``."""

    name: str
    schema: str
    prepare: Transform
    state_partitions: int | None = None

    def start(
        self, events: DataFrame, folders: JobFolders, interval: str | None = None
    ) -> StreamingQuery:
        """Start or resume the job. Without an ``interval``, process the available input and stop."""
        writer = _writer(
            self.prepare(events), f"{folders.checkpoints}/{self.name}", interval
        )
        with _state_partition_settings(events.sparkSession, self.state_partitions):
            return writer.start(f"{folders.output}/{self.name}", "parquet")

    def read(self, spark: SparkSession, output_dir: str) -> DataFrame:
        """Read the rows of all completed batches."""
        return spark.read.schema(self.schema).parquet(f"{output_dir}/{self.name}")


@dataclass(frozen=True)
class TableJob:
    """A streaming job that updates the tables of a `Store`, with one commit per micro-batch.

    Attributes:
        name: Name used for the job's checkpoint and commit markers.
        prepare: Transforms the raw event stream into the input of ``update``.
        update: Writes one micro-batch. If it raises, the job fails without committing the batch.
        output_mode: Spark's output mode for the prepared stream.
        settings: Default Spark settings for the job. Session settings take precedence.
        state_partitions: Partition count for jobs with small state. Each partition writes a file
            per batch, so the session's shuffle partition count can be far too high.
        write_aliases: Whether new tables are also published under their aliases.
        grace: Retention period, in batches, before a run deletes files that it both wrote and
            superseded. The store's log covers at least this many batches.
        small_tasks: Whether to apply `get_task_size_settings` to the session during `catch_up` and
            `run_together`. Intended for jobs that emit several keys per event.
    """

    name: str
    prepare: Transform
    update: Callable[[DataFrame, Batch], object]
    output_mode: str = "append"
    settings: Mapping[str, str] = field(default_factory=dict)
    state_partitions: int | None = None
    write_aliases: bool = True
    grace: int = RETENTION_BATCHES
    small_tasks: bool = False

    def sized_for(self, history: DataFrame) -> TableJob:
        """Return this job, with more state partitions if the size of ``history`` requires them.

        The count is fixed when a stream first starts, and each partition runs as one task per batch.
        """
        required_partitions = math.ceil(
            get_input_bytes(history) / HISTORY_BYTES_PER_PARTITION
        )
        configured_partitions = self.state_partitions or get_shuffle_partitions(
            history.sparkSession
        )
        return (
            replace(self, state_partitions=required_partitions)
            if required_partitions > configured_partitions
            else self
        )

    def store(self, spark: SparkSession, output_dir: str) -> Store:
        """Return the `Store` that holds the job's tables."""
        return Store(spark, output_dir, self.name)

    def start(
        self, events: DataFrame, folders: JobFolders, interval: str | None = None
    ) -> StreamingQuery:
        """Start or resume the job. Without an ``interval``, process the available input and stop."""
        spark = events.sparkSession
        last_commit = self.store(spark, folders.output).last_commit()
        # Rebuilding the tables invalidates the old state, so the stream restarts with a new checkpoint.
        origin = last_commit.origin if last_commit.writer else last_commit.count
        checkpoint = f"{folders.checkpoints}/{self.name}" + (
            f"-from-{origin}" if origin else ""
        )
        writer = _writer(self.prepare(events), checkpoint, interval).outputMode(
            self.output_mode
        )
        committer = _BatchCommitter(
            self, folders.output, checkpoint, origin, RetentionCleaner(self.grace)
        )
        with (
            default_settings(spark, self.settings),
            _state_partition_settings(spark, self.state_partitions),
        ):
            return writer.foreachBatch(committer).start()

    def catch_up(self, events: DataFrame, folders: JobFolders) -> Store:
        """Process all currently available input, stop, and return the job's `Store`."""
        run_together([self], events, folders, None)
        return self.store(events.sparkSession, folders.output)

    def was_rebuilt(self, spark: SparkSession, output_dir: str) -> bool:
        """Return whether a batch job wrote the tables last. If so, the next micro-batch overwrites them."""
        last_commit = self.store(spark, output_dir).last_commit()
        return last_commit.count > 0 and not last_commit.writer


@dataclass(frozen=True)
class _BatchCommitter:
    """A ``foreachBatch`` handler that commits micro-batches to the store, with ids offset by ``origin``."""

    job: TableJob
    output_dir: str
    checkpoint: str
    origin: int
    housekeeping: RetentionCleaner

    def __call__(self, rows: DataFrame, micro_batch_id: int) -> None:
        store = self.job.store(rows.sparkSession, self.output_dir).pinned()
        query_id = json.loads(
            files.read_text(store.spark, f"{self.checkpoint}/metadata")
        )["id"]
        last_commit = store.last_commit()
        batch_id = self.origin + micro_batch_id
        if batch_id not in (last_commit.count - 1, last_commit.count) or (
            last_commit.count > self.origin and last_commit.writer != query_id
        ):
            raise ForeignOutputError(
                f"{self.output_dir} was not written by the stream in {self.checkpoint}"
            )
        if batch_id < last_commit.count:
            # This replayed batch is already committed, but it must still run to update Spark's state store.
            rows.write.save(format="noop", mode="append")
            store.publish()
            return
        with (
            overrides(store.spark, _BATCH_WRITE_SETTINGS),
            store.next_batch(
                query_id, self.job.write_aliases, afresh=micro_batch_id == 0
            ) as batch,
        ):
            self.job.update(rows, batch)
        self.housekeeping.after(batch)
        logger.info("%s: committed batch %d", self.job.name, batch_id)


def supervise(*queries: StreamingQuery) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    try:
        running = list(queries)
        while running:
            running = [query for query in running if not query.awaitTermination(1)]
    finally:
        for query in queries:
            query.stop()


def run_together(
    jobs: Sequence[AppendJob | TableJob],
    events: DataFrame,
    folders: JobFolders,
    interval: str | None,
) -> None:
    """Start several jobs on one stream and `supervise` them. Stop all of them on any error."""
    spark = events.sparkSession
    use_small_tasks = any(isinstance(job, TableJob) and job.small_tasks for job in jobs)
    # Each batch computes its file splits from this session's settings at the time it runs.
    with (
        overrides(spark, get_task_size_settings(spark) if use_small_tasks else {}),
        ExitStack() as stack,
    ):
        queries = []
        for job in jobs:
            queries.append(job.start(events, folders, interval))
            stack.callback(queries[-1].stop)
        supervise(*queries)


def _state_partition_settings(
    spark: SparkSession, partitions: int | None
) -> AbstractContextManager[None]:
    if partitions:
        return overrides(spark, {"spark.sql.shuffle.partitions": str(partitions)})
    return default_settings(
        spark,
        (
            {"spark.sql.shuffle.partitions": str(LOCAL_PARTITIONS)}
            if is_local(spark)
            else {}
        ),
    )


def _writer(rows: DataFrame, checkpoint: str, interval: str | None) -> DataStreamWriter:
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return rows.writeStream.option("checkpointLocation", checkpoint).trigger(**trigger)
