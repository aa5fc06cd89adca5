"""Parquet tables updated incrementally through atomic batch commits.

::

    <root>/<table>/batch=7/                 rows inserted or updated by batch 7
    <root>/<table>/_merged/batches=0-15/    batches 0 to 15, compacted into one folder
    <root>/_commits/<job>/7                 commit marker, written once batch 7 is complete in all tables

Readers follow the commit markers, so a batch is visible in all of its tables or in none. A failed
batch has no marker and is overwritten on retry. Periodically a batch also compacts the preceding
folders, which limits how many folders a reader has to open.

A *published* table stores those folders under ``<root>/_log`` instead. Its own folder and its
alias folder contain only the current rows, as plain Parquet files (see `publishing`).
"""

from __future__ import annotations

import json
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field, replace
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brocante.functions.times import utc_day
from brocante.schema import TABLE_ALIASES, parse_column_types
from brocante.session import run_concurrently
from brocante.sources import files, ownership
from brocante.sources.publishing import PublishedFolder, FileSwap, Transform
from brocante.sources.tables import create_empty_table

# Batches per folder at each compaction level. A row is rewritten once for each size above 1.
MERGE_SIZES = (4096, 256, 16, 1)
# Tables partitioned by day are sorted and use small Parquet pages so that lookups can skip pages.
PAGE_ROWS = 1000


@dataclass(frozen=True)
class Table:
    """Storage configuration for an output table.

    Attributes:
        name: Folder name.
        schema: DDL schema. The files also store the ``batch_id`` that wrote each row. A boolean
            ``deleted`` column marks tombstones.
        fold: Merges rows from multiple batches into one per key. If None, rows are only appended.
        whole: Whether each batch overwrites the entire table.
        day_of: Timestamp column whose UTC date is used as the ``event_day`` partition column.
        published: Whether the current rows are also kept as plain files for any Parquet reader.
    """

    name: str
    schema: str
    fold: Transform | None = None
    whole: bool = False
    day_of: str | None = None
    published: bool = False

    @property
    def columns(self) -> list[str]:
        return list(parse_column_types(self.schema))

    @property
    def file_schema(self) -> str:
        return f"{self.schema}, batch_id bigint" + (
            ", event_day date" if self.day_of else ""
        )


@dataclass(frozen=True)
class Commit:
    """Metadata stored in a commit marker.

    Attributes:
        count: Number of committed batches, including this one.
        origin: Batch id of the last full refresh of all tables.
        writer: Id of the streaming query that wrote the batch, or empty for a batch job.
        since: Batch id of the latest full overwrite, for each table overwritten since ``origin``.
        swaps: Files this batch removes and adds, by published folder.
    """

    count: int = 0
    origin: int = 0
    writer: str = ""
    since: Mapping[str, int] = field(default_factory=dict)
    swaps: Mapping[str, FileSwap] = field(default_factory=dict)

    def spans(self, table: Table) -> list[range]:
        """Return the minimal set of folders covering a table, as ranges of batch ids."""
        spans = []
        start = self.since.get(table.name, self.origin)
        for size in MERGE_SIZES:
            while start + size <= self.count:
                spans.append(range(start, start + size))
                start += size
        return spans


@dataclass(frozen=True)
class Store:
    """The tables that one job maintains under ``root``. Batch ids start at 0."""

    spark: SparkSession
    root: str
    job: str
    pin: Commit | None = None

    def pinned(self) -> Store:
        """Return a snapshot pinned to the current commit, for consistent reads across tables."""
        return replace(self, pin=self.last_commit())

    def last_commit(self) -> Commit:
        """Return the pinned or latest commit. Marker ids are contiguous, which allows binary search."""
        if self.pin:
            return self.pin
        low, high = 0, 1
        while files.exists(self.spark, self._marker(high - 1)):
            low, high = high, 2 * high
        while high - low > 1:
            middle = (low + high) // 2
            if files.exists(self.spark, self._marker(middle - 1)):
                low = middle
            else:
                high = middle
        return (
            Commit(**json.loads(files.read_text(self.spark, self._marker(low - 1))))
            if low
            else Commit()
        )

    def batch_count(self) -> int:
        """Return the number of committed batches."""
        return self.last_commit().count

    def read(self, table: Table, prefilter: Transform | None = None) -> DataFrame:
        """Return the current rows of a table.

        ``prefilter`` is applied before rows are merged by key, to reduce the shuffle. If it keeps
        any version of a key, it must keep the latest. It is not called on an empty store.
        """
        return self.current(table, prefilter).drop("batch_id")

    def current(self, table: Table, prefilter: Transform | None = None) -> DataFrame:
        """Like `read`, but include the ``batch_id`` that wrote each row."""
        spans = self.last_commit().spans(table)
        rows = self.scan(table, spans)
        if prefilter and spans:
            rows = prefilter(rows)
        if table.fold and len(spans) > 1:
            rows = table.fold(rows)
        if "deleted" in table.columns:
            rows = rows.filter(~F.col("deleted"))
        return rows.select("batch_id", *table.columns).drop("deleted")

    def log(self, table: Table) -> DataFrame:
        """Return every row committed since the last full refresh, with its ``batch_id``."""
        commit = self.last_commit()
        spans = [
            range(batch_id, batch_id + 1)
            for batch_id in range(commit.origin, commit.count)
        ]
        return self.scan(table, spans).select("batch_id", *table.columns)

    @contextmanager
    def next_batch(
        self, writer_id: str = "", write_aliases: bool = True, afresh: bool = False
    ) -> Iterator[Batch]:
        """Open the next batch, then commit and publish it if the context exits without an error.

        With ``afresh``, the batch is a full refresh: it sees the tables as empty and replaces them.
        """
        last_commit = self.publish()
        base_commit = (
            Commit(last_commit.count, origin=last_commit.count)
            if afresh
            else last_commit
        )
        batch = Batch(replace(self, pin=base_commit), writer_id, write_aliases)
        try:
            yield batch
        finally:
            batch.release()
        commit = batch.outcome()
        files.write_text(
            self.spark, self._marker(batch.batch_id), json.dumps(asdict(commit))
        )
        replace(self, pin=commit).publish()

    def publish(self) -> Commit:
        """Sync the published folders with the last commit, completing any swaps interrupted by a crash."""
        commit = self.last_commit()
        for name, swap in commit.swaps.items():
            PublishedFolder(self.spark, self.root, name).show(
                FileSwap(*swap), commit.count - 1
            )
        return commit

    def scan(self, table: Table, spans: list[range]) -> DataFrame:
        """Read the files for the given batch ranges, whether or not they are committed."""
        if not spans:
            return create_empty_table(self.spark, table.file_schema)
        folders_by_parent: dict[str, list[str]] = {}
        for span in spans:
            folder = self.folder(table, span)
            folders_by_parent.setdefault(folder.rpartition("/")[0], []).append(folder)
        scans = [
            self.spark.read.schema(table.file_schema)
            .option("basePath", parent)
            .parquet(*folders)
            .select(*parse_column_types(table.file_schema))
            for parent, folders in folders_by_parent.items()
        ]
        return reduce(DataFrame.unionByName, scans)

    def folder(self, table: Table, span: range) -> str:
        """Return the folder path for a range of a table's batches."""
        base = (
            f"{self.root}/_log/{table.name}"
            if table.published
            else f"{self.root}/{table.name}"
        )
        return (
            f"{base}/batch={span.start}"
            if len(span) == 1
            else f"{base}/_merged/batches={span[0]}-{span[-1]}"
        )

    def _marker(self, batch_id: int) -> str:
        return f"{self.root}/_commits/{self.job}/{batch_id}"


class Batch:
    """An atomic transaction across a store's tables.

    Attributes:
        made: Paths of the folders and files that the batch creates.
        superseded: Maps each path the batch makes obsolete to its location after the commit.
    """

    def __init__(self, store: Store, writer_id: str, write_aliases: bool) -> None:
        self.store = store
        self.batch_id = store.batch_count()
        self.made: list[str] = []
        self.superseded: dict[str, str] = {}
        self._writer = writer_id
        self._write_aliases = write_aliases
        self._cached: list[DataFrame] = []
        self._since = dict(store.last_commit().since)
        self._swaps: dict[str, FileSwap] = {}

    def write(
        self, table: Table, rows: DataFrame, key_filter: Transform | None = None
    ) -> DataFrame:
        """Write this batch's rows, one per key, to a table and return them as written.

        If the table is published and already contains some of these keys, ``key_filter`` must
        select at least the existing rows with those keys.
        """
        store = self.store
        batch_span = range(self.batch_id, self.batch_id + 1)
        ownership.claim_table(store.spark, store.root, table.name, store.job)
        if table.whole:
            self._since[table.name] = self.batch_id
        self._save(
            table,
            rows.select(
                *table.columns, F.lit(self.batch_id).cast("bigint").alias("batch_id")
            ),
            batch_span,
        )
        *earlier_spans, last_span = self.outcome().spans(table)
        replaced_spans = store.last_commit().spans(table)[len(earlier_spans) :]
        if last_span != batch_span:
            replaced_spans.append(batch_span)
            uncompacted_df = store.scan(table, replaced_spans)
            self._save(
                table,
                table.fold(uncompacted_df) if table.fold else uncompacted_df,
                last_span,
            )
        self.superseded |= {
            store.folder(table, span): store.folder(table, span)
            for span in replaced_spans
        }
        written_df = store.scan(table, [batch_span]).select(*table.columns)
        overwrite = not earlier_spans and last_span == batch_span
        if table.published and (overwrite or not written_df.isEmpty()):
            size = sum(
                files.sizes(store.spark, store.folder(table, batch_span)).values()
            )
            self._draft(table, written_df, size, key_filter, overwrite)
        return written_df

    def cache(self, rows: DataFrame) -> DataFrame:
        """Cache a DataFrame until the batch ends."""
        self._cached.append(rows.persist())
        return rows

    def release(self) -> None:
        """Unpersist all DataFrames persisted by `cache`."""
        while self._cached:
            self._cached.pop().unpersist()

    def outcome(self) -> Commit:
        """Build the commit metadata for the writes so far."""
        origin = self.store.last_commit().origin
        return Commit(
            self.batch_id + 1,
            origin,
            self._writer,
            dict(self._since),
            dict(self._swaps),
        )

    def _save(self, table: Table, rows: DataFrame, span: range) -> None:
        if table.day_of:
            sort_columns = [
                "event_day",
                table.day_of,
                *[name for name in table.columns if name != table.day_of][:1],
            ]
            partitioned_df = rows.withColumn("event_day", utc_day(table.day_of)).hint(
                "rebalance", "event_day"
            )
            writer = partitioned_df.sortWithinPartitions(
                *sort_columns
            ).write.partitionBy("event_day")
            writer = writer.option("parquet.page.row.count.limit", PAGE_ROWS)
        else:
            # Rows from streaming state or multiple batches are spread over many near-empty partitions.
            needs_rebalance = (self._writer and not table.whole) or len(span) > 1
            writer = (rows.hint("rebalance") if needs_rebalance else rows).write
        writer.option("partitionOverwriteMode", "static").parquet(
            self.store.folder(table, span), mode="overwrite"
        )
        self.made.append(self.store.folder(table, span))

    def _draft(
        self,
        table: Table,
        rows: DataFrame,
        size: int,
        key_filter: Transform | None,
        overwrite: bool,
    ) -> None:
        """Stage files for publishing. An alias is only created on a full overwrite, then always kept in sync."""
        spark = self.store.spark
        root = self.store.root
        names = [table.name]
        alias = TABLE_ALIASES.get(table.name)
        if alias and (
            (overwrite and self._write_aliases)
            or files.exists(spark, f"{root}/{alias}")
        ):
            names.append(alias)

        def stage_files(name: str) -> None:
            folder = PublishedFolder(spark, root, name)
            swap = (
                folder.draft_whole(rows, size)
                if overwrite
                else folder.draft_change(rows, size, key_filter, table.fold)
            )
            self._swaps[name] = swap
            self.made += folder.arrivals(swap).values()
            self.superseded |= folder.departures(swap, self.batch_id)

        run_concurrently(spark, *[partial(stage_files, name) for name in names])
