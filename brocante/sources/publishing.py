"""Keep a plain Parquet folder, readable by any tool, in sync with a table's committed rows.

A batch stages new files in ``_drafts`` and moves them into place after it commits. Updates are
copy-on-write: only files containing a changed key are rewritten, apart from occasional small-file
compaction. Replaced files move to ``_retired``, which is never read.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brocante.sources import files

Transform = Callable[[DataFrame], DataFrame]

# A size class is compacted once it has this many files. SIZE_CLASSES are exclusive upper bounds in bytes.
FILES_TO_JOIN = 16
SIZE_CLASSES = (1 << 14, 1 << 18, 1 << 22)

_FILE_BYTES = 1 << 20


class FileSwap(NamedTuple):
    """Names of the files to remove from a published folder and the staged files to add to it."""

    leaving: Sequence[str]
    entering: Sequence[str]


@dataclass(frozen=True)
class PublishedFolder:
    """A published Parquet folder at ``<root>/<name>``."""

    spark: SparkSession
    root: str
    name: str

    @property
    def path(self) -> str:
        return f"{self.root}/{self.name}"

    def draft_whole(self, rows: DataFrame, size: int) -> FileSwap:
        """Stage a full overwrite of the folder. ``size`` is the stored size of ``rows`` in bytes."""
        return FileSwap(
            list(files.sizes(self.spark, self.path)), self._draft(rows, size)
        )

    def draft_change(
        self,
        rows: DataFrame,
        size: int,
        key_filter: Transform | None,
        fold: Transform | None,
    ) -> FileSwap:
        """Stage an upsert, using ``fold`` to merge ``rows`` with the published rows ``key_filter`` selects."""
        file_sizes = files.sizes(self.spark, self.path, "*.parquet")
        reader = self.spark.read.schema(rows.schema)
        matched_files = set()
        if file_sizes and key_filter:
            published_df = reader.parquet(self.path).select("*", "_metadata.file_name")
            matched_files = {
                name
                for (name,) in key_filter(published_df)
                .select("file_name")
                .distinct()
                .collect()
            }
        files_to_rewrite = sorted(matched_files | _select_files_to_compact(file_sizes))
        if files_to_rewrite:
            existing_df = reader.parquet(
                *[f"{self.path}/{name}" for name in files_to_rewrite]
            )
            combined_df = existing_df.withColumn("batch_id", F.lit(0)).union(
                rows.withColumn("batch_id", F.lit(1))
            )
            rows = (fold(combined_df) if matched_files else combined_df).select(
                *rows.columns
            )
        return FileSwap(
            files_to_rewrite,
            self._draft(
                rows, size + sum(file_sizes[name] for name in files_to_rewrite)
            ),
        )

    def show(self, swap: FileSwap, batch_id: int) -> None:
        """Apply a file swap. Idempotent, so an interrupted swap can be resumed."""
        for folder in (self.path, self._retired):
            files.make_folder(self.spark, folder)
        for source, target in (
            self.departures(swap, batch_id) | self.arrivals(swap)
        ).items():
            if files.exists(self.spark, source):
                files.rename(self.spark, source, target)

    def departures(self, swap: FileSwap, batch_id: int) -> dict[str, str]:
        """Map each removed file's published path to its retired path."""
        return {
            f"{self.path}/{name}": f"{self._retired}/{batch_id}-{name}"
            for name in swap.leaving
        }

    def arrivals(self, swap: FileSwap) -> dict[str, str]:
        """Map each added file's staging path to its published path."""
        return {
            f"{self._drafts}/{name}": f"{self.path}/{name}" for name in swap.entering
        }

    @property
    def _retired(self) -> str:
        return f"{self.root}/_retired/{self.name}"

    @property
    def _drafts(self) -> str:
        return f"{self.root}/_drafts/{self.name}"

    def _draft(self, rows: DataFrame, size: int) -> list[str]:
        coalesced_df = rows.coalesce(max(math.ceil(size / _FILE_BYTES), 1))
        coalesced_df.write.parquet(self._drafts, mode="overwrite")
        return list(files.sizes(self.spark, self._drafts, "*.parquet"))


def _select_files_to_compact(file_sizes: Mapping[str, int]) -> set[str]:
    files_by_size_class = defaultdict(list)
    for name, size in file_sizes.items():
        if size < SIZE_CLASSES[-1]:
            files_by_size_class[
                sum(size >= upper_bound for upper_bound in SIZE_CLASSES)
            ].append(name)
    return {
        name
        for names in files_by_size_class.values()
        if len(names) >= FILES_TO_JOIN
        for name in names
    }
