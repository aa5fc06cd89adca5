"""Harness for running the application in an isolated test directory."""

from __future__ import annotations

from dataclasses import dataclass
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from brocante import application
from brocante.sources.feed import stream_feed
from brocante.streaming.jobs import JobFolders
from tests.compare import collect_sorted_rows


@dataclass
class InstallationFolders:
    """The feed, output and checkpoint directories of a test installation."""

    spark: SparkSession
    feed: Path
    output: Path
    checkpoints: Path

    @classmethod
    def under(cls, spark: SparkSession, root: Path) -> InstallationFolders:
        return cls(spark, root / "feed", root / "output", root / "checkpoints")

    @property
    def folders(self) -> JobFolders:
        return JobFolders(str(self.output), str(self.checkpoints))

    def stream(self, files_per_batch: int = 5) -> DataFrame:
        return stream_feed(self.spark, str(self.feed), files_per_batch)

    def catch_up(self, **options: object) -> None:
        paths = map(str, (self.feed, self.output, self.checkpoints))
        application.run(self.spark, *paths, interval=None, **options)

    def rebuild(self) -> None:
        application.rebuild(self.spark, str(self.feed), str(self.output))

    def status(self) -> tuple:
        (row,) = collect_sorted_rows(application.status(self.spark, str(self.output)))
        return row

    def shown(self, table_name: str) -> list[tuple]:
        """Read a table's Parquet files recursively and return the rows a non-Spark reader would see."""
        paths = (self.output / table_name).rglob("*.parquet")
        tables = [
            pq.read_table(path, coerce_int96_timestamp_unit="us") for path in paths
        ]
        return collect_sorted_rows(pa.concat_tables(tables)) if tables else []
