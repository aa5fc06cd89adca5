"""Materialize intermediate results on shared storage so that they survive executor loss."""

from __future__ import annotations

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from brocante.session import is_local
from brocante.sources import files


def get_checkpoint_folder(spark: SparkSession) -> str:
    """The folder that ``spark.checkpoint.dir`` names.

    Only a local session may leave it unset, and then gets a new folder that goes when it ends.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not folder:
        if not is_local(spark):
            raise ValueError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="brocante-")
        atexit.register(shutil.rmtree, folder, ignore_errors=True)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(folder)
    return folder


def create_scratch_folder(spark: SparkSession) -> str:
    """Create an empty folder on shared storage that exists for the lifetime of the application."""
    folder = f"{get_checkpoint_folder(spark)}/brocante-{uuid.uuid4().hex}"
    files.make_temporary_folder(spark, folder)
    return folder


def checkpointed(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to shared storage, for reuse or to truncate its lineage."""
    get_checkpoint_folder(rows.sparkSession)
    return rows.checkpoint()


def materialize_to_parquet(rows: DataFrame) -> DataFrame:
    """Write a DataFrame to Parquet and read it back, so that the optimizer knows its actual size.

    The result of `checkpointed` inherits its plan's size estimate instead. In an iterative
    self-join, that estimate is squared on every iteration until computing it stalls query planning.
    """
    return _materialize_in_folder(create_scratch_folder(rows.sparkSession), rows)


@contextmanager
def passing_tables(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function like `materialize_to_parquet` for large tables, deleting them on context exit."""
    with files.own_folder(spark, create_scratch_folder(spark)) as folder:
        yield partial(_materialize_in_folder, folder)


def _materialize_in_folder(folder: str, rows: DataFrame) -> DataFrame:
    path = f"{folder}/rows-{uuid.uuid4().hex}"
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
