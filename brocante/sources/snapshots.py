"""Publish full-table Parquet snapshots and read output folders on a best-effort basis."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from functools import partial
from urllib.parse import unquote

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from brocante.operators.joins import union_by_name
from brocante.schema import TABLE_ALIASES, folder_names
from brocante.session import run_concurrently
from brocante.sources.ownership import ForeignOutputError, get_table_owner
from brocante.sources.tables import conform_to_schema, create_empty_table

OUTPUT_TABLES = ("vertices", "edges", "kpis", "windows")

_NO_DATA_ERROR_CLASSES = ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA")
_TOLERANT_READ_OPTIONS = {
    "recursiveFileLookup": True,
    "pathGlobFilter": "*.parquet",
    "ignoreCorruptFiles": True,
    "ignoreMissingFiles": True,
}


def write_snapshot(df: DataFrame, folder: str, mode: str = "overwrite") -> DataFrame:
    """Write a DataFrame to a Parquet folder and read the folder back. Write errors propagate."""
    df.write.parquet(folder, mode=mode)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def publish(df: DataFrame, output_dir: str, table: str) -> DataFrame:
    """Overwrite an output table and its alias. Raise if a job that commits batches owns the table."""
    if owner := get_table_owner(df.sparkSession, output_dir, table):
        raise ForeignOutputError(f"{output_dir}/{table} belongs to the {owner} job")
    published_df = write_snapshot(df, f"{output_dir}/{table}")
    if table in TABLE_ALIASES:
        write_snapshot(published_df, f"{output_dir}/{TABLE_ALIASES[table]}")
    return published_df


def read_tolerant(
    spark: SparkSession, folder: str, schema: str | None = None
) -> DataFrame:
    """Recursively load all readable Parquet files in a folder and union them by column name.

    A missing or empty folder gives an empty table. Values are cast to ``schema`` if provided.
    Otherwise the file schemas are merged, and columns with conflicting types are cast to string
    unless all the types are numeric. Corrupt files are silently skipped, so use this for display
    only, not for jobs that need complete results.
    """
    dfs = _read_compatible_groups(spark, [folder])
    if schema:
        return union_by_name(
            create_empty_table(spark, schema),
            *[conform_to_schema(df, schema) for df in dfs],
        )
    column_types = defaultdict(set)
    for column in (column for df in dfs for column in df.schema):
        column_types[column.name].add(
            isinstance(column.dataType, NumericType) or column.dataType
        )
    casts = [
        {
            name: df[name].cast("string")
            for name in df.columns
            if len(column_types[name]) > 1
        }
        for df in dfs
    ]
    return union_by_name(
        *[df.withColumns(exprs) for df, exprs in zip(dfs, casts)]
        or [spark.range(0).drop("id")]
    )


def _read_compatible_groups(spark: SparkSession, paths: list[str]) -> list[DataFrame]:
    """Read the files as one DataFrame, recursively bisecting the file list if schemas cannot be merged."""
    try:
        return [
            spark.read.options(**_TOLERANT_READ_OPTIONS, mergeSchema=True).parquet(
                *paths
            )
        ]
    except AnalysisException as error:
        if error.getCondition() not in _NO_DATA_ERROR_CLASSES:
            raise
        return []
    except Py4JJavaError as error:
        if "CANNOT_MERGE_SCHEMAS" not in str(error):
            raise
    paths = sorted(
        map(
            unquote,
            spark.read.options(**_TOLERANT_READ_OPTIONS)
            .load(paths, "binaryFile")
            .inputFiles(),
        )
    )
    middle = len(paths) // 2
    return _read_compatible_groups(spark, paths[:middle]) + _read_compatible_groups(
        spark, paths[middle:]
    )


def read_first_non_empty(
    spark: SparkSession, output_dir: str, names: Sequence[str]
) -> tuple[str | None, DataFrame]:
    """Return the name and contents of the first folder with rows, or None and an empty table."""
    for name in names:
        df = read_tolerant(spark, f"{output_dir}/{name}")
        if df.columns and not df.isEmpty():
            return name, df
    return None, spark.range(0).drop("id")


def describe_output(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return the resolved ``folder`` and the ``row_count`` of each output table."""

    def describe_table(table: str) -> DataFrame:
        folder, df = read_first_non_empty(spark, output_dir, folder_names(table))
        return df.select(
            F.lit(table).alias("table_name"),
            F.lit(folder).cast("string").alias("folder"),
            F.count("*").alias("row_count"),
        )

    summaries = run_concurrently(
        spark, *[partial(describe_table, table) for table in OUTPUT_TABLES]
    )
    return union_by_name(*summaries)
