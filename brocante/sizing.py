"""Task size limits for jobs that group by high-cardinality keys.

Spark sizes tasks by compressed bytes. An event takes about 15 bytes compressed, but several hundred
once expanded into a hash table. With these settings, larger inputs increase the number of tasks
rather than their size. Each Parquet row group is still read by a single task.
"""

from __future__ import annotations

import inspect
import math
import re
from collections.abc import Callable
from contextlib import AbstractContextManager
from functools import wraps
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from brocante.session import in_own_session, overrides, get_shuffle_partitions
from brocante.sources import files

# Maximum bytes per task, for file splits and coalesced shuffle partitions.
TASK_BYTES = 8 * 1024 * 1024
# Input file bytes per shuffle partition.
PARTITION_BYTES = 4 * 1024 * 1024


def get_input_bytes(*tables: DataFrame) -> int:
    """Return the total size in bytes of the DataFrames' input files."""
    paths = {
        unquote(path).rpartition("/") for table in tables for path in table.inputFiles()
    }
    sizes_by_folder = {
        folder: files.sizes(tables[0].sparkSession, folder)
        for folder in {path[0] for path in paths}
    }
    return sum(sizes_by_folder[folder].get(name, 0) for folder, _, name in paths)


def get_task_size_settings(spark: SparkSession) -> dict[str, str]:
    """Return settings that cap task size at `TASK_BYTES`, preserving any lower session limits."""
    names = (
        "spark.sql.files.maxPartitionBytes",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes",
    )
    return {
        name: str(
            min(
                _parse_byte_size(spark.conf.get(name, None) or str(TASK_BYTES)),
                TASK_BYTES,
            )
        )
        for name in names
    }


def min_shuffle_partitions(
    spark: SparkSession, partitions: float
) -> AbstractContextManager[None]:
    """Temporarily apply `get_task_size_settings` and use at least ``partitions`` shuffle partitions."""
    num_partitions = max(get_shuffle_partitions(spark), math.ceil(partitions))
    return overrides(
        spark,
        get_task_size_settings(spark)
        | {"spark.sql.shuffle.partitions": str(num_partitions)},
    )


def small_tasks(*tables: DataFrame) -> AbstractContextManager[None]:
    """Temporarily apply `min_shuffle_partitions` with a partition count based on input file size."""
    return min_shuffle_partitions(
        tables[0].sparkSession, get_input_bytes(*tables) / PARTITION_BYTES
    )


def in_small_tasks(operator: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Apply `in_own_session` and `small_tasks` to an operator that materializes its result.

    Files are split using the settings of the session that opened them, so `get_task_size_settings`
    is also applied to the caller's session while the operator runs.
    """

    @in_own_session
    def run_isolated(*args: object, **kwargs: object) -> DataFrame:
        with small_tasks(
            *[
                value
                for value in (*args, *kwargs.values())
                if isinstance(value, DataFrame)
            ]
        ):
            return operator(*args, **kwargs)

    @wraps(operator)
    def wrapper(*args: object, **kwargs: object) -> DataFrame:
        bound_args = inspect.signature(operator).bind(*args, **kwargs)
        spark = bound_args.args[0].sparkSession
        with overrides(spark, get_task_size_settings(spark)):
            return run_isolated(*bound_args.args, **bound_args.kwargs)

    return wrapper


def _parse_byte_size(size: str) -> int:
    number, unit = re.match(r"\s*(\d+)([kmgtp]?)", size.lower()).groups()
    return int(number) * 1024 ** " kmgtp".index(unit)
