"""Utilities for creating a Spark session and for working with a caller-owned session."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from functools import partial, wraps
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

Result = TypeVar("Result")

SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Streams rebuild the same plans in every micro-batch. These settings make that cheap and let
    # generated code be compiled once and reused across batches and streams.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.sql.codegen.useIdInClassName": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with `SESSION_SETTINGS`. Job results do not depend on these settings."""
    builder = SparkSession.builder.appName("brocante")
    builder = builder.config(map={**SESSION_SETTINGS, **(settings or {})})
    return (builder.master(master) if master else builder).getOrCreate()


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in single-process local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def overrides(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit."""
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> AbstractContextManager[None]:
    """Temporarily apply only those settings that the caller has not already set."""
    unset_names = [name for name in settings if spark.conf.get(name, None) is None]
    return overrides(spark, {name: settings[name] for name in unset_names})


def set_defaults(spark: SparkSession, settings: Mapping[str, str]) -> None:
    """Apply defaults like `default_settings`, but for the rest of the session."""
    for name, value in settings.items():
        spark.conf.set(name, spark.conf.get(name, value))


def shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Delete shuffle files after each action. Intended for steps that all materialize their output."""
    return default_settings(
        spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    )


def in_own_session(operator: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate an operator to run in a copy of its first DataFrame's session, isolating config changes.

    Inputs are transferred to the new session and the result is transferred back. No data is copied.
    """

    @wraps(operator)
    def wrapper(df: DataFrame, *args: object, **kwargs: object) -> DataFrame:
        spark = df.sparkSession
        isolated_session = spark.newSession()
        # With artifact isolation, each session would get its own class loader and recompile its code.
        settings = spark.conf.getAll | {"spark.sql.artifact.isolation.enabled": "false"}
        for name, value in settings.items() - isolated_session.conf.getAll.items():
            isolated_session.conf.set(name, value)
        transfer = partial(_transfer_to_session, isolated_session)
        result = operator(
            *map(transfer, (df, *args)),
            **{name: transfer(value) for name, value in kwargs.items()},
        )
        return _transfer_to_session(spark, result)

    return wrapper


def _transfer_to_session(spark: SparkSession, value: Result) -> Result:
    if not isinstance(value, DataFrame):
        return value
    name = f"brocante_{uuid.uuid4().hex}"
    # Dropping a view uncaches its plan, so add a unique column to avoid matching a cached plan.
    value.withColumn(name, F.lit(name)).createGlobalTempView(name)
    try:
        return spark.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{name}"
        ).drop(name)
    finally:
        spark.catalog.dropGlobalTempView(name)


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Result]
) -> list[Result]:
    """Run independent Spark actions concurrently, wait for all, and raise the first error, if any."""
    with ThreadPoolExecutor(max_workers=len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
