"""Which job a table's folder belongs to, so that no other writes into it and readers find it."""

from __future__ import annotations

from pyspark.sql import SparkSession

from brocante.schema import folder_names
from brocante.sources import files


class ForeignOutputError(RuntimeError):
    """Raised when a folder holds output from another job, or the same job with a different checkpoint."""


def get_table_owner(spark: SparkSession, root: str, table: str) -> str | None:
    """Return the job that owns an output table, or None if it is unclaimed."""
    owner_path = f"{root}/_owners/{table}"
    return (
        files.read_text(spark, owner_path) if files.exists(spark, owner_path) else None
    )


def claim_table(
    spark: SparkSession, root: str, table: str, job: str, adopt: bool = False
) -> None:
    """Register a job as a table's owner. An existing unowned folder is rejected unless ``adopt`` is set."""
    owner = get_table_owner(spark, root, table)
    if owner == job:
        return
    if owner:
        raise ForeignOutputError(f"{root}/{table} belongs to the {owner} job")
    for name in folder_names(table):
        if not adopt and files.exists(spark, f"{root}/{name}"):
            raise ForeignOutputError(f"{root}/{name} was not written by the {job} job")
    files.write_text(spark, f"{root}/_owners/{table}", job)
