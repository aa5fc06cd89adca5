"""Join helpers that handle data skew by salting hot keys."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from brocante.session import get_shuffle_partitions, run_concurrently

# Keys with more than HOT_KEY_ROWS rows are salted. When the table size is known, so are keys that
# exceed both the average partition size and HOT_KEY_MIN_ROWS.
HOT_KEY_ROWS = 50_000
HOT_KEY_MIN_ROWS = 200
# Salt buckets per key are capped at the shuffle partition count or this value, whichever is larger.
SALT_ALLOWANCE = 64
BROADCAST_BYTES = 64 * 1024 * 1024

SALT_COLUMN = "salt"

# Expected sample size for a key at the hot key threshold, which gives about 5% estimation error.
_PROBE_ROWS = 400


@dataclass(frozen=True)
class HotKeys:
    """Skewed keys with too many rows for a single task, identified by their hashes.

    ``salts`` maps each hash to a number of salt buckets. A hot key's rows are distributed across its
    buckets, and matching rows on the other side of the join are replicated to each. Other keys are unaffected.
    """

    salts: Mapping[int, int]

    @classmethod
    def find(
        cls, rows: DataFrame, key: Sequence[str], min_rows: int | None = None
    ) -> HotKeys:
        """Estimate the row count per key from a sample of ``rows``, and select hot keys with `largest`.

        The estimate only affects how rows are distributed across tasks, never the result.
        """
        sample_fraction = min(1.0, _PROBE_ROWS / (min_rows or HOT_KEY_ROWS))
        sampled_keys = rows.select(*key).sample(sample_fraction, seed=0)
        key_counts = sampled_keys.groupBy(*key).agg(
            (F.count("*") / sample_fraction).alias("estimate")
        )
        return cls.largest(key_counts, key, "estimate", min_rows)

    @classmethod
    def largest(
        cls,
        key_counts: DataFrame,
        key: Sequence[str],
        size: str,
        min_rows: int | None = None,
    ) -> HotKeys:
        """Select the largest hot keys by the ``size`` column, up to four per shuffle partition.

        Any key beyond that limit fills less than a quarter of an average partition.
        """
        num_partitions = get_shuffle_partitions(key_counts.sparkSession)
        min_rows = min_rows or HOT_KEY_ROWS
        # Round up to a power of four to limit the number of distinct bucket counts.
        target_buckets = F.pow(4, F.ceil(F.log(4.0, F.col(size) / min_rows)) + 1)
        num_buckets = F.least(
            target_buckets, F.lit(max(num_partitions, SALT_ALLOWANCE))
        ).cast("int")
        hot_key_counts = key_counts.filter(F.col(size) > min_rows).orderBy(F.desc(size))
        return cls(
            dict(
                hot_key_counts.select(F.xxhash64(*key), num_buckets).take(
                    4 * num_partitions
                )
            )
        )

    def join_key(self, key: Sequence[str]) -> list[str]:
        """Return the join columns, including the salt column if there are hot keys."""
        return [*key, SALT_COLUMN] if self.salts else list(key)

    def holds(self, key: Sequence[str]) -> Column:
        """Return a boolean column that is true for rows with a hot key."""
        return self._salts_of(key) > 1

    def scatter(
        self, rows: DataFrame, key: Sequence[str], by: Sequence[Column | str] = ()
    ) -> DataFrame:
        """Salt each row of a hot key by hashing its contents, so that retries are deterministic.

        If ``by`` is given, rows with equal values in those columns get the same salt.
        """
        if not self.salts:
            return rows
        return rows.withColumn(
            SALT_COLUMN, F.pmod(F.hash(*(by or rows.columns)), self._salts_of(key))
        )

    def copy(self, rows: DataFrame, key: Sequence[str]) -> DataFrame:
        """Replicate each row of a hot key once per salt bucket."""
        if not self.salts:
            return rows
        return rows.withColumn(
            SALT_COLUMN, F.explode(F.sequence(F.lit(0), self._salts_of(key) - 1))
        )

    def _salts_of(self, key: Sequence[str]) -> Column:
        # Use a SQL string to send thousands of hashes to the JVM in a single call.
        def has_bucket_count(count: int) -> Column:
            hashes = ", ".join(
                f"{key_hash}L"
                for key_hash, num_buckets in self.salts.items()
                if num_buckets == count
            )
            return F.expr(f"xxhash64({', '.join(key)}) IN ({hashes})")

        cases = [
            F.when(has_bucket_count(count), count)
            for count in sorted(set(self.salts.values()))
        ]
        return F.coalesce(*cases, F.lit(1))


def compute_skew_threshold(spark: SparkSession, total_rows: int) -> int:
    """Return the maximum number of rows a key can have without being salted."""
    return min(
        max(total_rows // get_shuffle_partitions(spark), HOT_KEY_MIN_ROWS), HOT_KEY_ROWS
    )


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    key: str | Sequence[str],
    how: str = "inner",
    hot: HotKeys | None = None,
) -> DataFrame:
    """Perform an inner, left or anti join, salting the hot keys of ``rows`` to spread them across tasks.

    Unless ``hot`` is given, ``rows`` is scanned again to detect hot keys and should be checkpointed.
    The join key must have the same data types on both sides.
    """
    key = [key] if isinstance(key, str) else key
    hot = hot or HotKeys.find(rows, key)
    return (
        hot.scatter(rows, key)
        .join(hot.copy(lookup, key), hot.join_key(key), how)
        .drop(SALT_COLUMN)
    )


def skew_aware_join(
    rows: DataFrame, lookup: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Apply `salted_join` to materialized rows, salting keys that exceed `compute_skew_threshold`."""
    hot = HotKeys.find(
        rows, [key], compute_skew_threshold(rows.sparkSession, rows.count())
    )
    return salted_join(rows, lookup, key, how, hot)


def fanout_join(
    rows: DataFrame, others: DataFrame, key: Sequence[str], min_rows: int
) -> DataFrame:
    """Perform an inner join with many matches per row, using ``min_rows`` as the hot key threshold.

    Spark sizes tasks by their input, so it would assign a small input with a large output to a single
    task. Both sides are repartitioned explicitly to prevent this.
    """
    hot = HotKeys.find(rows, key, min_rows)
    num_partitions = get_shuffle_partitions(rows.sparkSession)
    join_key = hot.join_key(key)
    salted_rows = hot.scatter(rows, key).repartition(num_partitions, *join_key)
    return salted_rows.join(
        hot.copy(others, key).repartition(num_partitions, *join_key), join_key
    ).drop(SALT_COLUMN)


def salted_lookup_join(rows: DataFrame, **lookups: DataFrame) -> DataFrame:
    """Apply an inner `salted_join` with each lookup table, using its keyword name as the join key."""
    detection_jobs = [partial(HotKeys.find, rows, [key]) for key in lookups]
    for (key, lookup), hot in zip(
        lookups.items(), run_concurrently(rows.sparkSession, *detection_jobs)
    ):
        rows = salted_join(rows, lookup, key, hot=hot)
    return rows


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Estimate a flat DataFrame's size and add a broadcast hint if it fits; otherwise it will be shuffled."""
    string_sizes = [
        F.zeroifnull(F.octet_length(name))
        for name, dtype in rows.dtypes
        if dtype == "string"
    ]
    (estimated_bytes,) = rows.agg(
        F.sum(sum(string_sizes, F.lit(16 * len(rows.columns))))
    ).first()
    return F.broadcast(rows) if (estimated_bytes or 0) <= BROADCAST_BYTES else rows


def null_safe_semi_join(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows that match a row of ``keys`` on all its columns, using null-safe equality.

    A small key set is broadcast, so a large table is filtered without a shuffle.
    """
    renamed_keys = keys.toDF(*[f"wanted_{name}" for name in keys.columns])
    join_conditions = [
        F.col(name).eqNullSafe(F.col(f"wanted_{name}")) for name in keys.columns
    ]
    return rows.join(broadcast_if_small(renamed_keys), join_conditions, "left_semi")


def null_safe_anti_join(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows that match no row of ``keys`` on all its columns, using null-safe equality."""
    renamed_keys = keys.toDF(*[f"known_{name}" for name in keys.columns])
    join_conditions = [
        F.col(name).eqNullSafe(F.col(f"known_{name}")) for name in keys.columns
    ]
    return rows.join(renamed_keys, join_conditions, "left_anti")


def union_by_name(*tables: DataFrame) -> DataFrame:
    """Union the tables by column name, filling missing columns with null.

    Grouping the result can replace an outer join, and partially aggregates hot keys before the shuffle.
    """
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tables)
