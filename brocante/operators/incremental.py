"""Incremental lookups and appends that use predicate pushdown to minimize reads of a stored table."""

from __future__ import annotations

from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from brocante.functions.times import DAY, HOUR, period_index
from brocante.operators.joins import null_safe_semi_join, null_safe_anti_join
from brocante.sources.store import Batch, Table

# Maximum number of key literals and time ranges to push down into the scan filter.
MAX_PUSHDOWN_KEYS = 2000
MAX_PUSHDOWN_RANGES = 64


def looked_up(stored: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the stored rows that match a row of ``keys``, which is read twice.

    Filters on the first timestamp column and, for small key sets, the first string column are pushed
    down to skip day partitions, files and pages. A semi join then guarantees an exact result.
    """
    time_columns, string_columns = (
        [name for name, dtype in keys.dtypes if dtype == target]
        for target in ("timestamp", "string")
    )
    key_rows = keys.withColumns(
        {name: F.unix_seconds(name) for name in time_columns}
    ).take(MAX_PUSHDOWN_KEYS + 1)
    if not key_rows:
        return stored.limit(0)
    if len(key_rows) <= MAX_PUSHDOWN_KEYS:
        for name in time_columns[:1]:
            stored = prune_by_time_ranges(
                stored, name, [(row[name], row[name]) for row in key_rows]
            )
        for name in string_columns[:1]:
            stored = stored.filter(
                _null_safe_isin(name, {row[name] for row in key_rows})
            )
    elif time_columns:
        # Safe to collect: the number of distinct hours is bounded by the time span of the keys.
        hours = (
            keys.select(period_index(time_columns[0], HOUR) * HOUR).distinct().collect()
        )
        stored = prune_by_time_ranges(
            stored, time_columns[0], [(start, start + HOUR - 1) for (start,) in hours]
        )
    return null_safe_semi_join(stored, keys)


def prune_by_time_ranges(
    stored: DataFrame, time_column: str, periods: list[tuple[int, int]]
) -> DataFrame:
    """Return a superset of the rows whose ``time_column`` is within ``periods`` (inclusive epoch seconds).

    Periods must be identical or disjoint. They are merged across all but the widest gaps.
    """
    periods = sorted(set(periods))
    gaps = sorted(
        ((end, start) for (_, end), (start, _) in pairwise(periods)),
        key=lambda gap: gap[0] - gap[1],
    )
    bounds = [
        periods[0][0],
        *[bound for gap in sorted(gaps[: MAX_PUSHDOWN_RANGES - 1]) for bound in gap],
        periods[-1][1],
    ]
    ranges = list(zip(bounds[::2], bounds[1::2]))
    if "event_day" in stored.columns:
        day_filters = {
            f"unix_date(event_day) BETWEEN {start // DAY} AND {end // DAY}"
            for start, end in ranges
        }
        stored = stored.filter(" OR ".join(day_filters))
    time_filters = [
        f"{time_column} >= timestamp_seconds({start}) AND {time_column} < timestamp_seconds({end + 1})"
        for start, end in ranges
    ]
    return stored.filter(" OR ".join(time_filters))


def read_matching_rows(batch: Batch, table: Table, keys: DataFrame) -> DataFrame:
    """Read the rows that match ``keys`` from the table as it was before this batch."""
    return batch.store.read(
        table, lambda stored: looked_up(stored, batch.cache(keys.distinct()))
    )


def append_new_rows(batch: Batch, table: Table, rows: DataFrame) -> DataFrame:
    """Append the distinct rows that are not already in the table, and return them."""
    rows = rows.select(*table.columns)
    return batch.write(
        table,
        null_safe_anti_join(rows.distinct(), read_matching_rows(batch, table, rows)),
    )


def _null_safe_isin(name: str, values: set[str | None]) -> Column:
    matches_non_null = F.col(name).isin(*values - {None})
    return (
        matches_non_null | F.col(name).isNull() if None in values else matches_non_null
    )
