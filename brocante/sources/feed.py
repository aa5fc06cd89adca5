"""Read and write the event feed, a folder of JSON Lines files with one event per line.

Blank lines and in-progress files (prefixed with ``.`` or ``_``) are ignored. Numbers in string
fields keep their original formatting, and non-numeric prices become null. A line that is not a
complete JSON object becomes an all-null row, so malformed input cannot fail a job. Feed folders
and captured lines share one parser, which keeps the jobs and the quarantine consistent.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from brocante.functions.columns import evaluate_once
from brocante.functions.measures import finite_or_null
from brocante.functions.times import format_event_time, to_utc_ntz
from brocante.schema import EVENT_COLUMNS, EVENT_SCHEMA, parse_column_types

FILES_PER_BATCH = 5
# File name prefixes that mark a file as still being written.
HIDDEN_FILE_PREFIXES = "._"

# Spark stores the raw line in this column if any part of it fails to parse.
_CORRUPT_RECORD_COLUMN = "faulty_line"
_RECORD_SCHEMA = f"{EVENT_SCHEMA}, {_CORRUPT_RECORD_COLUMN} string"
_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
}
_FOLDER_OPTIONS = {"lineSep": "\n", "pathGlobFilter": f"[!{HIDDEN_FILE_PREFIXES}]*"}

# Matches JSON numbers in string fields. They are quoted before parsing so Spark does not reformat them.
_TEXT_FIELDS = "|".join(
    name
    for name, dtype in parse_column_types(EVENT_SCHEMA).items()
    if dtype == "string"
)
_NUMERIC_TEXT_FIELD_PATTERN = rf'("(?:{_TEXT_FIELDS})"\s*:\s*)(-?(?:0|[1-9]\d*)(?:\.\d+)?(?:[eE][+-]?\d+)?)(?=\s*[,}}])'


def read_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Read and parse all events in the folder without validating them."""
    return _events(spark.read.options(**_FOLDER_OPTIONS).text(folder))


def stream_feed(
    spark: SparkSession, folder: str, files_per_batch: int | None = FILES_PER_BATCH
) -> DataFrame:
    """Stream each file in the folder once, oldest first. ``files_per_batch=None`` disables the rate limit."""
    rate_limit = {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}
    return _events(
        spark.readStream.options(**_FOLDER_OPTIONS, **rate_limit).text(folder)
    )


def write_feed(events: DataFrame, folder: str) -> None:
    """Append events with parsed timestamps to a feed folder, in UTC and with prices rounded to cents.

    Spark stages its output in a hidden subfolder, so streaming readers see only complete files.
    """
    normalized = {
        "timestamp": format_event_time(to_utc_ntz("timestamp_ts")),
        "price": F.round(finite_or_null(F.col("price")), 2),
    }
    output_df = events.withColumns(normalized).select(*EVENT_COLUMNS)
    output_df.write.json(folder, mode="append", ignoreNullFields=False)


def filter_visible_lines(feed_lines: DataFrame) -> DataFrame:
    """Drop blank lines and lines of hidden files from a captured feed (``file_name``, ``line``)."""
    is_hidden = F.substring("file_name", 1, 1).isin(*HIDDEN_FILE_PREFIXES)
    return feed_lines.filter(~is_hidden & ~_is_blank(F.col("line")))


def decode_lines(feed_lines: DataFrame) -> DataFrame:
    """Parse the visible lines of a captured feed, adding the event fields and ``is_object``."""
    return _parse_event_fields(filter_visible_lines(feed_lines))


def _events(raw_lines: DataFrame) -> DataFrame:
    return _parse_event_fields(
        raw_lines.toDF("line").filter(~_is_blank(F.col("line")))
    ).select(*EVENT_COLUMNS)


def _parse_event_fields(lines: DataFrame) -> DataFrame:
    """Add the event fields, nulling the NaN prices and partially parsed truncated lines that Spark accepts."""
    record = F.from_json(
        F.regexp_replace("line", _NUMERIC_TEXT_FIELD_PATTERN, '$1"$2"'),
        _RECORD_SCHEMA,
        _JSON_OPTIONS,
    )
    fields = {name: F.col("record")[name] for name in EVENT_COLUMNS} | {
        "price": finite_or_null(F.col("record.price"))
    }
    sanitized_fields = [
        F.when(F.col("is_object"), value).alias(name) for name, value in fields.items()
    ]
    return (
        lines.withColumn("record", evaluate_once(record))
        .withColumn("is_object", evaluate_once(_is_json_object()))
        .select(*lines.columns, *sanitized_fields, "is_object")
    )


def _is_blank(line: Column) -> Column:
    return line.rlike(r"(?U)\A\s*\z")


def _is_json_object() -> Column:
    """Check whether a line is a complete JSON object. Only corrupt records are re-parsed."""
    trimmed = F.btrim("line", F.lit(" \t\r\n"))
    corrupt = F.col("record")[_CORRUPT_RECORD_COLUMN]
    return (
        trimmed.startswith("{")
        & trimmed.endswith("}")
        & (corrupt.isNull() | F.try_parse_json(corrupt).isNotNull())
    )
