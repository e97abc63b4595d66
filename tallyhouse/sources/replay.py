"""Replay captured feeds as files so batch and streaming jobs can reprocess them."""

import itertools
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    concat,
    date_from_unix_date,
    explode,
    floor,
    lit,
    monotonically_increasing_id,
    percentile_approx,
    replace,
    shiftleft,
    spark_partition_id,
    unix_date,
    url_encode,
    when,
)

from tallyhouse.frames import checkpoint
from tallyhouse.functions.text import BYTE_ORDER_MARK
from tallyhouse.functions.times import epoch_seconds, event_time
from tallyhouse.operators.joins import lookup
from tallyhouse.session import shuffle_partitions
from tallyhouse.sources.lines import SHARD_FOLDER_KEY, data_lines
from tallyhouse.storage import scratch_folder

MIN_LINES_PER_PART = 10_000
_PARTS_PER_TASK = 8
_MAX_LOG_SPAN_SECONDS = 14 * 24 * 3600

# Readers strip one CR before each LF, so writing CRLF preserves a trailing CR in the data.
# Override the session's maxRecordsPerFile so files are not split, as their first lines get special handling.
_WRITE_OPTIONS = {"lineSep": "\r\n", "maxRecordsPerFile": "0"}


def write_log(lines: DataFrame, folder: str) -> None:
    """Append lines to a directory of text files, for jobs that ignore file boundaries and line order."""
    line = col("raw_line")
    # Readers strip a byte order mark at the start of a file, so duplicate it to preserve the original.
    is_first_line = monotonically_increasing_id() == shiftleft(
        spark_partition_id().cast("bigint"), 33
    )
    escaped_line = when(
        is_first_line & line.startswith(BYTE_ORDER_MARK),
        concat(lit(BYTE_ORDER_MARK), line),
    )
    lines.select(escaped_line.otherwise(line)).write.mode("append").options(
        **_WRITE_OPTIONS
    ).text(folder)


def write_shards(
    lines: DataFrame, folder: str, min_lines_per_part: int = MIN_LINES_PER_PART
) -> None:
    """Append each file in a line table to ``folder`` as a shard directory of ordered part files.

    Splitting into parts spreads a large file across tasks. Each part starts with the source file's header.
    """
    num_partitions = shuffle_partitions(lines.sparkSession)
    lines_per_part = max(
        min_lines_per_part, lines.count() // (_PARTS_PER_TASK * num_partitions)
    )
    sharded_df = lines.select(
        replace(url_encode("file_name"), lit("+"), lit("%20")).alias(SHARD_FOLDER_KEY),
        floor(col("line_no") / lines_per_part).alias("part"),
        "line_no",
        "raw_line",
    )
    header = F.max(when(col("line_no") == 1, col("raw_line")))
    headers_df = (
        sharded_df.groupBy(SHARD_FOLDER_KEY)
        .agg(
            collect_set("part").alias("parts"),
            coalesce(header, lit("")).alias("raw_line"),
        )
        .select(SHARD_FOLDER_KEY, explode("parts").alias("part"), "raw_line")
    )
    (
        data_lines(sharded_df)
        .unionByName(headers_df, allowMissingColumns=True)
        .repartition(num_partitions, SHARD_FOLDER_KEY, "part")
        .sortWithinPartitions(SHARD_FOLDER_KEY, "part", "line_no")
        .drop("line_no")
        .write.mode("append")
        .partitionBy(SHARD_FOLDER_KEY, "part")
        .options(**_WRITE_OPTIONS)
        .text(folder)
    )


@contextmanager
def as_log(lines: DataFrame) -> Iterator[str]:
    """Write lines as text files in a temporary directory and yield its path."""
    with scratch_folder(lines.sparkSession, "log") as folder:
        write_log(lines, folder)
        yield folder


@contextmanager
def as_shards(lines: DataFrame) -> Iterator[str]:
    """Write a line table as shards in a temporary directory and yield its path."""
    with scratch_folder(lines.sparkSession, "shards") as folder:
        write_shards(lines, folder)
        yield folder


def split_into_batches(
    df: DataFrame, range_col: Column, num_batches: int
) -> list[DataFrame]:
    """Split rows into contiguous, non-overlapping, equal-width ranges of an integer column."""
    return [
        df.filter(range_col.between(*bounds))
        for bounds in _compute_range_bounds(df, range_col, num_batches)
    ]


def split_by_date_range(
    df: DataFrame, date_col: str, num_batches: int
) -> list[DataFrame]:
    """Split rows like `split_into_batches` on a date column, using filters that can be pushed down to the scan."""
    date_ranges = (
        (date_from_unix_date(lit(day)) for day in bounds)
        for bounds in _compute_range_bounds(df, unix_date(date_col), num_batches)
    )
    return [df.filter(col(date_col).between(*bounds)) for bounds in date_ranges]


def with_arrival_times(lines: DataFrame) -> DataFrame:
    """Infer ``arrived_at`` from each file's latest event time, for logs captured without arrival times.

    Times more than 14 days after the file's median are ignored as outliers. Files with no event
    time get the latest arrival time across all files.
    """
    events_df = lines.select(
        "file_name", event_time(col("raw_line")).alias("event_time")
    )
    event_seconds = epoch_seconds(col("event_time"))
    medians_df = events_df.groupBy("file_name").agg(
        percentile_approx(event_seconds, 0.5).alias("median")
    )
    valid_df = lookup(events_df, medians_df, "file_name").filter(
        event_seconds <= col("median") + _MAX_LOG_SPAN_SECONDS
    )
    arrivals_df = checkpoint(
        valid_df.groupBy("file_name").agg(F.max("event_time").alias("arrived_at"))
    )
    latest_arrival = lit(
        arrivals_df.agg(F.max("arrived_at").cast("string")).first()[0] or "1970-01-01"
    ).cast("timestamp_ntz")
    return lookup(lines, arrivals_df, "file_name", "left").withColumn(
        "arrived_at", coalesce("arrived_at", latest_arrival)
    )


def _compute_range_bounds(
    df: DataFrame, range_col: Column, num_ranges: int
) -> list[tuple[int, int]]:
    min_value, max_value = (
        bound or 0 for bound in df.agg(F.min(range_col), F.max(range_col)).first()
    )
    boundaries = [
        min_value + (max_value + 1 - min_value) * i // num_ranges
        for i in range(num_ranges + 1)
    ]
    return [
        (start, next_start - 1) for start, next_start in itertools.pairwise(boundaries)
    ]
