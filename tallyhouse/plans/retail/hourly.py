"""Till line counts over sliding one-hour windows."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, concat_ws, count

from tallyhouse.frames import checkpoint
from tallyhouse.functions.times import (
    WINDOW_LENGTH,
    WINDOW_SLIDE,
    iso_format,
    sliding_window,
    time_literal,
    window_bounds,
)
from tallyhouse.sinks.files import write_delimited
from tallyhouse.sources.lines import Paths, read_lines
from tallyhouse.sources.sales_lines import with_event_time


def assign_event_times(lines: DataFrame, run_time: datetime) -> DataFrame:
    """Add ``event_time`` to each line, falling back to ``run_time`` when it is missing."""
    return with_event_time(lines).withColumn(
        "event_time", coalesce("event_time", time_literal(run_time))
    )


def count_lines_per_window(
    events: DataFrame, length: str = WINDOW_LENGTH, slide: str = WINDOW_SLIDE
) -> DataFrame:
    """Count lines per non-empty sliding ``event_time`` window, for batch or streaming input."""
    counts = events.groupBy(sliding_window("event_time", length, slide)).agg(
        count("*").alias("line_count")
    )
    return counts.select(*window_bounds(), "line_count")


def with_window_labels(counts: DataFrame) -> DataFrame:
    """Label each count's ``window`` with its ISO-8601 start and end, separated by a space."""
    label = concat_ws(
        " ", iso_format(col("window_start")), iso_format(col("window_end"))
    )
    return counts.select(label.alias("window"), "line_count")


def run_hourly_sales(
    spark: SparkSession,
    source: Paths,
    output: str,
    run_time: datetime | None = None,
    length: str = WINDOW_LENGTH,
    slide: str = WINDOW_SLIDE,
) -> DataFrame:
    """Write a ``start end,count`` line for each sliding window with at least one till line."""
    events = assign_event_times(
        read_lines(spark, source), run_time or datetime.now(UTC)
    )
    counts = checkpoint(count_lines_per_window(events, length, slide))
    write_delimited(with_window_labels(counts), output)
    return counts
