"""Data quality checks to run on the feeds before loading."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    ceil,
    col,
    count,
    count_if,
    length,
    lit,
    min_by,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from tallyhouse.frames import checkpoint, with_computed_columns
from tallyhouse.functions.digests import digest, digest_sum
from tallyhouse.functions.text import BYTE_ORDER_MARK
from tallyhouse.functions.times import day_of
from tallyhouse.operators.joins import lookup
from tallyhouse.sources.csv_feeds import SALES, CsvFeed
from tallyhouse.sources.lines import data_lines
from tallyhouse.sources.sales_lines import timed_till_sales


def audit_shards(feed: CsvFeed, numbered_lines: DataFrame) -> DataFrame:
    """Validate each shard's header and count its valid, rejected and blank lines."""
    is_data = col("line_no") != 1
    line = col("raw_line")
    is_expected_header = ~is_data & line.isin(
        feed.header, BYTE_ORDER_MARK + feed.header
    )
    return (
        feed.parse(numbered_lines)
        .groupBy(lit(feed.name).alias("feed"), "file_name")
        .agg(
            bool_or(is_expected_header).alias("header_ok"),
            count_if(is_data).alias("data_lines"),
            count_if(is_data & col("bad_field").isNull()).alias("clean_lines"),
            count_if(is_data & col("bad_field").isNotNull()).alias("rejected_lines"),
            count_if(is_data & (line == "")).alias("blank_lines"),
        )
        .withColumn("reject_rate", try_divide("rejected_lines", "data_lines"))
    )


def find_resent_shards(numbered_lines: DataFrame) -> DataFrame:
    """Find shards that duplicate an earlier shard's data lines, ignoring line order.

    The original is the shard with the earliest ``arrived_on`` date, with ties broken by file name.
    """
    hashed = with_computed_columns(
        numbered_lines, digest=when(col("line_no") != 1, digest(col("raw_line")))
    )
    content_key = struct(
        count("digest").alias("data_lines"),
        digest_sum(col("digest")).alias("fingerprint"),
    )
    shards = checkpoint(
        hashed.groupBy("file_name")
        .agg(content_key.alias("content"), F.min("arrived_on").alias("arrived_on"))
        .filter(col("content.data_lines") > 0)
    )
    original_file = min_by("file_name", struct("arrived_on", "file_name"))
    return (
        lookup(
            shards,
            shards.groupBy("content").agg(original_file.alias("original_file")),
            "content",
        )
        .filter(col("file_name") != col("original_file"))
        .select("file_name", "original_file", "content.data_lines")
    )


def drop_resent_shards(numbered_lines: DataFrame) -> DataFrame:
    """Drop all lines from duplicate shards, keeping the original shards."""
    return lookup(
        numbered_lines,
        find_resent_shards(numbered_lines).select("file_name"),
        "file_name",
        "left_anti",
    )


def profile_delays(deliveries: DataFrame) -> DataFrame:
    """Build a histogram of delivery delays to help choose a lateness threshold.

    Bucket bounds are powers of two, starting at one second. ``deliveries`` counts each delivery under the
    smallest ``limit_seconds`` it meets, and ``late_share`` is the fraction of all deliveries above that bound.
    """
    delay = (
        (col("received_time") - col("publish_time"))
        .cast("interval second")
        .cast("decimal(20,6)")
    )
    delay_seconds = ceil(delay).cast("bigint")
    next_power_of_two = F.pow(2, length(F.bin(delay_seconds - 1))).cast("bigint")
    upper_bound = when(delay_seconds > 1, next_power_of_two).otherwise(1)
    # An unpartitioned window is safe here: there is only one row per power of two.
    window = Window.orderBy("limit_seconds")
    late_count = F.sum("deliveries").over(
        window.rowsBetween(1, Window.unboundedFollowing)
    )
    total = F.sum("deliveries").over(
        window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    histogram = deliveries.groupBy(upper_bound.alias("limit_seconds")).agg(
        count("*").alias("deliveries")
    )
    return histogram.withColumn("late_share", zeroifnull(late_count) / total)


def reconcile_feeds(csv_lines: DataFrame, till_lines: DataFrame) -> DataFrame:
    """Find line count or unit mismatches between the CSV export and the till log, by day and product."""
    csv_sales = SALES.records(data_lines(csv_lines)).select(
        day_of("time_stamp").alias("sale_date"), "product_name", "units_sold"
    )
    till_log = timed_till_sales(till_lines).select(
        day_of("event_time").alias("sale_date"), "product_name", "quantity"
    )
    return (
        csv_sales.unionByName(till_log, allowMissingColumns=True)
        .groupBy("sale_date", "product_name")
        .agg(
            count("units_sold").alias("csv_lines"),
            count("quantity").alias("tsv_lines"),
            zeroifnull(F.sum("units_sold")).alias("csv_units"),
            zeroifnull(F.sum("quantity")).alias("tsv_units"),
        )
        .filter(
            (col("csv_lines") != col("tsv_lines"))
            | (col("csv_units") != col("tsv_units"))
        )
    )


def find_duplicate_keys(df: DataFrame, key_cols: list[str]) -> DataFrame:
    """Return duplicate keys with their total (``row_count``) and distinct (``versions``) row counts."""
    return (
        df.groupBy(*df.columns)
        .agg(count("*").alias("_copies"))
        .groupBy(*key_cols)
        .agg(F.sum("_copies").alias("row_count"), count("*").alias("versions"))
        .filter(col("row_count") > 1)
    )
