"""Individual steps of the retail jobs, from parsing raw lines to totals and windowed aggregates."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct

from tallyhouse.functions import text, times
from tallyhouse.operators.ranking import top
from tallyhouse.plans.retail import hourly, revenue, sellers
from tallyhouse.plans.wines.search import SEARCH_TERM, filter_lines_containing
from tallyhouse.sources.sales_lines import (
    parse_offers,
    parse_plain_sales,
    parse_till_log,
    filter_valid_rows,
    with_event_time,
)
from tallyhouse.sources.tables import CAPTURE_TIME, read_table

_LINE_KEY = ["file_name", "line_no"]


def filter_contains(
    spark: SparkSession, data_dir: str, term: str = SEARCH_TERM
) -> DataFrame:
    """Return winery lines containing ``term``, with their file names and line numbers."""
    return filter_lines_containing(read_table(spark, data_dir, "winery_csv"), term)


def project_comma_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the product name, units and price from each valid plain sales line."""
    return filter_valid_rows(
        parse_plain_sales(read_table(spark, data_dir, "sales_plain"))
    ).drop("raw_line")


def line_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute revenue (units times price) for each valid plain sales line."""
    return revenue.with_line_revenue(project_comma_fields(spark, data_dir)).select(
        *_LINE_KEY, "product_name", "revenue"
    )


def group_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum revenue per product over lines with exactly four fields."""
    return _revenue_totals(spark, data_dir, allow_extra_fields=False)


def combine_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum revenue per product over lines with at least four fields."""
    return _revenue_totals(spark, data_dir, allow_extra_fields=True)


def top_k_by_value(
    spark: SparkSession, data_dir: str, count: int = revenue.TOP_PRODUCTS
) -> DataFrame:
    """Return the top ``count`` products by total revenue."""
    return top(group_sum(spark, data_dir), count, revenue.revenue_order())


def ascii_fold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct product name in the plain sales with its ASCII-folded form."""
    product_names = (
        project_comma_fields(spark, data_dir).select("product_name").distinct()
    )
    return product_names.withColumn("ascii_name", text.ascii_fold(col("product_name")))


def format_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each revenue total as a struct matching the warehouse table's schema."""
    records = revenue.with_ascii_names(group_sum(spark, data_dir))
    return records.select(struct("product_name", "product_revenue").alias("record"))


def project_tab_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the product id, name and quantity from each valid till line."""
    return filter_valid_rows(
        parse_till_log(read_table(spark, data_dir, "sales_tsv"))
    ).drop("raw_line")


def project_offer_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the product id of each offer line, including duplicates."""
    return parse_offers(read_table(spark, data_dir, "offers_tsv")).select("product_id")


def filter_top_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return till lines whose quantity meets the top-seller threshold."""
    return project_tab_fields(spark, data_dir).filter(sellers.is_top_seller())


def route_by_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign seller tiers to till lines and drop lines without a tier."""
    return sellers.with_tier(project_tab_fields(spark, data_dir)).dropna(subset="tier")


def semi_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Semi-join top-selling till lines to offers on product id."""
    return sellers.on_offer(
        filter_top_sellers(spark, data_dir), project_offer_ids(spark, data_dir)
    )


def extract_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the event time from each till line, or null if none is found."""
    return with_event_time(read_table(spark, data_dir, "sales_tsv")).drop("raw_line")


def assign_event_time(
    spark: SparkSession, data_dir: str, run_time: datetime = CAPTURE_TIME
) -> DataFrame:
    """Assign an event time to each till line, falling back to ``run_time``."""
    return hourly.assign_event_times(read_table(spark, data_dir, "sales_tsv"), run_time)


def sliding_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each till line to the two one-hour sliding windows that contain it."""
    windowed = assign_event_time(spark, data_dir).select(
        *_LINE_KEY, times.sliding_window("event_time")
    )
    return windowed.select(*_LINE_KEY, *times.window_bounds())


def count_per_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count till lines per one-hour sliding window."""
    return hourly.count_lines_per_window(assign_event_time(spark, data_dir))


def format_window_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sliding window's ISO-8601 label and line count."""
    return hourly.with_window_labels(count_per_window(spark, data_dir))


def _revenue_totals(
    spark: SparkSession, data_dir: str, allow_extra_fields: bool
) -> DataFrame:
    parsed = parse_plain_sales(
        read_table(spark, data_dir, "sales_plain"), allow_extra_fields
    )
    return filter_valid_rows(revenue.revenue_by_product(parsed))
