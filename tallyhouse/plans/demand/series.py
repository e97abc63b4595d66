"""Daily sales time series per product.

Sales are aggregated to one row per product and day before applying window functions, so
window partition size is bounded by the number of days, even for high-volume products.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_sub,
    lag,
    lead,
    posexplode,
    sequence,
    sqrt,
    struct,
    unix_date,
    when,
    zeroifnull,
)

from tallyhouse.functions.times import day_of
from tallyhouse.sources.archive import daily_sales, filter_named_sales


def compute_rolling_units(
    archive: DataFrame, window_sizes: tuple[int, ...] = (7, 28)
) -> DataFrame:
    """Compute daily units and rolling sums from each product's first sale to its last, zero-filling gaps."""
    window = _product_date_window()
    sale_date = col("sale_date")
    next_sale_date = lead("sale_date").over(window)
    date_ranges = daily_sales(archive).withColumn(
        "last_day", coalesce(date_sub(next_sale_date, 1), sale_date)
    )
    gap_filled = date_ranges.select(
        "product_name",
        "units",
        posexplode(sequence(sale_date, "last_day")).alias(
            "days_since_sale", "sale_date"
        ),
    ).withColumn("units", when(col("days_since_sale") == 0, col("units")).otherwise(0))
    # A rolling sum is the difference between two cumulative sums, regardless of window size.
    cumulative = gap_filled.withColumn("so_far", F.sum("units").over(window))
    rolling_sums = (
        (col("so_far") - lag("so_far", n, 0).over(window)).alias(f"units_{n}d")
        for n in window_sizes
    )
    return cumulative.select("product_name", "sale_date", "units", *rolling_sums)


def price_periods(archive: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each product's closing price (the price of each day's last sale)."""
    window = _product_date_window()
    closing_prices = (
        filter_named_sales(archive)
        .filter(col("retail_price") > 0)
        .groupBy("product_name", day_of("time_stamp").alias("sale_date"))
        .agg(
            F.max(struct("time_stamp", "retail_price"))["retail_price"].alias(
                "retail_price"
            )
        )
    )
    next_valid_from = lead("valid_from").over(
        Window.partitionBy("product_name").orderBy("valid_from")
    )
    return (
        closing_prices.withColumn(
            "is_new", ~col("retail_price").eqNullSafe(lag("retail_price").over(window))
        )
        .withColumn(
            "valid_from", F.max(when(col("is_new"), col("sale_date"))).over(window)
        )
        .groupBy("product_name", "valid_from", "retail_price")
        .agg(count("*").alias("selling_days"))
        .select(
            "product_name",
            "valid_from",
            next_valid_from.alias("valid_to"),
            "retail_price",
            "selling_days",
        )
    )


def detect_sales_spikes(
    archive: DataFrame,
    baseline_days: int = 28,
    z_threshold: int = 3,
    min_lines: int = 5,
) -> DataFrame:
    """Find days when a product's line count is over ``z_threshold`` standard deviations above its baseline mean.

    The baseline is the preceding ``baseline_days`` calendar days, including days without sales, so a
    product needs at least that much history. The comparison is scaled by the number of days and uses
    integer arithmetic, because rounding in a square root could misclassify a day exactly at the threshold.
    """
    window = Window.partitionBy("product_name").orderBy("day_number")
    line_count = col("line_count").cast("decimal(14,0)")

    def sum_over_baseline(col_name: str) -> Column:
        sum_before_today, sum_before_baseline = (
            zeroifnull(
                F.sum(col_name).over(
                    window.rangeBetween(Window.unboundedPreceding, -offset)
                )
            )
            for offset in (1, baseline_days + 1)
        )
        return (sum_before_today - sum_before_baseline).cast("decimal(38,0)")

    total = col("total")
    sum_squares = col("squares")
    scaled_deviation = baseline_days * line_count - total
    scaled_variance = baseline_days * sum_squares - total * total
    return (
        daily_sales(archive)
        .withColumns(
            {"day_number": unix_date("sale_date"), "square": line_count * line_count}
        )
        .withColumns(
            {
                "days_on_sale": col("day_number") - F.min("day_number").over(window),
                "total": sum_over_baseline("line_count"),
                "squares": sum_over_baseline("square"),
            }
        )
        .filter(
            (col("days_on_sale") >= baseline_days) & (col("line_count") >= min_lines)
        )
        .filter(
            (scaled_deviation > 0)
            & (scaled_deviation * scaled_deviation > z_threshold**2 * scaled_variance)
        )
        .select(
            "product_name",
            "sale_date",
            "line_count",
            (total.cast("double") / baseline_days).alias("baseline_mean"),
            (sqrt(scaled_variance) / baseline_days).alias("baseline_sd"),
        )
    )


def _product_date_window() -> WindowSpec:
    return Window.partitionBy("product_name").orderBy("sale_date")
