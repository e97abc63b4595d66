"""Entry points that run the demand reports and models against a directory of table snapshots."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.plans.demand import (
    elasticity,
    forecast,
    rankings,
    segments,
    series,
    top_seller_model,
)
from tallyhouse.sources.tables import read_table


def collect_ranked_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten products by revenue as an ordered list in a single row."""
    return rankings.top_product_list(_read_archive(spark, data_dir))


def ascii_name_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the product names that collide after ASCII folding."""
    return rankings.find_ascii_name_collisions(_read_archive(spark, data_dir))


def weekly_product_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's weekly units and revenue, with the week-over-week change."""
    return rankings.weekly_revenue(_read_archive(spark, data_dir))


def weekly_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each week's top ten products by revenue, with their previous week's rank."""
    return rankings.rank_weekly_top_products(_read_archive(spark, data_dir))


def revenue_pareto(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each product an ABC class based on cumulative revenue."""
    return rankings.abc_classes(_read_archive(spark, data_dir))


def rolling_product_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's gap-filled daily units with 7-day and 28-day rolling totals."""
    return series.compute_rolling_units(_read_archive(spark, data_dir))


def product_price_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's price history as periods of constant price."""
    return series.price_periods(_read_archive(spark, data_dir))


def daily_sales_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the days on which a product's sales count spiked relative to the previous four weeks."""
    return series.detect_sales_spikes(_read_archive(spark, data_dir))


def price_elasticity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each product's price elasticity from its units per sale."""
    return elasticity.fit_elasticities(_read_archive(spark, data_dir))


def product_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast and actual daily units per product for the archive's last two weeks."""
    return forecast.backtest(_read_archive(spark, data_dir))


def product_demand_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group products into four segments by their hourly sales profile."""
    return segments.segment_by_hours(_read_archive(spark, data_dir))


def top_seller_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each product's probability of having a top-selling line in the archive's last week."""
    return top_seller_model.backtest(_read_archive(spark, data_dir))


def _read_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "sales_archive")
