"""Entry points that run the retail jobs on a directory of captured tables."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.plans.retail import hourly, offers, revenue, sellers, shop, uplift
from tallyhouse.sinks.catalog import new_namespace
from tallyhouse.sources.csv_feeds import SALES
from tallyhouse.sources.lines import data_lines
from tallyhouse.sources.replay import as_log
from tallyhouse.sources.sales_lines import (
    parse_offers,
    parse_till_log,
    timed_till_sales,
    filter_valid_rows,
)
from tallyhouse.sources.tables import CAPTURE_TIME, read_table
from tallyhouse.storage import new_folder


def product_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute revenue per product from the plain sales files."""
    with as_log(read_table(spark, data_dir, "sales_plain")) as source:
        return revenue.run_product_revenue(spark, source, new_folder(spark, "revenue"))


def top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten products by revenue from the plain sales files."""
    with as_log(read_table(spark, data_dir, "sales_plain")) as source:
        return revenue.run_top_products(
            spark, source, new_folder(spark, "top-products")
        )


def revenue_to_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append product revenue with ASCII-folded names to a new warehouse table and return it."""
    return spark.table(_new_revenue_table(spark, data_dir))


def sort_desc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full warehouse revenue table, ranked by descending revenue."""
    return revenue.ranked_revenue(spark, _new_revenue_table(spark, data_dir))


def seller_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the product name and tier of every top-selling or poor-selling till line."""
    with as_log(read_table(spark, data_dir, "sales_tsv")) as source:
        return sellers.run_seller_tiers(spark, source, new_folder(spark, "tiers"))


def top_sellers_on_offer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the product name of every top-selling till line whose product is on offer."""
    with (
        as_log(read_table(spark, data_dir, "sales_tsv")) as source,
        as_log(read_table(spark, data_dir, "offers_tsv")) as offer_files,
    ):
        return sellers.run_top_sellers_on_offer(
            spark, source, offer_files, new_folder(spark, "on-offer")
        )


def hourly_sales(
    spark: SparkSession, data_dir: str, run_time: datetime = CAPTURE_TIME
) -> DataFrame:
    """Count till lines in one-hour sliding windows starting on the hour and half hour."""
    with as_log(read_table(spark, data_dir, "sales_tsv")) as source:
        return hourly.run_hourly_sales(
            spark, source, f"{new_folder(spark, 'hourly')}/counts", run_time
        )


def poor_sellers_without_offer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find poor-selling products that are not yet on offer."""
    return offers.find_offer_candidates(
        _read_till_sales(spark, data_dir), _read_offers(spark, data_dir)
    )


def offers_missed_by_id_format(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sold products that fail to match an offer due to whitespace or leading zeros in the ID."""
    return offers.find_offer_id_mismatches(
        _read_till_sales(spark, data_dir), _read_offers(spark, data_dir)
    )


def offer_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report product counts and sales metrics for each offer."""
    return offers.compare_offers(
        _read_till_sales(spark, data_dir), _read_offers(spark, data_dir)
    )


def offer_discount_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the discount cost per offered product, using prices from the CSV export."""
    till_sales = timed_till_sales(read_table(spark, data_dir, "sales_tsv"))
    priced_sales = SALES.records(data_lines(read_table(spark, data_dir, "sales_csv")))
    return offers.discount_costs(
        till_sales, _read_offers(spark, data_dir), priced_sales
    )


def offer_uplift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each offer's uplift in units relative to comparable products without an offer."""
    archive = read_table(spark, data_dir, "sales_archive")
    return uplift.estimate_uplift(
        _read_till_sales(spark, data_dir), _read_offers(spark, data_dir), archive
    )


def offer_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve the web shop's overlapping offers into effective periods for each product."""
    return shop.resolve_offers(read_table(spark, data_dir, "shop_offers"))


def shop_offer_uplift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each dated web shop offer's uplift in units relative to its products' non-offer days."""
    tables = (
        read_table(spark, data_dir, name)
        for name in ("shop_sales", "shop_offers", "shop_products")
    )
    return shop.estimate_dated_uplift(*tables)


def _new_revenue_table(spark: SparkSession, data_dir: str) -> str:
    table = f"{new_namespace(spark)}.{revenue.REVENUE_TABLE}"
    with as_log(read_table(spark, data_dir, "sales_plain")) as source:
        revenue.run_revenue_to_table(
            spark, source, new_folder(spark, "revenue-table"), table
        )
    return table


def _read_till_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_valid_rows(parse_till_log(read_table(spark, data_dir, "sales_tsv")))


def _read_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_offers(read_table(spark, data_dir, "offers_tsv"))
