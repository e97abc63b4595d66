"""Offer performance, discount costs and candidate products for new offers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, min_by, struct, when, zeroifnull

from tallyhouse.functions.money import sum_revenue
from tallyhouse.functions.text import bare_id
from tallyhouse.functions.times import epoch_seconds
from tallyhouse.operators.joins import lookup
from tallyhouse.operators.temporal import as_of_join
from tallyhouse.plans.retail.revenue import with_line_revenue
from tallyhouse.plans.retail.sellers import is_poor_seller, is_top_seller

_COUNTERS = ["line_count", "units", "top_lines", "poor_lines"]


def find_offer_candidates(sales: DataFrame, offers: DataFrame) -> DataFrame:
    """Find products with no offer, at least one poor-selling till line and no top-selling lines.

    If a product ID appears under several names, the most frequent name is used.
    """
    most_frequent_name = min_by(
        "product_name", struct(-col("line_count"), "product_name")
    )
    return (
        _aggregate_till_sales(sales, "product_id", "product_name")
        .groupBy("product_id")
        .agg(
            most_frequent_name.alias("product_name"),
            *(F.sum(name).alias(name) for name in _COUNTERS),
        )
        .filter((col("poor_lines") > 0) & (col("top_lines") == 0))
        .join(offers.select("product_id").distinct(), "product_id", "left_anti")
        .select("product_id", "product_name", "poor_lines", "line_count", "units")
    )


def find_offer_id_mismatches(sales: DataFrame, offers: DataFrame) -> DataFrame:
    """Find till product IDs that fail to match an offer only due to whitespace or leading zeros on either side.

    The jobs join on exact ID strings, so these products' sales are missing from their reports.
    ``offered_as`` is the smallest offered product ID with the same normalised form.
    """
    normalised_id = bare_id(col("product_id"))
    offered_ids = offers.select("product_id").distinct()
    id_mapping = offered_ids.groupBy(normalised_id.alias("bare_id")).agg(
        F.min("product_id").alias("offered_as")
    )
    unmatched_sales = _aggregate_till_sales(sales, "product_id").join(
        offered_ids, "product_id", "left_anti"
    )
    mismatches = lookup(
        unmatched_sales.withColumn("bare_id", normalised_id), id_mapping, "bare_id"
    )
    return mismatches.select(
        "product_id", "offered_as", "line_count", "units", "top_lines"
    )


def compare_offers(sales: DataFrame, offers: DataFrame) -> DataFrame:
    """Compute the product count, unsold product count and till sales totals for each offer.

    A product in several offers is counted in full for each.
    """
    offer_products = (
        offers.dropna(subset="offer_name").select("product_id", "offer_name").distinct()
    )
    return (
        lookup(
            offer_products,
            _aggregate_till_sales(sales, "product_id"),
            "product_id",
            "left",
        )
        .groupBy("offer_name")
        .agg(
            count("*").alias("products"),
            count_if(col("line_count").isNull()).alias("unsold_products"),
            *(zeroifnull(F.sum(name)).alias(name) for name in _COUNTERS),
        )
    )


def discount_costs(
    till_sales: DataFrame, offers: DataFrame, priced_sales: DataFrame
) -> DataFrame:
    """Compute the cost of applying each offered product's maximum discount to its till sales.

    The till log has no prices, so lines are priced by an as-of join to ``priced_sales`` on product name,
    at one-second precision. Lines before a product's first priced sale are counted as ``unpriced_lines``.
    """
    discounts = (
        offers.dropna(subset="discount")
        .groupBy("product_id")
        .agg(F.max("discount").alias("discount"))
    )
    offer_sales = (
        lookup(till_sales, discounts, "product_id")
        .groupBy(
            "product_name",
            epoch_seconds(col("event_time")).alias("second"),
            "product_id",
            "discount",
        )
        .agg(
            count("*").alias("lines"),
            F.sum(col("quantity").cast("double")).alias("units_sold"),
        )
    )
    prices = priced_sales.select(
        "product_name", epoch_seconds(col("time_stamp")).alias("second"), "retail_price"
    )
    sales_with_revenue = with_line_revenue(
        as_of_join(offer_sales, prices, ["product_name"], "second", "retail_price")
    )
    return (
        sales_with_revenue.groupBy("product_id", "discount")
        .agg(
            F.sum("lines").alias("line_count"),
            F.sum(when(col("retail_price").isNull(), col("lines")).otherwise(0)).alias(
                "unpriced_lines"
            ),
            zeroifnull(sum_revenue(col("exact_revenue"), col("revenue"))).alias(
                "gross_revenue"
            ),
        )
        .withColumn("discount_cost", col("gross_revenue") * col("discount") / 100)
    )


def _aggregate_till_sales(sales: DataFrame, *keys: str) -> DataFrame:
    return sales.groupBy(*keys).agg(
        count("*").alias("line_count"),
        F.sum("quantity").alias("units"),
        count_if(is_top_seller()).alias("top_lines"),
        count_if(is_poor_seller()).alias("poor_lines"),
    )
