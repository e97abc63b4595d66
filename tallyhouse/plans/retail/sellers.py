"""Classify top and poor sellers in the till log. Thresholds apply per line, not to product totals.

Each ``run_...`` job writes invalid lines to ``<output>/rejected``, or fails on them
when ``strict`` is set.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, when

from tallyhouse.operators.joins import lookup
from tallyhouse.sinks.bad_lines import set_aside
from tallyhouse.sinks.files import write_lines
from tallyhouse.sources.lines import Paths, read_lines
from tallyhouse.sources.sales_lines import parse_offers, parse_till_log

# Top sellers have quantity >= TOP_QUANTITY; poor sellers have quantity < POOR_QUANTITY.
TOP_QUANTITY = 90
POOR_QUANTITY = 5


def is_top_seller(threshold: int = TOP_QUANTITY) -> Column:
    """Return a predicate for ``quantity`` at or above the threshold."""
    return col("quantity") >= threshold


def is_poor_seller(threshold: int = POOR_QUANTITY) -> Column:
    """Return a predicate for ``quantity`` below the threshold. Product returns count as poor sellers."""
    return col("quantity") < threshold


def with_tier(
    sales: DataFrame, top_from: int = TOP_QUANTITY, poor_below: int = POOR_QUANTITY
) -> DataFrame:
    """Add a ``tier`` column: ``top``, ``poor``, or null for quantities between the thresholds."""
    return sales.withColumn(
        "tier",
        when(is_top_seller(top_from), "top").when(is_poor_seller(poor_below), "poor"),
    )


def on_offer(sales: DataFrame, offers: DataFrame) -> DataFrame:
    """Semi-join sales to offers on the exact ``product_id`` string. Multiple offers do not duplicate rows."""
    return lookup(
        sales, offers.select("product_id").distinct(), "product_id", "left_semi"
    )


def run_seller_tiers(
    spark: SparkSession,
    source: Paths,
    output: str,
    top_from: int = TOP_QUANTITY,
    poor_below: int = POOR_QUANTITY,
    strict: bool = False,
) -> DataFrame:
    """Write the product names of top- and poor-selling lines to ``<output>/top`` and ``<output>/poor``."""
    tiered = with_tier(parse_till_log(read_lines(spark, source)), top_from, poor_below)
    candidates = tiered.select("tier", "product_name", "bad_line").dropna(
        how="all", subset=["tier", "bad_line"]
    )
    sellers = set_aside(candidates, f"{output}/rejected", strict)
    for tier in ("top", "poor"):
        write_lines(
            sellers.filter(col("tier") == tier).select("product_name"),
            f"{output}/{tier}",
        )
    return sellers


def run_top_sellers_on_offer(
    spark: SparkSession,
    source: Paths,
    offers: Paths,
    output: str,
    top_from: int = TOP_QUANTITY,
    strict: bool = False,
) -> DataFrame:
    """Write the product name of each top-selling line with a matching offer to ``<output>/on_offer``."""
    parsed = parse_till_log(read_lines(spark, source))
    candidates = parsed.filter(is_top_seller(top_from) | col("bad_line").isNotNull())
    sellers = set_aside(
        candidates.select("product_id", "product_name", "bad_line"),
        f"{output}/rejected",
        strict,
    )
    product_names = on_offer(sellers, parse_offers(read_lines(spark, offers))).select(
        "product_name"
    )
    write_lines(product_names, f"{output}/on_offer")
    return product_names
