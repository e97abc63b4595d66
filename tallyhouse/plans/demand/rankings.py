"""Overall and weekly product rankings by revenue."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count_if,
    date_add,
    lit,
    sort_array,
    struct,
    unix_date,
    when,
)

from tallyhouse.frames import checkpoint, checkpoint_with_metrics
from tallyhouse.functions.text import ascii_fold
from tallyhouse.functions.times import week_start
from tallyhouse.operators.joins import checkpoint_with_size, lookup
from tallyhouse.operators.ranking import top, top_per_group
from tallyhouse.operators.running import running_sum
from tallyhouse.plans.retail.revenue import TOP_PRODUCTS, revenue_order
from tallyhouse.sources.archive import filter_named_sales, sale_revenue

# Cumulative revenue thresholds, in percent, for classes A and B.
CLASS_A_PERCENT = 80
CLASS_B_PERCENT = 95


def top_product_list(archive: DataFrame, count: int = TOP_PRODUCTS) -> DataFrame:
    """Return a single row with a ``top_products`` array sorted by descending revenue."""
    top_products = top(_revenue_by(archive), count, revenue_order("revenue"))
    product = struct(
        "product_name", col("revenue").cast("double").alias("product_revenue")
    )
    sorted_products = sort_array(
        collect_list(struct("place", product.alias("product")))
    )
    return top_products.agg(sorted_products["product"].alias("top_products"))


def find_ascii_name_collisions(archive: DataFrame) -> DataFrame:
    """Find product names that collide after ASCII folding, with their individual and combined revenue."""
    products = checkpoint(
        _revenue_by(archive).withColumn("ascii_name", ascii_fold(col("product_name")))
    )
    collisions = (
        products.groupBy("ascii_name")
        .agg(
            F.count("*").alias("spellings"),
            F.sum("revenue").cast("double").alias("merged_revenue"),
        )
        .filter(col("spellings") > 1)
    )
    product_revenue = col("revenue").cast("double").alias("product_revenue")
    return lookup(products, collisions, "ascii_name").select(
        "product_name", "ascii_name", "spellings", product_revenue, "merged_revenue"
    )


def weekly_revenue(archive: DataFrame) -> DataFrame:
    """Compute weekly units and revenue per product, with growth over the previous calendar week."""
    previous_week_window = (
        Window.partitionBy("product_name")
        .orderBy(unix_date("week_start"))
        .rangeBetween(-7, -7)
    )
    revenue = col("revenue")
    previous = col("previous_revenue")
    return (
        filter_named_sales(archive)
        .groupBy(week_start("time_stamp").alias("week_start"), "product_name")
        .agg(F.sum("units_sold").alias("units"), F.sum(sale_revenue()).alias("revenue"))
        .withColumn("previous_revenue", F.max(revenue).over(previous_week_window))
        .select(
            "week_start",
            "product_name",
            "units",
            revenue.cast("double"),
            previous.cast("double"),
            when(previous > 0, (revenue - previous).cast("double") / previous).alias(
                "growth"
            ),
        )
    )


def rank_weekly_top_products(
    archive: DataFrame, count: int = TOP_PRODUCTS
) -> DataFrame:
    """Return each week's top products by revenue, with their rank in the previous week.

    The previous rank can fall outside the top ``count``. It is computed by counting the products
    that outranked each top product, which avoids sorting the entire week.
    """
    weekly = checkpoint(
        _revenue_by(archive, week_start("time_stamp").alias("week_start"))
    )
    top_products, top_products_bytes = checkpoint_with_size(
        top_per_group(weekly, count, revenue_order("revenue"), ["week_start"])
    )
    join_keys = ["week_start", "product_name"]
    previous_week = weekly.withColumn("week_start", date_add("week_start", 7))
    previous_revenue = lookup(
        previous_week, top_products, join_keys, "left_semi", top_products_bytes
    )
    competitors = previous_week.withColumnsRenamed(
        {"product_name": "rival", "revenue": "rival_revenue"}
    )
    ranks_higher = (col("rival_revenue") > col("revenue")) | (
        (col("rival_revenue") == col("revenue")) & (col("rival") < col("product_name"))
    )
    previous_ranks = (
        lookup(
            competitors, previous_revenue, "week_start", table_bytes=top_products_bytes
        )
        .groupBy(*join_keys)
        .agg((count_if(ranks_higher) + 1).cast("int").alias("previous_place"))
    )
    return top_products.join(previous_ranks, join_keys, "left").select(
        "week_start",
        "place",
        "product_name",
        col("revenue").cast("double"),
        "previous_place",
    )


def abc_classes(archive: DataFrame) -> DataFrame:
    """Rank products with positive revenue and add their cumulative revenue share and ABC class.

    The class depends on the cumulative share of higher-ranked products, so the top product is always class A.
    """
    revenue = col("revenue")
    positive_revenue = _revenue_by(archive).filter(revenue > 0)
    products, metrics = checkpoint_with_metrics(positive_revenue, total=F.sum(revenue))
    total = lit(metrics["total"] or Decimal(1))
    ranked = running_sum(
        products, {"place": lit(1), "cumulative": revenue}, revenue_order("revenue")
    )
    prior_scaled = (col("cumulative") - revenue) * 100
    abc_class = when(prior_scaled < total * CLASS_A_PERCENT, "A").when(
        prior_scaled < total * CLASS_B_PERCENT, "B"
    )
    return ranked.select(
        "product_name",
        "place",
        revenue.cast("double"),
        (col("cumulative").cast("double") / total).alias("cumulative_share"),
        abc_class.otherwise("C").alias("abc_class"),
    )


def _revenue_by(archive: DataFrame, *periods: Column) -> DataFrame:
    return (
        filter_named_sales(archive)
        .groupBy(*periods, "product_name")
        .agg(F.sum(sale_revenue()).alias("revenue"))
    )
