"""Revenue per product from the plain sales files.

Each ``run_...`` job writes invalid lines to ``<output>/rejected``, or fails on them if
``strict`` is set.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, monotonically_increasing_id, when

from tallyhouse.frames import with_computed_columns
from tallyhouse.functions.money import exact_product, sum_revenue
from tallyhouse.functions.text import ascii_fold
from tallyhouse.operators.ranking import rank_per_group, top
from tallyhouse.operators.running import Order
from tallyhouse.sinks.bad_lines import set_aside
from tallyhouse.sinks.catalog import append_to_table
from tallyhouse.sinks.files import write_delimited, write_top_list
from tallyhouse.sources.lines import Paths, read_lines
from tallyhouse.sources.sales_lines import parse_plain_sales

TOP_PRODUCTS = 10
REVENUE_TABLE = "product_revenue"
REVENUE_SCHEMA = "product_name string, product_revenue double"


def revenue_order(revenue_col: str = "product_revenue") -> Order:
    """Return the sort order for all revenue rankings: descending revenue, with ties broken by product name."""
    return [desc(revenue_col), "product_name"]


def with_line_revenue(sales: DataFrame) -> DataFrame:
    """Add units times price as ``revenue`` (double) and ``exact_revenue`` (decimal)."""
    units = col("units_sold")
    price = col("retail_price")
    return with_computed_columns(
        sales, revenue=units * price, exact_revenue=exact_product(units, price)
    )


def revenue_by_product(parsed: DataFrame) -> DataFrame:
    """Sum revenue by exact product name, keeping each ``bad_line`` as a separate row."""
    line_id = when(col("bad_line").isNotNull(), monotonically_increasing_id())
    return (
        with_line_revenue(parsed.withColumn("line_id", line_id))
        .groupBy("product_name", "bad_line", "line_id")
        .agg(sum_revenue(col("exact_revenue"), col("revenue")).alias("product_revenue"))
        .drop("line_id")
    )


def with_ascii_names(revenue: DataFrame) -> DataFrame:
    """ASCII-fold product names after aggregation. Rows whose folded names collide are not merged."""
    return revenue.withColumn("product_name", ascii_fold(col("product_name")))


def ranked_revenue(spark: SparkSession, table: str = REVENUE_TABLE) -> DataFrame:
    """Return the full warehouse revenue table, sorted by revenue rank (``place``)."""
    ranked = rank_per_group(spark.table(table), revenue_order())
    return ranked.select("place", "product_name", "product_revenue").orderBy("place")


def run_product_revenue(
    spark: SparkSession, source: Paths, output: str, strict: bool = False
) -> DataFrame:
    """Write a ``name,revenue`` line per product to ``<output>/revenue``. Extra fields are ignored."""
    revenue = _aggregate_revenue(spark, source, output, strict, allow_extra_fields=True)
    write_delimited(revenue, f"{output}/revenue")
    return revenue


def run_top_products(
    spark: SparkSession,
    source: Paths,
    output: str,
    count: int = TOP_PRODUCTS,
    strict: bool = False,
) -> DataFrame:
    """Write the top products to a single file in ``<output>/top_products``, sorted by descending revenue."""
    top_products = top(
        _aggregate_revenue(spark, source, output, strict), count, revenue_order()
    )
    write_top_list(
        top_products,
        f"{output}/top_products",
        ["place"],
        ["product_name", "product_revenue"],
    )
    return top_products


def run_revenue_to_table(
    spark: SparkSession,
    source: Paths,
    output: str,
    table: str = REVENUE_TABLE,
    strict: bool = False,
) -> DataFrame:
    """Append product revenue with ASCII-folded names to a catalog table and return the table."""
    append_to_table(
        with_ascii_names(_aggregate_revenue(spark, source, output, strict)),
        table,
        REVENUE_SCHEMA,
    )
    return spark.table(table)


def _aggregate_revenue(
    spark: SparkSession,
    source: Paths,
    output: str,
    strict: bool,
    allow_extra_fields: bool = False,
) -> DataFrame:
    parsed = parse_plain_sales(read_lines(spark, source), allow_extra_fields)
    return set_aside(revenue_by_product(parsed), f"{output}/rejected", strict)
