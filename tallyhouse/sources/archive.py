"""Queries over the cleaned sales archive, used by the demand reports."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from tallyhouse.functions.times import day_of


def filter_named_sales(archive_df: DataFrame) -> DataFrame:
    """Return sales with a non-null product name, keeping duplicates and product returns."""
    return archive_df.filter(col("product_name").isNotNull())


def sale_revenue() -> Column:
    """Return units sold times retail price as an exact decimal."""
    return col("units_sold") * col("retail_price")


def daily_sales(archive_df: DataFrame) -> DataFrame:
    """Aggregate ``line_count`` and ``units`` by ``product_name`` and ``sale_date``, omitting days without sales."""
    return (
        filter_named_sales(archive_df)
        .groupBy("product_name", day_of("time_stamp").alias("sale_date"))
        .agg(count("*").alias("line_count"), F.sum("units_sold").alias("units"))
    )


def last_sale_date(archive_df: DataFrame) -> date:
    """Return the date of the latest sale with a product name, or today if there is none."""
    return (
        filter_named_sales(archive_df).agg(day_of(F.max("time_stamp"))).first()[0]
        or date.today()
    )
