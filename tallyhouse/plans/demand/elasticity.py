"""Per-product price elasticity of demand."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, log, regr_intercept, regr_slope

from tallyhouse.frames import with_computed_columns
from tallyhouse.sources.archive import filter_named_sales


def fit_elasticities(archive: DataFrame, min_observations: int = 30) -> DataFrame:
    """Fit a least-squares regression of log units on log price per product; the slope is the elasticity.

    The fit needs only sums, so one aggregation covers all products. Returns and zero-price sales
    are excluded because their logarithm is undefined. Products with a constant price are also excluded.
    """
    paid_sales = filter_named_sales(archive).filter(
        (col("units_sold") > 0) & (col("retail_price") > 0)
    )
    return (
        with_computed_columns(
            paid_sales, log_units=log("units_sold"), log_price=log("retail_price")
        )
        .groupBy("product_name")
        .agg(
            count("*").alias("observations"),
            regr_slope("log_units", "log_price").alias("elasticity"),
            regr_intercept("log_units", "log_price").alias("intercept"),
            (F.min("retail_price") < F.max("retail_price")).alias("price_varies"),
        )
        .filter((col("observations") >= min_observations) & col("price_varies"))
        .drop("price_varies")
    )
