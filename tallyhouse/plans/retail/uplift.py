"""Estimate the uplift in till sales from undated offers, using similar products without an offer as controls."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    covar_samp,
    datediff,
    floor,
    greatest,
    lit,
    log2,
    nullif,
    sqrt,
    try_divide,
    var_samp,
    when,
)

from tallyhouse.frames import checkpoint
from tallyhouse.functions.text import bare_id
from tallyhouse.functions.times import day_of
from tallyhouse.operators.joins import lookup
from tallyhouse.sources.archive import last_sale_date, filter_named_sales

HALF_LIFE_DAYS = 14


def estimate_uplift(
    sales: DataFrame,
    offers: DataFrame,
    archive: DataFrame,
    half_life_days: float = HALF_LIFE_DAYS,
) -> DataFrame:
    """Estimate uplift per offer by comparing units sold at the tills with units expected without it.

    Offers are undated, so they are assumed to be active throughout the till log and inactive before it.
    A product's baseline is the sum of all its archived units, exponentially decayed by age. Products are
    bucketed into size classes by ``floor(log2(baseline))``, and an offered product's expected units are its
    baseline times the growth of the controls in its class (matched difference-in-differences).

    Offers are keyed by product id and the archive by product name; only the till log maps between them.
    A product, on offer or not, is therefore eligible only if it has a till line whose name maps to a single id.
    Other products have unknown offer status and are never used as controls. Each offer, including the unnamed
    one, gets a row that splits its ``products`` into ``matched_products``, ``unlinked_products`` (ineligible)
    and ``incomparable_products`` (fewer than two controls).

    ``standard_error`` is the standard error of ``extra_units`` assuming no effect. The estimate is causal
    only if offers did not target products whose sales were about to rise or fall (parallel trends). It does
    not measure whether an offer causes a product to sell at all.
    """
    offers = checkpoint(
        offers.select(
            bare_id(col("product_id")).alias("product_id"), "offer_name"
        ).distinct()
    )
    products = _baseline_and_actual_units(sales, archive, half_life_days)
    offered_ids = offers.select("product_id").distinct()
    control_stats = _control_group_stats(
        lookup(products, offered_ids, "product_id", "left_anti")
    )
    is_matched = col("growth").isNotNull()

    # Assume offered products share the controls' variance, and add the uncertainty of the growth estimate.
    variance = F.max("variance") * (
        F.count("units") + F.sum("baseline") ** 2 * F.max("growth_uncertainty")
    )
    class_stats = (
        lookup(
            lookup(offers, products, "product_id", "left"),
            control_stats,
            "size_class",
            "left",
        )
        .groupBy("offer_name", "size_class")
        .agg(
            F.count("*").alias("products"),
            count_if(is_matched).alias("matched_products"),
            count_if(col("units").isNull()).alias("unlinked_products"),
            count_if(col("units").isNotNull() & ~is_matched).alias(
                "incomparable_products"
            ),
            F.sum(when(is_matched, col("units"))).alias("units"),
            F.sum(col("baseline") * col("growth")).alias("expected_units"),
            variance.alias("variance"),
        )
    )
    extra_units = F.sum("units") - F.sum("expected_units")
    return class_stats.groupBy("offer_name").agg(
        *(
            F.sum(name).alias(name)
            for name in class_stats.drop("offer_name", "size_class", "variance").columns
        ),
        extra_units.alias("extra_units"),
        try_divide(extra_units, F.sum("expected_units")).alias("uplift"),
        sqrt(F.sum("variance")).alias("standard_error"),
    )


def _baseline_and_actual_units(
    sales: DataFrame, archive: DataFrame, half_life_days: float
) -> DataFrame:
    """Compute ``baseline``, ``size_class`` and ``units`` per eligible ``product_id``, across all its names."""
    age = datediff(lit(last_sale_date(archive)), day_of("time_stamp"))
    pre_period = filter_named_sales(archive).select(
        "product_name", col("units_sold") * 0.5 ** (age / half_life_days)
    )
    post_period = sales.select(
        "product_name",
        nullif(bare_id(col("product_id")), lit("")).alias("id"),
        "quantity",
    )
    return checkpoint(
        pre_period.toDF("product_name", "baseline")
        .unionByName(post_period, allowMissingColumns=True)
        .groupBy("product_name")
        .agg(
            when(F.min("id") == F.max("id"), F.min("id")).alias("product_id"),
            F.sum("baseline").alias("baseline"),
            F.sum("quantity").alias("units"),
        )
        .dropna(subset="product_id")
        .groupBy("product_id")
        # Apply a lower bound so products with little or no history share one baseline and size class.
        .agg(
            greatest(F.sum("baseline"), lit(0.5)).alias("baseline"),
            F.sum("units").alias("units"),
        )
        .withColumn("size_class", floor(log2("baseline")))
    )


def _control_group_stats(controls: DataFrame) -> DataFrame:
    """Compute growth from baseline and residual variance for each size class with at least two controls."""
    count = F.count("*")
    growth = F.sum("units") / F.sum("baseline")
    residual_variance = (
        var_samp("units")
        - 2 * growth * covar_samp("units", "baseline")
        + growth**2 * var_samp("baseline")
    )
    return (
        controls.groupBy("size_class")
        .agg(
            count.alias("comparisons"),
            growth.alias("growth"),
            greatest(residual_variance, lit(0.0)).alias("variance"),
            (count / F.sum("baseline") ** 2).alias("growth_uncertainty"),
        )
        .filter(col("comparisons") >= 2)
    )
