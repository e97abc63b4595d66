"""Resolve overlaps between the web shop's dated offers and estimate their sales uplift."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    sequence,
    sqrt,
    struct,
    try_divide,
    when,
)

from tallyhouse.frames import checkpoint
from tallyhouse.operators.joins import lookup
from tallyhouse.operators.temporal import min_value_intervals

FITTING_PASSES = 4


def resolve_offers(offers: DataFrame) -> DataFrame:
    """Return each product's maximal date intervals with a constant ``offer_name`` and ``discount``.

    Overlaps are resolved by highest discount, with ties broken by ascending offer name. ``first_day`` and
    ``last_day`` are inclusive, and ``last_day`` is null for an open-ended interval.
    """
    rank = struct(
        (-col("discount").cast("bigint")).alias("rank"), "offer_name", "discount"
    )
    intervals = min_value_intervals(
        offers.withColumn("offer", rank),
        ["product_id"],
        "start_date",
        "end_date",
        "offer",
    )
    return intervals.select(
        "product_id", "first_day", "last_day", "offer.offer_name", "offer.discount"
    )


def estimate_dated_uplift(
    sales: DataFrame,
    offers: DataFrame,
    products: DataFrame,
    num_iterations: int = FITTING_PASSES,
) -> DataFrame:
    """Estimate uplift per offer by comparing units sold on its active days with units expected without it.

    Expected units are the product's base rate times its aisle's daily demand level. The two factors are fitted
    alternately on non-offer days only, which avoids bias from offers targeting fast sellers or peak seasons.
    Products with a null aisle are grouped together. Product returns count as zero units.

    ``product_days`` counts an offer's product-days within the sales date range; ``matched_days`` counts those
    with both a fitted rate and level. ``standard_error`` is the standard error of ``extra_units`` assuming
    no effect. It includes the estimation error of the rates but ignores the smaller error of the levels.
    """
    grid = checkpoint(_build_product_day_grid(sales, resolve_offers(offers), products))
    control_days = grid.filter(col("offer_name").isNull())
    units = col("units")
    expected = col("rate") * col("level")
    rates = control_days.groupBy("product_id").agg(avg(units).alias("rate"))
    for _ in range(num_iterations):
        level = try_divide(F.sum(units), F.sum("rate")).alias("level")
        levels = checkpoint(
            lookup(control_days, rates, "product_id").groupBy("aisle_day").agg(level)
        )
        grouped = (
            lookup(control_days, levels, "aisle_day")
            .filter(col("level") > 0)
            .groupBy("product_id")
        )
        rate = F.sum(units) / F.sum("level")
        dispersion = (F.sum(units**2 / col("level")) - rate * F.sum(units)) / count("*")
        rates = grouped.agg(
            rate.alias("rate"),
            F.abs(dispersion).alias("scatter"),
            F.sum("level").alias("exposure"),
        )

    variance = (
        F.max("scatter") * F.sum("level") * (1 + F.sum("level") / F.max("exposure"))
    )
    product_stats = (
        lookup(
            lookup(grid.dropna(subset="offer_name"), rates, "product_id", "left"),
            levels,
            "aisle_day",
            "left",
        )
        .groupBy("offer_name", "product_id")
        .agg(
            count("*").alias("product_days"),
            count(expected).alias("matched_days"),
            F.sum(when(expected.isNotNull(), units)).alias("units"),
            F.sum(expected).alias("expected_units"),
            variance.alias("variance"),
        )
    )
    extra_units = F.sum("units") - F.sum("expected_units")
    return product_stats.groupBy("offer_name").agg(
        count("*").alias("products"),
        *(
            F.sum(name).alias(name)
            for name in ("product_days", "matched_days", "units", "expected_units")
        ),
        extra_units.alias("extra_units"),
        try_divide(extra_units, F.sum("expected_units")).alias("uplift"),
        sqrt(F.sum("variance")).alias("standard_error"),
    )


def _build_product_day_grid(
    sales: DataFrame, offer_intervals: DataFrame, products: DataFrame
) -> DataFrame:
    """Return daily ``units`` and ``offer_name`` for each sold or offered product over the full sales date range."""
    min_date, max_date = (
        lit(day).cast("date")
        for day in sales.agg(F.min("sale_date"), F.max("sale_date")).first()
    )
    start = greatest("first_day", min_date)
    end = least("last_day", max_date)
    product_ids = (
        sales.select("product_id")
        .union(offer_intervals.select("product_id"))
        .distinct()
    )
    date_spine = lookup(
        product_ids, products.select("product_id", "aisle"), "product_id", "left"
    ).withColumn("sale_date", explode(sequence(min_date, max_date)))
    offer_days = offer_intervals.filter((start <= end) & min_date.isNotNull()).select(
        "product_id", "offer_name", explode(sequence(start, end)).alias("sale_date")
    )
    return (
        date_spine.unionByName(offer_days, allowMissingColumns=True)
        .unionByName(
            sales.select("product_id", "sale_date", "units_sold"),
            allowMissingColumns=True,
        )
        .groupBy("product_id", "sale_date")
        .agg(
            # Use a struct join key so that null aisles match each other.
            struct(F.max("aisle").alias("aisle"), "sale_date").alias("aisle_day"),
            F.max("offer_name").alias("offer_name"),
            F.sum(greatest("units_sold", lit(0))).alias("units"),
        )
    )
