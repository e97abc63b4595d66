"""Reports on the stored wine list. A price of 0 means the price is unknown."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_distinct,
    desc,
    inline,
    lit,
    struct,
    when,
)

from tallyhouse.frames import create_report_df
from tallyhouse.operators.joins import lookup
from tallyhouse.operators.ranking import exact_median

_REGION = ["grain", "country", "province"]


def region_summary(wines: DataFrame) -> DataFrame:
    """Compute wine and winery counts, mean points and median known price by province, by country and overall."""
    expanded = _expand_region_grains(wines).withColumn(
        "price", when(col("price") > 0, col("price"))
    )
    totals = expanded.groupBy(*_REGION).agg(
        count("id").alias("wines"),
        count_distinct("winery").alias("wineries"),
        avg("points").alias("mean_points"),
        count("price").alias("priced_wines"),
    )
    medians = exact_median(expanded, "price", _REGION).select(
        struct(*_REGION).alias("region"), col("median").alias("median_price")
    )
    return totals.join(medians, struct(*_REGION) == col("region"), "left").drop(
        "region"
    )


def find_pareto_optimal_wines(wines: DataFrame) -> DataFrame:
    """Return the wines on each variety's Pareto frontier, maximising rating and minimising price.

    A wine is non-dominated if it has the lowest price for its rating and every higher-rated wine
    costs more. The window therefore scans a variety's few distinct ratings, not all its wines.
    """
    candidates = wines.dropna(subset=["variety", "points"]).filter(col("price") > 0)
    higher_rated = (
        Window.partitionBy("variety")
        .orderBy(desc("points"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    frontier = (
        candidates.groupBy("variety", "points")
        .agg(F.min("price").alias("price"))
        .withColumn("price_to_beat", F.min("price").over(higher_rated))
        .filter(col("price_to_beat").isNull() | (col("price") < col("price_to_beat")))
    )
    pareto_optimal = lookup(
        candidates, frontier, ["variety", "points", "price"], "left_semi"
    )
    return pareto_optimal.select("id", "variety", "winery", "points", "price")


def _expand_region_grains(wines: DataFrame) -> DataFrame:
    """Expand each wine to all three grains, adding a placeholder row so empty input still yields a total."""

    def build_key(grain: str, *group_cols: str) -> Column:
        cols = (
            (col(name) if name in group_cols else lit(None).cast("string")).alias(name)
            for name in _REGION[1:]
        )
        return struct(lit(grain).alias("grain"), *cols)

    regions = array(
        build_key("province", "country", "province"),
        build_key("country", "country"),
        build_key("total"),
    )
    placeholder = create_report_df(
        wines.sparkSession, [{"grain": "total"}], "grain string"
    )
    expanded = wines.select(inline(regions), "id", "winery", "points", "price")
    return expanded.unionByName(placeholder, allowMissingColumns=True)
