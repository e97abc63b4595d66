"""Product segmentation by hourly sales profile."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    col,
    count_if,
    lit,
    transform,
)

from tallyhouse.frames import checkpoint
from tallyhouse.sources.archive import filter_named_sales


def segment_by_hours(
    archive: DataFrame, k: int = 4, min_sales: int = 30, starts: int = 3
) -> DataFrame:
    """Assign a ``peak_hour`` and one of ``k`` segments to each product with at least ``min_sales`` sales.

    Segments are k-means clusters of the products' hourly sales distributions. K-means can converge
    to a poor local optimum, so it is fitted with ``starts`` seeds and the lowest-cost model is used.
    """
    sales_by_hour = array(*(count_if(col("hour") == hour) for hour in range(24)))
    hourly_counts = col("hours")
    products = checkpoint(
        filter_named_sales(archive)
        .select("product_name", F.hour("time_stamp").alias("hour"))
        .groupBy("product_name")
        .agg(F.count("*").alias("line_count"), sales_by_hour.alias("hours"))
        .filter(col("line_count") >= min_sales)
        .select(
            "product_name",
            "line_count",
            (array_position(hourly_counts, array_max(hourly_counts)) - 1)
            .cast("int")
            .alias("peak_hour"),
            transform(hourly_counts, lambda count: count / col("line_count")).alias(
                "profile"
            ),
        )
    )
    profiles = [
        row.profile
        for row in products.select("profile").distinct().orderBy("profile").take(k)
    ]
    if len(profiles) < k:
        # K-means needs a distinct profile per centroid. With fewer than k, give each profile its own segment.
        profile_index = (
            array_position(lit(profiles).cast("array<array<double>>"), col("profile"))
            - 1
        )
        return products.withColumn("segment", profile_index.cast("int")).drop("profile")
    features_df = products.withColumn("features", array_to_vector(col("profile"))).drop(
        "profile"
    )
    models = [
        KMeans(k=k, seed=seed, predictionCol="segment").fit(features_df)
        for seed in range(starts)
    ]
    return (
        min(models, key=lambda model: model.summary.trainingCost)
        .transform(features_df)
        .drop("features")
    )
