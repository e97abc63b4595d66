"""Predict wine prices from rating, variety and origin."""

from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    exp,
    greatest,
    least,
    lit,
    log,
    when,
    zeroifnull,
)

from tallyhouse.frames import checkpoint_with_metrics

_NUM_HASH_FEATURES = ["variety", "province", "country"]
_HASHED_FEATURES = 2**14

# Regularisation strength, as a pseudo-count of average-priced wines per variety or region.
_PRIOR_WINES = 0.5


def predict_prices(wines: DataFrame, is_held_out: Column) -> DataFrame:
    """Return each wine's ``predicted_price`` and the ``subset`` it was assigned to.

    Fits a ridge regression on log price using the ``train`` subset: wines with a known price
    that are not held out as ``test``. Wines whose price needs imputing are labelled ``unpriced``.
    Unseen varieties and regions are treated as average.
    """
    subset = when(
        col("price") > 0, when(is_held_out, "test").otherwise("train")
    ).otherwise("unpriced")
    wines = wines.withColumn("subset", subset)
    # Aggregate wines with identical features into one weighted example so fitting does not scale with row count.
    train_df, metrics = checkpoint_with_metrics(
        wines.filter(col("subset") == "train")
        .groupBy("points", *_NUM_HASH_FEATURES)
        .agg(avg(log("price")).alias("label"), count("*").alias("weight")),
        wines=F.sum("weight"),
        cheapest=F.min("label"),
        dearest=F.max("label"),
        mean_points=avg("points"),
    )
    if not metrics["wines"]:
        return wines.select(
            "id", "subset", lit(None).cast("double").alias("predicted_price")
        )

    mean_points = metrics["mean_points"] or 0.0
    regression = LinearRegression(
        weightCol="weight",
        regParam=_PRIOR_WINES / metrics["wines"],
        standardization=False,
        solver="l-bfgs",
        tol=1e-4,
    )
    model = regression.fit(_with_features(train_df, mean_points))
    clipped_log_price = least(
        greatest("prediction", lit(metrics["cheapest"])), lit(metrics["dearest"])
    )
    predictions = model.transform(_with_features(wines, mean_points))
    return predictions.select(
        "id", "subset", exp(clipped_log_price).alias("predicted_price")
    )


def _with_features(wines: DataFrame, mean_points: float) -> DataFrame:
    centered = wines.withColumn(
        "points_above_mean", zeroifnull(col("points") - mean_points)
    )
    hashed = FeatureHasher(
        inputCols=_NUM_HASH_FEATURES,
        outputCol="categories",
        numFeatures=_HASHED_FEATURES,
    ).transform(centered)
    return VectorAssembler(
        inputCols=["points_above_mean", "categories"], outputCol="features"
    ).transform(hashed)
