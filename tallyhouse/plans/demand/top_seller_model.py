"""Predict which products will have a top-selling line in the coming week."""

from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    datediff,
    exp,
    floor,
    greatest,
    lead,
    lit,
    log,
    log1p,
    posexplode,
    sequence,
    try_divide,
    when,
    zeroifnull,
)

from tallyhouse.frames import checkpoint_with_metrics
from tallyhouse.functions.times import day_of
from tallyhouse.plans.retail.sellers import TOP_QUANTITY
from tallyhouse.sources.archive import last_sale_date, filter_named_sales

TRAINING_WEEKS = 12

_COUNTERS = ["lines", "top_lines", "large_lines", "log_units"]


def predict_top_sellers(
    archive: DataFrame, forecast_start: date, training_weeks: int = TRAINING_WEEKS
) -> DataFrame:
    """Predict each product's ``probability`` of a top-selling line in the week from ``forecast_start``.

    A logistic regression is trained on earlier weekly outcomes, using each product's prior sales
    frequency and volume as features. The returned ``was_top`` is the outcome observed so far in
    the forecast week and is not used for training.

    ``training_weeks`` limits the labelled examples (one per product and week) to the most recent
    weeks. Their features still use the full preceding history.
    """
    is_training = col("week") < 0
    examples, metrics = checkpoint_with_metrics(
        _build_examples(archive, forecast_start, training_weeks),
        weeks=count_if(is_training),
        top_weeks=count_if(is_training & col("was_top")),
    )
    scoring_df = examples.filter(~is_training)
    if metrics["top_weeks"] in (0, metrics["weeks"]):
        base_rate = (metrics["top_weeks"] + 1) / (metrics["weeks"] + 2)
        return scoring_df.select(
            "product_name", "was_top", lit(base_rate).alias("probability")
        )
    training_df = examples.filter(is_training).withColumn(
        "label", col("was_top").cast("double")
    )
    model = LogisticRegression(regParam=0.001, tol=1e-4).fit(training_df)
    features = vector_to_array(col("features"))
    log_odds = sum(
        (features[i] * float(weight) for i, weight in enumerate(model.coefficients)),
        lit(model.intercept),
    )
    return scoring_df.select(
        "product_name", "was_top", (1 / (1 + exp(-log_odds))).alias("probability")
    )


def backtest(archive: DataFrame) -> DataFrame:
    """Hold out the archive's last seven days and return their predictions and actual outcomes."""
    return predict_top_sellers(archive, last_sale_date(archive) - timedelta(6))


def _build_examples(
    archive: DataFrame, forecast_start: date, training_weeks: int
) -> DataFrame:
    """Build one example per product and ``week`` (0 is the forecast week), with features from prior weeks."""
    window = Window.partitionBy("product_name").orderBy("week")
    prior_totals = {
        name: F.sum(name).over(window.rangeBetween(Window.unboundedPreceding, -1))
        for name in _COUNTERS
    }
    features = {
        "last_week_lines": log1p(
            zeroifnull(F.sum("lines").over(window.rangeBetween(-1, -1)))
        ),
        "last_month_lines": log1p(
            zeroifnull(F.sum("lines").over(window.rangeBetween(-4, -1)))
        ),
        "weekly_lines": log(
            try_divide(prior_totals["lines"], col("week") - F.min("week").over(window))
        ),
        "top_share": log(
            (prior_totals["top_lines"] + 0.1) / (prior_totals["lines"] + 5)
        ),
        "large_share": log(
            (prior_totals["large_lines"] + 0.5) / (prior_totals["lines"] + 5)
        ),
        "typical_units": try_divide(prior_totals["log_units"], prior_totals["lines"]),
    }
    examples = (
        _weekly_counters(archive, forecast_start, training_weeks)
        .withColumns(features)
        .filter(col("typical_units").isNotNull() & (col("week") >= -training_weeks))
    )
    assembled = VectorAssembler(
        inputCols=list(features), outputCol="features"
    ).transform(examples)
    return assembled.select(
        "product_name", "week", (col("top_lines") > 0).alias("was_top"), "features"
    )


def _weekly_counters(
    archive: DataFrame, forecast_start: date, training_weeks: int
) -> DataFrame:
    """Aggregate sales per product and week, zero-filling gaps in the training and forecast weeks."""
    units, week = col("units_sold"), col("week")
    weekly_sales = (
        filter_named_sales(archive)
        .withColumn(
            "week", floor(datediff(day_of("time_stamp"), lit(forecast_start)) / 7)
        )
        .filter(week <= 0)
        .groupBy("product_name", "week")
        .agg(
            count("*").alias("lines"),
            count_if(units >= TOP_QUANTITY).alias("top_lines"),
            count_if(units >= TOP_QUANTITY / 2).alias("large_lines"),
            F.sum(log1p(greatest(units, lit(0)))).alias("log_units"),
        )
        .withColumn(
            "next_sale",
            lead("week", default=1).over(
                Window.partitionBy("product_name").orderBy("week")
            ),
        )
    )
    exploded_weeks = posexplode(sequence(week, col("next_sale") - 1))
    gap_filled = weekly_sales.select(
        "product_name", *_COUNTERS, exploded_weeks.alias("idle", "week")
    )
    has_sales = col("idle") == 0
    return gap_filled.filter(has_sales | (week >= -training_weeks)).withColumns(
        {name: when(has_sales, col(name)).otherwise(0) for name in _COUNTERS}
    )
