"""Daily unit forecasts per product, modeled as a level times a day-of-week seasonal factor."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    date_add,
    datediff,
    explode,
    floor,
    get,
    greatest,
    lit,
    pmod,
    sequence,
    when,
    zeroifnull,
)

from tallyhouse.frames import checkpoint_with_metrics
from tallyhouse.sources.archive import daily_sales

HORIZON_DAYS = 14
HALF_LIFE_DAYS = 42

# Prior variance of the weekday factors.
_WEEKDAY_VARIANCE = 0.05


def forecast_units(
    daily: DataFrame, start_date: date, horizon_days: int = HORIZON_DAYS
) -> DataFrame:
    """Return ``forecast_units`` per product for ``horizon_days`` from ``start_date``, using only earlier data.

    The level is the exponentially weighted mean of daily units since the product's first sale, with
    a six-week half-life. Weekday factors are shrunk towards 1, more strongly for short or noisy
    histories. The model needs only sums, so one aggregation fits every product.
    """
    decay = 0.5 ** (1 / HALF_LIFE_DAYS)
    age = datediff(lit(start_date), "sale_date") - 1
    units = col("units").cast("double")
    history = (
        daily.filter(age >= 0)
        .groupBy("product_name")
        .agg(
            (F.max(age) + 1).alias("days"),
            F.sum(units * F.pow(decay, age)).alias("weighted_units"),
            F.sum(units).alias("units"),
            F.sum(units * units).alias("squares"),
            array(
                *(
                    F.sum(when(age % 7 == weekday, units).otherwise(0))
                    for weekday in range(7)
                )
            ).alias("weekdays"),
        )
    )
    level = col("weighted_units") * (1 - decay) / (1 - F.pow(decay, col("days")))
    days_ahead = col("days_ahead")
    return history.withColumn(
        "days_ahead", explode(sequence(lit(0), lit(horizon_days - 1)))
    ).select(
        "product_name",
        date_add(lit(start_date), days_ahead).alias("sale_date"),
        (greatest(level, lit(0.0)) * _weekday_factor(pmod(-1 - days_ahead, 7))).alias(
            "forecast_units"
        ),
    )


def backtest(archive: DataFrame, horizon_days: int = HORIZON_DAYS) -> DataFrame:
    """Hold out the archive's last ``horizon_days`` and return their forecast alongside ``actual_units``."""
    daily, metrics = checkpoint_with_metrics(
        daily_sales(archive).drop("line_count"), last_day=F.max("sale_date")
    )
    start_date = (metrics["last_day"] or date.today()) - timedelta(horizon_days - 1)
    actuals = daily.filter(col("sale_date") >= start_date)
    return (
        forecast_units(daily, start_date, horizon_days)
        .join(actuals, ["product_name", "sale_date"], "left")
        .select(
            "product_name",
            "sale_date",
            zeroifnull("units").alias("actual_units"),
            "forecast_units",
        )
    )


def _weekday_factor(weekday: Column) -> Column:
    mean = col("units") / col("days")
    relative_variance = col("squares") / col("days") / (mean * mean) - 1
    prior_weight = greatest(relative_variance / _WEEKDAY_VARIANCE, lit(1.0))
    observed_days = floor((col("days") + 6 - weekday) / 7)
    factor = (get("weekdays", weekday) / mean + prior_weight) / (
        observed_days + prior_weight
    )
    return when(mean > 0, greatest(factor, lit(0.0))).otherwise(1.0)
