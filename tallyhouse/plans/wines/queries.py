"""Queries that run the wine jobs on a directory of captured tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyhouse.frames import checkpoint
from tallyhouse.plans.wines import (
    names,
    price_model,
    reports,
    search,
    snapshots,
    upsert,
)
from tallyhouse.schemas import WINERY_LIST
from tallyhouse.sinks.files import write_table
from tallyhouse.sources import replay
from tallyhouse.sources.tables import read_table
from tallyhouse.storage import new_folder


def winery_search(
    spark: SparkSession, data_dir: str, term: str = search.SEARCH_TERM
) -> DataFrame:
    """Return the lines of the winery files that contain ``term``."""
    with replay.as_log(read_table(spark, data_dir, "winery_csv")) as source:
        return checkpoint(
            search.run_search(
                spark, source, f"{new_folder(spark, 'search')}/found", term
            )
        )


def winery_snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the wines added, removed or changed between consecutive nightly snapshots."""
    return snapshots.diff_snapshots(read_table(spark, data_dir, "winery_snapshots"))


def winery_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the SCD Type 2 history table, with one validity period per wine version."""
    history = snapshots.version_history(read_table(spark, data_dir, "winery_snapshots"))
    return write_table(history, f"{new_folder(spark, 'history')}/wine_versions")


def winery_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each column of each nightly snapshot."""
    return snapshots.profile_columns(read_table(spark, data_dir, "winery_snapshots"))


def wine_region_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the wine list by province, by country and overall."""
    return reports.region_summary(read_table(spark, data_dir, "winery_stored"))


def best_value_wines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the wines that are Pareto-optimal on rating and price within their variety."""
    return reports.find_pareto_optimal_wines(
        read_table(spark, data_dir, "winery_stored")
    )


def winery_name_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each winery name to its canonical spelling."""
    return names.cluster_winery_names(read_table(spark, data_dir, "winery_stored"))


def wine_price_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a price for every wine, holding out ids divisible by 5 as the test set."""
    return price_model.predict_prices(
        read_table(spark, data_dir, "winery_stored"), col("id") % 5 == 0
    )
