"""Change detection, version history and column profiling for the nightly full snapshots.

A snapshot table has the wine columns plus a ``run_date`` identifying each row's snapshot.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    count,
    inline,
    lag,
    lead,
    lit,
    nullif,
    struct,
    when,
)
from pyspark.sql.types import StringType

from tallyhouse.operators.joins import lookup, partition_by_key
from tallyhouse.schemas import WINE_ATTRIBUTES, WINERY_LIST

# When an id is duplicated within a run, keep the row that sorts highest by these columns.
_PRECEDENCE = ["price", "points", "winery", "variety", "province", "country"]


def diff_snapshots(snapshots: DataFrame) -> DataFrame:
    """Return the wines ``added``, ``removed`` or ``changed`` in each run relative to the previous run."""
    curr, prev = col("wine"), col("earlier_wine")
    changed_columns = concat_ws(
        ",",
        *(when(~curr[name].eqNullSafe(prev[name]), name) for name in WINE_ATTRIBUTES),
    )
    changes = array(
        when(
            prev.isNull() & col("previous_run").isNotNull(),
            _change("run_date", "added"),
        ),
        when(curr != prev, _change("run_date", "changed", changed_columns)),
        when(
            ~col("is_in_next_run") & col("next_run").isNotNull(),
            _change("next_run", "removed"),
        ),
    )
    return (
        _with_previous_version(snapshots)
        .select("id", inline(changes))
        .filter(col("change_type").isNotNull())
        .select("run_date", "id", "change_type", "changed_columns")
    )


def version_history(snapshots: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history, collapsing consecutive runs in which a wine is unchanged into one row.

    ``valid_to`` is exclusive: the date of the first run without this version, or null if it is current.
    """
    is_version_start = ~col("wine").eqNullSafe(col("earlier_wine"))
    valid_from = F.max(when(is_version_start, col("run_date"))).over(_wine_run_window())
    is_version_end = lead(is_version_start, default=True).over(_wine_run_window())
    return (
        _with_previous_version(snapshots)
        .withColumns({"valid_from": valid_from, "closes_version": is_version_end})
        .filter("closes_version")
        .select(
            "id",
            *(f"wine.{name}" for name in WINE_ATTRIBUTES),
            "valid_from",
            col("next_run").alias("valid_to"),
        )
    )


def profile_columns(snapshots: DataFrame) -> DataFrame:
    """Compute the missing count, distinct count and most frequent value per run and column.

    Nulls, empty strings and a price of 0 count as missing. All columns are profiled in a single pass.
    """
    unpivoted = snapshots.select(
        "run_date", inline(array(*map(_cell, WINERY_LIST.columns)))
    )
    is_present = col("value").isNotNull()
    mode_sort_key = struct((-col("count")).alias("rarity"), "number", "value")
    return (
        unpivoted.groupBy("run_date", "column_name", "number", "value")
        .count()
        .groupBy("run_date", "column_name")
        .agg(
            F.sum("count").alias("row_count"),
            F.sum(when(is_present, 0).otherwise(col("count"))).alias("missing_count"),
            count("value").alias("distinct_count"),
            F.min(when(is_present, mode_sort_key))["value"].alias("top_value"),
            F.max(when(is_present, col("count")).otherwise(0)).alias("top_count"),
        )
    )


def _with_previous_version(snapshots: DataFrame) -> DataFrame:
    """Return one row per id and run, with the wine's values from the immediately preceding run, if present."""
    run_order = Window.orderBy("run_date")
    runs = (
        snapshots.select("run_date")
        .distinct()
        .withColumns(
            {
                "previous_run": lag("run_date").over(run_order),
                "next_run": lead("run_date").over(run_order),
            }
        )
    )
    wines = _deduplicate_per_run(_repartition_by_id(snapshots))
    wine_window = _wine_run_window()
    was_in_previous_run = lag("run_date").over(wine_window) == col("previous_run")
    return lookup(wines, runs, "run_date").withColumns(
        {
            "earlier_wine": when(was_in_previous_run, lag("wine").over(wine_window)),
            "is_in_next_run": lead("run_date")
            .over(wine_window)
            .eqNullSafe(col("next_run")),
        }
    )


def _repartition_by_id(snapshots: DataFrame) -> DataFrame:
    """Repartition by id so that deduplication and run comparison share a single shuffle."""
    projected = snapshots.select("id", "run_date", *_PRECEDENCE)
    return partition_by_key(
        projected,
        "id",
        lambda df: _deduplicate_per_run(df).select("id", "run_date", "wine.*"),
    )


def _deduplicate_per_run(snapshots: DataFrame) -> DataFrame:
    return snapshots.groupBy("id", "run_date").agg(
        F.max(struct(*_PRECEDENCE)).alias("wine")
    )


def _wine_run_window():
    return Window.partitionBy("id").orderBy("run_date")


def _change(
    run_date_col: str, change_type: str, changed_columns: Column | None = None
) -> Column:
    return struct(
        col(run_date_col).alias("run_date"),
        lit(change_type).alias("change_type"),
        lit(changed_columns).cast("string").alias("changed_columns"),
    )


def _cell(name: str) -> Column:
    """Build a struct of a column's name, string value (null if missing) and numeric value for tie-breaking."""
    is_string = isinstance(WINERY_LIST.columns[name], StringType)
    value = col(name)
    if is_string or name == "price":
        value = nullif(value, lit("" if is_string else 0))
    return struct(
        lit(name).alias("column_name"),
        (lit(None) if is_string else value).cast("decimal(24,4)").alias("number"),
        value.cast("string").alias("value"),
    )
