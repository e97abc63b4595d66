"""Temporal operators: as-of joins, sessionization and resolution of overlapping intervals."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    call_function,
    coalesce,
    col,
    count_if,
    date_from_unix_date,
    explode,
    lag,
    lead,
    lit,
    nullif,
    sequence,
    struct,
    unix_date,
    when,
)

from tallyhouse.frames import checkpoint_with_metrics
from tallyhouse.functions.times import minutes, time_slot
from tallyhouse.operators.joins import lookup
from tallyhouse.operators.running import running_max


def as_of_join(
    events: DataFrame,
    history: DataFrame,
    keys: Sequence[str],
    time_col: str,
    value_col: str,
) -> DataFrame:
    """Add ``value_col`` to each event from its key's latest history row at or before the event time.

    Timestamp ties resolve to the greatest value; unmatched events get null.
    Both sides are unioned into one timeline and the latest value is forward-filled, so an event
    is never paired with more than one history row.
    """
    changes = history.groupBy(*keys, time_col).agg(
        struct(time_col, F.max(value_col).alias(value_col)).alias("_change")
    )
    timeline = events.unionByName(changes, allowMissingColumns=True)
    is_event = col("_change").isNull()
    # Sorting by the remaining columns lets events with the same key and time spread across partitions.
    tiebreakers = [
        column for column in events.columns if column not in (*keys, time_col)
    ]
    filled = running_max(
        timeline, {"_latest": col("_change")}, [time_col, is_event, *tiebreakers], keys
    )
    return filled.filter(is_event).select(
        *events.columns, col("_latest")[value_col].alias(value_col)
    )


def merge_sessions(
    intervals: DataFrame,
    keys: Sequence[str],
    start: str,
    end: str,
    totals: Sequence[str],
    gap_minutes: int,
) -> DataFrame:
    """Merge each key's intervals that are at most ``gap_minutes`` apart, summing the ``totals`` columns.

    Intervals that start in the same ``gap_minutes``-wide slot always share a session. They are
    pre-aggregated, so the window processes one row per slot even for hot keys.
    """
    agg_exprs = [
        F.min(start).alias(start),
        F.max(end).alias(end),
        *(F.sum(name).alias(name) for name in totals),
    ]
    slots = intervals.groupBy(
        *keys, time_slot(col(start), gap_minutes).alias("_slot")
    ).agg(*agg_exprs)

    slot_window = Window.partitionBy(*keys).orderBy("_slot")
    prev_max_end = F.max(end).over(
        slot_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        slots.withColumn("_opens", col(start) > prev_max_end + minutes(gap_minutes))
        .withColumn("_session", count_if("_opens").over(slot_window))
        .groupBy(*keys, "_session")
        .agg(*agg_exprs)
        .drop("_session")
    )


def min_value_intervals(
    periods: DataFrame, keys: Sequence[str], start: str, end: str, value_col: str
) -> DataFrame:
    """Return the intervals (``first_day`` to ``last_day``) over which the minimum active value is constant.

    Start and end dates are inclusive. A period is open-ended if its end is null, and empty if it ends before it starts.
    Periods are split into aligned blocks of 1, 2, 4, ... days, each holding its minimum value, as in a segment tree.
    Each boundary date then looks up one block per level, which avoids both a per-day explode and a self-join.
    """
    start_day = col("_first")
    end_exclusive = col("_after")
    level = col("_level")
    spans = periods.select(
        *keys,
        value_col,
        unix_date(start).alias("_first"),
        (unix_date(end) + 1).alias("_after")
    )
    spans, bounds = checkpoint_with_metrics(
        spans.filter(end_exclusive.isNull() | (start_day < end_exclusive)),
        first=F.min(start_day),
        last=F.max(coalesce(end_exclusive, start_day)),
    )
    end_sentinel = (bounds["last"] or 0) + 1
    spans = spans.fillna({"_after": end_sentinel})
    levels = explode(
        sequence(lit(0), lit((end_sentinel - (bounds["first"] or 0)).bit_length() - 1))
    )

    # Keep a block only if its parent block is not fully contained in the period.
    low = -call_function("shiftright", -start_day, level)
    high = call_function("shiftright", end_exclusive, level)
    edge_blocks = array_compact(
        array(when(low % 2 != 0, low), when(high % 2 != 0, high - 1))
    )
    blocks = (
        spans.withColumn("_level", levels)
        .filter(low < high)
        .withColumn("_block", explode(edge_blocks))
        .groupBy(*keys, level, "_block")
        .agg(F.min(value_col).alias(value_col))
    )
    boundary_days = spans.select(
        *keys, explode(array(start_day, end_exclusive)).alias("_day")
    ).distinct()
    probes = boundary_days.withColumn("_level", levels)
    probes = probes.withColumn(
        "_block", call_function("shiftright", col("_day"), level)
    )

    day_window = Window.partitionBy(*keys).orderBy("_day")
    next_change = nullif(lead("_day").over(day_window), lit(end_sentinel))
    return (
        lookup(probes, blocks, [*keys, "_level", "_block"], "left")
        .groupBy(*keys, "_day")
        .agg(F.min(value_col).alias(value_col))
        .withColumn(
            "_continues", col(value_col).eqNullSafe(lag(value_col).over(day_window))
        )
        .filter(~col("_continues"))
        .withColumns(
            {
                "first_day": date_from_unix_date("_day"),
                "last_day": date_from_unix_date(next_change - 1),
            }
        )
        .filter(col(value_col).isNotNull())
        .select(*keys, "first_day", "last_day", value_col)
    )
