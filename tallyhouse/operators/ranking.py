"""Top-N queries, full rankings and exact medians."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    struct,
)

from tallyhouse.frames import checkpoint
from tallyhouse.operators.joins import lookup
from tallyhouse.operators.running import Order, running_sum


def top(df: DataFrame, count: int, order: Order) -> DataFrame:
    """Return the top ``count`` rows with their rank in ``place``. Each task emits only its local top rows."""
    rank = row_number().over(Window.orderBy(*order))
    return df.orderBy(*order).limit(count).select(rank.alias("place"), *df.columns)


def top_per_group(
    df: DataFrame, count: int, order: Order, keys: Sequence[str]
) -> DataFrame:
    """Return the top ``count`` rows of each group with their rank in ``place``.

    For counts up to ``spark.sql.optimizer.windowGroupLimitThreshold`` (1,000), Spark also applies
    the limit before the shuffle, so even a very large group shuffles only a few candidate rows.
    """
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("place", rank).filter(col("place") <= count)


def rank_per_group(df: DataFrame, order: Order, keys: Sequence[str] = ()) -> DataFrame:
    """Add ``place``, a consecutive 1-based row number within each group.

    Rows are sorted once into evenly sized range partitions. Each task numbers its rows locally, and the
    group's row counts in preceding partitions provide the offset to the final rank.
    """
    # Break ties by input partition id so that a large set of tied rows can span several range partitions.
    tagged = df.withColumn("_task", spark_partition_id())
    sorted_df = tagged.repartitionByRange(*keys, *order, "_task").sortWithinPartitions(
        *keys, *order
    )
    slice_key = struct(*keys, spark_partition_id().alias("_number"))
    numbered = checkpoint(
        sorted_df.withColumns(
            {"_slice": slice_key, "_row": monotonically_increasing_id()}
        )
    )
    cumulative_window = Window.partitionBy(*(f"_slice.{key}" for key in keys)).orderBy(
        "_slice._number"
    )
    offsets = (
        numbered.groupBy("_slice")
        .agg(F.count("*").alias("size"), F.max("_row").alias("last_row"))
        .select(
            "_slice",
            (F.sum("size").over(cumulative_window) - col("last_row")).alias("_shift"),
        )
    )
    return lookup(numbered, offsets, "_slice").select(
        *df.columns, (col("_row") + col("_shift")).alias("place")
    )


def exact_median(df: DataFrame, value_col: str, keys: Sequence[str]) -> DataFrame:
    """Compute the exact ``median`` of a column per group, averaging the two middle values for even counts.

    Spark's ``median`` holds all of a group's distinct values in one task's memory. This instead counts
    each value and locates the median from the cumulative counts. Nulls are ignored.
    """
    frequencies = (
        df.filter(col(value_col).isNotNull())
        .groupBy(struct(*keys).alias("_group"), value_col)
        .agg(F.count("*").alias("_copies"))
    )
    cumulative_counts = running_sum(
        frequencies, {"_through": col("_copies")}, [value_col], ["_group"]
    )
    group_sizes = frequencies.groupBy("_group").agg(F.sum("_copies").alias("_size"))
    preceding_count = col("_through") - col("_copies")
    return (
        lookup(cumulative_counts, group_sizes, "_group")
        .filter(col("_size").between(2 * preceding_count, 2 * col("_through")))
        .groupBy("_group")
        .agg(avg(value_col).cast("double").alias("median"))
        .select("_group.*", "median")
    )
