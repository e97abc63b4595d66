"""Skew-resistant running aggregates that spread each group across tasks.

A plain window sends each group to one task, and an unpartitioned window sends all rows to a
single task. These operators split each group into contiguous slices, run the window within each
slice, and combine the result with a carry-over aggregate of all preceding slices.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, spark_partition_id, struct

from tallyhouse.frames import checkpoint

Order = Sequence[Column | str]


def running_sum(
    df: DataFrame,
    values: Mapping[str, Column],
    order_by: Order,
    keys: Sequence[str] = (),
    slice_by: Column | None = None,
) -> DataFrame:
    """Add a per-group cumulative sum, including the current row, for each entry in ``values``.

    ``slice_by`` must be non-decreasing in ``order_by`` order, e.g. a timestamp truncated to the
    hour. If omitted, slices are evenly sized range partitions determined by sampling.
    """

    def null_safe_add(carry_over: Column, slice_sum: Column) -> Column:
        return coalesce(carry_over + slice_sum, carry_over, slice_sum)

    return _running_aggregate(
        df, values, order_by, keys, slice_by, F.sum, null_safe_add
    )


def running_max(
    df: DataFrame,
    values: Mapping[str, Column],
    order_by: Order,
    keys: Sequence[str] = (),
    slice_by: Column | None = None,
) -> DataFrame:
    """Add a per-group cumulative maximum for each entry in ``values``. See `running_sum`."""
    return _running_aggregate(df, values, order_by, keys, slice_by, F.max, greatest)


def _running_aggregate(
    df: DataFrame,
    values: Mapping[str, Column],
    order_by: Order,
    keys: Sequence[str],
    slice_by: Column | None,
    aggregate: Callable[[Column | str], Column],
    combine: Callable[[Column, Column], Column],
) -> DataFrame:
    columns = df.columns
    if slice_by is None:
        df = df.repartitionByRange(*keys, *order_by)
        slice_by = spark_partition_id()
    # Checkpoint so both sides of the join see the same slices. The struct makes the join key null-safe.
    sliced = checkpoint(
        df.withColumn("_slice", struct(*keys, slice_by.alias("_number")))
    )

    preceding_slices = (
        Window.partitionBy(*(f"_slice.{key}" for key in keys))
        .orderBy("_slice._number")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carry_over = (
        sliced.groupBy("_slice")
        .agg(*(aggregate(value).alias(name) for name, value in values.items()))
        .select(
            "_slice",
            *(
                aggregate(name).over(preceding_slices).alias(f"_carried_{name}")
                for name in values
            ),
        )
    )
    running_window = (
        Window.partitionBy("_slice")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return sliced.join(carry_over, "_slice").select(
        *columns,
        *(
            combine(
                col(f"_carried_{name}"), aggregate(value).over(running_window)
            ).alias(name)
            for name, value in values.items()
        ),
    )
