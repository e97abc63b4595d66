"""Level-wise frequent itemset mining with a maximum itemset size.

MLlib's FP-growth cannot limit itemset size, so a single frequently repeated basket of 40 items
would produce 2**40 itemsets. It also sends all baskets for a frequent item to a single task.
"""

import math
from fractions import Fraction
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    col,
    collect_list,
    count,
    explode,
    monotonically_increasing_id,
    posexplode,
    product,
    sort_array,
    struct,
)

from tallyhouse.frames import checkpoint, checkpoint_with_metrics
from tallyhouse.operators.joins import checkpoint_with_size, lookup


def find_frequent_itemsets(
    baskets: DataFrame, min_share: float, min_baskets: int, max_size: int
) -> DataFrame:
    """Find itemsets of up to ``max_size`` items whose support meets both ``min_share`` and ``min_baskets``.

    ``baskets`` must have an ``items`` array without duplicates; empty baskets are ignored. The result
    has the sorted ``items``, the number of ``baskets`` containing the itemset, and its ``lift``:
    the ratio of observed support to the support expected if the items were independent.

    Only frequent itemsets are extended, and only with frequent items. Baskets with the same remaining
    candidates are merged into one weighted row, and counts are partially aggregated before each shuffle.
    """
    baskets, metrics = checkpoint_with_metrics(
        baskets.filter(F.size("items") > 0)
        .groupBy(sort_array("items").alias("items"))
        .agg(count("*").alias("weight"))
        .withColumn("basket", monotonically_increasing_id()),
        total=F.sum("weight"),
    )
    total_baskets = metrics["total"] or 1
    min_support_count = max(
        min_baskets, math.ceil(Fraction(str(min_share)) * total_baskets)
    )

    # A branch is a projected basket: a frequent prefix plus the candidate items that can extend it.
    branches = baskets.select(
        "basket",
        F.slice("items", 1, 0).alias("items"),
        col("items").alias("rest"),
        "weight",
    )
    levels = []
    for size in range(1, max_size + 1):
        candidates = branches.select(
            "basket", "items", "weight", explode("rest").alias("item")
        )
        level, level_bytes = checkpoint_with_size(
            candidates.groupBy("items", "item")
            .agg(F.sum("weight").alias("baskets"))
            .filter(col("baskets") >= min_support_count)
        )
        levels.append(
            level.select(array_append("items", col("item")).alias("items"), "baskets")
        )
        if not level_bytes or size == max_size:
            break
        branches = _expand_branches(
            lookup(candidates, level, ["items", "item"], "left_semi", level_bytes)
        )
    return _with_lift(reduce(DataFrame.union, levels), levels[0], total_baskets)


def _expand_branches(frequent_extensions: DataFrame) -> DataFrame:
    """Create a branch for each frequent extension, with only the siblings that sort after it as candidates."""
    siblings = (
        frequent_extensions.groupBy("basket", "items", "weight")
        .agg(sort_array(collect_list("item")).alias("siblings"))
        .filter(F.size("siblings") > 1)
        .groupBy("items", "siblings")
        .agg(F.sum("weight").alias("weight"))
        .withColumn("basket", monotonically_increasing_id())
    )
    return (
        checkpoint(siblings)
        .select("*", posexplode("siblings").alias("position", "item"))
        .select(
            struct("basket", "position").alias("basket"),
            array_append("items", col("item")).alias("items"),
            F.slice("siblings", col("position") + 2, F.size("siblings")).alias("rest"),
            "weight",
        )
    )


def _with_lift(
    itemsets: DataFrame, singletons: DataFrame, total_baskets: int
) -> DataFrame:
    item_support = singletons.select(
        col("items")[0].alias("item"), (col("baskets") / total_baskets).alias("share")
    )
    return (
        lookup(itemsets.withColumn("item", explode("items")), item_support, "item")
        .groupBy("items", "baskets")
        .agg((col("baskets") / total_baskets / product("share")).alias("lift"))
    )
