"""Distinct user counts per owner, computed without materializing owner-user pairs."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    bitwise_not,
    call_function,
    col,
    collect_list,
    count_if,
    desc,
    explode_outer,
    floor,
    lit,
    log,
    nullif,
    pmod,
    shiftright,
    unhex,
    zeroifnull,
)

from tallyhouse.frames import checkpoint, with_computed_columns
from tallyhouse.functions.digests import digest, digest_sum
from tallyhouse.operators.joins import checkpoint_with_size, lookup

_TIER_RATIO = 4


def count_distinct_users(owned: DataFrame, used: DataFrame) -> DataFrame:
    """Return the exact count of distinct ``users`` for each ``owner`` with at least one used item.

    ``owned`` must be unique on (``owner``, ``item``); ``used`` has an integer ``user`` and an ``item``.

    Joining on item would explode for hot items with many owners and many users. Instead, items are
    tiered by join cost, highest first, and owners with identical items down to a given tier form a
    family. Each family counts only the users that its last tier adds to its ancestor families, and an
    owner's count is the sum over its families. User IDs are packed into bitmaps, 64 per row.
    """
    user_mask = call_function(
        "shiftleft", lit(1).cast("bigint"), pmod("user", lit(64)).cast("int")
    )
    item_bitmaps = checkpoint(
        used.groupBy("item", shiftright("user", 6).alias("block")).agg(
            bit_or(user_mask).alias("bits")
        )
    )
    memberships, family_items = build_item_families(owned, item_bitmaps)

    family_bitmaps, size_bytes = checkpoint_with_size(
        lookup(item_bitmaps, family_items, "item")
        .groupBy("family", "block")
        .agg(bit_or("bits").alias("bits"))
    )
    ancestors = memberships.select(
        "family", explode_outer("above").alias("ancestor")
    ).distinct()
    ancestor_bitmaps = family_bitmaps.toDF("ancestor", "block", "inherited")
    new_user_count = bit_count(
        F.max("bits").bitwiseAND(bitwise_not(zeroifnull(bit_or("inherited"))))
    )
    incremental_counts = (
        lookup(
            lookup(family_bitmaps, ancestors, "family"),
            ancestor_bitmaps,
            ["ancestor", "block"],
            "left",
            size_bytes,
        )
        .groupBy("family", "block")
        .agg(new_user_count.alias("users"))
        .groupBy("family")
        .agg(F.sum("users").alias("users"))
    )
    return (
        lookup(memberships, incremental_counts, "family")
        .groupBy("owner")
        .agg(F.sum("users").alias("users"))
    )


def build_item_families(
    owned: DataFrame, item_bitmaps: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Group owners into families and return the membership and family-item tables.

    The first maps each ``owner`` to every ``family`` it belongs to, with that family's ancestors in
    ``above``. The second maps each family to every ``item`` in its own tier.
    """
    tagged_items = owned.select("item", lit(True).alias("owns")).union(
        item_bitmaps.select("item", lit(False))
    )
    join_cost = nullif(count_if("owns") * count_if(~col("owns")), lit(0))
    tiers = (
        tagged_items.groupBy("item")
        .agg(floor(log(float(_TIER_RATIO), join_cost)).alias("tier"))
        .dropna()
    )
    tiered = checkpoint(lookup(owned, tiers, "item"))

    tier_window = Window.partitionBy("owner").orderBy(desc("tier"))
    memberships, size_bytes = checkpoint_with_size(
        with_computed_columns(tiered, digest=digest(col("item")))
        .groupBy("owner", "tier")
        .agg(digest_sum(col("digest")).alias("items"))
        .withColumn(
            "family",
            unhex(digest(collect_list("items").over(tier_window).cast("string"))),
        )
        .withColumn(
            "above",
            collect_list("family").over(
                tier_window.rowsBetween(Window.unboundedPreceding, -1)
            ),
        )
        .drop("items")
    )
    family_items = (
        lookup(tiered, memberships, ["owner", "tier"], table_bytes=size_bytes)
        .select("family", "item")
        .distinct()
    )
    return memberships, family_items
