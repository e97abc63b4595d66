"""Skew-aware joins between a fact table and a lookup table of any size with few rows per key."""

from collections.abc import Callable, Sequence
from contextlib import ExitStack
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    AtomicType,
    BinaryType,
    MapType,
    StringType,
    StructType,
)

from tallyhouse.frames import cached, checkpoint, checkpoint_with_metrics
from tallyhouse.session import bytes_setting, shuffle_partitions

_BYTES_PER_VALUE = 16
_HOT_KEY_SAMPLE_FRACTION = 0.01
_BUDGET_FRACTION = 0.25


def estimate_row_bytes(df: DataFrame) -> Column:
    """Return a conservative estimate of each row's in-memory size when broadcast."""
    size = lit(_BYTES_PER_VALUE * (len(df.columns) + 1)).cast("bigint")
    for field in df.schema:
        if isinstance(
            field.dataType, (StringType, BinaryType, ArrayType, MapType, StructType)
        ):
            size += coalesce(octet_length(col(field.name).cast("string")), lit(0))
    return size


def checkpoint_with_size(df: DataFrame) -> tuple[DataFrame, int]:
    """Checkpoint ``df`` and return it with its estimated size in bytes, which is 0 only if it is empty."""
    checkpointed, metrics = checkpoint_with_metrics(
        df, size=F.sum(estimate_row_bytes(df))
    )
    return checkpointed, metrics["size"] or 0


class BroadcastBudget:
    """Applies the session's broadcast threshold cumulatively to all tables broadcast in a loop.

    Broadcast tables are first collected on the driver, so a per-table limit lets driver traffic grow with the
    number of iterations. Each table may use only a fraction of the remaining budget, leaving room for small ones.
    """

    def __init__(self, spark: SparkSession):
        self._left = _get_broadcast_threshold(spark)

    def take(self, table_bytes: int) -> bool:
        """Return whether a table of this size can be broadcast, and if so deduct it from the budget."""
        if table_bytes > self._left * _BUDGET_FRACTION:
            return False
        self._left -= table_bytes
        return True


def lookup(
    facts: DataFrame,
    table: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    table_bytes: int | None = None,
    budget: BroadcastBudget | None = None,
) -> DataFrame:
    """Join ``facts`` to a lookup table with few rows per key, using an inner, left, semi or anti join.

    The table's size is estimated first unless ``table_bytes`` is given. If it is within the session's
    broadcast threshold, it is broadcast to avoid shuffling ``facts``. Otherwise both sides are
    shuffled, with hot keys salted to spread them across tasks. Lookups in a loop can
    share a ``budget``, which replaces the threshold.
    """
    keys = [on] if isinstance(on, str) else list(on)
    if table_bytes is None:
        table, table_bytes = checkpoint_with_size(table)
    can_broadcast = (
        budget.take(table_bytes)
        if budget
        else table_bytes <= _get_broadcast_threshold(table.sparkSession)
    )
    if can_broadcast:
        return facts.join(broadcast(table), keys, how)
    hot_keys = _find_hot_keys(facts, keys)
    replicated = _replicate_hot_keys(table, hot_keys, keys)
    if budget:
        replicated = _force_sort_merge_join(replicated)
    return (
        _salt_hot_keys(facts, hot_keys, keys)
        .join(replicated, [*keys, "_salt"], how)
        .drop("_salt")
    )


class RepeatedLookupJoin(ExitStack):
    """Context manager for repeated inner `lookup` joins of the same fact table to different lookup tables.

    The lookup tables share one broadcast ``budget``, a new one by default. The first time a table does not
    fit, the fact table is salted, shuffled, sorted and cached. Later joins reuse it without another shuffle.
    """

    def __init__(
        self, facts: DataFrame, on: Sequence[str], budget: BroadcastBudget | None = None
    ):
        super().__init__()
        self._facts = facts
        self._keys = list(on)
        self._budget = budget or BroadcastBudget(facts.sparkSession)

    def join(self, table: DataFrame, table_bytes: int) -> DataFrame:
        """Join the fact table to a lookup table of the given size."""
        if self._budget.take(table_bytes):
            return self._facts.join(broadcast(table), self._keys)
        hot_keys, cached_facts = self._placement
        return cached_facts.join(
            _force_sort_merge_join(_replicate_hot_keys(table, hot_keys, self._keys)),
            [*self._keys, "_salt"],
        ).drop("_salt")

    @cached_property
    def _placement(self) -> tuple[DataFrame, DataFrame]:
        hot_keys = _find_hot_keys(self._facts, self._keys)
        salted_keys = [*self._keys, "_salt"]
        num_partitions = shuffle_partitions(self._facts.sparkSession)
        shuffled = _salt_hot_keys(self._facts, hot_keys, self._keys).repartition(
            num_partitions, *salted_keys
        )
        cached_facts = self.enter_context(
            cached(shuffled.sortWithinPartitions(*salted_keys))
        )
        # Spark only uses a cached DataFrame's partitioning once the cache is materialized.
        cached_facts.count()
        return hot_keys, cached_facts


def partition_by_key(
    df: DataFrame, key: str, combine: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Repartition by ``key`` once so downstream joins, aggregations and windows can reuse the partitioning.

    Spark does no map-side aggregation before a repartition. To avoid skew, rows with hot keys are first
    pre-aggregated with ``combine``, which must preserve the columns and not change the caller's result.
    """
    hot_keys = _find_hot_keys(df, [key]).select(col(key).alias("_hot"))
    if not hot_keys.isEmpty():
        is_hot = col(key).eqNullSafe(col("_hot"))
        combined = combine(df.join(broadcast(hot_keys), is_hot, "semi"))
        df = df.join(broadcast(hot_keys), is_hot, "anti").unionByName(combined)
    return df.repartition(key)


def _get_broadcast_threshold(spark: SparkSession) -> int:
    return bytes_setting(spark, "spark.sql.autoBroadcastJoinThreshold")


def _force_sort_merge_join(table: DataFrame) -> DataFrame:
    # Without a hint, Spark still broadcasts whichever side of the join is under the threshold.
    return table.hint("merge")


def _salt_hot_keys(facts: DataFrame, hot_keys: DataFrame, keys: list[str]) -> DataFrame:
    # Unlike a random salt, this is deterministic across task retries. Column values spread the
    # rows within a partition, and the partition id spreads duplicates from different partitions.
    atomic_cols = (
        field.name for field in facts.schema if isinstance(field.dataType, AtomicType)
    )
    salt = when(
        col("_spread") > 1, pmod(F.hash(spark_partition_id(), *atomic_cols), "_spread")
    ).otherwise(0)
    return (
        _with_salt_count(facts, hot_keys, keys)
        .withColumn("_salt", salt)
        .drop("_spread")
    )


def _replicate_hot_keys(
    table: DataFrame, hot_keys: DataFrame, keys: list[str]
) -> DataFrame:
    salts = explode(sequence(lit(0), col("_spread") - 1))
    return (
        _with_salt_count(table, hot_keys, keys)
        .withColumn("_salt", salts)
        .drop("_spread")
    )


def _with_salt_count(df: DataFrame, hot_keys: DataFrame, keys: list[str]) -> DataFrame:
    return df.join(broadcast(hot_keys), keys, "left").fillna({"_spread": 1})


def _find_hot_keys(facts: DataFrame, keys: list[str]) -> DataFrame:
    """Return the keys with more than half an average partition's rows, along with their salt counts.

    Sampling only affects how work is distributed; every row is joined whether or not it was sampled.
    The result is small enough to broadcast, with fewer than two keys per shuffle partition.
    """
    num_partitions = shuffle_partitions(facts.sparkSession)
    sample_counts = (
        facts.select(*keys)
        .sample(_HOT_KEY_SAMPLE_FRACTION, seed=0)
        .groupBy(*keys)
        .agg(count("*").alias("_drawn"))
    )
    sample_counts, metrics = checkpoint_with_metrics(
        sample_counts, total=F.sum("_drawn")
    )
    salt_count = ceil(
        col("_drawn") * 2 * num_partitions / (metrics["total"] or 1)
    ).cast("int")
    hot_keys = sample_counts.select(*keys, salt_count.alias("_spread")).filter(
        col("_spread") > 1
    )
    return checkpoint(hot_keys)
