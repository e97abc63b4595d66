"""Helpers for controlling DataFrame evaluation, checkpointing and caching."""

from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import array, inline, spark_partition_id, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyhouse.storage import shared_folder

_MERGE_PARTITIONS = 256


def with_computed_columns(rows: DataFrame, /, **columns: Column) -> DataFrame:
    """Add columns that are evaluated once per row, however often they are referenced downstream.

    Spark inlines a ``withColumn`` expression into every filter that references it, so a line
    would be reparsed for each predicate. Using a generator blocks this predicate pushdown.
    """
    struct_col = struct(*(column.alias(name) for name, column in columns.items()))
    return rows.select("*", inline(array(struct_col)))


def merger() -> Column:
    """Return a grouping key for merging per-task sketches in two stages, so no single task receives them all."""
    return spark_partition_id() % _MERGE_PARTITIONS


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to the shared directory so it survives executor loss."""
    spark = rows.sparkSession
    shared_folder(spark)
    jdf = rows.checkpoint()._jdf
    # A checkpoint inherits its plan's size estimate, which iterative joins multiply until BigInt
    # arithmetic dominates planning. Rebuild the DataFrame from its RDD to drop the estimate.
    rebuilt_jdf = spark._jsparkSession.internalCreateDataFrame(
        jdf.logicalPlan().rdd(), jdf.schema(), False
    )
    return DataFrame(rebuilt_jdf, spark)


def checkpoint_with_metrics(
    rows: DataFrame, /, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Checkpoint a DataFrame and compute aggregate metrics in the same pass."""
    observation = Observation()
    metric_cols = [metric.alias(name) for name, metric in metrics.items()]
    return checkpoint(rows.observe(observation, *metric_cols)), observation.get


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame for reuse across multiple outputs, and unpersist it on exit."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def create_report_df(
    spark: SparkSession, rows: Sequence[Mapping[str, Any]], schema: str
) -> DataFrame:
    """Create a small DataFrame from a job's report rows."""
    struct_type = StructType.fromDDL(schema)
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(struct_type)), struct_type
    )
