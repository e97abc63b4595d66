"""Helpers for materializing intermediate tables in shared storage and filtering by id."""

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from tallyhouse.session import temporary_settings
from tallyhouse.storage import scratch_folder

Store = Callable[[DataFrame], DataFrame]

_MAX_BROADCAST_IDS = 1_000_000
_PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": 1,
    "parquet.block.size": 2**25,
}
_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def store_in(folder: str, rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a new Parquet table in ``folder``, clean up upstream shuffle files, and read it back.

    Unlike a checkpoint, the table is compressed, supports column pruning and has a known size.
    """
    spark = rows.sparkSession
    path = f"{folder}/{uuid.uuid4().hex}"
    with temporary_settings(spark, _SHUFFLE_CLEANUP_SETTINGS):
        rows.write.options(**_PARQUET_OPTIONS).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def workspace(spark: SparkSession, purpose: str) -> Iterator[Store]:
    """Yield a function that materializes tables, which survive executor loss and last until the context exits."""
    with scratch_folder(spark, purpose) as folder:
        yield lambda rows: store_in(folder, rows)


def filter_by_ids(rows: DataFrame, ids: DataFrame, how: str) -> DataFrame:
    """Filter with a ``semi`` or ``anti`` join on one integer column. Broadcast up to a million ids, otherwise shuffle."""
    return rows.join(
        broadcast(ids) if ids.count() <= _MAX_BROADCAST_IDS else ids, ids.columns, how
    )
