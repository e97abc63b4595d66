"""Exact top-k inner product search using tiled matrix multiplication.

Queries are hash-partitioned into blocks and candidates into shards, both of bounded size. Each task
multiplies one block by one shard, tile by tile, and keeps k results per query. The per-shard results
are then merged by tree aggregation. Nothing is broadcast, so both sides may be of any size.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    flatten,
    floor,
    forall,
    lit,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
    xxhash64,
)
from pyspark.sql.types import IntegralType

from tallyhouse.frames import checkpoint_with_metrics
from tallyhouse.session import shuffle_partitions

_TILE_CELLS = 2**20
_LONG = np.iinfo(np.int64)


def top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    block_values: int = 2**20,
    fan_in: int = 64,
) -> DataFrame:
    """Return the ``k`` highest inner products per query, as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs need ``vec_id`` and ``embedding``. A query never matches the candidate with its own id, and
    ties go to the smaller id. Integer vectors produce exact scores, clamped to the range of a long; other
    vectors produce doubles. Each block or shard holds about ``block_values`` vector components.

    Rows with a null id, a null vector, or a null or non-finite component are ignored. Shorter vectors are
    zero-padded. Rows are deduplicated by id, keeping the greatest vector. A query with fewer than ``k``
    candidates returns all of them. Other columns are not read.
    """
    if k < 1 or fan_in < 2:
        raise ValueError("k must be at least 1, and fan_in at least 2")
    element_types = (
        df.schema["embedding"].dataType.elementType for df in (queries, candidates)
    )
    score_type = (
        "long"
        if all(isinstance(dtype, IntegralType) for dtype in element_types)
        else "double"
    )
    queries, num_blocks = _prepare_vectors(queries, score_type, block_values)
    candidates, num_shards = _prepare_vectors(candidates, score_type, block_values)
    num_shards = max(num_shards, shuffle_partitions(queries.sparkSession) // num_blocks)

    blocks = queries.select(
        "*",
        _hash_partition_id(num_blocks).alias("block"),
        _explode_partition_ids(num_shards).alias("shard"),
    )
    shards = candidates.select(
        "*",
        _explode_partition_ids(num_blocks).alias("block"),
        _hash_partition_id(num_shards).alias("shard"),
    )
    cogrouped = blocks.groupBy("block", "shard").cogroup(
        shards.groupBy("block", "shard")
    )
    top_hits = cogrouped.applyInArrow(
        lambda block, shard: _search_shard(block, shard, k),
        f"query_id long, shard long, top array<struct<score: {score_type}, order: long>>",
    )
    merged_top = F.slice(sort_array(flatten(collect_list("top")), asc=False), 1, k)
    while num_shards > 1:
        top_hits = top_hits.groupBy(
            "query_id", floor(col("shard") / fan_in).alias("shard")
        ).agg(merged_top.alias("top"))
        num_shards = -(-num_shards // fan_in)
    return top_hits.select(
        "query_id", posexplode(sort_array("top", asc=False)).alias("place", "hit")
    ).select(
        "query_id",
        (col("place") + 1).alias("rank"),
        bitwise_not("hit.order").alias("vec_id"),
        "hit.score",
    )


def all_finite(vector: Column) -> Column:
    """Return whether a vector is non-null and all of its components are non-null and finite."""
    return coalesce(
        forall(vector, lambda x: F.abs(x.cast("double")) < float("inf")), lit(False)
    )


def _prepare_vectors(
    df: DataFrame, element_type: str, block_values: int
) -> tuple[DataFrame, int]:
    """Return the valid vectors, deduplicated by id, and the number of partitions needed to hold them."""
    vectors = (
        df.select(
            col("vec_id").cast("long"), col("embedding").cast(f"array<{element_type}>")
        )
        .filter(col("vec_id").isNotNull() & all_finite(col("embedding")))
        .groupBy("vec_id")
        .agg(F.max("embedding").alias("embedding"))
    )
    vectors, metrics = checkpoint_with_metrics(
        vectors, rows=count("*"), width=F.max(size("embedding"))
    )
    return vectors, metrics["rows"] * (metrics["width"] or 1) // block_values + 1


def _hash_partition_id(num_partitions: int) -> Column:
    return pmod(xxhash64("vec_id"), lit(num_partitions))


def _explode_partition_ids(num_partitions: int) -> Column:
    return explode(sequence(lit(0).cast("long"), lit(num_partitions - 1)))


def _search_shard(block: pa.Table, shard: pa.Table, k: int) -> pa.Table:
    """Return each query's top k in the shard. ``order`` is the id's bitwise NOT, so both fields sort descending."""
    score_type = shard.schema.field("embedding").type.value_type
    top_type = pa.list_(pa.struct({"score": score_type, "order": pa.int64()}))
    if not len(block) or not len(shard):
        return pa.schema(
            {"query_id": pa.int64(), "shard": pa.int64(), "top": top_type}
        ).empty_table()
    shard = shard.sort_by("vec_id")
    query_ids = block["vec_id"].to_numpy()
    vec_ids = shard["vec_id"].to_numpy()
    score_tile = _build_scorer(_as_matrix(block), _as_matrix(shard))
    top_hits = []
    tile_rows = max(1, _TILE_CELLS // len(vec_ids))
    for tile in (
        slice(start, start + tile_rows) for start in range(0, len(block), tile_rows)
    ):
        scores = score_tile(tile)
        hit_mask = _top_k_mask(scores, min(k + 1, len(vec_ids))) & (
            query_ids[tile, None] != vec_ids
        )
        rows, columns = np.nonzero(hit_mask)
        hit_scores = scores[hit_mask]
        hits = pa.StructArray.from_arrays(
            [pa.array(hit_scores).cast(score_type), ~vec_ids[columns]],
            ["score", "order"],
        )
        ranked = hits.take(np.lexsort((-columns, hit_scores, -rows))[::-1])
        hits_by_query = pa.ListArray.from_arrays(
            np.searchsorted(rows, np.arange(len(scores) + 1)), ranked
        )
        top_hits.append(pc.list_slice(hits_by_query, 0, k))
    return pa.table(
        {
            "query_id": query_ids,
            "shard": block["shard"],
            "top": pa.concat_arrays(top_hits).cast(top_type),
        }
    )


def _as_matrix(table: pa.Table) -> np.ndarray:
    lengths = pc.list_value_length(table["embedding"]).to_numpy()
    values = pc.list_flatten(table["embedding"]).to_numpy()
    matrix = np.zeros((len(table), lengths.max()), values.dtype)
    matrix[np.arange(lengths.max()) < lengths[:, None]] = values
    return matrix


def _build_scorer(queries: np.ndarray, candidates: np.ndarray) -> partial:
    """Return a function that scores a slice of the queries. Integers are multiplied as doubles when that is exact."""
    dim = min(queries.shape[1], candidates.shape[1])
    operands = queries[:, :dim], candidates[:, :dim].T
    doubles = [operand.astype(float) for operand in operands]
    if (
        queries.dtype == float
        or dim * np.prod([abs(operand).max(initial=0) for operand in doubles]) < 2**53
    ):
        return partial(_double_products, *doubles)
    return partial(_integer_products, *(operand.astype(object) for operand in operands))


def _double_products(
    queries: np.ndarray, candidates: np.ndarray, tile: slice
) -> np.ndarray:
    return queries[tile] @ candidates


def _integer_products(
    queries: np.ndarray, candidates: np.ndarray, tile: slice
) -> np.ndarray:
    return (queries[tile] @ candidates).clip(_LONG.min, _LONG.max).astype(np.int64)


def _top_k_mask(scores: np.ndarray, k: int) -> np.ndarray:
    """Return a mask of the ``k`` highest scores in each row, without sorting. Ties go to the lowest index."""
    threshold = np.partition(scores, -k, axis=1)[:, -k, None]
    above = scores > threshold
    tied = scores == threshold
    return above | (
        tied
        & (tied.cumsum(axis=1, dtype=np.int32) <= k - above.sum(axis=1, keepdims=True))
    )
