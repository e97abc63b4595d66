"""Candidate pair generation with an LSH forest (Bawa, Condie and Ganesan, "LSH Forest", 2005).

Each tree sorts the documents by its own sequence of MinHash values. The longer the common prefix
of two neighbours, the more similar they are. Documents that share the minimum-depth prefix form
an LSH bucket, called a *region*. A region that fits in a leaf is searched exhaustively. In an
oversized (``crowded``) region, each document's prefix is extended until its matches fit in a leaf.
"""

import math
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    bool_and,
    col,
    desc,
    inline,
    row_number,
    xxhash64,
)

from tallyhouse.llm.arrays import runs, mix64
from tallyhouse.llm.batches import coalesce_batches, columns_to_numpy

# Within its region, each document has a path of eight more MinHash values, truncated to one byte each.
_PATH_STEPS = 8
# Use the greatest region depth at which a pair at the threshold still collides with this probability per tree.
_REGION_ODDS = 0.4
_MAX_REGION_DEPTH = 16
_SHINGLES_PER_STEP = 256
_SCAN_BATCH_ROWS = 2**17
_PAIR_SCHEMA = "doc_id long, partner long, depth long, crowded boolean"


class Forest(NamedTuple):
    """LSH forest parameters: number of trees, region depth and maximum documents per leaf."""

    trees: int
    depth: int
    leaf_size: int = 6

    @classmethod
    def for_threshold(cls, threshold: float, miss_rate: float) -> "Forest":
        """Size a forest so that a pair at the similarity threshold shares no region with probability at most ``miss_rate``."""
        if threshold >= 1:
            return cls(trees=1, depth=_MAX_REGION_DEPTH)
        depth = min(max(1, int(math.log(_REGION_ODDS, threshold))), _MAX_REGION_DEPTH)
        return cls(math.ceil(math.log(miss_rate, 1 - threshold**depth)), depth)

    def labels(self, hash_sets: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """Compute the region and path of each hash set in each tree."""
        permutations = (
            mix64(np.arange(self.trees * (self.depth + _PATH_STEPS))).astype(np.uint32)
            | 1
        )
        signatures = np.full((len(hash_sets), len(permutations)), 2**32 - 1, np.uint32)
        for signature, hashes in zip(signatures, hash_sets, strict=True):
            values = hashes.astype(np.uint32) | 1
            for start in range(0, len(values), _SHINGLES_PER_STEP):
                permuted = (
                    values[start : start + _SHINGLES_PER_STEP, None] * permutations
                )
                np.minimum(signature, permuted.min(axis=0), out=signature)
        digits = mix64(signatures + (np.arange(len(permutations)) << 32)).reshape(
            len(hash_sets), self.trees, -1
        )
        regions = digits[:, :, : self.depth].sum(axis=2).view(np.int64)
        return (
            regions,
            digits[:, :, self.depth :].astype(np.uint8).view(np.int64)[:, :, 0],
        )


def find_candidate_pairs(
    sketches: DataFrame,
    forest: Forest,
    max_crowded_partners: int = 3,
    content: str = "doc_id",
) -> DataFrame:
    """Return candidate pairs (``doc_id``, smaller ``partner``) from rows of ``doc_id``, ``regions`` and ``paths``.

    All pairs that share a region that fits in a leaf are returned. From oversized regions a document gets
    only the partners with the longest common prefixes, plus a marker row with a null partner, which
    tells the caller that it must complete the search for that document.

    Rows with identical labels and ``content`` values are exact duplicates, which the caller must link.
    They sort next to each other, and each scan batch keeps the smallest id as their representative.
    """
    sort_columns = ["region", "path", "content", "doc_id"]
    sorted_df = (
        sketches.withColumn("content", xxhash64(content))
        .select(
            "doc_id",
            "content",
            inline(arrays_zip("regions", "paths")).alias("region", "path"),
        )
        .repartitionByRange(*sort_columns)
        .sortWithinPartitions(*sort_columns)
    )
    depth_window = Window.partitionBy("doc_id").orderBy(desc("depth"), "partner")
    return (
        sorted_df.mapInArrow(partial(_scan_for_pairs, forest.leaf_size), _PAIR_SCHEMA)
        .repartition("doc_id")
        .groupBy("doc_id", "partner")
        .agg(F.sum("depth").alias("depth"), bool_and("crowded").alias("crowded"))
        .withColumn("rank", row_number().over(depth_window))
        .filter(
            ~col("crowded")
            | (col("rank") <= max_crowded_partners)
            | col("partner").isNull()
        )
        .select("doc_id", "partner")
    )


def _scan_for_pairs(
    leaf_size: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    column_names = ["doc_id", "partner", "depth", "crowded"]
    for batch in coalesce_batches(batches, _SCAN_BATCH_ROWS):
        doc_id, region, path = columns_to_numpy(
            _deduplicate_sorted_rows(batch), "doc_id", "region", "path"
        )
        prefix_lengths = _common_prefix_lengths(region, path)
        leaf_depth = _leaf_depths(prefix_lengths, leaf_size)
        # Treat the first and last regions as oversized because they may continue in another batch.
        is_crowded = (leaf_depth > 1) | (region == region[0]) | (region == region[-1])
        crowded_ids = np.unique(doc_id[is_crowded])
        yield pa.record_batch(
            [
                crowded_ids,
                pa.nulls(len(crowded_ids), pa.int64()),
                crowded_ids * 0,
                crowded_ids == crowded_ids,
            ],
            column_names,
        )

        pair_depths = prefix_lengths
        for distance in range(1, leaf_size):
            left_indices = np.flatnonzero(
                pair_depths >= (leaf_depth[:-distance] if distance > 1 else 1)
            )
            pair_ids = doc_id[left_indices], doc_id[left_indices + distance]
            yield pa.record_batch(
                [
                    np.maximum(*pair_ids),
                    np.minimum(*pair_ids),
                    pair_depths[left_indices],
                    is_crowded[left_indices],
                ],
                column_names,
            )
            pair_depths = np.minimum(pair_depths[:-1], prefix_lengths[distance:])


def _deduplicate_sorted_rows(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Drop rows of a sorted batch that have the same region, path and content as the previous row."""
    differs = np.any(
        [
            values[1:] != values[:-1]
            for values in columns_to_numpy(batch, "region", "path", "content")
        ],
        axis=0,
    )
    return batch.filter(np.concatenate([[True], differs]))


def _common_prefix_lengths(region: np.ndarray, path: np.ndarray) -> np.ndarray:
    """Return the common prefix length of each row and the next, counting 1 for the region and 1 per path byte."""
    path_xor = (path[:-1] ^ path[1:]).view(np.uint64)
    equal_bytes = sum(
        (path_xor >> (8 * shift_bytes) == 0).astype(np.int64)
        for shift_bytes in range(_PATH_STEPS)
    )
    return np.where(region[:-1] == region[1:], 1 + equal_bytes, 0)


def _leaf_depths(prefix_lengths: np.ndarray, leaf_size: int) -> np.ndarray:
    """Return the length of each row's shortest prefix shared by at most ``leaf_size`` rows."""
    depths = np.ones(len(prefix_lengths) + 1, np.int64)
    for depth in range(1, _PATH_STEPS + 2):
        _, sizes = runs(np.concatenate([[0], np.cumsum(prefix_lengths < depth)]))
        depths += np.repeat(sizes > leaf_size, sizes)
    return depths
