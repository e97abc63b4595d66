"""Pack document pieces into training sequences with hierarchical best-fit bin packing.

Pieces are hash-partitioned into groups, and one task packs each group with best-fit decreasing. Nearly
full bins are final. Each underfull bin becomes a single item in the next level, which merges several
groups. This repeats until one group remains or a level merges no items. Packing uses only the lengths.
"""

import bisect
from collections import defaultdict
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    floor,
    lit,
    monotonically_increasing_id,
    pmod,
    raise_error,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from tallyhouse.frames import checkpoint_with_metrics
from tallyhouse.llm.batches import columns_to_numpy
from tallyhouse.llm.workspace import store_in
from tallyhouse.storage import new_folder

# A bin inherits its first item's id and `draw`, a hash used for partitioning and tie-breaking.
_PLACEMENT_SCHEMA = "item long, draw long, bin long, offset long, fill long"


def pack(
    pieces: DataFrame,
    capacity: int,
    group_size: int = 50_000,
    fan_in: int = 8,
    fill_threshold: float = 0.99,
) -> DataFrame:
    """Pack rows by ``length``, adding each row's ``sequence_id`` and its ``offset`` in that sequence.

    Sequences are filled contiguously from offset 0, up to ``capacity``. Every row is placed exactly once,
    including duplicates, and nulls in other columns are preserved. A null length is treated as 0; a
    length that is negative or exceeds the capacity raises an error. Existing columns with the output
    names are replaced. Each task packs about ``group_size`` items. The rows are materialized in the
    shared folder, and the result reads from there.
    """
    input_df = pieces.drop("sequence_id", "offset")
    input_columns = input_df.columns
    temp_columns = [f"column_{index}" for index in range(len(input_columns))]
    size = coalesce(col("length").cast("long"), lit(0))
    validated_size = when(size.between(0, capacity), size).otherwise(
        raise_error(f"a length is not in 0..{capacity}")
    )
    indexed = input_df.select("*", validated_size, monotonically_increasing_id()).toDF(
        *temp_columns, "size", "item"
    )
    materialized = store_in(new_folder(pieces.sparkSession, "pieces"), indexed)

    items = materialized.select("item", "size", xxhash64("item").alias("draw"))
    num_items = materialized.count()
    levels, num_groups = [], 1
    while True:
        num_groups = max(-(-num_items // group_size), -(-num_groups // fan_in))
        # Partition by hash range so that adjacent groups share a parent in the next level.
        group_id = floor(pmod("draw", lit(2**31)) * num_groups / 2**31).cast("int")
        packed = items.repartitionById(num_groups, group_id).mapInArrow(
            partial(_pack_group, capacity), _PLACEMENT_SCHEMA
        )
        is_bin = col("item") == col("bin")
        is_underfull = col("fill") < fill_threshold * capacity
        placements, bin_counts = checkpoint_with_metrics(
            packed, all=count_if(is_bin), underfull=count_if(is_bin & is_underfull)
        )
        levels.append(placements)
        if (
            num_groups == 1
            or (len(levels) > 1 and bin_counts["all"] == num_items)
            or bin_counts["underfull"] < 2
        ):
            break
        items = placements.filter(is_bin & is_underfull).select(
            "item", col("fill").alias("size"), "draw"
        )
        num_items = bin_counts["underfull"]
    placed_pieces = materialized.join(_flatten_bins(levels), "item")
    return placed_pieces.select(*temp_columns, "bin", "offset").toDF(
        *input_columns, "sequence_id", "offset"
    )


def assemble_sequences(placed_pieces: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its ``length``, concatenated token ``ids`` and source ``pieces``."""
    sorted_parts = sort_array(
        collect_list(struct("offset", "length", "doc_id", "piece", "ids"))
    )
    sequences = placed_pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("length"), sorted_parts.alias("parts")
    )
    return sequences.select(
        "sequence_id",
        "length",
        aggregate("parts", lit(b""), lambda acc, part: concat(acc, part.ids)).alias(
            "ids"
        ),
        transform("parts", lambda part: part.dropFields("ids")).alias("pieces"),
    )


def pack_best_fit(sizes: list[int], capacity: int) -> tuple[list[int], list[int]]:
    """Place each item in turn in the fullest bin that fits it. Return each item's bin (its first item's index) and offset."""
    free_spaces: list[int] = []
    bins_by_free_space = defaultdict(list)
    bins, offsets = [], []
    for item, size in enumerate(sizes):
        index = bisect.bisect_left(free_spaces, size)
        if index == len(free_spaces):
            bin_id, free_space = item, capacity
        else:
            free_space = free_spaces[index]
            bin_id = bins_by_free_space[free_space].pop()
            if not bins_by_free_space[free_space]:
                del free_spaces[index]
        bins.append(bin_id)
        offsets.append(capacity - free_space)
        if not bins_by_free_space[free_space - size]:
            bisect.insort(free_spaces, free_space - size)
        bins_by_free_space[free_space - size].append(bin_id)
    return bins, offsets


def _pack_group(
    capacity: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    if group_batches := list(batches):
        sorted_items = pa.concat_batches(group_batches).sort_by(
            [("size", "descending"), ("draw", "ascending")]
        )
        item_ids, sizes, hashes = columns_to_numpy(sorted_items, "item", "size", "draw")
        bins, offsets = map(np.array, pack_best_fit(sizes.tolist(), capacity))
        bin_sizes = np.bincount(bins, sizes).astype(np.int64)
        yield pa.record_batch(
            {
                "item": item_ids,
                "draw": hashes,
                "bin": item_ids[bins],
                "offset": offsets,
                "fill": bin_sizes[bins],
            }
        )


def _flatten_bins(levels: list[DataFrame]) -> DataFrame:
    """Resolve each first-level item to its outermost bin and its offset within that bin."""
    resolved = levels[-1].select("item", "bin", "offset")
    for level in reversed(levels[:-1]):
        resolved = level.join(
            resolved.toDF("bin", "outer_bin", "bin_offset"), "bin", "left"
        ).select(
            "item",
            coalesce("outer_bin", "bin").alias("bin"),
            (col("offset") + coalesce("bin_offset", lit(0))).alias("offset"),
        )
    return resolved
