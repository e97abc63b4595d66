"""Exact substring deduplication of a corpus, using a sparse suffix array.

A *window* is any ``min_length`` consecutive bytes of a text. Its *seed* is its minimizer, the much
shorter substring with the smallest hash, and its *anchor* is the position of that seed. Equal windows
have the same seed at the same *offset*, so only the suffixes at anchors need sorting, and only among
those with the same seed. Consecutive windows with the same anchor form a *segment*, the unit of work.

1. Shuffle the seed hashes, without the text. A segment with a unique seed has no duplicate.
2. Extract the remaining segments and shuffle them by seed. Sort the suffixes at the anchors and
   the reversed prefixes before the anchors. Two windows are equal if their longest common
   extensions reach both ends.
3. Join the ranges of repeated windows back to the documents.

Hashes only select candidates; matches are always verified on the bytes.
"""

from collections.abc import Iterable, Iterator
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    floor,
    greatest,
    least,
    lit,
    octet_length,
    sequence,
    shiftleft,
    size,
    struct,
    substring,
    when,
    xxhash64,
)

from tallyhouse.frames import checkpoint
from tallyhouse.llm.arrays import (
    lengths_to_offsets,
    is_duplicated,
    merge_ranges,
    runs,
    mix64,
    rolling_hashes,
    rolling_min,
)
from tallyhouse.llm.batches import (
    iter_chunks,
    coalesce_batches,
    columns_to_numpy,
    rebatch_by_key,
    with_struct_fields,
)
from tallyhouse.llm.suffix_sort import sort_suffixes
from tallyhouse.llm.workspace import Store, filter_by_ids, workspace
from tallyhouse.session import shuffle_partitions

# Rows with the same id and digest have the same text, and therefore the same repeats.
_TEXT_KEY = ["doc_id", "digest"]
# A range covers the windows of a text that begin at byte positions in [start, stop).
_RANGE_COLUMNS = [*_TEXT_KEY, "start", "stop"]
_RANGE_SCHEMA = "doc_id long, digest long, start long, stop long"
_SEGMENT_SCHEMA = f"{_RANGE_SCHEMA}, seed long, anchor long, content binary"

_SCAN_BYTES = 2**16
_SEEDS_PER_BATCH = 2**17
_SEGMENTS_PER_BATCH = 2**15
_SEED_REFINEMENT_FACTOR = 12
_MIN_HOT_SEED_ROWS = 256


class _WindowConfig(NamedTuple):
    """Window and seed lengths, in bytes."""

    window: int

    @property
    def seed(self) -> int:
        return max(1, self.window * 3 // 10)

    @property
    def offsets(self) -> int:
        return self.window - self.seed + 1


class _Excerpt(NamedTuple):
    doc_id: int
    digest: int
    start: int
    content: bytes


def remove_repeats(
    docs: DataFrame, min_length: int = 200, sort_limit: int = 20_000
) -> DataFrame:
    """Remove from ``text`` every substring of at least ``min_length`` UTF-8 bytes that occurs more than once.

    Adds ``removed_spans``, the maximal removed byte ranges as ``start`` and ``stop``; ``kept_bytes``,
    the remaining bytes; and ``kept_text``, the remaining text without partially removed characters.

    All occurrences are removed, within a text or across texts, but a match never spans two texts. Each
    input row produces one output row, and duplicate rows count as repeats. ``doc_id`` may be null or
    non-unique. A null text has no spans and no bytes, and stays null. Other columns are preserved unless
    a new column has the same name. ``sort_limit`` is the maximum number of suffixes per seed that a task
    sorts together. Groups that exceed it, or the average partition size, are split using longer seeds,
    which does not change the result.
    """
    if min_length < 1 or sort_limit < 2:
        raise ValueError("min_length must be at least 1, and sort_limit at least 2")
    shape = _WindowConfig(min_length)
    keyed = docs.select(
        coalesce(col("doc_id").cast("long"), lit(0)).alias("doc_id"),
        xxhash64("text").alias("digest"),
        struct("*").alias("row"),
    )
    text = col("row.text").cast("binary").alias("text")
    texts = keyed.select(*_TEXT_KEY, text).filter(octet_length("text") >= min_length)
    with workspace(docs.sparkSession, "repeats") as store:
        candidates = store(
            _group_ranges_by_text(_ranges_with_shared_seeds(texts, shape))
        )
        segments = texts.join(candidates, _TEXT_KEY).mapInArrow(
            partial(_extract_segments, shape), _SEGMENT_SCHEMA
        )
        repeated = checkpoint(
            _group_ranges_by_text(
                _find_repeated_ranges(segments, shape, sort_limit, store)
            )
        )

    @arrow_udf(
        "removed_spans array<struct<start: long, stop: long>>, kept_bytes binary, kept_text string"
    )
    def remove_ranges_udf(texts: pa.Array, ranges: pa.Array) -> pa.Array:
        return _remove_ranges(shape, texts, ranges)

    cleaned = with_struct_fields(
        keyed.join(repeated, _TEXT_KEY, "left"), remove_ranges_udf(text, "ranges")
    )
    new_columns = cleaned.columns[-3:]
    return cleaned.withColumn("row", col("row").dropFields(*new_columns)).select(
        "row.*", *new_columns
    )


def drop_repeated_text(docs: DataFrame, min_length: int = 200) -> DataFrame:
    """Replace ``text`` with the text kept by `remove_repeats`, dropping rows whose text is removed entirely."""
    cleaned = remove_repeats(
        docs.select("doc_id", "text", struct("*").dropFields("text").alias("rest")),
        min_length,
    )
    remaining = cleaned.filter((size("removed_spans") == 0) | (col("kept_text") != ""))
    return remaining.select(col("kept_text").alias("text"), "rest.*").select(
        *map(_quote_identifier, docs.columns)
    )


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _group_ranges_by_text(ranges: DataFrame) -> DataFrame:
    return ranges.groupBy(*_TEXT_KEY).agg(
        collect_set(shiftleft("start", 32) + col("stop")).alias("ranges")
    )


def _unpack_ranges(ranges: pa.ListScalar) -> tuple[np.ndarray, np.ndarray]:
    return np.divmod(ranges.values.to_numpy(), 2**32)


def _ranges_with_shared_seeds(texts: DataFrame, shape: _WindowConfig) -> DataFrame:
    # Sort so that a retried task builds the same batches regardless of input order.
    sorted_df = texts.sortWithinPartitions(*_TEXT_KEY)
    seeds = sorted_df.mapInArrow(
        partial(_emit_distinct_seeds, shape),
        f"{_RANGE_SCHEMA}, seed long, shared boolean",
    )
    is_shared = col("shared") | (count("*").over(Window.partitionBy("seed")) > 1)
    return seeds.withColumn("shared", is_shared).filter("shared")


def _emit_distinct_seeds(
    shape: _WindowConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Emit one row per distinct seed in each coalesced batch, to avoid hot keys in the shuffle.

    Segments that share a seed within a batch are already known candidates, so they get pseudorandom shuffle keys.
    """
    excerpts = (
        _Excerpt(row["doc_id"], row["digest"], 0, row["text"])
        for chunk in iter_chunks(batches)
        for row in chunk.to_pylist()
    )
    for segments in coalesce_batches(
        _find_segments(shape, excerpts, with_content=False), _SEEDS_PER_BATCH
    ):
        seeds = segments["seed"].to_numpy()
        _, first_rows, inverse, counts = np.unique(
            seeds, return_index=True, return_inverse=True, return_counts=True
        )
        yield segments.select([*_RANGE_COLUMNS, "seed"]).take(first_rows).append_column(
            "shared", pa.array(counts > 1)
        )
        shared_ranges = _merge_adjacent_ranges(segments.filter(counts[inverse] > 1))
        doc_id, digest, start = columns_to_numpy(
            shared_ranges, "doc_id", "digest", "start"
        )
        shared_ranges = shared_ranges.append_column(
            "seed", pa.array(mix64(doc_id + digest + start).view(np.int64))
        )
        yield shared_ranges.append_column(
            "shared", pa.array(np.ones(len(shared_ranges), bool))
        )


def _extract_segments(
    shape: _WindowConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def iter_excerpts() -> Iterator[_Excerpt]:
        for chunk in iter_chunks(batches):
            for row, ranges in zip(
                chunk.drop_columns("ranges").to_pylist(), chunk["ranges"], strict=True
            ):
                for start, stop in zip(
                    *merge_ranges(*_unpack_ranges(ranges)), strict=True
                ):
                    yield _Excerpt(
                        row["doc_id"],
                        row["digest"],
                        start,
                        row["text"][start : stop + shape.window - 1],
                    )

    return _deduplicate_segments(
        _find_segments(shape, iter_excerpts(), with_content=True)
    )


def _find_segments(
    shape: _WindowConfig, excerpts: Iterable[_Excerpt], with_content: bool
) -> Iterator[pa.RecordBatch]:
    # Replace the low bits of each hash with its position, so the rolling minimum also gives the argmin.
    position_mask = np.uint64(2 ** (2 * _SCAN_BYTES + shape.window).bit_length() - 1)
    for batch in _batch_excerpts(shape, excerpts):
        doc_ids, digests, starts, contents = zip(*batch, strict=True)
        data, bounds = b"".join(contents), lengths_to_offsets(
            [len(content) for content in contents]
        )
        hashes = rolling_hashes(np.frombuffer(data, np.uint8), shape.seed)
        minimizers = rolling_min(
            hashes & ~position_mask | np.arange(len(hashes), dtype=np.uint64),
            shape.offsets,
        )

        # A segment also ends where its windows would cross into the next excerpt.
        ends = bounds[1:] - shape.window + 1
        splits = np.unique(np.concatenate([runs(minimizers)[0], bounds[:-1], ends]))
        excerpt_index = np.searchsorted(bounds, splits[:-1], "right") - 1
        in_bounds = splits[:-1] < ends[excerpt_index]
        start = splits[:-1][in_bounds]
        stop = splits[1:][in_bounds]
        excerpt_index = excerpt_index[in_bounds]
        anchor = (minimizers[start] & position_mask).astype(np.int64)

        shift = (np.array(starts) - bounds[:-1])[excerpt_index]
        columns = {
            "doc_id": np.array(doc_ids)[excerpt_index],
            "digest": np.array(digests)[excerpt_index],
            "start": start + shift,
            "stop": stop + shift,
            "seed": hashes[anchor].view(np.int64),
            "anchor": anchor + shift,
        }
        if with_content:
            byte_ranges = zip(
                start.tolist(), (stop + shape.window - 1).tolist(), strict=True
            )
            columns["content"] = pa.array(
                [data[begin:end] for begin, end in byte_ranges], pa.binary()
            )
        yield pa.record_batch(columns)


def _batch_excerpts(
    shape: _WindowConfig, excerpts: Iterable[_Excerpt]
) -> Iterator[list[_Excerpt]]:
    """Batch excerpts to fit the CPU cache, splitting long ones so that each window is in exactly one chunk."""
    batch, batch_bytes = [], 0
    for doc_id, digest, start, content in excerpts:
        for offset in range(0, len(content) - shape.window + 1, _SCAN_BYTES):
            chunk = content[offset : offset + _SCAN_BYTES + shape.window - 1]
            batch.append(_Excerpt(doc_id, digest, start + offset, chunk))
            batch_bytes += len(chunk)
            if batch_bytes >= _SCAN_BYTES:
                yield batch
                batch, batch_bytes = [], 0
    if batch:
        yield batch


def _deduplicate_segments(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Deduplicate each coalesced batch by content, also emitting all copies of a duplicate as content-free ranges."""
    for segments in coalesce_batches(batches, _SEGMENTS_PER_BATCH):
        content_ids = segments["content"].dictionary_encode().indices.to_numpy()
        _, first_rows, counts = np.unique(
            content_ids, return_index=True, return_counts=True
        )
        names = segments.schema.names
        yield pa.record_batch(segments.take(first_rows).columns, names)
        repeated = _merge_adjacent_ranges(segments.filter(counts[content_ids] > 1))
        null_columns = [
            pa.nulls(len(repeated), dtype)
            for dtype in segments.schema.types[repeated.num_columns :]
        ]
        yield pa.record_batch([*repeated.columns, *null_columns], names)


def _merge_adjacent_ranges(ranges: pa.RecordBatch) -> pa.RecordBatch:
    """Merge consecutive rows that hold contiguous ranges of the same text."""
    doc_id, digest, start, stop = columns_to_numpy(ranges, *_RANGE_COLUMNS)
    is_new = np.ones(len(ranges), bool)
    is_new[1:] = (
        (doc_id[1:] != doc_id[:-1])
        | (digest[1:] != digest[:-1])
        | (start[1:] != stop[:-1])
    )
    return pa.record_batch(
        [doc_id[is_new], digest[is_new], start[is_new], stop[np.roll(is_new, -1)]],
        _RANGE_COLUMNS,
    )


def _find_repeated_ranges(
    segments: DataFrame, shape: _WindowConfig, sort_limit: int, store: Store
) -> DataFrame:
    """Find repeated ranges by sorting the segments of each seed, iteratively splitting hot seeds into longer ones."""
    results, offsets_per_seed = [], shape.offsets
    while True:
        segments = store(segments)
        pending = segments.filter(col("seed").isNotNull())
        skew_threshold = max(
            pending.count() // shuffle_partitions(segments.sparkSession),
            _MIN_HOT_SEED_ROWS,
        )
        is_hot = col("count") > min(sort_limit, skew_threshold)
        hot_seeds = store(pending.groupBy("seed").count().filter(is_hot).select("seed"))
        by_seed = (
            filter_by_ids(pending, hot_seeds, "anti")
            .repartition("seed")
            .sortWithinPartitions("seed")
        )
        results.append(segments.filter(col("seed").isNull()).select(*_RANGE_COLUMNS))
        results.append(
            store(by_seed.mapInArrow(partial(_compare_segments, shape), _RANGE_SCHEMA))
        )
        if hot_seeds.isEmpty():
            return reduce(DataFrame.union, results)
        offsets_per_seed = -(-offsets_per_seed // _SEED_REFINEMENT_FACTOR)
        segments = (
            _refine_seeds(
                filter_by_ids(pending, hot_seeds, "semi"), shape, offsets_per_seed
            )
            .mapInArrow(_deduplicate_segments, _SEGMENT_SCHEMA)
            .repartition("content", when(col("content").isNull(), col("digest")))
            .sortWithinPartitions("content")
            .mapInArrow(_deduplicate_remaining_segments, _SEGMENT_SCHEMA)
        )


def _deduplicate_remaining_segments(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield pa.record_batch(
            batch.filter(batch["content"].is_null()).columns, batch.schema.names
        )
        yield from _deduplicate_segments([batch.filter(batch["content"].is_valid())])


def _refine_seeds(
    segments: DataFrame, shape: _WindowConfig, offsets_per_seed: int
) -> DataFrame:
    """Split segments into offset bands, using the bytes covered by every window in a band as the new seed.

    With one offset per band the seed is the whole window, so every hot seed is eventually split.
    """
    start, stop, anchor, band = (
        col(name) for name in ("start", "stop", "anchor", "band")
    )
    bands = sequence(
        floor((anchor - stop + 1) / offsets_per_seed),
        floor((anchor - start) / offsets_per_seed),
    )
    max_start = anchor - band * offsets_per_seed
    min_start = greatest(max_start - offsets_per_seed, anchor - shape.offsets) + 1
    first = greatest(start, min_start)
    last = least(stop - 1, max_start)
    seed_bytes = substring(
        "content", max_start - start + 1, min_start + shape.window - max_start
    )
    return segments.withColumn("band", explode(bands)).select(
        *_TEXT_KEY,
        first.alias("start"),
        (last + 1).alias("stop"),
        xxhash64(band, seed_bytes).alias("seed"),
        anchor,
        substring("content", first - start + 1, last - first + shape.window).alias(
            "content"
        ),
    )


def _compare_segments(
    shape: _WindowConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_key(batches, "seed"):
        segments = batch.filter(is_duplicated(batch["seed"].to_numpy()))
        if not len(segments):
            continue
        edges = np.diff(
            _find_repeated_offsets(shape, segments), axis=1, prepend=False, append=False
        )
        rows, offsets = np.nonzero(edges)
        doc_id, digest, anchor = (
            column[rows[::2]]
            for column in columns_to_numpy(segments, "doc_id", "digest", "anchor")
        )
        yield pa.record_batch(
            [doc_id, digest, anchor - offsets[1::2] + 1, anchor - offsets[::2] + 1],
            _RANGE_COLUMNS,
        )


def _find_repeated_offsets(
    shape: _WindowConfig, segments: pa.RecordBatch
) -> np.ndarray:
    """Return a mask, indexed by segment and offset, of the windows that also occur in another segment.

    A suffix may extend past its segment into unrelated bytes, but those lie outside all of its windows.
    """
    seed, start, stop, anchor = columns_to_numpy(
        segments, "seed", "start", "stop", "anchor"
    )
    padding = bytes(shape.window)
    data = np.frombuffer(
        b"".join([padding, *segments["content"].to_pylist(), padding]), np.uint8
    )
    positions = (
        shape.window
        + lengths_to_offsets(pc.binary_length(segments["content"]).to_numpy())[:-1]
        + anchor
        - start
    )
    forward = sort_suffixes(sliding_window_view(data, shape.window)[positions], seed)
    backward = sort_suffixes(
        sliding_window_view(data[::-1], shape.offsets)[len(data) - positions], seed
    )

    is_repeated = np.zeros((len(segments), shape.offsets), bool)
    for offset in range(shape.offsets):
        rows = np.flatnonzero((start <= anchor - offset) & (anchor - offset < stop))
        window_ids = _prefix_group_ids(*forward, shape.window - offset) * (
            len(segments) + 1
        ) + _prefix_group_ids(*backward, offset)
        is_repeated[rows, offset] = is_duplicated(window_ids[rows])
    return is_repeated


def _prefix_group_ids(order: np.ndarray, lcp: np.ndarray, length: int) -> np.ndarray:
    """Assign each suffix a group id, shared by suffixes with the same seed and the same first ``length`` bytes."""
    group_ids = np.empty(len(order), np.int64)
    group_ids[order] = np.cumsum(lcp < length)
    return group_ids


def _remove_ranges(shape: _WindowConfig, texts: pa.Array, ranges: pa.Array) -> pa.Array:
    def iter_records() -> Iterator[tuple]:
        for text, repeated in zip(texts, ranges, strict=True):
            data, spans = text.as_py() or b"", []
            if repeated.is_valid:
                starts, stops = _unpack_ranges(repeated)
                spans = list(
                    zip(*merge_ranges(starts, stops + shape.window - 1), strict=True)
                )
            bounds = [0, *(bound for span in spans for bound in span), len(data)]
            kept_parts = [
                data[start:stop]
                for start, stop in zip(bounds[::2], bounds[1::2], strict=True)
            ]
            kept_text = (
                "".join(part.decode(errors="ignore") for part in kept_parts)
                if text.is_valid
                else None
            )
            yield spans, b"".join(kept_parts), kept_text

    span_type = pa.struct({"start": pa.int64(), "stop": pa.int64()})
    record_type = pa.struct(
        {
            "removed_spans": pa.list_(span_type),
            "kept_bytes": pa.binary(),
            "kept_text": pa.string(),
        }
    )
    return pa.array(iter_records(), record_type)
