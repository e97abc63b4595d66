"""Detect benchmark contamination by finding exact and fuzzy matches of benchmark items in documents.

Items are bucketed by length. In both items and documents, windows of each bucket's length are embedded
with random walks and hashed by sampling (see `cgk`); a shared key produces a candidate match. Very long
items are split into segments that are all indexed, since at least one has no more than its proportional
share of the edits. The number of walks is calibrated on randomly edited items to reach the target
recall. Each candidate is verified using the edit distance of the whole item.

The corpus is scanned in place. To reduce embedding work, a window is skipped if it has too few of the
benchmark's character q-grams to match any item; by the q-gram lemma, this causes no false negatives.
"""

import math
import unicodedata
from collections.abc import Iterator, Sequence
from functools import reduce
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_union,
    coalesce,
    col,
    collect_set,
    explode,
    lit,
    pmod,
    regexp_extract_all,
    regexp_replace,
    right,
    sha2,
    sort_array,
    struct,
    trim,
    when,
    xxhash64,
)

from tallyhouse.frames import checkpoint, with_computed_columns
from tallyhouse.llm.arrays import (
    lengths_to_offsets,
    merge_ranges,
    ranges,
    runs,
    rolling_hashes,
)
from tallyhouse.llm.batches import apply_text_udf, sanitize_utf8, with_struct_fields
from tallyhouse.llm.cgk import Walks, to_symbols
from tallyhouse.llm.characters import Characters
from tallyhouse.llm.edit_distance import substring_edit_distance
from tallyhouse.operators.joins import lookup

# Document windows start at every fourth character; item windows start at each of the first four.
_STRIDE = 4
_LENGTH_BUCKET_RATIO = 1.25
_MAX_SEGMENT_LENGTH = 640
_MAX_NGRAM_LENGTH = 12
_SLOTS_PER_ENTRY = 32
_EMBEDDING_BYTES = 2**24
_CALIBRATION_TRIALS = 256
_MAX_WALKS = 1024
_CHUNK_BYTES = 2**20


class Tolerance(NamedTuple):
    """Match thresholds and target recall for leak detection.

    A leak has at most ``edit_rate`` edits per character of the item, after both texts are normalized to
    lowercase words. ``recall`` is the target recall for leaks with that many edits at random positions.
    Items shorter than ``shortest_item`` characters are ignored because they would match by chance.
    """

    edit_rate: float = 0.05
    recall: float = 0.95
    shortest_item: int = 24

    def edits(self, lengths: np.ndarray) -> np.ndarray:
        """Return the maximum number of edits allowed for each item length."""
        return (lengths * self.edit_rate + 1e-9).astype(np.int64)

    @property
    def gram(self) -> int:
        """The q-gram length, chosen so that the allowed edits leave over a third of the q-grams intact."""
        return int(0.6 / max(self.edit_rate, 0.6 / _MAX_NGRAM_LENGTH) + 1e-9)


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    config: Tolerance = Tolerance(),
    block_chars: int = 1_000_000,
) -> DataFrame:
    """Add ``leaks``: the ``edits`` and ``item_id`` of each benchmark ``text`` found in the document, best match first.

    The benchmark is indexed and broadcast in blocks of about ``block_chars`` characters, each of which
    takes one pass over the documents. Rows are matched on text only, and a null or empty text has no leaks.
    Null items match nothing, benchmark rows are deduplicated, and identical items with different ids are
    each reported. An existing ``leaks`` column is replaced; all other columns are preserved.
    """
    if (
        not 0 <= config.edit_rate <= 0.25
        or not 0 < config.recall < 1
        or config.shortest_item < 2 * _STRIDE
    ):
        raise ValueError(
            f"need an edit rate of 0 to 0.25, a recall below 1 and items of {2 * _STRIDE} characters"
        )
    items = (
        benchmark.select(col("item_id").cast("long"), sanitize_utf8())
        .filter(col("text").isNotNull())
        .distinct()
    )
    n_blocks = (items.agg(F.sum(F.length("text"))).first()[0] or 0) // block_chars + 1
    block_id = pmod(xxhash64("item_id", "text"), lit(n_blocks))
    if n_blocks == 1:
        return with_struct_fields(
            docs, struct(sort_array(_build_leaks_column(items, config)).alias("leaks"))
        )

    digest = sha2(col("text").cast("binary"), 256).alias("digest")
    block_leaks = (
        checkpoint(
            docs.select(
                digest,
                explode(
                    _build_leaks_column(items.filter(block_id == block), config)
                ).alias("leak"),
            )
        )
        for block in range(n_blocks)
    )
    leaks = (
        reduce(DataFrame.union, block_leaks)
        .groupBy("digest")
        .agg(sort_array(collect_set("leak")).alias("leaks"))
    )
    joined = lookup(
        docs.drop("leaks").select(digest, struct("*").alias("row")),
        leaks,
        "digest",
        "left",
    )
    return joined.select("row.*", coalesce("leaks", array()).alias("leaks"))


def drop_leaks(
    docs: DataFrame, benchmark: DataFrame, config: Tolerance = Tolerance()
) -> DataFrame:
    """Drop the rows in which `find_leaks` finds a match and return the rest unchanged."""
    annotated = find_leaks(
        docs.select("text", struct("*").alias("row")), benchmark, config
    )
    return annotated.filter(F.size("leaks") == 0).select("row.*")


def with_passages(benchmark: DataFrame, length: int = 80) -> DataFrame:
    """Return each item plus passages of ``length`` characters that cover it, all with the same ``item_id``.

    Searching for passages also detects partial copies of an item: a prefix or suffix of that length (about
    13 words by default), or any other substring twice as long. Runs of punctuation and whitespace are
    collapsed to single spaces. Null items and shorter items produce no passages.
    """
    if length < 1:
        raise ValueError("length must be at least 1")
    normalized = trim(regexp_replace("text", r"[^\p{L}\p{M}\p{N}]+", " "))
    items = with_computed_columns(
        benchmark.select("item_id", sanitize_utf8()), words=normalized
    )
    chunks = regexp_extract_all("words", lit(f".{{{length}}}"), 0)
    passages = array_append(chunks, right("words", lit(length)))
    texts = when(
        F.length("words") > length, array_union(array("text"), passages)
    ).otherwise(array("text"))
    return items.select("item_id", explode(texts).alias("text"))


def _build_leaks_column(block: DataFrame, config: Tolerance) -> Column:
    rows = sorted(block.collect(), key=lambda row: row.text)
    index = _Index.build(
        [row.item_id for row in rows], [row.text for row in rows], config
    )
    broadcast_index = block.sparkSession.sparkContext.broadcast(index and tuple(index))

    def search(texts: list[str]) -> list[list]:
        return [
            (
                _Index(*broadcast_index.value).leaks(texts)
                if broadcast_index.value
                else [[] for _ in texts]
            )
        ]

    return apply_text_udf(
        "leaks array<struct<edits: int, item_id: long>>", search, _CHUNK_BYTES
    ).leaks


class _Index(NamedTuple):
    item_ids: list[int | None]
    items: list[str]
    edits: np.ndarray
    gram: int
    gram_slots: np.ndarray
    # Per length bucket: window length, maximum match length, and minimum number of intact q-grams.
    classes: list[tuple[int, int, int]]
    coins: np.ndarray
    key_slots: np.ndarray
    keys: np.ndarray
    key_sections: np.ndarray
    section_items: np.ndarray
    section_offsets: np.ndarray

    @classmethod
    def build(
        cls, item_ids: Sequence[int | None], texts: Sequence[str], config: Tolerance
    ) -> "_Index | None":
        """Index the items that meet the minimum length, or return None if there are none."""
        normalized = _normalize_texts(texts)
        eligible = np.flatnonzero(
            np.diff(normalized.bounds) - 2 >= config.shortest_item
        )
        if not len(eligible):
            return None
        item_starts = normalized.bounds[eligible] + 1
        item_lengths = np.diff(normalized.bounds)[eligible] - 2
        items, offsets, lengths = _split_into_segments(item_lengths)
        starts = item_starts[items] + offsets
        max_edits = config.edits(lengths)
        gram_length = config.gram
        symbols = to_symbols(normalized.codes)

        bucket_ids = (np.log(lengths) / math.log(_LENGTH_BUCKET_RATIO)).astype(int)
        intact_grams = lengths - gram_length + 1 - max_edits * gram_length
        windows, buckets = np.zeros_like(lengths), []
        for in_bucket in (bucket_ids == bucket for bucket in np.unique(bucket_ids)):
            windows[in_bucket] = window = int(lengths[in_bucket].min()) - _STRIDE + 1
            buckets.append(
                (
                    window,
                    int((lengths + max_edits)[in_bucket].max()),
                    int(intact_grams[in_bucket].min()),
                )
            )

        walks = _calibrate_walks(symbols, starts, lengths, windows, config)
        keys = _window_keys(
            walks, symbols, starts[:, None] + np.arange(_STRIDE), windows
        )
        order = np.argsort(keys, axis=None)
        joined = normalized.joined()
        return cls(
            item_ids=[item_ids[item] for item in eligible],
            items=[
                joined[start : start + length]
                for start, length in zip(item_starts, item_lengths, strict=True)
            ],
            edits=config.edits(item_lengths),
            gram=gram_length,
            gram_slots=_build_hash_filter(
                rolling_hashes(normalized.codes, gram_length, np.uint32)
            ),
            classes=buckets,
            coins=walks.coins,
            key_slots=_build_hash_filter(keys.ravel()),
            keys=keys.ravel()[order],
            key_sections=(order // keys[0].size).astype(np.int32),
            section_items=items,
            section_offsets=offsets,
        )

    def leaks(self, texts: list[str]) -> list[list[tuple[int, int | None]]]:
        """Return the ``(edits, item_id)`` of every item found in each text."""
        normalized = _normalize_texts(texts)
        joined = normalized.joined()
        best_edits = [{} for _ in texts]
        for item, starts in self._candidates(normalized):
            # A shared key does not guarantee that the window is aligned with the item, so pad the search range.
            pattern = self.items[item]
            padding = _STRIDE + 2 * self.edits[item]
            for start, stop in zip(
                *merge_ranges(starts - padding, starts + len(pattern) + padding),
                strict=True,
            ):
                for doc in range(
                    max(normalized.owners(start), 0),
                    min(normalized.owners(stop) + 1, len(texts)),
                ):
                    passage = joined[
                        max(start, normalized.bounds[doc] + 1) : min(
                            stop, normalized.bounds[doc + 1] - 1
                        )
                    ]
                    max_edits = best_edits[doc].get(item, self.edits[item])
                    is_long_enough = len(passage) >= len(pattern) - max_edits
                    if (
                        is_long_enough
                        and (edits := substring_edit_distance(pattern, passage))
                        <= max_edits
                    ):
                        best_edits[doc][item] = edits
        return [
            [(edits, self.item_ids[item]) for item, edits in matches.items()]
            for matches in best_edits
        ]

    def _candidates(self, normalized: Characters) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each item that shares a key with any window, along with its estimated start positions."""
        walks = Walks(self.coins)
        symbols = to_symbols(normalized.codes)
        size = len(normalized.codes) + 1
        starts, bucket_mask = self._promising_windows(normalized.codes)
        candidates = [np.zeros(0, np.int64)]
        batch_size = max(1, _EMBEDDING_BYTES // self.coins[:, :, 0].size)
        for batch in (
            slice(first, first + batch_size)
            for first in range(0, len(starts), batch_size)
        ):
            buckets = np.flatnonzero(bucket_mask[:, batch].any(axis=1))
            embeddings = walks.embed(
                symbols, starts[batch], self.classes[buckets[-1]][0]
            )
            for bucket in buckets:
                selected = np.flatnonzero(bucket_mask[bucket, batch])
                keys = walks.keys(embeddings, self.classes[bucket][0], selected).ravel()
                filter_hits = np.flatnonzero(_in_hash_filter(self.key_slots, keys))
                first, end = (
                    np.searchsorted(self.keys, keys[filter_hits], side)
                    for side in ("left", "right")
                )
                segments = self.key_sections[ranges(first, end - first)]
                positions = np.repeat(
                    starts[batch][selected[filter_hits % len(selected)]], end - first
                )
                positions = np.maximum(positions - self.section_offsets[segments], 0)
                candidates.append(
                    np.unique(self.section_items[segments] * size + positions)
                )
        items, positions = np.divmod(np.unique(np.concatenate(candidates)), size)
        for first, count in zip(*runs(items), strict=True):
            yield items[first], positions[first : first + count]

    def _promising_windows(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start offsets of windows that pass the q-gram filter, and a mask of the buckets they pass for."""
        gram_hits = _in_hash_filter(
            self.gram_slots, rolling_hashes(codes, self.gram, np.uint32)
        )
        n_windows = len(codes) // _STRIDE + 1
        spans = [max_length // _STRIDE + 2 for _, max_length, _ in self.classes]
        prefix_sums = lengths_to_offsets(
            np.bincount(
                np.flatnonzero(gram_hits) // _STRIDE + 1,
                minlength=n_windows + max(spans),
            )
        )
        prefix_sums = prefix_sums.astype(np.int32)
        hit_counts = np.array(
            [
                prefix_sums[span : span + n_windows] - prefix_sums[:n_windows]
                for span in spans
            ]
        )
        bucket_mask = hit_counts >= np.array(
            [[min_grams] for _, _, min_grams in self.classes], np.int32
        )
        selected = np.flatnonzero(bucket_mask.any(axis=0))
        return selected * _STRIDE, bucket_mask[:, selected]


def _split_into_segments(
    lengths: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Split items evenly into segments and return each segment's item index, offset and length."""
    counts = -(-lengths // _MAX_SEGMENT_LENGTH)
    items = np.repeat(np.arange(len(lengths)), counts)
    segment_indices = ranges(np.zeros_like(counts), counts)
    offsets, ends = (
        index * lengths[items] // counts[items]
        for index in (segment_indices, segment_indices + 1)
    )
    return items, offsets, ends - offsets


def _calibrate_walks(
    symbols: np.ndarray,
    starts: np.ndarray,
    lengths: np.ndarray,
    windows: np.ndarray,
    config: Tolerance,
) -> Walks:
    """Add walks until they reach the target recall on sampled segments with the maximum number of random edits."""
    rng = np.random.default_rng(0)
    sample = rng.integers(len(starts), size=_CALIBRATION_TRIALS)
    edited = [
        _apply_random_edits(symbols[start : start + length], n_edits, rng)
        for start, length, n_edits in zip(
            starts[sample], lengths[sample], config.edits(lengths[sample]), strict=True
        )
    ]
    edited_starts = lengths_to_offsets([len(item) for item in edited])[
        :-1, None
    ] + rng.integers(_STRIDE, size=(_CALIBRATION_TRIALS, 1))
    # The measured recall must exceed the target by two standard errors.
    min_recall = min(
        config.recall
        + 2 * math.sqrt(config.recall * (1 - config.recall) / _CALIBRATION_TRIALS),
        1,
    )
    n_walks = 8
    while n_walks <= _MAX_WALKS:
        walks = Walks.draw(n_walks, windows.max())
        original_keys = _window_keys(
            walks, symbols, starts[sample, None] + np.arange(_STRIDE), windows[sample]
        )
        edited_keys = _window_keys(
            walks, np.concatenate(edited), edited_starts, windows[sample]
        )
        if (original_keys == edited_keys).any(axis=(1, 2)).mean() >= min_recall:
            return walks
        n_walks += n_walks // 2
    raise ValueError(
        f"{_MAX_WALKS} walks do not reach a recall of {config.recall}; allow fewer edits"
    )


def _apply_random_edits(
    item: np.ndarray, n_edits: int, rng: np.random.Generator
) -> np.ndarray:
    symbols = item.tolist()
    for n_deleted, n_inserted in rng.choice([(1, 0), (0, 1), (1, 1)], n_edits):
        position = rng.integers(len(symbols))
        symbols[position : position + n_deleted] = rng.choice(item, n_inserted)
    return np.array(symbols, np.uint8)


def _window_keys(
    walks: Walks, symbols: np.ndarray, starts: np.ndarray, windows: np.ndarray
) -> np.ndarray:
    """Return hash keys indexed by ``[row, start, table]``, using each row's window length from ``windows``."""
    keys = {}
    for window in np.unique(windows).tolist():
        bucket_rows = np.flatnonzero(windows == window)
        n_batches = (
            starts[bucket_rows].size * window * walks.count // _EMBEDDING_BYTES + 1
        )
        for rows in np.array_split(bucket_rows, n_batches):
            batch_keys = walks.keys(
                walks.embed(symbols, starts[rows].ravel(), window), window
            )
            row_keys = batch_keys.reshape(
                batch_keys.shape[0] * batch_keys.shape[1], len(rows), starts.shape[1]
            ).transpose(1, 2, 0)
            keys.update(zip(rows, row_keys, strict=True))
    return np.array([keys[row] for row in range(len(starts))])


def _build_hash_filter(hashes: np.ndarray) -> np.ndarray:
    """Build a sparse, single-hash Bloom filter indexed by the high bits of the hashes."""
    slots = np.zeros(2 ** (len(hashes) * _SLOTS_PER_ENTRY // 2 + 1).bit_length(), bool)
    slots[_slot_index(slots, hashes)] = True
    return slots


def _in_hash_filter(slots: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    return slots.take(_slot_index(slots, hashes))


def _slot_index(slots: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    return (hashes >> (8 * hashes.itemsize + 1 - len(slots).bit_length())).astype(
        np.intp
    )


def _normalize_texts(texts: Sequence[str]) -> Characters:
    def normalize_character(character: str) -> str:
        return (
            character.lower()[0] if unicodedata.category(character)[0] in "LMN" else " "
        )

    return Characters.of(texts).folded(normalize_character)
