"""Tests for the NumPy helpers and text chunking, using plain Python as the reference."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.llm.arrays import (
    is_duplicated,
    merge_ranges,
    rolling_hashes,
    rolling_min,
)
from tallyhouse.llm.batches import CHUNK_ROWS, chunk_slices, rebatch_by_key
from tallyhouse.llm.characters import Characters

no_deadline = settings(deadline=None, database=None)
small_int_lists = st.lists(st.integers(0, 2), max_size=40)


@no_deadline
@given(small_int_lists, st.integers(1, 9))
def test_rolling_hashes_identify_windows_and_rolling_min_matches_reference(
    values, window_size
):
    windows = [
        tuple(values[start : start + window_size])
        for start in range(len(values) - window_size + 1)
    ]
    hashes = rolling_hashes(np.array(values, np.uint8), window_size).tolist()
    assert (
        len(set(zip(windows, hashes, strict=True)))
        == len(set(windows))
        == len(set(hashes))
    )
    assert rolling_min(np.array(values), window_size).tolist() == list(
        map(min, windows)
    )


@no_deadline
@given(st.lists(st.tuples(st.integers(0, 30), st.integers(1, 5)), max_size=10))
def test_merged_ranges_preserve_coverage_and_are_not_adjacent(ranges):
    starts, lengths = np.array(ranges, np.int64).reshape(-1, 2).T
    merged_starts, merged_stops = merge_ranges(starts, starts + lengths)
    covered = [
        n
        for start, stop in zip(merged_starts, merged_stops, strict=True)
        for n in range(start, stop)
    ]
    assert covered == sorted(
        {start + offset for start, length in ranges for offset in range(length)}
    )
    assert (merged_starts[1:] > merged_stops[:-1]).all()


@no_deadline
@given(small_int_lists)
def test_is_duplicated_flags_repeated_values(values):
    assert is_duplicated(np.array(values)).tolist() == [
        values.count(value) > 1 for value in values
    ]


@no_deadline
@given(st.lists(st.text("aB -x", max_size=8), min_size=1, max_size=5))
def test_character_folding_preserves_text_boundaries_and_collapses_spaces(texts):
    folded = Characters.of(texts).folded(
        lambda char: {"-": " ", "x": ""}.get(char, char.lower())
    )
    folded_texts = [
        folded.joined()[start:stop]
        for start, stop in zip(folded.bounds, folded.bounds[1:], strict=False)
    ]
    expected = [
        text.lower().replace("x", "").replace("-", " ").split() for text in texts
    ]
    assert folded_texts == [
        " " + "".join(f"{word} " for word in words) for words in expected
    ]


def test_chunks_respect_byte_and_row_limits_without_splitting_texts():
    texts = pa.array(["aaaa", "bbbb", "c" * 50, None, "dd"])
    assert list(chunk_slices(texts, max_bytes=10)) == [
        slice(0, 2),
        slice(2, 3),
        slice(3, 5),
    ]
    assert len(list(chunk_slices(pa.array([""] * (CHUNK_ROWS + 1))))) == 2


def test_rebatch_by_key_merges_groups_spanning_batches():
    batches = [pa.record_batch({"key": keys}) for keys in ([1, 2], [2, 2], [2, 3])]
    assert [batch["key"].to_pylist() for batch in rebatch_by_key(batches, "key")] == [
        [1],
        [2, 2, 2, 2],
        [3],
    ]
