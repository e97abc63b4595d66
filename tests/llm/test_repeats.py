"""Tests for hash-based suffix sorting and substring deduplication against brute-force references."""

import hashlib
import itertools
import random
from collections import Counter

import numpy as np
import pytest

from tallyhouse.llm.queries import repeated_passages
from tallyhouse.llm.repeats import remove_repeats, drop_repeated_text
from tallyhouse.llm.suffix_sort import MERSENNE_PRIME, sort_suffixes
from tests.comparison import collect_sorted_rows
from tests.llm.made_up import DOCS_SCHEMA, generate_text, with_conflicting_columns


def brute_force_remove_repeats(
    texts: list[str], length: int
) -> list[tuple[list[tuple[int, int]], bytes]]:
    """Return the removed spans and remaining bytes of each text, found by counting every sliding window."""
    encoded = [text.encode() for text in texts]
    counts = Counter(
        data[start : start + length]
        for data in encoded
        for start in range(len(data) - length + 1)
    )
    results = []
    for data in encoded:
        spans = []
        for start in range(len(data) - length + 1):
            if counts[data[start : start + length]] > 1:
                span_start = (
                    spans.pop()[0] if spans and spans[-1][1] >= start else start
                )
                spans.append((span_start, start + length))
        boundaries = [0, *itertools.chain(*spans), len(data)]
        results.append(
            (
                spans,
                b"".join(
                    data[a:b]
                    for a, b in zip(boundaries[::2], boundaries[1::2], strict=True)
                ),
            )
        )
    return results


def collect_removal_results(frame, texts: list[str], *args: int) -> list[tuple]:
    cleaned_df = remove_repeats(frame(DOCS_SCHEMA, list(enumerate(texts))), *args).sort(
        "doc_id"
    )
    return [
        (list(map(tuple, row.removed_spans)), bytes(row.kept_bytes))
        for row in cleaned_df.collect()
    ]


@pytest.mark.parametrize(
    "modulus", [MERSENNE_PRIME, 251], ids=["large modulus", "colliding hashes"]
)
def test_sorts_suffixes_within_groups_and_returns_lcp_lengths(modulus):
    rng = np.random.default_rng(1)
    groups = np.repeat(np.arange(6), [1, 2, 3, 8, 33, 1])
    suffixes = rng.integers(0, 2, (len(groups), 7), np.uint8)
    order, lcp_lengths = sort_suffixes(suffixes, groups, modulus)
    assert order.tolist() == sorted(
        range(len(suffixes)), key=lambda i: (groups[i], suffixes[i].tobytes())
    )
    expected_lengths = np.cumprod(
        suffixes[order[1:]] == suffixes[order[:-1]], axis=1
    ).sum(axis=1)
    assert lcp_lengths.tolist() == [
        -1,
        *np.where(np.diff(groups), -1, expected_lengths),
    ]


def test_repeated_passages_match_brute_force(spark, data_dir, corpus):
    ids, texts = zip(
        *corpus.sql("SELECT doc_id, text FROM documents ORDER BY doc_id").fetchall(),
        strict=True,
    )
    assert collect_sorted_rows(repeated_passages(spark, data_dir)) == [
        (
            doc_id,
            len(text.encode()),
            len(text.encode()) - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for doc_id, text, (spans, kept_bytes) in zip(
            ids, texts, brute_force_remove_repeats(texts, 200), strict=True
        )
    ]


@pytest.mark.parametrize(("length", "sort_limit"), [(1, 1000), (17, 1000), (17, 4)])
def test_two_letter_alphabet_with_high_frequency_seeds(frame, length, sort_limit):
    rng = random.Random(5)
    texts = ["".join(rng.choices("ab", k=rng.randint(0, 90))) for _ in range(150)]
    texts += ["a" * 17, "c" * 18, "de" * 9, "fg" * 40, "h"]
    assert collect_removal_results(
        frame, texts, length, sort_limit
    ) == brute_force_remove_repeats(texts, length)


def test_finds_repeats_at_min_length_and_across_scan_boundaries(frame):
    long_text = generate_text(40_000, 1).encode("ascii", "ignore").decode()
    texts = [
        long_text,
        long_text[65_400:65_700],
        "<" + long_text[1000:1199] + ">",
        "<" + long_text[2000:2200] + ">",
        long_text[-200:],
    ]
    texts += [long_text[5000:5150], long_text[5150:5300]]
    actual = collect_removal_results(frame, texts)
    assert actual == brute_force_remove_repeats(texts, 200)
    assert actual[0][0] == [
        (2000, 2200),
        (65_400, 65_700),
        (len(long_text) - 200, len(long_text)),
    ]


def test_handles_edge_case_rows(frame):
    docs = [
        (1, None),
        (2, ""),
        (3, "twice over"),
        (3, "twice over"),
        (None, "à-shared-é"),
        (None, "Ġ-shared-è"),
    ]
    docs_df = with_conflicting_columns(
        frame(DOCS_SCHEMA, docs), "kept_text", "row", "digest", "ranges"
    )
    cleaned_df = remove_repeats(docs_df, min_length=6)
    assert cleaned_df.columns == [
        *docs_df.drop("kept_text").columns,
        "removed_spans",
        "kept_bytes",
        "kept_text",
    ]
    assert collect_sorted_rows(
        cleaned_df.select("doc_id", "kept_bytes", "kept_text")
    ) == [
        *[(None, b"\xc3\xa9", ""), (None, b"\xc4\xa8", "")],
        *[(1, b"", None), (2, b"", ""), (3, b"", ""), (3, b"", "")],
    ]


def test_replaces_text_and_drops_fully_repeated_documents(frame):
    docs_df = with_conflicting_columns(
        frame(DOCS_SCHEMA, [(1, None), (2, ""), (3, "the same"), (4, "not the same")]),
        "rest",
        "kept_text",
    )
    cleaned_df = drop_repeated_text(docs_df, min_length=6)
    assert cleaned_df.columns == docs_df.columns
    assert collect_sorted_rows(cleaned_df) == [
        (doc_id, text, "extra", "extra", "extra")
        for doc_id, text in [(1, None), (2, ""), (4, "not ")]
    ]


def test_empty_input_returns_no_rows(frame):
    assert collect_sorted_rows(remove_repeats(frame(DOCS_SCHEMA, []))) == []
