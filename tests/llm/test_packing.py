"""Tests for document tokenization against a local reference, and for the sequence packing round trip."""

import random
import zlib
from collections import defaultdict

import numpy as np
import pytest

from tallyhouse.llm.packing import assemble_sequences, pack_best_fit, pack
from tallyhouse.llm.queries import TOKENIZER_FILE, packed_pieces
from tallyhouse.llm.tokens import ID_TYPE, read_tokenizer, tokenize_documents
from tests.comparison import collect_sorted_rows
from tests.llm.made_up import DOCS_SCHEMA, generate_text, with_conflicting_columns

EDGE_CASE_TEXTS = [
    None,
    "",
    " \n",
    "It's ~ e\u0301 \u0301x\x1c\xa0y ΣΑΣ İ 12,5",
    "a<|endoftext|> <|ENDOFTEXT|>",
    "😀" * 3000,
]


def expected_pieces(docs, tokenizer, max_length: int) -> list[tuple]:
    pieces = []
    for doc_id, text in docs:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], ID_TYPE
        )
        for piece, start in enumerate(range(0, len(ids), max_length)):
            chunk = ids[start : start + max_length]
            pieces.append((doc_id, piece, start, len(chunk), chunk.tobytes()))
    return pieces


def count_sequences(packed_rows: list, capacity: int) -> int:
    """Return the sequence count, asserting that each sequence fits its capacity with no gaps or overlaps."""
    sequence_lengths = defaultdict(int)
    for row in sorted(packed_rows, key=lambda row: (row.offset, row.length or 0)):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length or 0
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


def test_documents_are_split_and_packed_with_minimal_waste(spark, data_dir, corpus):
    docs = corpus.sql("SELECT doc_id, text FROM documents ORDER BY doc_id").fetchall()
    pieces = expected_pieces(docs, read_tokenizer(TOKENIZER_FILE), 4096)
    expected = [(*metadata, zlib.crc32(ids)) for *metadata, ids in pieces]
    packed_rows = packed_pieces(spark, data_dir).collect()
    assert sorted(row[:5] for row in packed_rows) == expected
    assert (
        count_sequences(packed_rows, 4096)
        <= 1.01 * sum(row.length for row in packed_rows) / 4096
    )


@pytest.mark.parametrize(
    "file_name",
    [TOKENIZER_FILE, "byte_bpe_50k.json"],
    ids=["drops spaces", "keeps spaces"],
)
def test_edge_case_rows_round_trip_through_sequences(frame, file_name):
    tokenizer = read_tokenizer(file_name)
    docs = [
        *enumerate(EDGE_CASE_TEXTS),
        (7, generate_text(30_000, 1)),
        (8, "twice"),
        (8, "twice"),
        (None, "no id"),
    ]
    pieces_df = tokenize_documents(
        with_conflicting_columns(frame(DOCS_SCHEMA, docs), "ids", "length"),
        tokenizer,
        end_id=1,
        max_length=512,
    )
    recovered = []
    for sequence in assemble_sequences(pack(pieces_df, 512)).collect():
        ids = np.frombuffer(sequence.ids, ID_TYPE)
        assert len(ids) == sequence.length <= 512
        recovered += [
            (p.doc_id, p.piece, ids[p.offset : p.offset + p.length].tobytes())
            for p in sequence.pieces
        ]
    expected = [
        (doc_id, piece, ids)
        for doc_id, piece, _, _, ids in expected_pieces(docs, tokenizer, 512)
    ]
    assert sorted(recovered, key=repr) == sorted(expected, key=repr)


def test_best_fit_selects_fullest_bin_with_enough_capacity():
    assert pack_best_fit([6, 8, 5, 2, 4, 5, 1], capacity=10) == (
        [0, 1, 2, 1, 0, 2, 6],
        [0, 0, 0, 8, 6, 5, 0],
    )


def test_merges_underfilled_bins_across_groups(frame):
    rng = random.Random(7)
    lengths = [rng.randint(1, 12) for _ in range(400)]
    packed_rows = pack(
        frame("length int", lengths), capacity=1000, group_size=20, fan_in=4
    ).collect()
    assert sorted(row.length for row in packed_rows) == sorted(lengths)
    assert count_sequences(packed_rows, 1000) <= 5


def test_items_over_half_capacity_get_separate_sequences(frame):
    assert (
        count_sequences(
            pack(frame("length int", [6] * 60), capacity=10, group_size=10).collect(),
            10,
        )
        == 60
    )


def test_edge_case_lengths_and_conflicting_columns(frame):
    packed_df = pack(
        with_conflicting_columns(
            frame("length int", [None, 0, 10, 5, 5]), "offset", "item", "size", "bin"
        ),
        capacity=10,
    )
    assert packed_df.columns == [
        "length",
        "item",
        "size",
        "bin",
        "odd.name",
        "sequence_id",
        "offset",
    ]
    assert count_sequences(packed_df.collect(), 10) == 2
    with pytest.raises(Exception, match="not in 0..10"):
        pack(frame("length int", [11]), capacity=10)


def test_empty_input_returns_no_rows(frame):
    assert (
        collect_sorted_rows(
            pack(
                tokenize_documents(
                    frame(DOCS_SCHEMA, []), read_tokenizer(TOKENIZER_FILE), 1, 16
                ),
                16,
            )
        )
        == []
    )
