"""Tokenize documents and split them into pieces that fit a training sequence."""

import itertools
import os
from collections.abc import Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from tallyhouse.llm.batches import iter_chunks, sanitize_utf8

ID_TYPE = np.dtype("<u4")

_PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"
_CHUNK_BYTES = 2**22
_WORD_CACHE_SIZE = 1_000_000
_WORDS_PER_CALL = 64
_WORD_SEPARATOR = "~"
_PROBE_TEXT = "It's  a probe,\ta\nsmall one:\r\n42 naïve words . "


def read_tokenizer(file_name: str, folder: str | None = None) -> Tokenizer:
    """Load a tokenizer from ``folder`` on the submitting machine, defaulting to ``$TOKENIZER_DIR``."""
    return Tokenizer.from_file(
        str(Path(folder or os.environ["TOKENIZER_DIR"], file_name))
    )


def tokenize_documents(
    docs: DataFrame, tokenizer: Tokenizer, end_id: int, max_length: int
) -> DataFrame:
    """Tokenize each ``text`` in full, append ``end_id``, and split into pieces of at most ``max_length`` tokens.

    Each output row has the ``doc_id``, the ``piece`` index, the ``start`` token offset, the ``length``, and
    ``ids`` packed as little-endian unsigned 32-bit integers. Null or empty text yields only ``end_id``. Rows
    are encoded independently, even if ``doc_id`` is null or duplicated. Other columns are ignored.
    """
    if max_length < 1:
        raise ValueError("max_length must be at least 1")
    shared = docs.sparkSession.sparkContext.broadcast(
        {"definition": tokenizer.to_str()}
    )
    texts = docs.select(col("doc_id").cast("long"), sanitize_utf8())
    return texts.mapInArrow(
        partial(_tokenize_batches, shared, end_id, max_length), _PIECE_SCHEMA
    )


def _tokenize_batches(
    shared: Broadcast, end_id: int, max_length: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    # Workers reuse a broadcast value across tasks, so storing the encoder in it preserves the word cache.
    if "encoder" not in shared.value:
        shared.value["encoder"] = _Encoder(
            Tokenizer.from_str(shared.value["definition"])
        )
    end_token = np.array([end_id], ID_TYPE).tobytes()
    piece_bytes = max_length * ID_TYPE.itemsize
    for chunk in iter_chunks(batches, _CHUNK_BYTES):
        encoded_docs = (
            ids + end_token
            for ids in shared.value["encoder"].encode(chunk["text"].fill_null(""))
        )
        pieces = [
            (row_index, piece_index, ids[offset : offset + piece_bytes])
            for row_index, ids in enumerate(encoded_docs)
            for piece_index, offset in enumerate(range(0, len(ids), piece_bytes))
        ]
        row_indices, piece_indices, ids = zip(*pieces, strict=True)
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"].take(pa.array(row_indices)),
                "piece": pa.array(piece_indices, pa.int32()),
                "start": np.array(piece_indices) * max_length,
                "length": np.array([len(piece) for piece in ids]) // ID_TYPE.itemsize,
                "ids": pa.array(ids, pa.binary()),
            }
        )


class _Encoder:
    """Encodes texts as packed token ids, caching them per word if the tokenizer discards whitespace."""

    def __init__(self, tokenizer: Tokenizer):
        # Spark allocates one core per task, which the tokenizer's thread pool would oversubscribe.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._tokenizer = tokenizer
        self._known_words = pa.array([], pa.large_string())
        self._known_ids = pa.array([], pa.large_binary())
        self._divider = self._ids(_WORD_SEPARATOR)
        added_tokens = (
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        )
        self._wordwise = (
            len(self._divider) == 1
            and all(token.split() == [token] for token in added_tokens)
            and np.array_equal(
                self._ids(_PROBE_TEXT),
                np.concatenate([self._ids(word) for word in _PROBE_TEXT.split()]),
            )
        )

    def encode(self, texts: pa.Array) -> list[bytes]:
        if not self._wordwise:
            return [self._ids(text).tobytes() for text in texts.to_pylist()]
        word_lists = pc.ascii_split_whitespace(texts)
        words = word_lists.values.dictionary_encode()
        ids = self._recall(words.dictionary.cast(pa.large_string())).take(words.indices)
        return pc.binary_join(
            pa.ListArray.from_arrays(word_lists.offsets, ids), pa.scalar(b"", ids.type)
        ).to_pylist()

    def _recall(self, words: pa.Array) -> pa.Array:
        """Return the token ids for an array of distinct words, encoding and caching any cache misses."""
        input_indices = pc.index_in(self._known_words, words)
        cache_indices = np.full(len(words), -1)
        cache_indices[input_indices.drop_null().to_numpy()] = pc.indices_nonzero(
            input_indices.is_valid()
        ).to_numpy()
        misses = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._known_words) + np.arange(
            len(misses)
        )
        new_words = misses.to_numpy(zero_copy_only=False).tolist()
        batches = (
            new_words[offset : offset + _WORDS_PER_CALL]
            for offset in range(0, len(misses), _WORDS_PER_CALL)
        )
        new_ids = pa.array(
            [ids for batch in batches for ids in self._encode_words(batch)],
            pa.large_binary(),
        )
        known_ids = pa.concat_arrays([self._known_ids, new_ids])
        # Frequent words tend to appear early, so keep the oldest entries when the cache is full.
        self._known_words = pa.concat_arrays([self._known_words, misses])[
            :_WORD_CACHE_SIZE
        ]
        self._known_ids = known_ids[:_WORD_CACHE_SIZE]
        return known_ids.take(cache_indices)

    def _encode_words(self, words: list[str]) -> list[bytes]:
        """Encode words in one call and split on a separator token, which is much cheaper than a call per word."""
        ids = self._ids(f" {_WORD_SEPARATOR} ".join(words))
        separator_indices = np.flatnonzero(ids == self._divider)
        if len(separator_indices) != len(words) - 1:
            return [self._ids(word).tobytes() for word in words]
        packed = ids.tobytes()
        item_size = ID_TYPE.itemsize
        boundaries = [
            -item_size,
            *(separator_indices * item_size).tolist(),
            len(packed),
        ]
        return [
            packed[start + item_size : stop]
            for start, stop in itertools.pairwise(boundaries)
        ]

    def _ids(self, text: str) -> np.ndarray:
        return np.array(
            self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids,
            ID_TYPE,
        )
