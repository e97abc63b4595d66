"""Language identification with hyperdimensional profiles.

Each letter is assigned a random vector of +1 and -1 values. A trigram vector is the element-wise
product of its letter vectors, each rotated by its position. A profile is the sum of all trigram
vectors of a text or language, and profiles are compared by cosine similarity (Joshi, Halseth and
Kanerva, "Language Geometry Using Random Indexing", 2016). Trigrams are weighted by the square
root of their count so that a repeated word cannot dominate the profile.
"""

import unicodedata
from collections.abc import Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, posexplode, struct

from tallyhouse.frames import checkpoint_with_metrics
from tallyhouse.llm.arrays import runs, mix64
from tallyhouse.llm.batches import (
    CHUNK_ROWS,
    iter_chunks,
    apply_text_udf,
    coalesce_batches,
    columns_to_numpy,
    sanitize_utf8,
    with_struct_fields,
)
from tallyhouse.llm.characters import Characters

UNDETERMINED = "und"

# A trigram and its group id (its text or language index within a chunk) are packed into one 64-bit integer.
_NGRAM_LENGTH = 3
_LETTER_BITS = 18
_LETTER_MASK = 2**_LETTER_BITS - 1
_GROUP_ID_BITS = (CHUNK_ROWS - 1).bit_length()
_NGRAMS_PER_MATMUL = 256
_AGGREGATION_BATCH_ROWS = 2**19


class LanguageProfiles(NamedTuple):
    """One unit-length prototype vector per language, sorted by language name."""

    languages: list[str]
    prototypes: np.ndarray

    @property
    def chance_score(self) -> float:
        """Cosine similarity that unrelated profiles rarely reach by chance (three standard deviations)."""
        return 3 / self.prototypes.shape[1] ** 0.5


def learn_profiles(
    train_df: DataFrame, dimensions: int = 1024, max_languages: int = 2_000
) -> LanguageProfiles:
    """Build a prototype vector for each ``lang`` from the ``text`` of all its rows.

    Trigrams are counted per task and summed in a shuffle. Only the prototypes are collected. They are later
    broadcast, so more than ``max_languages`` languages raise a ``ValueError``.
    Rows with a null language or no letters are ignored. Duplicate rows are counted each time.
    """
    if dimensions % 64 or dimensions < 64 * _NGRAM_LENGTH:
        raise ValueError(
            f"dimensions must be a multiple of 64, and at least {64 * _NGRAM_LENGTH}"
        )
    components = (
        train_df.filter(col("lang").isNotNull())
        .select(sanitize_utf8("lang"), sanitize_utf8())
        .mapInArrow(_count_by_language, "lang string, gram long, occurrences long")
        .groupBy("lang", "gram")
        .agg(F.sum("occurrences").alias("occurrences"))
        .mapInArrow(
            partial(_build_language_profiles, dimensions),
            "lang string, profile array<long>",
        )
        .select("lang", posexplode("profile").alias("dimension", "value"))
        .groupBy("lang", "dimension")
        .agg(F.sum("value").alias("value"))
    )
    components, metrics = checkpoint_with_metrics(
        components, languages=count_if(col("dimension") == 0)
    )
    if metrics["languages"] > max_languages:
        raise ValueError(
            f"lang has {metrics['languages']} values; more than {max_languages} are too many to broadcast"
        )
    names, dimension_indices, values = columns_to_numpy(
        components.toArrow(), "lang", "dimension", "value"
    )
    languages, language_indices = np.unique(names, return_inverse=True)
    prototypes = np.zeros((len(languages), dimensions))
    prototypes[language_indices, dimension_indices] = values
    return LanguageProfiles(languages.tolist(), _l2_normalize(prototypes))


def identify_languages(docs: DataFrame, profiles: LanguageProfiles) -> DataFrame:
    """Add ``lang_pred``, the best match for the full ``text``, and ``score``, its cosine similarity clipped to 0..1.

    Each row is scored from its own text, without a shuffle. Texts that are null or have no letters
    get ``und`` and 0, as do all texts if ``profiles`` is empty. Ties resolve to the first language
    by name. Existing columns with the output names are replaced; all others are preserved.
    """
    broadcast_profiles = docs.sparkSession.sparkContext.broadcast(tuple(profiles))
    return with_struct_fields(
        docs,
        apply_text_udf(
            "lang_pred string, score double",
            lambda texts: _predict_languages(texts, *broadcast_profiles.value),
        ),
    )


def filter_known_languages(docs: DataFrame, profiles: LanguageProfiles) -> DataFrame:
    """Return the rows, unchanged, whose text scores at least ``chance_score`` for a learned language.

    Texts that are null or have no letters are dropped. The result is empty if ``profiles`` is empty.
    """
    scored = identify_languages(docs.select("text", struct("*").alias("row")), profiles)
    return scored.filter(col("score") >= profiles.chance_score).select("row.*")


def compute_text_profiles(texts: Sequence[str], dimensions: int) -> np.ndarray:
    """Compute the profile vector of each text in a chunk."""
    return _sum_trigram_vectors(
        *_count_trigrams(texts, np.arange(len(texts))), len(texts), dimensions
    )


def _predict_languages(
    texts: list[str], languages: list[str], prototypes: np.ndarray
) -> tuple[Sequence[str], np.ndarray]:
    if not languages:
        return [UNDETERMINED] * len(texts), np.zeros(len(texts))
    similarities = (
        _l2_normalize(compute_text_profiles(texts, prototypes.shape[1])) @ prototypes.T
    )
    similarities = similarities.round(12)
    has_letter = np.array([any(map(str.isalpha, text)) for text in texts])
    predictions = np.where(
        has_letter,
        np.array(languages, object)[similarities.argmax(axis=1)],
        UNDETERMINED,
    )
    return predictions, np.where(has_letter, similarities.max(axis=1).clip(0, 1), 0.0)


def _count_by_language(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def count_chunk(chunk: pa.RecordBatch) -> pa.RecordBatch:
        languages = chunk["lang"].dictionary_encode()
        trigrams, group_ids, counts = _count_trigrams(
            chunk["text"].fill_null("").to_pylist(), languages.indices.to_numpy()
        )
        return pa.record_batch(
            {
                "lang": languages.dictionary.take(group_ids),
                "gram": trigrams,
                "occurrences": counts,
            }
        )

    for counts in coalesce_batches(
        map(count_chunk, iter_chunks(batches)), _AGGREGATION_BATCH_ROWS
    ):
        sums = (
            pa.table(counts)
            .group_by(["lang", "gram"], use_threads=False)
            .aggregate([("occurrences", "sum")])
        )
        yield from sums.rename_columns(counts.schema.names).to_batches()


def _build_language_profiles(
    dimensions: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sorted_batch = batch.sort_by("gram")
        languages = sorted_batch["lang"].dictionary_encode()
        trigrams, counts = columns_to_numpy(sorted_batch, "gram", "occurrences")
        profiles = _sum_trigram_vectors(
            trigrams,
            languages.indices.to_numpy(),
            counts,
            len(languages.dictionary),
            dimensions,
        )
        yield pa.record_batch(
            {"lang": languages.dictionary, "profile": list(profiles.astype(np.int64))}
        )


def _count_trigrams(
    texts: Sequence[str], group_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return trigram, group id and count arrays, sorted by trigram. ``group_ids`` assigns each text to a group."""
    codes, bounds = Characters.of(texts, "NFC").folded(_letter_or_space)
    keys = np.repeat(group_ids.astype(np.uint64), np.diff(bounds))
    letters = (codes & _LETTER_MASK).astype(np.uint64)
    in_bounds = np.ones(len(keys), bool)
    for position in range(_NGRAM_LENGTH):
        keys |= np.roll(letters, -position) << (
            _GROUP_ID_BITS + position * _LETTER_BITS
        )
        if position:
            in_bounds[np.maximum(bounds[1:] - position, 0)] = False
    keys, counts = (
        column.to_numpy()
        for column in pa.array(keys[in_bounds]).value_counts().flatten()
    )
    order = np.argsort(keys)
    trigrams, group_ids = np.divmod(keys[order], 2**_GROUP_ID_BITS)
    return trigrams.astype(np.int64), group_ids.astype(np.int64), counts[order]


def _sum_trigram_vectors(
    trigrams: np.ndarray,
    group_ids: np.ndarray,
    counts: np.ndarray,
    num_groups: int,
    dimensions: int,
) -> np.ndarray:
    """Sum the weighted trigram vectors per group. Integer weights keep the sums exact in any order."""
    weights = np.rint(4 * np.sqrt(counts))
    total_weights = np.bincount(group_ids, weights, num_groups)
    exact_dtype = np.float32 if total_weights.max() < 2**24 else np.float64
    starts, lengths = runs(trigrams)
    negative_weights = np.zeros((num_groups, dimensions), exact_dtype)
    for block_start in range(0, len(starts), _NGRAMS_PER_MATMUL):
        block = slice(block_start, block_start + _NGRAMS_PER_MATMUL)
        columns = np.repeat(np.arange(len(starts[block])), lengths[block])
        entries = slice(starts[block_start], starts[block_start] + len(columns))
        weight_matrix = np.zeros((num_groups, len(starts[block])), exact_dtype)
        weight_matrix[group_ids[entries], columns] = weights[entries]
        negative_weights += weight_matrix @ _trigram_signs(
            trigrams[starts[block]], dimensions
        ).astype(exact_dtype)
    return total_weights[:, None] - 2 * negative_weights


def _trigram_signs(trigrams: np.ndarray, dimensions: int) -> np.ndarray:
    """Return trigram vectors as sign bits (0 for +1, 1 for -1), so that multiplication becomes XOR."""
    num_words = dimensions // 64
    packed_signs = np.zeros((len(trigrams), num_words), np.uint64)
    for position in range(_NGRAM_LENGTH):
        letters = (trigrams >> (position * _LETTER_BITS)) & _LETTER_MASK
        packed_signs ^= np.roll(
            mix64(letters[:, None] * num_words + np.arange(num_words)), position, axis=1
        )
    return np.unpackbits(packed_signs.view(np.uint8), axis=1)


def _letter_or_space(character: str) -> str:
    return character.lower()[0] if unicodedata.category(character)[0] in "LM" else " "


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1)
