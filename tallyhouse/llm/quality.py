"""Document quality scoring with regularized quadratic discriminant analysis on text statistics.

Each class is modelled as a multivariate Gaussian, and the features are transformed to fit that model:
sizes to logarithms and ratios to log-odds. Each class covariance is shrunk towards the pooled covariance
and then towards a spherical one (Friedman, "Regularized Discriminant Analysis", 1989).
"""

import operator
import unicodedata
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, col, lit

from tallyhouse.llm.batches import apply_text_udf, with_struct_fields
from tallyhouse.llm.characters import Characters

STATISTICS = (
    "words",
    "characters per word",
    "words per line",
    "capitals among letters",
    "digits",
    "sentence punctuation",
    "other signs",
    "short words",
    "words without a letter",
    "distinct words",
    "commonest word",
    "words equal to the one before",
    "repeated word triples",
    "repeated lines",
)

_LOWER, _UPPER, _DIGIT, _PUNCTUATION, _SIGN, _BLANK = range(6)
_SENTENCE_PUNCTUATION = ".,;:?'\"’“”。、，"
_MAX_SHORT_WORD_LENGTH = 3
# Added to each ratio and its complement, so that a zero ratio has the same finite log-odds at any text length.
_RATIO_SMOOTHING = 0.01
_MIN_SPREAD = 1e-6


class Discriminant(NamedTuple):
    """Model parameters per observed class: label, mean, inverse Cholesky factor and constant term."""

    labels: np.ndarray
    means: np.ndarray
    whiteners: np.ndarray
    constants: np.ndarray

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Return the probability of label 1 for each row of features."""
        if len(self.labels) < 2:
            return np.full(
                len(features), self.labels[0] if len(self.labels) else 0.5, float
            )
        whitened = (features - self.means[:, None]) @ self.whiteners.swapaxes(1, 2)
        negative_logit, positive_logit = (
            self.constants[:, None] - (whitened**2).sum(axis=2) / 2
        )
        return np.exp(-np.logaddexp(0, negative_logit - positive_logit))


def with_statistics(docs: DataFrame) -> DataFrame:
    """Add ``statistics``, the transformed `STATISTICS` of the full ``text``. A null text is treated as empty."""
    return with_struct_fields(
        docs,
        apply_text_udf(
            "statistics array<double>",
            lambda texts: [list(compute_text_statistics(texts))],
        ),
    )


def fit_discriminant(
    train_df: DataFrame, pooling: float = 0.5, sphering: float = 0.02
) -> Discriminant:
    """Fit the model on the ``statistics`` of rows whose ``quality`` is 0 or 1. Only aggregated moments are collected.

    ``pooling`` and ``sphering`` set the shrinkage towards the pooled and spherical covariances; ``sphering``
    must be positive. Duplicate rows are counted each time, and rows with a null in either column are
    ignored. A feature that is constant across the training data does not affect any score.
    """
    if not 0 <= pooling <= 1 or not 0 < sphering <= 1:
        raise ValueError(
            "pooling and sphering must lie between 0 and 1, and sphering above 0"
        )
    num_features = len(STATISTICS)
    moment_sums = (
        train_df.filter(col("quality").isin(0, 1) & col("statistics").isNotNull())
        .select(col("quality").cast("long"), "statistics")
        .mapInArrow(_compute_moments, "cell long, total double")
        .groupBy("cell")
        .sum("total")
    )
    moments = np.zeros((2, num_features + 1, num_features + 1))
    for flat_index, total in moment_sums.collect():
        moments.flat[flat_index] = total
    labels = np.flatnonzero(moments[:, 0, 0])
    if len(labels) < 2:
        return Discriminant(labels, *np.zeros((3, 0)))

    counts = moments[:, 0, 0]
    means = moments[:, 0, 1:] / counts[:, None]
    priors = counts / counts.sum()
    covariances = (
        moments[:, 1:, 1:] / counts[:, None, None]
        - means[:, :, None] * means[:, None, :]
    )
    pooled_covariance = np.tensordot(priors, covariances, 1)
    covariances = (1 - pooling) * covariances + pooling * pooled_covariance
    # The shrinkage target is spherical once each feature is standardized across both classes.
    variances = np.diag(pooled_covariance) + priors @ (means - priors @ means) ** 2
    scales = np.maximum(
        (covariances.diagonal(axis1=1, axis2=2) / (variances + _MIN_SPREAD)).mean(
            axis=1
        ),
        1e-3,
    )
    # Give constant features the same variance in both classes so that they cancel out.
    shrinkage_targets = np.where(
        variances > _MIN_SPREAD, scales[:, None] * variances, 1
    )[:, :, None] * np.eye(num_features)
    cholesky_factors = np.linalg.cholesky(
        (1 - sphering) * covariances + sphering * shrinkage_targets
    )
    half_log_dets = np.log(cholesky_factors.diagonal(axis1=1, axis2=2)).sum(axis=1)
    return Discriminant(
        labels, means, np.linalg.inv(cholesky_factors), np.log(priors) - half_log_dets
    )


def score_quality(features_df: DataFrame, model: Discriminant) -> DataFrame:
    """Add ``score``, the probability of quality 1, and ``predicted`` (1 if score >= 0.5) to rows with ``statistics``.

    Rows are scored independently, without a shuffle; empty texts get no special handling. A model fitted
    on one class returns that label as the score, and one fitted on no data returns 0.5. Existing columns
    with the output names are replaced; all others are preserved.
    """

    @arrow_udf("score double, predicted int")
    def predict_quality(features: pa.Array) -> pa.Array:
        score = model.probabilities(_as_matrix(features))
        return pa.StructArray.from_arrays(
            [score, (score >= 0.5).astype(np.int32)], ["score", "predicted"]
        )

    empty_text_features = lit(compute_text_statistics([""])[0].tolist())
    return with_struct_fields(
        features_df, predict_quality(coalesce("statistics", empty_text_features))
    )


def compute_text_statistics(texts: list[str]) -> np.ndarray:
    """Return one row of transformed `STATISTICS` per text."""
    characters = Characters.of(texts, "NFC")
    bin_indices = np.repeat(
        np.arange(len(texts)) * (_BLANK + 1), np.diff(characters.bounds)
    )
    bin_indices += characters.classify(_classify_character, np.uint8)
    lower, upper, digits, punctuation, symbols, _ = (
        np.bincount(bin_indices).reshape(len(texts), -1).T
    )
    non_whitespace = lower + upper + digits + punctuation + symbols
    words, lines, repeated_lines, *word_stats = np.array(
        [_compute_word_stats(text) for text in texts]
    ).T
    sizes = [words + 1, (non_whitespace + 5) / (words + 1), (words + 1) / (lines + 1)]
    ratios = [
        upper / (lower + upper + 1),
        *(count / (non_whitespace + 1) for count in (digits, punctuation, symbols)),
        *(count / (words + 1) for count in word_stats),
        repeated_lines / (lines + 1),
    ]
    odds = [
        (ratio + _RATIO_SMOOTHING) / (1 - ratio + _RATIO_SMOOTHING) for ratio in ratios
    ]
    return np.log(np.column_stack([*sizes, *odds]))


def _compute_word_stats(text: str) -> tuple[int, ...]:
    words = text.split()
    lines = [line for line in text.splitlines() if line.strip()]
    counts = Counter(words)
    unique_trigrams = set(zip(words, words[1:], words[2:], strict=False))
    return (
        len(words),
        len(lines),
        len(lines) - len(set(lines)),
        sum(
            count
            for word, count in counts.items()
            if len(word) <= _MAX_SHORT_WORD_LENGTH
        ),
        sum(
            count
            for word, count in counts.items()
            if not (word[0].isalpha() or any(map(str.isalpha, word)))
        ),
        len(counts),
        max(counts.values(), default=0),
        sum(map(operator.eq, words, words[1:])),
        max(len(words) - 2, 0) - len(unique_trigrams),
    )


def _classify_character(character: str) -> int:
    if unicodedata.category(character)[0] in "LM":
        return _UPPER if character.isupper() else _LOWER
    if character.isspace():
        return _BLANK
    if character.isdigit():
        return _DIGIT
    return _PUNCTUATION if character in _SENTENCE_PUNCTUATION else _SIGN


def _compute_moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Accumulate each class's row count, feature sums and feature cross-products over the partition."""
    moments = np.zeros((2, len(STATISTICS) + 1, len(STATISTICS) + 1))
    for batch in batches:
        design_matrix = np.column_stack(
            [np.ones(len(batch)), _as_matrix(batch["statistics"])]
        )
        for label, class_moments in enumerate(moments):
            class_rows = design_matrix[batch["quality"].to_numpy() == label]
            class_moments += class_rows.T @ class_rows
    yield pa.record_batch({"cell": np.arange(moments.size), "total": moments.ravel()})


def _as_matrix(features: pa.Array) -> np.ndarray:
    return features.flatten().to_numpy().reshape(-1, len(STATISTICS))
