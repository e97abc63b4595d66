"""Tests for the quality classifier against the closed-form posterior, on held-out documents and on edge cases."""

import numpy as np
import pytest

from tallyhouse.llm.quality import (
    STATISTICS,
    fit_discriminant,
    score_quality,
    with_statistics,
)
from tallyhouse.llm.queries import quality_scores
from tests.comparison import collect_sorted_rows
from tests.llm.made_up import DOCS_SCHEMA, generate_text, with_conflicting_columns

EXAMPLES_SCHEMA = "quality int, statistics array<double>"


def test_classifies_held_out_documents(spark, data_dir, corpus):
    true_labels = dict(corpus.sql("SELECT doc_id, quality FROM labels").fetchall())
    result = quality_scores(spark, data_dir).collect()
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in result
    )
    held_out = [
        (true_labels[row.doc_id], row.predicted)
        for row in result
        if row.held_out and row.doc_id in true_labels
    ]
    for label in (0, 1):
        assert (
            np.mean(
                [
                    predicted == label
                    for quality, predicted in held_out
                    if quality == label
                ]
            )
            >= 0.9
        )


def test_scores_match_gaussian_posterior_without_shrinkage(frame):
    rng = np.random.default_rng(0)
    num_features = len(STATISTICS)
    class_samples = [
        rng.normal(0, 1.3, (100, num_features)),
        rng.normal(0.1, 1, (300, num_features)),
    ]
    train_df = frame(
        EXAMPLES_SCHEMA,
        [
            (label, row.tolist())
            for label, samples in enumerate(class_samples)
            for row in samples
        ],
    )

    def weighted_density(samples: np.ndarray) -> np.ndarray:
        covariance = np.cov(samples.T, bias=True)
        centered = np.concatenate(class_samples) - samples.mean(axis=0)
        squared_distances = (centered @ np.linalg.inv(covariance) * centered).sum(
            axis=1
        )
        return (
            len(samples)
            * np.exp(-squared_distances / 2)
            / np.sqrt(np.linalg.det(covariance))
        )

    bad_density, good_density = map(weighted_density, class_samples)
    scored_df = score_quality(
        train_df, fit_discriminant(train_df.repartition(3), pooling=0, sphering=1e-9)
    )
    assert [row.score for row in scored_df.collect()] == pytest.approx(
        good_density / (good_density + bad_density), abs=1e-6
    )


def test_handles_edge_case_rows(frame):
    # With one example per class, the covariance matrices are invertible only because of shrinkage.
    train_df = frame(
        "quality int, text string",
        [(1, generate_text(90, 1)), (0, "BUY!! " * 90), (None, "unlabelled")],
    )
    model = fit_discriminant(with_statistics(train_df))
    texts = [
        generate_text(100, 2),
        generate_text(100, 2),
        "NOW!! " * 80,
        None,
        "",
        generate_text(150_000, 3),
    ]
    docs_df = with_conflicting_columns(
        frame(DOCS_SCHEMA, [(None, text) for text in texts]), "statistics", "score"
    )
    scored_df = score_quality(with_statistics(docs_df), model)
    assert scored_df.columns == [
        "doc_id",
        "text",
        "odd.name",
        "statistics",
        "score",
        "predicted",
    ]
    good, duplicate, bad, missing, empty, long = (
        row.score for row in scored_df.select("score").collect()
    )
    assert (
        good == duplicate > 0.5 > bad
        and missing == empty
        and 0 <= empty <= 1
        and 0 <= long <= 1
    )


def test_zero_variance_feature_does_not_affect_score(frame):
    rng = np.random.default_rng(0)
    num_varying_features = len(STATISTICS) - 1
    class_samples = [
        rng.normal(0, 2, (50, num_varying_features)),
        rng.normal(0.2, 1, (50, num_varying_features)),
    ]
    train_df = frame(
        EXAMPLES_SCHEMA,
        [
            (label, [-4.6, *row.tolist()])
            for label, samples in enumerate(class_samples)
            for row in samples
        ],
    )
    test_df = frame(
        EXAMPLES_SCHEMA,
        [
            (None, [first_feature] + [0.5] * num_varying_features)
            for first_feature in (-4.6, 0.0)
        ],
    )
    seen_score, unseen_score = (
        row.score
        for row in score_quality(test_df, fit_discriminant(train_df)).collect()
    )
    assert 0.5 < seen_score < 0.999 and unseen_score == pytest.approx(seen_score)


@pytest.mark.parametrize(("labels", "score"), [([], 0.5), ([0], 0.0), ([1, 1], 1.0)])
def test_score_is_constant_with_fewer_than_two_classes(frame, labels, score):
    model = fit_discriminant(
        frame(EXAMPLES_SCHEMA, [(label, [0.0] * len(STATISTICS)) for label in labels])
    )
    assert (
        score_quality(frame(EXAMPLES_SCHEMA, [(None, None)]), model).first().score
        == score
    )
    assert (
        collect_sorted_rows(
            score_quality(with_statistics(frame(DOCS_SCHEMA, [])), model)
        )
        == []
    )
