"""Tests for language identification: held-out accuracy, profile invariants and edge cases."""

import numpy as np
import pytest

from tallyhouse.llm.language import (
    identify_languages,
    filter_known_languages,
    learn_profiles,
    compute_text_profiles,
)
from tallyhouse.llm.queries import document_languages
from tests.comparison import collect_sorted_rows
from tests.llm.made_up import (
    DOCS_SCHEMA,
    SYLLABLES,
    generate_text,
    with_conflicting_columns,
)

EXAMPLES_SCHEMA = "lang string, text string"


@pytest.fixture(scope="module")
def profiles(frame):
    examples = [
        (language, generate_text(300, seed, language))
        for language in SYLLABLES
        for seed in range(3)
    ]
    return learn_profiles(
        frame(
            EXAMPLES_SCHEMA,
            [*examples, (None, "unlabelled"), ("north", None), ("silent", "123")],
        )
    )


def test_held_out_accuracy(spark, data_dir, corpus):
    true_labels = dict(corpus.sql("SELECT doc_id, lang FROM documents").fetchall())
    predictions = document_languages(spark, data_dir).collect()
    assert len(predictions) == len(true_labels) and all(
        0 <= row.score <= 1 for row in predictions
    )
    assert (
        np.mean(
            [
                row.lang_pred == true_labels[row.doc_id]
                for row in predictions
                if row.held_out
            ]
        )
        >= 0.98
    )


def test_profiles_depend_on_letter_order_but_not_case_non_letters_or_batch():
    baseline, noisy, reversed_profile, _ = compute_text_profiles(
        ["abc def", "ABC, 1 DEF!", "fed cba", "xyz"], 4096
    )
    assert np.array_equal(baseline, noisy) and np.array_equal(
        baseline, compute_text_profiles(["abc def"], 4096)[0]
    )
    assert abs(baseline @ reversed_profile) < 0.1 * (baseline @ baseline)


def test_edge_case_rows(frame, profiles):
    texts = [
        None,
        "",
        "12 ½ ™ \u0301",
        generate_text(5, 9, "east"),
        generate_text(5, 9, "east"),
        generate_text(150_000, 9, "south"),
    ]
    docs_df = with_conflicting_columns(
        frame(DOCS_SCHEMA, [(None, text) for text in texts]), "score", "lang"
    )
    result_df = identify_languages(docs_df, profiles)
    assert profiles.languages == ["east", "north", "south"]
    assert result_df.columns == [
        "doc_id",
        "text",
        "lang",
        "odd.name",
        "lang_pred",
        "score",
    ]
    rows = result_df.select("lang_pred", "score").collect()
    assert [row.lang_pred for row in rows] == [
        "und",
        "und",
        "und",
        "east",
        "east",
        "south",
    ]
    assert [row.score for row in rows[:3]] == [0, 0, 0] and rows[3] == rows[4]


def test_long_text_is_not_truncated(frame, profiles):
    text = generate_text(2_000, 1, "north") + " " + generate_text(120_000, 2, "south")
    assert (
        identify_languages(frame(DOCS_SCHEMA, [(1, text)]), profiles).first().lang_pred
        == "south"
    )


def test_breaks_ties_alphabetically(frame):
    identical_profiles = learn_profiles(
        frame(EXAMPLES_SCHEMA, [("b", "same words"), ("a", "same words")])
    )
    assert (
        identify_languages(frame(DOCS_SCHEMA, [(1, "same")]), identical_profiles)
        .first()
        .lang_pred
        == "a"
    )


def test_empty_inputs(frame, profiles):
    empty_profiles = learn_profiles(frame(EXAMPLES_SCHEMA, []))
    assert collect_sorted_rows(
        identify_languages(frame(DOCS_SCHEMA, [(1, "words")]), empty_profiles)
    ) == [(1, "words", "und", 0.0)]
    assert (
        collect_sorted_rows(identify_languages(frame(DOCS_SCHEMA, []), profiles)) == []
    )


def test_filters_out_unknown_scripts_and_texts_without_letters(frame, profiles):
    texts = [generate_text(20, 7), None, "1 2 3", "春眠不觉晓 处处闻啼鸟 夜来风雨声"]
    docs_df = with_conflicting_columns(
        frame(DOCS_SCHEMA, list(enumerate(texts))), "score", "row"
    )
    assert collect_sorted_rows(filter_known_languages(docs_df, profiles)) == [
        (0, texts[0], "extra", "extra", "extra")
    ]


def test_rejects_too_many_languages_before_collecting(frame):
    examples_df = frame(
        EXAMPLES_SCHEMA, [(language, "some words") for language in "abc"]
    )
    assert learn_profiles(examples_df, max_languages=3).languages == ["a", "b", "c"]
    with pytest.raises(ValueError, match="lang has 3 values"):
        learn_profiles(examples_df, max_languages=2)
