"""Tests for toxicity scoring and lexicon learning. All insults and their obfuscated forms are synthetic."""

import numpy as np
import pytest

from tallyhouse.llm.lexicon import learn_lexicon
from tallyhouse.llm.queries import toxicity_scores
from tallyhouse.llm.toxicity import score_toxicity
from tests.comparison import collect_sorted_rows
from tests.llm.made_up import (
    DOCS_SCHEMA,
    generate_text,
    with_conflicting_columns,
    words,
)

LEXICON = {"fool": 1.0, "slime*": 0.5, "get lost": 2.0, "toss": 1.0}
LABELS_SCHEMA = "doc_id bigint, toxic int"

EXPECTED_MATCH_COUNTS = {
    "you fool": 1,
    "FOOL!! f00l, föol and foo1": 4,
    "fооl in Cyrillic, ｆｏｏｌ in full width, fo\u200bol with a hidden space": 3,
    "$lime, slimeball and to$$": 3,
    "get\n   lost": 1,
    "foolish tomfool, forget lost": 0,
    "a gooseberry fool": 0,
    "a gooseberry fool for a fool": 1,
    "call 7055": 0,
    "get": 0,
    "lost": 0,
}


def test_matches_obfuscated_terms_but_not_substrings_or_exceptions(frame):
    scored_df = score_toxicity(
        frame("text string", list(EXPECTED_MATCH_COUNTS)).coalesce(1),
        LEXICON,
        ["gooseberry fool"],
    )
    assert (
        dict(scored_df.select("text", "n_matches").collect()) == EXPECTED_MATCH_COUNTS
    )


def test_score_depends_on_match_weight_per_word(frame):
    texts = [
        "fool " + generate_text(49, 1),
        "slime slime " + generate_text(48, 1),
        "fool " + generate_text(149, 1),
    ]
    scored_rows = score_toxicity(
        frame("text string", texts), LEXICON, flagging_density=0.008
    ).collect()
    assert [row.score for row in scored_rows] == pytest.approx(
        [1 - 0.3**1.25, 1 - 0.3**1.25, 1 - 0.3**0.625]
    )
    assert [row.predicted for row in scored_rows] == [1, 1, 0]


def test_handles_edge_case_rows(frame):
    docs_df = frame(
        DOCS_SCHEMA,
        [
            (None, None),
            (1, ""),
            (2, "idiot"),
            (2, "idiot"),
            (3, generate_text(150_000, 1) + " idiot"),
        ],
    )
    scored_df = score_toxicity(with_conflicting_columns(docs_df, "score", "predicted"))
    assert scored_df.columns == [
        "doc_id",
        "text",
        "odd.name",
        "score",
        "predicted",
        "n_matches",
    ]
    predictions = collect_sorted_rows(
        scored_df.select("doc_id", "predicted", "n_matches")
    )
    assert predictions == [(None, 0, 0), (1, 0, 0), (2, 1, 1), (2, 1, 1), (3, 0, 1)]


def test_handles_empty_tables_and_empty_lexicon(frame):
    assert collect_sorted_rows(score_toxicity(frame(DOCS_SCHEMA, []))) == []
    assert learn_lexicon(frame(DOCS_SCHEMA, []), frame(LABELS_SCHEMA, [])) == {}
    assert score_toxicity(frame(DOCS_SCHEMA, [(1, "fool")]), {}, []).first().score == 0


def test_rejects_lexicon_too_large_to_broadcast(frame):
    docs_df = frame(DOCS_SCHEMA, [(1, "fool")])
    lexicon = {"fool": 1.0}
    assert (
        score_toxicity(docs_df, lexicon, ["fool proof"], max_lexicon_chars=14)
        .first()
        .n_matches
        == 1
    )
    with pytest.raises(ValueError, match="too many to broadcast"):
        score_toxicity(docs_df, lexicon, ["fool proof"], max_lexicon_chars=13)


def test_learns_words_and_stems_ignoring_duplicate_texts(frame):
    def generate_toxic_text(seed: int) -> str:
        tokens = words(200, seed)
        tokens[50], tokens[120] = "dunce", "wretch" + "bcdefhjkmnpqruvwxyz"[
            seed % 19
        ] * (1 + seed // 19)
        return " ".join(tokens)

    duplicate_text = "peculiar " + generate_toxic_text(0)
    texts = [
        *map(generate_toxic_text, range(30)),
        *[duplicate_text] * 30,
        *(generate_text(200, seed) for seed in range(100, 400)),
        None,
    ]
    labels = [(n, int(n < 60)) for n in range(len(texts))] + [
        (None, 1),
        (0, 1),
        (70, None),
    ]
    lexicon = learn_lexicon(
        with_conflicting_columns(frame(DOCS_SCHEMA, list(enumerate(texts))), "toxic"),
        frame(LABELS_SCHEMA, labels),
    )
    assert lexicon == {"dunce": 1.0, "wretch*": 1.0}


def test_classifies_held_out_documents(spark, data_dir, corpus):
    true_labels = dict(corpus.sql("SELECT doc_id, toxic FROM labels").fetchall())
    result = toxicity_scores(spark, data_dir).collect()
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.7) for row in result
    )
    held_out = [
        (true_labels[row.doc_id], row.predicted)
        for row in result
        if row.held_out and row.doc_id in true_labels
    ]
    assert np.mean([predicted for toxic, predicted in held_out if toxic]) >= 0.8
    assert np.mean([predicted for toxic, predicted in held_out if not toxic]) <= 0.02
