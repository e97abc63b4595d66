"""Tests for benchmark leak detection against a reference edit distance. Items and their corruptions are synthetic."""

import random

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.llm.decontamination import (
    Tolerance,
    drop_leaks,
    find_leaks,
    with_passages,
)
from tallyhouse.llm.edit_distance import substring_edit_distance
from tallyhouse.llm.queries import benchmark_leaks
from tests.comparison import collect_sorted_rows
from tests.llm.made_up import DOCS_SCHEMA, generate_text, with_conflicting_columns

ITEMS_SCHEMA = "item_id bigint, text string"


def reference_edit_distance(pattern: str, text: str) -> int:
    row = [0] * (len(text) + 1)
    for i, pattern_char in enumerate(pattern, 1):
        prev_row, row = row, [i]
        for j, text_char in enumerate(text):
            row.append(
                min(
                    prev_row[j] + (pattern_char != text_char),
                    prev_row[j + 1] + 1,
                    row[j] + 1,
                )
            )
    return min(row)


def corrupt_text(text: str, num_edits: int, rng: random.Random) -> str:
    for _ in range(num_edits):
        position, (num_deleted, insertion) = rng.randrange(len(text)), rng.choice(
            [(1, ""), (0, "x"), (1, "x")]
        )
        text = text[:position] + insertion + text[position + num_deleted :]
    return text


def collect_leaks(docs_df, benchmark_df, **kwargs) -> list[list[tuple]]:
    return [
        list(map(tuple, row.leaks))
        for row in find_leaks(docs_df, benchmark_df, **kwargs).select("leaks").collect()
    ]


@settings(deadline=None, database=None)
@given(st.text("abc", min_size=1, max_size=80), st.text("abc", max_size=100))
def test_bit_parallel_edit_distance_matches_reference(pattern, text):
    assert substring_edit_distance(pattern, text) == reference_edit_distance(
        pattern, text
    )


def test_detects_verbatim_leaks_with_few_extra_matches(spark, data_dir, corpus):
    verbatim_sql = "SELECT doc_id FROM documents d SEMI JOIN benchmark b ON contains(lower(d.text), lower(b.text))"
    expected_ids = {doc_id for (doc_id,) in corpus.sql(verbatim_sql).fetchall()}
    flagged_ids = {
        row.doc_id
        for row in benchmark_leaks(spark, data_dir).collect()
        if row.contaminated
    }
    assert (
        expected_ids
        and expected_ids <= flagged_ids
        and len(flagged_ids) <= 1.1 * len(expected_ids)
    )


def test_meets_recall_target_at_max_edits_and_ignores_truncated_items(frame):
    rng = random.Random(6)
    items = [generate_text(rng.randint(6, 90), seed) for seed in range(300)]
    corrupted = [corrupt_text(item, len(item) // 20, rng) for item in items]
    truncated = [item[: len(item) * 2 // 3] for item in items]
    texts = [
        f"{generate_text(n % 30, 1000 + n, 'south')}{text}{generate_text(n % 7, n, 'south')}"
        for n, text in enumerate(corrupted + truncated)
    ]
    leaks_per_doc = collect_leaks(
        frame("text string", texts), frame(ITEMS_SCHEMA, list(enumerate(items)))
    )
    assert (
        np.mean(
            [
                [item_id for _, item_id in leaks] == [n]
                for n, leaks in enumerate(leaks_per_doc[:300])
            ]
        )
        >= Tolerance().recall
    )
    assert not any(leaks_per_doc[300:])
    for n, leaks in enumerate(leaks_per_doc[:12]):
        assert leaks in ([], [(reference_edit_distance(items[n], texts[n]), n)])


def test_edge_case_rows_with_multi_block_benchmark(frame):
    first_item = generate_text(20, 1)
    second_item = generate_text(30, 2, "east")
    benchmark_df = frame(
        ITEMS_SCHEMA,
        [
            (1, first_item),
            (1, first_item),
            (2, first_item),
            (None, second_item),
            (3, None),
            (4, "ka"),
            (5, "?" * 50),
        ],
    )
    reformatted = first_item.upper().replace(" ", ",\n")
    long_text = f"{generate_text(200_000, 3)} {second_item} {first_item}"
    texts = [None, "", first_item[:70], first_item[70:], reformatted, long_text]
    docs_df = with_conflicting_columns(
        frame(DOCS_SCHEMA, [(None, text) for text in texts]).coalesce(1), "leaks", "row"
    )
    expected = [[], [], [], [], [(0, 1), (0, 2)], [(0, None), (0, 1), (0, 2)]]
    assert collect_leaks(docs_df, benchmark_df, block_chars=250) == expected
    assert collect_sorted_rows(
        drop_leaks(docs_df, benchmark_df)
    ) == collect_sorted_rows(docs_df.limit(4))


def test_long_item_is_matched_over_its_full_length(frame):
    item = generate_text(3000, 1)
    texts = [
        item,
        f"{generate_text(50, 2, 'south')} {item[:9000]}{item[9300:]}",
        item[:15_000],
    ]
    assert collect_leaks(
        frame("text string", texts), frame(ITEMS_SCHEMA, [(1, item)])
    ) == [[(0, 1)], [(300, 1)], []]


def test_passages_fully_cover_long_items(frame):
    items = [
        (1, "ab, cd ef!"),
        (2, "abcdef"),
        (3, "a-b"),
        (4, ""),
        (5, None),
        (None, "𠀀𠀁𠀂𠀃"),
    ]
    assert collect_sorted_rows(
        with_passages(
            with_conflicting_columns(frame(ITEMS_SCHEMA, items), "words"), length=3
        )
    ) == [
        *[(None, text) for text in ("𠀀𠀁𠀂", "𠀀𠀁𠀂𠀃", "𠀁𠀂𠀃")],
        *[(1, text) for text in (" ef", "ab ", "ab, cd ef!", "cd ")],
        *[(2, text) for text in ("abc", "abcdef", "def")],
        *items[2:5],
    ]


def test_passages_detect_partial_leaks(frame):
    item = generate_text(80, 1)
    excerpts = {
        1: item,
        2: item[:80],
        3: item[-80:],
        4: item[101:260],
        5: item[:60],
        6: item[200:260],
    }
    docs = [
        (
            doc_id,
            f"{generate_text(9, 2, 'south')} {excerpt} {generate_text(9, 3, 'south')}",
        )
        for doc_id, excerpt in excerpts.items()
    ]
    docs_df = frame(DOCS_SCHEMA, docs)
    benchmark_df = frame(ITEMS_SCHEMA, [(1, item)])
    assert collect_sorted_rows(drop_leaks(docs_df, benchmark_df)) == docs[1:]
    assert (
        collect_sorted_rows(drop_leaks(docs_df, with_passages(benchmark_df)))
        == docs[4:]
    )


def test_empty_inputs(frame):
    assert collect_sorted_rows(with_passages(frame(ITEMS_SCHEMA, []))) == []
    assert (
        collect_leaks(
            frame(DOCS_SCHEMA, []), frame(ITEMS_SCHEMA, [(1, generate_text(20, 1))])
        )
        == []
    )
    assert collect_leaks(
        frame(DOCS_SCHEMA, [(1, generate_text(20, 1))] * 2), frame(ITEMS_SCHEMA, [])
    ) == [[], []]
