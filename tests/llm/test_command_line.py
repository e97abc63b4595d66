"""End-to-end CLI tests for every corpus job. All texts, chat turns and URLs are synthetic."""

import os
import uuid

import pytest
from pyspark.errors import AnalysisException

from tallyhouse.llm.cli import main
from tallyhouse.llm.queries import TOKENIZER_FILE
from tallyhouse.llm.tables import SCHEMAS
from tests.comparison import collect_sorted_rows
from tests.llm.made_up import DOCS_SCHEMA, generate_text


@pytest.fixture
def table(frame, tmp_path):
    def write_table(schema: str, rows: list) -> str:
        path = f"{tmp_path}/{uuid.uuid4().hex}"
        frame(schema, rows).coalesce(1).write.parquet(path)
        return path

    return write_table


@pytest.fixture
def run(spark, tmp_path):
    def run_job(*args: str):
        main([*args, f"{tmp_path}/output"])
        return spark.read.parquet(f"{tmp_path}/output")

    return run_job


def test_languages(run, table):
    examples_path = table(
        "lang string, text string",
        [
            (language, generate_text(200, 1, language))
            for language in ("north", "south")
        ],
    )
    assert (
        run(
            "languages",
            table(DOCS_SCHEMA, [(1, generate_text(20, 2, "south"))]),
            examples_path,
        )
        .first()
        .lang_pred
        == "south"
    )


def test_score_toxicity(run, table):
    scored_df = run(
        "score-toxicity",
        table(DOCS_SCHEMA, [(1, "you 1d10t"), (2, "good day")]),
        table(SCHEMAS["labels"], []),
    )
    assert collect_sorted_rows(scored_df.select("doc_id", "predicted")) == [
        (1, 1),
        (2, 0),
    ]


def test_score_quality(run, table):
    docs = [
        (n, generate_text(60 + n, n) if n % 2 else f"### {n} $$$ " * (5 + n))
        for n in range(24)
    ]
    labels = [(n, n % 2, None) for n in range(20)]
    scored_df = run(
        "score-quality", table(DOCS_SCHEMA, docs), table(SCHEMAS["labels"], labels)
    )
    assert collect_sorted_rows(scored_df.select("doc_id", "predicted")) == [
        (n, n % 2) for n in range(24)
    ]


def test_filter_urls(run, table, tmp_path):
    (tmp_path / "rules.txt").write_text("block shop.test\n\nallow shop.test /open/\n")
    pages_path = table(
        "url string",
        ["http://shop.test/closed", "http://shop.test/open/1", "http://wine.test/"],
    )
    allowed_df = run("filter-urls", pages_path, f"{tmp_path}/rules.txt")
    assert collect_sorted_rows(allowed_df.select("url")) == [
        ("http://shop.test/open/1",),
        ("http://wine.test/",),
    ]


def test_drop_near_duplicates(run, table):
    docs = [
        (1, generate_text(60, 1)),
        (2, generate_text(100, 1)),
        (3, generate_text(60, 2)),
    ]
    assert collect_sorted_rows(
        run("drop-near-duplicates", "--min-percent", "50", table(DOCS_SCHEMA, docs))
    ) == [docs[0], docs[2]]


def test_cut_repeats(run, table):
    docs_path = table(
        DOCS_SCHEMA, [(1, "a<all rights reserved>b"), (2, "c<all rights reserved>d")]
    )
    assert collect_sorted_rows(run("cut-repeats", "--min-length", "20", docs_path)) == [
        (1, "ab"),
        (2, "cd"),
    ]


def test_decontaminate(run, table):
    docs = [(1, generate_text(20, 1)), (2, generate_text(20, 2))]
    benchmark_path = table(SCHEMAS["benchmark"], [(1, generate_text(40, 1))])
    assert (
        collect_sorted_rows(
            run("decontaminate", table(DOCS_SCHEMA, docs), benchmark_path)
        )
        == docs[1:]
    )


def test_pack(run, table):
    docs_path = table(DOCS_SCHEMA, [(1, "one two"), (2, None), (3, "one two three")])
    sequences = run(
        "pack",
        "--length",
        "4",
        docs_path,
        f"{os.environ['TOKENIZER_DIR']}/{TOKENIZER_FILE}",
        "1",
    ).collect()
    assert sorted([piece.doc_id for piece in row.pieces] for row in sequences) == [
        [1, 2],
        [3],
    ]


def test_format_chats(run, table):
    turns_path = table(
        SCHEMAS["conversations"],
        [(1, 0, "user", "Red?"), (1, 1, "assistant", "White.")],
    )
    assert (
        run("format-chats", turns_path).first().text
        == "<s>[INST]Red?[/INST][ANSWER]White.</s>"
    )


def test_nearest_finds_neighbours_and_does_not_overwrite_output(run, table):
    vectors_path = table(
        "vec_id bigint, embedding array<bigint>",
        [(1, [1, 0]), (2, [2, 1]), (3, [0, 3])],
    )
    neighbours_df = run("nearest", "--count", "1", vectors_path, vectors_path)
    with pytest.raises(AnalysisException, match="already exists"):
        run("nearest", vectors_path, vectors_path)
    assert collect_sorted_rows(neighbours_df) == [
        (1, 1, 2, 2),
        (2, 1, 3, 3),
        (3, 1, 2, 3),
    ]
