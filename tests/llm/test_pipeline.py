"""Tests for the corpus pipeline on a small synthetic corpus with one case per stage, and on an empty corpus."""

import pytest

import corpus_pipeline
from tallyhouse.llm.queries import TOKENIZER_FILE
from tallyhouse.llm.tables import SCHEMAS, read_corpus_table
from tallyhouse.llm.tokens import read_tokenizer
from tallyhouse.llm.workspace import store_in
from tests.comparison import collect_sorted_rows
from tests.llm.made_up import generate_text, with_conflicting_columns
from tests.llm.test_packing import expected_pieces

ITEM = generate_text(20, 1)
PASSAGE = f"({generate_text(60, 2)})"
TEXTS = {
    1: generate_text(200, 3),
    2: None,
    3: "",
    4: "12 345 !!",
    5: generate_text(200, 3) + " more",
    6: generate_text(100, 4) + "." + PASSAGE,
    7: PASSAGE + generate_text(100, 5),
    8: f"{generate_text(50, 6)} {ITEM} {generate_text(50, 7)}",
    9: generate_text(100_000, 8),
    None: generate_text(30, 9),
}


@pytest.fixture
def folder(frame, tmp_path):
    def write_corpus(documents: list[tuple], benchmark_text: str = ITEM) -> str:
        docs_df = with_conflicting_columns(
            frame(SCHEMAS["documents"], documents),
            "score",
            "kept",
            "kept_text",
            "leaks",
            "row",
        )
        docs_df.write.parquet(f"{tmp_path}/documents.parquet")
        frame(SCHEMAS["benchmark"], [(1, benchmark_text)]).write.parquet(
            f"{tmp_path}/benchmark.parquet"
        )
        return str(tmp_path)

    return write_corpus


def test_each_stage_removes_expected_content_and_preserves_schema(spark, folder):
    documents = [
        (doc_id, text, None if doc_id == 6 else "north", None, None)
        for doc_id, text in TEXTS.items()
    ]
    data_dir = folder([*documents, documents[0]])
    source_df = docs_df = read_corpus_table(spark, data_dir, "documents")
    ids_by_stage = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = store_in(data_dir, stage(spark, docs_df, data_dir))
        assert docs_df.dtypes == source_df.dtypes
        ids_by_stage[name] = [
            doc_id for (doc_id,) in collect_sorted_rows(docs_df.select("doc_id"))
        ]
    assert ids_by_stage == {
        "language_id": [None, 1, 1, 5, 6, 7, 8, 9],
        "near_dedup": [None, 1, 6, 7, 8, 9],
        "suffix_array_dedup": [None, 1, 6, 7, 8, 9],
        "decontamination": [None, 1, 6, 7, 9],
    }
    expected_docs = [
        (doc_id, TEXTS[doc_id].replace(PASSAGE, ""))
        for doc_id in ids_by_stage["decontamination"]
    ]
    assert collect_sorted_rows(docs_df.select("doc_id", "text", "n_chars")) == [
        (doc_id, text, len(text)) for doc_id, text in expected_docs
    ]
    packed_df = corpus_pipeline.pack_sequences(spark, docs_df, data_dir).select(
        "doc_id", "piece", "start", "length", "ids"
    )
    assert collect_sorted_rows(packed_df) == expected_pieces(
        expected_docs, read_tokenizer(TOKENIZER_FILE), 4096
    )


def test_drops_contaminated_document_after_dedup_removes_benchmark_prefix(
    spark, folder
):
    benchmark_text = generate_text(50, 10)
    texts = {
        1: f"{generate_text(40, 11)}: {benchmark_text}",
        2: f"{generate_text(40, 12)}; {benchmark_text[:220]}!",
    }
    data_dir = folder(
        [(doc_id, text, "north", None, None) for doc_id, text in texts.items()],
        benchmark_text,
    )
    deduplicated_df = corpus_pipeline.cut_repeated_passages(
        spark, read_corpus_table(spark, data_dir, "documents"), data_dir
    )
    assert collect_sorted_rows(deduplicated_df.select("doc_id", "text")) == [
        (1, f"{generate_text(40, 11)}:{benchmark_text[220:]}"),
        (2, f"{generate_text(40, 12)};!"),
    ]
    assert collect_sorted_rows(
        corpus_pipeline.decontaminate(spark, deduplicated_df, data_dir).select("doc_id")
    ) == [(2,)]


def test_cli_writes_assembled_sequences(spark, folder):
    data_dir = folder(
        [(doc_id, TEXTS[doc_id], "north", None, None) for doc_id in (1, 4)]
    )
    corpus_pipeline.main([data_dir, f"{data_dir}/sequences"])
    [(*_, length, ids)] = expected_pieces(
        [(1, TEXTS[1])], read_tokenizer(TOKENIZER_FILE), 4096
    )
    assert collect_sorted_rows(
        spark.read.parquet(f"{data_dir}/sequences").select("length", "ids")
    ) == [(length, ids)]


def test_empty_corpus_passes_through_all_stages(spark, folder):
    assert collect_sorted_rows(corpus_pipeline.run(spark, folder([]))) == []
