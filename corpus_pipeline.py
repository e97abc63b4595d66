"""Build packed training sequences from raw documents: ``python corpus_pipeline.py <corpus> <output>``.

Each stage takes the Spark session, the previous stage's output, and the corpus directory.
Every stage except the last preserves the columns of its input.
"""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32, length

from tallyhouse.llm.decontamination import drop_leaks, with_passages
from tallyhouse.llm.language import filter_known_languages, learn_profiles
from tallyhouse.llm.near_duplicates import find_near_duplicates, deduplicate_by_group
from tallyhouse.llm.packing import assemble_sequences, pack
from tallyhouse.llm.queries import END_OF_DOCUMENT, SEQUENCE_LENGTH, TOKENIZER_FILE
from tallyhouse.llm.repeats import drop_repeated_text
from tallyhouse.llm.tables import read_corpus_table
from tallyhouse.llm.tokens import read_tokenizer, tokenize_documents
from tallyhouse.llm.workspace import store_in
from tallyhouse.session import build_session
from tallyhouse.storage import new_folder


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents whose detected language is among the corpus's language labels.

    Null texts and texts without letters are dropped. Unlabelled documents are classified like any other.
    """
    return filter_known_languages(docs, learn_profiles(docs))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents that share 80% of their five-word shingles, keeping the first of each group.

    Rows with the same id are reduced to one. Texts without words and rows with a null id are never grouped.
    """
    return deduplicate_by_group(
        docs, find_near_duplicates(docs, shingle_words=5, min_percent=80)
    )


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicate substrings of 200 bytes or more and recompute ``n_chars``.

    Documents that become empty are dropped. Texts that were already null or empty pass through unchanged.
    """
    return drop_repeated_text(docs, min_length=200).withColumn(
        "n_chars", length("text").cast("long")
    )


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item, or a passage of one left after substring deduplication.

    Null and empty texts never match.
    """
    return drop_leaks(
        docs, with_passages(read_corpus_table(spark, sf_dir, "benchmark"))
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack documents, returning each chunk's token ids, checksum and position in a sequence.

    A null or empty text yields one chunk containing only the end-of-document token.
    """
    chunks_df = tokenize_documents(
        docs, read_tokenizer(TOKENIZER_FILE), END_OF_DOCUMENT, SEQUENCE_LENGTH
    )
    return pack(chunks_df.withColumn("ids_crc32", crc32("ids")), SEQUENCE_LENGTH)


STAGES = [
    ("language_id", filter_languages),
    ("near_dedup", drop_near_duplicates),
    ("suffix_array_dedup", cut_repeated_passages),
    ("decontamination", decontaminate),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the corpus. Each stage's output is written to the shared directory and read back."""
    work_dir = new_folder(spark, "corpus")
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = store_in(f"{work_dir}/{name}", stage(spark, docs, sf_dir))
    return docs


def main(arguments: Sequence[str] | None = None) -> None:
    """Run the stages on a corpus and write its training sequences, one per row."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "corpus", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="new folder for the sequences")
    args = parser.parse_args(arguments)
    assemble_sequences(
        run(build_session("corpus-pipeline"), args.corpus)
    ).write.parquet(args.output)


if __name__ == "__main__":
    main()
