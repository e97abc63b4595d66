"""Queries that run each corpus operator with production settings on a full table in a corpus directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    floor,
    get,
    lit,
    octet_length,
    sha2,
    size,
    transform,
)

from tallyhouse.frames import checkpoint
from tallyhouse.llm.decontamination import find_leaks
from tallyhouse.llm.language import identify_languages, learn_profiles
from tallyhouse.llm.lexicon import learn_lexicon
from tallyhouse.llm.near_duplicates import find_near_duplicates
from tallyhouse.llm.packing import pack
from tallyhouse.llm.quality import fit_discriminant, score_quality, with_statistics
from tallyhouse.llm.repeats import remove_repeats
from tallyhouse.llm.search import all_finite, top_k
from tallyhouse.llm.tables import read_corpus_table
from tallyhouse.llm.tokens import read_tokenizer, tokenize_documents
from tallyhouse.llm.toxicity import BASIC_LEXICON, score_toxicity
from tallyhouse.llm.url_filter import ALLOW, BLOCK, Rule, apply_url_rules

TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT = 1
SEQUENCE_LENGTH = 4096

URL_RULES = (
    Rule(ALLOW, "org", "/"),
    Rule(BLOCK, "example.org", "/es/"),
    Rule(BLOCK, "example.org", "/en/1"),
    Rule(ALLOW, "com", "/fr/"),
    Rule(BLOCK, "com", "/de/"),
)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document, holding out a quarter of them from training."""
    docs = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id", "text", "lang", _is_held_out(folds=4, fold=2)
    )
    profiles = learn_profiles(docs.filter(~col("held_out")))
    return identify_languages(docs, profiles).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity using the basic lexicon plus one learned from two thirds of the labels."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = _is_held_out(folds=3, fold=1)
    learned_lexicon = learn_lexicon(
        docs, read_corpus_table(spark, data_dir, "labels").filter(~held_out)
    )
    return score_toxicity(docs, BASIC_LEXICON | learned_lexicon).select(
        "doc_id", held_out, "score", "predicted"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the URL filter verdict and the matching rule for each page."""
    pages = read_corpus_table(spark, data_dir, "pages")
    return apply_url_rules(pages, URL_RULES).select(
        "page_id", "host", "path", "rule", "verdict"
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicates, linking documents with at least 85% Jaccard similarity on five-word shingles."""
    groups = find_near_duplicates(
        read_corpus_table(spark, data_dir, "documents"), shingle_words=5, min_percent=85
    )
    return groups.select("doc_id", "n_shingles", "component_id", "kept")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each document's repeated spans of at least 200 bytes and compute a SHA-256 of the remaining bytes."""
    n_bytes = coalesce(octet_length("text"), lit(0)).cast("long")
    return remove_repeats(
        read_corpus_table(spark, data_dir, "documents").select("doc_id", "text"), 200
    ).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - octet_length("kept_bytes")).alias("n_removed"),
        size("removed_spans").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality using a discriminant model fitted on two thirds of the labels."""
    docs = read_corpus_table(spark, data_dir, "documents")
    features_df = checkpoint(with_statistics(docs).select("doc_id", "statistics"))
    held_out = _is_held_out(folds=3, fold=1)
    labels = (
        read_corpus_table(spark, data_dir, "labels")
        .filter(~held_out)
        .select("doc_id", "quality")
        .distinct()
    )
    model = fit_discriminant(features_df.join(labels, "doc_id"))
    return score_quality(features_df, model).select(
        "doc_id", held_out, "score", "predicted"
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag benchmark contamination per document, with the match count, the closest item and its edit distance."""
    docs, benchmark = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    closest_match = get("leaks", 0)
    return find_leaks(docs, benchmark).select(
        "doc_id",
        (size("leaks") > 0).alias("contaminated"),
        size("leaks").alias("n_items"),
        closest_match.item_id.alias("closest_item"),
        closest_match.edits.alias("edit_distance"),
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document piece's position in the packed training sequences, with a checksum of its token ids."""
    docs = read_corpus_table(spark, data_dir, "documents")
    pieces = tokenize_documents(
        docs,
        read_tokenizer(TOKENIZER_FILE, tokenizer_dir),
        END_OF_DOCUMENT,
        SEQUENCE_LENGTH,
    )
    return pack(
        pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"), SEQUENCE_LENGTH
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbours of every 50th vector, with components quantized in steps of 1/256."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings").filter(
        all_finite(col("embedding"))
    )
    quantized = transform(
        "embedding", lambda component: floor(256 * component.cast("double"))
    )
    vectors = embeddings.select("vec_id", quantized.alias("embedding"))
    return top_k(vectors.filter(col("vec_id") % 50 == 0), vectors, k=5)


def _is_held_out(folds: int, fold: int) -> Column:
    return (
        (crc32(col("doc_id").cast("string")) % folds).eqNullSafe(fold).alias("held_out")
    )
