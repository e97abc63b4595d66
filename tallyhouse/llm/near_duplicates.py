"""Near-duplicate document clustering with MinHash and an LSH forest.

All texts are sketched in one pass. Identical shingle sets are linked directly and deduplicated in the
forest. The forest generates candidate pairs, and only their texts are shuffled for verification on the
full shingle sets. Oversized regions, which the forest covers only partially, are then searched exactly.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    count,
    explode,
    min_by,
    struct,
    xxhash64,
)

from tallyhouse.frames import checkpoint
from tallyhouse.llm.batches import apply_text_udf, sanitize_utf8, with_struct_fields
from tallyhouse.llm.components import find_connected_components
from tallyhouse.llm.crowds import find_cross_component_pairs, build_prefix_index
from tallyhouse.llm.lsh_forest import Forest, find_candidate_pairs
from tallyhouse.llm.shingles import ShingleSimilarity
from tallyhouse.llm.workspace import Store, filter_by_ids, workspace
from tallyhouse.operators.joins import lookup

_SKETCH_SCHEMA = (
    "n_shingles long, fingerprint binary, regions array<long>, paths array<long>"
)
_BYTES_PER_REPRESENTATIVE = 64


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    min_percent: int = 80,
    miss_rate: float = 1e-6,
) -> DataFrame:
    """Return one row per ``doc_id`` with ``n_shingles``, ``component_id``, ``kept`` and ``n_rows``.

    Documents are linked if the Jaccard similarity of their shingle sets is at least ``min_percent``;
    see `ShingleSimilarity`. ``component_id`` is the smallest id in the connected component, and that
    document is kept. There are no false positives. A pair exactly at the threshold is missed with
    probability at most ``miss_rate``, and more similar pairs far less often, regardless of group size.

    A text that is null or has no words has no shingles and is never linked. The ``n_rows`` rows that share
    an id are treated as one document, with the links of all its texts and the largest shingle count.
    Rows with a null id are ignored. Other columns are not read.
    """
    if shingle_words < 1 or not 0 < min_percent <= 100 or not 0 < miss_rate < 1:
        raise ValueError(
            "need shingle_words >= 1, min_percent from 1 to 100 and miss_rate between 0 and 1"
        )
    similarity = ShingleSimilarity(shingle_words, min_percent)
    forest = Forest.for_threshold(min_percent / 100, miss_rate)
    docs = docs.select(col("doc_id").cast("long"), sanitize_utf8()).filter(
        col("doc_id").isNotNull()
    )
    with workspace(docs.sparkSession, "near-duplicates") as store:
        sketches = store(
            with_struct_fields(
                docs,
                apply_text_udf(
                    _SKETCH_SCHEMA, partial(_compute_sketches, similarity, forest)
                ),
            ).drop("text")
        )
        non_empty_sketches = sketches.filter(col("n_shingles") > 0)
        exact_edges = _link_exact_duplicates(non_empty_sketches, store)
        candidates = store(
            find_candidate_pairs(non_empty_sketches, forest, content="fingerprint")
        )
        components = _cluster_candidates(
            docs, candidates, exact_edges, similarity, store
        )
        component_id = coalesce("least", "doc_id")
        return checkpoint(
            sketches.groupBy("doc_id")
            .agg(F.max("n_shingles").alias("n_shingles"), count("*").alias("n_rows"))
            .join(components.toDF("doc_id", "least"), "doc_id", "left")
            .withColumns(
                {"component_id": component_id, "kept": component_id == col("doc_id")}
            )
            .select("doc_id", "n_shingles", "component_id", "kept", "n_rows")
        )


def deduplicate_by_group(docs: DataFrame, groups: DataFrame) -> DataFrame:
    """Return the rows, unchanged, of the documents that `find_near_duplicates` marks as kept.

    Rows that share an id are deduplicated to the one with the smallest hash. All rows with a null id are kept.
    """
    rows = docs.select("doc_id", struct("*").alias("row"))
    is_kept = col("kept")
    has_duplicate_id = col("n_rows") > 1
    deduplicated = filter_by_ids(
        rows, groups.filter(~is_kept | has_duplicate_id).select("doc_id"), "anti"
    ).select("row")
    duplicate_ids = groups.filter(is_kept & has_duplicate_id).select("doc_id")
    if not duplicate_ids.isEmpty():
        representative = min_by("row", xxhash64(col("row").cast("string"))).alias("row")
        deduplicated = deduplicated.union(
            filter_by_ids(rows, duplicate_ids, "semi")
            .groupBy("doc_id")
            .agg(representative)
            .select("row")
        )
    return deduplicated.select("row.*")


def _compute_sketches(
    similarity: ShingleSimilarity, forest: Forest, texts: list[str]
) -> list:
    hash_sets = [similarity.hashes(text.encode()) for text in texts]
    offsets = forest.trees * np.arange(len(hash_sets) + 1)
    labels = (
        pa.ListArray.from_arrays(offsets, values.ravel())
        for values in forest.labels(hash_sets)
    )
    return [
        list(map(len, hash_sets)),
        list(map(xxhash.xxh3_128_digest, hash_sets)),
        *labels,
    ]


def _link_exact_duplicates(sketches: DataFrame, store: Store) -> DataFrame:
    """Return an edge from each duplicate to the smallest ``doc_id`` with the same shingle set."""
    representatives = store(
        sketches.groupBy("fingerprint")
        .agg(F.min("doc_id").alias("partner"), F.max("doc_id").alias("last"))
        .filter(col("partner") < col("last"))
        .drop("last")
    )
    estimated_bytes = representatives.count() * _BYTES_PER_REPRESENTATIVE
    duplicates = lookup(
        sketches.select("doc_id", "fingerprint"),
        representatives,
        "fingerprint",
        table_bytes=estimated_bytes,
    )
    return store(
        duplicates.filter(col("doc_id") != col("partner")).select("doc_id", "partner")
    )


def _cluster_candidates(
    docs: DataFrame,
    candidates: DataFrame,
    known_edges: DataFrame,
    similarity: ShingleSimilarity,
    store: Store,
) -> DataFrame:
    texts = _get_candidate_texts(docs, candidates, store)
    edges = store(
        _confirmed(candidates.filter(col("partner") < col("doc_id")), texts, similarity)
    )
    components = find_connected_components(edges.union(known_edges))

    unresolved_texts = store(
        filter_by_ids(
            texts, candidates.filter(col("partner").isNull()).select("doc_id"), "semi"
        )
    )
    prefix_index = build_prefix_index(unresolved_texts, similarity, store)
    # Try one representative per class first, so that large groups merge before all their members are paired.
    for all_members in (False, True):
        pairs = store(
            find_cross_component_pairs(
                prefix_index, components, similarity, all_members
            )
        )
        if pairs.isEmpty():
            break
        # Force a sort-merge join: near-duplicates compress so well that Spark would broadcast even a large table.
        edges = store(_confirmed(pairs, unresolved_texts.hint("merge"), similarity))
        if not edges.isEmpty():
            components = find_connected_components(components.union(edges))
    return components


def _get_candidate_texts(
    docs: DataFrame, candidates: DataFrame, store: Store
) -> DataFrame:
    """Return the distinct texts of each document referenced in ``candidates``."""
    candidate_ids = store(
        candidates.select(explode(array("doc_id", "partner")).alias("doc_id"))
        .dropna()
        .distinct()
    )
    texts = store(filter_by_ids(docs, candidate_ids, "semi"))
    # Every id has at least one row, so equal counts mean no duplicates and the distinct() shuffle can be skipped.
    return store(texts.distinct()) if texts.count() > candidate_ids.count() else texts


def _confirmed(
    pairs: DataFrame, texts: DataFrame, similarity: ShingleSimilarity
) -> DataFrame:
    """Return the pairs that meet the similarity threshold on their full, unhashed shingle sets."""

    @arrow_udf("boolean")
    def is_near_duplicate(doc_texts: pa.Array, partner_texts: pa.Array) -> pa.Array:
        matches = []
        cached_text = None
        cached_shingles = set()
        for doc_text, partner_text in zip(doc_texts, partner_texts, strict=True):
            if (text := partner_text.as_py()) != cached_text:
                cached_text = text
                cached_shingles = similarity.shingles(text)
            matches.append(
                similarity.is_near(
                    similarity.shingles(doc_text.as_py()), cached_shingles
                )
            )
        return pa.array(matches, pa.bool_())

    # Both joins can reuse one shuffle exchange of the texts, as long as neither renames a column.
    encoded = texts.dropna().select(
        col("doc_id").alias("id"), col("text").cast("binary")
    )
    return (
        pairs.join(encoded.alias("own"), col("doc_id") == col("own.id"))
        .join(encoded.alias("other"), col("partner") == col("other.id"))
        .filter(is_near_duplicate("own.text", "other.text"))
        .select("doc_id", "partner")
    )
