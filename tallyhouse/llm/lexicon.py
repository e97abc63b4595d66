"""Learn the terms and weights of a toxicity lexicon from labelled texts."""

import math
from collections import Counter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    bit_count,
    bit_or,
    broadcast,
    call_function,
    col,
    concat,
    count,
    desc,
    explode,
    inline,
    least,
    left,
    lit,
    sequence,
    size,
    split,
    substring,
    when,
    xxhash64,
)

from tallyhouse.llm.batches import apply_text_udf, with_struct_fields
from tallyhouse.llm.toxicity import normalize_for_matching
from tallyhouse.llm.workspace import workspace

_MIN_TERM_LENGTH = 3
_MAX_TERM_LENGTH = 32
_MAX_STEM_LENGTH = 16
_MIN_STEM_SUFFIXES = 3
# Lift is a term's toxic-to-clean frequency ratio. Weights rise from 0 at _MIN_LIFT to a cap of 1 at _FULL_WEIGHT_LIFT.
_MIN_LIFT = 5
_FULL_WEIGHT_LIFT = 20


def learn_lexicon(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 30_000,
    max_terms: int = 100_000,
) -> dict[str, float]:
    """Return weights for the words and stems that are far more frequent where the ``toxic`` label is 1 than 0.

    At most ``max_examples`` labelled documents are sampled by a hash of ``doc_id``, so that their labels
    can be broadcast and no text is shuffled. Terms have 3 to 32 letters and are limited to the ``max_terms``
    with the highest toxic counts. In toxic text a word counts once per distinct pair of adjacent words;
    otherwise duplicates of one toxic document would make all its rare words look toxic. Rows with a null
    label, id or text are ignored. The lexicon is empty unless both classes are present.
    """
    valid_labels = (
        labels.filter(col("toxic").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
    )
    sampled_labels = valid_labels.orderBy(xxhash64("doc_id")).limit(max_examples)
    train_df = docs.select("doc_id", "text").join(broadcast(sampled_labels), "doc_id")
    with workspace(docs.sparkSession, "lexicon") as store:
        word_counts = store(_count_words(train_df))
        toxic_total, clean_total = word_counts.agg(
            F.sum("toxic"), F.sum("clean")
        ).first()
        if not toxic_total or not clean_total:
            return {}
        imbalance_ratio = clean_total / toxic_total
        word_counts = word_counts.filter(
            F.length("term").between(_MIN_TERM_LENGTH, _MAX_TERM_LENGTH)
        )
        term_counts = word_counts.union(_count_stems(word_counts)).filter(
            _lift_lower_bound(col("toxic"), col("clean"), imbalance_ratio) > _MIN_LIFT
        )
        return _compute_term_weights(
            term_counts.orderBy(desc("toxic"), "term").limit(max_terms).collect(),
            imbalance_ratio,
        )


def _lift_lower_bound(toxic_count, clean_count, imbalance_ratio: float):
    """Return a lower bound on a term's lift, subtracting two standard errors from its toxic count."""
    return (toxic_count - 2 * toxic_count**0.5) * imbalance_ratio / (clean_count + 1)


def _compute_term_weights(
    term_counts: list[tuple[str, int, int]], imbalance_ratio: float
) -> dict[str, float]:
    """Compute weights longest term first, excluding from each stem the occurrences that weighted terms already cover."""
    weights = {}
    toxic_covered = Counter()
    clean_covered = Counter()
    for term, toxic_count, clean_count in sorted(
        term_counts, key=lambda row: (-len(row[0].rstrip("*")), row[0])
    ):
        toxic_count = toxic_count - toxic_covered[term]
        clean_count = clean_count - clean_covered[term]
        if (
            lift := _lift_lower_bound(toxic_count, clean_count, imbalance_ratio)
        ) > _MIN_LIFT:
            weights[term] = min(
                math.log(lift / _MIN_LIFT, _FULL_WEIGHT_LIFT / _MIN_LIFT), 1.0
            )
            for stem in (
                f"{term[:length]}*" for length in range(_MIN_TERM_LENGTH, len(term) + 1)
            ):
                toxic_covered[stem] += toxic_count
                clean_covered[stem] += clean_count
    return weights


def _count_words(train_df: DataFrame) -> DataFrame:
    normalized = with_struct_fields(
        train_df,
        apply_text_udf("words string", lambda texts: [normalize_for_matching(texts)]),
    )
    padded = normalized.select(
        "toxic", split(concat(lit(" "), "words", lit(" ")), " ").alias("words")
    )
    trigrams = arrays_zip(
        *(F.slice("words", start, size("words") - 2) for start in (1, 2, 3))
    )
    context = when(col("toxic") == 1, F.hash("before", "after")).alias("context")
    return (
        padded.select("toxic", inline(trigrams).alias("before", "term", "after"))
        .groupBy("term", context)
        .count()
        .groupBy("term")
        .agg(
            count("context").alias("toxic"),
            F.sum(when(col("context").isNull(), col("count")).otherwise(0)).alias(
                "clean"
            ),
        )
    )


def _count_stems(word_counts: DataFrame) -> DataFrame:
    """Aggregate counts for the word prefixes that have several distinct continuations in toxic text."""
    lengths = sequence(
        lit(_MIN_TERM_LENGTH), least(F.length("term"), lit(_MAX_STEM_LENGTH))
    )
    stem = concat(left("term", col("length")), lit("*")).alias("term")
    # Letters are hashed into a 63-bit mask, so collisions can only undercount the distinct suffixes.
    next_letter = F.ascii(substring("term", col("length") + 1, 1))
    suffix_bit = call_function("shiftleft", lit(1).cast("long"), next_letter % 63)
    return (
        word_counts.withColumn("length", explode(lengths))
        .groupBy(stem)
        .agg(
            F.sum("toxic").alias("toxic"),
            F.sum("clean").alias("clean"),
            bit_or(when(col("toxic") > 0, suffix_bit)).alias("endings"),
        )
        .filter(bit_count("endings") >= _MIN_STEM_SUFFIXES)
        .drop("endings")
    )
