"""Helpers for generating synthetic text and adding columns with conflicting names."""

import random

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

DOCS_SCHEMA = "doc_id bigint, text string"

SYLLABLES = {
    "north": "sk ol fj or dø ka ul vi ng st rå by ne tt".split(),
    "south": "ma ri po sa lu ce ña di to ve qui bo zo gli".split(),
    "east": "ка ло ми ру ше да не ст во жи пы тю зе гр".split(),
}


def words(num_words: int, seed: int, language: str = "north") -> list[str]:
    rng = random.Random(seed)
    return [
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(2, 4)))
        for _ in range(num_words)
    ]


def generate_text(num_words: int, seed: int, language: str = "north") -> str:
    return " ".join(words(num_words, seed, language))


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add the named columns, plus one with a dot in its name, all set to the literal ``extra``."""
    return df.select("*", *(lit("extra").alias(name) for name in (*names, "odd.name")))
