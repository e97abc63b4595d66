"""Toxicity scoring by lexicon term density, using Aho-Corasick matching on deobfuscated text."""

import math
import re
import unicodedata
from collections.abc import Mapping, Sequence
from functools import partial

import ahocorasick
import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame

from tallyhouse.llm.batches import apply_text_udf, with_struct_fields
from tallyhouse.llm.characters import SPACE, Characters

# Maps Cyrillic and Greek homoglyphs to Latin letters.
HOMOGLYPHS = dict(
    "аa вb сc ԁd еe һh нh іi јj кk мm оo рp ѕs тt уy хx ԝw αa βb εe ιi κk νv οo ρp τt υu χx ωw ıi".split()
    + "Ηh Μm Νn Υy Ζz".split()
)
# Maps leetspeak digits and symbols to letters. Since 1 can mean i or l, both normalize to i.
LEET_SUBSTITUTIONS = dict("0o 1i 3e 4a 5s 7t 8b 9g @a $s !i li".split())

# Common English insults and threats with their weights. A trailing * matches any suffix.
BASIC_LEXICON = {
    "asshole*": 1.0,
    "bastard*": 0.8,
    "bitch*": 1.0,
    "cretin*": 1.0,
    "dumbass*": 1.0,
    "fuck*": 1.0,
    "go to hell": 1.0,
    "idiot*": 1.0,
    "imbecile*": 1.0,
    "jerk": 0.5,
    "kill yourself": 3.0,
    "moron*": 1.0,
    "shut up": 0.5,
    "stupid": 0.7,
}
# Allowlist of harmless phrases in which lexicon matches are ignored.
BASIC_EXCEPTIONS = (
    "bastard file",
    "clown fish",
    "idiot proof*",
    "jerk chicken",
    "knee jerk",
    "pond scum",
    "soap scum",
    "trash can",
    "trash bag*",
)

TOXICITY_THRESHOLD = 0.7
# Added to every word count so that a single mild term does not flag a very short text.
_SMOOTHING_WORDS = 50
_EXCEPTION_MARKER = None


def score_toxicity(
    docs: DataFrame,
    lexicon: Mapping[str, float] = BASIC_LEXICON,
    exceptions: Sequence[str] = BASIC_EXCEPTIONS,
    flagging_density: float = 0.006,
    max_lexicon_chars: int = 4_000_000,
) -> DataFrame:
    """Add ``score`` (0 to 1), ``predicted`` (1 if score >= `TOXICITY_THRESHOLD`) and ``n_matches`` for the full ``text``.

    Terms match whole words or phrases, or prefixes if they end in ``*``, regardless of case, accents,
    homoglyphs, leetspeak or invisible characters. Only the highest-weighted term at each start offset
    counts, and matches starting inside an exception are ignored. The score increases with the weight per
    word and reaches `TOXICITY_THRESHOLD` at ``flagging_density``.

    The automaton is broadcast, so ValueError is raised if terms and exceptions together exceed ``max_lexicon_chars``.
    Each row is scored on its text alone, without a shuffle. Null or empty text scores 0. Existing
    columns are preserved unless an output column has the same name.
    """
    if any(not weight >= 0 for weight in lexicon.values()):
        raise ValueError("weights must not be negative")
    if sum(map(len, [*lexicon, *exceptions])) > max_lexicon_chars:
        raise ValueError(
            f"terms of more than {max_lexicon_chars} characters in all are too many to broadcast"
        )
    automaton = docs.sparkSession.sparkContext.broadcast(
        _build_automaton(lexicon, exceptions)
    )
    score_fn = partial(_score_texts, automaton, flagging_density)
    return with_struct_fields(
        docs, apply_text_udf("score double, predicted int, n_matches long", score_fn)
    )


def normalize_for_matching(texts: Sequence[str]) -> list[str]:
    """Normalize each text to deobfuscated words separated by single spaces."""
    _, deobfuscated = _deobfuscate([re.sub(r"[!$]+(?!\w)", "", text) for text in texts])
    joined = deobfuscated.joined()
    return [
        joined[start + 1 : stop - 1]
        for start, stop in zip(
            deobfuscated.bounds, deobfuscated.bounds[1:], strict=False
        )
    ]


def _build_automaton(
    lexicon: Mapping[str, float], exceptions: Sequence[str]
) -> ahocorasick.Automaton | None:
    terms = [*lexicon.items(), *((phrase, _EXCEPTION_MARKER) for phrase in exceptions)]
    automaton = ahocorasick.Automaton()
    for (term, weight), pattern in zip(
        terms, normalize_for_matching([term for term, _ in terms]), strict=True
    ):
        if pattern:
            automaton.add_word(
                pattern,
                (
                    *automaton.get(pattern, ()),
                    (len(pattern), term.endswith("*"), weight),
                ),
            )
    automaton.make_automaton()
    return automaton if len(automaton) else None


def _score_texts(
    automaton: Broadcast, flagging_density: float, texts: list[str]
) -> list[np.ndarray]:
    normalized, deobfuscated = _deobfuscate(texts)
    normalized_text = normalized.joined()
    weight_by_start, excluded_offsets = {}, set()
    for end, terms in (
        automaton.value.iter(deobfuscated.joined()) if automaton.value else ()
    ):
        for length, is_prefix, weight in terms:
            # Check word boundaries before leetspeak substitution, so the "!!" in "fool!!" counts as punctuation.
            start = end + 1 - length
            if normalized_text[start - 1].isalnum() or (
                normalized_text[end + 1].isalnum() and not is_prefix
            ):
                continue
            if weight is _EXCEPTION_MARKER:
                excluded_offsets.update(range(start, end + 1))
            elif any(map(str.isalpha, normalized_text[start : end + 1])):
                weight_by_start[start] = max(weight, weight_by_start.get(start, 0))
    starts = [start for start in weight_by_start if start not in excluded_offsets]
    text_indices = normalized.owners(np.array(starts, np.int64))
    word_counts = normalized.count(normalized.codes == SPACE) - 1
    density = np.bincount(
        text_indices, [weight_by_start[start] for start in starts], len(texts)
    ) / (word_counts + _SMOOTHING_WORDS)
    score = 1 - np.exp(density * math.log(1 - TOXICITY_THRESHOLD) / flagging_density)
    return [
        score,
        (score >= TOXICITY_THRESHOLD).astype(np.int32),
        np.bincount(text_indices, minlength=len(texts)),
    ]


def _deobfuscate(texts: Sequence[str]) -> tuple[Characters, Characters]:
    """Return the normalized lowercase texts before and after leetspeak substitution, with aligned offsets."""
    normalized = Characters.of(texts).folded(_normalize_character)
    substituted_codes = normalized.classify(
        lambda character: ord(LEET_SUBSTITUTIONS.get(character, character)), np.uint32
    )
    return normalized, normalized._replace(codes=substituted_codes)


def _normalize_character(character: str) -> str:
    if unicodedata.category(character) in ("Mn", "Me", "Cf"):
        return ""
    base, *marks = unicodedata.normalize("NFD", character)
    unaccented = base if all(map(unicodedata.combining, marks)) else character
    letter = HOMOGLYPHS.get(unaccented) or HOMOGLYPHS.get(
        unaccented.lower(), unaccented.lower()[0]
    )
    return (
        letter
        if unicodedata.category(letter)[0] in "LMN" or letter in LEET_SUBSTITUTIONS
        else " "
    )
