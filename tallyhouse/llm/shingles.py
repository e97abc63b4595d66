"""Word shingling and Jaccard similarity for near-duplicate detection."""

from typing import NamedTuple

import numpy as np
import xxhash

from tallyhouse.llm.arrays import mix64, rolling_hashes


class ShingleSimilarity(NamedTuple):
    """Near-duplicate criterion: Jaccard similarity of at least ``percent`` percent on shingles of ``words`` words.

    Words are split on ASCII whitespace, and only A to Z are lowercased. A text with fewer words
    forms a single shingle. A text with no words has no shingles and never matches.
    """

    words: int = 5
    percent: int = 80

    def shingles(self, text: bytes) -> set[tuple[bytes, ...]]:
        """Return the set of word shingles in the text."""
        words = text.lower().split()
        return set(
            zip(
                *(words[offset:] for offset in range(min(self.words, len(words)))),
                strict=False
            )
        )

    def hashes(self, text: bytes) -> np.ndarray:
        """Return the sorted, distinct 64-bit hashes of the text's shingles."""
        words = text.lower().split()
        word_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words)
        )
        hashes = np.sort(
            mix64(rolling_hashes(word_hashes, min(self.words, len(words))))
        )
        return np.delete(hashes, np.flatnonzero(hashes[1:] == hashes[:-1]))

    def is_near(self, left: set, right: set) -> bool:
        """Return whether two sets meet the Jaccard threshold, using exact integer arithmetic."""
        overlap = len(left & right)
        return overlap > 0 and 100 * overlap >= self.percent * (
            len(left) + len(right) - overlap
        )
