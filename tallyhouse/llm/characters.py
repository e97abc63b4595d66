"""Represent a batch of texts as a single code point array for vectorized processing."""

import unicodedata
from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np

from tallyhouse.llm.arrays import lengths_to_offsets

SPACE = ord(" ")


class Characters(NamedTuple):
    """Concatenated texts, each padded with a space on both sides. Text ``i`` is ``codes[bounds[i]:bounds[i + 1]]``."""

    codes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: Sequence[str], form: str = "NFKC") -> "Characters":
        """Build an instance from texts, applying the given Unicode normalization form."""
        padded = [f" {unicodedata.normalize(form, text)} " for text in texts]
        codes = np.frombuffer("".join(padded).encode("utf-32-le"), "<u4")
        return cls(codes, lengths_to_offsets([len(text) for text in padded]))

    def classify(self, classifier: Callable[[str], int], dtype: type) -> np.ndarray:
        """Map each character to an integer, calling ``classifier`` once per distinct character."""
        counts = np.bincount(self.codes)
        lookup = np.zeros(len(counts), dtype)
        distinct_codes = np.flatnonzero(counts)
        lookup[distinct_codes] = [classifier(chr(code)) for code in distinct_codes]
        return lookup.take(self.codes)

    def folded(self, fold: Callable[[str], str]) -> "Characters":
        """Apply ``fold`` to each character, drop those it maps to an empty string, and collapse repeated spaces."""
        codes = self.classify(lambda char: ord(fold(char) or "\0"), np.uint32)
        codes, bounds = self._replace(codes=codes)._without(codes == 0)
        is_space = codes == SPACE
        is_repeated_space = is_space & np.roll(is_space, 1)
        is_repeated_space[bounds[:-1]] = False
        return self._replace(codes=codes, bounds=bounds)._without(is_repeated_space)

    def owners(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each position."""
        return np.searchsorted(self.bounds, positions, "right") - 1

    def count(self, mask: np.ndarray) -> np.ndarray:
        """Count the characters selected by ``mask`` in each text."""
        return np.diff(np.searchsorted(np.flatnonzero(mask), self.bounds))

    def joined(self) -> str:
        """Decode all texts into one string, preserving character offsets."""
        return self.codes.astype("<u4", copy=False).tobytes().decode("utf-32-le")

    def _without(self, drop_mask: np.ndarray) -> "Characters":
        indices = np.flatnonzero(drop_mask)
        if not len(indices):
            return self
        return self._replace(
            codes=self.codes[~drop_mask],
            bounds=self.bounds - np.searchsorted(indices, self.bounds),
        )
