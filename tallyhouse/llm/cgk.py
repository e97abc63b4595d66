"""Locality-sensitive hashing (LSH) for edit distance.

The CGK embedding is a random walk over a string: each step emits the current symbol, and a random bit
indexed by the step and the symbol decides whether to advance. An edit misaligns the walks of two
strings, but they soon realign, so a small edit distance maps to a small Hamming distance
(Chakraborty, Goldenberg and Koucký, 2016). Sampling coordinates of the embedding then produces
keys that similar strings are likely to share (Zhang and Zhang, "EmbedJoin", 2017).
"""

from typing import NamedTuple

import numpy as np

from tallyhouse.llm.arrays import GOLDEN_GAMMA, mix64

SAMPLES_PER_WALK = 8
# Each LSH key packs eight sampled one-byte symbols.
_KEY_SYMBOLS = 8
_ALPHABET_SIZE = 251
# A walk averages two steps per symbol. Using slightly fewer means it rarely overruns its window.
_STEPS_PER_SYMBOL = 1.8


class Walks(NamedTuple):
    """Independent CGK random walks, defined by the random bits ``coins[step, walk, symbol]``."""

    coins: np.ndarray

    @classmethod
    def draw(cls, count: int, max_window: int, seed: int = 0) -> "Walks":
        """Generate ``count`` random walks for windows of up to ``max_window`` symbols."""
        return cls(
            np.random.default_rng(seed).integers(
                0, 2, (_num_walk_steps(max_window), count, _ALPHABET_SIZE), np.uint8
            )
        )

    @property
    def count(self) -> int:
        """The number of walks."""
        return self.coins.shape[1]

    def embed(
        self, symbols: np.ndarray, starts: np.ndarray, window_size: int
    ) -> np.ndarray:
        """Embed windows as ``[step, walk, start]``. A shorter window's embedding is a prefix of a longer one's."""
        positions = np.tile(starts, (self.count, 1))
        walk_offsets = np.arange(self.count)[:, None] * _ALPHABET_SIZE
        embeddings = np.empty(
            (_num_walk_steps(window_size), *positions.shape), np.uint8
        )
        for step_symbols, step_bits in zip(embeddings, self.coins, strict=False):
            symbols.take(positions, out=step_symbols, mode="clip")
            positions += step_bits.take(walk_offsets + step_symbols)
        return embeddings

    def keys(
        self,
        embeddings: np.ndarray,
        window_size: int,
        selection: np.ndarray | slice = slice(None),
    ) -> np.ndarray:
        """Compute LSH keys ``[walk, sample, start]`` for the selected starts, sampling across the whole window."""
        shape = self.count, SAMPLES_PER_WALK
        coords = np.random.default_rng(window_size).integers(
            0, _num_walk_steps(window_size), (*shape, _KEY_SYMBOLS)
        )
        sampled = embeddings[coords, np.arange(self.count)[:, None, None]][
            ..., selection
        ]
        packed = np.ascontiguousarray(sampled.swapaxes(2, 3)).view("<u8")[..., 0]
        table_salts = mix64(
            (window_size << 32) + np.arange(shape[0] * shape[1])
        ).reshape(*shape, 1)
        return (packed ^ table_salts) * GOLDEN_GAMMA


def to_symbols(code_points: np.ndarray) -> np.ndarray:
    """Map code points to symbols in the embedding alphabet."""
    return (code_points % _ALPHABET_SIZE).astype(np.uint8)


def _num_walk_steps(window_size: int) -> int:
    return int(window_size * _STEPS_PER_SYMBOL)
