"""Word shingles and their b-bit MinHash signatures (Li and König, 2010)."""

import math
from dataclasses import dataclass
from functools import cached_property

import numpy as np
from xxhash import xxh3_64_intdigest

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_BLOCK_SHINGLES = 512
_MARGIN_STDDEVS = 5
_MAX_FALSE_NEGATIVE_RATE = 1e-4


@dataclass(frozen=True)
class MinHasher:
    """Computes ``bands * band_rows`` MinHash values (a multiple of 64); signatures keep the low ``bits`` bits of each.

    With the defaults, a signature is 64 bytes. The probability that two texts share no LSH band is 4 in 100,000 at a
    Jaccard similarity of 0.85, and 2 in 100 million at 0.9.
    """

    shingle_words: int = 5
    bands: int = 32
    band_rows: int = 8
    bits: int = 2
    seed: int = 0

    def __post_init__(self):
        if (
            self.size % 64
            or min(self.size, self.shingle_words) < 1
            or not 1 <= self.bits <= 16
        ):
            raise ValueError(
                f"Needs a word per shingle, a multiple of 64 minima, and 1 to 16 bits: {self}"
            )

    @classmethod
    def for_similarity(cls, similarity: float) -> "MinHasher":
        """Create a hasher with the most rows per band (8, 6 or 4) giving a false negative rate below 1e-4, else 2."""
        valid_band_rows = (
            rows
            for rows in (8, 6, 4)
            if (1 - similarity**rows) ** cls.bands < _MAX_FALSE_NEGATIVE_RATE
        )
        return cls(band_rows=next(valid_band_rows, 2))

    @property
    def size(self) -> int:
        """The number of MinHash values."""
        return self.bands * self.band_rows

    def shingles(self, text: bytes) -> np.ndarray:
        """Return the sorted, distinct 64-bit hashes of the text's shingles, after ASCII lowercasing.

        Text shorter than ``shingle_words`` words yields a single shingle. Text with no words yields none.
        """
        word_hashes = np.fromiter(
            map(xxh3_64_intdigest, text.lower().split()), np.uint64
        )
        if not len(word_hashes):
            return word_hashes.view(np.int64)
        width = min(self.shingle_words, len(word_hashes))
        hashes = np.sort(
            _combine_hashes(
                [
                    word_hashes[start : len(word_hashes) - width + 1 + start]
                    for start in range(width)
                ]
            )
        )
        return hashes[np.concatenate([[True], hashes[1:] != hashes[:-1]])]

    def minima(self, shingles: np.ndarray) -> np.ndarray:
        """Return the minimum of each hash function over the shingles, rehashed to randomize the low bits."""
        values = shingles.astype(np.uint32) | 1
        min_hashes = np.full(self.size, 2**32 - 1, np.uint32)
        for start in range(0, len(values), _BLOCK_SHINGLES):
            block = values[start : start + _BLOCK_SHINGLES, None] * self._multipliers
            np.minimum(min_hashes, block.min(axis=0), out=min_hashes)
        return (min_hashes * _HASH_MULTIPLIER) >> 32

    def band_keys(self, min_hashes: np.ndarray) -> np.ndarray:
        """Return one 64-bit key per LSH band for each row of MinHash values."""
        banded = min_hashes.reshape(-1, self.bands, self.band_rows)
        band_indices = np.broadcast_to(
            np.arange(self.bands, dtype=np.uint64), banded.shape[:2]
        )
        return _combine_hashes([band_indices, *np.moveaxis(banded, 2, 0)])

    def pack(self, min_hashes: np.ndarray) -> np.ndarray:
        """Pack each row of MinHash values into signature bytes by bit plane, least significant first."""
        bit_planes = [
            np.packbits((min_hashes >> bit & 1).astype(np.uint8), axis=1)
            for bit in range(self.bits)
        ]
        return np.hstack(bit_planes)

    def estimate(self, signature: np.ndarray, others: np.ndarray) -> np.ndarray:
        """Estimate the Jaccard similarity of ``signature`` to each of ``others``, correcting for random collisions."""
        differences = (
            (others ^ signature)
            .view(np.uint64)
            .reshape(len(others), self.bits, self.size // 64)
        )
        match_rate = (
            1
            - np.bitwise_count(np.bitwise_or.reduce(differences, axis=1)).sum(axis=1)
            / self.size
        )
        return (match_rate - self._by_chance) / (1 - self._by_chance)

    def lowest_estimate(self, similarity: float) -> float:
        """Return a high-probability lower bound on the estimate for pairs with the given true similarity."""
        match_rate = self._by_chance + (1 - self._by_chance) * similarity
        stddev = math.sqrt(match_rate * (1 - match_rate) / self.size) / (
            1 - self._by_chance
        )
        return similarity - _MARGIN_STDDEVS * stddev

    @property
    def _by_chance(self) -> float:
        return 2.0**-self.bits

    @cached_property
    def _multipliers(self) -> np.ndarray:
        return (
            np.random.default_rng(self.seed).integers(
                2**32, size=self.size, dtype=np.uint32
            )
            | 1
        )


def _combine_hashes(parts: list[np.ndarray]) -> np.ndarray:
    """Combine hash arrays of the same shape element-wise. The result depends on their order."""
    combined = parts[0]
    for part in parts[1:]:
        combined = (combined ^ (combined >> 29)) * _HASH_MULTIPLIER + part
    return combined.view(np.int64)
