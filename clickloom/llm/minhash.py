"""b-bit MinHash of word shingles (Li and König, "b-Bit Minwise Hashing", 2010)."""

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from clickloom.llm.words import Words, to_list_array, iter_chunks, mix64, segment_sums

SKETCH_SCHEMA = "n_shingles long, bands array<long>, signature array<long>"


@dataclass(frozen=True)
class MinHash:
    """Computes b-bit MinHash signatures and LSH band keys for texts.

    Each text is represented by its set of distinct shingles of ``shingle_words`` words, after
    splitting on ASCII whitespace and lowercasing A-Z. A shorter text yields one shingle, and a text
    with no words yields none. Two sets with Jaccard similarity s share no band with probability
    ``(1 - s ** band_rows) ** bands``: by default 1 in 130,000 at 0.8, and 1 in 250 million at 0.85.
    The signature stores the lowest ``bits`` bits of each MinHash value.
    """

    shingle_words: int = 5
    bands: int = 50
    band_rows: int = 7
    bits: int = 2
    seed: int = 0

    @property
    def size(self) -> int:
        """The number of MinHash values per text."""
        return self.bands * self.band_rows

    def sketch(self, text: Column) -> Column:
        """Return a struct of the text's distinct shingle count, band keys and packed signature."""

        @arrow_udf(SKETCH_SCHEMA)
        def sketch_texts(texts: pa.Array) -> pa.Array:
            return pa.concat_arrays(
                [self._sketch(chunk) for chunk in iter_chunks(texts)]
            )

        return sketch_texts(text)

    def estimate(self, signatures: np.ndarray, other: np.ndarray) -> np.ndarray:
        """Estimate the Jaccard similarity between each row of ``signatures`` and ``other``.

        The estimate is corrected for chance collisions in the low bits of different MinHash values.
        """
        planes = (signatures ^ other).reshape(
            len(signatures), self.bits, len(other) // self.bits
        )
        mismatches = np.bitwise_count(
            np.bitwise_or.reduce(planes, axis=1).view(np.uint64)
        )
        collision_prob = 2.0**-self.bits
        return (1 - mismatches.sum(axis=1) / self.size - collision_prob) / (
            1 - collision_prob
        )

    def standard_error(self, similarity: float) -> float:
        """Return the standard error of :meth:`estimate` at the given true similarity."""
        collision_prob = 2.0**-self.bits
        match_prob = collision_prob + (1 - collision_prob) * similarity
        return math.sqrt(match_prob * (1 - match_prob) / self.size) / (
            1 - collision_prob
        )

    def exact_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's exact shingle set as zero-based dictionary ids rather than hashes."""

        def encode(values: pa.Array | np.ndarray) -> np.ndarray:
            return (
                pa.array(values)
                .dictionary_encode()
                .indices.to_numpy()
                .astype(np.uint64)
            )

        words = Words.of(texts)
        tokens = encode(words.spellings()) + np.uint64(1)
        shingles, offsets = self._shingles(
            words, tokens, lambda a, b: encode(a << 32 | b)
        )
        return [
            np.unique(ids) for ids in np.split(shingles.astype(np.intp), offsets[1:-1])
        ]

    def _shingles(
        self, words: Words, tokens: np.ndarray, combine: Callable
    ) -> tuple[np.ndarray, np.ndarray]:
        """Reduce tokens to shingles with ``combine``; return the shingles and per-text offsets."""
        remaining = words.remaining()
        is_start = remaining >= self.shingle_words
        is_start[words.bounds[:-1][np.diff(words.bounds) > 0]] = True
        starts = np.flatnonzero(is_start)
        shingles = tokens[starts]
        remaining = remaining[starts]
        for step in range(1, self.shingle_words):
            next_tokens = tokens.take(starts + step, mode="clip") * (remaining > step)
            shingles = combine(shingles, next_tokens)
        return shingles, np.searchsorted(starts, words.bounds)

    def _sketch(self, texts: pa.Array) -> pa.Array:
        words = Words.of(texts)
        shingles, offsets = self._shingles(
            words, words.hashes(), lambda a, b: mix64(a) + b
        )
        min_hashes = self._minima(shingles, offsets)
        bands = min_hashes.reshape(len(texts), self.bands, self.band_rows).sum(axis=2)
        columns = [
            _count_distinct_shingles(shingles, offsets),
            _rows(bands),
            _rows(self._packed(min_hashes)),
        ]
        return pa.StructArray.from_arrays(columns, ["n_shingles", "bands", "signature"])

    def _minima(self, shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the minimum shingle hash per text and permutation, remixed to randomise all bits.

        Each permutation multiplies the odd 32-bit hashes by an odd 32-bit multiplier.
        """
        multipliers = mix64(
            np.arange(self.size, dtype=np.uint64) + np.uint64(self.seed * self.size + 1)
        )
        hashes = mix64(shingles).astype(np.uint32) | 1
        non_empty = offsets[:-1] < offsets[1:]
        starts = offsets[:-1][non_empty]
        permuted = np.empty_like(hashes)
        raw_minima = np.empty((self.size, len(starts)), np.uint32)
        for multiplier, row in zip(multipliers.astype(np.uint32) | 1, raw_minima):
            np.minimum.reduceat(
                np.multiply(hashes, multiplier, out=permuted), starts, out=row
            )
        min_hashes = np.zeros((len(non_empty), self.size), np.uint64)
        min_hashes[non_empty] = mix64(raw_minima.T + multipliers)
        return min_hashes

    def _packed(self, min_hashes: np.ndarray) -> np.ndarray:
        """Pack each retained bit into a plane of 64-bit words for comparison with XOR and OR."""
        planes = np.zeros(
            (len(min_hashes), self.bits, 64 * math.ceil(self.size / 64)), np.uint8
        )
        for bit in range(self.bits):
            planes[:, bit, : self.size] = (min_hashes >> bit) & 1
        packed = np.packbits(planes, axis=2).view(np.uint64)
        return packed.reshape(len(min_hashes), self.bits * packed.shape[2])


def _count_distinct_shingles(shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    sorted_shingles = shingles.copy()
    for start, stop in zip(offsets.tolist(), offsets[1:].tolist()):
        sorted_shingles[start:stop].sort()
    is_new = np.ones(len(sorted_shingles) + 1, np.int64)
    is_new[1:-1] = sorted_shingles[1:] != sorted_shingles[:-1]
    is_new[offsets] = 1
    return segment_sums(is_new[:-1], offsets)


def _rows(matrix: np.ndarray) -> pa.Array:
    return to_list_array(
        matrix.ravel().view(np.int64), np.arange(len(matrix) + 1) * matrix.shape[1]
    )
