"""Word shingle sets, their bitmap signatures, and pairwise set comparison within a tile."""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator, Sequence
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa

from civicpanel.llm.batches import hash_words, sorted_distinct

_MULTIPLIER = np.int64(0x2545F4914F6CDD1D)
_OVERLAP_PER_MARGIN = 16


class JaccardSimilarity:
    """Match sets of ``width``-word shingles whose Jaccard similarity is at least ``threshold``.

    Each set is a sorted array of 64-bit hashes. The threshold is stored as a fraction, so comparisons are exact.
    """

    def __init__(self, width: int = 5, threshold: float = 0.75):
        if width < 1 or not 0 < threshold <= 1:
            raise ValueError("width must be positive and threshold above 0, at most 1")
        self._width = width
        self._over, self._under = (
            Fraction(threshold).limit_denominator(1_000_000).as_integer_ratio()
        )
        self._band_starts = [1]
        while (start := self._band_starts[-1]) < 1 << 32:
            self._band_starts.append(
                max(start * self._under // self._over, start * 9 // 8) + 1
            )

    def sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's shingle set. Texts under ``width`` words give one shingle, or none if they have no words."""
        hashes, offsets = hash_words(texts)
        return [
            self._set(hashes[start:end]) for start, end in pairwise(offsets.tolist())
        ]

    def _set(self, word_hashes: np.ndarray) -> np.ndarray:
        count = max(len(word_hashes) - self._width + 1, 1)
        shingles = word_hashes[:count]
        for offset in range(1, min(self._width, len(word_hashes))):
            shingles = shingles * _MULTIPLIER + word_hashes[offset : offset + count]
        return sorted_distinct(shingles ^ (shingles >> 32 & 0xFFFFFFFF))

    def reached(self, overlap, total_size):
        """Check whether sets with this overlap and sum of sizes meet the threshold. Accepts scalars or arrays."""
        return self._under * overlap >= self._over * (total_size - overlap)

    def band(self, size: int) -> int:
        """Return the band for a set size. Similar sets fall in the same or adjacent bands."""
        return bisect_right(self._band_starts, size)

    def prefix(self, size: int) -> tuple[int, int]:
        """Return a set's prefix-filter length and its minimum overlap with the prefix of any similar set.

        A prefix is a set's first shingles under any fixed global ordering. Its length exceeds the number of
        shingles a similar set can lack, by a margin that grows with size, so the first common shingles
        appear in both prefixes.
        """
        min_overlap = -(-size * self._over // self._under)
        return size - min_overlap + self._margin(size), self._margin(min_overlap)

    def _margin(self, size: int) -> int:
        return 1 + size * self._over // (self._under * _OVERLAP_PER_MARGIN)

    def candidates(
        self, sizes: Sequence[int], signatures: Sequence[bytes]
    ) -> Iterator[tuple[int, np.ndarray]]:
        """For each set, yield the earlier sets that pass the bitmap filter, by ascending Hamming distance.

        Each bit that differs between two signatures implies a shingle in only one of the sets, so the
        overlap is at most ``(total_size - hamming_distance) // 2``.
        """
        n_uint64 = min(map(len, signatures)) // 8
        bitmaps = np.array(
            [
                np.bitwise_xor.reduce(np.frombuffer(s, np.uint64).reshape(-1, n_uint64))
                for s in signatures
            ]
        )
        sizes = np.array(sizes, np.int64)
        for i in range(1, len(sizes)):
            total_size = sizes[:i] + sizes[i]
            hamming_distance = np.bitwise_count(bitmaps[:i] ^ bitmaps[i]).sum(
                axis=1, dtype=np.int64
            )
            max_overlap = np.minimum(
                (total_size - hamming_distance) // 2, np.minimum(sizes[:i], sizes[i])
            )
            candidates = np.flatnonzero(self.reached(max_overlap, total_size))
            if len(candidates):
                yield i, candidates[np.argsort(hamming_distance[candidates])]

    def all_links(
        self, signatures: Sequence[bytes], packed_sets: Sequence[bytes]
    ) -> Iterator[tuple[int, int, float]]:
        """Yield the indices and Jaccard similarity of every pair of similar sets."""
        sets = [np.frombuffer(packed, np.int64) for packed in packed_sets]
        for i, candidates in self.candidates(list(map(len, sets)), signatures):
            for j in candidates.tolist():
                overlap = intersection_size(sets[i], sets[j])
                total_size = len(sets[i]) + len(sets[j])
                if self.reached(overlap, total_size):
                    yield i, j, overlap / (total_size - overlap)

    def spanning_links(
        self, signatures: Sequence[bytes], packed_sets: Sequence[bytes]
    ) -> Iterator[tuple[int, int]]:
        """Link each non-root set to the lowest index in its connected component, without comparing already connected sets."""
        sets = [np.frombuffer(packed, np.int64) for packed in packed_sets]
        roots = np.arange(len(sets))
        for i, candidates in self.candidates(list(map(len, sets)), signatures):
            while len(candidates):
                j, candidates = candidates[0], candidates[1:]
                if self.reached(
                    intersection_size(sets[i], sets[j]), len(sets[i]) + len(sets[j])
                ):
                    min_root, max_root = sorted((roots[i], roots[j]))
                    roots[roots == max_root] = min_root
                    candidates = candidates[roots[candidates] != min_root]
        return ((i, root) for i, root in enumerate(roots.tolist()) if i != root)


def signature(shingles: np.ndarray, bits_per_shingle: int = 1) -> bytes:
    """Build a bitmap signature in which each shingle flips the bit it hashes to.

    The length is rounded up to a power of two, so XORing its two halves gives the half-length signature.
    """
    n_bits = max(64, 1 << (bits_per_shingle * len(shingles)).bit_length())
    return np.packbits(
        np.bincount(shingles & (n_bits - 1), minlength=n_bits).astype(np.uint8) & 1
    ).tobytes()


def intersection_size(left: np.ndarray, right: np.ndarray) -> int:
    """Return the intersection size of two sorted, non-empty arrays."""
    return int(
        np.count_nonzero(right.take(np.searchsorted(right, left), mode="clip") == left)
    )
