"""Vectorised routines for a hashed maximum-entropy language model, operating on token batches.

The model uses a hierarchical softmax with three 16-way levels: class, subclass and leaf. The most frequent
tokens each have a dedicated leaf. All others are hashed to the remaining leaves and share their leaf's
probability in proportion to their counts.

Each branch decision is log-linear in unigram, bigram, trigram and skip-bigram features. The unigram
weights are derived from exact counts. Every other feature is hashed together with the current tree node
to a row of 16 weights, so each token accesses nine rows of a fixed-size table.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from civicpanel.llm.batches import find_sorted, hash_strings, split_words

BRANCHES, DEPTH = 16, 3
LEAVES = BRANCHES**DEPTH
OWN_LEAVES = LEAVES // 2

_END, _BEFORE_START = 1, 2
# Odd hash multipliers: three distinguish context positions, and one mixes a context with a tree node.
_LAST, _SKIPPED, _PAIRED, _MIX = np.array(
    [0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93],
    np.uint64,
)
_STEP_TOKENS = 2048


class TokenBatch(NamedTuple):
    """Dictionary-encoded 64-bit hashes of a batch's ASCII-lowercased words, with an end token after each text."""

    distinct: np.ndarray
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> TokenBatch:
        """Tokenise ``texts``. The tokens of text ``i`` are ``distinct[codes[offsets[i]:offsets[i + 1]]]``."""
        words = split_words(pc.ascii_lower(texts))
        codes = np.insert(words.codes, words.offsets[1:], len(words.distinct))
        return cls(
            np.append(hash_strings(words.distinct), _END),
            codes,
            words.offsets + np.arange(len(words.offsets)),
        )

    def contexts(self) -> np.ndarray:
        """Return each token's bigram, skip-bigram and trigram context hashes. Contexts never cross text boundaries."""
        prev1 = np.roll(self.distinct.view(np.uint64)[self.codes], 1)
        prev1[self.offsets[:-1]] = _BEFORE_START
        prev2 = np.roll(prev1, 1)
        prev2[self.offsets[:-1]] = _BEFORE_START
        return np.stack(
            [prev1 * _LAST, prev2 * _SKIPPED, prev1 * _PAIRED + prev2 * _LAST]
        )


class TokenClasses:
    """Hierarchical softmax tree holding the token-to-leaf mapping and the unigram probability of each branch."""

    def __init__(self, frequent: np.ndarray, leaf_counts: np.ndarray):
        """``frequent`` lists the tokens with dedicated leaves, in leaf order; ``leaf_counts`` has smoothed counts per leaf."""
        self._order = np.argsort(frequent)
        self._frequent = frequent[self._order]
        level_counts = [
            leaf_counts.reshape(BRANCHES**level, BRANCHES, -1).sum(axis=2)
            for level in range(DEPTH)
        ]
        branch_counts = np.concatenate(level_counts)
        self._unigram = (
            branch_counts / np.maximum(branch_counts.sum(axis=1, keepdims=True), 1e-300)
        ).astype(np.float32)

    def leaves(self, tokens: np.ndarray) -> np.ndarray:
        """Return the leaf index of each token."""
        indices = find_sorted(self._frequent, tokens)
        leaves = hash_to_shared_leaf(tokens)
        leaves[indices >= 0] = self._order[indices[indices >= 0]]
        return leaves

    def context_gain(self, weights: np.ndarray, tokens: TokenBatch) -> np.ndarray:
        """Return the log10 ratio of each token's probability in context to its unigram probability."""
        gains = []
        for _, nodes, branches, probabilities in self._steps(weights, tokens):
            ratios = probabilities.take(_flat_indices(branches)) / self._unigram.take(
                nodes * BRANCHES + branches
            )
            gains.append(
                np.log10(ratios, dtype=np.float64).reshape(DEPTH, -1).sum(axis=0)
            )
        return np.concatenate(gains)

    def descend(
        self, weights: np.ndarray, tokens: TokenBatch, learning_rate: float
    ) -> None:
        """Update ``weights`` in place with mini-batch SGD on the tokens' negative log-likelihood.

        When tokens in a mini-batch update the same row, the last write wins, as in lock-free SGD. This also
        prevents overshooting when one context dominates a mini-batch.
        """
        # View each row as one opaque element, which NumPy scatters much faster than 16 separate floats.
        row_view = weights.view(f"V{weights.strides[0]}").ravel()
        for features, _, branches, gradients in self._steps(weights, tokens):
            gradients.ravel()[_flat_indices(branches)] -= 1
            gradients *= np.float32(learning_rate)
            for row_indices in features:
                updated_rows = weights.take(row_indices, axis=0, mode="clip")
                updated_rows -= gradients
                row_view.put(
                    row_indices, updated_rows.view(row_view.dtype), mode="clip"
                )

    def _steps(
        self, weights: np.ndarray, tokens: TokenBatch
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield each mini-batch's feature rows, nodes, target branches and softmax outputs, ordered by tree level."""
        leaves = self.leaves(tokens.distinct)[tokens.codes]
        contexts = tokens.contexts()
        leaves_per_branch = BRANCHES ** np.arange(DEPTH - 1, -1, -1)[:, None]
        level_offsets = (BRANCHES ** np.arange(DEPTH)[:, None] - 1) // (BRANCHES - 1)
        paths = np.arange(LEAVES) // leaves_per_branch
        path_nodes = level_offsets + paths // BRANCHES
        path_branches = paths % BRANCHES
        hash_shift = np.uint64(65 - len(weights).bit_length())
        ones = np.ones(BRANCHES, np.float32)
        for start in range(0, len(leaves), _STEP_TOKENS):
            batch_slice = slice(start, start + _STEP_TOKENS)
            nodes = path_nodes.take(leaves[batch_slice], axis=1)
            branches = path_branches.take(leaves[batch_slice], axis=1)
            hashed = (
                contexts[:, None, batch_slice] ^ nodes.view(np.uint64)
            ) * _MIX >> hash_shift
            features = hashed.view(np.int64).reshape(len(contexts), -1)
            logits = weights.take(features[0], axis=0, mode="clip")
            for row_indices in features[1:]:
                logits += weights.take(row_indices, axis=0, mode="clip")
            probabilities = np.exp(np.clip(logits, -20, 20, out=logits), out=logits)
            probabilities *= self._unigram.take(nodes.ravel(), axis=0)
            probabilities /= (probabilities @ ones)[:, None]
            yield features, nodes.ravel(), branches.ravel(), probabilities


def _flat_indices(branches: np.ndarray) -> np.ndarray:
    """Convert per-row branch indices to indices into a flattened array with 16 columns."""
    return np.arange(0, BRANCHES * len(branches), BRANCHES) + branches


def align_to_cache_line(weights: np.ndarray) -> np.ndarray:
    """Return a copy with each row aligned to one cache line. Row access is random, so this halves cache misses."""
    row_bytes = weights.strides[0]
    buffer = np.empty(weights.nbytes + row_bytes, np.uint8)
    aligned = np.ndarray(
        weights.shape, weights.dtype, buffer, offset=-buffer.ctypes.data % row_bytes
    )
    aligned[:] = weights
    return aligned


def hash_to_shared_leaf(tokens: np.ndarray) -> np.ndarray:
    """Return the shared leaf index used for tokens without a dedicated leaf."""
    return OWN_LEAVES + tokens % (LEAVES - OWN_LEAVES)
