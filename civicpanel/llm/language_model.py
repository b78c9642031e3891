"""Distributed training and scoring for a hashed maximum-entropy language model.

Training counts all tokens, then runs one epoch split into a few rounds. In each round, every task runs SGD
on its partition starting from the broadcast weights, and the updates are averaged block by block in a
shuffle. The weight table has a fixed size. The count table grows with the corpus, so only the most frequent
tokens (the head) are broadcast and the rest are looked up with a join.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicpanel.llm.batches import (
    find_sorted,
    build_list_array,
    map_batches,
    map_texts,
    apply_text_udf,
    offsets_to_row_indices,
)
from civicpanel.llm.columns import pack_row_struct, unpack_row_struct
from civicpanel.llm.frequent import most_frequent
from civicpanel.llm.maxent import (
    BRANCHES,
    LEAVES,
    OWN_LEAVES,
    TokenClasses,
    TokenBatch,
    align_to_cache_line,
    hash_to_shared_leaf,
)
from civicpanel.sources.tables import materialise

# Each update is as large as the weight table, so a task should process at least this many tokens to amortise it.
_TOKENS_PER_UPDATE = 2_000_000
# At the default weight table size, these limit a task averaging one block to about 0.5 GB of shuffle read.
_UPDATE_BLOCKS = 256
_MOST_UPDATES_PER_ROUND = 1 << 14
_PARTIAL_SCORE = "n_tokens long, known long, log_counts double, gain double, rare array<struct<token: long, times: long>>"


@dataclass(frozen=True)
class LanguageModel:
    """Trained model with materialised token ``counts``, the most frequent tokens (``head``) and the weights."""

    counts: DataFrame
    train_tokens: int
    vocabulary: int
    head: pa.Table
    classes: TokenClasses
    weights: np.ndarray

    def score(self, documents: DataFrame) -> DataFrame:
        """Replace ``text`` with ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score`` and ``score``.

        Tokens are the ASCII-lowercased words plus an end token; ``n_known`` counts those seen in training.
        ``base_score`` is the text's unigram log10 probability with add-one smoothing and one extra count for
        out-of-vocabulary tokens. ``score`` uses the full model and equals ``base_score`` if all weights are zero.

        Null or empty texts consist of the end token only, and long texts are not truncated. Identical texts
        get the same score. Null ids and duplicate rows are preserved, existing columns with the output names
        are overwritten, and empty input produces empty output.
        """
        head = self.head.sort_by("token")
        scorer = _Scorer(
            head["token"].to_numpy(),
            np.log10(head["count"].to_numpy() + 1),
            self.classes,
            self.weights,
        )
        scorer_broadcast = documents.sparkSession.sparkContext.broadcast(scorer)
        partial_scores = apply_text_udf(
            lambda texts: scorer_broadcast.value.partial_scores(texts), _PARTIAL_SCORE
        )
        rows = pack_row_struct(
            documents, without="text", partial=partial_scores
        ).select("row", "partial.*")
        rows = materialise(rows.withColumn("serial", F.monotonically_increasing_id()))

        rare_tokens = rows.select("serial", F.inline("rare")).join(self.counts, "token")
        rare_totals = rare_tokens.groupBy("serial").agg(
            F.sum("times").alias("rare_known"),
            F.sum(F.col("times") * F.log10(F.col("count") + 1)).alias("rare_logs"),
        )
        log_normaliser = math.log10(self.train_tokens + self.vocabulary + 1)
        base_score = (
            F.col("log_counts")
            + F.zeroifnull("rare_logs")
            - F.col("n_tokens") * log_normaliser
        )
        output_columns = {
            "n_known": F.col("known") + F.zeroifnull("rare_known"),
            "train_tokens": F.lit(self.train_tokens).cast("long"),
            "base_score": base_score,
            "score": base_score + F.col("gain"),
        }
        return unpack_row_struct(
            rows.join(rare_totals, "serial", "left").withColumns(output_columns),
            "n_tokens",
            *output_columns,
        )


def fit_language_model(
    documents: DataFrame,
    *,
    hash_bits: int = 18,
    rounds: int = 4,
    rate: float = 0.1,
    head_tokens: int = 1 << 20,
) -> LanguageModel:
    """Train on all documents with learning rate ``rate`` and a weight table of ``2 ** hash_bits`` 64-byte rows.

    ``head_tokens`` limits how many token counts are broadcast. Tokens are identified by 64-bit hash. Null or
    empty texts contribute only the end token, and rows are not deduplicated. With empty input, every token is
    out of vocabulary. Counts are exact; weights vary slightly with the input partitioning.
    """
    batch_counts = map_texts(documents, _count, "token long, count long")
    counts = materialise(
        batch_counts.groupBy("token").agg(F.sum("count").alias("count"))
    )
    head = most_frequent(counts, head_tokens).sort_by(
        [("count", "descending"), ("token", "ascending")]
    )
    train_tokens, vocab_size, classes = _build_token_classes(
        counts, head.slice(0, OWN_LEAVES)
    )

    weights = np.zeros((1 << hash_bits, BRANCHES), np.float32)
    num_tasks = math.ceil(train_tokens / _TOKENS_PER_UPDATE)
    rounds = min(rounds, num_tasks)
    for round_index in range(rounds):
        round_documents = documents.filter(
            F.pmod(F.xxhash64("doc_id", F.octet_length("text")), F.lit(rounds))
            == round_index
        )
        coalesced = round_documents.coalesce(
            min(math.ceil(num_tasks / rounds), _MOST_UPDATES_PER_ROUND)
        )
        weights = weights + _compute_mean_update(coalesced, classes, weights, rate)
    return LanguageModel(counts, train_tokens, vocab_size, head, classes, weights)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        tokens = TokenBatch.of(batch["text"])
        yield pa.record_batch(
            {"token": tokens.distinct, "count": np.bincount(tokens.codes)}
        )


def _build_token_classes(
    counts: DataFrame, frequent: pa.Table
) -> tuple[int, int, TokenClasses]:
    """Return the total token count, the vocabulary size, and classes with a dedicated leaf per ``frequent`` token."""
    leaf = OWN_LEAVES + F.pmod("token", F.lit(LEAVES - OWN_LEAVES))
    totals = np.zeros((LEAVES, 2), np.int64)
    for leaf_index, *sums in (
        counts.groupBy(leaf).agg(F.sum("count"), F.count("*")).collect()
    ):
        totals[leaf_index] = sums
    tokens = frequent["token"].to_numpy()
    smoothed_counts = frequent["count"].to_numpy() + 1
    leaf_counts = totals.sum(axis=1)
    np.subtract.at(leaf_counts, hash_to_shared_leaf(tokens), smoothed_counts)
    leaf_counts[: len(tokens)] = smoothed_counts
    # An out-of-vocabulary token can hash to any shared leaf, so spread its single pseudo-count across them.
    oov_counts = (np.arange(LEAVES) >= OWN_LEAVES) / (LEAVES - OWN_LEAVES)
    return *totals.sum(axis=0).tolist(), TokenClasses(tokens, leaf_counts + oov_counts)


def _compute_mean_update(
    documents: DataFrame, classes: TokenClasses, weights: np.ndarray, rate: float
) -> np.ndarray:
    """Run one round of per-partition SGD and return the mean weight delta, weighted by token count."""
    weights_broadcast = documents.sparkSession.sparkContext.broadcast(weights)

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        local_weights = align_to_cache_line(weights_broadcast.value)
        num_tokens = 0
        for batch in batches:
            tokens = TokenBatch.of(batch["text"])
            classes.descend(local_weights, tokens, rate)
            num_tokens += len(tokens.codes)
        if num_tokens:
            blocks = np.array_split(
                (local_weights - weights_broadcast.value).astype(np.float16),
                _UPDATE_BLOCKS,
            )
            updates = [block.tobytes() for block in blocks]
            yield pa.record_batch(
                {
                    "block": np.arange(len(blocks)),
                    "seen": [num_tokens] * len(blocks),
                    "update": updates,
                }
            )

    def average_updates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, token_counts = {}, {}
        for batch in batches:
            for block, num_tokens, update in zip(*batch.to_pydict().values()):
                sums[block] = sums.get(block, 0) + num_tokens * np.frombuffer(
                    update, np.float16
                ).astype(np.float64)
                token_counts[block] = token_counts.get(block, 0) + num_tokens
        for block, total in sums.items():
            yield pa.record_batch(
                {
                    "block": [block],
                    "update": [
                        (total / token_counts[block]).astype(np.float16).tobytes()
                    ],
                }
            )

    updates = map_texts(
        documents, train_partition, "block long, seen long, update binary"
    )
    blocks = sorted(
        map_batches(
            updates.repartition("block"), average_updates, "block long, update binary"
        ).collect()
    )
    weights_broadcast.destroy()
    mean_update = np.frombuffer(b"".join(update for _, update in blocks), np.float16)
    return mean_update.reshape(weights.shape) if blocks else np.zeros_like(weights)


@dataclass
class _Scorer:
    """Broadcast model state: the frequent tokens sorted by hash, their log counts, the classes and the weights."""

    head: np.ndarray
    log_counts: np.ndarray
    classes: TokenClasses
    weights: np.ndarray

    @cached_property
    def _aligned_weights(self) -> np.ndarray:
        return align_to_cache_line(self.weights)

    def partial_scores(self, texts: pa.Array) -> pa.Array:
        """Return each text's partial score from the broadcast state, plus the rare tokens that need a count lookup."""
        tokens = TokenBatch.of(texts)
        head_indices = find_sorted(self.head, tokens.distinct)
        starts = tokens.offsets[:-1]
        log_counts = np.zeros(len(head_indices))
        log_counts[head_indices >= 0] = self.log_counts[head_indices[head_indices >= 0]]
        in_head = (head_indices >= 0)[tokens.codes]
        row_token_keys, counts = np.unique(
            offsets_to_row_indices(tokens.offsets)[~in_head] << 32
            | tokens.codes[~in_head],
            return_counts=True,
        )
        rare_tokens = pa.StructArray.from_arrays(
            [tokens.distinct[row_token_keys & 0xFFFFFFFF], counts], ["token", "times"]
        )
        fields = {
            "n_tokens": np.diff(tokens.offsets),
            "known": np.add.reduceat(in_head, starts, dtype=np.int64),
            "log_counts": np.add.reduceat(log_counts[tokens.codes], starts),
            "gain": np.add.reduceat(
                self.classes.context_gain(self._aligned_weights, tokens), starts
            ),
            "rare": build_list_array(rare_tokens, row_token_keys >> 32, len(texts)),
        }
        return pa.record_batch(fields).to_struct_array()
