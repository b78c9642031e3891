"""Exact token counts using a two-tier map-side lookup.

The first tier is a broadcast hash table of token counts for frequent pre-tokens. Misses fall back to
the worker-local cache and then to the tokenizer. Pre-tokens are never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame

from civicpanel.llm.batches import hash_strings, map_texts, apply_text_udf
from civicpanel.llm.tokenizer import Encoder, load_encoder

_MAX_KEY_BYTES = 32
_SAMPLE_TASKS = 8
_SLOTS_PER_KEY = 4


class LengthTable:
    """Hash table from pre-token to token count, stored in three flat arrays at up to about 50 bytes per entry.

    Each slot stores only the first entry that hashes to it. Keys are compared in full, so a collision
    causes a miss, never an incorrect count.
    """

    def __init__(self, words: pa.Array, lengths: np.ndarray):
        self._slots = np.zeros(_SLOTS_PER_KEY * len(words) + 1, np.int32)
        slots, first_indices = np.unique(
            hash_strings(words) % len(self._slots), return_index=True
        )
        self._slots[slots] = np.arange(1, len(slots) + 1)
        # Empty slots point to sentinel entry 0, the empty string, which is never a pre-token.
        self._words = pa.concat_arrays([pa.array([""]), words.take(first_indices)])
        self._lengths = np.append(0, lengths[first_indices]).astype(np.int16)

    def lookup(self, words: pa.Array) -> np.ndarray:
        """Return the token count of each pre-token, or -1 on a miss."""
        entries = self._slots[hash_strings(words) % len(self._slots)]
        is_hit = pc.equal(self._words.take(entries), words).to_numpy(
            zero_copy_only=False
        )
        return np.where(is_hit, self._lengths[entries], -1).astype(np.int64)


def count_tokens(
    documents: DataFrame,
    tokenizer: str,
    *,
    table_entries: int = 1 << 17,
    sample_rows: int = 20_000,
) -> DataFrame:
    """Add ``n_tokens``, the token count of the full text without added special tokens.

    The broadcast table holds the ``table_entries`` most frequent pre-tokens from a sample of about
    ``sample_rows`` documents. Both parameters affect performance only; counts are always exact.

    Null or empty texts have 0 tokens, and long texts are never truncated. Rows are counted independently,
    so null ids and duplicate rows pass through. An existing ``n_tokens`` column is overwritten, and empty
    input produces empty output.
    """
    sc = documents.sparkSession.sparkContext
    encoder = sc.broadcast(load_encoder(tokenizer))
    length_table = sc.broadcast(
        build_length_table(documents, encoder, table_entries, sample_rows)
    )

    def count_batch_tokens(texts: pa.Array) -> pa.Array:
        words = encoder.value.pre_tokens(texts)
        lengths = length_table.value.lookup(words.distinct)
        miss_indices = np.flatnonzero(lengths < 0)
        lengths[miss_indices] = (
            encoder.value.lookup(words.distinct.take(miss_indices))
            .value_lengths()
            .to_numpy()
        )
        prefix_sums = np.append(0, np.cumsum(lengths[words.codes]))
        return pa.array(np.diff(prefix_sums[words.offsets]))

    return documents.withColumn("n_tokens", apply_text_udf(count_batch_tokens, "long"))


def build_length_table(
    documents: DataFrame,
    encoder: Broadcast[Encoder],
    max_entries: int,
    sample_rows: int,
) -> LengthTable:
    """Build the first-tier lookup table from a sample of the documents.

    The sample is split across a fixed number of tasks, each emitting at most ``max_entries`` pre-tokens.
    """

    def find_frequent_pre_tokens(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts = pa.table(
            {"word": pa.array([], pa.string()), "count": pa.array([], pa.int64())}
        )
        for batch in batches:
            words = encoder.value.pre_tokens(batch["text"])
            within_key_limit = pc.less_equal(
                pc.binary_length(words.distinct), _MAX_KEY_BYTES
            )
            batch_counts = pa.table(
                {"word": words.distinct, "count": words.counts()}
            ).filter(within_key_limit)
            counts = _top_counts(
                pa.concat_tables([counts, batch_counts]), ["word"], max_entries
            )
        for batch in counts.filter(pc.field("count") > 1).to_batches():
            yield batch.append_column(
                "length", encoder.value.lookup(batch["word"]).value_lengths()
            )

    sample = documents.select("text").sample(
        min(1.0, sample_rows / max(documents.count(), 1)), seed=0
    )
    candidates = map_texts(
        sample.repartition(_SAMPLE_TASKS),
        find_frequent_pre_tokens,
        "word string, count long, length int",
    )
    top_entries = _top_counts(candidates.toArrow(), ["word", "length"], max_entries)
    return LengthTable(
        top_entries["word"].combine_chunks().cast(pa.string()),
        top_entries["length"].to_numpy(),
    )


def _top_counts(counts: pa.Table, keys: list[str], limit: int) -> pa.Table:
    totals = counts.group_by(keys, use_threads=False).aggregate([("count", "sum")])
    return (
        totals.rename_columns({"count_sum": "count"})
        .sort_by([("count", "descending")])
        .slice(0, limit)
    )
