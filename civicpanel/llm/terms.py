"""Term extraction and discriminative term selection for binary text classification.

A term is either a lowercase word without punctuation or a stem: a word prefix followed by ``-``.
"""

from __future__ import annotations

import string
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicpanel.llm import batches
from civicpanel.llm.batches import (
    build_list_array,
    map_texts,
    apply_text_udf,
    offsets_to_row_indices,
    sorted_distinct,
    split_words,
)

STEM_SUFFIX = "-"
_STEM_LENGTHS = (4, 5, 6)
_PUNCTUATION_TO_SPACE = np.array(
    [ord(" ") if chr(byte) in string.punctuation else byte for byte in range(256)], "u1"
)
_TRIM_PUNCTUATION = "“”‘’„«»…–—¡¿"

# Candidate thresholds: the number of positive examples containing a term, and their share of all examples containing it.
_LEAST_SUPPORT, _LEAST_PRECISION = 2.5, 0.7
_MAX_CANDIDATES = 100_000
_CREDITS_PER_EXAMPLE, _LEAST_CREDITS = 4, 2


class TermBatch:
    """Terms extracted from a batch of texts."""

    def __init__(self, texts: pa.Array):
        self.texts = texts
        data, offsets = batches.texts_to_bytes(texts)
        words = split_words(
            batches.bytes_to_texts(_PUNCTUATION_TO_SPACE[data], offsets)
        )
        self._codes = words.codes
        self._owners = offsets_to_row_indices(words.offsets)
        normalised = pc.utf8_lower(pc.utf8_trim(words.distinct, _TRIM_PUNCTUATION))
        self._forms = [
            normalised,
            *(_extract_stems(normalised, length) for length in _STEM_LENGTHS),
        ]

    def distinct(self) -> pa.Array:
        """Return the distinct terms in the batch."""
        return pc.unique(pa.concat_arrays(self._forms)).drop_null()

    def find(self, vocabulary: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted, distinct (row index, vocabulary index) matches as two parallel arrays."""
        term_indices = np.stack(
            [
                pc.index_in(form, vocabulary).fill_null(-1).to_numpy()
                for form in self._forms
            ],
            axis=1,
        )
        word_indices = np.flatnonzero((term_indices >= 0).any(axis=1)[self._codes])
        term_indices = term_indices[self._codes[word_indices]]
        pairs = sorted_distinct(
            (self._owners[word_indices, None] << 32 | term_indices)[term_indices >= 0]
        )
        return pairs >> 32, pairs & 0xFFFFFFFF


def match_vocabulary(vocabulary: Sequence[str]) -> Column:
    """Return the vocabulary terms found in the ``text`` column, in vocabulary order."""
    vocabulary_array = pa.array(vocabulary, pa.string())

    def find_terms(texts: pa.Array) -> pa.Array:
        row_indices, term_indices = TermBatch(texts).find(vocabulary_array)
        return build_list_array(
            vocabulary_array.take(term_indices), row_indices, len(texts)
        )

    return apply_text_udf(find_terms, "array<string>")


def select_discriminative_terms(examples: DataFrame) -> list[str]:
    """Select terms that predict the positive class from materialised examples with ``text`` and a ``target`` in [0, 1].

    Terms are ranked by precision, and each positive example credits only its top few. Terms with too few
    credits are dropped because they merely co-occur with stronger ones, like the words of a heavily duplicated text.
    """

    def count_terms(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in record_batches:
            terms = TermBatch(batch["text"])
            distinct_terms = terms.distinct()
            row_indices, term_indices = terms.find(distinct_terms)
            support = np.bincount(
                term_indices,
                batch["target"].to_numpy()[row_indices],
                len(distinct_terms),
            ).astype(float)
            doc_frequencies = np.bincount(term_indices, minlength=len(distinct_terms))
            yield pa.record_batch(
                {"term": distinct_terms, "support": support, "texts": doc_frequencies}
            )

    batch_counts = map_texts(
        examples,
        count_terms,
        "term string, support double, texts long",
        F.col("target"),
    )
    support = F.round(F.sum("support"), 6)
    term_stats = batch_counts.groupBy("term").agg(
        support.alias("support"), (support / (F.sum("texts") + 1)).alias("precision")
    )
    candidates = term_stats.filter(
        (F.col("support") >= _LEAST_SUPPORT) & (F.col("precision") >= _LEAST_PRECISION)
    )
    ranked_terms = [
        row.term
        for row in candidates.orderBy(F.desc("precision"), "term")
        .limit(_MAX_CANDIDATES)
        .collect()
    ]

    top_terms = F.slice(match_vocabulary(ranked_terms), 1, _CREDITS_PER_EXAMPLE)
    credit_counts = (
        examples.filter(F.col("target") >= 0.5)
        .select(F.explode(top_terms).alias("term"))
        .groupBy("term")
        .count()
    )
    return sorted(
        row.term
        for row in credit_counts.filter(F.col("count") >= _LEAST_CREDITS).collect()
    )


def _extract_stems(words: pa.Array, length: int) -> pa.Array:
    eligible_words = pc.if_else(
        pc.greater_equal(pc.utf8_length(words), length), words, None
    )
    return pc.binary_join_element_wise(
        pc.utf8_slice_codeunits(eligible_words, 0, length), STEM_SUFFIX, ""
    )
