"""Test unigram scores against a Python reference, and check the model's normalisation and held-out likelihood."""

import math
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from civicpanel.llm import jobs, language_model
from civicpanel.llm.language_model import fit_language_model
from civicpanel.llm.maxent import BRANCHES, LEAVES, OWN_LEAVES, TokenClasses, TokenBatch
from tests.checks import assert_same_rows
from tests.llm import corpus

END = "the end"


def _tokenise(text):
    return [*corpus.lower_words(text), END]


def _base_scorer(train_texts):
    counts = Counter(token for text in train_texts for token in _tokenise(text))
    total = counts.total()

    def score(text):
        token_counts = [counts[token] for token in _tokenise(text)]
        base_score = math.fsum(
            math.log10((count + 1) / (total + len(counts) + 1))
            for count in token_counts
        )
        return len(token_counts), sum(map(bool, token_counts)), total, base_score

    return score


def _is_held_out(doc_id):
    return doc_id is not None and zlib.crc32(str(doc_id).encode()) % 7 == 2


def test_base_scores_match_reference(spark, corpus_dir, sample_dir):
    rows = corpus.read_rows(corpus_dir)
    scorer = _base_scorer(
        row["text"] for row in rows if not _is_held_out(row["doc_id"])
    )
    scores = jobs.language_model_scores(spark, corpus_dir).collect()
    expected = [
        (row["doc_id"], _is_held_out(row["doc_id"]), *scorer(row["text"]))
        for row in rows
    ]
    assert_same_rows([row[:6] for row in scores], expected)
    assert all(-math.inf < row.score < 0 for row in scores)
    if corpus_dir == sample_dir:
        assert sum(row.score - row.base_score for row in scores if row.held_out) > 0


def _generate_second_order_text(seed):
    """Generate text in which each word depends only on the word two positions earlier."""
    rng = random.Random(seed)
    states = [rng.randrange(50), rng.randrange(50)]
    while len(states) < 200:
        states.append((states[-2] * 7 + rng.randrange(2)) % 50)
    return " ".join(f"w{state}" for state in states)


def test_distributed_model_learns_word_order_and_joins_rare_token_counts(
    spark, monkeypatch
):
    monkeypatch.setattr(language_model, "_TOKENS_PER_UPDATE", 50_000)
    train_texts = [_generate_second_order_text(seed) for seed in range(2_000)] + [
        "seldom seen",
        "seldom",
    ]
    model = fit_language_model(
        corpus.make_documents_df(spark, train_texts), rate=0.3, head_tokens=51
    )
    eval_texts = [
        _generate_second_order_text(-9_999),
        " ".join(
            random.Random(1).sample(_generate_second_order_text(-9_999).split(), 200)
        ),
        "Seldom seldom never",
    ]
    scored_df = model.score(
        corpus.with_conflicting_columns(
            corpus.make_documents_df(spark, eval_texts), "score", "n_known"
        )
    )
    corpus.assert_conflicting_columns_preserved(scored_df)

    unigram_df = scored_df.select("n_tokens", "n_known", "train_tokens", "base_score")
    assert_same_rows(unigram_df, map(_base_scorer(train_texts), eval_texts))
    ordered, shuffled, _ = scored_df.orderBy("doc_id").collect()
    assert (
        ordered.score > 0.6 * ordered.base_score
        and shuffled.score < shuffled.base_score
    )


def test_conditional_probabilities_sum_to_one():
    rng = np.random.default_rng(1)
    # Cover every leaf with one token: the frequent tokens, plus one per hash bucket for the shared leaves.
    frequent_tokens = np.arange(OWN_LEAVES) + 10**6
    rare_tokens = np.arange(LEAVES - OWN_LEAVES) + 10**7
    leaf_counts = rng.integers(1, 1_000, LEAVES).astype(float)
    classes = TokenClasses(frequent_tokens, leaf_counts)
    vocabulary = np.append(frequent_tokens, rare_tokens)
    trigrams = np.column_stack(
        [np.full(LEAVES, 5), np.full(LEAVES, 3_000), np.arange(LEAVES)]
    )
    weights = rng.standard_normal((1 << 10, BRANCHES)).astype(np.float32)
    gains = classes.context_gain(
        weights,
        TokenBatch(vocabulary, trigrams.ravel(), np.arange(0, trigrams.size + 1, 3)),
    )[2::3]
    unigram_probs = leaf_counts[classes.leaves(vocabulary)] / leaf_counts.sum()
    assert gains.std() > 0.5 and (unigram_probs * 10**gains).sum() == pytest.approx(
        1, abs=1e-5
    )


def test_context_does_not_cross_document_boundaries():
    standalone, batched = (
        TokenBatch.of(pa.array(texts)).contexts()
        for texts in (["a b"], ["x y", "", "a b"])
    )
    assert (standalone == batched[:, -3:]).all()


def test_all_tokens_are_unknown_with_empty_training_set(spark):
    scored_df = fit_language_model(corpus.make_documents_df(spark, [])).score(
        corpus.make_documents_df(spark, ["a b", None])
    )
    assert_same_rows(scored_df, [(0, 3, 0, 0, 0.0, 0.0), (1, 1, 0, 0, 0.0, 0.0)], 1e-5)
