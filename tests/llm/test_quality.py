"""Test quality signals against a Python reference, and verdicts against labels and simulated votes."""

import re
from collections import Counter

import numpy as np
import pytest

from civicpanel.llm import jobs
from civicpanel.llm.columns import sanitise_text
from civicpanel.llm.quality import drop_low_quality, estimate_accuracies, score_quality
from civicpanel.llm.signals import text_signals
from tests.checks import assert_same_rows
from tests.llm import corpus


def _base(text):
    words = corpus.words(text)
    lines = [line for line in (text or "").split("\n") if corpus.words(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(8)
    }
    symbol_count = len(re.findall("[#*$%&|<>]", text or ""))
    failed = len(words) < 20 or 100 * len(repeated_positions) > 30 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        failed,
    )


def test_base_counts(spark, corpus_dir):
    verdicts = jobs.quality_verdicts(spark, corpus_dir).collect()
    expected = [
        (row["doc_id"], *_base(row["text"])) for row in corpus.read_rows(corpus_dir)
    ]
    assert_same_rows([row[:7] for row in verdicts], expected)
    assert not any(row.kept and row.base_failed for row in verdicts)


def test_verdicts_match_held_out_labels(spark, sample_dir):
    labels = {
        row["doc_id"]: row["quality"] for row in corpus.read_rows(sample_dir, "labels")
    }
    verdicts = [
        row
        for row in jobs.quality_verdicts(spark, sample_dir).collect()
        if not row.base_failed
    ]
    good_verdicts, bad_verdicts = (
        [row.kept for row in verdicts if labels.get(row.doc_id) == label]
        for label in (1, 0)
    )
    assert np.mean(good_verdicts) > 0.99 and np.mean(bad_verdicts) < 0.05


def test_base_rule_thresholds(spark):
    passage = [f"p{n}" for n in range(15)]
    filler = [f"f{n}" for n in range(70)]
    texts = [
        filler[:19],
        filler[:20],
        passage + filler + passage,
        passage + filler[1:] + passage,
    ]
    scored_df = score_quality(
        corpus.make_documents_df(spark, map(" ".join, texts))
    ).orderBy("doc_id")
    assert [row.base_failed for row in scored_df.collect()] == [
        True,
        False,
        False,
        True,
    ]


def test_rejection_requires_multiple_negative_votes(spark):
    # Synthetic defects: prose without full stops, a navigation menu, and all-caps text.
    unpunctuated = corpus.generate_prose(100).replace(".", "")
    words = corpus.words(corpus.generate_prose(101))
    texts = [
        unpunctuated,
        " | ".join(words),
        "!! ".join(words).upper(),
        *(corpus.generate_prose(seed) for seed in range(30)),
    ]
    scored_df = score_quality(
        corpus.with_conflicting_columns(
            corpus.make_documents_df(spark, texts), "kept", "votes", "n_words"
        )
    )
    rows = scored_df.orderBy("doc_id").collect()
    assert (
        -1 in rows[0].votes
        and [row.kept for row in rows] == [True, False, False] + [True] * 30
    )
    corpus.assert_conflicting_columns_preserved(scored_df)


def test_accuracies_are_recovered_without_labels():
    rng = np.random.default_rng(1)
    accuracy_on_good = np.array([0.98, 0.95, 0.9, 0.97, 0.6])
    accuracy_on_bad = np.array([0.9, 0.7, 0.8, 0.5, 0.45])
    is_good = rng.random((50_000, 1)) < 0.7
    is_correct = rng.random((50_000, 5)) < np.where(
        is_good, accuracy_on_good, accuracy_on_bad
    )
    votes = np.where(is_good == is_correct, 1, -1) * (rng.random((50_000, 5)) < 0.8)
    model = estimate_accuracies(*np.unique(votes, axis=0, return_counts=True))
    assert model.good_share == pytest.approx(0.7, abs=0.02)
    assert [*model.on_good, *model.on_bad] == pytest.approx(
        [*accuracy_on_good, *accuracy_on_bad], abs=0.02
    )


def test_filtering_preserves_input_columns(spark):
    documents_df = corpus.with_conflicting_columns(
        corpus.make_documents_df(spark, [None, "", corpus.generate_prose(1)]),
        "kept",
        "quality",
    )
    assert drop_low_quality(documents_df).collect() == documents_df.collect()[2:]


def test_signals_use_no_python_udfs(spark, sample_dir, capsys):
    jobs.read_documents(spark, sample_dir).select(
        text_signals(sanitise_text())
    ).explain()
    assert not re.search("Python|Arrow|Pandas", capsys.readouterr().out)
