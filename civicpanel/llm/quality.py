"""Quality filtering by weak supervision.

Each rule votes that a document is good or bad, or abstains. There are no ground-truth labels:
expectation-maximisation estimates each rule's accuracy on good and bad documents from the agreement
between rules across the corpus. Documents are then classified by posterior probability, so a single
unreliable rule cannot reject one.

Executors run only built-in expressions. The model is fitted on document counts per vote combination,
and there are at most ``3 ** len(rules)`` combinations.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicpanel.llm.columns import pack_row_struct, unpack_row_struct, sanitise_text
from civicpanel.llm.signals import text_signals
from civicpanel.sources.tables import materialise

MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30

# Priors and their weight as a document pseudo-count. Each rule targets one kind of low-quality text, so it
# is expected to pass nearly all good documents and flag only some of the bad ones.
_PRIOR_GOOD_SHARE = 0.8
_PRIOR_ON_GOOD = 0.98
_PRIOR_ON_BAD = 0.4
_PRIOR_DOCUMENTS = 10
# Upper bound on a rule's estimated accuracy, regardless of corpus size.
_MAX_ACCURACY = 0.995
_MOST_ROUNDS, _TOLERANCE = 200, 1e-9


@dataclass(frozen=True)
class Rule:
    """A labelling function that votes good inside the ``usual`` range and bad outside the ``tolerable`` range.

    ``measure`` is a SQL expression over the signals. The rule abstains on intermediate or null values.
    """

    name: str
    measure: str
    usual: tuple[float, float]
    tolerable: tuple[float, float]

    def vote(self) -> Column:
        """Return the vote as a column: 1 for good, -1 for bad and 0 to abstain."""
        measure = F.expr(self.measure)
        return (
            F.when(measure.between(*self.usual), 1)
            .when(~measure.between(*self.tolerable), -1)
            .otherwise(0)
        )


RULES = (
    Rule("length", "n_words", (50, math.inf), (20, math.inf)),
    Rule("word_length", "try_divide(word_chars, n_words)", (3.5, 7), (3, 10)),
    Rule(
        "function_words",
        "try_divide(n_short_words - n_letterless_words, n_words)",
        (0.15, 1),
        (0.05, 1),
    ),
    Rule(
        "vocabulary",
        "try_divide(ln(n_distinct_words), ln(n_words))",
        (0.8, 1),
        (0.7, 1),
    ),
    Rule(
        "letterless_words",
        "try_divide(n_letterless_words, n_words)",
        (0, 0.05),
        (0, 0.2),
    ),
    Rule("letters", "try_divide(n_letters, word_chars)", (0.9, 1), (0.75, 1)),
    Rule("symbols", "try_divide(n_symbols, n_words)", (0, 0.02), (0, 0.1)),
    Rule("capitals", "try_divide(n_capitals, n_letters)", (0, 0.1), (0, 0.4)),
    Rule("exclamations", "try_divide(n_exclamations, n_words)", (0, 0.02), (0, 0.2)),
    Rule(
        "repeated_passages", "try_divide(n_repeat_words, n_words)", (0, 0.05), (0, 0.3)
    ),
    Rule("repeated_lines", "try_divide(n_dup_lines, n_lines - 1)", (0, 0.1), (0, 0.5)),
    Rule("finished_lines", "try_divide(n_finished_lines, n_lines)", (0.8, 1), (0.3, 1)),
)


@dataclass(frozen=True)
class RuleAccuracies:
    """The fraction of good documents and each rule's accuracy on good and bad documents."""

    good_share: float
    on_good: np.ndarray
    on_bad: np.ndarray

    def log_odds(self) -> tuple[float, np.ndarray, np.ndarray]:
        """Return the prior log-odds of being good and each rule's log-likelihood ratios for good and bad votes."""
        prior = math.log(self.good_share / (1 - self.good_share))
        return (
            prior,
            np.log(self.on_good / (1 - self.on_bad)),
            np.log((1 - self.on_good) / self.on_bad),
        )

    def posterior(self, votes: Column) -> Column:
        """Return the posterior probability that a document is good, given its array of votes."""
        prior, good_weights, bad_weights = self.log_odds()
        logit = F.lit(prior)
        for i, (good_weight, bad_weight) in enumerate(
            zip(good_weights.tolist(), bad_weights.tolist())
        ):
            logit += (
                F.when(votes[i] > 0, good_weight)
                .when(votes[i] < 0, bad_weight)
                .otherwise(0.0)
            )
        return 1 / (1 + F.exp(-logit))


def score_quality(
    documents: DataFrame,
    rules: Sequence[Rule] = RULES,
    *,
    threshold: float = 0.5,
    keep_text: bool = True,
) -> DataFrame:
    """Add ``signals``, the rules' ``votes``, the posterior ``quality``, ``base_failed`` and ``kept``.

    ``base_failed`` flags documents rejected regardless of votes: under 20 words, or over 30% of the words in
    repeated passages. Any other document is ``kept`` if its quality is at least ``threshold``. Rows are
    materialised between fitting and scoring, which is cheaper with ``keep_text=False``.

    Null or empty texts have zero counts and fail the base checks; long texts are not truncated. Identical
    texts get identical results, and duplicate rows each count towards the fit. Other columns pass through,
    including nulls, but existing output columns are overwritten. Empty input gives empty output.
    """
    with_signals = materialise(
        pack_row_struct(
            documents,
            without=None if keep_text else "text",
            signals=text_signals(sanitise_text()),
        )
    )
    with_votes = with_signals.select("*", "signals.*").withColumn(
        "votes", F.array(*(rule.vote() for rule in rules))
    )
    combinations = sorted(with_votes.groupBy("votes").count().collect())
    votes = np.array([row["votes"] for row in combinations]).reshape(-1, len(rules))
    accuracies = estimate_accuracies(
        votes, np.array([row["count"] for row in combinations])
    )

    n_words = F.col("n_words")
    base_failed = (n_words < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * n_words
    )
    scored = with_votes.withColumns(
        {"quality": accuracies.posterior(F.col("votes")), "base_failed": base_failed}
    )
    classified = scored.withColumn(
        "kept", ~F.col("base_failed") & (F.col("quality") >= threshold)
    )
    return unpack_row_struct(
        classified, "signals", "votes", "quality", "base_failed", "kept"
    )


def drop_low_quality(
    documents: DataFrame, rules: Sequence[Rule] = RULES, *, threshold: float = 0.5
) -> DataFrame:
    """Return the rows that :func:`score_quality` marks as ``kept``, with exactly the input columns."""
    packed = pack_row_struct(documents, without="text", text=F.col("text"))
    filtered = score_quality(packed, rules, threshold=threshold).filter("kept")
    columns = {
        name: F.col("text") if name.lower() == "text" else F.col("row")[name]
        for name in documents.columns
    }
    return filtered.select(*(column.alias(name) for name, column in columns.items()))


def estimate_accuracies(votes: np.ndarray, doc_counts: np.ndarray) -> RuleAccuracies:
    """Run expectation-maximisation on vote combinations (rows of 1, 0 and -1) and their document counts."""

    def estimate_rate(count: np.ndarray, total: np.ndarray, prior: float) -> np.ndarray:
        estimate = (count + _PRIOR_DOCUMENTS * prior) / (total + _PRIOR_DOCUMENTS)
        return np.clip(estimate, 1 - _MAX_ACCURACY, _MAX_ACCURACY)

    good_counts = np.zeros(len(votes))
    bad_counts = np.zeros(len(votes))
    for _ in range(_MOST_ROUNDS):
        sensitivity = estimate_rate(
            good_counts @ (votes > 0), good_counts @ (votes != 0), _PRIOR_ON_GOOD
        )
        specificity = estimate_rate(
            bad_counts @ (votes < 0), bad_counts @ (votes != 0), _PRIOR_ON_BAD
        )
        # Clamp specificity so that a rule can be uninformative but never worse than chance.
        model = RuleAccuracies(
            float(
                estimate_rate(
                    good_counts.sum(),
                    (good_counts + bad_counts).sum(),
                    _PRIOR_GOOD_SHARE,
                )
            ),
            sensitivity,
            np.maximum(specificity, 1 - sensitivity),
        )
        prior, good_weights, bad_weights = model.log_odds()
        prev_good_counts = good_counts
        good_counts = doc_counts / (
            1
            + np.exp(-(prior + (votes > 0) @ good_weights + (votes < 0) @ bad_weights))
        )
        bad_counts = doc_counts - good_counts
        if np.allclose(good_counts, prev_good_counts, rtol=_TOLERANCE, atol=0):
            break
    return model
