"""Toxicity scoring with weak supervision.

Lexicon and regex voters (labelling functions) are applied to every training document. A generative label
model estimates their accuracies and correlations from the frequency of each vote combination. Its posterior
labels are used to train a logistic regression on term features, which produces the final scores and can
also learn terms that no voter covers.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicpanel.llm.batches import apply_text_udf
from civicpanel.llm.columns import sanitise_text
from civicpanel.llm.label_model import LabelModel, fit_label_model, sigmoid
from civicpanel.llm.terms import (
    TermBatch,
    select_discriminative_terms,
    match_vocabulary,
)
from civicpanel.llm.voters import (
    VOTERS,
    Voter,
    build_vote_matrix,
    build_term_voters,
    build_lexicon,
)
from civicpanel.sources.tables import materialise

# The variance of the Gaussian prior on a term's weight.
_WEIGHT_VARIANCE = 30.0
_SINGLE_TERM_SHARE = 0.25
_MAX_ITERATIONS = 40
# Posterior labels are kept this far from 0 and 1, so that both classes always have non-zero weight.
_LABEL_SMOOTHING = 1e-4


@dataclass(frozen=True)
class ToxicityModel:
    """Per-term classifier weights, with the ``voters`` and label model that produced the training labels."""

    voters: tuple[Voter, ...]
    label_model: LabelModel
    weights: dict[str, float]
    intercept: float

    def score(self, documents: DataFrame) -> DataFrame:
        """Add ``score``, in [0, 1], and ``predicted``, which is 1 when the score is at least 0.5.

        Scores depend only on the text. Each term counts once regardless of position, so text length does
        not dilute the score. Null or empty texts score the same as texts with no known terms, and identical
        texts get identical scores. Null ids and duplicate rows pass through, existing output columns are
        overwritten, and empty input produces empty output.
        """
        terms = pa.array(list(self.weights), pa.string())
        weights = np.array(list(self.weights.values()))
        intercept = self.intercept

        def score_batch(texts: pa.Array) -> pa.Array:
            row_indices, term_indices = TermBatch(texts).find(terms)
            return pa.array(
                sigmoid(
                    intercept
                    + np.bincount(row_indices, weights[term_indices], len(texts))
                )
            )

        scored = documents.withColumn("score", apply_text_udf(score_batch, "double"))
        return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame | None = None,
    voters: Sequence[Voter] = VOTERS,
    *,
    sample_rows: int = 20_000,
) -> ToxicityModel:
    """Fit a toxicity model on the documents and optional ``labels`` with ``doc_id`` and ``toxic`` columns.

    Labels anchor the label model and add voters for terms that predict toxicity in any language. At most
    ``sample_rows`` labelled documents are used, and the classifier is fitted on at most that many distinct
    texts; both are sampled by hash. The label model uses the votes on all documents, aggregated to at most
    three rows per vote combination.

    Null labels are ignored. Conflicting labels are resolved by majority vote, with ties counted as toxic.
    If there are no documents, the model scores every text at the label model's prior.
    """
    df = documents.select("doc_id", sanitise_text().alias("text"))
    if labels is None:
        df, voters = df.withColumn("target", F.lit(None).cast("double")), tuple(voters)
    else:
        df = df.join(F.broadcast(_sample_labels(labels, sample_rows)), "doc_id", "left")
        labelled = _sample_texts(df.filter(F.col("target").isNotNull()), sample_rows)
        voters = (
            *voters,
            *build_term_voters(select_discriminative_terms(materialise(labelled))),
        )
    label_model = _fit_voters(df, voters)

    posterior = apply_text_udf(
        lambda texts: pa.array(label_model.posterior(build_vote_matrix(texts, voters))),
        "double",
    )
    examples = materialise(
        _sample_texts(df, sample_rows).withColumn("target", posterior)
    )
    vocabulary = sorted(
        {*build_lexicon(voters), *select_discriminative_terms(examples)}
    )
    num_examples = examples.count()
    if not num_examples or not vocabulary:
        return ToxicityModel(
            voters,
            label_model,
            {},
            float(np.log(label_model.share / (1 - label_model.share))),
        )
    return ToxicityModel(
        voters, label_model, *_fit_classifier(examples, num_examples, vocabulary)
    )


def _sample_labels(labels: DataFrame, limit: int) -> DataFrame:
    valid_labels = labels.select("doc_id", F.col("toxic").cast("double")).dropna()
    majority_labels = valid_labels.groupBy("doc_id").agg(
        (F.avg("toxic") >= 0.5).cast("double").alias("target")
    )
    return materialise(
        majority_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit)
    )


def _sample_texts(df: DataFrame, limit: int) -> DataFrame:
    """Sample the distinct texts with the lowest hashes. Only the hashes and the sampled texts are shuffled."""
    text_hash = F.xxhash64("text")
    lowest_hashes = (
        df.select(text_hash.alias("draw")).distinct().orderBy("draw").limit(limit)
    )
    hash_threshold = lowest_hashes.agg(F.max("draw")).first()[0]
    return (
        df.filter(text_hash <= F.lit(hash_threshold))
        .groupBy("text")
        .agg(F.avg("target").alias("target"))
    )


def _fit_voters(df: DataFrame, voters: Sequence[Voter]) -> LabelModel:
    def encode_votes(texts: pa.Array) -> pa.Array:
        return pa.array(
            map(bytes, build_vote_matrix(texts, voters).astype(np.uint8)), pa.binary()
        )

    counts = (
        df.withColumn("votes", apply_text_udf(encode_votes, "binary"))
        .groupBy("votes", "target")
        .count()
        .toArrow()
    )
    counts = counts.sort_by([("votes", "ascending"), ("target", "ascending")])
    votes = (
        np.frombuffer(b"".join(counts["votes"].to_pylist()), np.uint8)
        .reshape(-1, len(voters))
        .astype(np.int64)
    )
    priors = np.array([voter.prior for voter in voters])
    return fit_label_model(
        votes, counts["count"].to_numpy(), counts["target"].to_numpy(), priors
    )


def _fit_classifier(
    examples: DataFrame, num_examples: int, vocabulary: list[str]
) -> tuple[dict[str, float], float]:
    """Minimise the expected log loss, using one posterior-weighted row per term set and class.

    As a form of dropout, part of each example's weight is assigned to single-term rows. Otherwise, terms
    that always co-occur would split one coefficient, and none could trigger a positive prediction alone.
    """
    term_sets = examples.groupBy(match_vocabulary(vocabulary).alias("all")).agg(
        _sum_class_weights(F.col("target")).alias("weights")
    )
    share_per_term = _SINGLE_TERM_SHARE / F.greatest(F.size("all"), F.lit(1))
    full_example = F.struct(
        F.col("all").alias("terms"), (1 - share_per_term * F.size("all")).alias("share")
    )
    single_term_examples = F.transform(
        "all",
        lambda term: F.struct(
            F.array(term).alias("terms"), share_per_term.alias("share")
        ),
    )
    augmented = term_sets.select(
        "weights", F.inline(F.array_prepend(single_term_examples, full_example))
    )
    class_rows = augmented.select(
        "terms", "share", F.posexplode("weights").alias("label", "weight")
    )
    weighted = class_rows.groupBy("terms", "label").agg(
        F.sum(F.col("share") * F.col("weight")).alias("weight")
    )
    vectorizer = CountVectorizerModel.from_vocabulary(
        vocabulary, inputCol="terms", outputCol="features"
    )
    regression = LogisticRegression(
        weightCol="weight",
        regParam=1 / (_WEIGHT_VARIANCE * num_examples),
        standardization=False,
        maxIter=_MAX_ITERATIONS,
    )
    # Use one partition: with at most two small rows per example and per term, more tasks would only slow each iteration.
    model = regression.fit(vectorizer.transform(materialise(weighted).coalesce(1)))
    return dict(zip(vocabulary, model.coefficients.toArray().tolist())), model.intercept


def _sum_class_weights(target: Column) -> Column:
    smoothed = target * (1 - 2 * _LABEL_SMOOTHING) + _LABEL_SMOOTHING
    return F.array(F.sum(1 - smoothed), F.sum(smoothed))
