"""A toxicity classifier trained only on confirmed toxic texts and unlabelled texts.

Moderation confirms what is toxic but rarely what is clean. Non-negative positive-unlabelled (nnPU)
learning (Kiryo et al., 2017) needs no negative examples: the negative-class risk is estimated as
the risk on the unlabelled texts minus the positive contribution, given by the class prior. The
estimate is clamped at zero, since going below it means the model is overfitting the positives.

The model is linear in a passage's words and word prefixes, which act as language-agnostic stems.
Both training and scoring use a text's maximum passage score, so no amount of clean text can mask a
toxic passage. Spark samples the texts, counts their terms and scores the corpus; NumPy fits the
weights.
"""

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from placeweave.functions.columns import alias_columns
from placeweave.llm.support import (
    build_lookup,
    split_batches,
    store,
    limit_arrow_batch_size,
    encode_utf8,
)
from placeweave.llm.toxicity_features import FeatureEntries, TermVocabulary, term_totals

# Feature selection thresholds: a term's minimum lift in toxic texts and log-likelihood ratio.
_MIN_LIFT, _MIN_EVIDENCE = 1.5, 3.0
_L2_PENALTY = 0.002
# Halve the step size whenever _PATIENCE steps improve the loss by less than _TOLERANCE * prior.
_PATIENCE, _TOLERANCE = 20, 1e-4
_FIRST_STEP_SIZE, _LAST_STEP_SIZE = 0.1, 0.01


@dataclass(frozen=True)
class ToxicityModel:
    """A linear model over ``terms``. Terms ending in ``*`` are word prefixes."""

    terms: Sequence[str]
    weights: Sequence[float]
    bias: float

    def score(self, text: Column | str = "text") -> Column:
        """Score a text of any length from 0 to 1. Null and empty texts get the minimum score."""
        vocabulary = TermVocabulary(self.terms)
        weights = np.array(self.weights)
        bias = self.bias

        @F.arrow_udf("double")
        def toxicity(texts: pa.Array) -> pa.Array:
            margins, _ = _PassageMatrix(vocabulary.entries(texts), len(texts)).worst(
                weights
            )
            return pa.array(_sigmoid(margins + bias))

        return toxicity(encode_utf8(text))

    def drop_toxic(self, docs: DataFrame, threshold: float = 0.3) -> DataFrame:
        """Keep rows whose ``text`` scores below ``threshold``, preserving duplicates and columns."""
        limit_arrow_batch_size(docs.sparkSession)
        return docs.filter(self.score() < threshold)


def fit_from_labels(
    docs: DataFrame, labels: DataFrame, **options: int
) -> ToxicityModel:
    """Run :func:`fit_toxicity` on ``docs (doc_id, text)``, given ``labels`` for a random subset.

    The positives are the documents with ``toxic = 1`` in any of their label rows, and all
    documents serve as unlabelled text. The other labels are only used to estimate the class prior.
    Labels that are null or match no document are ignored.
    """
    doc_labels = labels.filter("toxic IS NOT NULL").groupBy("doc_id")
    doc_labels = doc_labels.agg(
        F.bool_or(F.col("toxic").cast("int") == 1).alias("toxic")
    )
    matched_labels = store(
        doc_labels.join(docs.select("doc_id").distinct(), "doc_id"),
        toxic=F.count_if("toxic"),
    )
    toxic_ids = build_lookup(
        matched_labels.frame.filter("toxic").select("doc_id"), "doc_id"
    )
    positives = toxic_ids.join(
        docs.select("doc_id", "text"), how="left_semi", skewed=False
    )
    prior = matched_labels.metrics["toxic"] / (matched_labels.rows + 1)
    return fit_toxicity(positives, docs, prior, **options)


def fit_toxicity(
    positives: DataFrame,
    unlabelled: DataFrame,
    prior: float,
    max_positives: int = 10_000,
    max_unlabelled: int = 40_000,
    seed: int = 0,
) -> ToxicityModel:
    """Fit a model to two ``text`` DataFrames; ``prior`` is the toxic fraction of ``unlabelled``.

    Training uses a seeded sample of at most ``max_positives`` and ``max_unlabelled`` distinct,
    untruncated texts, and every term in them that is associated with the positive class. It stops
    when the risk no longer decreases. Null texts are treated as empty and other columns are
    ignored. If either input is empty nothing can be learned, and the model scores every text 0.
    """
    if not 0 <= prior < 1:
        raise ValueError(f"prior must be at least 0 and less than 1; got {prior}")
    sampled_texts = _sample_texts(positives, max_positives, seed).withColumn(
        "positive", F.lit(True)
    )
    sampled_texts = sampled_texts.union(
        _sample_texts(unlabelled, max_unlabelled, seed).select("*", F.lit(False))
    )
    sample = store(sampled_texts, positives=F.count_if("positive"))
    n_positive = sample.metrics["positives"]
    n_unlabelled = sample.rows - n_positive
    if not (prior and n_positive and n_unlabelled):
        return ToxicityModel((), (), -math.inf)

    selected_terms = _select_discriminative_terms(
        sample.frame, n_positive / sample.rows
    ).collect()
    terms = [row.term for row in selected_terms]
    matrix = sample.frame.mapInArrow(
        partial(_build_matrix_entries, terms=TermVocabulary(terms)),
        "positive boolean, draw long, passage int, term int, value float",
    ).toArrow()
    penalties = _L2_PENALTY * prior / np.array([row.evidence for row in selected_terms])
    *weights, bias = _minimise_risk(
        matrix, n_positive, n_unlabelled, prior, penalties
    ).tolist()
    nonzero_weights = {term: weight for term, weight in zip(terms, weights) if weight}
    return ToxicityModel(tuple(nonzero_weights), tuple(nonzero_weights.values()), bias)


def compute_risk(
    scores: np.ndarray, positive_weights: np.ndarray, unlabelled_weights: np.ndarray
) -> float:
    """Return the nnPU risk: the positive risk plus the estimated negative risk, clamped at zero."""
    return positive_weights @ (1 - scores) + max(
        (unlabelled_weights - positive_weights) @ scores, 0
    )


def compute_risk_gradient(
    scores: np.ndarray, positive_weights: np.ndarray, unlabelled_weights: np.ndarray
) -> np.ndarray:
    """Return the gradient of the nnPU risk with respect to each score, under the sigmoid loss.

    The sample weights sum to the prior for the positives and to one for the unlabelled texts. If
    the estimated negative-class risk is below zero, the returned gradient pushes it back up to zero
    instead.
    """
    negative_class_weights = unlabelled_weights - positive_weights
    return (
        negative_class_weights - positive_weights
        if negative_class_weights @ scores >= 0
        else -negative_class_weights
    )


class _PassageMatrix:
    """A sparse passage-term matrix for ``n_texts`` texts, indexed for max pooling by text."""

    def __init__(self, entries: FeatureEntries, n_texts: int):
        is_passage_start = (
            np.diff(entries.row, prepend=-1) | np.diff(entries.passage, prepend=-1)
        ) != 0
        self._entries, self._n_texts = entries, n_texts
        self._passage = np.cumsum(is_passage_start) - 1
        self._text = entries.row[is_passage_start]

    def worst(self, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's maximum passage margin and a mask of the passages that reach it."""
        margins = np.bincount(
            self._passage, weights[self._entries.term] * self._entries.value
        )
        max_margins = np.zeros(self._n_texts)
        np.maximum.at(max_margins, self._text, margins)
        return max_margins, margins == max_margins[self._text]

    def gradient(
        self, margin_grads: np.ndarray, is_max: np.ndarray, n_terms: int
    ) -> np.ndarray:
        """Backpropagate each text's gradient to the terms, split evenly across its top passages."""
        passage_grads = (
            margin_grads[self._text]
            * is_max
            / np.bincount(self._text, is_max)[self._text]
        )
        return np.bincount(
            self._entries.term,
            passage_grads[self._passage] * self._entries.value,
            n_terms,
        )


def _minimise_risk(
    matrix: pa.Table,
    n_positive: int,
    n_unlabelled: int,
    prior: float,
    penalties: np.ndarray,
) -> np.ndarray:
    """Run full-batch Adam and return the non-negative term weights followed by the bias."""
    matrix = matrix.sort_by([(name, "ascending") for name in matrix.column_names])
    is_positive, text_hashes, *feature_columns = (
        column.to_numpy() for column in matrix.columns
    )
    is_text_start = np.diff(text_hashes, prepend=~text_hashes[:1]).astype(
        bool
    ) | np.diff(is_positive, prepend=False)
    labels = is_positive[is_text_start]
    # An extra final example represents all texts that contain none of the terms.
    passages = _PassageMatrix(
        FeatureEntries(np.cumsum(is_text_start) - 1, *feature_columns), len(labels) + 1
    )
    positive_weights = np.append(labels, n_positive - labels.sum()) * prior / n_positive
    unlabelled_weights = (
        np.append(~labels, n_unlabelled - (~labels).sum()) / n_unlabelled
    )

    theta = np.append(np.zeros_like(penalties), math.log(prior / (1 - prior)))
    weights = theta[:-1]
    first_moment = np.zeros_like(theta)
    second_moment = np.zeros_like(theta)
    step_size = _FIRST_STEP_SIZE
    best_loss = math.inf
    plateau_start = 0
    for step in count(1):
        margins, is_max = passages.worst(weights)
        scores = _sigmoid(margins + theta[-1])
        loss = (
            compute_risk(scores, positive_weights, unlabelled_weights)
            + penalties @ weights**2 / 2
        )
        if loss < best_loss - _TOLERANCE * prior:
            best_loss, plateau_start = loss, step
        elif step - plateau_start >= _PATIENCE:
            step_size, plateau_start = step_size / 2, step
        if step_size < _LAST_STEP_SIZE:
            return theta
        margin_grads = (
            compute_risk_gradient(scores, positive_weights, unlabelled_weights)
            * scores
            * (1 - scores)
        )
        gradient = (
            passages.gradient(margin_grads, is_max, len(weights)) + penalties * weights
        )
        gradient = np.append(gradient, margin_grads.sum())
        first_moment += 0.1 * (gradient - first_moment)
        second_moment += 0.01 * (gradient**2 - second_moment)
        gradient_rms = np.sqrt(second_moment / (1 - 0.99**step)) + 1e-12
        theta -= step_size * first_moment / (1 - 0.9**step) / gradient_rms
        np.maximum(weights, 0, out=weights)


def _sample_texts(texts: DataFrame, size: int, seed: int) -> DataFrame:
    """Sample the ``size`` distinct texts with the smallest hashes, shuffling no other texts."""
    hashed_texts = texts.select(
        alias_columns(
            draw=F.xxhash64(F.lit(seed), encode_utf8("text")), text=encode_utf8("text")
        )
    )
    max_hash = (
        hashed_texts.select("draw")
        .distinct()
        .orderBy("draw")
        .limit(size)
        .agg(F.max("draw"))
        .first()[0]
    )
    return hashed_texts.filter(F.col("draw") <= max_hash).dropDuplicates(["draw"])


def _select_discriminative_terms(
    sample: DataFrame, positive_fraction: float
) -> DataFrame:
    """Select the terms overrepresented in the positives, by descending log-likelihood ratio."""
    counts = sample.mapInArrow(term_totals, "term string, seen double, total double")
    totals = counts.groupBy("term").agg(
        *alias_columns(seen=F.sum("seen"), due=F.sum("total") * positive_fraction)
    )
    return (
        totals.filter(f"seen > {_MIN_LIFT} * due")
        .selectExpr("term", "round(seen * ln(seen / due) - seen + due, 3) AS evidence")
        .filter(f"evidence >= {_MIN_EVIDENCE}")
        .orderBy(F.desc("evidence"), "term")
    )


def _build_matrix_entries(
    batches: Iterable[pa.RecordBatch], terms: TermVocabulary
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        row, passage, term, value = terms.entries(batch["text"])
        text_keys = batch.select(["positive", "draw"]).take(row)
        feature_columns = [
            passage.astype(np.int32),
            term.astype(np.int32),
            value.astype(np.float32),
        ]
        yield pa.record_batch(
            [*text_keys.columns, *feature_columns],
            [*text_keys.column_names, *FeatureEntries._fields[1:]],
        )


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -margins))
