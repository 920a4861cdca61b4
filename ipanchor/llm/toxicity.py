"""Score toxicity by whether a text compresses better with a toxic or a non-toxic dictionary."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ipanchor.llm.arrays import Terms
from ipanchor.llm.dictionaries import Dictionaries, train_dictionaries
from ipanchor.llm.frames import (
    annotate,
    hash_to_unit_interval,
    sanitize_text,
    broadcast_model,
)
from ipanchor.operators.snapshots import checkpoint
from ipanchor.sources.tables import union_all

SAMPLE_TEXTS = 3000
SAMPLE_BYTES = 12 * 1024**2

_NUM_FOLDS = 3
# Per-window compression gains are clipped to this many bytes; larger gains add no signal.
_MAX_GAIN = 6
_RIDGE, _NEWTON_STEPS = 0.3, 30


@dataclass(frozen=True)
class ToxicityModel:
    """Compression dictionaries, per-gain log-likelihood ratios and logistic regression weights."""

    dictionaries: Dictionaries
    evidence: np.ndarray
    weights: np.ndarray

    def judge(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, list[int]]:
        """Score a batch of texts, returning the columns added by ``score_toxicity``."""
        terms = Terms(texts)
        gains = self.dictionaries.gains(terms.spaced().to_pylist())
        log_odds = _build_features(gains, self.evidence) @ self.weights
        scores = _sigmoid(log_odds).round(9) * (np.diff(terms.bounds) > 0)
        return scores, (scores >= 0.5).astype(np.int32), [int(g.max()) for g in gains]


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score`` (the toxicity probability) and ``predicted`` (1 if the score is at least 0.5).

    ``top_gain`` is the maximum number of bytes the toxic dictionary saved on any window. All of a
    text's windows are used. Null texts and texts with no words score 0. Rows are scored
    independently, so ids and duplicates do not affect the result.
    """
    model_broadcast = broadcast_model(docs.sparkSession, model)
    schema = "score double, predicted int, top_gain int"
    return annotate(docs, lambda texts: model_broadcast.value.judge(texts), schema)


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    sample_texts: int = SAMPLE_TEXTS,
    sample_bytes: int = SAMPLE_BYTES,
) -> ToxicityModel:
    """Fit a model on ``(doc_id, toxic)`` labels, sampling each class up to both sample limits.

    Null ids and labels are dropped, and a document with multiple labels is toxic if any is true.
    Thresholds are calibrated on out-of-fold compression gains.
    With no toxic examples every text scores near 0; with only toxic examples, near 1.
    """
    doc_labels = checkpoint(
        labels.select("doc_id", F.col("toxic").cast("boolean"))
        .dropna()
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
    )
    class_sizes = dict(doc_labels.groupBy("toxic").count().collect())
    # The extra fold has no holdout, so it trains the final dictionaries on the full sample.
    folds = F.explode(F.sequence(F.lit(0), F.lit(_NUM_FOLDS)))
    fold_results = sorted(
        _sample(docs, doc_labels, sample_texts, sample_bytes)
        .withColumn("fold", folds)
        .repartitionById(_NUM_FOLDS + 1, "fold")
        .groupBy("fold")
        .applyInArrow(
            _train_fold,
            "fold int, contents array<binary>, gains array<binary>, toxic array<boolean>",
        )
        .collect()
    )
    gains = [
        np.frombuffer(buffer, np.int8) for fold in fold_results for buffer in fold.gains
    ]
    is_toxic = np.array([label for fold in fold_results for label in fold.toxic], bool)
    if len(set(is_toxic)) < 2:
        fallback_weights = np.array([20.0 if is_toxic.any() else -20.0, 0, 0])
        return ToxicityModel(
            Dictionaries(bytes(8), bytes(8)), np.zeros(_MAX_GAIN + 1), fallback_weights
        )

    log_ratios = _gain_log_likelihood_ratios(gains, is_toxic)
    weights = _fit_logistic(_build_features(gains, log_ratios), is_toxic)
    # Toxic texts are oversampled, so correct the intercept to match the true class prior.
    weights[0] += np.log(
        class_sizes[True] / class_sizes[False] * sum(~is_toxic) / sum(is_toxic)
    )
    return ToxicityModel(
        Dictionaries(*map(bytes, fold_results[-1].contents)), log_ratios, weights
    )


def _sample(
    docs: DataFrame, labels: DataFrame, max_texts: int, max_bytes: int
) -> DataFrame:
    """Sample distinct labelled texts. Ids are sampled first to avoid shuffling the corpus."""
    sampled_labels = union_all(
        labels.filter(F.col("toxic") == label)
        .orderBy(hash_to_unit_interval("doc_id"))
        .limit(max_texts)
        for label in (False, True)
    )
    class_window = Window.partitionBy("toxic").orderBy("lot")
    return (
        docs.select("doc_id", sanitize_text().alias("text"))
        .join(F.broadcast(sampled_labels), "doc_id")
        .filter(F.octet_length("text") <= max_bytes)
        .select(F.xxhash64("text").alias("lot"), "toxic", "text")
        .distinct()
        .withColumn("texts", F.row_number().over(class_window))
        .withColumn("bytes", F.sum(F.octet_length("text")).over(class_window))
        .filter((F.col("texts") <= max_texts) & (F.col("bytes") <= max_bytes))
        .drop("texts", "bytes")
    )


def _train_fold(sample: pa.Table) -> pa.Table:
    sample = sample.sort_by([("lot", "ascending"), ("toxic", "ascending")])
    texts = Terms(sample["text"].combine_chunks()).spaced()
    is_toxic = sample["toxic"].to_numpy()
    fold = sample["fold"][:1]
    held_out = sample["lot"].to_numpy() % _NUM_FOLDS == fold[0].as_py()
    dictionaries = train_dictionaries(texts.filter(~held_out), is_toxic[~held_out])
    gains = dictionaries.gains(texts.filter(held_out).to_pylist())
    return pa.table(
        {
            "fold": fold,
            "contents": [list(dictionaries)],
            "gains": pa.array([[g.tobytes() for g in gains]], pa.list_(pa.binary())),
            "toxic": pa.array([is_toxic[held_out]], pa.list_(pa.bool_())),
        }
    )


def _gain_log_likelihood_ratios(
    gains: list[np.ndarray], is_toxic: np.ndarray
) -> np.ndarray:
    """Return each gain's toxic/non-toxic log-likelihood ratio, forced to be non-decreasing."""
    counts = np.array(
        [np.bincount(g.clip(0, _MAX_GAIN), minlength=_MAX_GAIN + 1) for g in gains]
    )
    toxic, non_toxic = (counts[mask].sum(axis=0) + 1 for mask in (is_toxic, ~is_toxic))
    return np.maximum.accumulate(
        np.log(toxic / toxic.sum() * non_toxic.sum() / non_toxic)
    )


def _build_features(gains: list[np.ndarray], log_ratios: np.ndarray) -> np.ndarray:
    """Build per-text features: intercept, total log ratio, and its maximum subarray sum."""
    features = np.ones((len(gains), 3))
    for row, text_gains in zip(features, gains):
        cumulative = np.append(0, log_ratios[text_gains.clip(0, _MAX_GAIN)].cumsum())
        max_subarray_sum = (cumulative - np.minimum.accumulate(cumulative)).max()
        row[1:] = np.arcsinh([max(cumulative[-1], 0), max_subarray_sum])
    return features


def _fit_logistic(features: np.ndarray, labels: np.ndarray) -> np.ndarray:
    weights = np.zeros(features.shape[1])
    penalty = _RIDGE * np.eye(features.shape[1])
    for _ in range(_NEWTON_STEPS):
        probs = _sigmoid(features @ weights)
        hessian = (features.T * (probs * (1 - probs))) @ features + penalty
        weights += np.linalg.solve(
            hessian, features.T @ (labels - probs) - penalty @ weights
        )
    return weights


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2
