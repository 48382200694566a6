"""Rank documents by quality with a Bradley-Terry model and classify them with a quantile threshold.

The probability that one document is preferred to another is the logistic function of the difference of
their *strengths*, where a strength is a weighted sum of features derived only from the text.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hangarlake.llm.corpus import map_text_blocks, text_hash, texts
from hangarlake.llm.quality_features import (
    N_FEATURES,
    build_character_table,
    extract_text_features,
)
from hangarlake.llm.sampling import draw_sample
from hangarlake.operators.joins import lookup
from hangarlake.sources.scratch import materialize

QUALITY_THRESHOLD = 0.3
_RIDGE_PENALTY = 1e-3
_NEWTON_STEPS = 50
# Bin width and clipping range of the strength histogram, which together bound its size.
_GRID_STEP, _GRID_REACH = 1 / 64, 256


def classify_quality(
    docs_df: DataFrame,
    labels_df: DataFrame,
    max_pairs: int = 20_000,
    reject_share: float | None = None,
    pass_score: float = QUALITY_THRESHOLD,
) -> DataFrame:
    """Score the full text of each document and classify its quality.

    Returns ``doc_id``, ``text_hash``, ``strength``, ``score`` (0 to 1) and ``predicted`` (1 if the score
    is at least ``pass_score``).

    ``labels_df`` has ``doc_id`` and a ``quality`` of 0 or 1. The weights are fitted on at most
    ``max_pairs`` (good, bad) preference pairs; all other steps use the full dataset.
    The threshold is the ``reject_share`` quantile of all strengths, defaulting to the quantile with the
    highest label accuracy. The score is the logistic function of the strength, shifted so that the
    threshold maps to ``pass_score``.

    Null or blank texts get a null strength and a score of 0, and are excluded from training. Identical
    texts get identical results. Each input row produces one output row, including duplicates and rows
    with a null ID. Null labels are ignored, and a document with conflicting labels counts as bad.
    Unless both label classes are present, all non-blank texts tie and pass.
    """
    features_df = materialize(extract_document_features(docs_df))
    doc_labels = labels_df.filter("quality in (0, 1)").groupBy(
        F.col("doc_id").cast("bigint").alias("doc_id")
    )
    doc_labels = doc_labels.agg(F.min("quality").alias("quality"))
    valid_labels_df = materialize(
        doc_labels.join(features_df.filter("features is not null"), "doc_id", "semi")
    )
    weights = fit_bradley_terry(
        features_df, sample_preference_pairs(valid_labels_df, max_pairs), max_pairs
    )
    strength = F.expr(
        " + ".join(
            f"{weight!r}d * features[{i}]" for i, weight in enumerate(weights.tolist())
        )
    )
    strengths_df = features_df.select("doc_id", "text_hash", strength.alias("strength"))

    distribution = _StrengthDistribution(
        lookup(strengths_df, valid_labels_df, ["doc_id"])
    )
    threshold = distribution.quantile(
        distribution.best_reject_share() if reject_share is None else reject_share
    )
    logit = F.col("strength") - threshold + math.log(pass_score / (1 - pass_score))
    scored_df = strengths_df.withColumn(
        "score", F.coalesce(1 / (1 + F.exp(-logit)), F.lit(0.0))
    )
    return scored_df.withColumn("predicted", (F.col("score") >= pass_score).cast("int"))


def extract_document_features(docs_df: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``text_hash`` and ``features`` per document. ``features`` is null for null or blank text."""

    def featurize(block: pa.RecordBatch) -> dict:
        block_texts = block["text"].to_pylist()
        char_table = build_character_table(block_texts)
        features = pa.array(
            [extract_text_features(text, char_table) for text in block_texts],
            pa.list_(pa.float32()),
        )
        return {
            "doc_id": block["doc_id"],
            "text_hash": block["text_hash"],
            "features": features,
        }

    return map_text_blocks(
        texts(docs_df, text_hash()),
        featurize,
        "doc_id bigint, text_hash bigint, features array<float>",
    )


def sample_preference_pairs(labels_df: DataFrame, max_pairs: int) -> DataFrame:
    """Deterministically sample up to ``max_pairs`` pairs of ``better`` and ``worse`` document IDs."""
    class_counts = dict(labels_df.groupBy("quality").count().collect())

    def sample_doc_ids(quality: int) -> np.ndarray:
        class_df = labels_df.filter(F.col("quality") == quality).select("doc_id")
        ids = (
            draw_sample(class_df, max_pairs, class_counts.get(quality, 0))
            .toArrow()["doc_id"]
            .to_numpy()
        )
        return np.random.RandomState(quality).permutation(
            np.resize(ids, max_pairs if len(ids) else 0)
        )

    better = sample_doc_ids(1)
    worse = sample_doc_ids(0)
    pairs = pa.table({"better": better[: len(worse)], "worse": worse[: len(better)]})
    return labels_df.sparkSession.createDataFrame(pairs)


def fit_bradley_terry(
    features_df: DataFrame, preferences_df: DataFrame, max_pairs: int
) -> np.ndarray:
    """Fit weights that minimise the logistic loss on the feature differences of ``better`` and ``worse``.

    ``preferences_df`` may also contain human-annotated pairs. At most ``max_pairs`` pairs are used.
    """
    sample = draw_sample(
        preferences_df.select("better", "worse"), max_pairs, preferences_df.count()
    ).toArrow()
    ids_df = features_df.sparkSession.createDataFrame(sample).selectExpr(
        "explode(array(better, worse)) as doc_id"
    )
    matched_df = features_df.filter("features is not null").join(
        F.broadcast(ids_df), "doc_id", "semi"
    )
    feature_table = (
        matched_df.groupBy("doc_id").agg(F.min("features").alias("features")).toArrow()
    )
    row_idx = {
        doc_id: row for row, doc_id in enumerate(feature_table["doc_id"].to_pylist())
    }
    pairs = zip(sample["better"].to_pylist(), sample["worse"].to_pylist())
    rows = [
        (row_idx[better], row_idx[worse])
        for better, worse in pairs
        if better in row_idx and worse in row_idx
    ]
    if not rows:
        return np.zeros(N_FEATURES)
    feature_matrix = (
        feature_table["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, N_FEATURES)
    )
    better, worse = np.transpose(rows)
    return _minimise_logistic_loss(
        (feature_matrix[better] - feature_matrix[worse]).astype(float)
    )


def _minimise_logistic_loss(differences: np.ndarray) -> np.ndarray:
    """Fit weights using Newton's method with a ridge penalty on standardised features."""
    scale = np.sqrt(np.mean(differences**2, axis=0)) + 1e-3
    x = differences / scale
    weights = np.zeros(differences.shape[1])
    for _ in range(_NEWTON_STEPS):
        misrank_prob = (1 - np.tanh(x @ weights / 2)) / 2
        gradient = _RIDGE_PENALTY * weights - misrank_prob @ x / len(x)
        hessian = (x.T * (misrank_prob * (1 - misrank_prob))) @ x / len(
            x
        ) + _RIDGE_PENALTY * np.eye(len(weights))
        step = np.linalg.solve(hessian, gradient)
        weights -= step / max(1, np.linalg.norm(step))
        if np.abs(step).max() < 1e-9:
            break
    return weights / scale


class _StrengthDistribution:
    """Cumulative counts of all, good and bad documents below each candidate strength threshold."""

    def __init__(self, strengths_df: DataFrame):
        bin_col = F.expr(
            f"floor(least(greatest(strength, -{_GRID_REACH}), {_GRID_REACH}) / {_GRID_STEP}d) as cell"
        )
        histogram = strengths_df.filter("strength is not null").groupBy(bin_col)
        histogram = histogram.agg(
            F.count("*"),
            F.expr("count_if(quality = 1)"),
            F.expr("count_if(quality = 0)"),
        )
        bins, *counts = np.array(sorted(histogram.collect()), np.int64).reshape(-1, 4).T
        self._documents, self._good, self._bad = (
            np.concatenate([[0], np.cumsum(column)]) for column in counts
        )
        midpoints = (bins + 0.5) * _GRID_STEP
        self._cuts = np.concatenate(
            [
                midpoints[:1] - 1,
                (midpoints[:-1] + midpoints[1:]) / 2,
                midpoints[-1:] + 1,
            ]
        )

    def best_reject_share(self) -> float:
        """Return the fraction of all documents to reject that misclassifies the fewest labelled documents."""
        if not (self._good[-1] and self._bad[-1]):
            return 0.0
        errors = self._good + self._bad[-1] - self._bad
        candidates = np.flatnonzero(errors == errors.min())
        # Break ties with the most central threshold, which leaves the widest margin on both sides.
        best_index = candidates[
            np.argmin(
                np.abs(self._cuts[candidates] - self._cuts[candidates[[0, -1]]].mean())
            )
        ]
        return self._documents[best_index] / self._documents[-1]

    def quantile(self, fraction: float) -> float:
        """Return the strength below which ``fraction`` of the documents fall, as closely as ties allow."""
        nearest_index = np.argmin(
            np.abs(self._documents - fraction * self._documents[-1])
        )
        return float(self._cuts[nearest_index]) if len(self._cuts) else 0.0
