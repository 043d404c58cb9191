"""Document quality scoring with a pairwise preference model (Bradley and Terry, 1952).

A document's strength is a linear function of its text features. The probability that one document
is preferred to another is the sigmoid of their difference in strength. The features describe text
structure rather than vocabulary, so a single ranker works for all languages.
"""

import math
import string
import zlib
from collections import Counter
from dataclasses import dataclass
from operator import eq
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    exp,
    explode,
    lead,
    lit,
    percentile,
    pmod,
    sequence,
    struct,
    xxhash64,
    zip_with,
)
from pyspark.sql.types import ArrayType

from catalogrec.llm.corpus import text_bytes
from catalogrec.operators.joins import broadcast_if_small, lookup_join
from catalogrec.schemas import DOUBLE
from catalogrec.storage.scratch import materialize

BYTE_CLASSES = {
    "capitals": string.ascii_uppercase,
    "digits": string.digits,
    "sentence_marks": ".,;:'\"()-",
    "exclamations": "!?",
    "symbols": "#$%&*+/<=>@[\\]^_`{|}~",
    "line_breaks": "\n",
}
FEATURES = (
    *BYTE_CLASSES,
    "log_words",
    "log_word_length",
    "short_words",
    "repeated_words",
    "commonest_word",
    "doubled_words",
    "repeated_lines",
    "compression",
)
SHORT_WORD_LENGTHS = (2, 3)
PAIRING_BUCKET_SIZE = 64
STRENGTH_DECIMALS = 3


@dataclass(frozen=True)
class TrainingSettings:
    """Hyperparameters. Each fit collects at most ``max_examples`` hash-sampled pairs or labels."""

    max_examples: int = 100_000
    ridge: float = 1e-3
    newton_steps: int = 25


class QualityRanker(NamedTuple):
    """Weights for ``FEATURES``, plus the slope and intercept that map strength to log odds."""

    weights: tuple[float, ...]
    slope: float = 1.0
    intercept: float = 0.0

    def strength(self) -> Column:
        """Return the dot product of the ``features`` column and the weights."""
        return sum(col("features")[i] * weight for i, weight in enumerate(self.weights))


def add_text_features(docs: DataFrame) -> DataFrame:
    """Add ``features`` computed from the full ``text``. Null or empty text yields all zeros."""

    @arrow_udf(ArrayType(DOUBLE))
    def features_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            (_extract_features(text.as_py()) for text in texts), pa.list_(pa.float64())
        )

    return docs.withColumn("features", features_udf(text_bytes()))


def preferences_from_labels(labels: DataFrame, n_rounds: int = 4) -> DataFrame:
    """Build ``winner`` and ``loser`` pairs from ``doc_id`` and its ordinal ``label``.

    Each round hashes the documents into small buckets and pairs adjacent rows, so the number of
    pairs is linear in the number of labels. Ties and nulls produce no pairs.
    """
    valid_labels = labels.select("doc_id", "label").dropna().distinct()
    row_hash = xxhash64("draw", "doc_id")
    bucket = pmod(row_hash, lit(valid_labels.count() // PAIRING_BUCKET_SIZE + 1))
    current_doc = struct("label", "doc_id")
    next_doc = lead(current_doc).over(
        Window.partitionBy("draw", bucket).orderBy(row_hash, current_doc)
    )
    return (
        valid_labels.withColumn("draw", explode(sequence(lit(1), lit(n_rounds))))
        .select(current_doc.alias("own"), next_doc.alias("rival"))
        .filter("own.label != rival.label AND own.doc_id != rival.doc_id")
        .selectExpr(
            "greatest(own, rival).doc_id AS winner", "least(own, rival).doc_id AS loser"
        )
    )


def train_ranker(
    features_df: DataFrame,
    preferences: DataFrame,
    settings: TrainingSettings = TrainingSettings(),
) -> QualityRanker:
    """Fit a logistic regression on the feature differences between ``winner`` and ``loser``.

    Pairs with an unknown or null id are skipped. Duplicate ids resolve to the smallest feature
    vector. If there are no pairs, all documents get the same strength.
    """
    pairs = _sample_by_hash(
        preferences.select("winner", "loser").dropna(), settings.max_examples
    )
    ids = pairs.select(explode(array("winner", "loser")).alias("doc_id"))
    feature_lookup = materialize(
        _lookup_features(features_df, ids, 2 * settings.max_examples)
    )
    for side in ("winner", "loser"):
        pairs = lookup_join(pairs, feature_lookup.toDF(side, f"of_{side}"), side)
    feature_diff = zip_with(
        "of_winner", "of_loser", lambda winner, loser: winner - loser
    )
    differences = _to_feature_matrix(
        pairs.select(feature_diff.alias("lead")).toArrow()["lead"]
    )
    # Fix the summation order so that the weights do not depend on partitioning.
    differences = differences[np.lexsort(differences.T)]
    return QualityRanker(
        tuple(_fit_logistic(differences, np.ones(len(differences)), settings).tolist())
    )


def calibrate(
    ranker: QualityRanker,
    features_df: DataFrame,
    labels: DataFrame,
    settings: TrainingSettings = TrainingSettings(),
) -> QualityRanker:
    """Calibrate scores to the probability of ``label`` 1 (Platt, 1999), preserving the ranking."""
    sampled_labels = _sample_by_hash(
        labels.select("doc_id", "label").dropna(), settings.max_examples
    )
    feature_lookup = _lookup_features(
        features_df, sampled_labels.select("doc_id"), settings.max_examples
    )
    examples = lookup_join(sampled_labels, feature_lookup, "doc_id").toArrow()
    if not len(examples):
        return ranker
    examples = examples.sort_by([("doc_id", "ascending"), ("label", "ascending")])
    strengths = _to_feature_matrix(examples["features"]) @ ranker.weights
    inputs = np.column_stack([strengths - strengths.mean(), np.ones(len(strengths))])
    slope, bias = _fit_logistic(
        inputs, examples["label"].to_numpy() == 1, settings
    ).tolist()
    slope = max(slope, 0.0)
    return ranker._replace(
        slope=slope, intercept=bias - slope * float(strengths.mean())
    )


def score_documents(
    features_df: DataFrame, ranker: QualityRanker, drop_share: float
) -> DataFrame:
    """Add ``strength``, a ``score`` in [0, 1], and ``kept`` (false for the bottom ``drop_share``).

    The threshold is the exact quantile of all strengths, rounded to three decimals; rows equal to
    it are kept. ``features_df`` is read twice, so it should be materialized. Null and empty texts
    have strength 0, duplicate rows get the same score, existing output columns are overwritten,
    and empty input yields empty output.
    """
    strength = ranker.strength()
    rounded = F.round(strength, STRENGTH_DECIMALS)
    threshold = features_df.agg(percentile(rounded, drop_share)).first()[0]
    score = 1 / (1 + exp(-(strength * ranker.slope + ranker.intercept)))
    return features_df.withColumns(
        {"strength": strength, "score": score, "kept": rounded >= threshold}
    )


def _extract_features(text: bytes) -> list[float]:
    """Compute the feature vector. Ratios are square-root transformed to amplify small values."""
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    n_bytes = max(len(text), 1)
    n_words = max(len(words), 1)
    byte_counts = np.bincount(np.frombuffer(text, np.uint8), minlength=256).tolist()
    word_counts = Counter(words)
    length_counts = Counter(map(len, words))
    ratios = {
        name: sum(byte_counts[code] for code in chars.encode()) / n_bytes
        for name, chars in BYTE_CLASSES.items()
    } | {
        "short_words": sum(length_counts[length] for length in SHORT_WORD_LENGTHS)
        / n_words,
        "repeated_words": (len(words) - len(word_counts)) / n_words,
        "commonest_word": (max(word_counts.values(), default=1) - 1) / n_words,
        "doubled_words": sum(map(eq, words, words[1:])) / n_words,
        "repeated_lines": (len(lines) - len(set(lines))) / max(len(lines), 1),
        "compression": max(1 - len(zlib.compress(text, 1)) / n_bytes, 0),
    }
    features = {name: math.sqrt(ratio) for name, ratio in ratios.items()} | {
        "log_words": math.log1p(len(words)),
        "log_word_length": math.log1p(
            math.sumprod(length_counts, length_counts.values()) / n_words
        ),
    }
    return [features[name] for name in FEATURES]


def _lookup_features(features_df: DataFrame, ids: DataFrame, max_ids: int) -> DataFrame:
    """Return one feature row per requested id, filtering the corpus before the shuffle."""
    matched = features_df.join(broadcast_if_small(ids, max_ids), "doc_id", "left_semi")
    return matched.groupBy("doc_id").agg(F.min("features").alias("features"))


def _sample_by_hash(df: DataFrame, max_rows: int) -> DataFrame:
    """Materialize up to ``max_rows`` lowest-hash rows, sorting only about twice that many."""
    row_hash = pmod(xxhash64(*df.columns), lit(max(df.count(), 1)))
    return materialize(
        df.filter(row_hash < 2 * max_rows)
        .orderBy(row_hash, *df.columns)
        .limit(max_rows)
    )


def _to_feature_matrix(features: pa.ChunkedArray) -> np.ndarray:
    return features.combine_chunks().flatten().to_numpy().reshape(-1, len(FEATURES))


def _fit_logistic(
    inputs: np.ndarray, targets: np.ndarray, settings: TrainingSettings
) -> np.ndarray:
    """Minimise mean log loss by Newton's method, with an L2 penalty on the standardised weights."""
    n_samples = max(len(inputs), 1)
    n_features = inputs.shape[1]
    scales = np.sqrt((inputs**2).sum(axis=0) / n_samples)
    scales[scales < 1e-9] = 1
    inputs = inputs / scales
    weights = np.zeros(n_features)
    for _ in range(settings.newton_steps):
        probs = 0.5 + np.tanh(inputs @ weights / 2) / 2
        gradient = inputs.T @ (probs - targets) / n_samples + settings.ridge * weights
        hessian = (inputs.T * (probs * (1 - probs))) @ inputs / n_samples
        weights -= np.linalg.solve(
            hessian + settings.ridge * np.eye(n_features), gradient
        )
    return weights / scales
