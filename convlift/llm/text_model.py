"""Two logistic regression models that predict a document's quality and toxicity from a few features of its text."""

from __future__ import annotations

import re
import string
from collections.abc import Mapping
from dataclasses import dataclass
from math import log, sqrt
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    broadcast,
    col,
    count,
    desc,
    explode,
    lit,
    pmod,
    xxhash64,
)

from convlift.sources.store import stored

LABELS = ("quality", "toxic")

# Byte classes whose proportions are used as features: uppercase letters, digits, prose punctuation and other symbols.
BYTE_CLASSES = [
    list(chars.encode())
    for chars in (string.ascii_uppercase, string.digits, ".,;:?", "!#$%&*<=>@^_|~")
]
FEATURE_NAMES = (
    "capitals",
    "digits",
    "punctuation",
    "symbols",
    "doubled_tokens",
    "repeated_pairs",
    "lexicon_words",
    "token_length",
    "tokens",
)
LETTERS = re.compile(r"[^\W\d_]+")

# Minimum toxic fraction of the texts containing a word for it to enter the lexicon, smoothed with one non-toxic text.
LEXICON_PRECISION = 0.7
# Pseudo-count added to the denominator of the lexicon hit rate, so one chance hit in a short text has little effect.
LEXICON_SMOOTHING = 100
L2_PENALTY = 1.0
NEWTON_STEPS = 30


@dataclass(frozen=True)
class LogisticModel:
    """A logistic regression over `FEATURE_NAMES`. ``base_odds`` is the label's log odds in the training examples."""

    weights: tuple[float, ...]
    intercept: float
    base_odds: float

    def log_odds(self, features: Column) -> Column:
        """Return the predicted log odds, or null if the features are null."""
        return sum(
            (features[i] * weight for i, weight in enumerate(self.weights)),
            lit(self.intercept),
        )


@dataclass(frozen=True)
class TextModel:
    """A toxicity lexicon and one logistic model for each of `LABELS`."""

    lexicon: frozenset[str]
    heads: Mapping[str, LogisticModel]


def extract_text_features(text: Column, lexicon: frozenset[str]) -> Column:
    """Return the feature vector in `FEATURE_NAMES` order, or null if the text is null or blank."""

    def featurize_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_compute_features(text.as_py() or b"", lexicon) for text in texts],
            pa.list_(pa.float64()),
        )

    return arrow_udf(featurize_batch, "array<double>")(text.cast("binary"))


def fit_text_model(
    documents: DataFrame,
    labels: DataFrame,
    *,
    max_examples: int = 20_000,
    lexicon_size: int = 5_000,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> TextModel:
    """Fit the models on at most ``max_examples`` labeled documents, sampled by a hash of their id.

    ``labels`` contains the id and the `LABELS` columns as 0 or 1. A null label is excluded from that label's model
    only, and labels for duplicate ids or texts are averaged. A model with no labels is neutral. To avoid overfitting
    to the lexicon, it is learned on two thirds of the examples and the toxicity model is fit on the held-out third.
    """
    texts = documents.select(col(id_column).alias("id"), col(text_column).alias("text"))
    label_means = [avg(col(label).cast("double")).alias(label) for label in LABELS]
    labeled = (
        labels.groupBy(col(id_column).alias("id"))
        .agg(*label_means)
        .join(texts.select("id").distinct(), "id")
    )
    sampled = broadcast(labeled.orderBy(xxhash64("id")).limit(max_examples))
    examples = stored(texts.join(sampled, "id").groupBy("text").agg(*label_means))

    text_hash = xxhash64("text")
    held_out = pmod(text_hash, lit(3)) == 0
    lexicon = _fit_lexicon(examples.filter(~held_out), lexicon_size)
    featurized = examples.select(
        text_hash.alias("draw"),
        held_out.alias("held_out"),
        *LABELS,
        extract_text_features(col("text"), lexicon).alias("measures"),
    )
    rows = (
        stored(featurized)
        .filter("measures IS NOT NULL")
        .orderBy("draw")
        .take(max_examples)
    )
    training_rows = {"quality": rows, "toxic": [row for row in rows if row.held_out]}
    return TextModel(
        lexicon, {label: _fit_logistic(training_rows[label], label) for label in LABELS}
    )


def _tokenize(text: bytes) -> list[str]:
    return LETTERS.findall(text.decode(errors="replace").lower())


def _compute_features(text: bytes, lexicon: frozenset[str]) -> list[float] | None:
    tokens = text.split()
    if not tokens:
        return None
    byte_counts = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    n_tokens = len(tokens)
    ratios = [byte_counts[byte_class].sum() / len(text) for byte_class in BYTE_CLASSES]
    ratios.append(sum(map(eq, tokens, tokens[1:])) / n_tokens)
    ratios.append((n_tokens - 1 - len(set(zip(tokens, tokens[1:])))) / n_tokens)
    ratios.append(
        sum(map(lexicon.__contains__, _tokenize(text))) / (n_tokens + LEXICON_SMOOTHING)
    )
    return [*map(sqrt, ratios), log(len(text) / n_tokens), log(n_tokens)]


def _fit_lexicon(examples: DataFrame, max_size: int) -> frozenset[str]:
    def get_distinct_words(texts: pa.Array) -> pa.Array:
        return pa.array(
            [list(set(_tokenize(text.as_py() or b""))) for text in texts],
            pa.list_(pa.string()),
        )

    words = explode(
        arrow_udf(get_distinct_words, "array<string>")(col("text").cast("binary"))
    ).alias("word")
    counts = examples.select(words, "toxic").groupBy("word")
    counts = counts.agg(F.sum("toxic").alias("toxic"), count("toxic").alias("texts"))
    toxic_words = counts.filter(col("toxic") >= LEXICON_PRECISION * (col("texts") + 1))
    return frozenset(
        row.word for row in toxic_words.orderBy(desc("toxic"), "word").take(max_size)
    )


def _fit_logistic(rows: list, label: str) -> LogisticModel:
    """Fit an L2-regularized logistic regression on standardized features using Newton's method."""
    rows = [row for row in rows if row[label] is not None]
    if not rows:
        return LogisticModel((0.0,) * len(FEATURE_NAMES), 0.0, 0.0)
    features = np.array([row.measures for row in rows])
    targets = np.array([row[label] for row in rows])
    mean = features.mean(axis=0)
    scale = np.maximum(features.std(axis=0), 0.01)
    design = np.column_stack([(features - mean) / scale, np.ones(len(rows))])
    coefs = np.zeros(design.shape[1])
    for _ in range(NEWTON_STEPS):
        probs = (1 + np.tanh(design @ coefs / 2)) / 2
        hessian = (design.T * (probs * (1 - probs))) @ design + L2_PENALTY * np.eye(
            len(coefs)
        )
        coefs -= np.linalg.solve(
            hessian, design.T @ (probs - targets) + L2_PENALTY * coefs
        )
    weights = coefs[:-1] / scale
    base_log_odds = log((targets.sum() + 1) / (len(rows) - targets.sum() + 1))
    return LogisticModel(
        tuple(weights.tolist()), float(coefs[-1] - weights @ mean), base_log_odds
    )
