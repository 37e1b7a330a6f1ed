"""Document quality by regularised quadratic discriminant analysis.

A document is described by about a dozen statistics of its whole text (length, repetition, characters,
lines), transformed so that each class is close to a normal distribution. Both classes get a mean and
a covariance shrunk towards its diagonal. The score is the logistic of the difference of the two log
densities, each computed from a Cholesky factor kept in the model, scaled on rows that the densities
did not see.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabprice.llm.corpus import fold_of, labelled_sample, read_corpus

SAMPLE_ROWS = 12_000  # most labelled documents used in a fit
GOOD = 0.7  # score from which a document counts as good
SHRINKAGE = 0.1
PIECE = 1 << 20  # characters classified at a time
_KINDS = 5  # space, letter in lower case or without case, capital, digit, other


@lru_cache(maxsize=1)
def _kinds() -> np.ndarray:
    """Kind of every code point."""

    def kind(c: str) -> int:
        return 0 if c.isspace() else 2 if c.isupper() else 1 if c.isalpha() else 3 if c.isdigit() else 4

    return np.fromiter((kind(chr(i)) for i in range(0x110000)), np.uint8, 0x110000)


def _characters(text: str) -> np.ndarray:
    """Number of characters of each kind in a whole text."""
    total = np.zeros(_KINDS)
    for start in range(0, len(text), PIECE):
        code = np.frombuffer(text[start : start + PIECE].encode("utf-32-le", "replace"), np.uint32)
        total += np.bincount(_kinds()[code], minlength=_KINDS)
    return total


def text_statistics(text: str | None) -> list[float]:
    """Transformed statistics of one text; an empty or NULL text is described by zero counts."""
    text = text or ""
    words, lines = text.split(), [x for x in text.split("\n") if x]
    counts, (_, lower, upper, digits, other) = Counter(words), _characters(text)
    n, seen, m = max(len(words), 1), max(lower + upper + digits + other, 1.0), max(len(lines), 1)
    repeats = sum(map(str.__eq__, words, words[1:]))
    root = lambda share: float(np.sqrt(max(share, 0.0)))
    return [
        float(np.log1p(len(words))),
        float(np.log1p(seen / n)),
        float(np.log1p(len(counts)) / np.log1p(n)),
        root(max(counts.values(), default=0) / n),
        root(repeats / n),
        root(upper / max(lower + upper, 1.0)),
        root(digits / seen),
        root(other / seen),
        root(1 - len(set(lines)) / m) if lines else 0.0,
        float(np.log1p(n / m)),
        root(text.count("|") / n),
        root((text.count(".") + text.count("?")) / n),
    ]


@dataclass
class QualityModel:
    """Means, inverse Cholesky factors and log determinants of both classes, and the score's scale."""

    centre: np.ndarray
    spread: np.ndarray
    means: np.ndarray
    factors: np.ndarray
    log_determinants: np.ndarray
    slope: float = 1.0
    offset: float = 0.0

    def log_ratio(self, statistics: np.ndarray) -> np.ndarray:
        """Log density under class 1 minus that under class 0, one value per row."""
        z = (statistics - self.centre) / self.spread
        density = [
            -0.5 * np.sum(((z - self.means[k]) @ self.factors[k].T) ** 2, axis=1) - 0.5 * self.log_determinants[k]
            for k in (0, 1)
        ]
        return density[1] - density[0]

    def probability(self, statistics: np.ndarray) -> np.ndarray:
        signed = self.log_ratio(statistics)
        evidence = np.sign(signed) * np.log1p(np.abs(signed))
        return 1 / (1 + np.exp(-np.clip(self.slope * evidence + self.offset, -40, 40)))

    def score(self, text: str | Column) -> Column:
        """Probability (0 to 1) that a text is good; NULL and empty texts are scored by their zero counts."""
        model = self

        @F.pandas_udf("double")
        def quality(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            for batch in batches:
                rows = np.array([text_statistics(t) for t in batch]).reshape(len(batch), -1)
                yield pd.Series(model.probability(rows) if len(rows) else [], dtype=float)

        return quality(F.col(text) if isinstance(text, str) else text)


def _logistic(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and offset of a lightly penalised one-variable logistic regression, by Newton steps."""
    w, design = np.array([1.0, 0.0]), np.column_stack([x, np.ones(len(x))])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(design @ w, -40, 40)))
        step = np.linalg.solve(
            design.T @ (design * (p * (1 - p))[:, None]) + 1e-3 * np.eye(2), design.T @ (y - p) - 1e-3 * (w - [1, 0])
        )
        w = w + np.clip(step, -2, 2)
    return float(w[0]), float(w[1])


def fit_discriminant(statistics: np.ndarray, labels: np.ndarray, shrinkage: float = SHRINKAGE) -> QualityModel:
    """Fit the densities on four fifths of the rows and the score's scale on the rest."""
    if len(set(labels)) < 2:
        raise ValueError("both labels are needed to fit a quality model")
    held = np.arange(len(labels)) % 5 == 0
    if len(set(labels[~held])) < 2 or len(set(labels[held])) < 2:
        held = np.zeros(len(labels), bool)
    rows, known = statistics[~held], labels[~held]
    centre, spread = rows.mean(0), rows.std(0) + 1e-6
    z, means, factors, determinants = (rows - centre) / spread, [], [], []
    for k in (0, 1):
        own = z[known == k]
        covariance = np.cov(own, rowvar=False, bias=True) if len(own) > 1 else np.eye(z.shape[1])
        covariance = (1 - shrinkage) * covariance + shrinkage * np.diag(np.diag(covariance)) + 0.01 * np.eye(z.shape[1])
        lower = np.linalg.cholesky(covariance)
        means.append(own.mean(0))
        factors.append(np.linalg.inv(lower))
        determinants.append(2 * np.log(np.diag(lower)).sum())
    model = QualityModel(centre, spread, np.array(means), np.array(factors), np.array(determinants))
    tuned, truth = (statistics[held], labels[held]) if held.any() else (statistics, labels)
    signed = model.log_ratio(tuned)
    model.slope, model.offset = _logistic(np.sign(signed) * np.log1p(np.abs(signed)), truth.astype(float))
    return model


def fit_quality(sample: DataFrame) -> QualityModel:
    """Fit on ``doc_id, text, label`` rows. Only their statistics reach the driver, so bound the sample."""

    @F.pandas_udf("array<double>")
    def statistics(text: pd.Series) -> pd.Series:
        return pd.Series([text_statistics(t) for t in text])

    found = sample.select("doc_id", "label", statistics("text").alias("x")).toPandas().sort_values("doc_id")
    if found.empty:
        raise ValueError("no labelled document to fit a quality model on")
    return fit_discriminant(np.stack(found["x"].to_list()), found["label"].to_numpy())


def score_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, learned from three quarters of the labelled ones.

    Returns ``doc_id, held_out, score, predicted``, one row per row of ``documents``.
    """
    docs, fold = read_corpus(spark, data_dir, "documents"), fold_of("doc_id", 4)
    if docs.isEmpty():
        return spark.createDataFrame([], "doc_id long, held_out boolean, score double, predicted int")
    sample = labelled_sample(docs, read_corpus(spark, data_dir, "labels"), "quality", SAMPLE_ROWS, fold != 2)
    scored = docs.select(
        "doc_id", F.coalesce(fold == 2, F.lit(False)).alias("held_out"), fit_quality(sample).score("text").alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= GOOD).cast("int"))
