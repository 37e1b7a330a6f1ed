"""Toxicity scores from gradient-boosted trees over dense features, calibrated by isotonic regression.

The features of a whole text are densities of a lexicon, how close its entries stand to second-person
words, and the rates of capitals, exclamation, and obfuscated words such as ``id1ot``. The lexicon is learned from
the labelled sample: beginnings of words that are much more frequent in toxic documents than in others,
so it follows every language and inflection in the corpus. Spark ML fits and applies the trees and the
calibration.
"""

from __future__ import annotations

import math
import re
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabprice.llm.corpus import fold_of, labelled_sample, read_corpus
from tabprice.llm.words import WORD, Memo

SAMPLE_ROWS = 12_000  # most labelled documents used in a fit
TOXIC = 0.5  # score from which a document counts as toxic
STEM_LENGTHS = range(3, 9)
MIN_TOXIC_DOCS = 4  # toxic sample documents that must hold a lexicon entry
COUNTED_AT_ONCE = 200_000  # word beginnings that a task counts before it hands them on
WEAK, STRONG = math.log(4), math.log(25)  # log odds of weak and strong lexicon entries
NEAR = 6  # words between an entry and a second-person word
#: Second-person words in English, German, French and Spanish.
SECOND_PERSON = frozenset(
    "you your yours yourself u ur du dich dir dein deine euch euer ihr tu te toi ton ta tes vous votre vos "
    "tú ti tus usted ustedes vosotros".split()
)
#: Characters written in place of letters.
LOOKALIKES = str.maketrans("013457@$!", "oieastasi")
OBFUSCATED = re.compile(r"(?<!\S)[^\W\d_]+[0-9@$!*][0-9@$!*]*[^\W\d_]+\b")


def _stems(word: str) -> set[str]:
    """The beginnings of a word, and the whole word marked by a final ``$``."""
    return {word[:n] for n in STEM_LENGTHS if n <= len(word)} | {word + "$"}


def _near_copy_key(text: str) -> int:
    """The smallest hash of any five successive words: near copies mostly share it."""
    words = WORD.findall(text.lower())
    return min((zlib.crc32(" ".join(words[i : i + 5]).encode()) for i in range(max(1, len(words) - 4))))


def learn_lexicon(sample: DataFrame) -> dict[str, float]:
    """Log odds of word beginnings that mark toxic documents, from ``text, label`` rows.

    An entry stands in at least one of 200 toxic documents, so the lexicon's size follows the number of words in a
    document, not that of documents.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        docs = Counter()

        def counted() -> pd.DataFrame:
            rows = [(stem, label, n) for (stem, label), n in docs.items()]
            docs.clear()
            return pd.DataFrame(rows, columns=["stem", "label", "docs"])

        for batch in batches:
            for text, label in zip(batch["text"], batch["label"]):
                stems = set().union(*map(_stems, set(WORD.findall(text.lower()))))
                docs.update((stem, label) for stem in stems)
                if len(docs) >= COUNTED_AT_ONCE:
                    yield counted()
        yield counted()

    sizes = {r["label"]: r["count"] for r in sample.groupBy("label").count().collect()}
    toxic, clean = sizes.get(1, 0), sizes.get(0, 0)
    marked = F.sum(F.when(F.col("label") == 1, F.col("docs")).otherwise(0))
    elsewhere = F.sum(F.when(F.col("label") == 0, F.col("docs")).otherwise(0))
    odds = F.log(F.col("marked") / toxic / ((F.col("elsewhere") + 0.5) / (clean + 1)))
    found = (
        sample.select("text", "label")
        .mapInPandas(count, "stem string, label int, docs long")
        .groupBy("stem")
        .agg(marked.alias("marked"), elsewhere.alias("elsewhere"))
        .where(F.col("marked") >= max(MIN_TOXIC_DOCS, toxic // 200))
        .select("stem", odds.alias("odds"))
        .where(F.col("odds") >= WEAK)
    )
    return {r["stem"]: r["odds"] for r in found.collect()}


def toxicity_features(text: str | None, weight_of: Memo) -> list[float]:
    """Dense features of one text; ``weight_of`` gives the lexicon weight of a lower-case word."""
    text = text or ""
    lowered = text.lower()
    words = WORD.findall(lowered)
    weights = np.fromiter(map(weight_of.__getitem__, words), float, len(words))
    n, strong = max(len(words), 1), np.flatnonzero(weights >= STRONG)
    near = 0
    for i in strong:
        near += not SECOND_PERSON.isdisjoint(words[max(0, i - NEAR) : i + NEAR + 1])
    hidden = OBFUSCATED.findall(lowered)
    revealed = sum(weight_of[w.translate(LOOKALIKES)] >= STRONG for w in hidden)
    return [
        (len(strong) + revealed) / n,
        math.log1p(len(strong) + revealed),
        float(np.count_nonzero(weights)) / n,
        float(weights.sum()) / n,
        float(weights.max(initial=0.0)),
        near / n,
        sum(map(str.isupper, WORD.findall(text))) / n if not text.islower() else 0.0,
        (text.count("!") + text.count("?")) / n,
        len(hidden) / n,
        revealed / n,
        math.log1p(len(words)),
    ]


@dataclass
class ToxicityModel:
    """A learned lexicon with the trees and the calibration fitted on its features."""

    lexicon: dict[str, float]
    trees: GBTClassificationModel | None = None
    calibration: IsotonicRegressionModel | None = None

    def features(self, rows: DataFrame, text: str = "text") -> DataFrame:
        """Add the vector ``features`` of the column ``text`` and drop nothing."""
        lexicon = self.lexicon

        @F.pandas_udf("array<double>")
        def dense(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            weight_of = Memo(lambda word: max((lexicon.get(stem, 0.0) for stem in _stems(word)), default=0.0))
            for batch in batches:
                yield pd.Series([toxicity_features(text, weight_of) for text in batch])

        return rows.withColumn("features", array_to_vector(dense(text)))

    def _raw(self, featured: DataFrame) -> DataFrame:
        found = self.trees.transform(featured)
        return found.withColumn("raw", vector_to_array("probability")[1])

    def score(self, docs: DataFrame) -> DataFrame:
        """``row struct, score double``: every input row whole, with its calibrated score from 0 to 1.

        NULL and empty texts are scored by their zero counts. Input columns may have any names.
        """
        rows = docs.select(F.struct(*[docs[f"`{c}`"] for c in docs.columns]).alias("row"))
        scored = self.calibration.transform(self._raw(self.features(rows, "row.text")))
        return scored.select("row", F.least(F.lit(1.0), F.greatest(F.lit(0.0), "calibrated")).alias("score"))


def fit_toxicity(sample: DataFrame) -> ToxicityModel:
    """Fit on ``doc_id, text, label`` rows; bound the sample. One of several near copies is used."""
    key = F.pandas_udf(lambda texts: pd.Series([_near_copy_key(t) for t in texts], dtype="int64"), "long")
    distinct = sample.withColumn("key", key("text")).groupBy("key").agg(
        F.min_by(F.struct("doc_id", "text", "label"), "doc_id").alias("row")
    )
    distinct = distinct.select("row.*").persist()
    if distinct.select("label").distinct().count() < 2:
        distinct.unpersist()
        raise ValueError("both labels are needed to fit a toxicity model")
    model = ToxicityModel(learn_lexicon(distinct))
    featured = model.features(distinct).select("doc_id", "label", "features").persist()
    tuning = F.pmod(F.xxhash64("doc_id", F.lit("calibration")), F.lit(5)) == 0
    model.trees = GBTClassifier(labelCol="label", maxIter=20, maxDepth=3, stepSize=0.3, seed=7).fit(featured.where(~tuning))
    held = model._raw(featured.where(tuning))
    if held.limit(1).count() == 0:
        held = model._raw(featured)
    model.calibration = IsotonicRegression(featuresCol="raw", labelCol="label", predictionCol="calibrated").fit(
        held.select("raw", F.col("label").cast("double"))
    )
    featured.unpersist()
    distinct.unpersist()
    return model


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from four fifths of the labelled ones.

    Returns ``doc_id, held_out, score, predicted``, one row per row of ``documents``.
    """
    docs, fold = read_corpus(spark, data_dir, "documents"), fold_of("doc_id", 5)
    if docs.isEmpty():
        return spark.createDataFrame([], "doc_id long, held_out boolean, score double, predicted int")
    sample = labelled_sample(docs, read_corpus(spark, data_dir, "labels"), "toxic", SAMPLE_ROWS, fold != 0)
    scored = fit_toxicity(sample).score(docs.select("doc_id", "text"))
    return scored.select(
        "row.doc_id",
        F.coalesce(fold_of(F.col("row.doc_id"), 5) == 0, F.lit(False)).alias("held_out"),
        "score",
        (F.col("score") >= TOXIC).cast("int").alias("predicted"),
    )


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the documents that are not toxic; columns stay as they are.

    The model is fitted on all labelled documents among ``docs``. An empty table stays empty.
    """
    if docs.isEmpty():
        return docs
    sample = labelled_sample(docs, read_corpus(spark, data_dir, "labels"), "toxic", SAMPLE_ROWS, F.lit(True))
    return fit_toxicity(sample).score(docs).where(F.col("score") < TOXIC).select("row.*")
