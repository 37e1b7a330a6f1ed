"""Language identification by the nearest of several TF-IDF centroids per language.

A text becomes a vector of hashed letter n-grams (one to three letters, word edges included),
weighted by ``(1 + log tf) * idf`` and scaled to length one. Each language has a few centroids, found by
spherical k-means on a bounded sample of its documents. A text gets the language of the centroid with
the largest cosine. It is rejected when it has no letter, or when its cosine lies far below what texts
of that language and length have to centroids learned without them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabprice.llm.corpus import bound_batches, fold_of, read_corpus

BUCKETS = 4096
SAMPLE_PER_LANGUAGE = 2000  # expected number of training documents for each language
CENTROIDS = 4
PIECE = 1 << 20  # characters hashed at a time, which bounds memory on very long texts
LENGTH_EDGES = np.array([8, 32, 128, 512])  # letters; each range has its own rejection floor
ENOUGH = 20  # texts that show how low the cosines of a length range go
UNKNOWN = "und"


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """True for every code point that is a letter."""
    return np.fromiter((chr(i).isalpha() for i in range(0x110000)), bool, 0x110000)


def _ngram_counts(text: str) -> tuple[np.ndarray, int]:
    """Hashed n-gram counts of a whole text, and its number of letters."""
    counts, letters = np.zeros(BUCKETS, np.int64), 0
    for start in range(0, len(text), PIECE):
        piece = text[start : start + PIECE].lower()
        code = np.frombuffer(piece.encode("utf-32-le", "replace"), np.uint32)
        known = _letters()[code]
        letters += int(known.sum())
        code = np.where(known, code, 32).astype(np.uint64)
        code = np.concatenate(([np.uint64(32)], code, [np.uint64(32)]))
        code = code[np.concatenate(([True], (code[1:] != 32) | (code[:-1] != 32)))]
        one = code * np.uint64(0x9E3779B97F4A7C15)
        two = one[:-1] * np.uint64(31) + one[1:]
        three = two[:-1] * np.uint64(31) + one[2:]
        for grams in (one, two, three):
            counts += np.bincount((grams >> np.uint64(40)) % np.uint64(BUCKETS), minlength=BUCKETS)
    return counts, letters


def _vectors(texts: list[str], idf: np.ndarray | None) -> tuple[np.ndarray, np.ndarray]:
    """One row per text (unit length unless ``idf`` is None, which keeps plain weights), and letters."""
    rows, letters = np.zeros((len(texts), BUCKETS), np.float32), np.zeros(len(texts), np.int64)
    for i, text in enumerate(texts):
        counts, letters[i] = _ngram_counts(text)
        used = np.flatnonzero(counts)
        rows[i, used] = 1 + np.log(counts[used])
    if idf is not None:
        rows *= idf
        rows /= np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-12)
    return rows, letters


def _cluster(rows: np.ndarray, k: int, rounds: int = 12) -> np.ndarray:
    """Spherical k-means with farthest-first starts; returns unit centroids."""
    centres = [rows.mean(0)]
    while len(centres) < min(k, len(rows)):
        centres.append(rows[np.argmin(np.max(rows @ np.array(centres).T, axis=1))])
    centres = np.array(centres)
    for _ in range(rounds):
        nearest = np.argmax(rows @ centres.T, axis=1)
        centres = np.array([rows[nearest == j].mean(0) for j in np.unique(nearest)])
        centres /= np.maximum(np.linalg.norm(centres, axis=1, keepdims=True), 1e-12)
    return centres


def _low_cosines(texts: list[str], rows: np.ndarray, letters: np.ndarray, k: int, idf: np.ndarray) -> list[float]:
    """For each length range, a cosine that few texts of one language stay below; NaN if there is a single text.

    Each half of the texts is compared with the centroids of the other half. A range with few texts also takes the
    openings of longer ones, and then shorter texts, whose cosines are lower.
    """
    found: list[list[float]] = [[] for _ in range(len(LENGTH_EDGES) + 1)]
    opened: list[list[float]] = [[] for _ in found]
    ranges, edges = np.searchsorted(LENGTH_EDGES, letters, "right"), [1, *LENGTH_EDGES]
    few = np.bincount(ranges, minlength=len(found)) < ENOUGH
    for half in (0, 1) if len(texts) > 1 else ():
        centres = _cluster(rows[1 - half :: 2], k)
        for r, cosine in zip(ranges[half::2], np.max(rows[half::2] @ centres.T, axis=1)):
            found[r].append(float(cosine))
        for r in np.flatnonzero(few[:-1]):
            longer = [i for i in range(half, len(texts), 2) if ranges[i] > r]
            cut = [texts[i][: edges[r] + i % (edges[r + 1] - edges[r])] for i in longer]
            parts, held = _vectors(cut, idf)
            opened[r].extend(np.max(parts[held > 0] @ centres.T, axis=1).tolist())
    lows = []
    for r in range(len(found)):
        cosines = found[r] + opened[r]
        if len(cosines) < ENOUGH:
            cosines = cosines + [c for shorter in found[:r] for c in shorter]
        lows.append(float(np.quantile(cosines, 0.01)) if cosines else np.nan)
    return lows


@dataclass
class LanguageModel:
    """Centroids with their languages and rejection floors (one for each length range), and the n-gram weights."""

    languages: list[str]
    centroids: np.ndarray
    idf: np.ndarray
    floors: np.ndarray

    def predict(self, text: str | Column) -> Column:
        """``struct<lang string, score double, rejected boolean>`` for a text column.

        NULL, empty and letterless texts give ``und``, 0 and true. ``score`` is the cosine to the
        nearest centroid; equal cosines go to the language that sorts first.
        """
        languages, centroids, idf, floors = np.array(self.languages, object), self.centroids, self.idf, self.floors

        @F.pandas_udf("lang string, score double, rejected boolean")
        def classify(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                parts = []
                for start in range(0, len(batch), 256):
                    texts = [t or "" for t in batch.iloc[start : start + 256]]
                    rows, letters = _vectors(texts, idf)
                    cosines = rows @ centroids.T
                    best = np.argmax(cosines, axis=1)
                    score = np.clip(cosines[np.arange(len(texts)), best].astype(float), 0, 1)
                    rejected = (letters == 0) | (score < floors[best, np.searchsorted(LENGTH_EDGES, letters, "right")])
                    parts.append(
                        pd.DataFrame(
                            {
                                "lang": np.where(letters == 0, UNKNOWN, languages[best]),
                                "score": np.where(letters == 0, 0.0, score),
                                "rejected": rejected,
                            }
                        )
                    )
                yield pd.concat(parts, ignore_index=True) if parts else pd.DataFrame(
                    {"lang": [], "score": [], "rejected": []}
                )

        return classify(F.col(text) if isinstance(text, str) else text)


def fit_languages(labelled: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE, centroids: int = CENTROIDS) -> LanguageModel:
    """Learn centroids from ``doc_id, text, lang``; rows with a NULL in any of them are left out.

    About ``per_language`` documents of each language are used, chosen by a hash of ``doc_id``. The
    sampled texts stay on the executors: only centroids and n-gram document counts reach the driver.
    """
    labelled = labelled.select("doc_id", "text", "lang").dropna()
    sizes = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    if not sizes:
        raise ValueError("no document has both a text and a language to learn from")
    share = F.create_map(*[F.lit(v) for lang, n in sorted(sizes.items()) for v in (lang, min(1.0, per_language / n))])
    chosen = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share[F.col("lang")] * 1_000_000
    sample = labelled.where(chosen).repartition("lang").persist()

    def document_counts(batches):
        seen, total = np.zeros(BUCKETS), 0
        for batch in batches:
            for start in range(0, len(batch), 256):
                rows, _ = _vectors(list(batch["text"].iloc[start : start + 256]), None)
                seen += (rows > 0).sum(0)
                total += len(rows)
        yield pd.DataFrame({"total": [total], "seen": [seen]})

    counted = sample.mapInPandas(document_counts, "total long, seen array<double>").where("total > 0").toPandas()
    total = int(counted["total"].sum())
    seen = np.sum(np.stack(counted["seen"].to_list()), axis=0) if total else np.zeros(BUCKETS)
    idf = (np.log((1 + total) / (1 + seen)) + 1e-2).astype(np.float32)

    def centres_of(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["doc_id", "text"])
        rows, letters = _vectors(list(group["text"]), idf)
        texts = list(group["text"][letters > 0])
        rows, letters = rows[letters > 0], letters[letters > 0]
        if not len(rows):
            return pd.DataFrame({"lang": [], "centroid": [], "floors": []})
        centres = _cluster(rows, centroids)
        floors = _low_cosines(texts, rows, letters, centroids, idf)
        return pd.DataFrame(
            {"lang": group["lang"].iloc[0], "centroid": list(centres.astype(float)), "floors": [floors] * len(centres)}
        )

    fitted = sample.groupBy("lang").applyInPandas(
        centres_of, "lang string, centroid array<double>, floors array<double>"
    ).toPandas()
    sample.unpersist()
    if fitted.empty:
        raise ValueError("no sampled document holds a letter")
    fitted = fitted.sort_values("lang", kind="stable")
    floors = np.stack(fitted["floors"].to_list()).astype(float)
    lowest = np.min(np.where(np.isnan(floors), 1.0, floors), axis=0)  # for languages with a single text
    return LanguageModel(
        languages=fitted["lang"].tolist(),
        centroids=np.stack(fitted["centroid"].to_list()).astype(np.float32),
        idf=idf,
        floors=0.5 * np.where(np.isnan(floors), lowest, floors),
    )


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of the documents that name one.

    Returns ``doc_id, held_out, lang_pred, score, rejected``, one row per row of ``documents``.
    """
    docs = read_corpus(spark, data_dir, "documents")
    if docs.isEmpty():
        return spark.createDataFrame([], "doc_id long, held_out boolean, lang_pred string, score double, rejected boolean")
    fold = fold_of("doc_id", 4)
    found = fit_languages(docs.where(fold != 2)).predict("text")
    return docs.select("doc_id", F.coalesce(fold == 2, F.lit(False)).alias("held_out"), found.alias("found")).select(
        "doc_id",
        "held_out",
        F.col("found.lang").alias("lang_pred"),
        F.col("found.score").alias("score"),
        F.col("found.rejected").alias("rejected"),
    )


def drop_unidentified(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the documents whose language is recognised; columns stay as they are. An empty table stays empty."""
    bound_batches(spark)
    if docs.isEmpty():
        return docs
    model = fit_languages(docs)
    return docs.where(~model.predict("text")["rejected"])
