"""How far the wording of each source lies from that of the other sources of its language.

Every task folds whole documents into stripes, one for each term: the number of documents that hold the
term, and how often each source uses it. Full stripes are handed on and a new set is begun, so memory is
bounded. The stripes of a term meet by its key and are merged in order. The merged stripes then give
all divergences directly: between any two sources, and the terms that a source uses more than its language.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from heapq import nsmallest

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabprice.llm.corpus import read_corpus
from tabprice.sources.tables import new_run_folder, write_table

MIN_DOCS = 10  # a term is kept if so many documents of its language hold it
TOP_TERMS = 10
STRIPES = 400_000  # held by a task before it hands them on
ROWS = 20_000  # stripes handed on at a time
BLOCK = 4_000_000  # bytes of a text that are split at once
SCALE = 1000**3  # shares are counted in billionths
#: Terms are runs of ASCII letters and non-ASCII characters; everything else separates them. Only A-Z is lower-cased.
TERM_BYTES = bytes(b if b >= 0x80 or chr(b).isalpha() else 0x20 for b in range(256)).lower()
SOURCES = b""  # no term is empty: this stripe lists the sources of a language, those without terms included


def count_terms(text: bytes) -> Counter:
    """Occurrences of each term of a text, a block at a time."""
    text, counts, start = text.translate(TERM_BYTES), Counter(), 0
    while start < len(text):
        end = text.find(b" ", start + BLOCK)
        end = len(text) if end < 0 else end
        counts.update(text[start:end].split())
        start = end
    return counts


def fold_documents(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Stripes of the documents of one task: ``lang, term, docs, sources, counts``."""
    stripes: dict[str, dict[bytes, dict]] = {}  # language -> term -> occurrences by source, documents under None
    held = 0

    def hand_on() -> Iterator[pd.DataFrame]:
        for lang, terms in stripes.items():
            while terms:
                rows = [terms.popitem() for _ in range(min(ROWS, len(terms)))]
                columns = {"lang": lang, "term": [term for term, _ in rows], "docs": [stripe.pop(None) for _, stripe in rows]}
                columns |= {"sources": [list(s) for _, s in rows], "counts": [list(s.values()) for _, s in rows]}
                yield pd.DataFrame(columns)

    for batch in batches:
        for text, lang, source in zip(batch["text"], batch["lang"], batch["source"]):
            terms = stripes.setdefault(lang, {})
            held -= len(terms)
            counts = count_terms(text)
            counts[SOURCES] = 0
            for term, n in counts.items():
                stripe = terms.get(term)
                if stripe is None:
                    terms[term] = {None: 1, source: n}
                else:
                    stripe[None] += 1
                    stripe[source] = stripe.get(source, 0) + n
            held += len(terms)
            if held >= STRIPES:
                yield from hand_on()
                held = 0
    yield from hand_on()


def merge_stripes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Add up successive stripes of the same term; the rows come ordered by ``lang, term``."""
    key, stripe = None, {}
    for batch in batches:
        merged = []
        for lang, term, sources, counts in zip(batch["lang"], batch["term"], batch["sources"], batch["counts"]):
            if (lang, term) != key:
                if key:
                    merged.append((*key, list(stripe), list(stripe.values())))
                key, stripe = (lang, term), {}
            for source, n in zip(sources, counts.tolist()):
                stripe[source] = stripe.get(source, 0) + n
        yield pd.DataFrame(merged, columns=["lang", "term", "sources", "counts"])
    if key:
        yield pd.DataFrame([(*key, list(stripe), list(stripe.values()))], columns=["lang", "term", "sources", "counts"])


def smoothed_shares(counts: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """``1 + floor(SCALE * counts / totals)``, by long division so that no product leaves 64 bits."""
    share, rest = np.divmod(counts, totals)
    for _ in range(3):
        digit, rest = np.divmod(rest * 1000, totals)
        share = share * 1000 + digit
    return share + 1


def divergence(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // (p + q)


def term_stripes(docs: DataFrame, min_docs: int = MIN_DOCS) -> DataFrame:
    """Merged stripes ``lang, term, sources, counts`` of the terms in at least ``min_docs`` documents of a
    language, and one with an empty term that lists its sources."""
    texts = docs.select(
        F.coalesce("text", F.lit("")).cast("binary").alias("text"), *[F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source")]
    )
    stripes = texts.mapInPandas(
        fold_documents, "lang string, term binary, docs long, sources array<string>, counts array<long>"
    )
    by_term = stripes.withColumn("docs", F.sum("docs").over(Window.partitionBy("lang", "term")))
    kept = by_term.where((F.col("docs") >= min_docs) | (F.col("term") == F.lit(SOURCES)))
    return kept.sortWithinPartitions("lang", "term").mapInPandas(
        merge_stripes, "lang string, term binary, sources array<string>, counts array<long>"
    )


def source_divergences(stripes: DataFrame, top: int = TOP_TERMS) -> DataFrame:
    """Divergences of every source as ``lang, source, part, item, value, rank``.

    Part ``pair``: the sum over all kept terms against each other source of the language. Part ``term``: the
    ``top`` terms that the source uses more than its language does. ``stripes`` is read twice and should be a
    written table. Its totals for each source are collected: the result has a row for every *pair* of them.
    """
    cells = stripes.select("lang", "term", F.explode(F.arrays_zip("sources", "counts")).alias("cell"))
    sums = cells.groupBy("lang", "cell.sources").agg(F.sum("cell.counts").alias("n")).collect()
    terms = dict(stripes.where(F.col("term") != F.lit(SOURCES)).groupBy("lang").count().collect())
    totals: dict[str, dict[str, int]] = {}
    for lang, source, n in sorted(sums):
        totals.setdefault(lang, {})[source] = n

    def diverge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pairs: dict[str, np.ndarray] = {}
        leading: dict[tuple, list] = {}
        for batch in batches:
            for lang, group in batch.groupby("lang"):
                names, slots = list(totals[lang]), {s: i for i, s in enumerate(totals[lang])}
                found = pairs.setdefault(lang, np.zeros((len(names), len(names)), dtype=np.int64))
                group = group[group["term"] != SOURCES]
                if group.empty:
                    continue
                counts = np.zeros((len(group), len(names)), dtype=np.int64)
                for row, (sources, values) in enumerate(zip(group["sources"], group["counts"])):
                    counts[row, [slots[s] for s in sources]] = values
                sizes = np.array(list(totals[lang].values())) + 2 * terms[lang]
                p = smoothed_shares(counts + 2, sizes)
                q = smoothed_shares(counts.sum(axis=1) + 2, sizes.sum() - 2 * terms[lang] * (len(names) - 1))
                words = group["term"].to_numpy()
                for i, source in enumerate(names):
                    found[i] += divergence(p[:, i : i + 1], p).sum(axis=0)
                    over = np.flatnonzero((counts[:, i] > 0) & (p[:, i] > q))
                    values = divergence(p[over, i], q[over]).tolist()
                    best = leading.get((lang, source), []) + [(-v, w) for v, w in zip(values, words[over])]
                    leading[lang, source] = nsmallest(top, best)
        for lang, found in pairs.items():
            names = list(totals[lang])
            for i, source in enumerate(names):
                rows = [(lang, source, "pair", s.encode(), v) for s, v in zip(names, found[i].tolist()) if s != source]
                rows += [(lang, source, "term", word, -value) for value, word in leading.get((lang, source), [])]
                yield pd.DataFrame(rows, columns=["lang", "source", "part", "item", "value"])

    parts = stripes.mapInPandas(diverge, "lang string, source string, part string, item binary, value long")
    group = ["lang", "source", "part"]
    summed = parts.groupBy(*group, F.col("item").cast("string").alias("item")).agg(F.sum("value").alias("value"))
    order = Window.partitionBy(*group).orderBy(F.desc("value"), "item")
    ranked = summed.withColumn("rank", F.row_number().over(order))
    return ranked.where((F.col("part") == "pair") | (F.col("rank") <= top))


def audit_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Divergences of the sources of ``documents``: ``lang, source, part, item, value, rank``.

    NULL texts, languages and sources count as empty ones. A source without terms is compared like any
    other; a language without kept terms gives pairs with value 0. No documents give no rows.
    """
    stripes = term_stripes(read_corpus(spark, data_dir, "documents"))
    return source_divergences(write_table(stripes, new_run_folder(spark, "stripes")))
