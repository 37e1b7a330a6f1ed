"""Find benchmark items inside training documents with a BM25 inverted index.

The index is over the test items, and every passage of every document is a query. A passage is a window of
words twice as long as the longest item, and windows overlap by half, so an item always lies
whole in one. Scores are divided by what an item scores against itself, so one threshold serves all items.
Postings are sorted by item and cut into blocks that know the largest score of each term. As in WAND,
a passage is only scored against blocks whose bounds can reach the threshold, and most passages are
dropped by the bounds of their terms alone. What is retrieved counts as a leak when enough word triples of both
the item's question and its answer occur in the passage.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabprice.llm.corpus import read_corpus, with_row_number

K1, B = 1.2, 0.75  # BM25 parameters
THRESHOLD = 0.6  # share of an item's own score that a passage must reach
OVERLAP = 0.6  # share of the word triples of the question, and of the answer, that must occur
BLOCK = 8  # items in a block of postings
SHARD_ITEMS = 50_000  # items indexed at a time; a larger benchmark takes another pass over the documents
COMMON_SHARE = 0.35  # most that the terms left out of the bounds may add to any item's score
PUNCTUATION = "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~¡¿«»“”„‘’–—…"


def split_words(text: str) -> list[str]:
    """Lower-case words without punctuation."""
    text = text.lower()
    for mark in PUNCTUATION:
        text = text.replace(mark, " ")
    return text.split()


def question_and_answer(text: str) -> tuple[list[str], list[str]]:
    """The words up to the last question mark and those after it; without one, the two halves of the text."""
    asked, mark, answer = text.rpartition("?")
    if mark and split_words(asked) and split_words(answer):
        return split_words(asked), split_words(answer)
    words = split_words(text)
    return words[: (len(words) + 1) // 2], words[(len(words) + 1) // 2 :]


def _triples(words: list[str]) -> set[tuple[str, ...]]:
    return {tuple(words[i : i + 3]) for i in range(max(1, len(words) - 2))} if words else set()


def _overlap(part: set, passage: set, words: set) -> float:
    """Share of a part's triples in the passage; parts of one or two words are looked up as words."""
    if not part:
        return 1.0
    return sum(t in passage if len(t) == 3 else words.issuperset(t) for t in part) / len(part)


@dataclass
class BenchmarkStatistics:
    """What BM25 needs to know of the whole benchmark, whatever part of it is indexed."""

    items: int
    mean_words: float
    most_words: int
    items_with: dict[str, int]  # for the words of the indexed part


class BenchmarkIndex:
    """Block-max postings of test items, with scores relative to each item's own."""

    def __init__(self, items: list[tuple[int, str]], whole: BenchmarkStatistics):
        found = [(item, split_words(text), text) for item, text in items]
        found = [x for x in found if x[1]]
        self.ids = [item for item, _, _ in found]
        self.parts = [tuple(map(_triples, question_and_answer(text))) for _, _, text in found]
        self.window = 2 * whole.most_words
        postings: dict[str, list[tuple[int, float]]] = defaultdict(list)
        for i, (_, words, _) in enumerate(found):
            length = K1 * (1 - B + B * len(words) / whole.mean_words)
            weights = {
                w: np.log1p((whole.items - held + 0.5) / (held + 0.5)) * n * (K1 + 1) / (n + length)
                for w, n in Counter(words).items()
                for held in [whole.items_with[w]]
            }
            own = sum(weights.values())
            for w, weight in weights.items():
                postings[w].append((i, weight / own))
        self.term_of = {w: t for t, w in enumerate(postings)}
        self.items = [np.array([i for i, _ in p]) for p in postings.values()]
        self.weights = [np.array([x for _, x in p]) for p in postings.values()]
        self.n_blocks = len(found) // BLOCK + 1
        # Terms of many items hardly tell passages apart, so the bounds leave them out, up to COMMON_SHARE of
        # any item's score. The other terms must then make up what is missing to the threshold.
        common, blocks, bounds = np.zeros(len(found) + 1), [np.zeros(0, np.int64)] * len(postings), [np.zeros(0)] * len(postings)
        for t in sorted(range(len(postings)), key=lambda t: -len(self.items[t])):
            if (common[self.items[t]] + self.weights[t]).max() <= COMMON_SHARE:
                common[self.items[t]] += self.weights[t]
            else:
                blocks[t], starts = np.unique(self.items[t] // BLOCK, return_index=True)
                bounds[t] = np.maximum.reduceat(self.weights[t], starts)
        # All postings of blocks in one array; the last term is for words that no item has.
        self.sizes = np.array([*map(len, blocks), 0])
        self.offsets = np.concatenate(([0], np.cumsum(self.sizes)[:-1]))
        self.blocks, self.bounds = np.concatenate([*blocks, [0]]).astype(np.int64), np.concatenate([*bounds, [0.0]])

    def open_passages(self, terms: np.ndarray) -> list[tuple[int, np.ndarray]]:
        """Passages with the blocks of items whose bounds can reach the threshold."""
        half, at = self.window // 2, np.flatnonzero(self.sizes[terms])
        known, sizes = terms[at], self.sizes[terms[at]]
        first = np.cumsum(sizes) - sizes
        posting = np.arange(sizes.sum()) + np.repeat(self.offsets[known] - first, sizes)
        key = np.repeat(at // half, sizes) * self.n_blocks + self.blocks[posting]
        halves = max(-(-len(terms) // half), 1)
        bound = np.bincount(key, self.bounds[posting], (halves + 1) * self.n_blocks).reshape(halves + 1, -1)
        able = bound[:-1] + bound[1:] >= THRESHOLD - COMMON_SHARE - 1e-9
        return [(int(k), able[k]) for k in np.flatnonzero(able.any(axis=1))]

    def retrieve(self, terms: np.ndarray, open_blocks: np.ndarray) -> list[tuple[int, float]]:
        """Every item of the open blocks whose relative BM25 score for these terms reaches the threshold."""
        items = np.concatenate([self.items[t] for t in terms])
        weights = np.concatenate([self.weights[t] for t in terms])
        kept = open_blocks[items // BLOCK]
        scores = np.bincount(items[kept], weights[kept])
        return [(int(i), float(scores[i])) for i in np.flatnonzero(scores >= THRESHOLD - 1e-9)]

    def search(self, text: str) -> dict[int, tuple[float, float, float, int]]:
        """Leaks in a whole text: item to score, question and answer overlap, and first word of the passage."""
        words = split_words(text)
        terms = np.fromiter(map(self.term_of.get, words, repeat(-1)), np.int64, len(words))
        found: dict[int, tuple[float, float, float, int]] = {}
        for k, open_blocks in self.open_passages(terms):
            start = k * (self.window // 2)
            inside, passage = np.unique(terms[start : start + self.window]), None
            for i, score in self.retrieve(inside[inside >= 0], open_blocks):
                if passage is None:
                    here = words[start : start + self.window]
                    passage = _triples(here), set(here)
                asked, answered = (_overlap(part, *passage) for part in self.parts[i])
                if min(asked, answered) >= OVERLAP and score > found.get(i, (0.0,))[0]:
                    found[i] = score, asked, answered, start
        return found


def benchmark_indexes(items: DataFrame, shard_items: int) -> Iterator[BenchmarkIndex]:
    """Indexes of about ``shard_items`` items each. Scores do not depend on how items are dealt out."""
    split = F.pandas_udf(lambda texts: texts.map(split_words), "array<string>")
    items = items.select("item_id", "text").dropna().distinct().withColumn("words", split("text")).where(F.size("words") > 0)
    count, mean, most = items.agg(F.count("*"), F.avg(F.size("words")), F.max(F.size("words"))).first()
    shards = -(-count // shard_items)
    items = items.withColumn("shard", F.pmod(F.xxhash64("item_id", "text"), F.lit(max(shards, 1))))
    words = items.select("shard", F.explode(F.array_distinct("words")).alias("word"))
    held = words.groupBy("word").agg(F.count("*").alias("held"))
    for shard in range(shards):
        part = items.where(F.col("shard") == shard).orderBy("item_id", "text").select("item_id", "text").collect()
        known = held.join(words.where(F.col("shard") == shard), "word", "left_semi").collect()
        if part:
            whole = BenchmarkStatistics(count, mean, most, {r["word"]: r["held"] for r in known})
            yield BenchmarkIndex([(r["item_id"], r["text"]) for r in part], whole)


def find_leaks(docs: DataFrame, items: DataFrame, shard_items: int = SHARD_ITEMS) -> DataFrame:
    """Benchmark items that occur in documents, one row for each document row and item.

    ``docs`` has ``doc_id, text`` and ``items`` has ``item_id, text``. Returns ``doc_id, item_id, score,
    question_overlap, answer_overlap, first_word``. NULL, empty and wordless texts match nothing. An item
    listed several times is indexed once for each of its texts.
    """
    docs = docs.select("doc_id", "text").where(F.col("text").isNotNull())
    schema = "doc_id long, item_id long, score double, question_overlap double, answer_overlap double, first_word long"

    def search_with(index: BenchmarkIndex):
        def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                rows = [
                    (doc, index.ids[i], *leak)
                    for doc, text in zip(batch["doc_id"], batch["text"])
                    for i, leak in index.search(text).items()
                ]
                columns = ["doc_id", "item_id", "score", "question_overlap", "answer_overlap", "first_word"]
                yield pd.DataFrame(rows, columns=columns)

        return search

    found = docs.sparkSession.createDataFrame([], schema)
    for index in benchmark_indexes(items, shard_items):
        found = found.unionByName(docs.mapInPandas(search_with(index), schema))
    return found


def leaked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document that holds an item of ``benchmark``, with the item."""
    return find_leaks(read_corpus(spark, data_dir, "documents"), read_corpus(spark, data_dir, "benchmark"))


def drop_leaked(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the documents that hold no benchmark item; columns stay as they are.

    Rows are told apart by their place in the table, so repeated and NULL ids are fine. ``docs`` must be stored: it is read twice.
    """
    numbered, row = with_row_number(docs)
    leaks = find_leaks(numbered.select(F.col(row).alias("doc_id"), "text"), read_corpus(spark, data_dir, "benchmark"))
    return numbered.join(leaks.select(F.col("doc_id").alias(row)).distinct(), row, "left_anti").drop(row)
