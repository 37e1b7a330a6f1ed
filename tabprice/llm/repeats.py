"""Remove passages that occur more than once in a corpus, by recompression.

A text is shortened in rounds. The first names runs of one word, each later one names pairs of neighbours.
A name is a fingerprint of what it stands for, so every task gives equal stretches equal names without
exchanging a dictionary. Which neighbours are paired depends on their names alone. Equal passages therefore
have equal symbols inside, and each symbol knows how far the words reach that decide on it.

1. A long symbol that occurs once in the corpus shows that no window around all of its deciding words is repeated.
2. The windows that are left are compared by fingerprints of all their words.

Both steps count keys and keep those that occur once. Keys that meet within one task are counted there, so a passage
that a third of all documents share sends one row for each piece of a task, not one for each document.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from tabprice.llm.corpus import read_corpus
from tabprice.llm.words import mix

WINDOW = 35  # words
ROUNDS = 5
LONGEST = 12  # words of a symbol; no pair grows beyond it
SHORTEST = 5  # words; shorter symbols occur everywhere and show nothing
PIECE = 1_000_000  # bytes of text that are worked on at once (or one whole longer text)
BASE = np.uint64(0x9E3779B97F4A7C15)
INVERSE = np.uint64(pow(int(BASE), -1, 2**64))


class Symbols(NamedTuple):
    """Symbols of successive texts: each stands for words ``start`` to ``end``; ``low`` to ``high`` decide on it."""

    name: np.ndarray
    start: np.ndarray
    end: np.ndarray
    low: np.ndarray
    high: np.ndarray
    text: np.ndarray


def widen(symbols: Symbols, left: np.ndarray, right: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """``low`` and ``high`` if the symbols marked ``left`` (``right``) also depend on the neighbour there.

    The end of a text lies beyond every window, as the passage may go on elsewhere.
    """
    low, high = symbols.low.copy(), symbols.high.copy()
    joined = symbols.text[1:] == symbols.text[:-1]
    before, after = left[1:] & joined, right[:-1] & joined
    low[1:][before] = np.minimum(symbols.low[1:], symbols.low[:-1])[before]
    high[1:][before] = np.maximum(high[1:], symbols.high[:-1])[before]
    low[:-1][after] = np.minimum(low[:-1], symbols.low[1:])[after]
    high[:-1][after] = np.maximum(high[:-1], symbols.high[1:])[after]
    low[left & ~np.r_[False, joined]] -= window
    high[right & ~np.r_[joined, False]] += window
    return low, high


def name_runs(words: np.ndarray, text: np.ndarray, window: int) -> Symbols:
    """One symbol for each run of equal words of a text."""
    start = np.flatnonzero(np.r_[True, (words[1:] != words[:-1]) | (text[1:] != text[:-1])])
    end = np.r_[start[1:], len(words)]
    length = (end - start).astype(np.uint64)
    name = np.where(length > 1, mix(words[start] + length), words[start])
    runs, every = Symbols(name, start, end, start, end, text[start]), np.ones(len(start), dtype=bool)
    low, high = widen(runs, every, every, window)
    return runs._replace(low=low, high=high)


def name_pairs(symbols: Symbols, turn: int, longest: int, window: int) -> Symbols:
    """Join neighbours whose names fall on the left and the right side in this ``turn``."""
    name, start, end, _low, _high, text = symbols
    right = (mix(name + np.uint64(turn)) & np.uint64(1)).astype(bool)
    fits = (text[1:] == text[:-1]) & (end[1:] - start[:-1] <= longest)
    first = np.r_[~right[:-1] & right[1:] & fits, False]
    second = np.r_[False, first[:-1]]
    alone = ~first & ~second & (end - start < longest)
    low, high = widen(symbols, right & alone, ~right & alone, window)
    name = np.where(first, mix(name * BASE + np.roll(name, -1)), name)
    kept = np.flatnonzero(~second)
    last = kept + first[kept]
    return Symbols(
        name[kept], start[kept], end[last], np.minimum(low[kept], low[last]), np.maximum(high[kept], high[last]), text[kept]
    )


def telling_symbols(words: np.ndarray, text: np.ndarray, window: int) -> Symbols:
    """The symbols after the last round that are long enough, and decided within one window."""
    symbols = name_runs(words, text, window)
    for turn in range(1, ROUNDS + 1):
        symbols = name_pairs(symbols, turn, LONGEST, window)
    telling = (symbols.end - symbols.start >= SHORTEST) & (symbols.high - symbols.low <= window)
    return Symbols(*[column[telling] for column in symbols])


def window_keys(words: np.ndarray, window: int) -> np.ndarray:
    """Fingerprint of every ``window`` successive words, from running sums of a polynomial."""
    count = max(len(words) - window + 1, 0)
    if not count:
        return np.zeros(0, dtype=np.uint64)
    powers = np.cumprod(np.r_[np.uint64(1), np.full(len(words) - 1, BASE)])
    sums = np.r_[np.uint64(0), np.cumsum(words * powers)]
    shift = np.cumprod(np.r_[np.uint64(1), np.full(count - 1, INVERSE)])
    return mix((sums[window:] - sums[:count]) * shift)


def covered(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Which of ``size`` places lie in one of the ranges ``starts`` to ``ends`` (cut to the places there are)."""
    steps = np.bincount(np.clip(starts, 0, size), minlength=size + 1) - np.bincount(np.clip(ends, 0, size), minlength=size + 1)
    return np.cumsum(steps[:size]) > 0


class Piece:
    """Some successive documents of a batch, their words and word fingerprints."""

    def __init__(self, rows: pd.DataFrame, window: int):
        self.rows, self.window = rows, window
        self.words = [text.split() for text in rows["text"]]  # bytes are split at ASCII white space only
        sizes = [len(words) for words in self.words]
        self.starts = np.r_[0, np.cumsum(sizes)]
        self.text = np.repeat(np.arange(len(sizes)), sizes)
        self.hashes = np.fromiter(map(xxh3_64_intdigest, chain.from_iterable(self.words)), np.uint64, count=self.starts[-1])
        self.row = rows["row"].to_numpy()

    def open_windows(self) -> np.ndarray:
        """Starts of the windows that no symbol with a name from ``single_names`` rules out."""
        size, window = len(self.hashes), self.window
        if size < window:
            return np.zeros(0, dtype=np.int64)
        symbols = telling_symbols(self.hashes, self.text, window)
        single = np.isin(symbols.name, np.concatenate([np.zeros(0, np.int64), *_lists(self.rows["single_names"])]).view(np.uint64))
        places = size - window + 1
        ruled_out = covered(symbols.high[single] - window, symbols.low[single] + 1, places)
        return np.flatnonzero(~ruled_out & (self.text[:places] == self.text[window - 1 :]))


def _lists(column: pd.Series) -> list[np.ndarray]:
    return [values for values in column if values is not None]


def pieces(batches: Iterator[pd.DataFrame], window: int) -> Iterator[Piece]:
    """Cut batches into pieces of bounded size."""
    for batch in batches:
        sizes = batch["text"].str.len().cumsum()
        for _, rows in batch.groupby(sizes // PIECE, sort=False):
            yield Piece(rows, window)


def keys_once(keys: np.ndarray, row: np.ndarray, place: np.ndarray) -> pd.DataFrame:
    """Each key with its number of occurrences, 2 for more, and where it stands if there is one only."""
    unique, first, counts = np.unique(keys, return_index=True, return_counts=True)
    return pd.DataFrame(
        {"key": unique.view(np.int64), "n": np.minimum(counts, 2), "row": row[first], "place": place[first]}
    )


KEYS = "key long, n long, row long, place int"


def occurring_once(keys: DataFrame) -> DataFrame:
    """``key, row, place`` of the keys that occur once in all."""
    counted = keys.groupBy("key").agg(F.sum("n").alias("n"), F.min("row").alias("row"), F.min("place").alias("place"))
    return counted.where(F.col("n") == 1).select("key", "row", "place")


def remove_repeats(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Remove every word inside a window of ``window`` words that also starts anywhere else.

    Returns ``doc_id, n_words, n_removed, kept`` with one row for each input row; ``kept`` holds the remaining words,
    joined by spaces, as UTF-8. Words are separated by ASCII white space and compared exactly. NULL texts have no words, and
    texts shorter than a window keep all of theirs. Repeated and NULL ids are fine. Fingerprints have 64 bits: of
    a trillion different windows, about one in twenty million would be taken for a repeat of another.
    """
    document = F.struct("doc_id", F.coalesce("text", F.lit("")).cast("binary").alias("text")).alias("document")
    # All steps read this one shuffle, so a row keeps its number.
    texts = docs.select(F.monotonically_increasing_id().alias("row"), document).repartition("row")

    def open_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch.drop(columns="document").assign(
                doc_id=[d["doc_id"] for d in batch["document"]], text=[d["text"] for d in batch["document"]]
            )

    def name_symbols(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for piece in pieces(open_up(batches), window):
            if len(piece.hashes):
                symbols = telling_symbols(piece.hashes, piece.text, window)
                yield keys_once(symbols.name, piece.row[symbols.text], symbols.start)

    def key_windows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for piece in pieces(open_up(batches), window):
            places = piece.open_windows()
            text = piece.text[places]
            yield keys_once(window_keys(piece.hashes, window)[places], piece.row[text], places - piece.starts[text])

    def keep_words(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for piece in pieces(open_up(batches), window):
            single = [start + places for start, places in zip(piece.starts, piece.rows["single_windows"]) if places is not None]
            repeated = np.setdiff1d(piece.open_windows(), np.concatenate([np.zeros(0, np.int64), *single]))
            gone = covered(repeated, repeated + window, len(piece.hashes))
            kept = []
            for words, start in zip(piece.words, piece.starts):
                marks = gone[start : start + len(words)]
                kept.append([word for word, mark in zip(words, marks) if not mark] if marks.any() else words)
            yield pd.DataFrame(
                {
                    "doc_id": piece.rows["doc_id"].astype("Int64"),
                    "n_words": [len(words) for words in piece.words],
                    "n_removed": [len(words) - len(rest) for words, rest in zip(piece.words, kept)],
                    "kept": [b" ".join(rest) for rest in kept],
                }
            )

    names = occurring_once(texts.mapInPandas(name_symbols, KEYS))
    names = names.groupBy("row").agg(F.collect_list("key").alias("single_names"))
    named = texts.join(names.hint("shuffle_hash"), "row", "left")
    windows = occurring_once(named.mapInPandas(key_windows, KEYS))
    windows = windows.groupBy("row").agg(F.collect_list("place").alias("single_windows"))
    judged = named.join(windows.hint("shuffle_hash"), "row", "left")
    return judged.mapInPandas(keep_words, "doc_id long, n_words long, n_removed long, kept binary")


def deduplicate_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words removed from every document, and a digest of the rest: ``doc_id, n_words, n_removed, kept_sha256``."""
    cleaned = remove_repeats(read_corpus(spark, data_dir, "documents"))
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
