"""Token counts of a byte-level BPE tokenizer from a compiled finite-state transducer.

The tokenizer file is compiled into two machines. The first finds where pre-tokens start, from the kinds of
neighbouring characters. The second reads the bytes of a pre-token; each transition carries the number
of tokens it adds. Its states hold, for every place where a vocabulary token may still be in progress, the last
token before that place and the tokens emitted since; they are built when first reached. The last token of a
BPE encoding depends only on the text before it, so these counts equal the library's.

A long text is cut into chunks that are spread over the cluster. Since a pre-token always starts where white
space follows other text, a chunk maps any state before it to a known state after its first such place. These
maps (text before that place, count in between, text after the last one) are composed by a tree reduction.
"""

from __future__ import annotations

import json
import os
import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabprice.llm.corpus import long_text_chunks, read_corpus
from tabprice.llm.words import Memo

TOKENIZER = "byte_bpe_50k.json"
LIMIT = 1024  # tokens above which a document is over the limit
CHUNK = 65_536  # characters
MAX_STATES = 200_000  # compiled states kept in a process before it starts afresh
_SPACE, _WHITE, _LETTER, _NUMBER, _OTHER = range(5)
_NEVER = 1 << 60  # rank of pairs that are never joined


def tokenizer_path(folder: str | None = None) -> str:
    """The tokenizer file in ``folder``, by default the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER)


@lru_cache(maxsize=1)
def _kinds() -> np.ndarray:
    """Kind of every code point."""

    def kind(c: str) -> int:
        if c == " ":
            return _SPACE
        if c.isspace() and not "\x1c" <= c <= "\x1f":
            return _WHITE
        return {"L": _LETTER, "N": _NUMBER}.get(unicodedata.category(c)[0], _OTHER)

    kinds = np.full(0x110000, _OTHER, np.uint8)
    assigned = 0x32400  # no letters, numbers or white space have code points from here on
    kinds[:assigned] = np.fromiter((kind(chr(i)) for i in range(assigned)), np.uint8, assigned)
    return kinds


def _codes(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32)


def pretoken_starts(text: str) -> np.ndarray:
    """Positions where the pre-tokens of a text start."""
    code = _codes(text)
    if not len(code):
        return np.zeros(0, np.int64)
    kind = _kinds()[code]
    white = kind <= _WHITE
    before = np.concatenate(([np.uint8(255)], kind[:-1]))
    last = white & ~np.concatenate((white[1:], [True]))  # white space right before other text
    starts = np.where(white, (before > _WHITE) | last, (before != kind) & (before != _SPACE))
    marks = np.flatnonzero(starts & (code == ord("'")))
    if len(marks):  # 's 't 'm 'd 're 've 'll are pre-tokens of their own
        follows = np.concatenate((code, np.zeros(3, np.uint32)))
        one, two = follows[marks + 1], follows[marks + 2]
        short = np.isin(one, [ord(c) for c in "stmd"])
        pairs = [(ord(a), ord(b)) for a, b in ("re", "ve", "ll")]
        long = np.logical_or.reduce([(one == a) & (two == b) for a, b in pairs])
        found = short | long
        starts[marks[found] + 1] = False
        ends = marks[found] + np.where(short[found], 2, 3)
        starts[ends[ends < len(code)]] = True
    return np.flatnonzero(starts)


class TokenTransducer:
    """A deterministic transducer from the bytes of a pre-token to its number of BPE tokens."""

    def __init__(self, merges: list[tuple[bytes, bytes]], vocabulary: set[bytes]):
        self.ranks = {pair: rank for rank, pair in enumerate(merges)}
        self.edges: dict[tuple[bytes, int], list[tuple[bytes, int]]] = {}
        self.parts: dict[bytes, tuple[bytes, bytes, int]] = {}  # of each token: the two it is joined from, and when
        self.tokens = {t for t in vocabulary if self._is_reached(t)}
        self.unfinished = {t[:n] for t in self.tokens for n in range(len(t))}
        self._restart()

    def _restart(self) -> None:
        # A state lists (bytes since a token end, the token that ended there, tokens emitted since).
        self.states = {((b"", b"", 0),): 0}
        self.open = [((b"", b"", 0),)]
        self.moves: list[dict[int, tuple[int, int]]] = [{}]

    def _is_reached(self, token: bytes) -> bool:
        """Run plain BPE on a vocabulary entry: join the adjacent pair of lowest rank until none is left."""
        parts = [token[i : i + 1] for i in range(len(token))]
        while len(parts) > 1:
            rank, at = min((self.ranks.get(pair, _NEVER), i) for i, pair in enumerate(zip(parts, parts[1:])))
            if rank == _NEVER:
                return False
            self.parts[parts[at] + parts[at + 1]] = parts[at], parts[at + 1], rank
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return True

    def _edge(self, token: bytes, side: int) -> list[tuple[bytes, int]]:
        """What stood at one side of a token while it was put together, each with the rank that ended it."""
        if (token, side) not in self.edges:
            found, part = [(token, _NEVER)], token
            while part in self.parts:
                *halves, until = self.parts[part]
                part = halves[side]
                found.append((part, until))
            self.edges[token, side] = found
        return self.edges[token, side]

    def _may_follow(self, left: bytes, right: bytes) -> bool:
        """Whether BPE leaves two neighbouring tokens apart: no pair across their border is joined earlier."""
        ranks, right_edge = self.ranks, self._edge(right, 0)
        for a, a_until in self._edge(left, 1):
            for b, b_until in right_edge:
                rank = ranks.get((a, b))
                if rank is not None and rank < a_until and rank <= b_until:
                    return False
        return True

    def _compile(self, state: int, byte: int) -> tuple[int, int]:
        """The transition from a state by one byte: the next state and the tokens it adds."""
        added_byte, tokens, unfinished = bytes((byte,)), self.tokens, self.unfinished
        longer = [(since + added_byte, token, count) for since, token, count in self.open[state]]
        for last, token, count in longer:
            if last in tokens and self._may_follow(token, last):
                added = 1 - count
                break
        following = [(s, t, c + added) for s, t, c in longer if s in unfinished]
        following.append((b"", last, 0))
        key = tuple(following)
        if key not in self.states:
            self.states[key] = len(self.open)
            self.open.append(key)
            self.moves.append({})
        self.moves[state][byte] = self.states[key], added
        return self.moves[state][byte]

    def count(self, word: str) -> int:
        """Tokens of one pre-token."""
        if len(self.open) > MAX_STATES:
            self._restart()
        state = total = 0
        for byte in word.encode("utf-8", "replace"):
            state, added = self.moves[state].get(byte) or self._compile(state, byte)
            total += added
        return total


class TokenCounter:
    """Counts tokens of whole texts and of chunks of texts."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            found = json.load(file)
        model, before = found["model"], found.get("pre_tokenizer") or {}
        if model["type"] != "BPE" or before.get("type") != "ByteLevel" or before.get("add_prefix_space") or found.get("normalizer"):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
        # The file writes bytes as printable characters: printable Latin-1 as itself, the rest from code point 256.
        plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
        rest = [b for b in range(256) if b not in set(plain)]
        byte_of = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}
        raw = lambda token: bytes(byte_of[c] for c in token)
        self.special = [t["content"] for t in found.get("added_tokens", []) if t["content"]]
        merges = [tuple(map(raw, m.split(" ") if isinstance(m, str) else m)) for m in model["merges"]]
        transducer = TokenTransducer(merges, {raw(t) for t in model["vocab"] if t not in self.special})
        self.count_of = Memo(transducer.count)

    def plain(self, text: str) -> int:
        """Tokens of a text without special strings."""
        starts = pretoken_starts(text).tolist()
        return sum(map(self.count_of.__getitem__, [text[a:b] for a, b in zip(starts, [*starts[1:], len(text)])]))

    def count(self, text: str) -> int:
        """Tokens of a whole text; each special string in it is one token."""
        for special in self.special:
            if special in text:
                parts = text.split(special)
                return len(parts) - 1 + sum(map(self.count, parts))
        return self.plain(text)

    def chunk_map(self, text: str) -> tuple[str, int, str | None]:
        """What a chunk does to any state before it: open text, tokens after it, and open text at its end.

        The last part is None for a chunk without a certain start of a pre-token.
        """
        white = _kinds()[_codes(text)] <= _WHITE
        certain = np.flatnonzero(white[1:] & ~white[:-1]) + 1
        if not len(certain):
            return text, 0, None
        first, last = int(certain[0]), int(certain[-1])
        # Special strings hold no white space, so none reaches across a certain start.
        return text[:first], self.count(text[first:last]), text[last:]

    def compose(self, one: tuple, two: tuple) -> tuple:
        """The map of two successive chunks."""
        if one[2] is None:
            return one[0] + two[0], two[1], two[2]
        if two[2] is None:
            return one[0], one[1], one[2] + two[0]
        return one[0], one[1] + self.count(one[2] + two[0]) + two[1], two[2]

    def total(self, maps: list[tuple]) -> int:
        """Tokens of a text from the maps of its chunks, composed in pairs, then pairs of pairs."""
        while len(maps) > 1:
            paired = [self.compose(*maps[i : i + 2]) for i in range(0, len(maps) - 1, 2)]
            maps = paired + maps[len(maps) - len(maps) % 2 :]
        head, inner, tail = maps[0]
        return self.count(head) + inner + self.count(tail or "")


@lru_cache(maxsize=2)
def load_counter(path: str) -> TokenCounter:
    """The counter of a tokenizer file, compiled once in each Python process."""
    return TokenCounter(path)


def count_tokens(docs: DataFrame, path: str, chunk: int = CHUNK) -> DataFrame:
    """Token counts of ``doc_id, text`` rows by a tokenizer file that every executor can open.

    Returns ``doc_id, n_bytes, n_tokens``, one row per input row; a NULL text counts as an empty one.
    """
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))

    @F.pandas_udf("long")
    def whole(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([load_counter(path).count(text) for text in batch], dtype="int64")

    def chunk_maps(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [load_counter(path).chunk_map(text) for text in batch["text"]]
            columns = {name: pd.Series([f[i] for f in found], dtype=object) for i, name in enumerate(("head", "inner", "tail"))}
            yield batch[["row", "doc_id", "start", "n_bytes"]].assign(**columns)

    def compose(group: pd.DataFrame) -> pd.DataFrame:
        rows = group.sort_values("start")
        maps = [(h, int(n), None if t is None or t != t else t) for h, n, t in zip(rows["head"], rows["inner"], rows["tail"])]
        return pd.DataFrame(
            {"doc_id": rows["doc_id"].iloc[:1], "n_bytes": [rows["n_bytes"].sum()], "n_tokens": [load_counter(path).total(maps)]}
        )

    size = F.octet_length("text").cast("long").alias("n_bytes")
    short = docs.where(F.length("text") <= chunk).select("doc_id", size, whole("text").alias("n_tokens"))
    chunks = long_text_chunks(docs, chunk).withColumn("n_bytes", F.octet_length("text").cast("long"))
    maps = chunks.mapInPandas(
        chunk_maps, "row long, doc_id long, start int, n_bytes long, head string, inner long, tail string"
    )
    return short.unionByName(maps.groupBy("row").applyInPandas(compose, "doc_id long, n_bytes long, n_tokens long"))


def count_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size of every document: ``doc_id, n_bytes, n_tokens, over_limit``."""
    counted = count_tokens(read_corpus(spark, data_dir, "documents"), tokenizer_path())
    return counted.withColumn("over_limit", F.col("n_tokens") > LIMIT)
