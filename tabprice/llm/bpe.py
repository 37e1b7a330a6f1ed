"""Byte-level BPE encoding and decoding of whole texts.

Texts are cut into overlapping chunks. Those of texts with more than one are spread over the cluster, so one huge
document is not one long task. Each chunk is pre-tokenised from its own start. In the overlap of two chunks the pre-token boundaries soon fall together, and from there
on both see the same pre-tokens: the ids of the first chunk are used up to that boundary and those of
the second from it. Where no boundary falls together (say, one endless word), both chunks are encoded
again as one. Ids are kept as packed little-endian unsigned 32-bit integers.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import regex
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabprice.llm.corpus import bound_batches, long_text_chunks, read_corpus
from tabprice.llm.words import Memo

#: The split pattern of the byte-level vocabularies.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANKS = "byte_bpe_50k.tiktoken"
CHUNK = 16_384  # characters
OVERLAP = 512
ROWS = 256  # results handed back at a time, which bounds what a Python process holds


def ranks_path(folder: str | None = None) -> str:
    """The rank file in ``folder``, by default the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], RANKS)


@lru_cache(maxsize=4)
def load_encoding(path: str, pattern: str = PATTERN) -> tiktoken.Encoding:
    """The encoding of a rank file, read once in each Python process."""
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line.strip())}
    return tiktoken.Encoding(os.path.basename(path), pat_str=pattern, mergeable_ranks=ranks, special_tokens={})


def pack(ids: list[int]) -> bytes:
    return np.asarray(ids, dtype="<u4").tobytes()


def encode_chunk(text: str, pattern: regex.Pattern, ids_of: Memo, overlap: int) -> tuple:
    """Ids of a chunk, and where its pre-tokens end in both overlaps: character and id positions."""
    ids: list[int] = []
    ends, counts = [0], [0]
    head, tail = overlap, len(text) - overlap
    for match in pattern.finditer(text):
        ids.extend(ids_of[match.group()])
        if match.end() <= head or match.end() >= tail:
            ends.append(match.end())
            counts.append(len(ids))
    return pack(ids), ends, counts


def stitch(chunks: list[dict], encode: Callable, overlap: int) -> bytes:
    """Join the ids of successive chunks; ``encode`` handles chunks that have to be joined as text.

    Each chunk is a dictionary with ``start`` (its position in the document), ``text``, ``ids``, ``ends``
    and ``counts``.
    """
    done, current, used = [], chunks[0], 0  # ids before ``used`` belong to the chunk before
    for following in chunks[1:]:
        shift = following["start"] - current["start"]
        mine = {end - shift: count for end, count in zip(current["ends"], current["counts"])}
        # The last pre-tokens of a chunk may be cut short, so a common end in the last quarter is not used.
        shared = [
            (mine[end], count)
            for end, count in zip(following["ends"], following["counts"])
            if 0 < end <= overlap * 3 // 4 and end in mine and mine[end] >= used
        ]
        if shared:
            upto, start = shared[0]
            done.append(bytes(current["ids"])[4 * used : 4 * upto])
            current, used = following, start
        else:  # encode both again as one, from the boundary where this chunk took over
            cut = current["ends"][list(current["counts"]).index(used)]
            text = current["text"][cut:shift] + following["text"]
            ids, ends, counts = encode(text)
            current, used = {"start": current["start"] + cut, "text": text, "ids": ids, "ends": ends, "counts": counts}, 0
    done.append(bytes(current["ids"])[4 * used :])
    return b"".join(done)


def encode_texts(docs: DataFrame, ranks: str, pattern: str = PATTERN, chunk: int = CHUNK, overlap: int = OVERLAP) -> DataFrame:
    """Encode ``doc_id, text`` rows by a rank file that every executor can open at the same path.

    Returns ``doc_id, token_ids`` with one row per input row; NULL texts are encoded as empty ones.
    Special tokens are never produced: their strings count as ordinary text.
    """
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))

    def chunk_encoder():
        encoding, compiled = load_encoding(ranks, pattern), regex.compile(pattern)
        ids_of = Memo(encoding.encode_ordinary)
        return lambda text: encode_chunk(text, compiled, ids_of, overlap)

    @F.pandas_udf("binary")
    def encode_single(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encode = chunk_encoder()
        for batch in batches:
            for start in range(0, len(batch), ROWS):
                yield pd.Series([encode(text)[0] for text in batch.iloc[start : start + ROWS]], dtype=object)

    def encode_chunks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = chunk_encoder()
        for batch in batches:
            found = [encode(text) for text in batch["text"]]
            yield batch.assign(**{name: [f[i] for f in found] for i, name in enumerate(("ids", "ends", "counts"))})

    def join_chunks(group: pd.DataFrame) -> pd.DataFrame:
        rows = group.sort_values("start").to_dict("records")
        return pd.DataFrame({"doc_id": [rows[0]["doc_id"]], "token_ids": [stitch(rows, chunk_encoder(), overlap)]})

    single = docs.where(F.length("text") <= chunk).select("doc_id", encode_single("text").alias("token_ids"))
    pieces = long_text_chunks(docs, chunk, overlap)
    fields = "row long, doc_id long, start int, text string"
    encoded = pieces.mapInPandas(encode_chunks, f"{fields}, ids binary, ends array<int>, counts array<int>")
    return single.unionByName(encoded.groupBy("row").applyInPandas(join_chunks, "doc_id long, token_ids binary"))


def decode_ids(token_ids: str | Column, ranks: str, pattern: str = PATTERN) -> Column:
    """The bytes that packed ids stand for, put together in order; NULL for NULL."""

    @F.pandas_udf("binary")
    def decode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoding = load_encoding(ranks, pattern)
        for batch in batches:
            for start in range(0, len(batch), ROWS):
                rows = batch.iloc[start : start + ROWS]
                yield pd.Series(
                    [None if ids is None else encoding.decode_bytes(np.frombuffer(ids, "<u4").tolist()) for ids in rows],
                    dtype=object,
                )

    return decode(F.col(token_ids) if isinstance(token_ids, str) else token_ids)


def digest_tokens(docs: DataFrame, ranks: str) -> DataFrame:
    """Encode and decode documents, and fingerprint both: a cheap way to compare tokenised corpora."""
    encoded = encode_texts(docs, ranks)
    return encoded.select(
        "doc_id",
        (F.length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2(decode_ids("token_ids", ranks), 256).alias("decoded_sha256"),
    )


def encode_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count and digests of every document: ``doc_id, n_tokens, ids_sha256, decoded_sha256``."""
    return digest_tokens(read_corpus(spark, data_dir, "documents"), ranks_path())


def encode_stage(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Packed token ids of the documents that reach the end of the pipeline: ``doc_id, n_tokens, token_ids``."""
    bound_batches(spark)
    encoded = encode_texts(docs, ranks_path())
    return encoded.select("doc_id", (F.length("token_ids") / 4).cast("long").alias("n_tokens"), "token_ids")
