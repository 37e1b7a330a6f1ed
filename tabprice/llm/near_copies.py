"""Documents with similar word n-grams, by MinHash banding.

A document is the set of its runs of five words. MinHash signatures are cut into bands whose number and size
are chosen for a target recall at the similarity threshold; documents that agree on a band meet in a bucket.
Pairs are verified on their full n-gram sets.

Groups of copies can be very large, so buckets never produce all their pairs. Documents with equal sets
are one text from the start. In each bucket, every text is then compared with a leader, the one that shares most
buckets with others and so is likely the least edited, and what is unlike it with a second leader. The links join
texts into classes. What a bucket still holds outside its first leader's class is compared with every member of another
class. There a bitmap of each set gives a bound on the similarity that is never too low, so few of these pairs need
their texts.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from tabprice.llm.corpus import bound_batches, read_corpus, with_row_number
from tabprice.llm.words import mix
from tabprice.sources.tables import new_run_folder, write_table

WORDS = 5
SIMILARITY = 0.8
RECALL = 0.999  # chance that a pair at the threshold shares a bucket
LEADERS = 2  # members that a bucket's texts are compared with before classes are formed
BITS = 1024  # length of the bitmap of a set
SPREAD = 256  # rows of one hot text or bucket that are joined together
BLOCK = 4096  # n-grams hashed or compared at a time
PART_TEXTS, PART_CHARACTERS = 2048, 1 << 22  # about how much of a class is compared with as much of it in one task
_STEP = np.uint64(0x9E3779B97F4A7C15)


def choose_bands(similarity: float, recall: float, longest: int = 128) -> tuple[int, int]:
    """Number of bands and rows in each: the most selective bands that reach the recall in ``longest`` hashes."""
    for rows in range(longest, 0, -1):
        chance = similarity**rows
        bands = 1 if chance >= recall else math.ceil(math.log(1 - recall) / math.log1p(-chance))
        if bands * rows <= longest:
            return bands, rows
    return longest, 1


@lru_cache(maxsize=1)
def _spaces() -> np.ndarray:
    return np.fromiter((chr(i).isspace() for i in range(0x3001)), bool, 0x3001)


@lru_cache(maxsize=1)
def _powers(size: int) -> np.ndarray:
    return np.cumprod(np.full(size, _STEP, np.uint64))


def ngram_set(text: str | None, words: int = WORDS) -> np.ndarray:
    """Sorted distinct 64-bit hashes of every run of ``words`` words; shorter texts are one run."""
    code = np.frombuffer((text or "").lower().encode("utf-32-le", "replace"), np.uint32)
    if not len(code):
        return np.zeros(0, np.uint64)
    space = _spaces()[np.minimum(code, 0x3000)] & (code <= 0x3000)
    starts = np.flatnonzero(~space & np.concatenate(([True], space[:-1])))
    if not len(starts):
        return np.zeros(0, np.uint64)
    lengths = np.diff(np.append(starts, len(code)))
    place = np.arange(starts[0], len(code)) - np.repeat(starts, lengths)
    letters = np.where(space, 0, code + np.uint32(1)).astype(np.uint64)[starts[0] :]
    power = _powers(1 << max(12, int(lengths.max()).bit_length()))
    word = mix(np.add.reduceat(letters * power[place], starts - starts[0]))
    count = max(1, len(word) - words + 1)
    runs = np.zeros(count, np.uint64)
    for i in range(min(words, len(word))):
        runs = runs * _STEP + word[i : i + count]
    return np.unique(mix(runs))


def band_hashes(grams: np.ndarray, bands: int, rows: int) -> np.ndarray:
    """One hash for each band of a set's MinHash signature."""
    random = np.random.default_rng(11)
    factor = random.integers(0, 1 << 63, (bands * rows, 1), np.uint64) * np.uint64(2) + np.uint64(1)
    least = np.full(bands * rows, np.iinfo(np.uint64).max)
    for start in range(0, len(grams), BLOCK):
        least = np.minimum(least, np.min(grams[start : start + BLOCK] * factor, axis=1))
    folded = np.arange(bands, dtype=np.uint64)
    for row in least.reshape(bands, rows).T:
        folded = mix(folded * _STEP + row)
    return folded.view(np.int64)


def bitmap(grams: np.ndarray) -> np.ndarray:
    """For each of ``BITS`` cells whether an odd number of n-grams fall in it, as 64-bit integers.

    The bitmaps of two sets differ in at most as many bits as the sets differ in n-grams.
    """
    cells = np.bincount((grams % np.uint64(BITS)).astype(np.int64), minlength=BITS)
    return np.packbits((cells & 1).astype(bool)).view(np.int64)


def _signatures(docs: DataFrame, bands: int, rows: int) -> DataFrame:
    """``doc_id, version, grams, same, bits, bands`` for every text with a word.

    ``version`` tells the texts of a repeated id apart, and ``same`` identifies the n-gram set.
    """

    def sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for doc, version, text in zip(batch["doc_id"], batch["version"], batch["text"]):
                if len(grams := ngram_set(text)):
                    spread = mix(grams + _STEP)
                    same = [int(x) for x in np.array([grams.sum(), spread.sum()], np.uint64).view(np.int64)]
                    found.append((doc, version, len(grams), same, bitmap(grams), band_hashes(grams, bands, rows)))
            yield pd.DataFrame(found, columns=["doc_id", "version", "grams", "same", "bits", "bands"])

    return docs.select("doc_id", F.xxhash64("text").alias("version"), "text").mapInPandas(
        sign, "doc_id long, version long, grams long, same array<long>, bits array<long>, bands array<long>"
    )


@F.pandas_udf(DoubleType())
def jaccard(one: pd.Series, other: pd.Series) -> pd.Series:
    """Jaccard similarity of the n-gram sets of two texts; 0 if either is empty."""
    found, last, kept = [], None, np.zeros(0, np.uint64)
    for a, b in zip(one, other):
        if a is not last:
            last, kept = a, ngram_set(a)
        grams = ngram_set(b)
        common = len(np.intersect1d(kept, grams, assume_unique=True))
        found.append(common / max(len(kept) + len(grams) - common, 1))
    return pd.Series(found, dtype=float)


def _verified(pairs: DataFrame, texts: DataFrame, similarity: float) -> DataFrame:
    """``leader, member, similarity, alike`` for distinct pairs: how similar their texts are, and whether that is enough.

    Only the texts in a pair are moved. A text that leads many pairs is repeated for every ``SPREAD`` of them.
    """
    paired = pairs.select(F.explode(F.array("leader", "member")).alias("doc_id")).distinct()
    texts = texts.join(paired, "doc_id", "left_semi")
    parts = pairs.groupBy("leader").agg(F.ceil(F.count("*") / SPREAD).alias("parts"))
    hot = parts.where("parts > 1")
    dealt = pairs.join(hot, "leader", "left").select(
        "leader", "member", F.pmod(F.xxhash64("member"), F.coalesce("parts", F.lit(1))).alias("part")
    )
    leading = parts.join(texts.select(F.col("doc_id").alias("leader"), F.col("text").alias("leader_text")), "leader").select(
        "leader", "leader_text", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("part")
    )
    members = texts.select(F.col("doc_id").alias("member"), F.col("text").alias("member_text"))
    both = dealt.join(members, "member").join(leading, ["leader", "part"])
    compared = both.select("leader", "member", jaccard("leader_text", "member_text").alias("similarity"))
    nearest = compared.groupBy("leader", "member").agg(F.max("similarity").alias("similarity"))
    return nearest.withColumn("alike", F.col("similarity") >= similarity - 1e-12)


def _led_links(members: DataFrame, texts: DataFrame, similarity: float, folder: str) -> tuple[DataFrame, DataFrame]:
    """Links of the members of buckets to their leaders, and the first ``leader`` of each ``bucket``."""
    reach = members.groupBy("doc_id").agg(F.sum("size").alias("reach"))
    waiting = write_table(members.join(reach, "doc_id").select("bucket", "doc_id", "reach"), f"{folder}/waiting")
    first, links = None, None
    for turn in range(LEADERS):
        leaders = waiting.groupBy("bucket").agg(F.max_by("doc_id", F.struct("reach", -F.col("doc_id"))).alias("leader"))
        leaders = write_table(leaders, f"{folder}/leaders-{turn}")
        met = waiting.join(leaders, "bucket").where("doc_id != leader").withColumnRenamed("doc_id", "member")
        pairs = write_table(met.select("leader", "member").distinct(), f"{folder}/pairs-{turn}")
        tested = write_table(_verified(pairs, texts, similarity), f"{folder}/tested-{turn}")
        found = tested.where("alike").select("leader", "member", "similarity")
        first, links = (leaders, found) if first is None else (first, links.union(found))
        unlike = met.join(tested.where("NOT alike"), ["leader", "member"], "left_semi")
        waiting = unlike.select("bucket", F.col("member").alias("doc_id"), "reach")
    return links, first


def _other_pairs(members: DataFrame, leaders: DataFrame, classes: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """Pairs of different classes that share a bucket and whose bitmaps allow the similarity."""
    main = leaders.join(classes.withColumnRenamed("doc_id", "leader"), "leader", "left").select(
        "bucket", F.coalesce("class_id", "leader").alias("main")
    )
    placed = members.join(classes, "doc_id", "left").join(main, "bucket").select(
        "bucket", "doc_id", "size", F.coalesce("class_id", "doc_id").alias("class_id"), "main"
    )
    unfinished = placed.where("class_id != main").select("bucket").distinct()
    placed = placed.join(unfinished, "bucket", "left_semi").join(sets.select("doc_id", "grams", "bits"), "doc_id")
    parts = F.ceil(F.col("size") / SPREAD)
    one = placed.where("class_id != main").withColumn("part", F.pmod(F.xxhash64("doc_id"), parts)).alias("one")
    other = placed.withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), parts - 1))).alias("other")
    differing = sum(F.bit_count(F.col("one.bits")[i].bitwiseXOR(F.col("other.bits")[i])) for i in range(BITS // 64))
    fewer, more = F.least("one.grams", "other.grams"), F.greatest("one.grams", "other.grams")
    able = (
        (F.col("one.bucket") == F.col("other.bucket"))
        & (F.col("one.part") == F.col("other.part"))
        & (F.col("one.class_id") != F.col("other.class_id"))
        & ((F.col("other.class_id") == F.col("other.main")) | (F.col("one.doc_id") < F.col("other.doc_id")))
        & (fewer >= similarity * more - 1e-6)
        & (differing <= (fewer + more) * ((1 - similarity) / (1 + similarity)) + 1e-6)
    )
    return one.join(other, able).select(
        F.least("one.doc_id", "other.doc_id").alias("leader"), F.greatest("one.doc_id", "other.doc_id").alias("member")
    ).distinct()


def _links(texts: DataFrame, sets: DataFrame, similarity: float, folder: str) -> DataFrame:
    """Verified links ``leader, member, similarity`` that connect all similar texts that share a bucket."""
    placed = sets.select(F.explode("bands").alias("bucket"), "doc_id")
    shared = placed.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1")
    members = write_table(placed.join(shared, "bucket"), f"{folder}/members")
    links, leaders = _led_links(members, texts, similarity, folder)
    classes = write_table(connected_classes(links, f"{folder}/led"), f"{folder}/led-classes")
    pairs = write_table(_other_pairs(members, leaders, classes, sets, similarity), f"{folder}/other-pairs")
    tested = write_table(_verified(pairs, texts, similarity), f"{folder}/other-tested")
    return links.union(tested.where("alike").select("leader", "member", "similarity"))


def connected_classes(links: DataFrame, folder: str) -> DataFrame:
    """Classes of linked ids: ``doc_id, class_id`` with the smallest id of each class, for ids that have links.

    Every round hangs neighbours from the smallest id around them, which shortens all paths at once. Links
    stay single rows, so a class may be as large as the table.
    """
    edges, turn, before = links.select(F.col("member").alias("a"), F.col("leader").alias("b")), 0, None
    while True:
        for part in ("large", "small"):
            both = edges.union(edges.select("b", "a")) if part == "large" else edges.select(
                F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
            )
            least = both.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("a", "least"))
            hung = both.join(least, "a")
            if part == "large":
                moved = hung.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
            else:
                moved = hung.select(F.col("b").alias("a"), F.col("least").alias("b")).union(
                    least.select("a", F.col("least").alias("b"))
                )
            edges = moved.where("a != b").distinct()
        edges = write_table(edges, f"{folder}/classes-{turn}")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before, turn = now, turn + 1
    return edges.select(F.col("a").alias("doc_id"), F.col("b").alias("class_id")).union(
        edges.select(F.col("b").alias("doc_id"), F.col("b").alias("class_id")).distinct()
    )


def similar_documents(spark: SparkSession, docs: DataFrame, similarity: float = SIMILARITY, recall: float = RECALL) -> DataFrame:
    """The class of similar documents that each document belongs to, and the verified links that hold it together.

    ``docs`` has ``doc_id, text``. Returns one row for each distinct ``doc_id`` that is not NULL: ``doc_id, class_id,
    representative, links``. ``class_id`` is the smallest id in the class. ``representative`` is the smallest id among the
    documents with the same n-grams. ``links`` stands at each representative and lists other representatives, with the similarity
    of both texts. Every two similar texts are connected by links, if not always directly, so that a class of
    many edited copies does not give all its pairs. Texts without a word are alone in their class. Of several texts under
    one ``doc_id`` all count for the class, and one for the representative.
    Intermediate tables go below the session's ``spark.checkpoint.dir``.
    """
    bound_batches(spark)
    folder = new_run_folder(spark, "similar-documents")
    docs = docs.select("doc_id", "text").where(F.col("doc_id").isNotNull())
    signed = write_table(_signatures(docs, *choose_bands(similarity, recall)), f"{folder}/signatures")
    sets = write_table(
        signed.groupBy("same").agg(F.min_by(F.struct("doc_id", "version", "grams", "bits", "bands"), "doc_id").alias("first")).select("same", "first.*"),
        f"{folder}/sets",
    )
    links = write_table(_links(docs.where(F.col("text").isNotNull()), sets, similarity, folder), f"{folder}/links")
    stands_for = write_table(signed.join(sets.select("same", F.col("doc_id").alias("leader")), "same").select("leader", "doc_id"), f"{folder}/equal")
    equal = stands_for.where(F.col("doc_id") != F.col("leader")).select("leader", F.col("doc_id").alias("member"))
    classes = connected_classes(links.select("leader", "member").union(equal).distinct(), folder)
    listed = links.groupBy(F.col("member").alias("doc_id")).agg(
        F.sort_array(F.collect_set(F.struct(F.col("leader").alias("doc_id"), "similarity"))).alias("links")
    )
    return (
        docs.select("doc_id")
        .distinct()
        .join(classes, "doc_id", "left")
        .join(stands_for.groupBy("doc_id").agg(F.min("leader").alias("representative")), "doc_id", "left")
        .join(listed, "doc_id", "left")
        .select("doc_id", F.coalesce("class_id", "doc_id").alias("class_id"), F.coalesce("representative", "doc_id").alias("representative"), "links")
    )


def common_grams(sets: list[np.ndarray]) -> np.ndarray:
    """How many n-grams every two sets have in common."""
    owner = np.repeat(np.arange(len(sets)), [len(grams) for grams in sets])
    _, column, held = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    several = held[column] > 1
    owner, column = owner[several], (np.cumsum(held > 1) - 1)[column[several]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    common = np.zeros((len(sets), len(sets)), np.float32)
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, BLOCK):
        here = slice(*np.searchsorted(column, [start, start + BLOCK]))
        holds = np.zeros((len(sets), BLOCK), np.float32)
        holds[owner[here], column[here] - start] = 1
        common += holds @ holds.T
    return common


def count_links(docs: DataFrame, classes: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """``representative, n_links``: with how many other representatives of its class each one is similar.

    ``classes`` comes from ``similar_documents`` and must be stored. Every two representatives of a class are compared. Pairs
    never become rows: a large class is dealt into parts, and a task counts the links between two of them.
    """
    heads = classes.where("doc_id = representative").select("doc_id", "class_id")
    several = heads.groupBy("class_id").agg(F.count("*").alias("n")).where("n > 1").select("class_id")
    texts = docs.select("doc_id", "text").join(heads.join(several, "class_id"), "doc_id")
    texts = texts.groupBy("class_id", "doc_id").agg(F.max("text").alias("text"))
    parts = F.ceil(F.greatest(F.count("*") / PART_TEXTS, F.sum(F.length("text")) / PART_CHARACTERS))
    placed = texts.join(texts.groupBy("class_id").agg(parts.alias("parts")), "class_id").select(
        "class_id", "doc_id", "text", F.pmod(F.xxhash64("doc_id"), "parts").alias("part"),
        F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("other"),
    )

    def count(block: pd.DataFrame) -> pd.DataFrame:
        sets = [ngram_set(text) for text in block["text"]]
        sizes, part, other = np.array([len(grams) for grams in sets]), block["part"].to_numpy(), block["other"].to_numpy()
        common = common_grams(sets)
        alike = common >= (similarity - 1e-12) * (sizes[:, None] + sizes - common)
        alike &= part[:, None] == other
        np.fill_diagonal(alike, False)
        return pd.DataFrame({"representative": block["doc_id"], "n_links": alike.sum(axis=1)})

    pair = [F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high")]
    counted = placed.groupBy("class_id", *pair).applyInPandas(count, "representative long, n_links long")
    return counted.groupBy("representative").agg(F.sum("n_links").alias("n_links"))


def join_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classes of similar documents over the whole ``documents`` table, and to how many other texts each one is similar.

    ``links`` are those that hold a class together; ``n_links`` counts all, each different text once.
    """
    docs = read_corpus(spark, data_dir, "documents")
    classes = write_table(similar_documents(spark, docs), new_run_folder(spark, "document-classes"))
    counted = classes.join(count_links(docs, classes), "representative", "left")
    return counted.select(*classes.columns, F.coalesce("n_links", F.lit(0).cast("long")).alias("n_links"))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the first row in every class of similar documents; columns stay as they are.

    Rows are told apart by their place in the table, so repeated and NULL ids are fine. ``docs`` must be stored: it is read twice.
    """
    numbered, row = with_row_number(docs)
    classes = similar_documents(spark, numbered.select(F.col(row).alias("doc_id"), "text"))
    others = classes.where(F.col("doc_id") != F.col("class_id")).select(F.col("doc_id").alias(row))
    return numbered.join(others, row, "left_anti").drop(row)
