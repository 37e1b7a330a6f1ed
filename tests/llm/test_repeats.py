"""Removal of repeated passages against a plain search for equal windows."""

import random
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from tabprice.llm.repeats import remove_repeats, window_keys


def expected(texts, window):
    split = [(text or "").encode().split() for text in texts]
    starts = Counter(tuple(words[i : i + window]) for words in split for i in range(len(words) - window + 1))
    out = []
    for words in split:
        gone = set()
        for i in range(len(words) - window + 1):
            if starts[tuple(words[i : i + window])] > 1:
                gone.update(range(i, i + window))
        out.append((len(words), len(gone), b" ".join(w for i, w in enumerate(words) if i not in gone).decode()))
    return out


def made_up_texts():
    draw = random.Random(5)
    fresh = lambda n: " ".join(f"w{draw.randrange(3000)}" for _ in range(n))  # noise that repeats nothing
    passage, line, near = fresh(60), fresh(35), fresh(300).split()
    texts = [fresh(draw.randrange(200)) for _ in range(60)]
    texts += [f"{fresh(draw.randrange(40))} {passage}\n{fresh(draw.randrange(40))}" for _ in range(10)]
    texts += [line, line, fresh(34), "", None, None, " \t\n", f"{line} end", f"start {line}"]
    texts += [" ".join(near[:150] + [f"edit{i}"] + near[151:]) for i in range(20)]
    texts += ["the " * 34, "the " * 35 + "end", "ha " * 200, "a b " * 50, "a b c " * 50, "one word " * 36, f"{passage} {passage}"]
    texts += [" ".join(near[i : i + 36]) for i in range(0, 250, 7)]
    return texts


def test_removed_words_equal_a_plain_search(spark):
    texts = made_up_texts()
    docs = spark.createDataFrame([(i // 2 * 2, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, `a.b` string")
    found = remove_repeats(docs.repartition(4)).withColumn("kept", F.col("kept").cast("string")).collect()
    assert sorted(tuple(r)[1:] for r in found) == sorted(expected(texts, 35))
    assert sorted(r.doc_id for r in found) == sorted(i // 2 * 2 for i in range(len(texts)))


def test_a_null_id_and_an_empty_table(spark):
    text = " ".join(f"w{i}" for i in range(40))
    docs = spark.createDataFrame([(None, text), (None, text), (3, None)], "doc_id long, text string")
    assert sorted(r.n_removed for r in remove_repeats(docs).collect()) == [0, 40, 40]
    assert remove_repeats(docs.where("false")).count() == 0


def test_window_fingerprints_depend_on_the_words_alone():
    words = np.array([3, 5, 7, 9, 3, 5, 7, 8], dtype=np.uint64)
    keys = window_keys(words, 3)
    assert keys[0] == keys[4 - 0] and len(set(keys.tolist())) == 5
