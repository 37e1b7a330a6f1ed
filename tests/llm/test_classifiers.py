"""Language, quality, toxicity and URL judgements on small made-up rows and on held-out documents."""

from __future__ import annotations

from random import Random

import pytest
from pyspark.sql import functions as F

from tabprice.llm import language, quality, toxicity, urls
from tests.conftest import sf_dir

SMALL = sf_dir("0.01")


def _labels(spark):
    return spark.read.parquet(f"{SMALL}/labels.parquet")


def test_language_of_held_out_documents(spark):
    found = language.identify_languages(spark, SMALL)
    known = spark.read.parquet(f"{SMALL}/documents.parquet").select("doc_id", "lang")
    right = found.where("held_out").join(known, "doc_id").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")))
    assert found.count() == known.count()
    assert right.first()[0] > 0.97


def test_language_of_odd_texts(spark):
    docs = spark.createDataFrame(
        [(i, "the cat and the dog", "en") for i in range(30)] + [(i + 30, "le chat et la souris", "fr") for i in range(30)],
        "doc_id long, text string, lang string",
    )
    model = language.fit_languages(docs)
    odd = spark.createDataFrame([(None,), ("",), ("12 !?",), ("the dog " * 200_000,), ("la souris",)], "text string")
    rows = [r[0] for r in odd.select(model.predict("text")).collect()]
    assert [r["lang"] for r in rows] == ["und", "und", "und", "en", "fr"]
    assert [r["rejected"] for r in rows[:3]] == [True] * 3 and not rows[4]["rejected"]
    with pytest.raises(ValueError):
        language.fit_languages(docs.limit(0))


def test_a_rare_language_does_not_stop_rejection(spark):
    random = Random(2)
    words = "the cat and dog went over a small hill to see what was there before night came again".split()
    text = lambda n: " ".join(random.choice(words) for _ in range(n))
    docs = [(i, text(random.choice([4, 12, 60])), "en") for i in range(300)]
    docs += [(300, "el gato y el perro van a casa", "es"), (301, "un perro grande come en la casa", "es"), (302, "bonjour", "fr")]
    model = language.fit_languages(spark.createDataFrame(docs, "doc_id long, text string, lang string"))
    # Made-up texts that are in no language.
    garbage = ["qzx", "xqzj kvvq zzxk", "zqxj kvq jjxz " * 6, "zqxj kvq jjxz " * 40]
    odd = spark.createDataFrame([(t,) for t in garbage + [text(n) for n in (2, 4, 12, 60, 300)] + ["el perro y el gato"]], "text string")
    assert [r[0] for r in odd.select(model.predict("text")["rejected"]).collect()] == [True] * 4 + [False] * 6


def test_filter_keeps_columns_and_clean_documents(spark):
    docs = spark.read.parquet(f"{SMALL}/documents.parquet").withColumn("score", F.lit("kept"))
    kept = language.drop_unidentified(spark, docs, SMALL)
    assert kept.columns == docs.columns
    assert kept.count() > 0.99 * docs.count()


def test_quality_of_held_out_documents(spark):
    scored = quality.score_quality(spark, SMALL).where("held_out").join(_labels(spark), "doc_id")
    assert scored.agg(F.avg((F.col("predicted") == F.col("quality")).cast("int"))).first()[0] > 0.93


def test_quality_statistics_of_odd_texts():
    rows = [quality.text_statistics(t) for t in (None, "", " \n ", "word", "a\n" * 100_000)]
    assert rows[0] == rows[1]
    assert all(x == x for row in rows for x in row)


def test_toxic_documents_are_found_and_dropped(spark):
    # Made-up words stand for insults.
    random = Random(4)
    words = ["".join(random.choices("abcdefghij", k=5)) for _ in range(300)]

    def text(rude: bool) -> str:
        chosen = random.choices(words, k=40)
        for _ in range(3 * rude):
            chosen.insert(random.randrange(40), random.choice(["zorgon", "zorgons", "blarfing"]))
        return " ".join(chosen)

    docs = spark.createDataFrame(
        [(i, text(i % 4 == 0), 7) for i in range(400)]
        + [(None, None, 7), (1000, "", 7)],
        "doc_id long, text string, score int",
    )
    sample = docs.where("doc_id < 400").select("doc_id", "text", (F.col("doc_id") % 4 == 0).cast("int").alias("label"))
    scored = toxicity.fit_toxicity(sample).score(docs)
    got = {r["row"]["doc_id"]: r["score"] for r in scored.collect()}
    assert len(got) == 402 and scored.select("row.*").columns == docs.columns
    assert all((got[i] >= 0.5) == (i % 4 == 0) for i in range(400))
    assert got[None] < 0.5 and got[1000] < 0.5


def test_url_rules_and_templates(spark):
    cases = {
        "http://A.Example.NET/en/1": ("a.example.net", "/en/1", "example.net/en/", "allow"),
        "http://example.net/fr/1": ("example.net", "/fr/1", "net/", "block"),
        "https://x.example.com/de/7?q#f": ("x.example.com", "/de/7", "example.com/de/", "block"),
        "https://notexample.com/de/7": ("notexample.com", "/de/7", None, "allow"),
        "https://b.org?x": ("b.org", "", None, "allow"),
        "no address": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages = spark.createDataFrame([(i, u) for i, u in enumerate(cases)], "page_id long, url string")
    found = urls.filter_urls(pages).orderBy("page_id").collect()
    assert [(r["host"], r["path"], r["rule"], r["verdict"]) for r in found] == list(cases.values())
    assert urls.filter_urls(pages.limit(0)).count() == 0


def test_sections_like_blocked_ones_are_rejected(spark):
    rules = (("site.com/ads/", "block"), ("site.com/news/", "allow"))
    paths = [f"ads/{i}" for i in range(60)] + [f"news/{i}" for i in range(60)] + [f"story/{i}" for i in range(60)]
    pages = spark.createDataFrame([(i, f"http://site.com/{p}") for i, p in enumerate(paths)], "page_id long, url string")
    verdicts = {r["template"]: r["verdict"] for r in urls.filter_urls(pages, rules).collect()}
    assert verdicts == {"/ads/#": "block", "/news/#": "allow", "/story/#": "allow"}
