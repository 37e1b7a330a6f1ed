"""Extraction, tokenizers, search, leaks and near copies against brute force on small rows."""

from __future__ import annotations

import time

import numpy as np
import pytest
from tokenizers import Tokenizer

from tabprice.llm import bpe, contamination, html, language, near_copies, neighbours, token_counts, toxicity

ODD_TEXTS = [
    None, "", " ", "it's we'll 're\n's  's", "a  b\x1c c", "½ ² 3४ _a_b __", "日本語 テスト🙂 é", "x" * 900, " " * 700 + "b",
    " \n" * 500, "<|endoftext|> y  <|endoftext|>", "many short words " * 60,
]


@pytest.fixture(scope="module")
def odd(spark):
    rows = list(enumerate(ODD_TEXTS)) + [(None, "no id"), (3, "repeated id")]
    return spark.createDataFrame(rows, "doc_id long, text string")


@pytest.mark.parametrize("chunk,overlap", [(bpe.CHUNK, bpe.OVERLAP), (200, 40)])
def test_encoding_equals_the_library_and_decodes(spark, odd, chunk, overlap):
    path = bpe.ranks_path()
    encoding = bpe.load_encoding(path)
    encoded = bpe.encode_texts(odd, path, chunk=chunk, overlap=overlap)
    rows = encoded.select("doc_id", "token_ids", bpe.decode_ids("token_ids", path).alias("raw")).collect()
    key = lambda r: (str(r[0]), r[1])
    want = [(d, bpe.pack(encoding.encode_ordinary(t or "")), (t or "").encode()) for d, t in odd.collect()]
    assert sorted([(r[0], bytes(r[1]), bytes(r[2])) for r in rows], key=key) == sorted(want, key=key)


@pytest.mark.parametrize("chunk", [65_536, 150])
def test_token_counts_equal_the_library(spark, odd, chunk):
    path = token_counts.tokenizer_path()
    library = Tokenizer.from_file(path)
    want = sorted((str(d), len(library.encode(t or "", add_special_tokens=False))) for d, t in odd.collect())
    assert sorted((str(r["doc_id"]), r["n_tokens"]) for r in token_counts.count_tokens(odd, path, chunk).collect()) == want


def test_main_text_of_a_page():
    page = """<html><head><title>T</title></head><body><nav><a href=/>Home</a></nav><div class="cookie-notice">We use
    cookies</div><article><h1>Title</h1><p>One &amp; <b>two<br>three.<p>A   second
    paragraph with words.</article><div id=comments><p>First comment, long enough to look like text.</p></div>
    <footer>&copy; Someone</footer>"""
    assert html.main_text(page) == "Title\nOne & two three.\nA second paragraph with words."
    assert [html.main_text(p) for p in (None, "", "<p></p>", "plain < text")] == ["", "", "", "plain < text"]


def test_main_text_of_nested_layouts():
    paragraphs = lambda letter, size, n=10: "".join(f"<p>{letter * size}</p>" for _ in range(n))
    lines = lambda letter, size, n=10: [letter * size] * n
    title, menu = f"<h1>{'t' * 40}</h1>", f"<div><ul>{'<li><a href="/other">Elsewhere</a>' * 9}</ul></div>"
    for tag in ("article", "main", "div"):
        page = f"<body>{menu}<{tag}>{title}<div><div>{paragraphs('a', 400)}</div></div></{tag}></body>"
        assert html.main_text(page).split("\n") == ["t" * 40, *lines("a", 400)]
        parts = f"<section>{paragraphs('a', 400)}</section><section><h2>Next</h2>{paragraphs('b', 150)}</section>"
        page = f"<body>{menu}<{tag}><header>{title}</header>{parts}</{tag}></body>"
        head = [] if tag == "div" else ["t" * 40]
        assert html.main_text(page).split("\n") == [*head, *lines("a", 400), "Next", *lines("b", 150)]


@pytest.mark.parametrize(
    "label", ["content has-sidebar", "post no-comments", "widget", "sidebar-wrapper", "share-price", "content"]
)
def test_labels_around_an_article_do_not_remove_it(label):
    text = "<h1>Title</h1><p>The first paragraph of the text.</p><p>The second paragraph of the text.</p>"
    around = '<div class="cookie-notice">We use cookies.</div><div id="site-footer">Someone</div>'
    want = "Title\nThe first paragraph of the text.\nThe second paragraph of the text."
    for inner in (text, f"<article>{text}</article>", f"<main>{text}</main>"):
        assert html.main_text(f'<body>{around}<div class="{label}">{inner}</div>') == want
    comments = f'<div class="comments">{"<article><p>A long comment of a reader.</p></article>" * 20}</div>'
    assert html.main_text(f'<body>{around}<article class="{label}">{text}</article>{comments}') == want


def test_neighbours_equal_brute_force(spark):
    random = np.random.default_rng(3)
    vectors = random.standard_normal((600, 12))
    vectors[50:80] = vectors[0]  # ties
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(600, None), (601, [0.0] * 12), (602, [float("nan")] * 12), (5, vectors[5].tolist())]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    found = neighbours.nearest_neighbours(table, table.where("vec_id % 100 = 0"), k=10).collect()
    got = {(r["query_id"], r["rank"]): r["vec_id"] for r in found}
    hits = 0
    for q in range(0, 600, 100):
        away = np.sqrt(((vectors - vectors[q]) ** 2).sum(1))
        away[q] = np.inf
        nearest = np.lexsort((np.arange(600), away))[:10]
        hits += sum(got[q, rank + 1] == i for rank, i in enumerate(nearest))
    assert len(found) == 60 and hits >= 54
    assert [got[0, rank] for rank in range(1, 11)] == list(range(50, 60))
    assert neighbours.nearest_neighbours(table.limit(0), table.limit(0)).count() == 0


def test_leaks_are_found_and_clean_documents_are_not(spark):
    random = np.random.default_rng(5)
    text = lambda n: " ".join(f"w{i}" for i in random.zipf(1.3, n) % 5000)
    items = [(i, text(40)) for i in range(30)]
    docs = [(i, text(500)) for i in range(40)]
    docs += [(100 + i, f"{text(200)} {t.upper()}, {text(300)}") for i, t in items] + [(None, items[0][1]), (200, None), (201, "")]
    found = contamination.find_leaks(
        spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")
    )
    pairs = {(r["doc_id"], r["item_id"]) for r in found.collect()}
    assert pairs == {(100 + i, i) for i, _ in items} | {(None, 0)}


def test_leaks_equal_scores_of_every_item_against_every_passage(spark):
    random = np.random.default_rng(8)
    text = lambda n: " ".join(f"w{i}" for i in random.zipf(1.3, n) % 900)
    items = [(i, f"{text(int(random.integers(4, 30)))}? {text(int(random.integers(1, 9)))}") for i in range(60)]
    items += [(60, items[0][1]), (61, "?!"), (62, None), (63, "w1")]
    edited = lambda t: " ".join(w for w in t.split() if random.random() > 0.12)
    docs = [(i, f"{text(90)} {edited(items[i][1])} {text(int(random.integers(0, 120)))}") for i in range(60)]
    words_of = {i: contamination.split_words(t) for i, t in items if t and contamination.split_words(t)}
    mean, held = np.mean([len(w) for w in words_of.values()]), {}
    for words in words_of.values():
        for word in set(words):
            held[word] = held.get(word, 0) + 1

    def weight(word: str, words: list[str]) -> float:
        rare = np.log(1 + (len(words_of) - held[word] + 0.5) / (held[word] + 0.5))
        n, length = words.count(word), 1.2 * (0.25 + 0.75 * len(words) / mean)
        return rare * n * 2.2 / (n + length)

    half, want = max(map(len, words_of.values())), set()
    for doc, whole in docs:
        written = contamination.split_words(whole)
        for start in range(0, len(written), half):
            passage = written[start : start + 2 * half]
            runs = {tuple(passage[i : i + 3]) for i in range(len(passage) - 2)} | {(a, b) for a in passage for b in passage}
            runs |= {(a,) for a in passage}
            for item, words in words_of.items():
                score = sum(weight(w, words) for w in set(words) & set(passage)) / sum(weight(w, words) for w in set(words))
                shares = []
                for part in contamination.question_and_answer(dict(items)[item]):
                    parts = {tuple(part[i : i + 3]) for i in range(max(1, len(part) - 2))} if part else set()
                    shares.append(sum(p in runs for p in parts) / len(parts) if parts else 1.0)
                if score >= 0.6 and min(shares) >= 0.6:
                    want.add((doc, item))
    tables = spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")
    for shard_items in (50_000, 20):
        found = contamination.find_leaks(*tables, shard_items=shard_items).collect()
        assert len(want) > 20 and {(r["doc_id"], r["item_id"]) for r in found} == want
    assert contamination.find_leaks(tables[0], tables[1].limit(0)).count() == 0


def test_classes_of_near_copies_equal_brute_force(spark):
    random = np.random.default_rng(9)
    base = [[f"w{i}" for i in random.integers(0, 3000, 200)] for _ in range(12)]
    docs = []
    for words in base:
        for _ in range(int(random.integers(1, 8))):
            copy = list(words)
            for at in random.integers(0, 200, int(random.integers(0, 5))):
                copy[at] = "changed"
            docs.append(" ".join(copy))
    docs += [None, "", "two words", "two words", "two words more"]
    table = spark.createDataFrame(list(enumerate(docs)), "doc_id long, text string")
    found = {r["doc_id"]: r["class_id"] for r in near_copies.similar_documents(spark, table).collect()}
    grams = [near_copies.ngram_set(t) for t in docs]
    want = list(range(len(docs)))
    for i, a in enumerate(grams):
        for j in range(i):
            common = len(np.intersect1d(a, grams[j]))
            if common and common >= 0.8 * (len(a) + len(grams[j]) - common):
                low, high = sorted((want[i], want[j]))
                want = [low if c == high else c for c in want]
    assert found == dict(enumerate(want))
    kept = near_copies.keep_one_of_each(spark, table, "")
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(set(want))


def test_links_are_verified_and_hold_each_class_together(spark):
    random = np.random.default_rng(4)
    docs = []
    for copies in (60, 3, 1):
        words = [f"w{i}" for i in random.integers(0, 3000, 200)]
        for _ in range(copies):
            copy = list(words)
            for at in random.integers(0, 200, int(random.integers(0, 6))):
                copy[at] = f"changed{random.integers(0, 50)}"
            docs.append(" ".join(copy))
    docs += [docs[0], docs[0].upper(), None, "two words"]
    found = near_copies.similar_documents(spark, spark.createDataFrame(list(enumerate(docs)), "doc_id long, text string")).collect()
    sets = [set(near_copies.ngram_set(text)) for text in docs]
    joined = list(range(len(docs)))
    for r in found:
        assert sets[r.representative] == sets[r.doc_id]
        for other, similarity in [(r.representative, 1.0)] + [tuple(link) for link in r.links or []]:
            if sets[r.doc_id]:
                assert similarity == pytest.approx(len(sets[r.doc_id] & sets[other]) / len(sets[r.doc_id] | sets[other])) and similarity >= 0.8
            low, high = sorted((joined[r.doc_id], joined[other]))
            joined = [low if c == high else c for c in joined]
    assert {r.doc_id: r.class_id for r in found} == dict(enumerate(joined))


def test_every_link_between_different_texts_counts(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(near_copies, "PART_TEXTS", 10)  # so that the large class is compared in parts
    random = np.random.default_rng(5)
    docs = []
    for copies in (35, 4, 1):
        words = [f"w{i}" for i in random.integers(0, 3000, 200)]  # made-up words
        for _ in range(copies):
            copy = list(words)
            for at in random.integers(0, 200, int(random.integers(0, 6))):
                copy[at] = f"changed{random.integers(0, 50)}"
            docs.append(" ".join(copy))
    docs += [docs[0], docs[3].upper(), None, "two words"]
    spark.createDataFrame(list(enumerate(docs)), "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    found = {r.doc_id: r.n_links for r in near_copies.join_documents(spark, str(tmp_path)).collect()}
    sets = [frozenset(near_copies.ngram_set(text)) for text in docs]
    alike = lambda a, b: a != b and len(a & b) >= 0.8 * len(a | b)
    assert found == {i: sum(alike(a, b) for b in set(sets)) for i, a in enumerate(sets)}
    assert max(found.values()) > 20


def test_stages_tell_rows_apart_that_share_or_lack_an_id(spark, tmp_path):
    random = np.random.default_rng(6)
    text = lambda n: " ".join(f"w{i}" for i in random.integers(0, 5000, n))  # made-up words
    one, two, three = text(80), text(80), text(80)
    schema = "doc_id long, text string, `a.b` int, row_number int"
    rows = [(None, one, 1, 1), (None, one, 2, 2), (5, two, 3, 3), (5, three, 4, 4), (6, two + " end", 5, 5), (None, None, 6, 6)]
    path = str(tmp_path / "docs")
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(path)
    docs = spark.read.parquet(path)
    kept = near_copies.keep_one_of_each(spark, docs, "")
    assert kept.columns == docs.columns and sorted(r["a.b"] for r in kept.collect()) == [1, 3, 4, 6]
    spark.createDataFrame([(1, one)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    clean = contamination.drop_leaked(spark, docs, str(tmp_path))
    assert clean.columns == docs.columns and sorted(r["a.b"] for r in clean.collect()) == [3, 4, 5, 6]
    for stage in (near_copies.keep_one_of_each, contamination.drop_leaked, language.drop_unidentified, toxicity.drop_toxic):
        assert stage(spark, docs.where("false"), str(tmp_path)).count() == 0


def test_comments_and_menus_stay_out_without_an_article_element():
    story = "".join(f"<p>Sentence {i} of the story, written for this test.</p>" for i in range(6))
    remarks = "".join(f"<p>Remark {i} by a reader, also made up and quite a bit longer than the story.</p>" for i in range(36))
    menu = "".join(f"<li><a href=/other/{i}/>Menu entry {i}</a></li>" for i in range(12))
    text = html.main_text(f'<body><ul>{menu}</ul><div id=content>{story}</div><div class="comments">{remarks}</div></body>')
    assert text.split("\n") == [f"Sentence {i} of the story, written for this test." for i in range(6)]


def test_a_quote_inside_a_word_opens_no_value():
    assert html.main_text("<p title=it's>One two.</p><p>Three's four.</p>") == "One two.\nThree's four."
    assert html.main_text('<p title="a > b">One <b class=x/>two</b>.</p> 3 < 4 <!-- gone') == "One two.\n3 < 4"


@pytest.mark.parametrize("part", ["<a ", "<b>", "<b></i>", "<", "<!", "<p ='", "<li><b>", "<div>", "</p>"])
def test_long_broken_pages_take_no_longer_than_their_size(part):
    page = part * (1_000_000 // len(part))
    start = time.process_time()
    html.main_text(page)
    assert time.process_time() - start < 30  # far below what quadratic work would take
