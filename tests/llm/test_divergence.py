"""The divergence audit against a plain count over the same documents."""

import re
from collections import Counter, defaultdict

from tabprice.llm.divergence import source_divergences, term_stripes

TERM = re.compile("[^\x00-\x40\x5b-\x60\x7b-\x7f]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def expected(rows, min_docs, top):
    counts, docs = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in rows:
        terms = TERM.findall((text or "").translate(LOWER))
        counts[lang or "", source or ""].update(terms)
        docs[lang or ""].update(set(terms))
    out = set()
    for (lang, source), own in counts.items():
        kept = [t for t, n in docs[lang].items() if n >= min_docs]
        whole = sum((c for (other, _), c in counts.items() if other == lang), Counter())

        def shares(count):
            total = sum(count[t] for t in kept) + 2 * len(kept)
            return {t: 1 + 10**9 * (count[t] + 2) // total for t in kept}

        def f(p, q):
            return (p - q) ** 2 // (p + q)

        p, q = shares(own), shares(whole)
        pairs = [(s, sum(f(p[t], r[t]) for t in kept)) for (lg, s), c in counts.items() if (lg, s) != (lang, source) and lg == lang for r in [shares(c)]]
        terms = [(t, f(p[t], q[t])) for t in kept if own[t] and p[t] > q[t]]
        for part, items, limit in (("pair", pairs, None), ("term", terms, top)):
            items.sort(key=lambda i: (-i[1], i[0].encode()))
            out |= {(lang, source, part, item, value, rank) for rank, (item, value) in enumerate(items[:limit], 1)}
    return out


def test_divergences_equal_a_plain_count(spark):
    words = "Der die das Haus älter Öl it's x2y naïve the THE a-b    z İ".split(" ")
    rows = [(" ".join(words[(i * j) % len(words)] for j in range(1, i % 9 + 2)), "de" if i % 3 else "en", f"s{i % 5}") for i in range(80)]
    rows += [(None, "en", "empty"), ("", "en", None), ("rare words only", None, "a"), ("!", None, "b"), ("the " * 50, "en", "s1")]
    docs = spark.createDataFrame([(i, *row, 1) for i, row in enumerate(rows)], "doc_id long, text string, lang string, source string, `a.b` int")
    stripes = term_stripes(docs.repartition(5), min_docs=4).cache()
    found = [tuple(row) for row in source_divergences(stripes, top=3).collect()]
    assert len(found) == len(set(found))
    assert set(found) == expected(rows, 4, 3)


def test_no_documents_give_no_divergences(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string, source string")
    assert source_divergences(term_stripes(docs)).count() == 0
