"""Divergence of sources against a plain count, on texts made up for the tests."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from ordersmith.llm.source_divergence import shares, source_divergence, source_divergence_report

COLUMNS = ["lang", "source", "part", "item", "value", "rank"]


def expected(rows):
    counts, documents, groups = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for lang, source, text in ([x or "" for x in row] for row in rows):
        lowered = "".join(c.lower() if c.isascii() else c for c in text)
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lowered)
        counts[lang, source].update(terms)
        documents[lang].update(set(terms))
        groups[lang].add(source)
    found = []

    def ranked(lang, source, part, values, most=None):
        order = sorted(values.items(), key=lambda x: (-x[1], x[0].encode()))
        found.extend((lang, source, part, item, value, k) for k, (item, value) in enumerate(order[:most], 1))

    for lang, sources in groups.items():
        kept = [t for t, n in documents[lang].items() if n >= 30]

        def parts(count):
            total = sum(count[t] for t in kept) + 5 * len(kept)
            return {t: 1 + 10**9 * (count[t] + 5) // total for t in kept}

        whole = parts(sum((counts[lang, s] for s in sources), Counter()))
        own = {s: parts(counts[lang, s]) for s in sources}
        for s in sources:
            ranked(lang, s, "pair", {o: sum(abs(own[s][t] - own[o][t]) for t in kept) for o in sources if o != s})
            ranked(lang, s, "term", {t: own[s][t] - whole[t] for t in kept if counts[lang, s][t] and own[s][t] > whole[t]}, 50)
    return sorted(found)


@pytest.mark.parametrize("held_counts", [40, 500_000])
def test_all_distances_and_terms(spark, held_counts):
    rng = random.Random(2)
    words = [f"{a}{b}{c}" for a in "abCé" for b in "xyŁ" for c in ("", "ß", "Q", "日", "zz", "ø")] + ["don't", "e-mail", "x1y", "A_b"]
    rows = []
    for k in range(900):
        source = rng.choice(["news", "web", "web", "Books", None, "wiki"])
        own = words if source == "web" else words[: 20 + 10 * len(source or "")]
        rows.append((rng.choice(["en", "en", "de", None]), source, " ".join(rng.choices(own, k=rng.randint(0, 12)))))
    rows += [("en", "silent", None), ("en", "silent", " 12 "), ("fr", "a", "rare words"), ("fr", "b", None), ("it", "alone", "ciao"), ("en", "long", "axß " * 50_000)]
    documents = spark.createDataFrame(rows, "lang string, source string, text string").selectExpr("*", "'own' AS item", "1 AS rank")
    found = source_divergence(documents.repartition(5), held_counts).select(*COLUMNS).collect()
    assert sorted(map(tuple, found)) == expected(rows)


def test_no_documents(spark):
    assert source_divergence(spark.createDataFrame([], "lang string, source string, text string")).collect() == []


def test_shares_are_exact_for_large_counts():
    counts, totals = np.array([0, 7, 10**15, 3 * 10**14]), np.array([10, 12, 2 * 10**15, 10**15 + 3])
    assert shares(counts, totals).tolist() == [1 + 10**9 * (c + 5) // t for c, t in zip(counts.tolist(), totals.tolist())]


def test_report_on_odd_rows(spark, odd):
    rows = [tuple(r) for r in spark.read.parquet(f"{odd}/documents.parquet").select("lang", "source", "text").collect()]
    assert sorted(map(tuple, source_divergence_report(spark, odd).select(*COLUMNS).collect())) == expected(rows)
