"""Near copies against a comparison of all pairs, on texts made up for the test."""

import random

import numpy as np

from ordersmith.llm import near_copies
from ordersmith.llm.key_filter import KeyFilter
from ordersmith.llm.near_copies import near_copy_components, without_near_copies


def expected(rows):
    sets = []
    for doc_id, text in rows:
        words = "".join(c.lower() if c.isascii() else c for c in text or "").split()
        size = min(5, len(words))
        sets.append((doc_id, {tuple(words[k : k + size]) for k in range(len(words) - size + 1)} if words else set()))
    component = {doc_id: doc_id for doc_id, _ in sets}
    for a, x in sets:
        for b, y in sets:
            if a < b and x and 100 * len(x & y) >= 80 * len(x | y):
                low, high = sorted((component[a], component[b]))
                component = {k: low if v == high else v for k, v in component.items()}
    return sorted((doc_id, len(x), component[doc_id]) for doc_id, x in sets)


def made_up_rows():
    rng = random.Random(5)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(4))
    line = [word() for _ in range(12)]
    texts = [None, "", "  \n", "one", "One", "a b c d", "a b c d e", "a b c d e f", "a b c d e f g h i", "b c d e f g h i"]
    for size in (8, 9, 10, 13, 14, 20, 30, 60, 200):
        for _ in range(3):
            first = [word() for _ in range(size)]
            for edits in (0, 0, 1, 1, 2, size // 40, size // 25, size // 15, size // 8):
                copy = list(first)
                for _ in range(edits):
                    copy[rng.randrange(len(copy))] = word()
                texts.append(" ".join(copy[: len(copy) - rng.choice((0, 0, 1, 2))] + (line if rng.random() < 0.3 else [])))
    rng.shuffle(texts)
    return list(enumerate(texts))


def test_components_equal_those_of_all_pairs(spark):
    rows = made_up_rows()
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, component_id string")
    assert sorted(map(tuple, near_copy_components(docs).collect())) == expected(rows)


def test_one_of_each_group_stays_and_odd_rows_have_a_result(spark):
    text = " ".join(map(str, range(30)))
    rows = [(4, text), (4, text), (2, text), (7, None), (None, text)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert sorted(r.doc_id or -1 for r in without_near_copies(spark, docs, "").collect()) == [-1, 2, 7]
    assert near_copy_components(docs.limit(0)).count() == 0


def test_texts_are_not_shuffled(spark, monkeypatch, capsys):
    plans = {}

    def staged(df, label):
        df.explain()
        plans[label] = capsys.readouterr().out
        return df.localCheckpoint()

    monkeypatch.setattr(near_copies, "staged", staged)
    docs = spark.createDataFrame([(k, f"{k % 3} " * 30) for k in range(9)], "doc_id long, text string")
    near_copy_components(docs)
    assert "ArrowEvalPython" in plans["shingle-sets"]
    assert "Exchange" not in plans["shingle-sets"] and "Join" not in plans["shingle-sets"]


def test_key_filter_keeps_its_keys_and_few_others(spark):
    ids = spark.range(-20_000, 20_000)
    wanted = KeyFilter(ids.filter("id % 4 = 0"), "id")
    rows = ids.select("id", wanted.places("id").alias("places")).toPandas()
    held = wanted.holds(np.concatenate(rows["places"].to_list()))
    assert held[rows["id"] % 4 == 0].all() and held[rows["id"] % 4 != 0].mean() < 0.02
    nothing = KeyFilter(ids.limit(0), "id")
    assert not nothing.holds(np.arange(3)).any()
