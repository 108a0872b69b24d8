"""Shared passages against a comparison of all word windows, on texts made up for the test."""

import random
from collections import defaultdict

import pytest

from ordersmith.llm.repeated_passages import matched_suffixes, repeated_passages

LEAST = 50


def plain_passages(texts):
    """(doc_id, start_word, n_words, first_doc) from the documents of every window of LEAST words."""
    owners, words = defaultdict(set), {k: (t or "").lower().split() for k, t in texts}
    for k, own in words.items():
        for at in range(len(own) - LEAST + 1):
            owners[tuple(own[at : at + LEAST])].add(k)
    found = []
    for k, own in words.items():
        spans = []
        for at in range(len(own) - LEAST + 1):
            docs = owners[tuple(own[at : at + LEAST])]
            if len(docs) > 1:
                if spans and at <= spans[-1][1]:
                    spans[-1][1:] = [at + LEAST, min(spans[-1][2], *docs)]
                else:
                    spans.append([at, at + LEAST, min(docs)])
        found += [(k, start, end - start, first) for start, end, first in spans]
    return sorted(found)


@pytest.mark.parametrize("partitions", ["1", "40"])
def test_passages_match_a_comparison_of_all_windows(spark, partitions):
    rng = random.Random(3)
    words = lambda n: [f"w{rng.randrange(3000)}" for _ in range(n)]
    common, passages = words(80), [words(rng.randrange(45, 120)) for _ in range(12)]
    texts = [(k, " ".join(words(rng.randrange(60)) + rng.choice(passages)[rng.randrange(9):] + words(20) + common * (k % 3 == 0) + words(5)))
             for k in range(120)]
    texts += [(200, "again " * 400), (201, "Again " * 90), (202, None), (203, ""), (204, "same " * 300), texts[7]]
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        found = repeated_passages(spark.createDataFrame(texts, "doc_id long, text string")).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert sorted(map(tuple, found)) == plain_passages(dict(texts).items())


def test_equal_heads_are_found_across_tasks(spark):
    # Head b spreads over most tasks; a and c belong to one document each.
    rows = [(1, b"a", k) for k in range(5)] + [(k, b"b", k) for k in range(300)] + [(7, b"c", k) for k in range(50)]
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        found = matched_suffixes(spark.createDataFrame(rows, "doc_id long, head binary, place int"), 1).distinct().collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert sorted(map(tuple, found)) == [(k, k) for k in range(300)]
