"""Hard negatives and packed products against plain comparisons, on vectors made up for the tests."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from ordersmith.llm.hard_negatives import hard_negatives, hard_negatives_report
from ordersmith.llm.packed_products import Packing


@pytest.mark.parametrize("largest", [0, 1, 160, 5000, 10**7])
def test_packed_products_are_exact(largest):
    rng = np.random.default_rng(1)
    packing = Packing(17, largest)
    for count in (1, 2, 7, 30):
        anchors, rows = (rng.integers(-largest, largest, (n, 17), endpoint=True) for n in (5, count))
        anchors[0] = rows[0] = -largest
        assert (packing.products(anchors, packing.packed(rows), rows.sum(axis=1)) == anchors @ rows.T).all()


def expected(rows, is_anchor):
    usable = {}
    for vec_id, label, vector in rows:
        if vec_id is not None and label is not None and vector is not None and all(x is not None and math.isfinite(x) for x in vector):
            usable[vec_id] = label, [math.floor(256 * x) for x in vector]
    found = []
    for anchor in filter(is_anchor, usable):
        label, vector = usable[anchor]
        scored = sorted((-sum(a * b for a, b in zip(vector, other)), i, own) for i, (own, other) in usable.items() if i != anchor)
        for positive, positive_id, _ in [x for x in scored if x[2] == label][:5]:
            fits = [x for x in scored if x[2] != label and 80 * -positive <= 100 * -x[0] <= 100 * -positive]
            found += [(anchor, positive_id, k, i, -positive, -score) for k, (score, i, _) in enumerate(fits[:5], 1)]
    return sorted(found)


def test_all_hard_negatives_are_found(spark):
    rng = random.Random(4)
    hot = [0.3, 0.4, -0.1, 0.2]
    rows = [(k, rng.randrange(4), hot if k % 3 == 0 else [rng.gauss(0.1, 0.4) for _ in range(4)]) for k in range(2500)]
    rows += [(3000, None, hot), (3010, 1, None), (3020, 1, [0.1, None, 0.2, 0.3]), (3030, 1, [0.1, math.nan, 0.2, 0.3]), (3040, 1, [math.inf, 0.1, 0.2, 0.3]),
             (3050, 99, hot), (3060, 1, [0.5, 0.5]), (3070, 1, []), (None, 1, hot), (-10, 2, hot), (20, *rows[20][1:])]
    vectors = spark.createDataFrame(rows, "vec_id long, label int, embedding array<float>")
    single = [(i, label, v and [None if x is None else float(np.float32(x)) for x in v]) for i, label, v in rows]
    found = hard_negatives(vectors.withColumn("rank", F.lit("own")), F.col("vec_id") % 10 == 0)
    assert sorted(map(tuple, found.collect())) == expected(single, lambda i: i % 10 == 0)


def test_no_rows_and_no_anchors_give_an_empty_table(spark):
    vectors = spark.createDataFrame([(1, 1, [0.5]), (2, 2, [0.5])], "vec_id long, label int, embedding array<float>")
    for rows in (vectors, vectors.limit(0)):
        assert hard_negatives(rows, F.col("vec_id") == 7).collect() == []


def test_report_on_odd_rows(spark, odd):
    rows = spark.read.parquet(f"{odd}/embeddings.parquet").collect()
    moved = [(r.vec_id, r.label if r.label is None or r.vec_id % 7 else (r.label + 1) % 10, r.embedding) for r in rows]
    assert sorted(map(tuple, hard_negatives_report(spark, odd).collect())) == expected(moved, lambda i: i % 100 == 0)
