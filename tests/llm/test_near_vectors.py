"""Links of vectors against a comparison of all pairs, where graphs are searched.  The vectors are made up."""

import numpy as np
from pyspark.sql import functions as F

from ordersmith.llm.near_vectors import near_vector_components


def expected(ids, vectors):
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    component, links = ids.copy(), []
    near = [np.flatnonzero(unit[k] @ unit.T >= 0.9) for k in range(len(ids))]
    changed = True
    while changed:
        lowest = np.array([component[n].min() for n in near])
        changed, component = bool((lowest < component).any()), lowest
    return {i: (len(n) - 1, c) for i, n, c in zip(ids.tolist(), near, component.tolist())}


def test_groups_of_equal_and_nearly_equal_vectors_keep_all_their_links(spark):
    rng = np.random.default_rng(7)
    vectors = rng.normal(size=(8000, 24))
    vectors[:500] = vectors[0]
    vectors[500:800] = vectors[500] * rng.uniform(0.5, 2, (300, 1))
    vectors[800:1200] = vectors[800] + rng.normal(size=(400, 24)) * 0.1
    vectors[1200:2200] = np.repeat(vectors[1200:1700], 2, axis=0) + rng.normal(size=(1000, 24)) * 0.15
    ids = rng.permutation(8000) + 10
    rows = spark.createDataFrame(list(zip(ids.tolist(), vectors.tolist())), "vec_id long, embedding array<double>")
    # Two shards of about 3,750 distinct vectors.
    found = near_vector_components(rows.withColumn("copies", F.lit("own")), 2).collect()
    right = expected(ids, vectors)
    assert len(found) == 8000 and all(r.kept == (r.vec_id == r.component_id) for r in found)
    assert all(r.n_links <= right[r.vec_id][0] for r in found)
    assert sum(r.n_links for r in found) >= 0.99 * sum(n for n, _ in right.values())
    assert sum(r.component_id == right[r.vec_id][1] for r in found) >= 0.99 * 8000
    for group in (ids[:500].tolist(), ids[500:800].tolist()):
        assert {(r.n_links, r.component_id) for r in found if r.vec_id in group} == {right[group[0]]}
