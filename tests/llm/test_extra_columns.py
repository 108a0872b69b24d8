"""Stages over documents with extra columns of awkward names, and over no documents.  All texts are made up."""

import pytest

from ordersmith.llm.curriculum import mixed_documents
from ordersmith.llm.line_templates import documents_without_recurring_lines
from ordersmith.llm.near_copies import without_near_copies

NAMES = ["dropped", "n_dropped_lines", "_position", "_doc_id", "_row", "size", "id"]


@pytest.mark.parametrize("stage", [documents_without_recurring_lines, mixed_documents, without_near_copies])
def test_extra_columns_stay_with_their_document(spark, stage):
    lines = "Read more on our pages today\n"
    rows = [(k, lines + " ".join(f"w{k * j}" for j in range(1, 40)), "en", "web", 200, *[f"{k}{c}" for c in NAMES]) for k in range(1, 25)]
    docs = spark.createDataFrame(rows, ["doc_id", "text", "lang", "source", "n_chars", *NAMES])
    found = stage(spark, docs, "")
    assert found.columns == docs.columns
    kept = found.collect()
    assert {r.doc_id for r in kept} == set(range(1, 25))
    assert all([r[c] for c in NAMES] == [f"{r.doc_id}{c}" for c in NAMES] for r in kept)
    assert stage(spark, docs.limit(0), "").collect() == []
