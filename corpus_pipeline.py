"""From raw documents to packed training sequences, one stage after another."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ordersmith.llm.curriculum import mixed_documents
from ordersmith.llm.line_templates import documents_without_recurring_lines
from ordersmith.llm.near_copies import without_near_copies
from ordersmith.llm.packing import training_sequences
from ordersmith.llm.quality import good_documents
from ordersmith.llm.staging import staged
from ordersmith.sources.tables import table_path

# Each stage takes (spark, documents, folder of the tables) and returns documents, the last
# one packed sequences.
STAGES = [
    ("quality rules", good_documents),
    ("line dedup", documents_without_recurring_lines),
    ("near copies", without_near_copies),
    ("source mix", mixed_documents),
    ("packing", training_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents in ``folder``; each one's rows are written and read by the next."""
    rows = spark.read.parquet(table_path(folder, "documents"))
    for name, stage in STAGES:
        rows = staged(stage(spark, rows, folder), name.replace(" ", "-"))
    return rows
