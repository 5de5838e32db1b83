"""Corpus preprocessing pipeline: toxicity filtering, deduplication, benchmark decontamination and tokenization."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetlake.llm import stages
from fleetlake.llm.queries import read_table
from fleetlake.operators.frames import repartition_if_small
from fleetlake.scratch import materialize

STAGES = [
    ("toxicity", stages.drop_toxic),
    ("exact_dedup", stages.drop_exact_copies),
    ("near_dedup", stages.drop_near_copies),
    ("decontamination", stages.drop_contaminated),
    ("bpe", stages.tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, checkpointing each stage's output as Parquet."""
    documents = repartition_if_small(read_table(spark, sf_dir, "documents"))
    for _, stage in STAGES:
        documents = materialize(stage(spark, documents, sf_dir))
    return documents
