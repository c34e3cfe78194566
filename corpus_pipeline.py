"""Corpus preprocessing pipeline: filter, deduplicate, redact, mix and tokenize raw documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kinrate.llm import stages
from kinrate.llm.tables import read_table
from kinrate.runtime.scratch import discard, materialize

STAGES = [
    ("quality_rules", stages.filter_quality),
    ("simhash_near_dedup", stages.drop_near_duplicates),
    ("secret_scans", stages.redact_secrets),
    ("source_mixing", stages.mix_sources),
    ("sentencepiece_encoding", stages.encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to the ``documents`` in ``sf_dir`` and return the encoded corpus.

    Each stage's output is written as Parquet to the shared checkpoint directory and read back by the
    next stage, so losing an executor requires recomputing at most part of one stage.
    """
    docs = read_table(spark, sf_dir, "documents")
    previous_checkpoint = None
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
        if previous_checkpoint is not None:
            discard(previous_checkpoint)
        previous_checkpoint = docs
    return docs
