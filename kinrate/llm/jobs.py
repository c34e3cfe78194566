"""Jobs that write or use persisted manifests and models. Every argument after ``spark`` is a path."""

from __future__ import annotations

from pyspark.sql import SparkSession

from kinrate.llm.language_model import LanguageModel, fit_language_model
from kinrate.llm.merkle import Manifest, build_manifest


class DamagedCopyError(ValueError):
    """Raised when a table does not match its manifest."""


def write_manifest(spark: SparkSession, documents: str, manifest: str) -> str | None:
    """Save the Merkle manifest of a Parquet table of documents and return its root hash."""
    new_manifest = build_manifest(spark.read.parquet(documents))
    new_manifest.save(manifest)
    return new_manifest.root()


def update_manifest(
    spark: SparkSession, manifest: str, documents: str, removed: str, updated: str
) -> str | None:
    """Apply document upserts and deletes to a manifest, save the result and return its root hash."""
    new_manifest = Manifest.load(spark, manifest).updated(
        spark.read.parquet(documents), spark.read.parquet(removed)
    )
    new_manifest.save(updated)
    return new_manifest.root()


def prove_documents(
    spark: SparkSession, manifest: str, doc_ids: str, output: str
) -> None:
    """Write inclusion proofs for the given ids from a saved manifest, without reading any documents."""
    Manifest.load(spark, manifest).proofs_of(spark.read.parquet(doc_ids)).write.parquet(
        output
    )


def audit_copy(
    spark: SparkSession, manifest: str, documents: str, report: str
) -> str | None:
    """Write a diff of the documents against a saved manifest, then return the root hash or fail on a mismatch."""
    expected = Manifest.load(spark, manifest)
    actual = build_manifest(spark.read.parquet(documents), expected.layout)
    actual.changes_since(expected).write.parquet(report)
    if (root := actual.root()) != expected.root():
        raise DamagedCopyError(
            f"{documents} differs from its manifest; the documents are listed in {report}"
        )
    return root


def train_language_model(spark: SparkSession, documents: str, model: str) -> None:
    """Fit the language model on a Parquet table of documents, and save it."""
    fit_language_model(spark.read.parquet(documents)).save(model)


def score_documents(
    spark: SparkSession, model: str, documents: str, output: str
) -> None:
    """Write every document's log-probability and perplexity under a saved language model."""
    LanguageModel.load(spark, model).score(spark.read.parquet(documents)).write.parquet(
        output
    )
