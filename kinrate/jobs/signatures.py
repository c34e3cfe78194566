"""Persisted MinHash signatures, updated incrementally without rereading historical ratings."""

from __future__ import annotations

from dataclasses import astuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kinrate.functions.minhash import MinHash, merge_signatures
from kinrate.operators.sets import to_audience_links, signatures
from kinrate.runtime.scratch import materialize
from kinrate.sources.stored import StoredTable
from kinrate.sources.tables import literal_table

SIGNATURES_SCHEMA = "business_id string, signature array<bigint>"
SETTINGS_SCHEMA = "n_hashes int, seed bigint"


class SignatureStore:
    """Stores one signature per business in ``table``, along with the hash settings used to compute them.

    A new store persists ``minhash``, or the default settings. An existing store uses its saved settings and
    rejects different ones, since signatures from different hash functions cannot be merged.
    """

    def __init__(
        self, spark: SparkSession, path: str, minhash: MinHash | None = None
    ) -> None:
        self.table = StoredTable(
            spark,
            f"{path}/signatures",
            SIGNATURES_SCHEMA,
            ["business_id"],
            "business_id",
        )
        settings_table = StoredTable(spark, f"{path}/settings", SETTINGS_SCHEMA)
        if settings_table.is_new():
            self.minhash = minhash or MinHash()
            settings_table.replace(
                literal_table(spark, [astuple(self.minhash)], SETTINGS_SCHEMA)
            )
        else:
            self.minhash = MinHash(**settings_table.read().first().asDict())
        if minhash not in (None, self.minhash):
            raise ValueError(f"{path} holds signatures made with {self.minhash}")

    def add(self, ratings: DataFrame, version: int | None = None) -> DataFrame:
        """Merge the raters in ``ratings`` into the stored signatures. Adding a rater is idempotent.

        Returns each business in the batch with its ``n_raters`` in that batch and its merged ``signature``.
        """
        incoming = signatures(to_audience_links(ratings), self.minhash).toDF(
            "business_id", "n_raters", "signature"
        )
        if self.table.is_new():
            merged = changed = materialize(incoming)
        else:
            existing = self.table.matching(ratings).withColumnRenamed(
                "signature", "stored"
            )
            signature = merge_signatures(
                F.col("signature"), F.coalesce("stored", "signature")
            )
            merged = materialize(
                incoming.join(existing, "business_id", "left").withColumn(
                    "signature", signature
                )
            )
            changed = merged.filter(~F.col("signature").eqNullSafe(F.col("stored")))
        self.table.upsert(changed, version)
        return merged.drop("stored")
