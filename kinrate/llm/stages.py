"""Pipeline stages that turn raw documents into training tokens, each a function of (spark, docs, sf_dir).

All stages except the last return rows of ``docs`` and preserve every column, regardless of its name. No stage
truncates long texts, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kinrate.llm import mixing, pieces, quality, secrets, simhash
from kinrate.llm.learning import bounded_sample
from kinrate.llm.tables import read_table
from kinrate.runtime.scratch import discard, materialize

DOMAIN_SAMPLE = 4000

# Sample half of the tokens, downweighting large sources and English relative to a web crawl. Unlisted languages
# keep their original share.
TRAINING_MIX = mixing.MixSettings(
    domain_weights={"en": 0.5, "de": 0.18, "fr": 0.18, "es": 0.14},
    source_weights=mixing.TemperedWeights(0.5),
    token_share=0.5,
    keep_unlisted=True,
)


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule, including null and empty texts. Duplicate rows get the same result."""
    return quality.drop_low_quality(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each SimHash group, and deduplicate identical rows."""
    return simhash.drop_near_duplicates(docs)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask credentials and recompute ``n_chars`` (null for a null text). Keeps all rows, including duplicates."""
    model = secrets.fit_randomness(secrets.generate_labelled_samples(docs))
    return secrets.redact_secrets(docs, model).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def plan_training_mix(
    spark: SparkSession,
    docs: DataFrame,
    sf_dir: str,
    mix: mixing.MixSettings = TRAINING_MIX,
) -> mixing.MixPlan:
    """Fit a sampling plan for ``mix``. Domains are languages, learned from documents labelled as high quality."""
    high_quality_ids = (
        read_table(spark, sf_dir, "labels")
        .filter(F.col("quality") == 1)
        .select("doc_id")
        .distinct()
    )
    sampled_ids = F.broadcast(bounded_sample(high_quality_ids, DOMAIN_SAMPLE, "doc_id"))
    labelled = materialize(
        docs.join(sampled_ids, "doc_id", "left_semi").select(
            "text", F.col("lang").alias("domain")
        )
    )
    classifier = mixing.fit_domains(labelled, DOMAIN_SAMPLE)
    discard(labelled)
    return mixing.fit_mix(docs, classifier, mix)


def mix_sources(
    spark: SparkSession,
    docs: DataFrame,
    sf_dir: str,
    mix: mixing.MixSettings = TRAINING_MIX,
) -> DataFrame:
    """Sample documents according to ``mix``.

    Language is predicted from the text, null counts as one source, and duplicate rows share the same random draw.
    """
    return mixing.sample_mix(docs, plan_training_mix(spark, docs, sf_dir, mix))


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row, including duplicates, and report whether it round-trips. A null text has no tokens."""
    encoded = pieces.encode_texts(docs, pieces.load_model(), verify=True)
    return encoded.select(
        "doc_id", "lang", "source", "token_ids", "n_tokens", "round_trip"
    )
