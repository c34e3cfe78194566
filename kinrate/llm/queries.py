"""Queries that run each corpus operator over a full table, as functions of (spark, sf_dir).

Where the full result can be expressed in SQL, the equivalent DuckDB query is defined alongside.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kinrate.llm import (
    licenses,
    mixing,
    neighbors,
    pieces,
    quality,
    secrets,
    simhash,
    substrings,
    toxicity,
    warc,
)
from kinrate.llm.conversations import build_trie, number_turns
from kinrate.llm.language_model import fit_language_model
from kinrate.llm.merkle import build_manifest
from kinrate.llm.stages import plan_training_mix
from kinrate.llm.tables import read_table
from kinrate.runtime.scratch import materialize, scratch_path

QUERY_EVERY = 20
N_NEAREST = 20
N_FOLDS = 4
HELD_OUT_FOLD = 2
N_TEXT_FOLDS = 5
HELD_OUT_TEXT_FOLD = 1


def simhash_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and the minimum id in its connected component of near duplicates."""
    groups = simhash.near_duplicate_groups(read_table(spark, sf_dir, "documents"))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return quality metrics and filter results. ``base_failed`` flags documents that are too short or repetitive."""
    docs = read_table(spark, sf_dir, "documents")
    metrics = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    too_repetitive = 100 * F.col("n_repeat_words") > quality.MAX_REPEAT_PERCENT * F.col(
        "n_words"
    )
    base_failed = (F.col("n_words") < quality.MIN_WORDS) | too_repetitive
    evaluated = quality.apply_cascade(docs, quality.order_rules(docs), metrics)
    return evaluated.select(
        "doc_id", *metrics, base_failed.alias("base_failed"), "kept"
    )


def nearest_neighbors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Search for the top 20 neighbors by inner product of each vector whose id is a multiple of 20."""
    vectors = read_table(spark, sf_dir, "embeddings")
    return neighbors.build_index(vectors).search(
        vectors.filter(F.col("vec_id") % QUERY_EVERY == 0), N_NEAREST
    )


def sentence_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's token ids and whether they decode back to the original text."""
    encoded = pieces.encode_texts(
        read_table(spark, sf_dir, "documents"), pieces.load_model(), verify=True
    )
    return encoded.select("doc_id", "token_ids", "n_tokens", "round_trip")


def secret_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's secrets as ``kind:start:end``, with counts and a digest of the regex-based findings."""
    docs = read_table(spark, sf_dir, "documents")
    scanned = secrets.find_secrets(
        docs, secrets.fit_randomness(secrets.generate_labelled_samples(docs))
    )
    regex_kinds = ("assign", "access", "hex")

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda finding: finding["kind"].isin(*kinds))

    def format_spans(findings: Column) -> Column:
        return F.array_join(
            F.transform(
                findings, lambda f: F.concat_ws(":", f["kind"], f["start"], f["end"])
            ),
            ",",
        )

    return scanned.select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in regex_kinds
        ),
        F.sha2(format_spans(filter_by_kind(*regex_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )


def mixing_rates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's domain posteriors, sampling rate and number of copies in the training mix.

    Languages not listed in the mix keep their share. ``targets_met`` is false if any target was infeasible.
    """
    docs = read_table(spark, sf_dir, "documents")
    plan = plan_training_mix(spark, docs, sf_dir)
    derived_columns = {
        "posteriors": F.to_json("posteriors"),
        "targets_met": F.lit(not plan.n_missed),
    }
    rates = mixing.assign_rates(docs, plan).withColumns(derived_columns)
    return rates.select(
        "doc_id", "source", "n_tokens", "posteriors", "rate", "n_copies", "targets_met"
    )


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out a quarter of the labels from training.

    ``predicted`` uses the default threshold and ``flagged`` uses the calibrated per-language threshold.
    """
    docs = read_table(spark, sf_dir, "documents")
    held_out = (F.crc32(F.col("doc_id").cast("string")) % N_FOLDS).eqNullSafe(
        HELD_OUT_FOLD
    )
    labels = read_table(spark, sf_dir, "labels").filter(~held_out)
    sample = toxicity.build_training_sample(docs, labels)
    scored = materialize(
        toxicity.score_toxicity(docs, sample.fit()).select("doc_id", "lang", "score")
    )
    flagged = toxicity.flag_toxic(
        scored,
        materialize(toxicity.calibrate_thresholds(sample.as_unseen(scored), labels)),
    )
    predicted = (F.col("score") >= toxicity.DEFAULT_THRESHOLD).cast("int")
    return flagged.select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        predicted.alias("predicted"),
        "threshold",
        "flagged",
    )


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all pages to WARC archives, read them back, and return each page's storage metadata."""
    archive_path = scratch_path(spark, "archives")
    warc.write_warc(read_table(spark, sf_dir, "pages"), archive_path)
    index = warc.resolve_revisits(warc.read_warc(spark, archive_path))
    return index.select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "n_segments",
        "error",
    )


def substring_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count each document's words covered by repeated 35-word windows and hash the remaining text."""
    deduplicated = substrings.remove_repeated_passages(
        read_table(spark, sf_dir, "documents")
    )
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256")
    )


SUBSTRING_DEDUP_SQL = r"""
WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS n, doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
),
places AS (SELECT n, unnest(words) AS word, unnest(range(len(words))) AS place, len(words) AS n_words FROM texts),
windows AS (
    SELECT *, string_agg(word, ' ') OVER (
        PARTITION BY n ORDER BY place ROWS BETWEEN CURRENT ROW AND 34 FOLLOWING
    ) AS passage
    FROM places
),
starts AS (SELECT *, place + 35 <= n_words AND count(*) OVER (PARTITION BY passage) > 1 AS repeats FROM windows),
marked AS (
    SELECT n, place, word, bool_or(repeats) OVER (
        PARTITION BY n ORDER BY place ROWS BETWEEN 34 PRECEDING AND CURRENT ROW
    ) AS removed
    FROM starts
),
kept AS (
    SELECT n, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS kept_text
    FROM marked WHERE NOT removed GROUP BY n
)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
       sha256(coalesce(kept_text, '')) AS kept_sha256
FROM texts LEFT JOIN kept USING (n)
"""


def license_labels(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's license family mention positions, and the labels of mentions and matched templates."""
    scanned = licenses.scan_licenses(read_table(spark, sf_dir, "documents"))

    def format_labels(labels: Column) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(labels)), ",")

    return scanned.select(
        "doc_id",
        "n_words",
        F.size("mentions").cast("long").alias("n_base"),
        F.array_min("mentions.start").alias("first_word"),
        F.array_max("mentions.start").alias("last_word"),
        format_labels(F.col("mentions.label")).alias("base_labels"),
        format_labels(F.concat("mentions.label", "licenses.label")).alias("labels"),
        "score",
    )


def language_model_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's log-probability and perplexity, holding out a fifth of the corpus from training."""
    docs = read_table(spark, sf_dir, "documents")
    held_out = (F.crc32(F.col("doc_id").cast("string")) % N_TEXT_FOLDS).eqNullSafe(
        HELD_OUT_TEXT_FOLD
    )
    model = fit_language_model(docs.filter(~held_out))
    return model.score(docs).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.n_tokens).cast("long").alias("train_tokens"),
        F.col("unigram_score").alias("base_score"),
        "score",
        "perplexity",
    )


def document_proofs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's leaf and inclusion proof in the table's Merkle manifest."""
    return build_manifest(read_table(spark, sf_dir, "documents")).proofs()


def shared_prefixes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each node of the conversation prefix trie, with its members and the words saved by sharing it."""
    return build_trie(number_turns(read_table(spark, sf_dir, "conversations"))).nodes


def conversation_coverage(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Classify each conversation as a prefix of a longer one, a duplicate, or one to keep."""
    return build_trie(
        number_turns(read_table(spark, sf_dir, "conversations"))
    ).coverage()


def shared_turns(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the leading turns each conversation shares with a lower-id one, which can be masked from the loss."""
    return build_trie(
        number_turns(read_table(spark, sf_dir, "conversations"))
    ).shared_turns()
