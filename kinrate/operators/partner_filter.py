"""Per-owner Bloom filters, each sized to the owner's number of partners.

Each partner sets three bits in one 64-bit word (Putze, Sanders and Singler, 2007). With one word per four
partners, the false positive rate is about 1%, whether the owner has ten partners or several thousand.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PARTNERS_PER_WORD = 4

# Partners are hashed to fingerprints of this many bits, which bounds the set collected per owner. A million
# partners saturate the fingerprint space, and the filter then matches everything.
FINGERPRINT_BITS = 20


def _fingerprint_sql(partner: str) -> str:
    return f"(hash({partner}) & {(1 << FINGERPRINT_BITS) - 1})"


def _word_index_sql(fingerprint: str, n_words: str) -> str:
    return f"{fingerprint} % {n_words}"


def _bit_mask_sql(fingerprint: str) -> str:
    return (
        "("
        + " | ".join(
            f"shiftleft(1L, (hash({fingerprint}) >> {shift}) & 63)"
            for shift in (0, 6, 12)
        )
        + ")"
    )


def build_partner_filters(pairs: DataFrame) -> DataFrame:
    """Build a Bloom ``filter`` of ``partner`` values for each ``owner``. Duplicate pairs are allowed."""
    fingerprints = pairs.groupBy("owner").agg(
        F.collect_set(F.expr(_fingerprint_sql("partner"))).alias("marks")
    )
    n_words = F.ceil(F.size("marks") / PARTNERS_PER_WORD).cast("int").alias("n_words")
    # Each fingerprint also emits a zero mask by position, so that no word is missing from the array.
    entries_sql = f"stack(2, {_word_index_sql('mark', 'n_words')}, {_bit_mask_sql('mark')}, place % n_words, 0L) AS (word, bits)"
    return (
        fingerprints.select(
            "owner", n_words, F.posexplode("marks").alias("place", "mark")
        )
        .selectExpr("owner", entries_sql)
        .groupBy("owner", "word")
        .agg(F.bit_or("bits").alias("bits"))
        .groupBy("owner")
        .agg(
            F.sort_array(F.collect_list(F.struct("word", "bits")))["bits"].alias(
                "filter"
            )
        )
    )


def may_be_partner(candidate_column: str) -> Column:
    """Test a column for membership in the row's Bloom ``filter``. May give false positives, never false negatives."""
    fingerprint = _fingerprint_sql(candidate_column)
    return F.expr(
        f"({_bit_mask_sql(fingerprint)} & ~filter[{_word_index_sql(fingerprint, 'size(filter)')}]) = 0"
    )
