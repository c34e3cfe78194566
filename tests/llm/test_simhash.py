"""Tests for SimHash grouping against a brute-force pairwise comparison. The texts are synthetic."""

import random
import re
from itertools import combinations

import pytest
import xxhash
from pyspark.sql import functions as F

from kinrate.llm import simhash
from kinrate.llm.queries import simhash_groups
from kinrate.llm.simhash import SimHashSettings, covering_masks
from tests.llm.corpus import (
    to_document_rows,
    make_documents_df,
    make_edge_case_texts,
    generate_text,
    write_corpus,
)
from tests.support import assert_same_rows, create_dataframe


def reference_fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def reference_groups(fingerprints, radius):
    groups = {fingerprint: {fingerprint} for fingerprint in fingerprints}
    for left, right in combinations(groups, 2):
        if ((left ^ right) % 2**64).bit_count() <= radius and groups[
            left
        ] is not groups[right]:
            merged = groups[left] | groups[right]
            groups.update(dict.fromkeys(merged, merged))
    return groups


def make_near_duplicate_docs():
    rng = random.Random(1)
    words, texts = generate_text(rng, 900).split(), []
    for _ in range(60):
        words[rng.randrange(len(words))] = generate_text(rng, 1)
        texts.append(" ".join(words))
    texts += [texts[0].upper(), texts[1].replace(" ", "\n\t")] + [
        generate_text(rng, 30) for _ in range(20)
    ]
    return list(zip(rng.sample(range(1000), len(texts)), texts))


@pytest.mark.parametrize("radius", [0, 1, 2, 3])
def test_masks_cover_all_bit_differences_within_hamming_radius(radius):
    for parent_mask in (0, covering_masks(2)[0]):
        masks, unset_bits = covering_masks(radius, parent_mask), [
            bit for bit in range(64) if not parent_mask >> bit & 1
        ]
        assert all(mask & parent_mask == parent_mask != mask for mask in masks)
        for positions in combinations(unset_bits, radius):
            assert any(not mask & sum(1 << bit for bit in positions) for mask in masks)


def test_groups_match_pairwise_reference(cramped, tmp_path):
    texts = make_near_duplicate_docs() + make_edge_case_texts()
    rows = [(doc_id, reference_fingerprint(text)) for doc_id, text in texts]
    groups = reference_groups([fingerprint for _, fingerprint in rows], 2)
    assert max(map(len, groups.values())) > 5

    def get_min_doc_id(fingerprint):
        return min(
            (i for i, other in rows if other in groups[fingerprint] and i is not None),
            default=None,
        )

    groups_df = simhash_groups(
        cramped, write_corpus(tmp_path, documents=to_document_rows(texts))
    )
    assert_same_rows(
        groups_df,
        [
            (doc_id, f"{fingerprint:016x}", get_min_doc_id(fingerprint))
            for doc_id, fingerprint in rows
        ],
    )


def test_oversized_buckets_are_split_without_changing_connected_components(spark):
    rng = random.Random(2)
    base_fingerprint = rng.getrandbits(62) - 2**63
    fingerprints = {
        base_fingerprint
        ^ sum(1 << bit for bit in rng.sample(range(22), rng.choice([2, 7])))
        for _ in range(900)
    }
    fingerprints_df = create_dataframe(
        spark, [(fingerprint,) for fingerprint in fingerprints], "fingerprint long"
    )
    settings = SimHashSettings(bucket_limit=16)
    buckets_df = simhash._bounded_buckets(fingerprints_df, settings)
    assert buckets_df.select("mask").distinct().count() > len(covering_masks(2))
    assert (
        buckets_df.groupBy(*simhash.BUCKET_KEY).count().agg(F.max("count")).first()[0]
        <= 16
    )
    expected = [
        (fingerprint, min(group))
        for fingerprint, group in reference_groups(fingerprints, 2).items()
        if len(group) > 1
    ]
    assert sorted(
        simhash.fingerprint_components(fingerprints_df, settings).collect()
    ) == sorted(expected)


def test_deduplication_keeps_one_row_per_group(spark):
    texts = [
        (5, "a b c d"),
        (3, "A B C D"),
        (None, "a b c d"),
        (7, "same row"),
        (7, "same row"),
        (7, "same id"),
    ]
    texts += [(None, "no id"), (None, "no id"), (9, None), (8, " ")]
    docs = make_documents_df(spark, texts).withColumns(
        dict.fromkeys(["identity", "row", "fingerprint", "n_rows"], F.lit("mine"))
    )
    deduplicated_df = simhash.drop_near_duplicates(docs)
    assert deduplicated_df.dtypes == docs.dtypes
    expected = [
        (3, "A B C D"),
        (7, "same row"),
        (7, "same id"),
        (None, "no id"),
        (8, " "),
    ]
    assert_same_rows(
        deduplicated_df.select("doc_id", "text", "row"),
        [(*row, "mine") for row in expected],
    )
