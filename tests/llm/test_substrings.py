"""Tests for substring deduplication against brute-force n-gram counts. The texts are synthetic."""

import random
import re
from collections import Counter
from unittest.mock import patch

import duckdb
import pytest

from kinrate.llm import substrings
from kinrate.llm.queries import SUBSTRING_DEDUP_SQL, substring_dedup
from kinrate.llm.substrings import SubstringSettings, remove_repeated_passages
from tests.llm.corpus import (
    to_document_rows,
    make_documents_df,
    make_edge_case_texts,
    generate_text,
    get_dataset_dir,
    write_corpus,
)
from tests.support import assert_same_rows


def reference_substring_removal(texts, window_size):
    rows = [
        (doc_id, re.findall(r"[^\x20\x09-\x0D]+", text or "")) for doc_id, text in texts
    ]

    def get_ngrams(words):
        return [
            tuple(words[start : start + window_size])
            for start in range(len(words) - window_size + 1)
        ]

    counts = Counter(ngram for _, words in rows for ngram in get_ngrams(words))
    for doc_id, words in rows:
        starts = [
            start for start, ngram in enumerate(get_ngrams(words)) if counts[ngram] > 1
        ]
        removed_positions = {
            start + offset for start in starts for offset in range(window_size)
        }
        yield doc_id, len(words), len(removed_positions), " ".join(
            word for n, word in enumerate(words) if n not in removed_positions
        )


def assert_matches_sql(spark, corpus_dir):
    connection = duckdb.connect()
    connection.execute(
        f"CREATE VIEW documents AS FROM '{corpus_dir}/documents.parquet'"
    )
    assert_same_rows(
        substring_dedup(spark, corpus_dir),
        connection.sql(SUBSTRING_DEDUP_SQL).fetchall(),
    )


def test_stored_documents_match_sql_reference(compiled):
    assert_matches_sql(compiled, get_dataset_dir())


def test_edge_cases_and_boundary_length_passages_match_sql_reference(cramped, tmp_path):
    rng = random.Random(1)
    passages = [generate_text(rng, length) for length in (34, 35, 36, 200)]
    texts = [
        f"{generate_text(rng, 20)} a{n} {passage} z{n} {generate_text(rng, 20)}"
        for passage in passages
        for n in range(2)
    ]
    texts += [
        "echo " * 35,
        "again " * 36,
        f"{(repeated_passage := generate_text(rng, 40))} between {repeated_passage}",
    ]
    assert_matches_sql(
        cramped,
        write_corpus(
            tmp_path,
            documents=to_document_rows([*enumerate(texts), *make_edge_case_texts()]),
        ),
    )


@pytest.mark.parametrize(
    ("window", "vocabulary"), [(1, 3000), (2, 50), (8, 3), (13, 2)]
)
def test_matches_brute_force_across_multiple_levels_chunks_and_ranges(
    spark, window, vocabulary
):
    rng = random.Random(window)
    texts = [
        (n, " ".join(str(rng.randrange(vocabulary)) for _ in range(rng.randrange(50))))
        for n in range(90)
    ]
    texts += [(100 + n, texts[0][1]) for n in range(45)] + [(200, None)]
    settings = SubstringSettings(
        window, longest_seed=2, chunk_bytes=400, windows_per_range=100
    )
    deduplicated_df = remove_repeated_passages(
        make_documents_df(spark, texts), settings
    )
    expected = list(reference_substring_removal(texts, window))
    assert any(0 < n_removed < n_words for _, n_words, n_removed, _ in expected)
    assert_same_rows(
        deduplicated_df.select("doc_id", "n_words", "n_removed", "kept_text"), expected
    )


def test_adjacent_spans_are_merged(spark):
    docs = make_documents_df(
        spark, [(1, "a b c d x e f"), (2, "a b y c d"), (3, "e f")]
    )
    spans_df = remove_repeated_passages(docs, SubstringSettings(window=2)).select(
        "doc_id", "removed_spans"
    )
    assert_same_rows(
        spans_df, [(1, [(0, 4), (5, 7)]), (2, [(0, 2), (3, 5)]), (3, [(0, 2)])]
    )


def test_prefix_doubling_stops_when_no_candidates_remain(spark):
    docs = make_documents_df(
        spark,
        [(n, " ".join(f"{n}-{position}" for position in range(50))) for n in range(5)],
    )
    with patch.object(
        substrings, "materialize_observed", wraps=substrings.materialize_observed
    ) as materialize_spy:
        assert remove_repeated_passages(docs).filter("n_removed > 0").isEmpty()
    assert materialize_spy.call_count == 1 < len(SubstringSettings().lengths())


@pytest.mark.parametrize("n_bytes", [0, 10**6, 3 * 10**10, 10**14])
def test_bytes_per_task_stay_bounded_as_corpus_grows(n_bytes):
    n_ranges, n_tasks = SubstringSettings().spread(n_bytes, least_tasks=24)
    assert n_ranges >= n_tasks >= 24 and n_bytes / n_tasks < 128 << 20
