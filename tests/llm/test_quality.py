"""Tests for quality metrics against a reference, and for cascade rule ordering. The low-quality texts are synthetic."""

import random
import re
import time
from collections import Counter
from itertools import pairwise

import numpy as np
import pytest

from kinrate.llm import quality
from kinrate.llm.quality import RULES, Document, Rule
from kinrate.llm.queries import quality_verdicts
from tests.llm.corpus import (
    to_document_rows,
    make_documents_df,
    make_edge_case_texts,
    generate_text,
    get_dataset_dir,
    read_dataset_table,
    write_corpus,
)
from tests.support import assert_same_rows

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
CLEAN_WORDS = generate_text(random.Random(1), 80).split()
LOW_QUALITY_TEXTS = {
    "too_few_words": " ".join(CLEAN_WORDS[:9]),
    "repeated_passages": " ".join(CLEAN_WORDS + CLEAN_WORDS[:10]),
    "repeated_lines": " ".join(CLEAN_WORDS)
    + "".join(f"\nread more\n{word}" for word in CLEAN_WORDS[:9]),
    "repeated_word": " buy ".join(CLEAN_WORDS),
    "stuttering": " ".join(f"{word} {word}" for word in CLEAN_WORDS),
    "symbols": " ".join(f"{word}$" for word in CLEAN_WORDS),
    "word_length": " ".join(word * 5 for word in CLEAN_WORDS),
    "shouting": " ".join(CLEAN_WORDS).upper(),
    "few_letters": " ".join(str(1000 + number) for number in range(50)),
}


def reference_quality_metrics(text):
    words = re.findall(WORD_PATTERN, text)
    lines = [line for line in text.split("\n") if re.search(WORD_PATTERN, line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    counts = Counter(ngrams)
    n_repeat_words = len(
        {
            start + k
            for start, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for k in range(5)
        }
    )
    n_dup_lines = sum(line in lines[:i] for i, line in enumerate(lines))
    base_failed = len(words) < 10 or 100 * n_repeat_words > 20 * len(words)
    n_words, n_chars, n_symbols = (
        len(words),
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text)),
    )
    violations = [
        n_dup_lines > max(2, 0.3 * len(lines)),
        any(count > max(10, 0.3 * n_words) for count in Counter(words).values()),
        sum(a == b for a, b in pairwise(words)) > max(3, 0.25 * n_words),
        n_symbols > max(3, 0.1 * n_words),
        n_chars < 2 * n_words or n_chars > 15 * n_words,
        len(re.findall("[A-Z]", text)) > len(re.findall("[a-z]", text)) + 0.1 * n_chars,
        len(re.findall(r"[!-@\[-`{-~]", text)) > 0.5 * n_chars,
    ]
    return (
        n_words,
        n_chars,
        n_symbols,
        n_dup_lines,
        n_repeat_words,
        base_failed,
        not base_failed and not any(violations),
    )


def test_metrics_and_verdicts_match_reference(spark, tmp_path):
    boundary_text = " ".join(CLEAN_WORDS[:45] + CLEAN_WORDS[:5])
    texts = [
        *enumerate(
            [
                *LOW_QUALITY_TEXTS.values(),
                boundary_text,
                "a a a a a a",
                "x\n \nx\r\n \nx\n",
            ]
        ),
        *make_edge_case_texts(),
    ]
    verdicts = quality_verdicts(
        spark, write_corpus(tmp_path, documents=to_document_rows(texts))
    ).collect()
    assert_same_rows(
        verdicts, [(i, *reference_quality_metrics(text or "")) for i, text in texts]
    )
    assert not any(row.kept and row.base_failed for row in verdicts)


@pytest.mark.parametrize("rule", RULES, ids=lambda rule: rule.name)
def test_rule_rejects_low_quality_text_and_accepts_clean_text(rule):
    assert rule.rejects(Document(LOW_QUALITY_TEXTS[rule.name].encode()))
    assert not rule.rejects(Document(" ".join(CLEAN_WORDS).encode()))
    assert not rule.rejects(
        Document(
            "это короткий но вполне обычный текст без единой латинской буквы".encode()
        )
    )


def test_rule_order_ignores_rows_rejected_by_earlier_rules():
    verdict_counts = {
        (True, True, False): 50,
        (False, False, True): 10,
        (False, False, False): 40,
    }
    assert quality.greedy_rule_order(verdict_counts, costs=[2.0, 1.0, 3.0]) == [1, 2, 0]


def test_metric_cached_by_earlier_rule_adds_no_cost():
    verdict_counts = {
        (True, False, False): 50,
        (False, True, False): 10,
        (False, False, True): 10,
    }
    tokenization_costs = np.array([[10.0], [0.0], [10.0]])
    assert quality.greedy_rule_order(
        verdict_counts, [1.0, 5.0, 1.0], tokenization_costs
    ) == [0, 2, 1]
    _, (_, *metric_seconds) = quality._profile_rule(
        RULES[1], " ".join(CLEAN_WORDS).encode()
    )
    assert [name for name, cost in zip(quality.MEASURES, metric_seconds) if cost] == [
        "words",
        "n_repeat_words",
    ]


def test_orders_cheap_and_selective_rules_first(spark):
    rules = [
        Rule("slow", lambda doc: time.sleep(0.01) or doc.n_words < 20),
        Rule("idle", lambda doc: time.sleep(0.001)),
        Rule("quick", lambda doc: doc.n_words < 20),
    ]
    docs = make_documents_df(spark, [(n, "word " * n) for n in range(40)])
    assert [rule.name for rule in quality.order_rules(docs, rules)] == [
        "quick",
        "idle",
        "slow",
    ]


def test_cascade_short_circuits_on_first_rejection(spark):
    rules = [
        Rule("empty", lambda doc: not doc.n_words),
        Rule("divides", lambda doc: doc.word_chars / doc.n_words > 3),
    ]
    verdicts_df = quality.apply_cascade(
        make_documents_df(spark, [(1, None), (2, "long"), (3, "ok")]), rules
    )
    assert_same_rows(
        verdicts_df.select("doc_id", "rejected_by"),
        [(1, "empty"), (2, "divides"), (3, None)],
    )


def test_verdicts_are_independent_of_rule_order(spark):
    docs = make_documents_df(
        spark, list(enumerate([" ".join(CLEAN_WORDS), *LOW_QUALITY_TEXTS.values()]))
    )
    for filtered_df in (
        quality.drop_low_quality(docs),
        quality.apply_cascade(docs, RULES[::-1]).where("kept"),
    ):
        assert_same_rows(filtered_df.select("doc_id"), [(0,)])


def test_verdicts_agree_with_labels(spark):
    labelled_verdicts = (
        quality_verdicts(spark, get_dataset_dir())
        .toPandas()
        .merge(read_dataset_table("labels"))
    )
    assert (
        labelled_verdicts.query("quality == 1 and not base_failed").kept.mean() > 0.99
    )
    assert labelled_verdicts.query("quality == 0").kept.mean() < 0.05
