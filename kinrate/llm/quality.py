"""Heuristic quality filters, applied as a short-circuit cascade.

A document is rejected by the first rule it fails, and metrics are computed lazily. Rule order
therefore affects the cost but never whether a document is kept. ``order_rules`` profiles the rules
on a sample and ranks them by rejections per second of marginal cost: a metric already cached by
an earlier rule is free.
"""

from __future__ import annotations

import operator
import string
import time
from collections import Counter
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kinrate.llm.batches import map_texts, with_fields

SYMBOLS = b"#*$%&|<>"
UPPER_CASE = string.ascii_uppercase.encode()
LOWER_CASE = string.ascii_lowercase.encode()
DIGITS_AND_PUNCTUATION = (string.digits + string.punctuation).encode()
UTF8_CONTINUATIONS = bytes(range(0x80, 0xC0))
REPEAT_WINDOW = 5


class Document:
    """A document's text and its lazily computed quality metrics."""

    def __init__(self, text: bytes) -> None:
        self.text = text

    def count(self, characters: bytes) -> int:
        return len(self.text) - len(self.text.translate(None, characters))

    @cached_property
    def words(self) -> list[bytes]:
        return self.text.split()

    @cached_property
    def lines(self) -> list[bytes]:
        """Non-blank lines of the text."""
        return [line for line in self.text.split(b"\n") if line.strip()]

    @property
    def n_words(self) -> int:
        return len(self.words)

    @cached_property
    def word_chars(self) -> int:
        """Number of code points, excluding ASCII whitespace."""
        return len(self.text) - self.count(
            string.whitespace.encode() + UTF8_CONTINUATIONS
        )

    @cached_property
    def n_symbols(self) -> int:
        return self.count(SYMBOLS)

    @cached_property
    def n_dup_lines(self) -> int:
        """Number of non-blank lines that duplicate an earlier line."""
        return len(self.lines) - len(set(self.lines))

    @cached_property
    def n_repeat_words(self) -> int:
        """Number of words covered by repeated 5-grams, including their first occurrences."""
        ngrams = list(zip(*(self.words[offset:] for offset in range(REPEAT_WINDOW))))
        if len(set(ngrams)) == len(ngrams):
            return 0
        ngram_counts = Counter(ngrams)
        n_covered = 0
        covered_end = 0
        for start, ngram in enumerate(ngrams):
            if ngram_counts[ngram] > 1:
                n_covered += start + REPEAT_WINDOW - max(start, covered_end)
                covered_end = start + REPEAT_WINDOW
        return n_covered

    @cached_property
    def n_commonest_word(self) -> int:
        return max(Counter(self.words).values(), default=0)

    @cached_property
    def n_stutters(self) -> int:
        """Number of words that repeat the immediately preceding word."""
        return sum(map(operator.eq, self.words, self.words[1:]))


MEASURES = tuple(
    name
    for name, member in vars(Document).items()
    if isinstance(member, cached_property)
)


@dataclass(frozen=True)
class Rule:
    name: str
    rejects: Callable[[Document], bool]


MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20

# Based on the heuristics of Rae et al. (2021), relaxed so that short, well-formed texts pass.
RULES = (
    Rule("too_few_words", lambda doc: doc.n_words < MIN_WORDS),
    Rule(
        "repeated_passages",
        lambda doc: 100 * doc.n_repeat_words > MAX_REPEAT_PERCENT * doc.n_words,
    ),
    Rule("repeated_lines", lambda doc: doc.n_dup_lines > max(2, 0.3 * len(doc.lines))),
    Rule(
        "repeated_word", lambda doc: doc.n_commonest_word > max(10, 0.3 * doc.n_words)
    ),
    Rule("stuttering", lambda doc: doc.n_stutters > max(3, 0.25 * doc.n_words)),
    Rule(
        "symbols", lambda doc: doc.n_symbols > 3 and doc.n_symbols > 0.1 * doc.n_words
    ),
    Rule(
        "word_length",
        lambda doc: not 2 * doc.n_words <= doc.word_chars <= 15 * doc.n_words,
    ),
    Rule(
        "shouting",
        lambda doc: doc.count(UPPER_CASE)
        > doc.count(LOWER_CASE) + 0.1 * doc.word_chars,
    ),
    Rule(
        "few_letters",
        lambda doc: doc.count(DIGITS_AND_PUNCTUATION) > 0.5 * doc.word_chars,
    ),
)


def order_rules(
    docs: DataFrame, rules: Sequence[Rule] = RULES, sample_size: int = 1000
) -> list[Rule]:
    """Sort rules by descending rejections per unit cost, profiled on about ``sample_size`` documents.

    Profiling runs on the executors; only one aggregate row per combination of rule outcomes is collected.
    """

    def profile_text(text: bytes) -> tuple[list[bool], list[float]]:
        outcomes, timings = zip(*(_profile_rule(rule, text) for rule in rules))
        return list(outcomes), [
            elapsed for rule_timings in timings for elapsed in rule_timings
        ]

    sample = docs.sample(min(1.0, sample_size / max(docs.count(), 1)), seed=0)
    seconds = np.zeros((len(rules), 1 + len(MEASURES)))
    timing_sums = F.expr(
        f"array({', '.join(f'sum(profile.seconds[{i}])' for i in range(seconds.size))})"
    )
    profiles = sample.select(
        map_texts(profile_text, "verdicts array<boolean>, seconds array<double>").alias(
            "profile"
        )
    )
    totals = (
        profiles.groupBy(F.col("profile.verdicts"))
        .agg(F.count("*"), timing_sums)
        .collect()
    )
    for _, _, group_seconds in totals:
        seconds += np.reshape(group_seconds, seconds.shape)
    outcome_counts = {tuple(rejected): n for rejected, n, _ in totals}
    return [
        rules[i]
        for i in greedy_rule_order(outcome_counts, seconds[:, 0], seconds[:, 1:])
    ]


def _profile_rule(rule: Rule, text: bytes) -> tuple[bool, list[float]]:
    """Return whether the rule rejects the text, and the seconds spent on the rule and on each of ``MEASURES``."""

    def time_call(func: Callable, *args: object) -> float:
        start_time = time.perf_counter()
        func(*args)
        return time.perf_counter() - start_time

    evaluated_doc = Document(text)
    timed_doc = Document(text)
    is_rejected = bool(rule.rejects(evaluated_doc))
    # Metrics are cached after their dependencies, so replaying them in this order times each in isolation.
    seconds = {
        name: time_call(getattr, timed_doc, name) for name in vars(evaluated_doc)
    }
    return is_rejected, [
        time_call(rule.rejects, timed_doc),
        *(seconds.get(name, 0.0) for name in MEASURES),
    ]


def greedy_rule_order(
    outcome_counts: Mapping[tuple[bool, ...], int],
    costs: Sequence[float],
    metric_costs: np.ndarray | None = None,
) -> list[int]:
    """Order rule indices greedily by marginal cost per rejection among documents that pass earlier rules.

    ``outcome_counts`` maps each combination of per-rule rejection flags to a document count. Rejection counts
    are smoothed by 0.5, so rules that rejected nothing in the sample are ordered by cost. A rule's marginal
    cost is its own cost plus its row of ``metric_costs``, excluding metrics computed by earlier rules.
    """
    order, remaining = [], list(range(len(costs)))
    shared_costs = np.zeros((len(costs), 0)) if metric_costs is None else metric_costs
    while remaining:
        rejections = {
            i: 0.5 + sum(n for rejected, n in outcome_counts.items() if rejected[i])
            for i in remaining
        }
        marginal_costs = costs + shared_costs[:, ~shared_costs[order].any(axis=0)].sum(
            axis=1
        )
        best = min(remaining, key=lambda i: marginal_costs[i] / rejections[i])
        order.append(best)
        remaining.remove(best)
        outcome_counts = {
            rejected: n for rejected, n in outcome_counts.items() if not rejected[best]
        }
    return order


def apply_cascade(
    docs: DataFrame, rules: Sequence[Rule], metrics: Sequence[str] = ()
) -> DataFrame:
    """Add ``kept``, ``rejected_by`` (the first failed rule, or null) and the requested ``Document`` metrics.

    Each row is evaluated independently on its full text, so duplicate rows get the same result. Null text is
    treated as empty. Columns with the same names are replaced, others pass through, and empty input stays empty.
    """

    def evaluate_text(text: bytes) -> tuple:
        doc = Document(text)
        rejected_by = _first_rejection(doc, rules)
        return (
            rejected_by is None,
            rejected_by,
            *(getattr(doc, name) for name in metrics),
        )

    fields = [
        "kept boolean",
        "rejected_by string",
        *(f"{name} long" for name in metrics),
    ]
    return with_fields(docs, map_texts(evaluate_text, ", ".join(fields)))


def drop_low_quality(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Return the rows that pass every rule, unchanged. The default rules reject null and empty texts."""
    ordered_rules = order_rules(docs, rules)
    return docs.filter(
        map_texts(
            lambda text: _first_rejection(Document(text), ordered_rules) is None,
            "boolean",
        )
    )


def _first_rejection(doc: Document, rules: Sequence[Rule]) -> str | None:
    return next((rule.name for rule in rules if rule.rejects(doc)), None)
