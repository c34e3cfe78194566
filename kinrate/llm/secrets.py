"""Detect and redact credentials using only built-in Spark functions.

Three regexes match well-known formats. Other long tokens are scored by two character-level Markov
models, one for random strings and one for ordinary identifiers, and are flagged as secrets when the
random-to-ordinary log-likelihood ratio is high. Scanning is a projection and needs no shuffle.
"""

from __future__ import annotations

import json
import math
import operator
import string
from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kinrate.llm.learning import bounded_sample

# Tie-break order for findings with the same start offset.
KINDS = ("assign", "access", "hex", "random")
ASSIGNMENT = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
MIN_ASSIGNED_CHARS = 12
ACCESS_KEY = r"AKIA[A-Z0-9]{14,}"
HEX_RUN = r"[0-9a-f]{16,}"

ALPHABET = string.ascii_letters + string.digits + "+/_-"
TOKEN_CHARACTER = "[A-Za-z0-9+/_-]"

# Numbers and UUIDs look random, but are far more often quantities and public ids than credentials.
NUMBER = "[0-9+/_-]+"
UUID = "[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}"

# Common identifier parts from source code and config files, combined with corpus words to build samples.
CODE_WORDS = (
    "get set add remove update create delete read write load save parse format build make find check handle "
    "request response client server connection session user account config default max min count size index "
    "value name type file path buffer stream string number list table query result error exception message "
    "event listener manager factory service provider context abstract http json xml url api util test version"
).split()

# Unigram interpolation weight. Without this smoothing, two unseen transitions make any identifier look random.
FORGETFULNESS = 0.03

REDACTED = "[SECRET]"


@dataclass(frozen=True)
class RandomnessModel:
    """Random-to-ordinary log-likelihood ratios for each transition between ``ALPHABET`` characters.

    The default ``threshold`` requires a token to be about a million times more likely under the random
    model. Tokens shorter than ``min_chars`` are skipped because they have too few transitions to classify.
    """

    log_ratios: tuple[float, ...]
    threshold: float = 14.0
    min_chars: int = 16

    def is_random(self, token: Column) -> Column:
        """Check whether a token's ratio meets the threshold. Numbers are never flagged, and UUIDs are ignored."""
        without_uuids = F.regexp_replace(token, UUID, "")
        return ~without_uuids.rlike(f"^{NUMBER}$") & (
            self.log_ratio(without_uuids) >= self.threshold
        )

    def log_ratio(self, token: Column) -> Column:
        ratios = F.from_json(F.lit(json.dumps(self.log_ratios)), "array<double>")
        return F.aggregate(
            _transitions(token),
            F.lit(0.0),
            lambda acc, bigram: acc + F.get(ratios, bigram),
        )


def fit_randomness(samples: DataFrame) -> RandomnessModel:
    """Train both Markov models on all ``samples``, which have a ``value`` and a boolean ``is_random`` column.

    Rows with nulls and characters outside the alphabet are ignored. With no samples, the models are
    identical and flag nothing. Only the transition counts, two per character bigram, are collected.
    """
    bigrams = samples.dropna(subset=["is_random"]).select(
        "is_random", F.explode(_transitions(F.col("value")))
    )
    counts = Counter(
        {
            (label, bigram): n
            for label, bigram, n in bigrams.groupBy(*bigrams.columns).count().collect()
        }
    )
    n_states = len(ALPHABET)
    source_counts = Counter()
    target_counts = Counter()
    totals = Counter()
    for (label, bigram), n in counts.items():
        source_counts[label, bigram // n_states] += n
        target_counts[label, bigram % n_states] += n
        totals[label] += n

    def log_likelihood(label: bool, bigram: int) -> float:
        bigram_prob = (counts[label, bigram] + 1) / (
            source_counts[label, bigram // n_states] + n_states
        )
        unigram_prob = (target_counts[label, bigram % n_states] + 1) / (
            totals[label] + n_states
        )
        return math.log(
            (1 - FORGETFULNESS) * bigram_prob + FORGETFULNESS * unigram_prob
        )

    ratios = (
        log_likelihood(True, bigram) - log_likelihood(False, bigram)
        for bigram in range(n_states * n_states)
    )
    return RandomnessModel(tuple(round(ratio, 3) for ratio in ratios))


def generate_labelled_samples(
    docs: DataFrame, sample_size: int = 1000, words_per_doc: int = 60
) -> DataFrame:
    """Generate synthetic training data for ``fit_randomness`` when no labelled credentials are available.

    Ordinary identifiers follow common naming conventions and combine code words, numbers and up to
    ``words_per_doc`` distinct words from each of ``sample_size`` documents. Random strings are digests
    of those words in common key encodings.
    """
    texts = bounded_sample(docs.select("doc_id", "text"), sample_size, "doc_id", "text")
    texts = texts.repartition(
        min(docs.sparkSession.sparkContext.defaultParallelism, sample_size)
    )
    words = F.array_distinct(
        F.regexp_extract_all(
            _text_or_empty(), F.lit(r"(?<![^\s])[A-Za-z][a-z]{1,30}(?![^\s.,])"), 0
        )
    )
    shuffled = F.array_sort(
        F.transform(
            words, lambda word: F.struct(F.xxhash64("doc_id", word), word.alias("word"))
        )
    )
    sampled = texts.select(F.inline(F.slice(shuffled, 1, words_per_doc))).toDF(
        "draw", "word"
    )

    def hash_mod(salt: int, modulus: int) -> Column:
        return F.pmod(F.xxhash64("draw", F.lit(salt)), F.lit(modulus)).cast("int")

    word = F.lower("word")
    verb, noun = (
        F.get(
            F.split(F.lit(" ".join(CODE_WORDS)), " "), hash_mod(salt, len(CODE_WORDS))
        )
        for salt in (1, 2)
    )
    identifiers = F.array(
        F.concat(verb, F.initcap(word), F.initcap(noun)),
        F.concat_ws("_", verb, word, noun),
        F.upper(F.concat_ws("_", word, noun)),
        F.concat_ws(
            "/",
            noun,
            word,
            F.concat(
                verb, F.when(hash_mod(3, 4) == 0, hash_mod(4, 100)).cast("string")
            ),
        ),
        F.concat_ws("-", word, verb, hash_mod(5, 10_000), hash_mod(6, 1_000_000)),
    )
    digest = F.sha2(F.col("draw").cast("string"), 256)
    base64 = F.translate(F.base64(F.unhex(digest)), "=", "")
    base62 = F.translate(base64, "+/", "")
    keys = F.array(
        base64,
        F.translate(base64, "+/", "-_"),
        base62,
        F.upper(base62),
        F.lower(base62),
        F.upper(digest),
    )
    values = F.array_prepend(identifiers, F.get(keys, hash_mod(7, 6)))
    return sampled.select(F.posexplode(values).alias("place", "value")).selectExpr(
        "value", "place = 0 AS is_random"
    )


def find_secrets(docs: DataFrame, model: RandomnessModel) -> DataFrame:
    """Add ``secrets``: each finding's ``kind``, ``start``, ``value_start`` and ``end``, sorted by start, then kind.

    Offsets are zero-based code points with exclusive ends. Findings of the same kind never overlap, but
    different kinds may. For an assignment, ``start`` points to the keyword and ``value_start`` to the value.
    A random token is reported unless a regex-based finding already covers it.

    Each row is scanned independently and in full. Null text is treated as empty and has no secrets. An
    existing ``secrets`` column is replaced, other columns pass through, and empty input stays empty.
    """
    return docs.withColumn(
        "secrets", _detect_secrets(_text_or_empty(), model, F.isnotnull)
    )


def redact_secrets(docs: DataFrame, model: RandomnessModel) -> DataFrame:
    """Replace each secret value in ``text`` with ``REDACTED``, merging overlapping values into one placeholder.

    Digit-only ``hex`` findings are treated as numbers and preserved, unless they are assigned as a secret.
    No rows are dropped. Texts without secrets, including nulls, and all other columns are unchanged.
    """
    text = F.col("text").cast("string")
    to_redact = _detect_secrets(
        _text_or_empty(), model, lambda match: match.rlike("[a-f]")
    )
    redacted = _let(
        to_redact,
        lambda findings: F.when(
            F.size(findings) > 0, _redact_matches(findings)
        ).otherwise(text),
    )
    return docs.withColumn("text", redacted)


def _text_or_empty() -> Column:
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once no matter how often ``body`` references it."""
    return F.get(F.transform(F.array(value), body), 0)


def _transitions(token: Column) -> Column:
    """Return the bigrams of a token's alphabet characters, each encoded as ``from * len(ALPHABET) + to``."""
    char_indices = F.transform(
        F.split(token, ""), lambda character: F.position(character, F.lit(ALPHABET)) - 1
    )
    return _let(
        F.filter(char_indices, lambda index: index >= 0),
        lambda states: F.transform(
            F.slice(states, 2, F.size(states)),
            lambda state, i: F.get(states, i) * len(ALPHABET) + state,
        ),
    )


def _prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute running sums or maxima of counts in O(log n) passes; appending one at a time would be quadratic."""

    def combine_shifted(acc: Column, level: Column) -> Column:
        shift = F.pow(F.lit(2), level).cast("int")
        return F.transform(
            acc, lambda value, i: combine(value, F.zeroifnull(F.get(acc, i - shift)))
        )

    return _let(
        values.cast("array<int>"),
        lambda array: F.aggregate(
            F.sequence(F.lit(0), F.floor(F.log2(F.size(array) + 1))),
            array,
            combine_shifted,
        ),
    )


def _find_matches(
    text: Column,
    kind: str,
    pattern: str,
    predicate: Callable[[Column], Column] = F.isnotnull,
    extract_value: Callable[[Column], Column] = lambda match: match,
) -> Column:
    """Return the spans of regex matches that satisfy ``predicate``. Texts with none are scanned only once."""

    def compute_spans(matches: Column) -> Column:
        gaps = F.slice(F.split(text, pattern), 1, F.size(matches))
        ends = _prefix_scan(
            F.zip_with(
                gaps, matches, lambda gap, match: F.length(gap) + F.length(match)
            ),
            operator.add,
        )
        return F.array_compact(
            F.zip_with(
                matches, ends, lambda m, end: F.when(predicate(m), build_span(m, end))
            )
        )

    def build_span(match: Column, end: Column) -> Column:
        return F.struct(
            (end - F.length(match)).alias("start"),
            F.lit(KINDS.index(kind)).alias("kind_number"),
            (end - F.length(extract_value(match))).alias("value_start"),
            end.alias("end"),
        )

    return _let(
        F.regexp_extract_all(text, F.lit(pattern), 0),
        lambda matches: F.when(
            F.exists(matches, lambda m: predicate(m)), compute_spans(matches)
        ).otherwise(F.array()),
    )


def _detect_secrets(
    text: Column, model: RandomnessModel, hex_predicate: Callable[[Column], Column]
) -> Column:
    def get_value(match: Column) -> Column:
        return F.regexp_extract(match, ASSIGNMENT, 2)

    findings = F.concat(
        _find_matches(
            text,
            "assign",
            ASSIGNMENT,
            lambda m: F.length(get_value(m)) >= MIN_ASSIGNED_CHARS,
            get_value,
        ),
        _find_matches(text, "access", ACCESS_KEY),
        _find_matches(text, "hex", HEX_RUN, hex_predicate),
        _find_matches(
            text,
            "random",
            f"{TOKEN_CHARACTER}{{{model.min_chars:d},}}",
            model.is_random,
        ),
    )

    def drop_covered_tokens(sorted_spans: Column) -> Column:
        def should_keep(span: Column, i: Column, ends: Column) -> Column:
            return (span["kind_number"] != KINDS.index("random")) | (
                span["end"] > F.zeroifnull(F.get(ends, i - 1))
            )

        running_max_ends = _prefix_scan(sorted_spans["end"], F.greatest)
        return _let(
            running_max_ends,
            lambda ends: F.filter(
                sorted_spans, lambda span, i: should_keep(span, i, ends)
            ),
        )

    return F.transform(
        _let(F.sort_array(findings), drop_covered_tokens),
        lambda finding: F.struct(
            F.get(F.lit(list(KINDS)), finding["kind_number"]).alias("kind"),
            *(finding[name].alias(name) for name in ("start", "value_start", "end")),
        ),
    )


def _redact_matches(findings: Column) -> Column:
    """Redact each finding's value from the text. Slicing uses fixed-width UTF-32 to avoid scanning for offsets."""
    byte_order_mark = F.unhex(F.lit("0000FEFF"))

    def build_redacted_text(
        utf32_text: Column, starts: Column, running_max_ends: Column
    ) -> Column:
        def segment_before(start: Column, i: Column) -> Column:
            prev_end = F.zeroifnull(F.get(running_max_ends, i - 1))
            segment = F.concat(
                byte_order_mark,
                F.substring(utf32_text, 4 * prev_end + 1, 4 * (start - prev_end)),
            )
            return F.when(start >= prev_end, F.decode(segment, "UTF-32"))

        segments = F.transform(
            F.array_append(starts, (F.length(utf32_text) / 4).cast("int")),
            segment_before,
        )
        return F.array_join(segments, REDACTED)

    value_spans = F.transform(
        findings,
        lambda f: F.struct(f["value_start"].alias("start"), f["end"].alias("end")),
    )
    redaction_args = _let(
        F.sort_array(value_spans),
        lambda sorted_spans: F.struct(
            F.encode(F.make_valid_utf8(_text_or_empty()), "UTF-32").alias("wide"),
            sorted_spans["start"].alias("starts"),
            _prefix_scan(sorted_spans["end"], F.greatest).alias("reach"),
        ),
    )
    return _let(
        redaction_args,
        lambda args: build_redacted_text(args["wide"], args["starts"], args["reach"]),
    )
