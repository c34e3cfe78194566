"""Resample a corpus to target mixture weights using soft domain assignments.

A classifier trained on a labelled table gives each document a posterior over the domains. A document also
belongs to its source with probability 1. Sampled at rate ``r``, a document of ``t`` tokens adds ``r * t * p``
expected tokens to each group that it belongs to with probability ``p``. The rates are fitted so that
these totals meet the targets in the least-squares sense, subject to ``0 <= r <= max_rate``.

The solver is accelerated projected gradient descent, initialized with uniform rates. Residuals are whitened
by the groups' Gram matrix, which makes a unit step size safe. Sources are disjoint, so their block of that
matrix is diagonal and is eliminated in a distributed table with one row per source. Only the small domain
system (the Schur complement) is collected to the driver, so the number of sources is unbounded.

Each step is one aggregation over a narrow membership table. A document's gradient is the dot product of its
posteriors with a short vector, plus a per-source scalar. The plan stores only these updates, and any task
can replay them to compute a rate, so no table of rates is rewritten or joined.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kinrate.llm.batches import (
    map_text_slices,
    map_texts,
    slice_by_size,
    text_bytes,
    unique_column_name,
    with_fields,
)
from kinrate.llm.learning import SoftmaxNetwork, bounded_sample, uniform_hash
from kinrate.operators.joins import lookup_join
from kinrate.runtime.scratch import discard, materialize, materialize_observed

FEATURE_BITS = 10
TEXT_BATCH_SIZE = 1024
RIDGE = 1e-3

log = logging.getLogger(__name__)


class MixConvergenceError(RuntimeError):
    """Raised when the sampling rates do not converge within ``max_steps``."""


@dataclass(frozen=True)
class TemperedWeights:
    """Target weights proportional to token totals raised to ``exponent``: 1 keeps the corpus mix, 0 is uniform."""

    exponent: float


Weights = Mapping[str, float] | TemperedWeights


@dataclass(frozen=True)
class MixSettings:
    """Settings for sampling ``token_share`` of the corpus's tokens, split by domain and source weights.

    Weights are normalized to sum to one over the groups present, and unlisted groups get zero weight.
    If all weights are zero, the corpus's own proportions are used. Null is a valid source, but only tempered
    weights give it a share. With ``keep_unlisted``, unlisted domains keep their share of the corpus and the
    listed ones split the rest. A ``max_rate`` above one allows documents to be oversampled.
    """

    domain_weights: Weights = TemperedWeights(0.5)
    source_weights: Weights = TemperedWeights(0.5)
    token_share: float = 0.5
    max_rate: float = 1.0
    tolerance: float = 1e-3
    max_steps: int = 200
    seed: int = 0
    keep_unlisted: bool = False

    def __post_init__(self) -> None:
        for weights in (self.domain_weights, self.source_weights):
            if not isinstance(weights, TemperedWeights) and any(
                weight < 0 for weight in weights.values()
            ):
                raise ValueError("weights must not be negative")

    @property
    def first_rate(self) -> float:
        return float(min(self.token_share, self.max_rate))


@dataclass(frozen=True)
class DomainClassifier:
    """Softmax regression on the frequencies of hashed byte trigrams."""

    domains: tuple[str, ...]
    network: SoftmaxNetwork

    def describe(self, texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's token (word) count and its posteriors in the order of ``domains``."""
        batches = (
            texts[start : start + TEXT_BATCH_SIZE]
            for start in range(0, len(texts), TEXT_BATCH_SIZE)
        )
        posteriors = [
            self.network.probabilities(np.stack(list(map(_trigram_features, batch))))
            for batch in batches
        ]
        return np.array(
            [len(text.split()) for text in texts], np.int64
        ), np.concatenate(posteriors)


@dataclass(frozen=True)
class DescentHistory:
    """The domain updates of each gradient descent step, from uniform rates to the fitted ones."""

    settings: MixSettings
    domain_steps: tuple[np.ndarray, ...] = ()

    def replay(
        self, posteriors: np.ndarray, source_steps: pa.Array
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the rates after all steps and the lookahead point where the next gradient is evaluated."""
        rates = lookahead = np.full(len(posteriors), self.settings.first_rate)
        source_updates = _to_matrix(source_steps, len(self.domain_steps))
        for i, step in enumerate(self.domain_steps):
            new_rates = np.clip(
                lookahead + posteriors @ step + source_updates[:, i],
                0,
                self.settings.max_rate,
            )
            rates, lookahead = new_rates, new_rates + i / (i + 3) * (new_rates - rates)
        return rates, lookahead


@dataclass(frozen=True)
class MixPlan:
    """Fitted sampling rates, with target and expected token counts for each of the classifier's domains.

    ``sources`` has one row per ``source`` with the same two counts and its per-step updates in ``steps``.
    ``n_missed`` counts the domains and sources whose targets are infeasible within the rate bounds.
    """

    classifier: DomainClassifier
    descent: DescentHistory
    sources: DataFrame
    target_tokens: tuple[float, ...]
    expected_tokens: tuple[float, ...]
    n_missed: int


def fit_domains(labelled: DataFrame, sample_size: int = 4000) -> DomainClassifier:
    """Train a domain classifier on at most ``sample_size`` rows of ``text`` and ``domain``.

    Rows without a domain are ignored. If no rows remain, the classifier has the single domain "unknown".
    """
    sample = bounded_sample(
        labelled.dropna(subset=["domain"]), sample_size, "text", "domain"
    )
    features_col = map_texts(
        lambda text: _trigram_features(text).astype(np.float32).tobytes(), "binary"
    )
    rows = sample.select(F.col("domain").cast("string"), features_col).collect()
    if not rows:
        return DomainClassifier(
            ("unknown",),
            SoftmaxNetwork([np.zeros((1 << FEATURE_BITS, 1))], [np.zeros(1)]),
        )
    domains, labels = np.unique([domain for domain, _ in rows], return_inverse=True)
    features = np.stack([np.frombuffer(packed, np.float32) for _, packed in rows])
    network = SoftmaxNetwork.fit(
        features, np.eye(len(domains))[labels], hidden=[], steps=300, rate=0.05
    )
    return DomainClassifier(tuple(domains.tolist()), network)


def fit_mix(
    docs: DataFrame, classifier: DomainClassifier, settings: MixSettings = MixSettings()
) -> MixPlan:
    """Fit sampling rates for all ``docs``.

    The solver stops when every group is within ``tolerance`` of its target, or when all totals have converged
    without reaching it. Infeasible targets are logged and counted in the plan. Raises ``MixConvergenceError``
    if the totals are still changing after ``max_steps``. An empty table converges immediately.
    """
    n_domains = len(classifier.domains)
    memberships = materialize(_compute_domain_posteriors(docs, classifier))
    source_stats, corpus_stats = _compute_source_stats(
        memberships, n_domains, settings.source_weights
    )
    totals = np.array(corpus_stats["totals"])
    budget = settings.token_share * totals.sum()
    targets = budget * _target_shares(
        settings.domain_weights, classifier.domains, totals, settings.keep_unlisted
    )
    min_tolerance = (
        settings.tolerance * budget / (n_domains + corpus_stats["n_sources"])
    )
    domain_tolerance = np.maximum(settings.tolerance * targets, min_tolerance)
    source_tolerance = F.greatest(
        settings.tolerance * F.col("target_tokens"), F.lit(min_tolerance)
    )
    whitening = np.linalg.pinv(
        corpus_stats["coupling"] + RIDGE * np.diag(totals), hermitian=True
    )

    share = (
        F.col("weight") / corpus_stats["weight"]
        if corpus_stats["weight"]
        else F.col("n_tokens") / (totals.sum() or 1.0)
    )
    initial_tokens = settings.first_rate * F.col("n_tokens")
    initial_cols = {
        "target_tokens": share * budget,
        "steps": F.array().cast("array<double>"),
    }
    initial_cols |= dict.fromkeys(
        ("expected_tokens", "ahead_tokens", "tokens_before"), initial_tokens
    )
    sources, metrics = _evaluate_convergence(
        source_stats.withColumns(initial_cols), n_domains, source_tolerance
    )
    discard(source_stats)

    descent = DescentHistory(settings)
    is_changing = True
    expected = lookahead = settings.first_rate * totals
    while (
        n_missed := metrics["n_off_target"]
        + int((np.abs(expected - targets) > domain_tolerance).sum())
    ) and is_changing:
        if len(descent.domain_steps) >= settings.max_steps:
            raise MixConvergenceError(
                f"{n_missed} targets are not met after {settings.max_steps} steps"
            )
        step = whitening @ (targets - lookahead - np.array(metrics["pull"]))
        descent = replace(descent, domain_steps=(*descent.domain_steps, step))
        prev_expected = expected
        prev_sources = sources
        by_domain = {
            name: _weighted_sum_by_domain(F.lit(1), name, n_domains)
            for name in ("expected", "ahead")
        }
        sources, metrics = _evaluate_convergence(
            _apply_descent_step(memberships, sources, descent),
            n_domains,
            source_tolerance,
            **by_domain,
        )
        discard(prev_sources)
        expected, lookahead = np.array(metrics["expected"]), np.array(metrics["ahead"])
        is_changing = (
            metrics["n_moving"]
            or (np.abs(expected - prev_expected) > 0.1 * domain_tolerance).any()
        )
    discard(memberships)
    if n_missed:
        summary = ", ".join(
            f"{name} {a:.0f} of {b:.0f}"
            for name, a, b in zip(classifier.domains, expected, targets)
        )
        log.warning(
            "The targets of %d domains or sources are out of reach. Tokens by domain: %s",
            n_missed,
            summary,
        )
    sources = sources.select(
        "key.source", "n_tokens", "target_tokens", "expected_tokens", "steps"
    )
    return MixPlan(
        classifier,
        descent,
        sources,
        tuple(targets.tolist()),
        tuple(expected.tolist()),
        n_missed,
    )


def assign_rates(docs: DataFrame, plan: MixPlan) -> DataFrame:
    """Add ``n_tokens``, ``posteriors`` by domain, the fitted ``rate``, and ``n_copies``, whose mean is ``rate``.

    Sampling hashes the seed, ID and text, so it is deterministic and duplicate rows get the same result. Null
    text is treated as empty: it has no tokens and does not affect the fit, but still gets a rate. Text is never
    truncated for classification. Rates for sources missing from the plan use the posteriors alone. Existing
    columns with these names are replaced and all others pass through. Empty input produces empty output.
    """
    classifier = plan.classifier
    descent = plan.descent

    def compute_rates(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        for texts, source_steps in batches:
            for chunk in slice_by_size(
                pa.record_batch([texts, source_steps], ["text", "steps"]),
                pc.binary_length(texts),
            ):
                n_tokens, posteriors = classifier.describe(chunk["text"].to_pylist())
                rates, _ = descent.replay(posteriors, chunk["steps"])
                fields = {
                    "n_tokens": n_tokens,
                    "posteriors": _to_list_array(posteriors),
                    "rate": rates,
                }
                yield pa.record_batch(fields).to_struct_array()

    key_col = unique_column_name(docs, "source_key")
    steps_col = unique_column_name(docs, "source_steps")
    steps_by_source = plan.sources.select(_source_key(), "steps").toDF(
        key_col, steps_col
    )
    df = lookup_join(docs.withColumn(key_col, _source_key()), steps_by_source, key_col)
    rate_struct = F.arrow_udf(
        compute_rates, "n_tokens long, posteriors array<double>, rate double"
    )(text_bytes(), steps_col)
    uniform_draw = uniform_hash(F.lit(descent.settings.seed), "doc_id", text_bytes())
    df = with_fields(df, rate_struct).drop(key_col, steps_col)
    return df.withColumns(
        {
            "posteriors": F.map_from_arrays(
                F.lit(list(classifier.domains)), "posteriors"
            ),
            "n_copies": F.floor(F.col("rate") + uniform_draw).cast("int"),
        }
    )


def sample_mix(docs: DataFrame, plan: MixPlan) -> DataFrame:
    """Return the resampled corpus, emitting each row unchanged ``n_copies`` times (see ``assign_rates``)."""
    with_rates = assign_rates(
        docs.select("doc_id", "text", "source", F.struct("*").alias("row")), plan
    )
    return with_rates.select(
        "row", F.explode(F.array_repeat(F.lit(0), F.col("n_copies")))
    ).select("row.*")


def _source_key() -> Column:
    """Wrap the source in a struct to make it a null-safe join key."""
    return F.struct(F.col("source").cast("string").alias("source"))


def _compute_domain_posteriors(
    docs: DataFrame, classifier: DomainClassifier
) -> DataFrame:
    """Return each document's source ``key``, ``n_tokens`` and ``posteriors``."""

    def classify_batch(texts: list[bytes]) -> pa.Array:
        n_tokens, posteriors = classifier.describe(texts)
        return pa.StructArray.from_arrays(
            [n_tokens, _to_list_array(posteriors)], ["n_tokens", "posteriors"]
        )

    predictions = map_text_slices(
        classify_batch, "n_tokens long, posteriors array<double>"
    )
    return with_fields(
        docs.select("text", _source_key().alias("key")), predictions
    ).drop("text")


def _weighted_sum_by_domain(weight: Column, vector_col: str, n_domains: int) -> Column:
    """Return the element-wise weighted sum of an array column with one value per domain."""
    return F.array(
        *(
            F.coalesce(F.sum(weight * F.col(vector_col)[i]), F.lit(0.0))
            for i in range(n_domains)
        )
    )


def _divide_by_gram_diagonal(value: Column) -> Column:
    """Divide ``value`` by the source's diagonal Gram matrix entry, or return zero if it has no tokens."""
    return F.coalesce(F.try_divide(value, (1 + RIDGE) * F.col("n_tokens")), F.lit(0.0))


def _compute_source_stats(
    memberships: DataFrame, n_domains: int, weights: Weights
) -> tuple[DataFrame, dict]:
    """Materialize each source's ``weight`` and token counts (total and ``by_domain``), and compute corpus totals.

    ``coupling`` is the Schur complement: the domain Gram matrix minus the part explained by the sources.
    """
    tokens = F.col("n_tokens")
    domains = range(n_domains)
    if isinstance(weights, TemperedWeights):
        weight = F.pow(tokens, weights.exponent)
    else:
        names = F.lit(list(weights)).cast("array<string>")
        values = F.lit(list(weights.values())).cast("array<double>")
        weight = F.try_element_at(F.map_from_arrays(names, values), "key.source")
    sources = memberships.groupBy("key").agg(
        F.sum(tokens).alias("n_tokens"),
        _weighted_sum_by_domain(tokens, "posteriors", n_domains).alias("by_domain"),
    )
    sources, corpus_stats = materialize_observed(
        sources.withColumn(
            "weight", F.coalesce(F.when(tokens > 0, weight), F.lit(0.0))
        ),
        n_sources=F.count("*"),
        weight=F.sum("weight"),
        totals=_weighted_sum_by_domain(F.lit(1), "by_domain", n_domains),
    )
    terms = memberships.select(tokens.cast("double"), "posteriors").union(
        sources.select(_divide_by_gram_diagonal(F.lit(-1)), "by_domain")
    )
    return sources, corpus_stats | {"coupling": _gram_matrix(terms, n_domains)}


def _gram_matrix(terms: DataFrame, width: int) -> np.ndarray:
    """Sum the weighted outer products of the row vectors, first per partition and then by matrix cell."""

    def compute_partial_sum(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, width))
        for batch in batches:
            vectors = _to_matrix(batch[1], width)
            total += (vectors.T * batch[0].to_numpy()) @ vectors
        yield pa.record_batch([np.arange(total.size), total.ravel()], ["cell", "value"])

    total = np.zeros((width, width))
    partial_sums = terms.toDF("weight", "vector").mapInArrow(
        compute_partial_sum, "cell long, value double"
    )
    for cell, value in partial_sums.groupBy("cell").sum("value").collect():
        total.flat[cell] = value
    return total


def _evaluate_convergence(
    sources: DataFrame, n_domains: int, tolerance: Column, **extra_metrics: Column
) -> tuple[DataFrame, dict]:
    """Materialize the sources, counting how many are off target and how many have not converged.

    ``pull`` is the number of tokens each domain would gain if every source corrected its own residual.
    """
    expected = F.col("expected_tokens")
    return materialize_observed(
        sources,
        pull=_weighted_sum_by_domain(
            _divide_by_gram_diagonal(F.col("target_tokens") - F.col("ahead_tokens")),
            "by_domain",
            n_domains,
        ),
        n_off_target=F.count_if(F.abs(expected - F.col("target_tokens")) > tolerance),
        n_moving=F.count_if(F.abs(expected - F.col("tokens_before")) > 0.1 * tolerance),
        **extra_metrics,
    )


def _apply_descent_step(
    memberships: DataFrame, sources: DataFrame, descent: DescentHistory
) -> DataFrame:
    """Update each source to correct the residual left by the latest domain step, and recompute its token totals."""
    domain_step = descent.domain_steps[-1]

    def replay(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for posteriors, source_steps in batches:
            rates = descent.replay(
                _to_matrix(posteriors, len(domain_step)), source_steps
            )
            yield pa.StructArray.from_arrays(rates, ["expected", "ahead"])

    domain_contribution = sum(
        F.col("by_domain")[i] * delta for i, delta in enumerate(domain_step.tolist())
    )
    source_step = _divide_by_gram_diagonal(
        F.col("target_tokens") - F.col("ahead_tokens") - domain_contribution
    )
    sources = sources.select(
        "key",
        "n_tokens",
        "by_domain",
        "target_tokens",
        F.array_append("steps", source_step).alias("steps"),
        F.col("expected_tokens").alias("tokens_before"),
    )
    rates = F.arrow_udf(replay, "expected double, ahead double")("posteriors", "steps")
    with_rates = lookup_join(
        memberships, sources.select("key", "steps"), "key"
    ).withColumn("rates", rates)
    sampled_tokens = {
        name: F.col("n_tokens") * F.col("rates")[name] for name in ("expected", "ahead")
    }
    source_totals = with_rates.groupBy("key").agg(
        *(
            F.sum(tokens).alias(f"{name}_tokens")
            for name, tokens in sampled_tokens.items()
        ),
        *(
            _weighted_sum_by_domain(tokens, "posteriors", len(domain_step)).alias(name)
            for name, tokens in sampled_tokens.items()
        ),
    )
    return source_totals.join(sources, "key")


def _target_shares(
    weights: Weights, groups: Sequence[str], totals: np.ndarray, keep_unlisted: bool
) -> np.ndarray:
    if isinstance(weights, TemperedWeights):
        raw_shares = totals**weights.exponent
    else:
        raw_shares = np.array([weights.get(group, 0.0) for group in groups]) * (
            totals > 0
        )
        if keep_unlisted:
            is_listed = np.array([group in weights for group in groups])
            raw_shares = np.where(
                is_listed,
                raw_shares / (raw_shares.sum() or 1) * totals[is_listed].sum(),
                totals,
            )
    raw_shares = raw_shares * (totals > 0)
    raw_shares = raw_shares if raw_shares.any() else totals
    return raw_shares / (raw_shares.sum() or 1)


def _trigram_features(text: bytes) -> np.ndarray:
    """Return square roots of hashed byte trigram frequencies: a unit vector, or zeros if the text is too short."""
    byte_windows = np.ndarray(
        max(len(text) - 2, 0), "<u4", text.lower() + b"\0\0\0\0", strides=1
    )
    buckets = ((byte_windows << 8) * np.uint32(0x9E3779B1)) >> (32 - FEATURE_BITS)
    return np.sqrt(
        np.bincount(buckets, minlength=1 << FEATURE_BITS) / max(len(buckets), 1)
    )


def _to_list_array(matrix: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel()
    )


def _to_matrix(lists: pa.Array, width: int) -> np.ndarray:
    """Convert equal-length lists to matrix rows, filling null lists with zeros."""
    matrix = np.zeros((len(lists), width))
    is_valid = lists.is_valid().to_numpy(zero_copy_only=False)
    matrix[is_valid] = lists.flatten().to_numpy().reshape(is_valid.sum(), width)
    return matrix
