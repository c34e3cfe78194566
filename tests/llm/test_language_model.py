"""Tests for the Pitman-Yor model using exact posteriors, reference counts and held-out texts. All texts are synthetic."""

import math
import random
import zlib
from collections import Counter
from dataclasses import replace
from itertools import pairwise, product

import numpy as np
import pytest
from pyspark.sql import functions as F

from kinrate.llm import seating
from kinrate.llm.__main__ import main
from kinrate.llm.language_model import LanguageModel, ModelSettings, fit_language_model
from kinrate.llm.queries import language_model_scores
from kinrate.llm.seating import PitmanYorPrior
from tests.llm.corpus import (
    to_document_rows,
    make_documents_df,
    make_edge_case_texts,
    generate_text,
    write_corpus,
)
from tests.support import assert_same_rows

FAST_MODEL_SETTINGS = ModelSettings(burn_in=1, n_samples=2, chunk_bytes=3000)


def tokens_of(text):
    return [*(text or "").encode().lower().split(), b""]


def log_stirling(n_customers, discount):
    """Return the log generalized Stirling numbers for 1, 2, ... tables, by recurrence on the customer count."""
    log_weights = np.zeros(1)
    for n_seated in range(1, n_customers):
        log_existing_table = log_weights + np.log(
            n_seated - discount * np.arange(1, n_seated + 1)
        )
        log_weights = np.logaddexp(
            [*log_existing_table, -np.inf], [-np.inf, *log_weights]
        )
    return log_weights


def generate_markov_texts(seed, n_texts):
    """Generate texts in which each word is usually followed by one of the next two words in the vocabulary."""
    rng = random.Random(seed)
    steps = (
        rng.choices([1, 2, rng.randrange(30)], [5, 4, 1], k=40) for _ in range(n_texts)
    )
    return [" ".join(f"w{word % 30}" for word in np.cumsum(walk)) for walk in steps]


@pytest.fixture(scope="module")
def model(spark):
    return fit_language_model(
        make_documents_df(spark, list(enumerate(generate_markov_texts(1, 100)))),
        FAST_MODEL_SETTINGS,
    )


def test_counts_and_unigram_scores_match_reference(spark, tmp_path):
    rng = random.Random(2)
    texts = [
        (n, generate_text(rng, rng.randrange(200)).title()) for n in range(100)
    ] + make_edge_case_texts()
    held_out = {
        n: n is not None and zlib.crc32(str(n).encode()) % 5 == 1 for n, _ in texts
    }
    counts = Counter(
        token for n, text in texts if not held_out[n] for token in tokens_of(text)
    )
    smoothed_total = counts.total() + 0.5 * (len(counts) + 1)

    def build_expected_row(doc_id, tokens):
        unigram_score = math.fsum(
            math.log10((counts[token] + 0.5) / smoothed_total) for token in tokens
        )
        n_known = sum(token in counts for token in tokens)
        return (
            doc_id,
            held_out[doc_id],
            len(tokens),
            n_known,
            counts.total(),
            unigram_score,
        )

    scores = language_model_scores(
        spark, write_corpus(tmp_path, documents=to_document_rows(texts))
    ).collect()
    assert_same_rows(
        [row[:6] for row in scores],
        [build_expected_row(n, tokens_of(text)) for n, text in texts],
    )
    assert all(
        row.score < 0
        and math.isclose(row.perplexity, 10 ** (-row.score / row.n_tokens))
        for row in scores
    )


@pytest.mark.parametrize(
    "customers",
    [2, 7, seating.MAX_TABULATED_COUNT, seating.MAX_TABULATED_COUNT + 1, 3000],
)
@pytest.mark.parametrize("discount", [0.3, 0.85])
def test_sampled_table_counts_match_exact_conditional(customers, discount):
    log_weights = log_stirling(customers, discount)
    n_draws = 20_000
    for rate in (0.01, 1.0, 20.0, 60.0, 300.0, 1e5):
        logits = log_weights + np.arange(customers) * math.log(discount * rate)
        exact_pmf = np.exp(logits - np.logaddexp.reduce(logits))
        sampler_args = np.full(n_draws, customers), np.full(n_draws, rate)
        tables = PitmanYorPrior(discount, 1.0).draw_tables(
            *sampler_args, np.random.default_rng(0)
        )
        empirical_pmf = np.bincount(tables - 1, minlength=customers) / n_draws
        assert np.abs(np.cumsum(empirical_pmf - exact_pmf)).max() < (
            0.012 if customers <= seating.MAX_TABULATED_COUNT else 0.02
        )


def test_mean_normalized_masses_match_predictive_probabilities():
    prior = PitmanYorPrior(0.7, 2.0)
    rng = np.random.default_rng(0)
    customers = np.array([5, 1, 0])
    tables = np.array([3, 1, 0])
    rates = prior.draw_appetite(np.full(4000, 4), rng) / 3
    masses = np.array(
        [prior.draw_masses(customers, tables, rate, rng) for rate in rates]
    )
    predictive = prior.own_share(customers, tables, 6) + prior.parent_share(4, 6) / 3
    assert (masses / masses.sum(axis=1, keepdims=True)).mean(axis=0) == pytest.approx(
        predictive, abs=0.01
    )


def test_averaged_probabilities_approximate_exact_posterior(spark):
    text = "a a a a a a a b a b a"
    prior = PitmanYorPrior(0.6, 1.0)
    counts = Counter(pairwise([b"", *tokens_of(text)]))
    vocab = [b"", b"a", b"b"]

    def compute_weight(word_counts):
        """Return the seating weight of one context, given the (customers, tables) counts for each word."""
        customers, tables = map(sum, zip(*word_counts))
        new_table_factor = math.prod(
            prior.strength + prior.discount * n for n in range(tables)
        )
        stirling_factor = math.exp(
            sum(log_stirling(c, prior.discount)[t - 1] for c, t in word_counts)
        )
        return (
            new_table_factor
            * stirling_factor
            / math.prod(prior.strength + n for n in range(customers))
        )

    def predict_prob(state, word, parent_prob):
        customers, tables = map(sum, zip((0, 0), *state.values()))
        return (
            prior.own_share(*state.get(word, (0, 0)), customers)
            + prior.parent_share(tables, customers) * parent_prob
        )

    test_bigrams = {
        "a": [(b"", b"a"), (b"a", b"")],
        "b b": [(b"", b"b"), (b"b", b"b"), (b"b", b"")],
    }
    test_bigrams["a new"] = [(b"", b"a"), (b"a", b"new"), (b"new", b"")]
    total, expected = 0.0, Counter()
    for tables in product(*(range(1, count + 1) for count in counts.values())):
        contexts = {
            v: {w: (counts[u, w], t) for (u, w), t in zip(counts, tables) if u == v}
            for v in vocab
        }
        customers = [
            sum(state[w][1] for state in contexts.values() if w in state) for w in vocab
        ]
        for parent_tables in product(*(range(1, n + 1) for n in customers)):
            parent = dict(zip(vocab, zip(customers, parent_tables)))
            joint = math.prod(
                compute_weight(state.values()) for state in (parent, *contexts.values())
            ) / 4 ** sum(parent_tables)
            total += joint
            for v, w in {pair for pairs in test_bigrams.values() for pair in pairs}:
                expected[v, w] += joint * predict_prob(
                    contexts.get(v, {}), w, predict_prob(parent, w, 1 / 4)
                )

    model = fit_language_model(
        make_documents_df(spark, [(1, text)]),
        ModelSettings(prior, prior, burn_in=3, n_samples=20),
    )
    scores = dict(
        model.score(make_documents_df(spark, list(enumerate(test_bigrams))))
        .select("doc_id", "score")
        .collect()
    )
    exact_scores = [
        sum(math.log10(expected[pair] / total) for pair in pairs)
        for pairs in test_bigrams.values()
    ]
    assert [scores[n] for n in range(3)] == pytest.approx(exact_scores, abs=0.08)
    assert len({sample.customers for sample in model.samples}) > 2


def test_held_out_scores_exceed_unigram_and_shuffled_baselines(spark, model):
    texts = generate_markov_texts(2, 20)
    shuffled = [
        " ".join(random.Random(n).sample(text.split(), 40))
        for n, text in enumerate(texts)
    ]
    scores = (
        model.score(make_documents_df(spark, list(enumerate(texts + shuffled))))
        .toPandas()
        .set_index("doc_id")
        .sort_index()
    )
    assert (scores.score[:20] > 0.7 * scores.unigram_score[:20]).all()
    assert 5 * scores.perplexity[:20].max() < scores.perplexity[20:].min()


def test_scores_are_independent_of_partitioning_chunk_size_and_extra_columns(
    cramped, spark, model
):
    texts = list(enumerate(generate_markov_texts(1, 100)))
    variant_df = (
        make_documents_df(cramped, texts[::-1])
        .repartition(2)
        .withColumns(dict.fromkeys(["score", "kind"], F.lit("mine")))
    )
    refitted = fit_language_model(
        variant_df, replace(FAST_MODEL_SETTINGS, chunk_bytes=1 << 20)
    )
    assert_same_rows(
        refitted.score(variant_df),
        model.score(make_documents_df(spark, texts)).collect(),
    )


def test_handles_empty_training_and_scoring_input(spark, model):
    empty_model = fit_language_model(
        make_documents_df(spark, []),
        replace(FAST_MODEL_SETTINGS, burn_in=0, n_samples=1),
    )
    assert_same_rows(
        empty_model.score(make_documents_df(spark, [(1, "two words")])),
        [(1, 3, 0, 0.0, 0.0, 1.0)],
    )
    assert model.score(make_documents_df(spark, [])).isEmpty()


def test_save_and_load_preserves_scores_on_unseen_texts(spark, model, tmp_path):
    docs = make_documents_df(
        spark,
        [*enumerate(generate_markov_texts(3, 10)), (10, None), (None, "unheard of")],
    )
    docs.write.parquet(f"{tmp_path}/documents")
    model.save(f"{tmp_path}/model")
    loaded = LanguageModel.load(spark, f"{tmp_path}/model")
    assert (loaded.settings, loaded.samples) == (model.settings, model.samples)
    main(
        [
            "score_documents",
            *(f"{tmp_path}/{name}" for name in ("model", "documents", "scores")),
        ]
    )
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/scores"), model.score(docs).collect()
    )
