"""Tests that fitted sampling rates meet their targets within bounds on a synthetic corpus with a dominant source."""

import json
import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from kinrate.llm import mixing
from kinrate.llm.mixing import MixSettings, TemperedWeights
from kinrate.llm.queries import mixing_rates
from kinrate.llm.tables import SCHEMAS
from tests.llm.corpus import generate_text, write_corpus
from tests.support import assert_same_rows, create_dataframe

WEIGHTS = {"en": 0.5, "de": 0.3, "fr": 0.2}


def generate_document_rows(seed, n_rows):
    rng = random.Random(seed)
    langs = rng.choices(list(WEIGHTS), [7, 2, 1], k=n_rows)
    sources = rng.choices(["crawl", "books", None], [6, 3, 1], k=n_rows)
    return [
        (n, generate_text(rng, rng.randint(5, 80), langs[n]), langs[n], sources[n], 0)
        for n in range(n_rows)
    ]


@pytest.fixture(scope="module")
def docs(spark):
    return create_dataframe(
        spark, generate_document_rows(1, 1500), SCHEMAS["documents"]
    )


@pytest.fixture(scope="module")
def classifier(spark):
    labelled_df = create_dataframe(
        spark, generate_document_rows(2, 400), SCHEMAS["documents"]
    ).withColumnRenamed("lang", "domain")
    return mixing.fit_domains(labelled_df, sample_size=300)


def compute_sampling_rates(docs, classifier, settings):
    plan = mixing.fit_mix(docs, classifier, settings)
    rates = pd.DataFrame(
        row.asDict() for row in mixing.assign_rates(docs, plan).collect()
    )
    rates["expected"] = rates.rate * rates.n_tokens
    return (
        plan,
        rates,
        pd.DataFrame(rates.posteriors.tolist()).mul(rates.expected, axis=0).sum(),
    )


def test_posteriors_are_accurate_on_unseen_text_and_uncertain_on_mixed_text(classifier):
    rows = generate_document_rows(3, 200)
    _, posteriors = classifier.describe([row[1].encode() for row in rows])
    assert (
        sum(
            classifier.domains[predicted] == row[2]
            for predicted, row in zip(posteriors.argmax(axis=1), rows)
        )
        >= 198
    )
    rng = random.Random(4)
    _, mixed_posteriors = classifier.describe(
        [
            f"{generate_text(rng, 40, 'en')} {generate_text(rng, n, 'de')}".encode()
            for n in range(10, 60, 5)
        ]
    )
    assert (mixed_posteriors.max(axis=1) < 0.8).any()


def test_expected_tokens_meet_domain_and_source_targets(docs, classifier):
    settings = MixSettings(
        WEIGHTS, {"crawl": 1, "books": 1, "absent": 5}, token_share=0.35
    )
    plan, rates, tokens_by_domain = compute_sampling_rates(docs, classifier, settings)
    budget = 0.35 * rates.n_tokens.sum()
    assert (tokens_by_domain / budget).to_dict() == pytest.approx(WEIGHTS, abs=0.003)
    assert (rates.groupby("source").expected.sum() / budget).tolist() == pytest.approx(
        [0.5, 0.5], abs=0.003
    )
    assert tokens_by_domain[list(classifier.domains)].tolist() == pytest.approx(
        plan.expected_tokens
    )
    assert (
        rates.rate.min() == 0
        and rates.rate.max() <= 1
        and len(plan.descent.domain_steps) > 1
    )
    assert (rates.n_copies * rates.n_tokens).sum() == pytest.approx(budget, rel=0.1)


def test_infeasible_targets_clip_rates_and_are_logged(docs, classifier, caplog):
    plan, rates, _ = compute_sampling_rates(
        docs,
        classifier,
        MixSettings({"fr": 0.9, "en": 0.1}, TemperedWeights(1), token_share=0.5),
    )
    assert (
        rates.rate.between(0, 1).all()
        and plan.n_missed
        and "out of reach" in caplog.text
    )
    assert (
        rates.query("lang == 'fr'").rate.mean() > 0.98
        and rates.query("lang == 'de'").rate.mean() < 0.1
    )


def test_small_domain_is_oversampled_and_sample_is_independent_of_partitioning(
    docs, classifier
):
    settings = MixSettings(
        TemperedWeights(0), TemperedWeights(1), token_share=1.0, max_rate=8
    )
    plan, rates, tokens_by_domain = compute_sampling_rates(docs, classifier, settings)
    assert (tokens_by_domain / rates.n_tokens.sum()).tolist() == pytest.approx(
        [1 / 3] * 3, abs=0.003
    )
    assert rates.n_copies.max() > 2 and ((rates.n_copies - rates.rate).abs() < 1).all()
    repartitioned_df = docs.repartition(5).withColumns(
        {"row": F.lit(1), "rate": F.lit(2)}
    )
    sampled_df = mixing.sample_mix(repartitioned_df, plan).select(
        "doc_id", "row", "rate"
    )
    assert_same_rows(
        sampled_df, [(doc_id, 1, 2) for doc_id in rates.doc_id.repeat(rates.n_copies)]
    )


def test_unlabelled_corpus_falls_back_to_single_domain(docs):
    classifier = mixing.fit_domains(
        docs.withColumn("domain", F.lit(None).cast("string"))
    )
    _, rates, _ = compute_sampling_rates(
        docs, classifier, MixSettings(WEIGHTS, TemperedWeights(1), token_share=0.25)
    )
    assert classifier.domains == ("unknown",) and (rates.rate == 0.25).all()


def test_source_targets_are_met_at_high_cardinality(cramped, classifier):
    docs = create_dataframe(
        cramped, generate_document_rows(5, 1500), SCHEMAS["documents"]
    )
    docs = docs.withColumn(
        "source", F.expr("if(doc_id % 3 = 0, source, concat('site-', doc_id % 900))")
    )
    plan, rates, tokens_by_domain = compute_sampling_rates(
        docs, classifier, MixSettings({"en": 6, "de": 2.5, "fr": 1.5}, token_share=0.1)
    )
    budget = 0.1 * rates.n_tokens.sum()
    tokens_by_source = rates.groupby("source", dropna=False)[
        ["n_tokens", "expected"]
    ].sum()
    targets = (
        budget * tokens_by_source.n_tokens**0.5 / (tokens_by_source.n_tokens**0.5).sum()
    )
    assert plan.sources.count() == len(tokens_by_source) > 600
    assert tokens_by_source.expected.tolist() == pytest.approx(
        targets.tolist(), rel=0.005
    )
    assert (tokens_by_domain / budget).to_dict() == pytest.approx(
        {"en": 0.6, "de": 0.25, "fr": 0.15}, abs=0.003
    )


def test_unseen_source_is_assigned_a_rate(docs, classifier):
    plan = mixing.fit_mix(
        docs, classifier, MixSettings(WEIGHTS, TemperedWeights(1), token_share=0.2)
    )
    rates = (
        mixing.assign_rates(docs.withColumn("source", F.lit("new")), plan)
        .select("lang", "rate")
        .toPandas()
    )
    assert len(rates) == 1500 and rates.rate.between(0, 1).all()
    assert (
        rates.query("lang == 'fr'").rate.mean()
        > 2 * rates.query("lang == 'en'").rate.mean()
    )


def test_rejects_negative_weights():
    with pytest.raises(ValueError, match="negative"):
        MixSettings(source_weights={"crawl": -1})


def test_fit_raises_if_not_converged_within_max_steps(docs, classifier):
    with pytest.raises(mixing.MixConvergenceError, match="after 1 steps"):
        mixing.fit_mix(
            docs,
            classifier,
            MixSettings(
                WEIGHTS, {"crawl": 1, "books": 1}, token_share=0.35, max_steps=1
            ),
        )


def test_training_mix_matches_dense_bounded_solver_and_keeps_unlisted_language(
    spark, tmp_path
):
    documents = [
        (n, text, lang.replace("fr", "it"), *rest)
        for n, text, lang, *rest in generate_document_rows(6, 600)
    ]
    corpus_dir = write_corpus(
        tmp_path, documents=documents, labels=[(n, 1, 0) for n in range(0, 600, 2)]
    )
    rates = mixing_rates(spark, corpus_dir).toPandas()
    domain_tokens = pd.DataFrame(map(json.loads, rates.posteriors)).mul(
        rates.n_tokens, axis=0
    )
    source_tokens = pd.get_dummies(rates.source, dummy_na=True).mul(
        rates.n_tokens, axis=0
    )
    unlisted_share = domain_tokens.it.sum() / rates.n_tokens.sum()
    shares = {
        "en": (1 - unlisted_share) * 0.5 / 0.68,
        "de": (1 - unlisted_share) * 0.18 / 0.68,
        "it": unlisted_share,
    }
    tempered_weights = source_tokens.sum().to_numpy() ** 0.5
    targets = (
        0.5
        * rates.n_tokens.sum()
        * np.array(
            [
                *map(shares.get, domain_tokens.columns),
                *tempered_weights / tempered_weights.sum(),
            ]
        )
    )

    tokens = np.hstack([domain_tokens, source_tokens])
    expected_rates = np.zeros(len(rates))
    for _ in range(200):
        for n, doc_tokens in enumerate(tokens):
            expected_rates[n] = np.clip(
                expected_rates[n]
                + doc_tokens
                @ (targets - expected_rates @ tokens)
                / (doc_tokens @ doc_tokens),
                0,
                1,
            )
    assert (
        rates.rate.to_numpy() @ tokens
        == pytest.approx(expected_rates @ tokens, rel=0.005)
        and rates.targets_met.all()
    )
    assert (
        0.3
        < rates.n_copies[domain_tokens.it > domain_tokens.en + domain_tokens.de].mean()
        < 0.7
    )
