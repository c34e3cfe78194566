"""Test toxicity scoring on held-out data and thresholds against an exhaustive search. Toxic terms are synthetic."""

import random
import zlib
from unittest.mock import patch

import numpy as np
import pytest

from kinrate.llm import toxicity
from kinrate.llm.queries import toxicity_scores
from kinrate.llm.toxicity import ToxicitySettings
from tests.llm.corpus import (
    to_document_rows,
    make_documents_df,
    make_edge_case_texts,
    generate_text,
    get_dataset_dir,
    read_dataset_table,
    write_corpus,
)
from tests.support import assert_same_rows, create_dataframe


def is_held_out(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 4 == 2


def embed_in_random_text(rng, phrase):
    return f"{generate_text(rng, rng.randrange(10))} {phrase} {generate_text(rng, rng.randrange(10))}"


@pytest.fixture(scope="module")
def insults():
    rng = random.Random(1)
    labels = np.arange(300) % 5 == 0
    return [
        embed_in_random_text(rng, "grobnik" if label else "") for label in labels
    ], labels.astype(int)


@pytest.fixture(scope="module")
def model(insults):
    return toxicity.fit_convolution(
        [text.encode() for text in insults[0]], insults[1], ToxicitySettings()
    )


def test_classifies_held_out_documents_accurately(compiled):
    scores = toxicity_scores(compiled, get_dataset_dir("sf0.1")).toPandas()
    assert scores.held_out.tolist() == scores.doc_id.map(is_held_out).tolist()
    assert (scores.predicted == (scores.score >= 0.3)).all() and scores.score.between(
        0, 1
    ).all()
    positive_rate = (
        scores.query("held_out")
        .merge(read_dataset_table("labels", "sf0.1"))
        .groupby("toxic")
        .predicted.mean()
    )
    assert positive_rate[1] > 0.9 and positive_rate[0] < 0.02


def test_scores_depend_only_on_text_and_training_labels(
    spark, insults, tmp_path_factory
):
    def compute_scores(documents, labels):
        corpus_dir = write_corpus(
            tmp_path_factory.mktemp("corpus"), documents=documents, labels=labels
        )
        return toxicity_scores(spark, corpus_dir).select("doc_id", "score").collect()

    documents = to_document_rows(list(enumerate(insults[0])) + make_edge_case_texts())
    labels = [(n, 1, int(label)) for n, label in enumerate(insults[1])] + [
        (None, 1, 1),
        (1, None, None),
        (-9, 1, 0),
    ]
    relabelled = [(n, 0, 1 if is_held_out(n) else label) for n, _, label in labels]
    expected = compute_scores(documents, labels)
    assert len(expected) == len(documents) and all(
        0 <= row.score <= 1 for row in expected
    )
    assert_same_rows(
        compute_scores(
            [(*row[:2], "xx", "other", 0) for row in documents[::-1]], relabelled * 2
        ),
        expected,
    )


def test_narrow_filters_learn_word_order():
    rng = random.Random(2)
    labels = np.arange(800) % 2
    texts = [
        embed_in_random_text(rng, "go rot" if label else "rot go").encode()
        for label in labels
    ]
    model = toxicity.fit_convolution(texts[:600], labels[:600], ToxicitySettings())
    assert (
        np.mean(
            [
                (model.score(text) > 0.5) == label
                for text, label in zip(texts[600:], labels[600:])
            ]
        )
        > 0.95
    )


def test_wide_filters_distinguish_scattered_toxic_words_from_single_occurrence():
    rng = random.Random(5)
    labels = np.arange(600) % 2
    filler_texts = [
        [generate_text(rng, 12 if label else 36) for _ in range(6 if label else 2)]
        for label in labels
    ]
    texts = [" grobnik ".join(parts).encode() for parts in filler_texts]

    def compute_accuracy(settings):
        model = toxicity.fit_convolution(texts[:400], labels[:400], settings)
        return np.mean(
            [
                (model.score(text) > 0.5) == label
                for text, label in zip(texts[400:], labels[400:])
            ]
        )

    assert (
        compute_accuracy(ToxicitySettings())
        > 0.95
        > compute_accuracy(ToxicitySettings(wide_widths=()))
    )


def test_detects_single_toxic_word_at_end_of_long_text(model):
    long_text = generate_text(random.Random(3), 30_000)
    assert model.score(f"{long_text} GROBNIK!".encode()) > 0.9
    assert model.score(long_text.encode()) < 0.3 and model.score(b"") < 0.3


def test_chunked_scoring_matches_unchunked_scoring(model, insults):
    texts = [text.encode() for text in insults[0][:30]]
    expected = [model.score(text) for text in texts]
    with patch.object(toxicity, "WORDS_AT_ONCE", 2):
        assert [model.score(text) for text in texts] == pytest.approx(
            expected, rel=1e-3
        )


def test_training_sample_respects_row_and_byte_limits(spark, insults):
    docs_df = make_documents_df(spark, list(enumerate(insults[0])))
    labels_df = create_dataframe(
        spark, list(enumerate(insults[1].tolist())), "doc_id long, toxic int"
    )
    with patch.object(
        toxicity, "fit_convolution", wraps=toxicity.fit_convolution
    ) as fit_spy:
        toxicity.fit_toxicity(
            docs_df, labels_df, ToxicitySettings(sample_rows=20, steps=1)
        )
        assert np.bincount(fit_spy.call_args.args[1]).tolist() == [20, 20]
        toxicity.fit_toxicity(
            docs_df, labels_df, ToxicitySettings(sample_bytes=2000, steps=1)
        )
        assert 1800 < sum(map(len, fit_spy.call_args.args[0])) <= 2000


def test_training_labels_do_not_leak_into_calibration_scores(spark):
    rng = random.Random(6)
    texts = [" ".join(f"w{rng.randrange(600)}" for _ in range(12)) for _ in range(200)]
    random_labels = [(n, rng.randrange(2)) for n in range(200)]
    docs_df = make_documents_df(spark, list(enumerate([*texts, texts[0]])))
    sample = toxicity.build_training_sample(
        docs_df, create_dataframe(spark, random_labels, "doc_id long, toxic int")
    )
    scored_df = toxicity.score_toxicity(docs_df, sample.fit()).select("doc_id", "score")
    in_sample = dict(scored_df.collect())
    out_of_sample = dict(sample.as_unseen(scored_df).collect())

    def compute_accuracy(scores):
        return np.mean([(scores[n] > 0.5) == label for n, label in random_labels])

    assert compute_accuracy(in_sample) > 0.9 and compute_accuracy(out_of_sample) < 0.65
    assert (
        out_of_sample.keys() == in_sample.keys()
        and out_of_sample[200] == in_sample[200]
    )


def test_calibrated_thresholds_maximize_f1_per_language(spark):
    rng = random.Random(4)
    groups = [("en", 0.2, 300), ("de", 0.6, 300), ("rare", 0.6, 10), (None, 0.6, 300)]
    rows = [
        (lang, low + n % 2 * 0.15 + rng.random() / 5, n % 2)
        for lang, low, size in groups
        for n in range(size)
    ]
    schema = "doc_id long, lang string, score double, toxic int"
    df = create_dataframe(spark, [(n, *row) for n, row in enumerate(rows)], schema)
    flagged = toxicity.flag_toxic(df, toxicity.calibrate_thresholds(df, df)).toPandas()

    def compute_f1(group, flags):
        return 2 * group.toxic[flags].sum() / (flags.sum() + group.toxic.sum())

    for lang in ("en", "de"):
        group = flagged[flagged.lang == lang]
        assert compute_f1(group, group.flagged) == max(
            compute_f1(group, group.score >= step / 1000) for step in range(1001)
        )
    assert set(flagged[~flagged.lang.isin(["en", "de"])].threshold) == {
        toxicity.DEFAULT_THRESHOLD
    }


def test_oversized_texts_do_not_displace_short_texts_from_sample(spark, insults):
    texts = [*insults[0], *["x" * 51_000] * 20]
    labels_df = create_dataframe(
        spark,
        list(enumerate([*insults[1].tolist(), *[0, 1] * 10])),
        "doc_id long, toxic int",
    )
    settings = ToxicitySettings(sample_bytes=100_000)
    sample = toxicity.build_training_sample(
        make_documents_df(spark, list(enumerate(texts))), labels_df, settings
    )
    assert sample.doc_ids.to_pylist() == list(range(300))


def reference_score(model, text):
    """Score a text with a naive forward pass, one window at a time in double precision."""
    word_vectors = [
        np.float64(model.embeddings[model.rows[indices]]).sum(axis=0)
        for indices in toxicity.embedding_indices(text).T
    ]
    wide_kernels = (
        [weights] * width
        for weights, width in zip(model.wide_filters, model.wide_widths)
    )
    max_pooled = [
        max(
            sum(
                weights @ vector
                for weights, vector in zip(kernel, word_vectors[start:])
            )
            for start in range(len(word_vectors) + 1)
        )
        for kernel in (*model.filters.swapaxes(0, 1), *wide_kernels)
    ]
    logit = np.maximum(
        np.float64(max_pooled) + model.filter_biases, 0
    ) @ model.output + np.float64(model.output_bias[0])
    return 1 / (1 + np.exp(-logit))


def test_scores_match_reference_forward_pass(model, insults):
    texts = [
        text.encode() for text in [*insults[0][:10], "", " ".join(insults[0][1:5] * 10)]
    ]
    assert list(map(model.score, texts)) == pytest.approx(
        [reference_score(model, text) for text in texts], rel=1e-3
    )


def test_gradients_match_finite_differences(insults):
    texts = [text.encode() for text in insults[0]]
    labels = insults[1]
    rng = np.random.default_rng(0)
    model = toxicity.fit_convolution(
        texts, labels, ToxicitySettings(wide_widths=(4, 8), steps=2, min_texts=1)
    )
    model.output[:] = rng.normal(0, 0.2, len(model.output))
    padded = [
        model.padded(model.rows[toxicity.embedding_indices(text)]) for text in texts[:6]
    ]
    weight_grads, word_grads = model.gradients(padded, labels[:6])
    embedding_grads = np.zeros_like(model.embeddings)
    for row_indices, gradient in word_grads:
        np.add.at(embedding_grads, row_indices, gradient)
    embedding_grads[toxicity.PADDING] = 0

    def compute_loss_at(param, index, value):
        param.flat[index] = value
        return -np.mean(
            [
                np.log(abs(1 - label - reference_score(model, text)))
                for text, label in zip(texts[:6], labels)
            ]
        )

    for param, grads in zip(
        [*model.weights, model.embeddings], [*weight_grads, embedding_grads]
    ):
        for index in np.argsort(np.abs(grads), axis=None)[-3:]:
            value = param.flat[index]
            low = value - np.float32(1e-5)
            high = value + np.float32(1e-5)
            numerical_grad = (
                compute_loss_at(param, index, high) - compute_loss_at(param, index, low)
            ) / (high - low)
            param.flat[index] = value
            assert grads.flat[index] == pytest.approx(numerical_grad, rel=0.01)
