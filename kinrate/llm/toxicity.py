"""Toxicity scoring with a convolutional text classifier (Kim 2014), trained in NumPy.

A word's vector is the sum of the hashed embeddings of the word and its stems. Filters of several widths
are convolved over the full text, max-pooled, and fed to a logistic output layer, so an insult counts the
same regardless of its position or the text's length. Narrow filters have separate weights for each window
position and detect phrases. Wide filters share weights across positions and measure the density of hostile
words in a passage, where a single such word would be a weak signal.

The model is trained on a bounded sample of the labelled rows and then scores every document on the
executors. Thresholds are calibrated per language on all labelled rows; language is not a model input.
A model is overconfident on its own training texts, so calibration uses out-of-fold scores for
those texts.
"""

from __future__ import annotations

import math
import string
import zlib
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kinrate.llm.batches import map_texts, text_bytes, unique_column_name
from kinrate.llm.learning import Adam, bounded_sample, minibatches, uniform_hash
from kinrate.operators.joins import lookup_join
from kinrate.runtime.scratch import discard, materialize, materialize_observed

TABLE_BITS = 18
STEM_BYTES = (4, 6)
PADDING = 0
WORDS_AT_ONCE = 8192
PUNCTUATION_TO_SPACE = bytes.maketrans(
    string.punctuation.encode(), b" " * len(string.punctuation)
)
DEFAULT_THRESHOLD = 0.3
THRESHOLD_STEPS = 1000

# Cap term frequency per text so that one repetitive text cannot dominate a word's initial embedding.
USES_PER_TEXT = 4

# Cap each text's share of its label's byte budget so that one long text cannot dominate the sample.
MAX_SHARE_OF_A_TEXT = 0.125


@dataclass(frozen=True)
class ToxicitySettings:
    """Sampling limits and hyperparameters for the toxicity model.

    Training uses at most ``sample_rows`` untruncated texts per label, within a budget of half of ``sample_bytes``.
    A text larger than an eighth of that budget is excluded from training, but still scored and used for calibration.
    Training runs for ``steps`` batches, capped at ``max_passes`` epochs for small samples.
    There are ``filters_per_width`` narrow filters for each of ``widths``, and a wide one for each of ``wide_widths``.
    Calibration trains ``calibration_folds`` additional models, one per fold.
    """

    sample_rows: int = 4000
    sample_bytes: int = 32 << 20
    dimensions: int = 8
    widths: tuple[int, ...] = (1, 2, 3)
    filters_per_width: int = 8
    wide_widths: tuple[int, ...] = (32, 64, 128, 256)
    steps: int = 400
    max_passes: int = 50
    batch_size: int = 32
    rate: float = 0.01
    embedding_rate: float = 0.3
    min_texts: int = 3
    calibration_folds: int = 2
    seed: int = 0


def embedding_indices(text: bytes) -> np.ndarray:
    """Hash each lowercased word and its stems to buckets of the embedding table."""
    words = (
        text.decode(errors="replace")
        .lower()
        .encode()
        .translate(PUNCTUATION_TO_SPACE)
        .split()
    )
    prefixes = np.array(words, "S8").view("<u8")
    keys = [np.fromiter(map(zlib.crc32, words), np.uint64, len(words))]
    keys += [(prefixes & ((1 << 8 * size) - 1)) | size << 56 for size in STEM_BYTES]
    hashes = np.stack(keys) * np.uint64(0x9E3779B97F4A7C15)
    return np.maximum(hashes >> (64 - TABLE_BITS), PADDING + 1).astype(np.int32)


@dataclass(frozen=True)
class TextConvolution:
    """Convolutional text classifier over hashed embeddings.

    ``filters[offset]`` holds the weights for that window offset; a narrow filter is zero beyond its own width.
    Each of the ``wide_filters`` shares its weights across a window sized by ``wide_widths``. ``rows`` maps hash
    buckets to ``embeddings``. Buckets too rare to learn from share the zero row.
    """

    rows: np.ndarray
    embeddings: np.ndarray
    filters: np.ndarray
    wide_filters: np.ndarray
    wide_widths: tuple[int, ...]
    filter_biases: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @property
    def widest(self) -> int:
        return max((len(self.filters), *self.wide_widths))

    def score(self, text: bytes) -> float:
        return float(
            self.probability(
                self.pooled(self.padded(self.rows[embedding_indices(text)]))[0]
            )
        )

    def padded(self, rows: np.ndarray) -> np.ndarray:
        """Right-pad with the zero row so that a window starts at every word and an empty text has one window."""
        return np.concatenate(
            [rows, np.full((len(rows), self.widest), PADDING, rows.dtype)], axis=1
        )

    def pooled(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each filter's max-pooled ReLU activation on a padded text and the start position of that window."""
        width, n_filters = self.widest, len(self.output)
        maxima = np.full(n_filters, -np.inf, np.float32)
        positions = np.zeros(n_filters, np.int64)
        for start in range(0, rows.shape[1] - width + 1, WORDS_AT_ONCE):
            vectors = self.embeddings.take(
                rows[:, start : start + WORDS_AT_ONCE + width - 1], axis=0
            ).sum(axis=0)
            responses = self._responses(vectors, len(vectors) - width + 1)
            max_idx = responses.argmax(axis=1)
            values = responses[np.arange(n_filters), max_idx]
            positions = np.where(values > maxima, start + max_idx, positions)
            maxima = np.maximum(values, maxima)
        return np.maximum(maxima + self.filter_biases, 0), positions

    def probability(self, pooled: np.ndarray) -> np.ndarray:
        return 0.5 + 0.5 * np.tanh(
            (pooled @ self.output + self.output_bias[0]).astype(np.float64) / 2
        )

    @property
    def weights(self) -> list[np.ndarray]:
        return [
            self.filters,
            self.wide_filters,
            self.filter_biases,
            self.output,
            self.output_bias,
        ]

    def gradients(
        self, texts: Sequence[np.ndarray], labels: np.ndarray
    ) -> tuple[list[np.ndarray], list[tuple]]:
        """Compute mean cross-entropy gradients on padded texts. Only windows selected by max pooling contribute.

        Returns one array for each of the ``weights``, and (embedding rows, gradients) pairs: one for the
        narrow filters, followed by one per wide filter.
        """
        offsets = np.arange(len(self.filters))[:, None]
        n_narrow = self.filters.shape[1]
        pooled, positions = map(np.stack, zip(*map(self.pooled, texts)))
        errors = ((self.probability(pooled) - labels) / len(texts)).astype(np.float32)
        grad_conv = errors[:, None] * self.output * (pooled > 0)

        # Axes: text, word or stem, offset in the window, filter.
        argmax_rows = np.stack(
            [
                text[:, starts[:n_narrow] + offsets]
                for text, starts in zip(texts, positions)
            ]
        )
        grad_narrow = np.einsum(
            "tf,tofd->ofd",
            grad_conv[:, :n_narrow],
            self.embeddings[argmax_rows].sum(axis=1),
        )
        grad_embeddings = [
            (argmax_rows, grad_conv[:, None, None, :n_narrow, None] * self.filters)
        ]

        grad_wide = np.zeros_like(self.wide_filters)
        for i, width in enumerate(self.wide_widths):
            starts, grad_per_text = (
                positions[:, n_narrow + i],
                grad_conv[:, n_narrow + i],
            )
            argmax_rows = np.stack(
                [text[:, start : start + width] for text, start in zip(texts, starts)]
            )
            grad_per_row = np.bincount(
                argmax_rows.ravel(), np.repeat(grad_per_text, argmax_rows[0].size)
            ).astype(np.float32)
            active_rows = np.flatnonzero(grad_per_row)
            grad_wide[i] = grad_per_row[active_rows] @ self.embeddings[active_rows]
            grad_embeddings.append(
                (active_rows, np.outer(grad_per_row[active_rows], self.wide_filters[i]))
            )
        return [
            grad_narrow,
            grad_wide,
            grad_conv.sum(axis=0),
            errors @ pooled,
            errors.sum(keepdims=True),
        ], grad_embeddings

    def _responses(self, vectors: np.ndarray, n_windows: int) -> np.ndarray:
        """Apply narrow, then wide filters to the first ``n_windows``. Prefix sums make any wide width cost the same."""
        narrow = sum(
            weights @ vectors[offset : offset + n_windows].T
            for offset, weights in enumerate(self.filters)
        )
        prefix_sums = np.zeros((len(self.wide_filters), len(vectors) + 1), np.float32)
        np.cumsum(self.wide_filters @ vectors.T, axis=1, out=prefix_sums[:, 1:])
        wide = [
            sums[width : width + n_windows] - sums[:n_windows]
            for sums, width in zip(prefix_sums, self.wide_widths)
        ]
        return np.vstack([narrow, *wide])


def fit_convolution(
    texts: Sequence[bytes], labels: np.ndarray, settings: ToxicitySettings
) -> TextConvolution:
    """Minimize the cross-entropy by backpropagation, with learning rates that decay linearly to zero."""
    rng = np.random.default_rng(settings.seed)
    samples = [embedding_indices(text) for text in texts]
    model = _initialize_model(samples, labels, settings, rng)
    for i, buckets in enumerate(samples):
        samples[i] = model.padded(model.rows[buckets])
    filter_mask = model.filters != 0
    optimizer = Adam(model.weights, settings.rate)

    steps = min(
        settings.steps,
        settings.max_passes * math.ceil(len(samples) / settings.batch_size),
    )
    for step, batch in enumerate(
        minibatches(len(samples), settings.batch_size, steps, rng)
    ):
        (grad_narrow, *other_grads), grad_embeddings = model.gradients(
            [samples[i] for i in batch], labels[batch]
        )
        lr_scale = 1 - step / steps
        optimizer.step([grad_narrow * filter_mask, *other_grads], lr_scale)
        # Divide wide-filter gradients by the window width, or frequent words would dominate the embedding updates.
        for (active_rows, gradient), width in zip(
            grad_embeddings, (1, *model.wide_widths)
        ):
            np.subtract.at(
                model.embeddings,
                active_rows,
                lr_scale * settings.embedding_rate * (gradient / width),
            )
        model.embeddings[PADDING] = 0
    return model


def _initialize_model(
    samples: list[np.ndarray],
    labels: np.ndarray,
    settings: ToxicitySettings,
    rng: np.random.Generator,
) -> TextConvolution:
    """Initialize random weights, seeding two embedding dimensions with each bucket's toxicity evidence.

    One dimension uses document frequency and the other term frequency. A word only receives gradients when
    max pooling selects it, so a fully random model memorizes a few hundred texts before selecting informative words.
    """
    doc_freq, term_freq = np.zeros((2, 2, 1 << TABLE_BITS))
    for buckets, label in zip(samples, labels):
        unique_buckets, counts = np.unique(buckets, return_counts=True)
        doc_freq[int(label), unique_buckets] += 1
        term_freq[int(label), unique_buckets] += np.minimum(counts, USES_PER_TEXT)
    vocab = np.flatnonzero(doc_freq.sum(axis=0) >= settings.min_texts)
    rows = np.full(1 << TABLE_BITS, PADDING, np.int32)
    rows[vocab] = np.arange(1, len(vocab) + 1)

    embeddings = rng.normal(0, 0.02, (len(vocab) + 1, settings.dimensions)).astype(
        np.float32
    )
    embeddings[1:, 0], embeddings[1:, 1] = _toxicity_evidence(
        *doc_freq[:, vocab]
    ), _toxicity_evidence(*term_freq[:, vocab])
    embeddings[PADDING] = 0

    widths = np.repeat(settings.widths, settings.filters_per_width)
    filters = rng.normal(
        0, 0.3, (widths.max(), len(widths), settings.dimensions)
    ).astype(np.float32)
    filters[0, ::2, 0] = 1
    filters[np.arange(widths.max())[:, None] >= widths] = 0
    wide_filters = np.zeros(
        (len(settings.wide_widths), settings.dimensions), np.float32
    )
    wide_filters[:, :2] = 0.5
    output = np.where(np.arange(len(widths)) % 2, rng.normal(0, 0.3, len(widths)), 0.5)
    output = np.append(output, np.full(len(wide_filters), 0.5)).astype(np.float32)
    return TextConvolution(
        rows,
        embeddings,
        filters,
        wide_filters,
        settings.wide_widths,
        np.zeros_like(output),
        output,
        np.float32([-3]),
    )


def _toxicity_evidence(clean: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Score from 0 to 1 how confidently each bucket's toxic rate exceeds the overall rate."""
    prior = (toxic.sum() + 1) / (clean.sum() + toxic.sum() + 2)
    return np.log(
        np.maximum(_wilson_lower_bound(toxic, clean + toxic), prior) / prior
    ) / -math.log(prior)


def _wilson_lower_bound(
    hits: np.ndarray, trials: np.ndarray, z: float = 3.5
) -> np.ndarray:
    return (
        hits + z * z / 2 - z * np.sqrt(hits * (trials - hits) / trials + z * z / 4)
    ) / (trials + z * z)


def clean_labels(labels: DataFrame) -> DataFrame:
    """Deduplicate to one 0/1 ``toxic`` label per ``doc_id``. Drops nulls and other values; conflicts resolve to 1."""
    valid_labels = labels.filter(
        F.col("doc_id").isNotNull() & F.col("toxic").isin(0, 1)
    )
    return valid_labels.groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))


@dataclass(frozen=True)
class TrainingSample:
    """Labelled training texts. ``odds_shift`` is the log-odds correction from the sampled to the true class balance."""

    doc_ids: pa.ChunkedArray
    texts: list[bytes]
    labels: np.ndarray
    odds_shift: float
    settings: ToxicitySettings

    def fit(self) -> TextConvolution:
        """Train on all texts. If the sample is empty, the model gives every text the same low score."""
        return self._fit_on(np.ones(len(self.texts), bool))

    def out_of_fold_scores(self) -> np.ndarray:
        """Score each text with a model trained on neither that text nor an exact duplicate of it."""
        folds = np.array(
            [zlib.crc32(text) % self.settings.calibration_folds for text in self.texts]
        )
        scores = np.zeros(len(self.texts))
        for fold in np.unique(folds):
            model = self._fit_on(folds != fold)
            scores[folds == fold] = [
                model.score(text) for text in compress(self.texts, folds == fold)
            ]
        return scores

    def as_unseen(self, scored: DataFrame) -> DataFrame:
        """Replace ``score`` with the ``out_of_fold_scores`` for the documents in this sample."""
        oof_col = unique_column_name(scored, "unseen_score")
        scores = pa.table({"doc_id": self.doc_ids, oof_col: self.out_of_fold_scores()})
        joined = lookup_join(
            scored, F.broadcast(scored.sparkSession.createDataFrame(scores)), "doc_id"
        )
        return joined.withColumn("score", F.coalesce(oof_col, "score")).drop(oof_col)

    def _fit_on(self, train_mask: np.ndarray) -> TextConvolution:
        model = fit_convolution(
            list(compress(self.texts, train_mask)),
            self.labels[train_mask],
            self.settings,
        )
        model.output_bias[0] += self.odds_shift
        return model


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, settings: ToxicitySettings = ToxicitySettings()
) -> TextConvolution:
    """Train on the result of ``build_training_sample``. Without labelled texts, every text gets the same low score."""
    return build_training_sample(docs, labels, settings).fit()


def build_training_sample(
    docs: DataFrame, labels: DataFrame, settings: ToxicitySettings = ToxicitySettings()
) -> TrainingSample:
    """Sample full texts per label within the configured limits, one per ``doc_id``, independent of partitioning."""
    labels, counts = materialize_observed(
        clean_labels(labels),
        **{str(label): F.count_if(F.col("toxic") == label) for label in (0, 1)},
    )
    clean, toxic = (
        bounded_sample(
            labels.filter(F.col("toxic") == label),
            settings.sample_rows,
            "doc_id",
            n_rows=counts[str(label)],
        )
        for label in (0, 1)
    )
    # Both broadcasts and the sizes collected to the driver are bounded by twice ``sample_rows``.
    candidates = docs.select("doc_id", text_bytes().alias("text")).join(
        F.broadcast(clean.union(toxic)), "doc_id"
    )
    candidates = materialize(
        candidates.groupBy("doc_id", "toxic").agg(F.max("text").alias("text"))
    )
    sizes = candidates.select(
        "doc_id",
        "toxic",
        F.octet_length("text").alias("size"),
        uniform_hash("doc_id").alias("draw"),
    )
    within_budget = docs.sparkSession.createDataFrame(
        _select_within_byte_budget(sizes.toArrow(), settings.sample_bytes // 2)
    )
    sample = candidates.join(
        F.broadcast(within_budget), "doc_id", "left_semi"
    ).toArrow()
    discard(candidates)
    discard(labels)

    sample = sample.sort_by("doc_id")
    sample_labels = sample["toxic"].to_numpy()
    clean_fraction, toxic_fraction = (
        ((sample_labels == label).sum() + 1) / (counts[str(label)] + 1)
        for label in (0, 1)
    )
    texts = sample["text"].to_pylist()
    return TrainingSample(
        sample["doc_id"],
        texts,
        sample_labels,
        math.log(clean_fraction / toxic_fraction),
        settings,
    )


def _select_within_byte_budget(texts: pa.Table, budget: int) -> pa.Table:
    """Greedily select texts in ``draw`` order within a per-label byte ``budget``, skipping any that do not fit."""
    texts = texts.sort_by([("draw", "ascending"), ("doc_id", "ascending")])
    remaining = [budget, budget]
    keep_mask = []
    for label, size in zip(texts["toxic"].to_pylist(), texts["size"].to_pylist()):
        keep_mask.append(size <= min(remaining[label], budget * MAX_SHARE_OF_A_TEXT))
        remaining[label] -= size * keep_mask[-1]
    return texts.filter(pa.array(keep_mask, pa.bool_()))


def score_toxicity(docs: DataFrame, model: TextConvolution) -> DataFrame:
    """Add ``score``, the probability that the whole text is toxic.

    The score depends only on the untruncated text, so duplicate rows score the same. Null text is scored as empty.
    An existing ``score`` column is overwritten, all others pass through, and empty input produces empty output.
    """
    return docs.withColumn("score", map_texts(model.score, "double"))


def calibrate_thresholds(
    scored: DataFrame, labels: DataFrame, min_toxic: int = 20
) -> DataFrame:
    """Return the ``threshold`` per ``lang``, in steps of 0.001, that maximizes F1 on all its labelled rows.

    Ties go to the threshold closest to the default. Languages with fewer than
    ``min_toxic`` toxic rows are omitted. Scores of training texts should come from ``TrainingSample.as_unseen``.
    """
    labelled = lookup_join(
        scored.select("doc_id", "lang", "score"),
        clean_labels(labels),
        "doc_id",
        "inner",
    )
    histogram = labelled.groupBy(
        "lang", F.floor(F.col("score") * THRESHOLD_STEPS).alias("step")
    ).agg(F.count("*").alias("n_rows"), F.sum("toxic").alias("n_toxic"))
    lang_window = Window.partitionBy("lang")
    desc_window = lang_window.orderBy(F.desc("step"))
    total_toxic = F.sum("n_toxic").over(lang_window)
    true_positives = F.sum("n_toxic").over(desc_window)
    # Every threshold down to just above the next non-empty histogram bin flags the same rows.
    min_equivalent_step = F.lead("step", 1, -1).over(desc_window) + 1
    nearest_step = F.greatest(
        min_equivalent_step, F.least("step", F.lit(DEFAULT_THRESHOLD * THRESHOLD_STEPS))
    )
    candidates = histogram.select(
        "lang",
        total_toxic.alias("all_toxic"),
        (2 * true_positives / (F.sum("n_rows").over(desc_window) + total_toxic)).alias(
            "f1"
        ),
        (nearest_step / THRESHOLD_STEPS).alias("threshold"),
    )
    ranking_key = F.struct(
        "f1", -F.abs(F.col("threshold") - DEFAULT_THRESHOLD), "threshold"
    )
    best_threshold = F.max_by("threshold", ranking_key).alias("threshold")
    return (
        candidates.filter(F.col("all_toxic") >= min_toxic)
        .groupBy("lang")
        .agg(best_threshold)
    )


def flag_toxic(scored: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Add the ``threshold`` and ``flagged`` columns. A null or unlisted language uses the default threshold."""
    lang_threshold_col = unique_column_name(scored, "own_threshold")
    threshold = F.coalesce(lang_threshold_col, F.lit(DEFAULT_THRESHOLD))
    joined = lookup_join(
        scored,
        thresholds.select("lang", F.col("threshold").alias(lang_threshold_col)),
        "lang",
    )
    return joined.withColumns(
        {"threshold": threshold, "flagged": F.col("score") >= threshold}
    ).drop(lang_threshold_col)
