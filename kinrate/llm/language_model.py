"""Score texts with a hierarchical Pitman-Yor bigram language model (Teh, 2006).

In Chinese restaurant process (CRP) terms, each context word has a restaurant whose customers are the tokens
that follow it. Each of their tables is a customer of one shared parent, whose base distribution is uniform
over the vocabulary plus one unknown word. Both levels are fitted by Gibbs sampling (see ``seating``), and a
token's probability is its predictive probability averaged over the sweeps after burn-in.

Bigrams and words are partitioned into *shards* by their 64-bit hashes, so even the most frequent context is
spread over all shards, and only a few totals are collected or broadcast. Texts are read in *chunks* of a few
megabytes, and each chunk deduplicates its bigrams before the shuffle. Data is shuffled as *messages*: packed
matrices, one row per sender and receiver. In each sweep, the pair shards resample their table counts and send
per-word sums to the word shards. These aggregate the sums, resample the parent, and return each word's
auxiliary variable (from ``draw_appetite``) and unnormalized probability mass. A bigram that occurs once always
has one table, so only repeated bigrams are resampled.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import asdict, dataclass
from enum import IntEnum, auto
from functools import partial, reduce
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from numpy.typing import ArrayLike
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from kinrate.llm.batches import slice_by_size, text_bytes
from kinrate.llm.parcels import (
    combined,
    small_buffers,
    pack_trimmed_columns,
    unpack_trimmed_columns,
)
from kinrate.llm.saved import load_tables, save_tables
from kinrate.llm.seating import PitmanYorPrior
from kinrate.llm.word_hashes import lower_case_word_hashes
from kinrate.runtime.scratch import (
    discard,
    materialize,
    materialize_and_count,
    materialize_observed,
    shuffles_released,
)

# Hash of the end-of-text token, which is also the context of a text's first word.
BOUNDARY = 0
MIN_SHARDS = 8
DESTINATIONS_PER_TASK = 4
DESTINATIONS_PER_SWEEP_TASK = 32
BYTES_PER_TEXT = 16
UNIGRAM_PRIOR = 0.5

# Number of bytes hashed at a time, small enough for the working arrays to fit in the CPU cache.
SLICE_BYTES = 1 << 17

# A prime, so that the first chunks of all partitions are not assigned to the same task.
CHUNKS_PER_PARTITION = (1 << 31) - 1

TOTALS = ("n_tokens", "n_words", "customers", "tables", "mass")
MESSAGE_SCHEMA = pa.schema(
    dict.fromkeys(("receiver", "sender", "kind", "sweep", "n_rows"), pa.int64())
    | {"content": pa.binary(), "totals": pa.list_(pa.float64())}
)
CHUNK_SCHEMA = pa.schema({"parcels": pa.list_(pa.struct(MESSAGE_SCHEMA))})
SCORES_SCHEMA = pa.schema(
    dict.fromkeys(("doc_id", "n_tokens", "n_known"), pa.int64())
    | dict.fromkeys(("unigram_score", "score"), pa.float64())
)


class MessageKind(IntEnum):
    """Message type, which determines the columns of the payload matrix."""

    COUNTED_PAIRS = auto()  # context, word and count within a chunk
    PAIRS = auto()  # hash and count
    REPEATED_PAIRS = (
        auto()
    )  # count, and the context and word indices in the shard's local vocabulary
    MENU = auto()  # local vocabulary: hashes of the words in a shard's repeated bigrams
    MENU_OWNERS = auto()  # word shard of each local vocabulary entry
    MENU_PLACES = (
        auto()
    )  # each entry's index in its word shard, and the pair shard it came from
    WORDS = (
        auto()
    )  # hash, count, and table counts as context and as word in singleton bigrams
    PAIR_TABLES = auto()  # table count of each repeated bigram
    WORD_TABLES = (
        auto()
    )  # table counts summed per local vocabulary entry, as context and as word
    DRAWS = auto()  # auxiliary variable and mass of each local vocabulary entry
    SEATING = (
        auto()
    )  # a word's table count as context, and its customer and table counts in the parent
    TEXTS = auto()  # document ID, null ID flag and token count
    CHUNK_WORDS = auto()  # sorted word hashes
    TOKENS = auto()  # index into the chunk's vocabulary
    ASKED = auto()  # hash to look up
    FOUND_PAIRS = (
        auto()
    )  # count, and number of tables beyond the first, summed over the samples
    FOUND_WORDS = auto()  # count, and the SEATING columns of every sample


@dataclass(frozen=True)
class ModelSettings:
    """Priors for both levels, and the number of Gibbs sweeps to discard as burn-in and to average.

    The remaining settings tune execution. Bigrams are shuffled in ``n_passes`` passes, one range of shards at a
    time, and chunks are joined to their lookup results in ``n_passes + 1``. More passes use less disk space.
    """

    contexts: PitmanYorPrior = PitmanYorPrior(discount=0.85, strength=10.0)
    parent: PitmanYorPrior = PitmanYorPrior(discount=0.7, strength=10.0)
    burn_in: int = 5
    n_samples: int = 3
    seed: int = 0
    chunk_bytes: int = 4 << 20
    shard_bytes: int = 4 << 20
    n_passes: int = 2

    def __post_init__(self) -> None:
        if self.burn_in < 0 or self.n_samples < 1:
            raise ValueError("at least one sample is needed")

    def random(self, *stream: int) -> np.random.Generator:
        """Return a generator seeded for ``stream``, so that task retries are deterministic."""
        return np.random.default_rng([self.seed, *stream])


@dataclass(frozen=True)
class Sweep:
    """Parent-level totals after a Gibbs sweep. Sweep 0 initializes every bigram and word with one table."""

    number: int
    n_tokens: float
    n_words: float
    customers: float
    tables: float
    mass: float


@dataclass(frozen=True)
class LanguageModel:
    """Counts and sampled CRP state of all ``pairs`` and ``words``, stored as per-shard messages."""

    pairs: DataFrame
    words: DataFrame
    samples: tuple[Sweep, ...]
    n_shards: int
    settings: ModelSettings

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> LanguageModel:
        """Load a model written by ``save``. It produces the same scores as the original."""
        metadata, tables = load_tables(spark, path, "pairs", "words")
        settings = metadata["settings"]
        samples = tuple(Sweep(**sample) for sample in metadata["samples"])
        priors = {
            level: PitmanYorPrior(**settings[level]) for level in ("contexts", "parent")
        }
        return cls(
            *tables, samples, metadata["n_shards"], ModelSettings(**settings | priors)
        )

    def save(self, path: str) -> None:
        """Save the model to a new directory, so that later runs can score other texts without refitting."""
        spark = self.pairs.sparkSession
        samples = list(map(asdict, self.samples))
        metadata = {
            "samples": samples,
            "n_shards": self.n_shards,
            "settings": asdict(self.settings),
        }
        with small_buffers(spark):
            save_tables(spark, path, metadata, pairs=self.pairs, words=self.words)

    @property
    def n_tokens(self) -> int:
        return int(self.samples[0].n_tokens)

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``n_tokens``, ``n_known``, ``score`` and ``perplexity`` for each row of ``docs``.

        ``score`` is the log10 probability of the whole text, including the end-of-text token. ``unigram_score``
        is the equivalent under a unigram model with add-0.5 smoothing. Any text of any length can be scored.
        Null text is treated as empty, so it has only the end-of-text token. Duplicate rows get the same score,
        other columns are ignored, and empty input produces empty output.
        """
        texts = docs.select(
            F.col("doc_id").cast("long").alias("doc_id"), text_bytes().alias("text")
        )
        chunks, n_chunks = materialize_and_count(
            _map_chunks(texts, _serialize_chunk, self.settings, CHUNK_SCHEMA)
        )
        n_shards = self.n_shards
        n_passes = self.settings.n_passes + 1

        def run_lookup(
            keys_of: Callable, model_df: DataFrame, shards: range, lookup_fn: Callable
        ) -> DataFrame:
            requests = chunks.mapInArrow(
                partial(_build_lookup_requests, keys_of, shards, n_shards),
                from_arrow_schema(MESSAGE_SCHEMA),
            )
            shards_df = model_df.where(
                F.col("receiver").between(shards.start, shards.stop - 1)
            )
            return materialize(
                _shuffle_and_apply(
                    [requests, shards_df],
                    len(shards),
                    partial(lookup_fn, len(self.samples)),
                )
            )

        def run_scoring_pass(parcels: DataFrame, number: int) -> DataFrame:
            pass_df = parcels.where(
                F.pmod(F.hash("receiver"), F.lit(n_passes)) == number
            )
            score_chunk = partial(_score_chunk, self.samples, self.settings)
            return materialize(
                _shuffle_and_apply(
                    [pass_df],
                    math.ceil(n_chunks / n_passes),
                    score_chunk,
                    SCORES_SCHEMA,
                )
            )

        with shuffles_released(docs.sparkSession), small_buffers(docs.sparkSession):
            shard_ranges = _shard_ranges_per_pass(n_shards, self.settings)
            responses = [
                run_lookup(_pairs_in_order, self.pairs, shards, _lookup_pairs)
                for shards in shard_ranges
            ]
            responses.append(
                run_lookup(_distinct_words, self.words, range(n_shards), _lookup_words)
            )
            messages = reduce(
                DataFrame.union, [chunks.select(F.inline("parcels")), *responses]
            )
            scores = reduce(
                DataFrame.union,
                [run_scoring_pass(messages, pass_idx) for pass_idx in range(n_passes)],
            )
        for df in (chunks, *responses):
            discard(df)
        return scores.withColumn(
            "perplexity", F.pow(10, -F.col("score") / F.col("n_tokens"))
        )


def fit_language_model(
    docs: DataFrame, settings: ModelSettings = ModelSettings()
) -> LanguageModel:
    """Count all bigrams in the ``text`` column of ``docs`` and fit the model by Gibbs sampling.

    ASCII letters are lowercased, and each text is tokenized into its words plus an end-of-text token. Duplicate
    rows are all counted, and null text is treated as empty. The model depends on the texts and settings, not on
    partitioning. A model fitted on empty input contains only the unknown word and scores every text as 0.
    """
    texts = docs.select(text_bytes().alias("text"))
    n_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_shards = max(MIN_SHARDS, math.ceil(n_bytes / settings.shard_bytes))

    def run_stage(
        parcels: Sequence[DataFrame],
        function: Callable,
        shards: range = range(n_shards),
    ) -> DataFrame:
        return materialize(_shuffle_and_apply(parcels, len(shards), function))

    def run_counting_pass(shards: range) -> DataFrame:
        chunk_counts = _map_chunks(
            texts, partial(_count_pairs, shards, n_shards), settings
        )
        return run_stage(
            [chunk_counts], partial(_aggregate_pair_counts, n_shards), shards
        )

    with shuffles_released(docs.sparkSession), small_buffers(docs.sparkSession):
        pass_dfs = list(
            map(run_counting_pass, _shard_ranges_per_pass(n_shards, settings))
        )
        pairs = reduce(DataFrame.union, pass_dfs)
        words = run_stage(
            [_filter_by_kind(pairs, MessageKind.WORDS, MessageKind.MENU)],
            _aggregate_word_counts,
        )
        repeated_pairs = materialize(
            _filter_by_kind(pairs, MessageKind.REPEATED_PAIRS, MessageKind.MENU_OWNERS)
        )
        pairs = materialize(_filter_by_kind(pairs, MessageKind.PAIRS))
        for pass_df in pass_dfs:
            discard(pass_df)
        samples, states = _run_sweeps(repeated_pairs, words, n_shards, settings)
        table_counts, seatings = (
            [_filter_by_kind(state, kind) for state in states]
            for kind in (MessageKind.PAIR_TABLES, MessageKind.SEATING)
        )
        fitted_pairs = pairs.union(materialize(reduce(DataFrame.union, table_counts)))
        fitted_words = materialize(
            reduce(
                DataFrame.union, [_filter_by_kind(words, MessageKind.WORDS), *seatings]
            )
        )
    for df in (words, repeated_pairs, *states):
        discard(df)
    return LanguageModel(fitted_pairs, fitted_words, samples, n_shards, settings)


def _run_sweeps(
    repeated_pairs: DataFrame, words: DataFrame, n_shards: int, settings: ModelSettings
) -> tuple[tuple[Sweep, ...], list[DataFrame]]:
    """Run the Gibbs sampler and return the totals and materialized state of each sweep after burn-in."""
    sweeps = []
    states = []
    shuffle = partial(_shuffle_and_apply, per_task=DESTINATIONS_PER_SWEEP_TASK)
    for sweep_idx in range(1 + settings.burn_in + settings.n_samples):
        last = sweeps[-1] if sweeps else None
        draws = [_filter_by_kind(state, MessageKind.DRAWS) for state in states[-1:]]
        table_counts = shuffle(
            [repeated_pairs, *draws],
            n_shards,
            partial(_resample_pair_seating, last, settings),
        )
        resampled = shuffle(
            [table_counts, words],
            n_shards,
            partial(_resample_word_seating, last, settings),
        )
        state, totals = materialize_observed(
            resampled.withColumn("sweep", F.lit(sweep_idx)),
            **{
                name: F.zeroifnull(F.sum(F.col("totals")[i]))
                for i, name in enumerate(TOTALS)
            },
        )
        sweeps.append(Sweep(sweep_idx, **totals))
        states.append(state)
        if len(states) > settings.n_samples:
            discard(states.pop(0))
    return tuple(sweeps[-settings.n_samples :]), states


@dataclass(frozen=True)
class _Inbox:
    """Messages for one receiver, sorted by sweep and sender."""

    number: int
    parcels: pa.Table

    def columns(self, kind: MessageKind, n_columns: int) -> np.ndarray:
        """Unpack and concatenate the payload columns of all messages of the given kind."""
        messages = self._of(kind)
        return unpack_trimmed_columns(
            messages["content"], messages["n_rows"].to_numpy(), n_columns
        )

    def senders(self, kind: MessageKind) -> np.ndarray:
        """Return the sender of each payload row of the given kind."""
        messages = self._of(kind)
        return np.repeat(messages["sender"].to_numpy(), messages["n_rows"].to_numpy())

    def _of(self, kind: MessageKind) -> pa.Table:
        return self.parcels.filter(pc.equal(self.parcels["kind"], int(kind)))


def _build_messages(
    kind: MessageKind, sender: int, receivers: ArrayLike, *columns: np.ndarray
) -> pa.Table:
    """Pack 64-bit columns into one message per run of consecutive rows with the same receiver."""
    receivers = np.broadcast_to(receivers, len(columns[0]))
    starts = _run_starts(receivers)
    counts = np.diff(starts, append=len(receivers))
    header = (
        np.broadcast_to(value, len(counts))
        for value in (receivers[starts], sender, int(kind), 0, counts)
    )
    return pa.table(
        [*header, pack_trimmed_columns(columns, counts), pa.nulls(len(counts))],
        schema=MESSAGE_SCHEMA,
    )


def _filter_by_kind(parcels: DataFrame, *kinds: MessageKind) -> DataFrame:
    return parcels.where(F.col("kind").isin(*map(int, kinds)))


def _shuffle_and_apply(
    parcels: Sequence[DataFrame],
    n_receivers: int,
    function: Callable[[_Inbox], pa.Table],
    schema: pa.Schema = MESSAGE_SCHEMA,
    per_task: int = DESTINATIONS_PER_TASK,
) -> DataFrame:
    """Repartition messages by receiver, evenly across tasks, and apply ``function`` to each receiver's inbox."""

    def process_inbox(inbox: pa.Table) -> pa.Table:
        pa.default_memory_pool().release_unused()
        sorted_messages = inbox.sort_by(
            [("sweep", "ascending"), ("sender", "ascending")]
        )
        return function(_Inbox(inbox["receiver"][0].as_py(), sorted_messages))

    df = reduce(DataFrame.union, parcels)
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    n_tasks = max(n_receivers // per_task, min(n_receivers, n_cores), 1)
    partitioned = df.withColumn(
        "task", F.pmod("receiver", F.lit(n_tasks)).cast("int")
    ).repartitionById(n_tasks, "task")
    return partitioned.groupBy("task", "receiver").applyInArrow(
        process_inbox, from_arrow_schema(schema)
    )


def _assign_shards(hashes: np.ndarray, n_shards: int) -> np.ndarray:
    """Range-partition hashes into shards, so that lookups of sorted hashes return results in the same order."""
    return ((hashes >> 33) + (1 << 30)) * n_shards >> 31


def _sum_by_group(
    groups: np.ndarray, n_groups: int, *values: ArrayLike
) -> list[np.ndarray]:
    return [np.bincount(groups, value, n_groups).astype(np.int64) for value in values]


def _shard_ranges_per_pass(n_shards: int, settings: ModelSettings) -> list[range]:
    """Return the range of shards processed in each pass."""
    bounds = (
        n_shards * pass_idx // settings.n_passes
        for pass_idx in range(settings.n_passes + 1)
    )
    return [range(*endpoints) for endpoints in pairwise(bounds)]


def _indices_in_shards(hashes: np.ndarray, shards: range, n_shards: int) -> np.ndarray:
    """Return the indices of the hashes that fall within the hash range covered by ``shards``."""
    low, high = (
        (-(-(shard << 31) // n_shards) - (1 << 30)) << 33
        for shard in (shards.start, shards.stop)
    )
    return np.flatnonzero((low <= hashes) & (hashes < high))


def _map_chunks(
    texts: DataFrame,
    function: Callable[[int, pa.Table], pa.Table],
    settings: ModelSettings,
    schema: pa.Schema = MESSAGE_SCHEMA,
) -> DataFrame:
    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        first_chunk_id = TaskContext.get().partitionId() * CHUNKS_PER_PARTITION
        for chunk_id, chunk in enumerate(
            _iter_chunks(batches, settings.chunk_bytes), first_chunk_id
        ):
            yield from function(chunk_id, chunk).to_batches()
            pa.default_memory_pool().release_unused()

    return texts.mapInArrow(process_partition, from_arrow_schema(schema))


def _iter_chunks(
    batches: Iterator[pa.RecordBatch], chunk_bytes: int
) -> Iterator[pa.Table]:
    """Yield chunks of consecutive rows, ending each one with the row that reaches ``chunk_bytes``."""
    buffer, bytes_left = [], chunk_bytes
    for batch in batches:
        while len(batch):
            sizes = np.cumsum(
                pc.binary_length(batch["text"]).to_numpy() + BYTES_PER_TEXT,
                dtype=np.int64,
            )
            n_rows = min(np.searchsorted(sizes, bytes_left) + 1, len(batch))
            buffer = [*buffer, batch[:n_rows]]
            bytes_left = bytes_left - sizes[n_rows - 1]
            batch = batch[n_rows:]
            if bytes_left <= 0:
                yield pa.Table.from_batches(buffer)
                buffer, bytes_left = [], chunk_bytes
    if buffer:
        yield pa.Table.from_batches(buffer)


def _tokenize_chunk(chunk: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all tokens and the token count of each text.

    The texts are concatenated, so each token's context is the previous element, wrapping around at the start.
    """
    slices = (
        text_slice
        for texts in chunk["text"].chunks
        for text_slice in slice_by_size(texts, pc.binary_length(texts), SLICE_BYTES)
    )
    tokens, lengths = [], []
    for words, ends in map(lower_case_word_hashes, slices):
        tokens.append(np.insert(words, ends, BOUNDARY))
        lengths.append(np.diff(ends, prepend=0) + 1)
    return np.concatenate(tokens), np.concatenate(lengths)


def _hash_pairs(contexts: np.ndarray, words: np.ndarray) -> np.ndarray:
    slices = (
        np.array_split(hashes.view(np.uint64), 1 + words.nbytes // SLICE_BYTES)
        for hashes in (contexts, words)
    )
    return np.concatenate(list(map(combined, *slices))).view(np.int64)


def _build_vocabulary(tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct hashes and each token's index into them, deduplicating before the sort."""
    codes, distinct = pd.factorize(tokens, size_hint=len(tokens) // 4)
    words, indices = np.unique(distinct, return_inverse=True)
    return words, indices[codes]


def _run_starts(values: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.append(len(values) > 0, values[1:] != values[:-1]))


def _runs(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct hashes, the argsort order, and the start offset of each hash's run in that order."""
    order = np.argsort(hashes)
    sorted_hashes = hashes[order]
    starts = _run_starts(sorted_hashes)
    return sorted_hashes[starts], order, starts


def _count_pairs(
    shards: range, n_shards: int, number: int, chunk: pa.Table
) -> pa.Table:
    words, _ = _tokenize_chunk(chunk)
    all_pairs = _hash_pairs(np.roll(words, 1), words)
    selected_idx = _indices_in_shards(all_pairs, shards, n_shards)
    pairs, order, starts = _runs(all_pairs[selected_idx])
    unique_idx = selected_idx[order[starts]]
    columns = (
        words[unique_idx - 1],
        words[unique_idx],
        np.diff(starts, append=len(order)),
    )
    return _build_messages(
        MessageKind.COUNTED_PAIRS, number, _assign_shards(pairs, n_shards), *columns
    )


def _aggregate_pair_counts(n_shards: int, inbox: _Inbox) -> pa.Table:
    """Aggregate a shard's bigram counts and emit partial word counts to the word shards."""
    shard, (contexts, words, counts) = inbox.number, inbox.columns(
        MessageKind.COUNTED_PAIRS, 3
    )
    pairs, order, starts = _runs(_hash_pairs(contexts, words))
    unique_idx = order[starts]
    counts = np.add.reduceat(counts[order], starts)
    hashes, indices = _build_vocabulary(
        np.append(contexts[unique_idx], words[unique_idx])
    )
    (contexts, words), is_singleton = indices.reshape(2, -1), counts == 1
    word_stats = (
        *_sum_by_group(words, len(hashes), counts),
        *_sum_by_group(contexts, len(hashes), is_singleton),
        *_sum_by_group(words, len(hashes), is_singleton),
    )
    local_vocab, local_indices = np.unique(
        [contexts[~is_singleton], words[~is_singleton]], return_inverse=True
    )
    word_shards = _assign_shards(hashes, n_shards)
    return pa.concat_tables(
        [
            _build_messages(MessageKind.PAIRS, shard, shard, pairs, counts),
            _build_messages(
                MessageKind.REPEATED_PAIRS,
                shard,
                shard,
                counts[~is_singleton],
                *local_indices,
            ),
            _build_messages(
                MessageKind.MENU_OWNERS, shard, shard, word_shards[local_vocab]
            ),
            _build_messages(MessageKind.WORDS, shard, word_shards, hashes, *word_stats),
            _build_messages(
                MessageKind.MENU, shard, word_shards[local_vocab], hashes[local_vocab]
            ),
        ]
    )


def _aggregate_word_counts(inbox: _Inbox) -> pa.Table:
    shard, (hashes, *word_stats) = inbox.number, inbox.columns(MessageKind.WORDS, 4)
    words, indices = np.unique(hashes, return_inverse=True)
    (vocab_hashes,) = inbox.columns(MessageKind.MENU, 1)
    totals = _build_messages(
        MessageKind.WORDS,
        shard,
        shard,
        words,
        *_sum_by_group(indices, len(words), *word_stats),
    )
    vocab_mapping = _build_messages(
        MessageKind.MENU_PLACES,
        shard,
        shard,
        np.searchsorted(words, vocab_hashes),
        inbox.senders(MessageKind.MENU),
    )
    return pa.concat_tables([totals, vocab_mapping])


def _resample_pair_seating(
    last: Sweep | None, settings: ModelSettings, inbox: _Inbox
) -> pa.Table:
    """Sample table counts for a shard's repeated bigrams, given context auxiliary variables and word masses."""
    shard, (counts, contexts, words) = inbox.number, inbox.columns(
        MessageKind.REPEATED_PAIRS, 3
    )
    (word_shards,), table_counts = inbox.columns(MessageKind.MENU_OWNERS, 1), np.ones(
        len(counts), np.int64
    )
    if last and len(counts):
        aux_vars, masses = (
            inbox.columns(MessageKind.DRAWS, 1)
            .view(np.float32)
            .reshape(-1, 2)
            .T.astype(np.float64)
        )
        rates = aux_vars[contexts] * masses[words] / last.mass
        table_counts = settings.contexts.draw_tables(
            counts, rates, settings.random(1, last.number, shard)
        )
    sums = *_sum_by_group(contexts, len(word_shards), table_counts), *_sum_by_group(
        words, len(word_shards), table_counts
    )
    pair_state = _build_messages(MessageKind.PAIR_TABLES, shard, shard, table_counts)
    return pa.concat_tables(
        [
            pair_state,
            _build_messages(MessageKind.WORD_TABLES, shard, word_shards, *sums),
        ]
    )


def _resample_word_seating(
    last: Sweep | None, settings: ModelSettings, inbox: _Inbox
) -> pa.Table:
    """Resample the parent from the context-level table counts, and sample the inputs to the next bigram sweep."""
    shard = inbox.number
    sweep_idx = last.number + 1 if last else 0
    words, counts, *singleton_tables = inbox.columns(MessageKind.WORDS, 4)
    indices, pair_shards = inbox.columns(MessageKind.MENU_PLACES, 2)
    context_tables, customers = np.add(
        singleton_tables,
        _sum_by_group(indices, len(counts), *inbox.columns(MessageKind.WORD_TABLES, 2)),
    )
    rng = settings.random(2, sweep_idx, shard)
    parent = settings.parent
    # The parent is shared, so every shard samples the same auxiliary variable for it.
    rate = (
        parent.draw_appetite(last.tables, settings.random(3, sweep_idx))
        / (last.n_words + 1)
        if last
        else 0.0
    )
    parent_tables = parent.draw_tables(customers, np.full(len(counts), rate), rng)
    # The unknown word has zero counts. It is assigned to the shard of the boundary token, which every text contains.
    unknown = np.zeros(np.count_nonzero(words == BOUNDARY), np.int64)
    masses = parent.draw_masses(
        np.append(customers, unknown), np.append(parent_tables, unknown), rate, rng
    )
    draws = np.column_stack(
        [settings.contexts.draw_appetite(context_tables, rng)[indices], masses[indices]]
    )

    totals = [
        counts.sum(),
        len(counts),
        customers.sum(),
        parent_tables.sum(),
        masses.sum(),
    ]
    return pa.concat_tables(
        [
            _build_messages(
                MessageKind.DRAWS,
                shard,
                pair_shards,
                draws.astype(np.float32).view(np.int64)[:, 0],
            ),
            _build_messages(
                MessageKind.SEATING,
                shard,
                shard,
                context_tables,
                customers,
                parent_tables,
            ),
            _build_messages(
                MessageKind.PAIR_TABLES,
                shard,
                shard,
                *inbox.columns(MessageKind.PAIR_TABLES, 1),
            ),
            pa.Table.from_pylist(
                [{"totals": list(map(float, totals))}], MESSAGE_SCHEMA
            ),
        ]
    )


def _serialize_chunk(number: int, chunk: pa.Table) -> pa.Table:
    """Encode a chunk as self-addressed messages, in one row so that they can be read together without a shuffle."""
    (tokens, lengths), ids = _tokenize_chunk(chunk), chunk["doc_id"]
    words, indices = _build_vocabulary(tokens)
    doc_metadata = (
        ids.fill_null(0).to_numpy(),
        ids.is_null().to_numpy().astype(np.int64),
        lengths,
    )
    payloads = {
        MessageKind.TEXTS: doc_metadata,
        MessageKind.CHUNK_WORDS: [words],
        MessageKind.TOKENS: [indices],
    }
    messages = pa.concat_tables(
        _build_messages(kind, number, number, *columns)
        for kind, columns in payloads.items()
    )
    return pa.table([[messages.to_pylist()]], schema=CHUNK_SCHEMA)


def _distinct_words(inbox: _Inbox) -> np.ndarray:
    return inbox.columns(MessageKind.CHUNK_WORDS, 1)[0]


def _pairs_in_order(inbox: _Inbox) -> np.ndarray:
    words = _distinct_words(inbox)[inbox.columns(MessageKind.TOKENS, 1)[0]]
    return _hash_pairs(np.roll(words, 1), words)


def _build_lookup_requests(
    keys_of: Callable, shards: range, n_shards: int, chunks: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield lookup requests for each serialized chunk's distinct hashes that belong to ``shards``."""
    for messages in (
        pa.Table.from_struct_array(chunk.values)
        for batch in chunks
        for chunk in batch["parcels"]
    ):
        chunk_id = messages["receiver"][0].as_py()
        hashes = keys_of(_Inbox(chunk_id, messages))
        hashes = np.sort(hashes[_indices_in_shards(hashes, shards, n_shards)])
        hashes = hashes[_run_starts(hashes)]
        yield from _build_messages(
            MessageKind.ASKED, chunk_id, _assign_shards(hashes, n_shards), hashes
        ).to_batches()


def _lookup_pairs(n_samples: int, inbox: _Inbox) -> pa.Table:
    pairs, counts = inbox.columns(MessageKind.PAIRS, 2)
    extra_tables = np.zeros(len(pairs), np.int64)
    extra_tables[counts > 1] = (
        inbox.columns(MessageKind.PAIR_TABLES, 1).reshape(n_samples, -1) - 1
    ).sum(axis=0)
    return _build_lookup_responses(
        MessageKind.FOUND_PAIRS, inbox, pairs, counts, extra_tables
    )


def _lookup_words(n_samples: int, inbox: _Inbox) -> pa.Table:
    words, counts, *_ = inbox.columns(MessageKind.WORDS, 4)
    return _build_lookup_responses(
        MessageKind.FOUND_WORDS,
        inbox,
        words,
        counts,
        *inbox.columns(MessageKind.SEATING, 3).reshape(3 * n_samples, -1),
    )


def _build_lookup_responses(
    kind: MessageKind, inbox: _Inbox, keys: np.ndarray, *values: np.ndarray
) -> pa.Table:
    """Build responses with the ``values`` of each requested hash, or zeros if it is not in ``keys``."""
    (requested_keys,) = inbox.columns(MessageKind.ASKED, 1)
    indices = np.searchsorted(keys, requested_keys)
    indices[np.append(keys, 0)[indices] != requested_keys] = len(keys)
    return _build_messages(
        kind,
        inbox.number,
        inbox.senders(MessageKind.ASKED),
        *(np.append(column, 0)[indices] for column in values),
    )


def _score_chunk(
    samples: Sequence[Sweep], settings: ModelSettings, inbox: _Inbox
) -> pa.Table:
    (words,), (ids, id_is_null, lengths) = inbox.columns(
        MessageKind.TOKENS, 1
    ), inbox.columns(MessageKind.TEXTS, 3)
    contexts = np.roll(words, 1)
    pairs = np.unique(_pairs_in_order(inbox), return_inverse=True)[1]
    pair_counts, extra_tables = inbox.columns(MessageKind.FOUND_PAIRS, 2)
    counts, *seatings = inbox.columns(MessageKind.FOUND_WORDS, 1 + 3 * len(samples))
    vocab_size = samples[0].n_words + 1
    parent = settings.parent

    # Every occurrence of a word is followed by a token, so its count is also its customer count as a context.
    mean_tables = (pair_counts > 0) + extra_tables / len(samples)
    probs = settings.contexts.own_share(
        pair_counts[pairs], mean_tables[pairs], counts[contexts]
    )
    for sample_idx, sample in enumerate(samples):
        context_tables, customers, parent_tables = seatings[sample_idx :: len(samples)]
        parent_probs = parent.own_share(customers, parent_tables, sample.customers)
        parent_probs += (
            parent.parent_share(sample.tables, sample.customers) / vocab_size
        )
        probs += (
            settings.contexts.parent_share(context_tables, counts)[contexts]
            * parent_probs[words]
            / len(samples)
        )

    unigram_scores = np.log10(
        (counts + UNIGRAM_PRIOR) / (samples[0].n_tokens + UNIGRAM_PRIOR * vocab_size)
    )
    token_metrics = (
        (counts > 0).astype(np.int64)[words],
        unigram_scores[words],
        np.log10(probs),
    )
    doc_metrics = (
        np.add.reduceat(values, np.cumsum(lengths) - lengths)
        for values in token_metrics
    )
    return pa.table(
        [pa.array(ids, mask=id_is_null > 0), lengths, *doc_metrics],
        schema=SCORES_SCHEMA,
    )
