"""Score document likelihood under a recurrent language model and a unigram baseline.

Both models are trained on every token of the training texts. The network has an id for each of the
most frequent words and maps all others to a suffix class. Within a class, probability is split in
proportion to add-one smoothed corpus counts. The two models therefore cover the same vocabulary,
and the untrained network is equivalent to the unigram model.

Training uses parameter mixing (McDonald, Hall and Mann, 2010): each task trains a replica of the
network on one shard of the corpus, and Spark averages the replicas. The first round uses a single
shard to warm-start later replicas so that they stay close together. Each subsequent round uses
``SHARD_GROWTH_FACTOR`` times as many shards.

Token counts stay in a DataFrame. Tasks hold a bounded lexicon of the most frequent tokens in
memory, and the rest are looked up with a join.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import count

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kith.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    to_binary_array,
    from_binary_array,
)
from kith.llm.recurrent import END_TOKEN_ID, Network, NetworkShape
from kith.llm.tasks import map_batches, map_slices, slice_batches
from kith.llm.words import NON_WHITESPACE, HashSequences, hash_spans, find_word_spans
from kith.operators.joins import skew_join
from kith.operators.relational import aggregate_by
from kith.sources.scratch import delete_saved_tables, save

NUM_SUFFIX_CLASSES = 16
LEARNING_RATE = 0.04

SHARD_TOKENS = 1 << 20
SHARD_GROWTH_FACTOR = 8

# Maximum number of words whose counts are sent to every task (8 MB).
MAX_LEXICON_WORDS = 1 << 19

_END_KEY = 0
_TOKENS_PER_BATCH = 1 << 21


def hash_tokens(texts: pa.Array) -> HashSequences:
    """Hash each word to a key and append an end-of-text key to each text.

    A word's suffix class is its key modulo ``NUM_SUFFIX_CLASSES``.
    """
    data, offsets = from_binary_array(texts)
    starts, lengths = find_word_spans(data, offsets, NON_WHITESPACE)
    last_byte, prev_byte = (
        data[starts + np.maximum(lengths - from_end, 0)] | 32 for from_end in (1, 2)
    )
    suffix_classes = (
        (prev_byte.astype(np.int64) * 256 + last_byte)
        * 40_503
        % 65_521
        % NUM_SUFFIX_CLASSES
    )
    keys = (
        hash_spans(data, starts, lengths).view(np.int64)
        // NUM_SUFFIX_CLASSES
        * NUM_SUFFIX_CLASSES
        + suffix_classes
    )
    offsets = np.searchsorted(starts, offsets)
    return HashSequences(
        np.insert(keys, offsets[1:], _END_KEY), offsets + np.arange(len(offsets))
    )


def _tokenize_batches(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[pa.Table, HashSequences]]:
    """Yield the non-text columns and token keys in batches of about ``_TOKENS_PER_BATCH`` tokens."""
    chunks = slice_batches(batches, "text")
    while True:
        row_batches, token_batches, num_tokens = [], [], 0
        for chunk in chunks:
            row_batches.append(chunk.drop_columns("text"))
            token_batches.append(hash_tokens(chunk["text"]))
            if (
                num_tokens := num_tokens + len(token_batches[-1].values)
            ) >= _TOKENS_PER_BATCH:
                break
        if not num_tokens:
            return
        keys, sizes = map(
            np.concatenate,
            zip(*((tokens.values, tokens.sizes) for tokens in token_batches)),
        )
        yield pa.Table.from_batches(row_batches), HashSequences(
            keys, lengths_to_offsets(sizes)
        )


def _count_partition_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for _, tokens in _tokenize_batches(batches):
        yield dict(zip(("token", "n"), np.unique(tokens.values, return_counts=True)))


def count_tokens(docs: DataFrame) -> DataFrame:
    """Return ``token, n``, the count of each distinct token across all texts."""
    partial_counts = map_batches(
        docs.select("text"), _count_partition_tokens, "token bigint, n bigint"
    )
    return aggregate_by(partial_counts, "token", n="sum(n)")


@dataclass(frozen=True)
class Lexicon:
    """The end-of-text token followed by the most frequent words, with their ``counts``.

    The first ``listed`` entries have their own ids in the network. ``ending_mass`` is the total
    smoothed count of all other words, per suffix class.
    """

    keys: pd.Index
    counts: np.ndarray
    listed: int
    ending_mass: np.ndarray

    def look_up(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's lexicon index (-1 if absent) and its network id."""
        indices = self.keys.get_indexer(keys)
        in_vocab = (indices >= 0) & (indices < self.listed)
        return indices, np.where(
            in_vocab, indices, self.listed + keys % NUM_SUFFIX_CLASSES
        ).astype(np.uint16)

    def id_mass(self) -> np.ndarray:
        word_mass = self.counts[: self.listed] + 1.0
        return np.concatenate(
            [word_mass, np.zeros(self.listed - len(word_mass)), self.ending_mass]
        )


def _most_frequent_tokens(counts: DataFrame, k: int) -> pa.Table:
    """Return the top ``k`` tokens by count, using a histogram to find the cutoff before sorting."""
    histogram = aggregate_by(counts, "n", tokens="count(*)")
    cumulative = histogram.selectExpr(
        "n", "sum(tokens) OVER (ORDER BY n DESC) - tokens AS ahead"
    )
    min_count = aggregate_by(
        cumulative.where(f"ahead < {k}"), [], least="coalesce(min(n), 0)"
    ).first()[0]
    return (
        counts.where(f"n >= {min_count}")
        .orderBy(F.desc("n"), "token")
        .limit(k)
        .toArrow()
    )


def _build_lexicon(
    counts: DataFrame, vocab_size: int, lexicon_size: int
) -> tuple[Lexicon, int, int]:
    """Return the lexicon, the total token count and the distinct token count."""
    suffix_class_expr = f"if(token = {_END_KEY}, {NUM_SUFFIX_CLASSES}, pmod(token, {NUM_SUFFIX_CLASSES}))"
    totals = np.zeros((NUM_SUFFIX_CLASSES + 1, 2), np.int64)
    for suffix_class, *sums in aggregate_by(
        counts, suffix_class_expr, n="sum(n)", tokens="count(*)"
    ).collect():
        totals[suffix_class] = sums
    top_tokens = _most_frequent_tokens(
        counts.where(f"token != {_END_KEY}"), max(lexicon_size, vocab_size)
    )
    keys = np.insert(top_tokens["token"].to_numpy(), END_TOKEN_ID, _END_KEY)
    frequencies = np.insert(
        top_tokens["n"].to_numpy(), END_TOKEN_ID, totals[NUM_SUFFIX_CLASSES, 0]
    )
    vocab_mass = np.bincount(
        keys[1:vocab_size] % NUM_SUFFIX_CLASSES,
        frequencies[1:vocab_size] + 1,
        NUM_SUFFIX_CLASSES,
    )
    suffix_mass = totals[:NUM_SUFFIX_CLASSES].sum(axis=1) - vocab_mass + 1.0
    return (
        Lexicon(pd.Index(keys), frequencies, vocab_size, suffix_mass),
        *totals.sum(axis=0).tolist(),
    )


def _encode(batch: pa.RecordBatch, lexicon: Lexicon) -> dict[str, object]:
    keys, offsets = hash_tokens(batch["text"])
    return {
        "doc_id": batch["doc_id"],
        "ids": to_binary_array(lexicon.look_up(keys)[1], offsets),
    }


def _train_on_shard(
    shard: pa.Table, network: Network, learning_rate: float
) -> pa.Table:
    token_ids, _ = from_binary_array(
        shard.sort_by("draw")["ids"].combine_chunks(), np.uint16
    )
    weights = network.trained_on(token_ids, learning_rate).flattened()
    indices = np.arange(len(weights))
    return pa.table(
        {
            "place": indices,
            "weight": weights,
            "n": np.full_like(indices, len(token_ids)),
        }
    )


def _train_and_average(
    shards: DataFrame, network: Network, learning_rate: float
) -> Network:
    """Train one replica per shard and average their parameters, weighted by token count."""
    replicas = shards.groupBy("shard").applyInArrow(
        lambda shard: _train_on_shard(shard, network, learning_rate),
        "place bigint, weight float, n bigint",
    )
    averaged = aggregate_by(
        replicas, "place", weight="sum(double(weight) * n) / sum(n)"
    ).toArrow()
    return (
        network.with_weights(averaged.sort_by("place")["weight"].to_numpy())
        if averaged
        else network
    )


def _train_network(
    docs: DataFrame, lexicon: Lexicon, network: Network, num_shards: int
) -> Network:
    vocab_size = lexicon.listed
    vocab_lexicon = Lexicon(
        lexicon.keys[:vocab_size],
        lexicon.counts[:vocab_size],
        vocab_size,
        lexicon.ending_mass,
    )
    texts = docs.selectExpr("bigint(doc_id)", "text")
    encoded = map_slices(
        texts,
        "text",
        partial(_encode, lexicon=vocab_lexicon),
        "doc_id long, ids binary",
    )
    deduplicated = encoded.selectExpr("xxhash64(doc_id, ids) AS draw", "ids").distinct()
    sharded = save(deduplicated.selectExpr("*", f"pmod(draw, {num_shards}) AS shard"))
    next_shard = 0
    for round_index in count():
        round_shards = sharded.where(
            f"shard >= {next_shard} AND shard < {next_shard + SHARD_GROWTH_FACTOR**round_index}"
        )
        network = _train_and_average(round_shards, network, LEARNING_RATE)
        if (next_shard := next_shard + SHARD_GROWTH_FACTOR**round_index) >= num_shards:
            delete_saved_tables(sharded)
            return network


@dataclass(frozen=True)
class LanguageModel:
    """A trained network with its lexicon and corpus statistics.

    ``counts`` has one ``token, n`` row per distinct training token. ``train_tokens`` and
    ``distinct`` are the total and distinct token counts.
    """

    network: Network
    lexicon: Lexicon
    counts: DataFrame
    train_tokens: int
    distinct: int


def fit_language_model(
    docs: DataFrame,
    shape: NetworkShape = NetworkShape(),
    shard_tokens: int = SHARD_TOKENS,
    carried_words: int = MAX_LEXICON_WORDS,
) -> LanguageModel:
    """Count tokens and train for one epoch on the full texts of ``docs`` (``doc_id, text``).

    Texts are split on ASCII whitespace, with A-Z lowercased and an end-of-text token appended.
    Tokens are identified by 64-bit hashes. Scores do not depend on ``carried_words`` (the size of
    the in-memory lexicon), row order or partitioning.

    A null text is treated as empty and has only the end-of-text token. Duplicate rows all contribute
    to the counts but are deduplicated for network training. Null ids are treated like any other id,
    other columns are ignored, and empty input produces a model with no known tokens.
    """
    if min(shape) < 1 or shape.words + NUM_SUFFIX_CLASSES > 1 << 16:
        raise ValueError("all sizes must be 1 or more, and all ids fit 16 bits")
    counts = save(count_tokens(docs))
    lexicon, num_tokens, num_distinct = _build_lexicon(
        counts, shape.words, carried_words
    )
    network = Network.from_counts(shape, lexicon.id_mass())
    if num_tokens:
        network = _train_network(
            docs, lexicon, network, math.ceil(num_tokens / shard_tokens)
        )
    return LanguageModel(network, lexicon, counts, num_tokens, num_distinct)


def _score_batches(
    batches: Iterator[pa.RecordBatch], network: Network, lexicon: Lexicon
) -> Iterator[dict]:
    """Yield partial scores per text, treating out-of-lexicon (``uncarried``) tokens as unseen."""
    counts = np.append(lexicon.counts, 0)
    log_counts = np.log10(counts + 1)
    log_mass = np.log10(np.maximum(lexicon.id_mass(), 1))
    for rows, (keys, offsets) in _tokenize_batches(batches):
        indices, ids = lexicon.look_up(keys)
        log_count_sums = np.add.reduceat(log_counts[indices], offsets[:-1])
        log_rates = network.log_probabilities(ids, offsets) - log_mass[ids]
        missing_positions = np.flatnonzero(indices < 0)
        yield {
            "doc_id": rows["doc_id"].combine_chunks(),
            "n_tokens": np.diff(offsets),
            "n_known": np.add.reduceat(
                (counts > 0)[indices], offsets[:-1], dtype=np.int64
            ),
            "log_counts": log_count_sums,
            "log_rates": np.add.reduceat(log_rates, offsets[:-1]),
            "uncarried": to_list_array(
                keys[missing_positions], np.searchsorted(missing_positions, offsets)
            ),
        }


def score_texts(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id, n_tokens, n_known, train_tokens, base_score, score`` for each row of ``docs``.

    ``score`` is the log10 probability of the full text under the network, whose hidden state is kept
    from the first token to the last regardless of length. ``base_score`` is the log10 probability
    under the add-one smoothed unigram model. ``n_known`` counts the tokens seen in training.

    A null or empty text is scored on its end-of-text token alone. Identical texts get equal scores
    to single precision, and duplicate rows and null ids are preserved. Other columns are ignored,
    and empty input produces no rows. Only tokens missing from the in-memory lexicon are shuffled.
    """
    schema = (
        "doc_id bigint, n_tokens bigint, n_known bigint, log_counts double, log_rates double, "
        "uncarried array<bigint>"
    )
    score_fn = partial(_score_batches, network=model.network, lexicon=model.lexicon)
    partial_scores = map_batches(
        docs.selectExpr("bigint(doc_id)", "text"), score_fn, schema
    )
    partial_scores = save(
        partial_scores.withColumn("row", F.monotonically_increasing_id())
    )
    missing_tokens = partial_scores.selectExpr("row", "explode(uncarried) AS token")
    matched_tokens = skew_join(missing_tokens, model.counts, "token", "inner")
    corrections = aggregate_by(
        matched_tokens, "row", more_known="count(*)", more_counts="sum(log10(n + 1))"
    )
    log_counts_expr = "log_counts + coalesce(more_counts, 0)"
    total_mass = model.train_tokens + model.distinct + 1
    return partial_scores.join(corrections, "row", "left").selectExpr(
        "doc_id",
        "n_tokens",
        "n_known + coalesce(more_known, 0) AS n_known",
        f"{model.train_tokens}L AS train_tokens",
        f"{log_counts_expr} - n_tokens * log10({total_mass}D) AS base_score",
        f"{log_counts_expr} + log_rates AS score",
    )
