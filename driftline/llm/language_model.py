"""Document scoring with a gated recurrent language model trained on the full corpus.

Each text is tokenized into ASCII-lowercased words followed by an end token. The network's vocabulary contains the end
token, the most frequent words, and suffix classes for all other words. A word's suffix is its last two bytes, which
capture language, inflection and punctuation even for unseen words. Rare suffixes share a fallback class. A class's
probability is distributed over its words by corpus frequency, so every word gets a probability and vocabulary coverage
improves as the corpus grows.

Training runs for one epoch, split into a few rounds. In each round, every task trains a replica of the network on its
partition of that round's texts, and Spark averages the replicas' weights.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    explode,
    expr,
    lit,
    log10,
    octet_length,
    pmod,
    when,
    xxhash64,
)

from driftline.llm import blocks
from driftline.llm.frames import (
    KEY,
    left_join_by_key,
    key_schema,
    keyed_texts,
    map_batches,
    scratch_tables,
)
from driftline.llm.optimizer import Adam
from driftline.llm.recurrent import END, Network
from driftline.plans.sizing import repartition_if_small
from driftline.storage import materialize

# Additive smoothing pseudocount, which is also the count assigned to unseen words.
SMOOTHING = 0.1

_OTHER, _FIRST_WORD = END + 1, END + 2
_MAX_LEXICON_WORD_BYTES = 64
_SUFFIX_CODES = 1 << 16
# Rarer suffixes have too few examples to learn from. They are pooled to train the fallback class for unseen suffixes.
_MIN_SUFFIX_COUNT = 16
_BLOCK_BYTES = 8 << 20
_WEIGHTS_PER_ROW = 1 << 10
_LOTS = 1 << 16


@dataclass(frozen=True)
class RecurrentTrainingConfig:
    """Model size and training hyperparameters.

    The network predicts ``network_words`` words and up to ``network_endings`` suffix classes for the rest. Counts for
    up to ``listed_words`` frequent words are sent to each task; all other counts are looked up with a join. ``rounds``
    holds the fraction of texts and the learning rate for each round.
    """

    hidden: int = 16
    network_words: int = 4096
    n_classes: int = 48
    listed_words: int = 1 << 18
    window: int = 16
    rounds: tuple[tuple[float, float], ...] = (
        (1 / 8, 0.03),
        (2 / 8, 0.02),
        (5 / 8, 0.01),
    )
    seed: int = 0
    network_endings: int = 1024


class Lexicon(NamedTuple):
    """The most frequent words and their counts, in descending order of frequency.

    The first ``n_predicted`` words and the suffixes in ``endings`` have their own token IDs. ``masses`` holds the
    smoothed count of the remaining words in each suffix class, with the fallback class last.
    """

    words: pa.Array
    counts: np.ndarray
    n_predicted: int
    endings: np.ndarray
    masses: np.ndarray

    @property
    def predicted(self) -> Lexicon:
        """The lexicon restricted to words in the network's vocabulary."""
        return self._replace(
            words=self.words.take(np.arange(self.n_predicted)),
            counts=self.counts[: self.n_predicted],
        )

    def by_symbol(self, end_value: float, word_values: np.ndarray) -> np.ndarray:
        """Arrange the end token's value, the predicted words' values and the suffix class masses by token ID."""
        return np.concatenate(
            ([end_value], self.masses[-1:], word_values, self.masses[:-1])
        )

    def read(
        self, texts: pa.Array
    ) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]:
        """Tokenize texts and return the words, per-text offsets, lexicon ranks (-1 if unlisted) and token IDs."""
        words, offsets = blocks.word_list(pc.ascii_lower(texts))
        ranks = pc.index_in(words, self.words).fill_null(-1).to_numpy().astype(np.intp)
        suffix_to_token_id = np.full(_SUFFIX_CODES, _OTHER, np.int32)
        suffix_to_token_id[self.endings] = (
            np.arange(len(self.endings)) + _FIRST_WORD + self.n_predicted
        )
        oov_indices = np.flatnonzero((ranks < 0) | (ranks >= self.n_predicted))
        token_ids = ranks.astype(np.int32) + _FIRST_WORD
        token_ids[oov_indices] = suffix_to_token_id.take(
            _encode_suffixes(words, oov_indices)
        )
        return words, offsets, ranks, np.insert(token_ids, offsets[1:], END)


@dataclass(frozen=True)
class LanguageModel:
    """A trained network with its lexicon and corpus statistics.

    ``word_counts`` holds every training ``word`` and its ``count``. The word totals exclude end tokens.
    """

    network: Network
    lexicon: Lexicon
    word_counts: DataFrame
    n_texts: int
    n_words: int
    n_distinct: int

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        config: RecurrentTrainingConfig = RecurrentTrainingConfig(),
        text_col: str = "text",
    ) -> LanguageModel:
        """Train on all rows, including duplicates. Null text counts as empty; empty input gives an untrained model."""
        texts_df = repartition_if_small(
            docs.select(coalesce(text_col, lit("")).alias("text"))
        )
        partial_counts_df = map_batches(
            texts_df, _count_tokens, "word string, count long"
        )
        counts_df = materialize(
            partial_counts_df.groupBy("word").agg(F.sum("count").alias("count"))
        )
        is_end = col("word").isNull()
        count = col("count")
        totals_df = counts_df.agg(
            F.sum(when(is_end, count)), F.sum(when(~is_end, count)), F.count("word")
        )
        n_texts, n_words, n_distinct = (total or 0 for total in totals_df.first())

        top_words = _most_frequent_words(
            counts_df.filter(octet_length("word") <= _MAX_LEXICON_WORD_BYTES), config
        )
        n_predicted = min(config.network_words, len(top_words))
        classes = _build_suffix_classes(
            counts_df.filter(~is_end), top_words[:n_predicted], config.network_endings
        )
        lexicon = Lexicon(
            top_words["word"].combine_chunks(),
            top_words["count"].to_numpy(),
            n_predicted,
            *classes,
        )
        frequencies = lexicon.by_symbol(
            n_texts + SMOOTHING, lexicon.predicted.counts + SMOOTHING
        )
        network = Network.initial(
            frequencies, config.hidden, config.n_classes, config.seed
        )

        cutoffs = np.cumsum([0, *(fraction for fraction, _ in config.rounds)])
        edges = (cutoffs / cutoffs[-1] * _LOTS).astype(int).tolist()
        bucket = pmod(xxhash64("text"), lit(_LOTS))
        for low, high, (_, learning_rate) in zip(edges, edges[1:], config.rounds):
            round_df = texts_df.filter((bucket >= low) & (bucket < high))
            network = _train_round(
                network, round_df, lexicon.predicted, learning_rate, config.window
            )
        return cls(
            network, lexicon, counts_df.filter(~is_end), n_texts, n_words, n_distinct
        )

    @property
    def n_tokens(self) -> int:
        return self.n_words + self.n_texts

    def score(
        self, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text"
    ) -> DataFrame:
        """Score each full text and add these columns, replacing any with the same names:

        - ``n_tokens`` and ``n_known``: the total number of tokens and the number seen in training;
        - ``score`` and ``perplexity``: the text's log10 probability under the model and its per-token perplexity;
        - ``base_score``: the log10 probability under a smoothed unigram baseline.

        Each input row is returned once, even if its ID is null or duplicated. Null or empty text consists of just the
        end token. Empty input produces an empty result.
        """
        texts_df = keyed_texts(docs, id_col, text_col)
        output_schema = f"""{key_schema(texts_df)}, n_tokens long, n_listed long, mass_logs double, network double,
            predicted_logs double, other_logs double, unlisted array<string>"""
        score_partition = partial(
            _score_texts, network=self.network, lexicon=self.lexicon
        )
        with scratch_tables(docs.sparkSession) as store:
            partial_df = store(
                map_batches(
                    repartition_if_small(texts_df), score_partition, output_schema
                )
            )
            scores_df = materialize(self._scores(partial_df))
        return left_join_by_key(docs, scores_df, id_col, text_col)

    def _scores(self, partial_df: DataFrame) -> DataFrame:
        """Finalize partial scores by joining in the counts of unlisted words, none of which is frequent in training."""
        unlisted_df = partial_df.select(*KEY, explode("unlisted").alias("word")).join(
            self.word_counts, "word", "left"
        )
        unlisted_stats_df = unlisted_df.groupBy(*KEY).agg(
            F.count("count").alias("n_found"),
            F.sum(log10(coalesce("count", lit(0)) + SMOOTHING)).alias("found_logs"),
        )
        metric_cols = [
            name for name in partial_df.columns if name not in (*KEY, "unlisted")
        ]
        deduped_df = partial_df.groupBy(*KEY).agg(
            F.count("*").alias("copies"),
            *(F.max(name).alias(name) for name in metric_cols),
        )
        join_condition = [
            col(f"once.{name}").eqNullSafe(col(f"looked_up.{name}")) for name in KEY
        ]
        joined_df = deduped_df.alias("once").join(
            unlisted_stats_df.alias("looked_up"), join_condition, "left"
        )

        n_found = expr("coalesce(n_found, 0) div copies")
        other_logs = col("other_logs") + coalesce("found_logs", lit(0.0)) / col(
            "copies"
        )
        total_mass = self.n_tokens + SMOOTHING * (
            self.n_distinct + bool(self.n_texts) + 1
        )
        log_count_sum = (
            col("predicted_logs") + other_logs + math.log10(self.n_texts + SMOOTHING)
        )
        score = col("network") / math.log(10) + other_logs - col("mass_logs")
        return joined_df.select(
            *(f"once.{name}" for name in KEY),
            "n_tokens",
            (col("n_listed") + n_found + int(self.n_texts > 0)).alias("n_known"),
            (log_count_sum - col("n_tokens") * math.log10(total_mass)).alias(
                "base_score"
            ),
            score.alias("score"),
            F.pow(10, -score / col("n_tokens")).alias("perplexity"),
        )


def _count_tokens(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """Yield word counts for each block of texts. End tokens are counted under a null word."""
    for block in blocks.iter_blocks(batches, "text", 2 * _BLOCK_BYTES):
        words, _ = blocks.word_list(pc.ascii_lower(block["text"]))
        yield words.value_counts().flatten()
        yield [None], [len(block)]


def _most_frequent_words(
    counts_df: DataFrame, config: RecurrentTrainingConfig
) -> pa.Table:
    """Return the network's words and as many more as fit within ``listed_words``, most frequent first.

    Words with tied counts are included or excluded together, unless a tie must be split to fill ``network_words``.
    """
    histogram_df = counts_df.groupBy("count").agg(F.count("*").alias("words"))
    top_bins = (
        histogram_df.orderBy(desc("count")).limit(config.listed_words + 1).toArrow()
    )
    excluded_counts = top_bins["count"].to_numpy()[
        np.cumsum(top_bins["words"].to_numpy()) > config.listed_words
    ]
    top_words = counts_df.filter(
        col("count") > int(excluded_counts.max(initial=0))
    ).toArrow()
    if len(excluded_counts) and len(top_words) < config.network_words:
        top_words = (
            counts_df.orderBy(desc("count"), "word")
            .limit(config.network_words)
            .toArrow()
        )
    return top_words.sort_by([("count", "descending"), ("word", "ascending")])


def _encode_suffixes(
    words: pa.Array, indices: np.ndarray | slice = slice(None)
) -> np.ndarray:
    """Encode the last two bytes of each selected word as an integer. Single-byte words use just that byte."""
    data, offsets = blocks.utf8_bytes(words)
    first = offsets[:-1][indices]
    last = offsets[1:][indices] - 1
    return (data.take(last - 1) * (last > first)).astype(np.intp) << 8 | data.take(last)


def _count_suffixes(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """Aggregate each batch of word counts into suffixes, occurrence counts and distinct word counts."""
    for batch in batches:
        suffixes, inverse, n_distinct = np.unique(
            _encode_suffixes(batch["word"]), return_inverse=True, return_counts=True
        )
        yield suffixes, np.bincount(inverse, batch["count"].to_numpy()).astype(
            np.int64
        ), n_distinct


def _build_suffix_classes(
    counts_df: DataFrame, predicted: pa.Table, limit: int
) -> tuple[np.ndarray, np.ndarray]:
    """Compute a lexicon's ``endings`` and ``masses`` from all words not in ``predicted``.

    Each class reserves smoothing mass for one unseen word.
    """
    partial_counts_df = map_batches(
        counts_df, _count_suffixes, "ending long, count long, n_distinct long"
    )
    suffix_counts = (
        partial_counts_df.groupBy("ending")
        .agg(F.sum("count"), F.sum("n_distinct"))
        .toArrow()
    )
    suffixes, *counts = (column.to_numpy() for column in suffix_counts.columns)
    totals = np.zeros((2, _SUFFIX_CODES), np.int64)
    totals[:, suffixes] = counts
    for suffixes, *counts in _count_suffixes(predicted.to_batches()):
        totals[:, suffixes] -= counts
    top_suffixes = np.argsort(-totals[0], kind="stable")[
        : min(limit, np.count_nonzero(totals[0] >= _MIN_SUFFIX_COUNT))
    ]
    occurrences, n_distinct = np.column_stack(
        (totals[:, top_suffixes], np.delete(totals, top_suffixes, axis=1).sum(axis=1))
    )
    return top_suffixes, occurrences + SMOOTHING * (n_distinct + 1)


def _train_round(
    network: Network,
    texts_df: DataFrame,
    lexicon: Lexicon,
    learning_rate: float,
    window: int,
) -> Network:
    """Train one network replica per partition and average them, weighted by the number of training tokens."""

    def train_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
        replica = network.with_flattened(network.flattened())
        n_tokens = 0
        optimizer = Adam(replica.weights)
        for block in blocks.iter_blocks(batches, "text", _BLOCK_BYTES):
            *_, token_ids = lexicon.read(block["text"])
            replica.train(token_ids, optimizer, learning_rate, window)
            n_tokens += len(token_ids)
        if n_tokens:
            weights = replica.flattened()
            chunks = np.split(
                weights, range(_WEIGHTS_PER_ROW, len(weights), _WEIGHTS_PER_ROW)
            )
            yield np.arange(len(chunks)), np.full(len(chunks), n_tokens), chunks

    replicas_df = map_batches(
        texts_df, train_partition, "row int, n_tokens long, weights array<float>"
    )
    mean = Summarizer.mean(
        array_to_vector(col("weights")), col("n_tokens").cast("double")
    )
    averaged = (
        replicas_df.groupBy("row")
        .agg(vector_to_array(mean).alias("weights"))
        .toArrow()
        .sort_by("row")
    )
    return (
        network.with_flattened(pc.list_flatten(averaged["weights"]).to_numpy())
        if len(averaged)
        else network
    )


def _score_texts(
    batches: Iterable[pa.RecordBatch], network: Network, lexicon: Lexicon
) -> Iterator[tuple]:
    """Yield partial scores and unlisted words for each text.

    Token IDs use less memory than words, so the network scores several encoded blocks at once. This also lets it batch
    more long texts together.
    """
    for batch in blocks.iter_blocks(batches, "text", 4 * _BLOCK_BYTES):
        encoded = [
            _encode_texts(block["text"], lexicon)
            for block in blocks.iter_blocks([batch], "text", _BLOCK_BYTES)
        ]
        unlisted, *numeric_arrays = zip(*encoded)
        token_ids, n_tokens, n_listed, mass_logs, *log_sums = map(
            np.concatenate, numeric_arrays
        )
        log_likelihoods = network.log_likelihoods(
            token_ids, blocks.run_offsets(n_tokens)
        )
        keys = (batch[name] for name in KEY)
        yield *keys, n_tokens, n_listed, mass_logs, log_likelihoods, *log_sums, pa.concat_arrays(
            unlisted
        )


def _encode_texts(texts: pa.Array, lexicon: Lexicon) -> tuple:
    """Return each text's unlisted words, the flattened token IDs, and per-text counts and sums of log counts."""
    words, offsets, ranks, token_ids = lexicon.read(texts)
    # Indexed by rank, with a trailing entry for unlisted words (rank -1).
    log_counts = np.append(np.log10(lexicon.counts + SMOOTHING), 0)
    is_oov = np.arange(len(log_counts)) >= lexicon.n_predicted
    mass_logs = np.log10(lexicon.by_symbol(1, np.ones(lexicon.n_predicted)))
    log_sums = [
        blocks.sum_runs(mass_logs.take(token_ids), offsets + np.arange(len(offsets)))
    ]
    log_sums += [
        blocks.sum_runs(values.take(ranks), offsets)
        for values in (log_counts * ~is_oov, log_counts * is_oov)
    ]
    unlisted_indices = np.flatnonzero(ranks < 0)
    unlisted_offsets = np.searchsorted(unlisted_indices, offsets)
    n_words = np.diff(offsets)
    return (
        pa.ListArray.from_arrays(unlisted_offsets, words.take(unlisted_indices)),
        token_ids,
        n_words + 1,
        n_words - np.diff(unlisted_offsets),
        *log_sums,
    )
