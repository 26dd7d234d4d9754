"""Test the recurrent network against finite differences and a reference loop, and the scores against unigram counts."""

from __future__ import annotations

import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest

from driftline.llm import queries, recurrent
from driftline.llm.blocks import run_offsets
from driftline.llm.language_model import LanguageModel, RecurrentTrainingConfig
from driftline.llm.optimizer import Adam
from driftline.llm.recurrent import END, Network, Weights
from tests.llm import corpus
from tests.support.compare import assert_same_rows

SMALL_TRAINING_CONFIG = RecurrentTrainingConfig(
    hidden=8, network_words=30, n_classes=5, listed_words=200
)


def random_network() -> Network:
    network = Network.initial(
        np.array([30.0, 9, 5, 3, 2, 1, 1]), hidden=3, n_classes=3, seed=0
    )
    rng = np.random.default_rng(1)
    return network._replace(
        weights=Weights(*(rng.normal(size=layer.shape) for layer in network.weights))
    )


def reference_log_likelihood(network: Network, symbols: list[int]) -> float:
    weights, bounds = network

    def log_softmax(layer: np.ndarray, state: np.ndarray) -> np.ndarray:
        logits = layer @ np.append(state, 1)
        return logits - np.log(np.exp(logits).sum())

    state, total = np.zeros(weights.embeddings.shape[1]), 0.0
    for previous, symbol in zip([END, *symbols], symbols):
        input_proj = (
            weights.from_input @ np.append(weights.embeddings[previous], 1)
        ).reshape(3, -1)
        hidden_proj = (weights.from_state @ state).reshape(3, -1)
        reset, update = np.clip(input_proj[:2] + hidden_proj[:2], 0, 1)
        state = (1 - update) * np.tanh(
            input_proj[2] + reset * hidden_proj[2]
        ) + update * state
        class_id = np.searchsorted(bounds, symbol, "right") - 1
        total += log_softmax(weights.to_class, state)[class_id]
        total += log_softmax(
            weights.to_symbol[bounds[class_id] : bounds[class_id + 1]], state
        )[symbol - bounds[class_id]]
    return total


def tokenize_text(text: str | None) -> list:
    return [*corpus.split_words(corpus.lower_ascii(text)), None]


def brute_force(train_texts: list, rows: list[tuple]):
    counts = Counter(token for text in train_texts for token in tokenize_text(text))
    smoothed_total = counts.total() + 0.1 * (len(counts) + 1)
    for doc_id, text in rows:
        tokens = tokenize_text(text)
        base_score = sum(
            math.log10((counts[token] + 0.1) / smoothed_total) for token in tokens
        )
        yield doc_id, len(tokens), sum(token in counts for token in tokens), round(
            base_score, 4
        )


def select_counts_and_base_score(scored_df):
    return scored_df.selectExpr("doc_id", "n_tokens", "n_known", "round(base_score, 4)")


def test_gradients_match_finite_differences():
    network = random_network()
    symbols = np.array([3, 6, 1, END, 5, 2, END])
    inputs = np.array([[END, *symbols]]).T
    targets = np.array([[*symbols, -1]]).T
    gradients, _ = network.gradients(inputs, targets, np.zeros((3, 1)))

    def compute_loss(delta: np.ndarray) -> float:
        perturbed = network.with_flattened(network.flattened() + delta)
        return -perturbed.log_likelihoods(symbols, np.array([0, 4, 7])).sum() / len(
            symbols
        )

    numerical_gradients = [
        (compute_loss(step) - compute_loss(-step)) / 2e-6
        for step in 1e-6 * np.eye(len(network.flattened()))
    ]
    assert network._replace(weights=gradients).flattened() == pytest.approx(
        numerical_gradients, abs=1e-7
    )


@pytest.mark.parametrize("window_cells", [1, 10, 10_000])
def test_hidden_state_carries_across_windows_of_any_size(monkeypatch, window_cells):
    monkeypatch.setattr(recurrent, "_SCORED_AT_ONCE", window_cells)
    monkeypatch.setattr(recurrent, "_MAX_LANES", 3)
    network, rng = random_network(), random.Random(1)
    sequences = [
        [*rng.choices(range(1, 7), k=length), END] for length in (0, 3, 150, 3, 40)
    ]
    actual = network.log_likelihoods(
        np.concatenate(sequences), run_offsets(list(map(len, sequences)))
    )
    assert actual == pytest.approx(
        [reference_log_likelihood(network, sequence) for sequence in sequences]
    )


def test_training_learns_long_range_dependency():
    rng = random.Random(1)
    symbols = np.concatenate(
        [[first, 1, 1, 1, first, END] for first in rng.choices([2, 3], k=20_000)]
    )
    network = Network.initial(
        np.bincount(symbols).astype(float), hidden=8, n_classes=2, seed=0
    )
    optimizer = Adam(network.weights)
    for _ in range(4):
        network.train(symbols, optimizer, rate=0.03, window=16)
    sequences = np.array([2, 1, 1, 1, 2, END, 2, 1, 1, 1, 3, END])
    correct_prob, incorrect_prob = np.exp(
        network.log_likelihoods(sequences, np.array([0, 6, 12]))
    )
    assert correct_prob > 0.4 and incorrect_prob < 0.02


def test_edge_cases_match_brute_force_counts_and_have_finite_scores(spark):
    rng = random.Random(1)
    train_texts = [
        *corpus.EDGE_CASE_TEXTS,
        "x" * 100,
        *(corpus.generate_text(rng, 80) for _ in range(100)),
    ]
    rows = [
        *enumerate(
            [*train_texts[:20], "never seen", corpus.generate_text(rng, 20_000).upper()]
        )
    ]
    rows += [rows[12], (12, "another text"), (None, train_texts[-1])]
    model = LanguageModel.fit(
        corpus.create_documents_df(spark, list(enumerate(train_texts))),
        SMALL_TRAINING_CONFIG,
    )
    scored_df = model.score(
        corpus.with_conflicting_columns(
            corpus.create_documents_df(spark, rows), "score"
        )
    )
    assert_same_rows(
        select_counts_and_base_score(scored_df), brute_force(train_texts, rows)
    )
    assert all(-math.inf < row.score < 0 for row in scored_df.collect())
    corpus.assert_conflicting_columns_preserved(scored_df)


def test_oov_words_split_shared_symbol_probability_by_frequency(spark):
    config = RecurrentTrainingConfig(
        hidden=4, network_words=1, n_classes=2, listed_words=2
    )
    model = LanguageModel.fit(
        corpus.create_documents_df(spark, [(0, "a a a b b c")]), config
    )
    scored_df = model.score(
        corpus.create_documents_df(spark, list(enumerate(["b", "c", "unseen"])))
    ).orderBy("doc_id")
    (oov_prob,) = np.exp(
        model.network.log_likelihoods(np.array([1, END]), np.array([0, 2]))
    )
    shares = [10**row.score / oov_prob for row in scored_df.collect()]
    assert shares == pytest.approx([21 / 33, 11 / 33, 1 / 33], rel=1e-4)


def test_context_affects_oov_word_scores(spark):
    texts = [f"is w{i % 700}ing was w{i % 500}ed" for i in range(5000)]
    config = RecurrentTrainingConfig(
        hidden=8, network_words=2, n_classes=2, listed_words=600
    )
    model = LanguageModel.fit(
        corpus.create_documents_df(spark, list(enumerate(texts))), config
    )
    eval_texts = [
        "is w1ing was w1ed",
        "is w1ed was w1ing",
        "is going was moved",
        "is moved was going",
    ]
    scored_df = model.score(
        corpus.create_documents_df(spark, list(enumerate(eval_texts)))
    ).orderBy("doc_id")
    seen, seen_swapped, unseen, unseen_swapped = (
        row.score for row in scored_df.collect()
    )
    assert seen > seen_swapped + 1 and unseen > unseen_swapped + 1


def test_words_with_same_suffix_split_its_probability_by_frequency(spark):
    config = RecurrentTrainingConfig(
        hidden=4, network_words=1, n_classes=2, listed_words=2
    )
    model = LanguageModel.fit(
        corpus.create_documents_df(
            spark, [(0, "red " * 30 + "bed " * 20 + "fed " * 10 + "odd")]
        ),
        config,
    )
    scored_df = model.score(
        corpus.create_documents_df(spark, list(enumerate(["bed", "fed", "led"])))
    ).orderBy("doc_id")
    (suffix_prob,) = np.exp(
        model.network.log_likelihoods(np.array([3, END]), np.array([0, 2]))
    )
    shares = [10**row.score / suffix_prob for row in scored_df.collect()]
    assert shares == pytest.approx([201 / 303, 101 / 303, 1 / 303], rel=1e-4)


def test_fit_and_score_handle_empty_input(spark):
    model = LanguageModel.fit(
        corpus.create_documents_df(spark, []), SMALL_TRAINING_CONFIG
    )
    assert model.score(corpus.create_documents_df(spark, [])).isEmpty()
    assert_same_rows(
        select_counts_and_base_score(
            model.score(corpus.create_documents_df(spark, [(1, "a b")]))
        ),
        brute_force([], [(1, "a b")]),
    )


def test_query_has_exact_counts_and_beats_unigram_baseline_on_held_out_texts(
    spark, recorded_dir
):
    rows = corpus.read_texts(recorded_dir)
    train_texts = [text for doc_id, text in rows if zlib.crc32(b"%d" % doc_id) % 10]
    result = queries.document_likelihoods(spark, recorded_dir)
    assert_same_rows(
        select_counts_and_base_score(result), brute_force(train_texts, rows)
    )
    held_out = result.filter("held_out").collect()
    assert len(held_out) == len(rows) - len(train_texts)
    assert held_out[0].train_tokens == sum(
        len(tokenize_text(text)) for text in train_texts
    )
    assert sum(row.score for row in held_out) > 0.97 * sum(
        row.base_score for row in held_out
    )
