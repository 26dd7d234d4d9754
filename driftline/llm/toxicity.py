"""A toxicity classifier: a bag of subword embeddings, averaged and fed to a linear softmax.

A word embedding is the mean of its character n-gram embeddings, and a text embedding is the mean over its words. The
embeddings and the softmax layer are trained jointly. An out-of-vocabulary misspelling still shares most of its n-grams
with the intended word, so it gets a similar embedding.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, make_valid_utf8

from driftline.llm import blocks
from driftline.llm.frames import with_arrow_columns
from driftline.llm.optimizer import Adam
from driftline.llm.sampling import labelled_sample
from driftline.plans.sizing import repartition_if_small

_NGRAM_LENGTHS = (3, 4, 5, 6)
_BUCKET_BITS = 22
# A text contributes one vote to a subword for each distinct word that contains it, up to this cap.
_VOTES_PER_TEXT = 3
_PUNCTUATION = "!\"#%&'()*,-./:;<>?[]_{|}~«»¡¿“”‘’…"


@dataclass(frozen=True)
class ToxicityTrainingConfig:
    """Sampling, feature selection and training hyperparameters.

    The sample is capped at ``rows_per_label`` untruncated texts and ``bytes_per_label`` bytes per label. Only subwords
    associated with toxic texts get an embedding: at most ``max_subwords``, each with a G-test statistic of at least
    ``min_evidence``. All other embeddings stay zero, which prevents overfitting to label noise.

    Subwords are selected in rounds, each from the current model's false negatives, so that toxic terms in common
    languages do not crowd out those in rare ones. ``min_lifts`` sets each round's minimum ratio of a subword's
    frequency in those texts to its frequency in clean texts. Later rounds are stricter because mislabelled examples
    concentrate among the false negatives. The loss assumes that a fraction ``wrong_labels`` of the labels are flipped,
    so a clearly mislabelled text contributes little to the gradient.
    """

    rows_per_label: int = 4000
    bytes_per_label: int = 12 << 20
    max_subwords: int = 2048
    min_evidence: float = 32.0
    min_lifts: tuple[float, ...] = (8.0, 30.0, 30.0)
    wrong_labels: float = 0.01
    dimensions: int = 16
    steps: int = 200
    learning_rate: float = 0.1
    seed: int = 0


@dataclass(frozen=True)
class ToxicityModel:
    """A trained classifier with one embedding per sorted hash bucket and a softmax layer (``weights``, ``bias``)."""

    buckets: np.ndarray
    embeddings: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        config: ToxicityTrainingConfig = ToxicityTrainingConfig(),
        id_col: str = "doc_id",
        text_col: str = "text",
        label_col: str = "toxic",
    ) -> ToxicityModel:
        """Train on a bounded sample of the documents labelled 0 or 1.

        Null ids, empty texts and duplicate rows are ignored. Unless both classes are present, the model gives every
        text the same score.
        """
        texts = docs.select(
            col(id_col).alias("id"), make_valid_utf8(text_col).alias("text")
        )
        labels = labels.select(
            col(id_col).alias("id"), col(label_col).cast("int").alias("label")
        )
        labels = labels.filter("label IN (0, 1)")
        sample = labelled_sample(
            texts, config.rows_per_label, config.bytes_per_label, labels
        )
        return cls.fit_sample(
            sample["text"].combine_chunks(), sample["label"].to_numpy(), config
        )

    @classmethod
    def fit_sample(
        cls, texts: pa.Array, labels: np.ndarray, config: ToxicityTrainingConfig
    ) -> ToxicityModel:
        """Train on in-memory texts labelled 0 or 1, without further sampling."""
        clean_votes = _count_bucket_votes(texts.filter(labels == 0))
        is_missed = labels == 1
        model = cls(
            np.empty(0, np.int64),
            *_train(np.empty((len(texts), 0), np.float32), labels, config),
        )
        for min_lift in config.min_lifts:
            candidates = _select_toxic_subwords(
                _count_bucket_votes(texts.filter(is_missed)),
                clean_votes,
                min_lift,
                config.min_evidence,
            )
            new_buckets = candidates[~np.isin(candidates, model.buckets)][
                : config.max_subwords - len(model.buckets)
            ]
            if not len(new_buckets):
                break
            buckets = np.union1d(model.buckets, new_buckets)
            features = _averaging_matrix(texts, buckets)
            model = cls(buckets, *_train(features, labels, config))
            is_missed = labels > (
                features @ model.embeddings @ model.weights + model.bias
            ).argmax(axis=1)
        return model

    def score(
        self, docs: DataFrame, text_col: str = "text", output_col: str = "toxicity"
    ) -> DataFrame:
        """Add or replace ``output_col`` with the probability that each text is toxic, scoring the full text.

        Rows are scored independently, so scoring needs no shuffle. Texts that are null, have no words or contain no
        selected subwords all get the zero embedding. Empty input gives an empty result.
        """
        # The model is linear up to the softmax, so embeddings can be projected to logit margins before averaging.
        margins = self.embeddings @ np.diff(self.weights)[:, 0]
        offset = float(np.diff(self.bias)[0])
        predict = partial(
            _predict_probabilities, buckets=self.buckets, margins=margins, offset=offset
        )
        return with_arrow_columns(
            repartition_if_small(docs),
            [make_valid_utf8(text_col)],
            f"`{output_col}` double",
            predict,
        )


def _predict_probabilities(
    texts: pa.Array, buckets: np.ndarray, margins: np.ndarray, offset: float
) -> list[np.ndarray]:
    words = blocks.split_words(texts)
    subwords = _extract_subwords(words.vocabulary)
    bucket_margins = np.zeros(1 << _BUCKET_BITS, np.float32)
    bucket_margins[buckets] = margins
    word_margins = (
        np.bincount(
            subwords.owners, bucket_margins[subwords.buckets], len(subwords.counts)
        )
        / subwords.counts
    )
    text_margins = blocks.sum_runs(
        word_margins[subwords.forms][words.codes], words.bounds
    ) / np.maximum(words.counts, 1)
    return [(1 + np.tanh((text_margins + offset) / 2)) / 2]


class _Subwords(NamedTuple):
    """Hashed character n-grams of a vocabulary.

    ``forms`` maps each word to its normalized form id, and ``counts`` holds each form's n-gram count (at least 1).
    ``owners`` and ``buckets`` hold each n-gram's form id and hash bucket.
    """

    forms: np.ndarray
    counts: np.ndarray
    owners: np.ndarray
    buckets: np.ndarray


def _extract_subwords(vocabulary: pa.Array) -> _Subwords:
    """Hash each word's character n-grams after lowercasing, trimming punctuation and adding boundary markers."""
    normalized = (
        pc.utf8_trim(pc.utf8_lower(vocabulary), _PUNCTUATION)
        .cast(pa.string())
        .dictionary_encode()
    )
    padded = pc.binary_join_element_wise("<", normalized.dictionary, ">", "")
    code_points = np.frombuffer(
        blocks.utf8_bytes(padded)[0].tobytes().decode().encode("utf-32-le"), np.uint32
    )
    lengths = pc.utf8_length(padded).to_numpy()
    form_ids = blocks.run_ids(lengths)
    remaining_chars = blocks.run_offsets(lengths)[1:][form_ids] - np.arange(
        len(code_points)
    )

    hashes = np.zeros(len(code_points), np.uint64)
    ngrams = []
    for length in range(1, max(_NGRAM_LENGTHS) + 1):
        next_chars = code_points[length - 1 :]
        hashes = (hashes[: len(next_chars)] + next_chars) * blocks.GOLDEN
        if length in _NGRAM_LENGTHS:
            starts = np.flatnonzero(remaining_chars >= length)
            ngrams.append(
                (
                    form_ids[starts],
                    (hashes[starts] >> np.uint64(64 - _BUCKET_BITS)).view(np.int64),
                )
            )
    form_ids, buckets = map(np.concatenate, zip(*ngrams))
    counts = np.maximum(np.bincount(form_ids, minlength=len(lengths)), 1)
    return _Subwords(normalized.indices.to_numpy(), counts, form_ids, buckets)


def _bag_of_ngrams(
    texts: pa.Array, bucket_to_col: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row index, hash bucket and averaging weight for the n-grams of each distinct word in each text."""
    words = blocks.split_words(texts)
    forms, counts, ngram_forms, buckets = _extract_subwords(words.vocabulary)
    selected = (
        np.arange(len(buckets))
        if bucket_to_col is None
        else np.flatnonzero(bucket_to_col[buckets] >= 0)
    )
    selected = selected[np.argsort(ngram_forms[selected], kind="stable")]
    n_selected = np.bincount(ngram_forms[selected], minlength=len(counts))

    pairs, term_freqs = np.unique(
        words.owners << 32 | forms[words.codes], return_counts=True
    )
    rows, form_ids = pairs >> 32, pairs & 0xFFFFFFFF
    ngram_idx = selected[
        blocks.concat_ranges(
            blocks.run_offsets(n_selected)[form_ids], n_selected[form_ids]
        )
    ]
    weights = term_freqs / counts[form_ids] / words.counts[rows]
    return (
        np.repeat(rows, n_selected[form_ids]),
        buckets[ngram_idx],
        np.repeat(weights, n_selected[form_ids]),
    )


def _iter_text_chunks(texts: pa.Array) -> Iterator[pa.Array]:
    return (
        texts[part]
        for part in blocks.slices_by_size(
            blocks.value_lengths(texts), blocks.BLOCK_BYTES // 4
        )
    )


def _count_bucket_votes(texts: pa.Array) -> np.ndarray:
    """Count the votes for each hash bucket, capping each text's contribution at ``_VOTES_PER_TEXT``."""
    votes = np.zeros(1 << _BUCKET_BITS, np.int32)
    for chunk in _iter_text_chunks(texts):
        rows, buckets, _ = _bag_of_ngrams(chunk)
        pairs, n_words = np.unique(rows << _BUCKET_BITS | buckets, return_counts=True)
        np.add.at(
            votes,
            pairs & (len(votes) - 1),
            np.minimum(n_words, _VOTES_PER_TEXT).astype(np.int32),
        )
    return votes


def _select_toxic_subwords(
    toxic_votes: np.ndarray,
    clean_votes: np.ndarray,
    min_lift: float,
    min_evidence: float,
) -> np.ndarray:
    """Return the buckets overrepresented in toxic texts, by descending G-test statistic.

    A bucket needs more votes than a single text can contribute.
    """
    totals = np.array([[toxic_votes.sum()], [clean_votes.sum()]], np.float64)
    candidates = np.flatnonzero(toxic_votes > _VOTES_PER_TEXT)
    candidates = candidates[
        toxic_votes[candidates] * totals[1]
        > min_lift * clean_votes[candidates] * totals[0]
    ]
    votes = np.stack([toxic_votes[candidates], clean_votes[candidates]])
    observed = np.stack([votes, totals - votes])
    expected = observed.sum(axis=1, keepdims=True) * totals / max(totals.sum(), 1)
    g_stats = 2 * (
        observed * np.log(np.maximum(observed, 1) / np.maximum(expected, 1e-9))
    ).sum(axis=(0, 1))
    order = np.argsort(-g_stats, kind="stable")
    return candidates[order[g_stats[order] >= min_evidence]]


def _averaging_matrix(texts: pa.Array, buckets: np.ndarray) -> np.ndarray:
    """Build the text-by-bucket feature matrix that averages bucket embeddings into text embeddings."""
    bucket_to_col = np.full(1 << _BUCKET_BITS, -1, np.int32)
    bucket_to_col[buckets] = np.arange(len(buckets))
    matrices = []
    for chunk in _iter_text_chunks(texts):
        rows, ngram_buckets, weights = _bag_of_ngrams(chunk, bucket_to_col)
        cells = np.bincount(
            rows * len(buckets) + bucket_to_col[ngram_buckets],
            weights,
            len(chunk) * len(buckets),
        )
        matrices.append(cells.reshape(len(chunk), -1).astype(np.float32))
    return np.concatenate(matrices)


def _train(
    features: np.ndarray, labels: np.ndarray, config: ToxicityTrainingConfig
) -> list[np.ndarray]:
    """Fit the embeddings, softmax weights and bias by minimizing cross-entropy with Adam."""
    rng = np.random.default_rng(config.seed)
    parameters = [
        np.zeros((features.shape[1], config.dimensions), np.float32),
        rng.normal(0, 1, (config.dimensions, 2)).astype(np.float32),
        np.log(np.bincount(labels, minlength=2) + (2, 1)).astype(np.float32),
    ]
    embeddings, weights, bias = parameters
    optimizer = Adam(parameters)
    label_log_probs = np.log(
        np.where(np.eye(2), 1 - config.wrong_labels, config.wrong_labels),
        dtype=np.float32,
    )[labels]
    for _ in range(config.steps if len(labels) else 0):
        pooled = features @ embeddings
        logits = pooled @ weights + bias
        error = (_softmax(logits) - _softmax(logits + label_log_probs)) / len(labels)
        optimizer.step(
            [features.T @ (error @ weights.T), pooled.T @ error, error.sum(axis=0)],
            config.learning_rate,
        )
    return parameters


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)
