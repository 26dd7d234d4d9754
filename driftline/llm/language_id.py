"""Bayesian language identification from a document's text and source metadata.

The posterior of a language is proportional to the product of four terms:

- the likelihood of the text under that language's character trigram model;
- the likelihood of the language declared in the markup, based on the accuracy of declarations in this corpus;
- the likelihood of the URL's top-level domain (TLD), if it is a country code;
- a hierarchical prior from the host's other documents, smoothed in turn towards the other hosts in its domain, the
  other domains in its TLD, and the whole corpus.

The text likelihood dominates for long texts. The other terms decide short and ambiguous ones.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_position,
    coalesce,
    col,
    create_map,
    element_at,
    exp,
    greatest,
    lit,
    log,
    lower,
    make_valid_utf8,
    struct,
    substring_index,
    transform,
    when,
    zip_with,
)

from driftline.llm import blocks
from driftline.llm.frames import unpack, with_arrow_columns
from driftline.llm.markup import extract_domain, extract_host, extract_tld
from driftline.llm.sampling import labelled_sample
from driftline.plans.sizing import broadcast_if_small, repartition_if_small
from driftline.storage import materialize, generate_unique_token

UNDETERMINED = "und"

# Country-code TLDs, keyed by the majority language of their pages.
COUNTRY_SUFFIXES = {
    "ar": "ae eg sa",
    "de": "at ch de li",
    "en": "au ie nz uk us",
    "es": "ar cl es mx pe uy ve",
    "fr": "fr mc sn",
    "it": "it",
    "ja": "jp",
    "ko": "kr",
    "nl": "nl",
    "pl": "pl",
    "pt": "br pt",
    "ru": "ru",
    "sv": "se",
    "tr": "tr",
    "zh": "cn tw",
}

_BUCKET_BITS = 17
# Fraction of each language's trigrams assumed to be uniform noise, such as those from names and code.
_NOISE_RATE = 0.1
_BLOCK_BYTES = 1 << 19
_LETTERS = np.array(
    [code if code >= 0x80 or chr(code).isalpha() else 0 for code in range(256)],
    np.uint32,
)


@dataclass(frozen=True)
class FusionConfig:
    """Weights for the metadata signals.

    Each level of the prior weights its parent as ``smoothing`` documents. A country-code TLD is ``suffix_odds`` times
    more likely for its language than for another. Estimated declaration accuracy is capped at ``max_trust``.
    """

    smoothing: float = 4.0
    suffix_odds: float = 8.0
    max_trust: float = 0.98


@dataclass(frozen=True)
class LanguageIdentifier:
    """Trigram classifier. ``log_odds`` has one row per language, scoring each hashed trigram against uniform noise."""

    languages: tuple[str, ...]
    log_odds: np.ndarray

    @classmethod
    def fit(
        cls,
        examples: DataFrame,
        rows_per_language: int = 1000,
        bytes_per_language: int = 2 << 20,
        text_col: str = "text",
        label_col: str = "lang",
    ) -> LanguageIdentifier:
        """Fit trigram frequencies on whole texts sampled within the row and byte limits. Skip null texts and labels."""
        labelled = examples.select(
            make_valid_utf8(text_col).alias("text"), col(label_col).alias("label")
        )
        sample = labelled_sample(
            labelled.filter(col("label") != UNDETERMINED),
            rows_per_language,
            bytes_per_language,
        )
        languages = tuple(sorted(sample["label"].unique().to_pylist()))
        log_odds = np.zeros((len(languages), 1 << _BUCKET_BITS), np.float32)
        for row, language in zip(log_odds, languages):
            buckets, _ = _hash_trigrams(
                sample.filter(pc.field("label") == language)["text"].combine_chunks()
            )
            frequencies = np.bincount(buckets, minlength=len(row)) / max(
                len(buckets), 1
            )
            row[:] = np.log((1 - _NOISE_RATE) * frequencies * len(row) + _NOISE_RATE)
        return cls(languages, log_odds)

    def identify(
        self,
        docs: DataFrame,
        fusion: FusionConfig = FusionConfig(),
        text_col: str = "text",
        address_col: str | None = None,
        declared_col: str | None = None,
    ) -> DataFrame:
        """Add the predicted ``language``, its posterior ``confidence`` and the text-only prediction ``text_language``.

        Existing columns with these names are overwritten. Each row is returned once, and duplicate rows each count
        towards their host's prior. Texts are read in full twice: once for the priors and once for the result. Text that
        is null, has no letters or resembles no known language is :data:`UNDETERMINED`. A null URL falls back to the
        corpus prior, null or unknown declarations are ignored, and ties are broken alphabetically. Empty input produces
        an empty result.
        """
        labels = [*self.languages, UNDETERMINED]
        (
            scores_col,
            doc_host_col,
            host_col,
            host_votes_col,
            posterior_col,
            result_col,
        ) = (f"work_{generate_unique_token()}" for _ in range(6))
        null_string = lit(None).cast("string")
        url, declared = (
            col(name) if name else null_string for name in (address_col, declared_col)
        )
        declared = substring_index(lower(declared), "-", 1)
        output_ddl = f"{scores_col} struct<logs: array<double>, vote: array<double>>"
        scorer = partial(_score_texts, log_odds=self.log_odds)
        scored = with_arrow_columns(
            repartition_if_small(docs),
            [make_valid_utf8(text_col)],
            output_ddl,
            scorer,
            _BLOCK_BYTES,
        )
        scored = scored.withColumn(doc_host_col, extract_host(url))
        log_likelihoods = col(scores_col)["logs"]
        vote = col(scores_col)["vote"]

        votes = scored.select(
            col(doc_host_col).alias("host"),
            declared.alias("declared"),
            vote.alias("votes"),
        )
        votes = materialize(_sum_votes(votes, len(labels), "host", "declared"))
        corpus_prior, declared_odds = self._corpus_statistics(votes, fusion)
        hosts = materialize(
            _smoothed_host_votes(votes, corpus_prior, fusion.smoothing)
        ).toDF(host_col, host_votes_col)
        scored = scored.join(
            broadcast_if_small(hosts), col(doc_host_col) == col(host_col), "left"
        )

        suffix_language = _language_of_suffix(extract_tld(col(doc_host_col)))
        log_posteriors = [
            log_likelihoods[i]
            + when(declared == label, math.log(declared_odds)).otherwise(0)
            + when(suffix_language == label, math.log(fusion.suffix_odds)).otherwise(0)
            + log(
                greatest(
                    coalesce(col(host_votes_col)[i] - vote[i], lit(corpus_prior[i])),
                    lit(1e-12),
                )
            )
            for i, label in enumerate(labels)
        ]
        max_score = array_max(posterior_col)
        has_letters = array_max(vote) > 0

        def predict_label(scores: Column) -> Column:
            position = array_position(scores, array_max(scores)).cast("int")
            return when(has_letters, element_at(lit(labels), position)).otherwise(
                UNDETERMINED
            )

        confidence = 1 / sum(
            exp(col(posterior_col)[i] - max_score) for i in range(len(labels))
        )
        result = struct(
            predict_label(col(posterior_col)).alias("language"),
            when(has_letters, confidence).otherwise(0.0).alias("confidence"),
            predict_label(log_likelihoods).alias("text_language"),
        )
        predictions = scored.withColumn(
            posterior_col, array(*log_posteriors)
        ).withColumn(result_col, result)
        return unpack(predictions, result_col).drop(
            scores_col, doc_host_col, host_col, host_votes_col, posterior_col
        )

    def _corpus_statistics(
        self, votes: DataFrame, fusion: FusionConfig
    ) -> tuple[list[float], float]:
        """Return the corpus language prior and the likelihood ratio of a declared language against any other."""
        n_labels = len(self.languages) + 1
        valid_declared = when(col("declared").isin(*self.languages), col("declared"))
        votes_by_declared = dict(
            _sum_votes(
                votes.withColumn("declared", valid_declared), n_labels, "declared"
            ).collect()
        )
        totals = np.sum([np.ones(n_labels), *votes_by_declared.values()], axis=0)
        votes_by_declared.pop(None, None)
        n_correct = sum(
            counts[self.languages.index(declared)]
            for declared, counts in votes_by_declared.items()
        )
        # Smooth the estimate with a prior of 9 correct declarations out of 10.
        accuracy = min(
            (n_correct + 9) / (sum(map(sum, votes_by_declared.values())) + 10),
            fusion.max_trust,
        )
        return (totals / totals.sum()).tolist(), accuracy / (1 - accuracy) * max(
            len(self.languages) - 1, 1
        )


def _sum_votes(votes: DataFrame, n_labels: int, *group_cols: str) -> DataFrame:
    sums = (F.sum(col("votes")[i]) for i in range(n_labels))
    return votes.groupBy(*group_cols).agg(array(*sums).alias("votes"))


def _smoothed_host_votes(
    votes: DataFrame, corpus_prior: list[float], smoothing: float
) -> DataFrame:
    """Return each host's votes plus ``smoothing`` pseudo-counts distributed according to its hierarchical prior.

    Each level excludes the child being predicted (leave-one-out), so no document counts twice or towards its own prior.
    """
    hosts = _sum_votes(votes.filter(col("host").isNotNull()), len(corpus_prior), "host")
    hosts = hosts.withColumns(
        {"domain": extract_domain(col("host")), "suffix": extract_tld(col("host"))}
    )
    domains = _sum_votes(hosts, len(corpus_prior), "domain", "suffix")
    suffixes = _sum_votes(domains, len(corpus_prior), "suffix").withColumn(
        "prior", lit(corpus_prior)
    )

    def with_prior(children: DataFrame, parents: DataFrame, join_key: str) -> DataFrame:
        joined = children.join(
            parents.select(join_key, col("votes").alias("around"), "prior"), join_key
        )
        sibling_votes = zip_with(
            "around", "votes", lambda parent, child: greatest(parent - child, lit(0.0))
        )
        weights = zip_with(
            sibling_votes, "prior", lambda count, prior: count + smoothing * prior
        )
        total = aggregate("prior", lit(0.0), lambda acc, weight: acc + weight)
        weighted = joined.withColumn("prior", weights).withColumn("total", total)
        return weighted.select(
            *children.columns,
            transform("prior", lambda x: x / col("total")).alias("prior"),
        )

    hosts = with_prior(hosts, with_prior(domains, suffixes, "suffix"), "domain")
    return hosts.select(
        "host",
        zip_with("votes", "prior", lambda count, prior: count + smoothing * prior),
    )


def _language_of_suffix(suffix: Column) -> Column:
    pairs = (
        (tld, language)
        for language, suffixes in COUNTRY_SUFFIXES.items()
        for tld in suffixes.split()
    )
    return create_map(*map(lit, chain.from_iterable(pairs)))[suffix]


def _hash_trigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash bucket of the trigram centred on each letter byte, and each text's offsets into that array."""
    data, offsets = blocks.utf8_bytes(pc.utf8_lower(texts))
    letters = _LETTERS.take(np.insert(data, offsets, 0))
    positions = np.flatnonzero(letters[1:-1] > 0)
    codes = (letters[:-2] << 16 | letters[1:-1] << 8 | letters[2:])[positions]
    buckets = codes * np.uint32(blocks.GOLDEN >> np.uint64(32)) >> np.uint32(
        32 - _BUCKET_BITS
    )
    return buckets.astype(np.intp), np.searchsorted(
        positions, offsets + np.arange(len(offsets))
    )


def _score_texts(texts: pa.Array, log_odds: np.ndarray) -> list[pa.Array]:
    """Return each text's log likelihoods for every language and for noise (``logs``), and their softmax (``vote``)."""
    buckets, trigram_offsets = _hash_trigrams(texts)
    # Each byte appears in three trigrams, so divide by 3 to count it once.
    by_language = [
        blocks.sum_runs(row.take(buckets), trigram_offsets) / 3 for row in log_odds
    ]
    log_likelihoods = np.column_stack([*by_language, np.zeros(len(texts))])
    odds = np.exp(log_likelihoods - log_likelihoods.max(axis=1, keepdims=True))
    vote = (
        odds / odds.sum(axis=1, keepdims=True) * (np.diff(trigram_offsets) > 0)[:, None]
    )
    list_offsets = np.arange(len(texts) + 1) * log_likelihoods.shape[1]
    list_arrays = [
        pa.ListArray.from_arrays(list_offsets, values.ravel())
        for values in (log_likelihoods, vote)
    ]
    return [pa.StructArray.from_arrays(list_arrays, ["logs", "vote"])]
