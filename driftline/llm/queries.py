"""Predefined queries that run the corpus operators on a dataset's tables with production settings."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    array_join,
    coalesce,
    col,
    lit,
    octet_length,
    sha2,
    size,
)

from driftline.errors import SettingsError
from driftline.llm import bpe
from driftline.llm.frames import in_fold_zero
from driftline.llm.jaccard_join import similarity_classes
from driftline.llm.language_id import UNDETERMINED, LanguageIdentifier
from driftline.llm.language_model import LanguageModel
from driftline.llm.licenses import scan_licenses
from driftline.llm.markup import declared_language, extract_visible_text
from driftline.llm.mixing import Mix, mix_sources
from driftline.llm.quality import apply_quality_rules
from driftline.llm.substring_dedup import remove_repeated_substrings
from driftline.llm.toxicity import ToxicityModel
from driftline.llm.vector_search import PivotIndex, quantize
from driftline.queries.dataset import DataSet


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 5 neighbours of every 50th embedding by inner product, quantized down to multiples of 1/256."""
    embeddings = DataSet(spark, data_dir).table("embeddings")
    vectors = embeddings.select(
        "vec_id", quantize(col("embedding"), 256).alias("vector")
    )
    return PivotIndex.build(vectors).search(
        vectors.filter(col("vec_id") % 50 == 0), k=5
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses detected in each document and the IDs of the matching sentences."""
    scanned = scan_licenses(_documents(spark, data_dir))
    list_cols = (
        array_join(name, " ").alias(name) for name in ("licenses", "sentence_ids")
    )
    return scanned.select("doc_id", "license", "license_category", *list_cols)


def detected_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the language of each document and web page with a trigram model trained on labelled documents.

    Pages have a URL and HTML markup. Documents have neither, so their source is used as the host.
    """
    docs = _documents(spark, data_dir)
    pages = (
        DataSet(spark, data_dir)
        .table("pages")
        .select(
            "page_id",
            col("url").alias("address"),
            extract_visible_text(col("html")).alias("text"),
            declared_language(col("html")).alias("declared"),
        )
    )
    texts = docs.select("doc_id", col("source").alias("address"), "text").unionByName(
        pages, allowMissingColumns=True
    )
    identified = LanguageIdentifier.fit(docs).identify(
        texts, address_col="address", declared_col="declared"
    )
    result_cols = (
        "language",
        "confidence",
        "text_language",
        has_known_language().alias("kept"),
    )
    return identified.select("doc_id", "page_id", "declared", *result_cols)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, holding out one document in five from training."""
    docs = _documents(spark, data_dir).select(
        "doc_id", "text", in_fold_zero("doc_id", 5).alias("held_out")
    )
    model = ToxicityModel.fit(
        docs.filter(~col("held_out")), DataSet(spark, data_dir).table("labels")
    )
    scored = model.score(docs, output_col="score")
    return scored.select(
        "doc_id",
        "held_out",
        "score",
        (col("score") >= 0.5).cast("int").alias("predicted"),
    )


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated 400-byte substrings and return per-document removal counts and a digest of the remaining text.

    ``n_repeated`` counts the removed bytes plus the bytes in shorter repeats of over 50 words, which are not removed.
    """
    n_bytes = coalesce(octet_length("text"), lit(0)).cast("long")
    n_repeated = aggregate(
        "repeated_spans",
        lit(0).cast("long"),
        lambda n, span: n + span["end"] - span["start"],
    )
    return remove_repeated_substrings(
        _documents(spark, data_dir), min_bytes=400, report_words=51
    ).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - octet_length("kept_bytes")).alias("n_removed"),
        size("removed_spans").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
        n_repeated.alias("n_repeated"),
    )


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, returning its token count and digests of the token IDs and decoded text."""
    return bpe.encode(
        _documents(spark, data_dir), word_tokenizer_file(), round_trip=True
    ).select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("token_ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded_text", 256).alias("decoded_sha256"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether it passes the length and repetition rules."""
    return apply_quality_rules(
        _documents(spark, data_dir).select("doc_id", "text")
    ).drop("text", "repeat_spans")


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents into connected components, linking pairs with Jaccard similarity >= 0.75 on 5-word shingles."""
    components = similarity_classes(
        _documents(spark, data_dir), threshold=0.75, n_words=5
    )
    return components.select("doc_id", "n_shingles", "component_id")


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a recurrent language model, holding out one document in ten from training."""
    docs = _documents(spark, data_dir).select(
        "doc_id", "text", in_fold_zero("doc_id", 10).alias("held_out")
    )
    model = LanguageModel.fit(docs.filter(~col("held_out")))
    train_tokens = lit(model.n_tokens).cast("long").alias("train_tokens")
    score_cols = ("base_score", "score", "perplexity")
    return model.score(docs).select(
        "doc_id", "held_out", "n_tokens", "n_known", train_tokens, *score_cols
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the training mix and return the number of words sampled from each document."""
    return training_mix(_documents(spark, data_dir)).accounts.select(
        "doc_id", "size", "source_size", "target", "taken"
    )


def training_mix(docs: DataFrame) -> Mix:
    """Mix sources with weights cycling through 5, 2 and 1, a budget of 1.5x the corpus, and at most two epochs each."""
    return mix_sources(docs, weights=(5, 2, 1), budget_share=1.5, max_epochs=2)


def has_known_language() -> Column:
    """Return a predicate for rows identified as one of the model's languages with a confidence of at least 0.5."""
    return (col("language") != UNDETERMINED) & (col("confidence") >= 0.5)


def word_tokenizer_file(tokenizer_dir: str | None = None) -> Path:
    """Return the path of the BPE vocabulary with end-of-word markers, in ``tokenizer_dir`` or ``$TOKENIZER_DIR``."""
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise SettingsError(
            "no_tokenizer_dir",
            "Set TOKENIZER_DIR to the folder that holds word_bpe_49k.json",
        )
    return Path(tokenizer_dir, "word_bpe_49k.json")


def _documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return DataSet(spark, data_dir).table("documents")
