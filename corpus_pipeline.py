"""Corpus pipeline from raw documents to token ids: language filtering, deduplication, source mixing and tokenization.

Each stage takes a Spark session, the previous stage's output and the data set directory. Every stage except the last
preserves its input columns, including extra columns with any name. All stages process the full text of each document
and return an empty DataFrame for empty input.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, length, sha2, size, struct, when

from driftline.llm import bpe
from driftline.llm.jaccard_join import drop_near_duplicates
from driftline.llm.language_id import LanguageIdentifier
from driftline.llm.queries import has_known_language, training_mix, word_tokenizer_file
from driftline.llm.substring_dedup import remove_repeated_substrings
from driftline.plans.names import quoted
from driftline.queries.dataset import DataSet
from driftline.queries.workspace import Workspace


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain no letters or whose language is not among the ``lang`` labels.

    Detection uses only the text and the source (a proxy for the host), so a null or incorrect ``lang`` never causes a
    document to be dropped. If there are no labels at all, every row is kept.
    """
    model = LanguageIdentifier.fit(docs)
    if not model.languages:
        return docs
    return _unwrap_struct(
        model.identify(_wrap_in_struct(docs), address_col="source").filter(
            has_known_language()
        ),
        docs,
    )


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the lowest id per group. Texts without words are never duplicates."""
    return drop_near_duplicates(docs, threshold=0.75, n_words=5)


def remove_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove repeated substrings of at least 400 bytes or more than 50 words, and drop documents left blank.

    Documents without such a substring, including those with null text, are unchanged.
    """
    deduped_df = remove_repeated_substrings(
        _wrap_in_struct(docs), min_bytes=400, min_words=51
    )
    is_modified = size("removed_spans") > 0
    text = when(is_modified, col("kept_text")).otherwise(col("text"))
    n_chars = when(is_modified, length("kept_text")).otherwise(col("row.n_chars"))
    return _unwrap_struct(
        deduped_df.filter(~is_modified | col("kept_text").rlike(r"\S")),
        docs,
        text=text,
        n_chars=n_chars,
    )


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each source, including the null source, to its target share of the training words.

    Rows are returned in mix order. A document appears once for each time it is sampled. Documents without words are
    excluded.
    """
    return _unwrap_struct(
        training_mix(_wrap_in_struct(docs)).documents.orderBy("word_offset"), docs
    )


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each row as ``token_ids`` (no tokens for null text) and add a SHA-256 hash of the decoded text."""
    return bpe.encode(docs, word_tokenizer_file(), round_trip=True).select(
        "doc_id",
        "lang",
        "source",
        "token_ids",
        size("token_ids").cast("long").alias("n_tokens"),
        sha2("decoded_text", 256).alias("decoded_sha256"),
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("jaccard_join", keep_one_of_near_copies),
    ("suffix_array_dedup", remove_repeats),
    ("source_mixing", mix_to_weights),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the data set's documents. Each stage's output is written to shared storage and read back."""
    workspace = Workspace(spark)
    docs = DataSet(spark, sf_dir).table("documents")
    for name, stage in STAGES:
        docs = workspace.write_and_read(name, stage(spark, docs, sf_dir))
    return docs


def _wrap_in_struct(docs: DataFrame) -> DataFrame:
    """Select the operator inputs and pack all columns but ``text`` into a ``row`` struct to avoid name collisions."""
    row = struct(*(quoted(name) for name in docs.columns if name != "text"))
    return docs.select("doc_id", "text", "source", row.alias("row"))


def _unwrap_struct(
    wrapped_df: DataFrame, docs: DataFrame, **overrides: Column
) -> DataFrame:
    columns = {"text": col("text")} | overrides
    return wrapped_df.select(
        *(columns.get(name, col("row")[name]).alias(name) for name in docs.columns)
    )
