"""Test BPE encoding by tree concatenation against encoding each text in a single pass."""

from __future__ import annotations

import hashlib
import random
from functools import cache

import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from driftline.llm import bpe, queries
from driftline.storage import materialize
from tests.llm import corpus
from tests.support.compare import assert_same_rows

TOKENIZER_FILES = ["word_bpe_49k.json", "byte_bpe_50k.json"]
TEXT_FRAGMENTS = [
    *"aaeths'1.!Σİ値🙂 \n ̣́̂각",
    "'re",
    "the",
    "<|endoftext|>",
    "<|",
    "ing ",
]
REPEATED_FRAGMENTS = st.builds(
    str.__mul__,
    st.sampled_from(TEXT_FRAGMENTS),
    st.sampled_from([1, 1, 1, 2, 3, 70, 333]),
)
TEXTS = st.lists(REPEATED_FRAGMENTS, max_size=25)


def get_tokenizer_path(name: str):
    return queries.word_tokenizer_file().with_name(name)


@cache
def tools(name: str) -> tuple[Tokenizer, bpe.Codec]:
    return Tokenizer.from_file(str(get_tokenizer_path(name))), bpe.Codec(
        get_tokenizer_path(name).read_text(encoding="utf-8")
    )


def round_trip(name: str, text: str | None) -> tuple[list[int], str]:
    tokenizer, _ = tools(name)
    ids = tokenizer.encode(text or "", add_special_tokens=False).ids
    return ids, tokenizer.decode(ids, skip_special_tokens=False)


@pytest.mark.parametrize("name", TOKENIZER_FILES)
@settings(deadline=None, max_examples=150)
@given(fragments=TEXTS, leaf_chars=st.sampled_from([5, 90, 200, 700]))
@example(fragments=["a", "̣" * 500, "̂", "b" * 500], leaf_chars=501)
def test_concatenated_chunks_match_full_text_encoding_for_any_split(
    name, fragments, leaf_chars
):
    text, (_, codec) = "".join(fragments), tools(name)
    leaves = list(bpe._bisect_text(text, leaf_chars))
    ids = [leaf_ids.values.to_numpy() for leaf_ids in codec.encode(pa.array(leaves))]
    assert codec.concatenate(leaves, ids).tolist() == round_trip(name, text)[0]


def test_word_cache_eviction_does_not_change_token_ids(monkeypatch):
    monkeypatch.setattr(bpe, "_REMEMBERED_BYTES", 500)
    rng, (_, codec) = random.Random(1), tools(TOKENIZER_FILES[0])
    for text in (corpus.generate_text(rng, 20) for _ in range(10)):
        assert codec.encode(pa.array([text])).to_pylist() == [
            round_trip(TOKENIZER_FILES[0], text)[0]
        ]


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_edge_cases_and_long_texts_match_reference_tokenizer(spark, name):
    rng = random.Random(2)
    long_text = corpus.generate_text(rng, 20_000)
    unspaced_text = corpus.generate_text(rng, 8000).replace(" ", "")
    rows = [
        *enumerate([*corpus.EDGE_CASE_TEXTS, unspaced_text, "a" * 9001]),
        (50, long_text),
        (50, long_text),
        (50, long_text[9:]),
        (None, long_text),
    ]
    docs = corpus.with_conflicting_columns(
        corpus.create_documents_df(spark, rows), "token_ids", "decoded_text"
    )
    expected = [(doc_id, *round_trip(name, text)) for doc_id, text in rows]
    encoded_df = materialize(
        bpe.encode(docs, get_tokenizer_path(name), leaf_chars=2000, round_trip=True)
    )
    for result in (encoded_df, bpe.decode(encoded_df, get_tokenizer_path(name))):
        assert_same_rows(result.select("doc_id", "token_ids", "decoded_text"), expected)
        corpus.assert_conflicting_columns_preserved(result)


def test_invalid_utf8_is_encoded_as_replacement_characters(spark):
    # The corrupted texts are synthetic. The second is long enough to be split into chunks.
    rows = [(0, b"cut \xc3 off \xff"), (1, b"many\xfe words " * 500)]
    docs = spark.createDataFrame(rows, "doc_id long, raw binary").selectExpr(
        "doc_id", "string(raw) AS text"
    )
    expected = [
        (doc_id, round_trip(TOKENIZER_FILES[0], raw.decode(errors="replace"))[0])
        for doc_id, raw in rows
    ]
    assert_same_rows(
        bpe.encode(
            docs, get_tokenizer_path(TOKENIZER_FILES[0]), leaf_chars=2000
        ).select("doc_id", "token_ids"),
        expected,
    )


def test_decode_skips_null_and_unknown_ids(spark):
    df = spark.createDataFrame(
        [(None,), ([],), ([None, 10**6, -1, 320],)], "token_ids array<int>"
    )
    assert_same_rows(
        bpe.decode(df, get_tokenizer_path(TOKENIZER_FILES[0])).select("decoded_text"),
        [("",), ("",), ("a</w>",)],
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        bpe.encode(
            corpus.create_documents_df(spark, []),
            get_tokenizer_path(TOKENIZER_FILES[0]),
        ).collect()
        == []
    )


def test_query_digests_match_reference_tokenizer(spark, recorded_dir):
    def compute_digests(text: str) -> tuple:
        ids, decoded = round_trip(TOKENIZER_FILES[0], text)
        return len(ids), *(
            hashlib.sha256(value.encode()).hexdigest()
            for value in (" ".join(map(str, ids)), decoded)
        )

    expected = (
        (doc_id, *compute_digests(text))
        for doc_id, text in corpus.read_texts(recorded_dir)
    )
    assert_same_rows(queries.token_digests(spark, recorded_dir), expected)
