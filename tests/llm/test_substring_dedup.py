"""Tests for substring deduplication, checked against brute-force sliding-window counts."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter
from itertools import pairwise
from os.path import commonprefix

import pytest

from driftline.llm import queries
from driftline.llm.substring_dedup import remove_repeated_substrings
from tests.llm import corpus
from tests.support.compare import assert_same_rows


def brute_force(rows: list[tuple], width: int):
    """Yield each row's ID, removed spans and remaining bytes after removing repeated ``width``-byte windows."""
    texts = [(text or "").encode() for _, text in rows]
    counts = Counter(
        hash(text[start : start + width])
        for text in texts
        for start in range(len(text) - width + 1)
    )
    for (doc_id, _), text in zip(rows, texts):
        removal_mask = bytearray(len(text))
        for start in range(len(text) - width + 1):
            if counts[hash(text[start : start + width])] > 1:
                removal_mask[start : start + width] = b"x" * width
        spans = [
            {"start": match.start(), "end": match.end()}
            for match in re.finditer(b"x+", removal_mask)
        ]
        yield doc_id, spans, bytes(
            byte for byte, is_removed in zip(text, removal_mask) if not is_removed
        )


def brute_force_with_words(rows: list[tuple], width: int, min_words: int):
    """Yield each row's ID and the spans covered by repeats of at least ``width`` bytes or ``min_words`` words.

    Spans are built from the longest repeat at each offset, capped at ``width`` bytes.
    """
    texts = [(text or "").encode() for _, text in rows]
    windows = sorted(
        (text[start : start + width], row_idx, start)
        for row_idx, text in enumerate(texts)
        for start in range(len(text))
    )
    removal_masks = [bytearray(len(text)) for text in texts]
    for left, right in pairwise(windows):
        prefix = left[0] if left[0] == right[0] else commonprefix([left[0], right[0]])
        if len(prefix) == width or len(prefix.split()) >= min_words:
            for _, row_idx, start in (left, right):
                removal_masks[row_idx][start : start + len(prefix)] = b"x" * len(prefix)
    for (doc_id, _), mask in zip(rows, removal_masks):
        yield doc_id, [
            {"start": match.start(), "end": match.end()}
            for match in re.finditer(b"x+", mask)
        ]


def make_edge_case_rows(width: int) -> list[tuple]:
    rng = random.Random(width)
    passage = corpus.generate_text(rng, width // 2 + 3, "cc")
    duplicate_text = corpus.generate_text(rng, width)
    at_threshold = "".join(rng.choices("0123456789", k=width))
    below_threshold = "".join(rng.choices("qxyz", k=width - 1))
    texts = [
        *corpus.EDGE_CASE_TEXTS,
        *(
            f"{corpus.generate_text(rng, 30)} {passage} {corpus.generate_text(rng, 30)}"
            for _ in range(60)
        ),
        *(
            f"A{at_threshold}B",
            f"C{at_threshold}D",
            f"E{below_threshold}F",
            f"G{below_threshold}H",
        ),
        *(
            duplicate_text[: len(duplicate_text) // 2],
            duplicate_text[len(duplicate_text) // 2 :],
            duplicate_text,
        ),
        *(
            "z" * width,
            "y" * (width + 1),
            "abc" * 30_000,
            f"é{passage}é",
            f"É{passage}è",
        ),
        corpus.generate_text(rng, 15_000),
    ]
    id_edge_cases = [
        *[(-1, corpus.generate_text(rng, 200))] * 2,
        (None, passage),
        (None, corpus.generate_text(rng, 200)),
        (8, duplicate_text),
    ]
    return [*enumerate(texts), *id_edge_cases]


@pytest.mark.parametrize(
    ("width", "shard_bytes"), [(400, 1 << 19), (400, 3000), (40, 500), (2, 200)]
)
def test_removes_exactly_the_repeated_bytes_regardless_of_shard_size(
    spark, width, shard_bytes
):
    rows = make_edge_case_rows(width)
    result = remove_repeated_substrings(
        corpus.with_conflicting_columns(
            corpus.create_documents_df(spark, rows), "kept_text"
        ),
        width,
        shard_bytes,
    )
    expected = [
        (*row, row[2].decode(errors="ignore")) for row in brute_force(rows, width)
    ]
    assert_same_rows(
        result.select("doc_id", "removed_spans", "kept_bytes", "kept_text"), expected
    )
    corpus.assert_conflicting_columns_preserved(result)


@pytest.mark.parametrize(
    ("width", "n_words", "shard_bytes"),
    [(400, 51, 1 << 19), (400, 51, 300), (40, 6, 60), (5, 2, 200)],
)
def test_removes_only_repeats_meeting_byte_or_word_threshold(
    spark, width, n_words, shard_bytes
):
    rng = random.Random(width)
    words = corpus.generate_text(rng, 60 * n_words).split()
    source = "".join(word + rng.choice([" ", " ", "\n", "\t "]) for word in words)
    excerpts = (
        source[start:][: rng.randint(width // 2, 2 * width)]
        for start in rng.sample(range(len(source)), 80)
    )
    rows = [
        *make_edge_case_rows(width),
        *enumerate([corpus.generate_text(rng, 5000, "aa") + source, *excerpts], 1000),
    ]
    result = remove_repeated_substrings(
        corpus.create_documents_df(spark, rows), width, shard_bytes, min_words=n_words
    )
    assert_same_rows(
        result.select("doc_id", "removed_spans"),
        brute_force_with_words(rows, width, n_words),
    )


@pytest.mark.parametrize(
    ("width", "n_words", "shard_bytes"),
    [(400, 51, 1 << 19), (400, 51, 300), (40, 6, 200)],
)
def test_repeats_meeting_only_word_threshold_are_reported_not_removed(
    spark, width, n_words, shard_bytes
):
    rng = random.Random(shard_bytes)
    source = corpus.generate_text(rng, 200 * n_words)
    excerpts = (
        source[start:][: rng.randint(width // 2, 2 * width)]
        for start in rng.sample(range(len(source)), 120)
    )
    rows = [*make_edge_case_rows(width), *enumerate([source, *excerpts], 1000)]
    result = remove_repeated_substrings(
        corpus.create_documents_df(spark, rows),
        width,
        shard_bytes,
        report_words=n_words,
    )
    reference_pairs = zip(
        brute_force(rows, width), brute_force_with_words(rows, width, n_words)
    )
    expected = [(*row, repeated) for row, (_, repeated) in reference_pairs]
    assert any(removed != repeated for _, removed, _, repeated in expected)
    assert_same_rows(
        result.select("doc_id", "removed_spans", "kept_bytes", "repeated_spans"),
        expected,
    )


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_substrings(corpus.create_documents_df(spark, [])).isEmpty()


def test_query_matches_brute_force(spark, recorded_dir):
    rows = corpus.read_texts(recorded_dir)
    expected = (
        (
            doc_id,
            len(text.encode()),
            len(text.encode()) - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for (_, text), (doc_id, spans, kept_bytes) in zip(rows, brute_force(rows, 400))
    )
    repeated_byte_counts = (
        sum(span["end"] - span["start"] for span in spans)
        for _, spans in brute_force_with_words(rows, 400, 51)
    )
    expected = (
        (*row, n_repeated) for row, n_repeated in zip(expected, repeated_byte_counts)
    )
    assert_same_rows(queries.repeated_substrings(spark, recorded_dir), expected)


def test_query_reports_but_keeps_repeat_over_fifty_words_below_byte_threshold(
    spark, tmp_path
):
    over_fifty, fifty = (
        " ".join(f"{letter}{i}" for i in range(n))
        for letter, n in (("a", 51), ("b", 50))
    )
    texts = [f"({over_fifty})", f"[{over_fifty}]", f"({fifty})", f"[{fifty}]", None]
    corpus.create_documents_df(spark, list(enumerate(texts))).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    result = queries.repeated_substrings(spark, tmp_path).select(
        "doc_id", "n_removed", "n_repeated"
    )
    assert_same_rows(
        result,
        [
            (0, 0, len(over_fifty)),
            (1, 0, len(over_fifty)),
            (2, 0, 0),
            (3, 0, 0),
            (4, 0, 0),
        ],
    )
