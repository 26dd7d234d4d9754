"""Tests for quality rules and their metrics, checked against brute-force n-gram counts."""

from __future__ import annotations

import random
import re
from bisect import bisect_left
from collections import Counter

from driftline.llm import queries
from driftline.llm.quality import apply_quality_rules
from tests.llm import corpus
from tests.support.compare import assert_same_rows

METRIC_COLUMNS = "n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed covered_fraction longest_repeat".split()


def brute_force(text: str | None) -> tuple:
    words = corpus.split_words(text)

    def find_repeated_positions(width: int) -> set[int]:
        windows = [
            hash(tuple(words[start : start + width]))
            for start in range(len(words) - width + 1)
        ]
        counts = Counter(windows)
        return {
            start + offset
            for start, window in enumerate(windows)
            if counts[window] > 1
            for offset in range(width)
        }

    upper_bound = next(
        2**power for power in range(32) if not find_repeated_positions(2**power)
    )
    lines = [line for line in (text or "").split("\n") if corpus.split_words(line)]
    word_chars = sum(map(len, words))
    n_repeat_words = len(find_repeated_positions(8))
    return (
        *(
            len(words),
            word_chars,
            len(re.findall(r"[#*$%&|<>]", text or "")),
            len(lines) - len(set(lines)),
            n_repeat_words,
        ),
        len(words) < 20 or 100 * n_repeat_words > 30 * len(words),
        sum(len(words[position]) for position in find_repeated_positions(4))
        / max(word_chars, 1),
        bisect_left(
            range(1, upper_bound),
            True,
            key=lambda width: not find_repeated_positions(width),
        ),
    )


def distinct(n_words: int, prefix: str = "w") -> str:
    return " ".join(f"{prefix}{i:04d}" for i in range(n_words))


def test_metrics_match_brute_force(spark):
    rng = random.Random(1)
    random_texts = (
        "".join(rng.choices(["a ", "b ", "#\n", "\n", " \r\n"], k=rng.randint(0, 200)))
        for _ in range(200)
    )
    texts = [
        *corpus.EDGE_CASE_TEXTS,
        *random_texts,
        "x " * 8,
        "x " * 9,
        distinct(30),
        distinct(30),
        corpus.generate_text(rng, 100_000),
    ]
    rows = [*enumerate(texts), (None, "a a"), (1, "")]
    result = apply_quality_rules(
        corpus.with_conflicting_columns(
            corpus.create_documents_df(spark, rows), "kept", "n_words"
        )
    )
    assert_same_rows(
        result.select("doc_id", *METRIC_COLUMNS),
        ((doc_id, *brute_force(text)) for doc_id, text in rows),
    )
    corpus.assert_conflicting_columns_preserved(result)


def test_each_rule_rejects_only_beyond_its_threshold(spark):
    def make_text_with_repeat(n_repeated: int, n_unique: int) -> str:
        return f"{distinct(n_repeated, 'r')} {distinct(n_unique)} {distinct(n_repeated, 'r')}"

    failed_rule_by_text = {
        distinct(19): "too_short",
        distinct(20): None,
        make_text_with_repeat(15, 70): None,
        make_text_with_repeat(15, 69): "repeated_windows",
        make_text_with_repeat(7, 26): None,
        make_text_with_repeat(7, 25): "covered_by_repeats",
        make_text_with_repeat(250, 5000): None,
        make_text_with_repeat(251, 5000): "long_repeat",
    }
    result = apply_quality_rules(
        corpus.create_documents_df(spark, list(enumerate(failed_rule_by_text)))
    )
    assert_same_rows(
        result.select("text", "failed_rule", "kept"),
        ((*case, not case[1]) for case in failed_rule_by_text.items()),
    )
    assert result.filter("doc_id = 4").first().repeat_spans == [(0, 7), (33, 40)]


def test_empty_input_returns_no_rows(spark):
    assert apply_quality_rules(corpus.create_documents_df(spark, [])).collect() == []


def test_query_matches_brute_force_and_keeps_high_quality_documents(
    spark, recorded_dir
):
    result = queries.quality_verdicts(spark, recorded_dir)
    expected = (
        (doc_id, *brute_force(text)) for doc_id, text in corpus.read_texts(recorded_dir)
    )
    assert_same_rows(result.select("doc_id", *METRIC_COLUMNS), expected)
    high_quality_ids = {
        row["doc_id"] for row in corpus.table(recorded_dir, "labels") if row["quality"]
    }
    kept_flags = [
        row.kept
        for row in result.filter("NOT base_failed").collect()
        if row.doc_id in high_quality_ids
    ]
    assert sum(kept_flags) >= 0.99 * len(kept_flags)
