"""Text quality metrics and filtering rules based on length and repetition."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from driftline.llm import blocks
from driftline.llm.frames import WORD, with_arrow_columns
from driftline.llm.suffix_arrays import lcp_array, suffix_array
from driftline.plans.sizing import repartition_if_small

SYMBOL = r"[#*$%&|<>]"

_BLOCK_BYTES = 1 << 19
_METRICS_SCHEMA = """
    n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,
    repeat_spans array<struct<start: long, end: long>>, covered_fraction double, longest_repeat long
"""


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds. All are inclusive, so a text exactly at a threshold passes.

    The base rules require at least ``min_words`` words, with at most ``max_window_percent`` percent of them in repeated
    n-grams of length ``window_words``. The repetition rules apply to maximal repeats of at least ``min_repeat_words``
    words: these may cover at most ``max_covered_fraction`` of the characters in words, and none may be longer than
    ``max_repeat_words``.
    """

    min_words: int = 20
    window_words: int = 8
    max_window_percent: int = 30
    min_repeat_words: int = 4
    max_covered_fraction: float = 0.35
    max_repeat_words: int = 250


def apply_quality_rules(
    docs: DataFrame, rules: QualityRules = QualityRules(), text_col: str = "text"
) -> DataFrame:
    """Compute quality metrics for each full text and evaluate the rules, without a shuffle.

    Words are case-sensitive and split on ASCII whitespace. Adds these columns, replacing any with the same names:

    - ``n_words``, ``word_chars`` (code points in words), ``n_symbols`` (matches of :data:`SYMBOL`), ``n_dup_lines``
      (non-blank lines that duplicate an earlier line) and ``n_repeat_words`` (words in repeated n-grams);
    - ``repeat_spans`` (the union of all occurrences of maximal repeats, as half-open word offsets), their
      ``covered_fraction``, and ``longest_repeat`` (in words);
    - ``base_failed``, ``failed_rule`` (the first failing rule, or null) and ``kept``.

    Rows are processed independently, so duplicates get the same result. Null or empty text scores 0 on every metric and
    fails as too short. Empty input produces an empty result.
    """
    metrics_df = with_arrow_columns(
        repartition_if_small(docs),
        [text_col],
        _METRICS_SCHEMA,
        lambda texts: _compute_metrics(texts, rules),
        _BLOCK_BYTES,
    )
    too_short = col("n_words") < rules.min_words
    too_repetitive = 100 * col("n_repeat_words") > rules.max_window_percent * col(
        "n_words"
    )
    failed_rule = (
        when(too_short, "too_short")
        .when(too_repetitive, "repeated_windows")
        .when(
            col("covered_fraction") > rules.max_covered_fraction, "covered_by_repeats"
        )
        .when(col("longest_repeat") > rules.max_repeat_words, "long_repeat")
    )
    return metrics_df.withColumns(
        {
            "base_failed": too_short | too_repetitive,
            "failed_rule": failed_rule,
            "kept": failed_rule.isNull(),
        }
    )


def maximal_repeats(words: blocks.EncodedWords) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and length of each word sequence that repeats within its text and is not inside a longer repeat.

    Suffixes that start with the same repeat form an interval of the suffix array. The depth of a suffix's innermost
    interval is the larger of its longest common prefix (LCP) lengths with its two neighbours. That repeat is
    right-maximal. It is also left-maximal unless the suffix starting one word earlier has a greater depth.
    """
    text_indices = words.owners
    stride = len(words.vocabulary) + 1
    # Give each text a disjoint token ID range and a terminator, so one suffix array can cover a block of texts.
    positions = np.arange(len(text_indices)) + text_indices
    token_ids = blocks.run_ids(words.counts + 1) * stride
    token_ids[positions] += words.codes + 1

    suffixes = suffix_array(token_ids)
    lcp = np.append(lcp_array(token_ids, suffixes), 0)
    depths = np.empty(len(token_ids), np.int64)
    depths[suffixes] = np.maximum(lcp[:-1], lcp[1:])
    depths = depths[positions]
    starts = np.flatnonzero((depths > 0) & (depths >= np.append(0, depths[:-1])))
    return starts, depths[starts]


def _compute_metrics(texts: pa.Array, rules: QualityRules) -> tuple:
    words = blocks.split_words(texts)
    char_offsets = blocks.run_offsets(
        pc.utf8_length(words.vocabulary).to_numpy()[words.codes]
    )
    word_chars = np.diff(char_offsets[words.bounds])
    symbol_counts = pc.count_substring_regex(words.vocabulary, SYMBOL).to_numpy()[
        words.codes
    ]

    starts, lengths = maximal_repeats(words)
    repeat_rows = words.owners[starts]
    longest_repeat = np.zeros(len(texts), np.int64)
    np.maximum.at(longest_repeat, repeat_rows, lengths)

    def merge_repeat_spans(min_words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        mask = lengths >= min_words
        # Leave a gap after each text so spans from adjacent texts are not merged.
        padded_starts = (starts + repeat_rows)[mask]
        low, high = blocks.merge_spans(padded_starts, padded_starts + lengths[mask])
        span_rows = (
            np.searchsorted(words.bounds + np.arange(len(texts) + 1), low, "right") - 1
        )
        return span_rows, low - span_rows, high - span_rows

    span_rows, low, high = merge_repeat_spans(rules.window_words)
    n_repeat_words = np.bincount(span_rows, high - low, len(texts)).astype(np.int64)
    span_rows, low, high = merge_repeat_spans(rules.min_repeat_words)
    covered_fraction = np.bincount(
        span_rows, char_offsets[high] - char_offsets[low], len(texts)
    ) / np.maximum(word_chars, 1)
    spans = pa.StructArray.from_arrays(
        [low - words.bounds[span_rows], high - words.bounds[span_rows]],
        ["start", "end"],
    )
    spans = pa.ListArray.from_arrays(
        np.searchsorted(span_rows, np.arange(len(texts) + 1)), spans
    )
    n_symbols = blocks.sum_runs(symbol_counts, words.bounds)
    return (
        words.counts,
        word_chars,
        n_symbols,
        _count_duplicate_lines(texts),
        n_repeat_words,
        spans,
        covered_fraction,
        longest_repeat,
    )


def _count_duplicate_lines(texts: pa.Array) -> np.ndarray:
    lines = pc.split_pattern(texts.fill_null(""), "\n")
    encoded = lines.flatten().dictionary_encode()
    codes = encoded.indices.to_numpy()
    n_codes = len(encoded.dictionary)
    has_word = pc.match_substring_regex(encoded.dictionary, WORD).to_numpy(
        zero_copy_only=False
    )
    line_keys = np.sort(
        (blocks.run_ids(blocks.value_lengths(lines)) * n_codes + codes)[has_word[codes]]
    )
    return np.bincount(
        line_keys[~blocks.run_starts(line_keys)] // n_codes, minlength=len(texts)
    )
