"""Exact substring deduplication across a corpus, using one suffix array per shard.

A substring meets the length threshold if it has at least ``min_bytes`` bytes or ``min_words`` words. A *window* is a
minimal such substring. Sharding by document would require merging every pair of shards, so the text is split into
passages and partitioned by content instead:

1. A window's *anchor* is its minimizer: the smallest hash among its fixed-length substrings. A *passage* is a run of
   windows with the same anchor, plus the surrounding bytes that complete no other window. Identical windows have the
   same anchor, so a passage whose anchor occurs only once cannot contain a duplicate.
2. Passages are counted and deduplicated, then sorted by anchor and split into equal-sized shards, regardless of
   anchor skew.
3. Each shard builds its suffix array and longest common prefix (LCP) array. A prefix shared by adjacent suffixes is a
   duplicate if it meets the threshold.
4. Only a shard's first and last anchors can span other shards. Their windows are emitted as a sorted run of 128-bit
   digests, which is range-partitioned and merged with the other shards' runs by binary search.

To distinguish duplicates that reach ``min_bytes`` from those that only meet the word threshold, each passage gets a
*tail* that extends it to ``min_bytes`` past the start of its last window. Matches can extend into a tail but cannot
start in one.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, collect_list, count, lit, struct, when
from xxhash import xxh3_128_digest

from driftline.llm import blocks
from driftline.llm.frames import (
    KEY,
    Store,
    left_join_by_key,
    key_schema,
    keyed_texts,
    map_batches,
    scratch_tables,
    make_table_builder,
    with_arrow_columns,
)
from driftline.llm.suffix_arrays import lcp_array, suffix_array
from driftline.plans.sizing import repartition_if_small
from driftline.storage import materialize

_SPANS_TYPE = "array<struct<start: long, end: long>>"

# Anchors are computed in chunks that fit in the CPU cache. This also caps the number of windows per passage.
_WINDOWS_PER_CHUNK = 1 << 15
_WINDOWS_PER_RANGE, _RANGES_PER_CORE = 1 << 20, 8
# One entry of a sorted run: the substring's digest, its passage's digest and its offsets within that passage.
_RUN_ENTRY = np.dtype(
    [("window", "S16"), ("passage", "V16"), ("start", "i4"), ("end", "i4")]
)


class _Threshold(NamedTuple):
    """Minimum match length in bytes or words, and whether to distinguish byte matches from word-only matches."""

    n_bytes: int
    n_words: int | None
    tells_apart: bool

    @property
    def fewest_bytes(self) -> int:
        return min(self.n_bytes, 2 * self.n_words - 1) if self.n_words else self.n_bytes

    def ends(self, data: np.ndarray) -> np.ndarray:
        """Return the earliest end offset that meets the threshold, for each start from 0 through ``len(data)``.

        The offset is greater than ``len(data)`` if no substring from that start meets it.
        """
        ends = np.arange(self.n_bytes, len(data) + self.n_bytes + 1)
        if self.n_words:
            in_word = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
            word_bounds = np.flatnonzero(np.diff(in_word, prepend=False, append=False))
            # The last word counts from its first byte, and all starts up to the end of the first word share that end.
            min_ends = word_bounds[::2][self.n_words - 1 :] + 1
            ends_by_words = np.repeat(
                min_ends, np.diff(word_bounds[1::2][: len(min_ends)], prepend=0)
            )
            ends[: len(ends_by_words)] = np.minimum(
                ends[: len(ends_by_words)], ends_by_words
            )
        return ends


def remove_repeated_substrings(
    docs: DataFrame,
    min_bytes: int = 400,
    shard_bytes: int = 1 << 19,
    id_col: str = "doc_id",
    text_col: str = "text",
    min_words: int | None = None,
    report_words: int | None = None,
) -> DataFrame:
    """Remove every substring of at least ``min_bytes`` UTF-8 bytes that occurs more than once in the corpus.

    If ``min_words`` is set, shorter duplicates with at least that many words are also removed. Words are counted by
    splitting the substring itself on ASCII whitespace, so its first and last words count even if the document attaches
    them to something else, such as a quote. Set ``report_words`` instead to report these matches without removing them.

    All occurrences are removed, within and across documents, including overlapping ones. Matches never cross document
    boundaries. Adds or replaces these columns:

    - ``removed_spans``: the merged spans that were removed, as half-open byte offsets;
    - ``kept_bytes``: the remaining bytes;
    - ``kept_text``: the remaining bytes as text, dropping any characters split by a span boundary;
    - ``repeated_spans``, only with ``report_words``: the merged spans of all duplicates, removed or not.

    Returns one row per input row. Null text is treated as empty, and text is never truncated. Rows with null or
    duplicate ids are treated as separate documents, so duplicate rows match each other. Empty input gives an empty
    result.
    """
    if min_bytes < 1:
        raise ValueError("min_bytes must be positive")
    if min_words is not None and min_words < 2:
        raise ValueError("min_words must be at least 2")
    if report_words is not None and (report_words < 2 or min_words):
        raise ValueError(
            "report_words must be at least 2, and does not go with min_words"
        )
    threshold = _Threshold(
        min_bytes, min_words or report_words, tells_apart=bool(report_words)
    )
    report_cols = ["repeated_spans"] if report_words else []
    texts = keyed_texts(docs, id_col, text_col)
    with scratch_tables(docs.sparkSession) as store:
        occurrences = store(_shared_anchor_occurrences(texts, threshold, store))
        duplicates = _find_repeated_spans(
            store(_distinct_passages(texts, occurrences)), threshold, shard_bytes, store
        )
        span = struct(
            *((col("position") + col(field)).alias(field) for field in ("start", "end"))
        )
        removed = collect_list(
            when(col("by_bytes"), span) if report_words else span
        ).alias("removed_spans")
        by_text = occurrences.join(duplicates, "passage").groupBy(*KEY)
        spans = materialize(
            by_text.agg(
                removed, *(collect_list(span).alias(name) for name in report_cols)
            )
        )
    schema = f"removed_spans {_SPANS_TYPE}, kept_bytes binary, kept_text string"
    schema += "".join(f", {name} {_SPANS_TYPE}" for name in report_cols)
    joined = left_join_by_key(docs, spans, id_col, text_col)
    matched_text = when(col("removed_spans").isNotNull(), col(text_col))
    text = coalesce(text_col, lit(""))
    return with_arrow_columns(
        joined, [matched_text, "removed_spans", *report_cols], schema, _remove_spans
    ).withColumns(
        {
            "kept_bytes": coalesce("kept_bytes", text.cast("binary")),
            "kept_text": coalesce("kept_text", text),
        }
    )


def _shared_anchor_occurrences(
    texts: DataFrame, threshold: _Threshold, store: Store
) -> DataFrame:
    """Return the locations of passages whose anchor occurs more than once, in the same passage or elsewhere."""
    schema = f"{key_schema(texts)}, position long, length int, tail int, anchor long, occurrences int, passage binary"
    passages = store(
        map_batches(
            repartition_if_small(texts),
            partial(_find_passages, threshold=threshold),
            schema,
        )
    )
    shared = store(
        passages.groupBy("anchor")
        .agg(F.sum("occurrences").alias("n"))
        .filter("n > 1")
        .select("anchor")
    )
    return passages.join(shared, "anchor", "left_semi").drop("occurrences")


def _distinct_passages(texts: DataFrame, occurrences: DataFrame) -> DataFrame:
    """Deduplicate passages, counting their ``copies`` and reading ``content`` from one occurrence of each."""
    deduplicated = occurrences.groupBy("anchor", "passage").agg(
        count("*").alias("copies"),
        F.min(struct(*KEY, "position", "length", "tail")).alias("first"),
    )
    request = struct(
        "anchor", "passage", "copies", "first.position", "first.length", "first.tail"
    )
    requests = deduplicated.groupBy("first.doc_id", "first.text_hash").agg(
        collect_list(request).alias("requests")
    )
    sources = texts.join(
        requests, [texts[name].eqNullSafe(requests[name]) for name in KEY]
    ).select("text", "requests")
    schema = (
        "anchor long, passage binary, copies long, length int, tail int, content binary"
    )
    return map_batches(sources, _read_passages, schema)


def _find_repeated_spans(
    passages: DataFrame, threshold: _Threshold, shard_bytes: int, store: Store
) -> DataFrame:
    """Return the duplicate spans in each passage. ``by_bytes`` flags those that meet the byte threshold."""
    (n_windows,) = passages.agg(
        F.sum(col("length") - threshold.fewest_bytes + 1)
    ).first()
    n_cores = passages.sparkSession.sparkContext.defaultParallelism
    n_ranges = max(
        math.ceil((n_windows or 0) / _WINDOWS_PER_RANGE), _RANGES_PER_CORE * n_cores
    )
    sorted_passages = passages.repartitionByRange(
        "anchor", "passage"
    ).sortWithinPartitions("anchor", "passage")
    search = partial(
        _search_shards, threshold=threshold, shard_bytes=shard_bytes, n_ranges=n_ranges
    )
    span_schema = "passage binary, start int, end int, by_bytes boolean"
    shard_results = store(
        map_batches(sorted_passages, search, f"{span_schema}, range_no int, run binary")
    )
    make_table = make_table_builder(span_schema)

    def merge_range(runs: pa.Table) -> pa.Table:
        duplicates = _merge_runs(
            [np.frombuffer(run, _RUN_ENTRY) for run in runs["run"].to_pylist()]
        )
        by_bytes = duplicates["end"] - duplicates["start"] >= threshold.n_bytes
        return make_table(
            duplicates["passage"].tolist(),
            duplicates["start"],
            duplicates["end"],
            by_bytes,
        )

    runs = shard_results.filter(col("run").isNotNull()).select("range_no", "run")
    within_shards = shard_results.filter(col("passage").isNotNull()).select(
        "passage", "start", "end", "by_bytes"
    )
    return within_shards.unionByName(
        runs.groupBy("range_no").applyInArrow(merge_range, span_schema)
    )


def _find_passages(
    batches: Iterable[pa.RecordBatch], threshold: _Threshold
) -> Iterator[tuple]:
    for block in blocks.iter_blocks(batches, "text"):
        data, bounds = blocks.utf8_bytes(block["text"])
        n_starts = len(data) - threshold.fewest_bytes + 1
        chunks = [
            _find_chunk_passages(data, bounds, start, threshold)
            for start in range(0, n_starts, _WINDOWS_PER_CHUNK)
        ]
        if chunks:
            rows, starts, lengths, tails, anchors, occurrences = map(
                np.concatenate, zip(*chunks)
            )
            keys = (block[name].take(rows) for name in KEY)
            digests = _hash_spans(data, starts, starts + lengths)
            yield *keys, starts - bounds[
                rows
            ], lengths, tails, anchors, occurrences, digests


def _find_chunk_passages(
    data: np.ndarray, bounds: np.ndarray, start: int, threshold: _Threshold
) -> tuple[np.ndarray, ...]:
    """Return the row, start, length, tail length, anchor and anchor count of each passage in one chunk of a block."""
    overlap = min(start, threshold.n_bytes)
    offset = start - overlap
    chunk = data[offset : start + _WINDOWS_PER_CHUNK + threshold.n_bytes]
    min_ends = threshold.ends(chunk)
    is_window = (min_ends[:-1] < min_ends[1:]) & (min_ends[:-1] <= len(chunk))
    win_starts = (
        np.flatnonzero(is_window[overlap : overlap + _WINDOWS_PER_CHUNK]) + overlap
    )
    win_ends = min_ends[win_starts]
    hashes, anchor_positions = _compute_anchors(chunk, win_starts, win_ends, threshold)
    is_run_start = blocks.run_starts(anchor_positions)
    doc_bounds = (
        bounds[slice(*np.searchsorted(bounds, [offset, offset + len(chunk)]))] - offset
    )
    splits = np.concatenate(
        (
            np.searchsorted(win_starts, doc_bounds),
            np.searchsorted(win_ends, doc_bounds, "right"),
        )
    )
    is_run_start[splits[splits < len(is_run_start)]] = True

    first = np.flatnonzero(is_run_start)
    last = np.flatnonzero(np.roll(is_run_start, -1))
    rows = np.searchsorted(bounds, win_starts[first] + offset, "right") - 1
    within_doc = win_ends[last] + offset <= bounds[rows + 1]
    rows = rows[within_doc]
    first = first[within_doc]
    last = last[within_doc]
    starts = np.maximum(
        np.searchsorted(min_ends, win_ends[first]) + offset, bounds[rows]
    )
    ends = np.minimum(min_ends[win_starts[last] + 1] - 1 + offset, bounds[rows + 1])
    tail_ends = (
        np.minimum(win_starts[last] + threshold.n_bytes + offset, bounds[rows + 1])
        if threshold.tells_apart
        else ends
    )
    anchors = hashes[anchor_positions[first]].view(np.int64)
    tails = tail_ends - ends

    # Periodic text repeats the same anchor, so merge those consecutive runs into a single passage.
    is_run_start = blocks.run_starts(anchors) | blocks.run_starts(rows)
    first = np.flatnonzero(is_run_start)
    last = np.flatnonzero(np.roll(is_run_start, -1))
    return (
        rows[first],
        starts[first],
        tail_ends[last] - starts[first],
        tails[last],
        anchors[first],
        last - first + 1,
    )


def _compute_anchors(
    chunk: np.ndarray, starts: np.ndarray, ends: np.ndarray, threshold: _Threshold
) -> tuple[np.ndarray, ...]:
    """Return all n-gram hashes and the position of each window's minimizer, with n small enough to fit any window."""
    hashes = (chunk + np.uint64(1)) * blocks.GOLDEN
    length = 1
    while 2 * length <= min(threshold.n_bytes // 3, threshold.fewest_bytes):
        head = hashes[:-length]
        hashes = (head ^ (head >> np.uint64(29))) * blocks.GOLDEN + hashes[length:]
        length *= 2
    position_mask = np.uint64((1 << len(chunk).bit_length()) - 1)
    range_min = hashes & ~position_mask | np.arange(len(hashes), dtype=np.uint64)
    width = 1
    n_candidates = ends - starts - (length - 1)
    minimizers = np.empty(len(starts), np.uint64)
    min_candidates = n_candidates.min(initial=len(chunk))
    max_candidates = n_candidates.max(initial=0)
    while width <= max_candidates:
        # Range minimum query: two ranges of ``width`` hashes, one from each end, cover a window under twice that size.
        if min_candidates < 2 * width:
            covered = (n_candidates >= width) & (n_candidates < 2 * width)
            minimizers[covered] = np.minimum(
                range_min[starts[covered]],
                range_min[ends[covered] - (length - 1 + width)],
            )
        range_min = np.minimum(range_min[:-width], range_min[width:])
        width = 2 * width
    return hashes, (minimizers & position_mask).view(np.int64)


def _read_passages(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for block in blocks.iter_blocks(batches, "text"):
        data, bounds = blocks.utf8_bytes(block["text"])
        anchors, passages, copies, positions, lengths, tails = (
            block["requests"].flatten().flatten()
        )
        starts = (
            np.repeat(bounds[:-1], blocks.value_lengths(block["requests"]))
            + positions.to_numpy()
        )
        for part in blocks.slices_by_size(lengths.to_numpy(), blocks.BLOCK_BYTES):
            extents = zip(starts[part].tolist(), lengths[part].to_pylist())
            contents = [
                data[start : start + length].tobytes() for start, length in extents
            ]
            yield anchors[part], passages[part], copies[part], lengths[part], tails[
                part
            ], contents


def _search_shards(
    batches: Iterable[pa.RecordBatch],
    threshold: _Threshold,
    shard_bytes: int,
    n_ranges: int,
) -> Iterator[tuple]:
    """Yield each shard's duplicate spans, then its sorted run split by digest range for the cross-shard merge."""
    range_bounds = ((np.arange(1, n_ranges) << 32) // n_ranges).astype(">u4").view("S4")
    for shard in blocks.iter_blocks(batches, "content", shard_bytes):
        # A passage with multiple copies is a full duplicate. Skip its suffix sort if no other passage has its anchor.
        is_run_start = blocks.run_starts(shard["anchor"].to_numpy())
        skip_sort = (
            is_run_start & np.roll(is_run_start, -1) & (shard["copies"].to_numpy() > 1)
        )
        skip_sort[[0, -1]] = False
        duplicates = shard.filter(skip_sort)
        shard = shard.filter(~skip_sort)
        lengths = duplicates["length"].to_numpy()
        nulls = pa.nulls(len(duplicates))
        yield duplicates["passage"], np.zeros_like(
            lengths
        ), lengths, lengths >= threshold.n_bytes, nulls, nulls

        data, bounds = blocks.utf8_bytes(shard["content"])
        # Insert a separator after each passage so that matches and spans of adjacent passages do not merge.
        data = np.insert(data, bounds[1:], 0)
        bounds = bounds + np.arange(len(bounds))
        separators = bounds[1:] - 1
        all_min_ends = threshold.ends(data)
        rows = blocks.run_ids(np.diff(bounds))
        starts = np.flatnonzero(
            all_min_ends[:-1] <= (separators - shard["tail"].to_numpy())[rows]
        )
        rows = rows[starts]
        min_ends = all_min_ends[starts]
        next_min_ends = all_min_ends[starts + 1]
        prev_lcp, next_lcp = _neighbour_lcp_lengths(data, separators, starts)

        has_copies = shard["copies"].to_numpy()[rows] > 1
        passage_ends = separators[rows]
        match_ends = np.where(
            has_copies,
            passage_ends,
            np.minimum(starts + np.maximum(prev_lcp, next_lcp), passage_ends),
        )
        has_min_bytes = match_ends - starts >= threshold.n_bytes
        for by_bytes, is_duplicate in (
            (True, has_min_bytes),
            (False, (match_ends >= min_ends) & ~has_min_bytes),
        ):
            low, high = blocks.merge_spans(
                starts[is_duplicate], match_ends[is_duplicate]
            )
            span_rows = np.searchsorted(bounds, low, "right") - 1
            flags = np.full(len(low), by_bytes)
            nulls = pa.nulls(len(low))
            yield shard["passage"].take(span_rows), low - bounds[
                span_rows
            ], high - bounds[span_rows], flags, nulls, nulls

        # A duplicate can start or end between two windows, so also emit every one-sided extension of each window.
        anchors = shard["anchor"].to_numpy()
        boundary_idx = np.flatnonzero(np.isin(anchors, anchors[[0, -1]])[rows])
        first_ends = np.maximum(
            min_ends[boundary_idx], starts[boundary_idx] + prev_lcp[boundary_idx] + 1
        )
        last_ends = np.clip(
            next_min_ends[boundary_idx] - 1,
            min_ends[boundary_idx],
            passage_ends[boundary_idx],
        )
        counts = np.maximum(last_ends - first_ends + 1, 0)
        full_ends = starts[boundary_idx] + threshold.n_bytes
        is_new = full_ends >= np.maximum(first_ends, last_ends + 1)
        emit_full = (
            is_new & (full_ends <= passage_ends[boundary_idx]) & threshold.tells_apart
        )
        ends = np.append(blocks.concat_ranges(first_ends, counts), full_ends[emit_full])
        boundary_idx = np.append(
            np.repeat(boundary_idx, counts), boundary_idx[emit_full]
        )
        starts = starts[boundary_idx]
        rows = rows[boundary_idx]
        run = np.empty(len(starts), _RUN_ENTRY)
        run["window"] = _hash_spans(data, starts, ends)
        run["passage"] = blocks.utf8_bytes(shard["passage"])[0].view("V16")[rows]
        run["start"], run["end"] = starts - bounds[rows], ends - bounds[rows]
        run = run[np.argsort(run["window"])]
        range_ids = np.searchsorted(
            range_bounds, run["window"].astype(range_bounds.dtype), "right"
        )
        offsets = np.flatnonzero(blocks.run_starts(range_ids))
        nulls = pa.nulls(len(offsets))
        yield nulls, nulls, nulls, nulls, range_ids[offsets], [
            part.tobytes() for part in np.split(run, offsets[1:])
        ]


def _neighbour_lcp_lengths(
    data: np.ndarray, separators: np.ndarray, starts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each suffix's LCP length with its predecessor and successor among the sorted suffixes at ``starts``.

    Separator positions get their own symbol, so they never match a data byte.
    """
    symbols = data.astype(np.int16) + 1
    symbols[separators] = 0
    suffixes = suffix_array(symbols)
    is_start = np.zeros(len(data), bool)
    subset_ranks = np.empty_like(suffixes)
    is_start[starts] = True
    ranks = np.flatnonzero(is_start[suffixes])
    lcp = np.minimum.reduceat(
        np.append(lcp_array(symbols, suffixes), 0), np.append(0, ranks + 1)
    )
    subset_ranks[suffixes[ranks]] = np.arange(len(ranks))
    return lcp[subset_ranks[starts]], lcp[subset_ranks[starts] + 1]


def _merge_runs(runs: list[np.ndarray]) -> np.ndarray:
    """Merge sorted runs pairwise by binary search and return the entries whose window digest matches across runs."""
    duplicates = [np.empty(0, _RUN_ENTRY)]
    while len(runs) > 1:
        merged = runs[-1:] if len(runs) % 2 else []
        for left, right in zip(runs[::2], runs[1::2]):
            positions = np.searchsorted(left["window"], right["window"])
            is_match = left["window"].take(positions, mode="clip") == right["window"]
            duplicates += [left[positions[is_match]], right[is_match]]
            merged.append(np.insert(left, positions[~is_match], right[~is_match]))
        runs = merged
    return np.concatenate(duplicates)


def _hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> list[bytes]:
    view = memoryview(data)
    return [
        xxh3_128_digest(view[start:end])
        for start, end in zip(starts.tolist(), ends.tolist())
    ]


def _merge_text_spans(spans: pa.Array) -> pa.ListArray:
    """Merge each text's spans into maximal disjoint spans."""
    # Texts are shorter than 2**32 bytes, so shifting each row by that much keeps spans of different texts separate.
    row_bases = np.arange(len(spans) + 1) << 32
    shift = np.repeat(row_bases[:-1], blocks.value_lengths(spans))
    starts, ends = blocks.merge_spans(
        *(field.to_numpy() + shift for field in spans.flatten().flatten())
    )
    offsets = np.searchsorted(starts, row_bases)
    shift = np.repeat(row_bases[:-1], np.diff(offsets))
    merged = pa.StructArray.from_arrays(
        [starts - shift, ends - shift], ["start", "end"]
    )
    return pa.ListArray.from_arrays(offsets, merged)


def _remove_spans(texts: pa.Array, spans: pa.Array, *reported: pa.Array) -> tuple:
    """Return each text's merged spans, remaining bytes, remaining text and merged ``reported`` spans.

    The remaining bytes and text are null for rows with no spans to remove, including null texts.
    """
    data, bounds = blocks.utf8_bytes(texts)
    merged = _merge_text_spans(spans)
    offsets, starts, ends = (
        array.to_numpy() for array in (merged.offsets, *merged.values.flatten())
    )

    kept_bytes: list[bytes | None] = [None] * len(texts)
    for row in np.flatnonzero(np.diff(offsets)):
        text, idx = data[bounds[row] : bounds[row + 1]], slice(
            offsets[row], offsets[row + 1]
        )
        kept_bytes[row] = b"".join(
            text[low:high]
            for low, high in zip([0, *ends[idx]], [*starts[idx], len(text)])
        )
    kept_texts = [
        None if value is None else value.decode(errors="ignore") for value in kept_bytes
    ]
    return merged, kept_bytes, kept_texts, *map(_merge_text_spans, reported)
