"""Word shingle sets and their prefixes for prefix filtering, ordered by ascending document frequency.

A corpus has about as many distinct shingles as words, so one Spark row per shingle would be many times larger than the
text. Instead, documents are hash-partitioned into blocks and shingles into buckets, both of bounded size. Each block
emits one packed list of distinct shingles and counts per bucket, and each bucket returns the totals for shingles that
occur in more than one document. A shingle is shuffled once per block, regardless of its frequency.
"""

from __future__ import annotations

import math
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, octet_length, pmod, xxhash64
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from driftline.llm import blocks
from driftline.llm.frames import KEY, key_schema, make_table_builder

_BLOCK_BYTES = 4 << 20
_MIN_BLOCK_BYTES = 256 << 10
# Per-row overhead added to the text size when sizing blocks.
_ROW_BYTES = 64
_COUNTS_SCHEMA = "block int, bucket int, tails binary, counts binary"


def shingle_sets(texts: pa.Array, n_words: int) -> list[np.ndarray]:
    """Return the sorted 64-bit hashes of each text's distinct shingles, after ASCII lowercasing.

    A text with fewer than ``n_words`` words yields a single shingle of all its words. A text with no words yields none.
    """
    words = blocks.split_words(pc.ascii_lower(texts))
    vocabulary = words.vocabulary.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    word_hashes = np.fromiter(
        map(xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )

    # Zero-pad each text so that short texts still fill one shingle.
    starts = blocks.run_offsets(words.counts + n_words)
    padded = np.zeros(starts[-1] + n_words, np.uint64)
    padded[blocks.concat_ranges(starts[:-1], words.counts)] = word_hashes[words.codes]
    shingles = padded[: starts[-1]].copy()
    for shift in range(1, n_words):
        shingles ^= shingles >> np.uint64(29)
        shingles *= blocks.GOLDEN
        shingles += padded[shift : starts[-1] + shift]

    sizes = np.maximum(words.counts - n_words + 1, np.minimum(words.counts, 1))
    sorted_shingles = (
        np.sort(shingles[start : start + size])
        for start, size in zip(starts.tolist(), sizes.tolist())
    )
    return [hashes[blocks.run_starts(hashes)] for hashes in sorted_shingles]


def shingle_profiles(texts: DataFrame, n_words: int, threshold: Fraction) -> DataFrame:
    """Compute each keyed text's shingle count (``size``), a ``set_id`` shared by identical sets, and its prefix.

    Two sets that meet the threshold must overlap in their first ``size - ceil(threshold * size) + 1`` shingles.
    Shingles unique to one document sort first and cannot match, so ``prefix`` lists only the others, as tokens.
    Tokens are shorter than shingle hashes; collisions add candidates but never cause false negatives.

    Texts with a non-empty prefix also get ``shared``, the number of shingles from the first prefix token onwards;
    ``commonness``, the prefix's mean log frequency; ``group_id``, a hash of the size and prefix; and their ``text``.
    """
    (total_bytes,) = texts.agg(F.sum(octet_length("text") + _ROW_BYTES)).first()
    cores = texts.sparkSession.sparkContext.defaultParallelism
    n_parts = max(
        math.ceil((total_bytes or 1) / _BLOCK_BYTES),
        min(2 * cores, (total_bytes or 0) // _MIN_BLOCK_BYTES),
    )
    output_schema = (
        f"{key_schema(texts)}, size long, set_id binary, "
        "group_id binary, prefix array<long>, shared long, commonness double, text string"
    )
    make_counts_table = make_table_builder(_COUNTS_SCHEMA)
    make_profiles_table = make_table_builder(output_schema)

    def count_block(block: pa.Table) -> pa.Table:
        shingles = np.concatenate(shingle_sets(block["text"].combine_chunks(), n_words))
        tokens, counts = np.unique(_tokens(shingles, n_parts), return_counts=True)
        bucket_ids, suffixes, counts = _pack(tokens >> 32, tokens, counts)
        return make_counts_table(
            np.full(len(bucket_ids), block["block"][0].as_py()),
            bucket_ids,
            suffixes,
            counts,
        )

    def count_bucket(bucket: pa.Table) -> pa.Table:
        block_ids, suffixes, counts = _unpack(bucket, "block")
        codes = pa.array(suffixes).dictionary_encode().indices.to_numpy()
        totals = np.minimum(np.bincount(codes, counts), np.iinfo(np.uint32).max)[codes]
        repeated = np.flatnonzero(totals > 1)
        block_ids, suffixes, totals = _pack(
            block_ids[repeated], suffixes[repeated], totals[repeated]
        )
        return make_counts_table(
            block_ids,
            np.full(len(block_ids), bucket["bucket"][0].as_py()),
            suffixes,
            totals,
        )

    def profile_block(block: pa.Table, packed_counts: pa.Table) -> pa.Table:
        bucket_ids, suffixes, counts = _unpack(
            packed_counts.sort_by("bucket"), "bucket"
        )
        shared_tokens = np.append(bucket_ids << 32 | suffixes, np.iinfo(np.int64).max)
        counts = np.append(counts, 1)
        block_texts = block["text"].combine_chunks()
        rows = []
        for shingles in shingle_sets(block_texts, n_words):
            tokens = _tokens(shingles, n_parts)
            indices = np.searchsorted(shared_tokens, tokens)
            frequencies = np.where(shared_tokens[indices] == tokens, counts[indices], 1)
            set_id = xxh3_128_digest(shingles) if len(shingles) else None
            rows.append(
                (len(shingles), set_id, *_prefix(tokens, frequencies, threshold))
            )
        sizes, set_ids, group_ids, *prefix_cols = zip(*rows)
        candidate_texts = pc.if_else(
            pa.array(group_ids, pa.binary()).is_valid(), block_texts, None
        )
        keys = (block[name].combine_chunks() for name in KEY)
        return make_profiles_table(
            *keys, sizes, set_ids, group_ids, *prefix_cols, candidate_texts
        )

    def group_by_block():
        return texts.withColumn(
            "block", pmod(xxhash64(*KEY), lit(n_parts)).cast("int")
        ).groupBy("block")

    doc_freqs = (
        group_by_block()
        .applyInArrow(count_block, _COUNTS_SCHEMA)
        .groupBy("bucket")
        .applyInArrow(count_bucket, _COUNTS_SCHEMA)
    )
    return (
        group_by_block()
        .cogroup(doc_freqs.groupBy("block"))
        .applyInArrow(profile_block, output_schema)
    )


def _tokens(shingles: np.ndarray, n_buckets: int) -> np.ndarray:
    """Encode each shingle as an int64 token: its bucket ID in the high 32 bits, then the low 32 bits of its hash."""
    shift = np.uint64(32)
    low_mask = np.uint64(0xFFFFFFFF)
    return (
        (shingles >> shift) * np.uint64(n_buckets) & ~low_mask | shingles & low_mask
    ).view(np.int64)


def _prefix(tokens: np.ndarray, frequencies: np.ndarray, threshold: Fraction) -> tuple:
    size = len(tokens)
    prefix_length = min(size, size - math.ceil(threshold * size) + 1)
    n_singletons = np.count_nonzero(frequencies == 1)
    if n_singletons >= prefix_length:
        return None, None, None, None
    indices = np.lexsort((tokens, frequencies))[n_singletons:prefix_length]
    prefix = tokens[indices]
    mean_log_frequency = np.log(frequencies[indices]).sum() / prefix_length
    return (
        xxh3_128_digest(prefix, seed=size),
        prefix,
        size - n_singletons,
        mean_log_frequency,
    )


def _pack(partition_ids: np.ndarray, *columns: np.ndarray) -> tuple:
    """Pack each run of equal partition IDs into one row, encoding its slice of each column as uint32 bytes."""
    starts = np.flatnonzero(blocks.run_starts(partition_ids))
    offsets = pa.py_buffer(4 * np.append(starts, len(partition_ids)))
    col_buffers = (
        [None, offsets, pa.py_buffer(column.astype(np.uint32))] for column in columns
    )
    return partition_ids[starts], *(
        pa.Array.from_buffers(pa.large_binary(), len(starts), bufs)
        for bufs in col_buffers
    )


def _unpack(table: pa.Table, address: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    (suffixes, offsets), (counts, _) = (
        blocks.utf8_bytes(table[name].combine_chunks()) for name in ("tails", "counts")
    )
    partition_ids = np.repeat(
        table[address].to_numpy().astype(np.int64), np.diff(offsets) // 4
    )
    return partition_ids, suffixes.view(np.uint32), counts.view(np.uint32)
