"""Byte-pair encoding and decoding using a vocabulary file from the ``tokenizers`` library.

Long texts are recursively bisected into chunks, regardless of token boundaries. The chunks are encoded in parallel and
merged bottom-up along the same tree. Each merge re-encodes a window around the split point, doubling it until its
leading tokens match the left side and its trailing tokens match the right. A token sequence is the encoding of its text
if and only if every adjacent pair is, so splicing at matching tokens gives the encoding of the full text.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterable, Iterator, Sequence
from functools import cached_property
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    collect_list,
    lit,
    make_valid_utf8,
    octet_length,
    sort_array,
    struct,
)
from tokenizers import Tokenizer

from driftline.llm import blocks
from driftline.llm.frames import (
    KEY,
    left_join_by_key,
    key_schema,
    keyed_texts,
    map_batches,
    with_arrow_columns,
)
from driftline.plans.sizing import repartition_if_small

_FIRST_WINDOW_CHARS = 64
_MIN_MATCHING_TOKENS = 4
_REMEMBERED_BYTES = 12 << 20
_BLOCK_IDS = 1 << 20
_WORD_BATCH_SIZE = 1 << 13


def encode(
    docs: DataFrame,
    tokenizer_file: str | Path,
    leaf_chars: int = 1 << 15,
    round_trip: bool = False,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Add or replace a ``token_ids`` column with the encoding of each full text, without adding special tokens.

    ``round_trip`` also adds ``decoded_text`` as :func:`decode` would, without a second Python process per task.

    The file's truncation and padding settings are ignored. Every row is returned exactly once, even if its id is null
    or duplicated. Null or empty texts produce no ids, and an empty input produces an empty result. Invalid UTF-8 bytes
    are treated as U+FFFD. Only texts longer than ``leaf_chars`` are shuffled.
    """
    if leaf_chars < 1:
        raise ValueError("leaf_chars must be positive")
    codec = Codec(Path(tokenizer_file).read_text(encoding="utf-8"))
    ids_schema = "token_ids array<int>"
    output_schema = f"{ids_schema}, decoded_text string" if round_trip else ids_schema

    def build_outputs(ids: pa.Array) -> list[pa.Array]:
        return [ids, codec.decode(ids)] if round_trip else [ids]

    def split_into_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
        for block in blocks.iter_blocks(batches, "text"):
            chunks_per_text = [
                list(_bisect_text(text, leaf_chars))
                for text in block["text"].to_pylist()
            ]
            counts = np.array([len(chunks) for chunks in chunks_per_text])
            keys = (block[name].take(blocks.run_ids(counts)) for name in KEY)
            yield *keys, blocks.concat_ranges(np.zeros_like(counts), counts), list(
                chain.from_iterable(chunks_per_text)
            )

    def merge_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            for row in range(len(batch)):
                _, texts, ids = batch["leaves"][row].values.flatten()
                merged_ids = codec.concatenate(
                    texts.to_pylist(),
                    [chunk_ids.values.to_numpy() for chunk_ids in ids],
                )
                yield *(batch[name][row : row + 1] for name in KEY), *build_outputs(
                    pa.array([merged_ids], pa.list_(pa.int32()))
                )

    is_long = coalesce(octet_length(text_col), lit(0)) > leaf_chars
    long_df = keyed_texts(docs.filter(is_long), id_col, text_col).withColumn(
        "text", make_valid_utf8("text")
    )
    key_ddl = key_schema(long_df)
    chunks_df = map_batches(
        long_df, split_into_chunks, f"{key_ddl}, leaf int, text string"
    ).repartition(*KEY, "leaf")
    chunks_df = with_arrow_columns(
        chunks_df.dropDuplicates([*KEY, "leaf"]),
        ["text"],
        ids_schema,
        lambda texts: [codec.encode(texts)],
    )
    sorted_chunks = sort_array(collect_list(struct("leaf", "text", "token_ids")))
    grouped_df = chunks_df.groupBy(*KEY).agg(sorted_chunks.alias("leaves"))
    encoded_long_df = left_join_by_key(
        docs.filter(is_long),
        map_batches(grouped_df, merge_chunks, f"{key_ddl}, {output_schema}"),
        id_col,
        text_col,
    )
    short_df = repartition_if_small(docs.filter(~is_long))
    valid_text = make_valid_utf8(text_col)
    return with_arrow_columns(
        short_df,
        [valid_text],
        output_schema,
        lambda texts: build_outputs(codec.encode(texts)),
    ).union(encoded_long_df)


def decode(
    rows: DataFrame,
    tokenizer_file: str | Path,
    ids_col: str = "token_ids",
    output_col: str = "decoded_text",
) -> DataFrame:
    """Add or replace ``output_col`` with the text decoded from each row's token ids, including special tokens.

    Null and unknown ids are skipped, so a null or empty list decodes to an empty string.
    """
    codec = Codec(Path(tokenizer_file).read_text(encoding="utf-8"))
    return with_arrow_columns(
        rows,
        [ids_col],
        f"`{output_col}` string",
        lambda ids: [codec.decode(ids)],
        _BLOCK_IDS,
    )


class Codec:
    """Executor-side tokenizer, built lazily from the contents of a tokenizer file."""

    def __init__(self, tokenizer_json: str) -> None:
        self._definition = tokenizer_json
        self._forget()

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return the token ids of each text. If words are encoded independently, each distinct word is encoded once."""
        if not self._splits_at_spaces:
            return self._encode_each(texts.fill_null("").to_pylist())
        words = blocks.split_words(texts)
        ids = self._ids_of_words(words.vocabulary.cast(pa.string())).take(words.codes)
        return pa.ListArray.from_arrays(ids.offsets.take(words.bounds), ids.values)

    def decode(self, ids: pa.Array) -> pa.Array:
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        in_vocab = (flat_ids >= 0) & (flat_ids < len(self._tokens))
        offsets, flat_ids = (
            blocks.run_offsets(
                blocks.sum_runs(in_vocab, blocks.run_offsets(blocks.value_lengths(ids)))
            ),
            flat_ids[in_vocab],
        )
        if self._tokenizer.decoder is None:
            return pc.binary_join(
                pa.ListArray.from_arrays(offsets, self._tokens.take(flat_ids)), " "
            )
        sequences = (flat_ids[start:end].tolist() for start, end in pairwise(offsets))
        return pa.array(
            [
                self._tokenizer.decode(seq, skip_special_tokens=False)
                for seq in sequences
            ],
            pa.string(),
        )

    def concatenate(
        self, texts: Sequence[str], ids: Sequence[np.ndarray]
    ) -> np.ndarray:
        """Merge the encodings of consecutive texts into the encoding of their concatenation."""
        if len(texts) == 1:
            return ids[0]
        middle = len(texts) // 2
        left = self.concatenate(texts[:middle], ids[:middle])
        right = self.concatenate(texts[middle:], ids[middle:])
        return self._splice(
            "".join(texts[:middle]), left, "".join(texts[middle:]), right
        )

    def _splice(
        self, left_text: str, left: np.ndarray, right_text: str, right: np.ndarray
    ) -> np.ndarray:
        context_chars = max(_FIRST_WINDOW_CHARS, 2 * self._longest_added_token)
        while True:
            tail, head = left_text[-context_chars:], right_text[:context_chars]
            tail_ids, head_ids, window_ids = (
                ids.values.to_numpy()
                for ids in self._encode_each([tail, head, tail + head])
            )
            # Count the tokens at each end of the window that are unaffected by the text across the split point.
            prefix_len = _common_prefix_length(tail_ids, window_ids)
            suffix_len = min(
                _common_prefix_length(head_ids[::-1], window_ids[::-1]),
                len(window_ids) - prefix_len,
            )
            left_overlap = (
                prefix_len
                + _common_prefix_length(tail_ids[::-1], left[::-1])
                - len(tail_ids)
            )
            right_overlap = (
                suffix_len + _common_prefix_length(head_ids, right) - len(head_ids)
            )
            left_matches = left_overlap >= _MIN_MATCHING_TOKENS or context_chars >= len(
                left_text
            )
            right_matches = (
                right_overlap >= _MIN_MATCHING_TOKENS
                or context_chars >= len(right_text)
            )
            if left_matches and right_matches:
                left_end = len(left) - len(tail_ids) + prefix_len
                return np.concatenate(
                    (
                        left[:left_end],
                        window_ids[prefix_len : len(window_ids) - suffix_len],
                        right[len(head_ids) - suffix_len :],
                    )
                )
            context_chars *= 2

    def _ids_of_words(self, words: pa.Array) -> pa.Array:
        if self._words.nbytes > _REMEMBERED_BYTES:
            self._forget()
        # Keep the hash table small by building it on the requested words and probing it with the larger cache.
        word_indices = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words), -1)
        cache_hits = np.flatnonzero(word_indices >= 0)
        cache_indices[word_indices[cache_hits]] = cache_hits
        uncached_words = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(
            len(uncached_words)
        )
        batches = (
            uncached_words[start : start + _WORD_BATCH_SIZE].to_pylist()
            for start in range(0, len(uncached_words), _WORD_BATCH_SIZE)
        )
        self._words = pa.concat_arrays([self._words, uncached_words])
        self._word_ids = pa.concat_arrays(
            [self._word_ids, *map(self._encode_each, batches)]
        )
        return self._word_ids.take(cache_indices)

    def _encode_each(self, texts: list[str]) -> pa.Array:
        # Encode one text at a time; larger batches would make every task start threads on all of the machine's cores.
        ids = [
            self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids
            for text in texts
        ]
        return pa.array(ids, pa.list_(pa.int32()))

    def _forget(self) -> None:
        self._words, self._word_ids = pa.array([], pa.string()), pa.array(
            [], pa.list_(pa.int32())
        )

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _tokens(self) -> pa.Array:
        return pa.array(
            map(self._tokenizer.id_to_token, range(self._tokenizer.get_vocab_size())),
            pa.string(),
        )

    @cached_property
    def _longest_added_token(self) -> int:
        return max(
            (
                len(token.content)
                for token in self._tokenizer.get_added_tokens_decoder().values()
            ),
            default=0,
        )

    @cached_property
    def _splits_at_spaces(self) -> bool:
        """Whether the tokenizer uses an end-of-word suffix and discards whitespace between words."""
        combined_ids, first_ids, second_ids = self._encode_each(
            [" one \t\n\v\f\rother. ", "one", "other."]
        ).to_pylist()
        return (
            bool(getattr(self._tokenizer.model, "end_of_word_suffix", None))
            and combined_ids == first_ids + second_ids
        )


def _bisect_text(text: str, leaf_chars: int) -> Iterator[str]:
    """Recursively bisect a text into short chunks, never separating characters Unicode normalisation could combine."""
    middle = len(text) // 2 if len(text) > leaf_chars else len(text)
    while middle < len(text) and _combines_with_previous(text[middle]):
        middle += 1
    if middle == len(text):
        yield text
    else:
        yield from _bisect_text(text[:middle], leaf_chars)
        yield from _bisect_text(text[middle:], leaf_chars)


def _combines_with_previous(character: str) -> bool:
    """Return whether a character is a combining mark, or a Hangul vowel or final consonant."""
    first_char = unicodedata.normalize("NFKD", character)[0]
    return (
        unicodedata.category(first_char).startswith("M")
        or "\u1160" <= first_char <= "\u11ff"
    )


def _common_prefix_length(left: np.ndarray, right: np.ndarray) -> int:
    length = min(len(left), len(right))
    return int(np.append(left[:length] == right[:length], False).argmin())
