"""Per-stage and end-to-end tests for the corpus pipeline, using injected edge cases."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql.functions import length

import corpus_pipeline
from tests.llm import corpus

RNG = random.Random(1)
PASSAGE = corpus.generate_text(RNG, 90)
ORIGINAL = corpus.generate_text(RNG, 200, "aa")
CLEAN_ROWS = [
    (i, corpus.generate_text(RNG, 100, lang), lang, f"s{i % 4}")
    for i, lang in enumerate(["aa", "bb"] * 20)
]
INJECTED_ROWS = [
    (100, None, "aa", "s0"),
    (101, "совсем другой язык", None, None),
    (110, ORIGINAL, "aa", None),
    (111, ORIGINAL, None, "s1"),
    (112, corpus.apply_random_edits(RNG, ORIGINAL, 2), "aa", "s2"),
    (120, f"{corpus.generate_text(RNG, 100)}1{PASSAGE}", "bb", "s3"),
    (121, f"{corpus.generate_text(RNG, 100)}2{PASSAGE}", "bb", "s3"),
    (122, PASSAGE, "bb", "s3"),
    (130, corpus.generate_text(RNG, 9000), "bb", "s0"),
    *[(140, "the short repeated row", "bb", "s0")] * 2,
]
OUTPUT_COLUMNS = (
    "language",
    "confidence",
    "is_representative",
    "kept_text",
    "epoch",
    "row",
    "token_ids",
)


def documents(spark, rows: list[tuple]):
    return corpus.create_documents_df(spark, rows).withColumn(
        "n_chars", length("text").cast("long")
    )


def test_each_stage_processes_previous_stage_output(spark, work):
    docs = corpus.with_conflicting_columns(
        documents(spark, CLEAN_ROWS + INJECTED_ROWS), *OUTPUT_COLUMNS
    )
    stage_outputs = []
    input_dtypes = docs.dtypes
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        assert docs.select(*OUTPUT_COLUMNS).distinct().collect() == [
            ("mine",) * len(OUTPUT_COLUMNS)
        ]
        docs = work.write_and_read(name, stage(spark, docs, "unused"))
        stage_outputs.append(docs.collect())
    filtered, deduped, trimmed, mixed, encoded = (
        Counter(row.doc_id for row in rows) for rows in stage_outputs
    )

    text_by_id = {doc_id: text for doc_id, text, *_ in CLEAN_ROWS + INJECTED_ROWS}
    assert (
        text_by_id.keys() - filtered,
        set(filtered - deduped),
        set(deduped - trimmed),
    ) == ({100, 101}, {111, 112, 140}, {122})
    assert all(
        row.text == text_by_id[row.doc_id].removesuffix(PASSAGE)
        and row.n_chars == len(row.text)
        for row in stage_outputs[2]
    )
    assert (
        set(mixed.values()) == {1, 2}
        and set(mixed) <= set(trimmed)
        and encoded == mixed
    )
    assert all(row.n_tokens == len(row.token_ids) > 0 for row in stage_outputs[-1])


def test_removes_repeats_over_fifty_words_regardless_of_byte_length(spark):
    over_fifty, fifty, left, right = (
        " ".join(f"{letter}{i:04}" for i in range(n_words))
        for letter, n_words in zip("abcd", (51, 50, 30, 30))
    )
    one_letter_words = " ".join(random.Random(1).choices("qxyz", k=51))
    assert (len(over_fifty), len(one_letter_words)) == (305, 101)
    trimmed_by_text = {
        f"A {over_fifty} B": "AB",
        f"C {over_fifty} D": "CD",
        f'E "{over_fifty}" F': 'E "" F',
    }
    trimmed_by_text |= {f"G{one_letter_words}": "G", f"{one_letter_words}H": "H"}
    # Two adjacent short repeats must not be treated as one long repeat.
    unchanged = [
        f"I {fifty} J",
        f"K {fifty} L",
        f"{left} {right}",
        f"{left} M",
        f"N {right}",
    ]
    docs = documents(spark, list(enumerate([*trimmed_by_text, *unchanged, over_fifty])))
    result = (
        corpus_pipeline.remove_repeats(spark, docs, "unused")
        .orderBy("doc_id")
        .collect()
    )
    assert [(row.text, row.n_chars) for row in result] == [
        (text, len(text)) for text in (*trimmed_by_text.values(), *unchanged)
    ]


@pytest.mark.parametrize(
    ("rows", "n_encoded"), [([], 0), ([(1, None), (2, " ")], 0), (CLEAN_ROWS, 60)]
)
def test_pipeline_runs_end_to_end(spark, tmp_path, rows, n_encoded):
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == n_encoded
