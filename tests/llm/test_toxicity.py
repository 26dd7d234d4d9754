"""Tests for the toxicity classifier on unseen text. All insults are synthetic."""

from __future__ import annotations

import random
import zlib

import numpy as np
import pytest

from driftline.llm import queries
from driftline.llm.sampling import labelled_sample
from driftline.llm.toxicity import ToxicityModel
from tests.llm import corpus

INSULTS = ("blorptwaddle", "snurfgoblin", "quaxpuddler")


def fit_model(spark, examples: list[tuple]) -> ToxicityModel:
    rows = [(doc_id, *example) for doc_id, example in enumerate(examples)]
    rows += rows[:5] + [(None, "no id", 1)] * bool(rows)
    labelled_df = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    return ToxicityModel.fit(labelled_df.drop("toxic"), labelled_df.drop("text"))


@pytest.fixture(scope="module")
def model(spark) -> ToxicityModel:
    rng = random.Random(1)
    languages = [*corpus.SYLLABLES] * 27
    toxic = [
        (
            " ".join(
                [corpus.generate_text(rng, 60, language), *rng.choices(INSULTS, k=2)]
            ),
            1,
        )
        for language in languages
    ]
    clean = [
        (corpus.generate_text(rng, 60, language), int(rng.random() < 0.03))
        for language in [*corpus.SYLLABLES] * 130
    ]
    edge_cases = [(None, 1), ("", 0), ("no label", None), ("odd label", 7)]
    return fit_model(spark, toxic + clean + edge_cases)


def test_generalizes_to_unseen_misspellings(spark, model):
    rng = random.Random(2)
    misspelt = [
        "blorptwadle BLORPTWADDLES!",
        "snurfg0blin snurrfgoblin",
        "(quaxpudler) kwaxpuddler",
    ]
    rows = [(1, f"{corpus.generate_text(rng, 25)} {insults}") for insults in misspelt]
    rows += [
        (0, corpus.generate_text(rng, 25, language)) for language in corpus.SYLLABLES
    ]
    assert all(
        (row.toxicity >= 0.5) == row.doc_id
        for row in model.score(corpus.create_documents_df(spark, rows)).collect()
    )


def test_learns_rare_language_insults_from_three_examples_in_imbalanced_data(spark):
    rng = random.Random(4)

    def make_rare_toxic_text() -> str:
        return " ".join(
            [
                corpus.generate_text(rng, 60, "cc"),
                *(f"vrogzil{suffix}" for suffix in rng.sample("aeiouyw", 3)),
            ]
        )

    common_toxic = [
        (" ".join([corpus.generate_text(rng, 60), *rng.choices(INSULTS, k=2)]), 1)
        for _ in range(100)
    ]
    clean = [
        (corpus.generate_text(rng, 60, language), 0)
        for language in [*corpus.SYLLABLES] * 100
    ]
    model = fit_model(
        spark, common_toxic + clean + [(make_rare_toxic_text(), 1) for _ in range(3)]
    )
    rows = [
        row
        for _ in range(20)
        for row in (
            (1, make_rare_toxic_text()),
            (0, corpus.generate_text(rng, 60, "cc")),
        )
    ]
    assert all(
        (row.toxicity >= 0.5) == row.doc_id
        for row in model.score(corpus.create_documents_df(spark, rows)).collect()
    )


def test_edge_cases_are_non_toxic_and_long_text_is_not_truncated(spark, model):
    long_text = corpus.generate_text(random.Random(3), 400_000)
    rows = [
        (None, text) for text in [*corpus.EDGE_CASE_TEXTS, "", "!!! ...", long_text]
    ] + [(1, long_text + f" {INSULTS[0]}" * 20_000)]
    scored_df = model.score(
        corpus.with_conflicting_columns(
            corpus.create_documents_df(spark, rows), "toxicity"
        )
    )
    scores = scored_df.select("doc_id", "toxicity").collect()
    assert len(scores) == len(rows) and all(
        0.5 < score <= 1 if is_toxic else 0 <= score < 0.5 for is_toxic, score in scores
    )
    corpus.assert_conflicting_columns_preserved(scored_df)


def test_empty_training_set_predicts_non_toxic(spark):
    empty_model = fit_model(spark, [])
    assert empty_model.score(corpus.create_documents_df(spark, [])).collect() == []
    assert (
        0
        < empty_model.score(corpus.create_documents_df(spark, [(1, INSULTS[0])]))
        .first()
        .toxicity
        < 0.5
    )


@pytest.mark.parametrize("label", [0, 1])
def test_single_class_training_set_gives_constant_score(spark, label):
    model = fit_model(spark, [(f"{INSULTS[0]} {i}", label) for i in range(30)])
    scored_df = model.score(
        corpus.create_documents_df(spark, [(0, INSULTS[0]), (1, "other"), (2, None)])
    )
    assert [
        round(row.toxicity) for row in scored_df.select("toxicity").distinct().collect()
    ] == [label]


def test_samples_whole_texts_within_row_and_byte_limits_regardless_of_partitioning(
    spark,
):
    rows = [(f"{i:04d}", 0) for i in range(300)] + [
        (f"{i:0100d}", 1) for i in range(300)
    ]
    examples = spark.createDataFrame(
        [*rows, *rows, ("x" * 2000, 1)], "text string, label int"
    )
    sample = labelled_sample(examples, rows_per_label=50, bytes_per_label=1000)
    assert np.bincount(sample["label"].to_numpy()).tolist() == [50, 10]
    assert sample == labelled_sample(
        examples.repartition(3), rows_per_label=50, bytes_per_label=1000
    )


def test_query_is_accurate_on_held_out_labels(spark, recorded_dir):
    scored_by_id = {
        row.doc_id: row
        for row in queries.toxicity_scores(spark, recorded_dir).collect()
    }
    assert all(
        row.held_out == (zlib.crc32(b"%d" % doc_id) % 5 == 0)
        for doc_id, row in scored_by_id.items()
    )
    labelled = [
        (row["toxic"], scored_by_id[row["doc_id"]])
        for row in corpus.table(recorded_dir, "labels")
    ]
    y_true, y_pred = np.array(
        [(is_toxic, row.predicted) for is_toxic, row in labelled if row.held_out]
    ).T
    assert np.mean(y_true == y_pred) > max(0.9, np.mean(y_true == 0))
