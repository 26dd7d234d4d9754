"""Tests for source mixing by weighted fair queueing, checked against an iterative budget allocation."""

from __future__ import annotations

import random
from collections import Counter
from itertools import accumulate, cycle

import pytest

from driftline.llm import queries
from driftline.llm.mixing import mix_sources
from tests.llm import corpus
from tests.support.compare import assert_same_rows
from tests.support.plain import group_by_key


def compute_expected_targets(sizes: dict, weight_pattern=(5, 2, 1)) -> dict:
    weights = dict(
        zip(sorted(sizes, key=lambda name: (name is None, name)), cycle(weight_pattern))
    )
    capped: dict = {}
    while True:
        budget_per_weight = (1.5 * sum(sizes.values()) - sum(capped.values())) / sum(
            weights.values()
        )
        if not (
            over_cap := [
                name
                for name, weight in weights.items()
                if budget_per_weight * weight > 2 * sizes[name]
            ]
        ):
            return capped | {
                name: budget_per_weight * weight for name, weight in weights.items()
            }
        for name in over_cap:
            capped[name] = 2 * sizes[name]
            del weights[name]


def assert_matches_target_mix(accounts: list, rows: list[tuple]) -> None:
    """Assert that the number of words sampled from each source is close to its target.

    Each row in ``accounts`` must include ``source``. ``rows`` holds the input ``(doc_id, text, source)`` tuples.
    """
    sizes = group_by_key(
        (source, len(corpus.split_words(text))) for _, text, source in rows
    )
    targets = compute_expected_targets(
        {source: sum(doc_sizes) for source, doc_sizes in sizes.items()}
    )
    expected = (
        (id_, len(corpus.split_words(text)), sum(sizes[name]), float(targets[name]))
        for id_, text, name in rows
    )
    assert_same_rows(
        (
            (row["doc_id"], row["size"], row["source_size"], row["target"])
            for row in accounts
        ),
        expected,
    )
    assert all(row["taken"] in (0, row["size"], 2 * row["size"]) for row in accounts)
    for source, sampled_sizes in group_by_key(
        (row["source"], row["taken"]) for row in accounts
    ).items():
        assert (
            abs(sum(sampled_sizes) - targets[source])
            <= max(sizes[source]) + 0.03 * targets[source]
        )
    assert abs(sum(row["taken"] for row in accounts) - sum(targets.values())) <= max(
        map(max, sizes.values())
    )


def make_edge_case_rows() -> list[tuple]:
    rng = random.Random(1)
    sources = rng.choices(
        ["hot", "B", "a", "￿", "🙂", "", None], [20, 1, 5, 5, 9, 3, 4], k=900
    )
    rows = [
        (doc_id, corpus.generate_text(rng, rng.randint(1, 40)), source)
        for doc_id, source in enumerate(sources)
    ]
    rows += [(None, text, "hot") for text in corpus.EDGE_CASE_TEXTS] + [
        (1000, None, "mute")
    ]
    return [
        *rows,
        rows[0],
        (*rows[1][:2], "a"),
        (1001, corpus.generate_text(rng, 300), "hot"),
    ]


def documents(spark, rows: list[tuple]):
    return corpus.create_documents_df(
        spark, [(doc_id, text, None, source) for doc_id, text, source in rows]
    )


@pytest.mark.usefixtures("either_join")
def test_sources_approximate_capped_targets_regardless_of_partitioning(spark):
    rows = make_edge_case_rows()
    docs = corpus.with_conflicting_columns(documents(spark, rows), "taken", "epoch")
    mix = queries.training_mix(docs)
    assert_matches_target_mix(accounts := mix.accounts.collect(), rows)
    assert_same_rows(queries.training_mix(docs.repartition(3)).accounts, accounts)
    corpus.assert_conflicting_columns_preserved(mix.documents)
    assert sum(
        len(corpus.split_words(row.text)) for row in mix.documents.collect()
    ) == sum(row.taken for row in accounts)


def test_each_window_of_mix_matches_source_weights(spark):
    rows = [
        (doc_id, "five words in each text", "abc"[doc_id % 3]) for doc_id in range(900)
    ]
    mix = mix_sources(documents(spark, rows), {"a": 3, "b": 1}, budget_share=0.4)
    mixed_rows = mix.documents.orderBy("word_offset").collect()
    assert [row.word_offset for row in mixed_rows] == list(
        accumulate([5] * 359, initial=0)
    )
    for start in range(0, 360, 40):
        assert Counter(row.source for row in mixed_rows[start : start + 40]) == {
            "a": 30,
            "b": 10,
        }
    assert (ids := [row.doc_id for row in mixed_rows if row.source == "a"]) != sorted(
        ids
    )


def test_document_exceeding_total_budget_is_skipped_not_truncated(spark):
    rows = [(0, "word " * 200_000, "a"), (1, "two words", "b")]
    accounts = mix_sources(documents(spark, rows), [1], budget_share=0.1).accounts
    assert_same_rows(accounts.select("size", "taken"), [(200_000, 0), (2, 2)])


@pytest.mark.parametrize("rows", [[], [(0, None, None)]])
def test_input_without_words_returns_empty_mix(spark, rows):
    mix = queries.training_mix(documents(spark, rows))
    assert mix.documents.isEmpty()
    assert_same_rows(mix.accounts.select("target", "taken"), [(0.0, 0)] * len(rows))


def test_source_mix_query_matches_target_mix(spark, recorded_dir):
    rows = [
        (row["doc_id"], row["text"], row["source"])
        for row in corpus.table(recorded_dir)
    ]
    source_by_id = {doc_id: source for doc_id, _, source in rows}
    accounts = queries.source_mix(spark, recorded_dir).toArrow().to_pylist()
    assert_matches_target_mix(
        [row | {"source": source_by_id[row["doc_id"]]} for row in accounts], rows
    )
