"""Test the grouped prefix join against a brute-force comparison of all pairs."""

from __future__ import annotations

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations, pairwise

import pytest

from driftline.llm import jaccard_join, queries, shingles, sql
from driftline.llm.components import connected_components
from driftline.llm.jaccard_join import (
    drop_near_duplicates,
    similar_pairs,
    similarity_classes,
)
from tests.llm import corpus
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.duck import run_sql


def shingles_of(text: str | None, n_words: int = 5) -> frozenset:
    words = corpus.split_words(corpus.lower_ascii(text))
    starts = range(max(len(words) - n_words + 1, bool(words)))
    return frozenset(" ".join(words[start : start + n_words]) for start in starts)


def find_similar_pairs(
    sets: list[frozenset], threshold: float
) -> list[tuple[int, int]]:
    numerator, denominator = Fraction(str(threshold)).as_integer_ratio()
    pairs = combinations(
        (index for index, shingle_set in enumerate(sets) if shingle_set), 2
    )
    sizes = list(map(len, sets))
    return [
        (a, b)
        for a, b in pairs
        if len(sets[a] & sets[b]) * (numerator + denominator)
        >= (sizes[a] + sizes[b]) * numerator
    ]


def brute_force(rows: list[tuple], threshold: float = 0.75, n_words: int = 5):
    sets = [shingles_of(text, n_words) for _, text in rows]
    components = [{index} for index in range(len(rows))]
    for left, right in find_similar_pairs(sets, threshold):
        for index in (merged := components[left] | components[right]):
            components[index] = merged
    for (doc_id, _), shingle_set, members in zip(rows, sets, components):
        yield doc_id, len(shingle_set), min(
            {rows[index][0] for index in members} - {None}, default=None
        )


def make_edge_case_texts() -> list[str | None]:
    rng = random.Random(1)
    base, omitted_base, template = (corpus.generate_text(rng, 120) for _ in range(3))
    chain = [corpus.generate_text(rng, 60)]
    for _ in range(25):
        chain.append(corpus.apply_random_edits(rng, chain[-1], 1))
    texts = [
        *corpus.EDGE_CASE_TEXTS,
        *(
            "ONE",
            "one two",
            "One\ttwo\n",
            "one two two",
            "ä b",
            "Ä b",
            "w " * 9,
            "w " * 5,
            "w " * 4,
        ),
        *("a b c d e f g", "a b c d e f g h", "k l m n o p", "k l m n o p q"),
        *[base] * 5,
        *(corpus.apply_random_edits(rng, base, rng.randint(1, 6)) for _ in range(40)),
        *(
            corpus.apply_random_edits(rng, omitted_base, rng.randint(1, 3))
            for _ in range(40)
        ),
        *(
            f"{template} {corpus.generate_text(rng, rng.choice([5, 19, 19, 20, 30]))}"
            for _ in range(40)
        ),
        *chain,
        *(
            long_text := corpus.generate_text(rng, 30_000),
            corpus.apply_random_edits(rng, long_text, 50),
        ),
    ]
    rng.shuffle(texts)
    return texts


@pytest.fixture
def small_parts(monkeypatch):
    monkeypatch.setattr(jaccard_join, "TILE_GROUPS", 7)
    monkeypatch.setattr(shingles, "_BLOCK_BYTES", 40_000)


@pytest.mark.usefixtures("small_parts")
@pytest.mark.parametrize(
    ("threshold", "n_words", "comparisons"), [(0.75, 5, 32), (0.9, 2, 0)]
)
def test_similarity_classes_match_brute_force(
    spark, monkeypatch, threshold, n_words, comparisons
):
    monkeypatch.setattr(jaccard_join, "_COMPARISONS_PER_TOKEN", comparisons)
    rows = [
        *enumerate(make_edge_case_texts()),
        (3, "same id"),
        (3, "same id"),
        (None, "a b c d e f g"),
        (None, "no id"),
    ]
    docs = corpus.with_conflicting_columns(
        corpus.create_documents_df(spark, rows), "component_id"
    )
    result = similarity_classes(docs, threshold, n_words)
    expected = list(brute_force(rows, threshold, n_words))
    assert_same_rows(result.select("doc_id", "n_shingles", "component_id"), expected)
    corpus.assert_conflicting_columns_preserved(result)


@pytest.mark.usefixtures("small_parts")
def test_finds_all_similar_pairs_of_distinct_shingle_sets(spark):
    texts = make_edge_case_texts()
    sets = list(map(shingles_of, texts))
    members, edges = similar_pairs(
        corpus.create_documents_df(spark, list(enumerate(texts)))
    )
    degrees = Counter(
        index for edge in find_similar_pairs(sets, 0.75) for index in edge
    )
    expected = (
        (
            index,
            size,
            sets.index(sets[index]) if size else index,
            component,
            degrees[index],
        )
        for index, size, component in brute_force(list(enumerate(texts)))
    )
    assert_same_rows(members, expected)
    deduplicated_sets = [
        shingle_set if sets.index(shingle_set) == index else frozenset()
        for index, shingle_set in enumerate(sets)
    ]
    overlap_sizes = {
        (a, b): len(sets[a] & sets[b])
        for a, b in find_similar_pairs(deduplicated_sets, 0.75)
    }
    assert_same_rows(
        edges,
        ((a, b, n, n / len(sets[a] | sets[b])) for (a, b), n in overlap_sizes.items()),
    )


def test_large_cluster_needs_about_one_comparison_per_document(spark, monkeypatch):
    rng = random.Random(2)
    pair_counts = []
    original_verified = jaccard_join._PrefixJoin.verified

    def count_and_verify(join, pairs):
        pair_counts.append(pairs.count())
        return original_verified(join, pairs)

    monkeypatch.setattr(jaccard_join._PrefixJoin, "verified", count_and_verify)
    base = corpus.generate_text(rng, 150)
    texts = [
        base,
        *(corpus.apply_random_edits(rng, base, 2) for _ in range(500)),
        *(f"{base} end{i}" for i in range(500)),
    ]
    result = similarity_classes(
        corpus.create_documents_df(spark, list(enumerate(texts)))
    )
    assert result.filter("component_id = 0").count() == len(texts)
    assert sum(pair_counts) < 2 * len(texts)


def test_deduplication_keeps_one_row_per_similarity_class(spark):
    rows = [
        (2, "a b"),
        (1, "A  b"),
        (1, "A  b"),
        (None, "a b"),
        (None, "c"),
        (None, "c"),
    ]
    rows += [(3, None), (4, None), (3, "d")]
    deduplicated_df = drop_near_duplicates(
        corpus.with_conflicting_columns(corpus.create_documents_df(spark, rows))
    )
    assert_same_rows(
        deduplicated_df.select("doc_id", "text"),
        [(1, "A  b"), (None, "c"), (3, None), (4, None), (3, "d")],
    )
    corpus.assert_conflicting_columns_preserved(deduplicated_df)


def test_long_path_forms_one_connected_component(spark):
    nodes = random.Random(3).sample(range(200), 200)
    edges = spark.createDataFrame(
        [*pairwise(nodes), (500, 500), (301, 300), (300, 301)], "one long, other long"
    )
    assert_same_rows(
        connected_components(edges),
        [*((node, 0) for node in range(1, 200)), (301, 300)],
    )


def test_empty_input_returns_no_rows(spark):
    assert similarity_classes(corpus.create_documents_df(spark, [])).isEmpty()
    assert all(
        result.isEmpty()
        for result in similar_pairs(corpus.create_documents_df(spark, []))
    )


def test_near_duplicate_query_matches_brute_force(spark, recorded_dir):
    result = queries.near_duplicate_classes(spark, recorded_dir)
    assert_same_rows(result, brute_force(corpus.read_texts(recorded_dir)))
    assert_same_rows(
        result, collect_rows(run_sql(sql.NEAR_DUPLICATE_CLASSES, recorded_dir))
    )
