"""Tests for the pivot-distance index, checked against brute-force search. Matching results imply a recall of 1."""

from __future__ import annotations

import math
from operator import mul

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from driftline.llm import queries, sql
from driftline.llm.vector_search import PivotIndex, quantize
from tests.llm import corpus
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.duck import run_sql


def brute_force(rows: list[tuple], k: int, every: int):
    def is_valid_vector(vector) -> bool:
        return vector is not None and all(
            x is not None and abs(x) < 2**55 for x in vector
        )

    valid_rows = [
        (id_, [math.floor(256 * x) for x in vec])
        for id_, vec in rows
        if id_ is not None and is_valid_vector(vec)
    ]
    for query_id, query in (row for row in valid_rows if row[0] % every == 0):
        dot_products = (
            (sum(map(mul, query, vec)), vec_id)
            for vec_id, vec in valid_rows
            if vec_id != query_id
        )
        ranked = sorted(
            (-max(min(score, 2**63 - 1), 1 - 2**63), vec_id)
            for score, vec_id in dot_products
        )
        yield from (
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(ranked[:k], 1)
        )


def create_vectors_df(spark, rows: list[tuple]):
    ids, values = zip(*rows) if rows else ((), ())
    table = pa.table(
        {
            "vec_id": pa.array(ids, pa.int64()),
            "raw": pa.array(values, pa.list_(pa.float64())),
        }
    )
    quantized_df = spark.createDataFrame(table).withColumn(
        "vector", quantize(col("raw"))
    )
    return corpus.with_conflicting_columns(quantized_df, "score", "rank")


def make_clustered_vectors(n_rows: int, scales=(1.0,)) -> list[tuple]:
    rng = np.random.default_rng(1)
    points = rng.normal(size=(12, 8))[rng.integers(12, size=n_rows)] + rng.normal(
        0, 0.1, (n_rows, 8)
    )
    return list(enumerate((points * rng.choice(scales, (n_rows, 1))).tolist()))


@pytest.mark.parametrize("largest", [1.0, 1e7])
def test_top_k_is_exact_with_ties_duplicates_and_edge_case_vectors(spark, largest):
    rows = make_clustered_vectors(1200, scales=(0.01, 1.0, 3.0, largest))
    rows += [(2000 + i, rows[0][1]) for i in range(600)]
    edge_cases = [
        None,
        [],
        [0.0] * 8,
        [1.0, None],
        [math.nan],
        [math.inf, 0.0],
        [1e30],
        [-0.001],
        [1.0] * 11,
    ]
    rows += [(-50 * i, vector) for i, vector in enumerate(edge_cases, 1)] + [
        (None, [9.0] * 8),
        rows[50],
        rows[7],
    ]
    vectors_df = create_vectors_df(spark, rows)
    result = PivotIndex.build(vectors_df, page_rows=100).search(
        vectors_df.filter("vec_id % 50 = 0"), k=5
    )
    assert_same_rows(result, brute_force(rows, k=5, every=50))


def test_bounds_prune_most_annuli_for_clustered_vectors(spark):
    rows = make_clustered_vectors(3000)
    index = PivotIndex.build(create_vectors_df(spark, rows))
    kth_scores = np.array(
        [score for _, rank, _, score in brute_force(rows, k=5, every=100) if rank == 5]
    )
    bounds = index.annuli.bounds(
        np.floor(256 * np.array([vector for _, vector in rows[::100]]))
    )
    assert (bounds >= kth_scores[:, None]).mean() < 0.25


@pytest.mark.parametrize("n_rows", [0, 1, 3])
def test_returns_all_neighbours_when_fewer_than_k_rows(spark, n_rows):
    vectors_df = create_vectors_df(spark, rows := make_clustered_vectors(n_rows))
    assert_same_rows(
        PivotIndex.build(vectors_df).search(vectors_df, k=5),
        brute_force(rows, k=5, every=1),
    )


def test_query_matches_brute_force_and_duckdb(spark, recorded_dir):
    rows = [
        (row["vec_id"], row["embedding"])
        for row in corpus.table(recorded_dir, "embeddings")
    ]
    result = queries.nearest_vectors(spark, recorded_dir)
    assert result.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "bigint"),
    ]
    assert_same_rows(result, brute_force(rows, k=5, every=50))
    assert_same_rows(result, collect_rows(run_sql(sql.NEAREST_VECTORS, recorded_dir)))
