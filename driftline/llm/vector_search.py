"""Exact top-k search by inner product, on a pivot-distance index.

Each vector is keyed by its nearest pivot and its distance to it. A pivot's vectors are bucketed by distance into
annuli, and each annulus is stored in pages of bounded size. By the triangle inequality, an annulus' inner and outer
radii give a lower bound on its distance to a query, and so an upper bound on its scores. A query probes annuli in
descending order of bound, in rounds of increasing size, and stops when no remaining annulus can reach its k-th score.

Pivots and radii are fitted on a bounded sample. They affect pruning, never the results: most annuli are skipped for
clustered vectors, while none are for high-dimensional uniform noise.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    collect_list,
    count,
    desc,
    explode,
    floor,
    forall,
    greatest,
    isnotnull,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from driftline.llm import blocks
from driftline.llm.frames import map_batches, with_arrow_columns
from driftline.plans.sizing import create_local_dataframe
from driftline.storage import materialize

# The annulus rank, by score bound, at which each probe round (wave) ends. A final round covers the remaining annuli.
_WAVE_ENDS = (4, 32)
_BLOCK_COMPONENTS = 1 << 16
_PIVOT_PASSES = 6
# Bounds are computed in floating point, so they are widened by this fraction of the squared norms involved.
_ROUNDING_TOLERANCE = 1e-6
_NO_SCORE, _MAX_SCORE = -(2**63), 2**63 - 1
_MATCHES_SCHEMA = "query_no long, query_id long, vec_id long, score long"


def quantize(vector: Column, scale: float = 256) -> Column:
    """Quantize each component as ``floor(scale * x)``, or null if it is null, non-finite or overflows 64 bits."""
    scaled = transform(vector, lambda x: x.cast("double") * scale)
    return transform(scaled, lambda x: when(F.abs(x) < 2.0**63, floor(x)))


@dataclass(frozen=True)
class Annuli:
    """Index metadata: the pivots, and arrays with one entry per non-empty annulus."""

    pivots: np.ndarray
    annulus: np.ndarray
    pivot: np.ndarray
    inner: np.ndarray
    outer: np.ndarray
    longest: np.ndarray
    n_pages: np.ndarray

    @property
    def width(self) -> int:
        return self.pivots.shape[1]

    def bounds(self, queries: np.ndarray) -> np.ndarray:
        """Return an upper bound on the score for each query and annulus."""
        queries = queries.astype(np.float64)
        squared_norms = np.square(queries).sum(axis=1, keepdims=True)
        pivot_distances = _distances(queries, self.pivots)[:, self.pivot]
        min_distance = np.maximum(
            np.maximum(pivot_distances - self.outer, self.inner - pivot_distances), 0
        )
        distance_bound = (squared_norms + self.longest**2 - min_distance**2) / 2
        # These two bounds are tighter when vector norms vary.
        radius_bound = (queries @ self.pivots.T)[:, self.pivot] + np.sqrt(
            squared_norms
        ) * self.outer
        norm_bound = np.sqrt(squared_norms) * self.longest
        tolerance = _ROUNDING_TOLERANCE * (
            squared_norms + (self.longest + self.outer) ** 2
        )
        return np.maximum(
            np.minimum(np.minimum(distance_bound, radius_bound), norm_bound)
            + tolerance,
            -_MAX_SCORE,
        )


@dataclass(frozen=True)
class PivotIndex:
    """An index of integer vectors, such as those produced by :func:`quantize`.

    Indexed rows and queries are dropped if their id, vector or any component is null. Short vectors are zero-padded,
    and scores that overflow 64 bits are clamped. Rows with duplicate ids or vectors are not deduplicated. Other
    columns are ignored.
    """

    annuli: Annuli
    pages: DataFrame

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        max_pivots: int = 256,
        annuli_per_pivot: int = 4,
        page_rows: int = 2048,
        sample_rows: int = 8192,
        id_col: str = "vec_id",
        vector_col: str = "vector",
    ) -> PivotIndex:
        """Build the index. Only ``sample_rows`` vectors and one row per annulus are collected to the driver."""
        valid_df = _filter_valid_vectors(vectors, id_col, vector_col)
        n_rows, width = valid_df.agg(
            count("*"), greatest(F.max(size("vector")), lit(1))
        ).first()
        sampled = (
            valid_df.orderBy(xxhash64("vec_id", "vector"))
            .limit(sample_rows)
            .toArrow()["vector"]
            .combine_chunks()
        )
        sample_matrix = (
            _to_padded_matrix(sampled, width).astype(np.float64)
            if n_rows
            else np.zeros((1, width))
        )
        pivots = _choose_pivots(
            sample_matrix, min(max_pivots, math.isqrt(n_rows) // 4 + 1)
        )
        radii = _choose_radii(sample_matrix, pivots, annuli_per_pivot)

        def assign_annuli(block: pa.Array) -> tuple:
            points = _to_padded_matrix(block, width).astype(np.float64)
            pivot, distance = _nearest_pivots(points, pivots)
            annulus_offset = (distance[:, None] > radii[pivot]).sum(axis=1)
            return (
                pivot * annuli_per_pivot + annulus_offset,
                pivot,
                distance,
                np.linalg.norm(points, axis=1),
            )

        key_schema = "annulus int, pivot int, distance double, length double"
        keyed_df = materialize(
            with_arrow_columns(
                valid_df, ["vector"], key_schema, assign_annuli, _BLOCK_COMPONENTS
            )
        )
        stats_df = keyed_df.groupBy("annulus", "pivot").agg(
            F.min("distance").alias("inner"),
            F.max("distance").alias("outer"),
            F.max("length").alias("longest"),
            ceil(count("*") / page_rows).alias("n_pages"),
        )
        stats = stats_df.toArrow().sort_by("annulus")
        annuli = Annuli(
            pivots, **{name: stats[name].to_numpy() for name in stats.column_names}
        )

        # Assign pages by id hash so that duplicates of one vector are spread across pages.
        page_counts_df = broadcast(
            vectors.sparkSession.createDataFrame(stats.select(["annulus", "n_pages"]))
        )
        paged_df = keyed_df.join(page_counts_df, "annulus").withColumn(
            "page", pmod(xxhash64("vec_id"), "n_pages")
        )
        pages_df = paged_df.groupBy("annulus", "page").agg(
            sort_array(collect_list(struct("vec_id", "vector"))).alias("rows")
        )
        return cls(annuli, materialize(pages_df))

    def search(
        self,
        queries: DataFrame,
        k: int,
        id_col: str = "vec_id",
        vector_col: str = "vector",
    ) -> DataFrame:
        """Return up to ``k`` top matches by inner product for each query, excluding rows with the query's id.

        The result has ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``, with ties broken by ascending
        ``vec_id``. It is empty if there are no queries or indexed rows. Queries are joined to pages in blocks;
        neither side is broadcast.
        """
        if k < 1:
            raise ValueError("k must be positive")
        annuli = self.annuli

        def rank_annuli(block: pa.Array) -> list:
            return [
                list(
                    np.argsort(-annuli.bounds(_to_padded_matrix(block, annuli.width)))[
                        :, : _WAVE_ENDS[-1]
                    ]
                )
            ]

        numbered_df = _filter_valid_vectors(queries, id_col, vector_col).withColumn(
            "query_no", monotonically_increasing_id()
        )
        routed_df = with_arrow_columns(
            numbered_df,
            ["vector"],
            "first_annuli array<long>",
            rank_annuli,
            _BLOCK_COMPONENTS,
        )
        prepared_df = materialize(routed_df.withColumnRenamed("vec_id", "query_id"))
        top_k_df = _top_k(
            create_local_dataframe(
                queries.sparkSession, [], StructType.fromDDL(_MATCHES_SCHEMA)
            ),
            k,
        )
        starts = [start for start in (0, *_WAVE_ENDS) if start < len(annuli.annulus)]
        for start, end in zip(starts, [*starts[1:], None]):
            thresholds_df = top_k_df.filter(col("rank") == k).select(
                "query_no", col("score").alias("to_beat")
            )
            candidates_df = self._wave(
                prepared_df.join(thresholds_df, "query_no", "left"),
                slice(start, end),
                k,
            )
            top_k_df = materialize(
                _top_k(top_k_df.drop("rank").unionByName(candidates_df), k)
            )
        return top_k_df.select("query_id", "rank", "vec_id", "score")

    def _wave(self, queries: DataFrame, ranks: slice, k: int) -> DataFrame:
        query_block_type = "array<struct<query_no: long, query_id: long, vector: array<long>, to_beat: long>>"
        plan_probes = partial(_plan_probes, annuli=self.annuli, ranks=ranks)
        probes_df = map_batches(
            queries,
            plan_probes,
            f"annulus int, n_pages long, visitors {query_block_type}",
        )
        probes_df = probes_df.withColumn(
            "page", explode(sequence(lit(0), col("n_pages") - 1))
        )
        tiles_df = probes_df.join(self.pages.hint("merge"), ["annulus", "page"]).select(
            "visitors", "rows"
        )
        return map_batches(
            tiles_df,
            partial(_score_tiles, width=self.annuli.width, k=k),
            _MATCHES_SCHEMA,
        )


def _filter_valid_vectors(
    vectors: DataFrame, id_col: str, vector_col: str
) -> DataFrame:
    df = vectors.select(
        col(id_col).cast("long"), col(vector_col).cast("array<long>")
    ).toDF("vec_id", "vector")
    return df.filter(col("vec_id").isNotNull() & forall("vector", isnotnull))


def _top_k(matches: DataFrame, k: int) -> DataFrame:
    """Keep the top ``k`` matches per query. Spark also applies this limit in each task before the shuffle."""
    rank = row_number().over(
        Window.partitionBy("query_no").orderBy(desc("score"), "vec_id")
    )
    return matches.withColumn("rank", rank).filter(col("rank") <= k)


def _plan_probes(
    batches: Iterable[pa.RecordBatch], annuli: Annuli, ranks: slice
) -> Iterator[tuple]:
    """Yield the queries that should probe each annulus, one row per query block and annulus.

    A query probes an annulus if it is ranked within ``ranks`` and its bound reaches the query's score threshold.
    """
    for block in blocks.iter_blocks(batches, "vector", _BLOCK_COMPONENTS):
        thresholds = block["to_beat"].fill_null(_NO_SCORE)
        bounds = annuli.bounds(_to_padded_matrix(block["vector"], annuli.width))
        top_annuli = block["first_annuli"].flatten().to_numpy().reshape(len(block), -1)
        # The final round is open-ended: it covers every annulus that earlier rounds did not.
        is_last = ranks.stop is None
        mask = np.full(bounds.shape, is_last)
        np.put_along_axis(
            mask,
            top_annuli[:, : ranks.start] if is_last else top_annuli[:, ranks],
            not is_last,
            axis=1,
        )
        mask &= bounds >= thresholds.to_numpy()[:, None]
        queries = (
            block.select(["query_no", "query_id", "vector"])
            .append_column("to_beat", thresholds)
            .to_struct_array()
        )
        for annulus_idx in np.flatnonzero(mask.any(axis=0)):
            probe_queries = queries.filter(mask[:, annulus_idx])
            query_block = pa.ListArray.from_arrays(
                [0, len(probe_queries)], probe_queries
            )
            yield annuli.annulus[[annulus_idx]], annuli.n_pages[
                [annulus_idx]
            ], query_block


def _score_tiles(
    batches: Iterable[pa.RecordBatch], width: int, k: int
) -> Iterator[tuple]:
    for batch in batches:
        matches = []
        for query_block, page in zip(batch["visitors"], batch["rows"]):
            (query_nos, query_ids, queries, thresholds), (ids, vectors) = (
                query_block.values.flatten(),
                page.values.flatten(),
            )
            query_nos, query_ids, thresholds, ids = (
                arr.to_numpy() for arr in (query_nos, query_ids, thresholds, ids)
            )
            scores = _inner_products(
                _to_padded_matrix(queries, width), _to_padded_matrix(vectors, width)
            )
            scores[query_ids[:, None] == ids] = _NO_SCORE
            active_idx = np.arange(len(query_nos))
            for _ in range(min(k, len(ids))):
                # Pages are sorted by id, so argmax breaks ties by the smallest id.
                best_idx = scores.argmax(axis=1)
                best_scores = scores[np.arange(len(active_idx)), best_idx]
                is_candidate = (best_scores > _NO_SCORE) & (
                    best_scores >= thresholds[active_idx]
                )
                active_idx = active_idx[is_candidate]
                best_idx = best_idx[is_candidate]
                scores = scores[is_candidate]
                matches.append(
                    (
                        query_nos[active_idx],
                        query_ids[active_idx],
                        ids[best_idx],
                        best_scores[is_candidate],
                    )
                )
                scores[np.arange(len(active_idx)), best_idx] = _NO_SCORE
        yield tuple(map(np.concatenate, zip(*matches)))


def _inner_products(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Compute exact inner products. Floating point is much faster, and exact as long as no sum exceeds 53 bits."""
    max_abs_sum = (
        int(np.abs(queries).max()) * int(np.abs(vectors).max()) * queries.shape[1]
    )
    if max_abs_sum < 2**53:
        return (queries.astype(np.float64) @ vectors.astype(np.float64).T).astype(
            np.int64
        )
    if max_abs_sum <= _MAX_SCORE:
        return queries @ vectors.T
    return (
        (queries.astype(object) @ vectors.astype(object).T)
        .clip(-_MAX_SCORE, _MAX_SCORE)
        .astype(np.int64)
    )


def _to_padded_matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """Return one zero-padded row per vector. Components past ``width`` would be multiplied by zero and are dropped."""
    sizes = blocks.value_lengths(vectors)
    matrix = np.zeros((len(sizes), max(width, sizes.max(initial=0))), np.int64)
    matrix[np.arange(matrix.shape[1]) < sizes[:, None]] = vectors.flatten().to_numpy()
    return matrix[:, :width]


def _distances(points: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    sq_distances = (
        np.square(points).sum(axis=1, keepdims=True)
        + np.square(pivots).sum(axis=1)
        - 2 * points @ pivots.T
    )
    return np.sqrt(np.maximum(sq_distances, 0))


def _nearest_pivots(
    points: np.ndarray, pivots: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    pivot = _distances(points, pivots).argmin(axis=1)
    return pivot, np.linalg.norm(points - pivots[pivot], axis=1)


def _choose_pivots(sample: np.ndarray, n_pivots: int) -> np.ndarray:
    """Return k-means centroids, rounded so that products with them are reproducible across machines."""
    distinct = np.unique(sample, axis=0)
    pivots = np.random.default_rng(0).permutation(distinct)[:n_pivots]
    for _ in range(_PIVOT_PASSES):
        membership = (
            _nearest_pivots(sample, pivots)[0] == np.arange(len(pivots))[:, None]
        )
        membership = membership[membership.any(axis=1)]
        pivots = membership @ sample / membership.sum(axis=1, keepdims=True)
    return np.round(pivots)


def _choose_radii(sample: np.ndarray, pivots: np.ndarray, n_annuli: int) -> np.ndarray:
    """Return the distance quantiles that split each pivot's vectors into equal-sized buckets."""
    pivot, distance = _nearest_pivots(sample, pivots)
    quantiles = np.arange(1, n_annuli) / n_annuli
    return np.array(
        [
            np.quantile(np.append(distance[pivot == i], 0), quantiles)
            for i in range(len(pivots))
        ]
    )
