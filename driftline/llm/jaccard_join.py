"""Exact Jaccard similarity self-join on word shingles, implemented as a grouped prefix join.

Documents with the same set size and prefix form a *group*. Prefix, length and position filters run on pairs of groups.
Only the pairs that pass are expanded to their members, which are then verified against their full shingle sets.

A cluster of n near duplicates has O(n^2) links, but O(n) are enough to connect it. :func:`similarity_classes` therefore
first compares each document with one central candidate, then runs the full join only between documents that are not
yet known to be connected. :func:`similar_pairs` runs the full join on all documents.

All functions handle edge cases the same way. Words are split on ASCII whitespace and A-Z are lowercased. A text with
fewer than ``n_words`` words forms a single shingle. Null, empty or blank text has no shingles and matches nothing.
Texts are never truncated. The threshold is inclusive. Rows with null or duplicate ids are treated as separate
documents, and empty input produces an empty result. Shingles are compared by their 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from fractions import Fraction
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count_if,
    explode,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from driftline.llm.components import connected_components
from driftline.llm.frames import (
    KEY,
    Store,
    left_join_by_key,
    key_columns,
    keyed_texts,
    scratch_tables,
    with_arrow_columns,
)
from driftline.llm.shingles import shingle_profiles, shingle_sets
from driftline.storage import materialize, generate_unique_token

# Groups that share a token are salted into tiles of this size, spreading a frequent token across many tasks.
TILE_GROUPS = 512
# Run more single-candidate rounds while the full join would need more than this many comparisons per prefix token.
_COMPARISONS_PER_TOKEN = 32


class SimilarPairs(NamedTuple):
    """Similarity join result, in which documents with identical shingle sets share one representative.

    ``members`` has each row's ``doc_id``, ``n_shingles``, ``representative_id`` (minimum id with the same set),
    ``component_id`` (minimum id in its component) and ``n_links`` (count of other matching rows, including duplicates).
    ``links`` has ``left_id``, ``right_id``, ``n_common`` and ``jaccard`` for each matching pair of representatives.
    """

    members: DataFrame
    links: DataFrame


def similarity_classes(
    docs: DataFrame,
    threshold: float = 0.75,
    n_words: int = 5,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Cluster documents into connected components, linking pairs with at least ``threshold`` similarity.

    Each row is returned once, with two columns added or overwritten: ``n_shingles``, the size of its shingle set,
    and ``component_id``, the minimum id in its component, including its own (null if all ids are null).
    """
    classes = _assign_classes(docs, threshold, n_words, id_col, text_col)
    assignments = classes.select(
        *KEY, "n_shingles", col("first.doc_id").alias("component_id")
    )
    return left_join_by_key(docs, assignments, id_col, text_col)


def drop_near_duplicates(
    docs: DataFrame,
    threshold: float = 0.75,
    n_words: int = 5,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Deduplicate each :func:`similarity_classes` cluster to exactly one unchanged row with the minimum id."""
    key_col = f"work_{generate_unique_token()}"
    is_first = col("doc_id").eqNullSafe(col("first.doc_id")) & (
        col("text_hash") == col("first.text_hash")
    )
    first_keys = (
        _assign_classes(docs, threshold, n_words, id_col, text_col)
        .filter(is_first)
        .select(struct(*KEY).alias(key_col))
    )
    keyed_df = docs.withColumn(key_col, struct(*key_columns(id_col, text_col)))
    return (
        keyed_df.join(first_keys, key_col, "left_semi")
        .dropDuplicates([key_col])
        .drop(key_col)
    )


def similar_pairs(
    docs: DataFrame,
    threshold: float = 0.75,
    n_words: int = 5,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> SimilarPairs:
    """Find all pairs of distinct shingle sets with at least ``threshold`` similarity. Extra columns are ignored."""
    with _prefix_join(docs, threshold, n_words, id_col, text_col) as join:
        sets = join.store(
            join.profiles.groupBy("set_id").agg(
                F.min("doc_id").alias("name"), F.count("*").alias("n")
            )
        )
        singletons = join.members.withColumn("component", col("set_id"))
        postings = join.postings(singletons)
        links = join.store(
            join.verified(
                join.all_candidates(
                    singletons, postings, join.store(_token_statistics(postings))
                )
            )
        )
        members = join.profiles.join(
            join.store(_with_component_stats(sets, links, join.store)), "set_id", "left"
        ).select(
            "doc_id",
            col("size").alias("n_shingles"),
            coalesce("name", "doc_id").alias("representative_id"),
            coalesce("least_name", "doc_id").alias("component_id"),
            zeroifnull("n_links").alias("n_links"),
        )
        doc_ids = sets.select("set_id", "name")
        doc_links = links.join(doc_ids.toDF("left", "one"), "left").join(
            doc_ids.toDF("right", "other"), "right"
        )
        ids = sort_array(array("one", "other"))
        links = doc_links.select(
            ids[0].alias("left_id"), ids[1].alias("right_id"), "n_common", "jaccard"
        )
        return SimilarPairs(materialize(members), materialize(links))


def _with_component_stats(sets: DataFrame, links: DataFrame, store: Store) -> DataFrame:
    """Add ``least_name`` (minimum id in the set's component) and ``n_links`` (degree of each of its ``n`` rows)."""
    labelled = _with_component_labels(
        sets, connected_components(links.select("left", "right"), store)
    )
    min_ids = store(
        labelled.groupBy("component").agg(F.min("name").alias("least_name"))
    )
    adjacency = (
        links.select("left", "right")
        .union(links.select("right", "left"))
        .toDF("own", "set_id")
    )
    degrees = (
        adjacency.join(sets, "set_id")
        .groupBy(col("own").alias("set_id"))
        .agg(F.sum("n").alias("n_around"))
    )
    joined = labelled.join(min_ids, "component").join(degrees, "set_id", "left")
    return joined.withColumn("n_links", col("n") - 1 + zeroifnull("n_around"))


def _assign_classes(
    docs: DataFrame, threshold: float, n_words: int, id_col: str, text_col: str
) -> DataFrame:
    """Return each document key with its ``n_shingles`` and ``first``, the key of its cluster's canonical document."""
    with _prefix_join(docs, threshold, n_words, id_col, text_col) as join:
        sort_key = struct(col("doc_id").isNull().alias("unnamed"), *KEY)
        doc_sizes = join.profiles.select(
            *KEY, col("size").alias("n_shingles"), "set_id"
        )
        labelled = _with_component_labels(
            doc_sizes.filter("n_shingles > 0"), join.components()
        )
        first_keys = join.store(
            labelled.groupBy("component").agg(F.min(sort_key).alias("first"))
        )
        empty_docs = doc_sizes.filter("n_shingles = 0").withColumn("first", sort_key)
        return materialize(
            labelled.join(first_keys, "component")
            .drop("component")
            .unionByName(empty_docs)
            .distinct()
        )


@contextmanager
def _prefix_join(
    docs: DataFrame, threshold: float, n_words: int, id_col: str, text_col: str
) -> Iterator[_PrefixJoin]:
    if not 0 < threshold <= 1 or n_words < 1:
        raise ValueError("threshold must lie in (0, 1] and n_words must be positive")
    exact_threshold = Fraction(threshold).limit_denominator(1_000_000)
    with scratch_tables(docs.sparkSession) as store:
        profiles = store(
            shingle_profiles(
                keyed_texts(docs, id_col, text_col), n_words, exact_threshold
            )
        )
        sets = store(
            profiles.filter(col("group_id").isNotNull())
            .drop(*KEY)
            .dropDuplicates(["set_id"])
        )
        groups = store(sets.drop("set_id", "text").dropDuplicates(["group_id"]))
        yield _PrefixJoin(exact_threshold, n_words, store, profiles, sets, groups)


@dataclass(frozen=True)
class _PrefixJoin:
    """Stages of the prefix join. ``profiles`` has one row per document, ``sets`` one per distinct candidate set."""

    threshold: Fraction
    n_words: int
    store: Store
    profiles: DataFrame
    sets: DataFrame
    groups: DataFrame

    @property
    def members(self) -> DataFrame:
        return self.sets.select("set_id", "group_id")

    def components(self) -> DataFrame:
        """Map each set id (``node``) to its ``component``, omitting the minimum set id of each component."""
        labels = self.sets.select(
            col("set_id").alias("node"), col("set_id").alias("component")
        ).limit(0)
        previous_cost = float("inf")
        for iteration in count():
            labels = self._joined(
                labels,
                self._single_partners(
                    _with_component_labels(self.members, labels), iteration
                ),
            )
            members = self.store(_with_component_labels(self.members, labels))
            postings = self.postings(members)
            token_stats = self.store(_token_statistics(postings))
            cost, n_postings = token_stats.agg(
                F.sum(col("outside").cast("double") * col("early")), F.sum("total")
            ).first()
            if not cost:
                return labels
            if (
                cost <= _COMPARISONS_PER_TOKEN * n_postings
                or cost > 0.75 * previous_cost
            ):
                return self._joined(
                    labels, self.all_candidates(members, postings, token_stats)
                )
            previous_cost = cost

    def postings(self, members: DataFrame) -> DataFrame:
        """Build the inverted index: one row per prefix token for each (group, component) pair in ``members``."""
        group_components = members.select("group_id", "component").distinct()
        return self._by_token(
            self.groups.join(group_components, "group_id"), "component"
        )

    def all_candidates(
        self, members: DataFrame, postings: DataFrame, token_stats: DataFrame
    ) -> DataFrame:
        """Generate all cross-component pairs of members whose groups pass the filters.

        A token's largest component is never joined to itself, and at least one posting in each pair must be early.
        """
        early_tiles, late_tiles = (
            ceil(n / TILE_GROUPS) for n in (col("early"), col("total") - col("early"))
        )
        is_early = col("is_early")
        salt = xxhash64("group_id", "component")
        index_tile = when(is_early, pmod(salt, early_tiles)).otherwise(
            early_tiles + pmod(salt, late_tiles)
        )
        probe_tiles = sequence(
            lit(0), early_tiles + when(is_early, late_tiles).otherwise(0) - 1
        )
        in_largest = col("component") == col("largest")
        posting = struct("group_id", "component", "size", "rest")

        enriched = self.store(postings.join(token_stats, "token"))
        index_df = enriched.select(
            "token",
            index_tile.alias("tile"),
            posting.alias("b"),
            in_largest.alias("is_inside"),
        )
        probe_df = enriched.filter(~in_largest).select(
            "token", explode(probe_tiles).alias("tile"), posting.alias("a")
        )
        is_canonical_order = col("is_inside") | (
            col("a.component") < col("b.component")
        )
        candidates = probe_df.join(index_df, ["token", "tile"]).filter(
            is_canonical_order & self._may_link("a", "b")
        )
        pairs = candidates.select(
            "a.group_id", "a.component", "b.group_id", "b.component"
        )
        pairs = pairs.toDF(
            "left_group", "left_component", "right_group", "right_component"
        ).distinct()
        for side in ("left", "right"):
            join_keys = [f"{side}_group", f"{side}_component"]
            pairs = pairs.join(
                members.select("set_id", "group_id", "component").toDF(
                    side, *join_keys
                ),
                join_keys,
            )
        return pairs.select("left", "right")

    def verified(self, pairs: DataFrame) -> DataFrame:
        """Return the (``left``, ``right``) set pairs whose exact Jaccard similarity meets the threshold."""
        n_words = self.n_words

        def compute_overlap(left_texts: pa.Array, right_texts: pa.Array) -> tuple:
            texts = pa.concat_arrays([left_texts, right_texts]).dictionary_encode()
            sets = shingle_sets(texts.dictionary, n_words)
            set_pairs = [
                (sets[left], sets[right])
                for left, right in texts.indices.to_numpy().reshape(2, -1).T
            ]
            n_common = np.array(
                [
                    len(np.intersect1d(left, right, assume_unique=True))
                    for left, right in set_pairs
                ]
            )
            return (
                n_common,
                np.array([len(left) + len(right) for left, right in set_pairs])
                - n_common,
            )

        for side in ("left", "right"):
            pairs = pairs.join(
                self.sets.select("set_id", "text").toDF(side, f"{side}_text"), side
            )
        overlaps = with_arrow_columns(
            pairs,
            ["left_text", "right_text"],
            "n_common long, n_either long",
            compute_overlap,
        )
        n_common = col("n_common")
        n_union = col("n_either")
        matches = overlaps.filter(
            n_common * self.threshold.denominator >= n_union * self.threshold.numerator
        )
        return matches.select(
            "left", "right", "n_common", (n_common / n_union).alias("jaccard")
        )

    def _single_partners(self, members: DataFrame, iteration: int) -> DataFrame:
        """Pick at most one candidate per member, from the best group that ranks first for one of its prefix tokens.

        The first iteration ranks groups by prefix frequency, which favours the original in a cluster of near
        duplicates. Later iterations rank them by a seeded hash.
        """
        priority = (
            xxhash64("group_id", lit(iteration)) if iteration else col("commonness")
        )
        postings = self._by_token(self.groups.withColumn("merit", priority), "merit")
        postings = postings.select(
            "token", struct("merit", "group_id", "size", "rest").alias("own")
        )
        top_postings = self.store(
            postings.groupBy("token").agg(F.max("own").alias("lead"))
        )
        candidates = postings.join(top_postings, "token").filter(
            self._may_link("own", "lead")
        )
        best_groups = candidates.groupBy("own.group_id").agg(
            F.max("lead")["group_id"].alias("partner")
        )
        sort_key = struct(xxhash64("set_id", lit(iteration)), "set_id", "component")
        representatives = self.store(
            members.groupBy(col("group_id").alias("partner")).agg(
                F.min(sort_key).alias("delegate")
            )
        )
        pairs = members.join(best_groups.join(representatives, "partner"), "group_id")
        unconnected_pairs = pairs.filter(col("component") != col("delegate.component"))
        return unconnected_pairs.select(
            col("set_id").alias("left"), col("delegate.set_id").alias("right")
        )

    def _joined(self, labels: DataFrame, candidates: DataFrame) -> DataFrame:
        """Verify the candidate pairs and return the component labels updated with the new links."""
        links = self.store(self.verified(candidates).select("left", "right"))
        return (
            connected_components(links.union(labels), self.store)
            if links.count()
            else labels
        )

    def _by_token(self, groups: DataFrame, extra_col: str) -> DataFrame:
        """Explode prefixes into one row per token. ``rest`` counts the set's shingles from that token onwards.

        A token ``is_early`` if ``rest`` is large enough to match a set of the same size. The first token shared by two
        matching sets is always early in the smaller set.
        """
        tokens = groups.select(
            "group_id",
            "size",
            "shared",
            extra_col,
            posexplode("prefix").alias("place", "token"),
        )
        remaining = col("shared") - col("place")
        is_early = self._suffices(remaining, 2 * col("size"))
        return tokens.select(
            "token",
            "group_id",
            "size",
            extra_col,
            remaining.alias("rest"),
            is_early.alias("is_early"),
        )

    def _may_link(self, left_col: str, right_col: str) -> Column:
        """Build the position filter for two postings of the same token. It subsumes the length filter."""
        max_overlap = least(f"{left_col}.rest", f"{right_col}.rest")
        return self._suffices(
            max_overlap, col(f"{left_col}.size") + col(f"{right_col}.size")
        )

    def _suffices(self, overlap: Column, total_size: Column) -> Column:
        numerator, denominator = self.threshold.as_integer_ratio()
        return overlap * (numerator + denominator) >= total_size * numerator


def _with_component_labels(rows: DataFrame, labels: DataFrame) -> DataFrame:
    joined = rows.join(labels.withColumnRenamed("node", "set_id"), "set_id", "left")
    return joined.withColumn("component", coalesce("component", "set_id"))


def _token_statistics(postings: DataFrame) -> DataFrame:
    """Count postings per token that may link components: total, early and outside the largest component."""
    by_component = postings.groupBy("token", "component").agg(
        F.count("*").alias("n"), count_if("is_early").alias("early")
    )
    token_stats = by_component.groupBy("token").agg(
        F.sum("n").alias("total"),
        F.sum("early").alias("early"),
        (F.sum("n") - F.max("n")).alias("outside"),
        F.max(struct("n", "component"))["component"].alias("largest"),
    )
    return token_stats.filter("outside > 0 AND early > 0")
