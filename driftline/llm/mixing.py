"""Mixing sources to target weights using weighted fair queueing.

Each source is a queue of documents in pseudorandom order. A document's *virtual finish time* is its source's cumulative
word count up to and including that document, divided by the source's target. Sorting by finish time interleaves the
sources so that every segment of the mix has the target proportions, and the mix is truncated at the word budget.
Running totals are computed over range partitions of a global sort, so no task has to hold an entire source.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    collect_list,
    explode,
    least,
    lit,
    regexp_count,
    struct,
    try_divide,
    when,
    xxhash64,
)

from driftline.llm.frames import (
    KEY,
    WORD,
    left_join_by_key,
    keyed_texts,
    unpack,
    with_running_totals,
)
from driftline.plans.sizing import broadcast_if_small, repartition_if_small
from driftline.storage import materialize, generate_unique_token


class Mix(NamedTuple):
    """Sampled documents and their sampling statistics. Added columns replace any with the same names.

    ``documents`` has one row for each time an input row is sampled, with its zero-based ``epoch`` and its
    ``word_offset`` in the mix. ``accounts`` has one row per input row, with its word count (``size``), its source's
    ``source_size`` and ``target``, and the number of words sampled from it (``taken``).
    """

    documents: DataFrame
    accounts: DataFrame


def mix_sources(
    docs: DataFrame,
    weights: Mapping[str | None, float] | Sequence[float],
    budget_share: float = 1.0,
    max_epochs: int = 1,
    seed: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> Mix:
    """Sample ``budget_share`` times the corpus word count, split across sources in proportion to their weights.

    ``weights`` is either a mapping by source name (missing sources get 0) or a sequence that is cycled over the sources
    in name order, nulls last. Each source is capped at ``max_epochs`` times its size, and any shortfall is
    redistributed to the others. Each source ends up within about one document of its target. The result is
    deterministic for a given input and seed.

    Words are split on ASCII whitespace. Null texts and texts without words are never sampled, and long texts are never
    truncated. A null source is treated as its own source. Rows with null or duplicate IDs are separate documents, but
    rows with the same ID, text and source are sampled together. Ties in finish time are broken by source, then by
    shuffled order. Empty input produces an empty mix.
    """
    weight_values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if (
        not weight_values
        or min(weight_values) < 0
        or budget_share < 0
        or max_epochs < 1
    ):
        raise ValueError(
            "Give at least one weight and one epoch, and no negative weight or budget"
        )
    # Include the source in the key so rows that differ only by source are distinct documents.
    key_col, samples_col = (f"work_{generate_unique_token()}" for _ in range(2))
    keyed_df = docs.withColumn(
        key_col, struct(col(id_col).alias("id"), col(source_col).alias("source"))
    )
    sizes_df = keyed_texts(repartition_if_small(keyed_df), key_col, text_col).select(
        *KEY, count_words(col("text")).alias("size")
    )
    queue_df = (
        sizes_df.groupBy(*KEY, "size")
        .agg(F.sum("size").alias("words"))
        .withColumn("source", col("doc_id.source"))
    )
    queue_order = [col("source").asc_nulls_last(), xxhash64(lit(seed), *KEY), *KEY]
    queue_df = materialize(with_running_totals(queue_df, queue_order, sent="words"))

    sources_df = queue_df.groupBy("source").agg(
        F.sum("words").alias("source_size"),
        F.min(col("sent") - col("words")).alias("sent_by_others"),
    )
    sources_df, budget = _with_targets(
        _with_weights(sources_df, weights), budget_share, max_epochs
    )
    sources_df = broadcast_if_small(
        sources_df.withColumnRenamed("source", "source_name")
    )
    queue_df = queue_df.join(sources_df, col("source").eqNullSafe(col("source_name")))

    epochs_df = queue_df.filter("words > 0 AND target > 0").withColumn(
        "epoch", explode(lit(list(range(max_epochs))))
    )
    cumulative_words = (
        col("epoch") * col("source_size") + col("sent") - col("sent_by_others")
    )
    finish_times_df = epochs_df.select(
        *KEY,
        "words",
        "epoch",
        "sent",
        (cumulative_words / col("target")).alias("finish"),
    )
    schedule_df = with_running_totals(
        finish_times_df, ["finish", "sent", "epoch"], spent="words"
    )
    # Include the document that crosses the budget if at least half of it fits.
    schedule_df = schedule_df.filter(col("spent") - col("words") / 2 <= budget)
    position = struct("epoch", (col("spent") - col("words")).alias("word_offset"))
    samples_df = schedule_df.groupBy(*KEY).agg(
        collect_list(position).alias(samples_col)
    )

    sampled_words = col("size") * coalesce(array_size(samples_col), lit(0))
    stats_df = queue_df.join(samples_df, KEY, "left").select(
        *KEY, "size", "source_size", "target", sampled_words.alias("taken")
    )
    mixed_df = left_join_by_key(keyed_df, samples_df, key_col, text_col).withColumn(
        samples_col, explode(samples_col)
    )
    return Mix(
        unpack(mixed_df, samples_col).drop(key_col),
        left_join_by_key(keyed_df, stats_df, key_col, text_col).drop(key_col),
    )


def count_words(text: Column) -> Column:
    return regexp_count(text, lit(WORD)).cast("long")


def _with_weights(
    sources_df: DataFrame, weights: Mapping[str | None, float] | Sequence[float]
) -> DataFrame:
    if isinstance(weights, Mapping):
        weight_exprs = (
            when(col("source").eqNullSafe(name), float(weight))
            for name, weight in weights.items()
        )
        return sources_df.withColumn("weight", coalesce(*weight_exprs, lit(0.0)))
    ranked_df = with_running_totals(
        sources_df.withColumn("one", lit(1)),
        [col("source").asc_nulls_last()],
        rank="one",
    )
    weight_array = lit([float(weight) for weight in weights])
    return ranked_df.withColumn(
        "weight", weight_array[((col("rank") - 1) % len(weights)).cast("int")]
    ).drop("one", "rank")


def _with_targets(
    sources_df: DataFrame, budget_share: float, max_epochs: int
) -> tuple[DataFrame, float]:
    """Add each source's ``target`` word count by water-filling, and return the DataFrame and the word budget.

    The target is ``min(cap, weight * level)``. Sources saturate in order of cap per unit weight. For any source,
    capping all earlier ones and splitting the remaining budget by weight gives a level that is either exact or too
    low, so the correct level is the maximum of these candidates.
    """
    cap = max_epochs * col("source_size")
    weight = col("weight")
    order = [try_divide(cap, weight).asc_nulls_last(), "source"]
    sources_df = materialize(
        with_running_totals(
            sources_df.withColumn("cap", cap), order, caps="cap", weights="weight"
        )
    )
    total_words, total_weight = sources_df.agg(
        F.sum("source_size"), F.max("weights")
    ).first()
    budget = budget_share * (total_words or 0)
    candidate_levels = try_divide(
        budget - (col("caps") - cap), (total_weight or 0) - col("weights") + weight
    )
    (level,) = sources_df.filter(weight > 0).agg(F.max(candidate_levels)).first()
    target = least(cap.cast("double"), weight * (level or 0.0))
    return sources_df.select(
        "source", "source_size", "sent_by_others", target.alias("target")
    ), math.floor(budget)
