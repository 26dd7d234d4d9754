"""Deterministic, size-limited stratified sampling of labelled texts for training classifiers."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, octet_length, xxhash64

from driftline.storage import materialize


def labelled_sample(
    examples: DataFrame,
    rows_per_label: int,
    bytes_per_label: int,
    labels: DataFrame | None = None,
) -> pa.Table:
    """Collect distinct ``text`` and ``label`` pairs, sampled by a hash of the text. Neither may be null or empty.

    Texts are never truncated. For each label, they are selected in hash order until either limit would be exceeded.
    A text that exceeds the byte limit on its own is skipped. Selection uses only hashes and sizes to avoid shuffling
    text.

    Args:
        labels: Provides ``label`` if ``examples`` lacks it. The shared columns are used as join keys.
    """
    size = octet_length("text")
    texts = examples.where(size.between(1, bytes_per_label)).withColumns(
        {"lot": xxhash64("text"), "size": size}
    )
    hashes = texts.drop("text")
    if labels is not None:
        hashes = hashes.join(
            labels, [name for name in labels.columns if name != "label"]
        )
    hashes = materialize(hashes.select("label", "lot", "size").dropna().distinct())

    # Hashes are uniformly distributed, so the sample falls well within a known fraction of the hash range.
    is_candidate = (col("lot") / 2.0**64 + 0.5) * col(
        "count"
    ) <= 2 * rows_per_label + 100
    label_counts = broadcast(hashes.groupBy("label").count())
    candidates = (
        hashes.join(label_counts, "label").where(is_candidate).toArrow().sort_by("lot")
    )
    sizes = candidates.to_pandas().groupby("label")["size"]
    within_limits = (sizes.cumcount() < rows_per_label) & (
        sizes.cumsum() <= bytes_per_label
    )
    selected = broadcast(
        examples.sparkSession.createDataFrame(
            candidates.filter(within_limits.to_numpy(bool))
        )
    )
    sample = (
        texts.select("lot", "text")
        .join(selected, "lot")
        .dropDuplicates(["lot", "label"])
        .toArrow()
    )
    return (
        sample.sort_by([("lot", "ascending"), ("label", "ascending")])
        .select(["text", "label"])
        .combine_chunks()
    )
