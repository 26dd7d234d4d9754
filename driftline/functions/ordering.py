"""Sort keys for ordering records within a stream."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col, length, struct


def stream_order(seq_num_col: str, *tiebreaker_cols: str) -> Column:
    """Build a sortable struct for a stream position from the named columns.

    Sequence numbers are digit strings too long for any numeric type, so they are compared by length and then
    lexicographically. ``tiebreaker_cols``, such as the sub-sequence number, break ties in the order given.
    """
    return struct(
        length(seq_num_col).alias("digits"),
        col(seq_num_col).alias("seq_num"),
        *(
            col(name).alias(f"tie_{index}")
            for index, name in enumerate(tiebreaker_cols)
        ),
    )
