"""Join helpers: broadcast a side only after checking that it is small."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest lookup table (in bytes) that is broadcast to every executor. Beyond
# it the join is left to a shuffle join, which adaptive execution may still
# turn into a broadcast when the runtime size allows.
BROADCAST_MAX_BYTES = 64 << 20
ROW_BYTES = 16  # what a row takes besides its values, at least


def broadcast_if_small(df: DataFrame, max_bytes: int = BROADCAST_MAX_BYTES) -> DataFrame:
    """Mark ``df`` for broadcast when its rows take at most ``max_bytes``.

    Rows are measured as text, in one pass that brings a single number to the driver.
    """
    size = df.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))) + ROW_BYTES)).first()[0] or 0
    return F.broadcast(df) if size <= max_bytes else df
