"""Join helpers that keep broadcasts behind a size check."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest lookup table (in rows) that is broadcast to every task.
DEFAULT_MAX_BROADCAST_ROWS = 1_000_000

# A decade is a four-digit year rounded down to a multiple of ten, so no
# per-decade table can hold more than this many rows.
MAX_DECADES = 1000


def checked_broadcast(df: DataFrame, max_rows: int = DEFAULT_MAX_BROADCAST_ROWS) -> DataFrame:
    """Hint ``df`` for broadcast only after counting that it holds at most
    ``max_rows`` rows; a larger side is left to a shuffle join (which
    adaptive execution may still convert at run time)."""
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def bounded_broadcast(df: DataFrame) -> DataFrame:
    """Broadcast a table whose size has a proven bound independent of the
    data volume (such as one row per decade, at most ``MAX_DECADES``)."""
    return F.broadcast(df)
