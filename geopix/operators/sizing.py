"""Size checks before a broadcast.

A side is broadcast only after counting at most ``max_rows + 1`` of its rows,
so the check itself stays cheap and the broadcast has a proven bound.  A
larger side is returned unchanged and the join shuffles, with adaptive
execution splitting skewed keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_BROADCAST_ROWS = 1_000_000


def has_at_most(df: DataFrame, max_rows: int) -> bool:
    """True when ``df`` holds no more than ``max_rows`` rows (reads at most one more)."""
    return df.limit(max_rows + 1).count() <= max_rows


def broadcast_if_small(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """``df`` marked for broadcast when it holds at most ``max_rows`` rows."""
    return F.broadcast(df) if has_at_most(df, max_rows) else df
