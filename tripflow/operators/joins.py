"""Join helpers that keep broadcasts behind a size check."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest lookup (in rows) that is shipped whole to every executor.
BROADCAST_ROW_LIMIT = 200_000


def broadcast_if_small(df: DataFrame, row_limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """``df`` marked for broadcast when it has at most ``row_limit`` rows.

    The check counts ``df``, so use it on lookup tables, not on fact tables.
    Beyond the limit the join falls back to a shuffle join chosen by the
    planner (and adaptive execution may still broadcast it from runtime sizes).
    """
    if df.limit(row_limit + 1).count() <= row_limit:
        return F.broadcast(df)
    return df
