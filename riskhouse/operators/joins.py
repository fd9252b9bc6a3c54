"""Join helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest relation broadcast to every task; above it the join shuffles both sides.
BROADCAST_ROW_LIMIT = 2_000_000
BROADCAST_ID_LIMIT = 4_000_000  # for a single column of whole numbers


def broadcast_if_bounded(small: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Hint a broadcast only after checking that ``small`` holds at most ``max_rows`` rows.

    The check counts at most ``max_rows + 1`` rows of the small side, so it costs
    little; beyond the bound the relation is returned unhinted and Spark plans a
    shuffled join.
    """
    rows = small.limit(max_rows + 1).count()
    return F.broadcast(small) if rows <= max_rows else small
