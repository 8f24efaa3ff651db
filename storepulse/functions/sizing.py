"""Join helpers that keep broadcasts bounded."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Row limit under which a side of a join is shipped to every task.
BROADCAST_ROWS = 2_000_000
# Rows that one task holds while it sorts or sums them.
TASK_ROWS = 2_000_000


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast only if it holds at most ``max_rows`` rows.

    The rows are counted task by task, without reading columns that the count
    does not need. Beyond the bound the side is returned unmarked and Spark
    plans a shuffle join (with adaptive skew handling) instead.
    """
    return F.broadcast(df) if df.count() <= max_rows else df
