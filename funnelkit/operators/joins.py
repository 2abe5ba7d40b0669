"""Join helpers that keep broadcasts behind a size check."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A dimension with at most this many rows is shipped to every task.
BROADCAST_MAX_ROWS = 200_000


_CHECKED: dict[tuple[int, int, int], bool] = {}


def small_side(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Marks ``df`` for broadcast when it has at most ``max_rows`` rows.

    The check reads at most ``max_rows + 1`` rows, once per session and
    plan. A larger side is returned unmarked, so the join falls back to a
    shuffle join (which AQE may still turn into a broadcast if the runtime
    size turns out small).
    """
    key = (id(df.sparkSession), df.semanticHash(), max_rows)
    if key not in _CHECKED:
        _CHECKED[key] = df.limit(max_rows + 1).count() <= max_rows
    return F.broadcast(df) if _CHECKED[key] else df
