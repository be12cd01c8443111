"""Join helpers that broadcast a side only after its size is checked."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

log = logging.getLogger(__name__)

# Rows a narrow catalog-side table (a few short strings per row, such as
# bus -> dictionary) may have and still be shipped to every task: about
# 100 bytes a row keeps it near 20 MB.
BROADCAST_ROW_LIMIT = 200_000
# Message layouts carry an array of their signals, about 1-2 KB a row, so
# their limit is lower (about 100 MB).
LAYOUT_ROW_LIMIT = 50_000


def bounded_broadcast(df: DataFrame, limit: int | None = None) -> DataFrame:
    """Broadcast `df` when it holds at most `limit` rows (default
    BROADCAST_ROW_LIMIT), else leave it to a shuffle join, where adaptive
    execution splits skewed keys.

    The table is cached before it is counted, so the count and the later
    join read it once.
    """
    limit = BROADCAST_ROW_LIMIT if limit is None else limit
    cached = df.cache()
    n = cached.count()
    if n <= limit:
        return F.broadcast(cached)
    log.warning("side of %d rows exceeds the broadcast limit %d; using a shuffle join", n, limit)
    return cached
