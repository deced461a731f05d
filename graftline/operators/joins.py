"""Join helpers that broadcast only what has been measured."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from graftline.session import write_once

# Lookup tables (blood groups, organs, cities, compatibility) are tiny and never
# grow with the registries; this bound only guards against a misconfigured one.
MAX_LOOKUP_ROWS = 100_000

# Parquet bytes up to which a written table is broadcast. Unpacked it takes a few times as much.
MAX_BROADCAST_BYTES = 32 * 1024 * 1024


def broadcast_if_small(df: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES) -> DataFrame:
    """Write ``df`` once, and mark it for broadcast when its files take at most ``max_bytes``.

    A larger table is returned unmarked, so the planner joins it with a shuffle.
    Every call computes ``df`` afresh, so rows added since the last call count.
    """
    written, size = write_once(df)
    return F.broadcast(written) if size <= max_bytes else written
