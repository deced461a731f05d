"""Byte-balanced shards for indivisible groups, by Karmarkar-Karp differencing.

Documents with equal texts form a group that must stay together. A *partial partition* splits
some groups over the shards; its spread is the largest subset sum minus the smallest. Differencing
repeatedly combines the two partial partitions of largest spread in opposite order, the fullest
subset of one with the emptiest of the other, until one is left.

The work runs as a tree. Tasks difference buckets of groups, each to one partial partition, and
further levels difference those, so neither a task nor the driver sees all groups.
"""

from __future__ import annotations

import heapq
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from graftline.session import materialize

BUCKET_ITEMS = 20_000


def difference(parts: Sequence[Sequence[int]]) -> tuple[np.ndarray, list[int]]:
    """Combine partial partitions (subset sums, one row each) into one.

    Returns, for each input row, the final subset that each of its subsets joins, and the final
    subset sums. Ties combine in input order, so the result is repeatable.
    """
    parts = np.asarray(parts, dtype=object)
    n, k = parts.shape
    heap, merged = [], []
    for i, sums in enumerate(parts):
        order = sorted(range(k), key=lambda s: (-sums[s], s))
        ranked = tuple(int(sums[s]) for s in order)
        merged.append((i, order))
        heap.append((ranked[-1] - ranked[0], i, ranked))
    heapq.heapify(heap)
    while len(heap) > 1:
        _, a, x = heapq.heappop(heap)
        _, b, y = heapq.heappop(heap)
        sums = [x[s] + y[k - 1 - s] for s in range(k)]
        order = sorted(range(k), key=lambda s: (-sums[s], s))
        ranked = tuple(sums[s] for s in order)
        heapq.heappush(heap, (ranked[-1] - ranked[0], len(merged), ranked))
        merged.append((a, b, order))
    target = {len(merged) - 1: list(range(k))}
    placed = np.zeros((n, k), dtype=np.int32)
    for node in range(len(merged) - 1, -1, -1):
        ranks = target.pop(node)
        if len(merged[node]) == 2:
            for rank, subset in enumerate(merged[node][1]):
                placed[node, subset] = ranks[rank]
            continue
        a, b, order = merged[node]
        to_a, to_b = [0] * k, [0] * k
        for rank, s in enumerate(order):
            to_a[s], to_b[k - 1 - s] = ranks[rank], ranks[rank]
        target[a], target[b] = to_a, to_b
    return placed, list(heap[0][2])


def assign_groups(groups: DataFrame, shards: int, bucket_items: int = BUCKET_ITEMS) -> DataFrame:
    """Give each ``(grp, size)`` row a ``shard``; sizes are positive whole numbers.

    ``bucket_items`` bounds what one task differences at once; more groups mean more buckets and,
    beyond ``bucket_items`` buckets, more levels.
    """
    buckets = max(1, -(-groups.count() // bucket_items))
    placed = materialize(
        groups.withColumn("bucket", F.pmod(F.xxhash64("grp"), F.lit(buckets)).cast("long"))
        .groupBy("bucket")
        .applyInPandas(lambda rows: _first_level(rows, shards), "bucket long, grp long, size long, shard int")
    )
    while buckets > 1:
        sums = placed.groupBy("bucket", "shard").agg(F.sum("size").alias("size"))
        above = -(-buckets // bucket_items)
        moves = materialize(
            sums.withColumn("above", F.pmod("bucket", F.lit(above)))
            .groupBy("above")
            .applyInPandas(lambda rows: _next_level(rows, shards), "bucket long, shard int, above long, moved int")
        )
        placed = placed.join(moves, ["bucket", "shard"]).select(
            F.col("above").alias("bucket"), "grp", "size", F.col("moved").alias("shard")
        )
        buckets = above
    return placed.select("grp", "shard")


def _first_level(rows: pd.DataFrame, shards: int) -> pd.DataFrame:
    rows = rows.sort_values(["size", "grp"], ascending=[False, True], ignore_index=True)
    sums = np.zeros((len(rows), shards), dtype=object)
    sums[:, 0] = rows["size"]
    return rows.assign(shard=difference(sums)[0][:, 0])[["bucket", "grp", "size", "shard"]]


def _next_level(rows: pd.DataFrame, shards: int) -> pd.DataFrame:
    table = rows.pivot_table(index="bucket", columns="shard", values="size", aggfunc="sum", fill_value=0)
    table = table.reindex(columns=range(shards), fill_value=0).astype("int64")
    moved = difference(table.to_numpy())[0]
    bucket, shard = rows["bucket"], rows["shard"]
    return rows.assign(moved=moved[table.index.get_indexer(bucket), shard])[["bucket", "shard", "above", "moved"]]


def shard_by_bytes(docs: DataFrame, text: str = "text", key: str = "doc_id", shards: int = 8) -> DataFrame:
    """Place every row in a shard so that shard sizes are near equal and equal texts stay together.

    Returns ``key``, ``size`` (UTF-8 bytes of the text plus 1; null text: 1), ``text_crc32`` (null
    text: as empty), ``shard`` and ``slot``, a gapless position from 0 within the shard in order of
    ``key`` within hashed runs. Null texts form one group. Repeated rows each get a slot. One group
    larger than a fair share fills a shard alone, which is the best that whole groups allow.
    """
    size = F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + 1
    rows = materialize(
        docs.select(
            F.col(key),
            size.alias("size"),
            F.crc32(F.coalesce(F.col(text), F.lit("")).cast("binary")).alias("text_crc32"),
            F.xxhash64(text).alias("grp"),
        )
    )
    groups = rows.groupBy("grp").agg(F.sum("size").alias("size"))
    placed = rows.join(assign_groups(groups, shards), "grp").drop("grp")
    return _with_slots(placed, key)


def _with_slots(placed: DataFrame, key: str) -> DataFrame:
    """Number the rows of each shard: short runs are numbered apart, then shifted by earlier runs."""
    runs = max(1, int(placed.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    placed = placed.withColumn("run", F.pmod(F.xxhash64(key, "text_crc32"), F.lit(runs)).cast("int"))
    inside = Window.partitionBy("shard", "run").orderBy(key, "text_crc32")
    numbered = materialize(placed.withColumn("slot", F.row_number().over(inside).cast("long") - 1))
    earlier = Window.partitionBy("shard").orderBy("run").rowsBetween(Window.unboundedPreceding, -1)
    shift = numbered.groupBy("shard", "run").count()
    shift = shift.select("shard", "run", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("before"))
    return numbered.join(shift, ["shard", "run"]).select(
        key, "size", "text_crc32", "shard", (F.col("slot") + F.col("before")).alias("slot")
    )
