"""Keyed upsert of saved matches and id assignment for appended rows."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from graftline.operators.positions import ordered_positions
from graftline.session import materialize
from graftline.sources.tables import max_id

MATCH_COLUMNS = ["match_id", "donor_id", "recipient_id", "score", "matched_at"]


# Given the number of new rows, returns the id before their first one.
Reserve = Callable[[int], int]


def append_with_ids(rows: DataFrame, existing: DataFrame, id_col: str, order: list[Column], reserve: Reserve | None = None) -> DataFrame:
    """Give ``rows`` ids in ``order``, without gaps.

    They follow the largest id in ``existing``, or what ``reserve`` returns for their number,
    so that jobs working at the same time get different ones. The rank comes from
    ``ordered_positions`` (range-partitioned, no single-task window).
    """
    ranked = ordered_positions(rows, order, name="__rank")
    if reserve is None:
        based = ranked.crossJoin(F.broadcast(max_id(existing, id_col, "__base")))
    else:
        based = ranked.withColumn("__base", F.lit(reserve(ranked.count())))
    return based.withColumn(id_col, (F.col("__base") + F.col("__rank")).cast("bigint")).drop("__base", "__rank")


def upsert_matches(
    existing: DataFrame, incoming: DataFrame, as_of: dt.datetime | Column, reserve: Reserve | None = None
) -> DataFrame:
    """Upsert (donor_id, recipient_id, score) rows into saved matches, keyed on the pair.

    A known pair keeps its match_id and takes the incoming score and ``as_of``.
    A new pair is inserted with ``as_of`` and the next match_id in
    (recipient_id, donor_id) order, from ``reserve`` where given. Every other row stays as it was; nothing is
    deleted. Running it again with the same input and time changes nothing.
    """
    stamp = as_of if isinstance(as_of, Column) else F.lit(as_of).cast("timestamp")
    inc = incoming.select("donor_id", "recipient_id", F.col("score").alias("__score"), F.lit(True).alias("__new"))
    # Both the kept and the inserted rows come from this join: materialize it once.
    merged = materialize(existing.join(inc, ["donor_id", "recipient_id"], "full_outer"))
    kept = merged.where(F.col("match_id").isNotNull()).select(
        "match_id",
        "donor_id",
        "recipient_id",
        F.when(F.col("__new"), F.col("__score")).otherwise(F.col("score")).cast("int").alias("score"),
        F.when(F.col("__new"), stamp).otherwise(F.col("matched_at")).alias("matched_at"),
    )
    fresh = merged.where(F.col("match_id").isNull()).select(
        "donor_id", "recipient_id", F.col("__score").cast("int").alias("score"), stamp.alias("matched_at")
    )
    inserted = append_with_ids(fresh, existing, "match_id", [F.col("recipient_id"), F.col("donor_id")], reserve)
    return kept.unionByName(inserted.select(*MATCH_COLUMNS))
