"""Merging people who are registered more than once, and repointing their saved matches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from graftline.functions.text import name_key
from graftline.operators.joins import broadcast_if_small


def replaced_ids(registry_k: DataFrame, id_col: str) -> DataFrame:
    """(``id_col``, ``kept_id``): every id of a repeated person but the smallest, which is kept.

    Repeats have the same name (ignoring case), age, blood group, organ and city, as in the
    duplicate reports.
    """
    person = ["__name", "age", "bg_k", "organ_k", "city_k"]
    people = registry_k.withColumn("__name", name_key("name")).select(id_col, *person)
    groups = people.groupBy(*person).agg(F.min(id_col).alias("kept_id"), F.count("*").alias("copies")).where("copies > 1")
    groups = broadcast_if_small(groups.select(*[F.col(c).alias(f"__of_{c}") for c in person], "kept_id"))
    return (
        people.join(groups, [F.col(c).eqNullSafe(F.col(f"__of_{c}")) for c in person])
        .where(F.col(id_col) != F.col("kept_id"))
        .select(id_col, "kept_id")
    )


def repoint_matches(saved: DataFrame, donor_ids: DataFrame, recipient_ids: DataFrame) -> DataFrame:
    """Saved matches under the kept ids, one row per pair.

    Rows that now share a pair become one, as saving it again and again would leave it: the
    smallest ``match_id`` with the score and time of the row saved last. A null time is the
    earliest, and the larger ``match_id`` wins a tie.
    """
    for id_col, ids in (("donor_id", donor_ids), ("recipient_id", recipient_ids)):
        saved = saved.join(ids, id_col, "left").withColumn(id_col, F.coalesce("kept_id", id_col)).drop("kept_id")
    last = F.max(F.struct("matched_at", "match_id", "score"))
    merged = saved.groupBy("donor_id", "recipient_id").agg(F.min("match_id").alias("match_id"), last.alias("last"))
    return merged.select("match_id", "donor_id", "recipient_id", "last.score", "last.matched_at")
