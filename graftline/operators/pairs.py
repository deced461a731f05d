"""Donor-recipient pairing on organ, city and blood compatibility.

``compatible_pairs`` lists pairs and is quadratic within an (organ, city) block
by definition; everything that only *counts* pairs aggregates per class
(organ, city, blood group) first and multiplies, so no pair is ever built.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from graftline.operators.joins import broadcast_if_small

CLASS = ["organ_k", "city_k"]


def donor_side(donors_k: DataFrame, bridge: DataFrame) -> DataFrame:
    """Each donor once per recipient group it may give to; ``bg_k`` becomes the *recipient* group key.

    The bridge is broadcast (it is a measured lookup), so this is a map-side
    expansion with no shuffle; the donor's own group key moves to ``donor_bg_k``.
    """
    return (
        donors_k.withColumnRenamed("bg_k", "donor_bg_k")
        .join(bridge, F.col("donor_bg_k") == F.col("give_k"))
        .drop("give_k")
        .withColumnRenamed("take_k", "bg_k")
    )


# A crowded (organ, city, blood group) class makes a quadratic number of pairs. Both its sides are
# cut into blocks of about this many rows, and every two blocks meet in a task of their own.
BLOCK_ROWS = 700


def class_splits(rows: DataFrame, block_rows: int, name: str) -> DataFrame:
    """(organ_k, city_k, bg_k, ``name``): the number of blocks of each class that needs several."""
    counts = rows.groupBy(*CLASS, "bg_k").agg(F.count(F.lit(1)).alias("__n"))
    return counts.where(F.col("__n") > block_rows).select(
        *CLASS, "bg_k", F.ceil(F.col("__n") / F.lit(block_rows)).cast("int").alias(name)
    )


def compatible_pairs(
    recipients_k: DataFrame, donors_k: DataFrame, bridge: DataFrame, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Every compatible (recipient, donor) pair with both sides' columns.

    Recipient columns keep their names; donor columns are ``donor_name``,
    ``donor_blood``, plus ``exact`` (1 when both groups are identical).

    The listing is quadratic within a class by definition. To keep a crowded class
    from landing in one task, recipients and donors are cut into blocks by a hash of
    the id, and each is copied once for every block of the other side. A block meets
    another in one task, whatever the size of the class, and the copies stay fewer
    than the pairs by the size of a block.
    """
    d = donor_side(
        donors_k.select(
            "donor_id",
            F.col("name").alias("donor_name"),
            F.col("blood_group").alias("donor_blood"),
            "bg_k",
            *CLASS,
        ),
        bridge,
    )
    keys = [*CLASS, "bg_k"]
    r_blocks = class_splits(recipients_k, block_rows, "__r_blocks")
    d_blocks = class_splits(d, block_rows, "__d_blocks")
    splits = broadcast_if_small(r_blocks.join(d_blocks, keys, "full_outer"))
    r_count, d_count = (F.coalesce(F.col(c), F.lit(1)) for c in ("__r_blocks", "__d_blocks"))
    block = lambda key, count: F.pmod(F.xxhash64(key), count).cast("int")
    every = lambda count: F.explode(F.sequence(F.lit(0), count - 1))
    r = recipients_k.join(splits, keys, "left").withColumn("__r", block("recipient_id", r_count)).withColumn("__d", every(d_count))
    d = d.join(splits, keys, "left").withColumn("__d", block("donor_id", d_count)).withColumn("__r", every(r_count))
    return (
        r.drop("__r_blocks", "__d_blocks")
        .join(d.drop("__r_blocks", "__d_blocks"), [*keys, "__r", "__d"])
        .drop("__r", "__d")
        .withColumn("exact", (F.col("donor_bg_k") == F.col("bg_k")).cast("int"))
    )


def candidate_pairs(recipients_k: DataFrame, donors_k: DataFrame) -> DataFrame:
    """Every same-organ, same-city pair, regardless of blood group."""
    d = donors_k.select("donor_id", F.col("name").alias("donor_name"), F.col("bg_k").alias("donor_bg_k"), *CLASS)
    return recipients_k.join(d, CLASS)


def donor_class_counts(donors_k: DataFrame) -> DataFrame:
    """(organ_k, city_k, bg_k, donors): donor rows per class, combined map-side."""
    return donors_k.groupBy(*CLASS, "bg_k").agg(F.count(F.lit(1)).alias("donors"))


def recipient_class_counts(recipients_k: DataFrame) -> DataFrame:
    """(organ_k, city_k, bg_k, recipients): recipient rows per class."""
    return recipients_k.groupBy(*CLASS, "bg_k").agg(F.count(F.lit(1)).alias("recipients"))


def compatible_supply(donors_k: DataFrame, bridge: DataFrame) -> DataFrame:
    """Per recipient class (organ_k, city_k, bg_k): compatible donor rows and those of the identical group."""
    return (
        donor_side(donor_class_counts(donors_k), bridge)
        .groupBy(*CLASS, "bg_k")
        .agg(
            F.sum("donors").alias("compatible_donors"),
            F.sum(F.when(F.col("donor_bg_k") == F.col("bg_k"), F.col("donors")).otherwise(0)).alias(
                "exact_group_donors"
            ),
        )
    )
