"""The best donors when the score also falls with the age difference.

The score now depends on both people, so recipients of a class no longer share one ranking. But those
of a class and age do. And of the donors of one blood group, only those at the nearest ages can be
among the best ``k``: every age further out has ``k`` nearer ones before it. So each class and age
looks at ``k`` ages on either side and stops there, and no pairs are listed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from graftline.functions.scoring import DEFAULT_WEIGHTS, Weights, live_score
from graftline.operators.joins import broadcast_if_small
from graftline.operators.pairs import CLASS


def best_donors_by_age_gap(
    recipients_k: DataFrame, donors_k: DataFrame, bridge: DataFrame, weights: Weights = DEFAULT_WEIGHTS, k: int = 3
) -> DataFrame:
    """Each recipient's ``k`` best donors by live score less the age gap, then lowest donor id."""
    group = [*CLASS, "bg_k"]
    lowest = F.row_number().over(Window.partitionBy(*group, "age").orderBy("donor_id"))
    donors = donors_k.select("donor_id", "age", *group).withColumn("__place", lowest).where(F.col("__place") <= k)
    ages = donors.groupBy(*group, "age").agg(F.collect_list("donor_id").alias("ids"))
    # One row for each donor group, with an entry for each age that occurs.
    by_age = ages.groupBy(*CLASS, F.col("bg_k").alias("give_k")).agg(F.array_sort(F.collect_list(F.struct("age", "ids"))).alias("ages"))
    wanted = recipients_k.select(*group, F.col("age").alias("of")).distinct().join(bridge, F.col("bg_k") == F.col("take_k"))

    def nearest(below: bool) -> Column:
        side = F.filter("ages", lambda a: a["age"] <= F.col("of") if below else a["age"] > F.col("of"))
        return F.slice(F.reverse(side) if below else side, 1, k)

    near = wanted.join(by_age, [*CLASS, "give_k"]).withColumn("near", F.explode(F.concat(nearest(True), nearest(False))))
    candidates = near.select(
        *group, "of", F.abs(F.col("near.age") - F.col("of")).alias("age_gap"),
        (F.col("give_k") == F.col("take_k")).cast("int").alias("exact"), F.explode("near.ids").alias("donor_id"),
    )
    order = [(F.col("exact") * weights.exact_group - F.col("age_gap")).desc(), F.col("donor_id")]
    place = F.row_number().over(Window.partitionBy(*group, "of").orderBy(*order))
    best = broadcast_if_small(candidates.withColumn("place", place).where(F.col("place") <= k))
    return recipients_k.withColumn("of", F.col("age")).join(best, [*group, "of"]).select(
        "recipient_id",
        "place",
        "donor_id",
        "age_gap",
        (live_score(F.col("urgency_level"), F.col("exact"), weights) - F.col("age_gap")).cast("int").alias("match_score"),
    )
