"""Ranking donors for recipients.

For one recipient the urgency term of the score is constant, so the order of
its donors depends only on the donor's blood group (exact or not) and donor id.
All recipients of one class (organ, city, blood group) therefore share one
ranking. ``class_top_donors`` ranks donors once per class and keeps ``k``; a
join then hands that list to every recipient of the class. Work is linear in
donors plus ``k`` times recipients instead of quadratic in the block size.

``top_donors_per_recipient`` and ``first_donor_per_recipient`` are the general
per-pair windows. They stay correct for scores that depend on both people and
are what the class form is tested against.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from graftline.functions.scoring import DEFAULT_WEIGHTS, Weights, live_score
from graftline.functions.text import fold_key
from graftline.operators.pairs import CLASS, donor_side


def _exact_first(exact_bonus: int) -> Column:
    """Sort key that puts the higher live score first for a fixed recipient."""
    return (F.col("exact") * F.lit(exact_bonus)).desc()


def class_top_donors(donors_k: DataFrame, bridge: DataFrame, k: int, exact_bonus: int) -> DataFrame:
    """The ``k`` best donors of every recipient class.

    Returns (organ_k, city_k, bg_k [recipient group], donor_id, donor_name,
    donor_blood, exact, rank). First the ``k`` lowest ids per donor class (the only
    donors of that class that can make any recipient's top ``k``), then the
    expansion through the compatibility bridge and a second top-``k`` per recipient
    class. Both windows filter on a literal ``k``, so Spark applies the limit on
    each side of the shuffle and a crowded class never ships more than ``k`` rows
    per map task.
    """
    by_donor_class = Window.partitionBy(*CLASS, "bg_k").orderBy("donor_id")
    shortlist = (
        donors_k.select(
            "donor_id", F.col("name").alias("donor_name"), F.col("blood_group").alias("donor_blood"), "bg_k", *CLASS
        )
        .withColumn("__rn", F.row_number().over(by_donor_class))
        .where(F.col("__rn") <= k)
        .drop("__rn")
    )
    cand = donor_side(shortlist, bridge).withColumn("exact", (F.col("donor_bg_k") == F.col("bg_k")).cast("int"))
    by_recipient_class = Window.partitionBy(*CLASS, "bg_k").orderBy(_exact_first(exact_bonus), "donor_id")
    return (
        cand.withColumn("rank", F.row_number().over(by_recipient_class))
        .where(F.col("rank") <= k)
        .select(*CLASS, "bg_k", "donor_id", "donor_name", "donor_blood", "exact", "rank")
    )


def class_first_donor(donors_k: DataFrame, bridge: DataFrame) -> DataFrame:
    """(organ_k, city_k, bg_k, donor_id): the lowest compatible donor id per recipient class.

    Two ``min`` aggregations with map-side partial aggregation, so a hot class
    is combined before the shuffle.
    """
    per_donor_class = donors_k.groupBy(*CLASS, "bg_k").agg(F.min("donor_id").alias("donor_id"))
    return donor_side(per_donor_class, bridge).groupBy(*CLASS, "bg_k").agg(F.min("donor_id").alias("donor_id"))


def class_live_best_donor(donors_k: DataFrame, bridge: DataFrame, exact_bonus: int) -> DataFrame:
    """(organ_k, city_k, bg_k, donor_id, exact): the live rule's single best donor per recipient class."""
    per_donor_class = donors_k.groupBy(*CLASS, "bg_k").agg(F.min("donor_id").alias("donor_id"))
    cand = donor_side(per_donor_class, bridge).withColumn(
        "exact", (F.col("donor_bg_k") == F.col("bg_k")).cast("int")
    )
    best = F.min(F.struct((-F.col("exact") * F.lit(exact_bonus)).alias("s"), F.col("donor_id"), F.col("exact")))
    return (
        cand.groupBy(*CLASS, "bg_k")
        .agg(best.alias("b"))
        .select(*CLASS, "bg_k", F.col("b.donor_id").alias("donor_id"), F.col("b.exact").alias("exact"))
    )


def class_top_recipients(recipients_k: DataFrame, bridge: DataFrame, k: int, weights: Weights = DEFAULT_WEIGHTS) -> DataFrame:
    """The ``k`` best recipients for every donor class, by score, urgency and newest id.

    Returns (organ_k, city_k, bg_k [donor group], recipient_id, match_score, rank). As with
    donors, only the first ``k`` of each recipient class can be among them.
    """
    first = [F.col("urgency_level").desc(), F.col("recipient_id").desc()]
    by_recipient_class = Window.partitionBy(*CLASS, "bg_k").orderBy(*first)
    shortlist = (
        recipients_k.select("recipient_id", "urgency_level", "bg_k", *CLASS)
        .withColumn("__rn", F.row_number().over(by_recipient_class))
        .where(F.col("__rn") <= k)
    )
    offered = shortlist.join(bridge, F.col("bg_k") == F.col("take_k")).withColumn(
        "match_score", live_score(F.col("urgency_level"), (F.col("give_k") == F.col("take_k")).cast("int"), weights)
    )
    by_donor_class = Window.partitionBy(*CLASS, "give_k").orderBy(F.col("match_score").desc(), *first)
    return (
        offered.withColumn("rank", F.row_number().over(by_donor_class))
        .where(F.col("rank") <= k)
        .select(*CLASS, F.col("give_k").alias("bg_k"), "recipient_id", "match_score", "rank")
    )


def top_donors_per_recipient(pairs: DataFrame, k: int, score_col: str = "match_score") -> DataFrame:
    """General form: rank each recipient's pairs by score desc, donor id asc, and keep ``k``."""
    w = Window.partitionBy("recipient_id").orderBy(F.col(score_col).desc(), "donor_id")
    return pairs.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)


def first_donor_per_recipient(pairs: DataFrame) -> DataFrame:
    """General form: keep the lowest compatible donor id per recipient."""
    w = Window.partitionBy("recipient_id").orderBy("donor_id")
    return pairs.withColumn("__rn", F.row_number().over(w)).where(F.col("__rn") == 1).drop("__rn")


def filter_recipients(recipients_k: DataFrame, city: str = "", organ: str = "", recipient_blood: str = "") -> DataFrame:
    """Optional equality filters on the recipient's city, organ and blood group.

    Arguments are stripped and compared ignoring case and accents; an empty
    argument means "all". The argument's fold key is a constant that Catalyst
    folds, so each filter is one string comparison per row.
    """
    for arg, key in ((city, "city_k"), (organ, "organ_k"), (recipient_blood, "bg_k")):
        if arg is not None and arg.strip():
            recipients_k = recipients_k.where(F.col(key) == fold_key(F.lit(arg)))
    return recipients_k


def most_urgent(recipients: DataFrame, limit: int | None = 80) -> DataFrame:
    """The waiting-list shortlist: urgency descending, then the newest (highest id) first.

    A literal limit plans as a per-partition top-N merged once, never a full sort.
    """
    ordered = recipients.orderBy(F.col("urgency_level").desc(), F.col("recipient_id").desc())
    return ordered if limit is None else ordered.limit(limit)


def match_order(sort_by: str = "urgency", score: Column | None = None) -> list[Column]:
    """Result order: exactly 'score' sorts by score first, anything else by urgency first.

    ``score`` stands for ``match_score`` where that column is not there yet.
    """
    score = F.col("match_score") if score is None else score
    if sort_by == "score":
        keys = [score.desc(), F.col("urgency_level").desc()]
    else:
        keys = [F.col("urgency_level").desc(), score.desc()]
    return [*keys, F.col("recipient_id").asc(), F.col("donor_id").asc()]
