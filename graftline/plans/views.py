"""The live view for every choice of its filters, and changes of the best donor.

A filtered view needs few recipients: of each organ, city and blood group, only the most urgent can
be on any shortlist. So one pass over the recipients serves all views, and what is left to rank
depends on the lookups, not on the registry.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from graftline.functions.scoring import DEFAULT_WEIGHTS, Weights, live_score
from graftline.functions.text import fold_key
from graftline.operators.lookups import Lookups
from graftline.operators.pairs import CLASS
from graftline.operators.ranking import class_live_best_donor, class_top_donors, match_order
from graftline.plans.matching import attach_to_recipients

# The filters of a view, the lookup of each, and the key column it is compared with.
FILTERS = {"city": ("city", "city_k"), "organ": ("organ", "organ_k"), "recipient_blood": ("blood", "bg_k")}


def filtered_views(
    recipients_k: DataFrame,
    donors_k: DataFrame,
    bridge: DataFrame,
    lookups: Lookups,
    weights: Weights = DEFAULT_WEIGHTS,
    recipient_limit: int = 80,
    top_k: int = 3,
) -> DataFrame:
    """Every live view: its three filters (empty: all), and its rows by ``position``."""
    urgent = [F.col("urgency_level").desc(), F.col("recipient_id").desc()]

    def shortlist(rows: DataFrame, *keys: str) -> DataFrame:
        slot = F.row_number().over(Window.partitionBy(*keys).orderBy(*urgent))
        return rows.withColumn("__slot", slot).where(F.col("__slot") <= recipient_limit).drop("__slot")

    chosen = shortlist(recipients_k.select("recipient_id", "urgency_level", *CLASS, "bg_k"), *CLASS, "bg_k")
    for name, (kind, key) in FILTERS.items():
        value = lookups.key_map(kind).select(F.col("k").alias(key), F.col("v").alias("__value"))
        # A value outside the lookup is only in the views without that filter.
        both = F.array_compact(F.array(F.lit(""), F.col("__value")))
        chosen = chosen.join(value, key, "left").withColumn(name, F.explode(both)).drop("__value")
    chosen = shortlist(chosen, *FILTERS)
    top = class_top_donors(donors_k, bridge, top_k, weights.exact_group)
    rows = attach_to_recipients(chosen, top).select(
        *FILTERS,
        "recipient_id",
        "urgency_level",
        "donor_id",
        live_score(F.col("urgency_level"), F.col("exact"), weights).alias("match_score"),
        (F.col("rank") == 1).cast("int").alias("is_best_match"),
    )
    place = F.row_number().over(Window.partitionBy(*FILTERS).orderBy(*match_order()))
    return rows.select(*FILTERS, place.alias("position"), "recipient_id", "donor_id", "match_score", "is_best_match")


def publish_views(views: DataFrame, path: str) -> DataFrame:
    """Write views to ``path``, one folder for each city and their rows sorted by the other filters."""
    views.repartition("city").sortWithinPartitions("city", "organ", "recipient_blood", "position").write.partitionBy("city").parquet(path)
    # An empty partition value reads back as null.
    stored = views.sparkSession.read.schema(views.schema).parquet(path)
    return stored.withColumn("city", F.coalesce("city", F.lit(""))).select(*views.columns)


def published_view(spark: SparkSession, path: str, lookups: Lookups, city: str = "", organ: str = "", recipient_blood: str = "") -> DataFrame:
    """One published view, in order. It reads the folder of its city only, and of that what the other filters leave.

    Arguments are compared ignoring case, accents and white space around them.
    """
    conditions = []
    for name, asked in zip(FILTERS, (city, organ, recipient_blood)):
        value = ""
        if asked.strip():
            found = lookups.key_map(FILTERS[name][0]).where(F.col("k") == fold_key(F.lit(asked))).first()
            value = found.v if found else None
        if value is None:
            conditions.append(F.lit(False))
        else:
            conditions.append(F.col(name).isNull() if name == "city" and not value else F.col(name) == value)
    return spark.read.parquet(path).where(reduce(lambda a, b: a & b, conditions)).orderBy("position")


def best_donor_changes(
    recipients_k: DataFrame, donors_k: DataFrame, new_donors_k: DataFrame, bridge: DataFrame, weights: Weights = DEFAULT_WEIGHTS
) -> DataFrame:
    """Recipients whose best donor changes when ``new_donors_k`` join ``donors_k``.

    Best donors are compared once per organ, city and blood group. Only recipients of groups that
    change are looked at again. New donors have an ``arrival_seq`` and larger ids than all others.
    """
    keys = [*CLASS, "bg_k"]
    best = lambda donors: class_live_best_donor(donors, bridge, weights.exact_group)
    before = best(donors_k).select(*keys, F.col("donor_id").alias("previous_donor_id"), F.col("exact").alias("__exact"))
    gain = (F.col("exact") - F.col("__exact")) * weights.exact_group
    changed = best(new_donors_k).join(before, keys, "left").where(F.col("__exact").isNull() | (gain > 0))
    changed = changed.join(new_donors_k.select("donor_id", "arrival_seq"), "donor_id")
    score = lambda exact: live_score(F.col("urgency_level"), F.col(exact), weights)
    return attach_to_recipients(recipients_k, changed).select(
        "recipient_id",
        "donor_id",
        "arrival_seq",
        score("exact").alias("match_score"),
        "previous_donor_id",
        F.when(F.col("previous_donor_id").isNotNull(), score("__exact")).alias("previous_score"),
    )
