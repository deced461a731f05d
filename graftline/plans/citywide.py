"""The city view for every city at once, without a loop over cities.

A window partitioned by city keeps each city's shortlist (the limit is a literal,
so Spark pre-limits on the map side and a crowded city ships at most ``limit``
rows per task); the per-class donor ranking is shared by all cities.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from graftline.functions.scoring import DEFAULT_WEIGHTS, Weights, live_score
from graftline.operators.lookups import Lookups
from graftline.operators.ranking import class_top_donors
from graftline.plans.matching import attach_to_recipients


def live_matches_per_city(
    recipients_k: DataFrame,
    donors_k: DataFrame,
    bridge: DataFrame,
    lookups: Lookups,
    weights: Weights = DEFAULT_WEIGHTS,
    recipient_limit: int = 80,
    top_k: int = 3,
) -> DataFrame:
    cities = lookups.key_map("city").select(F.col("k").alias("city_k"))
    in_lookup = recipients_k.join(cities, "city_k", "left_semi")
    w = Window.partitionBy("city_k").orderBy(F.col("urgency_level").desc(), F.col("recipient_id").desc())
    shortlist = in_lookup.withColumn("__slot", F.row_number().over(w)).where(F.col("__slot") <= recipient_limit)
    top = class_top_donors(donors_k, bridge, top_k, weights.exact_group)
    return attach_to_recipients(shortlist, top).select(
        "city",
        "recipient_id",
        F.col("name").alias("recipient_name"),
        F.col("blood_group").alias("recipient_blood_group"),
        "organ_needed",
        "urgency_level",
        "donor_id",
        "donor_name",
        F.col("donor_blood").alias("donor_blood_group"),
        live_score(F.col("urgency_level"), F.col("exact"), weights).alias("match_score"),
        (F.col("rank") == 1).cast("int").alias("is_best_match"),
    )
