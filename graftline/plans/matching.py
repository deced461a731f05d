"""Matching pipelines: pair listings, scores, the live top-k view and saved-match picks.

Inputs are *keyed* registries (see ``graftline.operators.lookups``): canonical
blood group, organ and city plus their fold keys. Functions that broadcast a
derived table write it first to measure it, so they start Spark jobs while they build the plan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from graftline.functions.scoring import DEFAULT_WEIGHTS, Weights, base_score, live_score
from graftline.operators.joins import MAX_BROADCAST_BYTES, broadcast_if_small
from graftline.operators.listing import list_in_order, ordered_pairs, ranked_lists
from graftline.operators.pairs import CLASS
from graftline.operators.ranking import (
    class_first_donor,
    class_live_best_donor,
    class_top_donors,
    filter_recipients,
    match_order,
    most_urgent,
)
from graftline.session import write_once

LIVE_COLUMNS = [
    "recipient_id",
    "recipient_name",
    "recipient_blood_group",
    "organ_needed",
    "city",
    "urgency_level",
    "donor_id",
    "donor_name",
    "donor_blood_group",
    "match_score",
    "is_best_match",
]


def attach_to_recipients(recipients_k: DataFrame, class_table: DataFrame, how: str = "inner") -> DataFrame:
    """Join a per-class table to recipients on (organ_k, city_k, bg_k).

    The class table is measured first and broadcast when small, so the large
    recipient table is streamed through a hash join without being shuffled.
    """
    return recipients_k.join(broadcast_if_small(class_table), [*CLASS, "bg_k"], how)


def basic_matches(recipients_k: DataFrame, donors_k: DataFrame, bridge: DataFrame) -> DataFrame:
    """Every compatible pair, ordered by recipient id then donor id."""
    people = recipients_k.select("recipient_id", "name", "blood_group", "organ_needed", "city", *CLASS, "bg_k")
    return ordered_pairs(people, donors_k, bridge).select(
        "recipient_id",
        F.col("name").alias("recipient_name"),
        F.col("blood_group").alias("recipient_blood"),
        "organ_needed",
        "city",
        "donor_id",
        "donor_name",
        "donor_blood",
    )


def scored_matches(
    recipients_k: DataFrame, donors_k: DataFrame, bridge: DataFrame, weights: Weights = DEFAULT_WEIGHTS
) -> DataFrame:
    """Every compatible pair with the batch score, most urgent first."""
    people = recipients_k.select("recipient_id", "name", "urgency_level", *CLASS, "bg_k")
    # The score depends on the urgency alone, so equal urgencies have equal scores.
    return ordered_pairs(people, donors_k, bridge, [F.col("urgency_level").desc()]).select(
        "recipient_id",
        F.col("name").alias("recipient_name"),
        "urgency_level",
        "donor_id",
        "donor_name",
        base_score(F.col("urgency_level"), weights).alias("match_score"),
    )


def live_matches(
    recipients_k: DataFrame,
    donors_k: DataFrame,
    bridge: DataFrame,
    weights: Weights = DEFAULT_WEIGHTS,
    city: str = "",
    organ: str = "",
    recipient_blood: str = "",
    sort_by: str = "urgency",
    recipient_limit: int | None = 80,
    top_k: int = 3,
    ordered: bool = True,
) -> DataFrame:
    """The live view: the ``top_k`` best donors for each of the ``recipient_limit`` most urgent recipients.

    ``ordered=False`` skips the final global sort, for whole-registry runs whose
    consumers do not need the result order.

    Filters apply first, then the shortlist (a recipient without donors keeps its
    slot), then the per-class ranking. With a shortlist, donors are first
    semi-joined to the shortlisted (organ, city) blocks through a broadcast of
    the shortlist, whose size the limit bounds; the shortlist is computed once
    and reused. Without one, the per-class top list is measured and broadcast
    to the whole recipient table; for an ordered result, only recipients are sorted.
    """
    chosen = filter_recipients(recipients_k, city, organ, recipient_blood)
    if recipient_limit is not None:
        # Materialized once (the limit bounds its size), so the recipient scan is
        # not repeated for the donor pruning below.
        needed = ["recipient_id", "name", "blood_group", "organ_needed", "city", "urgency_level", *CLASS, "bg_k"]
        chosen = broadcast_if_small(most_urgent(chosen.select(*needed), recipient_limit))
        donors_k = donors_k.join(chosen.select(*CLASS).distinct(), CLASS, "left_semi")
    top = class_top_donors(donors_k, bridge, top_k, weights.exact_group)
    listed = False
    if recipient_limit is not None:
        joined = chosen.join(top, [*CLASS, "bg_k"])
    elif not ordered:
        joined = attach_to_recipients(chosen, top)
    else:
        lists, size = write_once(ranked_lists(top, weights.exact_group))
        listed = size <= MAX_BROADCAST_BYTES
        if listed:
            people = chosen.select("recipient_id", "name", "blood_group", "organ_needed", "city", "urgency_level", *CLASS, "bg_k")
            score = live_score(F.col("urgency_level"), F.lit(0), weights) - F.col("__list")
            joined = list_in_order(people, lists, match_order(sort_by, score)[:-1])
        else:
            joined = chosen.join(top, [*CLASS, "bg_k"])
    out = joined.select(
        "recipient_id",
        F.col("name").alias("recipient_name"),
        F.col("blood_group").alias("recipient_blood_group"),
        "organ_needed",
        "city",
        "urgency_level",
        "donor_id",
        "donor_name",
        F.col("donor_blood").alias("donor_blood_group"),
        live_score(F.col("urgency_level"), F.col("exact"), weights).alias("match_score"),
        (F.col("rank") == 1).cast("int").alias("is_best_match"),
    )
    return out.orderBy(*match_order(sort_by)) if ordered and not listed else out


def live_best_donor(
    recipients_k: DataFrame, donors_k: DataFrame, bridge: DataFrame, weights: Weights = DEFAULT_WEIGHTS
) -> DataFrame:
    """(recipient_id, donor_id, match_score, exact_group): the live rule's single best donor."""
    best = class_live_best_donor(donors_k, bridge, weights.exact_group)
    return attach_to_recipients(recipients_k, best).select(
        "recipient_id",
        "donor_id",
        live_score(F.col("urgency_level"), F.col("exact"), weights).alias("match_score"),
        F.col("exact").alias("exact_group"),
    )


def first_compatible_donor(
    recipients_k: DataFrame, donors_k: DataFrame, bridge: DataFrame, weights: Weights = DEFAULT_WEIGHTS
) -> DataFrame:
    """(recipient_id, donor_id, score): the saved-match rule's pick, the lowest compatible donor id."""
    first = class_first_donor(donors_k, bridge)
    return attach_to_recipients(recipients_k, first).select(
        "recipient_id", "donor_id", base_score(F.col("urgency_level"), weights).alias("score")
    )
