"""Registry insights: pair counts, supply and demand, saved-match health, waiting list.

Counting jobs never list pairs. They aggregate donors and recipients per class
(organ, city, blood group) with map-side combining, then join the small class
tables, so their cost is linear in the registries however crowded a city is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from graftline.functions.scoring import DEFAULT_WEIGHTS, Weights, base_score
from graftline.functions.text import name_key
from graftline.functions.timeutil import utc_date
from graftline.operators.joins import broadcast_if_small
from graftline.operators.lookups import Lookups
from graftline.operators.pairs import CLASS, compatible_supply
from graftline.operators.positions import ordered_positions
from graftline.operators.ranking import class_first_donor, class_live_best_donor, most_urgent
from graftline.plans.matching import attach_to_recipients


def _with_supply(recipients_k: DataFrame, donors_k: DataFrame, bridge: DataFrame) -> DataFrame:
    """Recipients with ``compatible_donors`` and ``exact_group_donors`` (0 when none)."""
    return (
        attach_to_recipients(recipients_k, compatible_supply(donors_k, bridge), "left")
        .withColumn("compatible_donors", F.coalesce("compatible_donors", F.lit(0)).cast("bigint"))
        .withColumn("exact_group_donors", F.coalesce("exact_group_donors", F.lit(0)).cast("bigint"))
    )


def compatible_donor_count_per_recipient(recipients_k, donors_k, bridge) -> DataFrame:
    return _with_supply(recipients_k, donors_k, bridge).select(
        "recipient_id", "compatible_donors", "exact_group_donors"
    )


def candidate_pair_counts(recipients_k, donors_k, bridge) -> DataFrame:
    """Per (organ, city) block: donors, recipients, same-block pairs and compatible pairs."""
    d = donors_k.groupBy(*CLASS).agg(
        F.count(F.lit(1)).alias("donors"), F.min("organ").alias("organ"), F.min("city").alias("city")
    )
    per_class = _with_supply(recipients_k, donors_k, bridge)
    r = per_class.groupBy(*CLASS).agg(
        F.count(F.lit(1)).alias("recipients"), F.sum("compatible_donors").alias("compatible_pairs")
    )
    return d.join(r, CLASS).select(
        "organ",
        "city",
        "donors",
        "recipients",
        (F.col("donors") * F.col("recipients")).alias("candidate_pairs"),
        F.col("compatible_pairs").cast("bigint"),
    )


def recipients_without_donor(recipients_k, donors_k, bridge) -> DataFrame:
    """Recipients with no compatible donor, with 'no_donor' or 'no_compatible_group'."""
    blocks = donors_k.groupBy(*CLASS).agg(F.count(F.lit(1)).alias("block_donors"))
    blocks = broadcast_if_small(blocks)
    return (
        _with_supply(recipients_k, donors_k, bridge)
        .where(F.col("compatible_donors") == 0)
        .join(blocks, CLASS, "left")
        .select(
            "recipient_id",
            "name",
            "blood_group",
            "organ_needed",
            "city",
            "urgency_level",
            F.when(F.col("block_donors").isNull(), "no_donor").otherwise("no_compatible_group").alias("reason"),
        )
        .orderBy(F.col("urgency_level").desc(), "recipient_id")
    )


def donor_first_choice_load(recipients_k, donors_k, bridge, weights: Weights = DEFAULT_WEIGHTS) -> DataFrame:
    """Per donor: recipients choosing it under the saved-match rule and under the live rule."""
    first = attach_to_recipients(recipients_k, class_first_donor(donors_k, bridge))
    live = attach_to_recipients(recipients_k, class_live_best_donor(donors_k, bridge, weights.exact_group))
    a = first.groupBy("donor_id").agg(F.count(F.lit(1)).alias("first_choice_recipients"))
    b = live.groupBy("donor_id").agg(F.count(F.lit(1)).alias("live_best_recipients"))
    return a.join(b, "donor_id", "full_outer").select(
        "donor_id",
        F.coalesce("first_choice_recipients", F.lit(0)).alias("first_choice_recipients"),
        F.coalesce("live_best_recipients", F.lit(0)).alias("live_best_recipients"),
    )


def live_vs_saved_best_disagreement(recipients_k, donors_k, bridge, weights: Weights = DEFAULT_WEIGHTS) -> DataFrame:
    """Recipients whose live best donor differs from the lowest compatible donor id.

    Both picks depend only on the recipient's class, so they are compared per
    class and the disagreeing classes are handed to their recipients.
    """
    first = class_first_donor(donors_k, bridge).withColumnRenamed("donor_id", "saved_rule_donor_id")
    live = (
        class_live_best_donor(donors_k, bridge, weights.exact_group)
        .drop("exact")
        .withColumnRenamed("donor_id", "live_donor_id")
    )
    differ = first.join(live, [*CLASS, "bg_k"]).where(F.col("saved_rule_donor_id") != F.col("live_donor_id"))
    return attach_to_recipients(recipients_k, differ).select("recipient_id", "live_donor_id", "saved_rule_donor_id")


def _saved_with_people(saved: DataFrame, recipients_k: DataFrame, donors_k: DataFrame, bridge: DataFrame) -> DataFrame:
    """Saved rows with both people's keys, an ``exists`` flag and a ``compatible`` flag."""
    d = donors_k.select(
        "donor_id",
        F.lit(True).alias("__d"),
        F.col("organ_k").alias("d_organ_k"),
        F.col("city_k").alias("d_city_k"),
        F.col("bg_k").alias("d_bg_k"),
    )
    r = recipients_k.select(
        "recipient_id",
        F.lit(True).alias("__r"),
        F.col("organ_k").alias("r_organ_k"),
        F.col("city_k").alias("r_city_k"),
        F.col("bg_k").alias("r_bg_k"),
        "urgency_level",
    )
    b = bridge.withColumn("__b", F.lit(True))
    out = (
        saved.join(d, "donor_id", "left")
        .join(r, "recipient_id", "left")
        .join(b, (F.col("give_k") == F.col("d_bg_k")) & (F.col("take_k") == F.col("r_bg_k")), "left")
    )
    exists = F.coalesce(F.col("__d"), F.lit(False)) & F.coalesce(F.col("__r"), F.lit(False))
    compatible = (
        exists
        & (F.col("d_organ_k") == F.col("r_organ_k"))
        & (F.col("d_city_k") == F.col("r_city_k"))
        & F.coalesce(F.col("__b"), F.lit(False))
    )
    return out.withColumn("exists", exists).withColumn("compatible", F.coalesce(compatible, F.lit(False)))


def stale_saved_matches(saved, recipients_k, donors_k, bridge) -> DataFrame:
    """Saved rows that are not the recipient's current first pick, with the reason."""
    first = broadcast_if_small(class_first_donor(donors_k, bridge)).select(
        F.col("organ_k").alias("r_organ_k"), F.col("city_k").alias("r_city_k"), F.col("bg_k").alias("r_bg_k"), F.col("donor_id").alias("first_donor_id")
    )
    s = _saved_with_people(saved, recipients_k, donors_k, bridge).join(first, ["r_organ_k", "r_city_k", "r_bg_k"], "left")
    current = F.coalesce(F.col("first_donor_id") == F.col("donor_id"), F.lit(False))
    reason = (
        F.when(~F.col("exists"), "missing").when(~F.col("compatible"), "incompatible").otherwise("superseded")
    )
    return s.where(~current).select("match_id", "donor_id", "recipient_id", reason.alias("reason"))


def saved_score_drift(saved, recipients_k, donors_k, bridge, weights: Weights = DEFAULT_WEIGHTS) -> DataFrame:
    """Current saved pairs whose stored score differs from today's batch score."""
    cur = attach_to_recipients(recipients_k, class_first_donor(donors_k, bridge)).select(
        "recipient_id", "urgency_level", F.col("donor_id").alias("first_donor_id")
    )
    s = saved.join(cur, (saved.recipient_id == cur.recipient_id) & (saved.donor_id == cur.first_donor_id)).select(
        saved.match_id,
        saved.recipient_id,
        saved.donor_id,
        saved.score.alias("saved_score"),
        base_score(cur.urgency_level, weights).alias("current_score"),
    )
    return s.where(F.col("saved_score") != F.col("current_score")).withColumn(
        "difference", (F.col("saved_score") - F.col("current_score")).cast("int")
    )


def saved_matches_detail(saved, recipients_k, donors_k, bridge) -> DataFrame:
    """Saved rows of registered people with both sides' details and a still-compatible flag."""
    d = donors_k.select(
        "donor_id",
        F.col("name").alias("donor_name"),
        F.col("organ").alias("donor_organ"),
        F.col("city").alias("donor_city"),
        F.col("blood_group").alias("donor_blood_group"),
        F.col("organ_k").alias("d_organ_k"),
        F.col("city_k").alias("d_city_k"),
        F.col("bg_k").alias("d_bg_k"),
    )
    r = recipients_k.select(
        "recipient_id",
        F.col("name").alias("recipient_name"),
        "organ_needed",
        F.col("city").alias("recipient_city"),
        F.col("blood_group").alias("recipient_blood_group"),
        F.col("organ_k").alias("r_organ_k"),
        F.col("city_k").alias("r_city_k"),
        F.col("bg_k").alias("r_bg_k"),
    )
    b = bridge.withColumn("__b", F.lit(True))
    out = (
        saved.join(d, "donor_id")
        .join(r, "recipient_id")
        .join(b, (F.col("give_k") == F.col("d_bg_k")) & (F.col("take_k") == F.col("r_bg_k")), "left")
    )
    still = (
        (F.col("d_organ_k") == F.col("r_organ_k"))
        & (F.col("d_city_k") == F.col("r_city_k"))
        & F.coalesce(F.col("__b"), F.lit(False))
    )
    return out.select(
        "match_id",
        "recipient_id",
        "recipient_name",
        "organ_needed",
        "recipient_city",
        "recipient_blood_group",
        "donor_id",
        "donor_name",
        "donor_organ",
        "donor_city",
        "donor_blood_group",
        "score",
        "matched_at",
        still.cast("int").alias("still_compatible"),
    )


def donor_reuse_saved(saved: DataFrame) -> DataFrame:
    return saved.groupBy("donor_id").agg(
        F.count(F.lit(1)).alias("saved_recipients"), F.max("matched_at").alias("latest_matched_at")
    )


def saved_matches_by_month(saved: DataFrame) -> DataFrame:
    return saved.groupBy(F.trunc(utc_date(F.col("matched_at")), "month").alias("month")).agg(
        F.count(F.lit(1)).alias("matches"), F.avg("score").alias("mean_score")
    )


def _lookup_keys(lookups: Lookups, kind: str, name: str) -> DataFrame:
    return lookups.key_map(kind).select(F.col("k").alias(f"{name}_k"), F.col("v").alias(name))


def city_organ_supply_demand(recipients_k, donors_k, bridge, lookups: Lookups) -> DataFrame:
    """Every (city, organ) of the lookups: donors, recipients and recipients with a compatible donor."""
    # Both sides are measured lookups, so their product has a known, small size.
    grid = _lookup_keys(lookups, "city", "city").crossJoin(_lookup_keys(lookups, "organ", "organ"))
    d = donors_k.groupBy(*CLASS).agg(F.count(F.lit(1)).alias("donors"))
    r = (
        _with_supply(recipients_k, donors_k, bridge)
        .groupBy(*CLASS)
        .agg(
            F.count(F.lit(1)).alias("recipients"),
            F.count(F.when(F.col("compatible_donors") > 0, 1)).alias("matchable_recipients"),
        )
    )
    return (
        grid.join(d, CLASS, "left")
        .join(r, CLASS, "left")
        .select(
            "city",
            "organ",
            F.coalesce("donors", F.lit(0)).alias("donors"),
            F.coalesce("recipients", F.lit(0)).alias("recipients"),
            F.coalesce("matchable_recipients", F.lit(0)).alias("matchable_recipients"),
        )
    )


def city_match_rate(recipients_k, donors_k, bridge, lookups: Lookups) -> DataFrame:
    """Per lookup city: recipients, those with a compatible donor, and the share."""
    cities = _lookup_keys(lookups, "city", "city")
    r = (
        _with_supply(recipients_k, donors_k, bridge)
        .groupBy("city_k")
        .agg(
            F.count(F.lit(1)).alias("recipients"),
            F.count(F.when(F.col("compatible_donors") > 0, 1)).alias("matched"),
        )
    )
    out = cities.join(r, "city_k", "left").select(
        "city",
        F.coalesce("recipients", F.lit(0)).alias("recipients"),
        F.coalesce("matched", F.lit(0)).alias("matched"),
    )
    return out.withColumn(
        "match_rate", F.when(F.col("recipients") > 0, F.col("matched") / F.col("recipients"))
    )


def blood_group_supply_demand(recipients_k, donors_k, bridge, lookups: Lookups) -> DataFrame:
    """Per lookup blood group: donors, recipients, and donors of any group that may give to it."""
    groups = _lookup_keys(lookups, "blood", "blood_group").withColumnRenamed("blood_group_k", "bg_k")
    d = donors_k.groupBy("bg_k").agg(F.count(F.lit(1)).alias("donors"))
    r = recipients_k.groupBy("bg_k").agg(F.count(F.lit(1)).alias("recipients"))
    givers = (
        d.join(bridge, F.col("bg_k") == F.col("give_k"))
        .groupBy(F.col("take_k").alias("bg_k"))
        .agg(F.sum("donors").alias("possible_givers"))
    )
    return (
        groups.join(d, "bg_k", "left")
        .join(r, "bg_k", "left")
        .join(givers, "bg_k", "left")
        .select(
            "blood_group",
            F.coalesce("donors", F.lit(0)).alias("donors"),
            F.coalesce("recipients", F.lit(0)).alias("recipients"),
            F.coalesce("possible_givers", F.lit(0)).cast("bigint").alias("possible_givers"),
        )
    )


def organ_waitlist_by_urgency(recipients_k, lookups: Lookups) -> DataFrame:
    """Per lookup organ: recipients waiting, how many at urgency 5, and the mean urgency."""
    organs = _lookup_keys(lookups, "organ", "organ")
    r = recipients_k.groupBy("organ_k").agg(
        F.count(F.lit(1)).alias("recipients"),
        F.count(F.when(F.col("urgency_level") == 5, 1)).alias("critical"),
        F.avg("urgency_level").alias("mean_urgency"),
    )
    return organs.join(r, "organ_k", "left").select(
        "organ",
        F.coalesce("recipients", F.lit(0)).alias("recipients"),
        F.coalesce("critical", F.lit(0)).alias("critical"),
        "mean_urgency",
    )


def waitlist_positions(recipients_k: DataFrame) -> DataFrame:
    """Every recipient's place on the waiting list, overall and within its (organ, city)."""
    order = [F.col("urgency_level").desc(), F.col("recipient_id").desc()]
    base = recipients_k.select("recipient_id", "organ_needed", "city", "urgency_level", *CLASS)
    overall = ordered_positions(base, order, name="overall_position")
    local = ordered_positions(overall, order, group=CLASS, name="local_position")
    return local.select(
        "recipient_id", "organ_needed", "city", "urgency_level", "overall_position", "local_position"
    )


def most_urgent_recipients(recipients_k: DataFrame, limit: int = 80) -> DataFrame:
    return most_urgent(recipients_k, limit).select(
        "recipient_id", "name", "blood_group", "organ_needed", "city", "urgency_level"
    )


def registry_counts(donors: DataFrame, recipients: DataFrame) -> DataFrame:
    """One row with both registry sizes; two one-row aggregates side by side."""
    d = donors.agg(F.count(F.lit(1)).alias("donor_count"))
    r = recipients.agg(F.count(F.lit(1)).alias("recipient_count"))
    return d.crossJoin(r)


def approx_compatible_donor_quantiles(recipients_k, donors_k, bridge, accuracy: int = 10_000) -> DataFrame:
    """Per organ: recipients and approximate p50/p90/p99 of compatible donors per recipient.

    ``percentile_approx`` keeps a mergeable sketch per organ, so a crowded organ
    never collects its values in one place; its rank error is at most
    ``1/accuracy`` of the group size.
    """
    x = _with_supply(recipients_k, donors_k, bridge)
    q = F.percentile_approx("compatible_donors", [0.5, 0.9, 0.99], accuracy)
    return (
        x.groupBy("organ_k")
        .agg(F.min("organ_needed").alias("organ"), F.count(F.lit(1)).alias("recipients"), q.alias("q"))
        .select(
            "organ",
            "recipients",
            F.col("q")[0].cast("bigint").alias("p50"),
            F.col("q")[1].cast("bigint").alias("p90"),
            F.col("q")[2].cast("bigint").alias("p99"),
        )
    )


def approx_distinct_names_by_city(recipients_k, donors_k, rsd: float = 0.01) -> DataFrame:
    """Per city: rows and a HyperLogLog++ estimate of distinct names (case-insensitive, stripped)."""
    people = donors_k.select("name", "city", "city_k").unionByName(recipients_k.select("name", "city", "city_k"))
    return people.groupBy("city_k").agg(
        F.min("city").alias("city"),
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct(name_key("name"), rsd).cast("double").alias("estimated_distinct_names"),
    ).select("city", "rows", "estimated_distinct_names")


def duplicate_registrations(registry_k: DataFrame, id_col: str, organ_col: str, extra: dict | None = None) -> DataFrame:
    """Groups of two or more rows with the same person: name (case-insensitive), age and keys."""
    keys = [name_key("name").alias("__name"), "age", "bg_k", "organ_k", "city_k"]
    aggs = [
        F.min(id_col).alias("first_id"),
        F.array_sort(F.collect_list(id_col)).alias("ids"),
        F.count(F.lit(1)).alias("copies"),
    ]
    aggs += [expr.alias(name) for name, expr in (extra or {}).items()]
    return registry_k.groupBy(*keys).agg(*aggs).where(F.col("copies") >= 2)


def matching_workload(recipients_k, donors_k, bridge) -> DataFrame:
    """One row: donors, recipients, compatible pairs and recipients with at least one compatible donor."""
    x = _with_supply(recipients_k, donors_k, bridge)
    r = x.agg(
        F.count(F.lit(1)).alias("recipients"),
        F.coalesce(F.sum("compatible_donors"), F.lit(0)).cast("bigint").alias("compatible_pairs"),
        F.count(F.when(F.col("compatible_donors") > 0, 1)).alias("matched_recipients"),
    )
    d = donors_k.agg(F.count(F.lit(1)).alias("donors"))
    return d.crossJoin(r).select("donors", "recipients", "compatible_pairs", "matched_recipients")
