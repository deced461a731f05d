"""Properties over random small registries: rewrites equal their general forms, re-runs change nothing."""

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from graftline.functions.scoring import Weights, base_score, live_score
from graftline.operators.lookups import Lookups, keyed_donors, keyed_recipients
from graftline.operators.pairs import compatible_pairs
from graftline.operators.ranking import first_donor_per_recipient, top_donors_per_recipient
from graftline.operators.upsert import upsert_matches
from graftline.plans import matching
from graftline.plans.setup import default_blood_groups, default_compatibility, default_organs, insert_ignore
from graftline.schemas import BLOOD_COMPATIBILITY, CITIES, DONORS, RECIPIENTS

GROUPS = ["O-", "O+", "A-", "A+", "B-", "B+", "AB-", "AB+", "ab+", "o-"]
ORGANS = ["Kidney", "Liver", "kidney", "LIVER"]
CITY_NAMES = ["Delhi", "délhi", "Pune", "Sélvane", "SELVANE"]

donor = st.tuples(st.sampled_from(GROUPS), st.sampled_from(ORGANS), st.sampled_from(CITY_NAMES))
recipient = st.tuples(st.sampled_from(GROUPS), st.sampled_from(ORGANS), st.sampled_from(CITY_NAMES), st.integers(1, 5))
registries = st.tuples(st.lists(donor, min_size=0, max_size=25), st.lists(recipient, min_size=1, max_size=25))


def _keyed(spark, donors, recipients):
    d = spark.createDataFrame(
        [(i + 1, f"D{i + 1}", 30, g, o, c, "") for i, (g, o, c) in enumerate(donors)], DONORS
    ).repartition(3)
    r = spark.createDataFrame(
        [(i + 1, f"R{i + 1}", 40, g, o, c, u) for i, (g, o, c, u) in enumerate(recipients)], RECIPIENTS
    ).repartition(2)
    compat = default_compatibility(spark).unionByName(
        spark.createDataFrame([("O-", "A-")], BLOOD_COMPATIBILITY)  # a repeated pair counts once
    )
    cities = spark.createDataFrame([("Delhi",), ("Pune",), ("Sélvane",)], CITIES)
    lookups = Lookups(default_blood_groups(spark), default_organs(spark), cities, compat)
    return keyed_recipients(r, lookups), keyed_donors(d, lookups), lookups.bridge()


def _rows(df, cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


@settings(max_examples=6, deadline=None)
@given(registries, st.sampled_from([0, 10, 25]))
def test_class_ranking_equals_general_window(spark, reg, bonus):
    r_k, d_k, bridge = _keyed(spark, *reg)
    weights = Weights(exact_group=bonus)
    pairs = compatible_pairs(r_k, d_k, bridge).withColumn(
        "match_score", live_score(F.col("urgency_level"), F.col("exact"), weights)
    )
    general = top_donors_per_recipient(pairs, 3).withColumn("is_best_match", (F.col("rank") == 1).cast("int"))
    fast = matching.live_matches(r_k, d_k, bridge, weights, recipient_limit=None)
    cols = ["recipient_id", "donor_id", "match_score", "is_best_match"]
    assert _rows(fast, cols) == _rows(general, cols)
    firsts = first_donor_per_recipient(pairs).withColumn("score", base_score(F.col("urgency_level")))
    assert _rows(matching.first_compatible_donor(r_k, d_k, bridge), ["recipient_id", "donor_id", "score"]) == _rows(
        firsts, ["recipient_id", "donor_id", "score"]
    )
    best = _rows(general.where(F.col("rank") == 1), ["recipient_id", "donor_id", "match_score"])
    assert _rows(matching.live_best_donor(r_k, d_k, bridge, weights), ["recipient_id", "donor_id", "match_score"]) == best


@settings(max_examples=5, deadline=None)
@given(registries)
def test_split_listing_equals_plain_listing(spark, reg):
    r_k, d_k, bridge = _keyed(spark, *reg)
    cols = ["recipient_id", "donor_id", "exact"]
    assert _rows(compatible_pairs(r_k, d_k, bridge, block_rows=2), cols) == _rows(
        compatible_pairs(r_k, d_k, bridge, block_rows=10**9), cols
    )


@settings(max_examples=4, deadline=None)
@given(registries)
def test_upsert_twice_changes_nothing(spark, reg):
    r_k, d_k, bridge = _keyed(spark, *reg)
    picks = matching.first_compatible_donor(r_k, d_k, bridge)
    empty = spark.createDataFrame([], "match_id bigint, donor_id bigint, recipient_id bigint, score int, matched_at timestamp")
    when = dt.datetime(2027, 1, 1, tzinfo=dt.timezone.utc)
    once = upsert_matches(empty, picks, when)
    once = spark.createDataFrame(once.collect(), once.schema)
    twice = upsert_matches(once, picks, when)
    assert sorted(map(tuple, twice.collect())) == sorted(map(tuple, once.collect()))
    ids = [r.match_id for r in once.collect()]
    assert sorted(ids) == list(range(1, len(ids) + 1))


def test_insert_ignore_twice_changes_nothing(spark):
    existing = spark.createDataFrame([("o-", "O-"), ("C+", "C+")], BLOOD_COMPATIBILITY)
    once = insert_ignore(existing, default_compatibility(spark), ["donor_blood_group", "recipient_blood_group"])
    once = spark.createDataFrame(once.collect(), once.schema)
    assert once.count() == 19
    twice = insert_ignore(once, default_compatibility(spark), ["donor_blood_group", "recipient_blood_group"])
    assert sorted(map(tuple, twice.collect())) == sorted(map(tuple, once.collect()))
