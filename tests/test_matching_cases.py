"""Hand-built registries that pin down every matching rule, with row order checked."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from graftline import jobs
from graftline.functions.scoring import Weights, live_score
from graftline.operators.lookups import Lookups, keyed_donors, keyed_recipients
from graftline.operators.pairs import candidate_pairs, compatible_pairs
from graftline.operators.ranking import top_donors_per_recipient
from graftline.operators.report import match_report, matches_to_json
from graftline.operators.upsert import upsert_matches
from graftline.plans import matching
from tests.registry import write_registry

UTC = dt.timezone.utc
T0 = dt.datetime(2026, 1, 1, tzinfo=UTC)
T1 = dt.datetime(2027, 1, 1, tzinfo=UTC)

DONORS = [
    (1, "D1", 30, "O-", "Kidney", "Delhi", "c1"),
    (2, "D2", 30, "A-", "Kidney", "Delhi", ""),
    (3, "D3", 30, "B-", "Kidney", "Delhi", None),
    (4, "D4", 30, "AB-", "Kidney", "Delhi", ""),
    (5, "D5", 30, "O+", "Liver", "Delhi", ""),
    (6, "D6", 30, "O-", "Heart", "Pune", ""),
    (7, "D7", 30, "A-", "Kidney", "Mumbai", ""),
]
RECIPIENTS = [
    (1, "R1", 40, "AB-", "Kidney", "Delhi", 3),
    (2, "R2", 40, "A-", "Kidney", "Delhi", 5),
    (3, "R3", 40, "A+", "Liver", "Delhi", 4),
    (4, "R4", 40, "O+", "Heart", "Pune", 5),
    (5, "R5", 40, "O-", "Kidney", "Mumbai", 1),
    (6, "R6", 40, "O-", "Kidney", "Delhi", 2),
]
# The same people typed as a user might: case, accents (composed and decomposed) and padding vary.
DIRTY_DONORS = [
    (1, "D1", 30, "o-", "kidney", "DELHI", "c1"),
    (2, "D2", 30, "A-", "KIDNEY", "Délhi", ""),
    (3, "D3", 30, "b-", "Kidney", "Délhi", None),
    (4, "D4", 30, "ab-", "kIDNEY", "delhi", ""),
    (5, "D5", 30, "O+", "LIVER", "Delhi", ""),
    (6, "D6", 30, "O-", "heart", "pune", ""),
    (7, "D7", 30, "a-", "Kidney", "MUMBAI", ""),
]


@pytest.fixture(scope="module")
def registry(spark, tmp_path_factory):
    return write_registry(spark, str(tmp_path_factory.mktemp("cases")), DONORS, RECIPIENTS)


@pytest.fixture(scope="module")
def dirty_registry(spark, tmp_path_factory):
    return write_registry(spark, str(tmp_path_factory.mktemp("dirty")), DIRTY_DONORS, RECIPIENTS)


def _live(spark, root, weights=Weights(), **kw):
    reg = jobs.Registry(spark, root)
    return matching.live_matches(reg.recipients_k(), reg.donors_k(), reg.bridge(), weights, **kw)


def _quads(df):
    return [(r.recipient_id, r.donor_id, r.match_score, r.is_best_match) for r in df.collect()]


def test_candidate_pairs_ignore_blood(spark, registry):
    reg = jobs.Registry(spark, registry)
    assert candidate_pairs(reg.recipients_k(), reg.donors_k()).count() == 15


def test_basic_matches_respect_direction_and_rh(spark, registry):
    rows = [(r.recipient_id, r.donor_id) for r in jobs.basic_matches(spark, registry).collect()]
    assert rows == [(1, 1), (1, 2), (1, 3), (1, 4), (2, 1), (2, 2), (3, 5), (6, 1)]


def test_scored_matches_order(spark, registry):
    rows = [(r.recipient_id, r.donor_id, r.match_score) for r in jobs.scored_matches(spark, registry).collect()]
    assert rows == [(2, 1, 150), (2, 2, 150), (3, 5, 140), (1, 1, 130), (1, 2, 130), (1, 3, 130), (1, 4, 130), (6, 1, 120)]


EXPECTED_LIVE = [(2, 2, 160, 1), (2, 1, 150, 0), (3, 5, 140, 1), (1, 4, 140, 1), (1, 1, 130, 0), (1, 2, 130, 0), (6, 1, 130, 1)]


@pytest.mark.parametrize("sort_by", ["urgency", "score"])
def test_live_matches_default_weights_sort_modes_agree(spark, registry, sort_by):
    assert _quads(_live(spark, registry, sort_by=sort_by)) == EXPECTED_LIVE


def test_live_matches_shortlist_slot_without_donor(spark, registry):
    assert _quads(_live(spark, registry, recipient_limit=1)) == []
    assert _quads(_live(spark, registry, recipient_limit=2)) == [(2, 2, 160, 1), (2, 1, 150, 0)]


def test_live_matches_loose_organ_argument(spark, registry):
    assert _quads(_live(spark, registry, organ=" liver ")) == [(3, 5, 140, 1)]


def test_live_matches_bonus_and_score_order(spark, registry):
    got = _quads(_live(spark, registry, Weights(exact_group=25), sort_by="score"))
    assert got == [(2, 2, 175, 1), (1, 4, 155, 1), (2, 1, 150, 0), (6, 1, 145, 1), (3, 5, 140, 1), (1, 1, 130, 0), (1, 2, 130, 0)]
    # Only exactly 'score' selects score-first ordering.
    other = _quads(_live(spark, registry, Weights(exact_group=25), sort_by="Score"))
    assert [r[0] for r in other] == [2, 2, 3, 1, 1, 1, 6]


def test_live_matches_equal_general_window(spark, registry):
    reg = jobs.Registry(spark, registry)
    r_k, d_k, bridge = reg.recipients_k(), reg.donors_k(), reg.bridge()
    pairs = compatible_pairs(r_k, d_k, bridge).withColumn("match_score", live_score(F.col("urgency_level"), F.col("exact")))
    general = top_donors_per_recipient(pairs, 3)
    expect = sorted((r.recipient_id, r.donor_id, r.match_score, int(r.rank == 1)) for r in general.collect())
    assert sorted(_quads(_live(spark, registry, recipient_limit=None))) == expect


def test_dirty_spellings_match_like_clean_ones(spark, registry, dirty_registry):
    clean = _quads(_live(spark, registry))
    dirty = _quads(_live(spark, dirty_registry))
    assert clean == dirty
    rows = jobs.basic_matches(spark, dirty_registry).collect()
    assert {r.city for r in rows} == {"Delhi"} and {r.donor_blood for r in rows} <= {"O-", "A-", "B-", "AB-", "O+"}


def test_report_labels(spark, registry):
    first = match_report(_live(spark, registry)).first()
    assert tuple(first) == ("R2 (#2)", "A-", 5, "Kidney", "Delhi", "D2 (#2)", "A-", 160, "Best match")


def test_json_document_empty_and_ordered(spark, registry):
    empty = json.loads(matches_to_json(_live(spark, registry, city="Pune"), city="Pune").first().json)
    assert empty["status"] == "success" and empty["count"] == 0 and empty["matches"] == []
    assert empty["filters"]["city"] == "Pune"
    full = json.loads(matches_to_json(_live(spark, registry)).first().json)
    assert [(m["recipient_id"], m["donor_id"]) for m in full["matches"]] == [(q[0], q[1]) for q in EXPECTED_LIVE]


def test_first_and_live_best_can_disagree(spark, registry):
    first = {r.recipient_id: r.donor_id for r in jobs.first_compatible_donor(spark, registry).collect()}
    live = {r.recipient_id: r.donor_id for r in jobs.live_best_donor_all_recipients(spark, registry).collect()}
    assert first == {1: 1, 2: 1, 3: 5, 6: 1}
    assert live == {1: 4, 2: 2, 3: 5, 6: 1}
    rows = {r.recipient_id: (r.live_donor_id, r.saved_rule_donor_id) for r in jobs.live_vs_saved_best_disagreement(spark, registry).collect()}
    assert rows == {1: (4, 1), 2: (2, 1)}


def test_recipients_without_donor_reasons(spark, registry):
    rows = [(r.recipient_id, r.reason) for r in jobs.recipients_without_donor(spark, registry).collect()]
    assert rows == [(4, "no_compatible_group"), (5, "no_compatible_group")]


def test_upsert_updates_inserts_and_keeps(spark, tmp_path):
    saved = [(1, 1, 1, 999, T0.replace(tzinfo=None)), (2, 2, 2, 150, T0.replace(tzinfo=None))]
    root = write_registry(spark, str(tmp_path / "reg"), DONORS, RECIPIENTS, saved)
    out = jobs.save_best_matches(spark, root, as_of=T1, dest=str(tmp_path / "out"))
    got = sorted((r.match_id, r.donor_id, r.recipient_id, r.score, r.matched_at) for r in out.collect())
    t0, t1 = T0.replace(tzinfo=None), T1.replace(tzinfo=None)
    assert got == [(1, 1, 1, 130, t1), (2, 2, 2, 150, t0), (3, 1, 2, 150, t1), (4, 5, 3, 140, t1), (5, 1, 6, 120, t1)]
    again = upsert_matches(out, jobs.first_compatible_donor(spark, root), T1)
    assert sorted(tuple(r) for r in again.collect()) == sorted(tuple(r) for r in out.collect())


def test_canonical_registry_keeps_pairs(spark, dirty_registry, tmp_path):
    canon = jobs.canonicalize_donors(spark, dirty_registry, dest=str(tmp_path))
    assert {r.city for r in canon.collect()} == {"Delhi", "Pune", "Mumbai"}
    lookups = Lookups.load(spark, dirty_registry)
    twice = keyed_donors(keyed_donors(canon, lookups).select(*canon.columns), lookups).select(*canon.columns)
    assert sorted(map(tuple, twice.collect())) == sorted(map(tuple, canon.collect()))
    r_k = keyed_recipients(jobs.Registry(spark, dirty_registry).table("recipients"), lookups)
    before = matching.basic_matches(r_k, keyed_donors(jobs.Registry(spark, dirty_registry).table("donors"), lookups), lookups.bridge())
    after = matching.basic_matches(r_k, keyed_donors(canon, lookups), lookups.bridge())
    assert [tuple(r) for r in before.collect()] == [tuple(r) for r in after.collect()]


def test_per_city_view_writes_one_folder_per_city(spark, registry, tmp_path):
    import os

    out = jobs.live_matches_per_city_all(spark, registry, dest=str(tmp_path))
    cities = {r.city for r in out.collect()}
    folders = {f.split("=", 1)[1] for f in os.listdir(tmp_path / "live_matches_by_city") if f.startswith("city=")}
    assert cities == folders == {"Delhi"}
    assert [(r.recipient_id, r.donor_id) for r in out.collect()] == [(2, 2), (2, 1), (3, 5), (1, 4), (1, 1), (1, 2), (6, 1)]
