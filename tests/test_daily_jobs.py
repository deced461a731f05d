"""Jobs over forms and registries that follow people through the day, each against a plain Python pass."""

import datetime as dt
import os
from collections import defaultdict

import pytest

from graftline import jobs
from graftline.operators import positions
from graftline.plans import allocation, intake
from graftline.sources.tables import load_table


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_dir):
    path = os.path.join(data_dir, request.param)
    return path if os.path.isdir(path) else os.path.join(os.path.dirname(data_dir.rstrip("/")), request.param)


@pytest.fixture(autouse=True)
def small_blocks(monkeypatch):
    monkeypatch.setattr(intake, "BLOCK_ARRIVALS", 50)
    monkeypatch.setattr(allocation, "BLOCK_IDS", 20)


def _seconds(later, earlier):
    return (later - earlier) // dt.timedelta(seconds=1)


def test_resubmissions(spark, folder):
    want = set()
    for kind in ("donor", "recipient"):
        seen = defaultdict(list)
        for r in sorted(jobs._accepted(spark, folder, kind).collect(), key=lambda r: r.arrival_seq):
            same = seen[tuple(r)[2:]]
            if same:
                want.add((kind, r.arrival_seq, same[-1].arrival_seq, same[0].arrival_seq, len(same), _seconds(r.submitted_at, same[-1].submitted_at)))
            same.append(r)
    found = [tuple(r) for r in jobs.registration_resubmissions(spark, folder).collect()]
    assert set(found) == want and len(found) == len(want) > 0


def test_only_repeated_forms_are_compared(spark, monkeypatch):
    """Forms that are alike in all fields, missing ones included, are found without moving the others."""
    at = lambda second: dt.datetime(2026, 1, 1, 0, 0, second)
    forms = [(i, at(0), f"Made Up {i}", 30, None) for i in range(100, 200)]
    forms += [(1, at(5), "Ada", 30, None), (60, at(9), "Ada", 30, None), (199, at(0), "Ada", 30, None), (2, at(0), "Ada", None, "30"), (3, at(0), None, None, None), (4, at(1), None, None, None)]
    accepted = spark.createDataFrame(forms, "arrival_seq long, submitted_at timestamp, name string, age int, contact string")
    compared = []
    monkeypatch.setattr(intake, "running", lambda df, *rest: compared.append(df.count()) or positions.running(df, *rest))
    found = {tuple(r) for r in intake.resubmissions(accepted, "donor").collect()}
    assert found == {("donor", 60, 1, 1, 1, 4), ("donor", 199, 60, 1, 2, -9), ("donor", 4, 3, 3, 1, 1)}
    assert compared == [5]
    assert intake.resubmissions(accepted.limit(0), "donor").count() == 0


def _gives(spark, folder):
    return {(r.give_k.upper(), r.take_k.upper()) for r in jobs.Registry(spark, folder).bridge().collect()}


def test_waits_for_the_next_donor(spark, folder):
    gives, offers = _gives(spark, folder), defaultdict(list)
    for d in jobs._accepted(spark, folder, "donor").collect():
        offers[d.organ, d.city].append((d.submitted_at, d.arrival_seq, d.blood_group))
    want = set()
    for r in jobs._accepted(spark, folder, "recipient").collect():
        later = [d for d in offers[r.organ_needed, r.city] if d[0] >= r.submitted_at and (d[2], r.blood_group) in gives]
        found = min(later, default=None)
        want.add((r.arrival_seq, r.blood_group, r.organ_needed, r.city, *((found[1], _seconds(found[0], r.submitted_at)) if found else (None, None))))
    rows = [tuple(r) for r in jobs.wait_for_next_donor(spark, folder).collect()]
    assert set(rows) == want and len(rows) == len(want)


def test_recipients_for_new_donors(spark, folder, tmp_path):
    gives, waiting = _gives(spark, folder), defaultdict(list)
    for r in jobs.Registry(spark, folder).recipients_k().collect():
        waiting[r.organ_needed, r.city].append(r)
    want = set()
    for d in jobs._accepted(spark, folder, "donor").collect():
        scored = [
            (100 + 10 * r.urgency_level + 10 * (r.blood_group == d.blood_group), r.urgency_level, r.recipient_id)
            for r in waiting[d.organ, d.city] if (d.blood_group, r.blood_group) in gives
        ]
        want |= {(d.arrival_seq, r[2], r[0], i) for i, r in enumerate(sorted(scored, reverse=True)[:3], 1)}
    found = [tuple(r) for r in jobs.stream_recipients_for_new_donors(spark, folder, str(tmp_path / "out")).collect()]
    assert set(found) == want and len(found) == len(want) > 0
    again = jobs.stream_recipients_for_new_donors(spark, folder, str(tmp_path / "out"))
    assert again.count() == len(found)  # restarted from its checkpoint


def test_merging_leaves_one_registration_each(spark, folder, tmp_path):
    kept = {}
    for kind in ("donor", "recipient"):
        groups = getattr(jobs, f"duplicate_{kind}_registrations")(spark, folder).collect()
        kept[kind] = {i: r[0] for r in groups for i in r[1]}
    pairs = defaultdict(list)
    for m in load_table(spark, folder, "saved_matches").collect():
        pairs[kept["donor"].get(m.donor_id, m.donor_id), kept["recipient"].get(m.recipient_id, m.recipient_id)].append(m)
    want = set()
    for pair, rows in pairs.items():
        last = max(rows, key=lambda m: (m.matched_at is not None, m.matched_at and m.matched_at.timestamp(), m.match_id))
        want.add((min(m.match_id for m in rows), *pair, last.score, last.matched_at))
    out = str(tmp_path / "merged")
    found = [tuple(r) for r in jobs.merge_duplicate_registrations(spark, folder, out).collect()]
    assert set(found) == want and len(found) == len(want)
    for kind in ("donor", "recipient"):
        before, after = (load_table(spark, root, f"{kind}s").count() for root in (folder, out))
        assert before - after == sum(i != k for i, k in kept[kind].items())


def test_nightly_run_matches_the_newly_registered(spark, folder, tmp_path):
    out = str(tmp_path / "night")
    found = {(m.donor_id, m.recipient_id): m for m in jobs.nightly_matching_run(spark, folder, dest=out).collect()}
    grown = {n: load_table(spark, folder, n).unionByName(load_table(spark, out, n)) for n in ("donors", "recipients")}
    reg = jobs.Registry(spark, folder, grown)
    picks = jobs.matching.first_compatible_donor(reg.recipients_k(), reg.donors_k(), reg.bridge()).collect()
    assert all(found[p.donor_id, p.recipient_id].score == p.score for p in picks)
    saved = load_table(spark, folder, "saved_matches").collect()
    assert all(found[m.donor_id, m.recipient_id].match_id == m.match_id for m in saved)
    known = {(m.donor_id, m.recipient_id) for m in saved}
    new = [m.match_id for pair, m in sorted(found.items(), key=lambda x: x[0][1]) if pair not in known]
    top = max(m.match_id for m in saved)
    assert new == list(range(top + 1, top + 1 + len(new)))
    assert load_table(spark, out, "donors").count() == jobs._accepted(spark, folder, "donor").count()


def test_priority_matching_against_augmenting_paths(spark, folder):
    reg = jobs.Registry(spark, folder)
    gives, donors = _gives(spark, folder), defaultdict(list)
    for d in reg.donors_k().collect():
        donors[d.organ_k, d.city_k, d.bg_k.upper()].append(d.donor_id)
    owner, best = {}, defaultdict(set)

    def serve(r, seen):
        for give, take in gives:
            for d in donors[r.organ_k, r.city_k, give] if take == r.bg_k.upper() else ():
                if d not in seen:
                    seen.add(d)
                    if d not in owner or serve(owner[d], seen):
                        owner[d] = r
                        return True
        return False

    people = sorted(reg.recipients_k().collect(), key=lambda r: (-r.urgency_level, -r.recipient_id))
    full = set()
    for r in people:
        place = (r.organ_k, r.city_k, r.bg_k)
        if place not in full and serve(r, set()):
            best[r.bg_k.upper()].add(r.recipient_id)
        else:
            full.add(place)
    greedy = {r.recipient_id for r in jobs.exclusive_greedy_allocation(spark, folder).collect()}
    rows = jobs.greedy_vs_max_gap_by_group(spark, folder).collect()
    assert len(rows) == load_table(spark, folder, "blood_groups").distinct().count()
    for row in rows:
        group = {r.recipient_id for r in people if r.bg_k.upper() == row.blood_group}
        most, first = best[row.blood_group], greedy & group
        assert tuple(row)[1:] == (len(group), len(first), len(most), len(most - first), len(first - most))
