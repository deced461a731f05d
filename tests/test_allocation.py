"""Exclusive allocation against a plain Python greedy pass and an augmenting-path matching."""

import pytest

from graftline import jobs
from graftline.plans.allocation import _max_flow


def _people(spark, root):
    reg = jobs.Registry(spark, root)
    donors = [tuple(r) for r in reg.donors_k().select("donor_id", "organ_k", "city_k", "bg_k").collect()]
    recips = [tuple(r) for r in reg.recipients_k().select("recipient_id", "organ_k", "city_k", "bg_k", "urgency_level").collect()]
    edges = {(r.give_k, r.take_k) for r in reg.bridge().collect()}
    return donors, recips, edges


def _compatible(d, r, edges):
    return d[1] == r[1] and d[2] == r[2] and (d[3], r[3]) in edges


def _greedy(donors, recips, edges):
    free = sorted(donors)
    out = {}
    for r in sorted(recips, key=lambda r: (-r[4], -r[0])):
        cands = [d for d in free if _compatible(d, r, edges)]
        if cands:
            best = min(cands, key=lambda d: (-(10 if d[3] == r[3] else 0), d[0]))
            free.remove(best)
            out[r[0]] = (best[0], 100 + 10 * r[4] + (10 if best[3] == r[3] else 0))
    return out


def _matched(donors, recips, edges):
    """Whom Kuhn's augmenting paths over individual people serve, taking recipients in the given order."""
    adj = {r[0]: [d[0] for d in donors if _compatible(d, r, edges)] for r in recips}
    owner = {}

    def augment(rid, seen):
        for did in adj[rid]:
            if did not in seen:
                seen.add(did)
                if did not in owner or augment(owner[did], seen):
                    owner[did] = rid
                    return True
        return False

    return [r[0] for r in recips if augment(r[0], set())]


@pytest.mark.parametrize("folder", ["sf0.001"])
def test_greedy_and_max_match_brute_force(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    donors, recips, edges = _people(spark, root)
    got = {r.recipient_id: (r.donor_id, r.match_score) for r in jobs.exclusive_greedy_allocation(spark, root).collect()}
    assert got == _greedy(donors, recips, edges)
    assert len({v[0] for v in got.values()}) == len(got)
    rows = jobs.max_served_recipients(spark, root).collect()
    assert sum(r.max_served for r in rows) == len(_matched(donors, recips, edges))
    for r in rows:
        assert r.greedy_served <= r.max_served <= min(r.donors, r.recipients)


def test_max_flow_on_group_counts():
    edges = [("o-", "o-"), ("o-", "a-"), ("a-", "a-")]
    assert sum(_max_flow({"o-": 2, "a-": 1}, {"a-": 3, "o-": 1}, edges).values()) == 3
    assert _max_flow({"a-": 5}, {"o-": 4}, edges) == {}


def test_priority_allocation_serves_the_most_urgent_with_donors_of_their_own(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    donors, recips, edges = _people(spark, root)
    found = {r.recipient_id: r for r in jobs.priority_maximum_allocation(spark, root).collect()}
    assert sorted(found) == sorted(_matched(donors, sorted(recips, key=lambda r: (-r[4], -r[0])), edges))
    given = {d[0]: d for d in donors}
    assert len({r.donor_id for r in found.values()}) == len(found)
    for r in recips:
        if r[0] in found:
            assert _compatible(given[found[r[0]].donor_id], r, edges) and found[r[0]].urgency_level == r[4]
