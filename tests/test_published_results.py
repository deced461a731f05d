"""Exports, published views and changes of the best donor, each against a plain version or a full run."""

import glob
import json
from collections import Counter, defaultdict

import pytest

from graftline import jobs
from graftline.operators.pairs import compatible_pairs
from graftline.plans import matching
from graftline.plans.views import published_view
from graftline.sources.tables import load_both, load_table
from tests.registry import write_registry


@pytest.fixture(params=["sf0.001", "odd"])
def root(request, data_dir):
    return f"{data_dir}/{request.param}"


def test_export_keeps_the_result_order_over_all_files(spark, root, tmp_path):
    want = [tuple(r) for r in jobs._live(spark, root, recipient_limit=None).collect()]
    found = jobs.export_all_live_matches(spark, root, dest=str(tmp_path)).collect()
    assert [tuple(r)[1:] for r in sorted(found, key=lambda r: r.position)] == want
    assert sorted(r.position for r in found) == list(range(1, len(want) + 1))
    lines = [json.loads(line) for file in sorted(glob.glob(f"{tmp_path}/live_matches_export/matches/part-*")) for line in open(file, encoding="utf-8", newline="\n")]
    assert [tuple(line.values()) for line in lines] == want
    summary = json.loads("".join(open(file, encoding="utf-8").read() for file in glob.glob(f"{tmp_path}/live_matches_export/summary/part-*")))
    assert summary == {"status": "success", "count": len(want), "filters": {"city": "", "organ": "", "recipient_blood": "", "sort_by": "urgency"}}


def test_export_of_no_matches_and_of_odd_names(spark, tmp_path):
    name = 'A "quoted"\nname\r  \\ ش'
    people = {"donors": [(1, name, 40, "A+", "Kidney", "Pune", "")], "recipients": [(1, name, 50, "A+", "Kidney", "Pune", 3)]}
    full = write_registry(spark, str(tmp_path / "full"), **people)
    row = jobs.export_all_live_matches(spark, full, dest=str(tmp_path / "a")).first()
    assert (row.position, row.recipient_name, row.donor_name) == (1, name, name)
    empty = write_registry(spark, str(tmp_path / "empty"))
    assert jobs.export_all_live_matches(spark, empty, dest=str(tmp_path / "b")).count() == 0
    assert '"count":0' in spark.read.text(f"{tmp_path}/b/live_matches_export/summary").first()[0]


def test_published_views_equal_live_views_and_skip_other_cities(spark, root, tmp_path):
    jobs.publish_filtered_views(spark, root, dest=str(tmp_path))
    lookups = jobs.Registry(spark, root).lookups
    for asked in ({}, {"city": " varnholt\t"}, {"organ": "LIVER", "recipient_blood": "a+"}, {"city": "Varnholt", "organ": "kidney", "recipient_blood": "O+"}, {"city": "Nowhere"}):
        view = published_view(spark, f"{tmp_path}/filtered_views", lookups, **asked)
        columns = ["recipient_id", "donor_id", "match_score", "is_best_match"]
        assert view.select(*columns).collect() == jobs.live_matches(spark, root, **asked).select(*columns).collect(), asked
    plan = published_view(spark, f"{tmp_path}/filtered_views", lookups, "Varnholt", "Liver")._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(city" in plan and "EqualTo(organ,Liver)" in plan


def test_best_donors_by_age_gap_equal_a_pass_over_all_pairs(spark, root):
    reg = jobs.Registry(spark, root)
    donors = {r.donor_id: r.age for r in reg.table("donors").collect()}
    recipients = {r.recipient_id: r.age for r in reg.table("recipients").collect()}
    ranked = defaultdict(list)
    for r in compatible_pairs(reg.recipients_k(), reg.donors_k(), reg.bridge()).select("recipient_id", "donor_id", "exact", "urgency_level").collect():
        gap = abs(donors[r.donor_id] - recipients[r.recipient_id])
        ranked[r.recipient_id].append((gap - 100 - 10 * r.urgency_level - 10 * r.exact, r.donor_id, gap))
    want = [(k, i, d, gap, -s) for k, pairs in ranked.items() for i, (s, d, gap) in enumerate(sorted(pairs)[:3], 1)]
    assert sorted(map(tuple, jobs.best_donors_by_age_gap(spark, root).collect())) == sorted(want)


def test_best_donor_changes_equal_two_full_runs(spark, root, tmp_path):
    changes = jobs.best_donor_changes(spark, root, dest=str(tmp_path)).collect()
    reg = jobs.Registry(spark, root, {"donors": load_both(spark, root, str(tmp_path), "donors")})
    runs = [jobs.live_best_donor_all_recipients(spark, root), matching.live_best_donor(reg.recipients_k(), reg.donors_k(), reg.bridge())]
    before, after = ({r.recipient_id: (r.donor_id, r.match_score) for r in run.collect()} for run in runs)
    want = sorted((k, *now, *before.get(k, (None, None))) for k, now in after.items() if before.get(k) != now)
    assert sorted((r.recipient_id, r.donor_id, r.match_score, r.previous_donor_id, r.previous_score) for r in changes) == want and want


def test_nobody_is_lost_while_registries_are_rewritten(spark, root, tmp_path):
    found = jobs.register_backlog_while_streaming(spark, root, dest=str(tmp_path)).collect()
    for kind in ("donor", "recipient"):
        fields = ["arrival_seq", "name", "age", "blood_group", "city"]
        accepted, rejected = jobs._register(spark, root, kind, write=False)
        rows = [r for r in found if r.kind == kind]
        assert Counter(tuple(r[f] for f in fields) for r in rows) == Counter(map(tuple, accepted.select(*fields).collect()))
        stored = Counter(r[0] for r in load_table(spark, root, f"{kind}s").select(f"{kind}_id").collect())
        now = Counter(r[0] for r in load_table(spark, str(tmp_path), f"{kind}s").select(f"{kind}_id").collect())
        assert now == stored + Counter(r.person_id for r in rows) and set(now.values()) == {1}
        assert min(r.person_id for r in rows) > max(stored)
        quarantined = spark.read.parquet(f"{tmp_path}/{kind}_quarantine/parts/*")
        assert quarantined.count() == rejected.count()
    assert {r.source for r in found} == {"backlog", "stream"}
