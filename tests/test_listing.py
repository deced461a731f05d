"""Ordered listings of pairs against a sort of all pairs."""

import pytest

from graftline import jobs
from graftline.functions.scoring import Weights
from graftline.operators.ranking import match_order
from tests.registry import write_registry

COLUMNS = ["urgency_level", "recipient_id", "donor_id", "name", "donor_name", "donor_blood"]


@pytest.fixture(scope="module")
def crowded(spark, tmp_path_factory):
    """Two crowded classes; recipients 7 and null are registered several times, in different classes."""
    groups = ["A+", "O+", "B-"]
    donors = [(i % 50, f"D{i}", 30, groups[i % 3], "Kidney", "Pune", "") for i in range(60)]
    recipients = [(i, f"R{i}", 40, ["A+", "AB+"][i % 2], "Kidney", "Pune", i % 5 + 1) for i in range(40)]
    recipients += [(7, "again", 40, "A+", "Kidney", "Pune", 3), (None, "x", 40, "A+", "Kidney", "Pune", 3), (None, "y", 40, "AB-", "Kidney", "Pune", 3)]
    return write_registry(spark, str(tmp_path_factory.mktemp("crowded")), donors, recipients)


@pytest.mark.parametrize("job", [jobs.basic_matches, jobs.scored_matches])
def test_pairs_are_not_shuffled(spark, crowded, job):
    plan = job(spark, crowded)._jdf.queryExecution().executedPlan().toString()
    assert 0 < plan.find("Generate explode") < plan.find("Exchange")


@pytest.mark.parametrize(("sort_by", "bonus"), [("urgency", 10), ("score", 15), ("urgency", 0)])
def test_whole_live_view_equals_a_sort_of_its_rows(spark, crowded, sort_by, bonus):
    view = lambda ordered: jobs._live(spark, crowded, Weights(exact_group=bonus), recipient_limit=None, sort_by=sort_by, ordered=ordered)
    got, want = view(True), view(False).orderBy(*match_order(sort_by))
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert 0 < plan.find("Generate explode") < plan.find("Exchange")
    place = lambda r: (r.urgency_level, r.match_score, r.recipient_id, r.donor_id)
    got, want = got.collect(), want.collect()
    assert [place(r) for r in got] == [place(r) for r in want]
    assert sorted(map(str, got)) == sorted(map(str, want))
