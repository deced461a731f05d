"""Every job with a plain-SQL statement returns the same rows as DuckDB running that statement."""

import os
from collections import Counter

import pytest

from graftline import jobs
from graftline.plans.sql_equivalents import STATEMENTS
from tests.compare import diff, duckdb_over, spark_rows, sql_rows

# Jobs whose statement also fixes the row order.
ORDERED = {
    "live_matches",
    "live_matches_by_city",
    "live_matches_organ_and_group",
    "live_matches_score_sort_bonus",
    "basic_matches",
    "scored_matches",
    "recipients_without_donor",
    "most_urgent_recipients",
}


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_dir):
    path = os.path.join(data_dir, request.param)
    if not os.path.isdir(path):
        path = os.path.join(os.path.dirname(data_dir.rstrip("/")), request.param)
    return path


@pytest.fixture(scope="module")
def con(folder):
    return duckdb_over(folder)


@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_job_equals_statement(spark, folder, con, name):
    got = spark_rows(getattr(jobs, name)(spark, folder))
    want = sql_rows(con, STATEMENTS[name])
    assert Counter(got) == Counter(want), diff(got, want)
    if name in ORDERED:
        assert got == want
