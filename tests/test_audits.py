"""Audits on a registry that breaks every declared constraint, checked against the SQL statements."""

import datetime as dt
from collections import Counter

import pytest

from graftline import jobs
from graftline.plans.sql_equivalents import STATEMENTS
from tests.compare import diff, duckdb_over, spark_rows, sql_rows
from tests.registry import write_registry

WHEN = dt.datetime(2026, 5, 1)
# Made-up people, each row breaking one or more constraints.
DONORS = [
    (1, "Ok Donor", 30, "O+", "Kidney", "Delhi", ""),
    (2, None, 30, "o+", "kidney", "DELHI", None),
    (3, "Old", 130, "O+", "Kidney", "Sélvane", ""),
    (4, "x" * 81, -1, "C+", "Cornea", "Goa", "1" * 21),
    (4, "Twin", 40, "AB-", "Lung", "Pune", ""),
    (5, "Nulls", None, None, None, None, ""),
]
RECIPIENTS = [
    (1, "Ok", 40, "A+", "Kidney", "Delhi", 3),
    (2, "Bad urgency", 40, "A+", "Kidney", "Delhi", 9),
    (3, "y" * 90, 121, "Z", "Heart", "Nowhere", 0),
    (3, "Twin", 40, "A+", "Kidney", "Delhi", 2),
    (None, None, None, None, None, None, None),
]
SAVED = [
    (1, 1, 1, 130, WHEN),
    (2, 1, 1, 140, None),
    (2, 9, 1, 120, WHEN),
    (3, 1, 77, None, WHEN),
    (4, None, 2, 110, None),
]
LOOKUP_EXTRA = {
    "blood_compatibility": [("O-", "O-"), ("o-", "O-"), ("Q+", "A+"), (None, "A+")],
}


@pytest.fixture(scope="module")
def broken(spark, tmp_path_factory):
    return write_registry(
        spark,
        str(tmp_path_factory.mktemp("broken")),
        DONORS,
        RECIPIENTS,
        SAVED,
        cities=["Delhi", "Pune", "Sélvane", "SELVANE"],
        **LOOKUP_EXTRA,
    )


@pytest.mark.parametrize(
    "name", ["audit_donors", "audit_recipients", "audit_saved_matches", "audit_lookups", "non_canonical_spellings"]
)
def test_audit_equals_statement(spark, broken, name):
    got = spark_rows(getattr(jobs, name)(spark, broken))
    want = sql_rows(duckdb_over(broken), STATEMENTS[name])
    assert Counter(got) == Counter(want), diff(got, want)
    assert got


def test_audit_donor_kinds(spark, broken):
    rows = {(r.donor_id, r.column_name, r.violation) for r in jobs.audit_donors(spark, broken).collect()}
    assert (2, "name", "not_null") in rows
    assert (3, "age", "range") in rows
    assert {(4, "name", "length"), (4, "contact", "length"), (4, "city", "foreign_key")} <= rows
    assert (4, "donor_id", "duplicate_key") in rows
    assert not any(r[0] in (1,) for r in rows)
    assert (2, "city", "foreign_key") not in rows


def test_audit_lookups_kinds(spark, broken):
    rows = {(r.table_name, r.value, r.violation) for r in jobs.audit_lookups(spark, broken).collect()}
    assert ("cities", "Sélvane", "duplicate_key") in rows and ("cities", "SELVANE", "duplicate_key") in rows
    assert ("blood_compatibility", "O->O-", "duplicate_key") in rows
    assert ("blood_compatibility", "Q+", "foreign_key") in rows
    assert ("blood_compatibility", None, "not_null") in rows


# Statements over the intake tables, which this registry does not have.
NEEDS_INTAKE = {
    "late_intake_rows",
    "intake_field_profile",
    "seed_database_run",
    "register_donors",
    "register_recipients",
    "register_donors_form_profile",
    "register_recipients_form_profile",
    "donor_registration_rejects",
    "recipient_registration_rejects",
    "registration_rejection_summary",
}


@pytest.mark.parametrize("name", sorted(set(STATEMENTS) - NEEDS_INTAKE))
def test_jobs_on_broken_registry(spark, broken, name):
    got = spark_rows(getattr(jobs, name)(spark, broken))
    want = sql_rows(duckdb_over(broken), STATEMENTS[name])
    assert Counter(got) == Counter(want), diff(got, want)
