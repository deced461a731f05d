"""Registration: one case per rule, laws of the split, and ids."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from graftline import jobs
from graftline.operators.lookups import Lookups
from graftline.plans.registration import DONOR, RECIPIENT, register, validate_forms
from graftline.schemas import DONOR_INTAKE, RECIPIENT_INTAKE
from tests.registry import write_registry

WHEN = dt.datetime(2026, 3, 1)
# A valid form; each case below changes one field. Names and contacts are made up for the test.
BASE = {"name": "Ana Lo", "age": "40", "blood": "A+", "organ": "Kidney", "city": "Delhi", "contact": "+99 700"}

DONOR_CASES = [
    ({"name": "\t  Ana Lo \t"}, [], {"name": "Ana Lo"}),
    ({"name": None}, ["required"], None),
    ({"blood": "  "}, ["required"], None),
    ({"organ": ""}, ["required"], None),
    ({"city": None}, ["required"], None),
    ({"age": None}, [], {"age": 0}),
    ({"age": ""}, [], {"age": 0}),
    ({"age": "abc"}, [], {"age": 0}),
    ({"age": "3.5"}, [], {"age": 0}),
    ({"age": "+7"}, [], {"age": 7}),
    ({"age": "007"}, [], {"age": 7}),
    ({"age": "1_0"}, [], {"age": 10}),
    ({"age": "120"}, [], {"age": 120}),
    ({"age": "４５"}, [], {"age": 45}),
    ({"age": "-1"}, ["range"], None),
    ({"age": "121"}, ["range"], None),
    ({"age": "99999999999"}, ["range"], None),
    ({"blood": "C+"}, ["foreign_key"], None),
    ({"organ": "Cornea"}, ["foreign_key"], None),
    ({"city": "Goa"}, ["foreign_key"], None),
    ({"city": "delhi"}, [], {"city": "Delhi"}),
    ({"city": "Délhi"}, [], {"city": "Delhi"}),
    ({"name": "x" * 81}, ["length"], None),
    ({"contact": "1" * 21}, ["length"], None),
    ({"contact": None}, [], {"contact": ""}),
    ({"name": "", "age": "121", "city": "Goa"}, ["foreign_key", "range", "required"], None),
    ({"name": "", "city": ""}, ["required"], None),
]


def _intake(spark, rows, schema):
    return spark.createDataFrame(rows, schema)


@pytest.fixture(scope="module")
def registry(spark, tmp_path_factory):
    donors = [(5, "Old", 30, "O+", "Kidney", "Delhi", "")]
    return write_registry(spark, str(tmp_path_factory.mktemp("reg")), donors, [])


def test_each_donor_case(spark, registry):
    rows = []
    for seq, (change, _, _) in enumerate(DONOR_CASES, start=1):
        form = {**BASE, **change}
        rows.append((seq, WHEN, form["name"], form["age"], form["blood"], form["organ"], form["city"], form["contact"]))
    rows.append(rows[0])  # a redelivered copy of the first form
    lookups = Lookups.load(spark, registry)
    accepted, rejected = register(_intake(spark, rows, DONOR_INTAKE), jobs.Registry(spark, registry).table("donors"), DONOR, lookups)
    acc = {r.arrival_seq: r for r in accepted.collect()}
    rej = {r.arrival_seq: list(r.reasons) for r in rejected.collect()}
    assert len(acc) + len(rej) == len(DONOR_CASES)
    for seq, (change, reasons, expected) in enumerate(DONOR_CASES, start=1):
        if reasons:
            assert rej.get(seq) == reasons, (change, rej.get(seq))
        else:
            assert seq in acc, change
            for k, v in expected.items():
                assert getattr(acc[seq], k) == v, (change, k)
    # New ids follow the registry's maximum, in arrival order, without gaps.
    ids = [acc[s].donor_id for s in sorted(acc)]
    assert ids == list(range(6, 6 + len(ids)))


def test_recipient_urgency(spark, registry):
    cases = [("3", 3, None), (None, 1, None), ("high", 1, None), ("0", None, ["range"]), ("6", None, ["range"]), ("٥", 5, None)]
    rows = [(i, WHEN, "Ana", "40", "O-", "Liver", "Pune", u) for i, (u, _, _) in enumerate(cases, start=1)]
    lookups = Lookups.load(spark, registry)
    v = {r.arrival_seq: r for r in validate_forms(_intake(spark, rows, RECIPIENT_INTAKE), RECIPIENT, lookups).collect()}
    for i, (_, urgency, reasons) in enumerate(cases, start=1):
        if reasons:
            assert list(v[i].reasons) == reasons
        else:
            assert list(v[i].reasons) == [] and v[i].urgency_value == urgency


def test_forms_without_copies_are_validated_without_a_shuffle(spark, registry):
    rows = [(i, WHEN, name, "40", "O-", "Liver", "Pune", "3") for i, name in [(1, "Ana"), (2, None), (None, "Bo")]]
    forms, lookups = _intake(spark, rows, RECIPIENT_INTAKE), Lookups.load(spark, registry)
    plain, once = (validate_forms(forms, RECIPIENT, lookups, distinct=distinct) for distinct in (False, True))
    assert sorted(map(str, plain.collect())) == sorted(map(str, once.collect()))
    shuffles = lambda df: df._jdf.queryExecution().executedPlan().toString().count("hashpartitioning(arrival_seq")
    assert shuffles(plain) > shuffles(once) == 0


def test_form_profile_is_stricter(spark, registry):
    rows = [(i, WHEN, "Ana", age, "O-", "Liver", "Pune", "") for i, age in enumerate(["17", "18", "100", "101", "abc"], start=1)]
    lookups = Lookups.load(spark, registry)
    donors = jobs.Registry(spark, registry).table("donors")
    acc, _ = register(_intake(spark, rows, DONOR_INTAKE), donors, DONOR, lookups, profile="form")
    assert sorted(r.arrival_seq for r in acc.collect()) == [2, 3]


def test_split_laws_on_odd_intake(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    accepted, rejected = jobs._register(spark, root, "donor", write=False)
    raw = jobs.Registry(spark, root).table("donor_intake")
    a = {r.arrival_seq for r in accepted.select("arrival_seq").collect()}
    b = {r.arrival_seq for r in rejected.select("arrival_seq").collect()}
    assert not (a & b)
    assert a | b == {r.arrival_seq for r in raw.select("arrival_seq").distinct().collect()}
    assert rejected.where(F.size("reasons") == 0).count() == 0
    ids = [r.donor_id for r in accepted.orderBy("arrival_seq").collect()]
    assert ids == sorted(ids) and len(set(ids)) == len(ids)


def test_misspelt_organs_and_cities_are_recovered(spark, tmp_path):
    """Made-up forms; the cities are Delhi, Mumbai, Pune and Rune."""
    cases = [
        ({"organ": "Kidneys"}, ("Kidney", "Delhi")),
        ({"organ": " kídny ", "city": "DELLHI"}, ("Kidney", "Delhi")),
        ({"organ": "Cornea"}, None),
        ({"city": "Mumbaixyz"}, None),
        ({"city": "June"}, None),  # Pune and Rune are as near
        ({"city": "Punee"}, ("Kidney", "Pune")),
        ({"organ": "Kidneys", "blood": "C+"}, None),
        ({"organ": "Kidneys", "age": "121"}, None),
        ({"organ": "Livr", "city": "Nowhere"}, None),
        ({}, None),
    ]
    forms = [(i, WHEN, *[{**BASE, **change}[c] for c in BASE]) for i, (change, _) in enumerate(cases)]
    root = write_registry(spark, str(tmp_path / "r"), cities=["Delhi", "Mumbai", "Pune", "Rune"], donor_intake=forms + forms[:2])
    found = jobs.recover_rejected_registrations(spark, root).collect()
    assert sorted((r.arrival_seq, (r.organ, r.city)) for r in found) == [(i, want) for i, (_, want) in enumerate(cases) if want]
    assert {r.kind for r in found} == {"donor"}
