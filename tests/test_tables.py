"""Tables keep every row: appended to files, folders and versions, and visible to the next job."""

import datetime as dt
import shutil
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import functions as F

from graftline import jobs
from graftline.plans import audit
from graftline.schemas import SCHEMAS
from graftline.sources.ids import record_largest_id, reserve_ids
from graftline.sources.tables import append_rows, load_table, rewrite_table
from tests.registry import copy_tables, write_registry

DONOR = (5, "Asha", 40, "A+", "Kidney", "Pune", "")
RECIPIENT = (1, "Ravi", 50, "A+", "Kidney", "Pune", 3)


@pytest.mark.parametrize("start", ["file", "folder", "version"])
def test_registration_grows_the_registry(spark, data_dir, tmp_path, start):
    root = copy_tables(f"{data_dir}/sf0.001", tmp_path / "registry")
    if start == "folder":
        donors = spark.read.parquet(f"{root}/donors.parquet")
        donors.write.parquet(f"{root}/folder")
        shutil.move(f"{root}/donors.parquet", f"{root}/old.parquet")
        shutil.move(f"{root}/folder", f"{root}/donors.parquet")
    if start == "version":
        jobs.canonicalize_donors(spark, root, dest=root)
    before = load_table(spark, root, "donors").count()
    first = jobs.register_donors(spark, root, dest=root)
    second = jobs.register_donors(spark, root, dest=root)
    assert jobs.registry_counts(spark, root).first().donor_count == before + first.count() + second.count()
    assert first.join(second, "donor_id").count() == 0 < first.count()


def _donors(spark, *ids):
    return spark.createDataFrame([(i, *DONOR[1:]) for i in ids], SCHEMAS["donors"])


def test_rows_appended_during_a_rewrite_stay(spark, tmp_path):
    root = write_registry(spark, str(tmp_path / "r"), donors=[DONOR])
    append_rows(_donors(spark, 6), root, "donors")
    for later in (7, 8):

        def change(donors):
            append_rows(_donors(spark, later), root, "donors")
            return donors.withColumn("city", F.lit("PUNE"))

        rewrite_table(spark, root, root, "donors", change)
    append_rows(_donors(spark, 9), root, "donors")
    found = {r.donor_id: r.city for r in load_table(spark, root, "donors").collect()}
    assert found == {5: "PUNE", 6: "PUNE", 7: "PUNE", 8: "Pune", 9: "Pune"}


def test_jobs_at_the_same_time_take_different_ids(spark, tmp_path):
    table = _donors(spark, 5, 17)
    with ThreadPoolExecutor(8) as pool:
        taken = list(pool.map(lambda n: (reserve_ids(table, str(tmp_path), "donors", "donor_id", n), n), [3, 1, 0, 7, 2, 5, 4, 1] * 5))
    ids = sorted(i for last, n in taken for i in range(last + 1, last + n + 1))
    assert ids == list(range(18, 18 + sum(n for _, n in taken)))


def test_a_label_is_appended_once(spark, tmp_path):
    rows = spark.createDataFrame([DONOR], load_table(spark, str(tmp_path), "donors").schema)
    for _ in range(2):
        append_rows(rows, str(tmp_path), "donors", "batch-1")
    assert load_table(spark, str(tmp_path), "donors").count() == 1


def test_jobs_see_rows_that_came_since_the_last_call(spark, tmp_path):
    """Rows arrive as new files, written by someone else, between two calls in one session."""
    root = write_registry(spark, str(tmp_path / "r"), donors=[DONOR], recipients=[RECIPIENT])
    later = write_registry(spark, str(tmp_path / "later"), donors=[(2, *DONOR[1:])], recipients=[(9, "Mina", 30, "A+", "Kidney", "Pune", 5)])
    best = lambda: {(r.recipient_id, r.donor_id) for r in jobs.save_best_matches(spark, root, dt.datetime(2027, 1, 1)).collect()}
    assert [r.recipient_id for r in jobs.live_matches(spark, root).collect()] == [1]
    assert best() == {(1, 5)}
    for name in ("donors", "recipients"):
        for i, file in enumerate((tmp_path / "later" / f"{name}.parquet").glob("part-*.parquet")):
            shutil.copyfile(file, f"{root}/{name}.parquet/part-later-{i}.parquet")
    assert {r.recipient_id for r in jobs.live_matches(spark, root).collect()} == {1, 9}
    assert best() == {(1, 2), (9, 2)}
    assert later


def test_live_view_arguments(spark, tmp_path):
    root = write_registry(spark, str(tmp_path / "r"), donors=[DONOR], recipients=[RECIPIENT])
    document = jobs.live_matches_json(spark, root, city="  PUNE ", sort_by="Score").first()[0]
    assert '"PUNE"' in document and '"Score"' in document and '"count":1' in document.replace(" ", "")
    assert jobs.live_matches(spark, root, organ="liver").count() == 0


def test_audits_report_padded_values(spark, tmp_path):
    root = write_registry(spark, str(tmp_path / "r"), donors=[(1, "Asha", 40, "a+", " Kidney ", "selvane", "")])
    found = {(r.column_name, r.violation) for r in jobs.audit_donors(spark, root).collect()}
    assert found == {("organ", "foreign_key")}
    reg = jobs.Registry(spark, root)
    spelled = audit.non_canonical_spellings(reg.table("donors"), reg.table("recipients"), reg.lookups)
    assert {r.stored_value: r.canonical_value for r in spelled.collect()} == {"a+": "A+", " Kidney ": None, "selvane": "Sélvane"}


def test_lookup_audit_tells_padded_values_apart(spark, tmp_path):
    root = write_registry(spark, str(tmp_path / "r"), cities=["Pune", " Pune", "PÚNE", "Delhi"])
    found = {(r.value, r.violation) for r in jobs.audit_lookups(spark, root).collect()}
    assert found == {("Pune", "duplicate_key"), ("PÚNE", "duplicate_key")}


def test_the_largest_id_is_looked_for_once(spark, tmp_path):
    table = lambda *ids: spark.createDataFrame([(i,) for i in ids], "donor_id long")
    take = lambda name, count: reserve_ids(table(), str(tmp_path), name, "donor_id", count)
    for name, ids, largest in (("donors", [3, None, 9, 9], 9), ("none", [], 0), ("negative", [-7], -7)):
        record_largest_id(table(*ids), str(tmp_path), name, "donor_id")
        record_largest_id(table(100), str(tmp_path), name, "donor_id")
        assert [take(name, 0), take(name, 10), take(name, 1)] == [largest, largest, largest + 10]
