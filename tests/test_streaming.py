"""Streaming intake equals the batch jobs, across micro-batches, restarts and redelivered copies."""

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from graftline import jobs
from graftline.functions.timeutil import utc_hour
from graftline.plans.sql_equivalents import STATEMENTS_OF_STREAMS
from graftline.streaming.intake import best_donors_stream, current_best_donors, hourly_intake_counts, latest_batch, registration_stream, save_best_matches_stream
from graftline.sources.tables import appended_rows, load_table
from tests.compare import diff, duckdb_over, spark_rows, sql_rows
from tests.registry import copy_tables


def _split_intake(spark, root, kind, folder, first_files):
    """Write the intake as 4 files by arrival range, plus a file of redelivered copies; return the file list."""
    raw = spark.read.parquet(f"{root}/{kind}_intake.parquet")
    hi = raw.agg(F.max("arrival_seq")).first()[0]
    bounds = [0, hi // 4, hi // 2, 3 * hi // 4, hi]
    files = []
    for i in range(4):
        part = raw.where((F.col("arrival_seq") > bounds[i]) & (F.col("arrival_seq") <= bounds[i + 1]))
        files.append((f"part{i}", part))
    files.append(("copies", raw.where(F.col("arrival_seq") <= bounds[1]).limit(25)))
    os.makedirs(folder, exist_ok=True)

    def land(selected):
        for name, df in selected:
            df.coalesce(1).write.parquet(f"{folder}/staging_{name}")
            src = [f for f in os.listdir(f"{folder}/staging_{name}") if f.endswith(".parquet")][0]
            os.rename(f"{folder}/staging_{name}/{src}", f"{folder}/intake/{name}.parquet")

    os.makedirs(f"{folder}/intake", exist_ok=True)
    land(files[:first_files])
    return lambda: land(files[first_files:])


@pytest.mark.parametrize("kind", ["donor", "recipient"])
def test_stream_registration_survives_restart(spark, data_dir, tmp_path, kind):
    root = f"{data_dir}/sf0.001"
    land_rest = _split_intake(spark, root, kind, str(tmp_path), first_files=2)
    dest = str(tmp_path / "out")

    def run():
        q = registration_stream(spark, str(tmp_path / "intake"), root, dest, kind, max_files_per_trigger=1)
        q.awaitTermination()
        assert q.exception() is None

    run()
    land_rest()  # more forms and redelivered copies arrive while the job is stopped
    run()
    id_col = f"{kind}_id"
    streamed = appended_rows(spark, dest, f"{kind}s")
    batch = jobs._register(spark, root, kind, write=False)[0]
    fields = [c for c in batch.columns if c != id_col]
    assert sorted(map(tuple, streamed.select(*fields).collect())) == sorted(map(tuple, batch.select(*fields).collect()))
    ids = streamed.select(id_col).collect()
    assert len({r[0] for r in ids}) == len(ids)
    base = jobs.Registry(spark, root).table(f"{kind}s").agg(F.max(id_col)).first()[0]
    assert min(r[0] for r in ids) > base
    rejected = appended_rows(spark, dest, f"{kind}_quarantine")
    want = getattr(jobs, f"{kind}_registration_rejects")(spark, root)
    as_rows = lambda df: sorted((r.arrival_seq, tuple(r.reasons)) for r in df.collect())
    assert as_rows(rejected) == as_rows(want)


def test_stream_hourly_counts_count_late_rows(spark, data_dir, tmp_path):
    root = f"{data_dir}/sf0.001"
    d_rest = _split_intake(spark, root, "donor", str(tmp_path / "d"), first_files=1)
    r_rest = _split_intake(spark, root, "recipient", str(tmp_path / "r"), first_files=3)
    dest = str(tmp_path / "out")

    def run():
        q = hourly_intake_counts(
            spark, str(tmp_path / "d" / "intake"), str(tmp_path / "r" / "intake"), root, dest, max_files_per_trigger=1
        )
        q.awaitTermination()
        assert q.exception() is None

    run()
    d_rest()
    r_rest()
    run()
    got = sorted(map(tuple, latest_batch(spark, f"{dest}/hourly_intake_counts").select(
        "kind", "window_start", "submissions", "accepted").collect()))
    parts = []
    for kind in ("donor", "recipient"):
        v = jobs._validated(spark, root, kind)
        parts.append(v.select(F.lit(kind).alias("kind"), utc_hour(F.col("submitted_at")).alias("w"),
                              (F.size("reasons") == 0).cast("int").alias("a")))
    want = parts[0].unionByName(parts[1]).groupBy("kind", "w").agg(F.count(F.lit(1)), F.sum("a").cast("bigint"))
    assert got == sorted(map(tuple, want.collect()))


@pytest.mark.parametrize("name", sorted(STATEMENTS_OF_STREAMS))
def test_stream_job_equals_statement(spark, data_dir, name):
    root = f"{data_dir}/sf0.001"
    got = spark_rows(getattr(jobs, name)(spark, root))
    want = sql_rows(duckdb_over(root), STATEMENTS_OF_STREAMS[name])
    assert Counter(got) == Counter(want), diff(got, want)


def test_stream_saves_matches_into_the_registry(spark, data_dir, tmp_path):
    """New people and matches join the registry's own tables once, restarts included."""
    root = copy_tables(f"{data_dir}/sf0.001", tmp_path / "registry")
    land_rest = _split_intake(spark, root, "recipient", str(tmp_path), first_files=2)
    before = {name: load_table(spark, root, name).count() for name in ("recipients", "saved_matches")}

    def run():
        q = save_best_matches_stream(spark, str(tmp_path / "intake"), root, root, max_files_per_trigger=2)
        q.awaitTermination()
        assert q.exception() is None

    run()
    land_rest()
    run()
    run()
    accepted = jobs._register(spark, f"{data_dir}/sf0.001", "recipient", write=False)[0].count()
    recipients, saved = (load_table(spark, root, name) for name in before)
    assert recipients.count() == before["recipients"] + accepted == recipients.select("recipient_id").distinct().count()
    assert saved.count() > before["saved_matches"]
    assert saved.count() == saved.select("match_id").distinct().count() == saved.select("donor_id", "recipient_id").distinct().count()
    again = jobs.register_recipients(spark, root, dest=root)
    assert again.join(recipients, "recipient_id").count() == 0


def test_best_donors_stay_current_while_both_sides_stream(spark, data_dir, tmp_path):
    """Whatever the batches, late donors reach earlier recipients, and a plain pass gives the same."""
    root = f"{data_dir}/sf0.001"
    rest = [_split_intake(spark, root, kind, str(tmp_path / kind), first_files=n) for kind, n in (("recipient", 3), ("donor", 1))]
    dest = str(tmp_path / "out")

    def run():
        intakes = [str(tmp_path / kind / "intake") for kind in ("recipient", "donor")]
        query = best_donors_stream(spark, *intakes, root, dest, max_files_per_trigger=1)
        query.awaitTermination()
        assert query.exception() is None

    run()
    for land in rest:
        land()
    run()
    found = current_best_donors(spark, root, dest).collect()
    whole = jobs.stream_best_donors_both_sides(spark, root, dest=str(tmp_path / "whole")).collect()
    assert sorted(found, key=str) == sorted(whole, key=str)
    reg = jobs.Registry(spark, root)
    fold = lambda organ, city, blood: (organ.lower(), city, blood.upper())
    donors = [((0, r.donor_id), fold(r.organ, r.city, r.blood_group)) for r in reg.donors_k().collect()]
    donors += [((1, r.arrival_seq), fold(r.organ, r.city, r.blood_group)) for r in jobs._register(spark, root, "donor", write=False)[0].collect()]
    gives = {(r.donor_blood_group, r.recipient_blood_group) for r in reg.table("blood_compatibility").collect()}
    want = []
    for r in jobs._register(spark, root, "recipient", write=False)[0].collect():
        *place, blood = fold(r.organ_needed, r.city, r.blood_group)
        able = sorted((-(g == blood), key) for key, (*at, g) in donors if at == place and (g, blood) in gives)[:3]
        for i, (exact, (new, key)) in enumerate(able, 1):
            want.append((r.arrival_seq, i, None if new else key, key if new else None, 100 + 10 * r.urgency_level - 10 * exact))
    assert sorted(map(tuple, found), key=str) == sorted(want, key=str)
