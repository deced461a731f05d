"""Form cleaning and parsing against Python's own str.strip and int."""

import unicodedata

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from graftline.functions.text import clean_text, fold_key, parse_form_int

PIECES = st.sampled_from(
    ["", " ", "\t", "\n", " ", "　", "+", "-", "_", "0", "7", "12", "٣", "４", "५", "1e2", "3.5", "abc", "99999999999999999999"]
)


def python_int(text, default):
    try:
        return int(text)
    except (TypeError, ValueError):
        return default


@settings(max_examples=60, deadline=None)
@given(st.lists(st.lists(PIECES, max_size=5).map("".join), min_size=1, max_size=40))
def test_parse_form_int_matches_python(spark, texts):
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(
        "t", parse_form_int("t", 0).alias("v")
    ).collect()
    for r in rows:
        expected = python_int(r.t, 0)
        if expected > (1 << 63) - 1 or expected < -(1 << 63):
            assert abs(r.v) >= (1 << 62)
        else:
            assert r.v == expected, r.t


def test_parse_defaults_and_nulls(spark):
    rows = spark.createDataFrame([(None,), ("high",), ("  ",), ("0",)], "t string").select(
        parse_form_int("t", 1).alias("v")
    ).collect()
    assert [r.v for r in rows] == [1, 1, 1, 0]


def test_clean_text_strips_unicode_space(spark):
    samples = ["\t  Ana Lo 　", None, " x ", "in side", "\x1cA\x1f"]
    rows = spark.createDataFrame([(s,) for s in samples], "t string").select(clean_text("t").alias("c")).collect()
    assert [r.c for r in rows] == [("" if s is None else s.strip()) for s in samples]


def test_fold_key_ignores_case_accents_and_padding(spark):
    decomposed = unicodedata.normalize("NFD", "Sélvane")
    samples = ["Sélvane", "SELVANE", decomposed, " sélvane\t", "MÖRNSTAD", "Açaluna", "AB+", "ab-"]
    rows = spark.createDataFrame([(s,) for s in samples], "t string").select(fold_key("t").alias("k")).collect()
    assert [r.k for r in rows] == ["selvane", "selvane", "selvane", "selvane", "mornstad", "acaluna", "ab+", "ab-"]


def test_fold_key_agrees_with_accent_insensitive_collation(spark, data_dir):
    values = spark.read.parquet(f"{data_dir}/sf0.01/donors.parquet").select(F.col("city").alias("v")).union(
        spark.read.parquet(f"{data_dir}/sf0.01/cities.parquet").select("city")
    ).distinct()
    keyed = values.select("v", fold_key("v").alias("k"), F.collate("v", "UNICODE_CI_AI").alias("c"))
    pairs = keyed.alias("a").join(keyed.alias("b"), F.col("a.k") == F.col("b.k"))
    assert pairs.where(F.col("a.c") != F.col("b.c")).count() == 0
    same_collation = keyed.alias("a").join(keyed.alias("b"), F.col("a.c") == F.col("b.c"))
    assert same_collation.where(F.col("a.k") != F.col("b.k")).count() == 0


def test_utc_truncation_ignores_session_zone(spark):
    import datetime as dt

    from graftline.functions.timeutil import utc_date, utc_hour

    instant = dt.datetime(2026, 1, 31, 23, 30, tzinfo=dt.timezone.utc)
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
        df = spark.createDataFrame([(instant,)], "t timestamp")
        row = df.select(utc_date(F.col("t")).alias("d"), F.unix_seconds(utc_hour(F.col("t"))).alias("h")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert row.d == dt.date(2026, 1, 31)
    assert row.h == int(dt.datetime(2026, 1, 31, 23, tzinfo=dt.timezone.utc).timestamp())
