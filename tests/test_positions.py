"""Ordered positions and running values equal their single-window definitions."""

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from graftline.operators.positions import ordered_positions, run_positions, running

ROWS = st.lists(
    st.tuples(st.sampled_from(["a", "b", "c", None]), st.integers(1, 5), st.integers(0, 10**6)),
    min_size=1,
    max_size=60,
    unique_by=lambda r: r[2],
)


@settings(max_examples=15, deadline=None)
@given(ROWS)
def test_positions_equal_row_number(spark, rows):
    df = spark.createDataFrame(rows, "g string, u int, id bigint").repartition(3)
    order = [F.col("u").desc(), F.col("id").desc()]
    got = ordered_positions(ordered_positions(df, order, name="overall"), order, group=["g"], name="local")
    w_all = Window.orderBy(*order)
    w_grp = Window.partitionBy("g").orderBy(*order)
    want = df.select(
        "id", F.row_number().over(w_all).alias("overall"), F.row_number().over(w_grp).alias("local")
    )
    assert sorted(got.select("id", "overall", "local").collect()) == sorted(want.collect())


@settings(max_examples=15, deadline=None)
@given(ROWS)
def test_running_values_equal_one_window(spark, rows):
    df = spark.createDataFrame(rows, "g string, u int, id bigint").repartition(4)
    values = {"high": ("max", F.col("u")), "low": ("min", F.struct("u", "id")), "n": ("count", F.when(F.col("u") > 2, 1))}
    for group in ([], ["g"]):
        got = running(df, [F.col("id")], F.floor(F.col("id") / 100_000), values, group)
        w = Window.partitionBy(*group).orderBy("id").rowsBetween(Window.unboundedPreceding, -1)
        want = df.select("g", "u", "id", F.max("u").over(w), F.min(F.struct("u", "id")).over(w), F.count(F.when(F.col("u") > 2, 1)).over(w))
        by_id = lambda r: r[2]
        assert sorted(map(tuple, got.collect()), key=by_id) == sorted(map(tuple, want.collect()), key=by_id)


def test_positions_over_runs_follow_their_order(spark):
    rows = [("b", 0, 10), ("b", 0, 11), ("a", 5, 70), ("a", 0, 3), ("a", 0, 4), ("a", 5, 71)]
    found = run_positions(spark.createDataFrame(rows, "file string, block int, line long"), ["file", "block"], "line").collect()
    assert {r.line: r.position for r in found} == {3: 1, 4: 2, 70: 3, 71: 4, 10: 5, 11: 6}
