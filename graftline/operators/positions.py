"""Gap-free ordered positions without a single-partition window.

``row_number() over (order by ...)`` with no partition sends the whole table
through one task, and ``partition by`` a crowded key does the same for that key.
``ordered_positions`` instead range-partitions on the full sort key (so a hot
group spreads over many tasks), tags each row with its partition and its place
in it, writes that once to the shared work folder so the tagging is fixed, and
adds per-partition offsets computed from a small table of counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from graftline.operators.joins import broadcast_if_small
from graftline.session import materialize


def ordered_positions(
    df: DataFrame,
    order: list[Column],
    group: list[str] | tuple[str, ...] = (),
    name: str = "position",
) -> DataFrame:
    """Add ``name``: the 1-based row number in ``order`` within each ``group`` (or overall).

    ``order`` must be a total order within a group, such as one ending in a
    unique id, for positions to be deterministic.
    """
    group = list(group)
    tagged = (
        df.orderBy(*[F.col(g).asc() for g in group], *order)
        .withColumn("__part", F.spark_partition_id())
        .withColumn("__seq", F.monotonically_increasing_id())
    )
    tagged = materialize(tagged)
    runs = tagged.groupBy("__part", *group).agg(
        F.count(F.lit(1)).alias("__n"), F.min("__seq").alias("__first")
    )
    before = Window.partitionBy(*group).orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.withColumn("__offset", F.coalesce(F.sum("__n").over(before), F.lit(0))).drop("__n")
    renamed = {g: f"__g{i}" for i, g in enumerate(group)}
    runs = broadcast_if_small(
        runs.select(F.col("__part").alias("__rpart"), "__first", "__offset", *[F.col(g).alias(r) for g, r in renamed.items()]))
    cond = [F.col("__part") == F.col("__rpart")] + [F.col(g).eqNullSafe(F.col(r)) for g, r in renamed.items()]
    return (
        tagged.join(runs, cond, "inner")
        .withColumn(name, (F.col("__offset") + F.col("__seq") - F.col("__first") + 1).cast("bigint"))
        .drop("__part", "__rpart", "__seq", "__first", "__offset", *renamed.values())
    )


def run_positions(df: DataFrame, run: list[str], seq: str, name: str = "position") -> DataFrame:
    """Add ``name``: the 1-based row number over all runs, for rows that are in order already.

    ``run`` names the columns that tell runs apart and order them, such as a file's name. ``seq``
    numbers the rows of a run without gaps, from any start. Only a small table of runs is sorted.
    ``df`` is read twice, so it must hold these numbers fixed, as a written table does.
    """
    runs = df.groupBy(*[F.col(c).alias(f"__of_{c}") for c in run]).agg(F.count(F.lit(1)).alias("__n"), F.min(seq).alias("__first"))
    before = Window.orderBy(*[f"__of_{c}" for c in run]).rowsBetween(Window.unboundedPreceding, -1)
    runs = broadcast_if_small(runs.withColumn("__offset", F.coalesce(F.sum("__n").over(before), F.lit(0))).drop("__n"))
    joined = df.join(runs, [F.col(c) == F.col(f"__of_{c}") for c in run])
    position = (F.col("__offset") + F.col(seq) - F.col("__first") + 1).cast("bigint")
    return joined.select(*df.columns, position.alias(name))


# How to take a value over a block's rows, over blocks, and over both.
_OVER = {
    "max": (F.max, F.max, F.greatest),
    "min": (F.min, F.min, F.least),
    "count": (F.count, F.sum, lambda a, b: a + F.coalesce(b, F.lit(0))),
}


def running(
    df: DataFrame, order: list[Column], block: Column, values: dict[str, tuple[str, Column]], group: list[str] | tuple[str, ...] = ()
) -> DataFrame:
    """Add values over the rows strictly before each row in ``order``, within its ``group`` or overall.

    ``values`` maps a new column to ``("max", "min" or "count", column)``; nulls do not
    count. ``block`` cuts the order into ranges and never decreases along it. A window
    then runs over one block at a time, and a small table of block totals adds what came
    before, so a crowded group is spread over tasks. ``df`` is read twice.
    """
    rows = df.withColumn("__block", block)
    keys = [*group, "__block"]
    before = lambda parts, by: Window.partitionBy(*parts).orderBy(*by).rowsBetween(Window.unboundedPreceding, -1)
    totals = rows.groupBy(*keys).agg(*[_OVER[how][0](value).alias(name) for name, (how, value) in values.items()])
    earlier = before(group, ["__block"])
    totals = totals.select(
        *[F.col(k).alias(f"__of_{k}") for k in keys],
        *[_OVER[how][1](name).over(earlier).alias(f"__earlier_{name}") for name, (how, _) in values.items()],
    )
    inside = before(keys, order)
    rows = rows.withColumns({f"__inside_{name}": _OVER[how][0](value).over(inside) for name, (how, value) in values.items()})
    joined = rows.join(totals, [F.col(k).eqNullSafe(F.col(f"__of_{k}")) for k in keys], "left")
    return joined.select(
        *df.columns, *[_OVER[how][2](F.col(f"__inside_{name}"), F.col(f"__earlier_{name}")).alias(name) for name, (how, _) in values.items()]
    )
