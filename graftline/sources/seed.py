"""Deterministic synthetic registries, every column a function of the row number.

Rows come from ``spark.range``, so generation is spread over all executors and
any ``n`` works. The city of row ``k`` is the ``(k mod m)``-th city of the city
lookup sorted by code point; the small indexed lookup is broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from graftline.operators.joins import broadcast_if_small
from graftline.schemas import DEFAULT_BLOOD_GROUPS, DEFAULT_ORGANS


def pick(values: list[str], index: Column) -> Column:
    """``values[index]`` for a 0-based index column."""
    return F.element_at(F.array(*[F.lit(v) for v in values]), (index + 1).cast("int"))


def indexed_cities(cities: DataFrame) -> DataFrame:
    """(city_index, city, city_count): the lookup sorted by code point and numbered from 0."""
    distinct = cities.where(F.col("city").isNotNull()).select("city").distinct()
    w = Window.orderBy("city")
    numbered = distinct.select(
        (F.row_number().over(w) - 1).cast("bigint").alias("city_index"),
        "city",
        F.count(F.lit(1)).over(Window.partitionBy()).cast("bigint").alias("city_count"),
    )
    return broadcast_if_small(numbered)


def _with_city(spark: SparkSession, n: int, cities: DataFrame) -> DataFrame:
    c = indexed_cities(cities)
    counts = c.select("city_count").distinct()
    k = spark.range(1, n + 1).withColumnRenamed("id", "k").crossJoin(F.broadcast(counts))
    return k.join(c.drop("city_count"), F.pmod(F.col("k"), F.col("city_count")) == F.col("city_index")).drop(
        "city_index", "city_count"
    )


def seed_contact(k: Column) -> Column:
    """A repeatable 13-character phone-like contact derived from the row number."""
    digits = F.pmod(k * F.lit(2654435761), F.lit(10**9)).cast("string")
    return F.concat(F.lit("+91"), F.lpad(digits, 10, "0"))


def generate_donors(spark: SparkSession, n: int, cities: DataFrame) -> DataFrame:
    k = F.col("k")
    return _with_city(spark, n, cities).select(
        k.cast("bigint").alias("donor_id"),
        F.concat(F.lit("Donor_"), k.cast("string")).alias("name"),
        (F.lit(18) + F.pmod(k, F.lit(43))).cast("int").alias("age"),
        pick(DEFAULT_BLOOD_GROUPS, F.pmod(k, F.lit(8))).alias("blood_group"),
        pick(DEFAULT_ORGANS, F.pmod(k, F.lit(5))).alias("organ"),
        "city",
        seed_contact(k).alias("contact"),
    )


def generate_recipients(spark: SparkSession, n: int, cities: DataFrame) -> DataFrame:
    k = F.col("k")
    return _with_city(spark, n, cities).select(
        k.cast("bigint").alias("recipient_id"),
        F.concat(F.lit("Recipient_"), k.cast("string")).alias("name"),
        (F.lit(1) + F.pmod(k, F.lit(80))).cast("int").alias("age"),
        pick(DEFAULT_BLOOD_GROUPS, F.pmod(k, F.lit(8))).alias("blood_group"),
        pick(DEFAULT_ORGANS, F.pmod(k, F.lit(5))).alias("organ_needed"),
        "city",
        (F.lit(1) + F.pmod(k, F.lit(5))).cast("int").alias("urgency_level"),
    )
