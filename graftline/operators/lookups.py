"""Lookup resolution: map dirty registry keys to the lookups' canonical spelling.

Registries store blood group, organ and city as typed, so ``varnholt``,
``VARNHOLT`` and ``Varnholt`` all name one city. Every key gets a *fold key*
(stripped, lower-cased, accents removed) and is joined to the broadcast lookup
on it. Joins between registries then use the fold keys, which are plain
strings: they hash, broadcast and push down like any other column, which a
collated comparison does not.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from graftline.functions.text import fold_key, strip_ws
from graftline.operators.joins import MAX_LOOKUP_ROWS
from graftline.sources.tables import load_table

# The lookup each key column resolves against.
LOOKUP_OF = {"blood": ("blood_groups", "blood_group"), "organ": ("organ_types", "organ"), "city": ("cities", "city")}


@dataclass
class Lookups:
    blood_groups: DataFrame
    organ_types: DataFrame
    cities: DataFrame
    compatibility: DataFrame
    _measured: dict = field(default_factory=dict, repr=False)

    @classmethod
    def load(cls, spark: SparkSession, root: str) -> "Lookups":
        return cls(
            load_table(spark, root, "blood_groups"),
            load_table(spark, root, "organ_types"),
            load_table(spark, root, "cities"),
            load_table(spark, root, "blood_compatibility"),
        )

    def table(self, kind: str) -> DataFrame:
        name = LOOKUP_OF[kind][0]
        return {"blood_groups": self.blood_groups, "organ_types": self.organ_types, "cities": self.cities}[name]

    def _measure(self) -> None:
        """Count all four lookups in one job; each must be within ``MAX_LOOKUP_ROWS`` to be broadcast."""
        if "small" in self._measured:
            return
        tagged = [
            df.select(F.lit(i).alias("t")) for i, df in enumerate(
                (self.blood_groups, self.organ_types, self.cities, self.compatibility)
            )
        ]
        union = tagged[0]
        for t in tagged[1:]:
            union = union.unionByName(t)
        counts = {r.t: r.n for r in union.groupBy("t").agg(F.count(F.lit(1)).alias("n")).collect()}
        self._measured["small"] = all(counts.get(i, 0) <= MAX_LOOKUP_ROWS for i in range(4))

    def _maybe_broadcast(self, df: DataFrame) -> DataFrame:
        self._measure()
        return F.broadcast(df) if self._measured["small"] else df

    def key_map(self, kind: str) -> DataFrame:
        """(k, v): fold key to canonical spelling; the smallest spelling wins if two fold alike."""
        col = LOOKUP_OF[kind][1]
        # A lookup is a handful of rows: aggregate it in one partition, with no shuffle.
        m = (
            self.table(kind)
            .coalesce(1)
            .where(F.col(col).isNotNull())
            .select(fold_key(col).alias("k"), F.col(col).alias("v"))
            .groupBy("k")
            .agg(F.min("v").alias("v"))
        )
        return self._maybe_broadcast(m)

    def bridge(self) -> DataFrame:
        """Distinct (donor group key, recipient group key) pairs; a repeated pair counts once."""
        b = (
            self.compatibility.coalesce(1)
            .where(
                F.col("donor_blood_group").isNotNull() & F.col("recipient_blood_group").isNotNull()
            )
            .select(
                fold_key("donor_blood_group").alias("give_k"),
                fold_key("recipient_blood_group").alias("take_k"),
            )
            .distinct()
        )
        return self._maybe_broadcast(b)


def resolve(df: DataFrame, columns: dict[str, str], lookups: Lookups, key_names: dict[str, str] | None = None) -> DataFrame:
    """Replace each column by the lookup's spelling and add its fold key.

    ``columns`` maps a column to its lookup kind (``blood``, ``organ`` or ``city``).
    A value equal to no lookup value keeps its stored text. ``key_names`` names the
    added fold-key columns (default ``<column>_k``).
    """
    key_names = key_names or {}
    for col, kind in columns.items():
        key = key_names.get(col, f"{col}_k")
        m = lookups.key_map(kind).withColumnRenamed("k", key).withColumnRenamed("v", "__canonical")
        df = (
            df.withColumn(key, fold_key(col))
            .join(m, key, "left")
            .withColumn(col, F.coalesce(F.col("__canonical"), F.col(col)))
            .drop("__canonical")
        )
    return df


def known(df: DataFrame, column: str, kind: str, lookups: Lookups, flag: str) -> DataFrame:
    """Add a boolean ``flag``: does ``column`` equal a lookup value ignoring case and accents?

    White space counts here, unlike in ``resolve``.
    """
    m = lookups.key_map(kind).select(F.col("k").alias("__k"), F.lit(True).alias(flag))
    return (
        df.withColumn("__k", F.when(F.col(column) == strip_ws(F.col(column)), fold_key(column)))
        .join(m, "__k", "left")
        .withColumn(flag, F.coalesce(F.col(flag), F.lit(False)))
        .drop("__k")
    )


def keyed_donors(donors: DataFrame, lookups: Lookups) -> DataFrame:
    """Donors with canonical keys and fold keys ``bg_k``, ``organ_k``, ``city_k``."""
    return resolve(
        donors,
        {"blood_group": "blood", "organ": "organ", "city": "city"},
        lookups,
        {"blood_group": "bg_k", "organ": "organ_k", "city": "city_k"},
    )


def keyed_recipients(recipients: DataFrame, lookups: Lookups) -> DataFrame:
    """Recipients with canonical keys and fold keys ``bg_k``, ``organ_k``, ``city_k``."""
    return resolve(
        recipients,
        {"blood_group": "blood", "organ_needed": "organ", "city": "city"},
        lookups,
        {"blood_group": "bg_k", "organ_needed": "organ_k", "city": "city_k"},
    )
