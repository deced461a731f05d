"""Constraint audits and canonical spelling of stored tables.

Parquet has no NOT NULL, CHECK, UNIQUE or FOREIGN KEY enforcement, so the
registries' declared constraints are checked by these jobs, one violation per
row (id, column, kind). All checks are map-side expressions plus broadcast
lookups; uniqueness and references are aggregations and anti-joins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from graftline.functions.text import fold_key, strip_ws
from graftline.operators.joins import broadcast_if_small
from graftline.operators.lookups import Lookups, known
from graftline.schemas import MAX_CONTACT, MAX_NAME

def _explode_checks(df: DataFrame, id_col: str, checks: list[tuple[str, str, Column]]) -> DataFrame:
    """One row per (id, column, violation) whose condition holds."""
    structs = [
        F.when(cond, F.struct(F.lit(col).alias("column_name"), F.lit(kind).alias("violation")))
        for col, kind, cond in checks
    ]
    return (
        df.select(id_col, F.explode(F.array_compact(F.array(*structs))).alias("v"))
        .select(id_col, "v.column_name", "v.violation")
    )


def _duplicate_ids(df: DataFrame, id_col: str) -> DataFrame:
    return (
        df.groupBy(id_col)
        .agg(F.count(F.lit(1)).alias("__n"))
        .where((F.col("__n") > 1) & F.col(id_col).isNotNull())
        .select(id_col, F.lit(id_col).alias("column_name"), F.lit("duplicate_key").alias("violation"))
    )


def _registry_checks(df: DataFrame, lookups: Lookups, columns: dict[str, str]) -> DataFrame:
    for col, kind in columns.items():
        df = known(df, col, kind, lookups, f"__known_{col}")
    return df


def audit_donors(donors: DataFrame, lookups: Lookups) -> DataFrame:
    keys = {"blood_group": "blood", "organ": "organ", "city": "city"}
    df = _registry_checks(donors, lookups, keys)
    checks = [(c, "not_null", F.col(c).isNull()) for c in ["name", "age", "blood_group", "organ", "city"]]
    checks += [
        ("age", "range", ~F.col("age").between(0, 120)),
        ("name", "length", F.char_length("name") > MAX_NAME),
        ("contact", "length", F.char_length("contact") > MAX_CONTACT),
    ]
    checks += [(c, "foreign_key", F.col(c).isNotNull() & ~F.col(f"__known_{c}")) for c in keys]
    return _explode_checks(df, "donor_id", checks).unionByName(_duplicate_ids(donors, "donor_id")).distinct()


def audit_recipients(recipients: DataFrame, lookups: Lookups) -> DataFrame:
    keys = {"blood_group": "blood", "organ_needed": "organ", "city": "city"}
    df = _registry_checks(recipients, lookups, keys)
    checks = [(c, "not_null", F.col(c).isNull()) for c in recipients.columns]
    checks += [
        ("age", "range", ~F.col("age").between(0, 120)),
        ("urgency_level", "range", ~F.col("urgency_level").between(1, 5)),
        ("name", "length", F.char_length("name") > MAX_NAME),
    ]
    checks += [(c, "foreign_key", F.col(c).isNotNull() & ~F.col(f"__known_{c}")) for c in keys]
    return (
        _explode_checks(df, "recipient_id", checks)
        .unionByName(_duplicate_ids(recipients, "recipient_id"))
        .distinct()
    )


def audit_saved_matches(saved: DataFrame, donors: DataFrame, recipients: DataFrame) -> DataFrame:
    checks = [(c, "not_null", F.col(c).isNull()) for c in ["donor_id", "recipient_id", "score"]]
    nulls = _explode_checks(saved, "match_id", checks)
    pair = "donor_id,recipient_id"
    dup_pairs = (
        saved.where(F.col("donor_id").isNotNull() & F.col("recipient_id").isNotNull())
        .groupBy("donor_id", "recipient_id")
        .agg(F.count(F.lit(1)).alias("__n"))
        .where(F.col("__n") > 1)
        .select("donor_id", "recipient_id")
    )
    pair_rows = saved.join(dup_pairs, ["donor_id", "recipient_id"], "left_semi").select(
        "match_id", F.lit(pair).alias("column_name"), F.lit("duplicate_pair").alias("violation")
    )
    missing_donor = (
        saved.where(F.col("donor_id").isNotNull())
        .join(donors.select("donor_id"), "donor_id", "left_anti")
        .select("match_id", F.lit("donor_id").alias("column_name"), F.lit("foreign_key").alias("violation"))
    )
    missing_recipient = (
        saved.where(F.col("recipient_id").isNotNull())
        .join(recipients.select("recipient_id"), "recipient_id", "left_anti")
        .select("match_id", F.lit("recipient_id").alias("column_name"), F.lit("foreign_key").alias("violation"))
    )
    return (
        nulls.unionByName(_duplicate_ids(saved, "match_id"))
        .unionByName(pair_rows)
        .unionByName(missing_donor)
        .unionByName(missing_recipient)
        .distinct()
    )


def _padded_key(col: str) -> Column:
    """The value ignoring case and accents, but not the white space around it."""
    return fold_key(F.concat(F.lit("|"), F.col(col), F.lit("|")))


def audit_lookups(lookups: Lookups) -> DataFrame:
    """Duplicate lookup values (ignoring case and accents), unknown or null compatibility sides."""
    parts = []
    for table, col, df in (
        ("blood_groups", "blood_group", lookups.blood_groups),
        ("organ_types", "organ", lookups.organ_types),
        ("cities", "city", lookups.cities),
    ):
        keyed = df.select(F.col(col).alias("value"), _padded_key(col).alias("__k"))
        dup_keys = keyed.where(F.col("__k").isNotNull()).groupBy("__k").agg(F.count(F.lit(1)).alias("__n"))
        dups = keyed.join(dup_keys.where(F.col("__n") > 1), "__k", "left_semi").select(
            F.lit(table).alias("table_name"), "value", F.lit("duplicate_key").alias("violation")
        )
        nulls = keyed.where(F.col("value").isNull()).select(
            F.lit(table).alias("table_name"), "value", F.lit("not_null").alias("violation")
        )
        parts += [dups, nulls]

    comp = lookups.compatibility
    pair_value = F.concat(F.col("donor_blood_group"), F.lit(">"), F.col("recipient_blood_group"))
    pair_keys = comp.select(
        pair_value.alias("value"),
        _padded_key("donor_blood_group").alias("__d"),
        _padded_key("recipient_blood_group").alias("__r"),
    )
    dup_pairs = pair_keys.groupBy("__d", "__r").agg(F.count(F.lit(1)).alias("__n")).where(F.col("__n") > 1)
    parts.append(
        pair_keys.join(dup_pairs, ["__d", "__r"], "left_semi").select(
            F.lit("blood_compatibility").alias("table_name"), "value", F.lit("duplicate_key").alias("violation")
        )
    )
    groups = broadcast_if_small(
        lookups.blood_groups.select(F.lower("blood_group").alias("__k")).distinct())
    for side in ("donor_blood_group", "recipient_blood_group"):
        sides = comp.select(F.col(side).alias("value"), F.lower(side).alias("__k"))
        parts.append(
            sides.where(F.col("value").isNotNull())
            .join(groups, "__k", "left_anti")
            .select(F.lit("blood_compatibility").alias("table_name"), "value", F.lit("foreign_key").alias("violation"))
        )
        parts.append(
            sides.where(F.col("value").isNull()).select(
                F.lit("blood_compatibility").alias("table_name"), "value", F.lit("not_null").alias("violation")
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.distinct()


def non_canonical_spellings(donors: DataFrame, recipients: DataFrame, lookups: Lookups) -> DataFrame:
    """Stored key spellings that are not exactly a lookup value, with their canonical value and row count.

    Each registry is scanned once: its three key columns become (column, value)
    cells, counted map-side per distinct spelling, and only the few distinct
    spellings meet the lookups.
    """
    parts = []
    for table, df, cols in (
        ("donors", donors, {"blood_group": "blood", "organ": "organ", "city": "city"}),
        ("recipients", recipients, {"blood_group": "blood", "organ_needed": "organ", "city": "city"}),
    ):
        cells = df.select(
            F.explode(
                F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("stored_value")) for c in cols])
            ).alias("c")
        ).select("c.*")
        counted = (
            cells.where(F.col("stored_value").isNotNull())
            .groupBy("column_name", "stored_value")
            .agg(F.count(F.lit(1)).alias("rows"))
        )
        maps, exact = None, None
        for col, kind in cols.items():
            m = lookups.key_map(kind).select(
                F.lit(col).alias("column_name"), F.col("k").alias("__k"), F.col("v").alias("canonical_value")
            )
            e = lookups.table(kind).select(F.lit(col).alias("column_name"), F.col(_lookup_col(kind)).alias("stored_value"))
            maps = m if maps is None else maps.unionByName(m)
            exact = e if exact is None else exact.unionByName(e)
        parts.append(
            counted.join(broadcast_if_small(exact.distinct()), ["column_name", "stored_value"], "left_anti")
            .withColumn("__k", F.when(F.col("stored_value") == strip_ws(F.col("stored_value")), fold_key("stored_value")))
            .join(broadcast_if_small(maps), ["column_name", "__k"], "left")
            .select(F.lit(table).alias("table_name"), "column_name", "stored_value", "canonical_value", "rows")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _lookup_col(kind: str) -> str:
    return {"blood": "blood_group", "organ": "organ", "city": "city"}[kind]
