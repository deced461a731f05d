"""Loading the default lookups into possibly non-empty lookup tables.

``insert_ignore`` adds only rows whose key is not present yet, so a re-run
changes nothing. Keys compare ignoring case and accents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession

from graftline.functions.text import fold_key
from graftline.operators.joins import broadcast_if_small
from graftline.schemas import (
    BLOOD_COMPATIBILITY,
    BLOOD_GROUPS,
    DEFAULT_BLOOD_GROUPS,
    DEFAULT_ORGANS,
    ORGAN_TYPES,
    default_compatibility_pairs,
)


def insert_ignore(target: DataFrame, rows: DataFrame, keys: list[str], key_of=fold_key) -> DataFrame:
    """``target`` plus each row of ``rows`` whose key is new; repeated new keys are added once."""
    key_cols: list[Column] = [key_of(k).alias(f"__key{i}") for i, k in enumerate(keys)]
    names = [f"__key{i}" for i in range(len(keys))]
    present = target.select(*key_cols).distinct()
    new = (
        rows.select("*", *key_cols)
        .dropDuplicates(names)
        .join(broadcast_if_small(present), names, "left_anti")
        .drop(*names)
    )
    return target.unionByName(new.select(*target.columns))


def default_blood_groups(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([(g,) for g in DEFAULT_BLOOD_GROUPS], BLOOD_GROUPS)


def default_organs(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([(o,) for o in DEFAULT_ORGANS], ORGAN_TYPES)


def default_compatibility(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(default_compatibility_pairs(), BLOOD_COMPATIBILITY)


def load_reference_lookups(
    spark: SparkSession, blood_groups: DataFrame, organ_types: DataFrame, compatibility: DataFrame
) -> dict[str, DataFrame]:
    """The three lookups with the defaults added where their keys are missing."""
    return {
        "blood_groups": insert_ignore(blood_groups, default_blood_groups(spark), ["blood_group"]),
        "organ_types": insert_ignore(organ_types, default_organs(spark), ["organ"]),
        "blood_compatibility": insert_ignore(
            compatibility, default_compatibility(spark), ["donor_blood_group", "recipient_blood_group"]
        ),
    }
