"""Writing small hand-built registries as a folder of Parquet tables."""

from __future__ import annotations

import os
import shutil

from graftline.plans.setup import default_compatibility
from graftline.schemas import DEFAULT_BLOOD_GROUPS, DEFAULT_ORGANS, SCHEMAS

CITIES = ["Delhi", "Mumbai", "Pune", "Sélvane"]


def write_registry(spark, folder: str, donors=(), recipients=(), saved=(), cities=CITIES, **extra) -> str:
    """Write the lookups (defaults plus ``cities``) and the given rows as ``<folder>/<name>.parquet``."""
    os.makedirs(folder, exist_ok=True)
    tables = {
        "blood_groups": [(g,) for g in DEFAULT_BLOOD_GROUPS],
        "organ_types": [(o,) for o in DEFAULT_ORGANS],
        "cities": [(c,) for c in cities],
        "donors": list(donors),
        "recipients": list(recipients),
        "saved_matches": list(saved),
        **extra,
    }
    for name, rows in tables.items():
        spark.createDataFrame(rows, SCHEMAS[name]).coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    if "blood_compatibility" not in extra:
        default_compatibility(spark).coalesce(1).write.parquet(f"{folder}/blood_compatibility.parquet")
    return folder


def copy_tables(source: str, folder) -> str:
    """Copy the table files of ``source`` into a new folder that can be written to."""
    os.makedirs(folder)
    for name in os.listdir(source):
        shutil.copyfile(f"{source}/{name}", f"{folder}/{name}")
    return str(folder)
