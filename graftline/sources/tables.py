"""Typed table access on a folder of Parquet tables.

A registry folder holds one Parquet table per name, ``<root>/<name>.parquet``
(a file or a folder of files). Tables are read with their declared schema, never
inferred. A table not written yet reads as empty, like ``CREATE TABLE IF NOT
EXISTS``.

Changes never touch files that a job may be reading. Appended rows go to parts of
their own, ``<root>/<name>/parts/<label>.<attempt>``. A rewritten table is a numbered
version, ``<root>/<name>/v=<n>``, and ``_merged/v=<n>`` names the parts whose rows it
holds. Readers take the newest version (or the base file) and all other parts, and only
folders whose write was completed. So rows may be appended at any time, also while the
table is rewritten. One job at a time may rewrite a table.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from graftline.schemas import SCHEMAS
from graftline.session import work_dir


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def _versions(spark: SparkSession, folder: str) -> list[int]:
    fs, p = _fs(spark, folder)
    if not fs.exists(p):
        return []
    found = []
    for status in fs.listStatus(p):
        m = re.fullmatch(r"v=(\d+)", status.getPath().getName())
        if m and fs.exists(status.getPath().suffix("/_SUCCESS")):
            found.append(int(m.group(1)))
    return sorted(found)


def _newest(spark: SparkSession, root: str, name: str) -> int:
    """The newest version of a table, 0 for the base file or folder."""
    return max(_versions(spark, f"{root}/{name}"), default=0)


def empty_table(spark: SparkSession, name: str) -> DataFrame:
    return spark.createDataFrame([], SCHEMAS[name])


def load_table(spark: SparkSession, root: str, name: str, parts: list[str] | None = None) -> DataFrame:
    """Scan one table with its declared schema, appended rows included.

    ``parts`` holds the parts to read, by default all those that the newest version lacks.
    """
    schema = SCHEMAS[name]
    version = _newest(spark, root, name)
    path = f"{root}/{name}/v={version}" if version else f"{root}/{name}.parquet"
    if parts is None:
        parts = new_parts(spark, root, name, version)
    paths = [path] if path_exists(spark, path) else []
    paths += [f"{root}/{name}/parts/{part}" for part in parts]
    if not paths:
        return empty_table(spark, name)
    return spark.read.schema(schema).parquet(*paths).select(*schema.fieldNames())


def _parts(spark: SparkSession, root: str, name: str, label: str = "*") -> list[str]:
    """Names of the parts whose write was completed."""
    fs, p = _fs(spark, f"{root}/{name}/parts/{label}.*/_SUCCESS")
    return sorted(status.getPath().getParent().getName() for status in fs.globStatus(p) or [])


def _merged(spark: SparkSession, root: str, name: str, version: int) -> set[str]:
    """Parts whose rows a version holds."""
    fs, p = _fs(spark, f"{root}/{name}/_merged/v={version}")
    if not fs.exists(p):
        return set()
    stream = fs.open(p)
    try:
        return set(spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8").split("\n"))
    finally:
        stream.close()


def new_parts(spark: SparkSession, root: str, name: str, version: int) -> list[str]:
    """The parts appended to a table that a version of it lacks."""
    merged = _merged(spark, root, name, version)
    return [part for part in _parts(spark, root, name) if part not in merged]


def write_version(df: DataFrame, root: str, name: str, merged: list[str] | None = None) -> DataFrame:
    """Write ``df`` as the next version of table ``name`` and return it read back.

    ``merged`` names the parts that ``df`` was computed from; rows of all others stay beside it.
    """
    spark = df.sparkSession
    before = _newest(spark, root, name)
    held = _merged(spark, root, name, before) | set(merged or [])
    if held:
        fs, p = _fs(spark, f"{root}/{name}/_merged/v={before + 1}")
        stream = fs.create(p, True)
        stream.write(bytearray("\n".join(sorted(held)).encode()))
        stream.close()
    path = f"{root}/{name}/v={before + 1}"
    df.write.mode("errorifexists").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def rewrite_table(spark: SparkSession, root: str, dest: str, name: str, change: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Write ``change`` of a table of ``root`` as its next version in ``dest``.

    Rows appended meanwhile stay as they are, beside the new version.
    """
    parts = new_parts(spark, root, name, _newest(spark, root, name))
    return write_version(change(load_table(spark, root, name, parts)), dest, name, parts if root == dest else None)


def append_rows(df: DataFrame, root: str, name: str, label: str | None = None) -> DataFrame:
    """Append rows to a table and return them read back; ``df`` may have further columns.

    The rows appear at once when the write is complete. A ``label`` is appended only
    once: a repeated call returns the rows of the first.
    """
    spark = df.sparkSession
    label = label or uuid.uuid4().hex
    done = _parts(spark, root, name, label)
    if not done:
        done = [f"{label}.{uuid.uuid4().hex[:8]}"]
        df.write.parquet(f"{root}/{name}/parts/{done[0]}")
    return spark.read.schema(df.schema).parquet(*[f"{root}/{name}/parts/{part}" for part in done])


def appended(spark: SparkSession, root: str, name: str, label: str) -> bool:
    """Has a part of this label been appended?"""
    return bool(_parts(spark, root, name, label))


def appended_rows(spark: SparkSession, root: str, name: str) -> DataFrame:
    """All rows ever appended to a table, with the further columns they were written with."""
    return spark.read.parquet(*[f"{root}/{name}/parts/{part}" for part in _parts(spark, root, name)])


def load_both(spark: SparkSession, root: str, dest: str, name: str) -> DataFrame:
    """Table ``name`` of ``root`` with what was written to ``dest``, where that is another folder."""
    table = load_table(spark, root, name)
    return table if root == dest else table.unionByName(load_table(spark, dest, name))


def output_root(spark: SparkSession, dest: str | None) -> str:
    """Where a job writes: ``dest`` when given, else a fresh folder in the shared work folder."""
    if dest:
        return dest
    return f"{work_dir(spark)}/tables-{uuid.uuid4().hex[:12]}"


def max_id(df: DataFrame, id_col: str, alias: str = "base_id") -> DataFrame:
    """One row holding the largest id of ``df``, 0 when it is empty."""
    return df.agg(F.coalesce(F.max(id_col), F.lit(0)).cast("bigint").alias(alias))
