"""Ids for jobs that register people at the same time.

``<root>/<name>/_ids`` records which ids of a table are taken. A job takes the next range before it
writes its rows, so two jobs never give out the same id, and no job has to look through the table
for the largest one. A job that fails leaves a gap.

A range is taken by renaming a folder to ``next=<k>``. The file system lets one job win: the
folder that holds the job's own marker right below it. That needs atomic renames, as HDFS and local
disks have them.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession

from graftline.sources.tables import _fs, max_id


def _last_taken(spark: SparkSession, folder: str) -> tuple[int, int] | None:
    """Number of the newest range, and the largest id taken."""
    fs, p = _fs(spark, f"{folder}/next=*/upto=*")
    found = [re.search(r"next=(\d+)/upto=(-?\d+)", str(status.getPath())) for status in fs.globStatus(p) or []]
    return max(((int(m[1]), int(m[2])) for m in found), default=None)


def _take(spark: SparkSession, folder: str, number: int, upto: int) -> bool:
    """Take range ``number``, which ends at ``upto``, unless another job is faster."""
    marker = f"upto={upto}.{uuid.uuid4().hex}"
    fs, own = _fs(spark, f"{folder}/own-{uuid.uuid4().hex}")
    _, wanted = _fs(spark, f"{folder}/next={number}")
    fs.create(own.suffix(f"/{marker}"), True).close()
    if not fs.exists(wanted):
        fs.rename(own, wanted)
    if fs.exists(wanted.suffix(f"/{marker}")):
        return True
    # The folder is still in place, or was moved into the winner's.
    fs.delete(own, True)
    return False


def record_largest_id(table: DataFrame, root: str, name: str, id_col: str) -> None:
    """Look for the largest id of a table in ``root`` once, before several jobs start that would each do so."""
    folder = f"{root}/{name}/_ids"
    if _last_taken(table.sparkSession, folder) is None:
        _take(table.sparkSession, folder, 1, max_id(table, id_col).first()[0])


def reserve_ids(table: DataFrame, root: str, name: str, id_col: str, count: int) -> int:
    """Take the next ``count`` ids of a table in ``root``; return the id before the first of them.

    ``table`` holds all rows so far. It is only read for the very first range. From then on, new rows
    must take their ids here.
    """
    spark = table.sparkSession
    folder = f"{root}/{name}/_ids"
    while True:
        number, last = _last_taken(spark, folder) or (0, max_id(table, id_col).first()[0])
        if not count or _take(spark, folder, number + 1, last + count):
            return last
