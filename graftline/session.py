"""Session helpers: a local session for tests and the shared work folder."""

from __future__ import annotations

import atexit
import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession


def local_session(cores: str = "*", shuffle_partitions: int = 8) -> SparkSession:
    """A local session with adaptive execution, UTC time and no web UI."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName("graftline")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )


def work_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables.

    On a cluster this is the folder named by ``spark.checkpoint.dir`` (or one set
    with ``SparkContext.setCheckpointDir``). Only a local session without either
    gets a fresh private folder of its own.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="graftline-"))
    return sc.getCheckpointDir()


_made = threading.local()
_of_session: list[tuple] = []


def write_once(df: DataFrame) -> tuple[DataFrame, int]:
    """Write ``df`` to a fresh folder of the shared work folder; return it read back, and its bytes."""
    spark = df.sparkSession
    path = f"{work_dir(spark)}/materialized/{uuid.uuid4().hex}"
    df.write.parquet(path)
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    getattr(_made, "folders", _of_session).append((fs, folder))
    return spark.read.schema(df.schema).parquet(path), fs.getContentSummary(folder).getLength()


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` once as Parquet in the shared work folder and return it read back.

    This cuts the lineage like ``checkpoint()``, but computes the plan once (an
    eager reliable checkpoint computes it twice: once to count, once to save)
    and stores columnar files. Use it where a result feeds several branches or
    where nondeterministic tags (partition ids, row positions) must stay fixed.
    The folder is deleted when the surrounding ``scratch_tables`` block or the
    Python process ends.
    """
    return write_once(df)[0]


@contextmanager
def scratch_tables(keep_last: bool = False) -> Iterator[None]:
    """Delete what this thread materializes inside the block when the block ends.

    With ``keep_last``, the table written last stays until the surrounding block or the process ends.
    """
    outer, _made.folders = getattr(_made, "folders", None), []
    try:
        yield
        if keep_last and _made.folders:
            (_of_session if outer is None else outer).append(_made.folders.pop())
    finally:
        _delete(_made.folders)
        if outer is None:
            del _made.folders
        else:
            _made.folders = outer


@contextmanager
def batches_of(spark: SparkSession, size: int) -> Iterator[None]:
    """Inside the block, hand rows to Python in batches of about ``size`` bytes, or of one larger row.

    Python code that works on whole batches needs several times their size, which Spark's default of
    64 MB makes too much for small executors.
    """
    name = "spark.sql.execution.arrow.maxBytesPerBatch"
    before = spark.conf.get(name)
    spark.conf.set(name, str(size))
    try:
        yield
    finally:
        spark.conf.set(name, before)


def _delete(folders: list[tuple]) -> None:
    while folders:
        fs, folder = folders.pop()
        fs.delete(folder, True)


@atexit.register
def _delete_at_exit() -> None:
    if SparkContext._active_spark_context is not None:
        _delete(_of_session)
