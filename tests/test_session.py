"""The size of the batches that Python code gets."""

import pandas as pd
from pyspark.sql import functions as F

from graftline.session import batches_of

SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def test_long_rows_come_in_small_batches_inside_the_block(spark):
    @F.pandas_udf("int")
    def together(texts: pd.Series) -> pd.Series:
        return pd.Series([len(texts)] * len(texts))

    rows, before = spark.range(0, 2_000, 1, 1), spark.conf.get(SETTING)
    largest = lambda: rows.select(together(F.repeat(F.lit("a"), 2_000)).alias("n")).agg(F.max("n")).first()[0]
    with batches_of(spark, 200_000):
        assert largest() <= 101
    assert spark.conf.get(SETTING) == before
    assert largest() == 2_000
