"""Calendar truncation in UTC, whatever the session time zone.

Timestamps are instants; ``to_date`` and ``date_trunc`` would cut them in the
session's zone. These cut the epoch count instead, so a month or an hour is
always the UTC one.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of an instant."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / F.lit(86_400)).cast("int"))


def utc_hour(ts: Column) -> Column:
    """The instant truncated to the start of its UTC hour."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(ts) / F.lit(3_600)) * F.lit(3_600))
