"""Date and time expressions. The session time zone is UTC, so all day and hour boundaries are in UTC."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql.functions import lit, pmod, timestamp_micros, trunc, unix_micros


def month_start(date_col: Column | str = "order_date") -> Column:
    """Truncate ``date_col`` to the first day of its month, aliased as ``month_start``."""
    return trunc(date_col, "month").alias("month_start")


def window_start(timestamp_col: Column | str, duration: timedelta) -> Column:
    """Return the start of the epoch-aligned tumbling window of ``duration`` that contains ``timestamp_col``."""
    micros = unix_micros(timestamp_col)
    return timestamp_micros(
        micros - pmod(micros, lit(duration // timedelta(microseconds=1)))
    )
