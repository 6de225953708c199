"""Timestamp formatting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def iso_utc(ts: Column | str) -> Column:
    """ISO-8601 text of an instant in UTC with microseconds and '+00:00'.

    The instant is first turned into UTC wall-clock time, so the text does not
    depend on the session time zone.
    """
    ts = F.col(ts) if isinstance(ts, str) else ts
    wall = F.convert_timezone(None, F.lit("UTC"), ts.cast("timestamp_ntz"))
    return F.date_format(wall, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'+00:00'")
