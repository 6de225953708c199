"""Share of a value within its group."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aerolume.functions import safe_ratio


def share_of_group(df: DataFrame, group_cols: list[str] | tuple[str, ...], value: str, out: str,
                   total_col: str | None = None) -> DataFrame:
    """Add ``out`` = value / group total; the total skips NULL and is 0 if none.

    The share is NULL when the total is 0 or the value is NULL.  The total is
    a window over the whole group (no ordering), so it is computed on the
    group's own partition after one shuffle.
    """
    w = Window.partitionBy(*group_cols)
    total = F.coalesce(F.sum(value).over(w), F.lit(0))
    name = total_col or "_group_total"
    res = df.withColumn(name, total).withColumn(out, safe_ratio(value, name))
    return res if total_col else res.drop(name)
