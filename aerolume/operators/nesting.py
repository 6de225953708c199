"""Nesting ordered rows into one list per group."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def nest_ordered(df: DataFrame, group_cols: list[str] | tuple[str, ...], order: Column | str,
                 item: Column, out: str) -> DataFrame:
    """One row per group with ``out``: the group's ``item`` values ordered by ``order``.

    Meant for groups already cut to a small bound (a top-k); the list of a
    group is built in one task.
    """
    order = F.col(order) if isinstance(order, str) else order
    pairs = F.collect_list(F.struct(order.alias("o"), item.alias("v")))
    return df.groupBy(*group_cols).agg(
        F.transform(F.array_sort(pairs), lambda e: e["v"]).alias(out)
    )
