"""Intermediate tables, and picking rows by a set of ids whose size was checked."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolume.session import work_dir

# Most rows of a side that is sent to every task.
BROADCAST_ROWS = 2_000_000


def stored(df: DataFrame) -> DataFrame:
    """The rows written once to the shared checkpoint folder, so later steps and lost executors reread them."""
    work_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def sent_if_small(df: DataFrame, most: int = BROADCAST_ROWS) -> DataFrame:
    """A stored table marked for broadcast if it has at most ``most`` rows; else the join shuffles."""
    return F.broadcast(df) if df.count() <= most else df
