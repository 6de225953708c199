"""Text cleaning."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading or trailing Unicode whitespace (tab, newline, no-break space and the
# other White_Space characters).  Spark's own trim strips only the ASCII space.
_EDGE_WHITESPACE = r"(?U)^\s+|\s+\z"


def strip_whitespace(c: Column | str) -> Column:
    """Strip leading and trailing whitespace of any kind."""
    c = F.col(c) if isinstance(c, str) else c
    return F.regexp_replace(c, _EDGE_WHITESPACE, "")


def blank_to_null(c: Column | str) -> Column:
    """Strip whitespace, then turn the empty string into NULL."""
    return F.nullif(strip_whitespace(c), F.lit(""))
