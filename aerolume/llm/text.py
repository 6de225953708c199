"""Column expressions over whole texts, shared by the operators.

All of them run inside the JVM.  ``let`` matters for cost: Spark evaluates an
expression again wherever it is written, and inside a lambda once per element,
so anything used more than once is bound to a variable first.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Word separators: space, tab, line feed, vertical tab, form feed, carriage return.
SEPARATORS = " \t\n\x0b\x0c\r"
SEPARATOR_RUN = r"[\x20\x09-\x0D]+"
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` evaluated once."""
    return F.transform(F.array(value), body)[0]


def constant_array(values: list[float]) -> Column:
    """A constant array of doubles, for tables of a fixed, moderate size.

    Written as one string that the optimiser parses once, since an array of
    thousands of separate literals is slow to plan.
    """
    return F.split(F.lit(",".join(f"{v:.6g}" for v in values)), ",").cast("array<double>")


def ascii_lower(text: Column) -> Column:
    """A-Z in lower case; every other character stays."""
    return F.translate(text, UPPER, UPPER.lower())


def spaced(text: Column) -> Column:
    """The text with every separator turned into a space; NULL becomes empty."""
    out = F.coalesce(text, F.lit(""))
    for mark in SEPARATORS[1:]:
        out = F.replace(out, F.lit(mark), F.lit(" "))
    return out


def words(text: Column) -> Column:
    """The runs of characters between separators, in order; none for a NULL text."""
    return F.array_remove(F.split(spaced(text), " "), "")


def window_hashes(tokens: Column, n: int) -> Column:
    """A 64-bit hash of every run of ``n`` neighbouring tokens, in order.

    Fewer than ``n`` tokens give an empty array.
    """
    return let(F.transform(tokens, lambda w: F.xxhash64(w)), lambda h: hash_windows(h, n))


def hash_windows(hashes: Column, n: int, step: int = 1) -> Column:
    """``n`` neighbouring hashes, ``step`` apart, joined into one at every position.

    ``hashes`` must be a bound variable (see ``let``).
    """
    last = F.size(hashes) - (n - 1) * step - 1
    return F.when(last < 0, F.array().cast("array<bigint>")).otherwise(
        F.transform(F.sequence(F.lit(0), last), lambda i: F.xxhash64(*[hashes[i + k * step] for k in range(n)]))
    )


def shingles(tokens: Column, n: int) -> Column:
    """The distinct ``n``-token shingles as 64-bit hashes.

    A text of fewer tokens is one shingle as a whole; no token, no shingle.
    """
    def distinct(t: Column) -> Column:
        return F.when(F.size(t) == 0, F.array().cast("array<bigint>")).when(
            F.size(t) < n, F.array(F.xxhash64(t))
        ).otherwise(F.array_distinct(window_hashes(t, n)))

    return let(tokens, distinct)
