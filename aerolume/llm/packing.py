"""Packing documents into training sequences of several permitted lengths.

Documents are dealt at random into blocks of bounded size and each block is
packed on its own: longest piece first, each into the fullest open sequence
that still has room.  If none has, a new sequence is opened with the permitted
length that will cost least per token, given what is left to fill it; when all
is placed, every sequence shrinks to the smallest permitted length that holds
its contents.  A sequence costs its length, a fixed part, and attention, which
grows with the square of the length, so neither the shortest nor the longest
length is always best.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from itertools import accumulate

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerolume.llm.text import words

CAPACITIES = (512, 1024, 2048, 4096, 8192)
# Cost of a sequence besides its length, in tokens.
OVERHEAD = 32
# The length at which attention costs as much as all other work: six times the model's width, here 4,096.
ATTENTION_SPAN = 24_576
# Pieces packed together, about.
BLOCK_PIECES = 20_000


def sequence_cost(capacity: int, overhead: int = OVERHEAD) -> float:
    """What training on one sequence costs, in tokens without attention."""
    return overhead + capacity + capacity * capacity / ATTENTION_SPAN


def pack(lengths: list[int], capacities: tuple[int, ...] = CAPACITIES, overhead: int = OVERHEAD) -> tuple[list[int], list[int]]:
    """Each piece's bin and each bin's capacity; no piece may be longer than the largest capacity."""
    sizes = sorted(capacities)
    order = sorted(range(len(lengths)), key=lambda i: (-lengths[i], i))
    falling = [-lengths[i] for i in order]
    # Tokens of the pieces from each place of the order on.
    left = [0, *accumulate(lengths[i] for i in reversed(order))][::-1]

    def cost_per_token(capacity: int, at: int) -> float:
        """Of a new sequence for the piece at this place, filled with later pieces that fit beside it."""
        n = -falling[at]
        fill = n + min(capacity - n, left[bisect_left(falling, n - capacity, at + 1)])
        return sequence_cost(next(c for c in sizes if c >= fill), overhead) / fill

    placed, used, room = [0] * len(lengths), [], []
    for turn, i in enumerate(order):
        n = lengths[i]
        at = bisect_left(room, (n, -1))
        if at < len(room):
            free, b = room.pop(at)
        else:
            free = min((c for c in sizes if c >= n), key=lambda c: (cost_per_token(c, turn), c))
            b = len(used)
            used.append(0)
        placed[i] = b
        used[b] += n
        if free > n:
            insort(room, (free - n, b))
    return placed, [next(c for c in sizes if c >= u) for u in used]


def _text_key(documents: DataFrame) -> Column:
    return F.xxhash64("text") if "text" in documents.columns else F.lit(0).cast("bigint")


def packed_pieces(documents: DataFrame, tokens: Column | None = None, capacities: tuple[int, ...] = CAPACITIES,
                  overhead: int = OVERHEAD, blocks: int | None = None) -> DataFrame:
    """``sequence, capacity, place, doc_id, text_key, start, length``: where every token of every document goes.

    ``tokens`` is a document's length, by default its words and one end mark.  A
    document longer than the largest capacity is cut into pieces of that
    length and a rest, ``start`` being the piece's first token.  A NULL text
    has only its end mark; a length of 0 or NULL gives no piece.  ``place``
    is the piece's order in its sequence.  ``text_key`` tells documents apart
    that have the same id or none.
    """
    top = max(capacities)
    # A word takes two characters or more with its separator.
    most = F.length("text") / 2 if tokens is None else tokens
    tokens = F.size(words(F.col("text"))) + 1 if tokens is None else tokens
    # As text, ids stay exact beside missing ones in pandas.
    sized = documents.select(F.col("doc_id").cast("string"), _text_key(documents).alias("text_key"), tokens.cast("bigint").alias("tokens"))
    if blocks is None:
        pieces = documents.agg(F.sum(1 + F.floor(F.coalesce(most, F.lit(0)) / top))).first()[0] or 0
        blocks = max(1, round(pieces / BLOCK_PIECES))
    begins = F.sequence(F.lit(0).cast("bigint"), F.col("tokens") - 1, F.lit(top).cast("bigint"))
    pieces = sized.where("tokens > 0").select("doc_id", "text_key", "tokens", F.explode(begins).alias("start")).select(
        "doc_id", "text_key", "start", F.least(F.lit(top), F.col("tokens") - F.col("start")).cast("int").alias("length"),
        F.pmod(F.xxhash64("doc_id", "text_key", "start"), F.lit(blocks)).alias("block"),
    )
    columns = ["sequence", "capacity", "place", "doc_id", "text_key", "start", "length"]

    def pack_block(key: tuple, frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.sort_values(["doc_id", "text_key", "start"], kind="stable", ignore_index=True)
        placed, capacity = pack(frame["length"].tolist(), capacities, overhead)
        frame["sequence"] = [f"{key[0]}-{b}" for b in placed]
        frame["capacity"] = [capacity[b] for b in placed]
        frame["place"] = frame.groupby("sequence").cumcount()
        return frame[columns]

    packed = pieces.groupBy("block").applyInPandas(
        pack_block, "sequence string, capacity int, place int, doc_id string, text_key bigint, start bigint, length int"
    )
    return packed.withColumn("doc_id", F.col("doc_id").cast(documents.schema["doc_id"].dataType))


def packed_sequences(pieces: DataFrame) -> DataFrame:
    """One row per sequence: its capacity, fill, and its pieces in order as parallel lists."""
    listed = F.sort_array(F.collect_list(F.struct("place", "doc_id", "start", "length")))
    rows = pieces.groupBy("sequence", "capacity").agg(F.sum("length").alias("tokens"), listed.alias("p"))
    return rows.select("sequence", "capacity", "tokens", F.col("p.doc_id").alias("doc_ids"),
                       F.col("p.start").alias("starts"), F.col("p.length").alias("lengths"))


def sequence_texts(documents: DataFrame, pieces: DataFrame, end: str = "<|end|>") -> DataFrame:
    """The packed sequences with their text: words joined by spaces, ``end`` after each document.

    For pieces measured in words (the default of ``packed_pieces``).
    """
    texts = documents.select("doc_id", "text", _text_key(documents).alias("text_key")).dropDuplicates(["doc_id", "text_key"])
    listed = pieces.groupBy(F.col("doc_id").alias("id"), F.col("text_key").alias("key")).agg(F.collect_list(F.struct("sequence", "capacity", "place", "start", "length")).alias("parts"))
    split = texts.join(listed, (F.col("text_key") == F.col("key")) & F.col("doc_id").eqNullSafe(F.col("id"))).select("doc_id", "parts", F.concat(words(F.col("text")), F.array(F.lit(end))).alias("w"))
    cut = split.select("doc_id", F.explode(F.transform("parts", lambda p: F.struct(
        p["sequence"].alias("sequence"), p["capacity"].alias("capacity"), p["place"].alias("place"), p["length"].alias("length"),
        F.array_join(F.slice("w", (p["start"] + 1).cast("int"), p["length"]), " ").alias("text"),
    ))).alias("p")).select("doc_id", "p.*")
    rows = cut.groupBy("sequence", "capacity").agg(
        F.sum("length").alias("tokens"), F.sort_array(F.collect_list(F.struct("place", "doc_id", "text"))).alias("p")
    )
    return rows.select("sequence", "capacity", "tokens", F.col("p.doc_id").alias("doc_ids"), F.array_join("p.text", " ").alias("text"))
