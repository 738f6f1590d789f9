"""Packing of pieces of text into training sequences by large-item matching and best fit.

Pieces of one length are alike, so the plan is made for lengths, not for pieces:
only the number of pieces of each length reaches the driver, at most one number
for each length up to the capacity. Pieces above a third of the capacity go
first; at most two of them share a sequence, each longest one with the longest
partner that fits. Smaller pieces follow, longest first, each into the smallest
gap that holds it. A join then finds the place of every piece by its rank
among those of its length.
"""

from __future__ import annotations

import heapq
from bisect import bisect_left, insort
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.llm.storage import stored


@dataclass(frozen=True)
class Places:
    """Places for ``pieces`` pieces of one length, from the rank ``first``: ``each`` in a sequence."""

    length: int
    first: int
    pieces: int
    sequence: int
    offset: int
    each: int


def plan(counts: dict[int, int], capacity: int) -> list[Places]:
    """Places for all pieces, given how many there are of each length from 1 to ``capacity``."""
    left = {length: n for length, n in counts.items() if n}
    if left and not 0 < min(left) <= max(left) <= capacity:
        raise ValueError("a piece is empty or longer than a sequence")
    ranks = dict.fromkeys(left, 0)
    places: list[Places] = []
    gaps: dict[int, list[tuple[int, int]]] = {}  # by size: runs of sequences with that gap, as (first, number)
    sizes: list[int] = []
    sequences = 0

    def open_gap(size: int, first: int, number: int) -> None:
        if size and number:
            if size not in gaps:
                insort(sizes, size)
            heapq.heappush(gaps.setdefault(size, []), (first, number))

    def put(length: int, pieces: int, sequence: int, offset: int, each: int = 1) -> None:
        places.append(Places(length, ranks[length], pieces, sequence, offset, each))
        ranks[length] += pieces
        left[length] -= pieces

    large = sorted(length for length in left if 3 * length > capacity)
    for length in reversed(large):
        while left[length]:
            fits = large[: bisect_left(large, capacity - length + 1)]
            partner = next((x for x in reversed(fits) if left[x] > (x == length)), None)
            if partner is None:
                number = left[length]
            elif partner == length:
                number = left[length] // 2
            else:
                number = min(left[length], left[partner])
            put(length, number, sequences, 0)
            if partner is not None:
                put(partner, number, sequences, length)
            open_gap(capacity - length - (partner or 0), sequences, number)
            sequences += number
    for length in sorted((x for x in left if 3 * x <= capacity), reverse=True):
        while left[length]:
            at = bisect_left(sizes, length)
            if at == len(sizes):
                size, (first, number) = capacity, (sequences, -(-left[length] // (capacity // length)))
                sequences += number
            else:
                size = sizes[at]
                first, number = heapq.heappop(gaps[size])
                if not gaps[size]:
                    del gaps[size], sizes[at]
            # The gap that a piece leaves behind is smaller than all others that hold another one.
            each = size // length
            full, rest = divmod(min(left[length], number * each), each)
            if full:
                put(length, full * each, first, capacity - size, each)
                open_gap(size - each * length, first, full)
            if rest:
                put(length, rest, first + full, capacity - size, rest)
                open_gap(size - rest * length, first + full, 1)
            open_gap(size, first + full + (rest > 0), number - full - (rest > 0))
    return places


def pack(pieces: DataFrame, *, length: str = "length", capacity: int = 2048) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``: where each row stands in which training sequence.

    ``length`` is a column of whole numbers from 1 to ``capacity``. Sequences are numbered from 0 and have
    no gaps between their pieces. All other columns are kept; ``sequence_id`` and ``offset`` are replaced.
    Names that start with ``packed_`` are taken.
    """
    columns = [c for c in pieces.columns if c not in ("sequence_id", "offset")]
    # The part of the table a piece was computed in, and its number there among those of its length, name it.
    parts = stored(pieces.select(*columns, F.spark_partition_id().alias("packed_part")))
    parts = parts.withColumn("packed_length", F.col(length).cast("int"))
    own = parts.groupBy("packed_length", "packed_part").agg(F.count("*").alias("packed_here"))
    before = Window.partitionBy("packed_length").orderBy("packed_part").rowsBetween(Window.unboundedPreceding, -1)
    own = own.select("*", F.coalesce(F.sum("packed_here").over(before), F.lit(0)).alias("packed_before"))
    counts = {r[0]: r[1] for r in own.groupBy("packed_length").agg(F.sum("packed_here")).collect()}
    # Each length has a few runs of places; together they are bounded by the capacity, not by the pieces.
    runs = [(p.length, p.first, p.first + p.pieces, p.sequence, p.offset, p.each) for p in plan(counts, capacity)]
    names = ("run_length", "first", "end", "sequence", "offset", "each")
    table = pieces.sparkSession.createDataFrame(runs, ", ".join(f"packed_{n} long" for n in names))
    number = F.row_number().over(Window.partitionBy("packed_length", "packed_part").orderBy(*_orderable(parts, columns)))
    ranked = parts.withColumn("packed_number", number).join(own.drop("packed_here"), ["packed_length", "packed_part"])
    ranked = ranked.select(*columns, "packed_length", (F.col("packed_before") + F.col("packed_number") - 1).alias("packed_rank"))
    placed = ranked.join(
        F.broadcast(table),
        F.expr("packed_length = packed_run_length AND packed_rank >= packed_first AND packed_rank < packed_end"),
    )
    return placed.select(
        *columns,
        F.expr("packed_sequence + (packed_rank - packed_first) div packed_each").alias("sequence_id"),
        F.expr("packed_offset + (packed_rank - packed_first) % packed_each * packed_length").alias("offset"),
    )


def _orderable(df: DataFrame, columns: list[str]) -> list[str]:
    """Columns of plain types, by which rows are numbered."""
    plain = ("bigint", "int", "smallint", "tinyint", "string", "double", "float", "boolean", "date", "timestamp")
    return [c for c, kind in df.dtypes if c in columns and kind in plain] or columns[:1]
