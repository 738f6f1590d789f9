"""Hard negatives for training on embeddings, by a secondary sort.

Scores of rows against anchors are packed into (anchor, descending score, id) keys. They are dealt by
anchor and sorted within partitions, so one pass over an anchor's scores, best first, sees its positives
before the negatives that are nearly as near. Each positive opens a window of scores; negatives are handed
out as they pass, and no anchor's rows are ever held together.

Only scores that can matter are shuffled. Anchors are taken in blocks of bounded size, each sent to all
tasks. A task keeps, for each anchor, its own best rows of the same label, and later, for each window, its
own best negatives. What the table holds beyond that can't be among the first ones of the whole table.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.llm.storage import stored
from marquee.sources.sinks import checkpointed

#: Scores that a task holds at once.
CHUNK = 1 << 22
#: No component may be further from 0, in steps, so that scores of up to 512 of them fit a long.
LARGEST = 1 << 27


@dataclass(frozen=True)
class Anchors:
    """A block of anchors, and the scores that each window of each of them takes, lowest and highest."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    lowest: np.ndarray | None = None
    highest: np.ndarray | None = None


def _matrix(column: pa.Array) -> np.ndarray:
    """Lists of whole numbers as rows; shorter ones go on with zeros."""
    sizes = np.asarray(column.value_lengths()).astype(np.int64)
    values = np.asarray(column.flatten()).astype(np.int64)
    width = int(sizes.max(initial=0))
    if (sizes == width).all():
        return values.reshape(len(sizes), width)
    rows = np.zeros((len(sizes), width), np.int64)
    rows[np.arange(width) < sizes[:, None]] = values
    return rows


def scores(anchors: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Inner products of whole numbers, exact: in floating point only where no sum can be rounded."""
    width = min(anchors.shape[1], rows.shape[1])
    a, b = anchors[:, :width], rows[:, :width].T
    largest = int(np.abs(a).max(initial=0)) * int(np.abs(b).max(initial=0)) * width
    kind = np.float32 if largest < 1 << 24 else np.float64 if largest < 1 << 53 else np.int64
    return (a.astype(kind) @ b.astype(kind)).astype(np.int64)


class Best:
    """The best ``size`` scores seen so far of each of many lists; ties go to the smaller id."""

    def __init__(self, lists: int, size: int):
        self.size = size
        self.lists, self.scores, self.ids = (np.empty(0, np.int64) for _ in range(3))
        self.least = np.full(lists, np.iinfo(np.int64).min)  # a lower score can't get into the list any more

    def add(self, lists: np.ndarray, values: np.ndarray, ids: np.ndarray) -> None:
        if not len(lists):
            return
        lists, values, ids = (np.concatenate(x) for x in ((self.lists, lists), (self.scores, values), (self.ids, ids)))
        order = np.lexsort((ids, -values, lists))
        lists = lists[order]
        place = np.arange(len(lists)) - np.searchsorted(lists, lists)
        kept = order[place < self.size]
        self.lists, self.scores, self.ids = lists[place < self.size], values[kept], ids[kept]
        last = order[place == self.size - 1]
        self.least[lists[place == self.size - 1]] = values[last]


def _scored(block: Anchors, parts: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Scores of all anchors against some rows at a time, which of these have the anchor's label, and their ids."""
    step = max(1, CHUNK // max(1, len(block.ids)))
    for part in parts:
        for first in range(0, part.num_rows, step):
            rows = part.slice(first, step)
            same = block.labels[:, None] == np.asarray(rows.column("label"))
            yield scores(block.vectors, _matrix(rows.column("vector"))), same, np.asarray(rows.column("id"))


def _positives(known, size: int) -> Callable:
    def best_alike(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each anchor's best rows of its own label among those of one task."""
        block: Anchors = known.value
        best = Best(len(block.ids), size)
        for found, same, ids in _scored(block, parts):
            anchor, row = np.nonzero(same & (found >= best.least[:, None]) & (block.ids[:, None] != ids))
            best.add(anchor, found[anchor, row], ids[row])
        yield pa.RecordBatch.from_arrays(
            [pa.array(block.ids[best.lists]), pa.array(best.scores), pa.array(best.ids)], ["anchor", "score", "id"]
        )

    return best_alike


def _negatives(known, size: int) -> Callable:
    def best_unlike(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The best rows of other labels for each window of each anchor among those of one task."""
        block: Anchors = known.value
        windows = block.lowest.shape[1]
        best = [Best(len(block.ids), size) for _ in range(windows)]
        for found, same, ids in _scored(block, parts):
            for n, own in enumerate(best):
                least = np.maximum(own.least, block.lowest[:, n])[:, None]
                anchor, row = np.nonzero((found >= least) & (found <= block.highest[:, n, None]) & ~same)
                own.add(anchor, found[anchor, row], ids[row])
        rows = np.concatenate([np.stack([block.ids[b.lists], b.scores, b.ids], 1) for b in best])
        rows = np.unique(rows, axis=0)
        yield pa.RecordBatch.from_arrays([pa.array(rows[:, n]) for n in range(3)], ["anchor", "score", "id"])

    return best_unlike


def _handed_out(negatives: int, lowest: int, highest: int) -> Callable:
    def handed_out(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Reads scores in order; positives open windows, and negatives go to every open window that takes them."""
        anchor, windows = None, []
        for part in parts:
            rows = []
            for own, score, negative, id in zip(*(c.to_pylist() for c in part.columns), strict=True):
                if own != anchor:
                    anchor, windows = own, []
                if not negative:
                    windows.append([id, score, 0])
                    continue
                for window in windows:
                    if lowest * window[1] <= 100 * score <= highest * window[1]:
                        window[2] += 1
                        rows.append((own, window[0], window[2], id, window[1], score))
                # Scores only fall from here on, so full windows and those above them are closed.
                windows = [w for w in windows if w[2] < negatives and lowest * w[1] <= 100 * score]
            columns = zip(*rows, strict=True) if rows else [()] * 6
            kinds = [pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, kind) for c, kind in zip(columns, kinds, strict=True)],
                ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"],
            )

    return handed_out


def _usable(vectors: DataFrame, anchor: Column, id: str, vector: str, label: str, steps: int) -> DataFrame:
    """One row an id: ``id``, ``label``, ``vector`` in whole steps and whether it is an ``anchor``."""
    rows = vectors.select(
        F.col(id).cast("long").alias("id"),
        F.col(label).cast("long").alias("label"),
        F.col(vector).cast("array<double>").alias("vector"),
        F.coalesce(anchor, F.lit(False)).alias("anchor"),
    )
    whole = f"forall(vector, x -> x IS NOT NULL AND abs(x) < {LARGEST / steps}D)"  # false for NaN, too
    rows = rows.filter(f"id IS NOT NULL AND label IS NOT NULL AND vector IS NOT NULL AND {whole}")
    rows = rows.withColumn("vector", F.expr(f"transform(vector, x -> cast(floor({steps} * x) AS int))"))
    twice = rows.groupBy("id").count().filter("count > 1").select("id")
    first = rows.join(twice, "id", "left_semi").groupBy("id").agg(F.min(F.struct("label", "vector", "anchor")).alias("row"))
    return rows.join(twice, "id", "left_anti").union(first.select("id", "row.*"))


def hard_negatives(
    vectors: DataFrame,
    anchor: Column,
    *,
    id: str = "vec_id",
    vector: str = "embedding",
    label: str = "label",
    positives: int = 5,
    negatives: int = 3,
    lowest: int = 50,
    highest: int = 95,
    steps: int = 256,
    block_bytes: int = 16 << 20,
) -> DataFrame:
    """For the rows of ``vectors`` where ``anchor`` holds: rows of other labels that are nearly as near as those of its own.

    A score is the inner product of two vectors whose components are rounded down to whole numbers of ``steps``
    to the unit, so it is exact. An anchor's positives are the ``positives`` best other rows of its label. For
    each of them the result has the ``negatives`` best rows of other labels that score from ``lowest`` to
    ``highest`` percent of it: ``anchor_id``, ``positive_id``, ``rank`` from 1, ``negative_id``,
    ``positive_score`` and ``negative_score``. Ties go to the smaller id. Fewer are given where there are fewer.

    Rows with a null id, label, vector or component take no part, nor do those with a component that is no finite
    number or is out of range. Of rows that share an id, the one with the smallest label and vector counts.
    Shorter vectors go on with zeros. Other columns are not read.
    """
    spark = vectors.sparkSession
    rows = stored(_usable(vectors, anchor, id, vector, label, steps))
    chosen = rows.filter("anchor")
    number, width = chosen.agg(F.count("*"), F.max(F.size("vector"))).first()
    blocks = -(-number * 8 * ((width or 0) + 2 * positives + 2) // block_bytes)
    table = rows.select("id", "label", "vector")
    found = [spark.createDataFrame([], "anchor long, score long, negative boolean, id long")]
    for n in range(blocks):
        own = chosen.filter(F.pmod(F.xxhash64("id"), F.lit(blocks)) == n).select("id", "label", "vector").toArrow().combine_chunks()
        if not own.num_rows:
            continue
        order = np.argsort(own["id"].to_numpy())
        block = Anchors(own["id"].to_numpy()[order], own["label"].to_numpy()[order], _matrix(own["vector"].chunk(0))[order])
        known = spark.sparkContext.broadcast(block)
        place = F.row_number().over(Window.partitionBy("anchor").orderBy(F.desc("score"), "id"))
        near = table.mapInArrow(_positives(known, positives), "anchor long, score long, id long")
        near = checkpointed(near.withColumn("place", place).filter(F.col("place") <= positives))
        known.destroy()

        taken = near.select("anchor", "place", "score").toArrow()
        at = np.searchsorted(block.ids, taken["anchor"].to_numpy()), taken["place"].to_numpy() - 1
        low, high = (np.full((len(block.ids), positives), edge, np.int64) for edge in (0, -1))
        low[at] = -(-lowest * taken["score"].to_numpy() // 100)
        high[at] = highest * taken["score"].to_numpy() // 100
        known = spark.sparkContext.broadcast(replace(block, lowest=low, highest=high))
        far = checkpointed(table.mapInArrow(_negatives(known, negatives), "anchor long, score long, id long"))
        known.destroy()
        found += [x.select("anchor", "score", F.lit(kind).alias("negative"), "id") for x, kind in ((near, False), (far, True))]

    # The same shuffle as an RDD's repartitionAndSortWithinPartitions, without leaving Spark's own rows.
    keys = reduce(DataFrame.union, found).repartition("anchor")
    keys = keys.sortWithinPartitions("anchor", F.desc("score"), "negative", "id")
    return keys.mapInArrow(
        _handed_out(negatives, lowest, highest),
        "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long",
    )
