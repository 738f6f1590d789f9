"""Benchmark passages in documents, found by Wu-Manber search over words.

Every run of 13 consecutive words of a benchmark item is a pattern. The search
looks at the last few words of the current window of the text: a table tells how
far the window can move on because no pattern has these words nearer to its end.
Only where the shift is zero are the patterns with this ending, and of them
those with the right beginning, compared word by word. Most of a clean text is
skipped ten words at a time.

The patterns of a benchmark go to all tasks in tables of bounded size; a larger
benchmark takes several passes over the texts.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.llm.storage import stored, without_ids
from marquee.llm.words import NOT_ALPHANUMERIC, translation

WINDOW = 13
#: Words that are looked up at once.
ENDING = 3
#: Bytes of benchmark text whose patterns go to the tasks in one pass.
PASS_BYTES = 4 << 20
_TABLE = translation(NOT_ALPHANUMERIC)


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "surrogatepass").translate(_TABLE).split()


class WuManber:
    """Patterns of one length, each a run of words of an item."""

    def __init__(self, length: int):
        self.length, self.ending = length, min(ENDING, length)
        self.shifts: dict[tuple[bytes, ...], int] = {}
        self.buckets: dict[tuple[bytes, ...], dict[tuple[bytes, ...], list[tuple[list[bytes], set]]]] = {}

    def add(self, pattern: list[bytes], item: object) -> None:
        last = tuple(pattern[-self.ending :])
        bucket = self.buckets.setdefault(last, defaultdict(list))[tuple(pattern[: self.ending])]
        for known, items in bucket:
            if known == pattern:
                items.add(item)
                return
        bucket.append((pattern, {item}))
        for end in range(self.ending, self.length + 1):
            part = tuple(pattern[end - self.ending : end])
            self.shifts[part] = min(self.shifts.get(part, self.length), self.length - end)

    def search(self, words: list[bytes]) -> Iterator[tuple[int, set]]:
        """Start of each occurrence, and the items that have the pattern."""
        length, ending, shifts = self.length, self.ending, self.shifts
        skip, end = length - ending + 1, length
        while end <= len(words):
            last = tuple(words[end - ending : end])
            shift = shifts.get(last, skip)
            if shift:
                end += shift
                continue
            start = end - length
            for pattern, items in self.buckets[last].get(tuple(words[start : start + ending]), ()):
                if words[start:end] == pattern:
                    yield start, items
            end += 1


def searchers(items: list[tuple[object, str | None]], window: int = WINDOW) -> list[WuManber]:
    """One search for each length of pattern: ``window``, and less for items of fewer words."""
    by_length: dict[int, WuManber] = {}
    for item, text in items:
        words = words_of(text)
        length = min(window, len(words))
        for start in range(len(words) - length + 1 if length else 0):
            by_length.setdefault(length, WuManber(length)).add(words[start : start + length], item)
    return list(by_length.values())


def _scan(tables: object) -> Callable:
    def scan(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            sizes, hits, found = [], [], []
            for text in part.column("text"):
                words = words_of(text.as_py())
                hit: set[int] = set()
                items: set = set()
                for search in tables.value:
                    for start, having in search.search(words):
                        hit.update(range(start, start + search.length))
                        items |= having
                sizes.append(len(words))
                hits.append(sorted(hit))
                found.append(sorted(x for x in items if x is not None))
            yield pa.RecordBatch.from_arrays(
                [
                    part.column("id"),
                    part.column("print"),
                    pa.array(sizes, pa.int64()),
                    pa.array(hits, pa.list_(pa.int32())),
                    pa.array(found, pa.list_(pa.string())),
                ],
                ["id", "print", "n_words", "hits", "items"],
            )

    return scan


def benchmark_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    id: str = "doc_id",
    text: str = "text",
    item: str = "item_id",
    item_text: str = "text",
    window: int = WINDOW,
    pass_bytes: int = PASS_BYTES,
) -> DataFrame:
    """For each row of ``docs``: its id, ``n_words``, ``hits`` and ``items``.

    ``hits`` are the places of all words, counted from 0, that lie in a run of ``window`` words which a
    benchmark item has too; ``items`` are the ids of those items as strings, each once. An item of fewer
    words is looked for as a whole. Null and empty texts have no words, and an item without id marks
    words but isn't listed. Other columns of ``docs`` are not read.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(id).cast("long").alias("id"), F.col(text).cast("string").alias("text"))
    texts = texts.withColumn("print", F.xxhash64("text"))
    items = benchmark.select(F.col(item).cast("string").alias("item"), F.col(item_text).cast("string").alias("text"))
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    passes = -(-total // pass_bytes) or 1
    found = []
    for n in range(passes):
        own = items.filter(F.pmod(F.xxhash64("item", "text"), F.lit(passes)) == n).collect() if total else []
        tables = spark.sparkContext.broadcast(searchers([tuple(r) for r in own], window))
        found.append(
            texts.mapInArrow(_scan(tables), "id long, print long, n_words long, hits array<int>, items array<string>")
        )
    if passes == 1:
        return found[0].select(F.col("id").alias(id), "n_words", "hits", "items")
    # Rows with hits are few. Equal rows have equal hits, so one of them stands for all.
    rows = found[0].select("id", "print", "n_words")
    some = [f.filter("size(hits) > 0").withColumn("pass", F.lit(n)) for n, f in enumerate(found)]
    hits = some[0]
    for more in some[1:]:
        hits = hits.union(more)
    hits = hits.groupBy("id", "print", "pass").agg(F.first("hits").alias("hits"), F.first("items").alias("items"))
    hits = hits.groupBy("id", "print").agg(
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("hits")))).alias("hits"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"),
    )
    hits = stored(hits.toDF("hit_id", "hit_print", "hits", "items"))
    none = F.array()
    return rows.join(hits, F.expr("id <=> hit_id AND print = hit_print"), "left").select(
        F.col("id").alias(id),
        "n_words",
        F.coalesce("hits", none.cast("array<int>")).alias("hits"),
        F.coalesce("items", none.cast("array<string>")).alias("items"),
    )


def contaminated() -> Column:
    """Whether at least a twentieth of the words lie in benchmark passages."""
    return F.expr("size(hits) > 0 AND 20 * size(hits) >= n_words")


def without_contaminated(docs: DataFrame, benchmark: DataFrame, *, id: str = "doc_id", **options) -> DataFrame:
    """``docs`` without the contaminated ones; their columns are unchanged, and rows without id stay."""
    return without_ids(docs, id, benchmark_passages(docs, benchmark, id=id, **options).filter(contaminated()).select(id))
