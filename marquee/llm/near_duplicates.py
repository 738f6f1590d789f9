"""Groups of near-duplicate documents by SuperMinHash signatures, banding, verification and union-find.

Two documents are linked if their sets of five-word shingles have a Jaccard
similarity of at least 0.75, and grouped if links lead from one to the other.

1. Each text is read once for the size of its shingle set, a fingerprint of the
   set and its band keys. Documents with equal sets form one class, and only a
   class's smallest id goes on, so copies cost nothing further.
   Small sets are too coarse for bands. They are filed under their rarest shingles
   instead, so many that two similar sets always have one of them in common.
2. Classes that share a band (or a rare shingle) are candidates. Each is compared with the smallest
   class of the band, on full sets; that alone settles most bands.
3. In the bands that still hold several groups, all classes of different groups
   are compared, in blocks of bounded size. No pair is written out but for links
   that join two groups.

At the default 32 bands of 4 values, a pair of larger sets at the threshold shares
no band with a chance of 5e-6. No link of a small set is lost.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.components import components
from marquee.llm.superminhash import bands, signatures
from marquee.llm.words import Hasher, Words, batches, distinct, mixed, runs
from marquee.sources.sinks import checkpointed

BATCH_BYTES = 4 << 20
#: Classes of one band that are compared in one block.
BLOCK = 512
#: Sets of up to so many shingles are compared by their rarest ones.
SMALL = 32
#: Counters for how common shingles are; several shingles share one.
COUNTERS = 1 << 20
#: The number of the band that rare shingles stand for.
RARE = -1


def _lists(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values.view(np.int64)))


def _some(sets: Words, chosen: np.ndarray) -> Words:
    """The chosen sets alone."""
    return Words(sets.keys[np.repeat(chosen, sets.counts())], np.concatenate([[0], np.cumsum(sets.counts()[chosen])]))


def _profiles(shingle: int, slots: int, rows: int, listed: int) -> Callable:
    def profile(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = Hasher()
        for part in batches(parts, BATCH_BYTES):
            sets = distinct(runs(hasher.words(part.column("text")), shingle))
            sums = [np.zeros(len(sets.keys) + 1, np.uint64) for _ in range(2)]
            for salt, total in enumerate(sums):
                np.cumsum(mixed(sets.keys + np.uint64(salt + 1)), out=total[1:])
            prints = [(s[sets.offsets[1:]] - s[sets.offsets[:-1]]).view(np.int64) for s in sums]
            sizes = sets.counts()
            large, few = sizes > SMALL, sizes <= listed
            keys = bands(signatures(_some(sets, large), slots), rows)
            yield pa.RecordBatch.from_arrays(
                [
                    part.column("id"),
                    pa.array(sizes),
                    *map(pa.array, prints),
                    _lists(keys.ravel(), np.concatenate([[0], np.cumsum(large * keys.shape[1])])),
                    _lists(_some(sets, few).keys, np.concatenate([[0], np.cumsum(few * sizes)])),
                ],
                ["id", "size", "print_a", "print_b", "bands", "keys"],
            )

    return profile


def _rarest(known, threshold: float) -> Callable:
    percent = round(threshold * 100)

    def rarest(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """As many of each set's rarest shingles as it can have beyond those that any similar set shares, and one more."""
        common: np.ndarray = known.value
        for part in parts:
            sizes = np.asarray(part.column("keys").value_lengths()).astype(np.int64)
            keys = np.asarray(part.column("keys").flatten())
            owner = np.repeat(np.arange(len(sizes)), sizes)
            order = np.lexsort((keys, common[keys % COUNTERS], owner))
            place = np.arange(len(keys)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
            shared = -(-percent * sizes // 100)
            kept = order[place < np.repeat(sizes - shared + 1, sizes)]
            yield pa.RecordBatch.from_arrays([part.column("id").take(pa.array(owner[kept])), pa.array(keys[kept])], ["id", "key"])

    return rarest


def _by_rare_shingles(sets: DataFrame, threshold: float) -> DataFrame:
    """``id`` and ``key`` of small ``sets``, so that any two similar ones have a key in common."""
    counts = sets.select(F.explode("keys").alias("key")).groupBy(F.expr(f"pmod(key, {COUNTERS})").alias("cell")).count().toArrow()
    common = np.zeros(COUNTERS, np.int64)
    common[counts["cell"].to_numpy()] = counts["count"].to_numpy()
    known = sets.sparkSession.sparkContext.broadcast(common)
    return sets.select("id", "keys").mapInArrow(_rarest(known, threshold), "id long, key long")


def _sets(shingle: int) -> Callable:
    def sets_of(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = Hasher()
        for part in batches(parts, BATCH_BYTES):
            sets = distinct(runs(hasher.words(part.column("text")), shingle))
            yield pa.RecordBatch.from_arrays([part.column("id"), _lists(sets.keys, sets.offsets)], ["id", "keys"])

    return sets_of


def _alike(threshold: float) -> Callable:
    percent = round(threshold * 100)

    def alike(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Keeps the pairs whose sets are similar enough."""
        for part in parts:
            (a, a_at), (b, b_at) = (
                (np.asarray(c.flatten()), np.concatenate([[0], np.cumsum(c.value_lengths())]))
                for c in (part.column("a_keys"), part.column("b_keys"))
            )
            kept = []
            for i in range(part.num_rows):
                x, y = a[a_at[i] : a_at[i + 1]], b[b_at[i] : b_at[i + 1]]
                both = np.sort(np.concatenate([x, y]))
                shared = int((both[1:] == both[:-1]).sum())
                kept.append(100 * shared >= percent * (len(both) - shared))
            yield part.select(["a", "b"]).filter(pa.array(kept, pa.bool_()))

    return alike


def _joining(threshold: float) -> Callable:
    percent = round(threshold * 100)

    def joining(block: pa.Table) -> pa.Table:
        """Links between classes of different groups in one block; of the links that join two groups, one."""
        block = block.combine_chunks()
        ids, groups = block["id"].to_numpy(), block["component"].to_numpy()
        names, group = np.unique(groups, return_inverse=True)
        links: list[tuple[int, int]] = []
        if len(names) > 1:
            keys = block["keys"].chunk(0)
            sizes = np.asarray(keys.value_lengths()).astype(np.int64)
            owner = np.repeat(np.arange(len(ids)), sizes)
            _, key, seen = np.unique(np.asarray(keys.flatten()), return_inverse=True, return_counts=True)
            common = seen[key] > 1
            column = np.cumsum(seen > 1)[key[common]] - 1
            owner = owner[common]
            order = np.argsort(column, kind="stable")
            column, owner = column[order], owner[order]
            shared = np.zeros((len(ids), len(ids)), np.float32)
            width = 4096
            for start in range(0, int(column[-1]) + 1 if len(column) else 0, width):
                lo, hi = np.searchsorted(column, [start, start + width])
                has = np.zeros((len(ids), width), np.float32)
                has[owner[lo:hi], column[lo:hi] - start] = 1
                shared += has @ has.T
            shared = np.rint(shared).astype(np.int64)
            linked = 100 * shared >= percent * (sizes[:, None] + sizes[None, :] - shared)
            linked &= group[:, None] < group[None, :]
            a, b = np.nonzero(linked)
            _, first = np.unique(group[a] * len(names) + group[b], return_index=True)
            links = [(int(ids[a[i]]), int(ids[b[i]])) for i in first]
        return pa.table(
            {"a": pa.array([x for x, _ in links], pa.int64()), "b": pa.array([y for _, y in links], pa.int64())}
        )

    return joining


def _labelled(rows: DataFrame, key: str, groups: DataFrame) -> DataFrame:
    """``rows`` with the component of ``key``, which is the key itself where it has no link."""
    found = rows.join(groups.withColumnRenamed("node", key), key, "left")
    return found.withColumn("component", F.coalesce("component", key))


def near_duplicates(
    docs: DataFrame,
    *,
    id: str = "doc_id",
    text: str = "text",
    threshold: float = 0.75,
    shingle: int = 5,
    slots: int = 128,
    rows: int = 4,
) -> DataFrame:
    """One row for each row of ``docs``: its id, ``n_shingles``, ``component_id`` and ``kept``.

    ``component_id`` is the smallest id of the group and ``kept`` marks the row that bears it. A null
    or empty text has no shingles and is a group of its own; a text of fewer words than a shingle is
    one shingle. Rows that share an id are one document of one group. A row without id is kept, with a
    null component. Other columns of ``docs`` are not read.
    """
    texts = docs.select(F.col(id).cast("long").alias("id"), F.col(text).cast("string").alias("text"))
    listed = int(SMALL / threshold)  # no larger set is similar to a small one
    schema = "id long, size long, print_a long, print_b long, bands array<long>, keys array<long>"
    profiles = checkpointed(texts.mapInArrow(_profiles(shingle, slots, rows, listed), schema))
    prints = ["size", "print_a", "print_b"]
    filled = profiles.filter("size > 0 AND id IS NOT NULL")
    classes = filled.groupBy(*prints).agg(F.min("id").alias("class"))
    copies = filled.select("id", *prints).join(classes, prints).filter("id <> class").select("id", "class")

    # A class can only be linked with another through a band or a rare shingle that both have.
    members = filled.join(classes.withColumnRenamed("class", "id"), [*prints, "id"], "left_semi")
    members = members.select("id", F.posexplode("bands").alias("band", "key"))
    rare = _by_rare_shingles(filled.filter(F.col("size") <= listed), threshold)
    rare = rare.join(classes.select(F.col("class").alias("id")), "id", "left_semi").distinct()
    members = members.union(rare.select("id", F.lit(RARE).alias("band"), "key"))
    buckets = members.groupBy("band", "key").agg(F.min("id").alias("low"), F.max("id").alias("high"))
    shared = checkpointed(members.join(buckets.filter("low < high"), ["band", "key"]).select("id", "band", "key", "low"))

    wanted = texts.join(shared.select("id").distinct(), "id", "left_semi")
    sets = checkpointed(wanted.mapInArrow(_sets(shingle), "id long, keys array<long>"))
    pairs = shared.filter("id <> low").select(F.col("low").alias("a"), F.col("id").alias("b")).distinct()
    pairs = pairs.join(sets.toDF("b", "b_keys"), "b").join(sets.toDF("a", "a_keys"), "a")
    links = checkpointed(pairs.select("a", "b", "a_keys", "b_keys").mapInArrow(_alike(threshold), "a long, b long"))

    labelled = _labelled(shared.select("id", "band", "key"), "id", components(links))
    mixed_bands = labelled.groupBy("band", "key").agg(
        F.min("component").alias("low"), F.max("component").alias("high"), F.count("*").alias("n")
    )
    blocks = F.ceil(F.col("n") / BLOCK).cast("int")
    open_rows = labelled.join(mixed_bands.filter("low < high"), ["band", "key"]).select(
        "id", "component", "band", "key", blocks.alias("blocks"), F.expr("pmod(xxhash64(id), blocks)").alias("own")
    )
    open_rows = open_rows.withColumn("other", F.explode(F.expr("sequence(0, blocks - 1)")))
    open_rows = open_rows.select(
        "id", "component", "band", "key", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j")
    )
    # Written here, so that no task has to run the Python of two steps at once.
    late = checkpointed(
        open_rows.join(sets, "id")
        .groupBy("band", "key", "i", "j")
        .applyInArrow(_joining(threshold), "a long, b long")
    )
    groups = components(reduce(DataFrame.union, [links, late, copies]))
    found = _labelled(profiles.select("id", "size"), "id", groups)
    return found.select(
        F.col("id").alias(id),
        F.col("size").alias("n_shingles"),
        F.col("component").alias("component_id"),
        F.expr("id IS NULL OR id = component").alias("kept"),
    )


def without_near_duplicates(docs: DataFrame, *, id: str = "doc_id", text: str = "text", **options) -> DataFrame:
    """``docs`` with one document of each group of near-duplicates; its columns are unchanged."""
    dropped = near_duplicates(docs, id=id, text=text, **options).filter("NOT kept").select(F.col(id).alias("dropped_id"))
    return docs.join(dropped, docs[id] == dropped["dropped_id"], "left_anti")
