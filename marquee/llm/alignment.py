"""Tokens of one tokenizer set against those of another on the same texts, by interval coalescing.

Every token is an interval of the text's bytes. The intervals of both tokenizers are sorted by start, with
the running maximum of their ends; where a start reaches it, nothing reaches over and a new group begins. A
group is thus the shortest stretch that both cut out of the text, however their tokens overlap within. Tokens
of a group that end at the same byte are linked. Counted over a whole corpus, links tell which token of one
vocabulary stands for which of the other, as is needed to carry embeddings or token scores over.

Two tokens can end together only if one's bytes are an ending of the other's. There are thus at most as many
different links as both vocabularies have bytes, whatever the corpus, so their counts fit every task.
"""

from __future__ import annotations

import json
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from marquee.llm.token_counts import BYTE_LETTERS, LONG, REMEMBERED, MergeTable
from marquee.llm.words import batches

BATCH_BYTES = 256 << 10
LINK_BYTES = 4 << 20


class Vocabulary(NamedTuple):
    """The bytes of each token, and how many they are."""

    tokens: list[bytes]
    sizes: np.ndarray


def _vocabulary(tokens: list[bytes]) -> Vocabulary:
    return Vocabulary(tokens, np.fromiter(map(len, tokens), np.int64, len(tokens)))


class WordIds(dict):
    """Ids of each word met lately, as 32-bit numbers."""

    def __init__(self, file: str, tokenizer):
        self.split = MergeTable(file).split
        self.model = tokenizer.model
        self.older: dict[str, bytes] = {}

    def __missing__(self, word: str) -> bytes:
        found = self.older.get(word)
        if found is None:
            letters = word.encode().decode("latin-1").translate(BYTE_LETTERS)
            found = array("i", [token.id for token in self.model.tokenize(letters)]).tobytes()
        if len(word) <= LONG:
            self[word] = found
        return found

    def encode(self, text: str) -> np.ndarray:
        if len(self) > REMEMBERED:
            self.older = dict(self)
            self.clear()
        return np.frombuffer(b"".join(map(self.__getitem__, self.split(text))), np.int32)


class Aligner:
    """A byte-level vocabulary of the tokenizers library (a) and one of pieces of sentencepiece (b)."""

    def __init__(self, byte_file: str, piece_file: str):
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        first = Tokenizer.from_file(byte_file)
        with open(byte_file, encoding="utf-8") as f:
            added = {t["id"]: t["content"].encode() for t in json.load(f)["added_tokens"]}
        letters = {ord(c): b for b, c in BYTE_LETTERS.items()}
        names = (first.id_to_token(n) or "" for n in range(first.get_vocab_size()))
        self.of_a = _vocabulary([added.get(n) or name.translate(letters).encode("latin-1") for n, name in enumerate(names)])
        self.words = WordIds(byte_file, first)
        self.b = SentencePieceProcessor(model_file=piece_file)
        pieces = range(self.b.get_piece_size())
        self.of_b = _vocabulary(
            [
                bytes([int(self.b.id_to_piece(n)[3:-1], 16)])
                if self.b.is_byte(n)
                else self.b.id_to_piece(n).replace("▁", " ").encode()
                for n in pieces
            ]
        )
        #: Written ids, by what follows: another of the same tokenizer, those of the other one, a group, nothing.
        self.width = max(len(self.of_a.tokens), len(self.of_b.tokens))
        self.written = [f"{n}{mark}" for mark in (",", "|", ";", "") for n in range(self.width)]

    def encode(self, texts: list[str]) -> list[tuple[np.ndarray, np.ndarray]]:
        """Ids of both tokenizers for a space and each text; none where the bytes of either differ from that."""
        found, none = [], np.empty(0, np.int64)
        for text, b in zip(texts, self.b.encode(texts, num_threads=1), strict=True):
            whole = f" {text}"
            a = self.words.encode(whole)
            size = int(self.of_a.sizes[a].sum())
            spelt = b"".join(map(self.of_b.tokens.__getitem__, b))
            same = text and size == len(spelt) and spelt == whole.encode()
            found.append((a.astype(np.int64), np.array(b, np.int64)) if same else (none, none))
        return found

    def forget(self) -> None:
        self.words.clear()
        self.words.older = {}


def groups(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The order of intervals by start, and for each one in that order the number of its group."""
    order = np.lexsort((ends, starts))
    reached = np.maximum.accumulate(ends[order])
    number = np.zeros(len(order), np.int64)
    np.cumsum(starts[order][1:] >= reached[:-1], out=number[1:])
    return order, number


def aligned(aligner: Aligner, a: np.ndarray, b: np.ndarray) -> tuple[int, str, np.ndarray]:
    """Number of groups, the groups in writing, and linked ids, a token of the first in the upper 32 bits."""
    if not len(a):
        return 0, "", np.empty(0, np.int64)
    sizes = np.concatenate([aligner.of_a.sizes[a], aligner.of_b.sizes[b]])
    ends = np.concatenate([np.cumsum(sizes[: len(a)]), np.cumsum(sizes[len(a) :])])
    order, number = groups(ends - sizes, ends)
    side = order >= len(a)
    within = np.lexsort((order, number))  # by group, then the first tokenizer's before the other's
    order, number, side = order[within], number[within], side[within]
    mark = np.full(len(order), 3)
    mark[:-1] = np.where(number[1:] != number[:-1], 2, side[1:] != side[:-1])
    written = "".join(map(aligner.written.__getitem__, (np.concatenate([a, b])[order] + mark * aligner.width).tolist()))
    _, own, other = np.intersect1d(ends[: len(a)], ends[len(a) :], assume_unique=True, return_indices=True)
    return int(number[-1]) + 1, written, a[own] << 32 | b[other]


@lru_cache(maxsize=1)
def _aligner(byte_file: str, piece_file: str) -> Aligner:
    return Aligner(byte_file, piece_file)


def _alignments(byte_file: str, piece_file: str) -> Callable:
    def alignments(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(SparkFiles.get(byte_file), SparkFiles.get(piece_file))
        for part in batches(parts, BATCH_BYTES):
            texts = [x.decode(errors="replace") for x in part.column("text").fill_null("").cast(pa.binary()).to_pylist()]
            ids = aligner.encode(texts)
            number, written, links = zip(*(aligned(aligner, *own) for own in ids), strict=True)
            yield pa.RecordBatch.from_arrays(
                [
                    part.column("id"),
                    pa.array((len(a) for a, _ in ids), pa.int64()),
                    pa.array((len(b) for _, b in ids), pa.int64()),
                    pa.array(number, pa.int64()),
                    pa.array(written, pa.string()),
                    pa.array((x.astype("<i8").tobytes() for x in links), pa.binary()),
                ],
                ["id", "n_a", "n_b", "n_groups", "groups", "links"],
            )
        aligner.forget()

    return alignments


def token_alignments(
    docs: DataFrame, byte_file: str, piece_file: str, *, id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """For each row of ``docs``: its id, ``n_a`` and ``n_b`` tokens, ``n_groups``, ``groups`` and ``links``.

    ``byte_file`` is a byte-level vocabulary of the tokenizers library (a), ``piece_file`` a model of
    sentencepiece that puts a space before a text (b); both are files on the driver, sent to the tasks by Spark.
    The first one gets that space, too. Names of special tokens in a text are plain text. ``groups`` lists ids in
    order, as in ``a1,a2|b1;a3|b2,b3``. ``links`` holds a little-endian long for each link, with the first
    tokenizer's id in its upper half. Null and empty texts have no tokens, nor have texts that one of the
    tokenizers changes, so that its tokens' bytes differ. Other columns of ``docs`` are not read.
    """
    names = []
    for file in (byte_file, piece_file):
        docs.sparkSession.sparkContext.addFile(file)
        names.append(file.rstrip("/").rpartition("/")[2])
    texts = docs.select(F.col(id).cast("long").alias("id"), F.col(text).cast("string").alias("text"))
    schema = "id long, n_a long, n_b long, n_groups long, groups string, links binary"
    return texts.mapInArrow(_alignments(*names), schema).withColumnRenamed("id", id)


def _all_links(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The links of all rows, and how many each row has."""
    values = column.fill_null(b"").to_pylist()
    return np.frombuffer(b"".join(values), "<i8").astype(np.int64), np.fromiter((len(x) // 8 for x in values), np.int64, len(values))


def _counted(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    links, counts = np.empty(0, np.int64), np.empty(0, np.int64)
    for part in batches(parts, LINK_BYTES, "link"):
        new, often = np.unique(_all_links(part.column(0))[0], return_counts=True)
        links, place = np.unique(np.concatenate([links, new]), return_inverse=True)
        counts = np.bincount(place, np.concatenate([counts, often]), len(links)).astype(np.int64)
    yield pa.RecordBatch.from_arrays([pa.array(links), pa.array(counts)], ["link", "count"])


def link_counts(alignments: DataFrame, *, links: str = "links") -> DataFrame:
    """How often each pair of tokens is linked in all ``alignments``: ``a``, ``b``, ``count`` and ``best``.

    ``best`` marks the pairs that are the most frequent of their ``b``, all of them where some are equally so.
    The table has no more rows than the two vocabularies have bytes.
    """
    found = alignments.select(F.col(links).alias("link")).mapInArrow(_counted, "link long, count long").groupBy("link").agg(F.sum("count").alias("count"))
    pairs = found.selectExpr("shiftright(link, 32) AS a", "link & 4294967295 AS b", "count")
    most = pairs.groupBy("b").agg(F.max("count").alias("most"))
    return pairs.join(most, "b").selectExpr("a", "b", "count", "count = most AS best")


def with_link_counts(alignments: DataFrame, counts: DataFrame, *, links: str = "links") -> DataFrame:
    """``alignments`` with ``n_links`` and, from ``counts``, ``n_best`` links that are the best of their b and the ``count_sum`` of all.

    ``counts`` are those of ``link_counts``. Columns of these names are replaced.
    """
    table = counts.selectExpr("shiftleft(a, 32) | b AS link", "count", "best").toArrow()
    order = np.argsort(table["link"].to_numpy())
    known = alignments.sparkSession.sparkContext.broadcast(
        tuple(table[name].to_numpy()[order] for name in ("link", "count", "best"))
    )
    new = ["n_links", "n_best", "count_sum"]
    kept = [c for c in alignments.columns if c not in new]

    def summed(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        link, count, best = known.value
        for part in batches(parts, LINK_BYTES, links):
            own, sizes = _all_links(part.column(kept.index(links)))
            place = np.searchsorted(link, own)
            ends = np.cumsum(sizes)
            sums = [np.concatenate([[0], np.cumsum(x[place])]) for x in (best.astype(np.int64), count)]
            columns = [sizes, *(s[ends] - s[ends - sizes] for s in sums)]
            yield pa.RecordBatch.from_arrays([*part.columns, *(pa.array(c, pa.int64()) for c in columns)], [*part.schema.names, *new])

    rows = alignments.select(*kept)
    return rows.mapInArrow(summed, StructType([*rows.schema, *(StructField(name, LongType()) for name in new)]))
