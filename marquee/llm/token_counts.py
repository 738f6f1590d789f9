"""How many tokens texts have, by byte-pair merging with a heap and a linked list.

A word starts as one symbol a byte. The adjacent pair of lowest rank is popped and
merged until no known pair is left; every merge makes the word one symbol shorter, so
its count is its bytes less its merges, and no token ids are ever written. Words recur,
so a task remembers the counts of those it has met lately.
"""

from __future__ import annotations

import heapq
import json
from collections.abc import Callable, Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.words import batches

BATCH_BYTES = 4 << 20
#: A task forgets words that it hasn't met since it last learnt so many new ones; it remembers none longer than LONG.
REMEMBERED = 200_000
LONG = 64
#: Words of byte-level vocabularies: endings after an apostrophe, letters, digits, other marks, white space.
_WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Byte-level vocabularies write printable Latin-1 bytes as they are and the others, in order, from U+0100 on.
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
BYTE_LETTERS = {b: chr(b) for b in _PRINTABLE} | {
    b: chr(0x100 + n) for n, b in enumerate(b for b in range(256) if b not in _PRINTABLE)
}


class MergeTable:
    """The merges of a byte-level vocabulary file of the tokenizers library, and how it splits texts into words."""

    def __init__(self, file: str):
        import regex
        from tokenizers import Tokenizer

        with open(file, encoding="utf-8") as f:
            config = json.load(f)
        model, splitter = config["model"], config["pre_tokenizer"]
        if model["type"] != "BPE" or model.get("ignore_merges") or config["normalizer"] or splitter["type"] != "ByteLevel":
            raise ValueError("not a plain byte-level vocabulary")
        if splitter["add_prefix_space"] or any(t["lstrip"] or t["rstrip"] or t["single_word"] for t in config["added_tokens"]):
            raise ValueError("added tokens or texts take in white space")
        number = model["vocab"]
        self.bytes = [number[BYTE_LETTERS[b]] for b in range(256)]
        pairs = (pair.split(" ") if isinstance(pair, str) else pair for pair in model["merges"])
        #: From a pair of symbols to its rank and the symbol it becomes, each in 32 bits.
        self.merges = {number[a] << 32 | number[b]: rank << 32 | number[a + b] for rank, (a, b) in enumerate(pairs)}
        added = sorted((t["content"] for t in config["added_tokens"]), key=len, reverse=True)
        self.added = regex.compile("|".join(map(regex.escape, added))) if added else None
        self.words = regex.compile(_WORDS)
        self.splitter = Tokenizer.from_file(file).pre_tokenizer
        self.plain: set[str] = set()
        self.newer: set[str] = set()

    def symbols_left(self, word: str) -> int:
        """How many symbols of a word remain once no adjacent pair can be merged."""
        symbols = [self.bytes[b] for b in word.encode()]
        left = len(symbols)
        if left < 2:
            return left
        after, before = list(range(1, left + 1)), list(range(-1, left - 1))
        symbols.append(-1)  # the end, which forms no pair
        merges, queue = self.merges, []
        for at in range(left - 1):
            known = merges.get(symbols[at] << 32 | symbols[at + 1])
            if known is not None:
                queue.append(known >> 32 << 32 | at)
        heapq.heapify(queue)
        while queue:
            lowest = heapq.heappop(queue)
            at = lowest & 0xFFFFFFFF
            partner = after[at]
            known = merges.get(symbols[at] << 32 | symbols[partner]) if symbols[at] >= 0 else None
            if known is None or known >> 32 != lowest >> 32:
                continue  # one of the two has been merged since
            symbols[at], symbols[partner] = known & 0xFFFFFFFF, -1
            left -= 1
            after[at] = end = after[partner]
            if symbols[end] >= 0:
                before[end] = at
                known = merges.get(symbols[at] << 32 | symbols[end])
                if known is not None:
                    heapq.heappush(queue, known >> 32 << 32 | at)
            start = before[at]
            if start >= 0:
                known = merges.get(symbols[start] << 32 | symbols[at])
                if known is not None:
                    heapq.heappush(queue, known >> 32 << 32 | start)
        return left

    def _agree(self, c: str) -> bool:
        """Whether both libraries take a character for the same kind: they may know different versions of Unicode."""
        probe = f"a{c}1{c}!{c}"
        return [m.span() for m in self.words.finditer(probe)] == [at for _, at in self.splitter.pre_tokenize_str(probe)]

    def split(self, text: str) -> list[str]:
        if not text.isascii():
            used = set(text)
            for c in used - self.plain - self.newer:
                (self.plain if self._agree(c) else self.newer).add(c)
            if not used.isdisjoint(self.newer):
                return [text[a:b] for _, (a, b) in self.splitter.pre_tokenize_str(text)]
        return self.words.findall(text)


class WordCounts(dict):
    """Tokens of each word met lately."""

    def __init__(self, table: MergeTable):
        self.table = table
        self.older: dict[str, int] = {}

    def __missing__(self, word: str) -> int:
        found = self.older.get(word) or self.table.symbols_left(word)
        if len(word) <= LONG:
            self[word] = found
        return found

    def count(self, text: str) -> int:
        if len(self) > REMEMBERED:
            self.older = dict(self)
            self.clear()
        split, added = self.table.split, self.table.added
        if added is None or not added.search(text):
            return sum(map(self.__getitem__, split(text)))
        parts = added.split(text)
        return len(parts) - 1 + sum(self[word] for part in parts for word in split(part))


@lru_cache(maxsize=1)
def _merge_table(file: str) -> MergeTable:
    return MergeTable(file)


def _counts(file: str) -> Callable:
    def counts(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = WordCounts(_merge_table(SparkFiles.get(file)))
        for part in batches(parts, BATCH_BYTES):
            texts = part.column("text").fill_null("").cast(pa.binary()).to_pylist()
            yield pa.RecordBatch.from_arrays(
                [
                    part.column("id"),
                    pa.array(map(len, texts), pa.int64()),
                    pa.array((known.count(text.decode(errors="replace")) for text in texts), pa.int64()),
                ],
                ["id", "n_bytes", "n_tokens"],
            )

    return counts


def token_counts(docs: DataFrame, tokenizer_file: str, *, id: str = "doc_id", text: str = "text") -> DataFrame:
    """For each row of ``docs``: its id, ``n_bytes`` of UTF-8 and ``n_tokens``, as the tokenizers library counts them.

    Nothing is added to a text, but names of added tokens in it are one token each. A null text is empty and
    has none. ``tokenizer_file`` is a byte-level BPE vocabulary of that library on the driver, sent to the
    tasks by Spark. Repeated rows are counted each. Other columns of ``docs`` are not read.
    """
    docs.sparkSession.sparkContext.addFile(tokenizer_file)
    texts = docs.select(F.col(id).cast("long").alias("id"), F.col(text).cast("string").alias("text"))
    name = tokenizer_file.rstrip("/").rpartition("/")[2]
    return texts.mapInArrow(_counts(name), "id long, n_bytes long, n_tokens long").withColumnRenamed("id", id)
