"""Token ids of whole texts, cut into pieces that fit a training sequence."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.words import batches

BATCH_BYTES = 4 << 20
#: After so many new words a task forgets those that it hasn't met since the last time.
REMEMBERED = 200_000


#: Letters with one lower-case form and no decomposition to undo, then ASCII marks other than apostrophes.
_PLAIN = re.compile(r"([a-zß-öø-ÿ]+)([!-&(-/:-@\[-`{-~]*)")
#: Byte-level vocabularies write printable Latin-1 bytes as they are and the others, in order, from U+0100 on.
_PRINTABLE = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
_LETTERS = {b: chr(b) for b in _PRINTABLE} | {
    b: chr(0x100 + n) for n, b in enumerate(b for b in range(256) if b not in _PRINTABLE)
}


class WordTokenizer(dict):
    """Token ids of white-space separated words, remembered: most words of a text recur.

    Right for byte-level BPE vocabularies that ignore case, drop white space and split letters from other
    marks; the ids of a text are then those of its words in order. Plain words go straight to the BPE
    model, all others through the whole tokenizer.
    """

    def __init__(self, file: str, remembered: int = REMEMBERED):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(file)
        self.model = self.tokenizer.model
        self.remembered = remembered
        self.older: dict[bytes, bytes] = {}
        self.marks = {"": b""}

    def _plain(self, part: str) -> bytes:
        if not part.isascii():
            part = part.encode().decode("latin-1").translate(_LETTERS)
        return b"".join([t.id.to_bytes(4, "little") for t in self.model.tokenize(part)])

    def __missing__(self, word: bytes) -> bytes:
        found = self.older.get(word)
        if found is None:
            text = word.decode()
            if plain := _PLAIN.fullmatch(text):
                letters, marks = plain.groups()
                if marks not in self.marks:
                    if len(self.marks) > 10_000:
                        self.marks = {"": b""}
                    self.marks[marks] = self._plain(marks)
                found = self._plain(letters) + self.marks[marks]
            else:
                found = np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        self[word] = found
        return found

    def encode(self, text: bytes) -> bytes:
        """The ids of a UTF-8 text as little-endian unsigned 32-bit numbers."""
        if len(self) > self.remembered:
            self.older = dict(self)
            self.clear()
        # Names of special tokens, such as <|end|>, are told by their case. Some letters compose with a mark only
        # in lower case; all such marks, from U+0300 to U+036F, begin with one of two bytes.
        cased = b"<" in text or b"\xcc" in text or b"\xcd" in text
        return b"".join(map(self.__getitem__, (text if cased else text.lower()).split()))

    def forget(self) -> None:
        self.clear()
        self.older = {}


@lru_cache(maxsize=1)
def _tokenizer(file: str) -> WordTokenizer:
    """Kept by a worker process from one task to the next, but not the words it knows: other stages need the memory."""
    return WordTokenizer(file)


def _pieces(file: str, capacity: int, end: int) -> Callable:
    def pieces(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import os

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        tokenizer = _tokenizer(SparkFiles.get(file))
        last, size = np.array([end], "<u4").tobytes(), 4 * capacity
        for part in batches(parts, BATCH_BYTES):
            texts = part.column("text").fill_null("").cast(pa.binary()).to_pylist()
            rows = [
                (id, at // size, at // 4, min(size, len(ids) - at) // 4, ids[at : at + size])
                for id, ids in zip(part.column("id").to_pylist(), (tokenizer.encode(x) + last for x in texts), strict=True)
                for at in range(0, len(ids), size)
            ]
            kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary())
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, kind) for c, kind in zip(zip(*rows, strict=True), kinds, strict=True)],
                ["id", "piece", "start", "length", "ids"],
            )
        tokenizer.forget()

    return pieces


def token_pieces(
    docs: DataFrame, tokenizer_file: str, *, id: str = "doc_id", text: str = "text", capacity: int = 2048, end: int = 0
) -> DataFrame:
    """The pieces of each row's text: its id, ``piece`` from 0, ``start``, ``length`` and ``ids``.

    A text's token ids are followed by the id ``end``. Only a text with more than ``capacity`` ids is cut;
    all its pieces but the last are full. ``ids`` holds little-endian unsigned 32-bit numbers. A null text
    is empty and has the one id ``end``. ``tokenizer_file`` is a file of the tokenizers library on the
    driver, sent to the tasks by Spark; see ``WordTokenizer`` for the kinds that it suits. Other columns
    of ``docs`` are not read.
    """
    spark = docs.sparkSession
    spark.sparkContext.addFile(tokenizer_file)
    texts = docs.select(F.col(id).cast("long").alias("id"), F.col(text).cast("string").alias("text"))
    name = tokenizer_file.rstrip("/").rpartition("/")[2]
    found = texts.mapInArrow(
        _pieces(name, capacity, end), "id long, piece int, start long, length long, ids binary"
    )
    return found.withColumnRenamed("id", id)
