"""Quality rules for documents: gradient-boosted trees over statistics of the text.

The trees learn from labelled documents which texts are fit for training. More
symbols, repeated lines, repeated passages or words typical of unfit texts never
improve a score: the trees are constrained to be monotonic in them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.boosted_trees import BoostedTrees, fit
from marquee.llm.words import Hasher, Words, batches, mixed, runs, text_bytes

BATCH_BYTES = 4 << 20
SYMBOLS = b"#*$%&|<>"
#: Each statistic of a text, and whether the score must not fall (1) or rise (-1) with it.
FEATURES = {
    "log_words": 0,
    "word_length": 0,
    "symbols": -1,
    "duplicate_lines": -1,
    "repeated_words": -1,
    "capitals": 0,
    "digits": 0,
    "marks": 0,
    "line_words": 0,
    "unfit_words": -1,
}
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def _in(chars: bytes) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(chars)] = True
    return table


_SYMBOL = _in(SYMBOLS)
_CAPITAL, _DIGIT = _in(bytes(range(0x41, 0x5B))), _in(b"0123456789")
_ASCII_MARK = _in(bytes(c for c in range(0x21, 0x7F) if not chr(c).isalnum()))
_FIRST_BYTE = np.array([c & 0xC0 != 0x80 for c in range(256)])


def _repeated(keys: np.ndarray) -> np.ndarray:
    """Which keys occur more than once."""
    order = np.sort(keys)
    return np.isin(keys, np.unique(order[1:][order[1:] == order[:-1]]))


def _per_text(words: Words) -> np.ndarray:
    """Keys that differ between texts."""
    return mixed(words.keys + mixed(words.texts().astype(np.uint64)))


class Statistics:
    """Counts and features of a column of texts."""

    def __init__(self, unfit: np.ndarray):
        self.unfit = unfit
        self.words, self.lines = Hasher(fold=False), Hasher(b"\n", fold=False)
        self.folded = Hasher()

    def of(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, starts = text_bytes(texts)
        words = self.words.words(texts)
        n_words = words.counts()

        def count(flags: np.ndarray) -> np.ndarray:
            return np.diff(np.concatenate([[0], np.cumsum(flags)])[starts])

        symbols = count(_SYMBOL[data])
        chars = count(self.words.in_word[data] & _FIRST_BYTE[data])

        # Lines that repeat an earlier one of the same text; blank ones don't count.
        lines = self.lines.words(texts)
        first, end = self.lines.spans(data, starts)
        filled = np.concatenate([[0], np.cumsum(self.words.in_word[data])])
        filled = filled[end] > filled[first]
        keys, owner = _per_text(lines)[filled], lines.texts()[filled]
        again = np.ones(len(keys), bool)
        again[np.unique(keys, return_index=True)[1]] = False
        duplicates = np.bincount(owner[again], minlength=len(n_words))

        windows = runs(words)
        twice = _repeated(_per_text(windows))
        owner = windows.texts()
        at = words.offsets[owner] + np.arange(len(owner)) - windows.offsets[owner]
        edge = np.zeros(len(words.keys) + 5, np.int64)
        at = at[twice]
        np.add.at(edge, at, 1)
        np.add.at(edge, at + 5, -1)
        covered = np.concatenate([[0], np.cumsum(np.cumsum(edge)[: len(words.keys)] > 0)])
        repeated = np.diff(covered[words.offsets])

        unfit = np.concatenate([[0], np.cumsum(np.isin(self.folded.words(texts).keys, self.unfit))])
        counts = np.stack([n_words, chars, symbols, duplicates, repeated], axis=1)
        n, c = np.maximum(n_words, 1), np.maximum(chars, 1)
        n_lines = np.maximum(lines.counts(), 1)
        features = np.stack(
            [
                np.log1p(n_words),
                chars / n,
                symbols / c,
                duplicates / n_lines,
                repeated / n,
                count(_CAPITAL[data]) / c,
                count(_DIGIT[data]) / c,
                count(_ASCII_MARK[data]) / c,
                n_words / n_lines,
                np.diff(unfit[words.offsets]).astype(float),
            ],
            axis=1,
        )
        return counts, features


@dataclass(frozen=True)
class QualityModel:
    trees: BoostedTrees
    unfit: np.ndarray
    threshold: float = 0.0

    def fits(self, features: np.ndarray) -> np.ndarray:
        return self.trees.score(features) >= self.threshold


def _words_by_label(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each word of the texts with the number of fit and unfit texts that have it."""
    hasher = Hasher()
    for part in batches(parts, BATCH_BYTES):
        words = hasher.words(part.column("text"))
        fit_text = np.asarray(part.column("fit"))[words.texts()]
        _, first = np.unique(_per_text(words), return_index=True)
        keys, at = np.unique(words.keys[first], return_inverse=True)
        fits = np.bincount(at, fit_text[first], len(keys)).astype(np.int64)
        yield pa.RecordBatch.from_arrays(
            [pa.array(keys.view(np.int64)), pa.array(fits), pa.array(np.bincount(at, minlength=len(keys)) - fits)],
            ["key", "fit", "unfit"],
        )


def _features(unfit: np.ndarray) -> Callable:
    def features(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        statistics = Statistics(unfit)
        for part in batches(parts, BATCH_BYTES):
            _, found = statistics.of(part.column("text"))
            yield pa.RecordBatch.from_arrays(
                [part.column("fit"), pa.array(list(found), pa.list_(pa.float64()))], ["fit", "features"]
            )

    return features


def train(
    docs: DataFrame, labels: DataFrame, *, id: str = "doc_id", text: str = "text", sample: int = 20_000
) -> QualityModel | None:
    """Fit a model on at most ``sample`` labelled documents, chosen by a hash of their ids; None without both kinds.

    ``labels`` has ``quality`` (1 for good) and ``toxic`` (1 for toxic); documents are fit for training if
    they are good and not toxic. Half of the sample shows which words are typical of unfit texts, the
    other half trains the trees.
    """
    fit_label = F.expr("int(quality = 1 AND coalesce(toxic, 0) = 0)")
    chosen = labels.filter(f"`{id}` IS NOT NULL AND quality IS NOT NULL").select(
        F.col(id).alias("label_id"), fit_label.alias("fit")
    )
    chosen = chosen.orderBy(F.xxhash64("label_id"), "label_id").limit(sample)
    texts = docs.select(F.col(id).alias("own_id"), F.col(text).cast("string").alias("text"))
    texts = texts.join(F.broadcast(chosen), F.col("own_id") == F.col("label_id"))
    texts = texts.select("text", "fit", F.expr("pmod(hash(label_id), 2)").alias("half"))
    words = texts.filter("half = 0").select("text", "fit").mapInArrow(_words_by_label, "key long, fit long, unfit long")
    totals = texts.filter("half = 0").agg(F.sum("fit"), F.sum(1 - F.col("fit"))).first()
    if not totals[0] or not totals[1]:
        return None
    # Shares bound their number: a text has only so many words.
    words = words.groupBy("key").agg(F.sum("fit").alias("fit"), F.sum("unfit").alias("unfit"))
    typical = f"unfit >= greatest(3, {totals[1] / 200}) AND unfit / {totals[1]} > 20 * (fit + 0.5) / {totals[0]}"
    unfit = np.sort(np.array([r[0] for r in words.filter(typical).select("key").collect()], np.int64).view(np.uint64))
    rows = texts.filter("half = 1").select("text", "fit").mapInArrow(_features(unfit), "fit int, features array<double>")
    rows = rows.collect()
    known = np.array([r[0] for r in rows], float)
    if len(set(known)) < 2:
        return None
    return QualityModel(fit(np.array([r[1] for r in rows]), known, np.array(list(FEATURES.values()))), unfit)


def quality(docs: DataFrame, model: QualityModel | None, *, id: str = "doc_id", text: str = "text") -> DataFrame:
    """For each row of ``docs``: its id, the counts named in ``COUNTS``, and ``fit``, the verdict of the model.

    Words stand between white space. ``word_chars`` is the number of code points in words, ``n_symbols`` that of
    the characters ``#*$%&|<>``, ``n_dup_lines`` the lines with a word that equal an earlier one, and
    ``n_repeat_words`` the words that lie in a run of five words found more than once in the text. A null text
    is empty. Without a model every text is fit. Other columns of ``docs`` are not read.
    """

    def judged(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        statistics = Statistics(model.unfit if model else np.empty(0, np.uint64))
        for part in batches(parts, BATCH_BYTES):
            counts, features = statistics.of(part.column("text"))
            fits = model.fits(features) if model else np.ones(part.num_rows, bool)
            yield pa.RecordBatch.from_arrays(
                [part.column("id"), *(pa.array(c.astype(np.int64)) for c in counts.T), pa.array(fits)],
                ["id", *COUNTS, "fit"],
            )

    texts = docs.select(F.col(id).cast("long").alias("id"), F.col(text).cast("string").alias("text"))
    schema = "id long, " + ", ".join(f"{c} long" for c in COUNTS) + ", fit boolean"
    return texts.mapInArrow(judged, schema).withColumnRenamed("id", id)
