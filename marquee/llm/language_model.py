"""Log-probabilities of texts under a word trigram model, kept as a weighted backoff automaton.

The automaton has a state for each word and each pair of words of the training texts,
reached by reading them, and a root. A state has an arc for each word that followed it
there. For any other word it has a failure arc, which reads nothing and leads to the
state of one word less; the root has an arc for every word. Reading a text from left to
right carries the state along and adds up the weights of the arcs taken. Weights are
smoothed so that the probabilities of all continuations of a state sum to one:

    p(w)       = (c(w) + 0.1) / (N + 0.1 * (V + 1))
    p(w | h)   = (c(h w) + m * p(w)) / (c(h) + m)
    p(w | g h) = (c(g h w) + m * p(w | h)) / (c(g h) + m)

so the failure arc of a state seen c times weighs m / (c + m).

The model of a large corpus fits no single machine, so no task ever has all of it.
Texts are dealt into blocks of bounded size. Each block counts its own runs of one to
three words; the counts are summed over all blocks, by shares of the keys; and each block
gets back what the others add to its own counts, in the order of its keys. That is the
part of the automaton that its texts can reach, with exactly the weights of the whole.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.llm.storage import stored
from marquee.llm.words import Hasher, mixed

#: Bytes of text in a block, about.
BLOCK_BYTES = 8 << 20
#: Tokens whose arcs are turned into Python numbers at once.
STEP = 1 << 16
# Keys of words come first, then those of pairs, then those of three words. Those of longer runs end in a zero
# byte, which takes no space when sent: of 10 billion runs, about one in 3 million shares its key with another.
_PAIRS, _TRIPLES = np.uint64(1 << 61), np.uint64(1 << 63)
_END = np.uint64(0x0B0A7C2D4C957F2C)
_SPREAD = np.uint64(0x9E3779B97F4A7C15)
_SENT = ~np.uint64(0xFF)


def _packed(numbers: np.ndarray) -> bytes:
    """64-bit numbers, all their first bytes first and so on: bytes that are mostly zero take no space."""
    planes = np.ascontiguousarray(numbers.astype("<u8").view(np.uint8).reshape(-1, 8).T)
    return pa.compress(planes.tobytes(), codec="zstd", asbytes=True)


def _unpacked(data: bytes, size: int) -> np.ndarray:
    planes = np.frombuffer(pa.decompress(data, size * 8, codec="zstd"), np.uint8).reshape(8, size)
    return np.ascontiguousarray(planes.T).view("<u8").ravel()


class Block:
    """Runs of one, two and three words in the texts of one block: ``keys`` in order, and their own ``counts``.

    ``ends[k][i]`` is the place in both of the run of k + 1 words that ends with token i. Where the text has too
    few words before it, that is the place after the last key, whose count is always 0.
    """

    def __init__(self, texts: pa.Array, learn: np.ndarray):
        words = Hasher().words(texts)
        tokens = np.insert(words.keys >> np.uint64(3), words.offsets[1:], _END)
        self.starts = words.offsets + np.arange(len(words.offsets))
        lengths = np.diff(self.starts)
        learned = np.repeat(learn, lengths)
        before = np.arange(len(tokens)) - np.repeat(self.starts[:-1], lengths)
        pairs, triples = np.zeros_like(tokens), np.zeros_like(tokens)
        pairs[1:] = mixed(tokens[:-1] * _SPREAD + tokens[1:])
        triples[2:] = mixed(pairs[1:-1] * _SPREAD + tokens[2:])
        keys, counts, self.ends = [], [], []
        pairs = (_PAIRS + pairs % (_TRIPLES - _PAIRS)) & _SENT
        triples = (_TRIPLES + (triples >> np.uint64(1))) & _SENT
        for n, runs in enumerate((tokens, pairs, triples)):
            whole = before >= n
            found, at = np.unique(runs[whole], return_inverse=True)
            counts.append(np.bincount(at[learned[whole]], minlength=len(found)))
            ends = np.full(len(tokens), -1, np.int32)
            ends[whole] = at + sum(map(len, keys))
            keys.append(found)
            self.ends.append(ends)
        self.keys, self.counts = np.concatenate(keys), np.concatenate([*counts, [0]])
        for ends in self.ends:
            ends[ends < 0] = len(self.keys)

    def scores(self, types: int, tokens: int, weight: float) -> dict[str, np.ndarray]:
        """Figures of each text, once ``counts`` are those of all blocks."""
        one, two, three = (self.counts[ends] for ends in self.ends)
        last, state = np.roll(one, 1), np.roll(two, 1)  # how often the states of one and two words were seen
        root = (one + 0.1) / (tokens + 0.1 * (types + 1))
        pair = (two + weight * root) / (last + weight)
        triple = (three + weight * pair) / (state + weight)
        known = (one > 0).astype(np.int8)
        longest = known + (two > 0) + (three > 0)  # words of the longest run with an arc that ends here
        arcs = [np.log10(p) for p in (root, pair, triple)]
        failures = [np.log10(weight / (seen + weight)) for seen in (last, state)]
        return {
            "n_tokens": np.diff(self.starts),
            "n_known": np.add.reduceat(known, self.starts[:-1], dtype=np.int64),
            "base_score": np.add.reduceat(arcs[0], self.starts[:-1]),
            "score": np.array([self._read(a, b, longest, *arcs, *failures) for a, b in pairwise(self.starts.tolist())]),
        }

    @staticmethod
    def _read(start: int, end: int, *columns: np.ndarray) -> float:
        """Weight of the path that reads the tokens from ``start`` to ``end``.

        The state is that of the last ``words`` words, so this number is all there is to carry.
        """
        total, words = 0.0, 0
        for at in range(start, end, STEP):
            part = (column[at : min(at + STEP, end)].tolist() for column in columns)
            for longest, root, pair, triple, fail_one, fail_two in zip(*part, strict=True):
                if words == 2:
                    if longest == 3:
                        total += triple
                        continue
                    total += fail_two
                    words = 1
                if words == 1:
                    if longest >= 2:
                        total += pair
                        words = 2
                        continue
                    total += fail_one
                total += root
                words = 1 if longest else 0
        return total


def _count(shares: int) -> Callable:
    def count(key: tuple[pa.Scalar, ...], texts: pa.Table) -> pa.Table:
        texts = texts.combine_chunks()
        block = Block(texts["text"].chunk(0), np.asarray(texts["learn"]).astype(bool))
        limits = np.array([(i << 64) // shares for i in range(1, shares)], np.uint64)
        cuts = [0, *np.searchsorted(block.keys, limits).tolist(), len(block.keys)]
        parts = [(i, a, b) for i, (a, b) in enumerate(pairwise(cuts)) if a < b]
        steps = np.diff(block.keys, prepend=np.uint64(0))
        return pa.table(
            {
                "share": pa.array([i for i, _, _ in parts], pa.int32()),
                "block": pa.array([key[0].as_py()] * len(parts), pa.int64()),
                "size": pa.array([b - a for _, a, b in parts], pa.int32()),
                "first": pa.array([int(block.keys[a]).to_bytes(8) for _, a, _ in parts], pa.binary()),
                "steps": pa.array([_packed(steps[a + 1 : b]) for _, a, b in parts], pa.binary()),
                "counts": pa.array([_packed(block.counts[a:b]) for _, a, b in parts], pa.binary()),
            }
        )

    return count


def _sum(parts: pa.Table) -> pa.Table:
    """For each block, what the others add to the counts of its keys; and figures of the share in its first row."""
    sizes = parts["size"].to_pylist()
    cuts = np.cumsum([0, *sizes]).tolist()
    keys, counts = np.empty(cuts[-1], np.uint64), np.empty(cuts[-1], np.int64)
    for (a, b), first, steps, own in zip(pairwise(cuts), parts["first"], parts["steps"], parts["counts"], strict=True):
        keys[a] = int.from_bytes(first.as_py())
        keys[a + 1 : b] = _unpacked(steps.as_py(), b - a - 1)
        np.cumsum(keys[a:b], out=keys[a:b])
        counts[a:b] = _unpacked(own.as_py(), b - a)
    every, at = np.unique(keys, return_inverse=True)
    sums = np.zeros(len(every), np.int64)
    np.add.at(sums, at, counts)
    trained = sums[every < _PAIRS]
    more = sums[at] - counts
    rest = [0] * (len(sizes) - 1)
    return pa.table(
        {
            "share": parts["share"],
            "block": parts["block"],
            "size": parts["size"],
            "more": pa.array([_packed(more[a:b]) for a, b in pairwise(cuts)], pa.binary()),
            "types": pa.array([int((trained > 0).sum()), *rest], pa.int64()),
            "tokens": pa.array([int(trained.sum()), *rest], pa.int64()),
        }
    )


def _score(types: int, tokens: int, weight: float) -> Callable:
    def score(texts: pa.Table, parts: pa.Table) -> pa.Table:
        texts = texts.combine_chunks()
        if not texts.num_rows:
            return pa.table({n: pa.array([], t) for n, t in _SCORES.items()})
        block = Block(texts["text"].chunk(0), np.asarray(texts["learn"]).astype(bool))
        at = 0
        for more, size in zip(*(parts.sort_by("share")[name].to_pylist() for name in ("more", "size")), strict=True):
            block.counts[at : at + size] += _unpacked(more, size).astype(np.int64)
            at += size
        found = block.scores(types, tokens, weight)
        return pa.table({"id": texts["id"], "learn": texts["learn"]} | {n: pa.array(x) for n, x in found.items()})

    return score


_SCORES = {
    "id": pa.int64(),
    "learn": pa.bool_(),
    "n_tokens": pa.int64(),
    "n_known": pa.int64(),
    "base_score": pa.float64(),
    "score": pa.float64(),
}


def text_scores(
    docs: DataFrame,
    learn: Column,
    *,
    id: str = "doc_id",
    text: str = "text",
    weight: float = 10.0,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Learn from the rows of ``docs`` where ``learn`` is true, and score every row.

    Tokens are the lower-cased words between white space and one end of text. Returned for each row: its id,
    ``learn``, ``n_tokens``, ``n_known`` (tokens that occur in the training texts), ``train_tokens`` (all tokens
    there), ``base_score`` and ``score``: the text's log10 probability from single words, and from the
    automaton. ``weight`` is m above, the weight of the history of one word less. A null text is empty and has
    the end only.
    Rows of one id go to one block. Other columns of ``docs`` are not read.
    """
    texts = docs.select(
        F.col(id).cast("long").alias("id"),
        F.coalesce(F.col(text).cast("string"), F.lit("")).alias("text"),
        F.coalesce(learn, F.lit(False)).alias("learn"),
    )
    size = texts.agg(F.sum(F.octet_length("text") + 8)).first()[0] or 0
    blocks = max(1, -(-size // block_bytes))
    texts = texts.withColumn("block", F.pmod(F.xxhash64(F.coalesce("id", F.xxhash64("text"))), F.lit(blocks)))
    by_block = texts.groupBy("block")
    counted = by_block.applyInArrow(
        _count(blocks), "share int, block long, size int, first binary, steps binary, counts binary"
    )
    parts = counted.groupBy("share").applyInArrow(
        _sum, "share int, block long, size int, more binary, types long, tokens long"
    )
    parts = stored(parts)
    types, tokens = parts.agg(F.sum("types"), F.sum("tokens")).first()
    scored = by_block.cogroup(parts.select("share", "block", "size", "more").groupBy("block")).applyInArrow(
        _score(types or 0, tokens or 0, weight),
        "id long, learn boolean, n_tokens long, n_known long, base_score double, score double",
    )
    return scored.select(
        F.col("id").alias(id),
        "learn",
        "n_tokens",
        "n_known",
        F.lit(tokens or 0).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )
