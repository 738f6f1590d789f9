"""The language of texts from Web pages and other sources, by fusing several pieces of evidence.

Four things speak for a language: the text itself, by a naive Bayes model of its byte
trigrams; the language that the page declares; the suffix of its address; and what other
texts of its host are written in. Their probabilities are multiplied. What hosts, suffixes
and declarations are worth is counted over all rows, not assumed: a host's shares are
smoothed with those of its domain, these with those of the suffix, and these with all rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, DoubleType

from marquee.llm.storage import stored
from marquee.llm.words import batches, text_bytes

BATCH_BYTES = 1 << 20
_BUCKETS = 1 << 15
#: Trigrams of a text depend on each other; no text counts for more than this many independent ones.
INDEPENDENT = 60
#: Rows by which a host, domain or suffix outweighs the level above it.
SMOOTHING = 5.0
#: Share of the trigrams of all languages in the model of each; equal for all, so that rare trigrams favour none.
COMMON = 0.1
#: Standard deviations below the usual log-probability from which a text doesn't fit its language.
FAR = 5.0
#: Least standard deviation: labelled texts that are much alike don't tell how far names, numbers or notices may stray.
LEAST_SPREAD = 4.5

_FOLD = np.arange(256, dtype=np.uint32)
_FOLD[:0x80] = [ord(chr(c).lower()) if chr(c).isalpha() else 0x20 for c in range(0x80)]


def _trigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bucket of the trigram at each byte, whether it has a letter, and where texts start."""
    data, starts = text_bytes(texts)
    folded = np.concatenate([_FOLD[data], np.full(2, 0x20, np.uint32)])
    code = folded[:-2] << 16 | folded[1:-1] << 8 | folded[2:]
    # Spaces follow the end of a text, not the next one.
    for back, kept in ((2, 0xFFFF00), (1, 0xFF0000)):
        last = starts[1:] - back
        last = last[last >= starts[:-1]]
        code[last] = code[last] & np.uint32(kept) | np.uint32(0x202020 & ~kept)
    return (code * np.uint32(2654435761)) >> np.uint32(17), code != 0x202020, starts


@dataclass(frozen=True)
class TrigramModel:
    """``weights[i, bucket]`` is the log-probability of a trigram in ``languages[i]``.

    ``usual[i]`` is the median of the mean log-probability of labelled texts in their language, and
    ``spread[i]`` how far a text of one independent trigram strays from it.
    """

    languages: tuple[str, ...]
    weights: np.ndarray
    usual: np.ndarray
    spread: np.ndarray

    def scores(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Number of independent trigrams of each text, and its log-likelihood in each language."""
        bucket, valid, starts = _trigrams(texts)
        number = np.diff(np.concatenate([[0], np.cumsum(valid)])[starts])
        mean = np.empty((len(number), len(self.languages)))
        sums = np.zeros(len(bucket) + 1)
        for i, weights in enumerate(self.weights):
            np.cumsum(weights[bucket] * valid, dtype=float, out=sums[1:])
            mean[:, i] = np.diff(sums[starts]) / np.maximum(number, 1)
        number = np.minimum(number, INDEPENDENT)
        return number, mean * number[:, None]


def _counted(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each trigram occurs in each language."""
    for part in batches(parts, BATCH_BYTES):
        bucket, valid, starts = _trigrams(part.column("text"))
        names, at = np.unique(np.array(part.column("language").to_pylist(), object), return_inverse=True)
        cells = np.repeat(at, np.diff(starts))[valid] * _BUCKETS + bucket[valid]
        cells, n = np.unique(cells, return_counts=True)
        yield pa.RecordBatch.from_arrays(
            [pa.array(names[cells // _BUCKETS], pa.string()), pa.array(cells % _BUCKETS), pa.array(n)],
            ["language", "bucket", "n"],
        )


def _held_out(known: object) -> Callable:
    """The mean log-probability of each labelled text, by the trigrams of the other texts of its language."""

    def held_out(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        languages, table, common = known.value
        index, totals = {name: i for i, name in enumerate(languages)}, table.sum(axis=1)
        for part in batches(parts, BATCH_BYTES):
            bucket, valid, starts = _trigrams(part.column("text"))
            own = np.array([index.get(name, 0) for name in part.column("language").to_pylist()], np.int64)
            text, bucket = np.repeat(np.arange(len(own)), np.diff(starts))[valid], bucket[valid]
            number = np.bincount(text, minlength=len(own))
            cells, n = np.unique(text * _BUCKETS + bucket, return_counts=True)
            text, bucket = cells // _BUCKETS, cells % _BUCKETS
            shares = (table[own[text], bucket] - n) / np.maximum(totals[own] - number, 1)[text]
            sums = np.bincount(text, n * np.log((1 - COMMON) * shares + COMMON * common[bucket]), len(own))
            has = number > 0
            yield pa.RecordBatch.from_arrays(
                [pa.array(own[has]), pa.array(number[has]), pa.array(sums[has] / number[has])], ["language", "number", "mean"]
            )

    return held_out


def train(
    docs: DataFrame, *, id: str = "doc_id", text: str = "text", language: str = "lang", sample: int = 8_000
) -> TrigramModel:
    """Fit the model on about ``sample`` rows of each language, or all if it has fewer, chosen by a hash of the row."""
    labelled = docs.select(F.col(id).alias("id"), F.col(text).cast("string").alias("text"), F.col(language).alias("language"))
    labelled = labelled.filter("trim(language) <> ''")
    sizes = labelled.groupBy("language").agg(F.count("*").alias("rows"))
    chosen = labelled.join(F.broadcast(sizes), "language").filter(F.pmod(F.xxhash64("id", "text"), "rows") < sample)
    chosen = stored(chosen.select("text", "language"))
    counts = chosen.mapInArrow(_counted, "language string, bucket long, n long")
    counts = counts.groupBy("language", "bucket").agg(F.sum("n").alias("n")).toArrow()
    languages = tuple(sorted(counts["language"].unique().to_pylist()))
    if not languages:
        return TrigramModel((), np.empty((0, _BUCKETS), np.float32), np.empty(0), np.empty(0))
    table = np.zeros((len(languages), _BUCKETS), np.int64)
    at = pc.index_in(counts["language"], pa.array(languages, pa.string())).to_numpy()
    table[at, counts["bucket"].to_numpy()] = counts["n"].to_numpy()
    common = (table.sum(axis=0) + 0.5) / (table.sum() + 0.5 * _BUCKETS)
    weights = np.log((1 - COMMON) * table / table.sum(axis=1, keepdims=True) + COMMON * common).astype(np.float32)

    known = docs.sparkSession.sparkContext.broadcast((languages, table, common))
    texts = chosen.mapInArrow(_held_out(known), "language long, number long, mean double").toArrow()
    own, number, mean = (texts[name].to_numpy() for name in ("language", "number", "mean"))
    usual, spread = np.zeros(len(languages)), np.zeros(len(languages))
    for i in range(len(languages)):
        means, root = mean[own == i], np.sqrt(np.minimum(number[own == i], INDEPENDENT))
        usual[i] = np.median(means)
        # 1.48 median deviations are one standard deviation.
        spread[i] = max(1.48 * np.median(np.abs(means - usual[i]) * root), LEAST_SPREAD)
    return TrigramModel(languages, weights, usual, spread)


def _histogram(counts: DataFrame, key: str, n: int) -> DataFrame:
    """For each ``key``, its ``rows`` and an array of the rows in each of ``n`` languages."""
    counts = counts.groupBy(key, "best").agg(F.sum("rows").alias("rows"))
    found = counts.groupBy(key).agg(
        F.sum("rows").alias(f"{key}_rows"), F.map_from_entries(F.collect_list(F.struct("best", "rows"))).alias("by_language")
    )
    each = F.transform(F.sequence(F.lit(0), F.lit(n - 1)), lambda i: F.coalesce(F.col("by_language")[i], F.lit(0)))
    return found.select(key, f"{key}_rows", each.alias(f"{key}_counts"))


def _smoothed(key: str, above: Column) -> Column:
    """Shares of the languages in ``key``, smoothed with the shares of the level above."""
    return F.zip_with(f"{key}_counts", above, lambda rows, share: (rows + SMOOTHING * share) / (F.col(f"{key}_rows") + SMOOTHING))


def identified(
    rows: DataFrame, model: TrigramModel, *, keys: list[str], text: str = "text", declared: str = "declared", host: str = "host"
) -> DataFrame:
    """The columns ``keys`` of each row with ``language``, its ``probability``, ``text_language`` and ``fits``.

    ``text_language`` comes from the text alone. ``fits`` tells whether the text reads like labelled texts of
    ``language``; texts in other languages and strings of random letters don't. ``declared`` and ``host`` may
    be null or empty, and then say nothing. A text without letters has no language and doesn't fit. Without
    languages in the model all four columns are null.
    """
    n = len(model.languages)
    if not n:
        none = {"language": "string", "probability": "double", "text_language": "string", "fits": "boolean"}
        return rows.select(*keys, *(F.lit(None).cast(kind).alias(name) for name, kind in none.items()))
    known = rows.sparkSession.sparkContext.broadcast(model)

    def scored(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in batches(parts, BATCH_BYTES):
            number, scores = known.value.scores(part.column("text"))
            best = np.where(number > 0, scores.argmax(axis=1), -1)
            least = number[:, None] * known.value.usual - FAR * np.sqrt(number)[:, None] * known.value.spread
            lists = [pa.array(list(x), pa.list_(kind)) for x, kind in ((scores, pa.float64()), (scores >= least, pa.bool_()))]
            yield pa.RecordBatch.from_arrays(
                [part.column("row"), pa.array(best, pa.int32()), *lists], ["row", "best", "scores", "near"]
            )

    source = rows.select(
        F.struct(
            *keys,
            F.coalesce(F.lower(F.substring_index(F.col(declared), "-", 1)), F.lit("")).alias("declared_language"),
            F.coalesce(F.lower(host), F.lit("")).alias("own_host"),
        ).alias("row"),
        F.col(text).cast("string").alias("text"),
    )
    schema = source.select("row").schema.add("best", "integer")
    schema = schema.add("scores", ArrayType(DoubleType())).add("near", ArrayType(BooleanType()))
    found = stored(source.mapInArrow(scored, schema))
    found = found.select("row.*", "best", "scores", "near")

    clear = found.filter("best >= 0")
    hosts = clear.groupBy("own_host", "best").agg(F.count("*").alias("rows"))
    hosts = hosts.withColumn("domain", F.substring_index("own_host", ".", -2))
    hosts = hosts.withColumn("suffix", F.substring_index("own_host", ".", -1))
    total = dict(map(tuple, hosts.groupBy("best").agg(F.sum("rows")).collect()))
    total = [total.get(i, 0) for i in range(n)]
    shares = F.array(*(F.lit((x + 1) / (sum(total) + n)) for x in total))
    for key in ("suffix", "domain", "own_host"):
        shares = _smoothed(key, shares)
    priors = _histogram(hosts, "own_host", n)
    priors = priors.withColumn("domain", F.substring_index("own_host", ".", -2))
    priors = priors.withColumn("suffix", F.substring_index("own_host", ".", -1))
    priors = priors.join(_histogram(hosts, "domain", n), "domain").join(_histogram(hosts, "suffix", n), "suffix")
    priors = priors.select("own_host", F.transform(shares, lambda share: F.log(share)).alias("prior"))
    claims = clear.filter("declared_language <> ''").groupBy("declared_language", "best").agg(F.count("*").alias("rows"))
    share = lambda rows, total: F.log((rows + 0.5) / (total + 1.0))
    claims = _histogram(claims, "declared_language", n).select(
        "declared_language", F.zip_with("declared_language_counts", F.array(*map(F.lit, total)), share).alias("claim")
    )
    joined = found.join(priors, "own_host", "left").join(claims, "declared_language", "left")
    weights = F.col("scores")
    for says in ("prior", "claim"):
        weights = F.when(F.col(says).isNull(), weights).otherwise(F.zip_with(weights, says, lambda x, y: x + y))
    joined = joined.select(*keys, "best", "near", weights.alias("weights"))
    joined = joined.select("*", F.array_max("weights").alias("top"))
    chance = 1 / F.aggregate("weights", F.lit(0.0), lambda total, w: total + F.exp(w - F.col("top")))
    names = F.array(*map(F.lit, model.languages))
    chosen = F.array_position("weights", F.col("top")).cast("int") - 1
    given = lambda column: F.when(F.col("best") >= 0, column)
    return joined.select(
        *keys,
        given(names[chosen]).alias("language"),
        given(chance).alias("probability"),
        given(names[F.greatest("best", F.lit(0))]).alias("text_language"),
        F.coalesce(given(F.col("near")[chosen]), F.lit(False)).alias("fits"),
    )
