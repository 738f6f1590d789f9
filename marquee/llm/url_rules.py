"""Block and allow rules for web addresses, matched by hashed expressions.

An address is expanded into all pairs of a suffix of its host and a prefix of its
path that a rule could have. The expansions meet the rules in an equi-join on the
first bits of a digest; the full digest then confirms a match, and the longest rule
decides. Different addresses are judged once each, however often they occur.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Hex digits of a digest on which addresses and rules are joined.
SHORT = 8
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def rule_table(spark: SparkSession, rules: Iterable[tuple[str, str]]) -> DataFrame:
    """Rules given as ``(verdict, "host/path")``: ``host``, ``path`` and ``verdict``."""
    split = [(verdict, *rule.partition("/")) for verdict, rule in rules]
    fields = [
        F.struct(F.lit(host).alias("host"), F.lit("/" + path).alias("path"), F.lit(verdict).alias("verdict"))
        for verdict, host, _, path in split
    ]
    return spark.range(1).select(F.inline(F.array(*fields)))


def host_of(url: str) -> Column:
    """The lower-cased host: from the first ``://`` to ``/``, ``?``, ``#`` or the end; else empty."""
    found = F.regexp_extract(F.coalesce(F.col(url), F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(found, _UPPER, _LOWER)


def path_of(url: str) -> Column:
    """What follows the host, up to ``?``, ``#`` or the end; else empty."""
    return F.regexp_extract(F.coalesce(F.col(url), F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def judged_urls(pages: DataFrame, rules: DataFrame, *, url: str = "url", otherwise: str = "allow") -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` and ``verdict``, which replace columns of these names.

    A rule fits its host and all subdomains of it if the path starts with the rule's. Of several the longest
    decides; of equal ones, ``block``. Without a rule, ``rule`` is null and ``verdict`` is ``otherwise``. A null
    address, or one without ``://``, has an empty host and path and fits no rule.
    """
    columns = [c for c in pages.columns if c not in ("host", "path", "rule", "verdict")]
    placed = pages.withColumns({"host": host_of(url), "path": path_of(url)}).select(*columns, "host", "path")

    # Only hosts of so many labels and paths of such lengths can be a rule's: at most one number for each
    # label of the longest host and each character of the longest path.
    labels, lengths = rules.agg(
        F.collect_set(F.size(F.split("host", r"\."))), F.collect_set(F.char_length("path"))
    ).first()
    numbers = lambda found: F.array(*map(F.lit, sorted(found))).cast("array<int>")
    parts = F.split("host", r"\.")
    hosts = F.transform(
        F.filter(numbers(labels), lambda n: n <= F.size(parts)),
        lambda n: F.array_join(F.slice(parts, F.size(parts) - n + 1, n), "."),
    )
    paths = F.transform(
        F.filter(numbers(lengths), lambda n: n <= F.char_length("path")), lambda n: F.substring("path", F.lit(1), n)
    )
    expressions = F.flatten(F.transform(hosts, lambda h: F.transform(paths, lambda p: F.concat(h, p))))
    digest = lambda text: F.sha2(text.cast("binary"), 256)
    expanded = placed.filter("host <> ''").select("host", "path").distinct()
    expanded = expanded.select("host", "path", F.explode(expressions).alias("expression"))
    expanded = expanded.select("host", "path", digest(F.col("expression")).alias("digest"))
    known = rules.select(
        F.concat("host", "path").alias("rule"), "verdict", digest(F.concat("host", "path")).alias("rule_digest")
    )
    found = expanded.join(known, F.substring("digest", 1, SHORT) == F.substring("rule_digest", 1, SHORT))
    found = found.filter("digest = rule_digest").groupBy("host", "path")
    rank = F.struct(F.char_length("rule"), F.col("verdict") == "block", F.col("rule"))
    found = found.agg(F.max_by(F.struct("rule", "verdict"), rank).alias("best"))
    return placed.join(found, ["host", "path"], "left").select(
        *(placed[c] for c in columns),
        "host",
        "path",
        found["best"]["rule"].alias("rule"),
        F.coalesce(found["best"]["verdict"], F.lit(otherwise)).alias("verdict"),
    )
