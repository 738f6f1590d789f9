"""Logged conversations without earlier snapshots of themselves, rendered for training.

Services often log a conversation anew after every turn, so most of the log repeats.
Each turn gets a hash of all turns up to it, which grows by one term a turn. A
conversation whose last hash is also an inner hash of another one is a snapshot of it
and goes; of equal conversations the one with the smallest id stays.

Long conversations are numbered and summed in stretches, so none has to fit one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.llm.storage import stored

#: Turns that are numbered together, and rendered into one row.
STRETCH = 256


def hashed_turns(turns: DataFrame, *, id: str = "conv_id", turn: str = "turn") -> DataFrame:
    """Each different turn with its ``position`` from 1 and the hash of the conversation up to it (``hash_a``, ``hash_b``)."""
    rows = turns.select(
        F.col(id).alias("conv"),
        F.coalesce(F.col(turn).cast("long"), F.lit(-1)).alias("turn"),
        F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
    )
    rows = rows.filter("conv IS NOT NULL").distinct().withColumn("stretch", F.floor(F.col("turn") / STRETCH))
    rows = stored(rows)
    whole = Window.partitionBy("conv").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    within = Window.partitionBy("conv", "stretch")
    order = within.orderBy("turn", "role", "text")
    sizes = rows.groupBy("conv", "stretch").count()
    sizes = sizes.select("conv", "stretch", F.coalesce(F.sum("count").over(whole), F.lit(0)).alias("before"))
    rows = rows.withColumn("number", F.row_number().over(order)).join(sizes, ["conv", "stretch"])
    rows = rows.withColumn("position", F.col("before") + F.col("number")).drop("before", "number")
    # Halves of a 64-bit hash, so that sums of billions of turns stay exact.
    own = F.xxhash64("position", "role", "text")
    rows = rows.withColumns({"own_a": F.shiftrightunsigned(own, 32), "own_b": own.bitwiseAND(F.lit(0xFFFFFFFF))})
    sums = rows.groupBy("conv", "stretch").agg(F.sum("own_a").alias("a"), F.sum("own_b").alias("b"))
    sums = sums.select(
        "conv", "stretch", *(F.coalesce(F.sum(c).over(whole), F.lit(0)).alias(f"before_{c}") for c in "ab")
    )
    upto = within.orderBy("position").rowsBetween(Window.unboundedPreceding, 0)
    rows = rows.withColumns({f"sum_{c}": F.sum(f"own_{c}").over(upto) for c in "ab"}).join(sums, ["conv", "stretch"])
    return rows.select(
        "conv", "position", "role", "text", *((F.col(f"before_{c}") + F.col(f"sum_{c}")).alias(f"hash_{c}") for c in "ab")
    )


def maximal_conversations(turns: DataFrame) -> DataFrame:
    """Of ``hashed_turns``, the conversations that no other one continues or repeats: one column ``conv``."""
    prefix = ["position", "hash_a", "hash_b"]
    # All turns of a conversation add up to its last hash.
    ends = turns.groupBy("conv").agg(F.max(F.struct(*prefix)).alias("end")).select("conv", "end.*")
    ends = ends.groupBy(*prefix).agg(F.min("conv").alias("conv"), F.count("*").alias("ending"))
    passing = turns.groupBy(*prefix).agg(F.count("*").alias("passing"))
    continued = ends.join(passing, prefix).filter("passing > ending")
    return ends.join(continued, prefix, "left_anti").select("conv")


def rendered_conversations(turns: DataFrame, *, id: str = "conv_id", turn: str = "turn") -> DataFrame:
    """The maximal conversations as training text: id, ``part`` from 0, ``n_turns`` and ``text``.

    ``turns`` has ``role`` and ``text``, and is ordered by ``turn``, then by role and text; a null turn comes
    first. Turns that are repeated in every column count once, null roles and texts are empty, and rows without
    a conversation id are left out. A conversation of more than 256 turns has several parts, which follow each
    other. ``<|`` inside a text or role becomes ``< |``, so that no turn can end itself.
    """
    rows = stored(hashed_turns(turns, id=id, turn=turn))
    rows = rows.join(stored(maximal_conversations(rows)), "conv", "left_semi")
    plain = lambda column: F.replace(column, F.lit("<|"), F.lit("< |"))
    line = F.concat(F.lit("<|im_start|>"), plain(F.col("role")), F.lit("\n"), plain(F.col("text")), F.lit("<|im_end|>\n"))
    part = F.floor((F.col("position") - 1) / STRETCH).cast("int")
    parts = rows.groupBy(F.col("conv").alias(id), part.alias("part"))
    parts = parts.agg(F.array_sort(F.collect_list(F.struct("position", line.alias("line")))).alias("lines"))
    return parts.select(id, "part", F.size("lines").cast("long").alias("n_turns"), F.array_join("lines.line", "").alias("text"))
