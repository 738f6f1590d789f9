"""Intermediate tables of the corpus jobs, written once to the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from marquee.sources.sinks import run_folder, write_and_read


def stored(df: DataFrame) -> DataFrame:
    """``df`` written as Parquet and read back: computed once, safe from lost executors, of a size Spark knows."""
    return write_and_read(df.sparkSession, df, run_folder(df.sparkSession, "corpus"))


def without_ids(docs: DataFrame, id: str, dropped: DataFrame) -> DataFrame:
    """``docs`` without the rows whose id is in the one column of ``dropped``; Spark broadcasts that table only if it is small."""
    gone = stored(dropped.toDF("dropped_id").distinct())
    return docs.join(gone, docs[id] == gone["dropped_id"], "left_anti")
