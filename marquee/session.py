"""A SparkSession configured for the reports.

The settings matter at scale: adaptive execution re-plans joins from real
shuffle sizes (a side is broadcast only once its measured size is under the
threshold), splits skewed join partitions, and coalesces small shuffle
partitions; runtime bloom filters let a selective programme side prune the
ticket-sized side of a join before it is shuffled. The session time zone is
pinned, though every wall-clock value is a ``timestamp_ntz`` that no zone moves.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

REPORT_CONF: dict[str, str] = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "5",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.filterPushdown": "true",
    "spark.sql.optimizer.runtime.bloomFilter.enabled": "true",
    # Reports store shared intermediate tables as reliable checkpoints; remove
    # their files once the frames that use them are gone.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(
    master: str | None = None,
    app_name: str = "marquee",
    shuffle_partitions: int | None = None,
    extra: dict[str, str] | None = None,
) -> SparkSession:
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(REPORT_CONF)
    conf["spark.ui.enabled"] = "false"
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()
