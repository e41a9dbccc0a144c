"""Spark session settings for the shop jobs, and the shared checkpoint folder.

Adaptive execution re-plans joins from runtime sizes: a side that turns out
small is broadcast, a skewed partition (a popular UPC, a busy cashier) is
split, and small shuffle partitions are coalesced. Broadcasts are left to
that size check rather than forced.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "shopfloor", master: str | None = None,
                  shuffle_partitions: int | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(DEFAULT_CONF)
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf or {})
    for k, v in settings.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def sized_conf(input_bytes: int, cores: int, partition_bytes: int = 128 << 20) -> dict[str, str]:
    """Settings that keep partitions near `partition_bytes` for a given input volume.

    File splits are read at that size, shuffles start with enough partitions
    for the whole input (at least three per core) and adaptive execution
    coalesces them when a stage turns out smaller, so no task holds more than
    it can sort or hash in memory without spilling heavily.
    """
    partitions = max(cores * 3, -(-input_bytes // partition_bytes))
    return {
        "spark.sql.files.maxPartitionBytes": str(partition_bytes),
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(partition_bytes // 2),
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(partition_bytes * 2),
    }


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints, as the cluster names it in spark.checkpoint.dir.

    A session without that setting checkpoints below its warehouse folder,
    which all executors share as well.
    """
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
        sc.setCheckpointDir(sc.getConf().get("spark.checkpoint.dir", f"{warehouse}/checkpoints"))
    return sc.getCheckpointDir()


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
