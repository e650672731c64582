"""Session settings and shared folders.

Jobs that write (stored tables, stream checkpoints, staged intermediates) put
their files under folders named by the session:

* ``spark.checkpoint.dir`` - the cluster's shared checkpoint folder, used for
  ``DataFrame.checkpoint()``, streaming checkpoints and staged data;
* ``spark.courselake.lake.dir`` - where stored tables live; when unset, the
  session's ``spark.sql.warehouse.dir``.

When ``spark.checkpoint.dir`` is unset (a bare local session, as in tests),
a folder inside the warehouse is set as the checkpoint directory.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import SparkSession

LAKE_DIR_CONF = "spark.courselake.lake.dir"
_OWN_CHECKPOINT_CONF = "spark.courselake.checkpoint.dir"

TARGET_PARTITION_BYTES = 128 * 1024 * 1024

RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(TARGET_PARTITION_BYTES),
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.files.maxPartitionBytes": str(TARGET_PARTITION_BYTES),
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.compression.codec": "snappy",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def shuffle_partitions_for(input_bytes: int, target_bytes: int = TARGET_PARTITION_BYTES, minimum: int = 200) -> int:
    """Initial shuffle partition count for jobs reading about ``input_bytes``.

    Adaptive execution merges small shuffle partitions after each stage but
    never splits a large one (skewed joins aside), so the initial count must
    let a shuffle as large as the input split into ``target_bytes`` pieces.
    """
    return max(minimum, -(-int(input_bytes) // int(target_bytes)))


def build_session(
    master: str | None = None,
    app_name: str = "courselake",
    conf: dict[str, str] | None = None,
    input_bytes: int | None = None,
) -> SparkSession:
    """A session with adaptive execution, skew-join splitting and UTC times.

    With ``input_bytes`` (the size of the tables the jobs read), the shuffle
    partition count is sized by ``shuffle_partitions_for``; ``conf`` wins over
    every default.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    sized = {"spark.sql.shuffle.partitions": str(shuffle_partitions_for(input_bytes))} if input_bytes else {}
    for k, v in {**RECOMMENDED_CONF, **sized, **(conf or {})}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def _conf(spark: SparkSession, key: str) -> str | None:
    value = spark.conf.get(key, None)
    if value:
        return value
    value = spark.sparkContext.getConf().get(key, None)
    return value or None


def warehouse_dir(spark: SparkSession) -> str:
    """The session's warehouse folder."""
    return spark.conf.get("spark.sql.warehouse.dir")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder named by the session, set once when missing."""
    root = _conf(spark, "spark.checkpoint.dir") or _conf(spark, _OWN_CHECKPOINT_CONF)
    if root is None:
        root = posixpath.join(warehouse_dir(spark), "_checkpoints")
        spark.conf.set(_OWN_CHECKPOINT_CONF, root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root


def work_path(spark: SparkSession, *parts: str) -> str:
    """A path under the shared checkpoint folder."""
    return posixpath.join(checkpoint_root(spark), "courselake", *parts)


def lake_path(spark: SparkSession, *parts: str) -> str:
    """A path under the lake root where stored tables live."""
    root = _conf(spark, LAKE_DIR_CONF) or posixpath.join(warehouse_dir(spark), "courselake")
    return posixpath.join(root, *parts)
