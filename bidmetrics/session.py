"""Where jobs put what they write: the output root and the checkpoint folder.

Both are read from the session so that a cluster's shared locations are used:

* ``bidmetrics.output.dir`` names the root for stored tables; when unset the session's
  ``spark.sql.warehouse.dir`` is used.
* ``spark.checkpoint.dir`` names the folder for checkpoints and streaming progress; when unset it is
  set to a folder under the output root.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession

OUTPUT_DIR_CONF = "bidmetrics.output.dir"
CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"
SKETCH_GROUPS_CONF = "spark.sql.objectHashAggregate.sortBased.fallbackThreshold"
SKETCH_GROUPS = "65536"
STATE_STORE_CONF = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def output_root(spark: SparkSession) -> str:
    """Root folder for tables written by jobs."""
    root = spark.conf.get(OUTPUT_DIR_CONF, None)
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/bidmetrics"
    return root.rstrip("/")


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder, set under the output root only when the session names none."""
    root = spark.conf.get(CHECKPOINT_DIR_CONF, None)
    if not root:
        root = output_root(spark) + "/_checkpoints"
        spark.conf.set(CHECKPOINT_DIR_CONF, root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def set_unless_named(spark: SparkSession, key: str, value: str) -> None:
    """Set a session setting that a job depends on for speed, unless the session names a value itself."""
    if spark.conf.get(key, None) is None:
        spark.conf.set(key, value)


def keep_sketches_hashed(spark: SparkSession) -> None:
    """Let sketch aggregates keep many groups per task in memory before they sort every row.

    65536 groups take about 200 MB of sketches at lg_k 12; Spark's own limit is 128 groups.
    """
    set_unless_named(spark, SKETCH_GROUPS_CONF, SKETCH_GROUPS)


def keep_state_on_disk(spark: SparkSession) -> None:
    """Hold streaming state in RocksDB, as distinct devices outgrow an executor's memory."""
    set_unless_named(spark, STATE_STORE_CONF, ROCKSDB_STATE_STORE)


def source_tag(*paths: str) -> str:
    """Short stable tag naming a set of input paths, so outputs of different inputs never mix."""
    digest = hashlib.sha1("\n".join(paths).encode("utf-8")).hexdigest()
    return digest[:12]


def job_dir(spark: SparkSession, job: str, *inputs: str) -> str:
    """Folder holding the tables a job writes for the given inputs."""
    return f"{output_root(spark)}/{job}/{source_tag(*inputs)}"


def stream_dir(spark: SparkSession, job: str, *inputs: str) -> str:
    """Folder of a streaming job for the given inputs, which holds its progress and its sink."""
    return f"{checkpoint_root(spark)}/streams/{job}/{source_tag(*inputs)}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and return a DataFrame reading it."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def stored_in_checkpoints(df: DataFrame, name: str, partition_by: tuple[str, ...] = ()) -> DataFrame:
    """Write ``df`` as a Parquet table in a new folder under the checkpoint folder and read it back.

    Unlike ``checkpoint()``, this is a DataFrame write, so observed metrics attached to ``df`` are
    collected by the same job.
    """
    path = f"{checkpoint_root(df.sparkSession)}/tables/{name}-{uuid.uuid4().hex}"
    df.write.partitionBy(*partition_by).parquet(path)
    return df.sparkSession.read.parquet(path)


def recommended_settings(input_bytes: int, partition_bytes: int = 256 * 1024 * 1024) -> dict[str, str]:
    """Session settings sized for jobs reading about ``input_bytes`` of logs.

    Shuffle partitions are sized so that each holds about ``partition_bytes`` before adaptive
    coalescing; broadcasts are decided only from sizes measured at run time. Apply them with
    ``spark.conf.set`` before running jobs; nothing here changes a session by itself.
    """
    partitions = max(1, -(-input_bytes // partition_bytes))
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(partition_bytes),
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": str(partition_bytes),
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": str(64 * 1024 * 1024),
        SKETCH_GROUPS_CONF: SKETCH_GROUPS,
    }
