"""Stream sources and exactly-once sinks.

``read_stream`` reads a folder of Parquet files (or one file) as a stream. Each micro-batch is written to the
partition ``batch_id=<id>``, so re-running a batch after a restart replaces exactly what it wrote before. The
current table of an update-mode aggregation is, per key, the row of the latest batch.

A job keeps its progress and its sink in one folder of the checkpoint storage, so neither is lost without the
other. Both grow with what streams in; where the cluster has a table format, its maintenance can replace this sink.
"""

from __future__ import annotations

import posixpath
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StructType

from bidmetrics.session import keep_state_on_disk


def _is_single_file(spark: SparkSession, path: str) -> bool:
    """True when ``path`` names one existing file; globs and folders (even empty ones) are not."""
    if any(ch in path for ch in "*?[{"):
        return False
    jvm = getattr(spark.sparkContext, "_jvm", None)
    if jvm is None:
        return False
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.isFile(hadoop_path)


def read_stream(
    spark: SparkSession, path: str, schema: StructType | str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Stream the Parquet files of ``path`` in file order with a declared schema.

    A folder or glob is streamed as it fills; a single file is streamed through its parent folder
    with a file-name filter.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if not _is_single_file(spark, path):
        return reader.parquet(path)
    folder, name = posixpath.split(path.rstrip("/"))
    return reader.option("pathGlobFilter", name).parquet(folder)


def write_batch(batch: DataFrame, batch_id: int, path: str, partition_by: Sequence[str] = ()) -> None:
    """Write a micro-batch to its own partition of a table; written again, it replaces itself."""
    (
        batch.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch_id", *partition_by)
        .parquet(path)
    )


def read_batches(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """All rows written to a table of micro-batches, with ``batch_id``; none if no batch was written yet."""
    known = StructType([*schema.fields]).add("batch_id", LongType())
    spark.createDataFrame([], known).write.mode("append").partitionBy("batch_id").parquet(path)  # the folder exists from now on
    return spark.read.schema(known).parquet(path)


def newest_rows(batches: DataFrame, key: Sequence[str]) -> DataFrame:
    """For each key the row of the latest batch."""
    values = [c for c in batches.columns if c not in key and c != "batch_id"]
    latest = batches.groupBy(*key).agg(F.max_by(F.struct(*values), "batch_id").alias("v"))
    return latest.select(*[F.col(c) if c in key else F.col(f"v.{c}").alias(c) for c in batches.columns if c != "batch_id"])


def run_stream(
    rows: DataFrame, write: Callable[[DataFrame, int], None], checkpoint: str, mode: str = "update"
) -> StreamingQuery:
    """Run a stream until the available input is consumed, handing each micro-batch to ``write``.

    State is kept on disk unless the session names a state store.
    """
    keep_state_on_disk(rows.sparkSession)
    query = (
        rows.writeStream.outputMode(mode)
        .foreachBatch(write)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return query


def run_append_stream(rows: DataFrame, path: str, checkpoint: str) -> StreamingQuery:
    """Append a stateless stream to a Parquet folder; the file sink's log makes each row land once."""
    query = (
        rows.writeStream.outputMode("append")
        .format("parquet")
        .option("path", path)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return query
