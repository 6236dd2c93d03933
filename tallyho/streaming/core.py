"""Stream sources and sinks shared by the streaming jobs."""

from __future__ import annotations

import os
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.utils import AnalysisException


STATE_STORE_CONF = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def read_stream(spark: SparkSession, table_path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Appended Parquet files of a table as a stream, oldest files first.

    Files are found in the folder and all its subfolders, so each arrival may
    land as a folder of its own. The file source needs a folder or a glob; a
    single Parquet file is read through a glob naming only itself.
    """
    schema = spark.read.option("recursiveFileLookup", "true").parquet(table_path).schema
    path = table_path + "*" if os.path.isfile(table_path) else table_path
    reader = (
        spark.readStream.schema(schema)
        .option("latestFirst", "false")
        .option("recursiveFileLookup", "true")
    )
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


@dataclass
class StreamPaths:
    """Where a streaming job keeps its progress and writes its result."""

    root: str

    def checkpoint(self, part: str = "main") -> str:
        return f"{self.root}/checkpoints/{part}"

    def output(self, part: str = "result") -> str:
        return f"{self.root}/{part}"


def run(query: StreamingQuery) -> None:
    """Wait for a query started with an available-now trigger; raise its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def start(df: DataFrame, checkpoint: str, *, once: bool = True, output_mode: str = "append",
          path: str | None = None, for_each_batch: Callable[[DataFrame, int], None] | None = None,
          processing_time: str = "10 seconds") -> StreamingQuery:
    """Start ``df`` to a Parquet folder (``path``) or a ``for_each_batch`` function.

    Running aggregates are kept in RocksDB, on the executors' disks instead of
    in their heap, as they grow with the number of keys.
    """
    writer = df.writeStream.option("checkpointLocation", checkpoint).outputMode(output_mode)
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime=processing_time)
    writer = writer.format("parquet").option("path", path) if for_each_batch is None else writer.foreachBatch(for_each_batch)
    conf = df.sparkSession.conf
    before = conf.get(STATE_STORE_CONF)
    conf.set(STATE_STORE_CONF, ROCKSDB_STORE)
    try:
        return writer.start()
    finally:
        conf.set(STATE_STORE_CONF, before)


def changelog_writer(path: str) -> Callable[[DataFrame, int], None]:
    """A foreachBatch sink that stores each micro-batch's updated rows under
    ``epoch=<id>``. Re-running an epoch after a failure overwrites the same
    folder, so each epoch's rows are stored exactly once."""

    def write(batch: DataFrame, epoch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path}/epoch={epoch_id:012d}")

    return write


def read_changelog(spark: SparkSession, path: str, keys: list[str], values: list[str], schema: str) -> DataFrame:
    """The current result table: for each key, the values of its latest epoch."""
    try:
        log = spark.read.option("basePath", path).parquet(path)
    except AnalysisException:
        return spark.createDataFrame([], schema)
    latest = F.max_by(F.struct(*values), F.col("epoch"))
    return log.groupBy(*keys).agg(latest.alias("_v")).select(*keys, *[F.col(f"_v.{v}").alias(v) for v in values])


def read_result(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Rows committed by a Parquet stream sink (empty when nothing was written)."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException:
        return spark.createDataFrame([], schema)


def not_null(col: str) -> Column:
    return F.col(col).isNotNull()
