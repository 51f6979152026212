"""Starting, finishing and resuming streaming queries over table folders.

A bounded replay of a table ends with an end-of-input marker: one row whose
time columns all hold :data:`END_OF_INPUT` and whose other columns are NULL,
delivered on a second, tiny stream that is unioned with the data before the
watermark. The marker moves the watermark past every real event, so windows
close, timers fire and buffered state drains; :func:`drop_end_marker` then
removes it again, with a filter on the event-time column (a filter that does
not touch that column would be pushed below the watermark and hide the marker
from it).
"""

from __future__ import annotations

import datetime as dt
import time as _time
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType, TimestampType

END_OF_INPUT = dt.datetime(2200, 1, 1)

# Files per micro-batch when a table is replayed as a stream. A replay first puts
# the table into event-time order (:func:`in_time_order`), so bounded batches let the
# watermark advance without leaving rows behind, and keep keyed buffers small.
REPLAY_FILES_PER_TRIGGER = 64


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


def table_stream(spark: SparkSession, data_dir: str, name: str, schema: StructType | None = None,
                 max_files_per_trigger: int | None = REPLAY_FILES_PER_TRIGGER) -> DataFrame:
    """Read the Parquet table ``<data_dir>/<name>.parquet`` as a stream of its files.

    The table may be a folder of files (new files are picked up as they land)
    or a single file, which is then streamed from its folder through a file
    name filter.
    """
    path = f"{data_dir.rstrip('/')}/{name}.parquet"
    if schema is None:
        schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if _is_dir(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(data_dir)


def in_time_order(spark: SparkSession, data_dir: str, name: str, time: Column, folder: str) -> str:
    """Copy a table into ``folder`` so that a file stream delivers its rows in event-time order.

    A stream reads files by modification time and never looks back past the
    watermark, so a table whose files overlap in time would lose rows from the
    third micro-batch on. The copy has as many files as the table, each with the
    next stretch of time, and modification times in that order. Returns ``folder``,
    to be read like ``data_dir``; a finished copy is used again on a restart.
    """
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    done, work = f"{folder}/{name}.parquet", f"{folder}-{uuid.uuid4().hex[:8]}"
    fs = hadoop.Path(done).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(hadoop.Path(done)):
        return folder
    table = spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")
    table.repartitionByRange(max(1, len(table.inputFiles())), time).write.parquet(work)
    parts = sorted(f.getPath().toString() for f in fs.listStatus(hadoop.Path(work))
                   if f.getPath().getName().startswith("part-"))
    first = int(_time.time() * 1000) - len(parts)
    for k, part in enumerate(parts):
        path = hadoop.Path(part)
        fs.setTimes(path, first + k, -1)
        if fs.getFileStatus(path).getModificationTime() != first + k:
            raise RuntimeError(f"{part} does not keep its modification time; replay from a file system that does")
    fs.mkdirs(hadoop.Path(folder))
    fs.rename(hadoop.Path(work), hadoop.Path(done))
    return folder


def _mkdirs(spark: SparkSession, path: str) -> None:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).mkdirs(p)


def finish_input(spark: SparkSession, schema: StructType, folder: str) -> None:
    """Declare the input complete: write the end-of-input row into the marker folder."""
    row = [END_OF_INPUT if isinstance(f.dataType, TimestampType) else None for f in schema.fields]
    nullable = StructType([f.__class__(f.name, f.dataType, True) for f in schema.fields])
    spark.createDataFrame([row], nullable).coalesce(1).write.mode("append").parquet(folder)


def end_marker_stream(spark: SparkSession, schema: StructType, folder: str, finish: bool = True) -> DataFrame:
    """The stream of the marker folder; with ``finish`` the end-of-input row is written first.

    A run that will be resumed later starts with ``finish=False`` (the folder
    exists but is empty) so that its plan, and therefore its checkpoint,
    matches the final run.
    """
    nullable = StructType([f.__class__(f.name, f.dataType, True) for f in schema.fields])
    _mkdirs(spark, folder)
    if finish:
        finish_input(spark, schema, folder)
    return spark.readStream.schema(nullable).parquet(folder)


def with_end_marker(spark: SparkSession, stream: DataFrame, folder: str, finish: bool = True) -> DataFrame:
    """``stream`` unioned with its end-of-input marker stream (see the module notes)."""
    marker = end_marker_stream(spark, stream.schema, folder, finish)
    return stream.unionByName(marker)


def drop_end_marker(df: DataFrame, time_col: str) -> DataFrame:
    """Remove the marker after the watermark has seen it."""
    return df.where(F.col(time_col) < F.lit(END_OF_INPUT))


def run_to_table(df: DataFrame, out_dir: str, checkpoint_dir: str, output_mode: str = "append",
                 available_now: bool = True, partition_by: Sequence[str] = ()) -> None:
    """Run a streaming query into a Parquet file sink until its input is drained.

    The file sink commits each micro-batch atomically through its metadata
    log, so a restart from ``checkpoint_dir`` neither loses nor repeats rows.
    """
    w = (df.writeStream.format("parquet").option("path", out_dir)
         .option("checkpointLocation", checkpoint_dir).outputMode(output_mode))
    if partition_by:
        w = w.partitionBy(*partition_by)
    q = w.trigger(availableNow=True).start() if available_now else w.start()
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()


class BoundedReplay:
    """Replays finite inputs through a streaming query and drains it completely.

    Every input stream gets an end-of-input marker stream through :meth:`mark`.
    :meth:`run` first drains the data (the marker folders are still empty),
    then writes the markers and resumes the query from its checkpoint, so the
    markers arrive strictly after the last data batch, however the data was
    cut into micro-batches. ``finish=False`` stops after the first phase,
    leaving a query that a later run (with more input) resumes.
    """

    def __init__(self, spark: SparkSession, run_dir: str):
        self.spark = spark
        self.run_dir = run_dir.rstrip("/")
        self.markers: list[tuple[str, StructType]] = []

    def in_time_order(self, data_dir: str, name: str, time: Column | str) -> str:
        """The folder with this run's copy of a table in event-time order (see :func:`in_time_order`)."""
        time = F.col(time) if isinstance(time, str) else time
        return in_time_order(self.spark, data_dir, name, time, f"{self.run_dir}/ordered-{name}")

    def mark(self, stream: DataFrame, name: str = "end-of-input") -> DataFrame:
        folder = f"{self.run_dir}/{name}"
        self.markers.append((folder, stream.schema))
        return with_end_marker(self.spark, stream, folder, finish=False)

    def mark_with_row(self, stream: DataFrame, name: str, row: tuple) -> DataFrame:
        """Like :meth:`mark`, with a caller-given end-of-input row (for streams without a time column)."""
        folder = f"{self.run_dir}/{name}"
        nullable = StructType([f.__class__(f.name, f.dataType, True) for f in stream.schema.fields])
        self.markers.append((folder, nullable, row))
        _mkdirs(self.spark, folder)
        return stream.unionByName(self.spark.readStream.schema(nullable).parquet(folder))

    def finish(self) -> None:
        for folder, schema, *row in self.markers:
            if row:
                self.spark.createDataFrame([row[0]], schema).coalesce(1).write.mode("append").parquet(folder)
            else:
                finish_input(self.spark, schema, folder)

    def run(self, df: DataFrame, output_mode: str = "append", finish: bool = True,
            handler: Callable[[DataFrame, int], None] | None = None) -> str:
        """Run ``df`` into ``<run_dir>/out`` (or ``handler``); returns the output folder."""
        out, ckpt = f"{self.run_dir}/out", f"{self.run_dir}/checkpoint"
        phases = [False, True] if finish and self.markers else [False]
        for last in phases:
            if last:
                self.finish()
            if handler is None:
                run_to_table(df, out, ckpt, output_mode)
            else:
                run_foreach_batch(df, handler, ckpt, output_mode)
        return out


def run_foreach_batch(df: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint_dir: str,
                      output_mode: str = "update") -> None:
    """Run a streaming query whose micro-batches go to ``handler(batch_df, batch_id)``.

    ``handler`` must be idempotent per ``batch_id`` (a replayed batch after a
    restart carries the same id and rows).
    """
    q = (df.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint_dir)
         .outputMode(output_mode).trigger(availableNow=True).start())
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()
