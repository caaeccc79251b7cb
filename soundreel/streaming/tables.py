"""Streaming reads of the landed tables, and keyed changelog sinks.

A landed table is read as a file stream over its current folders: its latest version, or
its own files, and its published batches. A stream that runs again with its checkpoint finds
the batches and versions published since, and reads only files it hasn't seen.

Results that must stay current (a count that changes when a late row arrives, a
soundtrack row replaced by a newer album record) are written by ``foreachBatch`` to
a changelog table: each micro-batch's changed rows go to their own ``epoch=N``
partition, in a folder of their own per attempt. A micro-batch replayed after a
failure computes the same rows again, so a second attempt of an epoch only repeats
identical rows, and the current table (the latest row of every key across epochs)
neither loses nor repeats anything.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from soundreel.sources import current_folders, new_attempt, path_exists, table_path
from soundreel.sources.schemas import TABLE_SCHEMAS


def stream_table(spark: SparkSession, root: str, name: str, max_files_per_trigger: int | None = None,
                 path: str | None = None) -> DataFrame:
    """Stream table ``name`` with its declared schema."""
    location = path or table_path(root, name)
    reader = spark.readStream.schema(TABLE_SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(any_of(current_folders(spark, location)))


def any_of(paths: Sequence[str]) -> str:
    """A path pattern that matches each of ``paths``, which lie on one file system.

    A stream takes one path only. It may differ from run to run if it is always a pattern:
    Spark expects all files that a stream has read to lie under a plain path."""
    escaped = [re.sub(r"([\\\[\]{}*?,])", r"\\\1", path.removeprefix("file:")) for path in paths]
    shared = os.path.commonprefix(escaped).rpartition("/")[0]
    return f"{shared}/{{{','.join(path[len(shared) + 1 :] for path in escaped)}}}"


def arrival() -> Column:
    """When a streamed record landed: its file's time, then its place in the file."""
    return F.struct("_metadata.file_modification_time", "_metadata.file_path", "_metadata.row_index").alias("arrival")


def changelog_writer(path: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function writing each micro-batch to ``path/epoch=<id>``."""

    def write(batch: DataFrame, epoch_id: int) -> None:
        batch.write.parquet(new_attempt(f"{path}/epoch={epoch_id}"))

    return write


def current_rows(spark: SparkSession, path: str, keys: Sequence[str], schema: str,
                 order: str = "") -> DataFrame:
    """The latest row of every key in a changelog table: the highest epoch wins, and within
    it the highest value of the column that ``order`` declares, if any.
    A stream that has not written yet gives an empty table."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    log = spark.read.schema(f"{schema}{order and f', {order}'}, epoch bigint, attempt string").parquet(path)
    within = [order.split()[0]] if order else []
    payload = [c for c in log.columns if c not in (*keys, *within, "epoch", "attempt")]
    latest = log.groupBy(*keys).agg(F.max_by(F.struct(*payload), F.struct("epoch", *within)).alias("_row"))
    return latest.select(*keys, "_row.*")


def run_to_end(writer, checkpoint: str) -> None:
    """Start a stream that processes everything available, and wait for it."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise error
