"""Writers: new tables, appends, per-batch appends and keyed upsert into a new snapshot.

No writer removes anything. Every write goes to a folder of its own. A batch, or a new
version of a table, counts only once a numbered marker beside the table names its folder;
the marker appears in one step after the write, so a write that stopped half-way is never
read and never stands in the way of the next attempt. Readers take the latest version and
add all published batches.

Output folders default to a place under the session's ``spark.checkpoint.dir``, the
shared folder the cluster names for durable intermediate data.
"""

from __future__ import annotations

import tempfile
import time
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def work_root(spark: SparkSession) -> str:
    """Shared folder for job outputs and stream checkpoints.

    Taken from ``spark.checkpoint.dir`` (or the context's checkpoint folder). Only a
    local-mode session without one gets a fresh temporary folder, as tests do; a
    cluster session without the setting is an error, because a machine-local folder
    would not survive the loss of an executor.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder for job outputs")
    root = tempfile.mkdtemp(prefix="soundreel-")
    spark.sparkContext.setCheckpointDir(root)
    return root


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A folder no earlier run used, for one run of ``job``."""
    stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime())
    return f"{work_root(spark)}/soundreel/{job}/{stamp}-{uuid.uuid4().hex[:8]}"


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath, hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on the file system that holds it (local, HDFS, S3…)."""
    hpath, fs = _hadoop_path(spark, path)
    return bool(fs.exists(hpath))


def is_committed(spark: SparkSession, path: str) -> bool:
    """Whether a Spark write to ``path`` finished (its ``_SUCCESS`` marker exists)."""
    return path_exists(spark, f"{path.rstrip('/')}/_SUCCESS")


def mark_done(spark: SparkSession, path: str, content: str = "") -> None:
    """Create the marker file ``path`` holding ``content`` (a finished step's flag).

    The file is written under another name first, so a marker is never seen half-written."""
    hpath, fs = _hadoop_path(spark, path)
    draft, _ = _hadoop_path(spark, f"{path}.{uuid.uuid4().hex}.draft")
    out = fs.create(draft, False)
    if content:
        out.write(bytearray(content.encode("utf-8")))
    out.close()
    if fs.exists(hpath) or not fs.rename(draft, hpath):
        raise FileExistsError(path)


def published(spark: SparkSession, path: str, kind: str) -> dict[int, str]:
    """Number and folder of each ``kind`` ("batch" or "version") published for a table."""
    folder, fs = _hadoop_path(spark, f"{path.rstrip('/')}.{kind}")
    if not fs.exists(folder):
        return {}
    names = [status.getPath().getName() for status in fs.listStatus(folder)]
    return {int(n.removesuffix(".done")): read_marker(spark, f"{path.rstrip('/')}.{kind}/{n}")
            for n in names if n.endswith(".done")}


def current_folders(spark: SparkSession, path: str) -> list[str]:
    """Where the current rows of a table lie: its latest version, or its own files, and all batches."""
    versions, batches = published(spark, path, "version"), published(spark, path, "batch")
    own = [versions[max(versions)]] if versions else [path] if path_exists(spark, path) else []
    return own + [batches[b] for b in sorted(batches)]


def read_published(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """The current rows of a table."""
    reader = spark.read.schema(schema) if schema else spark.read
    return reader.parquet(*current_folders(spark, path))


def table_state(spark: SparkSession, path: str) -> str:
    """A text that changes whenever a table's current files do."""
    parts = []
    for folder in current_folders(spark, path):
        hpath, fs = _hadoop_path(spark, folder)
        size = fs.getContentSummary(hpath)
        parts.append(f"{folder}:{size.getFileCount()}:{size.getLength()}:{fs.getFileStatus(hpath).getModificationTime()}")
    return "|".join(parts)


def write_version(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as the next version of the table at ``path``, which readers then see
    instead of what was there, and return it."""
    folder = new_attempt(f"{path.rstrip('/')}.version")
    written = write_new_table(df, folder)
    publish_version(df.sparkSession, path, folder)
    return written


def publish_version(spark: SparkSession, path: str, folder: str) -> None:
    """Make the finished table in ``folder`` the next version of the table at ``path``,
    unless it is the latest one already."""
    versions = published(spark, path, "version")
    number = max(versions, default=0)
    if versions.get(number) != folder:
        mark_done(spark, f"{path.rstrip('/')}.version/{number + 1}.done", folder)


def publish_batch(spark: SparkSession, path: str, batch_id: int, folder: str) -> None:
    """Make the finished table in ``folder`` batch ``batch_id`` of the table at ``path``,
    unless it is so already."""
    if published(spark, path, "batch").get(batch_id) != folder:
        mark_done(spark, f"{path.rstrip('/')}.batch/{batch_id}.done", folder)


def read_marker(spark: SparkSession, path: str) -> str:
    """The content of a marker file written by :func:`mark_done`."""
    hpath, fs = _hadoop_path(spark, path)
    jvm = spark.sparkContext._jvm
    reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(fs.open(hpath), "UTF-8"))
    try:
        return reader.readLine() or ""
    finally:
        reader.close()


def new_attempt(path: str) -> str:
    """A folder under ``path`` that no earlier attempt used."""
    return f"{path.rstrip('/')}/attempt={uuid.uuid4().hex}"


def write_table(df: DataFrame, path: str, mode: str = "errorifexists",
                partition_by: list[str] | None = None) -> None:
    """Write ``df`` as Parquet. ``mode`` is Spark's save mode; the default refuses to
    touch an existing folder."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_new_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to the new folder ``path`` and return the written table."""
    write_table(df, path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def append_rows(df: DataFrame, path: str) -> None:
    """Append records; running the same append twice stores them twice."""
    write_table(df, path, mode="append")


def append_batch(df: DataFrame, path: str, batch_id: int) -> bool:
    """Append ``df`` to the table at ``path`` as batch ``batch_id``, once.

    Stored rows are not touched. If the batch is already published, nothing is added.
    Returns whether it wrote.
    """
    spark = df.sparkSession
    if batch_id in published(spark, path, "batch"):
        return False
    folder = new_attempt(f"{path.rstrip('/')}.batch")
    write_table(df, folder)
    publish_batch(spark, path, batch_id, folder)
    return True


def upsert_by_key(stored: DataFrame, incoming: DataFrame, stored_key: Column,
                  incoming_key: Column) -> DataFrame:
    """Keyed upsert as a plan: incoming rows replace stored rows with the same key.

    ``incoming`` must hold one row per key. Stored rows whose key is absent are kept
    as they are, incoming rows with a new key are inserted, and an incoming row
    replaces the stored fields whole (an incoming null overwrites a stored value).
    Columns that only ``stored`` has keep their values (of one copy, if a key is stored
    more than once); columns that only ``incoming`` has are added, null in kept rows.
    Write the result to a new folder.
    """
    keys = incoming.select(incoming_key.alias("_upsert_key"))
    kept = stored.join(keys, stored_key == F.col("_upsert_key"), "left_anti")
    others = [c for c in stored.columns if c not in incoming.columns]
    if others:
        rest = stored.groupBy(stored_key.alias("_upsert_key")).agg(F.any_value(F.struct(*others)).alias("_rest"))
        incoming = (incoming.withColumn("_upsert_key", incoming_key).join(rest, "_upsert_key", "left")
                    .select(*incoming.columns, *[F.col("_rest")[c].alias(c) for c in others]))
    return kept.unionByName(incoming, allowMissingColumns=True)
