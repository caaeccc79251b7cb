"""Readers for the collections the jobs work on.

A table lives at ``<root>/<name>.parquet`` (a file or a folder of part files) unless
a catalog override points it elsewhere, for instance at a snapshot a job wrote.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession

from soundreel.sources.schemas import TABLE_SCHEMAS
from soundreel.sources.sinks import read_published, work_root


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under ``root``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def scan_collection(
    spark: SparkSession,
    path: str,
    fmt: str = "parquet",
    schema: str | None = None,
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Load a collection of (possibly nested) records.

    ``fmt`` is any installed Spark source: ``parquet``, ``json`` (JSON Lines), ``orc``…
    With ``schema`` the reader skips inference; without it, the source infers one.
    """
    reader = spark.read.format(fmt).options(**dict(options or {}))
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(path)


def scan_projected(
    df: DataFrame,
    predicate: Column | None = None,
    include: Iterable[str | Column] | None = None,
    exclude: Iterable[str] | None = None,
) -> DataFrame:
    """Filter then project a scan; Catalyst pushes both into the Parquet reader.

    ``include`` may name nested fields (``"raw_data.id"``); ``exclude`` drops columns.
    """
    out = df if predicate is None else df.filter(predicate)
    if include is not None:
        out = out.select(*include)
    if exclude:
        out = out.drop(*exclude)
    return out


class Catalog:
    """Named tables under one root, with optional per-table overrides.

    Every read uses the declared schema of the table, so a job sees stable types
    whatever the files hold, and nested fields it does not use are never read.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        overrides: Mapping[str, str] | None = None,
    ) -> None:
        self.spark = spark
        self.root = root
        self.overrides = dict(overrides or {})
        if spark.sparkContext.master.startswith("local"):
            work_root(spark)  # several jobs checkpoint; a cluster session names its own folder

    def path(self, name: str) -> str:
        return self.overrides.get(name) or table_path(self.root, name)

    def read(self, name: str) -> DataFrame:
        return read_published(self.spark, self.path(name), TABLE_SCHEMAS.get(name))

    @property
    def genres(self) -> DataFrame:
        return self.read("genres")

    @property
    def movies(self) -> DataFrame:
        return self.read("movies")

    @property
    def search_responses(self) -> DataFrame:
        return self.read("search_responses")

    @property
    def album_hits(self) -> DataFrame:
        return self.read("album_hits")

    @property
    def album_responses(self) -> DataFrame:
        return self.read("album_responses")

    @property
    def albums(self) -> DataFrame:
        return self.read("albums")
