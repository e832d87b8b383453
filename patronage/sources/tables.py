"""Readers for the raw tables of a dataset folder.

A dataset folder holds one Parquet table per name (``<dir>/<name>.parquet``,
a file or a folder of part files).  Every reader applies the declared schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from patronage.sources import schemas


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read raw table ``name`` from ``data_dir`` under its declared schema."""
    return spark.read.schema(schemas.RAW_TABLES[name]).parquet(table_path(data_dir, name))


def is_directory(spark: SparkSession, path: str) -> bool:
    """True when ``path`` is a folder on its file system (local, HDFS or object store)."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isDirectory()


def stream_table(spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None) -> DataFrame:
    """Read raw table ``name`` as a file stream under its declared schema, in file arrival order.

    A table stored as a folder of part files is followed as new files land; a
    table stored as a single file is read from its folder with a name filter.
    """
    path = table_path(data_dir, name)
    reader = spark.readStream.schema(schemas.RAW_TABLES[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if is_directory(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(data_dir.rstrip("/"))


class Dataset:
    """Lazy access to the raw tables of one dataset folder."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)

    @property
    def menu(self) -> DataFrame:
        return self.table("menu")

    @property
    def members(self) -> DataFrame:
        return self.table("members")

    @property
    def purchases(self) -> DataFrame:
        return self.table("purchases")

    @property
    def online_orders(self) -> DataFrame:
        return self.table("online_orders")

    @property
    def plans(self) -> DataFrame:
        return self.table("plans")

    @property
    def subscription_events(self) -> DataFrame:
        return self.table("subscription_events")

    @property
    def journey_sample(self) -> DataFrame:
        return self.table("journey_sample")
