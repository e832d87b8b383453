"""Writing and reading the tables that jobs produce."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None, dynamic: bool = False) -> DataFrame:
    """Write ``df`` as Parquet at ``path``, replacing an earlier load, and read it back.

    With ``dynamic=True`` only the partitions present in ``df`` are replaced,
    so a rerun for some partition values leaves the others untouched.  The
    write commits atomically per job, so a lost executor only retries tasks.
    """
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if dynamic:
        writer = writer.option("partitionOverwriteMode", "dynamic")
    writer.parquet(path)
    # The schema is given, so that a table without rows can be read too; partition columns come last.
    last = partition_by or []
    schema = df.select(*(c for c in df.columns if c not in last), *last).schema
    return df.sparkSession.read.schema(schema).parquet(path)


def table_exists(spark: SparkSession, path: str) -> bool:
    """True when a table with committed data exists at ``path``.

    A folder counts once it holds a visible entry (a data file or a partition
    folder); hidden and underscore entries are staging or metadata.  Tables
    written with dynamic partition overwrite carry no ``_SUCCESS`` marker, so
    the marker is not required.
    """
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hadoop_path):
        return False
    for status in fs.listStatus(hadoop_path):
        name = status.getPath().getName()
        if not name.startswith(("_", ".")):
            return True
    return False
