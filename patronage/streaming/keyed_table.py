"""A Parquet result table updated in place by key from a streaming query.

Rows are stored partitioned by a hash bucket of the key.  Each micro-batch
replaces only the buckets its keys fall in: the current rows of those buckets
are read, rows whose key arrives again are replaced, and the merged buckets
are checkpointed (cutting the read of the table out of the lineage) and then
written with dynamic partition overwrite.  The streaming aggregation emits
absolute values per key, so replaying a batch after a failure writes the
same rows again: the sink is idempotent and the query exactly-once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.plans.storage import table_exists
from patronage.session import checkpoint_root

BUCKET = "key_bucket"


class KeyedTable:
    def __init__(self, spark: SparkSession, path: str, keys: Sequence[str], buckets: int = 64):
        self.spark = spark
        self.path = path
        self.keys = list(keys)
        self.buckets = buckets

    def _bucket(self):
        return F.pmod(F.xxhash64(*self.keys), F.lit(self.buckets)).cast("int")

    def upsert(self, changed: DataFrame) -> None:
        """Insert or replace ``changed`` rows by key."""
        checkpoint_root(self.spark)
        incoming = changed.withColumn(BUCKET, self._bucket())
        touched = [r[BUCKET] for r in incoming.select(BUCKET).distinct().collect()]
        if not touched:
            return
        merged = incoming
        if table_exists(self.spark, self.path):
            current = self.spark.read.parquet(self.path).where(F.col(BUCKET).isin(touched))
            kept = current.join(incoming.select(*self.keys), self.keys, "left_anti")
            merged = kept.unionByName(incoming)
        merged = merged.checkpoint(eager=True)
        (
            merged.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(BUCKET)
            .parquet(self.path)
        )

    def replace(self, rows: DataFrame) -> None:
        """Rewrite the whole table from ``rows`` (one row per key)."""
        rows.withColumn(BUCKET, self._bucket()).write.mode("overwrite").partitionBy(BUCKET).parquet(self.path)

    def read(self) -> DataFrame:
        return self.spark.read.parquet(self.path).drop(BUCKET)


def state_rows(spark: SparkSession, checkpoint: str, columns: Sequence[str]) -> DataFrame:
    """The keyed aggregation state of a streaming query, one row per key.

    Reads the query's checkpoint with Spark's ``statestore`` data source and
    names the key and aggregate fields ``columns`` in order.  The state holds
    the absolute value of every aggregate, so it can rebuild a result table
    whose files were damaged, e.g. by a crash inside a partition overwrite.
    """
    state = spark.read.format("statestore").load(checkpoint)
    fields = state.schema["key"].dataType.fields + state.schema["value"].dataType.fields
    if len(fields) != len(columns):
        raise ValueError(f"state has {len(fields)} fields, {len(columns)} names given")
    # Aggregate fields can share a name (two sums), so rename them by position with a cast.
    named = [f"`{name}`:{field.dataType.simpleString()}" for name, field in zip(columns, fields)]
    keys = len(state.schema["key"].dataType.fields)
    key_type = "struct<" + ",".join(named[:keys]) + ">"
    value_type = "struct<" + ",".join(named[keys:]) + ">"
    return state.select(F.col("key").cast(key_type).alias("k"), F.col("value").cast(value_type).alias("v")).select("k.*", "v.*")
