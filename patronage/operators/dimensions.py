"""Checks of the dimension keys that the analytics assume unique."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Key columns, per dimension table, that the loyalty and subscription analytics assume unique.
DIMENSION_KEYS: Mapping[str, Sequence[str]] = {
    "menu": ("product_id",),
    "members": ("customer_id",),
    "plans": ("plan_id", "plan_name"),
}


def _bad_values(df: DataFrame, key: str) -> DataFrame:
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("occurrences"))
    return counts.where(F.col(key).isNull() | (F.col("occurrences") > 1))


def check_dimension_keys(tables: Mapping[str, DataFrame], keys: Mapping[str, Sequence[str]] = DIMENSION_KEYS) -> DataFrame:
    """Every NULL or repeated key value: table, key column, value as text and its row count."""
    parts = []
    for table_name, columns in keys.items():
        for key in columns:
            bad = _bad_values(tables[table_name], key)
            parts.append(
                bad.select(
                    F.lit(table_name).alias("table_name"),
                    F.lit(key).alias("key_column"),
                    F.col(key).cast("string").alias("key_value"),
                    "occurrences",
                )
            )
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def key_report(tables: Mapping[str, DataFrame], keys: Mapping[str, Sequence[str]] = DIMENSION_KEYS) -> DataFrame:
    """Per table: rows, and rows whose value in any key column is NULL or repeated."""
    parts = []
    for table_name, columns in keys.items():
        df = tables[table_name]
        flagged = df
        bad_any = F.lit(False)
        for i, key in enumerate(columns):
            repeated = _bad_values(df, key).where(F.col(key).isNotNull()).select(key, F.lit(True).alias(f"_bad{i}"))
            flagged = flagged.join(repeated, key, "left")
            bad_any = bad_any | F.col(key).isNull() | F.col(f"_bad{i}").isNotNull()
        parts.append(
            flagged.agg(
                F.lit(table_name).alias("table_name"),
                F.count(F.lit(1)).alias("row_count"),
                F.count(F.when(bad_any, True)).alias("bad_key_rows"),
            )
        )
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
