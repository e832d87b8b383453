"""Relational building blocks shared by the analytics operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Dimension tables larger than this many rows are joined without a broadcast.
DEFAULT_BROADCAST_ROWS = 100_000

_size_checks: dict[tuple[int, int], bool] = {}


def _fits(df: DataFrame, max_rows: int) -> bool:
    key = (df.semanticHash(), max_rows)
    fits = _size_checks.get(key)
    if fits is None:
        fits = df.limit(max_rows + 1).count() <= max_rows
        _size_checks[key] = fits
    return fits


def small_dimension(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Mark a dimension for broadcast only after checking its row count.

    The check reads at most ``max_rows + 1`` rows.  A larger table is
    returned unchanged, so Spark falls back to a shuffle join (or adaptive
    execution broadcasts it if the runtime size turns out small).  The result
    is remembered per query plan, so repeated use costs one check.
    """
    return F.broadcast(df) if _fits(df, max_rows) else df


def growing_dimension(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Mark a dimension that grows with the business, such as members, for a hash join.

    A small one is broadcast.  Of a larger one, each task holds its share of the
    keys, and the rows of the other table stream past it.  So no task holds the
    whole dimension, and none has to sort all rows of a very frequent key.
    """
    return F.broadcast(df) if _fits(df, max_rows) else df.hint("shuffle_hash")


def in_force(start: Column, end: Column, day: Column) -> Column:
    """Interval ``[start, end)`` holds on ``day``; a NULL end is open."""
    return (start <= day) & (end.isNull() | (end > day))


def repeat_rows(df: DataFrame, count_col: str) -> DataFrame:
    """Expand each row into ``count_col`` identical rows (undoes a count)."""
    return df.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col(count_col).cast("int")))).drop("_copy", count_col)


# Runs of identical rows are ordered as one row with a count and expanded again
# afterwards in chunks of at most this many copies.
COPY_CHUNK_ROWS = 100_000


def _collapse(df: DataFrame) -> DataFrame:
    """Identical rows as one row with their count in ``_n`` (combined map-side).

    A run longer than ``COPY_CHUNK_ROWS`` becomes several rows, told apart by
    ``_from`` (the number of the chunk's first copy in the run), each counting at
    most ``COPY_CHUNK_ROWS`` copies.  Rows of one run are interchangeable, so
    ordering code treats each chunk as a distinct row.
    """
    chunk = COPY_CHUNK_ROWS
    counted = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_total"))
    chunks = counted.withColumn("_from", F.explode(F.sequence(F.lit(1).cast("long"), F.col("_total"), F.lit(chunk).cast("long"))))
    return chunks.select(*df.columns, "_from", F.least(F.lit(chunk).cast("long"), F.col("_total") - F.col("_from") + 1).alias("_n"))


def _expand(df: DataFrame, key: str, day: str) -> DataFrame:
    """Turn each chunk row into its ``_n`` copies, numbered 1.._n in ``_copy``.

    Chunks are spread by ``(key, day, _from)`` first (a shuffle of one row per
    chunk), so the copies of one long run are written by many tasks.
    """
    spread = df.repartition(key, day, "_from")
    return spread.withColumn("_copy", F.explode(F.sequence(F.lit(1).cast("long"), F.col("_n"))))


def _ordered(df: DataFrame, key: str, day: str) -> DataFrame:
    """Rows with a key and a day, identical ones collapsed to one row with a count.

    What is left of a key is bounded by the calendar and the different rows of
    a day, however many rows the key has, so one window per key can order it.
    """
    return _collapse(df.where(F.col(key).isNotNull() & F.col(day).isNotNull()))


def with_neighbours(df: DataFrame, key: str, day: str, tie: str, columns: list[str]) -> DataFrame:
    """Add ``next_<c>`` and ``past_<c>`` for each of ``columns`` and ``day``: the values of
    the following and preceding row of the same ``key`` in ``(day, tie)`` order,
    plus ``first_<day>``, the key's earliest day, and ``seq``, the row's number within its key.

    Rows without a key or a day are dropped.  Rows equal in ``day`` and ``tie``
    must be interchangeable; copies of a row see each other as neighbours.
    """
    w = Window.partitionBy(key).orderBy(day, tie, "_from")
    values = [*columns, day]
    linked = _ordered(df, key, day).select(
        *df.columns,
        "_from",
        "_n",
        F.lead(F.struct(*values)).over(w).alias("_next"),
        F.lag(F.struct(*values)).over(w).alias("_past"),
        F.first(day).over(w).alias(f"first_{day}"),
        F.coalesce(F.sum("_n").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_before"),
    )
    # The last copy of a run takes the run's next row, the first copy its past row.
    last, first = F.col("_copy") == F.col("_n"), F.col("_copy") == 1
    return _expand(linked, key, day).select(
        *df.columns,
        *[F.when(last, F.col("_next")[c]).otherwise(F.col(c)).alias(f"next_{c}") for c in values],
        *[F.when(first, F.col("_past")[c]).otherwise(F.col(c)).alias(f"past_{c}") for c in values],
        f"first_{day}",
        (F.col("_before") + F.col("_copy")).alias("seq"),
    )


def number_within_key(df: DataFrame, key: str, day: str, order: list[Column], name: str) -> DataFrame:
    """Number each key's rows 1, 2, ... by ``day`` then ``order``; rows without a key or a day are dropped."""
    w = Window.partitionBy(key).orderBy(F.col(day), *order, F.col("_from")).rowsBetween(Window.unboundedPreceding, -1)
    before = _ordered(df, key, day).withColumn("_before", F.coalesce(F.sum("_n").over(w), F.lit(0)))
    return _expand(before, key, day).select(*df.columns, (F.col("_before") + F.col("_copy")).cast("long").alias(name))


def count_before(df: DataFrame, key: str, day: str, order: list[Column], flag: Column, name: str) -> DataFrame:
    """Add ``name``: how many earlier rows of the same key (by ``day`` then ``order``) satisfy ``flag``.

    Rows without a key or a day are dropped.
    """
    w = Window.partitionBy(key).orderBy(F.col(day), *order, F.col("_from")).rowsBetween(Window.unboundedPreceding, -1)
    hit = F.when(flag, F.lit(1)).otherwise(F.lit(0))
    hits = _ordered(df, key, day).withColumn("_hit", hit).withColumn("_before", F.coalesce(F.sum(F.col("_hit") * F.col("_n")).over(w), F.lit(0)))
    count = F.col("_before") + F.col("_hit") * (F.col("_copy") - 1)
    return _expand(hits, key, day).select(*df.columns, count.cast("long").alias(name))
