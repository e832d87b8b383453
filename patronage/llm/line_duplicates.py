"""Remove lines that repeat, exactly or nearly, across a corpus.

Lines are compared by their sets of character shingles.  MinHash signatures cut
into short bands bring similar lines together, their exact Jaccard similarity
is checked, and of each connected group of lines the first in the corpus stays.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronage.llm.common import WORD, stored, whole_text
from patronage.llm.groups import Texts, links, once, sharing
from patronage.llm.shingles import character_runs, character_shingles
from patronage.llm.word_encoding import pieces

#: Two lines with similarity 0.8 share one of the bands with a chance of 0.997.
BANDS, BAND_ROWS = 8, 3
#: Bytes of text worked on at a time: few enough for their arrays to stay in the cache.
_PIECE = 1 << 15


def band_hashes(shingles: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The rows that have shingles, and for each of them one hash a band; ``rows`` is ascending."""
    first = np.flatnonzero(np.diff(rows, prepend=-1))
    present, x = rows[first], shingles.astype(np.uint64)
    x = (x ^ (x >> np.uint64(21))).astype(np.uint32)
    factors = np.random.default_rng(12).integers(1 << 30, 1 << 32, BANDS * BAND_ROWS, np.uint32) | np.uint32(1)
    out = np.zeros((len(present), BANDS), np.uint64)
    for k, factor in enumerate(factors):
        y = x * factor
        y ^= y >> np.uint32(15)
        least = np.minimum.reduceat(y * factor, first).astype(np.uint64)
        out[:, k // BAND_ROWS] = (out[:, k // BAND_ROWS] ^ least) * np.uint64(0x94D049BB133111EB) + np.uint64(k // BAND_ROWS + 1)
    return present, (out ^ (out >> np.uint64(32))).view(np.int64)


def _lines(docs: DataFrame) -> DataFrame:
    lines = docs.select("doc_id", F.xxhash64(whole_text()).alias("text_hash"), F.posexplode(F.split(whole_text(), "\n")).alias("at", "line"))
    return lines.where(F.col("line").rlike(WORD)).withColumn("node", F.xxhash64("line"))


def repeated_lines(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """The lines to remove: ``doc_id``, ``text_hash`` and ``lines``, their numbers from 0.

    Lines are linked if they are equal or the Jaccard similarity of their
    shingles is ``threshold`` or more.  Of each connected group the first line
    stays, by ``doc_id`` (null last), then number.  Lines without a word are left
    alone.  Documents without such lines give no row.
    """
    lines = stored(_lines(docs).drop("line"), "lines")

    def bands(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in pieces(once(batch), "line", _PIECE):
                rows, hashes = band_hashes(*character_runs(part["line"]))
                own = np.repeat(part["node"].to_numpy()[rows], BANDS)
                yield pa.RecordBatch.from_arrays([pa.array(own), pa.array(hashes.ravel())], ["node", "hash"])

    shared = sharing(_lines(docs).select("node", "line").mapInArrow(bands, "node long, hash long"))
    # One line stands for all equal ones.
    candidates = lines.join(shared.select("node").distinct(), "node").groupBy("node").agg(F.min(F.struct("doc_id", "text_hash", "at")).alias("first"))
    wanted = candidates.groupBy("first.doc_id", "first.text_hash").agg(F.collect_list("first.at").alias("wanted")).alias("w")
    d = docs.select("doc_id", whole_text().alias("text")).withColumn("text_hash", F.xxhash64("text")).alias("d")
    found = d.join(wanted, F.col("d.doc_id").eqNullSafe(F.col("w.doc_id")) & (F.col("d.text_hash") == F.col("w.text_hash")))
    texts = stored(found.select(F.explode(F.transform("wanted", lambda i: F.get(F.split("text", "\n"), i))).alias("text")).select(F.xxhash64("text").alias("node"), "text"), "line-texts")

    def weigh(some: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        shingles = character_shingles(some)
        return shingles, np.ones(len(shingles))

    _, groups = links(shared, Texts(texts, weigh, threshold, _PIECE))
    grouped = lines.join(groups, "node", "left").select("doc_id", "text_hash", "at", F.coalesce("component", "node").alias("group"))
    place = F.struct(F.coalesce("doc_id", F.lit(2**63 - 1)).alias("doc"), "text_hash", "at")
    firsts = grouped.groupBy("group").agg(F.min(place).alias("first"), F.count("*").alias("n")).where("n > 1").select("group", "first")
    repeated = grouped.join(firsts, "group").where(place != F.col("first"))
    return repeated.groupBy("doc_id", "text_hash").agg(F.collect_set("at").alias("lines"))


def without_repeated_lines(docs: DataFrame, threshold: float = 0.8, count: str = "n_removed") -> DataFrame:
    """``docs`` with each repeated line removed, and its number of them in ``count``, in place of such a column.

    Other columns stay as they are, but for ``n_chars``, the length of the text.
    Null texts stay null.  Rows that repeat the id and the text of a document
    are changed as it is.
    """
    repeated = repeated_lines(docs, threshold).alias("r")
    d = docs.select(F.struct(*docs.columns).alias("row"), "doc_id", F.xxhash64(whole_text()).alias("text_hash")).alias("d")
    joined = d.join(repeated, F.col("d.doc_id").eqNullSafe(F.col("r.doc_id")) & (F.col("d.text_hash") == F.col("r.text_hash")), "left")
    kept = F.filter(F.split("row.text", "\n"), lambda line, i: ~F.array_contains("lines", i))
    text = F.when(F.col("lines").isNull(), F.col("row.text")).otherwise(F.array_join(kept, "\n"))
    changed = {"text": text, "n_chars": F.length(text)}
    columns = [(changed[c].cast(docs.schema[c].dataType) if c in changed else F.col("row")[c]).alias(c) for c in docs.columns if c != count]
    return joined.select(*columns, F.coalesce(F.size("lines"), F.lit(0)).alias(count))
