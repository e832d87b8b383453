"""Near-duplicate documents by weighted MinHash.

Documents are compared by their five-word shingles, weighted by TF-IDF, so that
a passage that stands in many documents counts less.  Rarity makes up only a
part of a weight: in a large group of copies the shared shingles are common and
each change is rare, and a few changes must not outweigh all the rest.  Improved
consistent weighted sampling draws shingles such that two documents draw the
same one with a chance equal to their weighted Jaccard similarity.  Documents
that agree on all draws of a band become candidates, and are compared in full,
by the same weights.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronage.llm.common import stored, whole_text
from patronage.llm.groups import Texts, links, once, sharing
from patronage.llm.shingles import HASH_BITS, HASH_MASK, word_shingles
from patronage.llm.word_encoding import pieces

#: A pair with similarity 0.8 shares one of the bands with a chance of 0.9998.
BANDS, BAND_ROWS = 16, 4
#: Document frequencies are counted in this many buckets: shingles that share one count together.
FREQUENCY_BITS = 18
#: Part of a shingle's weight that depends on its rarity.
RARITY = 0.2
#: Bytes of text worked on at a time.
_PIECE = 1 << 18


def document_frequencies(texts: DataFrame) -> np.ndarray:
    """How many documents have a shingle of each hash bucket; all documents count."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << FREQUENCY_BITS, np.int64)
        for batch in batches:
            for part in pieces(batch, max_bytes=_PIECE):
                keys, _ = word_shingles(part["text"])
                counts += np.bincount((keys & HASH_MASK) >> (HASH_BITS - FREQUENCY_BITS), minlength=len(counts))
        at = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(at.astype(np.int32)), pa.array(counts[at])], ["at", "n"])

    out = np.zeros(1 << FREQUENCY_BITS)
    total = texts.select("text").mapInArrow(run, "at int, n long").groupBy("at").agg(F.sum("n").alias("n")).toArrow()
    out[total["at"].to_numpy()] = total["n"].to_numpy()
    return out


class Weights:
    """TF-IDF weights of a text's shingles.

    With ``rarity`` 1 the weight of a shingle goes with its inverse document
    frequency; a smaller one brings all weights closer together.
    """

    def __init__(self, frequencies: np.ndarray, n_docs: int, rarity: float = RARITY):
        idf = np.log((1 + n_docs) / (1 + np.minimum(frequencies, n_docs))) + 0.1
        self.idf = (1 - rarity + rarity * idf / (np.log(1 + n_docs) + 0.1)).astype(np.float32)

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        keys, counts = word_shingles(texts)
        return keys, counts * self.idf[(keys & HASH_MASK) >> (HASH_BITS - FREQUENCY_BITS)]


@lru_cache(maxsize=1)
def _random_tables() -> tuple[np.ndarray, np.ndarray]:
    """Quantiles of Gamma(2, 1), and their logarithms, by the mean of each of 65,536 equal shares."""
    x = np.linspace(1e-4, 30, 1 << 20)
    gamma = np.interp((np.arange(1 << 16) + 0.5) / (1 << 16), 1 - np.exp(-x) * (1 + x), x)
    return gamma.astype(np.float32), np.log(gamma).astype(np.float32)


def band_hashes(keys: np.ndarray, weights: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """The rows that have shingles, and for each of them one hash a band.

    Draw k of a text is the shingle with the least a = c / (y * exp(r)), where
    r, c ~ Gamma(2, 1) and b ~ U(0, 1) come from the hash of shingle and k, and
    y = exp(r * (t - b)) with t = floor(log(weight) / r + b).  The draw is the
    pair of shingle and t.
    """
    gamma, log_gamma = _random_tables()
    rows, hashes, log_weight = keys >> HASH_BITS, (keys & HASH_MASK).astype(np.uint64), np.log(weights).astype(np.float32)
    present, first = np.unique(rows, return_index=True)
    sizes = np.diff(np.append(first, len(rows)))
    place = np.repeat(np.arange(len(present)), sizes)
    factors = np.random.default_rng(11).integers(1 << 62, 1 << 63, BANDS * BAND_ROWS, np.uint64) | np.uint64(1)
    out = np.zeros((len(present), BANDS), np.uint64)
    for k, factor in enumerate(factors):
        x = hashes * factor
        x = (x ^ (x >> np.uint64(32))) * factor
        r = gamma[x >> np.uint64(48)]
        b = ((x >> np.uint64(16)) & np.uint64(0xFFFF)).astype(np.float32) * np.float32(1 / 65536)
        t = np.floor(log_weight / r + b)
        a = log_gamma[(x >> np.uint64(32)) & np.uint64(0xFFFF)] - r * (t - b + 1)
        hits = np.flatnonzero(a == np.minimum.reduceat(a, first)[place])
        hits = hits[np.diff(place[hits], prepend=-1) > 0]  # the first of equal ones
        drawn = (hashes[hits] ^ (t[hits].astype(np.int64).astype(np.uint64) << np.uint64(HASH_BITS))) * factor
        band = k // BAND_ROWS
        out[:, band] = (out[:, band] ^ (drawn >> np.uint64(31)) ^ drawn) * np.uint64(0x94D049BB133111EB) + np.uint64(band)
    return present, out.view(np.int64)


def near_duplicates(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """The group of each document: ``doc_id``, ``node``, ``group``, ``n_links``.

    ``node`` is a hash of the text, so equal texts share it.  Two texts are
    linked if their weighted Jaccard similarity is ``threshold`` or more, and
    ``group`` is the smallest node that links lead to.  ``n_links`` counts the
    links found of the text to others.  Each row of ``docs`` gives a row.  Null
    texts are empty ones, all texts without words are alike, and a text of less
    than five words is one shingle.
    """
    texts = docs.select("doc_id", whole_text().alias("text")).withColumn("node", F.xxhash64("text"))
    nodes = stored(texts.select("doc_id", "node"), "text-nodes")
    frequencies, n_docs = document_frequencies(texts), nodes.count()
    weigh = Weights(frequencies, n_docs)

    def bands(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in pieces(once(batch), max_bytes=_PIECE):
                keys, weights = weigh(part["text"])
                if len(keys):
                    rows, hashes = band_hashes(keys, weights, part.num_rows)
                    own = np.repeat(part["node"].to_numpy()[rows], BANDS)
                    yield pa.RecordBatch.from_arrays([pa.array(own), pa.array(hashes.ravel())], ["node", "hash"])

    shared = sharing(texts.select("node", "text").mapInArrow(bands, "node long, hash long"))
    # One document stands for all with the same text.
    candidates = nodes.join(shared.select("node").distinct(), "node").groupBy("node").agg(F.min("doc_id").alias("doc_id"))
    t, c = texts.alias("t"), candidates.alias("c")
    compared = stored(t.join(c, F.col("t.doc_id").eqNullSafe(F.col("c.doc_id")) & (F.col("t.node") == F.col("c.node"))).select("t.node", "text"), "candidates")

    found, components = links(shared, Texts(compared, weigh, threshold, _PIECE))
    degrees = found.select(F.explode(F.array("a", "b")).alias("node")).groupBy("node").agg(F.count("*").alias("n_links"))
    groups = components.join(degrees, "node")
    return nodes.join(groups, "node", "left").select("doc_id", "node", F.coalesce("component", "node").alias("group"), F.coalesce("n_links", F.lit(0)).alias("n_links"))


def first_of_each_group(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """``docs`` with the document of smallest ``doc_id`` of each group; columns and texts as they are.

    Rows that repeat the id and the text of a document stay or go with it.
    """
    groups = near_duplicates(docs, threshold)
    kept = groups.groupBy("group").agg(F.min_by(F.struct("doc_id", "node"), F.struct(F.coalesce("doc_id", F.lit(2**63 - 1)), "node")).alias("first")).select("first.*").alias("k")
    d = docs.select(F.struct(*docs.columns).alias("row"), "doc_id", F.xxhash64(whole_text()).alias("node")).alias("d")
    return d.join(kept, F.col("d.doc_id").eqNullSafe(F.col("k.doc_id")) & (F.col("d.node") == F.col("k.node")), "left_semi").select("row.*")
