"""Groups of similar texts: checked links from shared buckets, and their components.

Texts that share a bucket may be alike.  Each text is first compared with the
middle of its bucket, which connects most of those that belong together.  Where
that leaves texts apart, all of them are compared with each other and with the
rest: a large group is cut into blocks, and each two blocks meet in a cell of
their own, where the weights that its texts share come from one matrix product.

No group is ever brought together in one task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from patronage.llm.common import stored
from patronage.llm.shingles import HASH_BITS, HASH_MASK, jaccard
from patronage.llm.word_encoding import pieces

#: A block of a large group has about so many texts, or so many bytes of text.
BLOCK_TEXTS, BLOCK_BYTES = 512, 4 << 20
#: Numbers in a part of the matrix of texts and shingles.
_PART = 1 << 21


def once(batch: pa.RecordBatch) -> pa.RecordBatch:
    """The first row of each ``node``, so that frequent texts aren't described again and again."""
    _, first = np.unique(batch["node"].to_numpy(), return_index=True)
    return batch if len(first) == batch.num_rows else batch.take(pa.array(np.sort(first)))


def sharing(bands: DataFrame) -> DataFrame:
    """``node``, ``hash`` and ``place`` of the nodes that aren't alone with a hash.

    ``bands`` has a ``node`` and a ``hash`` for each band of its text; rows may
    repeat.  ``place`` orders nodes by how many others they meet in all bands,
    most first: the text that others were made from stands in their middle.
    """
    same = Window.partitionBy("hash")
    ends = bands.select("node", "hash", F.min("node").over(same).alias("low"), F.max("node").over(same).alias("high"))
    shared = stored(ends.where("low < high").select("node", "hash").distinct(), "shared-bands")
    met = shared.join(shared.groupBy("hash").agg(F.count("*").alias("n")), "hash").groupBy("node").agg((-F.sum("n")).alias("place"))
    return stored(shared.join(met, "node"), "placed-bands")


def shared_weights(hashes: np.ndarray, rows: np.ndarray, weights: np.ndarray, n: int) -> np.ndarray:
    """For each two of ``n`` rows, the sum of the smaller weights of the hashes that both have."""
    out = np.zeros((n, n))
    order = np.argsort(hashes, kind="stable")
    hashes, rows, weights = hashes[order], rows[order], weights[order].astype(np.float64)
    step = max(1, _PART // n)
    while True:
        first = np.flatnonzero(np.diff(hashes, prepend=-1))
        sizes = np.diff(np.append(first, len(hashes)))
        several = np.repeat(sizes > 1, sizes)
        hashes, rows, weights, sizes = hashes[several], rows[several], weights[several], sizes[sizes > 1]
        if not len(hashes):
            return out
        # What all rows with a hash have of its weight counts now, what some have more in the next turn.
        ends = np.cumsum(sizes)
        least = np.minimum.reduceat(weights, ends - sizes)
        for at in range(0, len(sizes), step):
            part = slice((ends - sizes)[at], ends[min(at + step, len(sizes)) - 1])
            has = np.zeros((n, min(step, len(sizes) - at)))
            has[rows[part], np.repeat(np.arange(has.shape[1]), sizes[at : at + step])] = 1
            out += (has * least[at : at + step]) @ has.T
        weights = weights - np.repeat(least, sizes)
        more = weights > 0
        hashes, rows, weights = hashes[more], rows[more], weights[more]


def spanning_links(alike: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of rows that connect what the symmetric matrix ``alike`` connects, without all its pairs."""
    label, found = np.arange(len(alike)), []
    while True:
        around = np.where(alike, label, len(alike))
        to = around.argmin(1)
        better = np.flatnonzero(around[np.arange(len(alike)), to] < label)
        if not len(better):
            pairs = np.unique(np.sort(np.concatenate([np.empty((0, 2), np.int64), *found]), 1), axis=0)
            return pairs[:, 0], pairs[:, 1]
        found.append(np.stack([better, to[better]], 1))
        label[better] = around[better, to[better]]


def _whole_cells(batches: Iterator[pa.RecordBatch], max_bytes: int) -> Iterator[pa.Table]:
    """Runs of whole cells with about ``max_bytes`` of text, or one cell; rows come in the order of cells."""
    held, size = [], 0
    for batch in batches:
        for part in pieces(batch, max_bytes=max_bytes):
            held.append(part)
            size += pc.sum(pc.binary_length(part["text"])).as_py() or 0
            if size >= max_bytes:
                table = pa.Table.from_batches(held)
                cells = table["cell"].to_numpy()
                last = int(np.flatnonzero(np.diff(cells, prepend=~cells[0]))[-1])
                if last:
                    yield table.slice(0, last)
                    held = table.slice(last).to_batches()
                    size = sum(pc.sum(pc.binary_length(b["text"])).as_py() or 0 for b in held)
    if held:
        yield pa.Table.from_batches(held)


class Texts:
    """Stored texts (``node``, ``text``) that are compared by the weighted Jaccard similarity of their shingles.

    ``weigh`` turns texts into shingles, as row << HASH_BITS | hash in order, and
    their weights.  About ``piece`` bytes of text are worked on at a time.
    """

    def __init__(self, table: DataFrame, weigh: Callable[[pa.Array], tuple[np.ndarray, np.ndarray]], threshold: float, piece: int):
        self.table, self.weigh, self.threshold, self.piece = table, weigh, threshold, piece

    def alike(self, pairs: DataFrame) -> DataFrame:
        """The pairs ``a``, ``b`` whose texts have the similarity ``threshold`` or more."""
        weigh, threshold, piece = self.weigh, self.threshold, self.piece

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for part in pieces(batch, "text_b", piece):
                    value = jaccard(*weigh(part["text_a"]), *weigh(part["text_b"]), part.num_rows)
                    yield part.select(["a", "b"]).filter(pa.array(value >= threshold))

        sides = (self.table.select(F.col("node").alias(s), F.col("text").alias(f"text_{s}")) for s in "ab")
        return pairs.join(next(sides), "a").join(next(sides), "b").mapInArrow(run, "a long, b long").distinct()

    def alike_within(self, members: DataFrame) -> DataFrame:
        """Pairs ``a``, ``b`` of alike texts that connect all components of a group with such texts.

        ``members`` has ``group``, ``node`` and ``component``.  The texts of a
        group's largest component are compared with all others, and these with
        each other.
        """
        weigh, threshold, piece = self.weigh, self.threshold, self.piece

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for table in _whole_cells(batches, piece):
                keys, weights = weigh(table["text"].combine_chunks())
                cells, nodes, of = (table[c].to_numpy() for c in ("cell", "node", "component"))
                starts = np.flatnonzero(np.diff(cells, prepend=~cells[0]))
                starts = starts[np.diff(starts // 64, prepend=-1) > 0]  # small cells share a matrix
                ends = np.append(starts[1:], len(cells))
                total = np.bincount(keys >> HASH_BITS, weights, len(cells))
                bounds = np.searchsorted(keys, np.append(starts, len(cells)) << HASH_BITS)
                found = [np.empty((0, 2), np.int64)]
                for start, end, low, high in zip(starts, ends, bounds, bounds[1:], strict=False):
                    both = shared_weights(keys[low:high] & HASH_MASK, (keys[low:high] >> HASH_BITS) - start, weights[low:high], end - start)
                    every = np.add.outer(total[start:end], total[start:end]) - both
                    alike = (np.divide(both, every, out=both, where=every > 0) >= threshold) & (of[start:end, None] != of[start:end])
                    alike &= cells[start:end, None] == cells[start:end]
                    if alike.any():
                        found.append(np.stack([nodes[start + side] for side in spanning_links(alike)], 1))
                pairs = np.sort(np.concatenate(found), 1)
                yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["a", "b"])

        sized = members.join(self.table.select("node", F.octet_length("text").alias("bytes")), "node")
        parts = sized.groupBy("group", "component").agg(F.count("*").alias("n"), F.sum("bytes").alias("bytes"))
        main = F.max(F.struct("n", "bytes", "component"))
        blocks = lambda n, size: F.ceil(F.greatest(n / BLOCK_TEXTS, size / BLOCK_BYTES, F.lit(1))).cast("int")
        groups = parts.groupBy("group").agg(main.alias("main"), F.sum("n").alias("n"), F.sum("bytes").alias("size")).select(
            "group",
            F.col("main.component").alias("main"),
            blocks(F.col("main.n"), F.col("main.bytes")).alias("main_blocks"),
            blocks(F.col("n") - F.col("main.n"), F.col("size") - F.col("main.bytes")).alias("other_blocks"),
        )
        # Blocks of the largest component follow those of the others and meet only these.
        inner, place = F.col("component") == F.col("main"), F.xxhash64("node", F.lit(1))
        block = F.when(inner, F.col("other_blocks") + F.pmod(place, "main_blocks")).otherwise(F.pmod(place, "other_blocks"))
        last = F.col("other_blocks") - 1 + F.when(inner, 0).otherwise(F.col("main_blocks"))
        placed = members.join(groups, "group").withColumn("block", block.cast("int")).withColumn("with", F.explode(F.sequence(F.lit(0), last))).where("block <> with")
        cells = placed.select(F.xxhash64("group", F.least("block", "with"), F.greatest("block", "with")).alias("cell"), "node", "component")
        return cells.join(self.table, "node").repartition("cell").sortWithinPartitions("cell").mapInArrow(run, "a long, b long").distinct()


def _connected(labels: DataFrame, found: DataFrame) -> DataFrame:
    """``labels`` (``node``, ``component``) after further links: only components are connected, not nodes again."""
    of = [labels.select(F.col("node").alias(s), F.col("component").alias(f"of_{s}")) for s in "ab"]
    edges = found.join(of[0], "a").join(of[1], "b").where("of_a <> of_b").select(F.col("of_a").alias("a"), F.col("of_b").alias("b"))
    if edges.isEmpty():
        return labels
    merged = components(edges).select(F.col("node").alias("component"), F.col("component").alias("into"))
    return stored(labels.join(merged, "component", "left").select("node", F.coalesce("into", "component").alias("component")), "linked-nodes")


def _apart(members: DataFrame, labels: DataFrame) -> DataFrame:
    """The members of groups that lie in several components, with those.

    Of groups with the same members, such as those of texts that share a whole
    passage, one stays.
    """
    placed = members.join(labels, "node")
    sizes = placed.groupBy("group").agg(
        F.count("*").alias("n"), F.min("component").alias("low"), F.max("component").alias("high"), F.sum(F.xxhash64("node").cast("decimal(38,0)")).alias("same")
    )
    different = sizes.where("low < high").groupBy("n", "same").agg(F.min("group").alias("group"))
    return stored(placed.join(different.select("group"), "group"), "open-groups")


def links(shared: DataFrame, texts: Texts) -> tuple[DataFrame, DataFrame]:
    """Links (``a``, ``b``) between texts that are alike, and the component of each node of ``shared``.

    ``shared`` comes from ``sharing``.  Nodes with the same hash share a bucket.
    The components are those of all alike pairs that share one; links between
    nodes that others connect needn't be among those returned.
    """
    own = F.struct("place", "node")
    middles = shared.groupBy("hash").agg(F.min(own).alias("middle"))
    pairs = shared.join(middles, "hash").where(own != F.col("middle")).select(F.col("middle.node").alias("a"), F.col("node").alias("b"))
    pairs = stored(pairs.distinct(), "bucket-pairs")
    found = stored(texts.alike(pairs), "links")
    labels = _connected(stored(shared.select("node", F.col("node").alias("component")).distinct(), "nodes"), found)
    # All that a node was the middle for make one group, named after it.  Two of them that share a bucket are both in the group of its middle.
    members = _apart(pairs.select(F.col("a").alias("group"), F.col("b").alias("node")).unionAll(pairs.select("a", "a").distinct()), labels)
    new = stored(texts.alike_within(members), "links")
    return found.unionAll(new), _connected(labels, new)


def components(edges: DataFrame) -> DataFrame:
    """Connected components of ``a``, ``b`` pairs: ``node`` and ``component``, the smallest node.

    Alternates two steps that keep components as they are and draw nodes to the
    smallest one around (large-star and small-star), until nothing changes.
    Nodes without an edge aren't returned.
    """
    edges = stored(edges.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where("u > v").distinct(), "edges")
    before = None
    while True:
        both = edges.unionAll(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m")).withColumn("m", F.least("m", "u"))
        larger = stored(both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct(), "large-star")
        least = larger.groupBy("u").agg(F.min("v").alias("m"))
        moved = larger.join(least, "u").where("v > m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        edges = stored(moved.unionAll(least.select("u", F.col("m").alias("v"))).distinct(), "small-star")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).unionAll(edges.select("v", "v").distinct())
