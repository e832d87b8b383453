"""Exact ranked search for words, skipping by bounds on pairs of words (MaxScore).

Documents are cut into blocks.  For each word of the queries a block has its
postings: which documents have it, and how often.  The most that a word can add
to a score follows from them.  Words that can't lift a document into the best k
on their own aren't traversed: they are only looked up for documents that others
have brought close enough.

Two common words seldom reach their maxima in the same document.  So a block
also keeps, for pairs of words that a query has, the list of documents with
both, reduced to the greatest sum of their impacts.  Bounds made of pairs are
tighter than sums of single maxima, and more words go untraversed.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from patronage.llm.common import stored

#: Documents and bytes of text in a block, at most; a longer text is a block of its own.
BLOCK_DOCS, BLOCK_BYTES = 8192, 1 << 25
#: Blocks that are searched first: their k-th best scores are bounds that all other documents have to reach.
FIRST_BLOCKS = 4
#: Queries that are sent to the executors at a time; each such part reads the postings once.
QUERY_ROWS = 20_000
#: Letters and digits, with A to Z in lower case; all other ASCII characters part words.
_ASCII = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or 48 <= c <= 57 or 97 <= c <= 122 else 32 for c in range(256))

_POSTINGS = "doc_ids array<long>, lengths array<long>, words array<int>, ends array<int>, docs array<int>, counts array<int>"


def words_of(text: str | None) -> list[bytes]:
    """The words of a text in UTF-8: runs of letters, digits and characters beyond ASCII."""
    return (text or "").encode("utf-8", "surrogatepass").translate(_ASCII).split()


def write_postings(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """Blocks of documents with the postings of ``vocabulary``, in a stored table.

    A block has the ``doc_ids`` and ``lengths`` (in words) of its documents.
    ``words`` are those it has, ascending; ``ends`` tells where the postings of
    each end in ``docs`` (places in the block) and ``counts``.  Texts without
    words and rows without an id are left out.
    """

    def block(doc_ids: list[int], lengths: list[int], words: list[int], docs: list[int], counts: list[int]) -> pa.RecordBatch:
        word = np.array(words, np.int32)
        order = np.argsort(word, kind="stable")
        present, sizes = np.unique(word, return_counts=True)
        columns = [doc_ids, lengths, present, np.cumsum(sizes, dtype=np.int32), np.array(docs, np.int32)[order], np.array(counts, np.int32)[order]]
        return pa.RecordBatch.from_arrays([pa.array([c], pa.list_(kind)) for c, kind in zip(columns, [pa.int64()] * 2 + [pa.int32()] * 4, strict=True)], ["doc_ids", "lengths", "words", "ends", "docs", "counts"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = ([], [], [], [], []), 0
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"], strict=True):
                found = words_of(text.as_py())
                if not found:
                    continue
                counts = Counter(found)
                known = counts.keys() & vocabulary.keys()
                doc_ids, lengths, words, docs, times = held
                docs += [len(doc_ids)] * len(known)
                words += [vocabulary[w] for w in known]
                times += [counts[w] for w in known]
                doc_ids.append(doc_id)
                lengths.append(len(found))
                size += sum(map(len, found))
                if len(doc_ids) == BLOCK_DOCS or size >= BLOCK_BYTES:
                    yield block(*held)
                    held, size = ([], [], [], [], []), 0
        if held[0]:
            yield block(*held)

    rows = docs.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return stored(rows.mapInArrow(run, _POSTINGS), "postings")


class Statistics:
    """Documents, words in all, and each query word's weight."""

    def __init__(self, postings: DataFrame, n_words: int):
        totals = postings.agg(F.sum(F.size("doc_ids")), F.sum(F.aggregate("lengths", F.lit(0).cast("long"), lambda a, x: a + x))).first()
        self.n_docs, self.n_all = totals[0] or 0, totals[1] or 0
        starts = F.concat(F.array(F.lit(0)), F.slice("ends", 1, F.size("ends") - 1))
        each = postings.where(F.size("words") > 0).select(F.explode(F.arrays_zip("words", "ends", starts.alias("starts"))).alias("w"))
        frequencies = each.groupBy("w.words").agg(F.sum(F.col("w.ends") - F.col("w.starts")).alias("df")).toArrow()
        self.df = np.zeros(n_words, np.int64)
        self.df[frequencies["words"].to_numpy()] = frequencies["df"].to_numpy()
        self.weights = np.array([math.floor(1000 * math.log((2 * self.n_docs + 2) / (2 * df + 1))) for df in self.df.tolist()], np.int64)


class Block:
    """The postings of a block as impacts: what a word adds to each document's score."""

    def __init__(self, row: dict, statistics: Statistics):
        self.doc_ids = np.asarray(row["doc_ids"], np.int64)
        lengths, counts = np.asarray(row["lengths"], np.int64), np.asarray(row["counts"], np.int64)
        words, ends = np.asarray(row["words"], np.int64), np.asarray(row["ends"], np.int64)
        docs = np.asarray(row["docs"], np.int64)
        m = 50 + 50 * lengths * statistics.n_docs // statistics.n_all
        impacts = np.repeat(statistics.weights[words], np.diff(ends, prepend=0)) * (1_000_000_000 * counts // (1000 * counts + 20 * m[docs]))
        starts = ends - np.diff(ends, prepend=0)
        self.postings = {w: (docs[a:b], impacts[a:b]) for w, a, b in zip(words.tolist(), starts.tolist(), ends.tolist(), strict=True)}
        self.most = {w: int(i.max()) for w, (_, i) in self.postings.items()}

    def pair_most(self, a: int, b: int) -> int:
        """The most that two words add together: in documents with both, or with one of them."""
        alone = max(self.most.get(a, 0), self.most.get(b, 0))
        if a not in self.postings or b not in self.postings:
            return alone
        (docs_a, of_a), (docs_b, of_b) = self.postings[a], self.postings[b]
        scores = np.zeros(len(self.doc_ids), np.int64)
        scores[docs_a] = of_a
        both = np.where(scores[docs_b] > 0, scores[docs_b] + of_b, 0)
        return max(alone, int(both.max(initial=0)))

    def search(self, units: list[tuple[tuple[int, ...], int]], least: int, k: int) -> tuple[np.ndarray, np.ndarray, int]:
        """The block's best k documents, their scores, and how many postings were traversed.

        ``units`` are the query's words, in pairs or alone, each with the most that
        it can add.  Only scores of ``least`` or more count.
        """
        units = sorted((u for u in units if u[1]), key=lambda u: u[1])
        bounds = np.cumsum([0, *(most for _, most in units)])
        # Together, the first units stay below what is needed: documents with nothing else can't get there.
        skipped = max(0, int(np.searchsorted(bounds, least)) - 1)
        scores, traversed = np.zeros(len(self.doc_ids), np.int64), 0
        for words, _ in units[skipped:]:
            for word in words:
                if word in self.postings:
                    docs, impacts = self.postings[word]
                    scores[docs] += impacts
                    traversed += len(docs)
        near = np.flatnonzero(scores >= max(1, least - int(bounds[skipped])))
        found = scores[near]
        for i in range(skipped - 1, -1, -1):
            for word in units[i][0]:
                if word in self.postings and len(near):
                    docs, impacts = self.postings[word]
                    at = np.minimum(np.searchsorted(docs, near), len(docs) - 1)
                    found = found + np.where(docs[at] == near, impacts[at], 0)
            keep = found >= least - int(bounds[i])
            near, found = near[keep], found[keep]
        top = np.lexsort((self.doc_ids[near], -found))[:k]
        return near[top], found[top], traversed


def paired(words: list[int], df: np.ndarray) -> list[tuple[int, ...]]:
    """The words of a query in pairs, the most common ones together; an odd one stays alone."""
    ordered = sorted(words, key=lambda w: (-df[w], w))
    return [tuple(ordered[i : i + 2]) for i in range(0, len(ordered), 2)]


def _pair_bounds(postings: DataFrame, statistics: Statistics, pairs: list[tuple[int, int]]) -> DataFrame:
    """``postings`` with ``pair_most``: for each of ``pairs``, the most its words add to a document of the block."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1)
                block = Block(_arrays(row), statistics)
                yield row.append_column("pair_most", pa.array([[block.pair_most(*p) for p in pairs]], pa.list_(pa.int64())))

    return stored(postings.mapInArrow(run, f"{_POSTINGS}, pair_most array<long>"), "pair-bounds")


def _arrays(row: pa.RecordBatch) -> dict[str, np.ndarray]:
    return {name: row[name].flatten().to_numpy(zero_copy_only=False) for name in row.schema.names}


def _search(blocks: DataFrame, statistics: Statistics, queries: dict[int, list[tuple[int, ...]]], pair_at: dict, least: dict[int, int], k: int) -> DataFrame:
    """What each task finds: ``query`` (its number), ``doc_id``, ``score``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bounds, best = dict(least), {}
        for batch in batches:
            for i in range(batch.num_rows):
                row = _arrays(batch.slice(i, 1))
                block, pair_most, found = Block(row, statistics), row["pair_most"], []
                for query, words in queries.items():
                    units = [(u, int(pair_most[pair_at[u]]) if len(u) == 2 else block.most.get(u[0], 0)) for u in words]
                    near, scores, _ = block.search(units, bounds.get(query, 1), k)
                    if not len(near):
                        continue
                    found.append((np.full(len(near), query), block.doc_ids[near], scores))
                    # The best k scores of this task so far raise the bound for its next blocks.
                    top = np.sort(np.concatenate([best.get(query, scores[:0]), scores]))[-k:]
                    best[query] = top
                    if len(top) == k:
                        bounds[query] = max(bounds.get(query, 1), int(top[0]))
                if found:
                    yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*found, strict=True)], ["query", "doc_id", "score"])

    return blocks.mapInArrow(run, "query long, doc_id long, score long")


def _best(found: DataFrame, k: int) -> DataFrame:
    place = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "doc_id"))
    return found.withColumn("rank", place).where(F.col("rank") <= k)


def search(docs: DataFrame, queries: DataFrame, k: int = 50) -> DataFrame:
    """The ``k`` documents that match each query best: ``item_id``, ``rank``, ``doc_id``, ``score``.

    ``docs`` has ``doc_id`` and ``text``, ``queries`` has ``item_id`` and ``text``.
    A word's weight is floor(1000 * ln((2N + 2) / (2df + 1))), for N documents
    with a word and df with this one.  A document of n words, of L in all, has
    m = 50 + (50nN div L), and a word that it has tf times adds weight *
    (10^9 tf div (1000 tf + 20m)) to its score.  Only scores above 0 are
    returned, equal ones by ascending ``doc_id``.

    Null texts have no words, and queries without words no rows.  Rows without an
    id are ignored; so are further rows of an ``item_id``, of which the smallest
    text counts.  Rows that repeat a ``doc_id`` are documents of their own.  Each
    ``QUERY_ROWS`` queries read the texts once.
    """
    spark = docs.sparkSession
    wanted = stored(queries.where("item_id is not null").groupBy(F.col("item_id").cast("long").alias("item_id")).agg(F.min("text").alias("text")), "queries")
    n_parts = -(-wanted.count() // QUERY_ROWS)
    results = [_search_part(docs, wanted.where(F.pmod(F.xxhash64("item_id"), F.lit(n_parts)) == part), k) for part in range(n_parts)]
    every = spark.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    for found in results:
        every = every.unionAll(found)
    return every


def _search_part(docs: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    rows = [(r.item_id, sorted(set(words_of(r.text)))) for r in queries.toLocalIterator()]
    vocabulary = {w: i for i, w in enumerate(sorted({w for _, words in rows for w in words}))}
    postings = write_postings(docs, vocabulary)
    statistics = Statistics(postings, len(vocabulary))
    by_query = {item: paired([vocabulary[w] for w in words], statistics.df) for item, words in rows if words}
    pairs = sorted({u for units in by_query.values() for u in units if len(u) == 2})
    pair_at = {p: i for i, p in enumerate(pairs)}
    blocks = _pair_bounds(postings, statistics, pairs)
    first = _best(_search(blocks.limit(FIRST_BLOCKS), statistics, by_query, pair_at, {}, k), k)
    least = {r["query"]: r["least"] for r in first.groupBy("query").agg(F.min("score").alias("least"), F.count("*").alias("n")).where(F.col("n") == k).collect()}
    found = _best(_search(blocks, statistics, by_query, pair_at, least, k), k)
    return found.select(F.col("query").alias("item_id"), "rank", "doc_id", "score")
