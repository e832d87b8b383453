"""Remove long byte strings that a corpus has more than once, by sorted suffixes.

Every string of ``length`` bytes has a sample: its least rolling hash of a
short string.  Equal strings have equal samples, so only stretches of text
around equal samples can hold repeats, and only those meet.  A stretch that
comes up again as a whole is repeated for certain.  The others are compared by
their suffixes, those around very common samples in parts by where the sample
stands in the string.  Where even such a part would hold too many, each string
is counted by its digest instead, so no task holds a whole group.  Suffixes are sorted with a merge sort that compares two suffixes
by the length they share, found by binary search on polynomial prefix hashes;
neighbours that share ``length`` bytes are repeats.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronage.llm.common import stored, whole_text
from patronage.llm.word_encoding import pieces

#: Bytes of a sample.
SAMPLE = 32
BASE = np.uint64(0x9E3779B97F4A7C15)
BYTES = np.random.default_rng(13).integers(1, 1 << 63, 256, np.uint64)
_PIECE = 1 << 20
#: Different stretches with one sample that are compared in one part.
PART_STRETCHES = 512


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64."""
    inverse = np.uint64(pow(int(BASE), -1, 1 << 64))
    with np.errstate(over="ignore"):
        return (np.cumprod(np.concatenate([[np.uint64(1)], np.full(n, b)]), dtype=np.uint64) for b in (BASE, inverse))


class Prefixes:
    """Polynomial hashes of any stretch of some bytes, from those of its prefixes."""

    def __init__(self, data: np.ndarray):
        up, self.down = _powers(len(data))
        self.data = data
        self.sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(BYTES[data] * up[: len(data)], dtype=np.uint64)])

    def hashes(self, starts: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
        h = (self.sums[starts + lengths] - self.sums[starts]) * self.down[starts]
        h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
        return h ^ (h >> np.uint64(32))

    def shared(self, a: np.ndarray, b: np.ndarray, length: int) -> np.ndarray:
        """How many bytes, ``length`` at most, the suffixes at ``a`` and ``b`` share: a binary search."""
        low, high = np.zeros(len(a), np.int64), np.full(len(a), length)
        while (low < high).any():
            middle = (low + high + 1) // 2
            same = self.hashes(a, middle) == self.hashes(b, middle)
            low, high = np.where(same, middle, low), np.where(same, high, middle - 1)
        return low

    def after(self, a: np.ndarray, b: np.ndarray, length: int) -> np.ndarray:
        """Whether the suffix at ``a`` comes after the one at ``b``, by their first ``length`` bytes."""
        same = self.shared(a, b, length)
        at = np.minimum(same, length - 1)
        return (same < length) & (self.data[a + at] > self.data[b + at])


def sorted_suffixes(text: Prefixes, starts: np.ndarray, groups: np.ndarray, length: int) -> np.ndarray:
    """Merge sort of suffixes within each group; ``groups`` is ascending.  Returns their order.

    All pairs of neighbouring runs merge at once: each suffix finds its place
    in the other run by binary search.
    """
    order, n = np.arange(len(starts)), len(starts)
    first = np.searchsorted(groups, groups)
    size = np.bincount(groups)[groups] if n else first
    width = 1
    while width < size.max(initial=0):
        place = np.arange(n) - first
        run = place // width
        left = run % 2 == 0
        other = np.minimum(first + np.where(left, run + 1, run - 1) * width, first + size)
        end = np.minimum(other + width, first + size)
        low, high = other.copy(), end.copy()
        while (open_ := np.flatnonzero(low < high)).size:
            middle = (low[open_] + high[open_]) // 2
            own, there = starts[order[open_]], starts[order[middle]]
            # Equal suffixes keep their order: those of the left run come first.
            further = np.where(left[open_], text.after(own, there, length), ~text.after(there, own, length))
            low[open_], high[open_] = np.where(further, middle + 1, low[open_]), np.where(further, high[open_], middle)
        target = first + run // 2 * 2 * width + place % width + low - other
        merged = np.empty_like(order)
        merged[target] = order
        order, width = merged, 2 * width
    return order


def stretches(text: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Cut the starts of all strings of ``length`` bytes into runs with the same sample.

    Returns first start, number of starts, sample, hash and lead of each
    stretch: the hash is of the bytes from its first start to the end of its
    last string, the lead is how far after the first start the sample stands.
    """
    n = len(text) - length + 1
    if n < 1:
        return (np.empty(0, np.int64),) * 2 + (np.empty(0, np.uint64),) * 2 + (np.empty(0, np.int64),)
    prefixes = Prefixes(text)
    samples = prefixes.hashes(np.arange(len(text) - SAMPLE + 1), SAMPLE)
    least, width, wanted = samples, 1, length - SAMPLE + 1
    while width < wanted:
        step = min(width, wanted - width)
        least, width = np.minimum(least[:-step], least[step:]), width + step
    # A new stretch starts where the least sample changes, or where its place was the start of the last string.
    starts = np.flatnonzero(np.concatenate([[True], (least[1:] != least[:-1]) | (samples[: n - 1] == least[:-1])]))
    counts = np.diff(np.append(starts, n))
    windows, blocks = np.lib.stride_tricks.sliding_window_view(samples, wanted), range(0, len(starts), 4096)
    leads = np.concatenate([(windows[s] == least[s, None]).argmax(1) for s in (starts[i : i + 4096] for i in blocks)])
    return starts, counts, least[starts], prefixes.hashes(starts, counts + length - 1), leads


def within_text(found: tuple[np.ndarray, ...]) -> tuple[np.ndarray, ...]:
    """The stretches of one text, with those that it has several times told apart.

    Adds a last array: 0 for runs of stretches that came up before in the
    text, which are repeats for certain and are put together; 2 for a
    stretch that comes up again, and 1 for the others.
    """
    starts, counts, _, hashes, _ = found
    if not len(starts):
        return *found, starts
    _, first, of, n = np.unique(hashes, return_index=True, return_inverse=True, return_counts=True)
    again = first[of] != np.arange(len(starts))
    keep = ~again | ~np.concatenate([[False], again[:-1]])  # of a run, its first
    ends = np.append(np.flatnonzero(keep)[1:], len(starts)) - 1
    total = starts[ends] + counts[ends] - starts[keep]
    return starts[keep], total, *(f[keep] for f in found[2:]), np.where(again, 0, np.minimum(n[of], 2))[keep]


def repeats(samples: np.ndarray, contexts: list[bytes], length: int) -> list[np.ndarray]:
    """For stretches with these samples, the starts in each of strings that come up twice or more."""
    sizes = np.fromiter(map(len, contexts), np.int64, len(contexts))
    text = Prefixes(np.frombuffer(b"".join(contexts), np.uint8))
    counts = sizes - length + 1
    of, first = np.repeat(np.arange(len(contexts)), counts), np.cumsum(counts) - counts
    offsets = np.arange(len(of)) - first[of]
    starts = (np.cumsum(sizes) - sizes)[of] + offsets
    # Only suffixes that share their sample and their first bytes have to be told apart by sorting.
    heads = text.hashes(starts, 2 * SAMPLE) ^ samples[of].view(np.uint64) * BASE
    _, groups, n = np.unique(heads, return_inverse=True, return_counts=True)
    rows = np.flatnonzero(n[groups] > 1)
    rows = rows[np.argsort(groups[rows], kind="stable")]
    groups = groups[rows]
    order = sorted_suffixes(text, starts[rows], np.cumsum(np.diff(groups, prepend=groups[:1]) > 0), length)
    rows, groups = rows[order], groups[order]
    near = np.flatnonzero((groups[1:] == groups[:-1]) & (text.shared(starts[rows[:-1]], starts[rows[1:]], length) == length)) if len(rows) else rows
    data = text.data.tobytes()
    real = [data[i : i + length] == data[j : j + length] for i, j in zip(starts[rows[near]].tolist(), starts[rows[near + 1]].tolist(), strict=True)]
    twice = np.zeros(len(of), bool)
    for at in (near, near + 1):
        twice[rows[at[np.array(real, bool)]]] = True
    found = np.flatnonzero(twice)
    return np.split(offsets[found], np.searchsorted(found, first[1:])) if len(contexts) else []


def without_repeats(docs: DataFrame, length: int = 200) -> DataFrame:
    """Remove each byte that a string of ``length`` bytes covers which starts elsewhere too.

    Texts are read as UTF-8, null as empty; strings don't reach over documents,
    may overlap, and are judged on the texts as given.  Returns for each row
    ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (runs removed),
    ``kept_sha256`` and ``kept``, the bytes left.  Other columns are ignored.
    """
    texts = docs.select("doc_id", whole_text().cast("binary").alias("text")).withColumn("node", F.xxhash64("text"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in pieces(batch, max_bytes=_PIECE):
                found = [within_text(stretches(np.frombuffer(t.as_buffer(), np.uint8), length)) for t in part["text"]]
                rows = [(n, f) for n, f in zip(part["node"].to_pylist(), found, strict=True) if len(f[0])]
                if rows:
                    columns = [np.concatenate(c) for c in zip(*(f for _, f in rows), strict=True)]
                    nodes = np.repeat(np.array([n for n, _ in rows], np.int64), [len(f[0]) for _, f in rows])
                    kinds = {"start": np.int32, "n": np.int32, "sample": np.int64, "hash": np.int64, "lead": np.int32, "times": np.int32}
                    yield pa.RecordBatch.from_arrays([pa.array(nodes), *(pa.array(c.astype(k)) for c, k in zip(columns, kinds.values(), strict=True))], ["node", *kinds])

    found = stored(texts.select("node", "text").mapInArrow(cut, "node long, start int, n int, sample long, hash long, lead int, times int"), "stretches")
    certain, cuts = found.where("times = 0").select("node", "start", "n"), found.where("times > 0")
    often = cuts.groupBy("sample").agg(F.sum("times").alias("k")).where("k > 1").select("sample")
    shared = stored(cuts.join(often, "sample"), "shared-stretches")
    distinct = shared.groupBy("sample", "hash").agg(F.sum("times").alias("k"), F.min(F.struct("node", "start", "n", "lead")).alias("at"))
    distinct = stored(distinct.select("sample", "hash", "k", "at.*"), "distinct-stretches")
    whole = shared.join(distinct.where("k > 1").select("sample", "hash"), ["sample", "hash"]).select("node", "start", "n")

    # What comes up once as a whole may still share a part with others of its sample.
    mixed = distinct.groupBy("sample").agg(F.count("*").alias("m"), F.min("k").alias("least")).where("m > 1 AND least = 1")
    # Equal strings have the sample at the same place, so strings can be compared in parts by that place.  Those of one
    # part have all bytes around the sample in common but the outermost, and only meet where these are equal.
    places = length - SAMPLE + 1
    parted = distinct.join(mixed.select("sample", F.greatest(F.lit(1), F.least(F.lit(places), F.floor(places * PART_STRETCHES / F.col("m")))).cast("int").alias("width")), "sample")
    parted = stored(parted, "parted-stretches")

    def with_text(chosen: DataFrame) -> DataFrame:
        wanted = chosen.groupBy("node").agg(F.collect_list(F.struct("sample", "start", "n", "k", "lead", "width")).alias("wanted"))
        return texts.select("node", "text").join(wanted, "node").select("node", "text", F.explode("wanted").alias("w")).select("node", "text", "w.*")

    # Parts of one place hold equal strings only: these are counted, and never brought together.
    single = with_text(parted.where("width = 1")).select("node", "text", "k", F.explode(F.expr("sequence(start, start + n - 1)")).alias("start"))
    digest = F.unhex(F.sha2(F.substring(F.col("text"), F.col("start") + 1, F.lit(length)), 256))
    strings = stored(single.select("node", "start", "k", digest.alias("string")).dropDuplicates(["node", "start"]), "common-strings")
    several = strings.groupBy("string").agg(F.count("*").alias("times")).where("times > 1").select("string")
    counted = strings.where("k = 1").join(several, "string").select("node", "start", F.lit(1).alias("n"))

    parts = with_text(parted.where("width > 1"))
    parts = parts.withColumn("part", F.explode(F.expr("sequence(int((lead - n + 1) div width), int(lead div width))")))
    low, high = F.col("part") * F.col("width"), F.least(F.col("part") * F.col("width") + F.col("width") - 1, F.lit(places - 1))
    last, first = F.greatest(low, F.col("lead") - F.col("n") + 1), F.least(high, F.col("lead"))
    start, common = F.col("start") + F.col("lead") - first, F.substring(F.col("text"), F.col("start") + F.col("lead") - low + 1, length - (high - low))
    contexts = parts.select("node", "k", start.alias("start"), F.xxhash64("sample", "part", common).alias("sample"), F.substring(F.col("text"), start + 1, first - last + length).alias("text"))
    contexts = contexts.dropDuplicates(["node", "start", "sample"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        size = 0

        def done(table: pa.Table) -> pa.RecordBatch:
            found = repeats(table["sample"].to_numpy(), table["text"].to_pylist(), length)
            once = table["k"].to_numpy() == 1
            runs = [np.split(f, np.flatnonzero(np.diff(f) > 1) + 1) if o and len(f) else [] for f, o in zip(found, once, strict=True)]
            rows = [(n, s + int(r[0]), len(r)) for n, s, rs in zip(table["node"].to_pylist(), table["start"].to_pylist(), runs, strict=True) for r in rs]
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows, strict=True) if rows else [[]] * 3, (pa.int64(), pa.int32(), pa.int32()), strict=True)], ["node", "start", "n"])

        for batch in batches:
            held.append(batch)
            size += batch.nbytes
            if size > _PIECE and (table := pa.Table.from_batches(held)).num_rows:
                samples = table["sample"].to_numpy()
                end = int(np.searchsorted(samples, samples[-1]))  # the last sample may go on
                if end:
                    yield done(table.slice(0, end))
                    held = table.slice(end).to_batches()
                    size = sum(b.nbytes for b in held)
        if held:
            yield done(pa.Table.from_batches(held))

    partly = contexts.repartition("sample").sortWithinPartitions("sample").mapInArrow(compare, "node long, start int, n int")
    spans = whole.unionAll(certain).unionAll(counted).unionAll(partly).groupBy("node", "start").agg(F.max("n").alias("n"))
    spans = stored(spans.groupBy("node").agg(F.collect_list(F.struct("start", "n")).alias("spans")), "repeated-spans")

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in pieces(batch, max_bytes=_PIECE):
                rows = []
                for text, found in zip(part["text"].to_pylist(), part["spans"].to_pylist(), strict=True):
                    edge = np.zeros(len(text) + 2, np.int32)
                    for span in found or ():
                        edge[span["start"] + 1] += 1
                        edge[span["start"] + span["n"] + length] -= 1
                    gone = np.cumsum(edge)[:-1] > 0  # one before each byte, so that a run at the start counts
                    kept = np.frombuffer(text, np.uint8)[~gone[1:]].tobytes()
                    rows.append((len(text), len(text) - len(kept), int((gone[1:] & ~gone[:-1]).sum()), hashlib.sha256(kept).hexdigest(), kept))
                yield pa.RecordBatch.from_arrays([part["doc_id"], *map(pa.array, zip(*rows, strict=True))], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return texts.join(spans, "node", "left").select("doc_id", "text", "spans").mapInArrow(remove, f"doc_id {kind}, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary")
