"""Mix the documents of several sources to target weights, counted in words.

Documents get a random key from a hash of their id.  Within each source they
are taken in key order until the source's budget of words is used up: prefix
sums over blocks of the key range find the block in which the budget ends, and
only that block is sorted to find the document.  The outcome is one small row
for each source (whole passes, last key, words of the last document), so
documents are never shuffled: each finds its share from its own key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from patronage.llm.common import WORD, small, stored, whole_text

#: Average number of documents in a block of the key range.
BLOCK_ROWS = 4096
WEIGHTS = (3.0, 1.0, 2.0)


def _size() -> Column:
    return F.regexp_count(whole_text(), F.lit(WORD)).cast("long")


def _key(seed: int) -> Column:
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col("doc_id")), 1)


def _same(a: Column, b: Column) -> Column:
    """Null-safe equality that also works as a key of a hash join."""
    return a.eqNullSafe(b)


def source_targets(sources: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = 1.5, max_epochs: float = 2.0) -> DataFrame:
    """Add the words that the mix should take from each source.

    ``sources`` has one row a source (``source``, ``source_size``).  In code
    point order, null last, sources get the given weights again and again, and
    split ``share`` times all words by them.  No target is above ``max_epochs``
    times its source; what that leaves over goes to the others by weight.
    ``share`` may not be above ``max_epochs``.
    """
    if share > max_epochs:
        raise ValueError("the mix can't be larger than max_epochs times its sources")
    place = (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % len(weights)
    ranked = sources.select("source", "source_size", F.element_at(F.array(*map(F.lit, weights)), place + 1).alias("weight"))
    # Targets are min(cap, level * weight).  Going up in cap / weight, the level is what the capped sources leave, over the other weights.
    every = Window.orderBy(F.col("source_size") / F.col("weight"), F.col("source").asc_nulls_last())
    below, rest = every.rowsBetween(Window.unboundedPreceding, -1), every.rowsBetween(0, Window.unboundedFollowing)
    whole = every.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    cap = max_epochs * F.col("source_size")
    levels = ranked.withColumn(
        "level", (share * F.sum("source_size").over(whole) - max_epochs * F.coalesce(F.sum("source_size").over(below), F.lit(0))) / F.sum("weight").over(rest)
    ).withColumn("level", F.when(F.col("level") * F.col("weight") <= cap * (1 + 1e-12), F.col("level")))
    # Where share equals max_epochs rounding can leave no level: every source is at its cap then.
    level = F.coalesce(F.first("level", ignorenulls=True).over(whole), F.lit(float("inf")))
    return levels.select("source", "source_size", F.when(F.col("source_size") == 0, 0.0).otherwise(F.least(cap, level * F.col("weight"))).alias("target"))


def mix_plan(sized: DataFrame, seed: int = 0, **targets) -> DataFrame:
    """Where each source's budget ends.

    ``sized`` has ``doc_id``, ``source`` and ``size``.  Returns one row a
    source: ``source``, ``source_size``, ``target``, ``epochs`` (whole passes),
    ``cut_key``, and ``cut_words`` of ``cut_size`` words to take from the
    document with that key in the last, partial pass.
    """
    keyed = sized.select("source", "size", _key(seed).alias("key"))
    n_blocks = max(1, min(sized.count() // BLOCK_ROWS, 2**31))
    keyed = keyed.withColumn("block", F.shiftright(F.shiftrightunsigned("key", 32) * F.lit(n_blocks), 31))
    blocks = keyed.groupBy("source", "block").agg(F.sum("size").alias("words"))
    sources = source_targets(blocks.groupBy("source").agg(F.sum("words").alias("source_size")), **targets)
    budget = F.round("target").cast("long")
    sources = stored(
        sources.withColumn("epochs", F.when(F.col("source_size") > 0, F.expr("CAST(round(target) AS BIGINT) DIV source_size")).otherwise(F.lit(0).cast("long"))).withColumn(
            "rest", budget - F.col("epochs") * F.col("source_size")
        ),
        "mix-sources",
    )

    s, b = small(sources).alias("s"), blocks.alias("b")
    before = F.coalesce(F.sum("words").over(Window.partitionBy("source").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    last_block = (
        b.join(s, _same(F.col("b.source"), F.col("s.source")))
        .select("s.source", "block", "words", "rest")
        .withColumn("before", before)
        .where((F.col("before") < F.col("rest")) & (F.col("before") + F.col("words") >= F.col("rest")))
    )
    k, c = keyed.alias("k"), small(last_block).alias("c")
    same_key = Window.partitionBy("source").orderBy("key").rowsBetween(Window.unboundedPreceding, -1)
    cuts = (
        k.join(c, _same(F.col("k.source"), F.col("c.source")) & (F.col("k.block") == F.col("c.block")))
        .groupBy("c.source", "key")
        .agg(F.sum("size").alias("cut_size"), F.first("rest").alias("rest"), F.first("before").alias("before"))
        .withColumn("before", F.col("before") + F.coalesce(F.sum("cut_size").over(same_key), F.lit(0)))
        .where((F.col("before") < F.col("rest")) & (F.col("before") + F.col("cut_size") >= F.col("rest")))
        .select("source", F.col("key").alias("cut_key"), (F.col("rest") - F.col("before")).alias("cut_words"), "cut_size")
    )
    c = cuts.alias("c")
    return stored(
        sources.alias("s").join(c, _same(F.col("s.source"), F.col("c.source")), "left").select("s.source", "source_size", "target", "epochs", "cut_key", "cut_words", "cut_size"),
        "mix-plan",
    )


def _taken(seed: int) -> Column:
    key = _key(seed)
    last = F.when(key < F.col("p.cut_key"), F.col("d.size")).when(key == F.col("p.cut_key"), F.expr("d.size * p.cut_words DIV p.cut_size")).otherwise(F.lit(0))
    return F.col("p.epochs") * F.col("d.size") + last


def mixed_sizes(docs: DataFrame, seed: int = 0, **targets) -> DataFrame:
    """How many words the mix takes from each document, repeats counted.

    Returns ``doc_id``, ``size``, ``source_size``, ``target`` and ``taken``.
    The words taken from a source add up to its target, rounded: the document
    in which the budget ends gives its first words only.  Null texts have no
    words, null is a source of its own, rows that share a ``doc_id`` share a
    key and, at the cut, the words left.  Other columns are ignored.
    """
    sized = stored(docs.select("doc_id", "source", _size().alias("size")), "mix-sizes")
    plan = small(mix_plan(sized, seed, **targets)).alias("p")
    return sized.alias("d").join(plan, _same(F.col("d.source"), F.col("p.source"))).select("d.doc_id", "d.size", "p.source_size", "p.target", _taken(seed).alias("taken"))


def mix(docs: DataFrame, seed: int = 0, **targets) -> DataFrame:
    """The mixed corpus: a row for each pass over a document, columns as in ``docs``.

    The document in which a source's budget ends is cut after the last word
    taken.  Documents of which nothing is taken, empty ones among them, leave.
    """
    plan = small(mix_plan(stored(docs.select("doc_id", "source", _size().alias("size")), "mix-sizes"), seed, **targets)).alias("p")
    d = docs.select(F.struct(*docs.columns).alias("row"), "doc_id", "source", "text").withColumn("size", _size()).alias("d")
    shares = d.join(plan, _same(F.col("d.source"), F.col("p.source"))).select("row", "size", _taken(seed).alias("taken")).where("taken > 0")
    part = F.concat_ws("", F.slice(F.regexp_extract_all(F.col("row.text"), F.lit(rf"[\x20\x09-\x0D]*{WORD}"), F.lit(0)), 1, (F.col("taken") % F.col("size")).cast("int")))
    texts = F.concat(
        F.array_repeat(F.col("row.text"), F.expr("CAST(taken DIV size AS INT)")),
        F.when(F.col("taken") % F.col("size") > 0, F.array(part)).otherwise(F.array().cast("array<string>")),
    )
    copies = shares.select("row", F.explode(texts).alias("copy"))
    changed = {"text": F.col("copy"), "n_chars": F.length("copy")}
    return copies.select([(changed[c].cast(docs.schema[c].dataType) if c in changed else F.col("row")[c]).alias(c) for c in docs.columns])
