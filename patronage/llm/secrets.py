"""Find credentials in texts, and tell live ones from examples by who has them.

Patterns find candidates.  A real credential belongs to one owner, while an
example is copied from project to project: so each value is counted by the
repositories and owners that have it.  Long tokens that no pattern covers are
reported too if few owners and repositories have them.  Everything is built from Spark's own
functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from patronage.llm.common import let, stored, whole_text

#: Kind, pattern, group that holds the value, least length of that group.
PATTERNS = [
    ("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    ("access", r"AKIA[A-Z0-9]+", 0, 16),
    ("hex", r"[0-9a-f]+", 0, 32),
]
#: Long tokens with letters and digits, whatever stands around them.
LONG_TOKEN = ("long", r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}+", 0, 20)
#: A value that more owners have is an example, and so is one in more repositories, whoever owns them.
MAX_OWNERS, MAX_REPOSITORIES = 2, 10


def _found(kind: int, pattern: str, group: int, least: int, quick: str) -> Column:
    """All matches in ``text``: kind, number, characters since the last match, length, value."""
    text, p = F.col("text"), F.lit(pattern)
    matches = F.arrays_zip(F.regexp_extract_all(text, p, F.lit(0)).alias("match"), F.regexp_extract_all(text, p, F.lit(group)).alias("value"))
    between = F.split(text, pattern, -1)
    rows = let(between, lambda b: F.transform(matches, lambda m, i: F.struct(F.lit(kind).alias("kind"), i.alias("i"), F.length(F.get(b, i)).alias("gap"), F.length(m["match"]).alias("size"), m["value"].alias("value"))))
    none = F.array().cast("array<struct<kind:int,i:int,gap:int,size:int,value:string>>")
    return F.when(text.rlike(quick), rows).otherwise(none)


def _listed(spans: Column) -> Column:
    """Spans as kind:start:end, by start, then kind, joined by commas."""
    names = F.array(*(F.lit(k) for k, *_ in [*PATTERNS, LONG_TOKEN]))
    return F.array_join(F.transform(F.array_sort(spans), lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")


def secrets(docs: DataFrame, repository: str = "doc_id", owner: str = "source", max_owners: int = MAX_OWNERS, max_repositories: int = MAX_REPOSITORIES) -> DataFrame:
    """The credentials in each text.

    Returns ``doc_id``; ``n_assign``, ``n_access`` and ``n_hex``, the matches of
    each pattern; ``base_sha256``, a digest of where they are; ``spans``, those
    and the long tokens that aren't examples, as kind:start:end in characters,
    end exclusive; and ``n_live`` and ``n_examples``, the spans whose value at
    most ``max_owners`` owners have in at most ``max_repositories``
    repositories, and the others.  ``repository`` and ``owner`` name the columns
    to count by; null counts as one.  Null texts are
    empty.  Each row of ``docs`` gives a row, and other columns are ignored.
    """
    texts = docs.select("doc_id", F.col(repository).cast("string").alias("repository"), F.col(owner).cast("string").alias("owner"), whole_text().alias("text")).withColumn("text_hash", F.xxhash64("text", "repository", "owner"))
    quick = [r"(?i)(password|passwd|secret|token|api_?key)", "AKIA", "[0-9a-f]{32}", LONG_TOKEN[1]]
    found = F.concat(*(_found(k, p, g, n, q) for k, ((_, p, g, n), q) in enumerate(zip([*PATTERNS, LONG_TOKEN], quick, strict=True))))
    matches = texts.select("doc_id", "text_hash", "repository", "owner", F.explode(found).alias("m")).select("doc_id", "text_hash", "repository", "owner", "m.*").distinct()

    so_far = Window.partitionBy("doc_id", "text_hash", "kind").orderBy("i").rowsBetween(Window.unboundedPreceding, 0)
    end = F.sum(F.col("gap") + F.col("size")).over(so_far)
    long_enough = F.length("value") >= F.get(F.array(*(F.lit(n) for *_, n in [*PATTERNS, LONG_TOKEN])), F.col("kind"))
    mixed = F.col("value").rlike("[0-9]") & F.col("value").rlike("[A-Za-z]")
    placed = matches.withColumn("end", end).withColumn("start", F.col("end") - F.col("size")).where(long_enough & ((F.col("kind") < len(PATTERNS)) | mixed))
    # Long tokens count only where no pattern matches.
    by_start = Window.partitionBy("doc_id", "text_hash").orderBy("start", "kind")
    base = F.col("kind") < len(PATTERNS)
    last = F.max(F.when(base, F.col("end"))).over(by_start.rowsBetween(Window.unboundedPreceding, 0))
    following = F.min(F.when(base, F.col("start"))).over(by_start.rowsBetween(0, Window.unboundedFollowing))
    apart = ~F.coalesce(last > F.col("start"), F.lit(False)) & ~F.coalesce(following < F.col("end"), F.lit(False))
    spans = placed.withColumn("apart", apart).where(base | F.col("apart")).withColumn("value", F.xxhash64("value"))
    spans = stored(spans.select("doc_id", "text_hash", "repository", "owner", "kind", "start", "end", "value"), "secret-spans")

    by_owner = spans.select("value", "owner", "repository").distinct().groupBy("value", "owner").agg(F.count("*").alias("n"))
    owners = by_owner.groupBy("value").agg(F.count("*").alias("n_owners"), F.sum("n").alias("n_repositories"))
    judged = spans.join(owners, "value").withColumn("live", (F.col("n_owners") <= max_owners) & (F.col("n_repositories") <= max_repositories)).where(base | F.col("live"))
    span = F.struct("start", "kind", "end")
    listed = judged.groupBy("doc_id", "text_hash").agg(
        *(F.count(F.when(F.col("kind") == k, 1)).alias(f"n_{name}") for k, (name, *_) in enumerate(PATTERNS)),
        F.sha2(_listed(F.collect_list(F.when(base, span))), 256).alias("base_sha256"),
        _listed(F.collect_list(span)).alias("spans"),
        F.count(F.when(F.col("live"), 1)).alias("n_live"),
        F.count(F.when(~F.col("live"), 1)).alias("n_examples"),
    )
    t, s = texts.select("doc_id", "text_hash").alias("t"), listed.alias("s")
    every = t.join(s, F.col("t.doc_id").eqNullSafe(F.col("s.doc_id")) & (F.col("t.text_hash") == F.col("s.text_hash")), "left")
    number = [F.coalesce(n, F.lit(0)).alias(n) for n in ("n_assign", "n_access", "n_hex")]
    digest = F.coalesce("base_sha256", F.sha2(F.lit(""), 256)).alias("base_sha256")
    return every.select("t.doc_id", *number, digest, F.coalesce("spans", F.lit("")).alias("spans"), *(F.coalesce(n, F.lit(0)).alias(n) for n in ("n_live", "n_examples")))
