"""Keep documents that read like trusted ones.

Words and pairs of neighbouring words are hashed.  Two multinomials over the
hashes, one of trusted documents and one of the whole corpus, give each hash a
log-likelihood ratio.  A document's score is the mean over its words and pairs,
and a fixed threshold decides, so the same document is always judged alike.  Simple
measures of the text come first and reject what is short or repeats itself.
Everything is built from Spark's own functions.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronage.llm.common import WORD, let, whole_text

BUCKETS = 1 << 16
#: The trusted multinomial is taken from at most this many documents.
TRUSTED_ROWS = 20_000
#: Below the scores of good documents that the ratios weren't taken from, and above those of most bad ones.
THRESHOLD = -0.15
SPACES, SYMBOLS, WINDOW = " \t\n\x0b\x0c\r", "#*$%&|<>", 8


def _words(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(WORD), F.lit(0))


def _bucket(*words: Column) -> Column:
    return F.pmod(F.xxhash64(*words), F.lit(BUCKETS)).cast("int")


def _with_next(words: Column, body: Callable[[Column, Column], Column]) -> Column:
    """``body`` of each word and the one after it, null for the last."""
    return F.zip_with(words, F.slice(words, 2, F.size(words)), body)


def _without(text: Column, characters: str) -> Column:
    return F.length(text) - F.length(F.translate(text, characters, ""))


def _repeated_words(words: Column) -> Column:
    """Words that lie in a window of eight which the text has twice or more."""

    def covered(windows: Column) -> Column:
        ordered = F.array_sort(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        twice = let(ordered, lambda o: F.filter(o, lambda w, i: (F.get(o, i - 1)["h"].eqNullSafe(w["h"])) | (F.get(o, i + 1)["h"].eqNullSafe(w["h"]))))
        starts = F.array_sort(F.transform(twice, lambda w: w["i"]))
        zero = F.struct(F.lit(0).alias("n"), F.lit(0).alias("end"))
        return F.aggregate(starts, zero, lambda a, s: F.struct((a["n"] + s + WINDOW - F.greatest(a["end"], s)).alias("n"), (s + WINDOW).alias("end")), lambda a: a["n"])

    windows = F.transform(F.sequence(F.lit(1), F.size(words) - (WINDOW - 1)), lambda i: F.xxhash64(F.slice(words, i, WINDOW)))
    some = let(windows, lambda w: F.when(F.size(F.array_distinct(w)) < F.size(w), covered(w)).otherwise(0))
    return F.when(F.size(words) > WINDOW, some).otherwise(0)


def log_ratios(docs: DataFrame, trusted: DataFrame, max_trusted: int = TRUSTED_ROWS) -> list[float]:
    """The log-likelihood ratio of each bucket between trusted documents and all.

    ``trusted`` has a ``doc_id`` for each trusted document; a sample of at most
    ``max_trusted``, the same each time, is used.  All documents count for the
    corpus.
    """
    sample = trusted.select("doc_id").where("doc_id IS NOT NULL").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_trusted).withColumn("trusted", F.lit(1))
    flagged = docs.select("doc_id", whole_text().alias("text")).join(F.broadcast(sample), "doc_id", "left")
    grams = let(_words(F.col("text")), lambda words: _with_next(words, lambda a, b: F.struct(_bucket(a).alias("word"), F.when(b.isNotNull(), _bucket(a, b)).alias("pair"))))
    hashed = flagged.select("trusted", F.explode(grams).alias("g")).select("trusted", F.explode(F.array("g.word", "g.pair")).alias("bucket")).where("bucket IS NOT NULL")
    counts = {r.bucket: (r.trusted, r.n) for r in hashed.groupBy("bucket").agg(F.count("trusted").alias("trusted"), F.count("*").alias("n")).collect()}
    n_trusted, n = (sum(c[i] for c in counts.values()) for i in (0, 1))
    if not n_trusted:
        return [0.0] * BUCKETS
    found = (counts.get(b, (0, 0)) for b in range(BUCKETS))
    return [math.log((t + 1) / (n_trusted + BUCKETS)) - math.log((a + 1) / (n + BUCKETS)) for t, a in found]


def judge(docs: DataFrame, trusted: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Measures, score and verdict for each document.

    Returns ``doc_id``, ``n_words``, ``word_chars``, ``n_symbols``,
    ``n_dup_lines`` (lines with a word that equal an earlier one),
    ``n_repeat_words``, ``base_failed`` (less than 20 words, or over 30% of
    them repeated), ``kept`` and ``score``.  Null texts have no words and fail.
    Without trusted documents every score is 0.  Other columns are ignored.
    """
    ratios = F.split(F.lit(",".join(f"{ratio:.4g}" for ratio in log_ratios(docs, trusted))), ",").cast("array<double>")  # folded to a constant

    def ratio(a: Column, b: Column) -> Column:
        return F.get(ratios, _bucket(a)) + F.when(b.isNotNull(), F.get(ratios, _bucket(a, b))).otherwise(0.0)

    text, lines = F.col("text"), F.filter(F.split("text", "\n"), lambda line: F.length(F.translate(line, SPACES, "")) > 0)
    measured = docs.select("doc_id", whole_text().alias("text")).select(
        "doc_id",
        (F.length(text) - _without(text, SPACES)).cast("long").alias("word_chars"),
        _without(text, SYMBOLS).cast("long").alias("n_symbols"),
        let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
        let(
            _words(text),
            lambda words: F.struct(
                F.size(words).cast("long").alias("n_words"),
                _repeated_words(words).cast("long").alias("n_repeat_words"),
                F.aggregate(_with_next(words, ratio), F.lit(0.0), lambda total, value: total + value).alias("total"),
            ),
        ).alias("w"),
    )
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    scored = measured.select("*", "w.*").withColumn("score", F.when(F.col("n_words") > 0, F.col("total") / (2 * F.col("n_words") - 1)).otherwise(0.0))
    scored = scored.withColumn("base_failed", failed).withColumn("kept", ~F.col("base_failed") & (F.col("score") >= threshold))
    return scored.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "score")
