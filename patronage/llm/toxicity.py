"""Score texts for toxicity with a linear model over hashed word n-grams.

The model is a logistic regression trained by FTRL-proximal: each weight has a
learning rate of its own, and an L1 penalty keeps almost all weights at zero,
so that the model is a short list that goes to every executor.  Features are
the words of a text and how they begin, its word pairs, and pairs with one word
between them; each counts once a text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronage.llm.common import stored, whole_text
from patronage.llm.word_encoding import pieces

#: Hashed features: 2 to this power.
FEATURE_BITS = 22
#: The model is fitted on at most this many labelled documents.
TRAINING_ROWS = 12_000
MARKS = "".join(chr(c) for c in range(33, 127) if not chr(c).isalnum())
#: Letters of a word's beginning, which inflected and compound forms share.
STEM = 4
BIAS = -1


def _features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashed features of all texts, with the row of each; a feature may come up again in its text."""
    words = pc.utf8_split_whitespace(texts.cast(pa.large_string()).fill_null(""))
    rows = np.repeat(np.arange(len(texts)), np.diff(words.offsets.to_numpy()))
    coded = words.flatten().dictionary_encode()
    known, codes = [w.lower().strip(MARKS) for w in coded.dictionary.to_pylist()], coded.indices.to_numpy()
    h, stems = (np.fromiter(map(xxhash.xxh64_intdigest, ws), np.uint64, len(known))[codes] for ws in (known, [w[:STEM] + "-" for w in known]))
    found, at = [h, stems], [rows, rows]
    for gap, factor in ((1, 0x9E3779B97F4A7C15), (2, 0xC2B2AE3D27D4EB4F)):
        same = rows[gap:] == rows[:-gap]
        found.append((h[:-gap] * np.uint64(factor) ^ h[gap:])[same] * np.uint64(0xD6E8FEB86659FD93))
        at.append(rows[gap:][same])
    return (np.concatenate(found) >> np.uint64(64 - FEATURE_BITS)).astype(np.int64), np.concatenate(at)


def _once(features: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    pairs = np.unique(rows << FEATURE_BITS | features)
    return pairs & ((1 << FEATURE_BITS) - 1), pairs >> FEATURE_BITS


def _logistic(x):
    return 1 / (1 + np.exp(-np.clip(x, -35, 35)))


def ftrl(examples: list[tuple[np.ndarray, int]], alpha: float = 2.0, beta: float = 1.0, l1: float = 5.0, l2: float = 0.1, epochs: int = 4) -> dict[int, float]:
    """Weights other than zero, by feature; ``BIAS`` is the constant.  The arrays of ``examples`` are written over."""
    # Features are numbered anew by a table, in place: the examples of a large fit aren't copied.
    place = np.zeros(max(int(features.max(initial=0)) for features, _ in examples) + 1, np.int32)
    for features, _ in examples:
        place[features] = 1
    known = np.flatnonzero(place)
    place[known] = np.arange(len(known))
    for features, _ in examples:
        features[:] = place[features]
    z, n = np.zeros((2, len(known) + 1))
    penalty = np.full(len(z), l1)
    penalty[BIAS] = 0

    def weights(at):
        return -np.sign(z[at]) * np.maximum(np.abs(z[at]) - penalty[at], 0) / ((beta + np.sqrt(n[at])) / alpha + l2)

    for _ in range(epochs):
        for features, label in examples:
            at = np.append(features, BIAS)
            w = weights(at)
            gradient = _logistic(w.sum()) - label
            z[at] += gradient - (np.sqrt(n[at] + gradient**2) - np.sqrt(n[at])) / alpha * w
            n[at] += gradient**2
    w = weights(slice(None))
    used = np.flatnonzero(w)
    return {int(known[i]) if i < len(known) else BIAS: float(w[i]) for i in used}


def train(docs: DataFrame, labels: DataFrame, max_rows: int = TRAINING_ROWS) -> dict[int, float]:
    """Fit the model on labelled documents (``labels``: ``doc_id``, ``toxic``).

    A sample of at most ``max_rows`` labels, the same each time, picks the
    texts; these are brought to one task, the model to the driver.  Labels that
    are null or without a document are left out; without any, the model is empty.
    """
    chosen = labels.select("doc_id", "toxic").where("doc_id IS NOT NULL AND toxic IS NOT NULL").orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        examples = []
        for batch in batches:
            for part in pieces(batch):
                features, rows = _once(*_features(part["text"]))
                ends = np.searchsorted(rows, np.arange(part.num_rows + 1))
                keys = zip(part["doc_id"].to_pylist(), part["toxic"].to_pylist(), strict=True)
                examples += [(xxhash.xxh64_intdigest(str(k)), features[a:b].astype(np.int32), int(y)) for (k, y), a, b in zip(keys, ends, ends[1:], strict=False)]
        examples.sort(key=lambda e: (e[0], e[2], len(e[1])))
        model = ftrl([e[1:] for e in examples]) if examples else {}
        yield pa.RecordBatch.from_pydict({"feature": pa.array(list(model), pa.int64()), "weight": pa.array(list(model.values()), pa.float64())})

    texts = docs.select("doc_id", whole_text().alias("text")).join(F.broadcast(chosen), "doc_id").repartition(1)
    return {r.feature: r.weight for r in stored(texts.mapInArrow(run, "feature long, weight double"), "toxicity-model").collect()}


def toxicity(model: dict[int, float]) -> Column:
    """The chance, by the model, that ``text`` is toxic; with an empty model 0.  Null texts are scored as empty ones."""
    features = np.array(sorted(f for f in model if f != BIAS), np.int64)
    weights, bias = np.array([model[f] for f in features.tolist()]), model.get(BIAS, -np.inf if not model else 0.0)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        table = np.zeros(1 << FEATURE_BITS, np.float32)
        table[features] = 1
        out = []
        for part in pieces(pa.RecordBatch.from_arrays([texts], ["text"])):
            found, rows = _features(part["text"])
            known = table[found] > 0
            found, rows = _once(found[known], rows[known])
            out.append(_logistic(bias + np.bincount(rows, weights[np.searchsorted(features, found)], part.num_rows)) if model else np.zeros(part.num_rows))
        return pa.array(np.concatenate([np.empty(0), *out]))

    return score(whole_text())
