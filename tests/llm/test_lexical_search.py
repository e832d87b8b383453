import math
import random
import re

import numpy as np
import pytest

from patronage.llm import lexical_search
from patronage.llm.lexical_search import Block, paired

WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def lower(word):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in word)


def by_hand(docs, queries, k):
    """Scores every document for every query."""
    texts = [(i, [lower(w) for w in WORD.findall(t or "")]) for i, t, _ in docs if i is not None]
    texts = [(i, words) for i, words in texts if words]
    n_docs, n_all = len(texts), sum(len(words) for _, words in texts)
    out = []
    for item, text, _ in queries:
        terms = {lower(w) for w in WORD.findall(text or "")}
        weights = {t: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * sum(t in words for _, words in texts) + 1))) for t in terms}
        scores = []
        for i, words in texts:
            m = 50 + 50 * len(words) * n_docs // n_all
            score = sum(w * (10**9 * words.count(t) // (1000 * words.count(t) + 20 * m)) for t, w in weights.items())
            if score > 0:
                scores.append((-score, i))
        out += [(item, rank + 1, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:k])]
    return sorted(out)


@pytest.fixture(scope="module")
def tables():
    rng = random.Random(8)
    words = ["the", "and", "The", "of"] * 12 + [f"w{i}" for i in range(60)] + ["naïve", "É", "x-ray", "a_b", "42", "　wide"]
    texts = [" ".join(rng.choice(words) for _ in range(rng.choice([1, 5, 30, 200]))) for _ in range(300)]
    docs = [(i, t, 0) for i, t in enumerate(texts)] + [(900 + i, texts[5], 1) for i in range(40)]
    docs += [(7, "w1 w2 the same id", 2), (None, "w1", 2), (950, None, 2), (951, " .,- ", 2), (952, "the " * 5000, 2)]
    queries = [(i, " ".join(rng.choice(words) for _ in range(rng.choice([1, 2, 9]))), 0) for i in range(25)] + [(50, None, 0), (51, "nowhere", 0), (52, "?", 0), (53, texts[5], 0)]
    return docs, queries


@pytest.mark.parametrize("k, query_rows", [(5, 1000), (50, 10)])
def test_same_as_scoring_every_document(spark, monkeypatch, tables, k, query_rows):
    monkeypatch.setattr(lexical_search, "BLOCK_DOCS", 16)
    monkeypatch.setattr(lexical_search, "QUERY_ROWS", query_rows)
    docs = spark.createDataFrame(tables[0], "doc_id long, text string, score int").repartition(3)
    queries = spark.createDataFrame(tables[1], "item_id long, text string, rank int")
    assert sorted(map(tuple, lexical_search.search(docs, queries, k).collect())) == by_hand(*tables, k)
    assert lexical_search.search(docs.limit(0), queries).count() == 0
    assert lexical_search.search(docs, queries.limit(0)).count() == 0


def test_bounds_of_pairs_traverse_fewer_postings():
    rng = random.Random(9)
    n, df = 2000, [1500, 1400, 1300, 1200, 30, 20]

    class Stats:
        n_docs, n_all, weights = n, 100 * n, np.array([300, 350, 400, 450, 4000, 4500])

    docs = [sorted(rng.sample(range(n), d)) for d in df]
    counts = [[rng.choice([1, 1, 2, 9]) if w % 2 == d % 2 else 1 for d in part] for w, part in enumerate(docs)]
    ends = [sum(df[: i + 1]) for i in range(6)]
    row = {"doc_ids": range(n), "lengths": [100] * n, "words": range(6), "ends": ends, "docs": sum(docs, []), "counts": sum(counts, [])}
    block = Block({c: list(v) for c, v in row.items()}, Stats)
    everything = [((w,), block.most[w]) for w in range(6)]
    near, scores, every = block.search(everything, 1, 10)
    least = int(min(scores))
    alone = block.search(everything, least, 10)
    pairs = [(u, block.pair_most(*u)) for u in paired(list(range(6)), df)]
    together = block.search(pairs, least, 10)
    for found in (alone, together):
        assert (found[0].tolist(), found[1].tolist()) == (near.tolist(), scores.tolist())
    assert together[2] <= alone[2] < every == sum(df)
    assert all(most <= sum(block.most[w] for w in u) for u, most in pairs)
