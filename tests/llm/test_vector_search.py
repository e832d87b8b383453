import math
import random

import pytest
from pyspark.sql import functions as F

from patronage.llm import vector_search


def by_hand(rows, k):
    def usable(v):
        return v is not None and all(x is not None and math.isfinite(x) for x in v)

    vectors = [(i, [math.floor(1024 * x) for x in v]) for i, v, _ in rows if i is not None and usable(v)]
    out = []
    for q, a in dict(vectors).items():
        if q % 7 == 0:
            best = sorted((-sum(x * y for x, y in zip(a, b, strict=False)), i) for i, b in vectors if i != q)[:k]
            out += [(q, n + 1, i, -s) for n, (s, i) in enumerate(best)]
    return sorted(out)


@pytest.mark.parametrize("n, k", [(400, 10), (5, 10)])
def test_same_as_comparing_every_pair(spark, monkeypatch, n, k):
    monkeypatch.setattr(vector_search, "BLOCK_ROWS", 32)
    monkeypatch.setattr(vector_search, "QUERY_ROWS", 20)
    monkeypatch.setattr(vector_search, "FIRST_ROWS", 50)
    rng = random.Random(n)
    rows = [(i, [rng.choice([0.0, -0.5, rng.uniform(-1, 1)]) for _ in range(6)], 1) for i in range(n)]
    rows += [(1000 + i, rows[i][1], 1) for i in range(0, n, 3)]
    rows += [(7000, None, 1), (7007, [1.0, None], 1), (7014, [math.nan] * 6, 1), (7021, [math.inf, 0.0], 1), (7028, [], 1), (None, [1.0] * 6, 1)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>, score int").repartition(3)
    rows = [(r.vec_id, r.embedding, 1) for r in df.collect()]
    got = vector_search.top_inner_products(df, F.col("vec_id") % 7 == 0, k)
    assert sorted(map(tuple, got.collect())) == by_hand(rows, k)
    assert vector_search.top_inner_products(df.limit(0), F.col("vec_id") % 7 == 0).count() == 0
