import hashlib
import random
from collections import Counter

import numpy as np
import pytest

from patronage.llm import repeated_passages as rp


def by_hand(texts, length):
    seen = Counter(t[i : i + length] for t in texts for i in range(len(t) - length + 1))
    for t in texts:
        gone = [False] * len(t)
        for i in range(len(t) - length + 1):
            if seen[t[i : i + length]] > 1:
                gone[i : i + length] = [True] * length
        kept = bytes(b for b, g in zip(t, gone, strict=True) if not g)
        spans = sum(g and not before for g, before in zip(gone, [False, *gone], strict=False))
        yield len(t), sum(gone), spans, hashlib.sha256(kept).hexdigest()


def test_merge_sort_orders_suffixes():
    rng = np.random.default_rng(8)
    text = rp.Prefixes(rng.integers(97, 99, 900).astype(np.uint8))
    starts, groups = rng.integers(0, 800, 500), np.sort(rng.integers(0, 7, 500))
    order = rp.sorted_suffixes(text, starts, groups, 90)
    data = text.data.tobytes()
    assert order.tolist() == sorted(range(500), key=lambda i: (groups[i], data[starts[i] : starts[i] + 90], i))


@pytest.mark.parametrize(("length", "part_stretches"), [(100, 512), (200, 512), (200, 3)])
def test_same_bytes_go_as_in_a_plain_search(spark, monkeypatch, length, part_stretches):
    monkeypatch.setattr(rp, "PART_STRETCHES", part_stretches)
    rng = random.Random(length)

    def word():
        return "".join(rng.choices("abcdeé", k=rng.randrange(1, 9)))

    shared = [" ".join(word() for _ in range(n)) for n in (30, 45, 60, 90, 150)]
    texts = []
    for _ in range(120):
        parts = [" ".join(word() for _ in range(rng.randrange(40))) for _ in range(4)]
        for _ in range(rng.randrange(3)):
            s = rng.choice(shared)
            a = rng.randrange(len(s) // 2)
            parts.insert(rng.randrange(4), s[a : a + rng.randrange(length - 20, 500)])
        texts.append("".join(parts))
    texts += [texts[0], texts[1][:-1] + "x", "a" * 1000, "ab" * 300, "a" * length, None, "", "é" * 150, "tail " + shared[4]]
    rows = [(i if i % 50 else None, t, "x") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, node string").repartition(4)
    want = sorted(by_hand([(t or "").encode() for t in texts], length))
    assert sorted(tuple(r)[1:5] for r in rp.without_repeats(docs, length).collect()) == want
    assert rp.without_repeats(docs.limit(0), length).count() == 0


def test_no_task_holds_all_copies_of_a_very_common_passage(spark, monkeypatch):
    monkeypatch.setattr(rp, "PART_STRETCHES", 1)
    compare = rp.repeats

    def bounded(samples, contexts, length):
        assert np.unique(samples, return_counts=True)[1].max(initial=0) < 100
        return compare(samples, contexts, length)

    monkeypatch.setattr(rp, "repeats", bounded)
    rng = random.Random(9)
    passage, *around = ("".join(rng.choices("abcdefgh ", k=n)) for n in [230] + [120] * 800)
    texts = [a + passage + b for a, b in zip(around[::2], around[1::2], strict=True)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    want = sorted(by_hand([t.encode() for t in texts], 200))
    assert sorted(tuple(r)[1:5] for r in rp.without_repeats(docs, 200).collect()) == want
