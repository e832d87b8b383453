import re

import pytest

from patronage.llm import mixing

WORDS = re.compile(r"[^\x20\x09-\x0D]+")


def targets_by_hand(sizes: dict) -> dict:
    """Share 150% of all words by weight; hand on what is above twice a source, again and again."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: (3, 1, 2)[i % 3] for i, s in enumerate(order)}
    left, full, out = 1.5 * sum(sizes.values()), set(), dict.fromkeys(order, 0.0)
    while True:
        open_ = [s for s in order if s not in full]
        level = (left - sum(2 * sizes[s] for s in full)) / max(1, sum(weight[s] for s in open_))
        over = {s for s in open_ if level * weight[s] > 2 * sizes[s]}
        if not over:
            return {s: 2.0 * sizes[s] if s in full else level * weight[s] for s in order}
        full |= over


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, " ".join(["w"] * (i % 37)) + "\n\t x ", f"s{i % 4 if i % 3 else 0}", i, "extra") for i in range(900)]
    rows += [(1000, None, "s1", None, None), (1001, "", None, 0, ""), (1002, "a b c", None, 5, ""), (1003, " \n", "empty", 2, ""), (None, "k l m n", "s2", 7, "")]
    rows += [(5, "again and again", "s1", 15, "")] * 3
    return spark.createDataFrame(rows, "doc_id long, text string, source string, n_chars long, size string")


def test_words_taken_meet_the_target_of_each_source(spark, docs, monkeypatch):
    monkeypatch.setattr(mixing, "BLOCK_ROWS", 16)
    plain = docs.collect()
    sizes: dict = {}
    for r in plain:
        sizes[r.source] = sizes.get(r.source, 0) + len(WORDS.findall(r.text or ""))
    want = targets_by_hand(sizes)
    rows = mixing.mixed_sizes(docs).collect()
    assert len(rows) == len(plain)
    source = {r.doc_id: r.source for r in plain if r.doc_id != 5}
    taken: dict = dict.fromkeys(sizes, 0)
    for r in rows:
        assert 0 <= r.taken <= 2 * r.size
        if r.doc_id != 5:
            assert r.target == pytest.approx(want[source[r.doc_id]]) and r.source_size == sizes[source[r.doc_id]]
            taken[source[r.doc_id]] += r.taken
    for s, n in taken.items():
        assert abs(n - want[s]) <= (0.5 if s not in ("s1", "s3") else 60)
    assert sorted(map(str, rows)) == sorted(map(str, mixing.mixed_sizes(docs.repartition(5)).collect()))


def test_the_mixed_corpus_has_the_words_taken(spark, docs):
    docs = docs.where("doc_id <> 5")
    mixed = mixing.mix(docs)
    assert mixed.columns == docs.columns
    got: dict = {}
    for r in mixed.collect():
        got[r.doc_id] = got.get(r.doc_id, 0) + len(WORDS.findall(r.text))
        assert r.n_chars == len(r.text)
    assert got == {r.doc_id: r.taken for r in mixing.mixed_sizes(docs).collect() if r.taken}


def test_no_documents(spark, docs):
    assert mixing.mixed_sizes(docs.limit(0)).count() == 0
    assert mixing.mix(docs.limit(0)).count() == 0
