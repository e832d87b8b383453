import random
import re

from patronage.llm import quality

WORDS = re.compile(r"[^\x20\x09-\x0D]+")


def by_hand(text):
    text = text or ""
    words = WORDS.findall(text)
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    repeated = {j for i, w in enumerate(windows) if windows.count(w) > 1 for j in range(i, i + 8)}
    lines = [line for line in text.split("\n") if WORDS.search(line)]
    failed = len(words) < 20 or 100 * len(repeated) > 30 * len(words)
    return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(repeated), failed


def test_measures_and_verdict(spark):
    rng = random.Random(6)
    rows = []
    for i in range(300):
        words = [rng.choice(["", "#", "é😀"]) + f"{rng.randrange(50)}ing" for _ in range(rng.randrange(120))]
        if i % 4 == 1 and len(words) > 10:
            words[3:3] = words[-9:] * rng.randrange(1, 4)
        if i % 5 == 2:
            words = [w + "%%%" for w in words]
        rows.append((i, "".join(w + rng.choice([" ", " ", "\n", "\t "]) for w in words), "x"))
    rows += [(1000, None, ""), (1001, "", ""), (1002, " \n \n", ""), (None, "a b\na b\na b", ""), (1003, "a " * 30_000, ""), (1004, "\x85  x\x0b", "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score string").repartition(3)
    trusted = spark.createDataFrame([(i,) for i in range(300) if i % 5 != 2] + [(None,)], "doc_id long")
    got = {r.doc_id: r for r in quality.judge(docs, trusted).collect()}
    assert len(got) == len(rows)
    for doc_id, text, _ in rows:
        r = got[doc_id]
        if doc_id != 1003:
            assert tuple(r)[1:7] == by_hand(text), doc_id
        assert r.kept == (not r.base_failed and doc_id % 5 != 2), (doc_id, r)
    assert got[1003].n_repeat_words == 30_000
    assert quality.judge(docs.limit(0), trusted).count() == 0
    assert all(r.score == 0 for r in quality.judge(docs, trusted.limit(0)).collect())
