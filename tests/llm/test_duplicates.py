import random
from itertools import combinations

import pyarrow as pa
import pytest

from patronage.llm import groups, line_duplicates, near_duplicates
from patronage.llm.shingles import jaccard, word_shingles


def graph_components(edges):
    """Plain union-find."""
    up = {}

    def root(x):
        while up.setdefault(x, x) != x:
            x = up[x]
        return x

    for a, b in edges:
        a, b = sorted((root(a), root(b)))
        up[b] = a
    return {x: root(x) for x in list(up)}


def test_components_of_chains_stars_and_random_graphs(spark):
    rng = random.Random(3)
    edges = [(i, i + 1) for i in range(60)] + [(100, i) for i in range(101, 180)] + [(rng.randrange(200, 400), rng.randrange(200, 400)) for _ in range(110)]
    edges = [(min(e), max(e)) for e in edges if e[0] != e[1]]
    got = groups.components(spark.createDataFrame(edges + edges[:9], "a long, b long"))
    assert sorted(map(tuple, got.collect())) == sorted(graph_components(edges).items())
    assert groups.components(spark.createDataFrame([], "a long, b long")).count() == 0


def words(rng, n):
    return [f"w{rng.randrange(5000)}" for _ in range(n)]


def test_a_bucket_is_connected_as_by_comparing_all_pairs(spark):
    # Made-up texts, all in one bucket: chains of small changes, shortened copies, copies of an absent text, and others.
    rng = random.Random(6)
    base, texts = words(rng, 100), []
    for step in range(30):
        texts.append(base[:step] + [f"new{i}" for i in range(step)] + base[2 * step :])
        texts.append(base[: 100 - 2 * step])
        texts.append([f"own{step}" if rng.random() < 0.04 else w for w in base])
        texts.append(base[:40] + words(rng, 60) if step % 3 else texts[-4 if step > 3 else 0][:-1] + ["end"])
    texts = sorted({" ".join(t) for t in texts})

    def weigh(some):
        keys, counts = word_shingles(some)
        return keys, counts * (1 + (keys & 3))

    pairs = [(a, b) for a in range(len(texts)) for b in range(a)]
    a, b = (weigh(pa.array([texts[i] for i in side])) for side in zip(*pairs, strict=True))
    alike = [p for p, value in zip(pairs, jaccard(*a, *b, len(pairs)), strict=True) if value >= 0.8]
    want = {i: i for i in range(len(texts))} | graph_components(alike)
    bands = spark.createDataFrame([(i, 0, 7) for i in range(len(texts))], "node long, band int, hash long")
    table = spark.createDataFrame(list(enumerate(texts)), "node long, text string")
    found, components = groups.links(groups.sharing(bands), groups.Texts(table, weigh, 0.8, 1 << 12))
    assert dict(map(tuple, components.collect())) == want and 5 < len(set(want.values())) < len(texts) - 20
    assert {tuple(sorted(p)) for p in found.collect()} <= {tuple(sorted(p)) for p in alike}


def test_links_among_many_texts_with_common_differences(spark, monkeypatch):
    # Made-up texts: each has six of twelve passages, so half of the bucket has each passage; only the last two texts are alike to others.
    monkeypatch.setattr(groups, "BLOCK_TEXTS", 200)
    passages = [[f"p{i}-{k}" for k in range(12)] for i in range(12)]
    texts = [[f"base{k}" for k in range(24)] + sum(some, []) for some in combinations(passages, 6)]
    texts += [texts[c][:-1] + ["end"] for c in (300, 500)]
    bands = spark.createDataFrame([(i, 0, 7) for i in range(len(texts))], "node long, band int, hash long")
    table = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "node long, text string")
    found, components = groups.links(groups.sharing(bands), groups.Texts(table, lambda some: word_shingles(some, 1), 0.8, 1 << 12))
    assert sorted(tuple(sorted(p)) for p in found.collect()) == [(300, 924), (500, 925)]
    assert dict(map(tuple, components.collect())) == {i: i for i in range(924)} | {924: 300, 925: 500}


def test_shared_weights_are_those_of_each_pair():
    rng = random.Random(2)
    texts = pa.array([" ".join(rng.choices("abc", k=rng.randrange(40))) for _ in range(30)])
    keys, weights = word_shingles(texts, 2)
    got = groups.shared_weights(keys & groups.HASH_MASK, keys >> groups.HASH_BITS, weights, 30)
    of = [dict(zip(*word_shingles(texts[i : i + 1], 2), strict=True)) for i in range(30)]
    assert got.tolist() == [[sum(min(n, b[k]) for k, n in a.items() if k in b) if a is not b else got[i, i] for b in of] for i, a in enumerate(of)]


@pytest.fixture(scope="module")
def copies(spark):
    """Made-up documents: group g has exact copies and copies with one word changed."""
    rng, rows, group = random.Random(4), [], {}
    for g in range(60):
        text = words(rng, rng.choice([60, 200, 900]))
        for c in range(rng.choice([1, 1, 2, 5, 30])):
            new = text[:]
            if c % 3:
                new[rng.randrange(len(new))] = f"changed{c}"
            group[len(rows)] = g
            rows.append((len(rows), " ".join(new), "x"))
    for text in (None, "", "two words", "two words", "other words", "  "):
        group[len(rows)] = (text or "").strip()
        rows.append((len(rows), text, "x"))
    return spark.createDataFrame(rows, "doc_id long, text string, node string").repartition(5), group


def test_near_duplicates_share_a_group(spark, copies):
    docs, group = copies
    rows = near_duplicates.near_duplicates(docs).collect()
    assert len(rows) == len(group)
    of = {}
    for r in rows:
        of.setdefault(r.group, set()).add(group[r.doc_id])
    assert all(len(g) == 1 for g in of.values()) and len(of) == len(set(group.values()))
    kept = near_duplicates.first_of_each_group(docs)
    first = {}
    for d, g in group.items():
        first.setdefault(g, d)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(first.values())


def test_groups_of_copies_without_their_original_are_whole(spark):
    # Made-up documents: nearly half are copies of one text that isn't there itself, each with words of its own.
    rng = random.Random(8)
    text, texts = words(rng, 300), []
    for c in range(260):
        new = text[:]
        for i in rng.sample(range(300), rng.randrange(3, 7)):
            new[i] = f"changed{c}"
        texts.append(" ".join(new))
    texts += [" ".join(words(rng, 60)) for _ in range(300)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    weigh = near_duplicates.Weights(near_duplicates.document_frequencies(docs), len(texts), 0.2)
    pairs = [(a, b) for a in range(260) for b in range(a)]
    shingles = [weigh(pa.array([texts[i] for i in side])) for side in zip(*pairs, strict=True)]
    alike = jaccard(*shingles[0], *shingles[1], len(pairs)) >= 0.8
    want = graph_components(p for p, same in zip(pairs, alike, strict=True) if same)
    of = {r.doc_id: r.group for r in near_duplicates.near_duplicates(docs).collect()}
    groups_found, groups_wanted = {}, {}
    for i in of:
        groups_found.setdefault(of[i], set()).add(i)
        groups_wanted.setdefault(want.get(i, i), set()).add(i)
    assert sorted(map(sorted, groups_found.values())) == sorted(map(sorted, groups_wanted.values()))


def test_odd_tables_of_near_duplicates(spark, copies):
    docs, _ = copies
    assert near_duplicates.near_duplicates(docs.limit(0)).count() == 0
    odd = spark.createDataFrame([(None, "a b c d e f"), (None, "a b c d e f"), (1, "a b c d e f"), (1, "g " * 100_000)], "doc_id long, text string")
    assert len({r.group for r in near_duplicates.near_duplicates(odd).collect()}) == 2
    assert near_duplicates.first_of_each_group(odd).count() == 2


def test_repeated_lines_go_and_the_first_stays(spark):
    rng = random.Random(5)
    base = [" ".join(words(rng, 14)) for _ in range(40)]
    rows, seen, want = [], set(), {}
    for d in range(80):
        lines, kept = [], []
        for _ in range(rng.randrange(1, 7)):
            i = rng.randrange(60)
            line = (base[i][:20] + rng.choice("abc") + base[i][20:]) if i < 40 else rng.choice(["short", "", " \t"])
            lines.append(line)
            same = i if i < 40 else line
            if same not in seen or not line.strip():
                kept.append(line)
            seen.add(same)
        rows.append((d, "\n".join(lines), -1, "clash"))
        want[d] = "\n".join(kept)
    rows += [(80, None, None, "clash"), (81, "", 0, None), (None, base[0], 5, ""), (82, "lonely line that no other document has, " * 3000, 5, "")]
    want |= {80: None, 81: "", None: "" if 0 in seen else base[0], 82: rows[-1][1]}
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_chars int, lines string").repartition(4)
    got = line_duplicates.without_repeated_lines(docs)
    assert got.columns == [*docs.columns, "n_removed"]
    for r in got.collect():
        assert r.text == want[r.doc_id], r.doc_id
        assert r.n_chars == (None if r.text is None else len(r.text))
    assert line_duplicates.without_repeated_lines(docs.limit(0)).count() == 0
