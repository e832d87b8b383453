import hashlib
import io
import random

import pytest
from pyspark.sql import functions as F

from patronage.llm import web_archive

LONG = "<p>the same long content</p>" * 5
SCHEMA = "page_id long, url string, html string, key string"


def by_hand(rows):
    """Each page's columns, by comparing it with all others."""
    out = []
    for page_id, url, html, _ in rows:
        data = (html or "").encode()
        same = [i for i, _, h, _ in rows if i is not None and (h or "").encode() == data and len(data) >= 100]
        first = min(same) if same and min(same) != page_id else None
        out.append((page_id, url, "response" if first is None else "revisit", first, len(data), hashlib.sha256(data).hexdigest(), data if first is None else None))
    return sorted(out, key=repr)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(3)
    urls = [f"http://{rng.choice(['www.', ''])}site{rng.randrange(9)}.example.org/p/{i}" for i in range(200)] + ["https://one.example.org/"] * 150
    texts = [LONG, LONG * 40, "short", "", None, "é" * 49, "é" * 50, "a\r\n\r\nContent-Length: 5\r\n\r\nb" * 9]
    made = [(i, url, rng.choice([*texts, f"page {i} " * rng.randrange(90)]), "clash") for i, url in enumerate(urls)]
    return made + [(None, "http://b.org/", LONG, ""), (900, None, LONG, ""), (901, "", "x", ""), (902, "http://b.org/a b\n%20%0A?q=é#top", "y", ""), (3, urls[3], LONG, "same id")]


def test_pages_come_back_through_the_index(spark, monkeypatch, tmp_path, rows):
    monkeypatch.setattr(web_archive, "BLOCK_CAPTURES", 7)
    out = f"file://{tmp_path}/archive"
    pages = spark.createDataFrame(rows, SCHEMA).repartition(4)
    captures = web_archive.write_archives(pages, out)
    index = web_archive.write_index(captures, out)
    keys = pages.select(web_archive.url_key(F.col("url")).alias("key"))
    found = web_archive.find_captures(keys, index, out)
    assert sorted(map(tuple, found.collect())) == sorted(map(tuple, captures.collect()))
    got = [(*r[:6], None if r.payload is None else bytes(r.payload)) for r in web_archive.read_pages(found, out).collect()]
    assert sorted(got, key=repr) == by_hand(rows)

    one = web_archive.find_captures(keys.where("key = 'org,example,one)/' or key like '%/p/7'").unionAll(spark.createDataFrame([("org,none)/",), (None,)], "key string")), index, out)
    assert web_archive.read_pages(one, out, payloads=False).count() == 151


def test_a_lookup_reads_only_the_blocks_it_needs(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(web_archive, "BLOCK_CAPTURES", 10)
    rows = [(f"org,k{i // 3:04d})/", "a.warc.gz", i, 1) for i in range(900)]
    captures = spark.createDataFrame(rows, "key string, archive string, offset long, length long").coalesce(1)
    index = web_archive.write_index(captures, f"file://{tmp_path}/index")
    files = [r.file for r in index.collect()]
    reads = []

    class Source(io.BytesIO):
        def size(self):
            return len(self.getvalue())

        def read(self, n=-1):
            reads.append(n)
            return super().read(n)

    for file in files:
        data = (tmp_path / "index" / file).read_bytes()
        opened = web_archive.IndexFile(Source(data))
        key = opened.keys[len(opened.keys) // 2]
        reads.clear()
        assert sum(t.num_rows for t in opened.find(key)) == 3
        assert len(reads) <= 2 and sum(reads) < len(data) / 3


@pytest.mark.parametrize(
    "url, key",
    [
        ("https://me:pw@WWW.Example.org:8080/A/b?x=1#top", "org,example,www)/A/b?x=1"),
        ("http://example.org", "org,example)"),
        ("//a.b/c", "b,a)/c"),
        ("", ""),
        (None, ""),
    ],
)
def test_keys_reverse_the_host(spark, url, key):
    assert spark.createDataFrame([(url,)], "url string").select(web_archive.url_key(F.col("url"))).first()[0] == key


def test_no_pages(spark, tmp_path):
    out = f"file://{tmp_path}/none"
    index = web_archive.write_index(web_archive.write_archives(spark.createDataFrame([], SCHEMA), out), out)
    found = web_archive.find_captures(spark.createDataFrame([("a",)], "key string"), index, out)
    assert web_archive.read_pages(found, out).count() == 0
