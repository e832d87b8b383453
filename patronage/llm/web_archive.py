"""Web archives (WARC) and a capture index to find single pages in them.

Each page is a gzip member of its own in an archive file, so that a reader needs
only its place and length.  A page whose content another page has already is
stored as a revisit: a short record that names the other.

The capture index has two levels.  Keys are addresses with the host reversed
(``com,example,www)/path``), so a site's pages lie together.  Captures sorted by
key are cut into compressed blocks, and a directory holds the first key of each
block.  A lookup searches the directory, reads one block, searches in it, and
then reads just the record from the archive.
"""

from __future__ import annotations

import bisect
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronage.llm.common import stored

#: Smaller contents are always stored: naming another record would take as much room.
REVISIT_BYTES = 100
#: Captures in a compressed block of the index.
BLOCK_CAPTURES = 3000
#: Records that lie at most this far apart in an archive are read at once.
_READ_AHEAD, _READ_BYTES = 1 << 16, 1 << 23
_GZIP = 31
_CAPTURE = "key string, archive string, offset long, length long"
_PAGE_COLUMNS = ["page_id", "url", "record_type", "refers_to", "payload_bytes", "payload_digest", "payload"]
_PAGE_TYPES = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.binary()]


def url_key(url: Column) -> Column:
    """An address as index key: host reversed, without protocol, user, port and fragment; null is empty."""
    parts = r"(?s)^(?:[A-Za-z][A-Za-z0-9+.-]*:)?(?://)?(?:[^/?#@]*@)?([^/?#:]*)(?::[0-9]*)?([^#]*)"
    plain = F.coalesce(url, F.lit(""))
    host = F.array_join(F.reverse(F.split(F.lower(F.regexp_extract(plain, parts, 1)), r"\.")), ",")
    return F.when(plain == "", "").otherwise(F.concat(host, F.lit(")"), F.regexp_extract(plain, parts, 2)))


def with_first_copies(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, ``payload`` and ``refers_to``: the smallest id with an equal payload, if that is another.

    Digests are counted before anything is joined; a content that many pages have
    becomes one row, and Spark splits the join where it is skewed.
    """
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"), payload.alias("payload"))
    large = F.when(F.length("payload") >= REVISIT_BYTES, F.sha2("payload", 256)).alias("digest")
    firsts = rows.select("page_id", large).where("digest is not null").groupBy("digest").agg(F.min("page_id").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    joined = rows.withColumn("digest", large).join(firsts, "digest", "left")
    return joined.select("page_id", "url", "payload", F.when(F.col("first") != F.coalesce("page_id", F.lit(-(2**63))), F.col("first")).alias("refers_to"))


def _record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None) -> bytes:
    """One WARC record.  Its HTTP header tells the length of the whole payload, also in a revisit."""
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    block = http + payload if refers_to is None else http
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{'' if page_id is None else page_id}>",
        "WARC-Payload-Digest": f"sha256:{hashlib.sha256(payload).hexdigest()}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if url is not None:
        fields["WARC-Target-URI"] = re.sub(r"[%\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url)
    if refers_to is not None:
        fields |= {"WARC-Refers-To": f"<urn:page:{refers_to}>", "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"}
    head = "".join(f"{name}: {value}\r\n" for name, value in fields.items())
    return b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n"


def _page(record: bytes) -> tuple:
    """The columns of a page from its record."""
    head, block = record.split(b"\r\n\r\n", 1)
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, payload = block[: int(fields["Content-Length"])].split(b"\r\n\r\n", 1)
    whole = int(http.rsplit(b"Content-Length: ", 1)[1])
    own, first = (fields.get(name, "")[len("<urn:page:") : -1] for name in ("WARC-Record-ID", "WARC-Refers-To"))
    url = fields.get("WARC-Target-URI")
    if url is not None:
        url = re.sub("%(25|[01][0-9A-F]|20|7F)", lambda m: chr(int(m[1], 16)), url)
    digest = fields["WARC-Payload-Digest"].removeprefix("sha256:")
    if not first and (len(payload) != whole or hashlib.sha256(payload).hexdigest() != digest):
        raise ValueError(f"record {own} is damaged")
    return int(own) if own else None, url, fields["WARC-Type"], int(first) if first else None, whole, digest, None if first else payload


def write_archives(pages: DataFrame, out_dir: str) -> DataFrame:
    """Write a record for each row of ``pages`` (``page_id``, ``url``, ``html``); returns their captures.

    A capture has the ``key`` of the address, the ``archive``, and the record's
    ``offset`` and ``length`` in it.  Null ``html`` is empty; other columns are
    left out.  Of rows with equal content of ``REVISIT_BYTES`` or more, those of
    the smallest id are responses and the others revisit it; a null id is never
    the smallest.  A task that is run again writes a new archive, and the
    captures name only the archives of finished tasks.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, folder = fs.FileSystem.from_uri(out_dir)
        sink, at = None, 0
        for batch in batches:
            if sink is None and batch.num_rows:
                store.create_dir(folder, recursive=True)
                name = f"{uuid.uuid4().hex}.warc.gz"
                sink = store.open_output_stream(f"{folder}/{name}", compression=None)
            lengths = []
            for row in zip(*(batch[c] for c in ("page_id", "url", "payload", "refers_to")), strict=True):
                packed = zlib.compress(_record(*(v.as_py() for v in row)), 3, wbits=_GZIP)
                sink.write(packed)
                lengths.append(len(packed))
            if lengths:
                ends = at + np.cumsum(lengths)
                yield pa.RecordBatch.from_arrays([batch["key"], pa.array([name] * len(lengths)), pa.array(ends - lengths), pa.array(lengths)], ["key", "archive", "offset", "length"])
                at = int(ends[-1])
        if sink is not None:
            sink.close()

    rows = with_first_copies(pages).withColumn("key", url_key(F.col("url")))
    return stored(rows.mapInArrow(write, _CAPTURE), "captures")


def _blocks(batches: Iterator[pa.RecordBatch], rows: int) -> Iterator[pa.Table]:
    """The rows of all batches, ``rows`` at a time."""
    held = None
    for batch in batches:
        new = pa.Table.from_batches([batch])
        held = new if held is None else pa.concat_tables([held, new])
        while held.num_rows >= rows:
            yield held.slice(0, rows)
            held = held.slice(rows)
    if held is not None and held.num_rows:
        yield held


def _packed(rows: pa.Table) -> bytes:
    out = pa.BufferOutputStream()
    with pa.ipc.new_stream(out, rows.schema) as writer:
        writer.write_table(rows.combine_chunks())
    return zlib.compress(out.getvalue(), 6)


def _unpacked(data: bytes) -> pa.Table:
    return pa.ipc.open_stream(zlib.decompress(data)).read_all()


def write_index(captures: DataFrame, out_dir: str) -> DataFrame:
    """Write the capture index; returns its files in order: ``file``, ``first_key`` and ``last_key``.

    Captures are range-sorted by key and place, so those of one address may fill
    many files.  A file has compressed blocks of ``BLOCK_CAPTURES`` captures, then
    the directory with each block's first key and start, then the directory's
    start in eight bytes.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, folder = fs.FileSystem.from_uri(out_dir)
        sink, at, keys, starts = None, 0, [], []
        for block in _blocks(batches, BLOCK_CAPTURES):
            if sink is None:
                store.create_dir(folder, recursive=True)
                name = f"{uuid.uuid4().hex}.index"
                sink = store.open_output_stream(f"{folder}/{name}", compression=None)
            keys.append(block["key"][0].as_py())
            starts.append(at)
            at += sink.write(_packed(block))
            last = block["key"][-1].as_py()
        if sink is not None:
            sink.write(_packed(pa.table({"key": keys, "start": starts})) + at.to_bytes(8, "little"))
            sink.close()
            yield pa.RecordBatch.from_pydict({"file": [name], "first_key": [keys[0]], "last_key": [last]})

    ordered = captures.repartitionByRange("key", "archive", "offset").sortWithinPartitions("key", "archive", "offset")
    files = stored(ordered.mapInArrow(write, "file string, first_key string, last_key string"), "capture-index")
    return files.orderBy("first_key", "last_key")


class IndexFile:
    """Looks captures up in one file of the index."""

    def __init__(self, source):
        self.source = source
        size = source.size()
        source.seek(size - 8)
        self.end = int.from_bytes(source.read(8), "little")
        source.seek(self.end)
        directory = _unpacked(source.read(size - 8 - self.end))
        self.keys, self.starts = directory["key"].to_pylist(), [*directory["start"].to_pylist(), self.end]
        self.block, self.rows, self.row_keys = None, None, []

    def find(self, key: str) -> Iterator[pa.Table]:
        """The captures of a key.  The block read last is kept for the next key."""
        # The captures may begin in the block before the first one that starts with the key.
        for block in range(max(0, bisect.bisect_left(self.keys, key) - 1), bisect.bisect_right(self.keys, key)):
            if block != self.block:
                self.source.seek(self.starts[block])
                self.rows = _unpacked(self.source.read(self.starts[block + 1] - self.starts[block]))
                self.block, self.row_keys = block, self.rows["key"].to_pylist()
            low, high = bisect.bisect_left(self.row_keys, key), bisect.bisect_right(self.row_keys, key)
            if low < high:
                yield self.rows.slice(low, high - low)


def find_captures(keys: DataFrame, index: DataFrame, index_dir: str) -> DataFrame:
    """The captures of each different ``key``, from the files that ``write_index`` returned.

    Each key goes to the files whose range holds it, one task reads a file, and
    a task reads only the blocks it needs.  The list of files is as long as the
    writing job had tasks; that is all that is sent to every executor.  Null
    keys are ignored.  Keys compare by code point.
    """
    files = index.toArrow()
    names, firsts, lasts = (files[c].to_pylist() for c in ("file", "first_key", "last_key"))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(names[i], key) for key in batch["key"].to_pylist() for i in range(bisect.bisect_left(lasts, key), bisect.bisect_right(firsts, key))]
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.string()) for c in (zip(*found, strict=True) if found else ([], []))], ["file", "key"])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, folder = fs.FileSystem.from_uri(index_dir)
        name = file = None
        for batch in batches:
            for wanted, key in zip(batch["file"].to_pylist(), batch["key"].to_pylist(), strict=True):
                if wanted != name:
                    name, file = wanted, IndexFile(store.open_input_file(f"{folder}/{wanted}"))
                for rows in file.find(key):
                    yield from rows.to_batches()

    wanted = keys.where("key is not null").select("key").distinct().mapInArrow(deal, "file string, key string")
    return wanted.repartition("file").sortWithinPartitions("file", "key").mapInArrow(search, _CAPTURE)


def read_pages(captures: DataFrame, archive_dir: str, payloads: bool = True) -> DataFrame:
    """The pages of captures, read from their places in the archives.

    Returns ``page_id``, ``url``, ``record_type`` (response or revisit),
    ``refers_to``, ``payload_bytes`` and ``payload_digest`` (SHA-256) of the whole
    payload, and ``payload``, null for revisits; without it if ``payloads`` is
    false.  Responses are checked against their digest.  Records that lie close
    together are read at once.
    """
    names = _PAGE_COLUMNS if payloads else _PAGE_COLUMNS[:-1]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, folder = fs.FileSystem.from_uri(archive_dir)
        name = source = None
        for batch in batches:
            places = list(zip(*(batch[c].to_pylist() for c in ("archive", "offset", "length")), strict=True))
            at = 0
            while at < len(places):
                archive, start, length = places[at]
                to, end = at + 1, start + length
                while to < len(places) and places[to][0] == archive and places[to][1] <= end + _READ_AHEAD and places[to][1] - start < _READ_BYTES:
                    end, to = max(end, sum(places[to][1:])), to + 1
                if archive != name:
                    name, source = archive, store.open_input_file(f"{folder}/{archive}")
                source.seek(start)
                data = memoryview(source.read(end - start))
                rows = [_page(zlib.decompress(data[o - start : o - start + n], _GZIP)) for _, o, n in places[at:to]]
                columns = [pa.array(c, kind) for c, kind in zip(zip(*rows, strict=True), _PAGE_TYPES, strict=True)]
                yield pa.RecordBatch.from_arrays(columns[: len(names)], names)
                at = to

    schema = ", ".join(f"{n} {t}" for n, t in zip(names, ("long", "string", "string", "long", "long", "string", "binary"), strict=False))
    return captures.repartition("archive").sortWithinPartitions("archive", "offset").mapInArrow(read, schema)
