"""Web pages in WARC archives, found again through a two-level capture index.

Archives are gzip-compressed WARC files that other tools can read. Their index
is sorted by URL keys with the host reversed, so that the pages of a site lie
together. Its lines are packed into compressed blocks, and each index file ends
with a sparse directory of its blocks. A search goes by bisection from the
list of index files to a file's directory, from there to a block and to the
capture; then only the wanted byte ranges of the archives are read.

Tasks write files under names of their own, and only files named in the rows
that Spark has committed count. So an executor that is lost leaves at most
files that nothing refers to. The folder can lie in any store that Arrow opens.
"""

from __future__ import annotations

import hashlib
import math
import string
import uuid
import zlib
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from datetime import datetime, timezone
from functools import lru_cache
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashflow.llm.graph import written
from crashflow.operators.skew import hot_keys, salted_join

ARCHIVE_BYTES = 1 << 30    # compressed bytes after which an archive file ends
BLOCK_CAPTURES = 3000      # captures in a block of the index
FILE_CAPTURES = 1 << 22    # captures in an index file, unless that needs more than INDEX_FILES
INDEX_FILES = 4096         # the most index files, which bounds the list that every search holds
STRETCH = 1 << 26          # archive bytes that are read by the same task
GAP = 1 << 16              # unwanted bytes that are read through instead of starting another read
NO_ID = (1 << 63) - 1      # stands for a null page_id, after every other
CAPTURE = "url_key string, file string, offset long, length long"
RECORD = ("page_id long, record_type string, refers_to long, url string, payload_digest string, payload_bytes long, "
          "payload binary")


def url_key(url: str | None) -> str:
    """The sort key of a URL: reversed host, port if unusual, then path and query: ``com,example,www)/a?b=1``.

    Scheme, user name and fragment don't count, nor does the host's letter
    case. A null URL has the empty key.
    """
    if url is None:
        return ""
    rest = _header_text(url).split("#")[0]
    scheme, mark, after = rest.partition("://")
    host, slash, path = (after if mark else rest).partition("/")
    if "?" in host:
        host, _, query = host.partition("?")
        slash, path = "/", f"?{query}{slash}{path}"
    host, _, port = host.rpartition("@")[2].lower().partition(":")
    port = "" if port in ("", "80" if scheme.lower() == "http" else "443") else ":" + port
    return ",".join(reversed(host.split("."))) + port + ")/" + path


def _header_text(url: str) -> str:
    """The URL in printable ASCII, as header lines need it."""
    return quote(url.strip(), safe=string.punctuation, errors="replace")


def _record_id(page: int, digest: str) -> str:
    return f"<urn:x-page:{'' if page == NO_ID else page}:{digest[:32]}>"


def _page_of(record_id: str) -> int | None:
    page = record_id.split(":")[2]
    return int(page) if page else None


def _member(headers: dict[str, str | int], block: bytes) -> bytes:
    """One WARC record as a gzip member of its own."""
    lines = "".join(f"{name}: {value}\r\n" for name, value in headers.items())
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    head = f"WARC/1.1\r\n{lines}Content-Length: {len(block)}\r\n\r\n".encode()
    return packer.compress(head) + packer.compress(block) + packer.compress(b"\r\n\r\n") + packer.flush()


def _page_record(row: dict, date: str) -> bytes:
    payload = row["payload"]
    headers = {"WARC-Type": "response", "WARC-Record-ID": _record_id(row["page_id"], row["digest"]), "WARC-Date": date}
    if row["url"] is not None:
        headers["WARC-Target-URI"] = _header_text(row["url"])
    headers |= {"WARC-Payload-Digest": f"sha256:{row['digest']}", "Content-Type": "application/http; msgtype=response"}
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    if row["first"] is None:
        return _member(headers, block + payload)
    headers |= {"WARC-Type": "revisit", "WARC-Refers-To": _record_id(row["first"]["page_id"], row["digest"]),
                "WARC-Refers-To-Date": date, "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"}
    if row["first"]["url"] is not None:
        headers["WARC-Refers-To-Target-URI"] = _header_text(row["first"]["url"])
    return _member(headers, block)


def _parse(member: bytes, payloads: bool) -> tuple:
    """A stored record as a row of the schema ``RECORD``."""
    data = zlib.decompress(member, 31)
    head, _, rest = data.partition(b"\r\n\r\n")
    headers = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[:int(headers["Content-Length"])].partition(b"\r\n\r\n")
    n_bytes = int(http.rsplit(b": ", 1)[1])
    digest = headers["WARC-Payload-Digest"].removeprefix("sha256:")
    revisit = headers["WARC-Type"] == "revisit"
    if not revisit and (len(payload) != n_bytes or hashlib.sha256(payload).hexdigest() != digest):
        raise ValueError(f"the payload of {headers['WARC-Record-ID']} doesn't match its digest")
    return (_page_of(headers["WARC-Record-ID"]), headers["WARC-Type"],
            _page_of(headers["WARC-Refers-To"]) if revisit else None, headers.get("WARC-Target-URI"), digest, n_bytes,
            payload if payloads and not revisit else None)


def _revisits(pages: DataFrame, least_bytes: int) -> DataFrame:
    """(page_id, digest, first) of the pages whose payload a page with a smaller id has, with that page's id and URL."""
    facts = written(pages.where(F.length("payload") >= least_bytes).select("page_id", "url", F.sha2("payload", 256).alias("digest")),
                    "page-digests")
    first = facts.groupBy("digest").agg(F.min(F.struct("page_id", "url")).alias("first"), F.max("page_id").alias("last"))
    repeated = first.where("last != first.page_id").drop("last")
    found = salted_join(facts.drop("url"), repeated, "digest", hot=hot_keys(facts, "digest"))
    return found.where("page_id != first.page_id").distinct()


def write_archives(pages: DataFrame, path: str, least_bytes: int = 100, captured: datetime | None = None) -> DataFrame:
    """Write a WARC record for each row of ``pages`` (``page_id``, ``url``, ``html``); returns the captures' places.

    Of pages with equal payloads of at least ``least_bytes`` bytes, the one
    with the smallest page_id is stored as a response; the others are revisit
    records that refer to it. Rows that repeat this page_id are responses too.
    A null html is an empty payload. A null page_id counts as larger than any
    other, and a record without a URL has no target. ``captured`` dates the
    records, now by default. Other columns are not read.
    """
    date = (captured or datetime.now(timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ")
    own = pages.select(F.coalesce(F.col("page_id").cast("long"), F.lit(NO_ID)).alias("page_id"), F.col("url").cast("string").alias("url"),
                       F.coalesce(F.col("html").cast("string"), F.lit("")).cast("binary").alias("payload"))
    rows = own.withColumn("digest", F.sha2("payload", 256)).join(_revisits(own, least_bytes), ["page_id", "digest"], "left")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, folder = fs.FileSystem.from_uri(path)
        store.create_dir(folder, recursive=True)
        out, name, at = None, "", 0
        try:
            for batch in batches:
                found = []
                for k in range(batch.num_rows):
                    row = batch.slice(k, 1).to_pylist()[0]
                    if out is None or at >= ARCHIVE_BYTES:
                        if out:
                            out.close()
                        name, at = f"pages-{uuid.uuid4().hex}.warc.gz", 0
                        out = store.open_output_stream(f"{folder}/{name}", compression=None)
                        at += out.write(_member({"WARC-Type": "warcinfo", "WARC-Record-ID": f"<urn:uuid:{uuid.uuid4()}>", "WARC-Date": date,
                                                 "Content-Type": "application/warc-fields"}, b"format: WARC File Format 1.1\r\n"))
                    length = out.write(_page_record(row, date))
                    found.append((url_key(row["url"]), name, at, length))
                    at += length
                yield pa.record_batch([pa.array(c) for c in zip(*found)], ["url_key", "file", "offset", "length"])
        finally:
            if out:
                out.close()

    return written(rows.mapInArrow(write, CAPTURE), "captures")


def write_index(captures: DataFrame, path: str) -> DataFrame:
    """Write the capture index; returns the list of its files with their key ranges and the places of their directories."""
    n_files = min(INDEX_FILES, math.ceil(captures.count() / FILE_CAPTURES)) or 1

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lines = (line for b in batches for line in zip(*(c.to_pylist() for c in b.columns)))
        head = next(lines, None)
        if head is None:
            return
        store, folder = fs.FileSystem.from_uri(path)
        store.create_dir(folder, recursive=True)
        name, directory, at = f"index-{uuid.uuid4().hex}", [], 0
        with store.open_output_stream(f"{folder}/{name}", compression=None) as out:
            while head:
                block = [head, *(x for _, x in zip(range(BLOCK_CAPTURES - 1), lines))]
                length = out.write(zlib.compress("\n".join("\t".join(map(str, x)) for x in block).encode()))
                directory.append((block[0][0], block[-1][0], at, length))
                at, head = at + length, next(lines, None)
            size = out.write(zlib.compress("\n".join("\t".join(map(str, x)) for x in directory).encode()))
        yield pa.record_batch([pa.array([x]) for x in (name, directory[0][0], directory[-1][1], at, size)],
                              ["name", "first", "last", "directory_at", "directory_size"])

    ordered = captures.repartitionByRange(n_files, "url_key", "file", "offset").sortWithinPartitions("url_key", "file", "offset")
    return written(ordered.mapInArrow(write, "name string, first string, last string, directory_at long, directory_size long"),
                   "capture-index")


def _packed_lines(store: fs.FileSystem, path: str, at: int, length: int) -> list[list[str]]:
    with store.open_input_file(path) as file:
        return [x.split("\t") for x in zlib.decompress(file.read_at(length, at)).decode().split("\n")]


def look_up(index: DataFrame, path: str, urls: DataFrame) -> DataFrame:
    """The places of all captures of the ``urls`` (column ``url``), each once.

    ``index`` is what ``write_index`` returned for ``path``. URLs match by
    their keys (see ``url_key``); a null looks up the captures without a URL.
    """
    files = sorted(map(tuple, index.select("first", "last", "name", "directory_at", "directory_size").collect()))

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch([pa.array([url_key(u) for u in batch["url"].to_pylist()], pa.string())], ["url_key"])

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, folder = fs.FileSystem.from_uri(path)
        firsts, lasts = [f[0] for f in files], [f[1] for f in files]

        @lru_cache(maxsize=4)
        def directory(k: int) -> tuple[list, list, list]:
            lines = _packed_lines(store, f"{folder}/{files[k][2]}", *files[k][3:])
            return [x[0] for x in lines], [x[1] for x in lines], [(int(x[2]), int(x[3])) for x in lines]

        for batch in batches:
            found = []
            for key in batch["url_key"].to_pylist():
                for k in range(bisect_left(lasts, key), bisect_right(firsts, key)):
                    first, last, places = directory(k)
                    found += [(files[k][2], *places[b], key) for b in range(bisect_left(last, key), bisect_right(first, key))]
            if found:
                yield pa.record_batch([pa.array(c) for c in zip(*found)], ["name", "at", "size", "url_key"])

    def captures(group: pa.Table) -> pa.Table:
        store, folder = fs.FileSystem.from_uri(path)
        lines = _packed_lines(store, f"{folder}/{group['name'][0]}", group["at"][0].as_py(), group["size"][0].as_py())
        order, found = [x[0] for x in lines], []
        for key in group["url_key"].to_pylist():
            found += lines[bisect_left(order, key):bisect_right(order, key)]
        key, file, offset, length = zip(*found) if found else [()] * 4
        return pa.table({"url_key": pa.array(key, pa.string()), "file": pa.array(file, pa.string()),
                         "offset": pa.array(map(int, offset), pa.int64()), "length": pa.array(map(int, length), pa.int64())})

    # Sorted keys let a task go through few directories, one after another.
    wanted = urls.select(F.col("url").cast("string").alias("url")).mapInArrow(keys, "url_key string").distinct().sort("url_key")
    return (wanted.mapInArrow(blocks, "name string, at long, size long, url_key string")
            .groupBy("name", "at", "size").applyInArrow(captures, CAPTURE))


def read_records(captures: DataFrame, path: str, payloads: bool = True) -> DataFrame:
    """The records at these places: page_id, record_type, refers_to, url, payload_digest, payload_bytes and payload.

    Neighbouring records are read in one range. ``payload`` is null for
    revisits and without ``payloads``; digest and size are those of the full
    payload in any case. A response that doesn't match its digest is an error.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, folder = fs.FileSystem.from_uri(path)
        for batch in batches:
            rows = list(zip(*(batch[c].to_pylist() for c in ("file", "offset", "length"))))
            while rows:
                name, start, length = rows[0]
                end, n = start + length, 1
                while n < len(rows) and rows[n][0] == name and 0 <= rows[n][1] - end <= GAP and end - start < STRETCH // 16:
                    end, n = rows[n][1] + rows[n][2], n + 1
                with store.open_input_file(f"{folder}/{name}") as file:
                    data = file.read_at(end - start, start)
                found = [_parse(data[at - start:at - start + size], payloads) for _, at, size in rows[:n]]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*found), types)], names)
                rows = rows[n:]

    names = [field.split()[0] for field in RECORD.split(", ")]
    types = [pa.int64(), pa.string(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.binary()]
    near = captures.select("file", "offset", "length", F.floor(F.col("offset") / STRETCH).alias("stretch"))
    # A fixed number of tasks: the rows are small, but each stands for a record to read.
    tasks = int(captures.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return near.repartition(tasks, "file", "stretch").sortWithinPartitions("file", "offset").mapInArrow(read, RECORD)
