import gzip
import hashlib
from urllib.parse import urlparse

import pytest

from crashflow.llm import archives
from crashflow.session import run_folder

PAGES = ([(k, f"http://site{k % 7}.example.com/page/{k}", f"<p>page {k} " + "text " * 40) for k in range(60)]
         + [(100 + k, f"https://copy.example.org/{k}", "<p>the same page " + "again " * 30) for k in range(25)]
         + [(200, "http://a.example.com/x?q=1#top", "short"), (201, "http://a.example.com/x?q=1", "short"), (202, None, None),
            (203, None, ""), (204, "http://ünï.example.com/a b\n", "größe 漢字 " * 20), (205, "not a url", "x" * 3_000_000),
            (None, "http://copy.example.org/none", "<p>the same page " + "again " * 30), (7, "http://site0.example.com/page/7", "y" * 99)])


def table(spark, rows):
    return spark.createDataFrame([(*r, 1, "x") for r in rows], "page_id long, url string, html string, length int, file string").repartition(4)


def stored(spark, rows):
    path = run_folder(spark, "archives")
    captures = archives.write_archives(table(spark, rows), path)
    return path, captures, archives.write_index(captures, path)


@pytest.fixture(scope="module")
def kept(spark):
    old, archives.BLOCK_CAPTURES, archives.ARCHIVE_BYTES = (archives.BLOCK_CAPTURES, archives.ARCHIVE_BYTES), 5, 2000
    yield stored(spark, PAGES)
    archives.BLOCK_CAPTURES, archives.ARCHIVE_BYTES = old


def expected(rows):
    first = {}
    for page, _, html in rows:
        if page is not None:
            first[html or ""] = min(page, first.get(html or "", page))
    out = []
    for page, _, html in rows:
        data = (html or "").encode()
        again = len(data) >= 100 and first[html] != page
        out.append((page, "revisit" if again else "response", first[html] if again else None, hashlib.sha256(data).hexdigest(), len(data),
                    None if again else data))
    return sorted(out, key=str)


def test_every_page_is_found_and_read_back(spark, kept):
    path, _, index = kept
    found = archives.read_records(archives.look_up(index, path, table(spark, PAGES).select("url")), path)
    columns = ["page_id", "record_type", "refers_to", "payload_digest", "payload_bytes", "payload"]
    assert sorted(((*r[:5], r[5] and bytes(r[5]) if r[5] is not None else None) for r in found.select(columns).collect()), key=str) == expected(PAGES)


def test_some_urls_find_only_their_captures(spark, kept):
    path, _, index = kept
    wanted = spark.createDataFrame([("https://SITE3.example.com/page/3",), ("http://a.example.com/x?q=1",), ("http://a.example.com/",), (None,)],
                                   "url string")
    found = archives.read_records(archives.look_up(index, path, wanted), path, payloads=False)
    assert sorted((r["page_id"], r["payload"]) for r in found.collect()) == [(3, None), (200, None), (201, None), (202, None), (203, None)]


def test_archives_are_plain_gzip_files_of_warc_records(kept):
    path, captures, _ = kept
    files = {r["file"] for r in captures.collect()}
    assert len(files) > 4
    records = 0
    for name in files:
        with gzip.open(f"{urlparse(path).path}/{name}") as file:
            data = file.read()
        while data:
            head, _, rest = data.partition(b"\r\n\r\n")
            assert head.startswith(b"WARC/1.1\r\n")
            size = int(head.rsplit(b"Content-Length: ", 1)[1])
            assert rest[size:size + 4] == b"\r\n\r\n"
            data, records = rest[size + 4:], records + (b"WARC-Type: warcinfo" not in head)
    assert records == len(PAGES)


def test_empty_table(spark):
    path, captures, index = stored(spark, [])
    assert captures.count() == 0 and archives.look_up(index, path, table(spark, PAGES).select("url")).count() == 0


def test_url_keys():
    assert archives.url_key("HTTP://user@WWW.Example.com:80/A?b=1#c") == "com,example,www)/A?b=1"
    assert archives.url_key("https://example.com:8443") == "com,example:8443)/"
    assert archives.url_key("https://example.com?q=a/b") == "com,example)/?q=a/b"
    assert archives.url_key(None) == ""
