"""Web archives: exact round trips, and what the reader says about damaged ones.  Pages and damage are made up for the tests."""

import base64
import hashlib

import pytest
import zstandard

from framelake.llm import warc

PAGES = [
    (1, "http://a.example/x y\r\nWARC-Type: trick", "<p>same</p>", "x"),
    (2, None, "<p>same</p>", "x"),
    (3, "http://b.example/", "", "x"),
    (4, "http://c.example/", None, "x"),
    (5, "http://d.example/", "é\r\n\r\nWARC/1.1\r\n" * 20_000, "x"),
    (6, "http://e.example/", "P*M\x18\0\0\0\0", "x"),
    (7, "http://f.example/", "twice", "x"),
    (7, "http://f.example/", "twice", "x"),
]
SCHEMA = "page_id bigint, url string, html string, payload string"


def sha1(html):
    return base64.b32encode(hashlib.sha1((html or "").encode()).digest()).decode()


@pytest.mark.parametrize("more", [0, 300])  # a dictionary needs some hundred pages
def test_archives_read_back_as_written(spark, scratch, more):
    pages = PAGES + [(100 + i, f"http://g.example/{i}", f"<html><body><h1>Page {i}</h1>{i * i}</body></html>" * 9, "x") for i in range(more)]
    warc.write_archives(spark.createDataFrame(pages, SCHEMA).repartition(3), f"{scratch}/out")
    got = warc.read_archives(spark, f"{scratch}/out").collect()
    assert not [r for r in got if r["error"]]
    winner = {html or "": page_id for page_id, _, html, _ in sorted(pages)}
    expected = []
    for page_id, _, html, _ in pages:
        kept = winner[html or ""]
        first = kept == page_id
        expected.append((f"<urn:page:{page_id}>", len((html or "").encode()), sha1(html), "response" if first else "revisit", None if first else f"<urn:page:{kept}>", (html or "").encode() if first else None))
    assert sorted(map(repr, expected)) == sorted(repr((r["record_id"], r["payload_bytes"], r["payload_digest"], r["record_type"], r["refers_to"], r["payload"] if r["payload"] is None else bytes(r["payload"]))) for r in got)
    assert [r["target_uri"] for r in got if r["record_id"] == "<urn:page:1>"] == ["http://a.example/x%20y%0D%0AWARC-Type:%20trick"]


def test_no_pages(spark, scratch):
    warc.write_archives(spark.createDataFrame([], SCHEMA), f"{scratch}/out")
    assert warc.read_archives(spark, f"{scratch}/out").count() == 0


def record(payload=b"text", **changes):
    return warc.page_record(1, "http://a.example/", payload, None, "2026-01-01T00:00:00Z")


def read(archive):
    return [(r["place"], r["error"]) for r in warc.read_archive(memoryview(archive))]


def test_faults_are_named():
    good = record()
    frame = zstandard.ZstdCompressor(write_checksum=True).compress
    assert warc.read_record(good)["error"] is None
    assert warc.read_record(good.replace(b"WARC/1.1", b"WARC/9"))["error"] == "bad_header"
    assert warc.read_record(good.replace(b"WARC-Date", b"Date"))["error"] == "bad_header"
    assert warc.read_record(good[:-1])["error"] == "bad_length"
    assert warc.read_record(good.replace(b"text\r\n", b"next\r\n"))["error"] == "bad_digest"
    assert warc.read_record(b"")["error"] == "bad_header"
    whole = frame(good)
    broken = bytearray(whole)
    broken[-1] ^= 1  # the frame's checksum
    archive = whole + bytes(broken) + b"junk" + whole + whole[:-9]
    n = len(whole)
    assert read(archive) == [(0, None), (n, "bad_frame"), (2 * n, "bad_frame"), (2 * n + 4, None), (3 * n + 4, "bad_frame")]
    assert read(b"") == []


def test_compressed_dictionary_and_unsized_frames():
    known = zstandard.ZstdCompressionDict(record(b"<html><body>"), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    held = zstandard.ZstdCompressor().compress(known.as_bytes())
    writer = zstandard.ZstdCompressor(dict_data=known, write_content_size=False)
    archive = warc.DICTIONARY.to_bytes(4, "little") + len(held).to_bytes(4, "little") + held + writer.compress(record(b"<html><body>1")) + writer.compress(record(b"0" * 3_000_000))
    assert [r["payload_bytes"] for r in warc.read_archive(memoryview(archive)) if not r["error"]] == [13, 3_000_000]
