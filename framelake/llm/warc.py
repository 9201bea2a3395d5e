"""Web archives: WARC records, each in a Zstandard frame of its own, with a shared dictionary.

An archive begins with a skippable frame that holds the dictionary.  Every record after it
is one frame, so a reader can find and decode any record without the others.  Records say
how long they are and what their payload's digest is, and the reader checks both.

Spark's text writer puts the frames into files: its line separator is an empty skippable
frame, which readers pass over.  So archives are committed like any other output
and can lie in any store.
"""

from __future__ import annotations

import base64
import datetime as dt
import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from framelake.llm.store import save
from framelake.sources.tables import read_table
from framelake.sources.workspace import new_run_dir

#: First bytes of a frame, of a skippable frame (its lowest four bits are free), and of the one with the dictionary.
FRAME, SKIPPABLE, DICTIONARY = 0xFD2FB528, 0x184D2A50, 0x184D2A5D
#: A skippable frame of no bytes, as text.
SEPARATOR = "P*M\x18\0\0\0\0"
#: The dictionary is made from the first ``SAMPLE_BYTES`` of about ``SAMPLES`` pages; any page can be written with it.
DICTIONARY_BYTES, SAMPLES, SAMPLE_BYTES = 64 << 10, 1000, 16 << 10
#: Payloads that the reader passes on at once.
PASSED_BYTES = 8 << 20

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_NEEDED = ("warc-type", "warc-record-id", "warc-date", "content-length")
_VERSION = re.compile(rb"WARC/1\.[01]")


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def page_record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """The WARC record of a page: a response, or a revisit of the page ``refers_to`` without the payload."""
    own = f"<urn:page:{page_id}>"
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": own,
        # A header line can't hold blanks or control characters of an address.
        "WARC-Target-URI": re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url or own[1:-1]),
        "WARC-Date": date,
        "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}",
    }
    if refers_to is not None:
        fields |= {"WARC-Refers-To": f"<urn:page:{refers_to}>", "WARC-Profile": REVISIT_PROFILE}
    fields |= {"Content-Type": "application/http;msgtype=response", "Content-Length": str(len(block))}
    head = "".join(f"{k}: {v}\r\n" for k, v in fields.items())
    return b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n"


def page_dictionary(pages: DataFrame) -> bytes:
    """A compression dictionary for ``pages`` (page_id, html); empty if there is too little to learn from."""
    pages = pages.withColumn("chance", F.xxhash64("page_id"))
    # Hashes alone are ordered, so that no task sends html of pages that aren't chosen.
    last = pages.select("chance").orderBy("chance").limit(SAMPLES).agg(F.max("chance")).first()[0]
    chosen = pages.where((F.col("html") != "") & (F.col("chance") <= F.lit(last)))
    rows = chosen.select(F.encode(F.left("html", F.lit(SAMPLE_BYTES)), "UTF-8").alias("html")).limit(SAMPLES).collect()
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, [page_record(0, None, bytes(r["html"]), None, "") for r in rows]).as_bytes()
    except zstandard.ZstdError:
        return b""


def write_archives(pages: DataFrame, folder: str) -> None:
    """All ``pages`` (page_id, url, html) as WARC archives in the new ``folder``, one per partition.

    Of pages with equal html, that with the largest page_id is written as a response, and the others as
    revisits of it.  Null html counts as empty.  A row that comes twice is written twice.  Other columns
    are not written.
    """
    pages = pages.select(F.col("page_id").cast("bigint"), F.col("url").cast("string"), F.coalesce("html", F.lit("")).alias("html"))
    pages = pages.withColumn("digest", F.unhex(F.sha1(F.encode("html", "UTF-8"))))
    shared = save(pages.groupBy("digest").agg(F.max("page_id").alias("kept"), F.count(F.lit(1)).alias("n")).where("n > 1").select("digest", "kept"), "shared-payloads")
    refers_to = F.when(~F.col("kept").eqNullSafe(F.col("page_id")), F.col("kept")).alias("refers_to")
    dictionary = page_dictionary(pages)
    date = dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = zstandard.ZstdCompressor(level=3, write_checksum=True, dict_data=zstandard.ZstdCompressionDict(dictionary) if dictionary else None)
        frames = [DICTIONARY.to_bytes(4, "little") + len(dictionary).to_bytes(4, "little") + dictionary] if dictionary else []
        for batch in batches:
            for page_id, url, html, kept in zip(*(batch[c] for c in ("page_id", "url", "html", "refers_to"))):
                frames.append(own.compress(page_record(page_id.as_py(), url.as_py(), html.as_py().encode(), kept.as_py(), date)))
            yield pa.record_batch([pa.array(frames, pa.binary())], ["frame"])
            frames = []

    records = pages.join(shared, "digest", "left").select("page_id", "url", "html", refers_to).mapInArrow(write, "frame binary")
    records.select(F.col("frame").cast("string")).write.option("lineSep", SEPARATOR).option("maxRecordsPerFile", 0).text(folder)


def frames(archive: memoryview) -> Iterator[tuple[int, int, int]]:
    """(first bytes, start, end) of each frame; the first bytes are 0 for a stretch that is no whole frame."""
    at = 0
    while at < len(archive):
        kind, end = int.from_bytes(archive[at : at + 4], "little"), at
        if kind & ~0xF == SKIPPABLE:
            end = at + 8 + int.from_bytes(archive[at + 4 : at + 8], "little")
        elif kind == FRAME:
            try:
                end = at + zstandard.frame_header_size(archive[at : at + 18])
                last = False
                while not last and end + 3 <= len(archive):
                    block = int.from_bytes(archive[end : end + 3], "little")
                    last = bool(block & 1)
                    end += 3 + (1 if block >> 1 & 3 == 1 else block >> 3)  # a block of one repeated byte holds only that
                end = end + 4 * zstandard.get_frame_parameters(archive[at : at + 18]).has_checksum if last else len(archive) + 1
            except zstandard.ZstdError:
                end = at
        if at < end <= len(archive):
            yield kind, at, end
        else:  # go on at the next frame, if there is one
            found = bytes(archive[at + 1 :]).find(FRAME.to_bytes(4, "little"))
            end = len(archive) if found < 0 else at + 1 + found
            yield 0, at, end
        at = end


def _fields(lines: list[bytes]) -> dict[str, str]:
    return {k.strip().lower(): v.strip() for k, _, v in (x.decode("utf-8", "replace").partition(":") for x in lines)}


def read_record(record: bytes) -> dict:
    """Fields, payload and ``error`` of one WARC record.

    error is ``bad_header`` (no WARC version, or a needed field is missing), ``bad_length`` (the record or its
    payload isn't as long as it says), ``bad_digest`` or null.  Revisits have no payload, only its length and digest.
    """
    head, _, rest = record.partition(b"\r\n\r\n")
    version, *lines = head.split(b"\r\n")
    fields = _fields(lines)
    out = {"record_type": fields.get("warc-type"), "record_id": fields.get("warc-record-id"), "refers_to": fields.get("warc-refers-to"), "target_uri": fields.get("warc-target-uri")}
    if not _VERSION.fullmatch(version) or any(k not in fields for k in _NEEDED) or not fields["content-length"].isdecimal():
        return out | {"error": "bad_header"}
    length = int(fields["content-length"])
    if len(rest) != length + 4 or rest[length:] != b"\r\n\r\n":
        return out | {"error": "bad_length"}
    payload, told = rest[:length], None
    if fields.get("content-type", "").startswith("application/http"):
        head, _, payload = payload.partition(b"\r\n\r\n")
        told = _fields(head.split(b"\r\n")[1:]).get("content-length")
    digest = fields.get("warc-payload-digest", "").removeprefix("sha1:") or None
    if out["record_type"] == "revisit":
        return out | {"payload_bytes": int(told) if told and told.isdecimal() else None, "payload_digest": digest}
    own = payload_digest(payload)
    error = "bad_length" if told and told != str(len(payload)) else "bad_digest" if digest and digest != own else None
    return out | {"payload": payload, "payload_bytes": len(payload), "payload_digest": own, "error": error}


RECORDS = "archive string, place bigint, record_type string, record_id string, refers_to string, target_uri string, payload binary, payload_bytes bigint, payload_digest string, error string"
_TYPES = {"string": pa.string(), "bigint": pa.int64(), "binary": pa.binary()}
_RECORDS = pa.schema([(name, _TYPES[kind]) for name, kind in (x.split() for x in RECORDS.split(", "))])


def read_archive(archive: memoryview) -> Iterator[dict]:
    """The records of an archive with the place of their frames; ``error`` is ``bad_frame`` for what can't be decompressed."""
    decoder = zstandard.ZstdDecompressor()
    for kind, start, end in frames(archive):
        if kind == DICTIONARY and start == 0:
            held = bytes(archive[8:end])
            if held[:4] == FRAME.to_bytes(4, "little"):  # the dictionary may itself be compressed
                held = decoder.decompressobj().decompress(held)
            decoder = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(held))
        elif kind in (0, FRAME):
            try:
                if not kind:
                    raise zstandard.ZstdError("no whole frame")
                yield {"place": start} | read_record(decoder.decompressobj().decompress(archive[start:end]))
            except zstandard.ZstdError:
                yield {"place": start, "error": "bad_frame"}


def read_archives(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """Every record of the archives at ``path``, as :func:`read_record` and :func:`read_archive` give them.

    Without ``payloads`` that column is null, though records are checked all the same.  A task holds one
    archive at a time (WARC recommends at most 1 GB; Spark reads up to 2 GB).
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content in zip(batch["path"], batch["content"]):
                rows, size = [], 0
                for row in read_archive(memoryview(content.as_buffer() or b"")):
                    size += len(row.get("payload") or b"")
                    rows.append(row | {"archive": name.as_py()} | ({} if payloads else {"payload": None}))
                    if size > PASSED_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, _RECORDS)
                        rows, size = [], 0
                if rows:
                    yield pa.RecordBatch.from_pylist(rows, _RECORDS)

    return spark.read.format("binaryFile").load(path).select("path", "content").mapInArrow(read, RECORDS)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archives all pages and tells from the archives what each page's record holds."""
    folder = new_run_dir(spark, "web-archives")
    write_archives(read_table(spark, data_dir, "pages"), folder)
    page = lambda column: F.regexp_extract(column, r"<urn:page:(-?\d+)>", 1).try_cast("bigint")
    return read_archives(spark, folder, payloads=False).select(page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", page("refers_to").alias("refers_to"))
