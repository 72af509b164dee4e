"""Web pages as WARC archives compressed with Zstandard: writing them and reading them back.

An archive starts with a skippable frame that holds the compression dictionary. Each record
follows as one frame of its own, so records can be read one by one. The reader takes the
dictionary from the archive, decodes frame after frame in bounded memory, and checks each
record's headers, lengths and digest. What fails a check comes back as a row with its error.

Pages with equal payloads are stored once: the others become revisit records that refer to it.
"""

from __future__ import annotations

import base64
import hashlib
import re
import struct
import uuid
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.session import new_work_dir
from larder.sources.raw import read_input

DICTIONARY_MAGIC = 0x184D2A5D
ZSTD_MAGIC = b"\x28\xb5\x2f\xfd"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
CHUNK = 1 << 20

RECORDS = ("archive string, record_id string, record_type string, refers_to string, target_uri string, "
           "payload_bytes bigint, payload_digest string, payload binary, error string")


def _open(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system and path of a URI; Spark's own form ``file:/x`` is accepted too."""
    return fs.FileSystem.from_uri(re.sub(r"^file:/+", "/", uri))


def train_dictionary(pages: DataFrame, samples: int = 400, sample_chars: int = 16_384,
                     size: int = 65_536) -> bytes:
    """A compression dictionary from the first ``sample_chars`` characters of ``samples`` pages
    chosen by hash. Empty if there is too little to learn from."""
    # Every task sends its own first rows to the driver. Only the lowest hashes can be chosen, so a
    # bound that about four times the sample stays below keeps their number from growing.
    highest = min(2**63 - 1, 2**64 * 4 * samples // max(1, pages.count()) - 2**63)
    order = F.xxhash64("page_id")
    rows = (pages.where(order <= highest).select("page_id", F.substring("html", 1, sample_chars).alias("html"))
            .where(F.length("html") > 0).orderBy(order, "page_id").limit(samples).collect())
    try:
        return zstandard.train_dictionary(size, [r["html"].encode() for r in rows]).as_bytes()
    except zstandard.ZstdError:
        return b""


def _line(value: str | None) -> str:
    return re.sub(r"\s", lambda m: f"%{ord(m[0]):02X}", value or "about:blank")


def record(page_id: int, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One WARC record: a response, or a revisit of page ``refers_to`` without the payload."""
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    more = ""
    if refers_to is None:
        block += payload
    else:
        more = f"WARC-Profile: {REVISIT_PROFILE}\r\nWARC-Refers-To: <urn:page:{refers_to}>\r\n"
    head = (f"WARC/1.1\r\nWARC-Type: {'response' if refers_to is None else 'revisit'}\r\n"
            f"WARC-Record-ID: <urn:page:{page_id}>\r\nWARC-Date: {date}\r\nWARC-Target-URI: {_line(url)}\r\n"
            f"WARC-Payload-Digest: sha1:{digest}\r\n{more}Content-Type: application/http;msgtype=response\r\n"
            f"Content-Length: {len(block)}\r\n\r\n")
    return head.encode() + block + b"\r\n\r\n"


def write_archives(pages: DataFrame, folder: str, dictionary: bytes = b"", min_bytes: int = 0,
                   archive_bytes: int = 256 << 20, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write ``pages`` (``page_id, url, html``) below ``folder``; returns ``archive, records``.

    Of pages with equal payloads of ``min_bytes`` or more, that with the largest ``page_id``
    is stored and the others refer to it. NULL html is an empty payload. A task starts a new
    archive after ``archive_bytes`` of compressed data. Archives of failed task attempts may
    stay in the folder; the returned table, written before it is returned, does not name them.
    """
    spark = pages.sparkSession
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    content = pages.select("page_id", "url", payload.alias("payload")).withColumn("digest", F.sha1("payload"))
    stored = (content.where(F.octet_length("payload") >= min_bytes).groupBy("digest")
              .agg(F.max("page_id").alias("stored")))
    linked = content.join(stored, "digest", "left").select(
        "page_id", "url", "payload", F.when(F.col("stored") != F.col("page_id"), F.col("stored")).alias("refers_to"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
        packer = zstandard.ZstdCompressor(level=3, dict_data=known, write_content_size=True)
        out, path, count, made = None, "", 0, []
        for batch in batches:
            for row in batch.to_pylist():
                if out is None:
                    path, count = f"{folder}/{uuid.uuid4().hex}.warc.zst", 0
                    system, inner = _open(path)
                    system.create_dir(inner.rpartition("/")[0], recursive=True)
                    out = system.open_output_stream(inner)
                    if dictionary:
                        out.write(struct.pack("<II", DICTIONARY_MAGIC, len(dictionary)) + dictionary)
                out.write(packer.compress(record(row["page_id"], row["url"], row["payload"], row["refers_to"], date)))
                count += 1
                if out.tell() >= archive_bytes:
                    out.close()
                    made.append((path, count))
                    out = None
        if out is not None:
            out.close()
            made.append((path, count))
        yield pa.RecordBatch.from_arrays([pa.array([m[0] for m in made], pa.string()),
                                          pa.array([m[1] for m in made], pa.int64())], ["archive", "records"])

    listing = new_work_dir(spark, "archives")
    linked.mapInArrow(write, "archive string, records bigint").write.parquet(listing)
    return spark.read.parquet(listing)


def frames(source) -> Iterator[bytes]:
    """The decoded frames of an open archive, one at a time."""
    head = source.read(8)
    known, data = None, head
    if len(head) == 8 and struct.unpack("<II", head)[0] == DICTIONARY_MAGIC:
        raw = source.read(struct.unpack("<II", head)[1])
        if raw[:4] == ZSTD_MAGIC:  # the dictionary may be compressed itself
            raw = zstandard.ZstdDecompressor().decompressobj().decompress(raw)
        known, data = zstandard.ZstdCompressionDict(raw), b""
    unpacker = zstandard.ZstdDecompressor(dict_data=known) if known else zstandard.ZstdDecompressor()
    while data or (data := source.read(CHUNK)):
        frame, parts = unpacker.decompressobj(), []
        while not frame.eof:
            data = data or source.read(CHUNK)
            if not data:
                raise ValueError("archive ends inside a frame")
            parts.append(frame.decompress(data))
            data = b""
        data = frame.unused_data
        if content := b"".join(parts):
            yield content


def _headers(block: bytes) -> tuple[str, dict[str, str]]:
    first, *lines = block.decode("utf-8", "replace").split("\r\n")
    pairs = (line.partition(":") for line in lines)
    return first, {k.strip().lower(): v.strip() for k, _, v in pairs}


def parse(content: bytes) -> dict:
    """The fields of one record; raises ``ValueError`` if a header, a length or the digest is wrong."""
    head, gap, rest = content.partition(b"\r\n\r\n")
    version, headers = _headers(head)
    if not gap or not version.startswith("WARC/1."):
        raise ValueError("no WARC header")
    missing = {"warc-type", "warc-record-id", "warc-date", "content-length"} - headers.keys()
    if missing:
        raise ValueError(f"missing {', '.join(sorted(missing))}")
    if not headers["content-length"].isdigit() or int(headers["content-length"]) != len(rest) - 4 \
            or rest[-4:] != b"\r\n\r\n":
        raise ValueError("record length differs from its header")
    http, gap, payload = rest[:-4].partition(b"\r\n\r\n")
    kind, length = headers["warc-type"], _headers(http)[1].get("content-length", "")
    digest = headers.get("warc-payload-digest", "").removeprefix("sha1:")
    if kind == "response":
        if length != str(len(payload)):
            raise ValueError("payload length differs from its header")
        if digest != base64.b32encode(hashlib.sha1(payload).digest()).decode():
            raise ValueError("payload differs from its digest")
    elif kind == "revisit" and not (length.isdigit() and digest and "warc-refers-to" in headers):
        raise ValueError("incomplete revisit")
    return {"record_id": headers["warc-record-id"].strip("<>"), "record_type": kind,
            "refers_to": headers.get("warc-refers-to", "").strip("<>") or None,
            "target_uri": headers.get("warc-target-uri"), "payload_digest": digest or None,
            "payload_bytes": int(length) if length.isdigit() else len(payload), "payload": payload}


def read_archives(archives: DataFrame, with_payload: bool = True) -> DataFrame:
    """One row per record of the archives named in column ``archive``; see ``RECORDS``.

    ``payload_bytes`` and ``payload_digest`` of a revisit are those of the payload it refers
    to, and its ``payload`` is empty. A damaged record, or the damaged rest of an archive, is
    a row with ``error`` set. One archive is read by one task, record by record.
    """
    schema = pa.schema([(name, {"bigint": pa.int64(), "binary": pa.binary()}.get(kind, pa.string()))
                        for name, kind in (c.split() for c in RECORDS.split(", "))])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in (p for batch in batches for p in batch.column(0).to_pylist()):
            system, inner = _open(path)
            rows, held = [], 0
            with system.open_input_stream(inner) as source:
                contents = frames(source)
                while True:
                    try:
                        content = next(contents)
                    except StopIteration:
                        break
                    except (ValueError, zstandard.ZstdError) as e:
                        rows.append({"archive": path, "error": str(e)})
                        break
                    try:
                        row = parse(content) | {"archive": path}
                    except ValueError as e:
                        row = {"error": str(e), "archive": path}
                    if not with_payload:
                        row["payload"] = None
                    rows.append(row)
                    held += len(row.get("payload") or b"") + 200
                    if held > 8 * CHUNK:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, held = [], 0
            yield pa.RecordBatch.from_pylist(rows, schema)

    return (archives.select("archive").repartition(archives.sparkSession.sparkContext.defaultParallelism, "archive")
            .mapInArrow(read, RECORDS))


def archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages and return the archives' index, one row per page, as read back from the
    written archives. Fails if any record does not read back."""
    pages = read_input(spark, data_dir, "pages")
    archives = write_archives(pages, new_work_dir(spark, "warc"), train_dictionary(pages))
    page = lambda column: F.regexp_extract(column, r"^urn:page:(-?\d+)$", 1).cast("bigint")
    return read_archives(archives, with_payload=False).select(
        F.when(F.col("error").isNull(), page("record_id")).otherwise(F.raise_error(F.col("error"))).alias("page_id"),
        "payload_bytes", "payload_digest", "record_type",
        F.when(F.col("refers_to").isNotNull(), page("refers_to")).alias("refers_to"))
