"""Web archives compressed record by record with a shared dictionary (.warc.zst): writer and reader."""

from __future__ import annotations

import base64
import datetime as dt
import hashlib
import re
import struct
import uuid
from collections.abc import Iterator
from urllib.parse import quote, unquote

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adtrail.llm import files
from adtrail.llm.tables import read_table, written
from adtrail.session import sized_broadcast, work_path

#: Magic number of the skippable frame that holds an archive's dictionary.
DICTIONARY_FRAME = 0x184D2A5D
DICTIONARY_BYTES = 65_536
#: Pages, and bytes of each, that the compression dictionary is trained on.
SAMPLE_PAGES, SAMPLE_BYTES = 1_000, 8_192
CHUNK = 65_536
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_NAME = "urn:page:"
#: The record of a page without an id.
_NAMELESS = "urn:page"
_ZSTANDARD = b"\x28\xb5\x2f\xfd"
_ENDS = b"\r\n\r\n"


def train_dictionary(pages: DataFrame, column: str) -> bytes:
    """A compression dictionary from a bounded sample; empty where there are too few pages to train on."""
    sample = pages.where(F.length(column) > 0).select(F.substring(F.col(column), 1, SAMPLE_BYTES).cast("binary")).limit(SAMPLE_PAGES)
    texts = [bytes(row[0]) for row in sample.collect()]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, texts, k=200, d=8).as_bytes()
    except zstandard.ZstdError:
        return b""


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(page: str | None, url: str | None, payload: bytes, digest: str, refers_to: str | None, date: str) -> bytes:
    """A response, or a revisit of the record ``refers_to``, which keeps the HTTP header but not the payload."""
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d" % len(payload) + _ENDS
    block = http if refers_to is not None else http + payload
    fields = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: <{_NAMELESS if page is None else _NAME + quote(page, safe='')}>",
        f"WARC-Date: {date}",
        f"WARC-Target-URI: {quote(url or 'about:blank', safe=':/?#[]@!$&()*+,;=%~' + chr(39))}",
        f"WARC-Payload-Digest: sha1:{digest}",
        "Content-Type: application/http;msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if refers_to is not None:
        fields += [f"WARC-Profile: {PROFILE}", f"WARC-Refers-To: <{_NAME}{quote(refers_to, safe='')}>"]
    return "\r\n".join(fields).encode() + _ENDS + block + _ENDS


def frames(file: pa.NativeFile) -> Iterator[bytes]:
    """The archive's records, one per frame, decoded with the dictionary of its leading skippable frame."""
    data, dictionary = file.read(8), None
    if len(data) == 8 and struct.unpack("<I", data[:4])[0] == DICTIONARY_FRAME:
        size = struct.unpack("<I", data[4:])[0]
        data = file.read(size)
        if len(data) < size:
            raise ValueError("the archive ends inside its dictionary")
        if data.startswith(_ZSTANDARD):
            data = zstandard.ZstdDecompressor().decompressobj().decompress(data)
        dictionary, data = zstandard.ZstdCompressionDict(data), b""
    reader = zstandard.ZstdDecompressor(dict_data=dictionary)
    frame, parts = reader.decompressobj(), []
    while data := data or file.read(CHUNK):
        parts.append(frame.decompress(data))
        data = b""
        if frame.eof:
            yield b"".join(parts)
            data, frame, parts = frame.unused_data, reader.decompressobj(), []
    # a frame that was started has parts, if only empty ones
    if parts:
        raise ValueError("the archive ends inside a record")


def page_name(urn: str | None) -> str | None:
    """The page that a record id ``<urn:page:...>`` names; other ids are names as they are."""
    name = (urn or f"<{_NAMELESS}>").strip("<>")
    return None if name == _NAMELESS else unquote(name.removeprefix(_NAME)) if name.startswith(_NAME) else name


def parsed(raw: bytes) -> dict:
    """A record's fields after checking its version, lengths, end and, for a response with a digest, that.

    A record of another kind, such as ``warcinfo``, has its whole block as payload and may lack a digest.
    """
    head, _, rest = raw.partition(_ENDS)
    version, *lines = head.decode("utf-8", "replace").split("\r\n")
    fields = {name.strip().lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}
    size = int(fields.get("content-length", -1))
    if version not in ("WARC/1.0", "WARC/1.1") or len(rest) != size + len(_ENDS) or not rest.endswith(_ENDS):
        raise ValueError(f"broken record {fields.get('warc-record-id')}: {version}, {len(rest)} bytes for {size}")
    kind, payload, length = fields.get("warc-type"), rest[:size], None
    if fields.get("content-type", "").replace(" ", "").startswith("application/http"):
        http, _, payload = payload.partition(_ENDS)
        found = re.search(rb"(?i)\r\ncontent-length: *(\d+)", http)
        length = int(found[1]) if found else None
    digest = fields.get("warc-payload-digest", "").removeprefix("sha1:") or None
    if kind != "revisit":
        known = digest and len(digest) == 32 and ":" not in digest
        if length not in (None, len(payload)) or known and payload_digest(payload) != digest.upper():
            raise ValueError(f"the payload of {fields.get('warc-record-id')} doesn't match its length or digest")
        length = len(payload)
    return {
        "page": page_name(fields.get("warc-record-id")),
        "record_type": kind,
        "payload_bytes": length,
        "payload_digest": digest,
        "refers_to": page_name(fields.get("warc-refers-to")),
        "payload": None if kind == "revisit" else payload,
    }


def write_archives(pages: DataFrame, folder: str, id_column: str = "page_id", url_column: str = "url", html_column: str = "html", min_revisit_bytes: int = 0) -> DataFrame:
    """Write one record per page, one archive per task, and return the archives (``archive, records, bytes``).

    Of pages with equal payloads of at least ``min_revisit_bytes``, the one with the smallest id is a response and the
    others revisit it; rows that share that id are all responses. A null page is an empty payload, a null url
    ``about:blank``. Only archives of successful tasks are listed.
    """
    html = F.coalesce(F.col(html_column), F.lit(""))
    rows = pages.select(F.col(id_column).alias("id"), F.col(url_column).cast("string").alias("url"), html.alias("html"))
    dictionary = train_dictionary(rows, "html")
    rows = rows.withColumn("sha", F.unhex(F.sha1("html")))
    same = rows.where(F.octet_length("html") >= min_revisit_bytes).groupBy("sha").agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("n"))
    same = written(same.where("n > 1").select("sha", "first"), "repeated-payloads")
    records = rows.join(sized_broadcast(same), "sha", "left").select(
        F.col("id").cast("string").alias("page"),
        "url",
        F.col("html").cast("binary").alias("payload"),
        "sha",
        F.when(~F.col("id").eqNullSafe(F.col("first")), F.col("first").cast("string")).alias("refers_to"),
    )
    date = dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, count = f"{uuid.uuid4().hex}.warc.zst", 0
        shared = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
        compress = zstandard.ZstdCompressor(level=3, dict_data=shared).compress
        with files.create(f"{folder}/{name}") as file:
            if dictionary:
                file.write(struct.pack("<II", DICTIONARY_FRAME, len(dictionary)) + dictionary)
            for batch in batches:
                for page, url, payload, sha, refers_to in zip(*batch.columns, strict=True):
                    digest = base64.b32encode(sha.as_py()).decode()
                    file.write(compress(record(page.as_py(), url.as_py(), payload.as_py(), digest, refers_to.as_py(), date)))
                    count += 1
            size = file.tell()
        yield pa.RecordBatch.from_pylist([{"archive": name, "records": count, "bytes": size}])

    return written(records.mapInArrow(write, "archive string, records long, bytes long"), "archives")


def read_archives(archives: DataFrame, folder: str) -> DataFrame:
    """Every record of the named archives, checked: ``page, record_type, payload_bytes, payload_digest, refers_to, payload``.

    ``payload_bytes`` and ``payload_digest`` are those of the full payload for revisits too, whose ``payload`` is null.
    A record with a wrong header, length or digest fails the job, and so does an archive that is cut off or, where
    ``archives`` has the column ``records``, holds another number of them.
    """
    kinds = [("page", pa.string()), ("record_type", pa.string()), ("payload_bytes", pa.int64())]
    schema = pa.schema([*kinds, ("payload_digest", pa.string()), ("refers_to", pa.string()), ("payload", pa.binary())])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, records in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                rows, size, count = [], 0, 0
                with files.open_stream(f"{folder}/{name}") as file:
                    for raw in frames(file):
                        rows.append(parsed(raw))
                        size += len(raw)
                        count += 1
                        if size > 8_000_000:
                            yield pa.RecordBatch.from_pylist(rows, schema)
                            rows, size = [], 0
                if records is not None and count != records:
                    raise ValueError(f"{name} has {count} records, not {records}")
                yield pa.RecordBatch.from_pylist(rows, schema)

    records = F.col("records") if "records" in archives.columns else F.lit(None)
    columns = "page string, record_type string, payload_bytes long, payload_digest string, refers_to string, payload binary"
    return archives.select("archive", records.cast("long").alias("records")).repartition(max(1, archives.count())).mapInArrow(read, columns)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every page of ``folder`` as its record reads after a round trip through compressed archives."""
    target, pages = work_path(spark, "archives"), read_table(spark, folder, "pages")
    kind = pages.schema["page_id"].dataType
    found = read_archives(write_archives(pages, target), target)
    return found.select(
        F.col("page").cast(kind).alias("page_id"), "payload_bytes", "payload_digest", "record_type", F.col("refers_to").cast(kind).alias("refers_to")
    )
