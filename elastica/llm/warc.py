"""WARC archives: one gzip member per record, written and read by Spark tasks.

Writing: every task streams its rows to an archive of its own and reports the
finished file. A repeated or speculative attempt writes another file, and only
files reported by successful tasks are ever read, so a lost executor leaves no
half archive in the result.

Reading: every archive is read sequentially in small chunks. The gzip members
are decompressed incrementally, each record is framed by its Content-Length,
and block and payload digests are verified. Memory is bounded by one record.

Paths may be local, ``file://`` or any store that ``pyarrow.fs`` opens.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from elastica.llm.common import read_corpus, written
from elastica.session import work_path

#: Bytes read from an archive at a time.
CHUNK = 1 << 18

MANIFEST = "path string, records long"
RECORD = (
    "record_id string, record_type string, target_uri string, refers_to string, "
    "payload_bytes long, payload_digest string, payload binary"
)


class DamagedArchive(ValueError):
    """An archive whose framing or digests do not hold."""


def sha1_base32(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def _header_value(value: str | None) -> str:
    """Header fields are single lines; line breaks inside a value become spaces."""
    return " ".join((value or "").splitlines())


def render_record(record_id: str, uri: str | None, payload: bytes, refers_to: str | None) -> bytes:
    """One record. A revisit keeps the HTTP header, with the full length, but no payload."""
    digest = sha1_base32(payload)
    http = f"HTTP/1.1 200 OK\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    lines = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: <urn:record:{record_id}>",
        "WARC-Date: 1970-01-01T00:00:00Z",
        f"WARC-Target-URI: {_header_value(uri)}",
        f"WARC-Payload-Digest: sha1:{digest}",
        f"WARC-Block-Digest: sha1:{sha1_base32(block)}",
        "Content-Type: application/http;msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if refers_to is not None:
        lines += [
            "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
            f"WARC-Refers-To: <urn:record:{refers_to}>",
        ]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def gzip_member(data: bytes, level: int) -> bytes:
    packer = zlib.compressobj(level, zlib.DEFLATED, 31)
    return packer.compress(data) + packer.flush()


def members(stream) -> Iterator[bytes]:
    """The decompressed gzip members of a file, one by one."""
    pending = b""
    while True:
        pending = pending or stream.read(CHUNK)
        if not pending:
            return
        unpacker, parts = zlib.decompressobj(31), []
        while not unpacker.eof:
            if not pending:
                pending = stream.read(CHUNK)
                if not pending:
                    raise DamagedArchive("the archive ends inside a gzip member")
            parts.append(unpacker.decompress(pending))
            pending = unpacker.unused_data
        yield b"".join(parts)


def _fields(lines: list[bytes]) -> dict[str, str]:
    pairs = (line.decode().partition(":") for line in lines)
    return {name.strip().lower(): value.strip() for name, _, value in pairs}


def _bare(urn: str | None) -> str | None:
    return None if urn is None else urn.removeprefix("<urn:record:").removesuffix(">")


def parse_record(data: bytes) -> tuple:
    """The fields of ``RECORD``; raises ``DamagedArchive`` if length or digests do not match."""
    head, found, rest = data.partition(b"\r\n\r\n")
    version, *lines = head.split(b"\r\n")
    if not found or not version.startswith(b"WARC/"):
        raise DamagedArchive("a gzip member does not start with a WARC header")
    fields = _fields(lines)
    length = int(fields["content-length"])
    block, tail = rest[:length], rest[length:]
    if len(block) != length or tail != b"\r\n\r\n":
        raise DamagedArchive("a record is not as long as its Content-Length says")
    if fields["warc-block-digest"] != f"sha1:{sha1_base32(block)}":
        raise DamagedArchive("a block does not match its digest")
    http, _, payload = block.partition(b"\r\n\r\n")
    digest = fields["warc-payload-digest"].removeprefix("sha1:")
    size = int(_fields(http.split(b"\r\n")[1:])["content-length"])
    revisit = fields["warc-type"] == "revisit"
    if not revisit and (len(payload) != size or sha1_base32(payload) != digest):
        raise DamagedArchive("a payload does not match its length or digest")
    return (
        _bare(fields["warc-record-id"]),
        fields["warc-type"],
        fields["warc-target-uri"],
        _bare(fields.get("warc-refers-to")),
        size,
        digest,
        None if revisit else payload,
    )


def write_archives(records: DataFrame, folder: str, level: int = 6) -> DataFrame:
    """Write ``record_id, target_uri, payload, refers_to`` rows as archives in ``folder``.

    Returns the manifest (``path``, ``records``), itself a written table. A
    null payload is stored as an empty one, a null id as an empty id. A row
    with ``refers_to`` becomes a revisit record. An empty table gives an
    empty manifest.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder) if "://" in folder or folder.startswith("file:") else (fs.LocalFileSystem(), folder)
        path, count, out = f"{root}/{uuid.uuid4().hex}.warc.gz", 0, None
        for batch in batches:
            for row_id, uri, payload, refers_to in zip(*batch.columns):
                if out is None:
                    store.create_dir(root, recursive=True)
                    out = store.open_output_stream(path, compression=None)
                data = payload.as_buffer().to_pybytes() if payload.is_valid else b""
                out.write(gzip_member(render_record(row_id.as_py() or "", uri.as_py(), data, refers_to.as_py()), level))
                count += 1
        if out is not None:
            out.close()
            yield pa.RecordBatch.from_pydict({"path": [path], "records": pa.array([count], pa.int64())})

    rows = records.select(
        F.col("record_id").cast("string"),
        F.col("target_uri"),
        F.col("payload").cast("binary"),
        F.col("refers_to").cast("string"),
    )
    return written(rows.mapInArrow(write, MANIFEST), "warc-manifest")


def read_archives(manifest: DataFrame, folder: str, payloads: bool = True) -> DataFrame:
    """The verified records of the archives that ``manifest`` lists, one row each.

    ``payload`` is null for revisits, and for all records if ``payloads`` is
    false; ``payload_bytes`` and ``payload_digest`` describe the full payload
    in either case. One archive is read by one task.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store = fs.FileSystem.from_uri(folder)[0] if "://" in folder or folder.startswith("file:") else fs.LocalFileSystem()
        names = [part.split()[0] for part in RECORD.split(", ")]
        types = [pa.string()] * 4 + [pa.int64(), pa.string(), pa.binary()]

        def table(rows: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

        for batch in batches:
            for path in batch.column("path").to_pylist():
                rows, held = [], 0
                with store.open_input_stream(path, compression=None) as stream:
                    for data in members(stream):
                        row = parse_record(data)
                        rows.append(row if payloads else (*row[:-1], None))
                        held += len(data) if payloads else 1000
                        if held > 8 << 20:
                            yield table(rows)
                            rows, held = [], 0
                if rows:
                    yield table(rows)

    count = max(1, manifest.count())
    return manifest.select("path").repartition(count, "path").mapInArrow(read, RECORD)


def mark_revisits(pages: DataFrame, min_bytes: int = 0) -> DataFrame:
    """Add ``refers_to``: the smallest ``record_id`` with an equal payload, null for that record.

    Payloads shorter than ``min_bytes`` never refer. Null ids are passed over
    when the smallest is chosen; if a group has no other, all its rows stay
    full records, as do rows that repeat the smallest id.
    """
    size = F.coalesce(F.length("payload"), F.lit(0))
    keyed = pages.withColumn("_digest", F.sha1(F.coalesce("payload", F.lit(b""))))
    firsts = (
        pages.where(size >= min_bytes)
        .groupBy(F.sha1(F.coalesce("payload", F.lit(b""))).alias("_digest"))
        .agg(F.min("record_id").alias("_first"), F.count("*").alias("_n"))
        .where("_n > 1")
        .drop("_n")
    )
    refers = F.when((size >= min_bytes) & ~F.col("record_id").eqNullSafe(F.col("_first")), F.col("_first"))
    return keyed.join(firsts, "_digest", "left").withColumn("refers_to", refers).drop("_digest", "_first")


def archive_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive every page as WARC, read the archives back and describe each record.

    Returns ``page_id, payload_bytes, payload_digest, record_type, refers_to``
    and ``target_uri``. Equal pages are stored once: later ones revisit the
    page with the smallest id.
    """
    pages = read_corpus(spark, tables_dir, "pages").select(
        F.col("page_id").alias("record_id"),
        F.col("url").alias("target_uri"),
        F.col("html").cast("binary").alias("payload"),
    )
    folder = work_path(spark, "warc")
    manifest = write_archives(mark_revisits(pages), folder)
    records = read_archives(manifest, folder, payloads=False)
    return records.select(
        F.expr("try_cast(nullif(record_id, '') as long)").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        F.col("refers_to").cast("long").alias("refers_to"),
        "target_uri",
    )
