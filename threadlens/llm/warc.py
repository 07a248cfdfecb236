"""Web archives: write pages as WARC records and read archives in parallel.

Every record is a gzip member of its own, so an archive can be read from any point. A
reading task looks for the first gzip mark in its range of bytes, makes sure that the data
there unpack to a WARC header, and then reads record after record. It owns the records
that start inside its range, and reads the last one to its end wherever that is.
"""

from __future__ import annotations

import base64
import hashlib
import re
import urllib.parse
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadlens.operators.common import materialize

_MAGIC = b"\x1f\x8b\x08"
_CHUNK = 1 << 20
_BATCH_BYTES = 8 << 20
RECORDS = ("file string, offset long, record_type string, record_id string, target_uri string, "
           "refers_to string, payload_digest string, payload_bytes long, payload binary")


def payload_digest(payload: bytes) -> str:
    """Upper-case base32 SHA-1, as archives write it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _record(record_id: str, url: str | None, payload: bytes, refers_to: str | None) -> bytes:
    http = (b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
            b"Content-Length: %d\r\n\r\n" % len(payload))
    block = http if refers_to else http + payload
    head = ["WARC/1.1", f"WARC-Type: {'revisit' if refers_to else 'response'}", f"WARC-Record-ID: <{record_id}>",
            "WARC-Date: 1970-01-01T00:00:00Z", f"WARC-Payload-Digest: sha1:{payload_digest(payload)}",
            "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    if url is not None:
        head.append("WARC-Target-URI: " + urllib.parse.quote(url, safe="%/:?#[]@!$&'()*+,;=~"))
    if refers_to:
        head += [f"WARC-Refers-To: <{refers_to}>",
                 "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    data = "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"
    packer = zlib.compressobj(1, zlib.DEFLATED, 31)
    return packer.compress(data) + packer.flush()


def _open(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system and path of an address. Hadoop's names for S3 are known to Arrow as ``s3``."""
    return fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))


def write_archives(records: DataFrame, folder: str) -> DataFrame:
    """Write one archive per partition below ``folder`` and return ``file`` and ``size``.

    ``records`` has ``record_id``, ``url``, ``payload`` (binary; a null counts as empty) and
    ``refers_to``, the id of the record that holds the same payload, or null. A task that is
    run again writes a new file, and only files of tasks that ended well are returned.
    """

    def of_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, base = _open(folder)
        files.create_dir(base, recursive=True)
        name, size, out = f"{uuid.uuid4().hex}.warc.gz", 0, None
        for batch in batches:
            for record_id, url, payload, refers_to in zip(*(batch.column(c) for c in (
                    "record_id", "url", "payload", "refers_to"))):
                out = out or files.open_output_stream(f"{base}/{name}", compression=None)
                size += out.write(_record(record_id.as_py(), url.as_py(), payload.as_py() or b"", refers_to.as_py()))
        if out:
            out.close()
            yield pa.RecordBatch.from_pydict({"file": [f"{folder}/{name}"], "size": [size]})

    columns = records.select("record_id", "url", "payload", "refers_to")
    return materialize(columns.mapInArrow(of_partition, "file string, size long"))


class _Window:
    """The bytes of a file from some offset on, read as needed and dropped once used."""

    def __init__(self, source, offset: int):
        self.source, self.offset, self.data = source, offset, b""
        source.seek(offset)

    def more(self) -> bool:
        part = self.source.read(_CHUNK)
        self.data += part
        return bool(part)

    def drop(self, count: int) -> None:
        self.data, self.offset = self.data[count:], self.offset + count


def _member(window: _Window) -> bytes | None:
    """Unpack the gzip member at the window's start and move behind it; None, with the
    window unmoved, if no WARC record is there."""
    unpacker, parts, head, used = zlib.decompressobj(31), [], b"", 0
    while not unpacker.eof:
        if used == len(window.data) and not window.more():
            return None
        try:
            parts.append(unpacker.decompress(window.data[used:]))
        except zlib.error:
            return None
        used = len(window.data)
        if len(head) < 7:
            head += parts[-1][:7]
            if not b"WARC/1.".startswith(head[:7]):
                return None
    window.drop(len(window.data) - len(unpacker.unused_data))
    return b"".join(parts)


def _fields(head: bytes) -> dict[str, str]:
    pairs = (line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in pairs}


def _parsed(data: bytes) -> tuple:
    head, _, block = data.partition(b"\r\n\r\n")
    fields = _fields(head)
    block = block[:int(fields.get("content-length", len(block)))]
    kind, payload = fields.get("warc-type"), block
    length = digest = None
    if "application/http" in fields.get("content-type", ""):
        http, _, payload = block.partition(b"\r\n\r\n")
        length = _fields(http).get("content-length")
    if kind == "revisit":
        payload, digest = None, fields.get("warc-payload-digest", "").removeprefix("sha1:")
    bare = lambda name: re.sub("^<|>$", "", fields[name]) if name in fields else None
    return (kind, bare("warc-record-id"), fields.get("warc-target-uri"), bare("warc-refers-to"),
            payload_digest(payload) if payload is not None else digest,
            len(payload) if payload is not None else int(length or 0), payload)


def range_records(file: str, start: int, end: int) -> Iterator[tuple]:
    """Records of one archive that start at ``start`` or later and before ``end``."""
    files, path = _open(file)
    with files.open_input_file(path) as source:
        window, synced = _Window(source, start), False
        while window.offset < end:
            if not synced:
                at = window.data.find(_MAGIC)
                if at < 0:
                    window.drop(max(0, len(window.data) - 2))
                    if not window.more():
                        return
                    continue
                window.drop(at)
                if window.offset >= end:
                    return
            offset, data = window.offset, _member(window)
            synced = data is not None
            if synced:
                yield (file, offset, *_parsed(data))
            elif not window.data:
                return
            else:
                window.drop(1)


def read_archives(archives: DataFrame, split_bytes: int = 16 << 20, payloads: bool = True) -> DataFrame:
    """Every record of the archives listed by ``file`` and ``size``, with the columns of
    ``RECORDS``.

    Archives are read in ranges of ``split_bytes``, each by any task. The digest of a
    response is computed from the payload read, that of a revisit is the one it states, and
    a revisit's ``payload_bytes`` is the length its HTTP header gives. ``payloads=False``
    leaves the payloads themselves out (null). Bytes that are no record are skipped.
    """
    ranges = archives.select("file", F.explode(F.expr(f"sequence(0L, greatest(size - 1, 0), {split_bytes}L)")).alias("start"))
    names = [part.split()[0] for part in RECORDS.split(", ")]
    kinds = [pa.string(), pa.int64(), *[pa.string()] * 5, pa.int64(), pa.binary()]

    def of_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, held = [], 0
        pack = lambda: pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)
        for batch in batches:
            for file, start in zip(batch.column("file").to_pylist(), batch.column("start").to_pylist()):
                for row in range_records(file, start, start + split_bytes):
                    rows.append(row if payloads else (*row[:-1], None))
                    held += 500 + len(rows[-1][-1] or b"")
                    if held > _BATCH_BYTES:
                        yield pack()
                        rows, held = [], 0
        if rows:
            yield pack()

    tasks = max(ranges.sparkSession.sparkContext.defaultParallelism, ranges.count())
    return ranges.repartition(tasks, "file", "start").mapInArrow(of_ranges, RECORDS)


def page_records(pages: DataFrame, min_bytes: int = 0) -> DataFrame:
    """Archive records of ``page_id``, ``url`` and ``html``, with equal payloads stored once.

    Of pages with equal payloads of at least ``min_bytes`` bytes, the one with the largest
    ``page_id`` holds the payload and the others refer to it. A null ``html`` is an empty
    payload. Repeated rows of the same page all hold it; pages without ``page_id`` do too.
    """
    rows = pages.select(F.col("page_id").cast("string").alias("record_id"), "page_id", "url",
                        F.encode(F.coalesce("html", F.lit("")), "utf-8").alias("payload"))
    rows = rows.withColumn("same", F.sha2("payload", 256))
    holders = (rows.where(F.octet_length("payload") >= min_bytes).groupBy("same")
               .agg(F.max("page_id").alias("holder"), F.min("page_id").alias("other"))
               .where("other < holder").select("same", "holder"))
    name = lambda c: F.concat(F.lit("urn:page:"), F.coalesce(c.cast("string"), F.lit("")))
    return (rows.join(holders, "same", "left")
            .select(name(F.col("page_id")).alias("record_id"), "url", "payload",
                    F.when(F.col("page_id") < F.col("holder"), name(F.col("holder"))).alias("refers_to")))


def archive_and_read(spark: SparkSession, pages: DataFrame, folder: str) -> DataFrame:
    """Write ``pages`` to archives in ``folder`` and read them back: one row per page with
    ``page_id``, ``payload_bytes``, ``payload_digest``, ``record_type`` and ``refers_to``."""
    found = read_archives(write_archives(page_records(pages), folder), payloads=False)
    page = lambda c: F.expr(f"try_cast(substring({c}, 10) as bigint)")
    return found.select(page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
                        page("refers_to").alias("refers_to"))
