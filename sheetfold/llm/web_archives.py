"""Converts legacy ARC web archives to WARC files, and reads WARC files back.

An ARC file opens with a version block that names the fields of its record lines: five in version 1,
ten in version 2. Each record is such a line and as many bytes as the line declares. The converter
gives every record what WARC asks for and ARC lacks: an identifier (from archive name and offset, so
a repeated run gives the same), an ISO timestamp, a record type, and SHA-1 digests. Of records with
equal payloads one stays a ``response``; the others become ``revisit`` records that refer to it.

Damaged places are passed over up to the next record line; :func:`damaged_parts` lists them.

WARC files are compressed record by record and written by the tasks to a folder that all machines
share, next to a table of the files that finished tasks have written. Files of a task that was lost on
the way are not in that table and are never read.
"""

from __future__ import annotations

import base64
import hashlib
import io
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

FILE_BYTES = 16 << 20
PARSED = (
    "record_id string, url string, ip string, date string, mime string, http string, payload binary, "
    "payload_digest string, payload_bytes long, sequence long"
)
READ = (
    "record_id string, record_type string, url string, date string, http string, payload_digest string, "
    "payload_bytes long, refers_to string, payload binary"
)


# The fields of a record line in both versions of the format, for archives whose version block is lost.
FIELDS = {
    1: "URL IP-address Archive-date Content-type Archive-length",
    2: "URL IP-address Archive-date Content-type Result-code Checksum Location Offset Filename Archive-length",
}
LIST_OF_FILES = "written.parquet"


def arc_records(content: bytes) -> Iterator[tuple[int, dict[str, str] | None, bytes]]:
    """Offset, named fields and block of every record after the version block; compressed archives too.

    The address comes first and may hold spaces, so fields are counted from the end of the line. What is
    no record is skipped up to the next line that is one, and comes back with None for its fields.
    """
    if content[:2] == b"\x1f\x8b":
        content = b"".join(_members(io.BytesIO(content)))
    names: list[str] = []
    at = 0
    skipped = None
    while at < len(content):
        end = content.find(b"\n", at)
        end = end if end >= 0 else len(content)
        line = content[at:end].decode("utf-8", "replace").strip()
        known = names or FIELDS[2 if line.count(" ") >= 9 else 1].split(" ")
        values = line.rsplit(" ", len(known) - 1)
        fields = dict(zip(known, values, strict=False))
        length, date = values[-1], fields.get("Archive-date", "")
        whole = length.isdecimal() and date.isdecimal() and len(values) == len(known) and end + 1 + int(length) <= len(content)
        if not whole:
            if line and skipped is None:
                skipped = at
            at = end + 1
            continue
        if skipped is not None:
            yield skipped, None, content[skipped:at]
            skipped = None
        block = content[end + 1 : end + 1 + int(length)]
        if line.startswith("filedesc:"):
            named = block.decode("utf-8", "replace").splitlines()[1:2]
            names = named[0].split(" ") if named and named[0].startswith("URL ") else []
        else:
            yield at, fields, block
        at = end + 1 + int(length)
    if skipped is not None:
        yield skipped, None, content[skipped:]


def damaged_parts(archives: DataFrame) -> DataFrame:
    """``name``, ``offset`` and ``n_bytes`` of everything in the archives (name, content) that is no record."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                found = [(name, at, len(block)) for at, fields, block in arc_records(content or b"") if fields is None]
                if found:
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*found, strict=True)], ["name", "offset", "n_bytes"])

    return archives.select("name", "content").mapInArrow(find, "name string, offset long, n_bytes long")


def _digest(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def _split_http(block: bytes, mime: str) -> tuple[str, bytes]:
    """Response header and body; blocks without a header, such as name lookups, are all payload."""
    if not block.startswith(b"HTTP/"):
        return "", block
    head, _, body = block.partition(b"\r\n\r\n")
    return head.decode("latin-1"), body


def _parse(order_header: str, with_payload: bool):
    order = re.compile(rf"(?im)^{re.escape(order_header)}: *(-?\d+)")

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema(
            [(n, {"binary": pa.binary(), "long": pa.int64()}.get(t, pa.string())) for n, t in (c.split(" ") for c in PARSED.split(", "))]
        )
        for batch in batches:
            for name, content in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                rows = []
                for at, fields, block in arc_records(content or b""):
                    if fields is None:
                        continue
                    http, payload = _split_http(block, fields.get("Content-type", ""))
                    number = order.search(http)
                    rows.append((
                        f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{name}#{at}')}>", fields.get("URL"), fields.get("IP-address"),
                        fields.get("Archive-date"), fields.get("Content-type"), http, payload if with_payload else None,
                        _digest(payload), len(payload), int(number[1]) if number else None,
                    ))
                columns = zip(*rows, strict=True) if rows else [[]] * len(schema)
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, schema.types, strict=True)], schema=schema)

    return parse


def _warc_record(r: dict) -> bytes:
    """One compressed record. A revisit keeps the response header and leaves out the payload."""
    head = (r["http"] + "\r\n\r\n").encode("latin-1") if r["http"] else b""
    block = head if r["refers_to"] else head + (r["payload"] or b"")
    d = (r["date"] or "").ljust(14, "0")
    kind = "revisit" if r["refers_to"] else "response"
    fields = {
        "WARC-Type": kind,
        "WARC-Record-ID": r["record_id"],
        "WARC-Date": f"{d[:4]}-{d[4:6]}-{d[6:8]}T{d[8:10]}:{d[10:12]}:{d[12:14]}Z",
        "WARC-Target-URI": r["url"],
        "WARC-IP-Address": r["ip"],
        "WARC-Payload-Digest": f"sha1:{r['payload_digest']}",
        "WARC-Block-Digest": f"sha1:{_digest(block)}",
        "WARC-Refers-To": r["refers_to"],
        "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest" if r["refers_to"] else None,
        "X-Payload-Length": str(r["payload_bytes"]),
        "Content-Type": "application/http; msgtype=response" if head else r["mime"],
        "Content-Length": str(len(block)),
    }
    lines = "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v is not None)
    packer = zlib.compressobj(1, zlib.DEFLATED, 31)
    return packer.compress(b"WARC/1.1\r\n" + lines.encode() + b"\r\n" + block + b"\r\n\r\n") + packer.flush()


def _filesystem(uri: str):
    from pyarrow import fs

    return fs.FileSystem.from_uri(re.sub(r"^file:/(?!/)", "file:///", uri))


def _write(folder: str):
    """Writes the records of a task into files of about ``FILE_BYTES``, named for this attempt at the task."""

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = _filesystem(folder)
        task = TaskContext.get()
        name, out, files, size, records = "", None, 0, 0, 0

        def finished() -> pa.RecordBatch:
            out.close()
            return pa.RecordBatch.from_arrays([pa.array([f"{folder}/{name}"]), pa.array([records])], ["path", "records"])

        for batch in batches:
            for row in batch.to_pylist():
                if out is not None and size >= FILE_BYTES:
                    yield finished()
                    out = None
                if out is None:
                    name = f"part-{task.partitionId():06d}-{task.taskAttemptId()}-{files:04d}.warc.gz"
                    out = store.open_output_stream(f"{path}/{name}", compression=None)
                    files, size, records = files + 1, 0, 0
                size += out.write(_warc_record(row)) or 0
                records += 1
        if out is not None:
            yield finished()

    return write


def convert(archives: DataFrame, folder: str, order_header: str = "Date", min_bytes: int = 0) -> int:
    """Writes a WARC record per record of the ARC ``archives`` (name, content); returns their number.

    Of equal payloads of at least ``min_bytes`` bytes, the record with the smallest number in the
    response header ``order_header`` (without one: the first by identifier) is the response.
    """
    slim = archives.mapInArrow(_parse(order_header, False), PARSED).filter(F.col("payload_bytes") >= min_bytes)
    keys = slim.select("record_id", "payload_digest", "payload_bytes", F.struct(F.coalesce("sequence", F.lit((1 << 63) - 1)), "record_id").alias("place"))
    same = ["payload_digest", "payload_bytes"]
    firsts = keys.groupBy(same).agg(F.min("place")["record_id"].alias("refers_to"), F.count("*").alias("n")).filter("n > 1")
    revisits = keys.join(firsts, same).filter("record_id != refers_to").select("record_id", "refers_to")
    records = archives.mapInArrow(_parse(order_header, True), PARSED).join(revisits, "record_id", "left")
    _filesystem(folder)[0].create_dir(_filesystem(folder)[1])
    listed = f"{folder}/{LIST_OF_FILES}"
    records.mapInArrow(_write(folder), "path string, records long").write.mode("overwrite").parquet(listed)
    return archives.sparkSession.read.parquet(listed).agg(F.sum("records")).first()[0] or 0


def _members(stream) -> Iterator[bytes]:
    """The records of a WARC file, one at a time."""
    rest, unpacker, out = b"", zlib.decompressobj(31), io.BytesIO()
    while data := rest or stream.read(1 << 20):
        out.write(unpacker.decompress(data))
        rest = unpacker.unused_data
        if unpacker.eof:
            yield out.getvalue()
            unpacker, out = zlib.decompressobj(31), io.BytesIO()


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = [c.split(" ")[0] for c in READ.split(", ")]
    types = [{"binary": pa.binary(), "long": pa.int64()}.get(c.split(" ")[1], pa.string()) for c in READ.split(", ")]

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        columns = zip(*rows, strict=True) if rows else [[]] * len(names)
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names)

    for batch in batches:
        for uri in batch.column(0).to_pylist():
            store, path = _filesystem(uri)
            rows = []
            with store.open_input_stream(path, compression=None) as stream:
                for record in _members(stream):
                    head, _, block = record.partition(b"\r\n\r\n")
                    fields = dict(x.split(": ", 1) for x in head.decode().split("\r\n")[1:])
                    block = block[: int(fields["Content-Length"])]
                    http, payload = _split_http(block, fields["Content-Type"]) if "http" in fields["Content-Type"] else ("", block)
                    if fields["WARC-Type"] == "revisit":  # the payload is that of another record
                        digest, size, payload = fields["WARC-Payload-Digest"].removeprefix("sha1:"), int(fields["X-Payload-Length"]), None
                    else:
                        digest, size = _digest(payload), len(payload)
                    rows.append((
                        fields["WARC-Record-ID"], fields["WARC-Type"], fields.get("WARC-Target-URI"), fields["WARC-Date"], http,
                        digest, size, fields.get("WARC-Refers-To"), payload,
                    ))
                    if len(rows) >= 500:
                        yield batch_of(rows)
                        rows = []
            yield batch_of(rows)


def read_warc(spark: SparkSession, folder: str) -> DataFrame:
    """One row per record of the WARC files that :func:`convert` wrote to a folder; revisits have no payload of their own.

    Size and digest of a response are those of the payload read.
    """
    files = spark.read.parquet(f"{folder}/{LIST_OF_FILES}").select("path")
    return files.repartition(min(max(files.count(), 1), 10_000), "path").mapInArrow(_read, READ)
