"""WARC archives with an index, read back by coalesced byte ranges."""

from __future__ import annotations

import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.operators.sinks import materialize
from rivulet.session import new_folder
from rivulet.sources.tables import table_path

SMALLEST_SHARED = 100  # bytes from which equal payloads are stored once
GAP = 65_536  # bytes between two records that are read along rather than skipped
RANGE = 8_388_608  # bytes read at once, unless one record is longer
SHARE = 134_217_728  # bytes that one task reads, at most about

_INDEX = "page_id long, url string, path string, start long, length long, payload_digest string"
_RECORD = "page_id long, record_type string, payload_bytes long, payload_digest string, refers_to long, payload binary"


def write_archives(spark: SparkSession, pages: DataFrame, folder: str | None = None) -> DataFrame:
    """Write one WARC record per row of ``page_id``, ``url`` and ``html``; returns the index.

    The payload is the html in UTF-8; null counts as empty.  Of the rows with
    equal payloads of at least 100 bytes, the one with the smallest page_id
    becomes a response and the others revisits that refer to it.  The index has
    a row per record with its file, offset, length, url and payload digest; it
    is written, and read back from then on.  Each task writes one file of
    separately compressed records under a name of its own, so a repeated task
    leaves an unlisted file but no doubled record.  Rows that repeat a page_id
    are records too.  ``folder`` is a new folder in the shared work folder
    unless given.
    """
    folder = folder or new_folder(spark, "warc")
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    hashed = pages.select("page_id", "url", payload.alias("payload")).withColumn("digest", F.sha2("payload", 256))
    shared = materialize(
        hashed.where(F.octet_length("payload") >= SMALLEST_SHARED).groupBy("digest")
        .agg(F.min("page_id").alias("first"), F.max("page_id").alias("last")).where("first != last").drop("last"),
        spark, "shared-payloads",
    )
    refers_to = F.when(F.col("first") != F.col("page_id"), F.col("first"))
    records = hashed.join(shared, "digest", "left").select("page_id", "url", "payload", "digest", refers_to.alias("refers_to"))
    now = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = _files(folder)
        files.create_dir(root, recursive=True)
        path, start = f"{root}/{uuid.uuid4().hex}.warc.gz", 0
        with files.open_output_stream(path, compression=None) as out:
            for batch in batches:
                rows = []
                for row in batch.to_pylist():
                    packed = _pack(_record(**row, date=now))
                    out.write(packed)
                    rows.append((row["page_id"], row["url"], path, start, len(packed), row["digest"]))
                    start += len(packed)
                yield _batch(rows, _INDEX)

    return materialize(records.mapInArrow(write, _INDEX), spark, "warc-index")


def read_archives(index: DataFrame, folder: str, payloads: bool = True) -> DataFrame:
    """Read the records that ``index`` selects: what each says of itself, and its payload.

    Selected records are sorted by place, and neighbours are fetched with one
    read.  They are dealt to tasks in that order, to all cores at least.  Returns
    ``page_id``, ``record_type``, ``payload_bytes``, ``payload_digest``,
    ``refers_to`` and ``payload``, which is null for revisits and without
    ``payloads``.  A payload that doesn't have its record's digest stops the job.
    """
    size = index.agg(F.sum("length")).first()[0] or 0
    tasks = max(index.sparkSession.sparkContext.defaultParallelism, -(-size // SHARE))
    placed = index.select("page_id", "path", "start", "length").repartitionByRange(tasks, "path", "start")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, _ = _files(folder)
        for path, lo, hi, records in _ranges(row for batch in batches for row in batch.to_pylist()):
            with files.open_input_file(path) as file:
                data = file.read_at(hi - lo, lo)
            rows = []
            for row in records:
                at = row["start"] - lo
                *said, payload = _parse(zlib.decompress(data[at : at + row["length"]], 31))
                rows.append((row["page_id"], *said, payload if payloads else None))
            yield _batch(rows, _RECORD)

    return placed.sortWithinPartitions("path", "start").mapInArrow(read, _RECORD)


def _batch(rows: list[tuple], schema: str) -> pa.RecordBatch:
    kinds = {"long": pa.int64(), "string": pa.string(), "binary": pa.binary()}
    fields = [field.split() for field in schema.split(", ")]
    return pa.RecordBatch.from_arrays(
        [pa.array([row[i] for row in rows], kinds[kind]) for i, (_, kind) in enumerate(fields)], [name for name, _ in fields]
    )


def _files(folder: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(re.sub(r"^file:/+", "/", folder))


def _ranges(rows: Iterator[dict]) -> Iterator[tuple[str, int, int, list[dict]]]:
    """Runs of records that one read fetches: path, first byte, end, and the records."""
    run: list[dict] = []
    end = 0
    for row in rows:
        if run and (row["path"] != run[0]["path"] or row["start"] > end + GAP or row["start"] + row["length"] > run[0]["start"] + RANGE):
            yield run[0]["path"], run[0]["start"], end, run
            run = []
        run.append(row)
        end = row["start"] + row["length"]
    if run:
        yield run[0]["path"], run[0]["start"], end, run


def _pack(record: bytes) -> bytes:
    packer = zlib.compressobj(1, zlib.DEFLATED, 31)
    return packer.compress(record) + packer.flush()


def _record_id(page_id: int | None) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_OID, str(page_id))}>"


def _record(page_id: int, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    revisit = refers_to is not None
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    body = http if revisit else http + payload
    head = [
        "WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}", f"WARC-Record-ID: {_record_id(page_id)}",
        f"WARC-Date: {date}", f"WARC-Payload-Digest: sha256:{digest}",
        "Content-Type: application/http; msgtype=response", f"Content-Length: {len(body)}",
    ]
    if url:
        head.append("WARC-Target-URI: " + re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url))
    if revisit:
        head += [
            "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
            f"WARC-Refers-To: {_record_id(refers_to)}", f"X-Refers-To-Page: {refers_to}",
        ]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + body + b"\r\n\r\n"


def _parse(record: bytes) -> tuple:
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    size = int(re.search(rb"Content-Length: (\d+)", http)[1])
    digest = fields["WARC-Payload-Digest"].removeprefix("sha256:")
    if fields["WARC-Type"] == "revisit":
        return "revisit", size, digest, int(fields["X-Refers-To-Page"]), None
    if len(payload) != size or hashlib.sha256(payload).hexdigest() != digest:
        raise ValueError(f"damaged record {fields['WARC-Record-ID']}")
    return "response", size, digest, None, payload


def pages_archived(spark: SparkSession, folder: str) -> DataFrame:
    """Archive every page and say what the archives hold of it."""
    archive = new_folder(spark, "warc")
    index = write_archives(spark, spark.read.parquet(table_path(folder, "pages")), archive)
    return read_archives(index, archive, payloads=False).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
