"""WARC archives in which repeated payloads are stored once.

Only the headers (page id and payload digest) are shuffled to find, for each payload, the
capture that keeps it. The other captures become ``revisit`` records that name it. The
archives then get fresh headers: a response holds its payload, a revisit only the HTTP
headers, whose Content-Length still tells the payload's size.

Defined results: a null payload counts as empty; of captures with equal payloads that
with the largest page id is the response; of repeated rows (same page id and payload)
one is the response and the others revisit it; rows with a null page id are archived
too, and are the response only if no capture of the payload has an id.
"""

from __future__ import annotations

import base64
import hashlib
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from soundreel.llm.shared_files import new_file, open_input, open_output
from soundreel.sources.sinks import new_run_dir, write_new_table

PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
#: A task starts another archive when one has grown to this many bytes.
ARCHIVE_BYTES = 1 << 30
_READ_BYTES = 1 << 20


def resolve_revisits(pages: DataFrame, payload: str = "html", smallest_payload: int = 0) -> DataFrame:
    """``page_id, url, payload, digest, refers_to, copy`` for each row of ``pages``.

    ``refers_to`` is the page whose response holds the payload, null for a response
    itself. Payloads under ``smallest_payload`` bytes are never revisited. ``copy``
    numbers repeated rows from 1.
    """
    body = F.encode(F.coalesce(F.col(payload), F.lit("")), "UTF-8")
    rows = pages.select("page_id", "url", body.alias("payload")).withColumn("digest", F.sha1("payload"))
    # One key that is never null, for the join and the window alike: payloads are shuffled once.
    rows = rows.withColumn("capture", F.concat_ws(":", "page_id", "digest"))
    headers = rows.filter(F.length("payload") >= smallest_payload).select("capture", "page_id", "digest").distinct()
    kept = headers.groupBy("digest").agg(F.max("page_id").alias("kept"))
    # One row for each page and digest: many captures of one payload spread over their page ids.
    resolved = headers.join(kept, "digest").select("capture", "kept", F.lit(True).alias("found"))
    copy = F.row_number().over(Window.partitionBy("capture").orderBy("capture"))
    revisit = F.col("found") & (~F.col("page_id").eqNullSafe(F.col("kept")) | (F.col("copy") > 1))
    return (
        rows.join(resolved, "capture", "left").withColumn("copy", copy)
        .select("page_id", "url", "payload", "digest", F.coalesce(revisit, F.lit(False)).alias("revisit"), F.when(revisit, F.col("kept")).alias("refers_to"), "copy")
    )


def _record_id(page: int | None, copy: int) -> str:
    return f"<urn:page:{'none' if page is None else page}:{copy}>"


def _record(row: dict, date: str) -> bytes:
    """One WARC record as a gzip member of its own."""
    digest = base64.b32encode(bytes.fromhex(row["digest"])).decode()
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(row['payload'])}\r\n\r\n".encode()
    block = http if row["revisit"] else http + row["payload"]
    # A line break in a URL would end its header line.
    url = (row["url"] or "").replace("\r", "%0D").replace("\n", "%0A")
    head = [
        "WARC/1.1", f"WARC-Type: {'revisit' if row['revisit'] else 'response'}", f"WARC-Record-ID: {_record_id(row['page_id'], row['copy'])}",
        f"WARC-Date: {date}", f"WARC-Target-URI: {url}", f"WARC-Payload-Digest: sha1:{digest}",
        "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}",
    ]
    if row["revisit"]:
        head += [f"WARC-Refers-To: {_record_id(row['refers_to'], 1)}", f"WARC-Profile: {PROFILE}"]
    pack = zlib.compressobj(6, zlib.DEFLATED, 31)
    return pack.compress("\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n") + pack.flush()


def write_archives(resolved: DataFrame, folder: str, date: str) -> DataFrame:
    """Write :func:`resolve_revisits` rows as WARC files; returns their ``path, records``."""

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path = out = None
        size = records = 0
        for batch in batches:
            for i in range(batch.num_rows):
                if out is None:
                    path, size, records = new_file(f"{folder}/archives", ".warc.gz"), 0, 0
                    out = open_output(path)
                data = _record(batch.slice(i, 1).to_pylist()[0], date)
                out.write(data)
                size, records = size + len(data), records + 1
                if size >= ARCHIVE_BYTES:
                    out.close()
                    out = None
                    yield pa.RecordBatch.from_pydict({"path": [path], "records": [records]})
        if out is not None:
            out.close()
            yield pa.RecordBatch.from_pydict({"path": [path], "records": [records]})

    return write_new_table(resolved.mapInArrow(write, "path string, records long"), f"{folder}/manifest")


def read_records(path: str) -> Iterator[tuple[dict[str, str], bytes]]:
    """The headers and the block of each record of a WARC file, one record in memory."""
    with open_input(path) as source:
        unpack, data, rest, whole = zlib.decompressobj(31), bytearray(), b"", True
        while rest or (rest := source.read(_READ_BYTES)):
            data += unpack.decompress(rest)
            rest, whole = unpack.unused_data if unpack.eof else b"", unpack.eof
            if whole:
                head, _, block = bytes(data).partition(b"\r\n\r\n")
                headers = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
                yield headers, block[: int(headers["Content-Length"])]
                unpack, data = zlib.decompressobj(31), bytearray()
        if not whole:
            raise ValueError(f"damaged archive: {path} ends within a record")


def payload_size_and_digest(headers: dict[str, str], block: bytes) -> tuple[int, str]:
    """Size and SHA-1 of a record's payload: measured on a response, as stated by a revisit, which holds none."""
    head, _, payload = block.partition(b"\r\n\r\n")
    http = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    stated = int(http["Content-Length"]), headers["WARC-Payload-Digest"].removeprefix("sha1:")
    if headers["WARC-Type"] != "response":
        return stated
    measured = len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode()
    if measured != stated:
        raise ValueError(f"damaged payload in {headers['WARC-Record-ID']}: {measured} instead of {stated}")
    return measured


def read_captures(archives: DataFrame) -> DataFrame:
    """``page_id, payload_bytes, payload_digest, record_type, refers_to`` of every record.

    Fails if a stored payload is not the one that its headers state.
    """
    schema = pa.schema([("page_id", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64())])

    def page(record_id: str | None) -> int | None:
        number = record_id.split(":")[2] if record_id else "none"
        return None if number == "none" else int(number)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch["path"].to_pylist():
                rows = []
                for headers, block in read_records(path):
                    rows.append((page(headers["WARC-Record-ID"]), *payload_size_and_digest(headers, block), headers["WARC-Type"], page(headers.get("WARC-Refers-To"))))
                    if len(rows) == 10_000:
                        yield pa.RecordBatch.from_pylist([dict(zip(schema.names, r)) for r in rows], schema)
                        rows = []
                yield pa.RecordBatch.from_pylist([dict(zip(schema.names, r)) for r in rows], schema)

    spread = archives.repartition(max(1, archives.count()))
    return spread.mapInArrow(read, "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long")


def archived_pages(spark: SparkSession, root: str, date: str = "2025-01-01T00:00:00Z") -> DataFrame:
    """Archive every page, then list the records read back from the archives."""
    pages = spark.read.parquet(f"{root}/pages.parquet")
    return read_captures(write_archives(resolve_revisits(pages), new_run_dir(spark, "warc"), date))
