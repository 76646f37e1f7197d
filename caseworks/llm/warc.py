"""Write pages as WARC archives with one gzip member per record and an offset index.

Each task first streams its pages into one archive compressed as a whole, the
way crawlers without record boundaries deliver them. The normaliser inflates
such a stream once, writes every record again as its own gzip member, turns
repeats of a payload into revisit records, and leaves an index of offsets
beside the archive, so that any record can be read alone.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caseworks.llm.storage import shared_folder, stored, table

MIN_REVISIT_BYTES = 0
LEVEL = 1
INFLATE_BYTES = 1 << 20
DATE = "2024-01-01T00:00:00Z"


def open_folder(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system of a folder, and the folder's path in it."""
    if uri.startswith("file:"):
        uri = "file:///" + uri[5:].lstrip("/")
    return fs.FileSystem.from_uri(uri)


def digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(page_id: int | None, url: str | None, payload: bytes) -> bytes:
    """A response record; the HTTP header states the payload's length."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    head = (f"WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:page:{page_id}>\r\nWARC-Date: {DATE}\r\n"
            f"WARC-Target-URI: {' '.join((url or '').split())}\r\nWARC-Payload-Digest: sha1:{digest(payload)}\r\n"
            f"Content-Type: application/http;msgtype=response\r\nContent-Length: {len(http) + len(payload)}\r\n\r\n")
    return head.encode() + http + payload + b"\r\n\r\n"


def fields(head: bytes) -> dict[str, str]:
    """Header fields by lower-case name."""
    lines = head.decode().split("\r\n")[1:]
    return {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in lines if line)}


def records(source) -> Iterator[tuple[bytes, bytes]]:
    """(header, block) of each record of an inflated stream, one at a time."""
    data = bytearray()

    def more() -> bool:
        got = source.read(INFLATE_BYTES)
        data.extend(got)
        return bool(got)

    while True:
        while (end := data.find(b"\r\n\r\n")) < 0:
            if not more():
                if data.strip():
                    raise ValueError("the archive ends inside a record")
                return
        head = bytes(data[:end + 4])
        size = end + 4 + int(fields(head)["content-length"])
        while len(data) < size + 4:
            if not more():
                raise ValueError("the archive ends inside a record")
        yield head, bytes(data[end + 4:size])
        del data[:size + 4]


def revisit(head: bytes, block: bytes, refers_to: int) -> bytes:
    """The revisit record that stands for a response: its HTTP header without the payload."""
    http = block[:block.index(b"\r\n\r\n") + 4]
    lines = [line for line in head.decode().split("\r\n") if line and not line.startswith("Content-Length:")]
    lines = [line.replace("WARC-Type: response", "WARC-Type: revisit") for line in lines]
    lines += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
              f"WARC-Refers-To: <urn:page:{refers_to}>", f"Content-Length: {len(http)}"]
    return ("\r\n".join(lines) + "\r\n\r\n").encode() + http + b"\r\n\r\n"


def write_streams(pages: DataFrame, folder: str) -> DataFrame:
    """Write pages (page_id, url, html) as archives compressed as a whole.

    Returns (archive, place, page_id, payload_bytes, payload_digest). A null
    html is an empty payload. A repeated attempt of a task writes a new file;
    the rows name the one that counts.
    """
    def run(batches):
        name, place, target = f"stream-{uuid.uuid4().hex}.warc.gz", 0, None
        filesystem, path = open_folder(folder)
        rows = []
        for batch in batches:
            for at in range(batch.num_rows):
                if target is None:
                    target = gzip.GzipFile(fileobj=filesystem.open_output_stream(f"{path}/{name}", compression=None),
                                           mode="wb", compresslevel=LEVEL, mtime=0)
                    raw = target.fileobj
                page, url, html = (batch.column(c)[at].as_py() for c in ("page_id", "url", "html"))
                payload = (html or "").encode()
                target.write(record(page, url, payload))
                rows.append((name, place, page, len(payload), digest(payload)))
                place += 1
        if target is not None:
            target.close()
            raw.close()
            yield pa.RecordBatch.from_arrays(
                [pa.array([r[c] for r in rows], t) for c, t in enumerate(
                    (pa.string(), pa.int64(), pa.int64(), pa.int64(), pa.string()))],
                names=["archive", "place", "page_id", "payload_bytes", "payload_digest"])

    return pages.select(F.col("page_id").cast("long"), "url", "html").mapInArrow(
        run, "archive string, place long, page_id long, payload_bytes long, payload_digest string")


def revisits(written: DataFrame, min_bytes: int = MIN_REVISIT_BYTES) -> DataFrame:
    """(archive, place, refers_to) of records whose payload an earlier page has.

    Of equal payloads the smallest page_id stays a response. Pages without an
    id come last, and rows that repeat an id count as further pages.
    """
    key = F.struct(F.col("page_id").isNull().alias("last"), "page_id", "archive", "place")
    large = written.where(F.col("payload_bytes") >= min_bytes)
    first = (large.groupBy("payload_digest").agg(F.min(key).alias("first"), F.count("*").alias("n"))
             .where("n > 1"))
    return (large.join(first, "payload_digest").where(key != F.col("first"))
            .select("archive", "place", F.col("first.page_id").alias("refers_to")))


def in_own_tasks(archives: DataFrame) -> DataFrame:
    """Rows of archives, dealt out over as many tasks as there are archives.

    The rows are tiny. Dealt out by a key, Spark would merge them into one task.
    """
    return archives.repartition(max(archives.count(), 1))


def normalise(written: DataFrame, folder: str, min_bytes: int = MIN_REVISIT_BYTES) -> DataFrame:
    """Rewrite each whole-stream archive with one member per record.

    Returns the index (archive, page_id, start, length), which also lies
    beside each archive as a tab-separated file ending in .idx. The streams
    stay, so that a task can be repeated; ``discard_streams`` deletes them.
    """
    repeats = revisits(written, min_bytes).groupBy("archive").agg(
        F.collect_list(F.struct("place", "refers_to")).alias("repeats"))
    work = written.select("archive").distinct().join(repeats, "archive", "left")

    def run(batches):
        filesystem, path = open_folder(folder)
        for batch in batches:
            for row in batch.to_pylist():
                again = {r["place"]: r["refers_to"] for r in row["repeats"] or []}
                name = f"records-{uuid.uuid4().hex}.warc.gz"
                index, start = [], 0
                with filesystem.open_input_stream(f"{path}/{row['archive']}", compression="gzip") as source, \
                        filesystem.open_output_stream(f"{path}/{name}", compression=None) as target:
                    for place, (head, block) in enumerate(records(source)):
                        whole = revisit(head, block, again[place]) if place in again else head + block + b"\r\n\r\n"
                        member = gzip.compress(whole, LEVEL, mtime=0)
                        target.write(member)
                        page = fields(head)["warc-record-id"][len("<urn:page:"):-1]
                        index.append((None if page == "None" else int(page), start, len(member)))
                        start += len(member)
                with filesystem.open_output_stream(f"{path}/{name}.idx", compression=None) as sidecar:
                    sidecar.write("".join(f"{p}\t{s}\t{n}\n" for p, s, n in index).encode())
                yield pa.RecordBatch.from_arrays(
                    [pa.array([name] * len(index), pa.string()), *(pa.array([r[c] for r in index], pa.int64()) for c in range(3))],
                    names=["archive", "page_id", "start", "length"])

    return in_own_tasks(work).mapInArrow(run, "archive string, page_id long, start long, length long")


def discard_streams(written: DataFrame, folder: str) -> None:
    """Delete the whole-stream archives that ``write_streams`` has written, once they are normalised."""
    def run(batches):
        filesystem, path = open_folder(folder)
        for batch in batches:
            for name in batch.column("archive").to_pylist():
                # A repeated task finds some of its files gone.
                if filesystem.get_file_info(f"{path}/{name}").type == fs.FileType.File:
                    filesystem.delete_file(f"{path}/{name}")
            yield batch

    written.select("archive").distinct().mapInArrow(run, "archive string").write.format("noop").mode("overwrite").save()


def read_records(archives: DataFrame, folder: str) -> DataFrame:
    """What each record of the archives (column archive) says, located by the sidecar index.

    Returns (page_id, payload_bytes, payload_digest, record_type, refers_to).
    A response's payload is checked against its digest.
    """
    def run(batches):
        filesystem, path = open_folder(folder)
        for batch in batches:
            for name in batch.column("archive").to_pylist():
                with filesystem.open_input_stream(f"{path}/{name}.idx", compression=None) as sidecar:
                    index = [line.split("\t") for line in sidecar.read().decode().splitlines()]
                rows = []
                with filesystem.open_input_file(f"{path}/{name}") as source:
                    for page, start, length in index:
                        source.seek(int(start))
                        head, block = next(records(io.BytesIO(zlib.decompress(source.read(int(length)), 31))))
                        said = fields(head)
                        http, _, payload = block.partition(b"\r\n\r\n")
                        want = said["warc-payload-digest"].removeprefix("sha1:")
                        if said["warc-type"] == "response" and digest(payload) != want:
                            raise ValueError(f"payload of page {page} in {name} is damaged")
                        refers = said.get("warc-refers-to", "<urn:page:None>")[len("<urn:page:"):-1]
                        rows.append((None if page == "None" else int(page), int(fields(http)["content-length"]), want,
                                     said["warc-type"], None if refers == "None" else int(refers)))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([r[c] for r in rows], t) for c, t in enumerate(
                        (pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64()))],
                    names=["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"])

    return in_own_tasks(archives.select("archive").distinct()).mapInArrow(
        run, "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long")


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write pages as normalised archives below ``folder``; returns their index."""
    filesystem, path = open_folder(folder)
    filesystem.create_dir(path, recursive=True)
    streams = stored(write_streams(pages, folder), "streams")
    index = stored(normalise(streams, folder), "archive-index")
    discard_streams(streams, folder)
    return index


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every page and read the archives back."""
    folder = f"{shared_folder(spark)}/warc-{uuid.uuid4().hex}"
    return read_records(write_archives(table(spark, data_dir, "pages"), folder), folder)
