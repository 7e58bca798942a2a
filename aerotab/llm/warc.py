"""WARC archives of web pages: writing, normalising and reading back.

Pages are written as text files that Spark compresses, so each archive is one
gzip stream from end to end.  Such a file can only be read from its start.  The
normaliser inflates it once, writes every record as a gzip member of its own and
returns where each member lies; with that index any record can be read alone.
"""

from __future__ import annotations

import gzip
import hashlib
import json
import uuid
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aerotab.llm.text import table, whole_text, written
from aerotab.session import scratch_path

END = b"\r\n\r\n"
INDEX = "archive string, offset long, length long, page_id long, url string"
RECORDS = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long"

# Headers of our own: the page of a record and, in a revisit, that of its response.
PAGE, FIRST_PAGE = "Page-ID", "Refers-To-Page-ID"

# The revisit profile that the WARC format names for equal payloads.
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

# Payload bytes from which equal payloads are stored as revisits of the first.
REVISIT_BYTES = 100

# Bytes inflated at once.
CHUNK = 1 << 20


def _headers(*lines: tuple[str, Column]) -> Column:
    """Header lines with their values; a line whose value is null is left out."""
    return F.concat_ws("", *[F.concat(F.lit(f"\r\n{name}: "), value.cast("string")) for name, value in lines])


def write_archives(pages: DataFrame, path: str, least_bytes: int = REVISIT_BYTES) -> None:
    """Writes one WARC record per page into gzip streams under ``path``.

    The payload is the page's html in UTF-8 (null: empty), behind the headers of
    the HTTP answer that carries it.  Of pages with equal payloads of at least
    ``least_bytes`` the smallest page_id is archived as a response; the others
    become revisit records, which name that response and its digest and hold no
    payload.  A page without an id is always a response, as are repeated rows of
    the smallest id.

    The first page of each repeated payload is found on digests alone.  That
    list is written first, so Spark sends it to the pages while it is small and
    shuffles them beyond that.
    """
    run, date = uuid.uuid4().hex, datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    html = whole_text("html")
    url = F.regexp_replace(F.trim(F.coalesce(F.col("url").cast("string"), F.lit(""))), r"\s+", "%20")
    rows = written(pages.select(
        F.monotonically_increasing_id().alias("row"), "page_id", F.when(url != "", url).otherwise("about:blank").alias("url"),
        html.alias("html"), F.octet_length(html).alias("bytes"), F.sha2(html, 256).alias("digest"),
    ), "warc-pages")
    named = rows.where((F.col("bytes") >= least_bytes) & F.col("page_id").isNotNull())
    first = named.groupBy("digest").agg(F.min(F.struct("page_id", "row", "url")).alias("first"), F.count("*").alias("n"))
    marked = rows.join(written(first.where("n > 1").select("digest", "first"), "warc-repeated"), "digest", "left")

    revisit = F.coalesce((F.col("bytes") >= least_bytes) & (F.col("page_id") != F.col("first.page_id")), F.lit(False))
    answer = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), "bytes", F.lit("\r\n\r\n"))
    block = F.when(revisit, answer).otherwise(F.concat(answer, "html"))
    record_id = F.concat(F.lit(f"<urn:archive:{run}:"), F.col("row"), F.lit(">"))
    first_id = F.concat(F.lit(f"<urn:archive:{run}:"), F.col("first.row"), F.lit(">"))
    header = _headers(
        ("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        ("WARC-Record-ID", record_id),
        ("WARC-Date", F.lit(date)),
        ("WARC-Target-URI", F.col("url")),
        ("WARC-Payload-Digest", F.concat(F.lit("sha256:"), "digest")),
        (PAGE, F.col("page_id")),
        ("WARC-Profile", F.when(revisit, SAME_PAYLOAD)),
        ("WARC-Refers-To", F.when(revisit, first_id)),
        ("WARC-Refers-To-Target-URI", F.when(revisit, F.col("first.url"))),
        ("WARC-Refers-To-Date", F.when(revisit, date)),
        (FIRST_PAGE, F.when(revisit, F.col("first.page_id"))),
        ("Content-Type", F.lit("application/http; msgtype=response")),
        ("Content-Length", F.octet_length(block)),
    )
    # The blank lines that end a record are the text writer's line separator.
    record = F.concat(F.lit("WARC/1.1"), header, F.lit("\r\n\r\n"), block)
    marked.select(record.alias("value")).write.option("lineSep", END.decode()).option("compression", "gzip").text(path)


class _Stream:
    """Reads a gzip file of one or many members as one stream, a chunk at a time."""

    def __init__(self, packed: bytes):
        self.packed, self.at, self.buffer = memoryview(packed), 0, bytearray()
        self.inflate = zlib.decompressobj(wbits=31)

    def more(self) -> bool:
        if self.inflate.eof:
            rest = self.inflate.unused_data
            self.at -= len(rest)
            self.inflate = zlib.decompressobj(wbits=31)
        if self.at >= len(self.packed):
            return False
        part = self.packed[self.at:self.at + CHUNK]
        self.at += len(part)
        self.buffer += self.inflate.decompress(part)
        return True

    def record(self) -> tuple[bytes, bytes] | None:
        """Header and payload of the next record; None at the end."""
        searched = 0
        while (end := self.buffer.find(END, max(0, searched - len(END)))) < 0:
            searched = len(self.buffer)
            if not self.more():
                if self.buffer.strip():
                    raise ValueError("the archive ends inside a record's header")
                return None
        header = bytes(self.buffer[:end])
        size = int(header_value(header, b"Content-Length"))
        stop = end + len(END) + size + len(END)
        while len(self.buffer) < stop and self.more():
            pass
        if len(self.buffer) < stop:
            raise ValueError("the archive ends inside a record")
        payload = bytes(self.buffer[end + len(END):stop - len(END)])
        del self.buffer[:stop]
        return header, payload


def header_value(header: bytes, name: bytes) -> bytes:
    """Value of a header line, empty when it is missing."""
    for line in header.split(b"\r\n"):
        key, _, value = line.partition(b":")
        if key.strip().lower() == name.lower():
            return value.strip()
    return b""


def _number(header: bytes, name: str) -> int | None:
    digits = header_value(header, name.encode())
    return int(digits) if digits else None


def _filesystem(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(path if ":/" in path else f"file://{path}")


def normalise_archives(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Rewrites every gzip stream under ``source`` with one member per record.

    Writes ``name.warc.gz`` and the index ``name.cdxj`` beside it under
    ``target`` and returns the index rows.  Each file is written under a name of
    its own attempt, so a task that runs twice never mixes two outputs; the index
    returned names the files of the attempt that counted.  ``target`` must be a
    store that Arrow's file systems reach.
    """

    def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, folder = _filesystem(target)
        store.create_dir(folder, recursive=True)
        for batch in batches:
            for name, content in zip(batch["path"], batch["content"], strict=True):
                stem = f"{name.as_py().rsplit('/', 1)[-1].split('.')[0]}-{uuid.uuid4().hex[:8]}"
                archive, stream, at, rows = f"{target}/{stem}.warc.gz", _Stream(content.as_buffer()), 0, []
                with store.open_output_stream(f"{folder}/{stem}.warc.gz", compression=None) as out, \
                        store.open_output_stream(f"{folder}/{stem}.cdxj", compression=None) as sidecar:
                    while found := stream.record():
                        header, payload = found
                        member = gzip.compress(header + END + payload + END, compresslevel=6, mtime=0)
                        out.write(member)
                        url = header_value(header, b"WARC-Target-URI").decode()
                        rows.append((archive, at, len(member), _number(header, PAGE), url))
                        sidecar.write(f"{url} {json.dumps({'offset': at, 'length': len(member)})}\n".encode())
                        at += len(member)
                columns = list(zip(*rows, strict=True)) or [[]] * 5
                types = [pa.string(), pa.int64(), pa.int64(), pa.int64(), pa.string()]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(columns, types, strict=True)],
                    ["archive", "offset", "length", "page_id", "url"],
                )

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(source)
    return files.select("path", "content").mapInArrow(rewrite, INDEX)


def parse_record(member: bytes) -> tuple[int | None, int, str, str, int | None]:
    """Page id, payload size, payload digest, record type and the page referred to, of one record.

    A response's payload is measured and must have the digest that its header
    gives; a revisit has none, so its headers tell size and digest.
    """
    header, _, rest = member.partition(END)
    answer, _, payload = rest[:int(header_value(header, b"Content-Length"))].partition(END)
    kind = header_value(header, b"WARC-Type").decode()
    digest = header_value(header, b"WARC-Payload-Digest").decode().removeprefix("sha256:")
    size = int(header_value(answer, b"Content-Length"))
    if kind == "response" and (len(payload), hashlib.sha256(payload).hexdigest()) != (size, digest):
        raise ValueError(f"damaged payload in record {header_value(header, b'WARC-Record-ID').decode()}")
    return _number(header, PAGE), size, digest, kind, _number(header, FIRST_PAGE)


def read_records(index: DataFrame) -> DataFrame:
    """Reads each indexed record on its own: page_id, payload_bytes, payload_digest (SHA-256), record_type, refers_to."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, file = None, None
        for batch in batches:
            rows = []
            for row in batch.to_pylist():
                if row["archive"] != name:
                    name = row["archive"]
                    store, path = _filesystem(name)
                    file = store.open_input_file(path)
                rows.append(parse_record(gzip.decompress(file.read_at(row["length"], row["offset"]))))
            columns = list(zip(*rows, strict=True)) or [[]] * 5
            types = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, types, strict=True)],
                ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"],
            )

    block = F.floor(F.col("offset") / F.lit(CHUNK * 8))
    ordered = index.repartition("archive", block).sortWithinPartitions("archive", "offset")
    return ordered.mapInArrow(read, RECORDS)


def archive_pages(pages: DataFrame) -> DataFrame:
    """Writes ``pages`` (page_id, url, html) to normalised archives and reads them back.

    One row per page.  Null html is an empty payload, a missing url becomes
    ``about:blank`` and a null page_id stays null; repeated rows get a record
    each.  Other columns are ignored; an empty table gives an empty result.
    """
    spark = pages.sparkSession
    streams, archives = scratch_path(spark, "warc-streams"), scratch_path(spark, "warc-archives")
    write_archives(pages, streams)
    return read_records(written(normalise_archives(spark, streams, archives), "warc-index"))


def page_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Every page's payload size, digest and record type, read back from its WARC archive."""
    return archive_pages(table(spark, folder, "pages"))
