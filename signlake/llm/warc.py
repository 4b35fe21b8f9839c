"""Web archives with a shared compression dictionary, written and read on Spark."""

from __future__ import annotations

import hashlib
import io
import struct
import uuid
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from signlake.llm.common import stored
from signlake.session import fresh_subdir

#: Number of the skippable Zstandard frame that holds an archive's dictionary.
DICTIONARY_FRAME = 0x184D2A5D
#: Longer pages are left out of the dictionary's sample.
LONGEST_SAMPLE = 64 * 1024


def build_dictionary(pages: DataFrame, size: int = 64 * 1024, sample: int = 1000) -> bytes:
    """A Zstandard dictionary from at most ``sample`` pages (column html), spread by hash.

    Empty if there are too few pages to learn from."""
    fitting = pages.where(F.octet_length("html").between(1, LONGEST_SAMPLE)).select("html", F.xxhash64("html").alias("hash"))
    # Only hashes are sorted; equal pages have one.
    least = fitting.select("hash").distinct().orderBy("hash").limit(sample)
    chosen = fitting.join(F.broadcast(least), "hash").groupBy("hash").agg(F.first("html").alias("html")).toPandas()["html"]
    try:
        return zstandard.train_dictionary(size, [x.encode() for x in chosen]).as_bytes()
    except zstandard.ZstdError:
        return b""


def _record(page: dict) -> bytes:
    """One WARC record; a revisit has the HTTP header of its page but not the payload."""
    payload = (page["html"] or "").encode()
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    revisit = page["refers_to"] is not None
    block = http if revisit else http + payload
    header = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{page['page_id']} {page['url']}')}>",
        "WARC-Date": "1970-01-01T00:00:00Z",
        "WARC-Target-URI": quote(page["url"] or "", safe=":/?&=#%+,;@[]!$'()*~"),
        "WARC-Payload-Digest": f"sha1:{page['digest']}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
        "X-Page-ID": page["page_id"],
    }
    if revisit:
        header["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
        header["X-Refers-To-Page-ID"] = page["refers_to"]
    lines = "".join(f"{name}: {value}\r\n" for name, value in header.items() if value is not None)
    return f"WARC/1.1\r\n{lines}\r\n".encode() + block + b"\r\n\r\n"


def _writer(folder: str, dictionary: bytes, level: int):
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batch = next((b for b in batches if len(b)), None)
        if batch is None:
            return
        store, base = fs.FileSystem.from_uri(folder)
        name = f"{base}/{uuid.uuid4().hex}.warc.zst"  # an attempt that fails leaves a file that no list names
        shared = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
        compressor = zstandard.ZstdCompressor(level=level, dict_data=shared, write_content_size=True)
        records = 0
        with store.open_output_stream(name, compression=None) as out:
            if dictionary:
                out.write(struct.pack("<II", DICTIONARY_FRAME, len(dictionary)) + dictionary)
            while batch is not None:
                for page in batch.to_pylist():
                    out.write(compressor.compress(_record(page)))
                records += len(batch)
                batch = next(batches, None)
        yield pa.RecordBatch.from_arrays([pa.array([name]), pa.array([records])], ["path", "records"])
    return write


def write_archives(pages: DataFrame, folder: str, min_revisit_bytes: int = 1000, level: int = 3) -> DataFrame:
    """Archive a row (page_id, url, html) as one record each; returns path and records of every archive.

    Payloads are the html in UTF-8; null counts as empty. Of records with equal
    payloads of at least ``min_revisit_bytes`` bytes, the one with the largest
    page_id is a response and the others are revisits of it. Rows that repeat
    that page_id are responses too. Every partition becomes one archive: a
    skippable frame with the dictionary, then each record compressed on its own.
    ``folder`` must be one that all executors share."""
    html = F.coalesce(F.col("html"), F.lit(""))
    digests = pages.select("page_id", F.sha1(html).alias("digest"), F.octet_length(html).alias("bytes"))
    repeated = stored(digests.where(F.col("bytes") >= min_revisit_bytes).groupBy("digest")
                      .agg(F.max("page_id").alias("keeper"), F.count("*").alias("n")).where("n > 1").drop("n"), "repeated-payloads")
    marked = pages.select("page_id", "url", "html", F.sha1(html).alias("digest")).join(repeated, "digest", "left")
    marked = marked.select("page_id", "url", "html", "digest",
                           F.when(~F.col("page_id").eqNullSafe(F.col("keeper")), F.col("keeper")).alias("refers_to"))
    return stored(marked.mapInArrow(_writer(folder, build_dictionary(pages), level), "path string, records long"), "archives")


def _records(stream) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header and block of each record of an open archive."""
    head, shared = stream.read(8), None
    if len(head) == 8 and struct.unpack("<II", head)[0] == DICTIONARY_FRAME:
        shared = zstandard.ZstdCompressionDict(stream.read(struct.unpack("<II", head)[1]))
        head = b""
    rest = io.BufferedReader(_Prefixed(head, stream), 1 << 20)
    with zstandard.ZstdDecompressor(dict_data=shared).stream_reader(rest, read_across_frames=True) as plain:
        lines = io.BufferedReader(plain, 1 << 20)
        while lines.readline():
            header = {}
            while (line := lines.readline().decode().rstrip("\r\n")):
                name, _, value = line.partition(": ")
                header[name] = value
            yield header, lines.read(int(header["Content-Length"]))
            lines.read(4)


class _Prefixed(io.RawIOBase):
    """A stream with some bytes put back in front."""

    def __init__(self, head: bytes, stream):
        self.head, self.stream = head, stream

    def readable(self) -> bool:
        return True

    def readinto(self, buffer) -> int:
        data, self.head = self.head or self.stream.read(len(buffer)), b""
        buffer[:len(data)] = data
        return len(data)


RECORD_SCHEMA = ("page_id long, url string, record_type string, refers_to long, payload_bytes long, "
                 "payload_digest string, payload binary")


def _reader(with_payload: bool):
    names = [x.split()[0] for x in RECORD_SCHEMA.split(", ")]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = lambda x: None if x is None else int(x)
        for path in (p for batch in batches for p in batch.column("path").to_pylist()):
            rows, held = [], 0
            with fs.LocalFileSystem().open_input_stream(path, compression=None) if "://" not in path else _open(path) as stream:
                for header, block in _records(stream):
                    http, _, payload = block.partition(b"\r\n\r\n")
                    size = int(http.rpartition(b"Content-Length: ")[2])
                    digest = header["WARC-Payload-Digest"].removeprefix("sha1:")
                    if header["WARC-Type"] == "response" and (len(payload) != size or hashlib.sha1(payload).hexdigest() != digest):
                        raise ValueError(f"damaged record {header['WARC-Record-ID']} in {path}")
                    rows.append((number(header.get("X-Page-ID")), header["WARC-Target-URI"], header["WARC-Type"],
                                 number(header.get("X-Refers-To-Page-ID")), size, digest, payload if with_payload else None))
                    held += len(payload) * with_payload + 1000
                    if held > 16_000_000:
                        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), _TYPES)], names)
                        rows, held = [], 0
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), _TYPES)], names)
    return read


_TYPES = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.binary()]


def _open(path: str):
    store, name = fs.FileSystem.from_uri(path)
    return store.open_input_stream(name, compression=None)


def read_archives(archives: DataFrame, with_payload: bool = True) -> DataFrame:
    """Read the records of the archives listed in column path, one row each.

    Every response's payload is checked against its length and SHA-1. Returns
    page_id, url, record_type, refers_to (page_id of the response, for
    revisits), payload_bytes and payload_digest of the full payload, payload
    (null unless asked for; empty for revisits)."""
    return archives.select("path").repartition("path").mapInArrow(_reader(with_payload), RECORD_SCHEMA)


def archive_round_trip(pages: DataFrame) -> DataFrame:
    """Write pages to archives in the shared folder and read their records back."""
    folder = fresh_subdir(pages.sparkSession, "archives")
    path = pages.sparkSession.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(pages.sparkSession.sparkContext._jsc.hadoopConfiguration()).mkdirs(path)
    return read_archives(write_archives(pages, folder if "://" in folder or folder.startswith("/") else path.toUri().toString()),
                         with_payload=False)
