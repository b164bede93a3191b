"""Web archives in Zstandard-compressed WARC files, written and read in parallel.

A file begins with a skippable frame that holds a compression dictionary,
followed by one frame per record. Readers load the dictionary, then decode
frame by frame and check each record's headers, lengths and digest.
"""

from __future__ import annotations

import base64
import hashlib
import re
import struct
import uuid
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.fs
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelake.llm.shipping import ship_library
from farelake.llm.tables import staged
from farelake.session import work_dir

#: Smaller payloads are always stored in full.
LEAST_REVISIT_BYTES = 1000
DICTIONARY_FRAME = 0x184D2A5D
DICTIONARY_BYTES = 64 * 1024
_SAMPLE_BYTES = 4_000_000
_CHUNK = 1 << 20
_NO_DATE = "1970-01-01T00:00:00Z"


def open_folder(folder: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """The file system of a path or URI, and the path in it."""
    return pyarrow.fs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", folder))


def _header_value(text: str | None) -> str:
    """A value that keeps to its line: control characters and blanks are percent-encoded."""
    return re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", text or "")


def make_record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None,
                revisit: bool, date: str = _NO_DATE) -> bytes:
    """One WARC/1.1 record: a response, or a revisit that leaves out the payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if revisit else http + payload
    name = lambda i: f"<urn:page:{'' if i is None else i}>"
    headers = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": name(page_id), "WARC-Date": date, "WARC-Target-URI": _header_value(url),
        "WARC-Payload-Digest": "sha1:" + base64.b32encode(bytes.fromhex(digest)).decode(),
        "Content-Type": "application/http; msgtype=response", "Content-Length": str(len(block)),
    }
    if revisit:
        headers |= {"WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                    "WARC-Refers-To": name(refers_to)}
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in headers.items()) + "\r\n"
    return head.encode() + block + b"\r\n\r\n"


def parse_record(record: bytes, where: str) -> dict:
    """The record's page, type, reference and payload; raises ValueError where it breaks the format."""
    def fail(what: str):
        raise ValueError(f"{where}: {what}")

    head, gap, rest = record.partition(b"\r\n\r\n")
    version, *lines = head.decode("utf-8", "replace").split("\r\n")
    if not gap or not version.startswith("WARC/1."):
        fail("no WARC header")
    headers = {k.lower(): v.strip() for k, _, v in (line.partition(":") for line in lines)}
    for needed in ("warc-type", "warc-record-id", "warc-date", "content-length"):
        if needed not in headers:
            fail(f"no {needed}")
    length = int(headers["content-length"]) if headers["content-length"].isdigit() else fail("bad content-length")
    if len(rest) != length + 4 or rest[length:] != b"\r\n\r\n":
        fail(f"{len(rest) - 4} bytes where content-length says {length}")
    http, gap, payload = rest[:length].partition(b"\r\n\r\n")
    stated = re.search(rb"\r\nContent-Length: (\d+)", http)
    if not gap or not stated:
        fail("no HTTP header")
    revisit = headers["warc-type"] == "revisit"
    digest = base64.b32decode(headers.get("warc-payload-digest", "sha1:").removeprefix("sha1:")).hex()
    if not revisit and (len(payload) != int(stated[1]) or hashlib.sha1(payload).hexdigest() != digest):
        fail("the payload doesn't match its length or digest")
    page = lambda name: int(m[1]) if (m := re.fullmatch(r"<urn:page:(-?\d+)>", headers.get(name, ""))) else None
    return {"page_id": page("warc-record-id"), "url": headers.get("warc-target-uri"), "record_type": headers["warc-type"],
            "refers_to": page("warc-refers-to"), "payload_bytes": int(stated[1]), "payload_digest": digest,
            "payload": None if revisit else payload}


def frames(stream, where: str) -> Iterator[bytes]:
    """The decoded frames of one file, read in pieces; a leading dictionary frame is used, not returned."""
    data = stream.read(_CHUNK)
    dictionary = None
    if len(data) >= 8 and struct.unpack("<I", data[:4])[0] == DICTIONARY_FRAME:
        size = 8 + struct.unpack("<I", data[4:8])[0]
        while len(data) < size:
            more = stream.read(size - len(data))
            if not more:
                raise ValueError(f"{where}: the dictionary is cut short")
            data += more
        raw, data = data[8:size], data[size:]
        if raw[:4] == zstandard.FRAME_HEADER:  # dictionaries may be compressed themselves
            raw = zstandard.ZstdDecompressor().decompressobj().decompress(raw)
        dictionary = zstandard.ZstdCompressionDict(raw)
    reader = zstandard.ZstdDecompressor(dict_data=dictionary)
    while data or (data := stream.read(_CHUNK)):
        frame, parts = reader.decompressobj(), []
        while True:
            parts.append(frame.decompress(data))
            if frame.eof:
                data = frame.unused_data
                break
            data = stream.read(_CHUNK)
            if not data:
                raise ValueError(f"{where}: the last record is cut short")
        yield b"".join(parts)


def _train(samples: list[bytes]) -> zstandard.ZstdCompressionDict | None:
    """A dictionary from a file's first payloads; none where they are too few to gain from one."""
    if len(samples) < 16 or sum(map(len, samples)) < 20 * DICTIONARY_BYTES:
        return None
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples)
    except zstandard.ZstdError:
        return None


def write_archives(pages: DataFrame, folder: str, least_revisit: int = LEAST_REVISIT_BYTES) -> DataFrame:
    """Write one archive for each partition; returns path and number of records, one row per file.

    ``pages`` needs ``page_id``, ``url`` and ``html``; other columns are ignored.
    Of pages with equal payloads of at least ``least_revisit`` bytes, the one
    with the largest id is stored as a response and the others as revisits that
    refer to it. A missing payload is stored as an empty one. Repeated rows
    are stored each. A file appears under its name only when it is complete,
    and a repeated task writes the same name again. Tables without rows give no files.
    """
    ship_library(pages.sparkSession)
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    stored = pages.select("page_id", "url", payload.alias("payload")).withColumns(
        {"digest": F.sha1("payload"), "bytes": F.octet_length("payload")})
    # only payloads stored more than once need a partner
    groups = (
        stored.where(F.col("bytes") >= least_revisit).groupBy("digest", "bytes")
        .agg(F.max("page_id").alias("original"), F.count("*").alias("n")).where("n > 1").drop("n")
    )
    records = stored.join(groups, ["digest", "bytes"], "left").select(
        "page_id", "url", "payload", "digest", "original", F.coalesce(F.col("page_id") != F.col("original"), F.col(
            "original").isNotNull()).alias("revisit"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, base = open_folder(folder)
        name = f"pages-{TaskContext.get().partitionId():05d}.warc.zst"
        rows = (row for batch in batches for row in zip(*[c if t == "payload" else c.to_pylist() for t, c in zip(
            batch.schema.names, batch.columns)]))
        first, size = [], 0
        for row in rows:
            first.append(row)
            size += len(row[2].as_buffer())
            if size >= _SAMPLE_BYTES:
                break
        if not first:
            return
        dictionary = _train([p.as_py() for _, _, p, _, _, revisit in first if not revisit and len(p.as_buffer())])
        packer = zstandard.ZstdCompressor(level=3, dict_data=dictionary)
        fs.create_dir(base, recursive=True)
        draft, n = f"{base}/.{name}.{uuid.uuid4().hex}", 0
        with fs.open_output_stream(draft, compression=None) as out:
            if dictionary:
                raw = dictionary.as_bytes()
                out.write(struct.pack("<II", DICTIONARY_FRAME, len(raw)) + raw)
            for part in (first, rows):
                for page_id, url, data, digest, original, revisit in part:
                    out.write(packer.compress(make_record(page_id, url, data.as_py(), digest, original, revisit)))
                    n += 1
        fs.move(draft, f"{base}/{name}")
        yield pa.RecordBatch.from_pydict({"path": [name], "records": pa.array([n], pa.int64())})

    return staged(records.mapInArrow(write, "path string, records long"), "archive-list")


def read_archives(archives: DataFrame, folder: str, payloads: bool = True) -> DataFrame:
    """One row per record of the listed archives.

    Columns: page_id, url, record_type (response or revisit), refers_to,
    payload_bytes, payload_digest (hexadecimal SHA-1) and, if asked for, the
    payload, which revisits lack. A file that breaks the format stops the read
    with its name and the record's number.
    """
    ship_library(archives.sparkSession)
    fields = {"page_id": pa.int64(), "url": pa.string(), "record_type": pa.string(), "refers_to": pa.int64(),
              "payload_bytes": pa.int64(), "payload_digest": pa.string()} | ({"payload": pa.binary()} if payloads else {})

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, base = open_folder(folder)
        for path in (p for batch in batches for p in batch.column("path").to_pylist()):
            rows, size = [], 0
            with fs.open_input_stream(f"{base}/{path}", compression=None) as stream:
                for number, record in enumerate(frames(stream, path), 1):
                    row = parse_record(record, f"{path}, record {number}")
                    rows.append({name: row[name] for name in fields})
                    size += len(record) if payloads else 200
                    if size >= _SAMPLE_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, pa.schema(fields))
                        rows, size = [], 0
            if rows:
                yield pa.RecordBatch.from_pylist(rows, pa.schema(fields))

    types = {pa.int64(): "long", pa.string(): "string", pa.binary(): "binary"}
    spread = archives.select("path").repartition(max(1, archives.count()))
    return spread.mapInArrow(read, ", ".join(f"{name} {types[kind]}" for name, kind in fields.items()))


def archive_round_trip(pages: DataFrame) -> DataFrame:
    """Write the pages to archives in the shared work folder and read them back, without payloads."""
    folder = work_dir(pages.sparkSession, "archives")
    return read_archives(write_archives(pages, folder), folder, payloads=False)
