"""Web archives in WARC format, compressed with Zstandard: one frame per record after a shared dictionary.

An archive starts with a skippable frame that holds the dictionary; every record is a frame of its own, so a reader
decodes one record at a time. Archives lie in a folder that all machines share and are opened through its file system.
Of records with equal payloads one is stored as a response and the others as revisits that name it.
"""

from __future__ import annotations

import hashlib
import struct
import uuid
from collections.abc import Iterable, Iterator

import pyarrow as pa
import pyarrow.fs
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import workspace_dir
from .common import saved, text_of

DICTIONARY_FRAME = 0x184D2A5D
FRAME = 0xFD2FB528
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
DATE = "2024-01-01T00:00:00Z"
#: Payload bytes after which an archive is closed, and those that its dictionary is trained on.
ARCHIVE_BYTES, SAMPLE_BYTES, DICTIONARY_BYTES = 64 << 20, 1 << 20, 16 << 10
READ_BYTES = 1 << 20
RECORDS = "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, payload binary"


def record_id(page_id: int | None) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def _page_of(value: str) -> int | None:
    number = value.removeprefix("<urn:page:").removesuffix(">")
    return int(number) if number else None


def build_record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None = None) -> bytes:
    """One WARC record: a response with its payload, or a revisit that names the record which holds it."""
    revisit = refers_to is not None
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    if not revisit:
        block += payload
    target = "".join(c if " " < c < "\x7f" else "".join(f"%{b:02X}" for b in c.encode()) for c in url or "")
    head = [
        "WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}", f"WARC-Record-ID: {record_id(page_id)}", f"WARC-Date: {DATE}",
        *([f"WARC-Target-URI: {target}"] if url is not None else []), f"WARC-Payload-Digest: sha256:{digest}",
        *([f"WARC-Refers-To: {record_id(refers_to)}", f"WARC-Profile: {REVISIT_PROFILE}"] if revisit else []),
        "Content-Type: application/http;msgtype=response", f"Content-Length: {len(block)}",
    ]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def _fields(lines: list[bytes]) -> dict[str, str]:
    pairs = [line.decode().partition(":") for line in lines]
    if any(not colon for _, colon, _ in pairs):
        raise ValueError("a header line has no colon")
    return {name.lower(): value.strip() for name, _, value in pairs}


def parse_record(record: bytes) -> tuple:
    """The values of a record in the order of ``RECORDS``. A wrong header, length or digest is a ValueError."""
    head, found, rest = record.partition(b"\r\n\r\n")
    version, *lines = head.split(b"\r\n")
    if not found or not version.startswith(b"WARC/1."):
        raise ValueError("not a WARC record")
    fields = _fields(lines)
    length, kind = int(fields["content-length"]), fields["warc-type"]
    if len(rest) != length + 4 or not rest.endswith(b"\r\n\r\n"):
        raise ValueError(f"the block has {len(rest) - 4} bytes, its header says {length}")
    http, found, payload = rest[:length].partition(b"\r\n\r\n")
    if kind not in ("response", "revisit") or not found:
        raise ValueError(f"a {kind} record without an HTTP response")
    size, digest = int(_fields(http.split(b"\r\n")[1:])["content-length"]), fields["warc-payload-digest"].removeprefix("sha256:")
    if kind == "response" and (len(payload) != size or hashlib.sha256(payload).hexdigest() != digest):
        raise ValueError("the payload does not match its length or digest")
    refers_to = _page_of(fields["warc-refers-to"]) if kind == "revisit" else None
    return _page_of(fields["warc-record-id"]), fields.get("warc-target-uri"), kind, refers_to, size, digest, payload if kind == "response" else None


def train_dictionary(payloads: list[bytes]) -> bytes:
    """A dictionary from some records, empty if they are too few or too short to train one."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, payloads, k=64, d=8).as_bytes()
    except zstandard.ZstdError:
        return b""


def write_archive(out, records: Iterable[bytes], dictionary: bytes) -> None:
    out.write(struct.pack("<II", DICTIONARY_FRAME, len(dictionary)) + dictionary)
    packer = zstandard.ZstdCompressor(dict_data=zstandard.ZstdCompressionDict(dictionary) if dictionary else None, write_checksum=True)
    for record in records:
        out.write(packer.compress(record))


def read_archive(source) -> Iterator[bytes]:
    """The records of an archive, one frame at a time. A dictionary may itself be compressed, or absent."""
    head = source.read(8)
    dictionary = None
    if len(head) == 8 and struct.unpack("<I", head[:4])[0] == DICTIONARY_FRAME:
        size = struct.unpack("<I", head[4:])[0]
        content, head = source.read(size), b""
        if len(content) != size:
            raise ValueError("the dictionary frame is cut off")
        if content[:4] == struct.pack("<I", FRAME):
            content = zstandard.ZstdDecompressor().decompress(content)
        dictionary = zstandard.ZstdCompressionDict(content) if content else None
    opener, rest = zstandard.ZstdDecompressor(dict_data=dictionary), head
    while rest or (rest := source.read(READ_BYTES)):
        frame, record = opener.decompressobj(), []
        while not frame.eof:
            if not rest and not (rest := source.read(READ_BYTES)):
                raise ValueError("the last record is cut off")
            record.append(frame.decompress(rest))
            rest = frame.unused_data if frame.eof else b""
        yield b"".join(record)


def _open(path: str) -> tuple[pyarrow.fs.FileSystem, str]:
    return pyarrow.fs.FileSystem.from_uri(path if ":/" in path else f"file://{path}")


def _write(batches: Iterable[pa.RecordBatch], folder: str) -> Iterator[pa.RecordBatch]:
    """Writes the rows of a partition to archives of a bounded size and names them. Only finished tasks name theirs."""
    rows = (row for batch in batches for row in batch.to_pylist())
    more = next(rows, None)
    while more:
        path, first, size = f"{folder}/{uuid.uuid4().hex}.warc.zst", [], 0
        while more and size < SAMPLE_BYTES:
            first.append(more)
            size += len(more["payload"])
            more = next(rows, None)
        files, name = _open(path)
        count = len(first)

        def records() -> Iterator[bytes]:
            nonlocal more, size, count
            for row in first:
                yield build_record(**row)
            while more and size < ARCHIVE_BYTES:
                yield build_record(**more)
                size += len(more["payload"])
                count += 1
                more = next(rows, None)

        with files.open_output_stream(name) as out:
            write_archive(out, records(), train_dictionary([r["payload"] for r in first if r["refers_to"] is None]))
        yield pa.RecordBatch.from_pydict({"path": [path], "records": pa.array([count], pa.int64())})


def _read(batches: Iterable[pa.RecordBatch], with_payload: bool) -> Iterator[pa.RecordBatch]:
    names = [x.split()[0] for x in RECORDS.split(", ")]
    types = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.binary()]
    for path, expected in ((r["path"], r["records"]) for batch in batches for r in batch.to_pylist()):
        files, name = _open(path)
        with files.open_input_stream(name) as source:
            rows, held, seen = [], 0, 0
            for record in read_archive(source):
                row = parse_record(record)
                rows.append(row if with_payload else (*row[:-1], None))
                held, seen = held + len(record) * with_payload + 200, seen + 1
                if held > 8 << 20:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)
                    rows, held = [], 0
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)
            if seen != expected:
                raise ValueError(f"{path} holds {seen} of {expected} records")


def write_archives(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html", least_bytes: int = 100) -> DataFrame:
    """Writes a record per row and returns the archives, one row (path, records) each.

    The payload is the html in UTF-8; null is an empty one. Of equal payloads of at least ``least_bytes`` bytes the row
    with the smallest id is the response and all rows with other ids are revisits of it; shorter payloads are always responses, and
    so are rows without an id. Repeated rows are records of their own. A null url leaves its header out, and characters
    that a header can't hold are percent-encoded. An empty table gives no archives.
    """
    spark = pages.sparkSession
    rows = pages.select(F.col(id_col).cast("long").alias("page_id"), F.col(url_col).alias("url"), F.encode(text_of(html_col), "UTF-8").alias("payload"))
    rows = rows.withColumn("digest", F.sha2("payload", 256))
    marks = saved(rows.where((F.octet_length("payload") >= least_bytes) & F.col("page_id").isNotNull()).select("page_id", "digest"))
    firsts = marks.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.count("*").alias("n")).where("n > 1")
    revisits = marks.join(firsts, "digest").where("page_id != refers_to").select("page_id", "digest", "refers_to").distinct()
    folder = workspace_dir(spark, "archives")
    told = rows.join(revisits, ["page_id", "digest"], "left").select("page_id", "url", "payload", "digest", "refers_to")
    return saved(told.mapInArrow(lambda batches: _write(batches, folder), "path string, records long"))


def read_archives(archives: DataFrame, with_payload: bool = True) -> DataFrame:
    """The records of the archives named by (path, records), each checked; see ``RECORDS`` for the columns.

    Length and digest of a revisit are those of the full payload, which only its response holds.
    """
    spread = archives.repartition(max(1, archives.count()), "path")
    return spread.mapInArrow(lambda batches: _read(batches, with_payload), RECORDS)
