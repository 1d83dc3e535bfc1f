"""Web pages in WARC archives compressed with Zstandard and a dictionary.

Each archive starts with a skippable frame that holds its dictionary, trained
on the first pages of the archive; every record follows as a frame of its
own, so a reader can start at any record. Pages with equal payloads are
stored once: the one with the smallest id is a ``response`` record and the
others are ``revisit`` records that name it and have no payload of their own.
Payloads under ``MIN_SHARED_BYTES`` are always stored.

The reader takes the dictionary from the leading frame, decodes frame by
frame, and checks each record's version line, its required headers, its
length and, for stored payloads, the digest.

A null payload is the empty one; a page without an address gets an empty
address. Pages without an id are responses of their own and refer to nothing.
Repeated rows are records of their own. An empty table gives no archives and
an empty result.
"""

from __future__ import annotations

import hashlib
import struct
import uuid
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabclassify.llm.storage import Workspace, file_system
from tabclassify.sources.tables import read_table

PAGES = "pages"
MIN_SHARED_BYTES = 100
DICTIONARY_MAGIC = 0x184D2A5D
FRAME_MAGIC = b"\x28\xb5\x2f\xfd"
DICTIONARY_BYTES = 64 * 1024
# A dictionary is trained on at most this many bytes of an archive's first pages.
TRAINING_BYTES = 4 * 1024 * 1024
ARCHIVE_BYTES = 256 * 1024 * 1024
LEVEL = 3
VERSION = b"WARC/1.1"
REQUIRED = ("WARC-Type", "WARC-Record-ID", "WARC-Date", "Content-Length")


def record_bytes(page: dict) -> bytes:
    """One page as a WARC record. Its date is that of the format's first day, as pages have none."""
    payload = b"" if page["refers_to"] is not None else page["payload"]
    headers = {
        "WARC-Type": page["record_type"],
        "WARC-Record-ID": f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, str(page['page_id']))}>",
        "WARC-Date": "1970-01-01T00:00:00Z",
        "WARC-Target-URI": (page["url"] or "").replace("\r", "%0D").replace("\n", "%0A"),
        "WARC-Payload-Digest": f"sha256:{page['digest']}",
        "Content-Type": "text/html",
        "Content-Length": len(payload),
        "X-Payload-Length": page["payload_bytes"],
    }
    if page["page_id"] is not None:
        headers["X-Page-ID"] = page["page_id"]
    if page["refers_to"] is not None:
        headers["WARC-Refers-To"] = f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, str(page['refers_to']))}>"
        headers["X-Refers-To-Page-ID"] = page["refers_to"]
    lines = [VERSION, *(f"{k}: {v}".encode() for k, v in headers.items())]
    return b"\r\n".join(lines) + b"\r\n\r\n" + payload + b"\r\n\r\n"


def parse_record(record: bytes) -> tuple[dict[str, str], bytes]:
    """Headers and payload of a record, or an error that names what is wrong with it."""
    head, found, rest = record.partition(b"\r\n\r\n")
    version, *lines = head.split(b"\r\n")
    if version != VERSION or not found:
        raise ValueError(f"not a WARC record: {version[:40]!r}")
    headers = dict(line.decode().split(": ", 1) for line in lines)
    if missing := [h for h in REQUIRED if h not in headers]:
        raise ValueError(f"record without {', '.join(missing)}")
    length = int(headers["Content-Length"])
    if len(rest) != length + 4 or rest[length:] != b"\r\n\r\n":
        raise ValueError(f"record of {len(rest) - 4} bytes where its header says {length}")
    payload = rest[:length]
    if headers["WARC-Type"] == "response":
        if headers.get("WARC-Payload-Digest") != f"sha256:{hashlib.sha256(payload).hexdigest()}":
            raise ValueError("payload does not match its digest")
    return headers, payload


def train_dictionary(samples: list[bytes]) -> bytes:
    """A dictionary for the samples, empty where they are too few to train one."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes() if len(samples) >= 8 else b""
    except zstandard.ZstdError:
        return b""


def write_archive(out, records: Iterator[bytes]) -> int:
    """Writes an archive to an open file and returns its number of records."""
    first, size = [], 0
    for record in records:
        first.append(record)
        size += len(record)
        if size >= TRAINING_BYTES:
            break
    trained = train_dictionary([r[:128 * 1024] for r in first])
    out.write(struct.pack("<II", DICTIONARY_MAGIC, len(trained)) + trained)
    compressor = zstandard.ZstdCompressor(level=LEVEL, dict_data=zstandard.ZstdCompressionDict(trained) if trained else None)
    count, written = 0, 0
    for record in (r for part in (first, records) for r in part):
        written += out.write(compressor.compress(record))
        count += 1
        if written >= ARCHIVE_BYTES:
            break
    return count


def read_archive(source) -> Iterator[tuple[dict[str, str], bytes]]:
    """Every record of an archive, read from an open file frame by frame."""
    magic, length = struct.unpack("<II", source.read(8))
    if magic != DICTIONARY_MAGIC:
        raise ValueError("the archive does not start with a dictionary")
    trained = source.read(length)
    decompressor = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(trained) if trained else None)
    rest = b""
    while rest or (rest := source.read(1 << 20)):
        frame, parts = decompressor.decompressobj(), []
        while not frame.eof:
            if not rest and not (rest := source.read(1 << 20)):
                raise ValueError("the archive ends inside a record")
            parts.append(frame.decompress(rest))
            rest = frame.unused_data if frame.eof else b""
        yield parse_record(b"".join(parts))


def with_record_types(pages: DataFrame, work: Workspace, id_col: str = "page_id", html: str = "html") -> DataFrame:
    """(page_id, url, payload, payload_bytes, digest, record_type, refers_to) of every page;
    revisits carry no payload."""
    payload = F.encode(F.coalesce(F.col(html), F.lit("")), "UTF-8")
    rows = pages.select(F.col(id_col).alias("page_id"), F.col("url"), payload.alias("payload")).select(
        "*", F.length("payload").cast("long").alias("payload_bytes"), F.sha2("payload", 256).alias("digest"))
    shared = rows.where((F.col("payload_bytes") >= MIN_SHARED_BYTES) & F.col("page_id").isNotNull())
    # Only payloads that occur twice or more take part in the join below.
    firsts = work.keep(shared.groupBy("digest").agg(F.min("page_id").alias("first"), F.count("*").alias("n"))
                       .where("n > 1").select("digest", "first"), "repeated").hint("merge")
    later = F.col("first") < F.col("page_id")
    return rows.join(firsts, "digest", "left").select(
        "page_id", "url", F.when(later, F.lit(b"")).otherwise(F.col("payload")).alias("payload"), "payload_bytes", "digest",
        F.when(later, "revisit").otherwise("response").alias("record_type"), F.when(later, F.col("first")).alias("refers_to"))


def _write(folder: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, plain = file_system(folder)
        fs.create_dir(plain, recursive=True)
        records = (record_bytes(page.as_py()) for batch in batches for page in batch.to_struct_array())
        while (first := next(records, None)) is not None:
            # A new name for each attempt: only archives that a finished task reports are read.
            path = f"part-{TaskContext.get().partitionId():05d}-{uuid.uuid4().hex}.warc.zst"
            with fs.open_output_stream(f"{plain}/{path}") as out:
                count = write_archive(out, (r for part in ((first,), records) for r in part))
            yield pa.RecordBatch.from_pydict({"path": [path], "n_records": pa.array([count], pa.int64())})
    return run


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Writes rows of ``with_record_types`` and returns the archives: path, n_records."""
    return pages.mapInArrow(_write(folder), "path string, n_records long")


def _read(folder: str, payloads: bool):
    schema = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()),
                        ("refers_to", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
                        *([("payload", pa.binary())] if payloads else [])])

    def row(headers: dict[str, str], payload: bytes) -> dict:
        number = lambda name: int(headers[name]) if name in headers else None
        return {"page_id": number("X-Page-ID"), "url": headers["WARC-Target-URI"], "record_type": headers["WARC-Type"],
                "refers_to": number("X-Refers-To-Page-ID"), "payload_bytes": number("X-Payload-Length"),
                "payload_digest": headers["WARC-Payload-Digest"].removeprefix("sha256:"), "payload": payload}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, plain = file_system(folder)
        for path in (p for batch in batches for p in batch.column(0).to_pylist()):
            with fs.open_input_stream(f"{plain}/{path}") as source:
                waiting, size = [], 0
                for headers, payload in read_archive(source):
                    waiting.append(row(headers, payload))
                    size += len(payload)
                    if size >= 8 << 20 or len(waiting) >= 1000:
                        yield pa.RecordBatch.from_pylist(waiting, schema)
                        waiting, size = [], 0
                if waiting:
                    yield pa.RecordBatch.from_pylist(waiting, schema)
    return run


def read_archives(archives: DataFrame, folder: str, payloads: bool = True) -> DataFrame:
    """Every record of the listed archives; revisits have an empty payload. All records are
    decoded and checked in full, and returned without their payloads if these are not wanted."""
    spread = archives.select("path").repartition(int(archives.sparkSession.conf.get("spark.sql.shuffle.partitions")), "path")
    return spread.mapInArrow(_read(folder, payloads), "page_id long, url string, record_type string, refers_to long, "
                             "payload_bytes long, payload_digest string" + ", payload binary" * payloads)


def web_archive(spark: SparkSession, root: str) -> DataFrame:
    """Writes all pages as archives and lists their records, read back."""
    work = Workspace(spark, "web_archive")
    folder = work.folder("archives")
    written = write_archives(with_record_types(read_table(spark, root, PAGES), work), folder)
    return read_archives(work.keep(written, "list"), folder, payloads=False).drop("url")
