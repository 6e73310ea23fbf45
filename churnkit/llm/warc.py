"""Write and read web archives (WARC 1.1) compressed with Zstandard.

An archive starts with a skippable frame that holds the compression dictionary,
followed by one Zstandard frame per record, so that single records can be read.
Of records with equal payloads only the first stores it; the others are
``revisit`` records that refer to it and keep the HTTP header alone.

Archives are written by Spark's text writer with an empty skippable frame between
records, and so reach every file system that Spark reaches.  The reader takes any
archive of this form.  It checks the frames, the WARC header, the length of the
block and the payload's digest, and reports a damaged record in the column
``error`` instead of failing.
"""

from __future__ import annotations

import base64
import hashlib
import struct
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnkit.llm.text_arrays import pieces_of

DICTIONARY_FRAME = 0x184D2A5D
SKIPPABLE = range(0x184D2A50, 0x184D2A60)
ZSTD_FRAME = 0xFD2FB528
#: An empty skippable frame; all its bytes are ASCII, so a text writer can put it between records.
SEPARATOR = struct.pack("<II", 0x184D2A50, 0)
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
MANDATORY = ("WARC-Type", "WARC-Record-ID", "WARC-Date", "Content-Length")
RECORD = "archive string, record_id string, target_uri string, record_type string, refers_to string, payload_bytes long, payload_digest string, payload binary, error string"
ARROW_RECORD = pa.schema(
    [
        *((n, pa.string()) for n in ("archive", "record_id", "target_uri", "record_type", "refers_to")),
        ("payload_bytes", pa.int64()),
        ("payload_digest", pa.string()),
        ("payload", pa.binary()),
        ("error", pa.string()),
    ]
)


def mark_revisits(records: DataFrame, min_bytes: int = 100) -> DataFrame:
    """``records`` (record_id, target_uri, payload) with their digest, type and
    the record that they repeat.

    Records with equal payloads of ``min_bytes`` or more are one group; the
    smallest record_id is its response.  A null payload is empty.
    """
    records = records.select("record_id", "target_uri", F.coalesce("payload", F.lit(b"")).alias("payload"))
    records = records.withColumn("payload_digest", F.sha2("payload", 256))
    groups = (
        records.where(F.octet_length("payload") >= min_bytes)
        .groupBy("payload_digest")
        .agg(F.min("record_id").alias("first"), F.count("*").alias("n"))
        .where("n > 1")
        .drop("n")
    )
    refers = F.when(F.col("first") != F.col("record_id"), F.col("first"))
    return records.join(groups, "payload_digest", "left").select(
        "record_id", "target_uri", "payload", "payload_digest", refers.alias("refers_to")
    )


def train_dictionary(samples: list[bytes], size: int = 1 << 16) -> bytes:
    """A compression dictionary; with too few samples, their bytes themselves."""
    try:
        return zstandard.train_dictionary(size, samples).as_bytes()
    except (zstandard.ZstdError, ValueError):
        return b"".join(samples)[-size:] or b"WARC/1.1\r\n"


def header_line(name: str, value: str) -> str:
    return f"{name}: {' '.join(value.split())}\r\n"


def record_bytes(row: dict, date: str) -> bytes:
    payload, refers = row["payload"], row["refers_to"]
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers is not None else http + payload
    name = f"<urn:record:{row['record_id']}>"
    head = "WARC/1.1\r\n" + header_line("WARC-Type", "response" if refers is None else "revisit")
    head += header_line("WARC-Record-ID", name) + header_line("WARC-Date", date)
    head += header_line("WARC-Target-URI", row["target_uri"] or name)
    head += header_line("WARC-Payload-Digest", f"sha256:{row['payload_digest']}")
    if refers is not None:
        head += header_line("WARC-Profile", PROFILE) + header_line("WARC-Refers-To", f"<urn:record:{refers}>")
    head += header_line("Content-Type", "application/http; msgtype=response") + header_line("Content-Length", str(len(block)))
    return head.encode() + b"\r\n" + block + b"\r\n\r\n"


def write_archives(records: DataFrame, path: str, dictionary: bytes, date: str = "2000-01-01T00:00:00Z", archive_bytes: int = 1 << 27) -> None:
    """Write the result of ``mark_revisits`` to a new folder.  Each of its partitions
    becomes one archive, or several of about ``archive_bytes`` at most."""
    rows = 32

    def frames(batches):
        held = zstandard.ZstdCompressionDict(dictionary)
        compressor = zstandard.ZstdCompressor(level=3, dict_data=held, write_checksum=True)
        lead = struct.pack("<II", DICTIONARY_FRAME, len(dictionary)) + dictionary
        out, size, written = [], 0, 0
        for batch in batches:
            for part in pieces_of(batch, "payload"):
                for row in part.to_pylist():
                    frame = compressor.compress(record_bytes(row, date))
                    if out and size + len(frame) > archive_bytes // rows:
                        yield joined(out, lead if written % rows == 0 else b"")
                        out, size, written = [], 0, written + 1
                    out.append(frame)
                    size += len(frame)
        if out:
            yield joined(out, lead if written % rows == 0 else b"")

    def joined(out, lead):
        return pa.RecordBatch.from_arrays([pa.array([lead + SEPARATOR.join(out)], pa.binary())], names=["frames"])

    framed = records.mapInArrow(frames, "frames binary").select(F.col("frames").cast("string").alias("value"))
    framed.write.option("lineSep", SEPARATOR.decode()).option("maxRecordsPerFile", rows).text(path)


def frame_end(data: memoryview, at: int) -> int:
    """Where the Zstandard frame that starts at ``at`` ends: its header says how
    long it is, and each block has its size in front."""
    flags = data[at + 4]
    single = flags >> 5 & 1
    end = at + 5 + (not single) + (0, 1, 2, 4)[flags & 3] + ((1 if single else 0), 2, 4, 8)[flags >> 6]
    last = 0
    while not last:
        if end + 3 > len(data):
            raise ValueError("the archive ends inside a frame")
        block = int.from_bytes(data[end : end + 3], "little")
        last, kind, size = block & 1, block >> 1 & 3, block >> 3
        end += 3 + (1 if kind == 1 else size)
    end += 4 * (flags >> 2 & 1)
    if end > len(data):
        raise ValueError("the archive ends inside a frame")
    return end


def frames_of(data: memoryview) -> Iterator[tuple[int, memoryview]]:
    """Magic number and bytes of each frame (for a skippable one, its content)."""
    at = 0
    while at < len(data):
        if at + 8 > len(data):
            raise ValueError("the archive ends inside a frame")
        magic, size = struct.unpack_from("<II", data, at)
        if magic in SKIPPABLE:
            if at + 8 + size > len(data):
                raise ValueError("the archive ends inside a frame")
            yield magic, data[at + 8 : at + 8 + size]
            at += 8 + size
        elif magic == ZSTD_FRAME:
            end = frame_end(data, at)
            yield magic, data[at:end]
            at = end
        else:
            raise ValueError(f"no Zstandard frame at byte {at}")


def fields(head: bytes) -> dict[str, str]:
    lines = head.decode("utf-8", "replace").split("\r\n")[1:]
    return {n.strip().lower(): v.strip() for n, _, v in (line.partition(":") for line in lines)}


def name_of(value: str | None) -> str | None:
    return value and value.strip("<>").removeprefix("urn:record:")


def matches_digest(content: bytes, stated: str) -> bool:
    """Whether ``stated`` (algorithm, colon, and the digest in hex or Base32) is the digest
    of ``content``.  An algorithm that isn't known here can't be checked and counts as right."""
    algorithm, _, value = stated.partition(":")
    if algorithm.lower().replace("-", "") not in ("md5", "sha1", "sha256", "sha384", "sha512"):
        return True
    own = hashlib.new(algorithm.lower().replace("-", ""), content).digest()
    return value.lower() == own.hex() or value.upper().rstrip("=") == base64.b32encode(own).decode().rstrip("=")


def parse_record(raw: bytes) -> dict:
    """The record's columns; raises ValueError if it is damaged.

    The payload of an HTTP message is its body, that of any other record its whole block.
    """
    head, blank, rest = raw.partition(b"\r\n\r\n")
    if not head.startswith(b"WARC/1.") or not blank:
        raise ValueError("no WARC header")
    own = fields(head)
    if missing := [n for n in MANDATORY if n.lower() not in own]:
        raise ValueError(f"missing {', '.join(missing)}")
    if not own["content-length"].isdigit() or len(rest) != int(own["content-length"]) + 4 or not rest.endswith(b"\r\n\r\n"):
        raise ValueError("the block has another length than its header says")
    block = payload = rest[:-4]
    length = ""
    if own.get("content-type", "").lower().startswith("application/http"):
        http, _, payload = block.partition(b"\r\n\r\n")
        length = fields(http).get("content-length", "")
    digest, revisit = own.get("warc-payload-digest", ""), own["warc-type"] == "revisit"
    whole = not revisit and "warc-truncated" not in own
    if whole and payload and length.isdigit() and int(length) != len(payload):
        raise ValueError("the payload has another length than its header says")
    if whole and not matches_digest(payload, digest):
        raise ValueError("the payload doesn't match its digest")
    if not matches_digest(block, own.get("warc-block-digest", "")):
        raise ValueError("the block doesn't match its digest")
    return {
        "record_id": name_of(own["warc-record-id"]),
        "target_uri": own.get("warc-target-uri"),
        "record_type": own["warc-type"],
        "refers_to": name_of(own.get("warc-refers-to")),
        "payload_bytes": int(length) if revisit and length.isdigit() else len(payload),
        "payload_digest": digest.removeprefix("sha256:") or None,
        "payload": None if revisit else payload,
    }


def archive_records(name: str, content: bytes) -> Iterator[dict]:
    """Every record of an archive, or what is wrong with it."""
    decompressor = zstandard.ZstdDecompressor()
    try:
        for k, (magic, frame) in enumerate(frames_of(memoryview(content))):
            if magic == DICTIONARY_FRAME and k == 0:
                held = bytes(frame)
                if held[:4] == struct.pack("<I", ZSTD_FRAME):
                    held = zstandard.ZstdDecompressor().decompressobj().decompress(held)
                decompressor = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(held))
            elif magic == ZSTD_FRAME:
                try:
                    yield {"archive": name, **parse_record(decompressor.decompressobj().decompress(frame))}
                except (ValueError, zstandard.ZstdError) as error:
                    yield {"archive": name, "error": str(error)}
    except ValueError as error:
        yield {"archive": name, "error": str(error)}


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """All records of the archives in a folder, one row each (see ``RECORD``)."""

    def records(batches):
        for batch in batches:
            for i in range(batch.num_rows):
                rows, held = [], 0
                for row in archive_records(batch.column(0)[i].as_py(), batch.column(1)[i].as_py()):
                    rows.append(row)
                    held += len(row.get("payload") or b"")
                    if held > 1 << 21:
                        yield pa.RecordBatch.from_pylist(rows, ARROW_RECORD)
                        rows, held = [], 0
                yield pa.RecordBatch.from_pylist(rows, ARROW_RECORD)

    return spark.read.format("binaryFile").load(path).select("path", "content").mapInArrow(records, RECORD)
