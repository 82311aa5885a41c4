"""Web pages in WARC files, each record a Zstandard frame of its own.

An archive begins with a skippable frame that holds the compression dictionary, so a
record can be decoded without those before it. A payload that occurs more than once
is written with its first page; the other pages revisit that record. Spark writes the
archives to any file system it knows, and reads them back by whole files.
"""

from __future__ import annotations

import struct
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from hashlib import sha256
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.llm.expressions import shared_folder, stored
from staylens.sources.tables import read_table

#: Shorter payloads are written out again rather than referred to.
MIN_REVISIT_BYTES = 100
#: Compressed bytes from which on a task begins its next archive. An archive is read as one value.
ARCHIVE_BYTES = 32 << 20
#: Pages, and bytes of each, that the compression dictionary is made from. It affects sizes only.
SAMPLE_PAGES, SAMPLE_BYTES = 1000, 8 << 10
DICTIONARY_BYTES = 64 << 10

#: First bytes of frames: a dictionary, other skippable ones (the lowest of 16), and data.
DICTIONARY_FRAME, SKIPPABLE_FRAME, DATA_FRAME = 0x184D2A5D, 0x184D2A50, 0xFD2FB528
#: Ends every file that Spark's text writer makes. It is a skippable frame without content.
EMPTY_FRAME = "P*M\x18\x00\x00\x00\x00"

PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
REQUIRED = ("warc-record-id", "warc-type", "warc-date", "content-length")
RECORDS = (
    "record_id string, record_type string, url string, payload_bytes long, payload_digest string, "
    "refers_to string, fault string, payload binary"
)

_NO_ID = "00000000-0000-0000-0000-000000000000"
_HEAD_END = b"\r\n\r\n"


def record_id(page_id: int | None) -> str:
    """The UUID of a page's record, from which ``page_of`` gets the page back."""
    if page_id is None:
        return _NO_ID
    digits = f"{page_id % (1 << 64):016x}"
    return f"{digits[:8]}-{digits[8:12]}-8000-8000-00000000{digits[12:]}"


def page_of(record: Column) -> Column:
    """The page whose record has this UUID."""
    digits = F.concat(F.substring(record, 1, 8), F.substring(record, 10, 4), F.substring(record, 33, 4))
    return F.when(record != _NO_ID, F.conv(digits, 16, -10).cast("long"))


def warc_record(page_id: int | None, url: str | None, payload: bytes | None, size: int, digest: str, first: int | None, date: str) -> bytes:
    """A response with its payload, or without one a revisit of the page ``first``."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    block = http + (payload or b"")
    fields = {
        "WARC-Type": "revisit" if payload is None else "response",
        "WARC-Record-ID": f"<urn:uuid:{record_id(page_id)}>",
        "WARC-Date": date,
        "WARC-Target-URI": url and quote(url, safe="".join(map(chr, range(33, 127)))),
        "WARC-Payload-Digest": f"sha256:{digest}",
        "WARC-Profile": PROFILE if payload is None else None,
        "WARC-Refers-To": f"<urn:uuid:{record_id(first)}>" if payload is None else None,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    head = "WARC/1.1\r\n" + "".join(f"{name}: {value}\r\n" for name, value in fields.items() if value)
    return head.encode() + b"\r\n" + block + _HEAD_END


def trained_dictionary(samples: list[bytes]) -> bytes:
    """A compression dictionary for such payloads; empty if there are too few to learn from."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except zstandard.ZstdError:
        return b""


def write_archives(pages: DataFrame, folder: str, archive_bytes: int = ARCHIVE_BYTES) -> None:
    """Write a record for every row of ``pages`` (page_id, url, html) to archives in the new ``folder``.

    The payload is the html in UTF-8; a missing one is empty. Of equal payloads of
    at least MIN_REVISIT_BYTES, the smallest page_id's is written and the others
    revisit it. Rows that repeat that page_id are written too. Other columns are
    ignored. An empty table gives no record.
    """
    text = F.coalesce("html", F.lit(""))
    given = pages.select(
        F.col("page_id").cast("long").alias("page_id"), "url", text.alias("html"), F.octet_length(text).alias("size"), F.sha2(text, 256).alias("digest")
    )
    # Stored, as Spark divides a payload that very many pages share only if neither side is still being grouped.
    repeated = stored(
        given.where(F.col("size") >= MIN_REVISIT_BYTES)
        .groupBy("digest")
        .agg(F.min("page_id").alias("first"), F.count("*").alias("pages"))
        .where("pages > 1 AND first IS NOT NULL")
        .select("digest", "first")
    )
    revisits = F.col("first").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("first"))
    rows = given.join(repeated, "digest", "left").withColumn("html", F.when(~revisits, F.col("html")))

    sample = given.select(F.substring("html", 1, SAMPLE_BYTES).alias("html")).limit(SAMPLE_PAGES).collect()
    dictionary = trained_dictionary([row["html"].encode() for row in sample])
    shared = pages.sparkSession.sparkContext.broadcast(dictionary)
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        start = struct.pack("<II", DICTIONARY_FRAME, len(shared.value)) + shared.value if shared.value else b""
        known = zstandard.ZstdCompressionDict(shared.value) if shared.value else None
        compressor = zstandard.ZstdCompressor(dict_data=known, write_checksum=True)
        archive = bytearray(start)

        def finished() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([bytes(archive)], pa.binary())], ["archive"])

        for batch in batches:
            payloads = batch["html"].cast(pa.binary())
            columns = [batch[name].to_pylist() for name in ("page_id", "url", "size", "digest", "first")]
            for payload, page_id, url, size, digest, first in zip(payloads, *columns):
                archive += compressor.compress(warc_record(page_id, url, payload.as_py(), size, digest, first, date))
                if len(archive) >= archive_bytes:
                    yield finished()
                    archive = bytearray(start)
        if len(archive) > len(start):
            yield finished()

    archives = rows.select("page_id", "url", "html", "size", "digest", "first").mapInArrow(pack, "archive binary")
    # A row is a whole archive, and each goes to a file of its own.
    writer = archives.select(F.col("archive").cast("string")).write.option("lineSep", EMPTY_FRAME).option("maxRecordsPerFile", 1)
    writer.text(folder)


def _frame_end(archive: memoryview, at: int) -> int:
    """Where the frame that begins at ``at`` ends, by the sizes of its blocks."""
    head = bytes(archive[at : at + 18])
    end, last = at + zstandard.frame_header_size(head), False
    while not last:
        if end + 3 > len(archive):
            raise ValueError("cut off")
        block = int.from_bytes(archive[end : end + 3], "little")
        last, repeated = block & 1, block >> 1 & 3 == 1
        end += 3 + (1 if repeated else block >> 3)
    end += 4 * zstandard.get_frame_parameters(head).has_checksum
    if end > len(archive):
        raise ValueError("cut off")
    return end


def decoded_frames(archive: bytes) -> Iterator[bytes | None]:
    """Each record of an archive, None for one that can't be decoded.

    If a frame's bounds can't be read, nothing after it can be found, and it is the last.
    """
    view, at, decompressor = memoryview(archive), 0, zstandard.ZstdDecompressor()
    while at < len(view):
        magic, size = struct.unpack("<II", bytes(view[at : at + 8]).ljust(8, b"\0"))
        if magic & ~15 == SKIPPABLE_FRAME:
            content = bytes(view[at + 8 : at + 8 + size])
            if magic == DICTIONARY_FRAME and at == 0:
                if content[:4] == DATA_FRAME.to_bytes(4, "little"):  # a dictionary may be compressed itself
                    content = zstandard.ZstdDecompressor().decompressobj().decompress(content)
                decompressor = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(content))
            at += 8 + size
            continue
        try:
            end = _frame_end(view, at)
        except (ValueError, zstandard.ZstdError):
            yield None
            return
        try:
            yield decompressor.decompressobj().decompress(view[at:end])
        except zstandard.ZstdError:
            yield None
        at = end


def _fields(head: bytes) -> dict[str, str]:
    lines = head.decode("utf-8", "replace").split("\r\n")[1:]
    return {name.strip().lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}


def parsed_record(record: bytes | None) -> dict:
    """A record's fields and payload, and its first ``fault``, or None if it is sound."""
    if record is None:
        return {"fault": "frame"}
    head, _, rest = record.partition(_HEAD_END)
    fields = _fields(head)
    uuid_of = lambda name: fields[name].removeprefix("<urn:uuid:").removesuffix(">") if name in fields else None
    found = {"record_id": uuid_of("warc-record-id"), "record_type": fields.get("warc-type"), "url": fields.get("warc-target-uri")}
    if not head.startswith((b"WARC/1.0\r\n", b"WARC/1.1\r\n")):
        return found | {"fault": "version"}
    if any(not fields.get(name) for name in REQUIRED) or not fields["content-length"].isdecimal():
        return found | {"fault": "header"}
    size = int(fields["content-length"])
    if len(rest) != size + len(_HEAD_END) or not rest.endswith(_HEAD_END):
        return found | {"fault": "length"}
    payload = rest[:size]
    if not fields.get("content-type", "").startswith("application/http"):
        return found | {"payload": payload, "payload_bytes": size, "payload_digest": sha256(payload).hexdigest()}

    http, _, payload = payload.partition(_HEAD_END)
    length = _fields(http).get("content-length", str(len(payload)))
    digest = fields.get("warc-payload-digest", "").removeprefix("sha256:")
    found |= {"payload_bytes": int(length) if length.isdecimal() else None, "payload_digest": digest, "refers_to": uuid_of("warc-refers-to")}
    if found["record_type"] == "revisit":
        return found | ({} if found["refers_to"] and digest else {"fault": "header"})
    found["payload"] = payload
    if found["payload_bytes"] != len(payload):
        return found | {"fault": "length"}
    return found | ({} if digest in ("", sha256(payload).hexdigest()) else {"fault": "digest"})


def read_archives(spark: SparkSession, folder: str, payloads: bool = True) -> DataFrame:
    """Every record of the archives in ``folder``, with its payload unless ``payloads`` is false.

    ``fault`` is NULL for a sound record. Otherwise it names what is broken: the
    'frame', the 'version', a 'header', a 'length' or the 'digest'. Revisits have
    the length and digest of the payload that they refer to, and no payload.
    """
    names = [field.split()[0] for field in RECORDS.split(", ")]
    schema = pa.schema([(n, pa.binary() if n == "payload" else pa.int64() if n == "payload_bytes" else pa.string()) for n in names])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for archive in batch["content"]:
                part, size = [], 0
                for frame in decoded_frames(archive.as_py()):
                    record = parsed_record(frame)
                    if not payloads:
                        record.pop("payload", None)
                    part.append(record)
                    size += len(record.get("payload") or b"") + 1000
                    if size >= ARCHIVE_BYTES:
                        yield pa.RecordBatch.from_pylist(part, schema)
                        part, size = [], 0
                yield pa.RecordBatch.from_pylist(part, schema)

    return spark.read.format("binaryFile").load(folder).select("content").mapInArrow(read, RECORDS)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages in a new shared folder, and return what the archives say of each."""
    folder = f"{shared_folder(spark)}/web-archive-{uuid.uuid4().hex}"
    write_archives(read_table(spark, data_dir, "pages"), folder)
    return read_archives(spark, folder, payloads=False).select(
        page_of(F.col("record_id")).alias("page_id"), "payload_bytes", "payload_digest", "record_type", page_of(F.col("refers_to")).alias("refers_to"), "fault"
    )
