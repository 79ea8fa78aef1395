"""Web archives with a dictionary: WARC records compressed one by one with Zstandard.

Each archive trains a dictionary on records of its own and stores it in a leading skippable
frame, so that every record is a small frame that can be read alone and still compresses well.
"""

from __future__ import annotations

import hashlib
import struct
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeforge.llm.store import write_file

#: Magic number of the skippable frame that holds a dictionary.
DICTIONARY_FRAME = 0x184D2A5D
DICTIONARY_BYTES = 64 << 10
#: The dictionary learns from the first records of an archive, up to this many bytes.
SAMPLE_BYTES = 4 << 20
#: An archive is closed once it holds this many bytes of records.
ARCHIVE_BYTES = 32 << 20
LEVEL = 3
RECORD = "urn:x-page:"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _header(lines: dict[str, str]) -> bytes:
    return "".join(f"{k}: {v}\r\n" for k, v in lines.items()).encode() + b"\r\n"


def make_record(page_id: int, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One WARC record; a revisit keeps the HTTP header of its payload but not the payload."""
    http = b"HTTP/1.1 200 OK\r\n" + _header({"Content-Type": "text/html; charset=utf-8", "Content-Length": str(len(payload))})
    block = http if refers_to is not None else http + payload
    address = "".join(f"%{ord(c):02X}" if c < "!" or c == "\x7f" else c for c in url or f"{RECORD}{page_id}")
    lines = {"WARC-Type": "response" if refers_to is None else "revisit", "WARC-Record-ID": f"<{RECORD}{page_id}>",
             "WARC-Date": date, "WARC-Target-URI": address,
             "WARC-Payload-Digest": f"sha256:{hashlib.sha256(payload).hexdigest()}"}
    if refers_to is not None:
        lines |= {"WARC-Refers-To": f"<{RECORD}{refers_to}>", "WARC-Profile": REVISIT_PROFILE}
    lines |= {"Content-Type": "application/http; msgtype=response", "Content-Length": str(len(block))}
    return b"WARC/1.1\r\n" + _header(lines) + block + b"\r\n\r\n"


def make_archive(records: list[bytes]) -> Iterator[bytes]:
    """The parts of an archive: the dictionary's frame, then a frame for each record."""
    sample, size = [], 0
    for record in records:
        if size >= SAMPLE_BYTES:
            break
        sample.append(record[: SAMPLE_BYTES - size])
        size += len(sample[-1])
    try:
        dictionary = zstandard.train_dictionary(min(DICTIONARY_BYTES, max(1024, size // 10)), sample).as_bytes()
    except zstandard.ZstdError:  # too few or too uniform records to learn from: they are the dictionary themselves
        dictionary = b"".join(sample)[-DICTIONARY_BYTES:]
    yield struct.pack("<II", DICTIONARY_FRAME, len(dictionary)) + dictionary
    compressor = zstandard.ZstdCompressor(level=LEVEL, dict_data=zstandard.ZstdCompressionDict(dictionary))
    for record in records:
        yield compressor.compress(record)


def read_archive(content: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header lines and block of each record of an archive."""
    magic, size = struct.unpack_from("<II", content)
    if magic != DICTIONARY_FRAME:
        raise ValueError("the archive doesn't begin with a dictionary")
    dictionary = zstandard.ZstdCompressionDict(content[8 : 8 + size])
    with zstandard.ZstdDecompressor(dict_data=dictionary).stream_reader(
            memoryview(content)[8 + size :], read_across_frames=True) as stream:
        waiting = b""

        def more() -> bytes:
            part = stream.read(1 << 20)
            if not part:
                raise ValueError("the archive ends within a record")
            return part

        while waiting or (waiting := stream.read(1 << 20)):
            while (end := waiting.find(b"\r\n\r\n")) < 0:
                waiting += more()
            lines = dict(x.split(": ", 1) for x in waiting[:end].decode().split("\r\n")[1:])
            start, length = end + 4, int(lines["Content-Length"])
            parts = [waiting]
            have = len(waiting)
            while have < start + length + 4:
                parts.append(more())
                have += len(parts[-1])
            waiting = b"".join(parts)
            yield lines, waiting[start : start + length]
            waiting = waiting[start + length + 4 :]


def _revisits(pages: DataFrame, least_bytes: int) -> DataFrame:
    """Pages with refers_to: the smallest page_id of an equal payload, where it is another page."""
    keyed = pages.withColumn("html", F.coalesce("html", F.lit(""))).withColumn("digest", F.sha2("html", 256))
    firsts = (keyed.where(F.octet_length("html") >= least_bytes).groupBy("digest")
              .agg(F.min("page_id").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n"))
    return (keyed.join(firsts, "digest", "left")
            .select("page_id", "url", "html", F.when(F.col("first") != F.col("page_id"), F.col("first")).alias("refers_to")))


def write_archives(pages: DataFrame, folder: str, date: str, least_bytes: int = 100) -> int:
    """Archive ``pages`` (page_id, url, html) below ``folder`` and return the number of records.

    Of pages with equal payloads of at least ``least_bytes``, the one with the smallest page_id
    is a response and the others revisit it; every other page is a response. A null html is an
    empty payload, a page without a url gets its record id as address. ``date`` is the
    WARC-Date. Pages are written in the order of page_id within a task, so a task that runs
    again writes the same files.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, number, records, size, total = TaskContext.get().partitionId(), 0, [], 0, 0

        def close() -> None:
            write_file(f"{folder}/pages-{part:06}-{number:04}.warc.zst", *make_archive(records))

        for batch in batches:
            for page_id, url, html, refers_to in zip(*(batch.column(k) for k in range(4)), strict=True):
                record = make_record(page_id.as_py(), url.as_py(), html.as_py().encode(), refers_to.as_py(), date)
                records.append(record)
                size += len(record)
                total += 1
                if size >= ARCHIVE_BYTES:
                    close()
                    number, records, size = number + 1, [], 0
        if records:
            close()
        yield pa.RecordBatch.from_arrays([pa.array([total])], ["records"])

    return (_revisits(pages.select("page_id", "url", "html"), least_bytes).sortWithinPartitions("page_id")
            .mapInArrow(run, "records long").agg(F.sum("records")).first()[0] or 0)


RECORDS = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()),
                     ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("payload", pa.binary())])


def read_archives(spark: SparkSession, folder: str, payloads: bool = True) -> DataFrame:
    """All records below ``folder``: page_id, url, record_type, refers_to, payload_bytes,
    payload_digest (SHA-256 in hex) and payload.

    Size and digest of a response are taken from its payload; a revisit has none (null) and
    carries those of the payload it repeats. Without ``payloads``, the payload is always null.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column(0):
                rows = []
                for lines, block in read_archive(content.as_py()):
                    http, _, payload = block.partition(b"\r\n\r\n")
                    kind, digest = lines["WARC-Type"], lines["WARC-Payload-Digest"].removeprefix("sha256:")
                    length = int(http.rpartition(b"Content-Length: ")[2])
                    if kind == "response":
                        length, found = len(payload), hashlib.sha256(payload).hexdigest()
                        if found != digest:
                            raise ValueError(f"record {lines['WARC-Record-ID']} doesn't match its digest")
                    refers_to = lines.get("WARC-Refers-To")
                    rows.append((int(lines["WARC-Record-ID"][len(RECORD) + 1 : -1]), lines["WARC-Target-URI"], kind,
                                 refers_to and int(refers_to[len(RECORD) + 1 : -1]), length, digest,
                                 payload if payloads and kind == "response" else None))
                columns = [pa.array(c, f.type) for c, f in zip(zip(*rows, strict=True), RECORDS, strict=True)]
                yield pa.RecordBatch.from_arrays(columns, schema=RECORDS)

    return (spark.read.format("binaryFile").load(folder).select("content")
            .mapInArrow(run, "page_id long, url string, record_type string, refers_to long, payload_bytes long,"
                             " payload_digest string, payload binary"))
