"""Converting legacy ARC web archives to WARC.

An ARC file is a row of records: a header line, so many bytes as its last field
declares, and a line feed. The record that describes the file names the version
and, with it, the fields of the header lines that follow. The converter gives
every record the identifiers, times, types and digests that WARC asks for, and
turns repeats of a payload into revisit records that refer to the first.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm.rows import join_one
from fleetlens.session import cut_lineage

FIELDS = {b"1": ("url", "ip", "date", "type", "length"),
          b"2": ("url", "ip", "date", "type", "status", "checksum", "location", "offset", "filename", "length")}
PAGE_HEADER = b"X-Page-Id"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def unzipped(content: bytes) -> bytes:
    """A file's bytes, decompressed if it is a row of gzip members."""
    return gzip.GzipFile(fileobj=io.BytesIO(content)).read() if content[:2] == b"\x1f\x8b" else content


def read_arc(content: bytes) -> Iterator[tuple[int, dict[str, str], bytes]]:
    """Place, header fields and block of each record of an ARC file, without those that
    describe the file. Raises ValueError where a record is cut off."""
    content, at, version = unzipped(content), 0, b"1"
    while at < len(content):
        if content[at:at + 1] == b"\n":
            at += 1
            continue
        end = content.index(b"\n", at)
        line = content[at:end].split(b" ")
        about = line[0].startswith(b"filedesc:")
        length = int(line[-1])
        block = content[end + 1:end + 1 + length]
        if len(block) < length:
            raise ValueError(f"the record at {at} declares {length} bytes and has {len(block)}")
        if about:
            version = block[:block.index(b" ")]
        else:
            # A URL may hold spaces; the other fields may not.
            names = FIELDS[version]
            values = [b" ".join(line[:len(line) - len(names) + 1]), *line[len(line) - len(names) + 1:]]
            yield at, dict(zip(names, (v.decode("utf-8", "replace") for v in values))), block
        at = end + 1 + length


def _split_http(block: bytes) -> tuple[bytes, bytes]:
    """HTTP head, with the empty line after it, and payload. Other blocks are all payload."""
    head, gap, payload = block.partition(b"\r\n\r\n") if block.startswith(b"HTTP/") else (b"", b"", block)
    return head + gap, payload


def _header(head: bytes, name: bytes) -> bytes | None:
    for line in head.split(b"\r\n"):
        key, _, value = line.partition(b":")
        if key.strip().lower() == name.lower():
            return value.strip()
    return None


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _record_id(file: str, place: int) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{file}#{place}')}>"


def warc_record(record_id: str, fields: dict[str, str], block: bytes, refers_to: str | None) -> bytes:
    """A WARC record without the two empty lines that end it. ``refers_to`` is the record
    with the same payload; the block then is the HTTP head alone."""
    head, payload = _split_http(block)
    date = fields["date"].ljust(14, "0")[:14]
    lines = ["WARC/1.1", f"WARC-Type: {'revisit' if refers_to else 'response'}", f"WARC-Record-ID: {record_id}",
             f"WARC-Date: {date[:4]}-{date[4:6]}-{date[6:8]}T{date[8:10]}:{date[10:12]}:{date[12:]}Z",
             f"WARC-Target-URI: {fields['url']}", f"WARC-IP-Address: {fields['ip']}",
             f"WARC-Payload-Digest: sha1:{payload_digest(payload)}",
             f"Content-Type: {'application/http; msgtype=response' if head else fields['type']}"]
    if refers_to:
        lines += [f"WARC-Profile: {PROFILE}", f"WARC-Refers-To: {refers_to}"]
        block = head
    return "\r\n".join([*lines, f"Content-Length: {len(block)}", "", ""]).encode() + block


def read_warc(content: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields and block of each record of a WARC file."""
    content, at = unzipped(content), 0
    while at < len(content):
        end = content.index(b"\r\n\r\n", at)
        lines = content[at:end].decode().split("\r\n")[1:]
        fields = dict(line.split(": ", 1) for line in lines)
        size = int(fields["Content-Length"])
        yield fields, content[end + 4:end + 4 + size]
        at = end + 4 + size + 4


def convert_archives(spark: SparkSession, arc_path: str, warc_path: str) -> None:
    """Convert all files of a folder, ARC files of any name, zipped or not, to a new folder of WARC
    files. Names that start with a dot or an underscore are left out, as everywhere in Spark. Of records with equal
    payloads, empty ones included, the one with the smallest X-Page-Id, and then the
    first by file and place, is a response; the others are revisits."""
    files = spark.read.format("binaryFile").load(arc_path).select(
        F.element_at(F.split("path", "/"), -1).alias("file"), "content")

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file, content in zip(batch.column(0).to_pylist(), batch.column(1)):
                rows = []
                for place, _, block in read_arc(content.as_py()):
                    head, payload = _split_http(block)
                    page = _header(head, PAGE_HEADER)
                    rows.append({"file": file, "place": place, "page_id": int(page) if page else None,
                                 "digest": payload_digest(payload)})
                yield from pa.Table.from_pylist(rows, schema).to_batches()

    schema = pa.schema([("file", pa.string()), ("place", pa.int64()), ("page_id", pa.int64()), ("digest", pa.string())])
    seen = cut_lineage(files.mapInArrow(digests, "file string, place long, page_id long, digest string"))
    first = cut_lineage(seen.groupBy("digest").agg(F.min(F.struct(
        F.col("page_id").isNull().alias("unnamed"), "page_id", "file", "place")).alias("first"),
        F.count("*").alias("n")).filter("n > 1"))
    repeats = join_one(seen, first, "digest", "n").filter(
        "file != first.file or place != first.place").select("file", "place", "first.file", "first.place").toDF(
        "file", "place", "first_file", "first_place")

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file, content in zip(batch.column(0).to_pylist(), batch.column(1)):
                rows = [{"file": file, "place": place, "fields": list(fields.items()), "block": block}
                        for place, fields, block in read_arc(content.as_py())]
                yield from pa.Table.from_pylist(rows, blocks).to_batches(500)

    def written(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([warc_record(
                _record_id(r["file"], r["place"]), dict(r["fields"]), r["block"],
                r["first_file"] and _record_id(r["first_file"], r["first_place"])) for r in batch.to_pylist()],
                pa.binary())], ["record"])

    blocks = pa.schema([("file", pa.string()), ("place", pa.int64()), ("fields", pa.map_(pa.string(), pa.string())),
                        ("block", pa.binary())])
    parsed = files.mapInArrow(records, "file string, place long, fields map<string,string>, block binary")
    # The text writer puts out bytes as they are, and after each record the two empty lines.
    (parsed.join(repeats, ["file", "place"], "left").mapInArrow(written, "record binary")
     .select(F.col("record").cast("string")).write.option("lineSep", "\r\n\r\n").option("compression", "gzip")
     .option("maxRecordsPerFile", 2000).text(warc_path))


def read_archives(spark: SparkSession, warc_path: str) -> DataFrame:
    """The records of a folder of WARC files: page_id, payload_bytes, payload_digest,
    record_type and refers_to, the page_id of the response that a revisit refers to.
    Raises ValueError where a response's payload doesn't fit its digest."""
    schema = pa.schema([("record_id", pa.string()), ("page_id", pa.int64()), ("payload_bytes", pa.int64()),
                        ("payload_digest", pa.string()), ("record_type", pa.string()), ("refers_to_id", pa.string())])

    def parsed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column(0):
                rows = []
                for fields, block in read_warc(content.as_py()):
                    head, payload = _split_http(block)
                    page, digest = _header(head, PAGE_HEADER), fields["WARC-Payload-Digest"].removeprefix("sha1:")
                    revisit = fields["WARC-Type"] == "revisit"
                    if not revisit and payload_digest(payload) != digest:
                        raise ValueError(f"{fields['WARC-Record-ID']} is damaged")
                    rows.append((fields["WARC-Record-ID"], int(page) if page else None,
                                 int(_header(head, b"Content-Length") or 0) if revisit else len(payload), digest,
                                 fields["WARC-Type"], fields.get("WARC-Refers-To")))
                yield from pa.Table.from_pylist([dict(zip(schema.names, r)) for r in rows], schema).to_batches()

    found = cut_lineage(spark.read.format("binaryFile").load(warc_path)
                        .select("content").mapInArrow(parsed, "record_id string, page_id long, payload_bytes long, "
                                                      "payload_digest string, record_type string, refers_to_id string"))
    revisits = found.filter("refers_to_id is not null")
    responses = found.filter("record_type = 'response'").select(
        F.col("record_id").alias("refers_to_id"), F.col("page_id").alias("refers_to"))
    first = cut_lineage(revisits.groupBy("refers_to_id").agg(F.count("*").alias("n")).join(
        responses, "refers_to_id", "left"))
    return found.filter("refers_to_id is null").withColumn("refers_to", F.lit(None).cast("long")).unionByName(
        join_one(revisits, first, "refers_to_id", "n")).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
