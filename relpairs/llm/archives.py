"""Write pages as WARC archives and read archives back in parallel.

Archives are written and read through Spark's text source, so they may lie in any
store that Spark reaches.  Every record is a gzip member of its own.  A reading task
takes a byte range, looks for the first bytes of a member and owns what starts there.
"""

from __future__ import annotations

import base64
import zlib
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MAGIC = b"\x1f\x8b\x08"
IDENTICAL = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_EMPTY_MEMBER = zlib.compressobj(6, zlib.DEFLATED, 31).flush()


def gzip_member(data: bytes) -> bytes:
    """One gzip member that ends in a zero byte and has MAGIC at its start only."""
    for level in (6, 5, 7, 4, 8, 3, 9, 2, 1, 0):
        packer = zlib.compressobj(level, zlib.DEFLATED, 31)
        member = packer.compress(data) + packer.flush()
        if member.find(MAGIC, 1) < 0:
            break
    # The last byte is part of the length and not zero from 16 MB on.
    return member if member[-1] == 0 else member + _EMPTY_MEMBER


def warc_record(page_id, url, payload: bytes, digest: str, refers_to, date: str) -> bytes:
    """A response record, or a revisit record without payload if it refers to another page."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    block = http.encode() + (payload if refers_to is None else b"")
    head = {"WARC-Type": "response" if refers_to is None else "revisit",
            "WARC-Record-ID": f"<urn:page:{'' if page_id is None else page_id}>", "WARC-Date": date}
    if url is not None:
        head["WARC-Target-URI"] = "".join(c if c > " " else f"%{ord(c):02X}" for c in url)
    if refers_to is not None:
        head |= {"WARC-Refers-To": f"<urn:page:{refers_to}>", "WARC-Profile": IDENTICAL}
    head |= {"WARC-Payload-Digest": f"sha1:{digest}", "Content-Type": "application/http; msgtype=response",
             "Content-Length": str(len(block))}
    lines = "\r\n".join(["WARC/1.1", *(f"{k}: {v}" for k, v in head.items())])
    return lines.encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def write_archives(pages: DataFrame, path: str, date: str = "1970-01-01T00:00:00Z") -> None:
    """Write a record per row of ``pages`` (``page_id``, ``url``, ``html``) to files under ``path``.

    Of pages with equal payloads, the one with the largest id is written in full and
    the others as revisits of it.  Null html is an empty payload.  Pages without an id
    are written in full; repeated rows stay repeated.
    """
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), "url",
                        F.coalesce("html", F.lit("")).cast("binary").alias("payload"))
    rows = rows.withColumn("sha1", F.sha1("payload"))
    fullest = pages.select(F.col("page_id").cast("long").alias("page_id"), F.sha1(
        F.coalesce("html", F.lit("")).cast("binary")).alias("sha1")).groupBy("sha1").agg(F.max("page_id").alias("full"))
    rows = rows.join(fullest, "sha1").withColumn("refers_to", F.when(F.col("full") != F.col("page_id"), F.col("full")))

    def members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for page_id, url, payload, sha1, refers_to in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                digest = base64.b32encode(bytes.fromhex(sha1)).decode()
                # The writer ends every row with the zero byte left out here.
                out.append(gzip_member(warc_record(page_id, url, payload, digest, refers_to, date))[:-1])
            yield pa.record_batch([pa.array(out, pa.binary())], names=["member"])

    made = rows.select("page_id", "url", "payload", "sha1", "refers_to").mapInArrow(members, "member binary")
    made.select(F.col("member").cast("string")).write.option("lineSep", "\0").text(path)


_RECORD = ("record_type string, record_id string, target_uri string, refers_to string, payload_digest string, "
           "payload_bytes long, payload binary, problem string, file string, start long, place long, fragment binary")
_SCHEMA = pa.schema([(name, {"string": pa.string(), "long": pa.int64(), "binary": pa.binary()}[kind])
                     for name, kind in (part.split() for part in _RECORD.split(", "))])


def _unpacked(member: bytes) -> tuple[bytes, bool] | None:
    """What a member holds and whether it is complete; None if none starts here."""
    reader = zlib.decompressobj(31)
    try:
        data = reader.decompress(member)
    except zlib.error:
        return None
    return (data, reader.eof) if data.startswith(b"WARC/") or (reader.eof and not data) else None


def _length(stated: str | None) -> int | None:
    return int(stated) if stated and stated.isascii() and stated.isdigit() else None


def _headers(lines: str) -> dict[str, str]:
    return {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in lines.split("\r\n")[1:])}


def _parsed(data: bytes) -> dict | None:
    if not data:
        return None
    top, _, rest = data.partition(b"\r\n\r\n")
    head = _headers(top.decode("utf-8", "replace"))
    length = _length(head.get("content-length"))
    block = rest.removesuffix(b"\r\n\r\n") if length is None else rest[:length]
    problem = ("no type" if not head.get("warc-type") else "no valid length" if length is None
               else "shorter than its length" if len(block) < length else None)
    size = len(block)
    if head.get("content-type", "").startswith("application/http"):
        http, _, block = block.partition(b"\r\n\r\n")
        stated = _headers(http.decode("latin-1"))
        revisit = head.get("warc-type") == "revisit" and "content-length" in stated
        size = _length(stated["content-length"]) if revisit else len(block)
    return {"record_type": head.get("warc-type"), "record_id": head.get("warc-record-id"),
            "target_uri": head.get("warc-target-uri"), "refers_to": head.get("warc-refers-to"),
            "payload_digest": head.get("warc-payload-digest"), "payload_bytes": size, "payload": block, "problem": problem}


def _incomplete(member: bytes, head_bytes: int = 1 << 16) -> dict | None:
    """The headers of a record whose member ends early or is damaged; None if no record starts here."""
    reader, data = zlib.decompressobj(31), b""
    try:
        for at in range(0, len(member), 64):  # what stands before the damage can still be read
            data += reader.decompress(member[at:at + 64])
            if len(data) > head_bytes:
                break
    except zlib.error:
        pass
    if not data.startswith(b"WARC/"):
        return None
    return _parsed(data) | {"payload": None, "payload_bytes": None, "problem": "incomplete"}


def _members(pieces: Iterator[tuple[str, int, bytes]]) -> Iterator[dict]:
    """Records of the candidates that a task found; parts of members that cross ranges as fragments."""
    where, place, open_ = None, 0, b""

    def rest() -> Iterator[dict]:
        if open_:
            yield {"file": where[0], "start": where[1], "place": place, "fragment": open_}

    for file, start, piece in pieces:
        if (file, start) != where:
            yield from rest()
            where, place, open_ = (file, start), 0, b""
            if start == 0 and not piece:  # nothing stands before the first member
                continue
        piece = MAGIC + piece
        found = _unpacked(piece)
        if found is None:  # the magic bytes stood inside a member
            piece, open_ = open_ + piece, b""
            found = _unpacked(piece)
        else:
            yield from rest()
            open_ = b""
        place += 1
        if found and found[1]:
            if record := _parsed(found[0]):
                yield record
        elif found:
            open_ = piece
        else:
            yield {"file": file, "start": start, "place": place, "fragment": piece}
    yield from rest()


def _frame(records: list[dict]) -> pd.DataFrame:
    return pd.DataFrame({c: pd.Series([r.get(c) for r in records], dtype=object) for c in _SCHEMA.names})


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """A row per record of the gzip-compressed WARC files under ``path``.

    Columns: ``record_type``, ``record_id``, ``target_uri``, ``refers_to``,
    ``payload_digest``, ``payload_bytes``, ``payload`` and ``problem``; for revisits the size is that
    of the page they refer to, or null if they do not state it.  ``problem`` is null for whole
    records.  Damaged ones say what is wrong; those that end early keep their headers and
    have no payload.  Bytes that belong to no record are passed over.
    """
    # Files named *.gz come as they are, in one range each; Spark would unpack them and hide where members start.
    plain = {"io.compression.codecs": "org.apache.hadoop.io.compress.PassthroughCodec",
             # The second name is the one in Hadoop's shaded client.
             "io.compress.passthrough.extension": ".gz",
             "org.apache.hadoop.shaded.io.compress.passthrough.extension": ".gz"}
    lines = spark.read.options(**plain).option("encoding", "ISO-8859-1").option("lineSep", MAGIC.decode("latin-1")).text(path)
    lines = lines.select(F.col("value").cast("binary"), "_metadata.file_path", "_metadata.file_block_start")

    def written(records: Iterator[dict], rows: int = 500) -> Iterator[pa.RecordBatch]:
        part = []
        for record in records:
            part.append(record)
            if len(part) == rows:
                yield pa.RecordBatch.from_pylist(part, _SCHEMA)
                part = []
        yield pa.RecordBatch.from_pylist(part, _SCHEMA)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = ((file, start, piece) for batch in batches for piece, file, start in zip(
            *(c.to_pylist() for c in batch.columns), strict=True))
        yield from written(_members(pieces))

    def join(parts: pd.DataFrame) -> pd.DataFrame:
        parts = parts.sort_values(["start", "place"])
        # Without its magic bytes, each part is again a candidate of one common range.
        found = _members((parts["file"].iloc[0], 1, part[len(MAGIC):]) for part in parts["fragment"])
        records = []
        for record in found:
            # Damaged records that follow each other come as one fragment.
            records += [record] if "fragment" not in record else filter(None, (
                _incomplete(MAGIC + start) for start in record["fragment"].split(MAGIC)[1:]))
        return _frame(records)

    records = lines.mapInArrow(read, _RECORD)
    crossing = records.where("fragment is not null").groupBy("file").applyInPandas(join, _RECORD)
    return records.where("fragment is null").unionAll(crossing).drop("file", "start", "place", "fragment")


def archived_pages(pages: DataFrame, path: str) -> DataFrame:
    """Archive ``pages`` under ``path`` and describe each page by what the archives hold.

    Returns ``page_id``, ``payload_bytes``, ``payload_digest`` (base32 SHA-1),
    ``record_type`` and ``refers_to`` (the page that a revisit refers to, else null).
    """
    write_archives(pages, path)

    def number(column: str):
        return F.regexp_extract(column, r"^<urn:page:(-?\d+)>$", 1).try_cast("long")

    return read_archives(pages.sparkSession, path).select(
        number("record_id").alias("page_id"), "payload_bytes",
        F.regexp_replace("payload_digest", "^sha1:", "").alias("payload_digest"), "record_type",
        number("refers_to").alias("refers_to"))
