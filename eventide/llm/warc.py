"""Web archives (WARC): writing pages and reading them back, one gzip member per record."""

from __future__ import annotations

import uuid
import zlib
from base64 import b32encode
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import datetime, timezone
from hashlib import sha1
from typing import BinaryIO
from urllib.parse import quote

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, functions as F

from eventide.llm.storage import stored
from eventide.session import fresh_dir
from eventide.sources.tables import read_table

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
END = b"\r\n\r\n"


@dataclass
class Record:
    """A record's header fields, and the headers and payload of its HTTP response."""

    fields: dict[str, str]
    http: dict[str, str]
    payload: bytes


def base32_sha1(data: bytes) -> str:
    return b32encode(sha1(data).digest()).decode()


def _fields(lines: bytes) -> dict[str, str]:
    pairs = (line.partition(":") for line in lines.decode("utf-8", "replace").split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in pairs}


def record_bytes(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One compressed record. With ``refers_to`` it is a revisit, which leaves out the payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}".encode() + END
    block = http if refers_to is not None else http + payload
    head = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{page_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": quote(url or "about:blank", safe=":/?#[]@!$&'()*+,;=%~"),
        "WARC-Payload-Digest": f"sha1:{base32_sha1(payload)}",
        "WARC-Block-Digest": f"sha1:{base32_sha1(block)}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    if refers_to is not None:
        head |= {"WARC-Profile": REVISIT_PROFILE, "WARC-Refers-To": f"<urn:page:{refers_to}>"}
    text = "WARC/1.1\r\n" + "\r\n".join(f"{k}: {v}" for k, v in head.items())
    press = zlib.compressobj(wbits=31)
    return press.compress(text.encode() + END + block + END) + press.flush()


def parse_record(data: bytes) -> Record:
    """Split a record by its stated length and check its digests."""
    head, found, rest = data.partition(END)
    fields = _fields(head)
    size = int(fields.get("content-length", -1))
    if not head.startswith(b"WARC/") or not found or len(rest) != size + len(END) or rest[size:] != END:
        raise ValueError(f"not a whole record: {head[:80]!r}")
    block = rest[:size]
    http, _, payload = block.partition(END)
    checks = {"warc-block-digest": block}
    if fields["warc-type"] != "revisit":
        checks["warc-payload-digest"] = payload
    for name, content in checks.items():
        if name in fields and fields[name] != f"sha1:{base32_sha1(content)}":
            raise ValueError(f"{name} does not fit the content of {fields.get('warc-record-id')}")
    return Record(fields, _fields(http), payload)


def read_records(stream: BinaryIO, chunk: int = 1 << 16) -> Iterator[Record]:
    """Read an archive from start to end, holding one record at a time."""
    data = stream.read(chunk)
    while data:
        member, parts = zlib.decompressobj(wbits=31), []
        while not member.eof:
            if not data:
                raise ValueError("the archive ends within a record")
            parts.append(member.decompress(data))
            data = member.unused_data or (stream.read(chunk) if not member.eof else b"")
        yield parse_record(b"".join(parts))
        data = data or stream.read(chunk)


def open_folder(path: str) -> tuple[fs.FileSystem, str]:
    """The file system and plain path of a folder's address."""
    if path.startswith("file:"):
        path = "/" + path.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(path)


def write_archives(pages: DataFrame, folder: str, min_revisit_bytes: int = 0, max_bytes: int = 1 << 28) -> DataFrame:
    """Write ``pages`` (page_id, url, html) to archives in ``folder``; return their names and record counts.

    Of pages with equal payloads of at least ``min_revisit_bytes``, the one
    with the largest id keeps it and the others refer to it. A null html is an
    empty payload. Each attempt of a task writes files of its own, and only
    those of the attempt that succeeded are returned.
    """
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    payload = F.coalesce(F.col("html").cast("string"), F.lit(""))
    named = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"),
                         payload.alias("html"), F.sha1(payload.cast("binary")).alias("digest"))
    repeated = (named.where(F.octet_length("html") >= min_revisit_bytes).groupBy("digest")
                .agg(F.max("page_id").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n"))
    refers = F.when(F.col("page_id") != F.col("first"), F.col("first")).alias("refers_to")

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        files, root = open_folder(folder)
        out, name, count, size, done = None, "", 0, 0, []
        for batch in batches:
            refers_to = batch["refers_to"].astype("Int64")
            ids = batch["page_id"].astype("Int64")
            for i, url, html, target in zip(ids, batch["url"], batch["html"], refers_to):
                if out is None:
                    files.create_dir(root, recursive=True)
                    name, count, size = f"{uuid.uuid4().hex}.warc.gz", 0, 0
                    out = files.open_output_stream(f"{root}/{name}", compression=None)
                data = record_bytes(None if pd.isna(i) else int(i), url, html.encode(), None if pd.isna(target) else int(target), date)
                out.write(data)
                count, size = count + 1, size + len(data)
                if size >= max_bytes:
                    out.close()
                    out = done.append((name, count))
        if out is not None:
            out.close()
            done.append((name, count))
        yield pd.DataFrame(done, columns=["name", "records"]).astype({"name": "object", "records": "int64"})

    joined = named.join(repeated, "digest", "left").select("page_id", "url", "html", refers)
    return stored(joined.mapInPandas(write, "name string, records long"), "archives")


def read_archives(archives: DataFrame, folder: str) -> DataFrame:
    """One row per record of the named ``archives``; each archive is read by one task, in order."""
    def page(uri: str | None) -> int | None:
        found = (uri or "").removeprefix("<urn:page:").removesuffix(">")
        return int(found) if found.lstrip("-").isdigit() else None

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        files, root = open_folder(folder)
        for name in (name for batch in batches for name in batch["name"]):
            rows = []
            with files.open_input_stream(f"{root}/{name}", compression=None) as stream:
                for r in read_records(stream):
                    rows.append((page(r.fields["warc-record-id"]), int(r.http["content-length"]),
                                 r.fields["warc-payload-digest"].removeprefix("sha1:"), r.fields["warc-type"],
                                 page(r.fields.get("warc-refers-to")), r.fields["warc-target-uri"]))
                    if len(rows) == 10_000:
                        yield frame(rows)
                        rows = []
            yield frame(rows)

    def frame(rows: list[tuple]) -> pd.DataFrame:
        found = pd.DataFrame(rows, columns=["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "target_uri"])
        return found.astype({"page_id": "Int64", "payload_bytes": "int64", "refers_to": "Int64"})

    schema = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, target_uri string"
    # With a number given, Spark doesn't merge these few short rows into one task.
    return archives.select("name").repartitionByRange(max(archives.count(), 1), "name").mapInPandas(read, schema)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every stored page to new archives and list the records read back from them."""
    folder = fresh_dir(spark, "warc")
    return read_archives(write_archives(read_table(spark, data_dir, "pages"), folder), folder)
