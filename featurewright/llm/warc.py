"""WARC archives of web pages, normalised to one gzip member a record.

Pages are first written the way many crawlers deliver them, as whole files in a
single gzip stream, which can only be read from the start.  The normaliser inflates
each file once, writes every record again as a member of its own, and lists the
members' offsets in an index beside the archive, so that any record can be read alone.
"""

from __future__ import annotations

import base64
import hashlib
import json
import uuid
import zlib

from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa

from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featurewright.operators.order import materialize
from featurewright.session import run_dir, ship_package

GZIP = 31  # zlib's window setting for gzip streams
ARCHIVE_BYTES = 256 << 20
CHUNK = 1 << 20
FILES = "path string, records long"


def _open(uri: str) -> tuple[FileSystem, str]:
    """The file system of a folder, and the path within it."""
    if uri.startswith("file:"):
        uri = "/" + uri.removeprefix("file:").lstrip("/")
    return FileSystem.from_uri(uri)


def digest(sha1_hex: str) -> str:
    """A SHA-1 as WARC writes it, in upper-case base32."""
    return base64.b32encode(bytes.fromhex(sha1_hex)).decode()


def record(page: dict) -> bytes:
    """One response, or a revisit without its payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {page['size']}\r\n\r\n".encode()
    revisit = page["refers_to"] is not None
    block = http + (b"" if revisit else page["payload"])
    head = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": f"<urn:page:{'' if page['page_id'] is None else page['page_id']}>",
        "WARC-Target-URI": quote(page["url"], safe="%/:=&?~#+!$,;'@()*[]") if page["url"] else None,
        "WARC-Payload-Digest": f"sha1:{digest(page['sha1'])}",
        "WARC-Refers-To": f"<urn:page:{page['refers_to']}>" if revisit else None,
        "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest" if revisit else None,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    lines = "".join(f"{k}: {v}\r\n" for k, v in head.items() if v is not None)
    return b"WARC/1.1\r\n" + lines.encode() + b"\r\n" + block + b"\r\n\r\n"


def _head(data: bytes, start: int = 0) -> tuple[dict[str, str], int]:
    """The header fields that begin at ``start``, and where the block after them begins."""
    end = data.index(b"\r\n\r\n", start)
    lines = bytes(data[start:end]).decode().split("\r\n")[1:]
    return dict(line.split(": ", 1) for line in lines), end + 4


def records(stream: Iterator[bytes]) -> Iterator[bytes]:
    """Cut inflated bytes into whole records, holding one record at a time."""
    data = bytearray()
    needed = 0
    for chunk in stream:
        data += chunk
        while data and len(data) >= needed:
            if b"\r\n\r\n" not in data:
                break
            fields, block = _head(data)
            needed = block + int(fields["Content-Length"]) + 4
            if len(data) < needed:
                break
            yield bytes(data[:needed])
            del data[:needed]
            needed = 0
    if data:
        raise ValueError("the archive ends inside a record")


def _inflated(file) -> Iterator[bytes]:
    """The bytes of all gzip members of a file, one after the other; raises if the last one is cut off."""
    inflate = None
    while chunk := file.read(CHUNK):
        while chunk:
            inflate = inflate or zlib.decompressobj(GZIP)
            yield inflate.decompress(chunk, CHUNK)
            chunk = inflate.unconsumed_tail
            if inflate.eof:  # zeros may fill up the space between members
                chunk, inflate = inflate.unused_data.lstrip(b"\0"), None
    if inflate:
        yield inflate.flush()
        if not inflate.eof:
            raise ValueError("the archive's last gzip member is cut off")


def _write_streams(folder: str):
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = _open(folder)
        pages = (page for batch in batches for page in batch.to_pylist())
        page = next(pages, None)
        while page is not None:
            path, n, size = f"{root}/{uuid.uuid4().hex}.warc.gz", 0, 0
            deflate = zlib.compressobj(1, zlib.DEFLATED, GZIP)
            with system.open_output_stream(path, compression=None) as file:
                while page is not None and size < ARCHIVE_BYTES:
                    data = record(page)
                    file.write(deflate.compress(data))
                    n, size, page = n + 1, size + len(data), next(pages, None)
                file.write(deflate.flush())
            yield pa.RecordBatch.from_pydict({"path": [path], "records": [n]})

    return write


def _normalise(folder: str):
    def normalise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = _open(folder)
        for source, held in ((f["path"], f["records"]) for batch in batches for f in batch.to_pylist()):
            path, at, index = f"{root}/{uuid.uuid4().hex}.warc.gz", 0, []
            with system.open_input_stream(source, compression=None) as old, system.open_output_stream(path, compression=None) as new:
                for data in records(_inflated(old)):
                    member = zlib.compress(data, 1, GZIP)
                    new.write(member)
                    index.append({"id": _head(data)[0]["WARC-Record-ID"], "offset": at, "length": len(member)})
                    at += len(member)
            if held is not None and held != len(index):
                raise ValueError(f"{source} holds {len(index)} records instead of {held}")
            with system.open_output_stream(f"{path}.index", compression=None) as file:
                file.write("".join(json.dumps(x) + "\n" for x in index).encode())
            yield pa.RecordBatch.from_pydict({"path": [path], "records": [len(index)]})

    return normalise


def parse(data: bytes) -> dict:
    """A record's page; raises if a payload is not the one its headers describe."""
    fields, block = _head(data)
    http, start = _head(data, block)
    page = lambda name: int(fields[name][len("<urn:page:") : -1] or -1) if name in fields else None
    size, sha1 = int(http["Content-Length"]), fields["WARC-Payload-Digest"].removeprefix("sha1:")
    payload = data[start:-4] if fields["WARC-Type"] == "response" else None
    if payload is not None:
        held = len(payload), digest(hashlib.sha1(payload).hexdigest())
        if held != (size, sha1):
            raise ValueError(f"the payload of {fields['WARC-Record-ID']} differs from its headers")
    return {
        "page_id": None if fields["WARC-Record-ID"] == "<urn:page:>" else page("WARC-Record-ID"),
        "url": fields.get("WARC-Target-URI"),
        "record_type": fields["WARC-Type"],
        "payload_bytes": size,
        "payload_digest": sha1,
        "refers_to": page("WARC-Refers-To"),
        "payload": payload,
    }


def _read(folder: str):
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, _ = _open(folder)
        for path in (path for batch in batches for path in batch["path"].to_pylist()):
            with system.open_input_stream(f"{path}.index", compression=None) as file:
                members = [json.loads(line) for line in file.read().splitlines()]
            with system.open_input_file(path) as file:
                for i in range(0, len(members), 64):
                    found = [zlib.decompress(file.read_at(m["length"], m["offset"]), GZIP) for m in members[i : i + 64]]
                    yield pa.RecordBatch.from_pylist([parse(x) for x in found], schema=RECORD_ARROW)

    return read


RECORD = "page_id long, url string, record_type string, payload_bytes long, payload_digest string, refers_to long, payload binary"
RECORD_ARROW = pa.schema([
    ("page_id", pa.int64()),
    ("url", pa.string()),
    ("record_type", pa.string()),
    ("payload_bytes", pa.int64()),
    ("payload_digest", pa.string()),
    ("refers_to", pa.int64()),
    ("payload", pa.binary()),
])


def write_monolithic(pages: DataFrame, folder: str, key: str = "page_id", url: str = "url", html: str = "html") -> DataFrame:
    """Write a record for every page to gzip streams in ``folder``; returns their paths and numbers of records.

    Of pages with equal payloads, the one with the smallest key is the response and
    the others revisit it.  A null html is an empty payload; a null url is left out;
    rows that repeat the response's key are responses too; pages without a key are
    always responses.  Other columns are ignored.
    """
    ship_package(pages.sparkSession)
    payload = F.coalesce(pages[html], F.lit("")).cast("binary")
    rows = pages.select(
        pages[key].cast("long").alias("page_id"), pages[url].alias("url"), payload.alias("payload"), F.sha1(payload).alias("sha1")
    )
    first = rows.groupBy("sha1").agg(F.min("page_id").alias("first"))
    again = F.col("page_id") != F.col("first")
    ready = rows.join(first, "sha1").select(
        "page_id",
        "url",
        "sha1",
        F.octet_length("payload").alias("size"),
        F.when(again, F.col("first")).alias("refers_to"),
        F.when(~F.coalesce(again, F.lit(False)), F.col("payload")).alias("payload"),
    )
    return materialize(pages.sparkSession, ready.mapInArrow(_write_streams(folder), FILES), "warc")


def normalise(files: DataFrame, folder: str) -> DataFrame:
    """Rewrite the archives listed in ``files`` into ``folder`` with a gzip member and an index line for each record.

    ``files`` has a ``path`` and the number of ``records`` that must be found there (null: any).
    An archive may have one gzip member or many.
    """
    spread = files.repartition(max(1, files.count()), "path")
    return materialize(files.sparkSession, spread.mapInArrow(_normalise(folder), FILES), "warc")


def read_records(files: DataFrame, folder: str) -> DataFrame:
    """Every record of normalised archives, found through their indexes; revisits have a null payload."""
    return files.repartition(max(1, files.count()), "path").mapInArrow(_read(folder), RECORD)


def archive_round_trip(pages: DataFrame) -> DataFrame:
    """Write ``pages`` to archives in the shared folder, normalise them and read every record back."""
    folder = run_dir(pages.sparkSession, "warc")
    for part in ("monolithic", "normalised"):
        system, root = _open(f"{folder}/{part}")
        system.create_dir(root)
    files = normalise(write_monolithic(pages, f"{folder}/monolithic"), f"{folder}/normalised")
    return read_records(files, f"{folder}/normalised")
