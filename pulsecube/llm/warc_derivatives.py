"""Derived WARC records: metadata and plain text for archived HTTP responses.

Every response record gives a metadata record with the source's own headers,
HTTP headers and digests, and a conversion record with the page's visible
text. Both name the response in WARC-Refers-To, and the conversion names the
metadata record in WARC-Concurrent-To. Record ids follow from the response's
id, so a repeated run writes the same records.

Records of other types have no derivatives. A response with an empty or
missing payload gives an empty text. The text is that of the page without its
transfer and content encodings, read in its own charset; ``problem`` names an encoding that could not
be undone. Digests are those of the payload as stored. Bytes that are no WARC record give one
row without a type that says so in ``problem``; null records give nothing.
Repeated records are derived each time.
"""

from __future__ import annotations

import base64
import codecs
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulsecube.llm.dom import BlockTree

Headers = list[tuple[str, str]]
COLUMNS = ("record_id", "warc_type", "refers_to", "target_uri", "warc_date", "payload_digest", "block_digest",
           "record", "problem")

CHUNK_SIZE = re.compile(rb"[ \t]*([0-9A-Fa-f]+)[ \t]*(?:;[^\r\n]*)?\r\n")
BYTE_ORDER_MARKS = ((codecs.BOM_UTF8, "utf-8"), (codecs.BOM_UTF16_LE, "utf-16-le"), (codecs.BOM_UTF16_BE, "utf-16-be"))
HEADER_CHARSET = re.compile(r"charset\s*=\s*[\"']?([\w.:-]+)", re.I)
# Comments match too, so that statements inside them do not count.
PAGE_CHARSET = re.compile(rb"<!--.*?(?:-->|\Z)|<meta\s[^<>]*?charset\s*=\s*[\"']?\s*([\w.:-]+)", re.I | re.S)


def digest(data: bytes) -> str:
    """SHA-1 in the form that WARC files use."""
    return f"sha1:{base64.b32encode(hashlib.sha1(data).digest()).decode()}"


def split_headers(data: bytes) -> tuple[str, Headers, bytes]:
    """First line, header fields in order (folded lines joined) and the rest."""
    head, _, rest = data.partition(b"\r\n\r\n")
    first, *lines = re.sub(r"\r\n[ \t]+", " ", head.decode("utf-8", "replace")).split("\r\n")
    return first, [(name.strip(), value.strip()) for name, colon, value in (line.partition(":") for line in lines) if colon], rest


def field(headers: Headers, name: str, default: str | None = None) -> str | None:
    """The first value of a header field, whatever its case."""
    return next((value for key, value in headers if key.lower() == name.lower()), default)


def written(headers: Headers, block: bytes) -> bytes:
    """A complete record."""
    lines = "".join(f"{name}: {value}\r\n" for name, value in [*headers, ("Content-Length", str(len(block)))])
    return f"WARC/1.1\r\n{lines}\r\n".encode() + block + b"\r\n\r\n"


def dechunked(data: bytes) -> tuple[bytes, bool]:
    """The content of a chunked body, and whether its last chunk is there."""
    parts, at = [], 0
    while size := CHUNK_SIZE.match(data, at):
        length = int(size[1], 16)
        if not length:
            return b"".join(parts), True
        parts.append(data[size.end():size.end() + length])
        at = size.end() + length + 2
    if not parts:
        raise ValueError("not chunked")
    return b"".join(parts), False


def inflated(data: bytes) -> tuple[bytes, bool]:
    """The content of gzip members, zlib data or bare deflate data, and whether it ends properly."""
    wrapped = data[:2] == b"\x1f\x8b" or data[0] & 15 == 8 and int.from_bytes(data[:2]) % 31 == 0
    parts = []
    while data:
        stream = zlib.decompressobj(47 if wrapped else -15)
        for at in range(0, len(data), 1024):  # in pieces, to keep what comes before a damaged place
            try:
                parts.append(stream.decompress(data[at:at + 1024]))
            except zlib.error:
                if not any(parts):
                    raise
                return b"".join(parts), False
            if stream.eof:
                break
        if not stream.eof:
            return b"".join(parts), False
        rest = stream.unused_data + data[at + 1024:]
        data = rest if rest[:2] == b"\x1f\x8b" else b""
    return b"".join(parts), True


UNDO = {"chunked": dechunked, "gzip": inflated, "x-gzip": inflated, "deflate": inflated}


def without_encodings(payload: bytes, http: Headers) -> tuple[bytes, list[str]]:
    """The payload as it was before it was encoded for sending, and what was wrong with its encodings.

    Archives may hold decoded payloads under the headers they were sent with,
    so a payload that is not in a stated encoding stays as it is.
    """
    problems = []
    stated = [name.strip().lower() for kind in ("content-encoding", "transfer-encoding")
              for key, value in http if key.lower() == kind for name in value.split(",")]
    for name in reversed(stated):
        if not payload or name in ("", "identity"):
            continue
        if name not in UNDO:
            try:
                payload.decode()
            except UnicodeDecodeError:
                payload = b""
            return payload, [*problems, f"unknown encoding {name}"]
        try:
            payload, complete = UNDO[name](payload)
            problems += [] if complete else [f"incomplete {name} data"]
        except (ValueError, zlib.error):
            problems.append(f"not {name} as stated")
    return payload, problems


def decoded(payload: bytes, content_type: str, html: bool) -> str:
    """A payload as text, by its byte-order mark, else its HTTP header, else the page's own statement, else UTF-8.

    A statement that names no known charset is passed over.
    """
    for mark, charset in BYTE_ORDER_MARKS:
        if payload.startswith(mark):
            return payload[len(mark):].decode(charset, "replace")
    stated = [found[1] for found in [HEADER_CHARSET.search(content_type)] if found]
    if html:
        own = next((found[1] for found in PAGE_CHARSET.finditer(payload) if found[1]), b"utf-8").decode()
        # A page whose statement can be read byte by byte is not in UTF-16, whatever it says.
        stated.append("utf-8" if own.lower().startswith("utf-16") else own)
    for charset in stated:
        try:
            return payload.decode(charset, "replace")
        except (LookupError, ValueError):
            continue
    return payload.decode("utf-8", "replace")


def visible_text(payload: bytes, content_type: str) -> str:
    """Text of a payload: the blocks of an HTML page, plain text as it is, nothing for other types."""
    kind = content_type.partition(";")[0].strip().lower()
    html = kind in ("", "text/html", "application/xhtml+xml")
    if not html and not kind.startswith("text/"):
        return ""
    text = decoded(payload, content_type, html)
    return "\n".join(block for _, block, _ in BlockTree(text).blocks) if html else text


def derived(record: bytes) -> list[tuple]:
    """The derivatives of one record, as values of ``COLUMNS``."""
    version, headers, rest = split_headers(record)
    if not version.startswith("WARC/") or not (source_id := field(headers, "WARC-Record-ID")):
        return [(*[None] * (len(COLUMNS) - 1), "not a WARC record")]
    if field(headers, "WARC-Type") != "response":
        return []
    stated = field(headers, "Content-Length", "")
    block = rest[:int(stated)] if stated.isdecimal() else rest.removesuffix(b"\r\n\r\n")
    status, http, payload = split_headers(block)
    content, problems = without_encodings(payload, http)
    if stated.isdecimal() and len(block) < int(stated):
        problems.insert(0, "shorter than its Content-Length")
    problem = "; ".join(problems) or None
    uri, date = field(headers, "WARC-Target-URI"), field(headers, "WARC-Date")

    def build(kind: str, content_type: str, content: bytes, *more: tuple[str, str]) -> tuple:
        name = f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{kind} of {source_id}')}>"
        fields = [("WARC-Type", kind), ("WARC-Record-ID", name), ("WARC-Refers-To", source_id),
                  ("WARC-Target-URI", uri), ("WARC-Date", date), *more,
                  ("WARC-Block-Digest", digest(content)), ("Content-Type", content_type)]
        whole = written([(key, value) for key, value in fields if value is not None], content)
        return name, kind, source_id, uri, date, digest(payload), digest(content), whole, problem

    facts = [("source-payload-digest", digest(payload)), ("http-status", status)]
    facts += [(f"source-header-{key}", value) for key, value in headers] + [(f"http-header-{key}", value) for key, value in http]
    metadata = build("metadata", "application/warc-fields", "".join(f"{key}: {value}\r\n" for key, value in facts).encode())
    text = visible_text(content, field(http, "Content-Type", ""))
    return [metadata, build("conversion", "text/plain; charset=utf-8", text.encode("utf-8", "replace"), ("WARC-Concurrent-To", metadata[0]))]


def derivatives(responses: DataFrame, key: str, record: str = "record") -> DataFrame:
    """The derived records of ``responses``, each with the ``key`` column of its source."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start in range(0, len(batch), 500):
                part = batch[start:start + 500]
                rows = [(of, *row) for of, data in zip(part["key"], part["record"]) for row in derived(bytes(data))]
                yield pd.DataFrame(rows, columns=["key", *COLUMNS])

    key_type = responses.schema[key].dataType.simpleString()
    fields = ", ".join(f"{name} {'binary' if name == 'record' else 'string'}" for name in COLUMNS)
    sources = responses.select(F.col(key).alias("key"), F.col(record).alias("record")).where("record is not null")
    return sources.mapInPandas(run, f"key {key_type}, {fields}").withColumnRenamed("key", key)
