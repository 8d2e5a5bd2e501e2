"""Web archives with an index, read back by coalesced byte ranges.

Every page becomes one WARC record, compressed on its own.  While the
archives are written, each record's file, offset, length, URL and payload
digest go to an index.  Readers filter that index like any table and fetch
only the chosen records: ranges are sorted, neighbours are fetched in one
read, and no archive is ever scanned.

Of records with equal payloads one keeps the payload and the others are
``revisit`` records that point at it.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labledger.llm.files import create_file, open_file, reading_tasks
from labledger.session import materialize

#: Archives are closed beyond this size.
ARCHIVE_BYTES = 1 << 30
#: Ranges at most this far apart are fetched in one read, up to READ_BYTES.
GAP_BYTES, READ_BYTES = 64 << 10, 8 << 20

IDENTICAL = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
INDEX = ("archive string, offset long, length long, id long, url string, digest string, "
         "record_type string")
RECORDS = ("id long, url string, record_type string, digest string, payload_bytes long, "
           "refers_to long, payload binary")


def _name(record_id: int | None) -> str:
    return f"<urn:record:{'none' if record_id is None else record_id}>"


def _number(name: str | None) -> int | None:
    text = name.rpartition(":")[2].rstrip(">") if name else "none"
    return None if text == "none" else int(text)


def encode_record(record_id: int | None, url: str | None, payload: bytes, date: str,
                  refers_to: int | None, revisit: bool) -> tuple[bytes, str]:
    """A compressed record and its payload's digest."""
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    http = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
            f"Content-Length: {len(payload)}\r\n\r\n").encode()
    block = http if revisit else http + payload
    fields = [("WARC-Type", "revisit" if revisit else "response"),
              ("WARC-Record-ID", _name(record_id)),
              ("WARC-Date", date),
              ("WARC-Target-URI", _name(record_id)[1:-1] if url is None
               else quote(url, safe="!#$%&'()*+,/:;=?@[]~")),
              ("WARC-Payload-Digest", f"sha1:{digest}"),
              ("Content-Type", "application/http;msgtype=response"),
              ("Content-Length", str(len(block)))]
    if revisit:
        fields += [("WARC-Profile", IDENTICAL), ("WARC-Refers-To", _name(refers_to))]
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields) + "\r\n"
    return gzip.compress(head.encode() + block + b"\r\n\r\n", 1, mtime=0), digest


def decode_record(raw: bytes) -> dict:
    """Fields of one compressed record; fails if the payload isn't what its digest says."""
    head, _, rest = gzip.decompress(raw).partition(b"\r\n\r\n")
    lines = head.decode().split("\r\n")
    if not lines[0].startswith("WARC/"):
        raise ValueError("not a WARC record")
    fields = dict(line.split(": ", 1) for line in lines[1:])
    http, _, payload = rest[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    size = int(http.decode().rpartition("Content-Length: ")[2])
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    revisit = fields["WARC-Type"] == "revisit"
    if not revisit and base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest:
        raise ValueError(f"damaged payload in record {fields['WARC-Record-ID']}")
    return {"id": _number(fields["WARC-Record-ID"]), "url": fields["WARC-Target-URI"],
            "record_type": fields["WARC-Type"], "digest": digest, "payload_bytes": size,
            "refers_to": _number(fields.get("WARC-Refers-To")),
            "payload": None if revisit else payload}


def _rows(rows: list[dict], like: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_pylist(rows, schema=like)


_INDEX_ARROW = pa.schema([("archive", pa.string()), ("offset", pa.int64()), ("length", pa.int64()),
                          ("id", pa.int64()), ("url", pa.string()), ("digest", pa.string()),
                          ("record_type", pa.string())])
_RECORDS_ARROW = pa.schema([("id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()),
                            ("digest", pa.string()), ("payload_bytes", pa.int64()),
                            ("refers_to", pa.int64()), ("payload", pa.binary())])


def _writer(folder: str, date: str):
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path = out = None
        at = 0
        for batch in batches:
            index = []
            for i in range(batch.num_rows):
                row = {name: batch.column(name)[i].as_py() for name in batch.schema.names}
                if out is None:
                    path, out = create_file(folder, ".warc.gz")
                    at = 0
                raw, digest = encode_record(row["id"], row["url"], row["payload"] or b"", date,
                                            row["first"], row["revisit"])
                out.write(raw)
                index.append({"archive": path, "offset": at, "length": len(raw), "id": row["id"],
                              "url": row["url"], "digest": digest,
                              "record_type": "revisit" if row["revisit"] else "response"})
                at += len(raw)
                if at >= ARCHIVE_BYTES:
                    out.close()
                    out = None
            if index:
                yield _rows(index, _INDEX_ARROW)
        if out is not None:
            out.close()

    return write


def write_archives(pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url",
                   body_col: str = "html", date: str = "2026-01-01T00:00:00Z",
                   least_revisit_bytes: int = 0) -> DataFrame:
    """Write a record per page under ``folder``; returns the written index.

    The payload is the body in UTF-8, or empty for a null body.  Among equal
    payloads of ``least_revisit_bytes`` or more, the page with the smallest id
    keeps its payload; rows that repeat that id keep theirs too.  Rows without
    an id never stand for others unless no row of the group has an id.  A null
    URL is named after the record.  Other columns are ignored.  No pages give
    an empty index.

    Payloads are shuffled once, to meet the smallest id of their digest; that
    id comes from a map-side combined aggregate over digests alone, so a page
    with countless copies is only a skewed join key.
    """
    rows = pages.select(F.col(id_col).cast("long").alias("id"), F.col(url_col).alias("url"),
                        F.coalesce(F.col(body_col).cast("binary"), F.lit(b"")).alias("payload"))
    keyed = rows.withColumns({"sha": F.sha1("payload"), "check": F.xxhash64("payload")})
    firsts = (keyed.where(F.octet_length("payload") >= least_revisit_bytes)
              .groupBy("sha", "check").agg(F.min("id").alias("first")))
    found = (keyed.join(firsts, ["sha", "check"], "left")
             .select("id", "url", "payload", "first",
                     (F.col("first").isNotNull() & ~F.col("id").eqNullSafe(F.col("first")))
                     .alias("revisit")))
    return materialize(found.mapInArrow(_writer(folder, date), INDEX), "warc-index")


def _coalesced(places: list[tuple[str, int, int]]) -> Iterator[tuple[str, int, int, list]]:
    """Join sorted (archive, offset, length) ranges that lie close together."""
    path, begin, end, held = None, 0, 0, []
    for place in places:
        archive, offset, length = place
        if held and archive == path and offset - end <= GAP_BYTES \
                and offset + length - begin <= READ_BYTES:
            end = max(end, offset + length)
            held.append(place)
            continue
        if held:
            yield path, begin, end, held
        path, begin, end, held = archive, offset, offset + length, [place]
    if held:
        yield path, begin, end, held


def _reader(with_payload: bool):
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path = source = None
        for batch in batches:
            places = list(zip(*(batch.column(c).to_pylist() for c in ("archive", "offset", "length"))))
            for archive, begin, end, held in _coalesced(places):
                if archive != path:
                    path, source = archive, open_file(archive)
                raw = source.read_at(end - begin, begin)
                records = [decode_record(raw[o - begin:o - begin + n]) for _, o, n in held]
                if not with_payload:
                    for record in records:
                        record["payload"] = None
                yield _rows(records, _RECORDS_ARROW)

    return read


def read_records(index: DataFrame, with_payload: bool = True) -> DataFrame:
    """The records that the rows of ``index`` name, each fetched by its byte range.

    Rows are dealt out and sorted by archive and offset, so each task reads
    forward through neighbouring ranges, and there are as many tasks as the
    bytes to read ask for.  A payload that doesn't match its
    digest fails the read.  A revisit record has no payload of its own.
    """
    tasks = reading_tasks(index.sparkSession, index.agg(F.sum("length")).first()[0])
    places = (index.select("archive", "offset", "length")
              .repartitionByRange(tasks, "archive", "offset").sortWithinPartitions("archive", "offset"))
    return places.mapInArrow(_reader(with_payload), RECORDS)
