"""Write web captures as WARC archives and turn whole-file gzip into indexed members.

Many tools gzip an archive as one stream, so reading its last record means
inflating all of it. ``normalise`` inflates each such stream once, writes every
record as a gzip member of its own and keeps an index of where each member lies.
``read_records`` then inflates single members by the index. Files are read and
written through Spark, so any storage that Spark reaches will do.
"""

from __future__ import annotations

import gzip
import hashlib
import json
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termsift.llm.tables import look_up, stored

# Equal payloads from this size on are stored once.
REVISIT_BYTES = 1000
RECORDS_PER_ARCHIVE = 5000
RECORD_ID = "urn:page:"
INFLATE_BYTES = 1 << 20
BATCH_BYTES = 8 << 20

_FILE_PARTS = "kind string, archive string, record long, value binary"
_INDEX = "record long, offset long, length long, record_type string, record_id string, target_uri string"
_RECORDS = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long"


def write_archives(df: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> None:
    """Write one record per row to new archives in ``folder``, each one gzip stream.

    The payload is the text in UTF-8; null counts as empty. Of rows with equal
    payloads of at least ``REVISIT_BYTES``, the one with the largest id is stored
    as a response and the others as revisits that refer to it. Repeated rows of
    that id, and rows with a null id, are responses too. A null URL leaves its
    header out.
    """
    html = F.coalesce(F.col(html_col).cast("string"), F.lit(""))
    pages = df.select(
        F.col(id_col).cast("long").alias("page_id"),
        # Control characters would end the header line.
        F.regexp_replace(F.col(url_col).cast("string"), r"[\x00-\x20\x7f]", "%20").alias("url"),
        html.alias("html"),
        F.octet_length(html).alias("payload_bytes"),
        F.sha1(html).alias("digest"),
    )
    shared = pages.where(F.col("payload_bytes") >= REVISIT_BYTES).groupBy("digest").agg(
        F.max("page_id").alias("original"), F.count("*").alias("copies")
    )
    shared = stored(shared.where("copies > 1").select("digest", "original"), "warc")
    revisit = F.col("page_id") < F.col("original")
    http = F.concat(
        F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), F.col("payload_bytes"), F.lit("\r\n\r\n")
    )
    block_bytes = F.octet_length(http) + F.when(revisit, 0).otherwise(F.col("payload_bytes"))
    now = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def line(name: str, *value) -> F.Column:
        return F.coalesce(F.concat(F.lit(f"{name}: "), *value, F.lit("\r\n")), F.lit(""))

    def urn(id_column: str) -> F.Column:
        return F.concat(F.lit(f"<{RECORD_ID}"), F.coalesce(F.col(id_column).cast("string"), F.lit("")), F.lit(">"))

    header = F.concat(
        F.lit("WARC/1.1\r\n"),
        line("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        line("WARC-Record-ID", urn("page_id")),
        line("WARC-Date", F.lit(now)),
        line("WARC-Target-URI", F.col("url")),
        line("WARC-Payload-Digest", F.lit("sha1:"), F.col("digest")),
        F.when(revisit, line("WARC-Refers-To", urn("original"))).otherwise(""),
        F.when(revisit, line("WARC-Profile", F.lit("http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"))).otherwise(""),
        line("Content-Type", F.lit("application/http; msgtype=response")),
        line("Content-Length", block_bytes),
        F.lit("\r\n"),
    )
    records = look_up(pages, shared, "digest", "page_id").select(F.concat(header, http, F.when(revisit, "").otherwise(F.col("html"))))
    writer = records.write.option("compression", "gzip").option("maxRecordsPerFile", RECORDS_PER_ARCHIVE)
    writer.option("lineSep", "\r\n\r\n").text(folder)


def _header(raw: bytes) -> dict[str, str]:
    """Header fields by lower-cased name; the first line has no colon-separated name that matters."""
    fields = (line.split(":", 1) for line in raw.decode("utf-8", "replace").split("\r\n")[1:] if ":" in line)
    return {name.strip().lower(): value.strip() for name, value in fields}


def inflate(content: bytes) -> Iterator[bytes]:
    """The stream of an archive in parts, whether it has one gzip member or many."""
    view, at = memoryview(content), 0
    stream = zlib.decompressobj(31)
    while at < len(view):
        part = view[at : at + INFLATE_BYTES]
        yield stream.decompress(part)
        at += len(part)
        if stream.eof:
            at -= len(stream.unused_data)
            while at < len(view) and not view[at]:  # padding between members
                at += 1
            stream = zlib.decompressobj(31)


def split_records(parts: Iterator[bytes]) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields and bytes of each record in a stream."""
    held, start = bytearray(), 0
    end, fields = -1, {}
    for part in parts:
        del held[:start]
        end -= start if end >= 0 else 0
        start = 0
        held += part
        while True:
            if end < 0:
                head = held.find(b"\r\n\r\n", start)
                if head < 0:
                    break
                fields = _header(bytes(held[start:head]))
                end = head + 4 + int(fields["content-length"]) + 4
            if end > len(held):
                break
            yield fields, bytes(held[start:end])
            start, end = end, -1


def as_member(record: bytes) -> bytes:
    """A gzip member of its own that ends in a zero byte, as its length field does below 16 MB.

    A longer record is followed by an empty member, which ends in one.
    """
    member = gzip.compress(record, 6, mtime=0)
    return member if member.endswith(b"\0") else member + gzip.compress(b"", mtime=0)


def _file_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each record's member and its line of the index, both without the zero byte that ends them."""
    names = [c.split()[0] for c in _FILE_PARTS.split(", ")]
    fields_of_line = [c.split()[0] for c in _INDEX.split(", ")]
    kinds = [pa.string(), pa.string(), pa.int64(), pa.binary()]

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)

    for batch in batches:
        for path, content in zip(batch.column(0), batch.column(1)):
            archive = path.as_py().rsplit("/", 1)[-1].split(".")[0]
            rows, size, offset = [], 0, 0
            for number, (fields, record) in enumerate(split_records(inflate(content.as_buffer()))):
                member = as_member(record)
                names_of_record = [fields.get(f"warc-{name}") for name in ("type", "record-id", "target-uri")]
                line = dict(zip(fields_of_line, [number, offset, len(member), *names_of_record]))
                rows.append(("archives", archive, number, member[:-1]))
                rows.append(("index", archive, number, json.dumps(line).encode()))
                offset += len(member)
                size += len(member)
                if size >= BATCH_BYTES:
                    yield batch_of(rows)
                    rows, size = [], 0
            if rows:
                yield batch_of(rows)


def normalise(spark: SparkSession, source: str, target: str) -> None:
    """Rewrite the archives in ``source`` with a gzip member for each record.

    Every stream is inflated once. Its new archive goes to a folder of its own
    under ``target/kind=archives``, and the index beside it to the same folder
    under ``target/kind=index`` (see :func:`read_index`). Each archive is one
    task's work and is held compressed, at most 2 GB; its stream is never held
    whole. Empty archives are left out.
    """
    whole = spark.read.format("binaryFile").load(source).select("path", "content")
    parts = whole.mapInArrow(_file_parts, _FILE_PARTS).sortWithinPartitions("kind", "archive", "record")
    # The text sink copies bytes as they are and ends each row with a zero.
    rows = parts.select("kind", "archive", F.col("value").cast("string").alias("value"))
    rows.write.partitionBy("kind", "archive").option("lineSep", "\0").text(target)


def _files(spark: SparkSession, target: str, kind: str, form: str, value: str) -> DataFrame:
    """``archive`` and the column ``value`` of the files of one kind; none if there were no archives."""
    path = F.col("_metadata.file_path")
    files = spark.read.option("recursiveFileLookup", "true").option("lineSep", "\0").format(form).load(target)
    return files.where(path.contains(f"/kind={kind}/")).select(F.regexp_extract(path, r"/archive=([^/]+)/", 1).alias("archive"), value)


def read_index(spark: SparkSession, target: str) -> DataFrame:
    """``archive, record, offset, length, record_type, record_id, target_uri``: where each record's member lies."""
    lines = _files(spark, target, "index", "text", "value")
    return lines.select("archive", F.from_json("value", _INDEX).alias("line")).select("archive", "line.*")


def _page(urn: str | None) -> int | None:
    digits = (urn or "").strip("<>").removeprefix(RECORD_ID)
    return int(digits) if digits else None


def parse_record(record: bytes) -> tuple:
    """``page_id, payload_bytes, payload_digest, record_type, refers_to`` of one record."""
    head = record.index(b"\r\n\r\n") + 4
    fields = _header(record[: head - 4])
    body = record.index(b"\r\n\r\n", head) + 4
    if fields["warc-type"] == "revisit":
        size = int(_header(record[head : body - 4])["content-length"])
        digest = fields["warc-payload-digest"].removeprefix("sha1:")
    else:
        payload = memoryview(record)[body : head + int(fields["content-length"])]
        size, digest = len(payload), hashlib.sha1(payload).hexdigest()
    return _page(fields["warc-record-id"]), size, digest, fields["warc-type"], _page(fields.get("warc-refers-to"))


def read_records(spark: SparkSession, target: str) -> DataFrame:
    """Read every record that the index of ``target`` lists, each by its own member.

    Returns ``page_id, payload_bytes, payload_digest, record_type, refers_to``.
    A response's size and digest come from its payload as read back, a revisit's
    from its headers.
    """
    places = read_index(spark, target).groupBy("archive").agg(F.sort_array(F.collect_list(F.struct("offset", "length"))).alias("places"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64()]
        names = [c.split()[0] for c in _RECORDS.split(", ")]
        for batch in batches:
            for content, found in zip(batch.column(0), batch.column(1).to_pylist()):
                archive = memoryview(content.as_buffer())
                rows = [parse_record(gzip.decompress(archive[p["offset"] : p["offset"] + p["length"]])) for p in found]
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)

    files = _files(spark, target, "archives", "binaryFile", "content")
    return files.join(places, "archive").select("content", "places").mapInArrow(run, _RECORDS)
