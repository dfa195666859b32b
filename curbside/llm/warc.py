"""Write pages to WARC archives, normalise whole-file gzip archives, and read records back.

``write_archives`` lets Spark write one gzip stream per task.  Such a file can only be read
from its start.  ``normalize_archives`` inflates each file once, as a stream, and writes every
record as a gzip member of its own, with an index of file, offset and length; ``read_records``
then opens any record without touching the others.  It takes archives from elsewhere too.
"""

from __future__ import annotations

import gzip
import hashlib
import posixpath
import uuid
from collections.abc import Iterator
from string import ascii_letters
from urllib.parse import unquote, urlsplit

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from curbside.operators.materialize import stage, write_table

RECORD_ID = "urn:x-page:"
IDENTICAL = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD_END = b"\r\n\r\n"
#: Follows the end of a record; the file's first record begins with the same word.
NEXT_RECORD = "\r\n\r\nWARC/"
READ_BYTES = 8 << 20


def _lines(*parts: Column | str) -> Column:
    """Join header lines; a NULL line is left out."""
    return F.concat_ws("\r\n", *(F.lit(part) if isinstance(part, str) else part for part in parts))


def page_records(pages: DataFrame, date: str = "1970-01-01T00:00:00Z", least_bytes: int = 100) -> DataFrame:
    """One WARC record (``record`` string) per row of ``page_id, url, html``.

    The page with the smallest id among equal payloads of at least ``least_bytes`` is a
    response, the others are revisits that refer to it and carry no payload.  A NULL html is an
    empty payload, a NULL url ``about:blank``; white space and control characters in a url
    would break its header line and are dropped.
    """
    body = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("payload"))
    body = body.withColumn("digest", F.sha2("payload", 256))
    # only ids and digests meet, so a payload that many pages share does not pass through one task
    digests = stage(body.filter(F.octet_length("payload") >= least_bytes).select("page_id", "digest"), "digests")
    first = digests.groupBy("digest").agg(F.min("page_id").alias("original"), F.count("*").alias("copies"))
    first = stage(first.filter("copies > 1").drop("copies"), "repeated-digests")
    copies = stage(digests.join(first, "digest").distinct(), "copies")
    known = body.join(copies, ["page_id", "digest"], "left")
    is_revisit = F.col("original") != F.col("page_id")
    http = F.concat(
        F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
        F.octet_length("payload").cast("string"),
        F.lit("\r\n\r\n"),
    )
    block = F.concat(http, F.when(is_revisit, F.lit("")).otherwise(F.col("payload")))
    url = F.regexp_replace("url", r"[\x00-\x20\x7f]", "")
    record = known.select("page_id", "original", "digest", block.alias("block"), url.alias("url"), is_revisit.alias("again"))
    refers = F.concat(F.lit(f"WARC-Refers-To: <{RECORD_ID}"), F.col("original").cast("string"), F.lit(">"))
    header = _lines(
        "WARC/1.1",
        F.when(F.col("again"), F.lit("WARC-Type: revisit")).otherwise(F.lit("WARC-Type: response")),
        F.concat(F.lit(f"WARC-Record-ID: <{RECORD_ID}"), F.col("page_id").cast("string"), F.lit(">")),
        f"WARC-Date: {date}",
        F.concat(F.lit("WARC-Target-URI: "), F.coalesce(F.nullif("url", F.lit("")), F.lit("about:blank"))),
        F.concat(F.lit("WARC-Payload-Digest: sha256:"), F.col("digest")),
        F.when(F.col("again"), F.lit(f"WARC-Profile: {IDENTICAL}")),
        F.when(F.col("again"), refers),
        "Content-Type: application/http; msgtype=response",
        F.concat(F.lit("Content-Length: "), F.octet_length("block").cast("string")),
    )
    return record.select(F.concat(header, F.lit("\r\n\r\n"), F.col("block")).alias("record"))


def write_archives(records: DataFrame, path: str) -> None:
    """Write records as WARC files, each one gzip stream."""
    ended = records.select(F.concat("record", F.lit("\r\n")))
    ended.write.option("compression", "gzip").option("lineSep", "\r\n").text(path)


def _store(uri: str) -> tuple[fs.FileSystem, str]:
    scheme = uri.partition(":")[0] if set(uri.partition(":")[0]) <= set(ascii_letters + "3") else ""
    if scheme == "file":
        uri = "/" + uri.partition(":")[2].lstrip("/")
    return fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


def split_header(record: bytes) -> tuple[dict[str, str], int]:
    """Named fields (lower-case names) and the length of a header with its empty line."""
    head, found, _ = record.partition(RECORD_END)
    if not found:
        return {}, 0
    lines = (line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in lines}, len(head) + 4


def _record_size(record: bytes) -> int:
    """Bytes that the record's header announces; more than there are while that is cut off."""
    fields, size = split_header(record)
    return size + int(fields.get("content-length", 0)) if size else len(record) + 1


def _whole_records(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, bytes]]:
    """Join parts of a record whose payload holds the text that separates records."""
    file, record = None, b""
    for batch in batches:
        for name, part in zip(batch["file"].to_pylist(), batch["part"].to_pylist()):
            if name == file and _record_size(record) > len(record):
                record += NEXT_RECORD.encode() + part
                continue
            if record:
                yield file, record
            record = part if name != file else b"WARC/" + part
            file = name
    if record:
        yield file, record


def normalize_archives(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Rewrite the gzipped WARC files in ``source`` with one gzip member per record.

    Returns the index, also kept as a table in ``target``/index: ``file, offset, length,
    record_id``.  Archives keep their names and the folders they lie in.  Files get their final name only when complete, so a task that is repeated
    after a lost executor replaces what the first attempt left.
    """
    parts = (
        spark.read.option("lineSep", NEXT_RECORD)
        .option("recursiveFileLookup", True)
        .text(source)
        .select(F.col("_metadata.file_path").alias("file"), F.col("value").cast("binary").alias("part"))
    )
    archives = posixpath.join(target, "archives")
    root = urlsplit(source).path.rstrip("/") + "/"

    def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, folder = _store(archives)
        store.create_dir(folder, recursive=True)
        current, sink, draft, rows = None, None, "", []

        def finish() -> pa.RecordBatch:
            sink.close()
            store.move(draft, f"{folder}/{name_of(current)}")
            return pa.RecordBatch.from_pylist(rows, schema)

        for file, record in _whole_records(batches):
            if file != current:
                if sink:
                    yield finish()
                current, rows = file, []
                place = posixpath.dirname(f"{folder}/{name_of(file)}")
                store.create_dir(place, recursive=True)
                draft = f"{place}/.{uuid.uuid4().hex}"
                sink = store.open_output_stream(draft, compression=None)
            size = min(len(record), _record_size(record))
            member = gzip.compress(record[:size] + RECORD_END, mtime=0)
            fields, _ = split_header(record)
            rows.append(
                {
                    "file": f"{archives}/{name_of(file)}",
                    "offset": sink.tell(),
                    "length": len(member),
                    "record_id": fields.get("warc-record-id"),
                }
            )
            sink.write(member)
        if sink:
            yield finish()

    def name_of(file: str) -> str:
        path = unquote(urlsplit(file).path)
        return path.removeprefix(root).lstrip("/")

    schema = pa.schema(
        {"file": pa.string(), "offset": pa.int64(), "length": pa.int64(), "record_id": pa.string()}
    )
    index = parts.mapInArrow(rewrite, "file string, offset long, length long, record_id string")
    return write_table(index, posixpath.join(target, "index"))


def read_records(index: DataFrame) -> DataFrame:
    """Open every record of an index by its offset: ``record_id, record_type, refers_to,
    payload_bytes, payload_digest, payload``.

    Size and digest are those of the payload found; a revisit has none (NULL) and reports
    what its headers say.
    """
    size = index.agg(F.sum("length")).first()[0] or 0
    spread = index.repartitionByRange(size // READ_BYTES + 1, "file", "offset").sortWithinPartitions("file", "offset")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, source = None, None
        for batch in batches:
            rows, held = [], 0
            for row in batch.to_pylist():
                if row["file"] != name:
                    name = row["file"]
                    store, path = _store(name)
                    source = store.open_input_file(path)
                source.seek(row["offset"])
                rows.append(parse_record(gzip.decompress(source.read(row["length"]))))
                held += len(rows[-1]["payload"] or b"")
                if held > READ_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, held = [], 0
            yield pa.RecordBatch.from_pylist(rows, schema)

    schema = pa.schema(
        {
            "record_id": pa.string(),
            "record_type": pa.string(),
            "refers_to": pa.string(),
            "payload_bytes": pa.int64(),
            "payload_digest": pa.string(),
            "payload": pa.binary(),
        }
    )
    columns = "record_id string, record_type string, refers_to string, payload_bytes long, payload_digest string, payload binary"
    return spread.mapInArrow(read, columns)


def parse_record(record: bytes) -> dict:
    """Fields of one HTTP response or revisit record."""
    fields, head = split_header(record)
    block = record[head : head + int(fields.get("content-length", 0))]
    http, http_head = split_header(block)
    revisit = fields.get("warc-type") == "revisit"
    payload = None if revisit else block[http_head:]
    return {
        "record_id": fields.get("warc-record-id", "").strip("<>"),
        "record_type": fields.get("warc-type"),
        "refers_to": fields["warc-refers-to"].strip("<>") if "warc-refers-to" in fields else None,
        "payload_bytes": int(http.get("content-length", 0)) if revisit else len(payload),
        "payload_digest": fields.get("warc-payload-digest", "").rpartition(":")[2]
        if revisit
        else hashlib.sha256(payload).hexdigest(),
        "payload": payload,
    }


def page_number(record_id: Column) -> Column:
    """The page id in a record id that ``page_records`` made."""
    return F.substring_index(record_id, ":", -1).cast("long")
