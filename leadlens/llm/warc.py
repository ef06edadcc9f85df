"""Web archives: write pages as WARC records, give every record its own gzip member, read back.

``write_archives`` writes records with Spark's text writer, which compresses each file as one
gzip stream. Such a file can only be read from its start. ``split_members`` inflates each
stream once and writes every record as a member of its own, with a sidecar index of offsets
(``<archive>.idx``), so that ``read_archives`` can seek to any record.

Pages with equal payloads of at least ``min_bytes`` are stored once: the smallest id is a
``response``, the others are ``revisit`` records that name it.

Odd input: a null payload is empty, a null address stays out of the header, and control
characters in an address are percent-encoded. A row with a null id is archived without a
record name. Extra columns are ignored. Files are written under a new name and renamed when
complete, so a repeated task replaces its own result.
"""

from __future__ import annotations

import gzip
import uuid
import zlib
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadlens.session import run_path

BREAK = "\r\n"
HTTP_HEAD = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
DIGITS, BASE32 = "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def base32_sha1(data: Column) -> Column:
    """SHA-1 in upper-case base 32: four groups of 40 bits, eight digits each."""
    digest = F.sha1(data)
    groups = [F.lpad(F.conv(F.substring(digest, 1 + 10 * i, 10), 16, 32), 8, "0") for i in range(4)]
    return F.translate(F.concat(*groups), DIGITS, BASE32)


def write_archives(
    pages: DataFrame,
    path: str,
    key: str = "page_id",
    url: str = "url",
    payload: str = "html",
    min_bytes: int = 0,
    date: str = "1970-01-01T00:00:00Z",
) -> None:
    """Write one record per page into gzip files under ``path``."""
    body = F.coalesce(F.col(payload), F.lit(""))
    rows = pages.select(F.col(key).alias("k"), F.col(url).alias("u"), body.alias("p")).withColumn(
        "digest", base32_sha1(F.col("p").cast("binary"))
    )
    firsts = (
        rows.where(F.octet_length("p") >= min_bytes)
        .groupBy("digest")
        .agg(F.min("k").alias("first"), F.count("*").alias("n"))
        .where("n > 1")
        .select("digest", "first")
    )
    rows = rows.join(firsts, "digest", "left")
    revisit = F.coalesce((F.col("k") != F.col("first")) & (F.octet_length("p") >= min_bytes), F.lit(False))

    def name(column: str) -> Column:
        return F.concat(F.lit("<urn:page:"), F.col(column).cast("string"), F.lit(">"))

    def field(title: str, value: Column) -> Column:
        return F.concat(F.lit(f"{title}: "), value.cast("string"))

    address = F.regexp_replace(F.regexp_replace("u", r"[\r\n]", "%0A"), r"[\x00-\x20\x7F]", "%20")
    block = F.concat(F.lit(HTTP_HEAD), F.when(revisit, F.lit("")).otherwise(F.col("p")))
    head = F.concat_ws(
        BREAK,
        F.lit("WARC/1.1"),
        field("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        field("WARC-Record-ID", name("k")),
        field("WARC-Date", F.lit(date)),
        field("WARC-Target-URI", address),
        field("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("digest"))),
        field("WARC-Refers-To", F.when(revisit, name("first"))),
        field("Payload-Length", F.octet_length("p")),
        F.lit("Content-Type: application/http; msgtype=response"),
        field("Content-Length", F.octet_length(block)),
    )
    record = F.concat(head, F.lit(BREAK * 2), block)
    rows.select(record.alias("value")).write.option("compression", "gzip").option("lineSep", BREAK * 2).text(path)


def read_record(stream: BinaryIO) -> tuple[dict[str, str], bytes, bytes] | None:
    """Header fields, block and raw bytes of the next record; None at the end."""
    lines = []
    while (line := stream.readline()) not in (b"\r\n", b""):
        lines.append(line)
    if not lines:
        return None
    fields = dict(x.decode().rstrip("\r\n").split(": ", 1) for x in lines[1:])
    block = stream.read(int(fields["Content-Length"]))
    if stream.read(4) != b"\r\n\r\n":
        raise ValueError(f"record {fields.get('WARC-Record-ID')} does not end where its length says")
    return fields, block, b"".join(lines) + b"\r\n" + block + b"\r\n\r\n"


def split_members(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Rewrite each gzip file of ``source`` record by record; ``(archive, records)`` of the new files."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(source).select("path")

    def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyarrow import fs

        store, base = fs.FileSystem.from_uri(target)
        store.create_dir(base)
        origin, folder = fs.FileSystem.from_uri(source)
        for batch in batches:
            for path in batch.column(0).to_pylist():
                file = path.rsplit("/", 1)[1]
                name = f"{file.split('.')[0]}.warc.gz"
                draft, offset, index = f"{base}/.{name}-{uuid.uuid4().hex}", 0, []
                with origin.open_input_stream(f"{folder}/{file}", compression=None) as raw, store.open_output_stream(
                    draft, compression=None
                ) as out:
                    stream = gzip.GzipFile(fileobj=raw)
                    while record := read_record(stream):
                        packer = zlib.compressobj(wbits=31)
                        member = packer.compress(record[2]) + packer.flush()
                        index.append(f"{record[0].get('WARC-Record-ID', '-')} {offset} {len(member)}\n")
                        offset += out.write(member)
                with store.open_output_stream(f"{draft}.idx", compression=None) as out:
                    out.write("".join(index).encode())
                store.move(f"{draft}.idx", f"{base}/{name}.idx")
                store.move(draft, f"{base}/{name}")
                yield pa.RecordBatch.from_pydict({"archive": [f"{target}/{name}"], "records": [len(index)]})

    manifest = run_path(spark, "archives")
    files.repartition(spark.sparkContext.defaultParallelism * 4).mapInArrow(rewrite, "archive string, records long").write.parquet(manifest)
    return spark.read.parquet(manifest)


def read_archives(archives: DataFrame) -> DataFrame:
    """One row per record, found through the sidecar indexes: its fields and its payload."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import io

        from pyarrow import fs

        kinds = pa.schema([("fields", pa.map_(pa.string(), pa.string())), ("payload", pa.binary())])
        for batch in batches:
            for archive in batch.column("archive").to_pylist():
                store, path = fs.FileSystem.from_uri(archive)
                with store.open_input_stream(f"{path}.idx", compression=None) as stream:
                    index = [line.split() for line in stream.read().decode().splitlines()]
                with store.open_input_file(path) as file:
                    held, size = [], 0
                    for _, offset, length in index:
                        member = zlib.decompress(file.read_at(int(length), int(offset)), wbits=31)
                        fields, block, _ = read_record(io.BytesIO(member))
                        held.append({"fields": list(fields.items()), "payload": block.split(b"\r\n\r\n", 1)[1]})
                        size += len(block)
                        if size > 4 << 20:
                            yield pa.RecordBatch.from_pylist(held, kinds)
                            held, size = [], 0
                    if held:
                        yield pa.RecordBatch.from_pylist(held, kinds)

    parts = archives.sparkSession.sparkContext.defaultParallelism * 4
    return archives.repartition(parts).mapInArrow(read, "fields map<string, string>, payload binary")
