"""WARC archives of web pages: writing them with Spark's text writer, and a data source that reads them.

The reader takes whole files as partitions, packed to an even size. It parses the
headers of a record first. Filters on record type and other headers are pushed
into it, and the payload of a record that fails them, or that is not asked for,
is skipped without being read. Files whose names end in ``.gz`` are decompressed as
they are read; there a skipped payload is decompressed, but not kept.
"""

from __future__ import annotations

import gzip
import io
from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import (
    DataSource,
    DataSourceReader,
    EqualTo,
    Filter,
    In,
    InputPartition,
    IsNotNull,
    StringStartsWith,
)

from ratelens.sources.scratch import scratch_path, written
from ratelens.sources.tables import read_table

#: Equal payloads from this size on are stored once.
LEAST_REVISIT_BYTES = 1000
PARTITION_BYTES = 64 << 20
END = "\r\n\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

#: Columns of the reader that come from headers, and the headers. HTTP headers start the block of a record.
WARC_HEADERS = {
    "record_type": "warc-type",
    "record_id": "warc-record-id",
    "target_uri": "warc-target-uri",
    "refers_to": "warc-refers-to",
    "payload_digest": "warc-payload-digest",
}
SCHEMA = ", ".join(f"{c} string" for c in WARC_HEADERS) + ", payload_length bigint, payload binary"


def write_archive(pages: DataFrame, path: str) -> None:
    """Write a record for each row of ``(page_id, url, html)`` to WARC files in the new folder ``path``.

    Of equal payloads of at least LEAST_REVISIT_BYTES, the one with the largest
    ``page_id`` is stored as a response, and the others refer to it as revisits.
    A null html is an empty payload; a null url has no target. Rows with a null or
    repeated ``page_id`` are written like any others.
    """
    html = F.coalesce("html", F.lit(""))
    pages = pages.select("page_id", "url", html.alias("html"), F.sha1(html).alias("digest"), F.octet_length(html).alias("size"))
    copies = pages.where(F.col("size") >= LEAST_REVISIT_BYTES).groupBy("digest")
    shared = copies.agg(F.min("page_id").alias("first"), F.max("page_id").alias("stored")).where("first != stored")
    # Few payloads are shared. Once their number is known, the join can often leave the pages where they are.
    pages = pages.join(written(shared.select("digest", "stored"), "shared-payloads"), "digest", "left")
    revisit = F.coalesce(F.col("page_id") != F.col("stored"), F.lit(False))
    header = lambda name, value: F.concat(F.lit(f"{name}: "), value, F.lit("\r\n"))
    page = lambda number: F.concat(F.lit("<urn:page:"), F.coalesce(number.cast("string"), F.lit("")), F.lit(">"))
    http = F.concat(
        F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"), header("Content-Length", F.col("size").cast("string")), F.lit("\r\n")
    )
    block = F.concat(http, F.when(revisit, "").otherwise(F.col("html")))
    record = F.concat(
        F.lit("WARC/1.1\r\n"),
        header("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        header("WARC-Record-ID", page(F.col("page_id"))),
        header("WARC-Date", F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        F.coalesce(header("WARC-Target-URI", F.regexp_replace("url", r"[\r\n]+", "")), F.lit("")),
        header("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("digest"))),
        F.when(revisit, F.concat(header("WARC-Refers-To", page(F.col("stored"))), header("WARC-Profile", F.lit(REVISIT_PROFILE)))).otherwise(""),
        F.lit("Content-Type: application/http; msgtype=response\r\n"),
        header("Content-Length", F.octet_length(block).cast("string")),
        F.lit("\r\n"),
        block,
    )
    pages.select(record.alias("value")).write.option("lineSep", END).text(path)


class Files(InputPartition):
    def __init__(self, paths: list[str]):
        self.paths = paths


def _open_filesystem(path: str):
    from pyarrow import fs

    if "://" not in path:
        path = "file://" + path.removeprefix("file:")
    return fs.FileSystem.from_uri(path)


def _buffered(path: str, raw) -> io.BufferedReader:
    return io.BufferedReader(gzip.GzipFile(fileobj=raw) if path.endswith(".gz") else raw, 1 << 20)


def _headers(stream) -> dict[str, str]:
    """Header lines up to the empty one, with names in lower case."""
    found = {}
    while (line := stream.readline().rstrip(b"\r\n")):
        name, _, value = line.decode("utf-8", "replace").partition(":")
        found[name.strip().lower()] = value.strip()
    return found


class WarcReader(DataSourceReader):
    def __init__(self, options: dict[str, str]):
        self._path = options["path"]
        self._with_payload = options.get("payload", "true").lower() != "false"
        self._filters: list[Filter] = []

    def pushFilters(self, filters: list[Filter]) -> Iterator[Filter]:
        for f in filters:
            if isinstance(f, (EqualTo, In, IsNotNull, StringStartsWith)) and f.attribute[0] in WARC_HEADERS:
                self._filters.append(f)
            else:
                yield f

    def partitions(self) -> Sequence[InputPartition]:
        from pyarrow import fs

        system, root = _open_filesystem(self._path)
        files = [f for f in system.get_file_info(fs.FileSelector(root, recursive=True)) if f.is_file and f.base_name[0] not in "._"]
        out, size = [[]], 0
        for f in sorted(files, key=lambda f: f.path):
            if out[-1] and size + f.size > PARTITION_BYTES:
                out.append([])
                size = 0
            out[-1].append(f.path)
            size += f.size
        return [Files(paths) for paths in out]

    def _wanted(self, record: dict[str, str | None]) -> bool:
        for f in self._filters:
            value = record[f.attribute[0]]
            if value is None:
                return False
            if isinstance(f, EqualTo) and value != f.value or isinstance(f, In) and value not in f.value:
                return False
            if isinstance(f, StringStartsWith) and not value.startswith(f.value):
                return False
        return True

    def read(self, partition: Files) -> Iterator[tuple]:
        system, _ = _open_filesystem(self._path)
        for path in partition.paths:
            with system.open_input_file(path) as raw, _buffered(path, raw) as stream:
                while stream.readline():  # the version line
                    headers = _headers(stream)
                    end = stream.tell() + int(headers["content-length"])
                    record = {column: headers.get(name) for column, name in WARC_HEADERS.items()}
                    if self._wanted(record):
                        length = _headers(stream).get("content-length") if "http" in headers.get("content-type", "") else None
                        payload = stream.read(end - stream.tell()) if self._with_payload and record["record_type"] != "revisit" else None
                        yield (*record.values(), int(length) if length else None, payload)
                    stream.seek(end + len(END))


class WarcDataSource(DataSource):
    """``spark.read.format("warc").load(folder)``; the option ``payload=false`` leaves payloads unread."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema) -> WarcReader:
        return WarcReader(dict(self.options))


def read_archive(spark: SparkSession, path: str, payload: bool = True) -> DataFrame:
    """Records of all WARC files under ``path``: headers as columns, the HTTP payload's stated length, and the payload.

    Revisits have no payload. Turns on filter pushdown for Python data sources in the session.
    """
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcDataSource)
    return spark.read.format("warc").option("payload", str(payload).lower()).load(path)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages and report what the archive holds: size and digest of each payload, and which ones are stored once."""
    path = scratch_path(spark, "warc")
    write_archive(read_table(spark, folder, "pages"), path)
    records = read_archive(spark, path)
    number = lambda column: F.regexp_extract(column, r"^<urn:page:(-?\d+)>$", 1).try_cast("bigint")
    stored = F.col("payload").isNotNull()
    return records.select(
        number("record_id").alias("page_id"),
        F.when(stored, F.octet_length("payload")).otherwise(F.col("payload_length")).cast("long").alias("payload_bytes"),
        F.when(stored, F.sha1("payload")).otherwise(F.regexp_replace("payload_digest", "^sha1:", "")).alias("payload_digest"),
        "record_type",
        number("refers_to").alias("refers_to"),
    )
