"""Web archives (WARC): writing pages as records and reading them as a Spark data source.

Pages whose payload was seen before are revisit records that refer to the first page.  The
source plans one partition per archive, reads a record's headers first and passes over
payloads that no one asked for: those of records that a pushed filter rejects, and all of
them with the option ``payload`` set to false.
"""

from __future__ import annotations

import base64
import hashlib
import io
import re
import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from datetime import datetime, timezone

import pyarrow as pa
import pyarrow.parquet
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, EqualTo, Filter, In, InputPartition

from gridspark.llm.frames import new_folder, stored
from gridspark.llm.token_files import open_folder

_SCHEMA = ("record_type string, page_id long, url string, payload_digest string, payload_bytes long, "
           "refers_to long, payload binary")
_REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _id_of(name: str) -> int | None:
    digits = name.removeprefix("<urn:page:").removesuffix(">")
    return int(digits) if digits.lstrip("-").isdigit() else None


def _record(page_id: int | None, url: str | None, payload: bytes, first: int | None) -> bytes:
    """A response, or a revisit of the page ``first`` without its payload."""
    address = re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url or "")
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if first is not None else http + payload
    head = [f"WARC-Type: {'response' if first is None else 'revisit'}", f"WARC-Record-ID: <urn:page:{page_id}>",
            f"WARC-Date: {datetime.now(timezone.utc):%Y-%m-%dT%H:%M:%SZ}", f"WARC-Target-URI: {address}",
            f"WARC-Payload-Digest: sha1:{base64.b32encode(hashlib.sha1(payload).digest()).decode()}",
            "Content-Type: application/http;msgtype=response", f"Content-Length: {len(block)}"]
    if first is not None:
        head += [f"WARC-Refers-To: <urn:page:{first}>", f"WARC-Profile: {_REVISIT}"]
    return b"WARC/1.1\r\n" + "\r\n".join(head).encode("utf-8", "replace") + b"\r\n\r\n" + block + b"\r\n\r\n"


def write_archives(pages: DataFrame, least: int = 0, folder: str | None = None) -> str:
    """Write (page_id, url, html) as archives, one per task, and return the folder that lists them.

    Of pages with equal payloads of at least ``least`` bytes the one with the smallest page_id is the
    response; rows that repeat that id are responses too.  Null pages have an empty payload.  The list
    names the archives of finished tasks only.
    """
    folder = folder or new_folder(pages.sparkSession, "archives")
    body = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    rows = pages.select("page_id", "url", "html", F.sha1(body).alias("digest"))
    again = stored(rows.where(F.length(body) >= least).groupBy("digest")
                   .agg(F.min("page_id").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n"), "repeated-payloads")
    marked = rows.join(again, "digest", "left").select("page_id", "url", "html", F.when(
        F.col("page_id").eqNullSafe(F.col("first")), None).otherwise(F.col("first")).alias("first"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = open_folder(folder)
        files.create_dir(root, recursive=True)
        name, records = f"{uuid.uuid4().hex}.warc", 0
        with files.open_output_stream(f"{root}/{name}") as out:
            for batch in batches:
                for page_id, url, html, first in zip(*(c.to_pylist() for c in batch.columns)):
                    out.write(_record(page_id, url, (html or "").encode("utf-8", "replace"), first))
                    records += 1
        yield pa.RecordBatch.from_pydict({"path": [f"{folder}/{name}"], "records": [records]})

    listed = marked.mapInArrow(write, "path string, records long")
    path = new_folder(pages.sparkSession, "archive-list")
    listed.write.parquet(path)
    return path


@dataclass
class Archive(InputPartition):
    path: str


def read_records(file: io.BufferedIOBase, wanted: dict[str, set], payload: bool) -> Iterator[tuple]:
    """Records whose headers match; other records' blocks are passed over unread.

    Archives of other writers are read too: what a record doesn't state is null, and a record that holds
    no HTTP message (such as ``warcinfo``) has its whole block as payload.
    """
    while line := file.readline():
        if not line.startswith(b"WARC/"):
            continue
        head = _headers(file)
        after = file.tell() + int(head.get("content-length") or 0)
        own = {"record_type": head.get("warc-type"), "page_id": _id_of(head.get("warc-record-id", "")), "url": head.get("warc-target-uri")}
        if all(own[name] in values for name, values in wanted.items()):
            is_http = head.get("content-type", "").startswith("application/http") and file.tell() < after
            http = _headers(file) if is_http and file.readline() else {}
            length = max(0, after - file.tell())
            has = payload and own["record_type"] != "revisit"
            if own["record_type"] == "revisit":  # its payload is in the record it refers to
                stated = http.get("content-length", "")
                length = int(stated) if stated.isdecimal() else None
            digest = head.get("warc-payload-digest")
            yield (*own.values(), digest and digest.removeprefix("sha1:"), length,
                   _id_of(head.get("warc-refers-to", "")), file.read(length) if has else None)
        file.seek(after)


def _headers(file: io.BufferedIOBase) -> dict[str, str]:
    found = {}
    while (line := file.readline().decode("utf-8", "replace").rstrip("\r\n")):
        name, _, value = line.partition(":")
        found[name.lower()] = value.strip()
    return found


class WarcReader(DataSourceReader):
    def __init__(self, options: dict[str, str]):
        self._list = options["path"]
        self._payload = options.get("payload", "true").lower() == "true"
        self._wanted: dict[str, set] = {}

    def pushFilters(self, filters: list[Filter]) -> Iterable[Filter]:
        """Takes equality and membership on the record type, page and address; Spark applies the rest."""
        for f in filters:
            values = {f.value} if isinstance(f, EqualTo) else set(f.value) if isinstance(f, In) else None
            if values is not None and f.attribute in (("record_type",), ("page_id",), ("url",)):
                name = f.attribute[0]
                self._wanted[name] = self._wanted.get(name, values) & values
            else:
                yield f

    def partitions(self) -> list[Archive]:
        files, inner = open_folder(self._list)
        return [Archive(p) for p in pa.parquet.read_table(inner, filesystem=files, columns=["path"])["path"].to_pylist()]

    def read(self, partition: Archive) -> Iterator[tuple]:
        files, inner = open_folder(partition.path)
        with files.open_input_file(inner) as source:
            yield from read_records(io.BufferedReader(source, 1 << 20), self._wanted, self._payload)


class WarcSource(DataSource):
    """``spark.read.format("warc").load(list)``, with the folder that ``write_archives`` returns or another
    Parquet table whose column ``path`` names uncompressed archives."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return _SCHEMA

    def reader(self, schema) -> WarcReader:
        return WarcReader(self.options)


def read_archives(spark: SparkSession, listed: str, payload: bool = True) -> DataFrame:
    """Records of the listed archives; without ``payload`` only their headers are read."""
    spark.dataSource.register(WarcSource)
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    return spark.read.format("warc").option("payload", str(payload).lower()).load(listed)
