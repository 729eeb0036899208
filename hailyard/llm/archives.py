"""Convert legacy ARC web archives to WARC, deduplicating payloads.

The first pass indexes the payload digest of every capture. Only this narrow index is shuffled to select the original
of each payload across all files. The second pass streams each ARC file into a WARC file. Tasks open files directly,
so the files must be on a file system that Arrow supports: a shared mount, HDFS, S3, GCS or Azure.
"""

import gzip
import io
import posixpath
import re
import uuid
import zlib
from collections.abc import Iterator
from contextlib import contextmanager, suppress
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, count, isnull, struct

from hailyard.executors import resolve_arrow_path
from hailyard.llm.arc import ArcRecord, CorruptArchiveError, read_arc
from hailyard.llm.warc import (
    IDENTICAL_PAYLOAD_PROFILE,
    digest,
    format_record,
    parse_int_header,
    read_warc,
    split_http,
)
from hailyard.llm.workers import map_rows
from hailyard.operators.joins import join_summary
from hailyard.storage.files import absolute_path, escape_glob, exists, make_folder
from hailyard.storage.scratch import materialize_at, working_tables

_CORRUPTION_ERRORS = (CorruptArchiveError, EOFError, gzip.BadGzipFile, zlib.error)
_URI_SAFE_CHARS = "!#$%&'()*+,/:;=?@[]"
_INDEX_SCHEMA = "path string, offset bigint, digest string, capture_id bigint, date string, record_id string, uri string"
_MANIFEST_SCHEMA = "arc_path string, warc_path string, n_records bigint, n_revisits bigint, damage string"
_RECORDS_SCHEMA = (
    "record_id string, record_type string, uri string, date string, capture_id bigint, refers_to_record string, "
    "payload_bytes bigint, payload_digest string, payload binary"
)


def convert_archives(
    spark: SparkSession,
    source: str,
    target: str,
    min_revisit_bytes: int = 0,
    id_header: str | None = None,
    compression_level: int = 1,
) -> DataFrame:
    """Convert each `*.arc` and `*.arc.gz` under `source` to a `.warc.gz` in the new folder `target`.

    The file description becomes a `warcinfo` record, an HTTP capture a `response`, and any other capture a `resource`.
    Payloads of at least `min_revisit_bytes` are deduplicated: the first is kept and the rest become `revisit` records.
    Duplicates are ordered by the integer in the HTTP header `id_header` (missing values last), then by date.
    Record ids are derived from the file path and offset, so a retried task writes identical bytes.

    Returns the manifest stored in `target`: `arc_path, warc_path, n_records, n_revisits, damage`. A corrupt file is
    converted up to the first error, which is reported in `damage`. Empty payloads are treated like any other.
    If there are no input files, the manifest is empty.
    """
    target = absolute_path(spark, target)
    if exists(spark, target):
        raise FileExistsError(target)
    make_folder(spark, target)

    def index_file(path: str) -> Iterator[tuple]:
        with suppress(*_CORRUPTION_ERRORS), open_archive(path) as stream:
            for record in read_arc(stream):
                http_headers, payload = split_http(record.content)
                if record.offset and len(payload) >= min_revisit_bytes:
                    capture_id = parse_int_header(http_headers, id_header)
                    yield path, record.offset, digest(
                        payload
                    ), capture_id, _format_date(record), _make_record_id(
                        path, record
                    ), _encode_uri(
                        record
                    )

    def convert_file(path: str, revisits: list[dict] | None) -> Iterator[tuple]:
        originals = {
            revisit["offset"]: revisit["original"] for revisit in revisits or ()
        }
        stem = re.sub(r"\.arc(\.gz)?$", "", posixpath.basename(path))
        warc_path = (
            f"{target}/{stem}-{uuid.uuid5(uuid.NAMESPACE_URL, path).hex[:12]}.warc.gz"
        )
        n_records, error_message = 0, None
        with open_archive(path) as stream, create_file(warc_path) as output:
            try:
                for n_records, record in enumerate(read_arc(stream), start=1):
                    warc_record = _to_warc_record(
                        path, record, originals.get(record.offset)
                    )
                    output.write(gzip.compress(warc_record, compression_level, mtime=0))
            except _CORRUPTION_ERRORS as error:
                error_message = str(error)
        yield path, warc_path, n_records, len(originals), error_message

    files = _list_files(spark, source, "arc")
    with working_tables(spark, "archive_index") as store:
        file_tasks = files.join(
            _find_revisits(store(map_rows(files, index_file, _INDEX_SCHEMA))),
            "path",
            "left",
        )
        # Each row is tiny but represents a whole file, so base the partition count on the number of files.
        file_tasks = file_tasks.repartition(max(files.count(), 1))
        return materialize_at(
            map_rows(file_tasks, convert_file, _MANIFEST_SCHEMA), f"{target}/manifest"
        )


def read_archives(
    spark: SparkSession,
    folder: str,
    id_header: str | None = None,
    include_payloads: bool = True,
) -> DataFrame:
    """Read each `*.warc` and `*.warc.gz` under `folder` into one row per record. A corrupt file fails the job.

    `payload_bytes` and `payload_digest` are computed from the stored payload. A revisit has no payload bytes, uses
    its declared digest, and references its original in `refers_to_record`. If `include_payloads` is false, the
    `payload` column is null.
    """

    def read_file(path: str) -> Iterator[tuple]:
        with open_archive(path) as stream:
            for fields, block in read_warc(stream):
                http_headers, payload = split_http(block)
                is_revisit = fields.get("warc-type") == "revisit"
                yield (
                    *map(
                        fields.get,
                        ("warc-record-id", "warc-type", "warc-target-uri", "warc-date"),
                    ),
                    parse_int_header(http_headers, id_header),
                    fields.get("warc-refers-to"),
                    len(payload),
                    (
                        fields.get("warc-payload-digest")
                        if is_revisit
                        else digest(payload)
                    ),
                    payload if include_payloads else None,
                )

    return map_rows(_list_files(spark, folder, "warc"), read_file, _RECORDS_SCHEMA)


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Return the captures in `records`, giving each revisit its original's payload size, digest and id (`refers_to`).

    These columns are null if the original is missing. `records` is scanned three times, so materialize it first.
    """
    capture_cols = ["capture_id", "record_id", "record_type", "uri", "date"]
    payload_cols = ["payload_bytes", "payload_digest"]
    full_captures = records.filter(col("record_type").isin("response", "resource"))
    originals = full_captures.select(
        col("record_id").alias("refers_to_record"),
        *payload_cols,
        col("capture_id").alias("refers_to"),
    )
    revisits = records.filter(col("record_type") == "revisit").select(
        *capture_cols, "refers_to_record"
    )
    resolved = revisits.join(originals, "refers_to_record", "left").drop(
        "refers_to_record"
    )
    return full_captures.select(*capture_cols, *payload_cols).unionByName(
        resolved, allowMissingColumns=True
    )


@contextmanager
def open_archive(path: str) -> Iterator[BinaryIO]:
    """Open a file for reading within a task, decompressing it if the path ends in `.gz`."""
    fs, fs_path = resolve_arrow_path(path)
    with fs.open_input_stream(fs_path, compression=None) as raw:
        buffered = io.BufferedReader(raw, 1024 * 1024)
        yield gzip.GzipFile(fileobj=buffered) if path.endswith(".gz") else buffered


@contextmanager
def create_file(path: str) -> Iterator[pa.NativeFile]:
    """Write to a temporary file and rename it on success, so a failed task leaves no partial output at `path`."""
    fs, fs_path = resolve_arrow_path(path)
    temp_path = f"{posixpath.dirname(fs_path)}/_attempt-{uuid.uuid4().hex}"
    with fs.open_output_stream(
        temp_path, compression=None, buffer_size=1024 * 1024
    ) as output:
        yield output
    fs.move(temp_path, fs_path)


def _list_files(spark: SparkSession, folder: str, extension: str) -> DataFrame:
    reader = spark.read.format("binaryFile").options(
        pathGlobFilter=f"*.{extension}{{,.gz}}", recursiveFileLookup=True
    )
    return reader.load(escape_glob(folder)).select("path")


def _find_revisits(index: DataFrame) -> DataFrame:
    """Return, per file, the offset and original of each capture that has a duplicate payload."""
    sort_key = struct(
        isnull("capture_id").alias("unnumbered"),
        "capture_id",
        "date",
        "record_id",
        "uri",
    )
    digest_summary = index.groupBy("digest").agg(
        F.min(sort_key).alias("original"), count("*").alias("captures")
    )
    return (
        join_summary(index, digest_summary.filter(col("captures") > 1), ["digest"])
        .filter(col("record_id") != col("original.record_id"))
        .groupBy("path")
        .agg(collect_list(struct("offset", "original")).alias("revisits"))
    )


def _to_warc_record(path: str, record: ArcRecord, original: dict | None) -> bytes:
    fields = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": _make_record_id(path, record),
        "WARC-Date": _format_date(record),
    }
    if record.offset == 0:
        return format_record({**fields, "Content-Type": "text/plain"}, record.content)
    http_headers, payload = split_http(record.content)
    fields |= {
        "WARC-Type": "response" if http_headers else "resource",
        "WARC-Target-URI": _encode_uri(record),
        "WARC-IP-Address": (
            None if record.address in ("0.0.0.0", "-") else record.address
        ),
        "WARC-Payload-Digest": digest(payload),
        "Content-Type": (
            "application/http; msgtype=response"
            if http_headers
            else record.content_type
        ),
    }
    if original is None:
        return format_record(fields, record.content)
    fields |= {
        "WARC-Type": "revisit",
        "WARC-Profile": IDENTICAL_PAYLOAD_PROFILE,
        "WARC-Refers-To": original["record_id"],
        "WARC-Refers-To-Target-URI": original["uri"],
        "WARC-Refers-To-Date": original["date"],
    }
    return format_record(fields, http_headers)


def _make_record_id(path: str, record: ArcRecord) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{path}#{record.offset}').urn}>"


def _format_date(record: ArcRecord) -> str:
    return f"{record.date.isoformat()}Z"


def _encode_uri(record: ArcRecord) -> str:
    return quote(record.url, safe=_URI_SAFE_CHARS)
