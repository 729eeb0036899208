"""All archives, addresses and pages in this module are synthetic test data."""

import base64
import gzip
import hashlib
import io

import pytest

from hailyard.llm.arc import CorruptArchiveError, read_arc
from hailyard.llm.archives import (
    convert_archives,
    create_file,
    read_archives,
    resolve_revisits,
)
from hailyard.llm.warc import format_record, read_warc
from tests.support import collect_sorted_tuples

# A payload that looks like the end of its record and the start of another.
HEADER_LIKE_PAYLOAD = "é\n\nhttp://fake.invalid/ 0.0.0.0 20000101000000 text/html 3\r\n\r\nWARC/1.1\r\n".encode()


def make_arc_record(version, url, content, date="19990102030405", kind="text/html"):
    v2_fields = " 200 - - 0 crawl.arc" if version == 2 else ""
    return (
        f"{url} 192.0.2.1 {date} {kind}{v2_fields} {len(content)}\n".encode()
        + content
        + b"\n"
    )


def make_arc_file(version, *captures):
    file_header = make_arc_record(
        version,
        "filedesc://crawl.arc",
        f"{version} 0 Test\nURL ...\n".encode(),
        kind="text/plain",
    )
    return file_header + b"".join(
        make_arc_record(version, *capture) for capture in captures
    )


def make_http_response(payload, capture_id=None):
    id_header = "" if capture_id is None else f"x-id: {capture_id}\r\n"
    return f"HTTP/1.0 200 OK\r\n{id_header}\r\n".encode() + payload


def sha1(payload):
    return "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode()


def run_conversion(spark, base_dir, files, **options):
    for name, content in files.items():
        (base_dir / "old files" / name).parent.mkdir(parents=True, exist_ok=True)
        (base_dir / "old files" / name).write_bytes(content)
    manifest = convert_archives(
        spark, str(base_dir / "old files"), str(base_dir / "new 100%"), **options
    )
    return manifest, read_archives(
        spark, str(base_dir / "new 100%"), options.get("id_header")
    )


@pytest.mark.parametrize("version", [1, 2])
def test_read_arc_parses_headers_and_uses_declared_lengths(version):
    captures = [
        (
            "http://a.invalid/x y 7",
            HEADER_LIKE_PAYLOAD,
            "199901020304",
            "text/html; charset=x",
        ),
        ("dns:a.invalid", b""),
    ]
    content = make_arc_file(version, *captures)
    _, page, dns_record = read_arc(io.BytesIO(content))
    assert (page.url, page.content_type, page.content) == (
        b"http://a.invalid/x y 7",
        "text/html; charset=x",
        HEADER_LIKE_PAYLOAD,
    )
    assert str(page.date) == "1999-01-02 03:04:00" and page.address == "192.0.2.1"
    assert (
        content[dns_record.offset :].startswith(b"dns:") and dns_record.content == b""
    )


def test_conversion_preserves_record_types_dates_and_digests(spark, tmp_path):
    large_payload = b"large " * 1_000_000
    members = [
        make_arc_file(2),
        make_arc_record(2, "http://b.invalid/", make_http_response(large_payload)),
        make_arc_record(2, "dns:b.invalid", b"A 192.0.2.1"),
    ]
    files = {
        "crawl.arc": make_arc_file(
            1, ("http://a.invalid/é x", make_http_response(HEADER_LIKE_PAYLOAD))
        )
    }
    files["later/crawl.arc.gz"] = b"".join(map(gzip.compress, members))
    manifest, records = run_conversion(spark, tmp_path, files)
    assert collect_sorted_tuples(
        manifest.select("n_records", "n_revisits", "damage")
    ) == [(2, 0, None), (3, 0, None)]
    rows = records.collect()
    assert len({row.record_id for row in rows}) == 5 and {row.date for row in rows} == {
        "1999-01-02T03:04:05Z"
    }
    assert sorted(
        (row.record_type, row.uri, row.payload, row.payload_digest)
        for row in rows
        if row.uri
    ) == [
        ("resource", "dns:b.invalid", b"A 192.0.2.1", sha1(b"A 192.0.2.1")),
        (
            "response",
            "http://a.invalid/%C3%A9%20x",
            HEADER_LIKE_PAYLOAD,
            sha1(HEADER_LIKE_PAYLOAD),
        ),
        ("response", "http://b.invalid/", large_payload, sha1(large_payload)),
    ]


@pytest.mark.parametrize(
    "min_bytes, empty_twin", [(0, ("revisit", 3)), (1, ("response", None))]
)
def test_deduplicates_payloads_across_files_keeping_smallest_id(
    spark, tmp_path, min_bytes, empty_twin
):
    def make_captures(*id_payload_pairs):
        return [
            ("http://a.invalid/", make_http_response(payload, capture_id))
            for capture_id, payload in id_payload_pairs
        ]

    files = {
        "one.arc": make_arc_file(
            1, *make_captures((9, b"same"), (None, b"same"), (4, b""), (9, b"same"))
        ),
        "two.arc": make_arc_file(
            2, *make_captures((-2, b"same"), (3, b""), (5, b"own"))
        ),
    }
    _, records = run_conversion(
        spark, tmp_path, files, id_header="X-Id", min_revisit_bytes=min_bytes
    )
    assert records.filter("payload = 'same'").count() == 1
    resolved = resolve_revisits(records)
    assert collect_sorted_tuples(
        resolved.select(
            "capture_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
        )
    ) == [
        (-2, 4, sha1(b"same"), "response", None),
        (3, 0, sha1(b""), "response", None),
        (4, 0, sha1(b""), *empty_twin),
        (5, 3, sha1(b"own"), "response", None),
        *[(9, 4, sha1(b"same"), "revisit", -2)] * 2,
        (None, 4, sha1(b"same"), "revisit", -2),
    ]


def test_deduplication_keeps_earliest_capture_when_ids_are_missing(spark, tmp_path):
    captures = [
        (f"http://{year}.invalid/", make_http_response(b"same"), f"{year}0101000000")
        for year in (2001, 1999, 2000)
    ]
    _, records = run_conversion(
        spark, tmp_path, {"one.arc": make_arc_file(1, *captures)}
    )
    assert collect_sorted_tuples(
        records.filter("record_type = 'response'").select("uri")
    ) == [("http://1999.invalid/",)]


def test_corrupt_files_are_partially_converted_and_reported(spark, tmp_path):
    valid_arc = make_arc_file(
        1,
        ("http://a.invalid/", make_http_response(b"first")),
        ("http://b.invalid/", make_http_response(b"second")),
    )
    # Deliberately corrupted files.
    files = {
        "a.arc": valid_arc[:-4],
        "b.arc": b"not an archive\n",
        "c.arc.gz": b"not gzip",
        "notes.txt": b"ignored",
    }
    manifest, records = run_conversion(spark, tmp_path, files)
    report = [
        row[1:]
        for row in collect_sorted_tuples(
            manifest.select("arc_path", "n_records", "damage")
        )
    ]
    assert [count for count, _ in report] == [2, 0, 0] and all(
        error for _, error in report
    )
    assert records.count() == 2


def test_empty_input_yields_no_records_and_existing_target_is_rejected(spark, tmp_path):
    manifest, records = run_conversion(spark, tmp_path, {"notes.txt": b"ignored"})
    assert manifest.collect() == resolve_revisits(records).collect() == []
    with pytest.raises(FileExistsError):
        run_conversion(spark, tmp_path, {})


def test_interrupted_write_leaves_no_file_at_final_path(tmp_path):
    with pytest.raises(InterruptedError), create_file(
        f"file:{tmp_path}/a.warc.gz"
    ) as output:
        output.write(b"half")
        raise InterruptedError
    assert not (tmp_path / "a.warc.gz").exists()


def test_prevents_header_injection_and_detects_digest_mismatch():
    record_bytes = format_record(
        {"Content-Type": "a\r\nWARC-Type: forged", "WARC-IP-Address": None}, b"block"
    )
    ((fields, block),) = read_warc(io.BytesIO(record_bytes))
    assert block == b"block" and set(fields) == {
        "content-type",
        "warc-block-digest",
        "content-length",
    }
    with pytest.raises(CorruptArchiveError, match="digest"):
        list(read_warc(io.BytesIO(record_bytes.replace(b"block", b"black"))))
