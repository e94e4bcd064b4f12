"""Tests for ARC parsing, ARC-to-WARC conversion and WARC output. All captures are synthetic."""

import gzip
import hashlib
import io
import uuid
import zlib

import pytest

from quaymart.llm.archives.arc import parse_arc, read_arc
from quaymart.llm.archives.conversion import UNKNOWN_DATE, convert_archives
from quaymart.llm.archives.warc import parse_warc, read_warc, write_warc
from tests.comparing import collect_sorted_rows
from tests.llm.texts import table

HTTP_HEADER = b"HTTP/1.0 200 OK\r\nContent-Type: text/html\r\n\r\n"

# Contains fake ARC and WARC record headers, so only the declared length can delimit the body.
ADVERSARIAL_BODY = (
    b"\n\nhttp://fake.example/ 1.2.3.4 19990101000000 text/html 3\nabc\n\r\n\r\nWARC/1.1\r\n"
    + bytes(range(256))
)


def make_version_block(version):
    body = f"{version} 0 Tests\nURL IP-address Archive-date ...\n".encode()
    return make_arc_record(
        "filedesc://test.arc", body, version, address="0.0.0.0", kind="text/plain"
    )


def make_arc_record(
    url,
    block,
    version=1,
    date="19961104142103",
    address="192.0.2.7",
    kind="text/html",
    length=None,
):
    v2_fields = " 200 fac0 - 209 test.arc" if version == 2 else ""
    return (
        f"{url} {address} {date} {kind}{v2_fields} {length or len(block)}\n".encode()
        + block
        + b"\n"
    )


def parse_records(content, *field_names):
    return [
        tuple(row.get(name) for name in field_names)
        for row in parse_arc(io.BytesIO(content))
    ]


@pytest.mark.parametrize("version, checksum", [(1, None), (2, "fac0")])
@pytest.mark.parametrize("declared", [True, False])
def test_parses_header_of_each_arc_version(version, checksum, declared):
    record = make_arc_record(
        "http://a.example/with space",
        HTTP_HEADER + ADVERSARIAL_BODY,
        version,
        kind="text/html; charset=x",
    )
    actual = parse_records(
        make_version_block(version) * declared + record,
        "version",
        "url",
        "content_type",
        "checksum",
        "payload",
    )
    assert actual[declared:] == [
        (
            version,
            "http://a.example/with space",
            "text/html; charset=x",
            checksum,
            ADVERSARIAL_BODY,
        )
    ]


@pytest.mark.parametrize("length", [3, 30, 10**17])
def test_bad_length_does_not_affect_other_records(length):
    content = (
        make_arc_record("http://a/", b"ten bytes.", length=length)
        + make_arc_record("http://b/", b"fine")
        + b"junk\nmore junk\n"
    )
    assert parse_records(content, "url", "fault") == [
        ("http://a/", "bad_length"),
        ("http://b/", None),
        (None, "bad_header"),
    ]


def test_reader_recovers_from_bad_length_in_gzip_file(spark, tmp_path):
    bad_lengths = {3: 100_000, 50: 5, 200: 400, 990: 10**7}
    records = [
        make_arc_record(f"http://a/{i:04}", b"x" * 300, length=bad_lengths.get(i))
        for i in range(1000)
    ]
    (tmp_path / "members.arc.gz").write_bytes(b"".join(map(gzip.compress, records)))
    (tmp_path / "whole.arc.gz").write_bytes(gzip.compress(b"".join(records)))
    expected = [
        (f"http://a/{i:04}", "bad_length" if i in bad_lengths else None)
        for i in range(1000)
    ]
    assert collect_sorted_rows(
        read_arc(spark, str(tmp_path)), "url", "fault"
    ) == sorted(expected * 2)


def test_corrupt_warc_records_are_reported_and_skipped():
    valid_record = b"WARC/1.0\r\nwarc-type: resource\r\nContent-Type: a;\r\n b\r\nContent-Length: 2\r\n\r\nok\r\n\r\n"
    content = (
        b"junk\n"
        + valid_record.replace(b": 2", b": 9")
        + valid_record.replace(b": 2", b": x")
        + valid_record
    )
    actual = list(parse_warc(io.BytesIO(content)))
    assert [row.get("fault") for row in actual] == [
        "bad_header",
        "bad_length",
        "bad_header",
        None,
    ]
    assert actual[-1] == {
        "record_type": "resource",
        "content_type": "a; b",
        "head": b"",
        "payload": b"ok",
    }


@pytest.mark.parametrize("large", [False, True])
def test_converts_arc_to_warc(spark, tmp_path, request, large):
    if large:
        request.getfixturevalue("as_if_large")
    source = tmp_path / "arc"
    target = str(tmp_path / "warc")
    source.mkdir()
    v1_records = [
        make_version_block(1),
        make_arc_record(
            "http://a.example/late", HTTP_HEADER + ADVERSARIAL_BODY, date="199912312359"
        ),
        make_arc_record("http://a.example/small one", HTTP_HEADER + b"x" * 99),
        make_arc_record(
            "dns:a.example", b"an answer", kind="text/dns", date="19970231000000"
        ),
        make_arc_record(
            "ftp://a.example/file", ADVERSARIAL_BODY, kind="no-type", address="-"
        ),
    ]
    v2_records = [
        make_version_block(2),
        *[make_arc_record("http://b.example/", HTTP_HEADER + ADVERSARIAL_BODY, 2)] * 2,
    ]
    v2_records += [
        make_arc_record("http://b.example/small", HTTP_HEADER + b"x" * 99, 2),
        make_arc_record("http://b.example/empty", HTTP_HEADER, 2),
    ]
    (source / "old.arc").write_bytes(b"".join(v1_records))
    (source / "new.arc.gz").write_bytes(
        b"".join(map(gzip.compress, v2_records)) + gzip.compress(ADVERSARIAL_BODY)[:12]
    )
    (source / "empty.arc").touch()

    assert collect_sorted_rows(
        convert_archives(spark, str(source), target), "fault"
    ) == [("bad_compression",)]
    warc_df = read_warc(spark, target)
    default_date = "1996-11-04T14:21:03Z"
    assert collect_sorted_rows(
        warc_df, "target_uri", "record_type", "date", "refers_to_uri", "checksum"
    ) == [
        ("dns:a.example", "response", UNKNOWN_DATE, None, None),
        ("filedesc://test.arc", "metadata", default_date, None, "fac0"),
        ("filedesc://test.arc", "metadata", default_date, None, None),
        ("ftp://a.example/file", "resource", default_date, None, None),
        (
            "http://a.example/late",
            "revisit",
            "1999-12-31T23:59:00Z",
            "http://b.example/",
            None,
        ),
        ("http://a.example/small%20one", "response", default_date, None, None),
        ("http://b.example/", "response", default_date, None, "fac0"),
        ("http://b.example/", "revisit", default_date, "http://b.example/", "fac0"),
        ("http://b.example/empty", "response", default_date, None, "fac0"),
        ("http://b.example/small", "response", default_date, None, "fac0"),
    ]
    records_by_id = {row.record_id: row for row in warc_df.collect()}
    file_offsets = collect_sorted_rows(
        read_arc(spark, str(source)).filter("fault IS NULL"), "file", "offset"
    )
    assert set(records_by_id) == {
        f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{file}#{offset}').urn}>"
        for file, offset in file_offsets
    }
    for row in records_by_id.values():
        full_payload = records_by_id[row.refers_to or row.record_id].payload
        assert (
            row.payload_digest == f"sha256:{hashlib.sha256(full_payload).hexdigest()}"
        )
        assert (
            row.block_digest
            == f"sha256:{hashlib.sha256(row.head + row.payload).hexdigest()}"
        )
        assert not row.refers_to or (row.head, row.payload, full_payload) == (
            HTTP_HEADER,
            b"",
            ADVERSARIAL_BODY,
        )


def test_writes_one_gzip_member_per_record_regardless_of_size(spark, tmp_path):
    payloads = [None, b"", ADVERSARIAL_BODY, ADVERSARIAL_BODY, b"\0" * (17 * 2**20)]
    rows = [
        ("resource", "http://a/\r\nWARC-Type: forged", None, payload, "ignored")
        for payload in payloads
    ]
    schema = "record_type string, target_uri string, head binary, payload binary, record string"
    write_warc(table(spark, rows, schema, partitions=1), str(tmp_path))
    (file,) = tmp_path.glob("*/*.warc.gz")
    members, remaining = [], file.read_bytes()
    while remaining:
        decompressor = zlib.decompressobj(31)
        members.append(decompressor.decompress(remaining))
        assert decompressor.eof
        remaining = decompressor.unused_data
    assert [member[:10] for member in members if member] == [b"WARC/1.1\r\n"] * len(
        rows
    )
    actual = collect_sorted_rows(
        read_warc(spark, str(tmp_path)), "record_type", "payload"
    )
    assert actual == sorted(("resource", payload or b"") for payload in payloads)


def test_empty_folder_converts_to_empty_archive(spark, tmp_path):
    (tmp_path / "arc").mkdir()
    assert convert_archives(
        spark, str(tmp_path / "arc"), str(tmp_path / "warc")
    ).isEmpty()
    assert read_warc(spark, str(tmp_path / "warc")).isEmpty()
