"""Round trips through real WARC files. All pages and addresses are made up for the tests."""

import base64
import gzip
import hashlib
import io
import re

import pytest
from pyspark.errors import PythonException

from crewledger.llm.warc_format import parse_records
from crewledger.llm.web_archives import read_archives, resolve_revisits, write_archives
from tests.llm.samples import with_conflicting_columns
from tests.support import assert_same_rows, create_df

WARC_LIKE_PAYLOAD = "é\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n\x00"
LARGE_PAYLOAD = "<p>long</p>" * 200_000


def pages(spark, rows):
    return with_conflicting_columns(
        create_df(spark, rows, "page_id long, url string, payload string")
    )


def read_resolved_records(spark, archive_dir):
    records = resolve_revisits(read_archives(spark, str(archive_dir)))
    return records.select(
        "page_id",
        "record_type",
        "refers_to",
        "payload",
        "payload_bytes",
        "payload_digest",
    )


def record(page_id: int | None, html: str, refers_to: int | None = None) -> tuple:
    payload = html.encode()
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    return (
        page_id,
        "revisit" if refers_to else "response",
        refers_to,
        payload,
        len(payload),
        digest,
    )


def test_round_trip_deduplicates_payloads_and_preserves_all_pages(
    spark, tmp_path, either_way
):
    duplicates = [
        (page_id, f"http://a.example/{page_id}", WARC_LIKE_PAYLOAD)
        for page_id in range(1, 21)
    ]
    edge_cases = [
        (30, None, None),
        (31, "", ""),
        (32, "http://a.example/ é\r\nWARC-Type: x", LARGE_PAYLOAD),
    ]
    rows = [
        *duplicates,
        duplicates[-1],
        duplicates[0],
        (None, None, WARC_LIKE_PAYLOAD),
        *edge_cases,
        (1, None, "other"),
    ]
    write_archives(pages(spark, rows), str(tmp_path), file_bytes=2_000)

    expected = [
        record(page_id, WARC_LIKE_PAYLOAD, 20) for page_id in [*range(1, 21), 1, None]
    ]
    expected += [record(20, WARC_LIKE_PAYLOAD), record(30, "", 31), record(31, "")]
    assert_same_rows(
        read_resolved_records(spark, tmp_path),
        [*expected, record(32, LARGE_PAYLOAD), record(1, "other")],
    )

    contents = [
        gzip.decompress(file.read_bytes()) for file in tmp_path.glob("*.warc.gz")
    ]
    assert len(contents) > 2
    assert all(
        content.startswith(b"WARC/1.1\r\nWARC-Type: warcinfo\r\n")
        for content in contents
    )
    combined_content = b"".join(contents)
    record_ids = set(
        re.findall(rb"WARC-Record-ID: (<urn:uuid:.{36}>)", combined_content)
    )
    assert combined_content.count(WARC_LIKE_PAYLOAD.encode()) == 1
    assert len(record_ids) == len(rows) + len(contents)
    assert set(re.findall(rb"WARC-Refers-To: (\S+)", combined_content)) < record_ids


def test_payloads_below_min_bytes_are_not_deduplicated(spark, tmp_path):
    rows = [
        (1, None, "ab"),
        (2, None, "ab"),
        (2, None, "ab"),
        (3, None, "éa"),
        (4, None, "éa"),
    ]
    write_archives(pages(spark, rows), str(tmp_path), min_bytes=3)
    small_records = [record(page_id, "ab") for page_id in (1, 2, 2)]
    assert_same_rows(
        read_resolved_records(spark, tmp_path),
        [*small_records, record(3, "éa", 4), record(4, "éa")],
    )


def test_third_party_revisits_are_resolved_when_digest_matches(spark, tmp_path):
    digest = record(None, "hi")[-1]
    (tmp_path / "foreign.warc").write_text(
        "WARC/1.0\r\nwarc-type: response\r\nContent-Type:\r\n application/http\r\n"
        "Content-Length: 19\r\n\r\nHTTP/1.0 200 OK\n\nhi\r\n\r\n"
        + "".join(
            f"WARC/1.0\r\nWARC-Type: revisit\r\nWARC-Payload-Digest: sha1:{revisit_digest}\r\n"
            "Content-Length: 0\r\n\r\n\r\n\r\n"
            for revisit_digest in (digest, "UNKNOWN")
        )
    )
    actual = read_resolved_records(spark, tmp_path).select("record_type", "payload")
    assert_same_rows(
        actual, [("response", b"hi"), ("revisit", b"hi"), ("revisit", None)]
    )


def test_corrupt_archive_error_includes_file_name(spark, tmp_path):
    truncated = b"WARC/1.1\r\nWARC-Type: response\r\nContent-Length: 99\r\n\r\nshort"
    with pytest.raises(ValueError, match="cut off"):
        list(parse_records(io.BytesIO(truncated)))
    (tmp_path / "broken.warc.gz").write_bytes(gzip.compress(truncated)[:-12])
    with pytest.raises(PythonException, match="broken.warc.gz"):
        read_archives(spark, str(tmp_path)).collect()
