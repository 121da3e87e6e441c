"""The crawls are synthetic test data, and some of their files are intentionally corrupted."""

from __future__ import annotations

import gzip
import io
import zlib
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql.functions import col, length

from tablewright.llm import archive_formats as formats
from tablewright.llm.web_archives import (
    convert_arc_files,
    list_files,
    read_warc,
    resolve_revisits,
)
from tests.support import collect_by_key, create_df, records, values

HTTP_RESPONSE_HEADERS = b"HTTP/1.0 200 OK\r\nServer: test\r\n\r\n"
EMPTY_DIGEST = "sha1:3I42H3S6NNFQ2MSVX7XZKYAYSCX5QBYJ"


def arc(version: int, *captures: tuple[str, str, bytes]) -> list[bytes]:
    """Serialize (url, date, block) captures as ARC records, preceded by a version block."""
    v2_fields = "" if version == 1 else " 200 - - 0 old.arc"
    entries = [
        ("filedesc://old.arc", "19960923142103", b"%d 0 Test\nthe fields\n" % version),
        *captures,
    ]
    return [
        f"{url} 192.0.2.7 {date} text/html{v2_fields} {len(block)}\n".encode()
        + block
        + b"\n"
        for url, date, block in entries
    ]


def converted(spark, tmp_path: Path, files: dict[str, bytes], **options):
    source_dir = tmp_path / "old crawl"
    source_dir.mkdir()
    for name, content in files.items():
        (source_dir / name).write_bytes(content)
    report = convert_arc_files(
        list_files(spark, str(source_dir)), str(tmp_path / "new 100%"), **options
    )
    return report, read_warc(report.select(col("warc_file").alias("file")))


def parsed(content: bytes) -> list[formats.ArcRecord]:
    return list(formats.read_arc(formats.open_decompressed(io.BytesIO(content))))


@pytest.mark.parametrize("version", [1, 2])
def test_splits_records_by_declared_length_regardless_of_content(version):
    nested_arc = b"".join(
        arc(3 - version, ("http://inner.test/", "20000101000000", b"\n\n\0\xff"))
    )
    captures = ("http://a.test/a b", "199611041421", nested_arc), (
        "dns:a.test",
        "19961104142103",
        b"",
    )
    assert parsed(b"".join(arc(version, *captures)))[1:] == [
        (
            "http://a.test/a%20b",
            "192.0.2.7",
            "1996-11-04T14:21:00Z",
            "text/html",
            nested_arc,
        ),
        ("dns:a.test", "192.0.2.7", "1996-11-04T14:21:03Z", "text/html", b""),
    ]


@pytest.mark.parametrize(
    "content",
    [
        arc(1, ("http://a.test/", "19961104142103", b"body"))[1],
        b"".join(arc(3)),
        b"".join(arc(1, ("http://a.test/", "19961304142103", b"body"))),
        b"".join(arc(1, ("http://a.test/", "19961104142103", b"body")))[:-3],
        b"".join(arc(1, ("http://a.test/", "19961104142103", b"body"))).replace(
            b" 4\n", b" 2\n"
        ),
        arc(2)[0] + arc(1, ("http://a.test/", "19961104142103", b"body"))[1],
    ],
    ids=[
        "no version block",
        "unknown version",
        "no such month",
        "cut off",
        "wrong length",
        "other version's line",
    ],
)
def test_rejects_corrupt_archive(content):
    with pytest.raises(formats.CorruptArchiveError):
        parsed(content)


def test_converts_both_arc_versions_to_warc_and_deduplicates_payloads_across_files(
    spark, tmp_path
):
    body = "caf\xe9\r\n\r\nWARC/1.1\r\n".encode("latin-1") + bytes(range(256)) * 5000
    v1_records = arc(
        1,
        ("http://late.test/", "20010101000000", HTTP_RESPONSE_HEADERS + body),
        ("dns:a.test", "20010101000000", b"answer"),
    )
    v2_records = arc(
        2,
        ("http://early.test/", "19990203040506", HTTP_RESPONSE_HEADERS + body),
        ("http://empty.test/", "19990101", HTTP_RESPONSE_HEADERS),
    )
    files = {
        "1.arc": b"".join(v1_records),
        "2.arc.gz": b"".join(map(gzip.compress, v2_records)),
    }
    report, warc_df = converted(spark, tmp_path, files)

    records_by_url = {row["url"]: row for row in records(warc_df)}
    original = records_by_url["http://early.test/"]
    revisit = records_by_url["http://late.test/"]
    assert (original["record_type"], original["date"], original["payload"]) == (
        "response",
        "1999-02-03T04:05:06Z",
        body,
    )
    assert (revisit["record_type"], revisit["refers_to"], revisit["payload"]) == (
        "revisit",
        original["record_id"],
        b"",
    )
    assert (revisit["payload_digest"], revisit["http_head"]) == (
        original["payload_digest"],
        HTTP_RESPONSE_HEADERS.decode(),
    )
    assert records_by_url["http://empty.test/"]["payload_digest"] == EMPTY_DIGEST
    assert (
        records_by_url["dns:a.test"]["record_type"],
        records_by_url[None]["record_type"],
    ) == ("resource", "warcinfo")
    assert len(set(values(warc_df, "record_id"))) == 6
    assert sorted(
        collect_by_key(report, "file", "records", "revisits", "damage").values()
    ) == [(3, 0, None), (3, 1, None)]

    content = Path(urlparse(values(report, "warc_file")[0]).path).read_bytes()
    first_member = zlib.decompressobj(31).decompress(content)
    assert first_member.startswith(b"WARC/1.1\r\n") and first_member.endswith(
        b"\r\n\r\n1 0 Test\nthe fields\n\r\n\r\n"
    )
    with pytest.raises(formats.CorruptArchiveError, match="digest"):
        list(formats.read_warc(io.BytesIO(first_member.replace(b"Test", b"Best"))))


def test_deduplication_respects_precedence_and_min_revisit_bytes(spark, tmp_path):
    bodies = {"a": b"long body", "bb": b"long body", "c": b"tiny", "dd": b"tiny"}
    arc_records = arc(
        1,
        *(
            (url, "20010101000000", HTTP_RESPONSE_HEADERS + body)
            for url, body in bodies.items()
        ),
    )
    _, warc_df = converted(
        spark,
        tmp_path,
        {"1.arc": b"".join(arc_records)},
        min_revisit_bytes=5,
        precedence=-length("url"),
    )
    assert values(warc_df.filter("record_type = 'revisit'"), "url") == ["a"]


def test_corrupt_file_is_partially_converted_and_reported(spark, tmp_path):
    arc_records = arc(
        1,
        *(
            (f"http://{i}.test/", "20010101000000", HTTP_RESPONSE_HEADERS + b"%d" % i)
            for i in range(3)
        ),
    )
    files = {
        "cut.arc.gz": b"".join(map(gzip.compress, arc_records))[:-30],
        "x": b"junk",
    }
    report, warc_df = converted(spark, tmp_path, files, tolerate_damage=True)
    assert values(warc_df.filter("record_type = 'response'"), "url") == [
        "http://0.test/",
        "http://1.test/",
    ]
    assert report.filter("damage IS NOT NULL").count() == 2


def test_skips_and_reports_only_records_with_invalid_fields(spark, tmp_path):
    invalid_dates = {3: "20011301000000", 50: "yesterday"}
    captures = [
        (
            f"http://{i}.test/",
            invalid_dates.get(i, "20010101"),
            HTTP_RESPONSE_HEADERS + b"%d" % (i % 60),
        )
        for i in range(100)
    ]
    report, warc_df = converted(
        spark, tmp_path, {"1.arc": b"".join(arc(2, *captures))}, tolerate_damage=True
    )

    assert set(values(warc_df.dropna(subset="url"), "url")) == {
        url for url, date, _ in captures if date == "20010101"
    }
    revisit_urls = [url for i, (url, *_) in enumerate(captures) if i >= 60 and i != 63]
    assert values(warc_df.filter("record_type = 'revisit'"), "url") == revisit_urls
    assert collect_by_key(report, "records", "skipped", "damage") == {
        99: (2, "b'20011301000000' is not a date")
    }


def test_conversion_raises_on_corruption_by_default(spark, tmp_path):
    with pytest.raises(
        formats.CorruptArchiveError, match="1.arc: b'20011301' is not a date"
    ):
        converted(
            spark,
            tmp_path,
            {
                "1.arc": b"".join(
                    arc(1, ("http://a.test/", "20011301", HTTP_RESPONSE_HEADERS))
                )
            },
        )


def test_preserves_very_long_url_and_subsequent_records(spark, tmp_path):
    urls = [
        "http://a.test/",
        "http://b.test/" + "%C3%A9" * 3_000_000,
        "http://c.test/",
        "http://d.test/",
    ]
    _, warc_df = converted(
        spark,
        tmp_path,
        {
            "1.arc": b"".join(
                arc(1, *((url, "20010101", HTTP_RESPONSE_HEADERS) for url in urls))
            )
        },
    )
    assert values(
        warc_df.select(length("url").alias("length")).dropna(), "length"
    ) == sorted(map(len, urls))


def test_returns_empty_without_input_files_and_rejects_existing_output_dir(
    spark, tmp_path
):
    null_file_df = create_df(spark, "file string, number string", [(None, "x")])
    assert (
        convert_arc_files(null_file_df, str(tmp_path / "new")).isEmpty()
        and read_warc(null_file_df).isEmpty()
    )
    with pytest.raises(FileExistsError):
        convert_arc_files(null_file_df, str(tmp_path))


def test_revisit_resolves_to_referenced_record_payload(spark):
    rows = [
        (1, "a", "response", None, b"first"),
        (2, "a", "response", None, b"first"),
        (3, "b", "revisit", "a", b""),
        (4, "c", "revisit", "elsewhere", b""),
        (5, "d", "revisit", None, b""),
        (6, "e", "metadata", "a", b"about it"),
        (7, None, None, None, b"nameless"),
    ]
    warc_df = create_df(
        spark,
        "place int, record_id string, record_type string, refers_to string, payload binary",
        rows,
    )
    payloads = collect_by_key(
        resolve_revisits(warc_df, "payload"), "place", "original.payload"
    )
    assert payloads == {
        1: b"first",
        2: b"first",
        3: b"first",
        4: None,
        5: None,
        6: b"about it",
        7: b"nameless",
    }
    assert resolve_revisits(warc_df.limit(0), "payload").isEmpty()
