"""Tests for WARC revisit resolution. The records are synthetic, and some are intentionally malformed."""

import random
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from tallysheet.llm.urls import canonicalise_url
from tallysheet.llm.warc import parse_records, resolve_revisits
from tests.llm.corpora import CONFLICTING_COLUMNS
from tests.support import values

START = datetime(2024, 9, 7, 22)
REVISIT_PROFILE_PREFIX = "WARC-Profile: http://netpreserve.org/warc/1.1/revisit"


def record(
    record_id, warc_type, url, minute, status, headers=(), body=b"", fields=()
) -> bytes:
    http_message = (
        "\r\n".join([f"HTTP/1.1 {status} Reason", *headers, "", ""]).encode("latin-1")
        + body
    )
    date = (
        "soon"
        if minute is None
        else f"{(START + timedelta(minutes=minute)).isoformat()}Z"
    )
    base_fields = [
        f"WARC-Type: {warc_type}",
        f"WARC-Record-ID: {record_id}",
        f"WARC-Target-URI: {url}",
        f"WARC-Date: {date}",
    ]
    warc_header = "\r\n".join(
        [
            "WARC/1.1",
            *base_fields,
            *fields,
            f"Content-Length: {len(http_message)}",
            "",
            "",
        ]
    )
    return warc_header.encode() + http_message + b"\r\n\r\n"


def response(
    record_id, url, minute, *headers, body=b"page", status=200, fields=()
) -> bytes:
    return record(record_id, "response", url, minute, status, headers, body, fields)


def revisit(record_id, url, minute, *headers, fields=()) -> bytes:
    return record(
        record_id,
        "revisit",
        url,
        minute,
        304,
        headers,
        fields=[f"{REVISIT_PROFILE_PREFIX}/server-not-modified", *fields],
    )


def parse_with_extra_columns(spark, records):
    raw_df = spark.createDataFrame(
        [(content, "extra") for content in records], "record binary, head string"
    )
    return parse_records(raw_df).withColumns(
        {
            name: F.lit("extra")
            for name in [*CONFLICTING_COLUMNS, "url", "revisit", "outcome"]
        }
    )


def test_canonicalises_urls(spark):
    expected = {
        "HTTP://Example.COM:80": "http://example.com/",
        "https://example.com:443/a/./b/../C?z=1&utm_source=x&a=2&z=0#top": "https://example.com/a/C?a=2&z=1&z=0",
        "https://example.com:80/%7euser/%c3%a9%2f%?": "https://example.com:80/~user/%C3%A9%2F%",
        "http://Me@www.example.com/a//b/../../..?gclid=1": "http://Me@www.example.com/",
        " http://example.com/.hidden/a/. ": "http://example.com/.hidden/a/",
        "dns:Example.com": "dns:Example.com",
        "": None,
        None: None,
    }
    urls_df = spark.createDataFrame([(url,) for url in expected], "url string")
    assert (
        dict(urls_df.select("url", canonicalise_url(F.col("url"))).collect())
        == expected
    )


def test_parse_records_round_trip(spark):
    body = bytes(range(256)) * 4_000 + b"\r\n\r\nend"
    valid_record = response(
        "<a>",
        "<http://x/é>",
        1,
        "Server:  caf\xe9 ",
        "Link: one,\r\n two",
        "Empty:",
        body=body,
    )
    parsed = (
        parse_with_extra_columns(spark, [valid_record, b"\xff garbage", None])
        .orderBy(F.desc("record_id"))
        .collect()
    )
    assert parsed[0][:4] == (
        "<a>",
        "response",
        "http://x/é",
        START + timedelta(minutes=1),
    )
    assert parsed[0].headers == [
        ("Server", "café"),
        ("Link", "one, two"),
        ("Empty", ""),
    ]
    assert (parsed[0].status, parsed[0].payload) == (200, body)
    assert [row.warc_type for row in parsed[1:]] == [None, None]


def test_all_resolution_outcomes(spark):
    etag = 'ETag: "1"'
    weak_etag = 'etag: W/"1"'
    modified_monday = "Last-Modified: Monday"
    modified_friday = "Last-Modified: Friday"
    archived_records = [
        response(
            "r1",
            "http://tagged/",
            5,
            etag,
            modified_monday,
            fields=["WARC-Payload-Digest: sha1:AAA"],
        ),
        response("r2", "http://weak/", 5, weak_etag),
        response("r3", "http://bare/", 5),
        response("r4", "http://broken/", 5, etag, fields=["WARC-Truncated: length"]),
        response("r5", "http://broken/", 6, etag, status=206),
        response("r6", "", 5, etag),
        response("r7", "http://tagged/", None, etag),
        record(
            "r8",
            "revisit",
            "http://tagged/",
            9,
            200,
            fields=[f"{REVISIT_PROFILE_PREFIX}/identical-payload-digest"],
        ),
        None,
    ]
    cases = [
        (
            "resolved",
            "HTTP://TAGGED:80#x",
            9,
            [etag, modified_friday],
            ["WARC-Payload-Digest: sha256:BBB"],
        ),
        ("resolved", "http://tagged/", 9, [weak_etag], []),
        ("resolved", "http://tagged/", 9, [modified_monday], []),
        ("resolved", "http://tagged/", 9, [], []),
        ("etag_mismatch", "http://tagged/", 9, ['ETag: "2"', modified_monday], []),
        ("etag_mismatch", "http://weak/", 9, [etag], []),
        ("date_mismatch", "http://tagged/", 9, [modified_friday], []),
        (
            "digest_mismatch",
            "http://tagged/",
            9,
            [etag],
            ["WARC-Payload-Digest: sha1:BBB"],
        ),
        ("no_validator", "http://bare/", 9, [], []),
        ("no_response", "http://tagged/", 5, [etag], []),
        ("no_response", "https://tagged/", 9, [etag], []),
        ("no_response", "http://broken/", 9, [etag], []),
        ("incomplete", "", 9, [etag], []),
        ("incomplete", "http://tagged/", None, [etag], []),
    ]
    revisits = [
        revisit(f"{n:02}", url, minute, *headers, fields=fields)
        for n, (_, url, minute, headers, fields) in enumerate(cases)
    ]
    actual = values(
        resolve_revisits(parse_with_extra_columns(spark, archived_records + revisits)),
        "record_id outcome payload",
    )
    assert [row[1:] for row in actual] == [
        (case[0], b"page" if case[0] == "resolved" else None) for case in cases
    ]


def test_only_permitted_headers_are_merged(spark):
    response_headers = [
        'ETag: "1"',
        "Content-Length: 4",
        "Set-Cookie: old",
        "Content-Type: text/html",
        "Server: old",
    ]
    revisit_headers = [
        "Content-Length: 0",
        "set-cookie: a",
        "set-cookie: b",
        "Connection: close, Server",
        "Server: hop",
        "Age: 1",
    ]
    records = [
        response("r", "http://x/", 1, *response_headers),
        revisit("v", "http://x/", 2, *revisit_headers, "Content-Type: text/plain"),
    ]
    [row] = resolve_revisits(parse_with_extra_columns(spark, records)).collect()
    assert [": ".join(header) for header in row.headers] == [
        *response_headers[:2],
        *response_headers[3:],
        *revisit_headers[1:3],
        "Age: 1",
    ]


def test_resolves_to_latest_prior_response_with_skewed_urls(spark):
    rng = random.Random(2)
    urls = ["http://hot/"] * 5 + [f"http://cold/{n}" for n in range(10)]
    response_rows, revisit_rows = (
        [(f"{n:03}", rng.choice(urls), rng.randrange(60) * 9) for n in range(count)]
        for count in (90, 400)
    )
    revisit_rows += revisit_rows[:20]
    records = [
        response(*row, "ETag: 1", body=row[0].encode())
        for row in response_rows + response_rows[:20]
    ]
    records += [revisit(*row, "ETag: 1") for row in revisit_rows]

    def get_latest_response_id(target_url: str, cutoff: int) -> str | None:
        return max(
            (
                (minute, record_id)
                for record_id, url, minute in response_rows
                if url == target_url and minute < cutoff
            ),
            default=(0, None),
        )[1]

    expected = [
        (
            record_id,
            (response_id := get_latest_response_id(url, minute)),
            response_id and response_id.encode(),
        )
        for record_id, url, minute in sorted(revisit_rows)
    ]
    resolved_df = resolve_revisits(
        parse_with_extra_columns(spark, records), revisits_per_task=3
    )
    assert values(resolved_df, "record_id response_id payload") == expected


def test_empty_and_large_payloads_are_restored_intact(spark):
    bodies = {"empty": b"", "long": random.Random(3).randbytes(3 << 20)}
    responses = [
        response("r", f"http://x/{name}", 1, "ETag: 1", body=body)
        for name, body in bodies.items()
    ]
    revisits = [revisit(name, f"http://x/{name}", 2, "ETag: 1") for name in bodies]
    resolved_df = resolve_revisits(
        parse_with_extra_columns(spark, [None, b"", *responses, *revisits])
    )
    assert values(resolved_df, "record_id payload") == list(bodies.items())


def test_empty_archive_returns_no_rows(spark):
    assert values(resolve_revisits(parse_with_extra_columns(spark, []))) == []
