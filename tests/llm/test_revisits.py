"""Tests for WARC revisit resolution. All crawl records are synthetic."""

from datetime import UTC, datetime, timedelta
from random import Random

import pytest

from tests.helpers import collect_sorted_rows
from tests.llm.corpora import table, with_conflicting_columns
from voltloom.llm.revisits import resolve_revisits
from voltloom.llm.web import canonicalize_url

COLUMNS = """record_id string, warc_type string, target_uri string, warc_date timestamp,
profile string, truncated string, http_head string, payload binary"""
PROFILES = "http://netpreserve.org/warc/1.1/revisit"
MONDAY, TUESDAY = (
    f"Last-Modified: {day} Dec 2025 00:00:00 GMT" for day in ("Mon, 01", "Tue, 02")
)


def at(minute):
    return (
        None
        if minute is None
        else datetime(2026, 1, 1, tzinfo=UTC) + timedelta(minutes=minute)
    )


def make_response(
    name, page, minute, *headers, status=200, truncated=None, payload=b"body"
):
    http_head = "\r\n".join([f"HTTP/1.1 {status} Fine", *headers])
    return (
        name,
        "response",
        f"http://a.example/{page}",
        at(minute),
        None,
        truncated,
        http_head,
        payload,
    )


def make_revisit(page, minute, *headers, name=None, profile="server-not-modified"):
    url, http_head = f"HTTP://A.example:80/{page}#top", "\r\n".join(
        ["HTTP/1.1 304 Same", *headers]
    )
    return (
        name or page,
        "revisit",
        url,
        at(minute),
        f"{PROFILES}/{profile}",
        None,
        http_head,
        None,
    )


def resolve(spark, rows):
    return resolve_revisits(with_conflicting_columns(table(spark, rows, COLUMNS)))


@pytest.fixture(scope="module")
def resolved(spark):
    original_headers = [
        "Content-Length: 4",
        "Vary: a",
        "vary: b",
        "X-Old: one",
        " two",
        "Keep-Alive: 5",
    ]
    revisit_headers = [
        "Content-Length: 0",
        "VARY: c",
        "Connection: close, X-Hop",
        "X-Hop: 1",
        "Age: 3:4 ",
    ]
    rows = [
        *[
            make_response("old", "tag", 0, 'ETag: "1"'),
            make_response("new", "tag", 5, 'ETag: "2"'),
        ],
        *[
            make_response("gone", "tag", 6, status=404),
            make_response("cut", "tag", 7, truncated="length"),
        ],
        *[
            make_response("same instant", "tag", 9000),
            make_revisit("tag", 9000, 'etag: "2"'),
        ],
        make_revisit("tag", 10, 'ETag: "1"', name="stale"),
        make_revisit("tag", 10, 'ETag: W/"2"', name="weak"),
        make_revisit("tag", 10, MONDAY, name="other kind"),
        make_revisit("tag", -1, 'ETag: "1"', name="early"),
        make_revisit("tag", None, name="undated"),
        make_revisit(
            "tag", 10, name="other profile", profile="identical-payload-digest"
        ),
        make_response("r", "strong", 0, 'ETag: W/"1"', MONDAY),
        make_revisit("strong", 1, 'ETag: "1"', MONDAY),
        *[
            make_response("r", "date", 0, MONDAY, 'ETag: "1"', payload=None),
            make_revisit("date", 1, MONDAY),
        ],
        make_revisit("date", 1, TUESDAY, name="other date"),
        *[
            make_response(name, "tie", 0, payload=name.encode() * 2_000_000)
            for name in "abb"
        ],
        *[make_revisit("tie", 1)] * 2,
        *[
            make_response(None, "merge", 0, *original_headers, payload=b""),
            make_revisit("merge", 1, *revisit_headers),
        ],
        (
            "bare",
            "revisit",
            None,
            None,
            f"{PROFILES}/server-not-modified",
            None,
            None,
            None,
        ),
        (None,) * 8,
    ]
    return resolve(spark, rows).toArrow()


def test_outcomes_match_expected_values(resolved):
    assert collect_sorted_rows(
        resolved.select(["record_id", "outcome", "original_id", "payload"])
    ) == [
        ("bare", "no_earlier_response", None, None),
        ("date", "resolved", "r", None),
        ("early", "no_earlier_response", None, None),
        ("merge", "resolved", None, b""),
        ("other date", "validator_mismatch", "r", None),
        ("other kind", "no_common_validator", "new", None),
        ("stale", "validator_mismatch", "new", None),
        ("strong", "validator_mismatch", "r", None),
        ("tag", "resolved", "new", b"body"),
        *[("tie", "resolved", "b", b"b" * 2_000_000)] * 2,
        ("undated", "no_earlier_response", None, None),
        ("weak", "resolved", "new", b"body"),
    ]


def test_only_permitted_headers_are_updated(resolved):
    headers = {row["record_id"]: row["headers"] for row in resolved.to_pylist()}

    assert [tuple(field.values()) for field in headers["merge"]] == [
        ("content-length", "4"),
        ("x-old", "one two"),
        ("vary", "c"),
        ("age", "3:4"),
    ]
    assert headers["stale"] is None


def test_as_of_join_finds_latest_earlier_response(spark):
    rng = Random(0)
    visits = [
        (f"{n:04}", rng.choice("aaaabc"), rng.randrange(-900, 900)) for n in range(1500)
    ]
    responses, revisits = visits[:80], visits[80:]
    rows = [make_response(*visit) for visit in responses]
    rows += [make_revisit(page, minute, name=name) for name, page, minute in revisits]

    def find_latest_response_id(page, minute):
        candidates = [
            (response_minute, name)
            for name, response_page, response_minute in responses
            if response_page == page and response_minute < minute
        ]
        return max(candidates, default=(None, None))[1]

    actual = collect_sorted_rows(resolve(spark, rows), "record_id", "original_id")

    assert actual == [
        (name, find_latest_response_id(page, minute)) for name, page, minute in revisits
    ]


def test_empty_input_returns_no_rows(spark):
    assert resolve(spark, []).isEmpty()


def test_canonical_urls_match_expected_values(spark):
    cases = [
        ("HTTPS://Me@WWW.Example.COM:443", "https://Me@www.example.com/"),
        (" <http://a.example:443/Path/?#top> ", "http://a.example:443/Path/"),
        ("http://a.example/a/./b/../../../c/%2e%2E/d/.", "http://a.example/d/"),
        ("http://a.example/%7euser%2fx%zz/.git", "http://a.example/~user%2Fx%zz/.git"),
        (
            "http://a.example?b=2&utm_source=x&&a=9&b=1&fbclid",
            "http://a.example/?a=9&b=2&b=1",
        ),
        *[("/relative", None), ("", None), (None, None)],
    ]
    urls_df = table(spark, enumerate(url for url, _ in cases), "n int, url string")

    result_df = urls_df.select("n", canonicalize_url("url"))

    assert collect_sorted_rows(result_df) == list(
        enumerate(canonical for _, canonical in cases)
    )
