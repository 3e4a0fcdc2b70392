"""Tests for point-in-time URL filtering against a linear scan of list history. All URLs and lists are synthetic."""

import re
from datetime import datetime, timedelta
from random import Random

from pyspark.sql.functions import lit

from ledgerfold.llm.url_filter import ACTIONS, filter_captures, build_validity_intervals
from tests.helpers import row_multiset, create_df, physical_plan
from tests.llm.corpora import CONFLICTING_COLUMNS, assert_extra_columns_preserved

CAPTURES_SCHEMA = "page_id BIGINT, url STRING, fetched_at TIMESTAMP_NTZ"
ENTRIES_SCHEMA = "list_name STRING, pattern STRING, action STRING, effective_at TIMESTAMP_NTZ, expires_at TIMESTAMP_NTZ"
VERDICT_COLUMNS = ("blocked", "matched_list", "matched_pattern", "listed_since")


def timestamp_at_hour(hour):
    return datetime(2025, 1, 1) + timedelta(hours=hour)


def run_url_filter(spark, captures, entries):
    captures_df = create_df(spark, captures, CAPTURES_SCHEMA).withColumns(
        dict.fromkeys(CONFLICTING_COLUMNS, lit("mine"))
    )
    return filter_captures(
        captures_df,
        create_df(spark, entries, ENTRIES_SCHEMA).withColumn("day", lit("mine")),
    )


def reference_verdict(url, fetched_at, entries):
    padded_url = f".{url.removeprefix('https://')}/"
    latest_entries = {}
    for list_name, pattern, action, effective_at, expires_at in entries:
        if effective_at <= fetched_at and f".{pattern}/" in padded_url:
            entry = (
                effective_at,
                ACTIONS.index(action),
                expires_at or datetime.max,
                action,
            )
            latest_entries[list_name, pattern] = max(
                entry, latest_entries.get((list_name, pattern), entry)
            )
    active_entries = [
        (
            pattern.count("."),
            pattern.count("/"),
            action == "block",
            effective_at,
            list_name,
            pattern,
        )
        for (list_name, pattern), (
            effective_at,
            _,
            expires_at,
            action,
        ) in latest_entries.items()
        if action != "remove" and fetched_at < expires_at
    ]
    *_, blocked, effective_at, list_name, pattern = max(
        active_entries, default=(False, None, None, None)
    )
    return blocked, list_name, pattern, effective_at


def test_entry_is_valid_until_expired_or_superseded(spark):
    history = [
        ("block", 0, None),
        ("allow", 5, 9),
        ("block", 30, None),
        ("allow", 30, None),
        ("remove", 80, None),
    ]
    entries = [
        (
            "l",
            "Example.com",
            action,
            timestamp_at_hour(start),
            end and timestamp_at_hour(end),
        )
        for action, start, end in history
    ]
    intervals_df = build_validity_intervals(
        create_df(spark, entries * 2, ENTRIES_SCHEMA)
    )
    expected = [("block", 0, 5), ("allow", 5, 9), ("block", 30, 80)]
    assert row_multiset(intervals_df) == row_multiset(
        [
            (
                "l",
                "example.com",
                action,
                timestamp_at_hour(start),
                timestamp_at_hour(end),
            )
            for action, start, end in expected
        ]
    )


def test_captures_are_matched_against_entries_valid_at_fetch_time(shuffling_spark):
    rng = Random(2)

    def random_url():
        host = rng.choice(["a.test", "www.a.test", "x.www.a.test", "ba.test"])
        return host + rng.choice(["", "/news", "/news/old", "/newsy"])

    def random_timestamp():
        return timestamp_at_hour(4 * rng.randrange(60))

    entries = [
        (
            rng.choice("pq"),
            random_url(),
            rng.choice(ACTIONS),
            random_timestamp(),
            rng.choice([None, None, random_timestamp()]),
        )
        for _ in range(150)
    ]
    captures = [
        (rng.choice([page_id, 7, None]), f"https://{random_url()}", random_timestamp())
        for page_id in range(600)
    ]
    result_df = run_url_filter(shuffling_spark, captures * 2, entries)
    expected = [
        (*capture, *reference_verdict(*capture[1:], entries))
        for capture in captures * 2
    ]
    assert row_multiset(
        result_df.select("page_id", "url", "fetched_at", *VERDICT_COLUMNS)
    ) == row_multiset(expected)
    assert_extra_columns_preserved(result_df, ["blocked"])
    assert not re.search(
        "Python|Pandas|InArrow|Cartesian|NestedLoop", physical_plan(result_df)
    )


def test_url_normalization_and_null_handling(spark):
    entries = [
        (None, "bad.test/ads", "block", timestamp_at_hour(0), None),
        ("l", None, "block", timestamp_at_hour(0), None),
    ]
    entries += [
        ("l", "ok.test", None, timestamp_at_hour(0), None),
        ("l", "ok.test", "block", None, None),
    ]
    blocked_urls = ["HTTP://u:p@WWW.Bad.Test.:8080//ADS/x?q#f", "bad.test/%61ds"]
    blocked_urls += [f"//{'a.' * 9000}bad.test/ads{'/b' * 9000}"]
    allowed_urls = [
        "http://bad.test@ok.test/ads",
        "http://ok.test/?bad.test/ads",
        "http://bad.test/ads2",
        "%",
        "",
        None,
    ]
    captures = [
        (1, url, timestamp_at_hour(1)) for url in blocked_urls + allowed_urls
    ] + [(2, "bad.test/ads", None)]
    expected = [(url, url in blocked_urls) for _, url, _ in captures]
    assert row_multiset(
        run_url_filter(spark, captures, entries).select("url", "blocked")
    ) == row_multiset(expected)


def test_empty_captures_or_entries(spark):
    assert run_url_filter(
        spark, [], [("l", "a.test", "block", timestamp_at_hour(0), None)]
    ).isEmpty()
    assert (
        not run_url_filter(spark, [(1, "a.test", timestamp_at_hour(0))], [])
        .first()
        .blocked
    )
