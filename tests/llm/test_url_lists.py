"""Tests for URL blocklists and allowlists. All URLs and list entries are synthetic."""

import random
from datetime import timedelta

from hopline.llm.url_lists import flag_blocked_captures, validity_intervals
from tests.support import assert_rows_equal, collect_sorted_rows, utc

ENTRIES_SCHEMA = "list_name string, scope string, pattern string, action string, listed_at timestamp, expires_at timestamp"
CAPTURES_SCHEMA = "n int, url string, fetched_at timestamp"


def day(offset: int | None):
    return None if offset is None else utc("2024-01-01") + timedelta(offset)


def entry(scope, pattern, action, listed_day, expiry_day=None, name="main") -> tuple:
    return name, scope, pattern, action, day(listed_day), day(expiry_day)


def test_builds_validity_intervals_from_entries(frame):
    entries = [
        *[
            entry("host", "a.test", action, listed_day)
            for action, listed_day in [("block", 1), ("remove", 3), ("allow", 9)]
        ],
        *[
            entry("HOST", "https://A.test./x", "Block", 5, 7),
            entry("host", "a.test", "remove", 5),
        ],
        *[
            entry("host", "a.test", "block", 2, name=None),
            entry("host", "b.test", "block", 4, 4),
        ],
        *[
            entry("host", None, "block", 1),
            entry("host", "c.test", "block", None),
            entry("ip", "c.test", "block", 1),
        ],
        *[entry(None, "c.test", None, 1), entry("host", "a.test", "block", 1)],
    ]
    expected_intervals = [
        ("block", 1, 3),
        ("block", 5, 7),
        ("allow", 9, None),
        ("block", 2, None, None),
    ]
    assert_rows_equal(
        validity_intervals(frame(entries, ENTRIES_SCHEMA)),
        [entry("host", "a.test", *interval) for interval in expected_intervals],
    )


def test_flag_blocked_captures_handles_edge_cases(frame, cluttered):
    is_blocked_by_url = {
        "HTTPS://user@WWW.Bad.Test.:8080/x#top": True,
        "bad.test": True,
        "http://ok.test//ads/" + "deep/" * 50_000: True,
        "http://ok.test/page/?id=1#top": True,
        "http://ok.test/page?id=2": False,
        "http://bad.test@ok.test/?next=bad.test": False,
        "not an address": False,
        "": False,
        None: False,
    }
    rows = [(n, url, day(1)) for n, url in enumerate(is_blocked_by_url)]
    captures_df = cluttered(
        frame([*rows, rows[1], (99, "bad.test", None)], CAPTURES_SCHEMA)
    )
    block_rules = [
        ("domain", "*.bad.test"),
        ("prefix", "ok.test/ads/"),
        ("url", "https://ok.test/page?id=1"),
    ]
    flagged_df = flag_blocked_captures(
        captures_df,
        cluttered(
            frame([entry(*rule, "block", 0) for rule in block_rules], ENTRIES_SCHEMA)
        ),
    )
    assert flagged_df.columns == captures_df.columns
    expected = [*enumerate(is_blocked_by_url.values()), (1, True), (99, False)]
    assert_rows_equal(
        flagged_df.select("n", "blocked", "host"), [(*row, "extra") for row in expected]
    )


def test_flag_blocked_captures_handles_empty_inputs(frame):
    captures_df = frame([(1, "a.test", day(1))], CAPTURES_SCHEMA)
    entries_df = frame([entry("host", "a.test", "block", 0)], ENTRIES_SCHEMA)
    assert collect_sorted_rows(
        flag_blocked_captures(captures_df, entries_df.limit(0)), "blocked", "entry"
    ) == [(False, None)]
    assert (
        collect_sorted_rows(flag_blocked_captures(captures_df.limit(0), entries_df))
        == []
    )
