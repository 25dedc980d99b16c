import math

import pytest
from pyspark.sql import functions as F

from hopline.functions import buses, geo, numbers, text, times
from tests.support import is_close, utc


@pytest.fixture
def check(frame):
    """Return a helper that asserts a column function maps each input to its expected output."""

    def assert_outputs(column_fn, cases: dict, input_type: str = "string") -> None:
        input_df = frame([(value,) for value in cases], f"value {input_type}")
        actual = (
            input_df.select(column_fn(F.col("value"))).toArrow().column(0).to_pylist()
        )
        assert is_close(actual, list(cases.values()), 1e-9), dict(
            zip(cases, actual, strict=True)
        )

    return assert_outputs


def test_parse_integer_accepts_only_ascii_64_bit_integers(check):
    valid_cases = {"+007": 7, "-9223372036854775808": -(2**63)}
    check(
        numbers.parse_integer,
        valid_cases
        | dict.fromkeys(["9223372036854775808", " 1", "1\n", "1.0", "١", "", None]),
    )


def test_parse_decimal_accepts_only_finite_decimal_numbers(check):
    valid_cases = {"1.": 1.0, "-.5": -0.5, "+2E-1": 0.2}
    check(
        numbers.parse_decimal,
        valid_cases
        | dict.fromkeys(["NaN", "Infinity", "1e999", "1f", "0x1p3", "1,5", ".", None]),
    )


def test_display_number_adds_thousands_separators_and_rounds(check):
    check(
        numbers.display_number,
        {
            1200000.0: "1,200,000",
            0.0: "0",
            87.3820: "87.382",
            0.01082: "0.0108",
            None: "N/A",
        },
        "double",
    )


def test_strip_and_squeeze_handle_unicode_whitespace(check):
    check(text.strip, {"\xa0\t a b　\n": "a b", "​a": "​a", None: None})
    check(text.squeeze, {" a\xa0\t b ": "a b"})


def test_title_case_starts_a_word_after_any_non_letter(check):
    check(
        text.title_case,
        {
            "o'DRUL 2nd.crawl": "O'Drul 2Nd.Crawl",
            "st-ävrinÄrv": "St-Ävrinärv",
            "": "",
            None: None,
        },
    )


def test_split_route_name_splits_on_first_arrow(check):
    check(
        lambda name: F.array(*text.split_route_name(name)),
        {" A ->B -> C": ["A", "B -> C"], " Ring ": ["Ring", ""]},
    )


def test_timestamps_without_offset_default_to_utc(check):
    valid_cases = {
        "2025-05-05 10:00:00": utc("2025-05-05 10:00"),
        "2025-05-05T10:00:00.25-04:30": utc("2025-05-05 14:30:00.25"),
    }
    check(
        times.parse_timestamp,
        valid_cases
        | dict.fromkeys(
            ["2025-02-30 10:00:00", "2025-05-05 24:00:00", "2025-05-05", "now"]
        ),
    )
    check(
        times.utc_hour,
        {utc("2025-05-05 23:59:59"): 23, utc("1969-12-31 22:59:59.5"): 22},
        "timestamp",
    )


def test_great_circle_distance_along_equator(check):
    zero = F.lit(0.0)
    check(
        lambda lon: geo.great_circle_km(zero, zero, zero, lon),
        {0.0: 0.0, 1.0: math.pi * 6371 / 180, 180.0: math.pi * 6371, None: None},
        "double",
    )


def test_zoom_delay_and_speed_thresholds(check):
    check(geo.map_zoom, {6.01: 5.2, 6.0: 5.8, 0.11: 11.0, 0.1: 12.2}, "double")
    check(
        buses.delay_class, {4.0: "Delayed", 1.5: "Moderate", 1.49: "On Time"}, "double"
    )
    check(
        buses.speed_category,
        {
            0.0: "unclassified",
            20.0: "low",
            60.0: "high",
            61.0: "unclassified",
            None: "unclassified",
        },
        "double",
    )
