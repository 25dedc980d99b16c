"""Tests for sources and sinks. All malformed files and messages are synthetic test data."""

import gzip

import pytest

from hopline.sources import csv_folder, exports, feed
from hopline.sources.sinks import ServingStore, write_csv
from hopline.sources.tables import SCHEMAS, read_csv, read_optional_table, read_table
from tests import odd_tables
from tests.support import assert_rows_equal, collect_by_key, collect_sorted_rows, utc


@pytest.fixture
def edge_lines(frame):
    return frame(odd_tables.ROWS_BY_TABLE["edge_lines"], SCHEMAS["edge_lines"])


@pytest.fixture
def csv_lines(frame):
    return lambda files: frame(
        odd_tables.files_to_line_rows(files), SCHEMAS["csv_lines"]
    )


def test_parses_quoted_wrapped_and_short_csv_lines_and_rejects_malformed_ones(
    csv_lines,
):
    lines_df = csv_lines(odd_tables.CSV_FILES)
    cells = {
        row[:2]: row[2]
        for row in collect_sorted_rows(
            csv_folder.records(lines_df), "file_path", "line_no", "cells"
        )
    }
    assert cells["gps/plain.csv", 4][3:] == ["2", "NaN", 'say "hi", twice']
    assert [cells["gps/wrapped.csv", n] for n in (2, 3, 4)] == [
        ["E", "1", "2"],
        ["F", "3", "4"],
        ["G", "5", None],
    ]
    assert_rows_equal(
        csv_folder.rejected_lines(lines_df).drop("line"),
        [
            ("gps/plain.csv", 8, "more fields than the header"),
            ("gps/plain.csv", 9, "unclosed or misplaced quote"),
            ("gps/plain.csv", 10, "unclosed or misplaced quote"),
            ("gps/wrapped.csv", 5, "more fields than the header"),
            ("gps/headless.csv", 2, "no readable header"),
            ("gps/broken_header.csv", 2, "no readable header"),
        ],
    )


def test_long_quoted_line_is_not_truncated(csv_lines):
    lines_df = csv_lines({"long.csv": ["a,b", '"' + 'x"",' * 100_000 + '",end']})
    assert collect_sorted_rows(csv_folder.records(lines_df), "cells") == [
        (['x",' * 100_000, "end"],)
    ]


def test_current_forecast_file_overrides_legacy_even_when_invalid(csv_lines):
    legacy_files = {
        "forecasts/legacy/a.csv": ["stop,prediction", "Old,1"],
        "forecasts/current/a.txt": ["stop,prediction", "Draft,2"],
    }
    assert collect_sorted_rows(
        exports.get_latest_forecasts(csv_lines(legacy_files))
    ) == [("Old", 1.0)]
    assert (
        collect_sorted_rows(
            exports.get_latest_forecasts(
                csv_lines(legacy_files | {"forecasts/current/b.csv": ["other"]})
            )
        )
        == []
    )


def test_feed_decoding_preserves_json_types(frame):
    decoded_df = feed.decode(
        frame(odd_tables.ROWS_BY_TABLE["feed_messages"], SCHEMAS["feed_messages"]),
        feed.SCHEDULE,
    )
    accepted_by_id = collect_by_key(
        feed.accepted(decoded_df),
        "message_id",
        "route",
        "recommended_buses",
        "predicted_demand",
        "decision",
    )
    assert accepted_by_id == dict.fromkeys(range(200, 207), (None,) * 4) | {
        204: (None, -3, None, 'a"bä')
    }
    assert collect_by_key(
        feed.rejected(decoded_df), "message_id", "reason"
    ) == dict.fromkeys(range(207, 218), "no complete JSON object")


def test_csv_round_trip_preserves_values(spark, frame, tmp_path):
    schema = "id bigint, name string, score double, seen timestamp"
    rows = [
        (
            2**63 - 1,
            ' padded, "quoted"\nand\\broken ',
            0.1 + 0.2,
            utc("2025-05-05 01:02:03.000004"),
        ),
        (2, "", None, None),
        (3, None, 1e-300, None),
    ]
    write_csv(frame(rows, schema), str(tmp_path / "out"))
    assert_rows_equal(
        read_csv(spark, str(tmp_path / "out"), schema, multi_line=True),
        rows,
        tolerance=0,
    )


def test_read_table_uses_first_path_with_data_and_infers_schema(spark, tmp_path):
    (tmp_path / "empty").mkdir()
    (tmp_path / "legacy.csv").write_text("stop,load\nNorth,1.5\n")
    paths = [str(tmp_path / name) for name in ("absent", "empty", "legacy.csv")]
    assert collect_sorted_rows(read_table(spark, *paths)) == [("North", 1.5)]
    assert read_optional_table(spark, None, *paths[:2]) is None


def test_serving_store_supports_overwrite_and_append(spark, tmp_path):
    store = ServingStore(spark, str(tmp_path), format="json")
    store.append("numbers", spark.range(5))
    store.replace("numbers", spark.range(1))
    store.append("numbers", spark.range(2))
    assert collect_sorted_rows(store.read("numbers")) == [(0,), (0,), (1,)]
