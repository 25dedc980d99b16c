"""Verify that streaming results match batch results despite out-of-order input, restarts and crashes."""

import random
from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from hopline.queries import streams_sql
from hopline.runtime.storage import get_shared_dir
from hopline.sources import feed
from hopline.sources.tables import SCHEMAS
from hopline.streaming import fleet, ingest, stores
from hopline.streaming.inputs import read_parquet_stream, run
from tests import odd_tables
from tests.support import assert_rows_equal, collect_sorted_rows, run_sql, utc


@pytest.fixture
def deliver(spark, frame, tmp_path):
    """Return a function that writes rows to a new input file and restarts the streaming job to process it."""
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()

    def process_batch(job, table: str, rows: list[tuple]) -> None:
        schema = SCHEMAS[table]
        pq.write_table(
            frame(rows, schema).toArrow(),
            input_dir / f"{len(list(input_dir.iterdir()))}.parquet",
        )
        run(
            job(
                read_parquet_stream(spark, str(input_dir), schema),
                str(tmp_path / "store"),
            )
        )

    return process_batch


def expected(sql: str, table: str, rows: list[tuple], data_dir: Path) -> list[tuple]:
    return run_sql(sql, odd_tables.write_tables(data_dir, {table: rows}))[1]


def list_part_files(directory: Path) -> set[Path]:
    return set(directory.rglob("part-*.parquet"))


def crash_after(func):
    def wrapper(*args):
        func(*args)
        raise OSError("crash made up for the test")

    return wrapper


def test_messages_are_stored_exactly_once_despite_redelivery_and_crash(
    spark, deliver, tmp_path, monkeypatch
):
    def ingest_weather(messages_df, store_path):
        return ingest.ingest(messages_df, feed.WEATHER, store_path)

    messages = random.Random(1).sample(odd_tables.MESSAGES, len(odd_tables.MESSAGES))
    deliver(ingest_weather, "feed_messages", messages[:30])
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(ingest, "append_batch", crash_after(stores.append_batch))
        deliver(ingest_weather, "feed_messages", messages[20:50])
    deliver(ingest_weather, "feed_messages", messages)

    store_path = str(tmp_path / "store")
    expected_accepted = expected(
        streams_sql.STREAM_WEATHER_INGEST, "feed_messages", messages, tmp_path
    )
    assert_rows_equal(
        ingest.read_stored_messages(spark, feed.WEATHER, store_path), expected_accepted
    )
    rejected_df = ingest.read_stored_messages(
        spark, feed.WEATHER, store_path, "rejected"
    )
    assert rejected_df.count() == len(odd_tables.PAYLOADS) - len(expected_accepted)


def test_deduplication_index_persists_across_empty_and_unrelated_batches(
    spark, deliver, tmp_path
):
    def ingest_schedule(messages_df, store_path):
        return ingest.ingest(messages_df, feed.SCHEDULE, store_path)

    for message_id, topic in [
        (1, "schedule"),
        (2, "gps"),
        (3, "schedule"),
        (1, "schedule"),
    ]:
        deliver(ingest_schedule, "feed_messages", [(message_id, topic, "{}")])
    assert collect_sorted_rows(
        ingest.read_stored_messages(spark, feed.SCHEDULE, str(tmp_path / "store")),
        "message_id",
    ) == [(1,), (3,)]


@pytest.mark.parametrize(
    ("job", "stored", "sql"),
    [
        (
            fleet.track_positions,
            fleet.stored_positions,
            streams_sql.STREAM_LATEST_POSITION,
        ),
        (
            fleet.track_hourly_speed,
            fleet.stored_hourly_speed,
            streams_sql.STREAM_HOURLY_SPEED,
        ),
        (fleet.track_speeds, fleet.stored_speeds, streams_sql.STREAM_DERIVED_SPEED),
    ],
    ids=["positions", "hourly_speed", "speeds"],
)
def test_streaming_tables_match_batch_despite_out_of_order_input_and_crash(
    spark, deliver, tmp_path, monkeypatch, job, stored, sql
):
    pings = odd_tables.PINGS
    deliver(job, "gps_pings", pings[0::3])
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(stores.ChangeLog, "upsert", crash_after(stores.ChangeLog.upsert))
        deliver(job, "gps_pings", pings[1::3])
    deliver(job, "gps_pings", pings[2::3])
    assert_rows_equal(
        stored(spark, str(tmp_path / "store")),
        expected(sql, "gps_pings", pings, tmp_path),
    )


def test_late_ping_updates_next_ping_without_rewriting_other_days(
    spark, deliver, tmp_path
):
    def make_ping_row(day: int, lat: float) -> tuple:
        return "A", utc(f"2025-05-{day:02} 12:00"), lat, 0.0, None, None, None, None

    on_time_pings = [
        make_ping_row(1, 0.0),
        make_ping_row(2, 1.0),
        make_ping_row(9, 2.0),
        make_ping_row(12, 3.0),
    ]
    late_pings = [make_ping_row(5, 9.0)]
    deliver(fleet.track_speeds, "gps_pings", on_time_pings)
    files_before = list_part_files(tmp_path / "store")
    deliver(fleet.track_speeds, "gps_pings", late_pings)
    expected_speeds = expected(
        streams_sql.STREAM_DERIVED_SPEED,
        "gps_pings",
        on_time_pings + late_pings,
        tmp_path,
    )
    assert_rows_equal(
        fleet.stored_speeds(spark, str(tmp_path / "store")), expected_speeds
    )
    assert files_before and all(path.exists() for path in files_before)
    rewritten_rows = pq.read_table(
        list(list_part_files(tmp_path / "store/instants") - files_before)
    )
    assert sorted(ts.day for ts in rewritten_rows["recorded_at"].to_pylist()) == [5, 9]


def test_late_ping_with_same_timestamp_replaces_derived_speed(spark, deliver, tmp_path):
    first_ts = utc("2025-05-01 12:00")
    second_ts = utc("2025-05-02 12:00")
    pings = [
        (*ping, None, None, None)
        for ping in [("A", first_ts, 0.0, 0.0, None), ("A", second_ts, 2.0, 0.0, None)]
    ]
    deliver(fleet.track_speeds, "gps_pings", pings)
    assert collect_sorted_rows(
        fleet.stored_speeds(spark, str(tmp_path / "store")), "derived"
    ) == [(True,)]

    shared_dir = Path(urlparse(get_shared_dir(spark)).path)
    scratch_paths_before = set(shared_dir.glob("scratch-*/*"))
    deliver(
        fleet.track_speeds,
        "gps_pings",
        [("A", second_ts, 1.0, 0.0, 30.0, None, None, None)],
    )
    assert collect_sorted_rows(
        fleet.stored_speeds(spark, str(tmp_path / "store")), "speed", "derived"
    ) == [(30.0, False)]
    assert set(shared_dir.glob("scratch-*/*")) == scratch_paths_before


@pytest.mark.parametrize(
    "job", [fleet.track_positions, fleet.track_speeds], ids=["positions", "speeds"]
)
def test_rows_written_by_small_batch_do_not_grow_with_store_size(
    deliver, tmp_path, job
):
    def ingest_and_count_writes(buses: range, days: range) -> int:
        files_before = list_part_files(tmp_path / "store")
        pings = [
            (f"B{bus}", utc(f"2025-05-{day:02}"), day / 10, 0.0, *[None] * 4)
            for bus in buses
            for day in days
        ]
        deliver(job, "gps_pings", pings)
        return sum(
            pq.read_metadata(path).num_rows
            for path in list_part_files(tmp_path / "store") - files_before
        )

    ingest_and_count_writes(range(20), range(1, 9))
    small_store_writes = ingest_and_count_writes(range(3), range(9, 10))
    ingest_and_count_writes(range(20, 200), range(1, 9))
    assert ingest_and_count_writes(range(3), range(10, 11)) == small_store_writes <= 6


def test_change_log_compacts_and_recovers_from_partial_writes(spark, frame, tmp_path):
    change_log = stores.ChangeLog(
        str(tmp_path), "key int, value int", ["key"], fan_in=2
    )
    expected_state = {}
    for batch_id in range(7):
        changes = {batch_id % 3: batch_id, 10 + batch_id: batch_id}
        files_before = list_part_files(tmp_path)
        change_log.upsert(frame(changes.items(), change_log.schema), batch_id)
        # Truncate the new files to simulate a crash mid-write, then replay the batch.
        for part_file in list_part_files(tmp_path) - files_before:
            part_file.write_bytes(b"")
        change_log.upsert(frame(changes.items(), change_log.schema), batch_id)
        expected_state |= changes
        assert_rows_equal(change_log.read(spark), expected_state.items())
    assert (
        len(
            {
                Path(file_path).parent
                for file_path in change_log.read(spark).inputFiles()
            }
        )
        == 3
    )
