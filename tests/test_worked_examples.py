"""Check queries against hand-computed results on synthetic data. Expected values use no library constants."""

import json
import logging
from pathlib import Path
from urllib.parse import urlparse

import pytest

from hopline.queries import discover_queries
from tests import odd_tables
from tests.support import assert_rows_equal, collect_by_key, collect_sorted_rows, utc


@pytest.fixture
def ask(spark, tmp_path_factory):
    def run_query(query_name: str, **tables: list[tuple]):
        return discover_queries()[query_name](
            spark, odd_tables.write_tables(tmp_path_factory.mktemp("tables"), tables)
        )

    return run_query


@pytest.fixture
def written_json(caplog):
    """Return a function that reads JSON records from the most recently logged query output directory."""
    caplog.set_level(logging.INFO, "hopline")

    def read_output(subdir: str = "") -> list[dict]:
        output_dir = [
            record.args[1] for record in caplog.records if "writes to" in record.msg
        ][-1]
        part_files = sorted(Path(urlparse(output_dir).path, subdir).glob("part-*"))
        return [
            json.loads(line)
            for part_file in part_files
            for line in part_file.read_text().splitlines()
        ]

    return read_output


def make_run_row(
    engine: str,
    summary=None,
    timings=None,
    top_nodes=None,
    log_text=None,
    dataset=None,
    run_id=1,
) -> tuple:
    return run_id, engine, dataset, summary, timings, top_nodes, log_text


def make_line_rows(file_path: str, *lines: str) -> list[tuple]:
    return [(file_path, line_no, line) for line_no, line in enumerate(lines, start=1)]


def make_ping_row(
    bus_id: str, day: int, lon=0.0, speed=None, route=None, delay=None
) -> tuple:
    return bus_id, utc(f"2025-05-0{day}"), 0.0, lon, speed, route, None, delay


def route(name: str, num_stops: int) -> list[tuple]:
    return [
        (name, None, seq, f"S{seq}", 0.0, float(seq), None) for seq in range(num_stops)
    ]


def test_log_metrics_parses_all_label_variants(ask):
    metric_specs = {
        "nodes": ("1,234", ["Nodes"]),
        "edges": ("1,234", ["Edges"]),
        "triangles": ("1,234", ["Triangles"]),
        "communities_lpa": (
            "1",
            ["Communities (LPA)", "Total Communities", "Total Communities Detected"],
        ),
        "connected_components": ("1", ["Connected Components", "Total Components"]),
        "max_degree": ("1", ["Max Degree"]),
        "avg_degree": ("0.5", ["Average Degree", "Avg Degree"]),
        "density": ("0.5", ["Density"]),
        "global_clustering_coeff": (
            "0.5",
            ["Global Clustering Coeff", "Global Clustering Coefficient"],
        ),
        "avg_local_clustering_coeff": (
            "0.5",
            ["Avg Local Clustering", "Average Local Clustering Coefficient"],
        ),
    }
    cases = [
        (metric, raw, label)
        for metric, (raw, labels) in metric_specs.items()
        for label in labels
    ]
    logs = [
        f"{label}:7 {label}: {'0.5,1' if '.' in raw else '1,234.5'} {label}: 9"
        for _, raw, label in cases
    ]
    result_df = ask(
        "log_metrics",
        engine_runs=[
            make_run_row("native", log_text=log, run_id=n) for n, log in enumerate(logs)
        ],
    )
    expected = [
        (n, "native", metric, raw, float(raw.replace(",", "")))
        for n, (metric, raw, _) in enumerate(cases)
    ]
    assert_rows_equal(result_df, expected)


def test_log_evidence_lines_are_engine_specific(ask):
    common_lines = ["nodes: 1", "EDGES: 2", "triangles", "Connected Components"]
    log = "\r\n ".join(
        [
            *common_lines,
            "nodes: 1",
            "Nodes",
            "Average Degree",
            "Avg Degree",
            "summary",
            "Analysis complete",
        ]
    )
    result_df = ask(
        "log_evidence_lines",
        engine_runs=[
            make_run_row(engine, log_text=log) for engine in ("relational", "native")
        ],
    )
    engine_lines = {
        "relational": ["Average Degree"],
        "native": ["Avg Degree", "summary"],
    }
    expected = {
        engine: enumerate([*common_lines, *lines, "Analysis complete"], start=1)
        for engine, lines in engine_lines.items()
    }
    assert_rows_equal(
        result_df,
        [(1, engine, *line) for engine, lines in expected.items() for line in lines],
    )


def test_compare_run_metrics_applies_per_metric_tolerances(ask, written_json):
    count_metrics = [
        "nodes",
        "edges",
        "triangles",
        "communities_lpa",
        "connected_components",
        "max_degree",
    ]
    ratio_metrics = [
        "avg_degree",
        "density",
        "global_clustering_coeff",
        "avg_local_clustering_coeff",
    ]
    native_values = ["1000.0000009", "1000.000002", "1000.019", "1000.021", "N/A"]
    runs = [
        make_run_row(
            engine,
            [(metric, value) for metric in count_metrics + ratio_metrics],
            run_id=n,
        )
        for n, native_value in enumerate(native_values)
        for engine, value in {"relational": "1,000", "native": native_value}.items()
    ]
    matched, different = ["matched"], ["different"]
    statuses = [
        matched * 10,
        *[different * 6 + matched * 4] * 2,
        different * 10,
        ["framework-specific"] * 10,
    ]
    assert_rows_equal(
        ask("compare_run_metrics", engine_runs=runs).select(
            "run_id", "sort_order", "metric", "status"
        ),
        [
            (n, i + 1, metric, statuses[n][i])
            for n in range(5)
            for i, metric in enumerate(count_metrics + ratio_metrics)
        ],
    )
    records = {record["run_id"]: json.dumps(record) for record in written_json()}
    assert len(records) == 5 and '"1,000.019"' in records[2] and '"N/A"' in records[4]


def test_compare_run_timings_uses_canonical_stage_order(ask):
    relational_timings = [
        ("Extra", "3"),
        ("PageRank", "9"),
        ("PageRank", " 6 "),
        ("TOTAL", "timeout"),
    ]
    runs = [
        make_run_row("relational", timings=relational_timings),
        make_run_row("native", timings=[("PageRank", "4e0")]),
    ]
    stages = [
        "Graph Loading",
        "PageRank",
        "Label Propagation",
        "Triangle Count",
        "Connected Components",
    ]
    stages += ["Degree Analysis", "Shortest Paths", "TOTAL", "Extra"]
    stage_timings = {"PageRank": (6.0, 4.0, 1.5), "Extra": (3.0, None, None)}
    expected = [
        (1, stage, n, *stage_timings.get(stage, [None] * 3))
        for n, stage in enumerate(stages, start=1)
    ]
    assert_rows_equal(ask("compare_run_timings", engine_runs=runs), expected)


def test_compare_top_nodes_uses_only_first_ten_entries(ask):
    runs = [
        make_run_row("relational", top_nodes=[*"ba", "", None, *"bcdefgh"]),
        make_run_row("native", top_nodes=[*"hab"]),
    ]
    assert collect_sorted_rows(ask("compare_top_nodes", engine_runs=runs)) == [
        (1, ["b", "a", "b"], 3, 3)
    ]


def test_hub_subgraph_is_limited_to_400_nodes(ask, written_json):
    result_df = ask("hub_subgraph", social_edges=[(500, leaf) for leaf in range(450)])
    assert_rows_equal(
        result_df, [(leaf, 500, leaf + 1, 1, 450, 4.2, 18.0) for leaf in range(399)]
    )
    assert (len(written_json("nodes")), len(written_json("edges"))) == (400, 399)


def test_directed_metrics_follow_edge_direction(ask):
    edges = [(1, 2), (1, 2), (2, 3)]
    ranks = [0.15, 0.15 + 0.85 * 0.15, 0.15 + 0.85 * (0.15 + 0.85 * 0.15)]
    expected = [
        (node, 3 * rank / sum(ranks)) for node, rank in enumerate(ranks, start=1)
    ]
    assert_rows_equal(ask("directed_pagerank", social_edges=edges), expected)
    distances = [
        (node, landmark, landmark - node)
        for landmark in (1, 2, 3)
        for node in range(1, landmark + 1)
    ]
    assert_rows_equal(ask("directed_landmark_distances", social_edges=edges), distances)


def test_csv_column_types_infers_first_type_matching_all_values(ask):
    lines = make_line_rows(
        "a.csv",
        "a, a ,t,s,e",
        "+1,1,2025-05-05 10:00:00,1,",
        " 2,1e3,2025-05-05T10:00:00.5Z,x, ",
    )
    assert_rows_equal(
        ask("csv_column_types", csv_lines=lines).drop("file_path", "column_no"),
        [
            ("a", 2, "bigint"),
            ("a", 2, "double"),
            ("t", 2, "timestamp"),
            ("s", 2, "string"),
            ("e", 0, "string"),
        ],
    )


def test_route_names_require_valid_origin_and_destination(ask):
    lines = make_line_rows(
        "b.csv", "Destination,ORIGIN", "Bee, ay", "Bee,Ay", "Bee,Ay", "B.,Ay", "Bee,A"
    )
    assert collect_sorted_rows(ask("scan_route_names", csv_lines=lines)) == [
        ("Ay -> Bee", 1),
        ("ay -> Bee", 2),
    ]


def test_od_route_midpoint_is_offset_from_straight_line(ask):
    cities = [(1, "Ay", "0", "0", None, None), (2, "Bee", "0", "1", None, None)]
    result_df = ask(
        "od_route_points",
        timetable=[("t", "Ay", "Bee", *[None] * 6)],
        city_coordinates=cities,
    )
    expected = [
        (1, 11, "Ay", 0.0, 0.0),
        (1, 12, "Ay Corridor", 0.12, 0.5),
        (1, 13, "Bee", 0.0, 1.0),
    ]
    assert_rows_equal(
        result_df.select("route_no", "stop_id", "stop_name", "lat", "lon"), expected
    )


def test_fleet_allocation_assigns_remainder_to_first_routes(ask):
    buses = [(bus_id, None, None) for bus_id in [*"abcdee", None]]
    result_df = ask(
        "fleet_allocation",
        bus_capacity=buses,
        route_stops=[*route("b", 2), *route("C", 3), *route("A", 1)],
    )
    assert collect_sorted_rows(result_df) == [("C", 1, 3, 101), ("b", 2, 2, 104)]


def test_route_status_mix_uses_latest_ping_per_bus(ask):
    pings = [
        make_ping_row(bus_id, 2, speed=10.0, route="L", delay=delay)
        for bus_id, delay in {"A": 4, "B": 1.5, "C": 1.4}.items()
    ]
    result_df = ask(
        "route_status_mix",
        gps_pings=[*pings, make_ping_row(" A", 1, speed=50.0, route="M", delay=0.0)],
    )
    assert_rows_equal(result_df, [("L", 3, 1, 1, 1, 200 / 3, 2.3, 10.0)])


def test_segment_congestion_uses_nearest_readings_on_same_route(ask):
    readings = [
        (0.5, 99.0, "L"),
        (1.0, 26.0, "L"),
        (1.6, 26.0, "L"),
        (9.0, 13.0, "L"),
        (2.5, 0.0, "other"),
    ]
    tables = {
        "route_stops": route("L", 5),
        "gps_pings": [make_ping_row("A", 1, *reading) for reading in readings],
    }
    assert_rows_equal(
        ask("segment_congestion", **tables).select(
            "segment_no", "readings", "congestion", "traffic"
        ),
        [
            (1, 2, 0.3, "Low"),
            (2, 1, 0.6, "Medium"),
            (3, 0, None, None),
            (4, 1, 0.8, "High"),
        ],
    )
    assert collect_sorted_rows(ask("route_traffic_mix", **tables)) == [
        ("L", 1, 1, 1, 1)
    ]


def test_newest_positions_are_also_written_as_json(ask, written_json):
    assert (
        ask(
            "newest_positions",
            gps_pings=[*[make_ping_row("A", 1)] * 60, make_ping_row("B", 2)],
        ).count()
        == 50
    )
    assert [record["bus_id"] for record in written_json()] == ["B", *"A" * 49]


def test_feed_parses_iso_8601_timestamp_variants(ask, written_json):
    valid_timestamps = [
        "2025-05-05T10:00:00+04",
        "2025-05-05T10:00:00+0400",
        "2025-05-05T06:00Z",
        "20250505T013000,0-0430",
    ]
    valid_timestamps += ["2025-05-05T06", "2025-05-05 06:00:00.000"]
    timestamps = [
        *valid_timestamps,
        "2025-05-05",
        "2025-02-30T06:00Z",
        "2025-05-05T06:00+4",
        "2025-05-05T06:00Zulu",
    ]
    messages = [
        (n, "weather", json.dumps({"city": ts, "timestamp": ts}))
        for n, ts in enumerate(timestamps)
    ]
    recorded_at_by_city = collect_by_key(
        ask("latest_city_weather", feed_messages=messages), "city", "recorded_at"
    )
    assert recorded_at_by_city == dict.fromkeys(
        valid_timestamps, utc("2025-05-05 06:00")
    )
    assert [record["city"] for record in written_json()] == valid_timestamps
