"""End-to-end tests that run jobs through the CLI on small synthetic input files."""

import gzip
import json
from pathlib import Path

import pytest

from hopline import cli
from hopline.plans import graph_comparison, transit_refresh
from hopline.plans.route_results import route_results
from hopline.sources.sinks import ServingStore
from hopline.sources.tables import SCHEMAS, read_table
from tests.support import collect_by_key, read_csv_rows, collect_sorted_rows

TIMETABLE_CSV = """\
trip_id,origin,destination,service_type,batch_id
t,Ay,Bee,,x/1
t,Ay,Bee,,x/1
t,Ay,Bee,"",x/1
u,Cee,Dee,Night,
"""
STOPS_CSV = "stop_id,stop_name,latitude,longitude\n101,North,1,2\n101,North,1,2\n105,Mid,n/a,2\n130,South,3,4\n140,,5,6\n"
FORECASTS_CSV = "Stop,Prediction\nNorth,7\nSouth,n/a\n"


@pytest.fixture
def hopline(spark):
    return lambda *args: cli.main([str(arg) for arg in args])


@pytest.fixture
def put(tmp_path):
    def write_file(name: str, content: str) -> Path:
        path = tmp_path / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(
            gzip.compress(content.encode())
            if name.endswith(".gz")
            else content.encode()
        )
        return path

    return write_file


@pytest.fixture
def stored(spark, tmp_path):
    return lambda name, *columns: collect_sorted_rows(
        spark.read.parquet(str(tmp_path / name)), *columns
    )


def column(output_dir: Path, name: str) -> list[str]:
    return [record[name] for record in read_csv_rows(output_dir)]


def read_metrics(output_dir: Path) -> dict[str, str]:
    return dict(record.values() for record in read_csv_rows(output_dir))


def test_cli_fails_on_missing_input_and_invalid_arguments(hopline, tmp_path, capsys):
    assert hopline("graph-analytics", tmp_path, tmp_path / "out") == 1
    assert "No files named" in capsys.readouterr().err
    with pytest.raises(SystemExit):
        hopline("transit-master", tmp_path, "--skip")


def test_graph_analytics_overwrites_existing_outputs(hopline, put, tmp_path):
    output_dir = tmp_path / "out"
    put("out/degrees/part-stale.csv", "id,degree\n99,1\n")
    put("in/a.txt", "# first\n3 2\n2,1\n")
    put("in/b.tsv.gz", "1\t3\n8 9\n")
    assert hopline("graph-analytics", tmp_path / "in", output_dir) == 0
    assert (
        read_metrics(output_dir / "summary").items()
        >= {"nodes": "5", "triangles": "1", "largest_component": "3"}.items()
    )
    assert (
        column(output_dir / "top_ranks", "id")
        == column(output_dir / "top_triangles", "id")
        == ["1", "2", "3", "8", "9"]
    )
    assert read_metrics(output_dir / "degrees") == {
        "1": "2",
        "2": "2",
        "3": "2",
        "8": "1",
        "9": "1",
    }
    assert read_metrics(output_dir / "communities") == {
        "1": "1",
        "2": "1",
        "3": "1",
        "8": "9",
        "9": "8",
    }
    assert read_metrics(output_dir / "component_sizes") == {"1": "3", "8": "2"}
    assert len(read_csv_rows(output_dir / "landmark_distances")) == 9
    assert len(read_metrics(output_dir / "timings")) == 8


def test_graph_comparison_preserves_other_reports_and_tolerates_engine_failure(
    hopline, put, tmp_path, monkeypatch
):
    existing_report_path = put("reports/other/comparison.txt", "earlier report")
    put("My Crawl/good.txt", "1 2\n2 3\n")
    put("My Crawl/bad.txt", "4 5\n4,6\n")
    monkeypatch.setattr(graph_comparison, "deep_analysis", lambda *_: 1 / 0)
    assert hopline("graph-comparison", tmp_path / "My Crawl", tmp_path / "reports") == 0

    report_dir = tmp_path / "reports/my-crawl"
    report = json.loads((report_dir / "comparison.json").read_text())
    assert [run["succeeded"] for run in report["runs"]] == [True, False]
    assert (
        report["metrics"][0].items()
        >= {"relational_value": 3, "status": "framework-specific"}.items()
    )
    assert (
        "0 of 0 comparable metrics match" in (report_dir / "comparison.txt").read_text()
    )
    assert "ZeroDivisionError" in (report_dir / "native.error.log").read_text()
    assert read_csv_rows(report_dir / "refused_files") == [
        {"file_name": "bad.txt", "bad_lines": "1", "first_bad_line": "2"}
    ]
    assert existing_report_path.read_text() == "earlier report"


def test_graph_deep_analytics_writes_top_nodes_and_degree_histogram(
    hopline, put, tmp_path
):
    assert (
        hopline("graph-deep-analytics", put("a.txt", "1 2\n2 3\n1 3\n3 4\n"), tmp_path)
        == 0
    )
    assert (
        column(tmp_path / "top_ranks", "id")
        == column(tmp_path / "top_degrees", "id")
        == ["3", "1", "2", "4"]
    )
    assert read_metrics(tmp_path / "degree_histogram") == {"1": "1", "2": "2", "3": "1"}


def test_load_edges_strict_mode_reports_first_malformed_line(
    hopline, put, stored, tmp_path, capsys
):
    assert (
        hopline(
            "load-edges", put("bad.txt", "# fine\n1 2\n2,3\n"), tmp_path, "--strict"
        )
        == 1
    )
    assert "bad.txt, line 3" in capsys.readouterr().err
    assert hopline("load-edges", put("good.txt", "2 1\n"), tmp_path, "--strict") == 0
    assert stored("edges") == [(1, 2)]


def test_load_edges_reads_underscore_and_dot_prefixed_files(
    hopline, put, stored, tmp_path, capsys
):
    for index, name in enumerate(
        ["a.txt", "_b c.txt", "deep/.d.tsv.gz", "_temporary/e.txt", "_SUCCESS"]
    ):
        put(f"in/{name}", f"{index} 9\r\n")
    assert hopline("load-edges", tmp_path / "in", tmp_path) == 0
    assert stored("edges") == [(0, 9), (1, 9), (2, 9)]
    assert (
        hopline("load-edges", put("_alone.txt", "1 2\nx\n"), tmp_path, "--strict") == 1
    )
    assert "_alone.txt, line 2" in capsys.readouterr().err


def test_graph_export_defaults_missing_influence_to_zero(hopline, put, tmp_path):
    assert hopline("load-edges", put("a.txt", "1 2\n2 1\n2 3\n"), tmp_path) == 0
    assert (
        hopline(
            "graph-export",
            tmp_path / "edges",
            tmp_path / "out",
            "--influence",
            tmp_path / "absent",
        )
        == 0
    )
    assert column(tmp_path / "out/nodes", "influence") == ["0.0"] * 3
    assert column(tmp_path / "out/edges", "id") == ["0", "1"]


def test_transit_master_loads_csv_and_produces_report_inputs(
    hopline, put, stored, tmp_path
):
    put("raw/stops.csv", STOPS_CSV)
    put("raw/schedule/part-1.csv", TIMETABLE_CSV)
    for name in ("routes", "gps", "weather", "capacity"):
        put(f"raw/{name}.csv", "any,columns\n1,\n1,\n")
    assert (
        hopline("transit-master", tmp_path, "--source-stop", 130, "--skip-serving") == 0
    )
    assert not (tmp_path / "serving").exists()
    assert read_metrics(tmp_path / "results/distances") == {
        "101": "2",
        "105": "1",
        "130": "0",
    }

    assert (
        hopline("transit-master", tmp_path) == hopline("transit-report", tmp_path) == 0
    )
    assert read_metrics(tmp_path / "results/distances") == {
        "101": "0",
        "105": "1",
        "130": "2",
    }
    assert stored("serving/stops") == [
        (101, "North", 1.0, 2.0),
        (105, "Mid", None, 2.0),
        (130, "South", 3.0, 4.0),
    ]
    assert stored("serving/weather") == [("1", None)]
    assert stored("processed/stop_links") == [(101, 105), (105, 130)]
    assert column(tmp_path / "report/top_hubs", "stop_id") == ["105", "101", "130"]
    assert column(tmp_path / "report/example_path", "stop_name") == [
        "North",
        "Mid",
        "South",
    ]


def test_timetable_dedup_distinguishes_null_from_empty_and_runs_in_place(
    hopline, put, stored, tmp_path, caplog
):
    assert (
        hopline(
            "timetable-dedup", put("timetable.csv", TIMETABLE_CSV), tmp_path / "out"
        )
        == 0
    )
    assert "Read 4 rows and kept 3" in caplog.text
    assert hopline("timetable-dedup", tmp_path / "out", tmp_path / "out") == 0
    assert stored("out", "service_type") == [("",), ("Night",), (None,)]


def test_timetable_dedup_does_not_overwrite_non_output_files(
    hopline, put, tmp_path, capsys
):
    timetable_path = put("timetable.csv", TIMETABLE_CSV)
    assert (
        hopline("timetable-dedup", timetable_path, tmp_path)
        == hopline("timetable-dedup", timetable_path, timetable_path)
        == 1
    )
    assert "other than an earlier output" in capsys.readouterr().err
    assert timetable_path.read_text() == TIMETABLE_CSV


def test_timetable_audit_partitions_output_by_batch(hopline, put, tmp_path):
    assert (
        hopline("timetable-audit", put("timetable.csv", TIMETABLE_CSV), tmp_path) == 0
    )
    assert len(list((tmp_path / "cleaned").glob("batch=*"))) == 2
    assert sorted(tuple(row.values()) for row in read_csv_rows(tmp_path / "audit")) == [
        ("", "1", "1", "1", "1"),
        ("x/1", "3", "2", "1", "0"),
    ]


def test_transit_refresh_continues_after_job_failure_and_results_store_appends(
    hopline, put, stored, tmp_path, caplog
):
    forecasts_path = put("forecasts.csv", FORECASTS_CSV)
    assert (
        hopline(
            "transit-refresh",
            tmp_path / "absent",
            put("stops.csv", STOPS_CSV),
            forecasts_path,
            tmp_path,
        )
        == 0
    )
    assert column(tmp_path / "status", "status") == ["failed", "completed", "completed"]
    assert column(tmp_path / "pagerank", "stop_id") == ["101", "105", "130", "140"]

    assert (
        hopline(
            "results-store", tmp_path / "serving", forecasts_path, tmp_path / "absent"
        )
        == 0
    )
    assert "skipping" in caplog.text
    assert stored("serving/route_predictions") == [("North", 7.0)] * 2
    assert stored("serving/route_analysis", "stop_id") == [
        (101,),
        (105,),
        (130,),
        (140,),
    ]


def test_failed_job_counts_rows_only_for_outputs_written_in_current_run(
    spark, frame, put, tmp_path, monkeypatch
):
    stops_df = read_table(
        spark, str(put("stops.csv", STOPS_CSV)), schema=SCHEMAS["bus_stops"]
    )
    forecasts_df = frame([("North", 7.0)], "stop_label string, prediction double")
    original_append = ServingStore.append

    def refresh_and_count_rows(load_timetable) -> dict[str, int]:
        report_df = transit_refresh.refresh(
            spark, load_timetable, lambda: stops_df, lambda: forecasts_df, str(tmp_path)
        )
        return collect_by_key(report_df, "output_name", "row_count")

    initial_counts = refresh_and_count_rows(lambda: stops_df)
    assert initial_counts == {
        "cleaned_data": 4,
        "pagerank": 4,
        "shortest_paths": 3,
        "route_predictions": 1,
        "route_analysis": 4,
    }
    monkeypatch.setattr(
        ServingStore,
        "append",
        lambda *args: 1 / 0 if args[1] == "route_analysis" else original_append(*args),
    )
    assert refresh_and_count_rows(lambda: 1 / 0) == initial_counts | {
        "cleaned_data": 0,
        "route_predictions": 2,
        "route_analysis": 0,
    }


def test_route_results_reads_from_primary_or_fallback_directory(spark, put, tmp_path):
    put(
        "new/pagerank.csv", "Stop_ID,PageRank\n105,1.23456\n101,1.23464\nx,9\n130,n/a\n"
    )
    put("old/pagerank.csv", "stop_id,pagerank\n1,9\n")
    put(
        "old/shortest_paths/part-0.csv",
        "SOURCE_STOP,destination_stop\n130,140\n101,105\n,1\n",
    )
    put("old/example_path.csv", "step,stop_id\n7,101\n5,130\n?,140\n")
    put("new/component_sizes.csv", "component_id,stop_count\n8,1\n9,3\n")
    stops_df = read_table(
        spark, str(put("stops.csv", STOPS_CSV)), schema=SCHEMAS["bus_stops"]
    )

    def collect_report_rows() -> list[tuple]:
        report_df = route_results(
            stops_df, str(tmp_path / "new"), str(tmp_path / "old")
        )
        return [
            tuple(value for value in row if value is not None)
            for row in collect_sorted_rows(report_df)
        ]

    hub_rows = [("hub", 1, 101, "North", 1.2346), ("hub", 2, 105, "Stop-105", 1.2346)]
    ranked_rows = [("area", 1, 9, 3), ("area", 2, 8, 1), *hub_rows]
    links = [(1, 101, "North", 105, 1.0), (2, 130, "South", 140, 1.0)]
    fallback_preview_rows = [("preview_without_path", *link) for link in links]
    assert collect_report_rows() == [
        *ranked_rows,
        ("preview", 1, 130, "South"),
        ("preview", 2, 101, "North"),
        *fallback_preview_rows,
    ]
    put("new/example_path.csv", "other,columns\n1,2\n")
    assert collect_report_rows() == [
        *ranked_rows,
        *[("preview", *link) for link in links],
        *fallback_preview_rows,
    ]


def test_live_fleet_infers_direction_of_travel(hopline, put, stored, tmp_path):
    routes_path = put(
        "routes.csv",
        "route_id,seq,stop_name,lat,lon\nL,1,West,0,0\nL,2,Mid,0,2\nL,3,East,0,4\n",
    )
    pings = [
        ("A", 1, 0, "L", ""),
        ("A", 2, 1, "L", 1),
        ("A", 2, 1, "L", 4),
        ("B", 1, 4, "X", 9),
        ("B", 2, 3, "L", 1),
    ]
    lines = [
        f"{bus_id},2025-05-0{day} 10:00:00,0,{lon},{route_id},{delay}"
        for bus_id, day, lon, route_id, delay in pings
    ]
    pings_path = put(
        "pings.csv",
        "\n".join(
            ["bus_id,recorded_at,lat,lon,route_id,delay_min", *lines, "C,,0,0,L,0"]
        ),
    )
    assert hopline("live-fleet", pings_path, routes_path, tmp_path) == 0
    assert stored(
        "buses", "bus_id", "delay_class", "segment_no", "next_stop", "trail"
    ) == [
        ("A", "Delayed", 1, "Mid", [[0, 0], [1, 0]]),
        ("B", "On Time", 2, "Mid", [[4, 0], [3, 0]]),
    ]
    assert list(read_metrics(tmp_path / "summary").values()) == [
        "2",
        "1",
        "0.5",
        "",
        "2.5",
    ]


def test_gazetteer_cache_is_append_only_and_resolves_missing_cities(
    hopline, put, stored, tmp_path
):
    timetable_path = put("timetable.csv", TIMETABLE_CSV)
    assert (
        hopline(
            "gazetteer",
            timetable_path,
            tmp_path,
            "--coordinates",
            put("first.csv", "city,lat,lon\nAy,1,2\n"),
        )
        == 0
    )
    initial_cache = stored("cache")
    assert [entry[:2] for entry in initial_cache] == [(1, "Ay"), (2, "Bee")]
    assert stored("missing") == [("Cee",), ("Dee",)]

    new_coordinates_path = put("second.csv", "city,lat,lon\nAy,8,8\nDee,3,4\n")
    assert (
        hopline(
            "gazetteer", timetable_path, tmp_path, "--coordinates", new_coordinates_path
        )
        == 0
    )
    assert stored("cache")[:2] == initial_cache
    assert stored("cache", "entry_no", "city")[2:] == [(3, "Cee"), (4, "Dee")]
    assert stored("missing") == []


def test_dashboard_falls_back_to_provided_routes_and_derives_stops(
    hopline, put, stored, tmp_path
):
    routes_path = put(
        "routes.csv",
        "Route_ID,seq,Stop,Latitude,Longitude\n Route-A,2,End,1,2\n Route-A,1,Start,3,4\n",
    )
    invalid_timetable_path = put("timetable.csv", "origin\nAy\n")
    input_args = (
        "--route-stops",
        routes_path,
        "--timetable",
        invalid_timetable_path,
        "--legacy-forecasts",
        put("forecasts.csv", FORECASTS_CSV),
    )
    assert hopline("dashboard", tmp_path / "out", *input_args) == 0
    assert stored("out/route_catalog", "route_source", "route_label", "trip_count") == [
        ("provided", "Start -> End [R101]", 1)
    ]
    assert stored("out/stop_names") == [(1, "Start"), (2, "End")]
    assert stored("out/forecasts") == [("North", 7.0)]
    assert stored("out/readings") == stored("out/ranks") == []


def test_dashboard_builds_fallback_route_from_stops_when_routes_are_missing(
    hopline, put, stored, tmp_path
):
    assert (
        hopline(
            "dashboard", tmp_path / "out", "--bus-stops", put("stops.csv", STOPS_CSV)
        )
        == 0
    )
    assert stored(
        "out/route_catalog", "stop_count", "origin_city", "destination_city"
    ) == [(3, "North", "Stop-140")]
    assert read_metrics(tmp_path / "out/summary") == {
        "route_source": "fallback",
        "routes": "1",
        "located_cities": "0",
        "skipped_routes": "0",
    }


def test_gps_report_reads_exports_with_different_headers(hopline, put, tmp_path):
    put("in/a.csv", "bus_id,timestamp,lat,lon,speed\nA,2025-05-05 10:00:00,1,2,10\n")
    put(
        "in/depot/b.csv",
        '"Speed_kmh,ID,Latitude,Longitude,Time"\n"50,B,1,2,2025-05-05T10:00:00+04:00"\n',
    )
    assert hopline("gps-report", tmp_path / "in", tmp_path / "out") == 0
    assert column(tmp_path / "out/timeline", "bus_id") == ["B", "A"]
    assert column(tmp_path / "out/speed_categories", "share") == ["0.5", "0.5"]
    assert column(tmp_path / "out/speed_histogram", "readings") == [
        "1",
        *["0"] * 18,
        "1",
    ]
    assert read_csv_rows(tmp_path / "out/map_cells") == [
        {"lat_cell": "100", "lon_cell": "200", "readings": "2"}
    ]


def test_cli_runs_query_by_name(hopline, stored, data_root, tmp_path):
    assert (
        hopline(
            "query",
            "speed_bands",
            f"{data_root}/sf0.001",
            "--output",
            tmp_path / "bands",
        )
        == 0
    )
    assert stored("bands", "band_no") == [(n,) for n in range(1, 9)]
