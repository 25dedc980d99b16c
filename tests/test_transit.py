import math
from itertools import pairwise

import pytest

from hopline.operators.fleet import traffic
from hopline.operators.transit import chain, places, stops, timetable
from hopline.sources.tables import SCHEMAS
from tests import brute_force, odd_tables
from tests.support import assert_rows_equal, collect_by_key, collect_sorted_rows

KM_PER_DEGREE = math.radians(6371)


@pytest.fixture
def stops_with(frame):
    return lambda stop_ids: frame(
        [(stop_id, f"S{stop_id}", 1.0, 2.0) for stop_id in stop_ids], stops.STOP_SCHEMA
    )


def test_place_names_are_normalized_and_aliases_resolved_once(frame):
    expected_cities = {
        "AY (depot)-3": "Cee",
        "cee": "Ay",
        "dee-1-2 ": "Dee-1",
        "o'bee.st": "O'Bee St",
        "B.C.": "",
        "деревня": "",
    }
    trips_df = frame(
        [(raw_name, None) for raw_name in expected_cities],
        "origin string, destination string",
    )
    aliases_df = frame(
        odd_tables.ROWS_BY_TABLE["place_aliases"], SCHEMAS["place_aliases"]
    )
    assert (
        collect_by_key(places.place_names(trips_df, aliases_df), "raw_name", "city")
        == expected_cities
    )


def test_search_routes_returns_all_routes_when_nothing_matches(frame):
    trips_df = frame(
        [("Ay", "Évorn"), ("Ay", "Bee"), ("Bee", "Évorn")],
        "origin string, destination string",
    )
    routes_df = timetable.city_routes(trips_df, frame([], SCHEMAS["place_aliases"]))
    matched_df = timetable.search_routes(routes_df, "Ay", "^éVO")
    assert collect_sorted_rows(matched_df, "route_name", "matched") == [
        ("Ay -> Évorn", True)
    ]
    assert (
        collect_sorted_rows(
            timetable.search_routes(routes_df, "Ay", "nowhere"), "matched"
        )
        == [(False,)] * 3
    )
    assert (
        collect_sorted_rows(timetable.search_routes(routes_df), "matched")
        == [(True,)] * 3
    )


def test_normalize_stops_accepts_column_aliases_and_requires_coordinates(frame):
    raw_df = frame(
        [("7", None, " 1.5", 2.0), ("x", "Bad id", "1", 2.0)],
        "STOP_ID string, Name string, ` Lat` string, LON double",
    )
    assert collect_sorted_rows(stops.normalize_stops(raw_df)) == [
        (7, "Stop-7", 1.5, 2.0)
    ]
    assert collect_sorted_rows(stops.normalize_stops(raw_df.drop("LON"))) == []


def test_long_chain_pagerank_matches_known_values_near_endpoints(stops_with):
    ranks = collect_by_key(
        chain.stop_chain(stops_with(range(101, 201))), "stop_id", "pagerank"
    )
    assert [ranks[102], ranks[199], ranks[103], ranks[198]] == pytest.approx(
        [1.158201] * 2 + [1.08804] * 2, abs=1e-3
    )


@pytest.mark.parametrize("length", [1, 2, 3, 100])
def test_chain_closed_form_matches_iterative_pagerank(stops_with, length):
    stop_ids = range(101, 101 + 3 * length, 3)
    expected_ranks = brute_force.pagerank(
        brute_force.neighbours(list(pairwise(stop_ids))), 300
    ) or {101: 1.0}
    assert_rows_equal(
        chain.stop_chain(stops_with(stop_ids)).drop("place"),
        expected_ranks.items(),
        tolerance=1e-12,
    )


def test_chain_distances_are_bidirectional_and_require_known_source(stops_with):
    chain_df = chain.stop_chain(stops_with([5, 7, 20]))
    assert collect_by_key(
        chain.analyse_chain(chain_df, 7), "stop_id", "distance_from_source"
    ) == {5: 1, 7: 0, 20: 1}
    assert (
        collect_sorted_rows(chain.analyse_chain(chain_df, 6), "distance_from_source")
        == [(2**63 - 1,)] * 3
    )


@pytest.mark.parametrize(
    ("source", "target", "path"),
    [(4, 8, [4, 6, 8]), (3, 2, [0, 2]), (38, 99, [38, 40]), (8, 4, [])],
)
def test_chain_path_falls_back_to_default_endpoints(stops_with, source, target, path):
    assert collect_sorted_rows(
        chain.chain_path(stops_with(range(0, 60, 2)), source, target)
    ) == list(enumerate(path, start=1))


def test_speed_histogram_widens_range_when_all_speeds_are_equal(frame):
    assert collect_sorted_rows(
        traffic.speed_histogram(frame([(7.0,)] * 3, "speed double"), bins=2)
    ) == [
        (1, 6.5, 7.0, 0),
        (2, 7.0, 7.5, 3),
    ]
    assert (
        collect_sorted_rows(traffic.speed_histogram(frame([(None,)], "speed double")))
        == []
    )
