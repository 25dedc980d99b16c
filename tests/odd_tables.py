"""Small input tables of edge-case rows. All data, including the malformed text, is synthetic."""

import math
import random
from datetime import timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hopline.sources.tables import SCHEMAS
from tests.brute_force import SAMPLE_EDGES
from tests.support import utc


def files_to_line_rows(files: dict[str, list[str]]) -> list[tuple]:
    return [
        (name, line_no, line)
        for name, lines in files.items()
        for line_no, line in enumerate(lines, start=1)
    ]


def generate_random_rows(count: int, *column_values: list) -> list[tuple]:
    """Generate ``count`` rows by sampling each column's values, then append a duplicate of every ninth row."""
    rng = random.Random(count)
    rows = [tuple(map(rng.choice, column_values)) for _ in range(count)]
    return rows + rows[::9]


EDGE_FILES = {
    "clean_one.txt": [
        "# 1 2",
        "",
        " \t",
        "1 2",
        "+2\t003 x",
        "3 1",
        "4 4",
        "-5 1",
        "2 1",
    ],
    "Ünï-çode 2nd.csv.gz": [
        "from,to",
        "1,,7",
        " 8 9",
        "9223372036854775808 1",
        "1.0 2",
        "7\xa08",
        "7",
        "١ ٢",
        " # a b",
    ],
    "___.tsv": ["10 11", "11 12"],
    "notes.txt.bak": ["20 21"],
    "LOUD.TXT": ["22 23"],
}

CSV_FILES = {
    "gps/plain.csv": [
        "Bus-Number, Date Time ,LAT,lng,Speed (km/h),id",
        "A,2025-05-05 10:00:00,1.5,2,20,x",
        " A\xa0,2025-05-05T10:00:00.25+04:00, 1e0 ,.5,40.5",
        'B,2025-02-30 10:00:00,1.,"2",NaN,"say ""hi"", twice"',
        "nan,,1,2",
        "C,,1e999,2",
        "",
        "too,many,fields,for,this,short,header",
        'D,"unclosed,1,2',
        'D,mis"placed,1,2',
        ",,,,,",
    ],
    "gps/wrapped.csv": [
        '"ID,Latitude,Longitude"',
        '"E,1,2"',
        "F,3,4",
        '"G,5"',
        '"H,1,2,3"',
    ],
    "gps/headless.csv": ["", "A,1,2"],
    "gps/broken_header.csv": ['"id,lat,lon', "A,1,2"],
    "gps/notes.txt": ["id,lat,lon", "A,1,2"],
    "boards/a.csv": [
        "origin,DESTINATION,Origin",
        "x,Bee , Ay",
        "x,B.,Ay",
        "x,B,Ay",
        "x,🚌🚌,Ay",
        "x,🚌,Ay",
        "x,Bee,Ay",
    ],
    "forecasts/legacy/a.csv": [
        "Prediction,STOP",
        "7, North",
        "7,",
        "n/a,South",
        "-1e1,East",
        "7, North",
    ],
    "staff/types.csv": [
        "n,n,t,none,big",
        "1,1,2025-05-05 00:00:00Z, ,99999999999999999999",
        " -2,1.5,,,1",
    ],
}

PAYLOADS = [
    '{"bus_id": " A ", "route": 5, "lat": 1, "lon": 2.5e0, "city": "ÅBY", "timestamp": "2025-05-05T04:00:00+04:00"}',
    '{"bus_id": "A", "lat": "1", "lon": 2, "city": "åby", "humidity": true, "timestamp": "2025-05-05T00:00:00"}',
    '{"bus_id": "None", "lat": 1, "lon": 2, "city": " Åby", "temperature": [3], "timestamp": "2025-05-05T00:00:00.5Z"}',
    '{"bus_id": 7, "lat": 1, "lon": 2, "recommended_buses": 3.0, "predicted_demand": 9223372036854775808}',
    ' {"recommended_buses": -3, "predicted_demand": 1e2, "decision": "a\\"b\\u00e4", "route": {"x": 1}} ',
    '{"BUS_ID": "A", "CITY": "Loud", "timestamp": 1746403200, "condition": null, "more": {"city": "Inner"}}',
    "{}",
    '{"city": "Trailing"} and more',
    '{"city": "One"}, {"city": "Two"}',
    '{"city": "Bracket"}]',
    '{"city": "Cut',
    "{'city': 'Single'}",
    '[{"city": "Listed"}]',
    '"text"',
    "null",
    "7",
    "",
    None,
]
MESSAGES = [
    (100 * topic_index + payload_index, topic, payload)
    for topic_index, topic in enumerate(["gps", "weather", "schedule", "GPS"])
    for payload_index, payload in enumerate(PAYLOADS)
]

PINGS = generate_random_rows(
    300,
    ["A", "A", "A", " A ", "a", "B", "C", "", "nan", None],
    [
        None,
        *[
            utc("2025-05-05 23:59:59") + timedelta(seconds=offset)
            for offset in (0, 0.5, 1, 3601, 90_000, 400_000)
        ],
    ],
    [1.0, 1.0, 1.004, 1.5, -0.005, math.nan, None],
    [2.0, 2.0, 2.01, math.inf],
    [None, None, None, math.nan, math.inf, -1.0, 0.0, 10.0, 20.0, 120.0, 150.0],
    ["L1", "L2", None],
    ["late", None],
    [-2.0, 1.5, 4.0, math.nan, None],
)

_PLACE_NAMES = [
    "Ay",
    "AY (depot)-3",
    "ay\xa0\tdepot",
    "o'bee.st",
    "Cee",
    "Dee-1-2",
    "Eff",
    "Gee",
    "ord",
    "x",
    "деревня",
    "",
    None,
]
_LOG = (
    "Nodes: 1,200\r\n  total triangles found\xa0\nNodes: 7\nNodes: 1,200\n"
    "Density:\n 1.2.3\nMax Degree:9\nAvg Degree: 2."
)

ROWS_BY_TABLE = {
    "social_edges": SAMPLE_EDGES,
    "edge_lines": files_to_line_rows(EDGE_FILES),
    "csv_lines": files_to_line_rows(CSV_FILES),
    "feed_messages": MESSAGES + MESSAGES[::4],
    "gps_pings": PINGS,
    "engine_runs": [
        (
            1,
            "relational",
            "clean-ONE.csv",
            [(" nodes ", "9"), ("nodes", " 1,200"), ("avg_degree", "2.01")],
            None,
            ["a", "", "a"],
            _LOG,
        ),
        (
            1,
            "native",
            None,
            [(" ", "1"), (None, "2")],
            [("Extra", "1e1"), (None, "2"), ("TOTAL", "0")],
            [None, "a"],
            _LOG,
        ),
        (
            2,
            "relational",
            "?.txt",
            [("edges", "3"), ("edges", None)],
            [("Z", "1"), ("TOTAL", "4"), ("TOTAL", "x")],
            None,
            None,
        ),
        (
            2,
            "native",
            "x",
            None,
            [("Y", "1"), (" Z", "3"), ("Z", "2"), ("TOTAL", "2")],
            [],
            "COMPLETE",
        ),
        (3, "other", "x", [("nodes", "1")], [("Q", "1")], ["a"], _LOG),
    ],
    "bus_stops": generate_random_rows(
        60,
        [None, *range(98, 135)],
        ["North", " north", "", "Ünter", None],
        ["1.5", " 2 ", "-3e0", "1,5", None],
        ["7", "8.25", "NaN"],
    ),
    "route_stops": generate_random_rows(
        120,
        ["L1", "L1", "L1", "l1", "L2", "L3", " ", None],
        ["A -> B -> C", " \xa0", "L1", "Plain ", None],
        [None, *range(8)],
        ["Gate 12b3", "gate", "99999999999999999999", "", None],
        [1.0, 1.25, -7.0, math.nan],
        [2.0, 2.0, 2.5, None],
        [None, *range(95, 120)],
    ),
    "bus_capacity": generate_random_rows(
        9, ["A", "a", "B", "C", None], ["Town", None], [30, None]
    ),
    "timetable": [
        *generate_random_rows(
            25,
            ["t", None],
            _PLACE_NAMES[:5],
            _PLACE_NAMES,
            ["", "Night", None],
            [None],
            ["", None],
            ["9:00"],
            ["s"],
            ["b/1", "B 1", "", None],
        ),
        *[
            ("t", f"Hop {hop}", f"Hop {hop + 1}", None, None, None, None, None, "far")
            for hop in range(5)
        ],
    ],
    "place_aliases": [("ay depot", "Cee"), ("cee", "Ay")],
    "city_coordinates": [
        (1, "Ay", "n/a", "1", None, None),
        (3, "Ay", "9", "9", "Later", None),
        (2, " Ay ", "1.5", " 2", None, "first"),
        (4, "Cee", "1.5", "2", None, None),
        (5, "Hop 0", "-4", "60", None, None),
        (6, " ", "1", "1", None, None),
        (7, None, "1", "1", None, None),
    ],
    "embeddings": [
        *enumerate([None, [1.0], [0.0] * 64, [math.nan] * 64, [None, *[1.0] * 63]]),
        *[(10 + n, [float(n * dim % 11) - 4 for dim in range(64)]) for n in range(14)],
    ],
}


def write_tables(data_dir: Path, rows_by_table: dict[str, list[tuple]]) -> str:
    """Write every input table to ``data_dir`` as Parquet. Tables missing from ``rows_by_table`` are written empty."""
    for name, ddl in SCHEMAS.items():
        schema = to_arrow_schema(StructType.fromDDL(ddl))
        records = [
            dict(zip(schema.names, row, strict=True))
            for row in rows_by_table.get(name, [])
        ]
        pq.write_table(
            pa.Table.from_pylist(records, schema), data_dir / f"{name}.parquet"
        )
    return str(data_dir)
