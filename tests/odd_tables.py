"""Small synthetic tables with nulls, ties, duplicates, edge-case strings and hot keys."""

import random
from collections.abc import Mapping, Sequence
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from offblock.plans.rules import DELAY_CAUSES
from offblock.sources.schemas import SCHEMAS_BY_TABLE, SCHEDULE_COLUMNS

AIRPORTS = [
    "AAA",
    "BBB",
    "CCC",
    "aaa",
    " AAA",
    "",
    "Ünï",
    *(f"X{n:02}" for n in range(20)),
]
CARRIERS = ["AA", "DL", "US", "OH", "9E", "ZZ", "wn", "WN "]
AIRCRAFT = [
    *(
        None,
        "Unknow",
        "UNKNOW",
        "Unknown",
        "",
        " ",
        " N1",
        "n1",
        "NA",
        "null",
        "\\N",
        "#7",
    ),
    *('N2 a, "b" c', "back\\slash", "two\nlines", "Ｎ3", "😀", "￮", "N4", "N5"),
]
TIMES = [0, 5, 45, 100, 111, 1000, 1212, 1759, 2359, 2400]
DELAYS = [
    None,
    -12.0,
    -0.0,
    0.0,
    7.25,
    15.0,
    15.5,
    30.0,
    31.0,
    44.0,
    61.5,
    95.0,
    180.0,
    2100.0,
]
DAYS = [
    date(2008, *day) for day in [(1, 1), (2, 29), (5, 31), (8, 30), (11, 27), (12, 29)]
]
START = datetime(2009, 1, 31, 23, 0)


def _skewed_choice(rng: random.Random, hot_key: object, candidates: Sequence) -> object:
    return hot_key if rng.random() < 1 / 3 else rng.choice(candidates)


def flight(rng: random.Random, flight_id: int, days: Sequence[date] = DAYS) -> dict:
    day = rng.choice(days)
    causes = {name: rng.choice([0.0, 0.0, 4.0, 20.0, 31.0]) for name in DELAY_CAUSES}
    causes["security_delay"] = 0.0
    arr_delay = rng.choice(
        [sum(causes.values()), sum(causes.values()) + 0.5, *DELAYS[:6]]
    )
    for name in rng.choice([(), (), DELAY_CAUSES, DELAY_CAUSES[:2]]):
        causes[name] = None
    return {
        "flight_id": flight_id,
        "flight_year": day.year,
        "flight_month": day.month,
        "day_of_month": day.day,
        "day_of_week": day.isoweekday(),
        "dep_time": rng.choice([None, 1.0, 2400.0]),
        "crs_dep_time": rng.choice(TIMES),
        "crs_arr_time": rng.choice(TIMES),
        "unique_carrier": _skewed_choice(rng, "WN", CARRIERS),
        "flight_num": rng.choice([-(2**31), 0, 7, 2**31 - 1]),
        "tail_num": _skewed_choice(rng, "N1", AIRCRAFT),
        "crs_elapsed_time": rng.choice([None, *[55.0, 120.5, 300.0] * 4]),
        "air_time": 0.1,
        "arr_delay": arr_delay,
        "dep_delay": rng.choice(DELAYS),
        "origin": _skewed_choice(rng, "HUB", AIRPORTS),
        "dest": _skewed_choice(rng, "HUB", AIRPORTS),
        "distance": rng.choice([1, 250, 4962]),
        "taxi_in": rng.choice([None, 3.0, 9.0]),
        "cancelled": int(rng.random() < 0.1),
        "cancellation_code": rng.choice([None, "N", ""]),
        "diverted": 0,
        **causes,
    }


def make_reports(rng: random.Random, flight_ids: Sequence[int]) -> list[dict]:
    days = [date(2009, 1, 31), date(2009, 2, 28), date(2009, 3, 1), date(2008, 2, 29)]
    rows = [
        {
            "report_id": report_id,
            "reported_at": START + timedelta(hours=rng.randrange(4)),
            "received_at": START + timedelta(days=rng.randrange(12)),
            **flight(rng, _skewed_choice(rng, flight_ids[0], flight_ids), days),
        }
        for report_id in range(240)
    ]
    rows[0] |= {
        "flight_id": 10**12,
        "tail_num": "NEW",
        "origin": "NEW",
        "distance": 9000,
    }
    return rows + rng.choices(rows, k=40)


def make_requests(rng: random.Random, flight_ids: Sequence[int]) -> list[dict]:
    edge_cases = [
        *({name: None} for name in SCHEDULE_COLUMNS),
        {"flight_year": 2009, "flight_month": 2, "day_of_month": 29},
        *({"flight_month": month} for month in (0, 13, -(2**31))),
        *({"flight_year": 2**31 - 1}, {"day_of_week": 0}, {"day_of_week": 8}),
        *({"crs_dep_time": 1260}, {"crs_arr_time": 2401}, {"crs_dep_time": -1}),
        *({"distance": 0}, {"distance": -5}, {"origin": "hub", "tail_num": "NEVER"}),
    ]
    rows = [
        {
            "request_id": request_id,
            "requested_at": START,
            **flight(rng, rng.choice(flight_ids)),
            **overrides,
        }
        for request_id, overrides in enumerate(edge_cases + [{}] * 40)
    ]
    return rows + rng.choices(rows, k=30)


def scores(rng: random.Random, flight_ids: Sequence[int]) -> list[dict]:
    samplers = {
        "smooth": rng.random,
        "Tied": lambda: rng.choice([None, -0.0, 0.0, 0.25, 0.5, 1.0]),
        "margin ": lambda: rng.gauss(0, 1e6),
        "constant": lambda: 0.5,
    }
    rows = []
    for _ in range(600):
        model = _skewed_choice(rng, "smooth", list(samplers))
        label = rng.choice([None, 0, 0, 1])
        prediction = rng.choice([None, 0, 1, 1])
        rows.append((model, label, samplers[model](), prediction))
    rows += [("only 0", 0, 0.1, 0)] * 3 + [
        ("only 1", 1, 0.9, 1),
        ("unlabelled", None, 0.3, 0),
    ]
    return [
        {
            "score_id": score_id,
            "flight_id": _skewed_choice(rng, flight_ids[0], flight_ids),
            "scored_at": START + timedelta(hours=rng.randrange(3)),
            **dict(zip(("model", "label", "score", "prediction"), row, strict=True)),
        }
        for score_id, row in enumerate(rows)
    ]


def airport_types() -> list[dict]:
    rows = [
        *[("HUB", "large_airport")] * 3,
        *[("AAA", "small_airport"), ("AAA", "medium_airport"), ("AAA", None)],
        *[
            ("BBB", "heliport"),
            ("CCC", None),
            ("X00", "Large_Airport"),
            ("X01", "small_airport"),
        ],
        *[("", "medium_airport"), (None, "large_airport"), ("hub", "small_airport")],
    ]
    return [
        {"iata_code": code, "airport_type": airport_type} for code, airport_type in rows
    ]


def error_costs() -> list[dict]:
    scenarios = {
        "usual": {(1, 1): 16.6, (1, 0): 81.3, (0, 1): 0.5, (0, 0): 0.0},
        "even": {(1, 0): 0.1, (0, 1): 0.1},
        "reward": {(1, 1): -4.35, (0, 1): 1.15, (0, 0): -0.07},
        "free": {(0, 0): 0.0},
    }
    return [
        {"scenario": name, "label": label, "prediction": prediction, "cost": cost}
        for name, cost_matrix in scenarios.items()
        for (label, prediction), cost in cost_matrix.items()
    ]


def make_flight_lines() -> list[dict]:
    """Build mostly numeric raw CSV lines with a few strings, quoted fields and truncated lines."""
    edge_values = [
        '"a,""b"""',
        '"7"x',
        " 8",
        "1e999",
        "inf",
        "١٢",
        '"NA"',
        '"12"',
        '"a""',
        '"',
        "1,2",
    ]
    files = {
        "large.csv": [
            "n,,code",
            *(f"{n},{n}e-2,{n % 9 or 'A'}" for n in range(900)),
            "x,y,z",
        ],
        "mixed.csv": [
            'code,"n"',
            *(f"B,{value}" for value in edge_values),
            "",
            'code,"n"',
            "cut",
        ],
        "header only.csv": ["n,never"],
    }
    return [
        {
            "line_id": 1000 * file_index + line_no,
            "file_name": name,
            "line_no": line_no,
            "line_text": text,
        }
        for file_index, name in enumerate(files)
        for line_no, text in enumerate(files[name], 1)
    ]


def make_all_tables(seed: int = 7) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    flight_ids = rng.sample(range(-50, 10**6), 330)
    reported_ids = [*flight_ids[:30], *range(4 * 10**9, 4 * 10**9 + 70)]
    return {
        "flights": [flight(rng, flight_id) for flight_id in flight_ids],
        "flight_reports": make_reports(rng, reported_ids),
        "flight_requests": make_requests(rng, reported_ids),
        "flight_scores": scores(rng, [*flight_ids[:60], *reported_ids[-20:], -99]),
        "airport_types": airport_types(),
        "error_costs": error_costs(),
        "flight_lines": make_flight_lines(),
    }


def write_rows(path: Path, table_name: str, rows: Sequence[dict]) -> None:
    """Write rows of the named table as one Parquet file."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(list(rows), to_arrow_schema(SCHEMAS_BY_TABLE[table_name])),
        path,
    )


def write_tables(output_dir: Path, tables: Mapping[str, Sequence[dict]]) -> str:
    """Write the tables to the output directory and return its path."""
    for name, rows in tables.items():
        write_rows(output_dir / f"{name}.parquet", name, rows)
    return str(output_dir)
