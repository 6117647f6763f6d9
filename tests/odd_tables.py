"""Build copies of the sample tables that are either empty or extended with edge-case rows.

All added rows, including the malformed text, are synthetic test data.
"""

from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.compare import TABLES

HIGHEST_ID, LOWEST_ID = 2**63 - 1, -(2**63)
_BASE_ID = 9_000_000_000
_NOON = datetime(2024, 5, 5, 12)

_DATES = [
    "0001-01-01",
    "1582-10-10",
    "9999-12-31T23:59:59.999999",
    "2017-10-15",
    "2021-03-31T23:30:00-05:00",
    "2021-04-01T00:30+18:00",
    "2021-04-01T00:30+18:01",
    " 2020-02-29 12:00 ",
    "2021-02-29",
    "2021-03-01Z",
    "2021-03-01\n",
    "2021-03-01T24:00",
    None,
]
_POINTS = [
    "+4",
    ".5",
    "5.",
    "45e-1",
    " 7 ",
    "-3",
    "1e999",
    "inf",
    "7\n",
    "\t7",
    "NaN",
    "0",
    None,
]
_SKEWED_RACE_ID = _BASE_ID + 3


def _races() -> list[dict]:
    rows = [
        {"race_id": _BASE_ID + i, "race_date": text} for i, text in enumerate(_DATES)
    ]
    rescheduled = ["2013-01-05", "2012-12-30", "soon", "2012-12-30"]
    return rows + [
        {"race_id": HIGHEST_ID, "race_date": d, "circuit_id": -1} for d in rescheduled
    ]


def _constructors() -> list[dict]:
    entries = [
        (HIGHEST_ID, "\U0001f3c1 Flag", " "),
        (HIGHEST_ID, "\uff5e Tilde", "https://teams.example/odd"),
        (LOWEST_ID, "NA", "https://teams.example/odd"),
        (0, "  ", " "),
        (_BASE_ID, " NA", "NA"),
        (_BASE_ID + 1, "na ", "NA"),
    ]
    return [
        {
            "constructor_id": id_,
            "constructor_name": name,
            "nationality": name,
            "url": url,
        }
        for id_, name, url in entries
    ]


def _results() -> list[dict]:
    races = [*(_BASE_ID + i for i in range(len(_DATES))), HIGHEST_ID, LOWEST_ID, None]
    teams = [HIGHEST_ID, LOWEST_ID, 0, None]
    entries = [
        (race, team, _POINTS[(3 * r + 5 * t + revision) % len(_POINTS)])
        for r, race in enumerate(races)
        for t, team in enumerate(teams)
        for revision in range(1 + (r + t) % 2)
        if r > 2 or team == 0
    ]
    entries += [
        (_SKEWED_RACE_ID, _BASE_ID + team, str(team % 7)) for team in range(150)
    ]
    rows = [
        {
            "result_id": _BASE_ID + i,
            "race_id": race,
            "constructor_id": team,
            "points": points,
        }
        for i, (race, team, points) in enumerate(entries)
    ]
    return rows + [rows[-1]] * 500


def _messages() -> list[dict]:
    def make_message(
        kind, points, issued_offset, received_offset, race=HIGHEST_ID, team=0
    ):
        return {
            "race_id": race,
            "constructor_id": team,
            "kind": kind,
            "points": points,
            "issued_at": None if issued_offset is None else _NOON + issued_offset,
            "received_at": _NOON + received_offset,
        }

    zero = timedelta()
    microsecond = timedelta(microseconds=1)
    half_hour = timedelta(minutes=30)
    week = timedelta(days=7)
    rows = [
        make_message("score", "5", zero, 2 * half_hour),
        make_message("score", "6", zero, 2 * half_hour + microsecond),
        make_message("score", "6", half_hour, 2 * half_hour + microsecond),
        make_message("score", "oops", 2 * half_hour + microsecond, zero),
        make_message("score", "-1", 3 * half_hour, 60 * week),
        make_message("void", "9", week, week),
        make_message("void", None, week + microsecond, zero),
        make_message("score", "99", None, zero),
        make_message("SCORE", "99", 2 * week, zero),
        make_message("void", None, zero, zero, race=_BASE_ID),
        make_message("score", "3", zero, zero, race=LOWEST_ID),
        make_message("score", "3", zero, zero, team=None),
        make_message("score", "3", zero, zero, race=None),
        make_message("score", "8", -3000 * week, zero, team=LOWEST_ID),
        *(
            make_message(
                "score" if i % 5 else "void",
                str(i // 3),
                i * 37 % 100 * half_hour,
                i * week,
                race=_SKEWED_RACE_ID,
                team=_BASE_ID,
            )
            for i in range(60)
        ),
    ]
    rows = [{"update_id": _BASE_ID + i, **row} for i, row in enumerate(rows)]
    return rows + rows[:6]


def _archive() -> list[dict]:
    months = [
        "2020-02-01",
        "2020-02-02",
        "2020-02-01T23:00-09:00",
        "2020-02",
        "\\N",
        "0001-01-01",
    ]
    return [
        {
            "race_id": None if i % 7 == 0 else _BASE_ID + i % 30,
            "race_date": _DATES[i % len(_DATES)],
            "constructor_id": None if i % 2 else 0,
            "constructor_name": [None, "NA", "a", "A", "\u00e9", "e\u0301", " "][i % 7],
            "points": _POINTS[i // 3 % len(_POINTS)],
            "m": months[i // 2 % len(months)],
        }
        for i in range(120)
    ]


def _files() -> list[dict]:
    bodies = [
        (
            "races",
            f'\ufeff"date",date,raceId\r\n2020-01-05,x, +7 \r\n\r\nsoon,x,8\r\n,,{2**63}\r\n',
        ),
        ("races", "\nraceId,date\n9,2020-01-05"),
        ("races", "raceId, date\n9,2020-01-05"),
        ("races", "raceId,date"),
        ("races", "raceId,date\n7,2019-12-31\n10\n1.0,2020-01-01\n"),
        (
            "constructors",
            'name,constructorId\n"A ""B"", C\\",1\n"NA",2\n"",3\n x ,4,surplus\n',
        ),
        ("constructors", None),
        ("constructors", ""),
        (
            "constructor_results",
            'raceId,constructorId,points\n7,1,"2.5"\n \n7\n7,2,-1,\n8,1,3\n',
        ),
        (
            "constructor_results",
            "points,constructorId,raceId\npoints,constructorId,raceId\n4,,7",
        ),
        ("Races", "raceId,date\n11,2020-01-05"),
        (None, "raceId,date\n11,2020-01-05"),
    ]
    return [
        {"file_id": _BASE_ID + i, "dataset": d, "body": body}
        for i, (d, body) in enumerate(bodies)
    ]


def _sprints() -> list[dict]:
    lap_times = [
        "0:00.000",
        "1:60.000",
        "01:02.003",
        "100:00.000",
        " 1:02.003",
        "1:02.003",
        "1:30.500",
    ]
    return [
        {
            "sprint_result_id": _BASE_ID + i,
            "race_id": [HIGHEST_ID, _SKEWED_RACE_ID, _BASE_ID + 4, None][i % 4],
            "driver_id": [1, 2, 3, LOWEST_ID, None][i % 5],
            "constructor_id": [0, HIGHEST_ID, None][i % 3],
            "grid": [0, 3, None, 9][i // 2 % 4],
            "finish_position": [None, 1, 4][i // 3 % 3],
            "points": _POINTS[i % len(_POINTS)],
            "fastest_lap_time": lap_times[i % len(lap_times)],
            "status_id": [None, 3, 4, 999][i // 4 % 4],
        }
        for i in range(90)
    ]


def _order_lines() -> list[dict]:
    quantities = [float("nan"), float("inf"), -5.0, None, 9000.0]
    return [
        {"l_orderkey": order_key, "l_suppkey": supplier_key, "l_quantity": quantity}
        for n, order_key in enumerate([1, 2, 3, 4, 5, _BASE_ID, _BASE_ID + 1], start=1)
        for supplier_key in (None, 1, _BASE_ID)
        for quantity in quantities[:n]
    ]


_EDGE_CASE_BUILDERS = {
    "races": _races,
    "constructors": _constructors,
    "constructor_results": _results,
    "result_updates": _messages,
    "archive_results": _archive,
    "csv_files": _files,
    "sprint_results": _sprints,
    "lineitem": _order_lines,
    "orders": lambda: [{"o_orderkey": _BASE_ID}],
}


def write_edge_case_tables(sample_dir: str, output_dir: Path) -> str:
    for name in TABLES:
        sample = pq.read_table(f"{sample_dir}/{name}.parquet")
        edge_cases = pa.Table.from_pylist(
            _EDGE_CASE_BUILDERS.get(name, list)(), schema=sample.schema
        )
        pq.write_table(
            pa.concat_tables([sample, edge_cases]), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def write_empty_tables(sample_dir: str, output_dir: Path) -> str:
    for name in TABLES:
        schema = pq.read_schema(f"{sample_dir}/{name}.parquet")
        pq.write_table(schema.empty_table(), output_dir / f"{name}.parquet")
    return str(output_dir)
