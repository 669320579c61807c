"""Generate a small synthetic test dataset that is dense in edge cases.

Values have low cardinality, so ties and duplicate keys are common. Keys are skewed: one trip, stop, line, vehicle,
paper ID, author and category each account for about a third of their table. Timestamps cluster around a daylight
saving time (DST) transition and midnight, and some text is deliberately padded or corrupted.
"""

from __future__ import annotations

import csv
import io
import json
from datetime import datetime, timedelta
from pathlib import Path
from random import Random

from tests.support import write_dataset
from tramfolio.transit.schema import STOP_EVENTS

_LINE_NAMES = ["Route 20", *(f"Route {number}" for number in range(8)), "route 20"]
_STOP_NAMES = [
    "Meridian Interchange",
    "Lantern Square",
    'The "Arches", East',
    "Ärm",
    "ｚ",
    "\U0001f68f",
]
_STOP_NAMES += [f"Stop {number}" for number in range(12)]
_TRIP_IDS = [f"T{number:04}" for number in range(1, 41)]
_VEHICLE_IDS = ["V1", "V2", "V3", "v1"]
_COORDINATES = [
    (10, 20),
    (10.001, 20.001),
    (10.003, 20),
    (0, 179.9995),
    (0, -179.9995),
    (89.999, 0),
    (89.999, 170),
    (91, 0),
]
_START_TIMES = [datetime(2025, 3, 9, 1, 50), datetime(2025, 3, 9, 7)]
_START_TIMES += [datetime(2025, 3, 15, 23, 50), datetime(2025, 3, 25, 9)]
_BAD_VALUES = [
    None,
    "",
    " \u2003",
    "n/a",
    "3.0",
    "4294967295",
    "2025-02-30 10:00:00",
    "x" * 120,
]

_WORDS = "lattice signal gradient kernel orbit phase tensor noise prior sparse matrix bound the résumés ZQX4".split()
_AUTHORS = ["Ilvane Korruvex", " Ilvane Korruvex", "", "I. Korruvex"]
_AUTHORS += [f"Author {letter}ov" for letter in "ABCDEFGHIJKL"]
_CATEGORIES = ["comp.LN", "comp.ln", " comp.LN", "", "sky.VX", "007", "7"]
_DATES = [
    "2024-01-15",
    "2024-01-15T00:00:00Z",
    "2024-02-15",
    "2024-02-15T23:59:59Z",
    "2023-02-01T10:00:00+02:00",
]
_DATES += [
    "2023-12-31T23:00:00Z",
    "2024-13-01",
    "02/03/2024",
    "2024-08-01T00:00:00Z",
    " ",
    None,
    2024,
]
_IDS = [
    "rp-0000007",
    *(f"rp-{number}" for number in range(45)),
    7,
    " ",
    "0",
    0,
    False,
    "ｚ",
    "\U0001f68f",
]


def write_edge_case_dataset(output_dir: Path, seed: int = 11) -> str:
    rng = Random(seed)
    departures = {
        trip: rng.choice(_START_TIMES) + timedelta(minutes=rng.choice([0, 0, 5, 20]))
        for trip in _TRIP_IDS
    }

    def random_event() -> list:
        trip = _skewed_choice(rng, _TRIP_IDS)
        scheduled = departures[trip] + timedelta(
            minutes=rng.choice([0, 2, 5, 10, 15, 30, 60, 95])
        )
        actual = scheduled + timedelta(
            seconds=rng.choice([-30, 0, 0, 120, 120.5, 121, 300, 300, 1800])
        )
        counts = [
            rng.choice([0, 0, 1, 2, 3, 5, 40, -2] * 12 + [2**31 - 1]) for _ in range(2)
        ]
        return [
            trip,
            _skewed_choice(rng, _STOP_NAMES),
            _random_timestamp_string(rng, scheduled),
            _random_timestamp_string(rng, actual),
            *counts,
        ]

    def to_raw_rows(rows: list[list], num_clean_rows: int = 0) -> list[list]:
        return [
            [str(v) if n < num_clean_rows else _maybe_corrupt(rng, v) for v in row]
            for n, row in enumerate(rows)
        ]

    line_stops = [
        [
            _skewed_choice(rng, _LINE_NAMES),
            _skewed_choice(rng, [*_STOP_NAMES, "", ""]),
            f"{sequence:02}",
            offset,
        ]
        for sequence, offsets in enumerate(
            [[0, -2], [2], [5], [10, 2], [15], [30], [60], [95], [95], [99]] * 12
        )
        for offset in [rng.choice(offsets)]
    ]
    trips = [
        [
            t,
            _skewed_choice(rng, [*_LINE_NAMES, ""]),
            departures[t],
            _skewed_choice(rng, _VEHICLE_IDS),
        ]
        for t in _TRIP_IDS * 2
    ]
    return write_dataset(
        output_dir,
        raw_lines=to_raw_rows(
            [
                [line, rng.choice(["bus", "BUS", "tram"])]
                for line in _LINE_NAMES[:-1] + _LINE_NAMES[:3]
            ],
            2,
        ),
        raw_stops=to_raw_rows(
            [
                [stop, *rng.choice(_COORDINATES)]
                for stop in [*_STOP_NAMES[:-1], "Unserved", *_STOP_NAMES[:5]]
            ],
            2,
        ),
        raw_line_stops=to_raw_rows(line_stops + line_stops[:10]),
        raw_trips=to_raw_rows(
            [["T0001", "Route 20", departures["T0001"], "V1"], *trips], 1
        ),
        raw_stop_events=to_raw_rows([random_event() for _ in range(700)]),
        event_files=[("empty.csv", None)]
        + [
            (
                f"upload-{n}.csv",
                _random_events_csv(
                    rng, to_raw_rows([random_event() for _ in range(25)]), n == 0
                ),
            )
            for n in range(6)
        ],
        paper_files=[_random_paper_file(rng, file_index) for file_index in range(24)],
        paper_requests=[_random_request(rng) for _ in range(120)],
    )


def _skewed_choice(rng: Random, values: list) -> object:
    return values[0] if rng.random() < 1 / 3 else rng.choice(values)


def _maybe_corrupt(rng: Random, value: object) -> str | None:
    random_value = rng.random()
    if random_value < 0.025:
        return rng.choice(_BAD_VALUES)
    return f"\t{value}\u00a0\x1f" if random_value < 0.1 else str(value)


def _random_timestamp_string(rng: Random, timestamp: datetime) -> str:
    return rng.choice(
        [str(timestamp)] * 6
        + [timestamp.isoformat(), f"{timestamp}Z", f"{timestamp.isoformat()}-08:00", ""]
    )


def _random_events_csv(rng: Random, events: list[list], omit_first_column: bool) -> str:
    header = rng.sample(
        [*STOP_EVENTS.columns[omit_first_column:], "note"], 7 - omit_first_column
    )
    buffer = io.StringIO()
    dialect = {
        "lineterminator": rng.choice(["\n", "\r\n"]),
        "quoting": rng.choice([csv.QUOTE_ALL, 0]),
    }
    writer = csv.DictWriter(buffer, header, extrasaction="ignore", **dialect)
    writer.writeheader()
    writer.writerows(
        {**dict(zip(STOP_EVENTS.columns, row)), "note": 'two\nlines, "quoted"'}
        for row in events
    )
    return buffer.getvalue()


def _random_paper_file(rng: Random, file_index: int) -> tuple:
    def random_list_field(values: list[str], separator: str) -> object:
        chosen = [
            _skewed_choice(rng, values) for _ in range(rng.choice([0, 1, 2, 3, 9]))
        ]
        return rng.choice(
            [
                chosen,
                chosen,
                chosen,
                separator.join(chosen),
                [*chosen, 3, None],
                None,
                5,
            ]
        )

    def random_record() -> object:
        fields = {
            rng.choice(["arxiv_id", "id", "paper_id"]): _skewed_choice(rng, _IDS),
            "title": rng.choice(["One", " One ", "Two", 1729, None]),
            rng.choice(["abstract", "summary"]): " ".join(
                rng.choices(_WORDS, k=rng.choice([0, 5, 8, 30]))
            ),
            "authors": random_list_field(_AUTHORS, " , "),
            "categories": random_list_field(_CATEGORIES, "\u2003 "),
            "published": rng.choice(_DATES),
        }
        return (
            fields
            if rng.random() < 0.95
            else rng.choice([None, "rate limit reached", [], 0])
        )

    records = [random_record() for _ in range(rng.randrange(1, 20))]
    records += records[-1:]
    layouts = [records, {"papers": records}, {"results": records}] * 4 + [
        {"papers": None, "results": records}
    ]
    json_text = json.dumps(rng.choice(layouts))
    content = {3: json_text[:-5], 9: None, 15: f"{json_text} trailing"}.get(
        file_index, json_text
    )
    return (
        f"papers-{file_index}.json",
        datetime(2023, 12, 25) + timedelta(days=rng.randrange(14)),
        content,
    )


def _random_request(rng: Random) -> tuple:
    terms_by_command = {
        "recent": _CATEGORIES,
        "daterange": _CATEGORIES,
        "author": _AUTHORS,
        "keyword": ["LATTICE", *_WORDS],
    }
    command = rng.choice(
        [*terms_by_command, *terms_by_command, "get", "get", "GET", None]
    )
    term = _skewed_choice(
        rng, [*terms_by_command.get(command, ["rp-0000007", "7", "", "nothing"]), None]
    )
    dates = [
        rng.choice(["2023-01-01", "2024-01-15", "2024-02-15", "2024-12-31", "", None])
        for _ in range(2)
    ]
    return command, term, rng.choice([None, None, 1, 3, 0, -1, 2**31 - 1]), *dates
