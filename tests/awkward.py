"""A small edge-case dataset covering every data quality issue the jobs must handle.

All data is synthetic, including the corrupted values and malformed CSV lines.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import datetime
from random import Random

from podiumlake.sources.schemas import SOURCE_COLUMNS, SOURCE_KEY
from tests.support import make_change, notice, source_row

_NAMES = [
    "Zoë",
    "Zoe\N{COMBINING DIAERESIS}",
    "zoë",
    "Zoë ",
    "\N{FULLWIDTH TILDE}",
    "𠮷田",
    'O"Neil, Jr',
    "x" * 1200,
]
_DATES = [
    "1999",
    "1999-02-30",
    "03.02.1999",
    " 1995-05-05 ",
    "1990-01-01T00:00:00Z",
    "1899-12-31",
    "2031-01-01",
]
_NUMBERS = [
    "48,5",
    "1.5d",
    "NaN",
    "Infinity",
    "1e999",
    ":",
    " 7 ",
    "1.2e+06",
    "0",
    "-999",
    "999",
    "-181",
    ".5",
    "90",
]
_EDGE_CASE_VALUES = {
    "medalist_wikidata_id": ["q11", "12", " Q13", "https://ids.example/Q14", "N/A"],
    "medalist_name": _NAMES,
    "medal": ["Gold", " silver", "BRONZE ", "platinum"],
    "country_medal_wikidata_id": ["q31", "N/A"],
    "country_medal": ["Country 1", "country 2"],
    "date_of_birth": _DATES,
    "event_wikidata_id": ["41", "Q128645552"],
    "event_part_of": ["Sprint"],
    "sex_or_gender": ["Female", "non-binary"],
    "nuts2_id": ["AA111", "ZZ99"],
    **dict.fromkeys(
        [
            "lat",
            "lon",
            "nuts2_population",
            "nuts3_population",
            "nuts2_gdp",
            "nuts3_gdp",
        ],
        _NUMBERS,
    ),
}


def _make_birthplace(place: int) -> dict:
    lat = 40 + place / 20
    lon = (179.95, -179.95, -0.5)[place % 3]
    columns = {
        "place_of_birth_wikidata_id": f"Q7{place}",
        "place_of_birth": f"Town {place}",
        "place_of_birth_located_in_wikidata_id": f"Q7{place // 2 if place < 8 else place + 3}",
        "place_of_birth_coordinates": f"Point({lon} {lat})",
        "lat": str(lat),
        "lon": str(lon),
    }
    if place % 2:
        code = f"{'AA' if place < 9 else 'BB'}1{place % 3}{place % 5}"
        for level in range(4):
            columns |= {
                f"nuts{level}_id": code[: level + 2],
                f"nuts{level}_name": f"Region {code[: level + 2]}",
            }
        columns |= {
            "nuts2_population": "900000",
            "nuts3_population": f"{place}0000",
            "nuts3_gdp": f"{place % 7}50.5",
        }
    return columns


def _make_source_row(rng: Random) -> dict:
    athlete = rng.randrange(90)
    event = rng.randrange(40)
    country = rng.randrange(6)
    row = source_row(
        athlete,
        event,
        rng.choice(["gold", "silver", "bronze"]),
        country,
        country_medal_code2=("AA", "BB", "NA")[country % 3],
        date_of_birth=f"{1975 + athlete % 30}-{1 + athlete % 12:02d}-15",
        sex_or_gender=("female", "male")[athlete % 2],
        event_part_of_wikidata_id=f"Q5{event % 5}",
        event_part_of=f"discipline {event % 5}",
        sport_wikidata_id=f"Q6{event % 5 % 3}",
        sport=f"sport {event % 5 % 3}",
        **_make_birthplace(athlete % 16),
    )
    if rng.random() < 0.5:
        column = rng.choice(list(_EDGE_CASE_VALUES))
        row[column] = rng.choice(_EDGE_CASE_VALUES[column])
    if rng.random() < 0.4:
        row[rng.choice(SOURCE_COLUMNS)] = rng.choice([None, "NA", ""])
    return row


def _source(rng: Random) -> list[dict]:
    rows = [_make_source_row(rng) for _ in range(260)]
    return [
        *rows,
        *rows[:8],
        dict.fromkeys(SOURCE_COLUMNS),
        dict.fromkeys(SOURCE_COLUMNS, "") | {"medal": "gold"},
        dict.fromkeys(SOURCE_COLUMNS, "NA") | {"medal": "bronze"},
        source_row(medalist_name=None, medal="Gold"),
        source_row(medal=" Silver "),
        # Two rows for the same event, both referencing a nonexistent discipline.
        *(
            source_row(event_wikidata_id="Q128645552", event_name=name)
            for name in ("duet", "Duet")
        ),
        # Distinct natural keys whose surrogate keys collide.
        source_row(medalist_wikidata_id="Q8|Q9", event_wikidata_id="Q7"),
        source_row(medalist_wikidata_id="Q8", event_wikidata_id="Q9|Q7"),
    ]


def _make_feed(rng: Random, source: list[dict]) -> list[dict]:
    changes = []
    for change_id in rng.sample(range(1_000), 160):
        day, row = rng.choice([0, 1, 2, 4, 5]), _make_source_row(rng)
        if rng.random() < 0.6:
            existing_row = rng.choice(source[:30] + source[-2:])
            row = existing_row | {
                "medal": row["medal"],
                "date_of_birth": row["date_of_birth"],
            }
        change_type = rng.choice(["upsert", "upsert", "upsert", "delete", "DELETE"])
        if change_type == "delete":
            row = {column: row[column] for column in SOURCE_KEY}
        change_minute = rng.choice([day, day, day - 2, day + 1]) * 1440 + rng.choice(
            [0, 59, 60, 1439]
        )
        changes.append(
            make_change(
                change_id,
                row,
                day,
                change_minute,
                change_type=change_type,
                file_id=10 * day + change_id % 3,
            )
        )
    return changes + rng.choices(changes, k=25)


def _make_notices() -> list[dict]:
    on_time = [
        notice(day, file_id=10 * day + part, declared_rows=10 + part)
        for day in (0, 1, 4)
        for part in (0, 1)
    ]
    return [
        *on_time,
        on_time[0],
        on_time[1] | {"arrived_at": datetime(2024, 8, 9), "declared_rows": None},
        notice(2, file_id=20, arrived_at=datetime(2024, 7, 29, 2, 10)),
        notice(
            2,
            file_id=21,
            dataset="Results",
            arrived_at=datetime(2024, 7, 29, 2, 10, 0, 1),
        ),
        notice(7, file_id=99, declared_rows=0),
    ]


def _make_export_lines() -> list[tuple]:
    data = [
        "Ann,gold,1",
        "Ann,gold,1\r",
        '"Ng, ""Bo""","",',
        "𠮷田, silver ,back\\slash\r\r",
        "",
        "\r",
        "too,short",
        "far,too,many,fields",
        '"open,gold,1',
        'in"side,gold,1',
        '"closed"early,gold,1',
        "semi;colons;only",
        "medalist_name,medal,extra",
    ]
    headers = {
        "plain.csv": "medalist_name,medal,extra",
        "marked.csv": '\N{BYTE ORDER MARK}"medal",lat,medal\r',
        "blank.csv": "\r",
        "broken.csv": 'medal,"lat',
    }
    header_rows = [(name, 1, header) for name, header in headers.items()]
    return header_rows + [
        (name, line_no, text)
        for name in [*headers, "headless.csv"]
        for line_no, text in enumerate(data, 2)
    ]


def _make_rules() -> list[dict]:
    rules = [
        {"column_name": "medal", "rule_kind": "not_null", "severity": "warn"},
        {
            "column_name": "medal",
            "rule_kind": "allowed",
            "allowed_values": ["gold", "silver", "bronze", None],
        },
        {"column_name": "medal", "rule_kind": "allowed", "severity": "WARN"},
        {
            "column_name": "medalist_wikidata_id",
            "rule_kind": "prefix",
            "prefix_text": "Q",
        },
        {
            "column_name": "medalist_wikidata_id",
            "rule_kind": "prefix",
            "prefix_text": "_",
        },
        {
            "column_name": "medalist_wikidata_id",
            "rule_kind": "prefix",
            "prefix_text": "",
        },
        {"column_name": "medalist_wikidata_id", "rule_kind": "prefix"},
        {
            "column_name": "lat",
            "rule_kind": "range",
            "bounds": {"min_value": -90.0, "max_value": 90.0},
        },
        {
            "column_name": "lon",
            "rule_kind": "range",
            "bounds": {"min_value": None, "max_value": 0.0},
        },
        {"column_name": "lon", "rule_kind": "range"},
        {"column_name": "event_name", "rule_kind": "unique", "severity": "error"},
        {"column_name": "Medal", "rule_kind": "not_null"},
        {"column_name": "medal", "rule_kind": "shiny"},
    ]
    return [{"rule_id": rule_id, **rule} for rule_id, rule in enumerate(rules)]


def _make_selections(rng: Random) -> list[dict]:
    choices = {
        "country_names": [
            "Country 0",
            "Country 1",
            "country 2",
            "País Desconocido",
            "",
            None,
        ],
        "sport_names": ["sport 0", "sport 1", "Deporte Desconocido", "nothing", ""],
        "discipline_names": ["discipline 0", "discipline 3", "Sprint", None],
        "age_bands": ["20-24", "25-29", "30-34", "45-49", "125-129", "-10--06"],
        "medal_types": ["gold", "silver", "bronze"],
    }

    def sample_filter_values(values: list) -> list | None:
        return rng.choice(
            [None, None, [], rng.choices(values, k=1), rng.choices(values, k=4)]
        )

    selections = [
        {name: sample_filter_values(values) for name, values in choices.items()}
        for _ in range(130)
    ]
    return [
        {"selection_id": 7 * index - 20, **selection}
        for index, selection in enumerate(selections)
    ]


def _make_reexports(source: list[dict]) -> list[tuple]:
    """Build CSV lines of re-exported source rows: some unchanged, and some in a later file with an updated medal."""

    def to_csv_line(values: Iterable[str | None]) -> str:
        return ",".join(
            "" if value is None else '"' + value.replace('"', '""') + '"'
            for value in values
        )

    files = {
        "plain.csv": source[:40],
        "plain2.csv": [row | {"medal": "bronze"} for row in source[30:50]],
    }
    lines = {
        name: [to_csv_line(rows[0]), *(to_csv_line(row.values()) for row in rows)]
        for name, rows in files.items()
    }
    return [
        (name, line_no, text)
        for name, texts in lines.items()
        for line_no, text in enumerate(texts, 1)
    ]


def make_edge_case_inputs(seed: int = 1) -> dict[str, list]:
    """Generate the rows for every input table, keyed by table name."""
    rng = Random(seed)
    source = _source(rng)
    fixes = [
        (1, "Q41", "Q52", datetime(2024, 8, 1)),
        (2, "Q41", "Q999", datetime(2024, 8, 1)),
        (4, "Q42", "Q50", datetime(2024, 8, 1)),
        (3, "Q42", None, datetime(2024, 8, 2)),
        (5, "Q43", "N/A", datetime(2024, 8, 1)),
        (6, "Q4999", "Q50", datetime(2024, 8, 1)),
    ]
    return {
        "medal_source": source,
        "medal_feed": _make_feed(rng, source),
        "stage_files": _make_notices(),
        "stage_lines": _make_export_lines(),
        "stage_reexports": _make_reexports(source),
        "event_fixes": fixes,
        "source_rules": _make_rules(),
        "report_selections": _make_selections(rng),
    }
