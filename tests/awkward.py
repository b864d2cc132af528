"""Small input tables covering the worst edge cases expected in real data.

All data is synthetic, including the garbled names and malformed CSV lines. The observations are
skewed, with a third in one location. Any of their columns may be null, values fall on rounding
ties or have many decimals, and ids and years reach the bounds of their types.
"""

import itertools
import random
from datetime import timedelta

from tests.rows import CSV_HEADER, make_csv_line, timestamp_at_hour
from vitalmart.functions.csv_fields import BYTE_ORDER_MARK
from vitalmart.sources.schemas import GOLD_INPUT_COLUMNS, MEASUREMENT_KEY, OBSERVATIONS

YEARS = range(2014, 2024)
LOCATION_IDS = [-(2**63), -15, 0, *range(1, 37), 2**63 - 1]
SKEWED_LOCATION_ID = 7
STATES = ["AA", "BB", "CC", "aa"]
TOPIC_BY_QUESTION = {
    "Told they have diabetes": "Diabetes",
    'Heart trouble, "ever"': "Cardiovascular Disease",
    "Heart attacks": "Heart disease",
    "Body mass ≥ 30": "Obesity",
    "Daily smokers": "Smoking",
    "Physical INACTIVITY (adults)": "Physical Activity",
    "Mostly inactive": "Nutrition, Physical Activity, and Weight Status",
    "Équipe sport \N{RUNNER}": "Physical Activity",
}
STRATIFICATIONS = [
    *itertools.product(["Gender"], ["Female", " FEMALE ", "male", ""]),
    *itertools.product(["Age"], ["18-44", " 45-64", "65+"]),
    *itertools.product(
        ["Race/Ethnicity"], ["élan, non-x", "ÉLAN, NON-X", "a.b `c`", "two  gaps"]
    ),
    (" Age", "65+"),
    ("Schooling", "None"),
]
EDGE_CASE_NAMES = [
    "",
    " padded ",
    'a "b", c\\',
    "two\nlines\r\n",
    "\N{RUNNER}\N{RUNNER}",
    "ＡＡ",
    "#1",
]
EDGE_CASE_VALUES = [
    0.0,
    -1.0,
    1.005,
    2.675,
    -2.675,
    0.125,
    0.000001,
    33.333333,
    123456.78,
    9876543.215,
]
RAW_VALUE_STRINGS = [
    "~",
    "NaN",
    "<5",
    '"1,204.5"',
    " 7.5 ",
    "+3",
    "5.",
    ".5",
    "1e3",
    "\t4",
    "٣",
    '""',
    "  ",
]


def tables():
    """Generate deterministic rows for every input table."""
    rng = random.Random(1)
    observations = _make_observations(rng)
    return {
        "observations": observations,
        "export_lines": _make_export_lines(rng, observations),
        "revisions": _make_revisions(rng, observations),
        "places": _make_locations(),
        "borders": _make_borders(rng),
        "populations": _make_populations(rng),
        "indicators": _make_indicators(),
        "reissue_lines": _make_reissue_lines(rng, observations),
    }


def _state_for_area(location_id):
    return STATES[location_id % len(STATES)]


def _make_observation(rng, location_id, question, year, stratum):
    baseline = 8 + location_id % 11 + (year - 2014) * 0.3
    value = round(baseline + rng.gauss(0, 1), rng.choice([1, 2, 3]))
    row = {
        "YearStart": year,
        "LocationID": location_id,
        "LocationAbbr": _state_for_area(location_id),
        "LocationDesc": None if location_id == 3 else f"Area {location_id % 20}",
        "DataSource": "Register",
        "Topic": TOPIC_BY_QUESTION[question],
        "Question": question,
        "DataValueUnit": "%",
        "DataValue": 5.0 if location_id == 4 else value,
        "LowConfidenceLimit": round(value - rng.uniform(-0.2, 1), 1),
        "HighConfidenceLimit": round(value + rng.uniform(-0.2, 1), 1),
        "StratificationCategory1": stratum[0],
        "Stratification1": stratum[1],
        "DataValueFootnote": None,
    }
    edge_cases = {
        "YearStart": [-5, 0, 999, 10000],
        "LocationAbbr": [*STATES, ""],
        "LocationDesc": [None] if location_id == 3 else EDGE_CASE_NAMES,
        "DataSource": ["Clinic"],
        "Topic": [row["Topic"].lower(), row["Topic"] + " "],
        "Question": [question.upper()],
        "DataValueUnit": ["days"],
        "DataValue": EDGE_CASE_VALUES,
        "DataValueFootnote": ['see "notes", ' * 400],
    }
    for name in row:
        if rng.random() < 0.02:
            row[name] = None
        elif name in edge_cases and rng.random() < 0.03:
            row[name] = rng.choice(edge_cases[name])
    return row


def _make_observations(rng):
    overall = ("Overall", "Overall")
    rows = []
    for location_id, question, year in itertools.product(
        LOCATION_IDS, TOPIC_BY_QUESTION, YEARS
    ):
        if rng.random() < (0.1 if question == "Heart attacks" else 0.85):
            strata = STRATIFICATIONS if rng.random() < 0.05 else []
            rows += [
                _make_observation(rng, location_id, question, year, s)
                for s in [overall, *strata]
            ]
    for _ in range(len(rows) // 2):
        question, stratum = rng.choice(list(TOPIC_BY_QUESTION)[:6]), rng.choice(
            [overall, *STRATIFICATIONS]
        )
        rows.append(
            _make_observation(
                rng, SKEWED_LOCATION_ID, question, rng.choice(YEARS), stratum
            )
        )
    rows += rng.sample(rows, 200) + rows[:1] * 50
    rng.shuffle(rows)
    return rows


def _format_csv_field(value):
    if isinstance(value, str) and set(value) & set(',"\r\n'):
        return '"' + value.replace('"', '""') + '"'
    return value


def _make_export_lines(rng, observations):
    def make_line(row):
        fields = {name: _format_csv_field(row[name]) for name in OBSERVATIONS}
        if rng.random() < 0.1:
            numeric_column = rng.choice(["YearStart", "LocationID", "DataValue"])
            overflow_values = (
                [] if numeric_column == "DataValue" else ["9" * 10, "9" * 19]
            )
            fields[numeric_column] = rng.choice(
                [*RAW_VALUE_STRINGS, "007", *overflow_values]
            )
        line = make_csv_line(**fields)
        malformed = [
            "",
            "   ",
            "\t",
            ",",
            "2020,5,AA",
            f"{line},extra",
            f"#{line}",
            CSV_HEADER,
        ]
        return rng.choice(malformed) if rng.random() < 0.05 else line

    files = {
        -1: [CSV_HEADER, *map(make_line, observations[:300])],
        0: [BYTE_ORDER_MARK + CSV_HEADER, *map(make_line, observations[300:2000])],
        4: [CSV_HEADER],
        5: [None, *map(make_line, observations[2000:2100])],
        6: ["", *map(make_line, observations[2200:2210])],
        2**40: ['"YearStart",,LocationAbbr', *map(make_line, observations[2100:2200])],
    }
    return _make_archive_rows(rng, files)


def _make_reissue_lines(rng, observations):
    extra_columns = [
        "Form.No",
        "Map (east, north)",
        "l'été `x`",
        "Stratification",
        "table",
        "",
        "",
    ]

    def make_file(columns, rows, format_header=str):
        columns = rng.sample(columns, len(columns))
        lines = [",".join(_format_csv_field(format_header(name)) for name in columns)]
        for row in rows:
            cells = {
                name: rng.choice([None, "007", " a,b "]) for name in extra_columns
            } | row
            if rng.random() < 0.1:
                cells["DataValue"] = rng.choice([None, "~", " 7.5 ", "-0.0"])
            fields = [
                "" if cells[name] is None else str(_format_csv_field(cells[name]))
                for name in columns
            ]
            malformed = [
                [],
                [" "],
                fields[:5],
                [*fields, "extra"],
                ['""'] * len(columns),
            ]
            lines.append(
                ",".join(rng.choice(malformed) if rng.random() < 0.05 else fields)
            )
        return lines

    base_columns = list(OBSERVATIONS)
    header, *data_lines = make_file(
        base_columns + extra_columns[:2], observations[900:2400], str.upper
    )
    files = {
        -1: make_file(
            GOLD_INPUT_COLUMNS + extra_columns[1:], observations[:900], " {} ".format
        ),
        0: [BYTE_ORDER_MARK + header, *data_lines],
        1: make_file([*base_columns, "Never filled"], []),
        2: make_file([*base_columns[1:], "Form.No"], observations[:9]),
        3: make_file([*base_columns, "Topic"], observations[:9]),
        4: make_file(base_columns, observations[:9])[1:],
        5: [None, *make_file(base_columns, observations[:9])],
    }
    return _make_archive_rows(rng, files)


def _make_archive_rows(rng, files):
    line_ids = itertools.count()
    rows = [
        {
            "LineID": next(line_ids),
            "FileID": file_id,
            "LineNo": line_no,
            "LineText": text,
        }
        for file_id, lines in files.items()
        for line_no, text in enumerate(lines, start=1)
        if text is not None
    ]
    rng.shuffle(rows)
    return rows


def _make_revisions(rng, observations):
    keyed_rows = [
        row
        for row in observations
        if all(row[name] is not None for name in MEASUREMENT_KEY)
    ]
    targets = rng.sample(keyed_rows, 120) + [
        row | {"YearStart": 2024} for row in keyed_rows[:30]
    ]
    rows = []
    for revision_id in rng.sample(range(10_000), 600):
        issued_at = timestamp_at_hour(24 * rng.randrange(0, 360, 6))
        delay = timedelta(hours=rng.choice([-3, 0, 24, 720, 1000]))
        change_type = rng.choice(["upsert", "upsert", "upsert", "delete", "DELETE"])
        change = {
            "RevisionID": revision_id,
            "IssuedAt": issued_at,
            "ReceivedAt": issued_at + delay + timedelta(microseconds=rng.randrange(2)),
            "ChangeType": change_type,
            "DataValue": rng.choice(
                [None, 0.4, 0.5, 0.3, 8.0, 10.0, 10.01, *EDGE_CASE_VALUES]
            ),
        }
        overrides = {
            rng.choice(["Topic", "LocationAbbr"]): rng.choice([None, "Elsewhere"])
        }
        target = targets[0] if rng.random() < 1 / 3 else rng.choice(targets)
        rows.append(target | change | (overrides if rng.random() < 0.1 else {}))
    return rows + rng.sample(rows, 40)


def _make_locations():
    chain = {location_id: location_id + 1 for location_id in range(10, 22)}
    successors = chain | {1: 1, 2: 3, 3: 4, 4: 3, 5: 999, 30: 15}
    return [
        {
            "LocationID": location_id,
            "LocationName": f"Area {location_id}",
            "StateAbbr": _state_for_area(location_id),
            "RegionName": "North" if location_id % 3 else "South",
            "Setting": [None, "urban", "rural"][location_id % 3],
            "SuccessorID": successors.get(location_id),
        }
        for location_id in [*LOCATION_IDS, 500]
        if location_id != 9
    ]


def _make_borders(rng):
    edges = [
        *itertools.pairwise(LOCATION_IDS[:-3]),
        (2, 2),
        (500, 12),
        (501, 500),
        (600, 601),
    ]
    edges += [
        (location_id, SKEWED_LOCATION_ID)
        for location_id in rng.sample(LOCATION_IDS, 15)
    ]
    edges += [(dst, src) for src, dst in rng.sample(edges, 20)] + edges[:5]
    return [{"LocationID": src, "NeighborID": dst} for src, dst in edges]


def _make_populations(rng):
    return [
        {
            "LocationID": location_id,
            "YearStart": year,
            "AgeGroup": age.strip() if location_id % 2 else age,
            "Population": rng.choice(
                [40, 5_000, 3_000_000] + [None, 0] * (location_id != SKEWED_LOCATION_ID)
            ),
        }
        for location_id, year, age in itertools.product(
            LOCATION_IDS, YEARS, ["18-44", "45-64 ", "65+"]
        )
        if rng.random() < 0.95
    ]


def _make_indicators():
    return [
        {
            "Question": question,
            "Topic": topic,
            "DataValueUnit": "%",
            "LowestAllowed": None if index == 0 else 0.0,
            "HighestAllowed": None if index == 1 else 100.0,
            "HigherIsWorse": index != 2,
        }
        for index, (question, topic) in enumerate(TOPIC_BY_QUESTION.items())
        if question != "Mostly inactive"
    ]
