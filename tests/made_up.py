"""Builders for small test tables. All names, IDs and malformed values are synthetic."""

import random
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow
import pyarrow.parquet

from almoner.ops.run_log import RUN_LOG_COLUMNS
from almoner.quality.checks import QUALITY_RESULT_COLUMNS
from almoner.risk.scores import MODEL_OUTPUT_COLUMNS
from almoner.staging.archive import ARCHIVE_COLUMNS
from almoner.staging.courses import COURSE_COLUMNS
from almoner.staging.feeds import FEEDS, STUDENTS, Feed

_TABLE_SCHEMAS = {
    **{feed.table: feed.staged_columns for feed in FEEDS},
    "course_lookup_raw": COURSE_COLUMNS,
    "feed_lines": ARCHIVE_COLUMNS,
    "risk_score_raw": MODEL_OUTPUT_COLUMNS,
    "etl_run_log": RUN_LOG_COLUMNS,
    "data_quality_result": QUALITY_RESULT_COLUMNS,
}
_ARROW_TYPES = {
    "string": pyarrow.string(),
    "bigint": pyarrow.int64(),
    "boolean": pyarrow.bool_(),
    "date": pyarrow.date32(),
    "timestamp": pyarrow.timestamp("us", "UTC"),
    "decimal(7,6)": pyarrow.decimal128(7, 6),
}


def utc(*parts: int) -> datetime:
    return datetime(*parts, tzinfo=UTC)


def load(day_offset: int) -> dict:
    """Return lineage columns for a batch loaded ``day_offset`` days after 1 January 2025."""
    loaded_at = utc(2025, 1, 1) + timedelta(days=day_offset)
    return {
        "src_file_name": "feed.csv",
        "load_batch_id": f"batch-{day_offset}",
        "loaded_at_utc": loaded_at,
    }


def make_donation(
    donation_id: str | None,
    amount: str | None,
    day: str | None = "2025-03-01",
    donor: str = "A",
    at: int = 0,
):
    return {
        "donation_id": donation_id,
        "donor_id": donor,
        "donation_date": day,
        "amount": amount,
        **load(at),
    }


def write_tables(folder: Path, **rows: list[dict]) -> str:
    """Write every input table to ``folder``, empty unless rows are provided. Lineage columns default to ``load(0)``."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, columns in _TABLE_SCHEMAS.items():
        schema = pyarrow.schema(
            (column, _ARROW_TYPES[dtype]) for column, dtype in columns.items()
        )
        table = pyarrow.Table.from_pylist(
            [{**load(0), **row} for row in rows.get(name, [])], schema
        )
        pyarrow.parquet.write_table(
            table,
            folder / f"{name}.parquet",
            row_group_size=max(100, table.num_rows // 16),
        )
    return str(folder)


def copy_with_skewed_keys(source: Path, folder: Path, extra_rows: int = 6_000) -> str:
    """Copy the tables in ``source``, skewing each large table with extra rows that reuse its first row's keys."""
    skew_columns = {
        "donation_raw": ["donation_id", "donor_id"],
        "staff_hours_raw": ["employee_id"],
        "risk_score_raw": ["student_id"],
    }
    tables = {
        name: pyarrow.parquet.read_table(source / f"{name}.parquet").to_pylist()
        for name in _TABLE_SCHEMAS
    }
    for name, columns in skew_columns.items():
        hot_keys = {column: tables[name][0][column] for column in columns}
        tables[name] += [
            row | hot_keys
            for row in random.Random(0).choices(tables[name], k=extra_rows)
        ]
    return write_tables(folder, **tables)


def write_delivery(
    folder: Path, file_overrides: dict[str, str | None] | None = None
) -> str:
    """Write a valid delivery to ``folder``. ``file_overrides`` sets a file's contents, or omits the file if None."""
    student_lines = "".join(
        f"2,6,{i % 7},{'Dropout' if i % 7 < 3 else 'Graduate'}\n" for i in range(24)
    )
    unit_headers = (
        "Curricular units 1st sem (enrolled),Curricular units 1st sem (approved)"
    )
    files = {
        "students.csv": f"Course,{unit_headers},Target\n{student_lines}",
        "donors.csv": "donor_id,donor_name\nA,First Donor\n",
        "donations.csv": "donation_id,donor_id,donation_date,amount\nG1,A,2025-03-01,10\nG2,B,2025-03-02,5\n",
        "employees.csv": "employee_id,department\nE,Finance\n",
        "staff_hours.csv": "employee_id,week_ending_date,hours_logged\nE,2025-03-07,40\n",
    }
    folder.mkdir(parents=True)
    for name, text in (files | (file_overrides or {})).items():
        if text is not None:
            (folder / name).write_text(text)
    return str(folder)


_TEXTS = [
    None,
    "",
    " ",
    "Unknown",
    "north",
    "North",
    "North ",
    'say "hi", \\',
    "two\nlines",
    "NA",
    "￮",
    "😀",
]
_TEXTS += ["a\r\nG9,999\r\nb", '"\r']
_NUMBERS = [
    None,
    "",
    " ",
    "0",
    "3",
    "6",
    " +7 ",
    "-2",
    "6.0",
    "14",
    "15",
    "80",
    "81",
    "32767",
    "32768",
    "1e2",
    "5\n",
]
_DECIMALS = [
    *_NUMBERS,
    "+.5",
    "7.",
    ".",
    "1.005",
    "-0.005",
    "80.004",
    "80.005",
    "999.9995",
    "12.66666666666",
    "$5",
]
_AMOUNTS = [
    "100000.00",
    "100000.004",
    "100000.005",
    "250000",
    "250000.0",
    "9999999999.994",
    "9999999999.995",
    "٣",
]
_DATES = [
    *(
        "2014-12-31",
        "2015-01-01",
        "2022-09-30",
        "2024-06-30",
        "2024-07-01",
        "2024-07-05",
        "2024-07-11",
        "2024-07-12",
    ),
    *(
        "2025-06-30",
        "2025-07-01",
        " 2024-07-12 ",
        "2026-06-26",
        "2030-12-31",
        "2031-01-01",
        "0001-01-01",
        "1582-10-10",
    ),
    *(
        None,
        "",
        "0000-01-01",
        "2024-02-30",
        "2024-7-5",
        "2024",
        "2024-07-05T00:00",
        "2024-07-05\n",
    ),
]
_EDGE_CASE_IDS = [None, "", "UNKNOWN", "-1", "😀", "￮"]
_VALUE_POOLS = {
    "smallint": _NUMBERS,
    "boolean": [
        None,
        "",
        "true",
        " FALSE ",
        "True",
        "0",
        "-00",
        "1",
        "2",
        "9" * 30,
        "yes",
        "t",
    ],
    "date": _DATES,
    "amount": _DECIMALS + _AMOUNTS,
    "donation_id": [*_EDGE_CASE_IDS, *(f"D{i}" for i in range(990, 1110))],
    "donor_id": [
        *_EDGE_CASE_IDS,
        "don1",
        "DON1 ",
        " DON1",
        "DONÉ",
        "DONé",
        *(f"DON{i}" for i in range(25)),
    ],
    "donor_name": [*_TEXTS, "é" * 200, "😀" * 201],
    "campaign": [None, "Unknown", "Spring", "spring", "x" * 101],
    "employee_id": [*_EDGE_CASE_IDS, *(f"EMP{i}" for i in range(24))],
    "course": [None, "", " ", "Unknown", "1", "01", "1 ", "2", "3", "4"],
    "gender": [None, "Male", "male", "Female"],
    "attendance_type": [None, "Daytime", "Evening", "Evenings and weekends too"],
    "target": [
        None,
        "Dropout",
        "Dropout",
        "Enrolled",
        "Enrolled",
        "Graduate",
        "Graduate",
        "dropout",
        "Transferred",
    ],
}

# Load timestamps on both sides of the backfill cutoff and of UTC midnight. Two batches share a timestamp.
_LOAD_TIMES = [
    utc(2024, 7, 1, 23, 59, 59, 999_999),
    utc(2025, 12, 31, 23, 59, 59),
    utc(2026, 1, 1),
    utc(2026, 1, 1),
    utc(2026, 1, 1, 0, 0, 0, 1),
    utc(2026, 6, 24, 0, 59),
]


def write_edge_case_tables(folder: Path, seed: int = 0) -> str:
    """Write tables with many boundary values, nulls, duplicates, and ties that only later columns break."""
    rng = random.Random(seed)
    batches = [
        {**load(i), "loaded_at_utc": loaded_at}
        for i, loaded_at in enumerate(_LOAD_TIMES)
    ]
    base_row_counts = {
        "donors": 30,
        "donations": 250,
        "employees": 25,
        "staff_hours": 200,
    }
    tables = {
        feed.table: [
            {**row, **lineage}
            for _ in range(base_row_counts[feed.name])
            for lineage in [rng.choice(batches)]
            for row in _generate_near_duplicates(feed, rng)
        ]
        for feed in FEEDS
        if feed is not STUDENTS
    }
    tables["donor_raw"] += [
        {"donor_id": f"DON{i % 5}", **load(i // 3)} for i in range(9)
    ]
    tables["student_raw"] = [
        {**_generate_row(STUDENTS, rng), "student_id": f"STU{i}", **lineage}
        for i in range(80)
        for lineage in rng.sample(batches, rng.randint(1, 4))
    ]
    for rows in tables.values():
        rng.shuffle(rows)
    courses = [
        ("1", "Shared Name", "Care"),
        ("2", "Shared Name", None),
        ("3", "Unknown", "Land"),
        ("9", "Idle", "Art"),
    ]
    return write_tables(
        folder,
        **tables,
        course_lookup_raw=[dict(zip(COURSE_COLUMNS, course)) for course in courses],
        feed_lines=_generate_archive_rows(rng),
        risk_score_raw=_generate_scores(rng),
        etl_run_log=_log(rng),
        data_quality_result=_generate_check_results(rng),
    )


def _generate_row(feed: Feed, rng: random.Random) -> dict:
    def get_value_pool(column: str, dtype: str) -> list:
        return (
            _VALUE_POOLS.get(column)
            or _VALUE_POOLS.get(dtype)
            or (_DECIMALS if dtype.startswith("decimal") else _TEXTS)
        )

    return {
        column: rng.choice(get_value_pool(column, dtype))
        for column, dtype in feed.types.items()
    }


def _generate_near_duplicates(feed: Feed, rng: random.Random) -> list[dict]:
    """Generate a row and up to two duplicates that match it on some leading columns, or on all columns."""
    base_row = _generate_row(feed, rng)
    prefixes = (
        list(base_row.items())[: rng.randint(1, len(base_row))]
        for _ in range(rng.choice([0, 0, 1, 2]))
    )
    return [
        base_row,
        *({**_generate_row(feed, rng), **dict(prefix)} for prefix in prefixes),
    ]


def _generate_archive_rows(rng: random.Random) -> list[dict]:
    """Generate four deliveries: two valid, one with malformed donor and donation files, and one with no known feeds."""
    malformed_lines = {
        "donors": ['DON1,"cut off'],
        "donations": ['D1,ab"c', '"D1"x,2', "," * 7],
        "students": [],
    }
    archive_rows = [
        {
            "delivery_date": date(2026, 4, 1),
            "feed": "other",
            "file_name": "x",
            "line_no": 1,
            "line_text": "a",
        }
    ]
    for month in (1, 2, 3):
        for feed in FEEDS:
            for file_name in ("_b %20+é.csv.gz", f"a/1:*{'ж' * 200}.csv"):
                header = rng.sample(
                    list(feed.headers), len(feed.headers) - (file_name[0] == "a")
                )
                rows = [
                    row
                    for _ in range(12)
                    for row in _generate_near_duplicates(feed, rng)
                ]
                records = [[row[feed.headers[cell]] for cell in header] for row in rows]
                lines = [
                    _format_csv_line(cells, rng)
                    for cells in (header, *records, header, records[0][:2])
                ]
                lines[3:3] = [
                    "",
                    " ",
                    *(malformed_lines.get(feed.name, []) if month == 2 else []),
                ]
                file_metadata = {
                    "delivery_date": date(2026, month, 1),
                    "feed": feed.name,
                    "file_name": file_name,
                }
                archive_rows += [
                    {**file_metadata, "line_no": 5 + 500 * i, "line_text": line}
                    for i, line in enumerate(lines)
                ]
    rng.shuffle(archive_rows)
    return archive_rows


def _format_csv_line(cells: list[str | None], rng: random.Random) -> str:
    def format_cell(cell: str) -> str:
        must_quote = any(character in cell for character in ',"\n\r')
        return (
            '"' + cell.replace('"', '""') + '"'
            if must_quote or rng.random() < 0.3
            else cell
        )

    return ",".join(format_cell(cell or "") for cell in cells)


def _generate_scores(rng: random.Random) -> list[dict]:
    """Generate four model runs. The last two tie on end time; one has an unknown student, one a probability above 1."""
    probabilities = [
        "0",
        "0.299999",
        "0.3",
        "0.499999",
        "0.5",
        "0.59996",
        "0.6",
        "0.60005",
        "0.8",
        "1",
    ]
    rows = [
        {
            "student_id": f"STU{student_number}",
            "model_run_id": f"run-{run}",
            "model_version": f"v{run}",
            "model_algorithm": "logistic_regression",
            "scored_at_utc": utc(2026, min(run, 3), 1, 0, 0, rng.randint(0, 2)),
            "probability": Decimal(rng.choice(probabilities)),
        }
        for run in (1, 2, 3, 4)
        for student_number in rng.sample(range(80), 65)
    ]
    rows[0]["probability"], rows[-1]["student_id"] = Decimal("1.000001"), "STU999"
    return rows


def _log(rng: random.Random) -> list[dict]:
    timestamps = [
        utc(2026, 1, 1) + timedelta(milliseconds=700 * step) for step in range(4)
    ]
    return [
        {
            "run_log_key": key,
            "load_batch_id": f"batch-{rng.randint(1, 15)}",
            "job_name": rng.choice(["load", "Load"]),
            "step_name": rng.choice("abcdefghijklmnopqrst"),
            "target_object": rng.choice(
                [None, "stg.donation_raw", "stg.donation_raw", "stg.donor_raw"]
            ),
            "started_at_utc": rng.choice(timestamps),
            "ended_at_utc": rng.choice([None, None, *timestamps]),
            "rows_written": rng.choice([None, 0, 12]),
            "run_status": rng.choice(
                ["Started", "Succeeded", "Failed", "Warning", "failed"]
            ),
            "error_message": rng.choice(_TEXTS),
        }
        for key in range(80)
    ]


def _generate_check_results(rng: random.Random) -> list[dict]:
    pass_rates = {"always": 1, "never": 0, "mostly": 0.8, "Rarely": 0.1}
    return [
        {
            "dq_result_key": key,
            "load_batch_id": f"check-run-{rng.randint(0, 5)}",
            "check_name": name,
            "check_category": "Validity",
            "severity": rng.choice(["Error", "Warning", "Info", "error"]),
            "actual_value": rng.choice(_TEXTS),
            "failed_row_count": rng.choice([None, 0, 3]),
            "check_passed": rng.random() < pass_rates[name],
            "checked_at_utc": utc(2026, 1, 1, 0, 0, rng.randint(0, 9)),
        }
        for key in rng.sample(range(-3_000_000, 3_000_000), 200)
        for name in [rng.choice(list(pass_rates))]
    ]
