"""Generators for small tables with nulls, ties, duplicates, hot keys and boundary values.

All data, including the chat turns and the deliberately malformed lines, is synthetic test
data.
"""

import json
import math
from datetime import date, datetime, time, timedelta
from random import Random

import pyarrow.parquet as pq
from pyspark.sql.types import StructType

from spendlake import schema
from tests.rows import make_arrow_table

_ADDED_COLUMNS = ("model_full", "start_time", "end_time")
SCHEMAS = {
    "interactions": schema.REQUESTS,
    "early_interactions": StructType(
        [f for f in schema.REQUESTS if f.name not in _ADDED_COLUMNS]
    ),
    "spend_records": schema.RECORDS,
    "spend_log_lines": schema.LOG_LINES,
    "rerun_log_lines": schema.LOG_LINES,
    "extract_runs": schema.FETCH_RUNS,
    "dashboard_views": schema.VIEWS,
}

# The last two values sort in opposite orders by code point and by UTF-16 code unit.
USERS = [
    "ada",
    "Ada",
    "ada ",
    "bo",
    "cy",
    "d7",
    "ed",
    "f",
    "Øy",
    "unknown",
    "\uff5e",
    "\U0001f600",
]
MODELS = [
    "lab/orvane-large-3",
    "a/b/orvane-medium-3",
    "Orvane-Medium-3",
    "wren",
    "x/",
    "unknown",
]
SOURCES = ["Claude-Code", "curl", "python-script", "SafeMind", "unknown"]
CLIENT_TAGS = ["Claude-Code/1", "curl Claude-Code", "PYTHON", "SafeMIND", "curl"]
TAGS = [*CLIENT_TAGS, "claude-code", "x", "", None]
REPHRASINGS = ["fix the bug", "Fix THE bug!", "fix a bug now"]
QUESTIONS = [*REPHRASINGS, "write tests", "größe 42", "?!", "", None]

# DST starts on 9 March 2025 in the test session time zone: clocks skip from 02:00 to 03:00.
STORE_DAYS = [
    date(2025, 1, 1),
    date(2025, 1, 10),
    date(2025, 1, 11),
    date(2025, 2, 28),
] + [date(2025, 3, day) for day in (1, 2, 3, 4, 5, 6, 8, 9, 10, 30, 31)]
EARLY_DAYS = [date(2024, 12, day) for day in (2, 19, 20, 31)]
FILE_DAYS = [
    date(2025, 3, 7),
    date(2025, 3, 9),
    *(date(2025, 4, day) for day in (7, 8, 9)),
]
RECORD_DAYS = [date(2025, 5, day) for day in (20, 21, 22, 24)]
CLOCK_TIMES = [
    time(0),
    time(1, 59, 59),
    time(2, 29, 59),
    time(2, 59, 59, 1),
    time(23, 59, 59),
]

ABSENT = object()
EMPTY_VALUES = [ABSENT, None, False, 0, "", [], {}]
MALFORMED_LINES = [
    "",
    " \t",
    "null",
    "[{}]",
    '"text"',
    "17",
    '{"user": "ada',
    "{} {}",
    "{} x",
    "oops",
]


def write_tables(output_dir, tables):
    for name, table_schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(table_schema, tables.get(name, [])),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def generate_tables(seed):
    rng = Random(seed)
    initial_files = [(run_id, day, 40) for run_id, day in enumerate(FILE_DAYS, 1)]
    reruns = [(11, FILE_DAYS[1], 30), (12, FILE_DAYS[1], 5), (13, FILE_DAYS[2], 0)]
    reruns += [(14, date(2025, 4, 11), 9), (99, FILE_DAYS[0], 3)]
    return {
        "interactions": _random_requests(rng, STORE_DAYS, 500),
        "early_interactions": _random_requests(rng, EARLY_DAYS, 40),
        "spend_records": [
            _record(rng, record_id) for record_id in rng.sample(range(900), 300)
        ],
        "spend_log_lines": _lines(rng, [*initial_files, (6, date(2025, 4, 20), 0)]),
        "rerun_log_lines": _lines(rng, reruns),
        "extract_runs": [_random_run(rng, run_id) for run_id in range(1, 16)],
        "dashboard_views": [_random_view(rng, view_id) for view_id in range(30)],
    }


def _random_nullable(rng, value):
    return None if rng.random() < 0.1 else value


def _random_id(rng, prefix, cardinality):
    return rng.choice(
        ["", f"{prefix}-hot", *[f"{prefix}{rng.randrange(cardinality)}"] * 3]
    )


def _random_time_range(rng, day):
    start = datetime.combine(day, rng.choice(CLOCK_TIMES))
    end = start + timedelta(seconds=rng.choice([-1.5, 0, 0.3, 1, 1, 2.25, 1800, 90000]))
    return _random_nullable(rng, start), _random_nullable(rng, end)


def _random_requests(rng, days, count):
    rows = []
    for _ in range(count):
        log_date = rng.choice(days)
        model = rng.choice(MODELS)
        request_date = log_date - timedelta(days=rng.choice([0, 0, 0, 1, 3, -1]))
        start, end = _random_time_range(rng, request_date)
        prompt_tokens = rng.choice([0, 7, 120, 9000])
        completion_tokens = rng.choice([0, 0, 3, 450])
        rows.append(
            {
                "request_id": _random_id(rng, "r", 300),
                "log_date": log_date,
                "request_date": _random_nullable(rng, request_date),
                "session_id": _random_id(rng, "s", 120),
                "user_name": rng.choice(USERS),
                "model": model.split("/")[-1],
                "model_full": model,
                "cost_usd": rng.choices(
                    [None, 0.0, 0.1, 0.2, 0.3, 40.0], [9] * 5 + [1]
                )[0],
                "prompt_tokens": prompt_tokens,
                "completion_tokens": completion_tokens,
                "total_tokens": prompt_tokens
                + completion_tokens
                + rng.choice([0, 0, 0, 1]),
                "user_message_count": rng.randrange(4),
                "source_app": rng.choice(SOURCES),
                "cache_hit": rng.random() < 0.2,
                "start_time": start,
                "end_time": end,
                "duration_s": (end - start).total_seconds() if start and end else None,
            }
        )
    return rows + rng.choices(rows, k=count // 10) + [rows[0]] * (count // 3)


def _random_message(rng):
    role = rng.choice(["user", "user", "user", "assistant", "User", None])
    return _random_nullable(rng, {"role": role, "content": rng.choice(QUESTIONS)})


def _record(rng, record_id):
    start, end = _random_time_range(rng, rng.choice(RECORD_DAYS))
    messages = [_random_message(rng) for _ in range(rng.choice([0, 1, 1, 1, 3, 5]))]
    user = rng.choice([*USERS, ""])
    # Adjacent entries in USERS often share an API key alias, which links them transitively.
    alias = USERS[(USERS.index(user or "ada") + (rng.random() < 0.08)) % len(USERS)]
    fields = {
        "request_id": _random_id(rng, "r", 400),
        "session_id": _random_id(rng, "s", 12),
        "user_name": user,
        "model": rng.choice(["", *MODELS[:2]]),
        "spend": rng.choice([math.nan, 0.0, 0.25, 1.5]),
        "prompt_tokens": rng.randrange(50),
        "completion_tokens": rng.randrange(3),
        "total_tokens": rng.randrange(60),
        "request_tags": rng.choices(TAGS, k=rng.randrange(4)),
        "cache_hit": rng.random() < 0.2,
        "proxy_server_request": {"messages": _random_nullable(rng, messages)},
        "metadata": {"user_api_key_alias": rng.choice([alias, alias, "", None])},
    }
    nullable_fields = {
        name: _random_nullable(rng, value) for name, value in fields.items()
    }
    return nullable_fields | {
        "record_id": record_id,
        "start_time": start,
        "end_time": end,
    }


def _random_log_line(rng, day):
    def sample_value(valid, invalid=()):
        return rng.choice(invalid if invalid and rng.random() < 0.02 else valid)

    def sample_timestamp():
        time_of_day = rng.choice(CLOCK_TIMES)
        utc_offset = rng.choice(["", "Z", "+05:30", "-00:45"])
        return f"{day}{rng.choice('T ')}{time_of_day}{utc_offset}"

    token_choices = [12, 12, -2.9, "7", 1e3, *EMPTY_VALUES], [
        "12.0",
        "many",
        True,
        [1],
        2**63,
    ]
    message_choices = [[{"role": "user"}, {"role": "User"}, {}], *EMPTY_VALUES[1:]], [
        "hi",
        [None],
        {"a": 1},
    ]
    fields = {
        "request_id": sample_value([_random_id(rng, "r", 40)] * 20 + EMPTY_VALUES, [5]),
        "session_id": sample_value(
            [_random_id(rng, "s", 9)] * 20 + EMPTY_VALUES, [True]
        ),
        "user": sample_value(
            [*USERS, "line\u2028break", "0", "false", *EMPTY_VALUES], [["ada"]]
        ),
        "model": sample_value(MODELS + EMPTY_VALUES, [404]),
        "spend": sample_value(
            [0.25, 3, 9.5e-05, "0.5", "NaN", *EMPTY_VALUES], ["n/a", {"usd": 1}, True]
        ),
        "prompt_tokens": sample_value(*token_choices),
        "completion_tokens": sample_value(*token_choices),
        "total_tokens": sample_value(*token_choices),
        "startTime": sample_value(
            [sample_timestamp()] * 5 + [ABSENT, "", f"{day}?"], [None, 0, "2025-02-30"]
        ),
        "endTime": sample_value(
            [sample_timestamp()] * 5 + [None, 5, "pending", f"{day}T24:00:00"]
        ),
        "request_tags": sample_value(
            [rng.choices([*TAGS, 7, ["curl"]], k=3)] * 5 + ["curl", None]
        ),
        "cache_hit": sample_value(
            [True, False, "TRUE", "False", "None", 1, None, ABSENT]
        ),
        "proxy_server_request": sample_value(
            [{"messages": sample_value(*message_choices)}] * 5 + ["text", None, ABSENT]
        ),
        "User": sample_value([ABSENT, ABSENT, "other"]),
    }
    payload = {name: value for name, value in fields.items() if value is not ABSENT}
    return json.dumps(payload, ensure_ascii=rng.random() < 0.5)


def _lines(rng, file_specs):
    rows = []
    for run_id, day, count in file_specs:
        lines = [_random_log_line(rng, day) for _ in range(count)]
        lines += lines[:2] + (
            MALFORMED_LINES + ["{}"] if run_id % 2 and count else [" "]
        )
        rows += [
            (len(rows) + offset, run_id, day, line) for offset, line in enumerate(lines)
        ]
    return rng.sample(rows, len(rows))


def _random_run(rng, run_id):
    started_at = datetime.combine(rng.choice(FILE_DAYS), rng.choice(CLOCK_TIMES))
    requested_date = rng.choice([None, rng.choice(FILE_DAYS)])
    status = rng.choice([200, 200, 200, 200, 399, 400, None])
    return run_id, started_at, requested_date, rng.random() < 0.2, status


def _random_view(rng, view_id):
    start = rng.choice([*STORE_DAYS, date(1900, 1, 1)])
    end = rng.choice([None, date(2025, 3, 9), date(2025, 3, 31), date(2999, 1, 1)])
    sources = rng.choice(
        [None, [], [None], ["CURL"], ["curl", None, "curl"], SOURCES[:3]]
    )
    return view_id, start, end, sources
