"""Builders for small inputs. All names, ids and chat turns are made up for the tests."""

import json
from datetime import date, datetime, timedelta

import pyarrow as pa
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from spendlake import schema

DAY = date(2025, 3, 10)
NOON = datetime(2025, 3, 10, 12)

_DEFAULT_REQUEST = {
    "request_id": "r",
    "log_date": DAY,
    "request_date": DAY,
    "session_id": "s",
    "user_name": "ada",
    "model": "wren-1",
    "model_full": "aviary/wren-1",
    "cost_usd": 1.0,
    "prompt_tokens": 10,
    "completion_tokens": 5,
    "total_tokens": 15,
    "user_message_count": 1,
    "source_app": "curl",
    "cache_hit": False,
    "start_time": NOON,
    "end_time": NOON + timedelta(seconds=2),
    "duration_s": 2.0,
}


def day(offset):
    return DAY + timedelta(days=offset)


def at(seconds):
    return NOON + timedelta(seconds=seconds)


def make_arrow_table(table_schema, rows):
    """Build an Arrow table from tuples or dicts. Columns missing from a dict are null."""
    row_dicts = [
        row if isinstance(row, dict) else dict(zip(table_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(row_dicts, to_arrow_schema(table_schema))


def frame(spark, table_schema, rows):
    table_schema = (
        StructType.fromDDL(table_schema)
        if isinstance(table_schema, str)
        else table_schema
    )
    return spark.createDataFrame(make_arrow_table(table_schema, rows), table_schema)


def requests(spark, *overrides):
    """Build a DataFrame with one cleaned request per dict, overriding the default values."""
    return frame(
        spark, schema.REQUESTS, [_DEFAULT_REQUEST | override for override in overrides]
    )


def history(*questions):
    """Build a request body with an assistant reply after every question except the last."""
    turns = []
    for question in questions:
        turns += [
            {"role": "user", "content": question},
            {"role": "assistant", "content": "ok"},
        ]
    return {"proxy_server_request": {"messages": turns[:-1]}}


def records(spark, *overrides):
    """Build raw records that default to one user and session, a minute apart, with IDs from 1."""
    defaults = {"session_id": "s", "user_name": "ada", "model": "wren-1", "spend": 1.0}
    rows = [
        defaults | {"record_id": record_id, "start_time": at(60 * record_id)} | override
        for record_id, override in enumerate(overrides, 1)
    ]
    return frame(spark, schema.RECORDS, rows)


def line(**fields):
    return json.dumps(fields, ensure_ascii=False)


def lines(spark, lines_by_date, run_id=1):
    """Build a DataFrame of log lines, numbered from 1, from a mapping of log date to raw lines."""
    entries = [
        (log_date, text)
        for log_date, raw_lines in lines_by_date.items()
        for text in raw_lines
    ]
    rows = [(line_id, run_id, *entry) for line_id, entry in enumerate(entries, 1)]
    return frame(spark, schema.LOG_LINES, rows)
