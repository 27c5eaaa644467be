"""Judging and flattening log lines. Records and broken lines are made up for the tests."""

import json
import math
import re
from datetime import UTC, date, datetime

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from spendlake.operators import cleaning, quality
from tests.comparing import collect_dicts, collect_sorted_tuples
from tests.rows import DAY, line, lines, requests

EXPECTED_REJECTION_REASONS = {
    "not json": "json",
    '{"user": "ada"': "json",
    '{"a": 1} {}': "json",
    '{"a": 1} junk': "json",
    '{"a": 1},{}': "json",
    '{"a": 1}]': "json",
    '{"a": 1},1]': "json",
    '{"a": 1},{"seal": 1}]}': "json",
    '{"skipped": "\\x"}': "json",
    '{"skipped": [Infinity]}': "json",
    '{"a": 1,}': "json",
    "{'a': 1}": "json",
    '{"spend": NaN}': "json",
    '{"spend": 01}': "json",
    '{"user": "a\tb"}': "json",
    "\u00a0": "json",
    "null": "not_object",
    "[{}]": "not_object",
    '"{}"': "not_object",
    '{"model": 404}': "model",
    '{"model": 1e999}': "model",
    '{"user": true}': "user",
    '{"session_id": {"id": "s"}}': "session_id",
    '{"spend": "n/a"}': "spend",
    '{"spend": "Infinity"}': "spend",
    '{"spend": "1d"}': "spend",
    '{"spend": true}': "spend",
    '{"prompt_tokens": "12.0"}': "prompt_tokens",
    '{"prompt_tokens": "12\\n"}': "prompt_tokens",
    '{"total_tokens": 9223372036854775808}': "total_tokens",
    '{"total_tokens": 1e19}': "total_tokens",
    '{"startTime": null}': "startTime",
    '{"startTime": 0}': "startTime",
    '{"startTime": "2025-02-29T10:00:00"}': "startTime",
    '{"startTime": "2025-3-1T10:00:00"}': "startTime",
    '{"proxy_server_request": {"messages": [{"role": "user"}, 5]}}': "messages",
    '{"proxy_server_request": {"messages": [null]}}': "messages",
    '{"proxy_server_request": {"messages": [""]}}': "messages",
    '{"proxy_server_request": {"messages": "[]"}}': "messages",
    '{"startTime": "x", "spend": [1], "request_id": 7}': "request_id,spend,startTime",
}

EXPECTED_VALUES = {
    '{"spend": "0.2"}': {"cost_usd": 0.2},
    '{"spend": "NaN"}': {"cost_usd": None},
    '{"spend": {}, "total_tokens": [], "user": 0.0}': {
        "cost_usd": 0,
        "user_name": "unknown",
    },
    '{"prompt_tokens": 2.9, "total_tokens": -2.9}': {
        "prompt_tokens": 2,
        "total_tokens": -2,
    },
    '{"prompt_tokens": "7"}': {"prompt_tokens": 7, "total_tokens": 0},
    '{"completion_tokens": 1e2}': {"completion_tokens": 100},
    '{"total_tokens": 9223372036854775807}': {"total_tokens": 2**63 - 1},
    '{"user": 404, "user": "last"}': {"user_name": "last"},
    '{"user": "first", "user": null, "seal": "x", "misfit": 1}': {
        "user_name": "unknown"
    },
    '{"user": "[]", "model": "404"}': {"user_name": "[]", "model": "404"},
    '{"User": "other"}': {"user_name": "unknown"},
    '{"user": "0", "session_id": " s "}': {"user_name": "0", "session_id": " s "},
    '{"user": "a\u2028b"}': {"user_name": "a\u2028b"},
    '{"model": "a/b/c"}': {"model": "c", "model_full": "a/b/c"},
    '{"model": "a/"}': {"model": ""},
    '{"cache_hit": "False"}': {"cache_hit": False},
    '{"cache_hit": "tRUE"}': {"cache_hit": True},
    '{"cache_hit": 1}': {"cache_hit": False},
    '{"request_tags": ["python-httpx", "safemind"]}': {"source_app": "python-script"},
    '{"request_tags": ["claude-code/1.0", "CURL"]}': {"source_app": "unknown"},
    '{"request_tags": ["x", null, "curl Claude-Code"]}': {"source_app": "Claude-Code"},
    '{"request_tags": [["curl"], 7, "SAFEMIND"]}': {
        "source_app": "SafeMind",
        "tags": ["SAFEMIND"],
    },
    '{"request_tags": "curl"}': {"source_app": "unknown"},
    '{"proxy_server_request": "oops"}': {"user_message_count": 0},
    '{"startTime": "2025-03-10 later"}': {"request_date": DAY, "start_time": None},
    '{"startTime": "2025-03-10T00:00:00.1234567"}': {
        "request_date": DAY,
        "start_time": None,
    },
    '{"startTime": "2025-03-10T01:00:00+05:30", "endTime": "2025-03-09 19:29:58.75Z"}': {
        "request_date": DAY,
        "start_time": datetime(2025, 3, 9, 19, 30),
        "duration_s": -1.25,
    },
    ' {"endTime": "pending"}\t': {"end_time": None, "duration_s": None},
}


def check(spark, texts):
    rows = collect_dicts(cleaning.validate_lines(lines(spark, {DAY: texts})))
    return {row["line_text"]: row for row in rows}


@pytest.fixture(
    scope="module", params=["{", '{"startTime": "", '], ids=["exact", "typed"]
)
def checked(spark, request):
    """Return validated rows keyed by test case. The typed parsing path requires a start time."""
    cases = [*EXPECTED_REJECTION_REASONS, *EXPECTED_VALUES, "", " \t "]
    texts = {
        case: re.sub(r"^( ?)\{(?!\})", rf"\1{request.param}", case) for case in cases
    }
    rows = check(spark, list(texts.values()))
    return {case: rows[text] for case, text in texts.items()}


@pytest.mark.parametrize("text", EXPECTED_REJECTION_REASONS)
def test_invalid_line_reports_rejection_reasons(checked, text):
    assert (checked[text]["status"], checked[text]["reasons"]) == (
        cleaning.BAD,
        EXPECTED_REJECTION_REASONS[text],
    )


@pytest.mark.parametrize("text", EXPECTED_VALUES)
def test_valid_edge_case_record_is_cleaned(checked, text):
    expected = EXPECTED_VALUES[text] | {"status": cleaning.VALID}
    assert {name: checked[text][name] for name in expected} == expected


def test_blank_lines_contain_only_spaces_and_tabs(checked):
    blank_lines = {
        text for text, row in checked.items() if row["status"] == cleaning.BLANK
    }
    assert blank_lines == {"", " \t "}


def test_valid_record_is_flattened_to_one_typed_row(spark):
    roles = ["system", "user", "assistant", "user"]
    text = line(
        request_id="r-2",
        session_id="s-1",
        user="ada",
        model="aviary/wren-1",
        spend=0.0075,
        prompt_tokens=400,
        completion_tokens=50,
        total_tokens=451,
        startTime="2025-03-09T23:59:59",
        endTime="2025-03-10T00:00:02.5",
        request_tags=["project:x", "User-Agent: Claude-Code"],
        cache_hit=False,
        proxy_server_request={
            "messages": [{"role": role, "content": "hi"} for role in roles]
        },
    )
    clean_df = cleaning.clean_requests(lines(spark, {DAY: [text]}))
    assert clean_df.dtypes == requests(spark).dtypes
    assert collect_dicts(clean_df) == [
        {
            "request_id": "r-2",
            "log_date": DAY,
            "request_date": date(2025, 3, 9),
            "session_id": "s-1",
            "user_name": "ada",
            "model": "wren-1",
            "model_full": "aviary/wren-1",
            "cost_usd": 0.0075,
            "prompt_tokens": 400,
            "completion_tokens": 50,
            "total_tokens": 451,
            "user_message_count": 2,
            "source_app": "Claude-Code",
            "cache_hit": False,
            "start_time": datetime(2025, 3, 9, 23, 59, 59),
            "end_time": datetime(2025, 3, 10, 0, 0, 2, 500000),
            "duration_s": 3.5,
        }
    ]


def test_large_unused_values_do_not_affect_validation(spark):
    body = {"messages": [{"role": "user", "content": 'a "long" text\n' * 1_500_000}]}
    large_record = {"startTime": "", "user": "u" * 30_000, "proxy_server_request": body}
    texts = [
        line(**large_record, total_tokens=2),
        line(**large_record, total_tokens=2.9),
        f'{{"total_tokens": 2.9, "unused": {"7" * 1200}}}',
        f'{{"total_tokens": 2.9, "unused": {{"{"n" * 60_000}": 1}}}}',
        f'{{"unused": "{"n" * 60_000}\\x"}}',
    ]
    raw_df = lines(spark, {DAY: texts})
    validated_df = cleaning.validate_lines(raw_df).selectExpr(
        "*", "length(user_name) AS name_length"
    )
    assert collect_sorted_tuples(
        validated_df, "line_id", "reasons", "total_tokens", "name_length"
    )[:4] == [
        (1, "", 2, 30_000),
        (2, "", 2, 30_000),
        (3, "", 2, 7),
        (4, "", 2, 7),
    ]
    profile = collect_sorted_tuples(
        quality.field_profile(raw_df), "field_name", "line_count", "share_pct"
    )
    assert ("total_tokens", 4, 100.0) in profile


JSON_STRATEGY = st.recursive(
    st.none()
    | st.booleans()
    | st.integers(-(2**64), 2**64)
    | st.floats(-1e15, 1e15)
    | st.text("019.-+eNa x", max_size=4)
    | st.text(max_size=4),
    lambda children: st.lists(children, max_size=2)
    | st.dictionaries(st.just("role"), children),
    max_leaves=3,
)
TIMESTAMP_STRATEGY = st.builds(
    "{}{}".format,
    st.datetimes(datetime(1000, 1, 2), datetime(9999, 12, 30)),
    st.sampled_from(["", "Z", "+14:00", "-03:30", "-00:01", "z", "+0100", " "]),
)


def compute_expected_result(record):
    """Return a generated record's expected rejection reasons, or its cleaned values if valid."""
    user, spend, tokens, _, end = record.values()
    is_number = {name: type(value) in (int, float) for name, value in record.items()}
    is_decimal_string = isinstance(spend, str) and re.fullmatch(
        r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|NaN", spend, re.ASCII
    )
    is_integer_string = isinstance(tokens, str) and re.fullmatch(
        r"[+-]?\d+", tokens, re.ASCII
    )
    fits_int64 = (is_number["total_tokens"] or is_integer_string) and -(2**63) <= int(
        tokens
    ) < 2**63
    field_validity = {
        "user": isinstance(user, str),
        "spend": is_number["spend"] or is_decimal_string,
        "total_tokens": fits_int64,
    }
    if reasons := [
        name
        for name, is_valid in field_validity.items()
        if record[name] and not is_valid
    ]:
        return {"reasons": ",".join(reasons)}

    end_time = (
        None if end.endswith(("z", "+0100", " ")) else datetime.fromisoformat(end)
    )
    if end_time and end_time.tzinfo:
        end_time = end_time.astimezone(UTC).replace(tzinfo=None)
    cost = float(spend or 0)
    return {
        "reasons": "",
        "user_name": user or "unknown",
        "cost_usd": None if math.isnan(cost) else cost,
        "total_tokens": int(tokens or 0),
        "end_time": end_time,
    }


@settings(
    max_examples=8,
    deadline=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
@given(st.lists(st.tuples(JSON_STRATEGY, TIMESTAMP_STRATEGY), min_size=60, max_size=60))
def test_validation_matches_reference_for_arbitrary_json(spark, cases):
    defaults = {"user": "ada", "spend": 1, "total_tokens": 1}
    records = [
        defaults | {name: value, "startTime": "", "endTime": end}
        for value, end in cases
        for name in defaults
    ]
    actual = check(spark, [json.dumps(record) for record in records])
    for record in records:
        expected = compute_expected_result(record)
        assert {name: actual[json.dumps(record)][name] for name in expected} == expected
