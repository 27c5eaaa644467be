"""Schemas of the tables that the library reads and writes."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _struct(*base_fields: StructField, **columns: DataType) -> StructType:
    return StructType(
        [*base_fields, *(StructField(name, dtype) for name, dtype in columns.items())]
    )


# One line of a fetched JSON Lines file. `line_id` increases within a file.
LOG_LINES = _struct(
    line_id=LongType(),
    run_id=LongType(),
    log_date=DateType(),
    line_text=StringType(),
)

# One request. `log_date` is the date of its source file; `request_date` is the date the request
# was made. Timestamps are UTC.
REQUESTS = _struct(
    request_id=StringType(),
    log_date=DateType(),
    request_date=DateType(),
    session_id=StringType(),
    user_name=StringType(),
    model=StringType(),
    model_full=StringType(),
    cost_usd=DoubleType(),
    prompt_tokens=LongType(),
    completion_tokens=LongType(),
    total_tokens=LongType(),
    user_message_count=LongType(),
    source_app=StringType(),
    cache_hit=BooleanType(),
    start_time=TimestampNTZType(),
    end_time=TimestampNTZType(),
    duration_s=DoubleType(),
)
REQUESTS_WITH_TURNS = _struct(*REQUESTS, turns=LongType())
REQUESTS_WITH_COPIES = _struct(*REQUESTS, copies=LongType())
REQUESTS_WITH_OUTCOME = _struct(*REQUESTS, outcome=StringType())

# A rejected line, stored unchanged, with comma-separated rejection reasons.
QUARANTINE = _struct(
    line_id=LongType(),
    log_date=DateType(),
    line_text=StringType(),
    reasons=StringType(),
)

# One attempt to fetch a day's file from the log server.
FETCH_RUNS = _struct(
    run_id=LongType(),
    started_at=TimestampNTZType(),
    requested_date=DateType(),
    past_due=BooleanType(),
    http_status=IntegerType(),
)

# A typed but uncleaned record with its message history. All fields except `record_id` may be null.
RECORDS = _struct(
    record_id=LongType(),
    request_id=StringType(),
    session_id=StringType(),
    user_name=StringType(),
    model=StringType(),
    spend=DoubleType(),
    prompt_tokens=LongType(),
    completion_tokens=LongType(),
    total_tokens=LongType(),
    start_time=TimestampNTZType(),
    end_time=TimestampNTZType(),
    request_tags=ArrayType(StringType()),
    cache_hit=BooleanType(),
    proxy_server_request=_struct(
        model=StringType(),
        messages=ArrayType(_struct(role=StringType(), content=StringType())),
    ),
    metadata=_struct(
        user_api_key_alias=StringType(),
        headers=_struct(user_agent=StringType(), host=StringType()),
    ),
)

# The date range and source filters selected by a dashboard user.
VIEWS = _struct(
    view_id=LongType(),
    start_date=DateType(),
    end_date=DateType(),
    sources=ArrayType(StringType()),
)

# The task an annotator assigned to a session's first question; null if undetermined.
TASK_LABELS = _struct(label_id=LongType(), session_id=StringType(), task=StringType())

# One warehouse dimension member, with its surrogate key and the load that first inserted it.
MEMBERS = _struct(
    member_name=StringType(), member_key=LongType(), first_load=LongType()
)

# One metric on a dashboard panel.
FIGURES = _struct(panel=StringType(), label=StringType(), amount=DoubleType())
