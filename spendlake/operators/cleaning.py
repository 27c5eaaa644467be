"""Parse and validate raw log lines into typed requests.

Each line is classified as blank, valid or bad. Bad lines are tagged with the names of their invalid
fields instead of failing the load. All processing is row by row in the JVM, without a shuffle.
"""

from contextlib import AbstractContextManager
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendlake import schema
from spendlake.functions import labels, times
from spendlake.functions.json_values import JsonField
from spendlake.functions.messages import user_message_count
from spendlake.operators.parsing import (
    TEXT_FIELDS,
    TOKEN_FIELDS,
    field,
    with_parsed_fields,
)
from spendlake.sources.raw_archive import with_line_numbers
from spendlake.sources.scratch import staged

BLANK, BAD, VALID = "blank", "bad", "valid"

# Fields that are type-checked when set, in the order they appear in the rejection reasons.
_TYPED_FIELDS = {
    **dict.fromkeys(TEXT_FIELDS, JsonField.as_string),
    "spend": JsonField.as_double,
    **dict.fromkeys(TOKEN_FIELDS, JsonField.as_long),
}


def validate_lines(lines: DataFrame) -> DataFrame:
    """Validate and flatten every line of a batch or stream with a `line_text` column.

    Adds `status`, `reasons` for bad lines and, for valid records, the clean request columns
    along with the raw `start_text` and `tags`.
    """
    values, reasons, outputs = _validation_projections()
    validated = (
        with_parsed_fields(lines)
        .withColumns(values)
        .withColumns(reasons)
        .withColumns(outputs)
    )
    # The generator blocks predicate pushdown. Otherwise Catalyst would push a downstream filter
    # through the projections and duplicate the parsing in each of its conditions.
    return validated.select(*lines.columns, F.inline(F.array(F.struct(*outputs))))


def valid_records(validated: DataFrame) -> DataFrame:
    """Filter the output of `validate_lines` to valid records."""
    return validated.filter(F.col("status") == VALID)


def bad_lines(validated: DataFrame) -> DataFrame:
    """Return the `validate_lines` rows to quarantine, with line numbers if read from files."""
    return (
        with_line_numbers(validated)
        .filter(F.col("status") == BAD)
        .select(*schema.QUARANTINE.names)
    )


def is_blank() -> Column:
    """Match lines that are empty or contain only spaces and tabs."""
    return F.col("line_text").rlike(r"^[ \t]*\z")


def clean_requests(lines: DataFrame) -> DataFrame:
    """Return one clean request per valid record, dropping blank and bad lines."""
    return valid_records(validate_lines(lines)).select(*schema.REQUESTS.names)


def stage_validated_lines(lines: DataFrame) -> AbstractContextManager[DataFrame]:
    """Stage `validate_lines` output for reuse across writes. Only bad lines keep their text."""
    bad_line_text = F.when(F.col("status") == BAD, F.col("line_text"))
    validated = validate_lines(lines).withColumn("line_text", bad_line_text)
    return staged(validated.drop("start_text", "tags"))


def line_counts(validated: DataFrame, *keys: str) -> DataFrame:
    """Return `line_count`, `blank_lines`, `bad_lines` and `clean_rows`, grouped by `keys`."""
    status = F.col("status")
    return validated.groupBy(*keys).agg(
        F.count("*").alias("line_count"),
        F.count_if(status == BLANK).alias("blank_lines"),
        F.count_if(status == BAD).alias("bad_lines"),
        F.count_if(status == VALID).alias("clean_rows"),
    )


@cache
def _validation_projections() -> tuple[dict[str, Column], ...]:
    """Build the validation expressions. Cached, as rebuilding costs a second per micro-batch."""
    values = {
        f"{name}_value": parse(field(name)) for name, parse in _TYPED_FIELDS.items()
    } | {
        "request_date": times.parse_date_prefix(field("startTime").text),
        "start_time": times.parse_utc_timestamp(field("startTime").text),
        "end_time": times.parse_utc_timestamp(field("endTime").text),
    }
    return values, {"reasons": _rejection_reasons()}, _output_columns()


def _rejection_reasons() -> Column:
    violations = {
        name: F.isnull(f"{name}_value") & field(name).is_set() for name in _TYPED_FIELDS
    }
    start = field("startTime")
    violations["startTime"] = ~start.is_string() | (
        F.isnull("request_date") & start.is_set()
    )
    violations["messages"] = F.col("messages_are_no_list") | F.exists(
        "messages", F.isnull
    )
    invalid_fields = F.concat_ws(
        ",", *(F.when(cond, name) for name, cond in violations.items())
    )
    parse_error = F.when(~F.col("is_json"), "json").when(
        ~F.col("is_object"), "not_object"
    )
    return parse_error.otherwise(invalid_fields)


def _output_columns() -> dict[str, Column]:
    model_full = labels.or_unknown("model_value")
    passthrough_cols = ("reasons", "request_date", "start_time", "end_time", "tags")
    return {
        "status": F.when(F.col("reasons") == "", VALID)
        .when(is_blank(), BLANK)
        .otherwise(BAD),
        "request_id": labels.or_empty("request_id_value"),
        "session_id": labels.or_empty("session_id_value"),
        "user_name": labels.or_unknown("user_value"),
        "model": labels.model_name(model_full),
        "model_full": model_full,
        "cost_usd": F.nanvl(F.coalesce("spend_value", F.lit(0.0)), F.lit(None)),
        **{name: F.coalesce(f"{name}_value", F.lit(0)) for name in TOKEN_FIELDS},
        "user_message_count": user_message_count(F.col("messages.role")),
        "source_app": labels.source_app("tags"),
        "cache_hit": field("cache_hit").text.rlike(r"(?i)^true\z").eqNullSafe(True),
        "duration_s": times.seconds_between(F.col("start_time"), F.col("end_time")),
        "start_text": labels.or_empty(field("startTime").text),
        **{name: F.col(name) for name in passthrough_cols},
    }
