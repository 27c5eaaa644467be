"""Parse record fields from log lines, preserving their original JSON types.

A typed `from_json` is the cheap way to parse a line, as it skips the message contents that make up
most of it. But it cannot distinguish `404` from `"404"`, or null from a missing field, so its
result is used only where neither distinction matters. The remaining lines, a few percent, are
parsed again as VARIANT, which preserves types but costs more than twice as much.
"""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendlake.functions import json_values
from spendlake.functions.json_values import JsonField
from spendlake.functions.messages import MESSAGES

TEXT_FIELDS = ("request_id", "session_id", "user", "model")
TOKEN_FIELDS = ("prompt_tokens", "completion_tokens", "total_tokens")
_FIELDS = (*TEXT_FIELDS, "spend", *TOKEN_FIELDS, "startTime", "endTime", "cache_hit")

_ROLES = "array<struct<role string>>"
# Matches non-string values as a typed parse renders them, at the start of any line of the text.
_MAYBE_NON_STRING_PATTERN = r'(?m)^(?:[\[{"]|(?:true|false|[-+.\deE]+)$)'


def field(name: str) -> JsonField:
    """Reference a scalar record field in a DataFrame returned by `with_parsed_fields`."""
    return JsonField(F.col(f"{name}_kind"), F.col(f"{name}_text"))


def prepare_for_parsing(lines: DataFrame) -> DataFrame:
    """Configure the session and repartition a few small or gzipped files across all cores."""
    spark = lines.sparkSession
    # Make VARIANT keep the last value of a duplicate key, as a typed parse does. Spark reads this
    # setting at execution time, so it has to stay set.
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    parallelism = spark.sparkContext.defaultParallelism
    if lines.isStreaming or lines.rdd.getNumPartitions() * 2 >= parallelism:
        return lines
    return lines.repartition(parallelism)


def with_parsed_fields(lines: DataFrame, *, is_ready: bool = False) -> DataFrame:
    """Parse `line_text` and add the columns that `field` references, plus those below.

    `is_json` and `is_object` flag valid JSON and JSON objects. `tags` holds the string elements of
    the tag list. `messages` has a role for each object in the message list and null for any other
    element; `messages_are_no_list` is true if the list is set but is not an array. Set `is_ready`
    if the input came from `prepare_for_parsing`, to preserve its partitioning.
    """
    lines = lines if is_ready else prepare_for_parsing(lines)
    for projection in _parsing_projections():
        lines = lines.withColumns(projection)
    return lines


@cache
def _parsing_projections() -> list[dict[str, Column]]:
    """Return projections to apply in sequence, so that each column is computed once per line."""
    text = F.col("line_text")
    is_unambiguous = F.col("is_plain")
    string_schema, variant_schema = (
        ", ".join(
            [
                *(f"`{name}` {data_type}" for name in _FIELDS),
                f"request_tags array<{data_type}>",
            ]
        )
        for data_type in ("string", "variant")
    )
    typed_schema = f"{string_schema}, proxy_server_request struct<messages {_ROLES}>"
    variant_messages = F.try_variant_get("json", f"$[0].{MESSAGES}", _ROLES)
    return [
        {"sealed": json_values.parse_wrapped_struct(text, typed_schema)},
        {"typed": json_values.unwrap_struct(F.col("sealed"), text)},
        {"is_plain": _is_type_unambiguous(F.col("typed"))},
        {
            "json": F.when(
                ~is_unambiguous,
                json_values.parse_wrapped_variant(text, [*_FIELDS, "request_tags"]),
            )
        },
        {
            "is_json": is_unambiguous
            | json_values.is_valid_wrapped_json(F.col("json"), text),
            "exact": F.try_variant_get("json", "$[0]", variant_schema),
            "messages": F.when(is_unambiguous, F.col(f"typed.{MESSAGES}")).otherwise(
                variant_messages
            ),
        },
        _select_parsed_columns(is_unambiguous, F.col("typed"), F.col("exact")),
    ]


def _is_type_unambiguous(typed_record: Column) -> Column:
    """Check whether every field would mean the same if it had been written as a string."""
    string_cols = [
        typed_record[name] for name in (*TEXT_FIELDS, "startTime", "request_tags")
    ]
    token_cols = [typed_record[name] for name in TOKEN_FIELDS]
    return (
        typed_record["startTime"].isNotNull()
        & ~F.concat_ws("\n", *string_cols).rlike(_MAYBE_NON_STRING_PATTERN)
        & F.concat_ws("", *token_cols).rlike(r"^\d*\z")
        & F.concat_ws("", typed_record["spend"]).rlike(r"^[-+.\deE]*\z")
    )


def _select_parsed_columns(
    is_unambiguous: Column, typed_record: Column, variant_record: Column
) -> dict[str, Column]:
    messages_field = JsonField.of(
        F.try_variant_get("json", f"$[0].{MESSAGES}", "variant")
    )
    string_tags = F.filter(
        variant_record["request_tags"], lambda tag: JsonField.of(tag).is_string()
    )
    typed_tags = F.when(is_unambiguous, F.array_compact(typed_record["request_tags"]))
    columns = {
        "is_object": is_unambiguous | variant_record.isNotNull(),
        "tags": typed_tags.otherwise(string_tags.cast("array<string>")),
        "messages_are_no_list": F.isnull("messages") & messages_field.is_set(),
    }
    for name in _FIELDS:
        variant_field = JsonField.of(variant_record[name])
        columns[f"{name}_kind"] = F.when(is_unambiguous, json_values.STRING).otherwise(
            variant_field.kind
        )
        columns[f"{name}_text"] = F.when(is_unambiguous, typed_record[name]).otherwise(
            variant_field.text
        )
    return columns
