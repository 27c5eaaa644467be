"""Data quality checks on the logs: row-level issues, late data, schema drift and refetch diffs."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendlake.functions import json_values, labels
from spendlake.functions.measures import spend_or_zero, valid_duration, percent, total
from spendlake.operators import cleaning
from spendlake.operators.duplicates import has_request_id
from spendlake.operators.filters import has_session
from spendlake.operators.parsing import prepare_for_parsing
from spendlake.sources.days import distinct_log_dates, logged_on
from spendlake.sources.scratch import materialize


def _row_checks() -> dict[str, Column]:
    expected_tokens = F.try_add("prompt_tokens", "completion_tokens")
    return {
        "no_request_id": ~has_request_id(),
        "no_session": ~has_session(),
        "unknown_user": F.col("user_name") == labels.UNKNOWN,
        "unknown_model": F.col("model").isin("", labels.UNKNOWN),
        "no_date": F.col("request_date").isNull(),
        "no_cost": F.col("cost_usd").isNull(),
        "bad_duration": valid_duration().isNull(),
        "token_mismatch": ~F.col("total_tokens").eqNullSafe(expected_tokens),
    }


def audit_data_quality(requests: DataFrame) -> DataFrame:
    """Return the count and cost of cleaned rows that fail each quality check, per day."""

    def build_check_result(name: str, row_count: Column, cost: Column) -> Column:
        return F.struct(
            F.lit(name).alias("check_name"),
            row_count.alias("flagged_rows"),
            cost.alias("cost_usd"),
        )

    check_results = [
        build_check_result(
            name, F.count_if(is_flagged), total(F.when(is_flagged, F.col("cost_usd")))
        )
        for name, is_flagged in _row_checks().items()
    ]
    daily_df = requests.groupBy("log_date").agg(
        F.count("*").alias("day_rows"), F.array(*check_results).alias("findings")
    )
    # Pre-aggregate by day so that each id has at most one row per calendar day in the window.
    duplicates_df = (
        requests.filter(has_request_id())
        .groupBy("request_id", "log_date")
        .agg(F.count("*").alias("rows"), F.sum("cost_usd").alias("cost_usd"))
        .withColumn("copies", F.sum("rows").over(Window.partitionBy("request_id")))
        .filter(F.col("copies") > 1)
        .groupBy("log_date")
        .agg(
            build_check_result("repeated_id", F.sum("rows"), total("cost_usd")).alias(
                "repeats"
            )
        )
    )
    return (
        daily_df.join(duplicates_df, "log_date", "left")
        .select(
            "log_date",
            "day_rows",
            F.inline(F.array_append("findings", F.col("repeats"))),
        )
        .filter(F.col("flagged_rows") > 0)
        .withColumn("flagged_pct", percent("flagged_rows", "day_rows"))
        .select("log_date", "check_name", "flagged_rows", "flagged_pct", "cost_usd")
    )


def late_arrivals(requests: DataFrame) -> DataFrame:
    """Aggregate requests by request date and logging lag in days, with cumulative completeness."""
    lag = F.datediff("log_date", "request_date").cast("bigint")
    arrivals_df = (
        requests.filter(F.col("request_date").isNotNull())
        .groupBy("request_date", lag.alias("lag_days"))
        .agg(F.count("*").alias("requests"), total("cost_usd").alias("cost_usd"))
    )
    day_window = Window.partitionBy("request_date")
    running_count = F.sum("requests").over(day_window.orderBy("lag_days"))
    return arrivals_df.withColumn(
        "complete_pct", percent(running_count, F.sum("requests").over(day_window))
    )


def source_precedence(records: DataFrame) -> DataFrame:
    """Aggregate traffic by two source classifications: tag order and grader-tag precedence."""
    classified_df = records.select(
        labels.source_app("request_tags").alias("source_app"),
        labels.strict_source_app("request_tags").alias("strict_source"),
        spend_or_zero("spend").alias("cost_usd"),
    )
    return classified_df.groupBy("source_app", "strict_source").agg(
        F.count("*").alias("requests"), F.sum("cost_usd").alias("cost_usd")
    )


def reason_counts(quarantined_df: DataFrame) -> DataFrame:
    """Return the line count and date range per reason. A line counts toward all its reasons."""
    reasons_df = quarantined_df.select(
        "log_date", F.explode(F.split("reasons", ",")).alias("reason")
    )
    return reasons_df.groupBy("reason").agg(*_occurrence_aggregates())


def field_profile(lines: DataFrame) -> DataFrame:
    """Profile the frequency and date range of each top-level JSON field and type."""
    text = F.col("line_text")
    is_json = json_values.is_valid_wrapped_json(F.col("json"), text)
    fields = F.when(is_json, F.try_variant_get("json", "$[0]", "map<string, variant>"))
    field_types = F.map_entries(
        F.transform_values(fields, lambda _, value: json_values.json_type(value))
    )
    # Append a null sentinel entry to count the objects themselves in the same pass.
    entries = F.inline(F.array_append(field_types, None)).alias(
        "field_name", "json_type"
    )
    counts_df = materialize(
        prepare_for_parsing(lines)
        .withColumn("json", json_values.parse_wrapped_variant(text))
        .select("log_date", entries)
        .groupBy("field_name", "json_type")
        .agg(*_occurrence_aggregates())
    )
    object_count = (
        counts_df.filter(F.col("field_name").isNull()).select("line_count").scalar()
    )
    return counts_df.filter(F.col("field_name").isNotNull()).select(
        "field_name",
        "json_type",
        "line_count",
        percent("line_count", object_count).alias("share_pct"),
        "first_log_date",
        "last_log_date",
    )


def diff_refetched_lines(old_lines: DataFrame, new_lines: DataFrame) -> DataFrame:
    """Return the requests added, removed or changed in each new file versus that day's old file."""
    file_keys = ["run_id", "log_date"]
    # Small enough to broadcast: one row per calendar day.
    runs_df = F.broadcast(
        new_lines.groupBy("log_date").agg(F.collect_set("run_id").alias("runs"))
    )
    baseline_lines = old_lines.filter(logged_on(distinct_log_dates(new_lines)))
    old_df = (
        _latest_request_amounts(baseline_lines, ["log_date"], "old")
        .join(runs_df, "log_date")
        .select("request_id", "log_date", "old", F.explode("runs").alias("run_id"))
    )
    new_df = _latest_request_amounts(new_lines, file_keys, "new")
    change_type = (
        F.when(F.col("old").isNull(), "added")
        .when(F.col("new").isNull(), "removed")
        .otherwise("changed")
    )
    return (
        old_df.join(new_df, ["request_id", *file_keys], "full")
        .filter(~F.col("old").eqNullSafe(F.col("new")))
        .select(
            *file_keys,
            "request_id",
            change_type.alias("change_type"),
            F.col("old.cost_usd").alias("old_cost"),
            F.col("old.total_tokens").alias("old_tokens"),
            F.col("new.cost_usd").alias("new_cost"),
            F.col("new.total_tokens").alias("new_tokens"),
        )
    )


def _occurrence_aggregates() -> list[Column]:
    return [
        F.count("*").alias("line_count"),
        F.min("log_date").alias("first_log_date"),
        F.max("log_date").alias("last_log_date"),
    ]


def _latest_request_amounts(
    lines: DataFrame, file_keys: list[str], output_col: str
) -> DataFrame:
    """Return the cost and tokens from the last valid line for each request id in each file."""
    records = cleaning.valid_records(cleaning.validate_lines(lines)).filter(
        has_request_id()
    )
    amounts = F.max_by(F.struct("cost_usd", "total_tokens"), "line_id")
    return records.groupBy("request_id", *file_keys).agg(amounts.alias(output_col))
