"""Session-level analytics. A session consists of all requests that share a session id.

A session's `turns` is its request count. It differs from `user_message_count`, which counts the
user messages in one request and so changes as the included history grows or is truncated.
Turns are counted before filtering by source or model, so those filters never affect them.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from spendlake.functions.measures import percent, total
from spendlake.functions.times import time_bucket_index
from spendlake.operators.filters import for_models, from_sources, has_session
from spendlake.operators.group_sizes import with_group_size
from spendlake.operators.ordered import nulls_last, with_window_columns
from spendlake.operators.overview import selected_total_aggregates
from spendlake.operators.summaries import global_window
from spendlake.sources.scratch import materialize

MAX_SHORT_SESSION_TURNS = 5
_BUCKETS_PER_DAY = 1024
_COPIES_PER_RUN = 10_000

SUMMARY_COLUMNS = (
    "request_date",
    "user_name",
    "model",
    "total_tokens",
    "cost_usd",
    "turns",
    "session_id",
)
RECORD_COLUMNS = (
    "request_date",
    "user_name",
    "model",
    "cost_usd",
    "prompt_tokens",
    "completion_tokens",
    "turns",
    "source_app",
    "cache_hit",
    "duration_s",
    "session_id",
)


def with_turns(requests: DataFrame, per_day: bool = False) -> DataFrame:
    """Add the session's `turns` to each request, counted over all rows or per log date."""
    keys = ["log_date", "session_id"] if per_day else ["session_id"]
    return with_group_size(requests, keys, "turns")


def session_summary(
    requests: DataFrame, sources: Sequence[str], models: Sequence[str] = ()
) -> DataFrame:
    """Return one row per session that has a request matching the source and model filters.

    `turns` covers the whole session. The other metrics cover only matching requests: the
    `selected_total_aggregates`, input and output tokens, `fastest` and `slowest` response times
    and first `source_app`. Spark prunes any aggregates the caller does not use.
    """
    is_selected = from_sources(sources) & for_models(models)
    aggregates = [
        F.count("*").alias("turns"),
        *selected_total_aggregates(is_selected),
        F.sum(F.when(is_selected, F.col("prompt_tokens"))).alias("prompt_tokens"),
        F.sum(F.when(is_selected, F.col("completion_tokens"))).alias(
            "completion_tokens"
        ),
        F.min(F.when(is_selected, F.col("duration_s"))).alias("fastest"),
        F.max(F.when(is_selected, F.col("duration_s"))).alias("slowest"),
        _earliest_value("source_app", is_selected).alias("source_app"),
    ]
    return requests.groupBy("session_id").agg(*aggregates).filter(F.col("requests") > 0)


def filter_requests(
    requests: DataFrame,
    sources: Sequence[str] = (),
    models: Sequence[str] = (),
    turn_range: tuple[int, int] | None = None,
) -> DataFrame:
    """Filter requests by source, model and inclusive turn range, and select `SUMMARY_COLUMNS`."""
    condition = from_sources(sources) & for_models(models)
    if turn_range:
        condition &= F.col("turns").between(*turn_range)
    return with_turns(requests).filter(condition).select(*SUMMARY_COLUMNS)


def build_record_table(selected_df: DataFrame, summary_df: DataFrame) -> DataFrame:
    """Add turns from a materialized `session_summary` to requests and number them newest first.

    Order within a day is arbitrary, so each day's rows are hashed into buckets. A row's `position`
    is its row number within its bucket plus the size of all earlier buckets. Identical rows are
    run-length encoded with a capped run length to avoid skew. The requests are read once.
    """
    copies = F.col("count")
    run_offset = F.col("skipped")
    run_starts = F.sequence(F.lit(0), copies - 1, F.lit(_COPIES_PER_RUN))
    runs_df = (
        selected_df.join(summary_df.select("session_id", "turns"), "session_id")
        # Grouping by a struct forces a separate shuffle, which lets Spark split a skewed session
        # in the join.
        .groupBy(F.struct(*RECORD_COLUMNS).alias("record"))
        .count()
        .withColumn("skipped", F.explode(run_starts))
        .select(
            "record",
            F.struct("record.request_date").alias("day"),
            F.pmod(F.xxhash64("record", run_offset), F.lit(_BUCKETS_PER_DAY)).alias(
                "lane"
            ),
            F.least(copies - run_offset, F.lit(_COPIES_PER_RUN)).alias("rows"),
        )
    )

    def count_preceding_rows(window: WindowSpec) -> Column:
        return F.sum("rows").over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        ) - F.col("rows")

    buckets_df = runs_df.groupBy("day", "lane").agg(F.sum("rows").alias("rows"))
    daily_df = buckets_df.groupBy("day").agg(F.sum("rows").alias("rows"))
    daily_df = daily_df.select(
        "day",
        count_preceding_rows(global_window().orderBy(F.desc("day"))).alias("newer"),
    )
    bucket_offset = F.col("newer") + count_preceding_rows(
        Window.partitionBy("day").orderBy("lane")
    )
    offsets_df = buckets_df.join(daily_df, "day").select(
        "day", "lane", bucket_offset.alias("before")
    )

    first_position = (
        F.col("before")
        + count_preceding_rows(Window.partitionBy("before").orderBy("lane"))
        + 1
    )
    positions = F.sequence("first", F.col("first") + F.col("rows") - 1)
    return (
        runs_df.join(offsets_df, ["day", "lane"])
        .repartitionByRange("before")
        .withColumn("first", first_position)
        .select(F.explode(positions).alias("position"), "record.*")
        .sortWithinPartitions("position")
    )


def session_points(summary_df: DataFrame) -> DataFrame:
    """Select the data points for the cost per session chart from a `session_summary`."""
    cost = F.coalesce("cost_usd", F.lit(0.0)).alias("total_cost")
    return summary_df.select("session_id", cost, "turns", "source_app")


def sample_points(points_df: DataFrame, max_per_source: int, seed: int) -> DataFrame:
    """Sample `session_points` uniformly within each source, deterministically for a given seed.

    The points with the smallest hashes are selected. Spark applies that limit in every task before
    the shuffle, so no single task has to collect all of a source's points.
    """
    points_df = materialize(points_df)
    sample_window = Window.partitionBy("source_app").orderBy(
        F.xxhash64(F.lit(seed), "session_id"), "session_id"
    )
    ranked_df = points_df.withColumn("slot", F.row_number().over(sample_window))
    counts_df = points_df.groupBy("source_app").agg(
        F.count("*").alias("source_sessions")
    )
    return (
        ranked_df.filter(F.col("slot") <= max_per_source)
        .join(counts_df, "source_app")
        .withColumn("slot", F.col("slot").cast("bigint"))
        .select(
            "source_app", "slot", "source_sessions", "session_id", "turns", "total_cost"
        )
    )


def session_tokens(requests: DataFrame) -> DataFrame:
    """Return each session's input and output token totals, and the input percentage."""
    totals_df = requests.groupBy("session_id").agg(
        F.count("*").alias("requests"),
        F.sum("prompt_tokens").alias("prompt_tokens"),
        F.sum("completion_tokens").alias("completion_tokens"),
    )
    total_tokens = F.col("prompt_tokens") + F.col("completion_tokens")
    return totals_df.withColumn("prompt_pct", percent("prompt_tokens", total_tokens))


def find_multi_day_sessions(requests: DataFrame) -> DataFrame:
    """Return sessions that span multiple log dates, with daily, cumulative and total turns."""
    # After aggregation, a session has at most one row per calendar day.
    daily_df = requests.groupBy("session_id", "log_date").agg(
        F.count("*").alias("day_turns")
    )
    running_window = Window.partitionBy("session_id").orderBy("log_date")
    session_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return daily_df.select(
        "*",
        F.sum("day_turns").over(running_window).alias("turns_so_far"),
        F.sum("day_turns").over(session_window).alias("turns"),
        F.row_number().over(running_window).cast("bigint").alias("day_number"),
    ).filter(F.col("day_turns") < F.col("turns"))


def turn_definition_gap(requests: DataFrame) -> DataFrame:
    """Compare each session's turns with its first and maximum `user_message_count`."""
    sessions_df = requests.groupBy("session_id").agg(
        F.count("*").alias("turns"),
        _earliest_value("user_message_count", F.lit(True)).alias("first_user_messages"),
        F.max("user_message_count").alias("max_user_messages"),
    )
    return sessions_df.select(
        "*",
        (F.col("turns") - F.col("first_user_messages")).alias("first_gap"),
        (F.col("turns") - F.col("max_user_messages")).alias("max_gap"),
    )


def usage_by_turn_band(requests: DataFrame) -> DataFrame:
    """Return mean tokens and cost per power-of-two turn band: 1, 2 to 3, 4 to 7 and so on."""
    metric_cols = ["prompt_tokens", "completion_tokens", "cost_usd"]
    turns_df = requests.filter(has_session()).select(
        "session_id", "start_time", "request_id", *metric_cols
    )
    numbered_df = with_window_columns(
        turns_df.fillna({"cost_usd": 0.0}),
        ["session_id"],
        [*nulls_last("start_time"), "request_id", *metric_cols],
        running={"turn": F.lit(1)},
    )
    banded_df = numbered_df.withColumn(
        "turn_band", F.expr("shiftleft(1L, length(bin(turn)) - 1)")
    )
    return banded_df.groupBy("turn_band").agg(
        F.count("*").alias("requests"),
        # Each session in a band has exactly one request at the band's lower bound.
        F.count_if(F.col("turn") == F.col("turn_band")).alias("sessions"),
        *(F.avg(name).alias(f"avg_{name}") for name in metric_cols),
    )


def model_switches(requests: DataFrame) -> DataFrame:
    """Count model transitions between consecutive requests in a session."""
    timestamped_df = requests.filter(has_session() & F.col("start_time").isNotNull())
    transitions_df = with_window_columns(
        timestamped_df.select(
            "session_id", "start_time", "request_id", F.col("model").alias("to_model")
        ),
        ["session_id"],
        ["start_time", "request_id", "to_model"],
        previous={"from_model": F.col("to_model")},
    )
    switches_df = (
        transitions_df.filter(F.col("from_model") != F.col("to_model"))
        .groupBy("from_model", "to_model")
        .agg(
            F.count("*").alias("switches"),
            F.count_distinct("session_id").alias("sessions"),
        )
    )
    outgoing_switches = F.sum("switches").over(Window.partitionBy("from_model"))
    return switches_df.withColumn("share_pct", percent("switches", outgoing_switches))


def infer_sessions(
    requests: DataFrame, idle_timeout: timedelta = timedelta(minutes=30)
) -> DataFrame:
    """Sessionize requests that have no session id, per user and source.

    A gap longer than `idle_timeout` starts a new session. No such gap fits in a time bucket of that
    length, so requests are pre-aggregated by bucket. The window's rows per user are then bounded by
    the time range rather than the request volume.
    """
    unassigned_df = requests.filter(~has_session() & F.col("start_time").isNotNull())
    time_bucket = time_bucket_index(F.col("start_time"), idle_timeout)
    buckets_df = unassigned_df.groupBy("user_name", "source_app", time_bucket).agg(
        F.min("start_time").alias("first_start"),
        F.max("start_time").alias("last_start"),
        F.count("*").alias("turns"),
        F.sum("cost_usd").alias("cost_usd"),
    )
    window = Window.partitionBy("user_name", "source_app").orderBy("first_start")
    exceeds_timeout = F.col("first_start") - F.lag("last_start").over(window) > F.lit(
        idle_timeout
    )
    return (
        buckets_df.withColumn("paused", exceeds_timeout)
        .withColumn("session", F.count_if("paused").over(window))
        .groupBy("user_name", "source_app", "session")
        .agg(
            F.min("first_start").alias("first_start"),
            F.max("last_start").alias("last_start"),
            F.sum("turns").alias("turns"),
            total("cost_usd").alias("cost_usd"),
        )
        .drop("session")
    )


def conversation_styles(requests: DataFrame, sources: Sequence[str]) -> DataFrame:
    """Count each user's single-turn, short and long sessions, and identify the majority style."""
    session_users_df = (
        requests.filter(has_session())
        .groupBy("session_id", "user_name")
        .agg(
            F.count("*").alias("requests"),
            F.bool_or(from_sources(sources)).alias("selected"),
        )
    )
    style_conditions = {
        "single": F.col("turns") == 1,
        "short": F.col("turns").between(2, MAX_SHORT_SESSION_TURNS),
        "long": F.col("turns") > MAX_SHORT_SESSION_TURNS,
    }
    counts = {
        style: F.count_if(condition) for style, condition in style_conditions.items()
    }
    majority_cases = [
        F.when(count * 2 > F.count("*"), style) for style, count in counts.items()
    ]
    return (
        with_group_size(
            materialize(session_users_df),
            ["session_id"],
            "turns",
            weight=F.col("requests"),
        )
        .filter("selected")
        .groupBy("user_name")
        .agg(
            *(count.alias(f"{style}_sessions") for style, count in counts.items()),
            F.coalesce(*majority_cases, F.lit("varies")).alias("usual_style"),
        )
    )


def _earliest_value(name: str, condition: Column) -> Column:
    """Return an aggregate for the column's value in the earliest row matching `condition`."""
    sort_key = F.struct("log_date", *nulls_last("start_time"), "request_id", name)
    return F.min(F.when(condition, sort_key))[name]
