"""Gateway load metrics: latency percentiles, peak concurrency and traffic by hour of the week."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendlake.functions.measures import valid_duration, total
from spendlake.functions.times import time_bucket_index
from spendlake.operators.summaries import global_window
from spendlake.sources.scratch import materialize

PERCENTILES = {"p50_s": 0.5, "p95_s": 0.95, "p99_s": 0.99}

# Log-scale bins: 1 ms wide for short durations and 0.1% of the duration for long ones.
_BINS_PER_LOG_UNIT = 1000


def latency_percentiles(requests: DataFrame) -> DataFrame:
    """Compute exact, interpolated latency percentiles by model and cache hit status.

    Spark's built-in exact `percentile` holds all of a group's values in one task. Instead, a first
    scan builds a fine-grained histogram, and a second ranks only the distinct durations in the few
    bins that contain a target rank. Neither scan shuffles the requests.
    """
    keys = ["model", "cache_hit"]
    bin_index = F.floor(F.log1p("duration_s") * _BINS_PER_LOG_UNIT).alias("bin")
    durations = requests.filter(F.col("duration_s") >= 0).select(
        *keys, "duration_s", bin_index
    )
    quantiles = {**PERCENTILES, "max_s": 1.0}
    positions = {name: (F.col("requests") - 1) * q for name, q in quantiles.items()}

    group_window = Window.partitionBy(*keys)
    bins = durations.groupBy(*keys, "bin").count()
    bins = bins.withColumns(
        {
            "requests": F.sum("count").over(group_window),
            "before": F.sum("count").over(group_window.orderBy("bin")) - F.col("count"),
        }
    )
    has_target_rank = F.exists(
        F.array(*positions.values()),
        lambda pos: (pos > F.col("before") - 1)
        & (pos < F.col("before") + F.col("count")),
    )
    target_bins = materialize(bins.filter(has_target_rank).drop("count"))

    bin_window = Window.partitionBy(*keys, "bin").orderBy("duration_s")
    ranked = (
        durations.join(target_bins, [*keys, "bin"])
        .groupBy(*target_bins.columns, "duration_s")
        .count()
        .withColumn("through", F.col("before") + F.sum("count").over(bin_window))
    )

    def duration_at(rank: Column) -> Column:
        return F.min(F.when(F.col("through") > rank, F.col("duration_s")))

    def interpolate(position: Column) -> Column:
        lower = duration_at(F.floor(position))
        upper = duration_at(F.ceil(position))
        return lower + (upper - lower) * (position - F.floor(position))

    percentile_cols = [
        interpolate(position).alias(name) for name, position in positions.items()
    ]
    return ranked.groupBy(*keys, "requests").agg(*percentile_cols)


def peak_concurrency(requests: DataFrame) -> DataFrame:
    """Return each day's peak number of concurrent requests and when it was first reached.

    Uses a sweep line: starts count +1 and ends -1, so the running sum is the concurrency. The sum
    is taken within each minute, which bounds the partition size, and then across minutes. A
    zero-delta event at midnight captures a peak carried over from the previous day.
    """

    def make_event(timestamp: Column, delta: int) -> Column:
        return F.struct(timestamp.alias("instant"), F.lit(delta).alias("change"))

    def peak_aggs(concurrency: Column) -> list[Column]:
        peak_time = F.min_by("instant", F.struct(-concurrency, "instant"))
        return [F.max(concurrency).alias("level"), peak_time.alias("instant")]

    start = F.col("start_time")
    end = F.col("end_time")
    midnight = start.cast("date").cast("timestamp_ntz")
    per_minute = (
        requests.filter(end > start)
        .select(
            F.inline(
                F.array(
                    make_event(start, 1), make_event(end, -1), make_event(midnight, 0)
                )
            )
        )
        .groupBy("instant")
        .agg(
            F.sum("change").alias("change"),
            F.count_if(F.col("change") > 0).alias("started"),
        )
        .withColumn("minute", time_bucket_index(F.col("instant"), timedelta(minutes=1)))
        .withColumn(
            "rise",
            F.sum("change").over(Window.partitionBy("minute").orderBy("instant")),
        )
        .groupBy("minute")
        .agg(
            *(F.sum(name).alias(name) for name in ("change", "started")),
            *peak_aggs(F.col("rise"))
        )
    )
    carryover = F.sum("change").over(global_window().orderBy("minute")) - F.col(
        "change"
    )
    return (
        per_minute.withColumn("in_flight", carryover + F.col("level"))
        .groupBy(F.col("instant").cast("date").alias("utc_date"))
        .agg(F.sum("started").alias("started"), *peak_aggs(F.col("in_flight")))
        .filter(F.col("started") > 0)
        .withColumnsRenamed({"level": "peak_requests", "instant": "peak_time"})
    )


def hourly_profile(requests: DataFrame) -> DataFrame:
    """Aggregate requests, users, cost and latency for all 168 hours of the week (Monday = 1)."""
    hourly_stats = (
        requests.filter(F.col("start_time").isNotNull())
        .groupBy((F.weekday("start_time") * 24 + F.hour("start_time")).alias("id"))
        .agg(
            F.count("*").alias("requests"),
            F.count_distinct("user_name").alias("users"),
            total("cost_usd").alias("cost_usd"),
            F.avg(valid_duration()).alias("avg_duration_s"),
        )
    )
    fill_cols = ["requests", "users", "cost_usd"]
    return (
        requests.sparkSession.range(7 * 24, numPartitions=1)
        .join(hourly_stats, "id", "left")
        .fillna(0, fill_cols)
        .selectExpr(
            "id DIV 24 + 1 AS weekday_number",
            "id % 24 AS hour_of_day",
            *fill_cols,
            "avg_duration_s"
        )
    )
