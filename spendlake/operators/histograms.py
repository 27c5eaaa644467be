"""Histograms of session lengths and response times, with human-readable bin widths."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendlake.functions.measures import bin_width
from spendlake.operators.summaries import global_window

BINS = 20
RESPONSE_BIN_COLUMNS = ("bin_index", "cache_hit", "bin_width")


def sessions_by_turns(sessions: DataFrame) -> DataFrame:
    """Count sessions by number of `turns`.

    N requests produce fewer than sqrt(2 N) distinct session lengths, so the result is small.
    """
    return sessions.groupBy("turns").agg(F.count("*").alias("sessions"))


def turns_histogram(session_counts: DataFrame, num_bins: int = BINS) -> DataFrame:
    """Group the output of `sessions_by_turns` into about `num_bins` bins of integer width."""
    span = F.max("turns").over(global_window()) - F.min("turns").over(global_window())
    width = F.greatest(bin_width(F.col("span"), num_bins), F.lit(1)).cast("bigint")
    bin_start = F.col("turns") - F.col("turns") % F.col("bin_width")
    return (
        session_counts.withColumn("span", span)
        .withColumn("bin_width", width)
        .groupBy(bin_start.alias("bin_start"), "bin_width")
        .agg(F.sum("sessions").alias("sessions"))
    )


def response_time_histogram(requests: DataFrame, num_bins: int = BINS) -> DataFrame:
    """Count requests by response time in about `num_bins` bins shared by cache hits and misses."""
    with_duration = requests.filter(F.col("duration_s").isNotNull())
    span = with_duration.agg((F.max("duration_s") - F.min("duration_s")).alias("span"))
    width = span.select(bin_width(F.col("span"), num_bins)).scalar()
    binned = with_response_bins(with_duration, width).groupBy(*RESPONSE_BIN_COLUMNS)
    return label_response_bins(binned.agg(F.count("*").alias("requests")))


def with_response_bins(requests: DataFrame, width: Column) -> DataFrame:
    """Add `bin_width` and `bin_index`. The index is null if the response time is missing."""
    bin_index = F.floor(F.col("duration_s") / F.col("bin_width"))
    return requests.withColumn("bin_width", width).withColumn("bin_index", bin_index)


def label_response_bins(counts: DataFrame) -> DataFrame:
    """Build `response_time_histogram` output from `requests` counts by `RESPONSE_BIN_COLUMNS`."""
    bin_start = (F.col("bin_index") * F.col("bin_width")).alias("bin_start")
    return counts.select("bin_index", "cache_hit", bin_start, "bin_width", "requests")
