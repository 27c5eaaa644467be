"""Active user and retention metrics for the gateway.

Requests are first deduplicated to one row per user and day or week, so each user's window partition
is bounded by the number of calendar periods.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendlake.functions.labels import UNKNOWN
from spendlake.functions.measures import percent
from spendlake.functions.times import date_sequence, week_start
from spendlake.operators.summaries import global_window

ACTIVE_WINDOW_DAYS = (1, 7, 30)


def active_users(requests: DataFrame) -> DataFrame:
    """Return exact daily, weekly and monthly active users, and new users, for each calendar day.

    Each visit opens an activity interval that ends when the window expires or at the user's next
    visit. Counting start and end events avoids exploding a visit into one row per day of the window.
    """
    day = F.col("request_date")
    by_user = Window.partitionBy("user_name").orderBy(day)
    visits = _distinct_user_periods(requests, day).select(
        day,
        F.lead(day).over(by_user).alias("next"),
        F.lag(day).over(by_user).isNull().alias("new"),
    )
    start_event = F.struct(day, F.lit(0).alias("ends_span"))
    end_events = [
        F.struct(
            F.least(day + span, "next").alias("request_date"),
            F.lit(span).alias("ends_span"),
        )
        for span in ACTIVE_WINDOW_DAYS
    ]
    is_visit = F.col("ends_span") == 0
    deltas = (
        visits.select("new", F.inline(F.array(start_event, *end_events)))
        .groupBy(day)
        .agg(
            F.count_if(is_visit).alias("visits"),
            F.count_if(is_visit & F.col("new")).alias("new_users"),
            *(
                F.count_if(F.col("ends_span") == span).alias(f"ends{span}")
                for span in ACTIVE_WINDOW_DAYS
            ),
        )
    )

    by_date = global_window().orderBy(day)
    last_visit = F.max(F.when(F.col("visits") > 0, day)).over(global_window())
    counts = {
        f"users_{span}d": F.sum(F.col("visits") - F.col(f"ends{span}")).over(by_date)
        for span in ACTIVE_WINDOW_DAYS
    }
    # Forward-fill the counts until the next event. The day after a visit always has an event, so
    # new users are never counted twice.
    return (
        deltas.withColumns(
            {**counts, "until": F.least(F.lead(day).over(by_date) - 1, last_visit)}
        )
        .withColumn("request_date", F.explode(date_sequence(day, F.col("until"))))
        .select("request_date", *counts, "new_users")
    )


def retention_cohorts(requests: DataFrame) -> DataFrame:
    """Return weekly retention, with users grouped into cohorts by their first active week."""
    user_weeks = _distinct_user_periods(
        requests, week_start("request_date").alias("week")
    )
    cohort_week = F.min("week").over(Window.partitionBy("user_name"))
    weeks_later = F.expr("datediff(week, cohort_week) DIV 7")
    active_counts = (
        user_weeks.withColumn("cohort_week", cohort_week)
        .groupBy("cohort_week", weeks_later.alias("weeks_later"))
        .agg(F.count("*").alias("active_users"))
    )
    cohort_size = F.max("active_users").over(Window.partitionBy("cohort_week"))
    cohorts = active_counts.withColumn("cohort_users", cohort_size)
    return cohorts.withColumn("retained_pct", percent("active_users", "cohort_users"))


def _distinct_user_periods(requests: DataFrame, period: Column) -> DataFrame:
    has_date_and_user = F.col("request_date").isNotNull() & (
        F.col("user_name") != UNKNOWN
    )
    return requests.filter(has_date_and_user).select("user_name", period).distinct()
