"""Spend forecasts from a linear trend with weekly seasonality."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendlake.functions.measures import total
from spendlake.operators.summaries import fill_missing_days, global_window

HORIZON_DAYS = 14


def forecast_cost(requests: DataFrame, horizon: int = HORIZON_DAYS) -> DataFrame:
    """Forecast each source's daily cost for `horizon` days after the latest date in the data.

    Dates with no data at all are treated as missing, whereas a date on which a source was idle
    counts as 0. Forecasts are null until every weekday has been observed, at least one twice.
    """
    totals = requests.groupBy("source_app", "log_date").agg(
        total("cost_usd").alias("cost")
    )
    observed_dates = F.collect_set("log_date").over(global_window())
    daily = fill_missing_days(totals, "source_app", "log_date", "cost", observed_dates)

    # With one intercept per weekday, the least-squares slope is the pooled within-weekday slope.
    day_number = F.unix_date("log_date")
    weekday_stats = daily.groupBy(
        "source_app", F.weekday("log_date").alias("weekday")
    ).agg(
        F.count("*").alias("days"),
        F.max("log_date").alias("last_day"),
        F.struct(F.avg(day_number).alias("day"), F.avg("cost").alias("cost")).alias(
            "mean"
        ),
        F.regr_sxy("cost", day_number).alias("covariation"),
        F.regr_sxx("cost", day_number).alias("variation"),
    )
    slope = F.try_divide(F.sum("covariation"), F.sum("variation"))
    fits = weekday_stats.groupBy("source_app").agg(
        F.sum("days").alias("observed_days"),
        F.sequence(F.max("last_day") + 1, F.max("last_day") + horizon).alias("dates"),
        F.when(F.count("*") == 7, slope).alias("slope"),
        F.map_from_entries(F.collect_list(F.struct("weekday", "mean"))).alias("means"),
    )

    mean = F.try_element_at("means", F.weekday("forecast_date"))
    forecast = mean["cost"] + F.col("slope") * (
        F.unix_date("forecast_date") - mean["day"]
    )
    return fits.withColumn("forecast_date", F.explode("dates")).select(
        "source_app",
        "forecast_date",
        "observed_days",
        F.when(forecast < 0, 0.0).otherwise(forecast).alias("forecast_usd"),
    )
