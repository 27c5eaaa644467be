"""Spend aggregations by date, API key, tag, user and team, plus cache savings."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendlake.functions import labels
from spendlake.functions.measures import (
    spend_or_zero,
    round_money,
    valid_duration,
    percent,
    total,
)
from spendlake.functions.times import date_sequence, month_start
from spendlake.operators.duplicates import latest_records
from spendlake.operators.graphs import connected_components
from spendlake.operators.group_sizes import skew_join_groups
from spendlake.operators.ordered import with_window_columns
from spendlake.operators.overview import user_totals
from spendlake.sources.scratch import materialize

KEY_ALIAS = "metadata.user_api_key_alias"

# The spike threshold is the baseline mean plus this many standard deviations plus a USD margin.
SPIKE_DEVIATIONS, SPIKE_MARGIN_USD = 3, 0.01
BASELINE_DAYS, MIN_BASELINE_DAYS = 28, 5


def cost_trend(requests: DataFrame) -> DataFrame:
    """Return zero-filled daily cost per source, with a 7-day average and month-to-date total.

    A single mistyped year can stretch the date range to millions of days, so the work is
    partitioned by month. Each partition includes the preceding 7 days as window lookback.
    """
    daily = materialize(_daily_cost(requests, "source_app"))
    day, month = F.col("request_date"), F.col("month")
    span = daily.agg(
        F.struct(F.min(day).alias("first"), F.max(day).alias("last"))
    ).scalar()
    months = F.sequence(
        month_start("span.first"), F.col("span.last"), F.expr("INTERVAL 1 MONTH")
    )
    target_months = F.array_distinct(F.array(month_start(day), month_start(day + 7)))
    costs = (
        daily.withColumn("month", F.explode(target_months))
        .groupBy("source_app", "month")
        .agg(
            F.map_from_entries(F.collect_list(F.struct(day, "cost_usd"))).alias("costs")
        )
    )
    start = F.greatest(month - 7, "span.first")
    end = F.least(F.last_day(month), "span.last")
    filled = (
        daily.select("source_app")
        .distinct()
        .withColumn("span", span)
        .withColumn("month", F.explode(months))
        .repartition(
            requests.sparkSession.sparkContext.defaultParallelism, "source_app", "month"
        )
        .join(costs, ["source_app", "month"], "left")
        .withColumn("request_date", F.explode(date_sequence(start, end)))
        .withColumn("cost_usd", F.coalesce(F.try_element_at("costs", day), F.lit(0.0)))
    )
    month_window = Window.partitionBy("source_app", "month").orderBy(day)
    trend_columns = {
        "avg_7d": F.avg("cost_usd").over(month_window.rowsBetween(-6, 0)),
        "month_to_date": F.sum(F.when(day >= month, F.col("cost_usd"))).over(
            month_window
        ),
        "week_before": F.lag("cost_usd", 7).over(month_window),
    }
    in_month = filled.withColumns(trend_columns).filter(day >= month)
    return in_month.select("source_app", "request_date", "cost_usd", *trend_columns)


def spend_spikes(requests: DataFrame) -> DataFrame:
    """Detect spikes in each user's daily spend against a trailing baseline of their active days."""
    baseline_window = (
        Window.partitionBy("user_name")
        .orderBy(F.unix_date("request_date"))
        .rangeBetween(-BASELINE_DAYS, -1)
    )
    mean = F.avg("cost_usd").over(baseline_window)
    stddev = F.stddev_samp("cost_usd").over(baseline_window)
    with_baseline = _daily_cost(requests, "user_name").select(
        "*",
        F.count("*").over(baseline_window).alias("baseline_days"),
        mean.alias("baseline_mean"),
        (mean + SPIKE_DEVIATIONS * stddev + SPIKE_MARGIN_USD).alias("threshold_usd"),
    )
    exceeds_threshold = round_money("cost_usd") > round_money("threshold_usd")
    return with_baseline.filter(
        (F.col("baseline_days") >= MIN_BASELINE_DAYS) & exceeds_threshold
    )


def spend_concentration(requests: DataFrame) -> DataFrame:
    """Rank users by descending spend, with their individual and cumulative share of the total."""
    cost = F.col("total_cost")
    ranked = with_window_columns(
        materialize(user_totals(requests).drop("requests")),
        [],
        [-round_money(cost), "user_name"],
        running={"position": F.lit(1), "cost_so_far": cost},
        totals={"all_cost": cost},
    )
    return ranked.select(
        "user_name",
        "total_cost",
        "position",
        percent(cost, "all_cost").alias("share_pct"),
        percent("cost_so_far", "all_cost").alias("cumulative_pct"),
    )


def cache_savings(requests: DataFrame) -> DataFrame:
    """Estimate savings per model at the cache-miss token price, with mean hit and miss latency."""
    hit, cost = F.col("cache_hit"), F.col("cost_usd")
    priced_tokens = F.when(
        cost.isNotNull(), F.col("prompt_tokens") + F.col("completion_tokens")
    )
    miss_price = F.try_divide(
        total(F.when(~hit, cost)), total(F.when(~hit, priced_tokens))
    )
    savings = total(F.when(hit, priced_tokens)) * miss_price - total(F.when(hit, cost))
    return requests.groupBy("model").agg(
        F.count("*").alias("requests"),
        F.count_if(hit).alias("cache_hits"),
        savings.alias("saved_usd"),
        F.avg(F.when(hit, valid_duration())).alias("hit_seconds"),
        F.avg(F.when(~hit, valid_duration())).alias("miss_seconds"),
    )


def spend_by_key(records: DataFrame) -> DataFrame:
    """Aggregate deduplicated requests into spend per API key, with each key's most active user."""
    charges = records.select(
        "record_id",
        "request_id",
        labels.or_unknown(KEY_ALIAS).alias("key_alias"),
        labels.or_unknown("user_name").alias("user_name"),
        "total_tokens",
        spend_or_zero("spend").alias("cost_usd"),
    )
    sums = [
        total("total_tokens").alias("total_tokens"),
        total("cost_usd").alias("cost_usd"),
    ]
    return (
        latest_records(charges)
        .groupBy("key_alias", "user_name")
        .agg(F.count("*").alias("requests"), *sums)
        .groupBy("key_alias")
        .agg(
            F.sum("requests").alias("requests"),
            F.count("*").alias("users"),
            *sums,
            F.min_by("user_name", F.struct(-F.col("requests"), "user_name")).alias(
                "main_user"
            ),
        )
    )


def spend_by_tag(records: DataFrame) -> DataFrame:
    """Sum spend per tag, in full and split evenly across a record's tags; '' means untagged."""
    tags = F.array_except("request_tags", F.array(F.lit(""), F.lit(None)))
    tagged = records.select(
        tags.alias("tags"),
        labels.null_if_empty("user_name").alias("user_name"),
        spend_or_zero("spend").alias("cost"),
    ).select(
        "user_name",
        "cost",
        (F.col("cost") / F.greatest(F.array_size("tags"), F.lit(1))).alias(
            "split_cost"
        ),
        F.explode_outer("tags").alias("tag"),
    )
    return tagged.groupBy(labels.or_empty("tag").alias("tag_name")).agg(
        F.count("*").alias("requests"),
        F.count_distinct("user_name").alias("users"),
        F.sum("cost").alias("cost_usd"),
        F.sum("split_cost").alias("split_cost_usd"),
    )


def key_sharing_groups(records: DataFrame) -> DataFrame:
    """Assign each user to a team: the connected component of users linked by shared API keys."""
    key_usage = materialize(
        records.filter(F.col("user_name") != "")
        .groupBy("user_name", labels.null_if_empty(KEY_ALIAS).alias("key_alias"))
        .agg(F.sum(spend_or_zero("spend")).alias("cost_usd"))
    )
    owners = (
        key_usage.filter(F.col("key_alias").isNotNull())
        .groupBy("key_alias")
        .agg(F.min("user_name").alias("owner"), F.count("*").alias("users"))
    )
    # Link each user to the key's first user by name to connect them without generating all pairs.
    edges = skew_join_groups(key_usage, owners, ["key_alias"], "users").select(
        "owner", "user_name"
    )
    components = connected_components(edges.toDF("a", "b")).toDF(
        "user_name", "group_name"
    )

    owned_keys = owners.select(
        F.col("owner").alias("user_name"), F.lit(1).alias("keys")
    )
    members = materialize(
        key_usage.unionByName(owned_keys, allowMissingColumns=True)
        .groupBy("user_name")
        .agg(total("keys").alias("keys"), total("cost_usd").alias("cost_usd"))
        .join(components, "user_name", "left")
        .withColumn("group_name", F.coalesce("group_name", "user_name"))
    )
    groups = members.groupBy("group_name").agg(
        F.count("*").alias("group_users"),
        F.sum("keys").alias("group_keys"),
        F.sum("cost_usd").alias("group_cost_usd"),
    )
    joined = skew_join_groups(members, groups, ["group_name"], "group_users")
    return joined.select("user_name", *groups.columns)


def _daily_cost(requests: DataFrame, key: str) -> DataFrame:
    dated_requests = requests.filter(F.col("request_date").isNotNull())
    return dated_requests.groupBy(key, "request_date").agg(
        total("cost_usd").alias("cost_usd")
    )
