"""Publish all dashboard DataFrames for a given set of filters.

The date range is scanned three times: once for the sessions, once for the record table, and once
for all small charts combined.
"""

import logging
import uuid
from collections.abc import Sequence
from datetime import date
from functools import cache, partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from spendlake import schema
from spendlake.functions.labels import DEFAULT_SOURCES
from spendlake.functions.measures import bin_width, total
from spendlake.operators import histograms, overview, sessions
from spendlake.operators.filters import (
    resolve_date_range,
    for_models,
    from_sources,
    logged_between,
)
from spendlake.operators.views import ALL_SOURCES
from spendlake.session import run_concurrently
from spendlake.sources.files import Folder
from spendlake.sources.journal import Journal
from spendlake.sources.scratch import staged
from spendlake.sources.tables import empty_table

log = logging.getLogger(__name__)

KPI_LABELS = (
    "requests",
    "sessions",
    "cost_usd",
    "total_tokens",
    "avg_turns",
    "cache_hit_pct",
)
OVERVIEW_PANELS = (
    "kpi",
    "model",
    "daily_cost",
    "tokens",
    "source",
    "turns",
    "top_users",
)

_CHART_KEYS = {
    "model": ("model",),
    "day": ("request_date",),
    "source": ("source_app",),
    "user": ("user_name",),
    "response": histograms.RESPONSE_BIN_COLUMNS,
}
_AMOUNTS = ("cost_usd", "prompt_tokens", "completion_tokens")


def build_session_frames(summary_df: DataFrame) -> dict[str, DataFrame]:
    """Build the DataFrames that depend only on the selected sessions' `session_summary`."""
    by_turns_df = histograms.sessions_by_turns(summary_df)
    return {
        "kpi": summary_df.agg(*overview.kpi_aggregates()),
        "session_cost": sessions.session_points(summary_df),
        "session_tokens": summary_df.select(
            "session_id", "prompt_tokens", "completion_tokens"
        ),
        "turns": by_turns_df,
        "turns_histogram": histograms.turns_histogram(by_turns_df),
    }


def aggregate_chart_metrics(flagged_df: DataFrame, summary_df: DataFrame) -> DataFrame:
    """Aggregate metrics for all small charts in one scan of requests with a `selected` flag."""
    span_df = summary_df.agg((F.max("slowest") - F.min("fastest")).alias("span"))
    width = span_df.select(bin_width(F.col("span"), histograms.BINS)).scalar()
    group_keys = [key for chart_keys in _CHART_KEYS.values() for key in chart_keys]
    chart_labels = [
        F.when(F.grouping(first_key) == 0, name)
        for name, (first_key, *_) in _CHART_KEYS.items()
    ]
    return (
        histograms.with_response_bins(flagged_df, width)
        .groupingSets(
            [["selected", *chart_keys] for chart_keys in _CHART_KEYS.values()],
            "selected",
            *group_keys,
        )
        .agg(
            F.coalesce(*chart_labels).alias("chart"),
            F.count("*").alias("requests"),
            *(total(name).alias(name) for name in _AMOUNTS),
        )
    )


def build_chart_frames(metrics_df: DataFrame) -> dict[str, DataFrame]:
    """Build the chart DataFrames from the output of `aggregate_chart_metrics`."""

    def get_selected(chart: str) -> DataFrame:
        has_key = F.col(_CHART_KEYS[chart][0]).isNotNull()
        return metrics_df.filter(
            (F.col("chart") == chart) & F.col("selected") & has_key
        )

    users_df = get_selected("user").select(
        "user_name", F.col("cost_usd").alias("total_cost"), "requests"
    )
    # The source chart intentionally includes requests that the filters exclude.
    by_source = metrics_df.filter(F.col("chart") == "source").groupBy("source_app")
    return {
        "model": overview.rank_models(
            get_selected("model").select("model", "requests")
        ),
        "daily_cost": get_selected("day").select(
            "request_date", "requests", "cost_usd"
        ),
        "tokens": overview.token_totals(get_selected("source")),
        "source": overview.rank_sources(
            by_source.agg(F.sum("requests").alias("requests"))
        ),
        "top_users": overview.rank_top_users(users_df, overview.spend_sort_order()),
        "response_times": histograms.label_response_bins(get_selected("response")),
    }


def caption(
    summary_df: DataFrame, start: date, end: date, sources: Sequence[str]
) -> DataFrame:
    """Return one row with the selected `records` count and labels for the date range and sources."""
    return summary_df.agg(
        total("requests").alias("records"),
        F.lit(f"{start} to {end}").alias("range_text"),
        F.lit(", ".join(sources) or ALL_SOURCES).alias("sources_text"),
    )


class Dashboard:
    """Published dashboard DataFrames. A refresh replaces them atomically once all writes finish."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.folder = Folder(spark, path)
        self._journal = Journal(self.folder / "_journal")

    def refresh(
        self,
        requests: DataFrame,
        start: date | None = None,
        end: date | None = None,
        sources: Sequence[str] = DEFAULT_SOURCES,
        models: Sequence[str] = (),
        turns: tuple[int, int] | None = None,
    ) -> bool:
        """Publish data for a date range, a single day (`start` only), or the last 30 days (default).

        An empty `sources` or `models` list disables that filter. `turns` sets inclusive bounds on a
        session's request count in the date range, counted before the other filters are applied.

        If the range has no data, log a warning and return False without changing published data.
        """
        start, end = resolve_date_range(start, end)
        in_range_df = requests.filter(logged_between(start, end))
        if in_range_df.isEmpty():
            log.warning(
                "No data from %s to %s; the dashboard was not refreshed.", start, end
            )
            return False

        version = f"edition-{uuid.uuid4().hex}"
        schemas = {}

        def write_frame(name: str, df: DataFrame) -> None:
            df.write.parquet((self.folder / version / name).path)
            schemas[name] = df.schema.jsonValue()

        def write_charts(flagged_df: DataFrame, summary_df: DataFrame) -> None:
            with staged(aggregate_chart_metrics(flagged_df, summary_df)) as metrics_df:
                charts = build_chart_frames(metrics_df)
                run_concurrently(
                    self.spark,
                    [partial(write_frame, *chart) for chart in charts.items()],
                )

        sessions_df = sessions.session_summary(in_range_df, sources, models)
        with staged(
            sessions_df.filter(F.col("turns").between(*turns)) if turns else sessions_df
        ) as summary_df:
            matches_filters = from_sources(sources) & for_models(models)
            flagged_df = in_range_df.withColumn("selected", matches_filters)
            if turns:
                turn_counts_df = summary_df.select("session_id", "turns")
                flagged_df = in_range_df.drop("turns").join(
                    turn_counts_df, "session_id", "left"
                )
                flagged_df = flagged_df.withColumn(
                    "selected", matches_filters & F.col("turns").isNotNull()
                )
            frames = {
                "records": sessions.build_record_table(
                    in_range_df.drop("turns").filter(matches_filters), summary_df
                ),
                "caption": caption(summary_df, start, end, sources),
                **build_session_frames(summary_df),
            }
            write_tasks = [partial(write_frame, *frame) for frame in frames.items()]
            run_concurrently(
                self.spark,
                [partial(write_charts, flagged_df, summary_df), *write_tasks],
            )

        dates = {"start": start.isoformat(), "end": end.isoformat()}
        filters = {"sources": list(sources), "models": list(models), "turns": turns}
        self._journal.update({"edition": version, "schemas": schemas} | dates | filters)
        return True

    def frame(self, name: str) -> DataFrame:
        """Read a published DataFrame by name."""
        return self._frame(self._journal.read(), name)

    def figures(self, panels: Sequence[str] = OVERVIEW_PANELS) -> DataFrame:
        """Return the given panels in long format, with columns `panel`, `label` and `amount`."""
        state = self._journal.read()
        if not state:
            return empty_table(self.spark, schema.FIGURES)
        read_frame = cache(partial(self._frame, state))

        kpis_df = read_frame("kpi").unpivot([], list(KPI_LABELS), "name", "value")
        is_input = F.col("token_type") == overview.INPUT_TOKENS
        token_label = F.when(is_input, "prompt").otherwise("completion")
        caption_label = F.concat_ws(": ", "range_text", "sources_text")
        panel_specs = {
            "kpi": (kpis_df, "name", "value"),
            "model": (read_frame("model"), "model", "requests"),
            "daily_cost": (read_frame("daily_cost"), "request_date", "cost_usd"),
            "tokens": (read_frame("tokens"), token_label, "tokens"),
            "source": (read_frame("source"), "source_app", "requests"),
            "turns": (read_frame("turns"), "turns", "sessions"),
            "top_users": (read_frame("top_users"), "user_name", "total_cost"),
            "session_input": (
                read_frame("session_tokens"),
                "session_id",
                "prompt_tokens",
            ),
            "session_output": (
                read_frame("session_tokens"),
                "session_id",
                "completion_tokens",
            ),
            "caption": (read_frame("caption"), caption_label, "records"),
        }
        return reduce(
            DataFrame.unionByName,
            (_build_panel(name, *panel_specs[name]) for name in panels),
        )

    def unused_folders(self) -> list[str]:
        """List the folders of old versions, which are safe to delete when no refresh is running."""
        current_version = self._journal.read().get("edition")
        names = self.folder.glob("edition-*")
        return [(self.folder / name).path for name in names if name != current_version]

    def _frame(self, state: dict, name: str) -> DataFrame:
        if not state:
            raise FileNotFoundError(f"nothing has been published at {self.folder.path}")
        reader = self.spark.read.schema(StructType.fromJson(state["schemas"][name]))
        return reader.parquet((self.folder / state["edition"] / name).path)


def _build_panel(
    name: str, df: DataFrame, label_col: Column | str, amount_col: str
) -> DataFrame:
    panel_df = df.select(F.lit(name), label_col, amount_col).toDF(
        "panel", "label", "amount"
    )
    return panel_df.select(
        "panel", F.col("label").cast("string"), F.col("amount").cast("double")
    )
