"""Session and conversation queries. `turns` is a session's request count across all sources."""

from pyspark.sql import DataFrame, SparkSession

from spendlake.functions.labels import DEFAULT_SOURCES
from spendlake.operators import conversations, histograms, sessions
from spendlake.operators.filters import from_sources
from spendlake.sources import tables


def _default_session_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return sessions.session_summary(tables.requests(spark, data_dir), DEFAULT_SOURCES)


def request_turns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return compact request rows from all sources, each with its session's turn count."""
    return sessions.filter_requests(tables.requests(spark, data_dir))


def turns_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sessions by exact turn count, which stays readable when an outlier would widen bins."""
    return histograms.sessions_by_turns(_default_session_summary(spark, data_dir))


def session_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each session's cost, turn count and first source for the cost per session chart."""
    return sessions.session_points(_default_session_summary(spark, data_dir))


def session_scatter_sample(
    spark: SparkSession, data_dir: str, per_source: int = 200, seed: int = 0
) -> DataFrame:
    """Return a sample of sessions, stratified by source and small enough to plot."""
    return sessions.sample_points(session_cost(spark, data_dir), per_source, seed)


def tokens_per_session(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return input and output token totals per session."""
    requests = tables.requests(spark, data_dir).filter(from_sources(DEFAULT_SOURCES))
    return sessions.session_tokens(requests)


def sessions_across_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sessions that span multiple daily files, with per-file and total turn counts."""
    return sessions.find_multi_day_sessions(tables.requests(spark, data_dir))


def turn_definition_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the difference between each session's user message count and its turn count."""
    return sessions.turn_definition_gap(tables.requests(spark, data_dir))


def tokens_by_turn_number(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how tokens and cost per request grow with the turn number."""
    return sessions.usage_by_turn_band(tables.requests(spark, data_dir))


def model_switches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count model transitions between consecutive requests in a session."""
    return sessions.model_switches(tables.requests(spark, data_dir))


def infer_blank_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize requests that have no session ID, using a 30-minute inactivity gap."""
    return sessions.infer_sessions(tables.requests(spark, data_dir))


def user_conversation_style(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify users by whether their sessions are mostly single-turn, multi-turn or long."""
    return sessions.conversation_styles(
        tables.requests(spark, data_dir), DEFAULT_SOURCES
    )


def conversation_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's turn number and message history length."""
    return conversations.history_growth(tables.records(spark, data_dir))


def resent_history_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of each session's prompt text already sent by the previous request."""
    return conversations.resent_history(tables.records(spark, data_dir))


def conversation_threads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild threads from message histories, and return each record's parent, root and depth."""
    return conversations.reconstruct_threads(tables.records(spark, data_dir))


def rephrased_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of near-duplicate questions from the same user, with the cost of each run."""
    return conversations.rephrased_questions(tables.records(spark, data_dir))
