"""Conversation analytics based on the message history resent with each request.

Message text is reduced to hashes, lengths or words during the scan, so histories are read once and
never shuffled. Records are ordered by start time (nulls last), then by `record_id`.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendlake.functions import labels, messages
from spendlake.functions.measures import spend_or_zero, percent, total
from spendlake.functions.messages import MESSAGES
from spendlake.functions.times import seconds_between
from spendlake.operators.duplicates import latest_records
from spendlake.operators.filters import has_session
from spendlake.operators.graphs import find_roots
from spendlake.operators.group_sizes import with_group_size
from spendlake.operators.ordered import nulls_last, with_window_columns
from spendlake.sources.scratch import materialize


def history_growth(records: DataFrame) -> DataFrame:
    """Return each record's actual turn number and the length of its message history."""
    roles = messages.message_roles()
    message_counts = records.select(
        "record_id",
        labels.or_empty("session_id").alias("session_id"),
        "start_time",
        messages.message_count(roles).alias("message_count"),
        messages.user_message_count(roles).alias("user_message_count"),
    )
    numbered = with_window_columns(
        message_counts,
        ["session_id"],
        _record_order(),
        running={"turn_number": F.lit(1)},
        totals={"turns": F.lit(1)},
        previous={"previous_count": F.col("message_count")},
    )
    return numbered.select(
        "record_id",
        "session_id",
        "turn_number",
        "turns",
        "message_count",
        "user_message_count",
        (F.col("message_count") - F.col("previous_count")).alias("added_messages"),
    )


def resent_history(records: DataFrame) -> DataFrame:
    """Measure, per session, how much message text was repeated from the preceding request."""
    history = F.array_compact(MESSAGES)

    def hash_message(message: Column) -> Column:
        # Spark's hash skips nulls, so add a flag to distinguish a null role from null content.
        return F.xxhash64(message["role"].isNull(), message["role"], message["content"])

    def content_length(message: Column) -> Column:
        return F.length(labels.or_empty(message["content"]))

    hashed = records.filter(has_session()).select(
        "record_id",
        "session_id",
        "start_time",
        F.transform(history, hash_message).alias("hashes"),
        F.transform(history, content_length).alias("sizes"),
    )
    lagged = with_window_columns(
        materialize(hashed),
        ["session_id"],
        _record_order(),
        previous={"sent_before": F.coalesce("hashes", F.array())},
    )
    # Check membership against the few new hashes rather than the entire previous history.
    lagged = lagged.withColumn("new", F.array_except("hashes", "sent_before"))
    resent_sizes = F.filter(
        "sizes", lambda _, i: ~F.array_contains("new", F.get("hashes", i))
    )
    sessions = lagged.groupBy("session_id").agg(
        F.count("*").alias("requests"),
        total(_array_sum(F.col("sizes"))).alias("sent_chars"),
        total(_array_sum(resent_sizes)).alias("resent_chars"),
    )
    return sessions.withColumn("resent_pct", percent("resent_chars", "sent_chars"))


def missed_cache_hits(
    records: DataFrame, ttl: timedelta = timedelta(days=1)
) -> DataFrame:
    """Find uncached requests whose model and full history were already sent within the cache TTL."""
    is_eligible = F.col("start_time").isNotNull() & (F.array_size(MESSAGES) > 0)
    prompts = records.filter(is_eligible).select(
        "record_id",
        "request_id",
        "start_time",
        "cache_hit",
        spend_or_zero("spend").alias("cost_usd"),
        messages.digest("model", MESSAGES).alias("prompt"),
    )
    lagged = with_window_columns(
        materialize(latest_records(prompts)),
        ["prompt"],
        ["start_time", "record_id"],
        previous={"earlier": F.struct("record_id", "start_time")},
    )
    gap = seconds_between(F.col("earlier.start_time"), F.col("start_time"))
    return (
        lagged.filter(~F.col("cache_hit").eqNullSafe(True))
        .select(
            "record_id",
            F.col("earlier.record_id").alias("previous_record_id"),
            gap.alias("gap_s"),
            "cost_usd",
        )
        .filter(F.col("gap_s") <= ttl.total_seconds())
    )


def reconstruct_threads(records: DataFrame) -> DataFrame:
    """Reconstruct conversation threads from message histories, without using the session id.

    A record's parent is the same user's most recent earlier record whose last user message matches
    this record's second-to-last user message.
    """
    parents = materialize(_find_parent_records(records))
    edges = parents.filter(F.col("parent_id").isNotNull()).toDF("node", "parent")
    roots = find_roots(edges).selectExpr("node AS record_id", "root", "depth")
    with_roots = parents.join(roots, "record_id", "left").select(
        "record_id",
        "parent_id",
        F.coalesce("root", "record_id").alias("root_id"),
        F.coalesce("depth", F.lit(0)).alias("depth"),
    )
    return with_group_size(materialize(with_roots), ["root_id"], "thread_records")


def _find_parent_records(records: DataFrame) -> DataFrame:
    """Find parents with an as-of join, run as one ordered scan to avoid fan-out on common questions.

    Each record emits a lookup event for its previous question, then a candidate event for its own.
    """
    user = labels.or_empty("user_name")

    def make_event(is_candidate: bool, question: Column) -> Column:
        join_key = F.when(question.isNotNull(), messages.digest(user, question))
        return F.struct(F.lit(is_candidate).alias("offers"), join_key.alias("question"))

    previous = messages.latest_user_message(steps_back=1)
    current = messages.latest_user_message()
    event_pair = F.array(make_event(False, previous), make_event(True, current))
    events = materialize(
        records.select("record_id", "start_time", F.inline(event_pair))
    )
    keyed_events = with_window_columns(
        events.filter(F.col("question").isNotNull()),
        ["question"],
        [*_record_order(), "offers"],
        previous={"parent_id": F.when(F.col("offers"), F.col("record_id"))},
    )
    unmatched = events.filter(F.col("question").isNull())
    lookups = keyed_events.unionByName(unmatched, allowMissingColumns=True).filter(
        "NOT offers"
    )
    return lookups.select("record_id", "parent_id")


def rephrased_questions(records: DataFrame, min_similarity: float = 0.5) -> DataFrame:
    """Find runs of similar consecutive questions in a session, by word-level Jaccard similarity."""
    questions = records.filter(has_session() & F.col("start_time").isNotNull()).select(
        "record_id",
        "request_id",
        "session_id",
        "start_time",
        spend_or_zero("spend").alias("cost_usd"),
        # The generator blocks pushdown of the filter below, which would tokenise the text twice.
        F.explode(
            F.array(messages.distinct_words(messages.latest_user_message()))
        ).alias("words"),
    )
    lagged = with_window_columns(
        materialize(latest_records(questions.filter(F.array_size("words") > 0))),
        ["session_id"],
        ["start_time", "record_id"],
        running={"turn": F.lit(1)},
        previous={"earlier": F.struct("record_id", "cost_usd", "words")},
    )
    intersection_size = F.array_size(F.array_intersect("words", "earlier.words"))
    union_size = F.array_size(F.array_union("words", "earlier.words"))
    retries = lagged.filter(intersection_size >= union_size * min_similarity).select(
        "session_id",
        "turn",
        "record_id",
        "cost_usd",
        F.col("earlier.record_id").alias("earlier_id"),
        F.col("earlier.cost_usd").alias("earlier_cost"),
    )
    numbered = with_window_columns(
        materialize(retries), ["session_id"], ["turn"], running={"retry": F.lit(1)}
    )
    # Gaps and islands: the turn number minus the running retry count is constant within a run.
    runs = numbered.groupBy("session_id", F.col("turn") - F.col("retry")).agg(
        F.min_by("earlier_id", "turn").alias("first_record_id"),
        F.max_by("record_id", "turn").alias("last_record_id"),
        (F.count("*") + 1).alias("attempts"),
        (F.min_by("earlier_cost", "turn") + F.sum("cost_usd")).alias("cost_usd"),
    )
    return runs.select(
        "first_record_id", "session_id", "last_record_id", "attempts", "cost_usd"
    )


def _record_order() -> list[Column]:
    return [*nulls_last("start_time"), F.col("record_id")]


def _array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0).cast("bigint"), lambda acc, x: acc + x)
