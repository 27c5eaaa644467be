"""Predict a session's client application from its gateway usage.

Features are derived only from models, tokens, costs, message counts, cache hits and timestamps.
Sources, user names and ids are excluded so that the classifier generalises to untagged sessions.
"""

from datetime import date

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendlake.functions.labels import UNKNOWN
from spendlake.functions.measures import valid_duration, percent
from spendlake.functions.times import seconds_between
from spendlake.operators.filters import has_session
from spendlake.sources.scratch import materialize

TRAIN = "train"
TEST = "test"
UNLABELLED = "unlabelled"

# Model names are hashed into this many features, each a fraction of the session's requests. New
# models need no new columns, and held-out sessions cannot leak into feature selection.
_MODEL_BUCKETS = 16
_UNKNOWN_FEATURE = -1.0


def classify_sessions(requests: DataFrame, test_from: date, seed: int = 0) -> DataFrame:
    """Return each session's `known_source`, `split_name` and `predicted_source`.

    Sessions first logged on or after `test_from` are held out, since in production the model scores
    later traffic. A random forest is trained on the remaining sessions that have a known source.
    """
    model_bucket = F.pmod(F.xxhash64("model"), F.lit(_MODEL_BUCKETS))
    requests = requests.filter(has_session()).withColumn("model_bucket", model_bucket)
    features = F.array(
        *(F.coalesce(feature, F.lit(_UNKNOWN_FEATURE)) for feature in _features())
    )
    split = (
        F.when(F.col("known_source").isNull(), UNLABELLED)
        .when(F.col("first_logged") >= test_from, TEST)
        .otherwise(TRAIN)
    )
    sessions = materialize(
        requests.groupBy("session_id")
        .agg(F.min("log_date").alias("first_logged"), features.alias("usage"))
        .join(_known_sources(requests), "session_id", "left")
        .withColumn("split_name", split)
    ).withColumn("features", array_to_vector("usage"))

    training = sessions.filter(F.col("split_name") == TRAIN)
    sources = sorted(
        name for (name,) in training.select("known_source").distinct().collect()
    )
    classes = F.lit(sources).cast("array<string>")
    if len(sources) > 1:
        label = F.array_position(classes, F.col("known_source")) - 1
        # Bootstrap sampling depends on row order, so vary the trees by feature subsampling only.
        forest = RandomForestClassifier(
            numTrees=7,
            maxDepth=7,
            bootstrap=False,
            featureSubsetStrategy="0.5",
            seed=seed,
        )
        scored = forest.fit(training.withColumn("label", label)).transform(sessions)
    else:
        scored = sessions.withColumn("prediction", F.lit(0))
    predicted = F.get(classes, F.col("prediction").cast("int")).alias(
        "predicted_source"
    )
    return scored.select("session_id", "known_source", "split_name", predicted)


def count_holdout_errors(predictions: DataFrame) -> DataFrame:
    """Count the misclassified held-out sessions for each known source."""
    errors = F.count_if(~F.col("predicted_source").eqNullSafe(F.col("known_source")))
    return (
        predictions.filter(F.col("split_name") == TEST)
        .groupBy("known_source")
        .agg(
            F.count("*").alias("sessions"),
            errors.alias("errors"),
            percent(errors, F.count("*")).alias("error_pct"),
        )
    )


def _known_sources(requests: DataFrame) -> DataFrame:
    most_frequent = F.min_by("source_app", F.struct(-F.col("count"), "source_app"))
    return (
        requests.filter(F.col("source_app") != UNKNOWN)
        .groupBy("session_id", "source_app")
        .count()
        .groupBy("session_id")
        .agg(most_frequent.alias("known_source"))
    )


def _features() -> list[Column]:
    turns = F.count("*")
    span = seconds_between(F.min("start_time"), F.max("start_time"))
    return [
        turns,
        # The smallest prompt among successful requests is a proxy for the client's system prompt.
        F.min(F.nullif("prompt_tokens", F.lit(0))),
        F.avg("prompt_tokens"),
        F.avg("completion_tokens"),
        F.max("completion_tokens"),
        F.avg("cost_usd"),
        F.max("user_message_count"),
        F.count_if("cache_hit") / turns,
        F.avg(valid_duration()),
        F.try_divide(span, turns - 1),
        F.hour(F.min("start_time")),
        *(
            F.count_if(F.col("model_bucket") == bucket) / turns
            for bucket in range(_MODEL_BUCKETS)
        ),
    ]
