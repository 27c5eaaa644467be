"""Cluster users into segments by their gateway usage."""

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendlake.functions.labels import UNKNOWN
from spendlake.sources.scratch import materialize

SEGMENTS = 5


def segment_users(
    requests: DataFrame, num_segments: int = SEGMENTS, seed: int = 0
) -> DataFrame:
    """Return each known user's usage metrics and k-means `segment`, numbered from 1.

    The metrics span several orders of magnitude, so they are log-transformed and standardised.
    """
    metrics = {
        "requests": F.count("*"),
        "sessions": F.count_distinct("session_id"),
        "avg_prompt_tokens": F.avg("prompt_tokens"),
        "avg_completion_tokens": F.avg("completion_tokens"),
    }
    users = materialize(
        requests.filter(F.col("user_name") != UNKNOWN)
        .groupBy("user_name")
        .agg(*(expr.alias(name) for name, expr in metrics.items()))
    )
    if users.isEmpty():
        return users.withColumn("segment", F.lit(None).cast("bigint"))

    log_metrics = {
        f"log_{name}": F.log1p(F.greatest(name, F.lit(0))) for name in metrics
    }
    stages = [
        VectorAssembler(inputCols=list(log_metrics), outputCol="point"),
        StandardScaler(inputCol="point", outputCol="features", withMean=True),
        # The block solver fails if there are fewer distinct points than clusters.
        KMeans(k=num_segments, solver="row", maxIter=50, tol=0.01, seed=seed),
    ]
    user_features = users.withColumns(log_metrics)
    clustered = Pipeline(stages=stages).fit(user_features).transform(user_features)
    segment = (F.col("prediction") + 1).cast("bigint")
    return clustered.select(*users.columns, segment.alias("segment"))
