"""Predict a request's response time from its model, token counts and cache usage.

Latency is a fixed overhead plus a cost per input and output token, so the model is a small table of
linear regressions: one per request kind and model with enough examples, one per kind, and a global
fallback. Each request is scored with the most specific fit available.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendlake.functions import labels
from spendlake.functions.times import seconds_between

MIN_EXAMPLES = 8

# Relative and absolute ridge terms, which keep a fit solvable when token counts do not vary.
_RIDGE, _MIN_VARIANCE = 1e-3, 1.0
_LEVELS = {0: ["kind", "model"], 1: ["kind"]}
_OVERALL_LEVEL = 3


def build_labeled_examples(records: DataFrame) -> DataFrame:
    """Return features and the `actual_s` label for raw records with a known response time."""
    start = F.col("start_time")
    end = F.col("end_time")
    no_tokens = (F.col("prompt_tokens") == 0) & (F.col("completion_tokens") == 0)
    kind = (
        F.when(F.col("cache_hit"), "cached")
        .when(no_tokens, "failed")
        .otherwise("answered")
    )
    return records.filter(end >= start).select(
        "record_id",
        "start_time",
        kind.alias("kind"),
        labels.model_name(labels.or_unknown("model")).alias("model"),
        F.col("prompt_tokens").cast("double").alias("read"),
        F.col("completion_tokens").cast("double").alias("written"),
        seconds_between(start, end).alias("actual_s"),
    )


def train(examples: DataFrame) -> DataFrame:
    """Train on `build_labeled_examples` output in one aggregation, returning one row per fit."""
    input_var = F.var_pop("read") * (1 + _RIDGE) + _MIN_VARIANCE
    output_var = F.var_pop("written") * (1 + _RIDGE) + _MIN_VARIANCE
    token_cov = F.covar_pop("read", "written")
    input_y_cov = F.covar_pop("read", "actual_s")
    output_y_cov = F.covar_pop("written", "actual_s")
    determinant = input_var * output_var - token_cov * token_cov
    fit = F.struct(
        F.avg("actual_s").alias("mean_s"),
        F.avg("read").alias("mean_read"),
        F.avg("written").alias("mean_written"),
        ((input_y_cov * output_var - output_y_cov * token_cov) / determinant).alias(
            "per_read"
        ),
        ((output_y_cov * input_var - input_y_cov * token_cov) / determinant).alias(
            "per_written"
        ),
    )
    # All moments must come from the same rows, so null out both token counts if either is missing.
    has_counts = F.col("read").isNotNull() & F.col("written").isNotNull()
    return (
        examples.withColumns(
            {name: F.when(has_counts, F.col(name)) for name in ("read", "written")}
        )
        .rollup("kind", "model")
        .agg(
            F.grouping_id().alias("level"),
            F.count("*").alias("examples"),
            fit.alias("fit"),
        )
        .filter((F.col("level") > 0) | (F.col("examples") >= MIN_EXAMPLES))
    )


def predict(examples: DataFrame, model: DataFrame) -> DataFrame:
    """Add `predicted_s`, never null or negative. Missing token counts are imputed with the mean."""
    scored = examples
    for level, keys in _LEVELS.items():
        fits = model.filter(F.col("level") == level).select(
            *keys, F.col("fit").alias(f"fit{level}")
        )
        scored = scored.join(fits, keys, "left")
    fallback = model.filter(F.col("level") == _OVERALL_LEVEL).select("fit").scalar()
    scored = scored.withColumn(
        "fit", F.coalesce(*(f"fit{level}" for level in _LEVELS), fallback)
    )
    estimate = F.col("fit.mean_s") + _token_effect("read") + _token_effect("written")
    return scored.select(
        *examples.columns, F.greatest(estimate, F.lit(0.0)).alias("predicted_s")
    )


def _token_effect(token_col: str) -> Column:
    centered = F.col(token_col) - F.col(f"fit.mean_{token_col}")
    return F.coalesce(centered * F.col(f"fit.per_{token_col}"), F.lit(0.0))
