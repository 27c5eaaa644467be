"""Effective token prices per model, estimated from billed costs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MIN_REQUESTS = 30
TOKENS_PER_MILLION = 1e6

# Below this relative determinant, input and output token counts are collinear up to rounding error.
_COLLINEARITY_TOLERANCE = 1e-13


def fit_token_prices(
    requests: DataFrame, min_requests: int = MIN_REQUESTS
) -> DataFrame:
    """Fit USD per million input and output tokens by least squares, scored by uncentered R^2.

    A single aggregation builds the normal equations for all models. Prices are null when the token
    counts are collinear; a model with no completion tokens gets only an input price.
    """
    x = F.col("prompt_tokens").cast("double")
    y = F.col("completion_tokens").cast("double")
    cost = F.col("cost_usd")
    xx = F.sum(x * x)
    xy = F.sum(x * y)
    yy = F.sum(y * y)
    xc = F.sum(x * cost)
    yc = F.sum(y * cost)
    cc = F.sum(cost * cost)

    determinant = xx * yy - xy * xy
    is_solvable = determinant > xx * yy * _COLLINEARITY_TOLERANCE
    input_price = F.when(is_solvable, (xc * yy - yc * xy) / determinant)
    input_price = input_price.when(yy == 0, F.try_divide(xc, xx))
    output_price = F.when(is_solvable, (yc * xx - xc * xy) / determinant)
    explained_sum_sq = input_price * xc + F.coalesce(output_price * yc, F.lit(0.0))
    return (
        requests.filter(~F.col("cache_hit") & cost.isNotNull())
        .groupBy("model")
        .agg(
            F.count("*").alias("requests"),
            (input_price * TOKENS_PER_MILLION).alias("input_price"),
            (output_price * TOKENS_PER_MILLION).alias("output_price"),
            F.try_divide(explained_sum_sq, cc).alias("fit_score"),
        )
        .filter(F.col("requests") >= min_requests)
    )
