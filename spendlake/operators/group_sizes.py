"""Add group sizes to rows when the grouping keys may be heavily skewed."""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Outside the 1,000 largest groups, no group can hold more than 0.1% of the rows.
MAX_BROADCAST_GROUPS = 1000


def with_group_size(
    df: DataFrame, keys: Sequence[str], size_col: str, weight: Column | None = None
) -> DataFrame:
    """Add each group's row count, or summed `weight`, as `size_col`. Null `keys` are excluded."""
    size = F.count("*") if weight is None else F.sum(weight)
    return skew_join_groups(
        df, df.groupBy(*keys).agg(size.alias(size_col)), keys, size_col
    )


def skew_join_groups(
    df: DataFrame, groups: DataFrame, keys: Sequence[str], size_col: str
) -> DataFrame:
    """Join `df` to `groups`, which has one row per join key with the group size in `size_col`.

    Rows with hot keys use a bounded-size broadcast join and are never shuffled; only the remaining
    rows use a shuffle join. Adaptive query execution cannot handle this skew, because it does not
    split a join that follows an aggregation.
    """
    keys = list(keys)
    # Catalyst would infer this filter for only some uses of `groups`, and then aggregate twice.
    groups = groups.filter(reduce(and_, (F.col(key).isNotNull() for key in keys)))
    hot_groups = F.broadcast(
        groups.orderBy(F.desc(size_col), *keys).limit(MAX_BROADCAST_GROUPS)
    )
    hot_rows = df.join(hot_groups, keys)
    remaining_rows = df.join(hot_groups, keys, "left_anti").join(groups, keys)
    return hot_rows.unionByName(remaining_rows).select(
        *df.columns, *groups.drop(*keys).columns
    )
