"""Skew-resistant running sums, group totals and previous values.

A window sends a whole group to one task, and one service session can hold a third of all requests.
`with_window_columns` samples its input, splits oversized groups into slices at the sampled
boundaries, and runs the window on each slice. Values carried over from earlier slices are
computed from one summary row per slice. Sampling only affects partitioning; the result is exact.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Row, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from spendlake.sources.scratch import materialize

# Groups with fewer rows than this are never split.
MIN_SLICE_ROWS_SETTING = "spark.spendlake.minSliceRows"
MIN_SLICE_ROWS = 2500

_SLICES_PER_SHUFFLE_PARTITION = 4
_MAX_SLICES = 4096
_SAMPLES_PER_SLICE = 32
# Spark adds the partition index to a seed. With seeds close together, the sample would reuse the
# tie-breaker's random sequence and select only its smallest values.
_SAMPLE_SEED, _TIE_SEED = 0, 2**40
_JSON_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


def nulls_last(name: str) -> list[Column]:
    """Return sort expressions that order the column with nulls last."""
    return [F.col(name).isNull(), F.col(name)]


def with_window_columns(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    *,
    running: Mapping[str, Column] | None = None,
    totals: Mapping[str, Column] | None = None,
    previous: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add window columns, partitioned by `keys` and sorted by `order_by` ascending, nulls first.

    `running` adds cumulative sums and `totals` adds group totals; both require non-null values.
    `previous` adds the last non-null value before the current row; wrap a value in a struct to get
    `lag` semantics. Without keys, the whole table is one group and the output partitions are
    globally ordered.

    The input is read several times, so materialize it first if it is expensive or nondeterministic.
    """
    running, totals, previous = running or {}, totals or {}, previous or {}
    sliced_df, num_slices = _slice(df, keys, order_by)
    slice_window = Window.partitionBy(*keys, "_slice", "_task").orderBy(
        *order_by, "_tie"
    )
    window_cols = (
        {
            name: F.sum(value).over(_cumulative_frame(slice_window))
            for name, value in running.items()
        }
        | {
            name: F.sum(value).over(_unbounded_frame(slice_window))
            for name, value in totals.items()
        }
        | {
            name: F.last(value, True).over(_preceding_frame(slice_window))
            for name, value in previous.items()
        }
    )
    windowed_df = _repartition_slices(sliced_df, keys, num_slices).withColumns(
        window_cols
    )
    if num_slices > 1:
        windowed_df = _combine_slice_results(
            windowed_df, sliced_df, keys, running, totals, previous
        )
    return windowed_df.select(*df.columns, *window_cols)


def _slice(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> tuple[DataFrame, int]:
    """Add `_slice` and, if any group is split, `_is_cut`; also return the number of slices."""
    keyed_df = _with_sort_key(df.withColumn("_tie", F.lit(0.0)), keys, order_by)
    boundaries = _sample_slice_boundaries(keyed_df)
    if len(set(boundaries)) < len(boundaries):
        # Rows with the same sort key exceed one slice. Add a materialized random tie-breaker.
        keyed_df = _with_sort_key(
            materialize(df.withColumn("_tie", F.rand(_TIE_SEED))), keys, order_by
        )
        boundaries = _sample_slice_boundaries(keyed_df)
    if not boundaries:
        return keyed_df.withColumn("_slice", F.lit(0)), 1

    boundaries_type = ArrayType(keyed_df.schema["_place"].dataType)
    boundaries_json = F.lit(f"[{','.join(boundary.place for boundary in boundaries)}]")
    sorted_boundaries = F.sort_array(
        F.from_json(boundaries_json, boundaries_type, _JSON_OPTIONS)
    )
    is_split = F.xxhash64("_place.group").isin(
        {boundary.group_hash for boundary in boundaries}
    )
    sliced_df = keyed_df.withColumns({"_is_cut": is_split, "_slice": F.lit(0)})
    # A row's slice is the number of boundaries below its sort key. The binary search is unrolled
    # into projections because Spark generates code for those but interprets a loop in `aggregate`.
    for power in reversed(range(len(boundaries).bit_length())):
        candidate = F.col("_slice") + 2**power
        is_past_boundary = F.col("_is_cut") & (
            F.get(sorted_boundaries, candidate - 1) < F.col("_place")
        )
        sliced_df = sliced_df.withColumn(
            "_slice", F.when(is_past_boundary, candidate).otherwise(F.col("_slice"))
        )
    return sliced_df, len(boundaries) + 1


def _repartition_slices(
    sliced_df: DataFrame, keys: Sequence[str], num_slices: int
) -> DataFrame:
    """Assign each group's slices to partitions round-robin to avoid hash collisions."""
    if not keys:
        return sliced_df.withColumn("_task", F.col("_slice")).repartitionById(
            num_slices, "_task"
        )
    if num_slices == 1:
        return sliced_df.withColumn("_task", F.lit(0))
    num_partitions = _shuffle_partitions(sliced_df)
    partition_id = F.pmod(
        F.hash(*keys).cast("bigint") + F.col("_slice"), F.lit(num_partitions)
    ).cast("int")
    return sliced_df.withColumn("_task", partition_id).repartitionById(
        num_partitions, "_task"
    )


def _shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _with_sort_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    sort_cols = [
        F.col(column) if isinstance(column, str) else column for column in order_by
    ]
    sort_key = F.struct(
        F.struct(*(keys or [F.lit(0).alias("all")])).alias("group"),
        *(sort_col.alias(f"rank{index}") for index, sort_col in enumerate(sort_cols)),
        "_tie",
    )
    return df.withColumn("_place", sort_key)


def _sample_slice_boundaries(keyed_df: DataFrame) -> list[Row]:
    """Sample up to roughly `_MAX_SLICES` sort keys, as JSON, at which to split large groups."""
    num_slices = min(
        _MAX_SLICES, _SLICES_PER_SHUFFLE_PARTITION * _shuffle_partitions(keyed_df)
    )
    row_count = keyed_df.count()
    min_slice_rows = int(
        keyed_df.sparkSession.conf.get(MIN_SLICE_ROWS_SETTING, str(MIN_SLICE_ROWS))
    )
    slice_rows = max(min_slice_rows, row_count // num_slices)
    if row_count <= slice_rows:
        return []
    step = min(_SAMPLES_PER_SLICE, slice_rows)
    sorted_samples = F.sort_array(F.collect_list("_place"))
    boundaries_df = (
        keyed_df.select("_place")
        .sample(fraction=step / slice_rows, seed=_SAMPLE_SEED)
        .groupBy("_place.group")
        .agg(
            F.filter(sorted_samples, lambda _, index: (index + 1) % step == 0).alias(
                "cuts"
            )
        )
        .select(F.explode("cuts").alias("cut"))
    )
    sort_key_json = F.to_json("cut", _JSON_OPTIONS)
    group_hash = F.xxhash64("cut.group")
    return boundaries_df.select(
        sort_key_json.alias("place"), group_hash.alias("group_hash")
    ).collect()


def _combine_slice_results(
    windowed_df: DataFrame,
    sliced_df: DataFrame,
    keys: Sequence[str],
    running: Mapping[str, Column],
    totals: Mapping[str, Column],
    previous: Mapping[str, Column],
) -> DataFrame:
    """Combine per-slice window results with aggregates from the group's other slices."""
    join_key = F.struct(*keys, "_slice")
    summaries_df = (
        sliced_df.filter("_is_cut")
        .groupBy(*keys, "_slice")
        .agg(
            *(
                F.sum(value).alias(name)
                for name, value in {**running, **totals}.items()
            ),
            *(
                F.max_by(value, F.when(value.isNotNull(), F.col("_place"))).alias(name)
                for name, value in previous.items()
            ),
        )
    )
    group_window = Window.partitionBy(*keys).orderBy("_slice")
    carryover = F.struct(
        *(
            F.sum(name).over(_preceding_frame(group_window)).alias(name)
            for name in running
        ),
        *(
            F.sum(name).over(_unbounded_frame(group_window)).alias(name)
            for name in totals
        ),
        *(
            F.last(name, True).over(_preceding_frame(group_window)).alias(name)
            for name in previous
        ),
    )
    # A group with n boundaries has n + 1 slices, so this broadcasts at most two rows per boundary.
    carryover_df = F.broadcast(
        summaries_df.select(join_key.alias("_part"), carryover.alias("_inherited"))
    )

    carryover_col = F.col("_inherited")
    return windowed_df.join(
        carryover_df, join_key == F.col("_part"), "left"
    ).withColumns(
        {name: F.coalesce(F.col(name) + carryover_col[name], name) for name in running}
        | {name: F.coalesce(carryover_col[name], name) for name in totals}
        | {name: F.coalesce(name, carryover_col[name]) for name in previous}
    )


def _preceding_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _cumulative_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _unbounded_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
