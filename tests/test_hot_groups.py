"""Tests comparing the skew-handling operators with brute-force reference implementations."""

from collections import Counter
from random import Random

import pytest
from pyspark.sql import functions as F

from spendlake.operators.graphs import connected_components, find_roots
from spendlake.operators.group_sizes import MAX_BROADCAST_GROUPS, with_group_size
from spendlake.operators.ordered import nulls_last, with_window_columns
from spendlake.operators.sessions import build_record_table
from spendlake.operators.spend import cost_trend
from tests.comparing import assert_same_rows, collect_sorted_tuples, values
from tests.rows import at, day, frame, requests


def largest_task_share(df):
    partition_sizes = values(
        df.groupBy(F.spark_partition_id()).agg(F.count("number").alias("n")), "n"
    )
    return max(partition_sizes) / sum(partition_sizes)


@pytest.mark.parametrize("keys", [["key"], ["key", "flag"], []])
@pytest.mark.parametrize("sliced", [True, False])
def test_window_columns_match_reference(spark, request, keys, sliced):
    if sliced:
        request.getfixturevalue("small_slices")
    rng = Random(1)
    rows = [
        {
            "id": row_id,
            "key": rng.choice(["hot", "hot", None, "", f"k{rng.randrange(99)}"]),
            "flag": rng.choice([True, None]),
            "time": rng.choice([None, at(0), at(rng.randrange(50) / 1e6)]),
            "amount": rng.randrange(-5, 9),
            "mark": rng.choice([None] * 40 + [row_id]),
        }
        for row_id in range(900)
    ]
    schema = (
        "id int, key string, flag boolean, time timestamp_ntz, amount int, mark int"
    )
    windowed_df = with_window_columns(
        frame(spark, schema, rows),
        keys,
        [*nulls_last("time"), "id"],
        running={"so_far": F.col("amount")},
        totals={"size": F.lit(1)},
        previous={"last_id": F.col("id"), "last_mark": F.col("mark")},
    )

    sizes = Counter(tuple(row[key] for key in keys) for row in rows)
    state = {}
    expected = []
    for row in sorted(
        rows, key=lambda row: (row["time"] is None, row["time"], row["id"])
    ):
        group = tuple(row[key] for key in keys)
        running_sum, last_id, last_mark = state.get(group, (0, None, None))
        expected.append(
            (row["id"], running_sum + row["amount"], sizes[group], last_id, last_mark)
        )
        mark = last_mark if row["mark"] is None else row["mark"]
        state[group] = (running_sum + row["amount"], row["id"], mark)
    assert_same_rows(
        collect_sorted_tuples(
            windowed_df, "id", "so_far", "size", "last_id", "last_mark"
        ),
        expected,
    )


@pytest.mark.parametrize("order", ["id", "constant"])
def test_hot_key_is_split_across_partitions_even_with_tied_sort_keys(
    spark, small_slices, uncoalesced, order
):
    skewed_df = spark.range(0, 6000, 1, 1).selectExpr(
        "id", "'hot' AS key", "id DIV 9999 AS constant"
    )
    numbered_df = with_window_columns(
        skewed_df, ["key"], [order], running={"number": F.lit(1)}
    )
    assert values(numbered_df, "number") == list(range(1, 6001))
    assert largest_task_share(numbered_df) < 0.2


def test_global_window_output_is_sorted(spark, small_slices):
    numbered_df = with_window_columns(
        spark.range(500), [], [-F.col("id")], running={"number": F.lit(1)}
    )
    assert [tuple(row) for row in numbered_df.collect()] == [
        (499 - n, n + 1) for n in range(500)
    ]


def test_group_sizes_are_correct_for_broadcast_and_non_broadcast_groups(spark):
    keys = [0] * 2000 + [
        key for key in range(1, 2 * MAX_BROADCAST_GROUPS) for _ in range(key % 3 + 1)
    ]
    result_df = with_group_size(
        frame(spark, "key int", [(key,) for key in keys]), ["key"], "size"
    )
    sizes = Counter(keys)
    assert collect_sorted_tuples(result_df) == [(key, sizes[key]) for key in keys]


def test_outlier_date_produces_full_date_spine_across_partitions(spark):
    outlier_date = day(200_000)
    trend_df = cost_trend(requests(spark, {}, {"request_date": outlier_date}))
    assert trend_df.agg(F.count("*"), F.max("request_date")).first() == (
        200_001,
        outlier_date,
    )
    assert largest_task_share(trend_df.withColumnRenamed("avg_7d", "number")) < 0.6


def test_duplicate_requests_are_numbered_across_partitions(spark, uncoalesced):
    duplicates_df = requests(spark, {}).withColumn(
        "copy", F.explode(F.expr("sequence(1, 95000)"))
    )
    records_df = build_record_table(
        duplicates_df, frame(spark, "session_id string, turns long", [("s", 95_000)])
    )
    assert values(records_df, "position") == list(range(1, 95_001))
    assert largest_task_share(records_df.withColumnRenamed("position", "number")) < 0.4


def test_find_roots_handles_deep_chain_and_random_trees(spark):
    rng = Random(2)
    parents = {node: node - 1 for node in range(1, 1500)}
    parents |= {node: rng.randrange(2000, node) for node in range(2005, 2400)}
    expected = {}
    for node, parent in sorted(parents.items()):
        root, depth = expected.get(parent, (parent, 0))
        expected[node] = (root, depth + 1)
    roots_df = find_roots(frame(spark, "node long, parent long", list(parents.items())))
    assert collect_sorted_tuples(roots_df) == [
        (node, *root_and_depth) for node, root_and_depth in expected.items()
    ]


def test_connected_components_handles_shuffled_chain_star_and_random_graph(spark):
    rng = Random(3)
    chain = rng.sample(range(300), 300)
    edges = [
        *zip(chain, chain[1:]),
        *((999, leaf) for leaf in range(400, 500)),
        (7000, 7000),
    ]
    edges += [
        (rng.randrange(1000, 1300), rng.randrange(1000, 1300)) for _ in range(200)
    ]
    components = {node: {node} for edge in edges for node in edge}
    for a, b in edges:
        merged = components[a] | components[b]
        components |= dict.fromkeys(merged, merged)
    expected = sorted(
        (node, min(component))
        for node, component in components.items()
        if node != min(component)
    )
    assert (
        collect_sorted_tuples(
            connected_components(frame(spark, "a long, b long", edges))
        )
        == expected
    )
