"""Test operators against brute-force results on inputs skewed toward one key or point."""

from datetime import date

import numpy as np
import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from aislewise.operators.components import connected_components
from aislewise.operators.density import dbscan_2d
from aislewise.operators.intervals import sum_neighbor_intervals
from aislewise.operators.joins import DimensionTable, lookup, salted_join
from aislewise.operators.neighbors import nearest_neighbors
from aislewise.operators.quantiles import exact_quantiles
from aislewise.operators.ranking import with_row_number
from aislewise.operators.sampling import block_randomize, with_stratified_holdout
from aislewise.operators.series import extend_hourly, value_at_offset
from aislewise.sources.tables import literal_table
from tests.comparison import (
    to_pandas,
    assert_same_rows,
    brute_force_clusters,
    collect_rows,
)


def test_quantiles_are_exact_for_group_spanning_partitions(spark, many_partitions):
    rng = np.random.default_rng(1)
    groups = {
        "hot": rng.normal(size=3000).round(2),
        None: np.array([1.0, 2, 3, 10]),
        "one": np.array([4.0]),
    }
    rows = [(key, value) for key, values in groups.items() for value in values] + [
        ("hot", None),
        ("none", None),
    ]
    df = literal_table(spark, rows, "key string, x double")
    actual = exact_quantiles(df, ["key"], "x", {"low": 0.0, "median": 0.5, "high": 0.9})
    assert_same_rows(
        collect_rows(actual),
        [(key, *np.quantile(x, [0, 0.5, 0.9]).tolist()) for key, x in groups.items()],
    )


def test_row_numbers_are_consecutive_across_partitions(spark, many_partitions):
    ranked_df = with_row_number(
        spark.range(1000).withColumn("key", F.col("id") < 10), ["key"], [F.desc("id")]
    )
    expected = [
        (n, True, 10 - n, 10) if n < 10 else (n, False, 1000 - n, 990)
        for n in range(1000)
    ]
    assert_same_rows(collect_rows(ranked_df), expected)


def test_row_numbers_are_correct_after_task_retries(spark, many_partitions):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("executor lost")

    flaky_df = spark.range(0, 500, 1, 3).mapInArrow(fail_first_attempt, "id bigint")
    assert_same_rows(
        collect_rows(with_row_number(flaky_df, [], ["id"])),
        [(n, n + 1, 500) for n in range(500)],
    )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_plain_join(spark, large_dimensions, how):
    join_key = F.when(F.col("id") < 400, 1).when(F.col("id") < 700, F.col("id") % 50)
    facts = spark.range(1000).withColumn("key", join_key)
    dimension = spark.range(40).select(
        F.col("id").cast("int").alias("key"), (F.col("id") * 2).alias("value")
    )
    assert_same_rows(
        collect_rows(lookup(facts, dimension, ["key"], how)),
        collect_rows(facts.join(dimension, "key", how)),
    )


def test_value_at_offset_uses_time_not_row_position(spark):
    series = literal_table(
        spark, [(1, 0, 1), (1, 1, 2), (1, 3, 3)], "key int, hour int, x int"
    )
    assert collect_rows(series.select(value_at_offset("x", "key", "hour", -1))) == [
        (None,),
        (1,),
        (None,),
    ]


def test_future_rows_never_replace_history(spark):
    day = date(2018, 8, 12)
    history = literal_table(
        spark, [(1, day, 9, 5)], "store int, day date, hour int, count int"
    )
    extended_df = extend_hourly(
        history, ["store", "day", "hour"], day, day, {"count": 0}
    )
    assert_same_rows(
        collect_rows(extended_df),
        [(1, day, hour, 5 * (hour == 9), hour != 9) for hour in range(24)],
    )
    assert (
        extend_hourly(
            history, ["store", "day", "hour"], day, date(2018, 8, 1), {"count": 0}
        ).count()
        == 1
    )


def test_intervals_sharing_an_endpoint_are_not_neighbors(spark):
    rows = [("a", 1, 0, 600, 3), ("b", 1, 600, 1200, 5), ("c", 1, 2400, 3000, 2)]
    rows += [
        ("reversed", 2, 900, 0, 7),
        ("no key", None, 900, 0, 7),
        ("no time", 1, None, None, 7),
    ]
    df = literal_table(
        spark, rows, "id string, key int, start bigint, end bigint, n int"
    )
    totals = sum_neighbor_intervals(df, "id", ["key"], ["n"], {"": None, "_30": 1800})
    expected = [("a", 0, 2, 0, 0), ("b", 0, 2, 0, 2), ("c", 8, 0, 5, 0)] + [
        (row[0], 0, 0, 0, 0) for row in rows[3:]
    ]
    assert_same_rows(collect_rows(totals), expected)


@pytest.mark.parametrize("size", [2, 3])
def test_block_randomize_selects_one_row_per_full_block_uniformly(
    spark, many_partitions, size
):
    blocks = to_pandas(block_randomize(spark.range(3001), ["id"], size, seed=3), "id")
    assert blocks.groupby("block").picked.sum().tolist() == [1] * (3000 // size) + [0]
    assert blocks.groupby(blocks.id % size).picked.mean().tolist() == pytest.approx(
        [1 / size] * size, abs=0.05
    )


def test_stratified_holdout_is_exact_and_independent_of_partitioning(spark):
    users = spark.range(119).withColumn("churned", F.col("id") < 25)
    first, second = (
        to_pandas(
            with_stratified_holdout(users.repartition(n), "id", ["churned"], 0.1, 5),
            "id",
        )
        for n in (1, 7)
    )
    assert first.groupby("churned").held_out.sum().to_dict() == {False: 9, True: 3}
    assert first.equals(second)


def test_dimension_with_few_wide_rows_is_not_broadcast(spark, monkeypatch):
    monkeypatch.setattr("aislewise.operators.joins.BROADCAST_BYTES", 1000)
    wide_dfs = [
        spark.range(3).selectExpr("id", f"{expr} as x")
        for expr in ("repeat('x', 999)", "sequence(1, 99)")
    ]
    assert [DimensionTable(df).is_small for df in (spark.range(3), *wide_dfs)] == [
        True,
        False,
        False,
    ]


def test_connected_components_of_shuffled_chain(spark):
    chain = np.random.default_rng(2).permutation(40).tolist()
    edges = literal_table(
        spark, [*zip(chain, chain[1:]), (101, 100), (100, 101)], "a bigint, b bigint"
    )
    assert dict(collect_rows(connected_components(edges))) == dict.fromkeys(
        chain, 0
    ) | {100: 100, 101: 100}


@pytest.mark.parametrize("candidates", [3, 900])
def test_nearest_neighbors_match_brute_force(spark, large_dimensions, candidates):
    rng = np.random.default_rng(3)
    points = rng.normal(size=(candidates + 60, 3)).round(2) * rng.choice(
        [0.01, 1], (candidates + 60, 1)
    )
    points[::3] = 0.5
    points[-1] = 170
    df = literal_table(
        spark,
        [(n, *p) for n, p in enumerate(points)],
        "id bigint, x double, y double, z double",
    )
    actual = nearest_neighbors(
        df.where(f"id >= {candidates}"), df.where(f"id < {candidates}"), "id", "xyz", 5
    )

    expected = []
    for query_id in range(candidates, len(points)):
        distances = np.sqrt(((points[:candidates] - points[query_id]) ** 2).sum(axis=1))
        neighbor_ids = np.argsort(distances, kind="stable")[:5].tolist()
        expected += [
            (query_id, rank, n, float(distances[n]))
            for rank, n in enumerate(neighbor_ids, 1)
        ]
    assert_same_rows(collect_rows(actual), expected)


def test_dbscan_matches_brute_force(spark):
    rng = np.random.default_rng(4)
    line_points = np.c_[np.linspace(10, 70, 700), np.full(700, -20.0)]
    points = np.r_[
        rng.uniform(-4, 4, (700, 2)),
        rng.normal(6, 0.3, (300, 2)),
        np.zeros((400, 2)),
        line_points,
    ]
    ids = rng.permutation(len(points))
    radii = {1: 0.2, 2: 0.45}
    df = literal_table(spark, zip(ids, *points.T), "id bigint, x double, y double")
    expected = [
        (key, *row)
        for key, radius in radii.items()
        for row in brute_force_clusters(ids, points, radius, 5)
    ]
    assert_same_rows(collect_rows(dbscan_2d(df, "id", "x", "y", radii, 5)), expected)


@pytest.mark.parametrize(("distance", "clusters"), [(1.595, {0}), (1.6001, {0, 48})])
def test_dbscan_connects_grid_cells_through_non_extreme_points(
    spark, distance, clusters
):
    angles = np.radians(np.arange(0, 360, 7.5))
    ring = 0.3 * np.c_[np.cos(angles), np.sin(angles)] + 0.35
    points = np.r_[
        ring, ring + distance * np.array([np.cos(angles[3]), np.sin(angles[3])])
    ]
    df = literal_table(
        spark, zip(range(len(points)), *points.T), "id bigint, x double, y double"
    )
    assert {
        row[-1] for row in collect_rows(dbscan_2d(df, "id", "x", "y", {1: 1.0}, 5))
    } == clusters


@pytest.mark.parametrize("join", [lookup, salted_join])
def test_lookup_and_salted_join_support_map_columns(spark, large_dimensions, join):
    facts = spark.range(60).selectExpr(
        "id % 2 as key", "map('n', id) as tags", "struct(map(1, id)) as nested"
    )
    joined_df = join(facts, spark.range(1).toDF("key"), ["key"])
    assert sorted(row.tags["n"] for row in joined_df.collect()) == list(range(0, 60, 2))
