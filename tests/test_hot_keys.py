"""Tests for the code paths that handle skewed keys and large tables."""

import pytest
from pyspark.sql import functions as F
from formcast.operators.features import build_features
from formcast.operators.form import with_form, with_weighted_form
from formcast.operators.keyed import (
    BROADCAST_ROWS_SETTING,
    SLICE_ROWS_SETTING,
    get_latest_per_key,
    join_lookup,
    of_players,
)
from tests.support import (
    configured,
    make_df,
    match,
    get_executed_plan,
    collect_sorted_rows,
)

FORCE_SKEW_HANDLING_CONF = {
    SLICE_ROWS_SETTING: "3",
    BROADCAST_ROWS_SETTING: "-1",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}
SMALL_PARTITIONS_CONF = {
    "spark.sql.shuffle.partitions": "30",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "32k",
}


def test_hot_key_is_split_across_partitions(spark):
    history_df = make_df(
        spark, "match_history", [match(1, n, n % 38) for n in range(12_000)]
    )
    conf = {
        **FORCE_SKEW_HANDLING_CONF,
        SLICE_ROWS_SETTING: "200",
        "spark.sql.shuffle.partitions": "8",
    }
    with configured(spark, conf):
        counts_df = (
            with_form(history_df)
            .groupBy(F.spark_partition_id())
            .agg(F.count("starts_last5"))
        )
        partition_sizes = [size for _, size in counts_df.collect()]
    assert sum(partition_sizes) == 12_000 and max(partition_sizes) < 4_000


def test_price_join_does_not_reintroduce_skew(spark):
    history_df = make_df(
        spark, "match_history", [match(1, n, n % 38) for n in range(12_000)]
    )
    players_df = make_df(spark, "players", [{"id": 1, "now_cost": 50}])
    conf = {
        **FORCE_SKEW_HANDLING_CONF,
        SLICE_ROWS_SETTING: "200",
        BROADCAST_ROWS_SETTING: "1",
    }
    with configured(spark, {**conf, "spark.sql.shuffle.partitions": "8"}):
        features_df = build_features(history_df, players_df).withColumn(
            "task", F.spark_partition_id()
        )
        partition_sizes = features_df.toPandas().groupby("task").premium_tag.sum()
    assert sum(partition_sizes) == 12_000 and max(partition_sizes) < 4_000


def test_exponential_weighting_is_numerically_stable_for_long_history(spark):
    points = [
        None if 300 <= n < 1_600 or n % 7 == 0 else n % 11 - 2 for n in range(3_000)
    ]
    history_df = make_df(
        spark,
        "match_history",
        [match(1, n, total_points=p) for n, p in enumerate(points)],
    )
    expected, total, weight, mean = [], 0.0, 0.0, None
    for value in points:
        total, weight = total / 2, weight / 2
        if value is not None:
            total, weight = total + value, weight + 1
            mean = total / weight
        expected.append(mean)
    actual = collect_sorted_rows(
        with_weighted_form(history_df), "match_seq", "weighted_points"
    )
    assert [value for _, value in actual] == pytest.approx(expected, abs=1e-12)


def test_lookup_against_large_aggregate_uses_skew_join(spark):
    facts_df = spark.range(0, 60_000, 1, 12).selectExpr(
        "IF(id % 3 = 0, 0, id % 900) AS key", "id"
    )
    with configured(spark, {**FORCE_SKEW_HANDLING_CONF, **SMALL_PARTITIONS_CONF}):
        assert "skew=true" in get_executed_plan(
            join_lookup(facts_df, facts_df.groupBy("key").count(), "key")
        )


def test_per_player_deduplication_does_not_disable_upstream_skew_join(spark):
    df = spark.range(0, 60_000, 1, 12).selectExpr(
        "IF(id % 3 = 0, 0, id % 900) player_id", "id"
    )
    with configured(spark, {**FORCE_SKEW_HANDLING_CONF, **SMALL_PARTITIONS_CONF}):
        plan = get_executed_plan(
            get_latest_per_key(of_players(df, df), ["player_id"], ["id"])
        )
    assert "skew=true" in plan and "1, Partial" in plan


def test_lookup_with_known_row_count_is_broadcast_only_up_to_threshold(spark):
    df = spark.range(10)
    with configured(spark, {**FORCE_SKEW_HANDLING_CONF, BROADCAST_ROWS_SETTING: "10"}):
        assert "Broadcast" in get_executed_plan(
            join_lookup(df, df, "id", table_rows=10)
        )
        assert "Broadcast" not in get_executed_plan(
            join_lookup(df, df, "id", table_rows=11)
        )
