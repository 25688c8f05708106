"""Tests for the physical plan properties that determine whether jobs scale."""

import re

import pytest

from formcast.catalog import JOBS
from formcast.operators.features import build_features
from formcast.operators.keyed import BROADCAST_ROWS_SETTING
from formcast.sources.tables import read_table
from tests.support import configured, get_executed_plan

NO_BROADCAST_CONF = {
    BROADCAST_ROWS_SETTING: "-1",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


@pytest.fixture
def plan(spark, tiny_dir):
    with configured(
        spark, {**NO_BROADCAST_CONF, "spark.sql.maxMetadataStringLength": "1000"}
    ):
        yield lambda name: get_executed_plan(JOBS[name](spark, tiny_dir))


def shuffle_keys(plan_text):
    return sorted(re.findall(r"Exchange hashpartitioning\((\w+)#", plan_text))


@pytest.mark.parametrize(
    "name", ["rolling_form", "weighted_form", "player_rates_to_date", "start_streaks"]
)
def test_player_windows_share_one_shuffle_and_sort(plan, name):
    plan_text = plan(name)
    assert shuffle_keys(plan_text) == ["player_id"]
    assert plan_text.count(" Sort [") == 1


def test_features_need_no_shuffle_when_tables_are_bucketed_by_player(spark, tiny_dir):
    for name, key in [("match_history", "player_id"), ("players", "id")]:
        read_table(spark, tiny_dir, name).write.bucketBy(4, key).saveAsTable(name)
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        features_df = build_features(
            spark.table("match_history"), spark.table("players")
        )
        assert shuffle_keys(get_executed_plan(features_df)) == []


def test_latest_state_shuffles_only_latest_matches_per_player(plan):
    plan_text = plan("latest_state")
    assert shuffle_keys(plan_text) == ["player_id"]
    assert re.search(r"WindowGroupLimit .* 5, Partial", plan_text)


def test_scans_use_column_pruning_and_predicate_pushdown(plan):
    plan_text = plan("points_conceded_by_position")
    assert (
        "struct<position:int,total_points:int,was_home:boolean,opponent_team:bigint>"
        in plan_text
    )
    assert "PushedFilters: [IsNotNull(opponent_team), IsNotNull(was_home)]" in plan_text


@pytest.mark.parametrize(
    "name", ["league_top_players", "value_picks", "top_pick_backtest"]
)
def test_top_n_limit_is_applied_before_shuffle(plan, name):
    assert re.search(r"WindowGroupLimit \[league_id.* Partial", plan(name))


def test_top_players_avoids_global_sort(plan):
    assert "TakeOrderedAndProject" in plan("top_players")
