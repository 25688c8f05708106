"""Check features against hand-calculated values for eleven matches with fictional players.

The data covers a double gameweek, a missed gameweek, the 59/60-minute boundary, points with zero
minutes, an opponent with no players, a player with one match, one with no matches and one who is
no longer in the players table.
"""

import pytest
from formcast.operators.features import (
    build_features,
    is_complete,
    build_next_match_features,
)
from formcast.operators.schedule import NoUpcomingFixtures, require_next_gameweek
from formcast.operators.strength import STRENGTHS, TeamStrengths
from formcast.sources.csv_files import read_history_csv
from tests.support import make_df, collect_sorted_rows

HISTORY_CSV = """\
player_id,player_name,position,team_id,gameweek,total_points,minutes,was_home,opponent_team,\
goals_scored,assists,clean_sheets
1,Ada Stone,3,1,1,2,90,True,2,0,0,0
1,Ada Stone,3,1,2,9,60,False,3,1,1,0
1,Ada Stone,3,1,3,1,59,True,4,0,0,0
1,Ada Stone,3,1,3,12,90,False,2,2,0,0
1,Ada Stone,3,1,5,0,0,True,3,0,0,0
1,Ada Stone,3,1,6,6,45,False,9,1,0,0
2,"Bo ""Wall"" Reed, Jr",1,2,1,0,0,False,1,0,0,0
2,"Bo ""Wall"" Reed, Jr",1,2,2,-1,0,False,4,0,0,0
3,Cy Øst,4,3,2,8,90,True,1,1,0,0
5,Eli Moor,2,4,2,6,90,True,2,0,0,1
5,Eli Moor,2,4,3,2,90,False,1,0,0,0
"""
PRICES = {1: 125, 2: 45, 3: 110, 4: 50}
# The next gameweek is 7, in which team 1 has two fixtures and team 4 has none.
FIXTURES = [
    (6, True, 9, 1),
    (None, False, 3, 4),
    (7, False, 1, 2),
    (7, False, 3, 1),
    (8, False, 4, 2),
]

EXPECTED_MATCH_FEATURES = {
    "last_points": [None, 2, 9, 1, 12, 0, None, 0, None, None, 6],
    "form_last3": [2, 5.5, 4, 7.3333, 4.3333, 6, 0, -0.5, 8, 6, 4],
    "form_last5": [2, 5.5, 4, 6, 4.8, 5.6, 0, -0.5, 8, 6, 4],
    "minutes_last5": [90, 75, 69.6667, 74.75, 59.8, 50.8, 0, 0, 90, 90, 90],
    "starts_last5": [1, 2, 2, 3, 3, 2, 0, 0, 1, 1, 2],
    "goals_last3": [0, 1, 1, 3, 2, 3, 0, 0, 1, 0, 0],
    "goals_last5": [0, 1, 1, 3, 3, 4, 0, 0, 1, 0, 0],
    "assists_last3": [0, 1, 1, 1, 0, 0, 0, 0, 0, 0, 0],
    "assists_last5": [0, 1, 1, 1, 1, 1, 0, 0, 0, 0, 0],
    "home_avg": [1, 0, 1, 0, 1, 0, 0, 0, 8, 6, 0],
    "points_per_90": [2, 13.5, 1.5254, 12, 0, 12, 0, 0, 8, 6, 2],
    "season_avg": [*[5] * 6, -0.5, -0.5, 8, 4, 4],
    "season_points_total": [*[30] * 6, -1, -1, 8, 8, 8],
    "season_points_per_appearance": [*[6] * 6, -1, -1, 8, 4, 4],
    "season_goal_rate": [*[0.8] * 6, 0, 0, 1, 0, 0],
    "season_assist_rate": [*[0.2] * 6, 0, 0, 0, 0, 0],
    "opp_att_strength": [0, 1, 0, 0, 1, 0.4, 0.6667, 0, 0.6667, 0, 0.6667],
    "premium_tag": [*[1] * 9, 0, 0],
    "target_next_points": [9, 1, 12, 0, 6, None, -1, None, None, 2, None],
    "expected_points": [2, 4.5833, 3.0963, 6.0907, 2.8793, 3.3867, 0, 0, 8, 6, 4],
}


def close(expected):
    return pytest.approx(expected, abs=1e-4)


@pytest.fixture(scope="module")
def history(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("example") / "history.csv"
    path.write_text(HISTORY_CSV, encoding="utf-8")
    return read_history_csv(spark, str(path))


@pytest.fixture(scope="module")
def players(spark):
    return make_df(
        spark,
        "players",
        [{"id": player_id, "now_cost": cost} for player_id, cost in PRICES.items()],
    )


@pytest.fixture(scope="module")
def fixtures(spark):
    columns = ("fixture_seq", "event", "finished", "team_h", "team_a")
    rows = [dict(zip(columns, (seq, *fixture))) for seq, fixture in enumerate(FIXTURES)]
    return make_df(spark, "fixtures", rows)


@pytest.fixture(scope="module")
def features(history, players):
    return build_features(history, players).orderBy("player_id", "match_seq").toArrow()


@pytest.mark.parametrize("name", EXPECTED_MATCH_FEATURES)
def test_match_features_have_expected_values(features, name):
    assert features[name].to_pylist() == close(EXPECTED_MATCH_FEATURES[name])


def test_premium_threshold_in_tenths_tags_only_expensive_players(history, players):
    features_df = build_features(history, players, premium_threshold=110)
    tags_df = features_df.select("player_id", "premium_tag")
    assert collect_sorted_rows(tags_df.distinct()) == [(1, 1), (2, 0), (3, 1), (5, 0)]


def test_team_strengths(history):
    assert collect_sorted_rows(
        TeamStrengths.of(history).table, "team_id", *STRENGTHS
    ) == [
        close((1, 0.6667, 3.3333, 0.5)),
        close((2, 0, 6.6667, 1)),
        close((3, 1, 4.5, 0.675)),
        close((4, 0, 0, 0)),
        close((9, None, 6, 0.9)),
    ]


def test_double_gameweek_uses_last_fixture_and_blank_uses_average_opponent(
    history, players, fixtures
):
    columns = (
        "opponent_team",
        "was_home",
        "opp_att_strength",
        "opp_def_strength",
        "now_cost",
    )
    assert collect_sorted_rows(
        build_next_match_features(history, players, fixtures), "player_id", *columns
    ) == [
        close((1, 3, 0, 1, 0.675, 12.5)),
        close((2, 1, 0, 0.6667, 0.5, 4.5)),
        close((3, 1, 1, 0.6667, 0.5, 11)),
        close((5, None, 0, 0.7778, 0.5583, None)),
    ]


def test_require_next_gameweek_raises_when_season_is_finished(fixtures):
    assert require_next_gameweek(fixtures) == 7
    with pytest.raises(NoUpcomingFixtures):
        require_next_gameweek(fixtures.filter("finished OR event IS NULL"))
