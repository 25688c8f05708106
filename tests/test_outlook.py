"""Compare the Monte Carlo season simulation with exhaustive enumeration of a small season."""

from collections import Counter
from itertools import product

import pytest

from formcast.plans.picks import season_outlook
from tests.support import assert_results_equal, match, collect_sorted_rows, write_tables


def test_simulated_probabilities_match_exhaustive_enumeration(spark, tmp_path):
    points = {1: [2, 2, 6], 2: [0, 9, None], 3: [14], 4: [None], 5: [50]}
    team_by_player = {1: 1, 2: 2, 3: 3, 4: 1, 5: 99}
    history = [
        match(player, seq, total_points=score, team_id=team_by_player[player])
        for player, scores in points.items()
        for seq, score in enumerate(scores)
    ]
    games = [(4, None, 1, 2), (4, False, 1, 2), (5, False, 7, 1)]
    games += [(3, True, 1, 3), (None, False, 2, 3)]
    columns = "fixture_seq", "event", "finished", "team_h", "team_a"
    data_dir = write_tables(
        tmp_path,
        match_history=history,
        fixtures=[
            dict(zip(columns, (fixture_seq, *game)))
            for fixture_seq, game in enumerate(games)
        ],
        teams=[{"team_id": team, "league_id": 1} for team in (1, 2, 3)],
    )
    outcomes = [
        [10 + a + b, 9 + c, 14] for a, b, c in product(points[1], points[1], [0, 9])
    ]
    wins = Counter(totals.index(max(totals)) + 1 for totals in outcomes)
    win_probability = {
        player: pytest.approx(wins[player] / len(outcomes), abs=0.01)
        for player in points
    }
    assert collect_sorted_rows(season_outlook(spark, data_dir, seasons=40_000)) == [
        (1, 1, 10, 2, pytest.approx(10 + 20 / 3), win_probability[1], 1.0),
        (2, 1, 9, 1, 13.5, win_probability[2], 1.0),
        (3, 1, 14, 0, 14.0, 0.0, 1.0),
    ]


def test_partitioned_league_matches_single_task_result(spark, tiny_dir, monkeypatch):
    expected = season_outlook(spark, tiny_dir).toArrow()
    totals = (
        expected.to_pandas().groupby("league_id")[["win_chance", "top15_chance"]].sum()
    )
    assert totals.values.tolist() == [pytest.approx([1, 15])]
    monkeypatch.setattr("formcast.operators.outlook._HEAT_PLAYERS", 20)
    assert_results_equal(season_outlook(spark, tiny_dir), expected)


def test_empty_input_returns_no_rows(spark, empty_dir):
    assert season_outlook(spark, empty_dir).isEmpty()
