"""Check budget-constrained squad optimisation against brute-force search."""

import random
from collections import Counter
from itertools import chain, combinations, product

import pytest

from formcast.operators.squads import optimise_squads
from formcast.plans.picks import budget_squads

CANDIDATE_SCHEMA = "league_id BIGINT, player_id BIGINT, position INT, now_cost INT, expected_points DOUBLE"


def assert_valid_squad(squad, candidates, position_quotas, budget):
    members = [
        candidate
        for candidate in candidates
        if candidate["player_id"] in squad.player_ids
    ]
    assert squad.player_ids == sorted(set(squad.player_ids))
    assert Counter(member["position"] for member in members) == position_quotas
    assert squad.squad_cost == sum(member["now_cost"] for member in members) <= budget
    assert squad.squad_points == pytest.approx(
        sum(m["expected_points"] for m in members)
    )
    assert squad.n_candidates == len(candidates)


def test_optimised_squads_maximise_points_within_budget(spark):
    rng = random.Random(5)
    position_quotas = {1: 1, 2: 3, 3: 2}
    budget = 24
    candidates = [
        {
            "league_id": league_id,
            "player_id": 100 * league_id + player_index,
            "position": rng.choice([1, 2, 2, 3]),
            "now_cost": rng.choice([1, 3, 3, 3, 5, 8, 24, 30]),
            "expected_points": rng.choice([-1.5, 0.0, 2.0, rng.uniform(-2, 9)]),
        }
        for league_id in range(60)
        for player_index in range(rng.randint(1, 26))
    ]
    squad_rows = optimise_squads(
        spark.createDataFrame(candidates, CANDIDATE_SCHEMA), budget, position_quotas
    ).collect()
    squads_by_league = {squad.league_id: squad for squad in squad_rows}
    assert 10 < len(squads_by_league) < 60
    for league_id in range(60):
        league_candidates = [
            candidate for candidate in candidates if candidate["league_id"] == league_id
        ]
        position_combos = [
            combinations([c for c in league_candidates if c["position"] == p], n)
            for p, n in position_quotas.items()
        ]
        feasible_totals = [
            sum(member["expected_points"] for member in chain(*squad))
            for squad in product(*position_combos)
            if sum(member["now_cost"] for member in chain(*squad)) <= budget
        ]
        assert (league_id in squads_by_league) == bool(feasible_totals)
        if feasible_totals:
            assert squads_by_league[league_id].squad_points == pytest.approx(
                max(feasible_totals)
            )
            assert_valid_squad(
                squads_by_league[league_id], league_candidates, position_quotas, budget
            )
