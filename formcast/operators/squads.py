"""Squad optimisation: maximise expected points in each league under a budget constraint."""

from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formcast.operators.keyed import top_n_per_group

# Number of squad slots per position, and the squad budget in tenths.
SQUAD_SHAPE = {1: 2, 2: 5, 3: 5, 4: 3}
BUDGET = 1000

_SQUAD_SCHEMA = (
    "league_id BIGINT, squad_points DOUBLE, squad_cost BIGINT, player_ids ARRAY<BIGINT>"
)


def optimise_squads(
    candidates: DataFrame,
    budget: int = BUDGET,
    squad_shape: Mapping[int, int] = SQUAD_SHAPE,
) -> DataFrame:
    """Return an optimal squad for each league with a feasible one. ``candidates`` is read twice.

    For each position and price, an optimal squad needs at most the top N players, where N is the
    number of slots. This prunes a league of any size to a few players per affordable price,
    which a single task can solve exactly.
    """
    top_candidates = top_n_per_group(
        candidates.filter(F.col("now_cost") <= budget),
        ["league_id", "position", "now_cost"],
        [F.desc("expected_points"), "player_id"],
        max(squad_shape.values()),
        "place",
    )

    def solve_league(league: pa.Table) -> pa.Table:
        league = league.sort_by("player_id")
        ids, positions, costs, points = (
            league[name].to_numpy()
            for name in ("player_id", "position", "now_cost", "expected_points")
        )
        selected = _solve_knapsack(positions, costs, points, budget, squad_shape)
        return pa.table(
            {
                "league_id": league["league_id"][:1],
                "squad_points": [points[selected].sum()],
                "squad_cost": [int(costs[selected].sum())],
                "player_ids": pa.array([ids[selected]], pa.list_(pa.int64())),
            }
        )

    squads = top_candidates.groupBy("league_id").applyInArrow(
        solve_league, _SQUAD_SCHEMA
    )
    candidate_counts = candidates.groupBy("league_id").agg(
        F.count("*").alias("n_candidates")
    )
    return candidate_counts.join(
        squads.filter(F.array_size("player_ids") > 0), "league_id"
    )


def _solve_knapsack(
    positions: np.ndarray,
    costs: np.ndarray,
    points: np.ndarray,
    budget: int,
    squad_shape: Mapping[int, int],
) -> list[int]:
    """Return the sorted row indices of the optimal squad, or an empty list if none is feasible.

    ``dp[n, c]`` is the maximum points for ``n`` players with a total cost of at most ``c``.
    Positions are processed sequentially, so a player can only fill a slot of their own position.
    """
    squad_size = sum(squad_shape.values())
    dp = np.full((squad_size + 1, budget + 1), -np.inf)
    dp[0] = 0.0
    decisions = []
    offset = 0
    for position, n_slots in squad_shape.items():
        for row in np.flatnonzero(positions == position):
            with_player = (
                dp[offset : offset + n_slots, : budget + 1 - costs[row]] + points[row]
            )
            without_player = dp[offset + 1 : offset + n_slots + 1, costs[row] :]
            decisions.append((row, offset, with_player > without_player))
            np.maximum(without_player, with_player, out=without_player)
        offset += n_slots
    if np.isinf(dp[squad_size, budget]):
        return []
    selected, remaining = [], budget
    for row, offset, taken in reversed(decisions):
        slot = squad_size - len(selected) - offset - 1
        if (
            0 <= slot < len(taken)
            and costs[row] <= remaining
            and taken[slot, remaining - costs[row]]
        ):
            selected.append(row)
            remaining -= costs[row]
    return sorted(selected)
