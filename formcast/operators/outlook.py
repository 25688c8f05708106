"""Monte Carlo simulation of the rest of the season, resampling each player's past scores."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formcast.operators.keyed import (
    get_latest_per_key,
    join_lookup,
    repartition_and_group,
    top_n_per_group,
)
from formcast.operators.picks import TOP_PLAYERS
from formcast.operators.schedule import get_distinct_sides, filter_upcoming
from formcast.schemas import MATCH_ORDER
from formcast.sources.workspace import checkpoint

# With this many simulations, a probability of 0.5 has a standard error of 0.016.
SIMULATED_SEASONS = 1_000
# Target number of players per bucket, simulated together in one task.
_HEAT_PLAYERS = 1_000
_LEADERS_SCHEMA = "league_id BIGINT, season BIGINT, player_id BIGINT, total BIGINT"


def build_standings(
    history: DataFrame, fixtures: DataFrame, teams: DataFrame
) -> DataFrame:
    """Return each player's league, points to date, remaining matches and ``scores`` histogram.

    Players with no non-null points are excluded.
    """
    latest_teams = get_latest_per_key(history, ["player_id"], MATCH_ORDER).select(
        "player_id", "team_id"
    )
    players = (
        history.dropna(subset=["total_points"])
        .groupBy("player_id", "total_points")
        .count()
        .groupBy("player_id")
        .agg(
            F.sort_array(F.collect_list(F.struct("total_points", "count"))).alias(
                "scores"
            ),
            F.sum(F.col("total_points") * F.col("count")).alias("points_so_far"),
            F.sum("count").alias("n_known"),
        )
        .join(latest_teams, "player_id")
    )
    remaining_counts = (
        get_distinct_sides(filter_upcoming(fixtures))
        .groupBy("team_id")
        .agg(F.count("*").alias("n_left"))
    )
    team_lookup = teams.join(remaining_counts, "team_id", "left").selectExpr(
        "team_id", "league_id", "coalesce(n_left, 0) AS n_remaining"
    )
    expected_total = F.expr("points_so_far + n_remaining * (points_so_far / n_known)")
    return join_lookup(players, team_lookup, "team_id", "inner").withColumn(
        "expected_total", expected_total
    )


def with_finish_probabilities(
    standings: DataFrame, n_seasons: int = SIMULATED_SEASONS, seed: int = 0
) -> DataFrame:
    """Add each player's simulated probability of finishing first or in their league's top 15.

    ``standings`` should be the materialised output of ``build_standings``. Leagues too large for
    one task are hashed into buckets (the ``heat`` column), whose top players are then re-ranked
    per season. A player's random stream depends only on their id and the seed, so bucketing does
    not change the result.
    """
    if n_seasons < 1:
        raise ValueError("seasons must be positive.")
    n_buckets = F.ceil(F.count("*") / _HEAT_PLAYERS).alias("n_heats")
    large_leagues = checkpoint(
        standings.groupBy("league_id").agg(n_buckets).filter("n_heats > 1")
    )
    bucket_key = F.concat_ws(
        ":", "league_id", F.pmod(F.xxhash64("player_id"), "n_heats")
    )
    bucketed = join_lookup(
        standings, large_leagues, "league_id", table_rows=large_leagues.count()
    ).withColumn("heat", bucket_key)

    def simulate_bucket_leaders(bucket: pa.Table) -> pa.Table:
        ids, totals = _simulate_seasons(bucket, n_seasons, seed)
        league_ids = pa.repeat(bucket["league_id"][0], ids.size)
        columns = (
            league_ids,
            np.arange(n_seasons).repeat(ids.shape[1]),
            ids.ravel(),
            totals.ravel(),
        )
        return pa.table(columns, ["league_id", "season", "player_id", "total"])

    def simulate_finish_counts(league: pa.Table) -> pa.Table:
        ids, _ = _simulate_seasons(league, n_seasons, seed)
        unique_ids, n_top = np.unique(ids, return_counts=True)
        n_wins = np.bincount(
            np.searchsorted(unique_ids, ids[:, 0]), minlength=len(unique_ids)
        )
        return pa.table({"player_id": unique_ids, "n_wins": n_wins, "n_top": n_top})

    league_groups = repartition_and_group(bucketed.filter("n_heats IS NULL"), "heat")
    bucket_groups = repartition_and_group(
        bucketed.filter("n_heats IS NOT NULL"), "heat"
    )
    order_by = [F.desc("total"), "player_id"]
    league_leaders = top_n_per_group(
        bucket_groups.applyInArrow(simulate_bucket_leaders, _LEADERS_SCHEMA),
        ["league_id", "season"],
        order_by,
        TOP_PLAYERS,
        "place",
    )
    finish_counts = league_groups.applyInArrow(
        simulate_finish_counts, "player_id BIGINT, n_wins BIGINT, n_top BIGINT"
    ).union(
        league_leaders.groupBy("player_id").agg(
            F.count_if(F.col("place") == 1), F.count("*")
        )
    )
    return standings.join(finish_counts, "player_id", "left").selectExpr(
        *standings.columns,
        f"coalesce(n_wins, 0) / {n_seasons} AS win_chance",
        f"coalesce(n_top, 0) / {n_seasons} AS top15_chance",
    )


def _simulate_seasons(
    players: pa.Table, n_seasons: int, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return arrays of the top players' ids and totals, one row per season, in rank order."""
    players = players.sort_by("player_id")
    totals = np.empty((n_seasons, len(players)), np.int64)
    for player_index, player in enumerate(players.to_pylist()):
        points, counts = np.array(
            [list(score.values()) for score in player["scores"]]
        ).T
        rng = np.random.default_rng([seed % 2**64, player["player_id"] % 2**64])
        sampled_counts = rng.multinomial(
            player["n_remaining"], counts / counts.sum(), n_seasons
        )
        totals[:, player_index] = player["points_so_far"] + sampled_counts @ points
    top_indices = np.argsort(-totals, axis=1, kind="stable")[:, :TOP_PLAYERS]
    return players["player_id"].to_numpy()[top_indices], np.take_along_axis(
        totals, top_indices, axis=1
    )
