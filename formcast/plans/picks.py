"""Recommendation jobs for managers: player picks, replacements and value for money."""

from pyspark.sql import DataFrame, SparkSession

from formcast.operators import picks
from formcast.operators.outlook import (
    SIMULATED_SEASONS,
    build_standings,
    with_finish_probabilities,
)
from formcast.operators.squads import BUDGET, optimise_squads
from formcast.schemas import PLAYER_DETAIL_COLUMNS
from formcast.sources.tables import HISTORY_TABLE, read_tables
from formcast.sources.workspace import checkpoint


def league_top_players(
    spark: SparkSession, data_dir: str, count: int = picks.TOP_PLAYERS
) -> DataFrame:
    """Return the top players in each league by recent form.

    Returns up to ``count`` rows per league. ``pick_no`` ranks them by descending baseline, with
    ties broken by id. A player's league comes from their team in their latest match.
    """
    return picks.top_by_form(
        *read_tables(spark, data_dir, HISTORY_TABLE, "teams"), count
    ).select(
        "league_id", "pick_no", "player_id", *PLAYER_DETAIL_COLUMNS, "expected_points"
    )


def value_picks(
    spark: SparkSession, data_dir: str, count: int = picks.TOP_VALUES
) -> DataFrame:
    """Return the top players by expected points per unit price in each league and position.

    Returns up to ``count`` rows per group. Team, position and price are the current values from
    the player table; players without a valid position or price are excluded.
    """
    top_picks = picks.top_by_value(
        picks.filter_valid_offers(_read_market(spark, data_dir)), count
    )
    return top_picks.select(
        "league_id",
        "position",
        "pick_no",
        "player_id",
        "price",
        "expected_points",
        "points_per_price",
    )


def best_replacements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each player's best replacement in the same league and position at no extra cost.

    A replacement must have a higher baseline, and ties are broken by lowest cost. ``cost_saved`` is
    in tenths. The replacement columns are null if no player qualifies.
    """
    return picks.find_replacements(checkpoint(_read_market(spark, data_dir)))


def budget_squads(
    spark: SparkSession, data_dir: str, budget: int = BUDGET
) -> DataFrame:
    """Select the 15-player squad in each league that maximises expected points within the budget.

    A squad has two goalkeepers, five defenders, five midfielders and three forwards, and ``budget``
    is in tenths. The solution is globally optimal. Leagues with no feasible squad are omitted.
    """
    squads = optimise_squads(
        checkpoint(picks.filter_valid_offers(_read_market(spark, data_dir))), budget
    )
    return squads.select(
        "league_id", "n_candidates", "squad_points", "squad_cost", "player_ids"
    )


def price_band_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate season points by position and price band to compare value for money.

    ``price_band`` is the price in whole units, rounded down. ``median_points`` is exact.
    """
    return picks.returns_by_price_band(
        *read_tables(spark, data_dir, HISTORY_TABLE, "players")
    )


def season_outlook(
    spark: SparkSession, data_dir: str, seasons: int = SIMULATED_SEASONS, seed: int = 0
) -> DataFrame:
    """Estimate each player's probabilities of finishing first and in the top 15 of their league.

    Runs ``seasons`` Monte Carlo simulations of the rest of the season. A player's points for each
    remaining fixture are sampled from their own past matches, and ties are broken by lowest id.
    ``expected_total`` is exact. Only includes players with non-null points and a team in a league.
    """
    standings = checkpoint(
        build_standings(
            *read_tables(spark, data_dir, HISTORY_TABLE, "fixtures", "teams")
        )
    )
    columns = "player_id", "league_id", "points_so_far", "n_remaining", "expected_total"
    return with_finish_probabilities(standings, seasons, seed).select(
        *columns, "win_chance", "top15_chance"
    )


def _read_market(spark: SparkSession, data_dir: str) -> DataFrame:
    return picks.build_market(
        *read_tables(spark, data_dir, HISTORY_TABLE, "players", "teams")
    )
