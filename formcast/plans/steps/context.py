"""Steps that compute context features: position, price, opponent and schedule."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formcast.functions import match
from formcast.operators import schedule
from formcast.operators.features import with_cost, with_next_fixture
from formcast.operators.keyed import get_latest_per_key
from formcast.operators.strength import (
    OPPONENT_STRENGTHS,
    TeamStrengths,
    fill_unknown_strengths,
)
from formcast.plans.fixtures import next_fixture_map
from formcast.plans.teams import match_fixture_difficulty
from formcast.schemas import MATCH_KEY, MATCH_ORDER
from formcast.sources.tables import HISTORY_TABLE, read_history, read_table, read_tables
from formcast.sources.workspace import checkpoint


def position_one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode the player's position for each match."""
    positions = read_history(spark, data_dir).select(*MATCH_KEY, "position")
    return positions.withColumns(match.position_flags())


def attach_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each match to the player's current price, in tenths."""
    matches_with_cost = with_cost(
        *read_tables(spark, data_dir, HISTORY_TABLE, "players")
    )
    return matches_with_cost.select(*MATCH_KEY, "now_cost")


def premium_tag(
    spark: SparkSession, data_dir: str, threshold: float = match.PREMIUM_PRICE
) -> DataFrame:
    """Flag each match with 1 if the player's price in tenths is at least ``threshold``."""
    return attach_cost(spark, data_dir).withColumn(
        "premium_tag", match.premium_tag(threshold)
    )


def current_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the price shown in the forecast for each player in the history, in whole units."""
    history, players = read_tables(spark, data_dir, HISTORY_TABLE, "players")
    players_with_cost = with_cost(history.select("player_id").distinct(), players)
    return players_with_cost.withColumn("now_cost", match.price())


def team_attack(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean goals per player per match for each team with players in the history."""
    return _teams(spark, data_dir).filter("n_rows_for > 0").select("team_id", "attack")


def points_conceded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean points conceded by each team that appears as an opponent."""
    return (
        _teams(spark, data_dir)
        .filter("n_rows_against > 0")
        .select("team_id", "points_conceded")
    )


def defence_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's points conceded, normalised by the maximum; higher means weaker."""
    return (
        _teams(spark, data_dir)
        .filter("n_rows_against > 0")
        .select("team_id", "defence_index")
    )


def fixture_difficulty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the opponent's mean points conceded for each match."""
    return match_fixture_difficulty(spark, data_dir).select(
        *MATCH_KEY, "fixture_difficulty"
    )


def opponent_strength(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each match's opponent strength features, as used in training."""
    return match_fixture_difficulty(spark, data_dir).select(
        *MATCH_KEY, *OPPONENT_STRENGTHS
    )


def upcoming_fixtures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unfinished fixtures that are assigned to a gameweek."""
    return schedule.filter_upcoming(read_table(spark, data_dir, "fixtures"))


def next_gameweek(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the earliest gameweek with an unfinished fixture, or null if the season is over."""
    return upcoming_fixtures(spark, data_dir).agg(F.min("event").alias("next_gameweek"))


def next_gameweek_fixtures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unfinished fixtures in the next gameweek."""
    return schedule.next_fixtures(read_table(spark, data_dir, "fixtures"))


def fixture_sides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each fixture into two rows, one for the home team and one for the away team."""
    return schedule.explode_sides(read_table(spark, data_dir, "fixtures"))


def team_fixture_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the single opponent and venue that the forecast uses for each team."""
    return next_fixture_map(spark, data_dir).select(
        "team_id", "opponent_team", "was_home"
    )


def next_fixture_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player's next opponent, venue and difficulty; all null in a blank gameweek."""
    return _read_next_matches(spark, data_dir).select(
        "player_id", "team_id", "opponent_team", "was_home", "fixture_difficulty"
    )


def impute_strength(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player's next-opponent strengths, imputing nulls with the mean across players."""
    imputed = fill_unknown_strengths(checkpoint(_read_next_matches(spark, data_dir)))
    return imputed.select("player_id", *OPPONENT_STRENGTHS, "was_missing")


def _teams(spark: SparkSession, data_dir: str) -> DataFrame:
    return TeamStrengths.of(read_history(spark, data_dir)).table


def _read_next_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    history, fixtures = read_tables(spark, data_dir, HISTORY_TABLE, "fixtures")
    player_teams = history.select("player_id", "team_id", *MATCH_ORDER)
    latest_teams = get_latest_per_key(player_teams, ["player_id"], MATCH_ORDER)
    return with_next_fixture(latest_teams, fixtures, TeamStrengths.of(history))
