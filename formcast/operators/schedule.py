"""Schedule operators: next opponents and the difficulty of upcoming fixtures."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from formcast.operators.calendar import calendar_of
from formcast.operators.keyed import join_lookup

# Forecast horizon in gameweeks, including the next one.
HORIZON = 5


class NoUpcomingFixtures(RuntimeError):
    """Raised when the schedule has no upcoming fixtures to forecast."""


def filter_upcoming(fixtures: DataFrame) -> DataFrame:
    """Keep fixtures that have a gameweek and are not marked as finished."""
    return fixtures.filter("event IS NOT NULL AND finished IS NOT TRUE")


def next_gameweek(fixtures: DataFrame) -> Column:
    """Return the earliest gameweek with an upcoming fixture in any league, as a scalar subquery."""
    return filter_upcoming(fixtures).agg(F.min("event")).scalar()


def require_next_gameweek(fixtures: DataFrame) -> int:
    """Return the next gameweek number, or raise ``NoUpcomingFixtures`` if the season is over."""
    gameweek = filter_upcoming(fixtures).agg(F.min("event")).first()[0]
    if gameweek is None:
        raise NoUpcomingFixtures(
            "Every scheduled fixture is finished: nothing to forecast."
        )
    return gameweek


def explode_sides(fixtures: DataFrame) -> DataFrame:
    """Unpivot fixtures to one row per side, with ``team_id``, ``opponent_team`` and ``was_home``."""
    return fixtures.selectExpr(
        "* EXCEPT (team_h, team_a)",
        """stack(2,
            team_h, team_a, true,
            team_a, team_h, false
        ) AS (team_id, opponent_team, was_home)""",
    )


def get_distinct_sides(fixtures: DataFrame) -> DataFrame:
    """Deduplicate scheduled fixtures and return both sides of each, with its ``gameweek``."""
    scheduled = fixtures.dropna(subset=["event"])
    return explode_sides(
        scheduled.selectExpr("event AS gameweek", "team_h", "team_a").distinct()
    )


def get_last_listed_sides(fixtures: DataFrame, *group_cols: str) -> DataFrame:
    """Return the opponent and venue of each team's last listed fixture per gameweek.

    If a team is listed against itself, the away side is used.
    """
    sort_key = F.struct("fixture_seq", ~F.col("was_home"))
    return (
        explode_sides(fixtures)
        .groupBy(*group_cols, "team_id", F.col("event").alias("next_gameweek"))
        .agg(
            F.max_by(F.struct("opponent_team", "was_home"), sort_key).alias("side"),
            F.count("*").alias("n_sides"),
        )
        .select(*group_cols, "team_id", "next_gameweek", "side.*", "n_sides")
    )


def next_fixtures(fixtures: DataFrame) -> DataFrame:
    """Return the unfinished fixtures in the next gameweek."""
    return filter_upcoming(fixtures).filter(F.col("event") == next_gameweek(fixtures))


def get_next_opponents(fixtures: DataFrame) -> DataFrame:
    """Return the opponent and venue of every team still to play in the next gameweek."""
    return get_last_listed_sides(next_fixtures(fixtures))


def get_next_opponents_by_league(fixtures: DataFrame) -> DataFrame:
    """Like ``get_next_opponents``, but determine the next gameweek separately for each league."""
    gameweek_rank = F.rank().over(Window.partitionBy("league_id").orderBy("event"))
    upcoming = filter_upcoming(fixtures).dropna(subset=["team_h", "team_a"])
    return get_last_listed_sides(
        upcoming.withColumn("turn", gameweek_rank).filter("turn = 1"), "league_id"
    )


def _side_counts() -> list[Column]:
    return [F.count("*").alias("n_fixtures"), F.count_if("was_home").alias("n_home")]


def find_irregular_gameweeks(
    teams: DataFrame, gameweeks: DataFrame, fixtures: DataFrame
) -> DataFrame:
    """Find the gameweeks in which a team has no fixture (``blank``) or several (``double``)."""
    fixture_counts = (
        get_distinct_sides(fixtures).groupBy("team_id", "gameweek").agg(*_side_counts())
    )
    return (
        teams.select("team_id", F.explode(calendar_of(gameweeks)).alias("gameweek"))
        .join(fixture_counts, ["team_id", "gameweek"], "left")
        .fillna(0, ["n_fixtures", "n_home"])
        .filter("n_fixtures != 1")
        .selectExpr(
            "team_id",
            "gameweek",
            "IF(n_fixtures = 0, 'blank', 'double') AS week_kind",
            "n_fixtures",
            "n_home",
        )
    )


def get_upcoming_sides(fixtures: DataFrame, horizon: int = HORIZON) -> DataFrame:
    """Return both sides of each unfinished fixture in the next ``horizon`` gameweeks."""
    weeks_ahead = F.col("event").cast("bigint") - next_gameweek(fixtures)
    return get_distinct_sides(filter_upcoming(fixtures).filter(weeks_ahead < horizon))


def expand_to_upcoming_gameweeks(
    df: DataFrame, fixtures: DataFrame, horizon: int = HORIZON
) -> DataFrame:
    """Explode each row over the next ``horizon`` gameweeks. Return no rows if the season is over."""
    first_gameweek = next_gameweek(fixtures)
    return df.withColumn(
        "gameweek",
        F.explode(F.sequence(first_gameweek, first_gameweek + (horizon - 1))),
    )


def _get_sides_with_difficulty(
    fixtures: DataFrame, history: DataFrame, horizon: int
) -> DataFrame:
    """Return upcoming sides, with the opponent's mean points conceded as ``difficulty``."""
    conceded = history.groupBy("opponent_team").agg(
        F.avg("total_points").alias("difficulty")
    )
    return join_lookup(get_upcoming_sides(fixtures, horizon), conceded, "opponent_team")


def compute_schedule_difficulty(
    teams: DataFrame, fixtures: DataFrame, history: DataFrame, horizon: int = HORIZON
) -> DataFrame:
    """Compute each team's upcoming fixture counts and its opponents' mean points conceded."""
    schedule_stats = (
        _get_sides_with_difficulty(fixtures, history, horizon)
        .groupBy("team_id")
        .agg(
            *_side_counts(),
            F.count("difficulty").alias("n_rated"),
            F.avg("difficulty").alias("mean_difficulty"),
        )
    )
    return (
        teams.select("team_id", "league_id")
        .join(schedule_stats, "team_id", "left")
        .fillna(0, ["n_fixtures", "n_home", "n_rated"])
    )


def project_gameweeks(
    forecasts: DataFrame,
    fixtures: DataFrame,
    history: DataFrame,
    horizon: int = HORIZON,
) -> DataFrame:
    """Project each player's per-match ``expected_points`` over their team's upcoming gameweeks.

    Each match is scaled by the opponent's mean points conceded relative to the global mean.
    """
    mean_points = history.agg(F.avg("total_points")).scalar()
    team_weeks = (
        _get_sides_with_difficulty(fixtures, history, horizon)
        .withColumn(
            "factor", F.coalesce(F.try_divide("difficulty", mean_points), F.lit(1.0))
        )
        .groupBy("team_id", "gameweek")
        .agg(F.count("*").alias("n_fixtures"), F.sum("factor").alias("factor"))
    )
    player_weeks = expand_to_upcoming_gameweeks(
        forecasts.dropna(subset=["expected_points"]), fixtures, horizon
    )
    return join_lookup(player_weeks, team_weeks, ["team_id", "gameweek"]).selectExpr(
        "player_id",
        "gameweek",
        "coalesce(n_fixtures, 0) AS n_fixtures",
        "coalesce(expected_points * factor, 0D) AS projected_points",
    )
