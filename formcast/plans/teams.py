"""Team jobs: attacking strength and points conceded."""

from pyspark.sql import DataFrame, SparkSession

from formcast.operators import ratings, strength
from formcast.schemas import MATCH_KEY
from formcast.sources.tables import read_history


def team_strengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's attack and points conceded, the latter also normalised by the maximum.

    ``attack`` is mean goals per player and match, and ``points_conceded`` the mean points of the
    players who faced the team. A higher ``defence_index`` therefore means a weaker defence.
    """
    strengths = strength.TeamStrengths.of(read_history(spark, data_dir))
    return strengths.table.select("team_id", *strength.STRENGTHS)


def match_fixture_difficulty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each match with its fixture difficulty and opponent strengths.

    ``fixture_difficulty`` is the opponent's points conceded, and stays null if unknown. Missing
    strengths are imputed with the mean over all matches and flagged by ``was_missing``.
    """
    history = read_history(spark, data_dir)
    enriched = strength.TeamStrengths.of(history).attach_filled(history)
    return enriched.select(
        *MATCH_KEY,
        "opponent_team",
        "fixture_difficulty",
        *strength.OPPONENT_STRENGTHS,
        "was_missing",
    )


def opponent_strength_to_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return point-in-time opponent strengths, computed from earlier gameweeks only.

    One row per opponent and gameweek played. Nothing is imputed, so a first appearance has nulls.
    """
    return strength.strengths_before_gameweek(read_history(spark, data_dir))


def team_rolling_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's attack and points conceded over a rolling five-gameweek window.

    One row per team and gameweek it appears in. Unlike player form, the window is a range of
    gameweeks rather than a number of matches. Means are taken over the player rows in the window.
    """
    return strength.compute_recent_team_form(read_history(spark, data_dir))


def points_conceded_by_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's points conceded, by the opposing players' position and venue.

    One row per opponent and ``was_home``. Unknown positions count only towards ``points_all``.
    """
    return strength.conceded_by_position(read_history(spark, data_dir))


def team_contribution_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player's share of their team's goals and assists.

    ``involvements`` is goals plus assists. Tied players share a ``team_rank``.
    """
    return strength.compute_contribution_shares(read_history(spark, data_dir))


def team_goal_ratings(
    spark: SparkSession, data_dir: str, sweeps: int = ratings.GOAL_SWEEPS
) -> DataFrame:
    """Fit goal-based attack and defence ratings for each team, adjusted for opponent strength.

    ``attack`` and ``leak`` are multipliers around 1 on goals scored and goals conceded. They are
    fitted by alternating updates for ``sweeps`` iterations.
    """
    return ratings.fit_goal_ratings(read_history(spark, data_dir), sweeps)


def opponent_adjusted_ratings(
    spark: SparkSession, data_dir: str, shrinkage: float = ratings.SHRINKAGE
) -> DataFrame:
    """Fit player and defence ratings jointly to adjust for strength of schedule.

    One row per player and per opponent, distinguished by ``entity_kind``. ``rating`` is expected
    points against an average counterpart, and ``raw_mean`` is the unadjusted mean. ``shrinkage``
    regularises ratings based on few matches towards the overall mean.
    """
    return ratings.fit_adjusted_ratings(read_history(spark, data_dir), shrinkage)
