"""Team attack and defence strength metrics.

Attack is a team's mean goals per player row. Points conceded is the mean points scored by opposing
players. The defence index divides that by the maximum across all teams, so higher means weaker.
All metrics derive from per-team sums, which are partially aggregated before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from formcast.functions.match import POSITIONS
from formcast.operators.calendar import gameweeks_between, with_calendar
from formcast.operators.keyed import join_lookup
from formcast.operators.ranking import value_distribution
from formcast.sources.workspace import checkpoint

TEAM_TOTALS = ("n_rows_for", "goals", "n_goals", "n_rows_against", "points", "n_points")
STRENGTHS = ("attack", "points_conceded", "defence_index")
OPPONENT_STRENGTHS = ("opp_def_strength", "opp_att_strength")


def compute_team_totals(history: DataFrame, *group_cols: str) -> DataFrame:
    """Total each team's player rows and goals, and its opponents' rows and points, in one scan."""
    sides = history.selectExpr(
        *group_cols,
        """stack(2,
            team_id, true, goals_scored, NULL,
            opponent_team, false, NULL, total_points
        ) AS (team_id, is_for, goals, points)""",
    )
    return (
        sides.dropna(subset=["team_id"])
        .groupBy("team_id", *group_cols)
        .agg(
            F.count_if("is_for").alias("n_rows_for"),
            F.sum("goals").alias("goals"),
            F.count("goals").alias("n_goals"),
            F.count_if(~F.col("is_for")).alias("n_rows_against"),
            F.sum("points").alias("points"),
            F.count("points").alias("n_points"),
        )
    )


class TeamStrengths:
    """Strength metrics for all teams, built from materialised totals that are cheap to re-read.

    ``table`` holds the totals plus ``attack``, ``points_conceded`` and ``defence_index``.
    """

    def __init__(self, totals: DataFrame):
        rates = totals.selectExpr(
            "*",
            "try_divide(goals, n_goals) AS attack",
            "try_divide(points, n_points) AS points_conceded",
        )
        self._teams, max_conceded, mean_conceded, mean_attack = rates.selectExpr(
            "count(*)",
            "max(points_conceded)",
            _weighted_mean("points_conceded", "n_rows_against"),
            _weighted_mean("attack", "n_rows_against"),
        ).first()
        self._means_over_history = (
            mean_conceded / max_conceded if max_conceded else None,
            mean_attack,
        )
        self.table = rates.withColumn(
            "defence_index",
            F.try_divide("points_conceded", F.lit(max_conceded).cast("double")),
        )

    @classmethod
    def of(cls, history: DataFrame) -> TeamStrengths:
        """Compute every team's strengths over the full history."""
        return cls(checkpoint(compute_team_totals(history)))

    def attach(self, df: DataFrame) -> DataFrame:
        """Add the opponent's ``fixture_difficulty`` and both strengths, or nulls if unmatched."""
        opponents = self.table.selectExpr(
            "team_id AS opponent_team",
            "points_conceded AS fixture_difficulty",
            "defence_index AS opp_def_strength",
            "attack AS opp_att_strength",
        )
        base_df = df.drop("fixture_difficulty", *OPPONENT_STRENGTHS)
        return join_lookup(base_df, opponents, "opponent_team", table_rows=self._teams)

    def attach_filled(self, df: DataFrame) -> DataFrame:
        """Like ``attach``, but impute missing strengths with their mean over the source history.

        The totals already count the history rows against each team, so the means need no extra scan.
        """
        return _fill_with_means(self.attach(df), self._means_over_history)


def fill_unknown_strengths(df: DataFrame) -> DataFrame:
    """Impute missing strengths with column means and set ``was_missing``. ``df`` is read twice."""
    means = df.selectExpr(
        *[_weighted_mean(name, "1") for name in OPPONENT_STRENGTHS]
    ).first()
    return _fill_with_means(df, means)


def _fill_with_means(df: DataFrame, means: Sequence[float | None]) -> DataFrame:
    imputed = {
        name: F.coalesce(name, F.lit(mean))
        for name, mean in zip(OPPONENT_STRENGTHS, means)
    }
    is_missing = F.expr(" OR ".join(f"{name} IS NULL" for name in OPPONENT_STRENGTHS))
    return df.withColumns({"was_missing": is_missing, **imputed})


def _weighted_mean(column: str, weight: str) -> str:
    filter_clause = f"FILTER (WHERE {weight} > 0 AND {column} IS NOT NULL)"
    min_sql = f"min({column}) {filter_clause}"
    max_sql = f"max({column}) {filter_clause}"
    # Return the exact value when all are equal, so rounding can't make a constant column vary.
    return f"IF({min_sql} = {max_sql}, {min_sql}, sum({column} * {weight}) / sum({weight}) {filter_clause})"


def _window_mean(total_col: str, window: WindowSpec) -> Column:
    return F.try_divide(
        F.sum(total_col).over(window), F.sum(f"n_{total_col}").over(window)
    )


def compute_recent_team_form(history: DataFrame) -> DataFrame:
    """Compute rolling five-gameweek attack and points conceded for each gameweek a team appears in."""
    team_window = Window.partitionBy("team_id").orderBy(
        F.col("gameweek").cast("bigint")
    )
    rolling_window = team_window.rangeBetween(-4, Window.currentRow)
    return compute_team_totals(history, "gameweek").select(
        "team_id",
        "gameweek",
        F.sum("n_rows_for").over(rolling_window).alias("n_rows_for"),
        F.sum("n_rows_against").over(rolling_window).alias("n_rows_against"),
        _window_mean("goals", rolling_window).alias("attack_last5"),
        _window_mean("points", rolling_window).alias("conceded_last5"),
    )


def strengths_before_gameweek(history: DataFrame) -> DataFrame:
    """Compute each opponent's strengths for every gameweek it plays, using only prior gameweeks."""
    weekly_totals = checkpoint(compute_team_totals(history, "gameweek"))
    team_window = Window.partitionBy("team_id").orderBy("gameweek")
    prior_window = team_window.rowsBetween(Window.unboundedPreceding, -1)
    strengths = weekly_totals.withColumns(
        {
            "opp_att_strength": _window_mean("goals", prior_window),
            "fixture_difficulty": _window_mean("points", prior_window),
            "conceded_after": _window_mean("points", team_window),
            "next_gameweek": F.lead("gameweek").over(team_window),
        }
    )
    # Forward-fill so a team with no match still counts towards that gameweek's maximum conceded.
    fill_gameweeks = gameweeks_between(
        F.col("gameweek"), F.col("next_gameweek"), include="end"
    )
    max_conceded = (
        with_calendar(strengths, history)
        .select(F.explode(fill_gameweeks).alias("gameweek"), "conceded_after")
        .groupBy("gameweek")
        .agg(F.max("conceded_after").alias("worst"))
    )
    return join_lookup(
        strengths.filter("n_rows_against > 0"), max_conceded, "gameweek"
    ).selectExpr(
        "team_id AS opponent_team",
        "gameweek",
        "opp_att_strength",
        "fixture_difficulty",
        "try_divide(fixture_difficulty, worst) AS opp_def_strength",
    )


def conceded_by_position(history: DataFrame) -> DataFrame:
    """Compute each team's mean points conceded, by the opposing players' venue and position."""
    points = F.col("total_points")
    position = F.col("position")
    position_means = [
        F.avg(F.when(position == code, points)).alias(f"points_{name}")
        for code, name in POSITIONS.items()
    ]
    return (
        history.filter("opponent_team IS NOT NULL AND was_home IS NOT NULL")
        .groupBy("opponent_team", "was_home")
        .agg(
            F.count("*").alias("n_rows"),
            F.avg(points).alias("points_all"),
            *position_means,
        )
    )


def compute_contribution_shares(history: DataFrame) -> DataFrame:
    """Compute each player's goals plus assists, share of the team total and rank in the team."""
    involvements = F.expr("coalesce(sum(goals_scored), 0) + coalesce(sum(assists), 0)")
    player_totals = (
        history.filter("team_id IS NOT NULL")
        .groupBy("team_id", "player_id")
        .agg(involvements.alias("involvements"))
    )
    ranks = value_distribution(player_totals, ["team_id"], "involvements").selectExpr(
        "team_id",
        "involvements",
        "sum(involvements * n_equal) OVER (PARTITION BY team_id) AS team_total",
        "n_in_group - n_up_to + 1 AS team_rank",
    )
    return join_lookup(player_totals, ranks, ["team_id", "involvements"]).selectExpr(
        "team_id",
        "player_id",
        "involvements",
        "try_divide(involvements, team_total) AS team_share",
        "team_rank",
    )
