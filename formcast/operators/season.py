"""Per-player totals and rates, over the full season or the season to date."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from formcast.functions.match import is_appearance, flag, home_avg
from formcast.operators.calendar import gameweeks_between, with_calendar
from formcast.operators.keyed import join_lookup
from formcast.operators.ranking import value_distribution
from formcast.operators.timeline import Timeline
from formcast.sources.workspace import checkpoint

SEASON_RATES = (
    "season_avg",
    "season_points_total",
    "season_points_per_appearance",
    "season_goal_rate",
    "season_assist_rate",
)


def _sum_input_columns() -> dict[str, Column]:
    """Return the per-match expressions that are summed to derive the season rates."""
    points = F.col("total_points")
    home_points = F.when(F.col("was_home"), points)
    return {
        "_points": points,
        "_scored_matches": flag(points.isNotNull()),
        "_home_points": home_points,
        "_scored_home_matches": flag(home_points.isNotNull()),
        "_goals": F.col("goals_scored"),
        "_assists": F.col("assists"),
        "_appearances": flag(is_appearance()),
    }


def _rate_columns() -> dict[str, Column]:
    def per_appearance(total_col: str) -> Column:
        return F.expr(f"coalesce({total_col}, 0) / greatest(_appearances, 1)")

    return {
        "season_avg": F.try_divide("_points", "_scored_matches"),
        "season_points_total": F.coalesce("_points", F.lit(0)),
        "season_points_per_appearance": per_appearance("_points"),
        "season_goal_rate": per_appearance("_goals"),
        "season_assist_rate": per_appearance("_assists"),
    }


def with_season_rates(timeline: Timeline, to_date: bool = False) -> DataFrame:
    """Add the season rates and ``home_avg`` (mean home points on home rows, else 0) to each match.

    By default they cover the full season, including later matches. This leaks future data, so a
    model trained on them reports optimistic errors. Set ``to_date`` to aggregate only up to and
    including the current row.
    """
    sum_inputs = _sum_input_columns()
    if to_date:
        timeline = timeline.to_date(sum_inputs)
    else:
        timeline = timeline.overall(
            {name: F.sum(expr) for name, expr in sum_inputs.items()}
        )
    home_mean = F.try_divide("_home_points", "_scored_home_matches")
    return timeline.rows.withColumns(
        {**_rate_columns(), "home_avg": home_avg(home_mean)}
    ).drop(*sum_inputs)


def summarise_season(history: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Aggregate per player: counts, season rates, home and away means, and any ``extra_aggs``."""
    sum_inputs = _sum_input_columns()
    points = F.col("total_points")
    was_home = F.col("was_home")
    sums = history.groupBy("player_id").agg(
        F.count("*").alias("n_matches"),
        F.avg(F.when(was_home, points)).alias("home_mean"),
        F.avg(F.when(~was_home, points)).alias("away_mean"),
        *[F.sum(expr).alias(name) for name, expr in sum_inputs.items()],
        *extra_aggs,
    )
    return sums.withColumns(
        {"n_appearances": F.col("_appearances"), **_rate_columns()}
    ).drop(*sum_inputs)


def standings_by_gameweek(history: DataFrame) -> DataFrame:
    """Compute each player's running total and overall rank per gameweek, from their first onward."""
    running_totals = (
        Timeline.of_matches(history)
        .nearby(
            lambda window: {"next_gameweek": F.lead("gameweek").over(window)}, reach=1
        )
        .to_date({"points_to_date": F.coalesce("total_points", F.lit(0))})
        .rows
    )
    # Forward-fill totals until the player's next match, so only a gameweek's last match emits rows.
    fill_gameweeks = gameweeks_between(
        F.col("gameweek"), F.col("next_gameweek"), include="start"
    )
    weekly_totals = checkpoint(
        with_calendar(running_totals, history).select(
            "player_id", F.explode(fill_gameweeks).alias("gameweek"), "points_to_date"
        )
    )
    ranks = value_distribution(
        weekly_totals, ["gameweek"], "points_to_date"
    ).selectExpr(
        "gameweek", "points_to_date", "n_in_group - n_up_to + 1 AS overall_rank"
    )
    player_window = Window.partitionBy("player_id").orderBy("gameweek")
    total = F.col("points_to_date")
    rank = F.col("overall_rank")
    return join_lookup(weekly_totals, ranks, ["gameweek", "points_to_date"]).select(
        "player_id",
        "gameweek",
        (total - F.lag(total, 1, 0).over(player_window)).alias("gameweek_points"),
        total,
        rank,
        (F.lag(rank).over(player_window) - rank).alias("places_gained"),
    )
