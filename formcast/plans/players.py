"""Player jobs: form, season statistics and comparisons between players."""

import logging

from pyspark.sql import DataFrame, SparkSession

from formcast.models import archetypes
from formcast.operators import form, season, summaries
from formcast.operators.neighbours import NEIGHBOURS, find_nearest_neighbours
from formcast.operators.profiles import build_season_profiles
from formcast.operators.timeline import Timeline
from formcast.plans.reports import log_table
from formcast.schemas import MATCH_KEY
from formcast.sources.tables import read_history, write_table
from formcast.sources.workspace import resolve_output_folder

log = logging.getLogger(__name__)


def rolling_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each player's recent form at every match: lagged points, rolling means and sums.

    Returns one row per history row. Each window covers the current match and up to two or four
    preceding ones, regardless of time gaps. Nulls occupy a row in the window but aren't aggregated.
    """
    return form.with_form(read_history(spark, data_dir)).select(
        *MATCH_KEY,
        "gameweek",
        "start_flag",
        "appearances",
        *form.FORM_COLUMNS,
        "points_per_90"
    )


def weighted_form(
    spark: SparkSession,
    data_dir: str,
    points_decay: float = form.POINTS_DECAY,
    minutes_decay: float = form.MINUTES_DECAY,
) -> DataFrame:
    """Compute exponentially weighted form at every match over the player's full history to date.

    A match ``k`` rows back has weight ``decay ** k``. A null has no weight, but still counts
    towards the decay of earlier matches.
    """
    weighted = form.with_weighted_form(
        read_history(spark, data_dir), points_decay, minutes_decay
    )
    return weighted.select(
        *MATCH_KEY, "gameweek", "weighted_points", "weighted_minutes"
    )


def player_season_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each player's season: matches, points, per-appearance rates and home/away means.

    ``season_avg`` includes matches with no minutes played. Rates use the number of appearances as
    the denominator, or 1 if the player has none.
    """
    return season.summarise_season(read_history(spark, data_dir)).select(
        "player_id",
        "n_matches",
        "n_appearances",
        *season.SEASON_RATES,
        "home_mean",
        "away_mean"
    )


def player_rates_to_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute point-in-time season features after each match to avoid leaking future data.

    Returns one row per history row, covering the player's matches up to and including that one.
    """
    matches = Timeline.of_matches(read_history(spark, data_dir))
    return season.with_season_rates(matches, to_date=True).select(
        *MATCH_KEY, "gameweek", *season.SEASON_RATES, "home_avg"
    )


def start_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each player's streaks of consecutive starts as a measure of rotation risk.

    Returns one row per player. A match without a start ends a streak; a gameweek without a match
    does not. If streaks tie for longest, ``longest_from_gameweek`` refers to the earliest.
    """
    return form.compute_start_streaks(read_history(spark, data_dir))


def season_rank_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each player's cumulative points and overall rank by gameweek.

    A player has a row for every gameweek from their first, even if they didn't play. Ranks span all
    leagues, and tied players share a rank. ``places_gained`` is null on a player's first row.
    """
    return season.standings_by_gameweek(read_history(spark, data_dir))


def approx_active_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how many distinct players appeared and started in a rolling five-gameweek window.

    Returns one row per position and window-end gameweek. Counts are accurate to about 2%.
    """
    return summaries.active_players(read_history(spark, data_dir))


def approx_form_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the percentile of each player's latest baseline within their position.

    ``form_percentile`` is the percentage of players in that position, across all leagues, with an
    equal or lower baseline at six decimal places. Excludes players with no baseline or position.
    """
    return summaries.form_percentiles(
        form.get_latest_form(read_history(spark, data_dir))
    ).select("player_id", "position", "expected_points", "form_percentile")


def player_archetypes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    count: int = archetypes.N_ARCHETYPES,
) -> DataFrame:
    """Cluster players into archetypes by season rates and playing time.

    Returns one row per player who has played, with their ``archetype`` and their ``distance`` from
    its centroid in standard deviations. Logs each cluster's size and centroid, and writes them to
    the ``archetype_centres`` table.
    """
    clustered = archetypes.with_archetypes(
        build_season_profiles(read_history(spark, data_dir)), count
    )
    centroids = write_table(
        archetypes.archetype_centres(clustered),
        resolve_output_folder(spark, output_dir),
        "archetype_centres",
    )
    log_table(
        log,
        "Archetype centres, in standard deviations",
        centroids.orderBy("archetype"),
        count,
    )
    return archetypes.distances_to_centre(clustered, centroids, count)


def similar_players(
    spark: SparkSession, data_dir: str, count: int = NEIGHBOURS
) -> DataFrame:
    """Find each player's nearest neighbours by season profile in their position, across leagues.

    Returns up to ``count`` rows per player who has played, nearest first by ``neighbour_no``. The
    profile features are points, goals and assists per appearance, and mean minutes, standardised.
    """
    neighbours = find_nearest_neighbours(
        build_season_profiles(read_history(spark, data_dir)), count
    )
    return neighbours.select("player_id", "neighbour_no", "neighbour_id", "distance")
