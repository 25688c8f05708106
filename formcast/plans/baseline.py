"""Forecasting and evaluation jobs for the form baseline, which requires no trained model.

A row's baseline is the player's mean points over their last three matches, multiplied by the
fraction of available minutes they played in their last five.
"""

from pyspark.sql import DataFrame, SparkSession

from formcast.functions.match import round_for_comparison
from formcast.operators import backtest
from formcast.operators.form import with_form
from formcast.operators.picks import TOP_PLAYERS, baseline_predictions
from formcast.plans.reports import publish_ranking
from formcast.schemas import PREDICTION_COLUMN
from formcast.sources.responses import SUMMARY_LOG, read_usable
from formcast.sources.tables import HISTORY_TABLE, read_history, read_tables
from formcast.sources.workspace import resolve_output_folder


def baseline_forecast(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rank all players by their latest baseline prediction.

    Returns the same columns as ``forecast_next_gameweek``, so it can serve as a fallback when no
    model is available. Ties at six decimal places are broken by player ID, and nulls sort last.

    Writes ``predictions.csv`` in rank order and logs the top rows.
    """
    predictions = baseline_predictions(
        *read_tables(spark, data_dir, HISTORY_TABLE, "players")
    )
    return publish_ranking(
        predictions,
        round_for_comparison(PREDICTION_COLUMN),
        resolve_output_folder(spark, output_dir),
    )


def baseline_error_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the baseline's next-match error overall, by position, by gameweek and by both.

    Total rows have ``position_group`` set to ``all`` or a null ``gameweek``. ``gameweek`` refers
    to the match the prediction is made from.
    """
    return backtest.error_breakdown(with_form(read_history(spark, data_dir)))


def baseline_rank_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the baseline's rank correlation per gameweek, since forecasts are published as ranks.

    ``spearman`` is the Spearman correlation between the baseline and the next match's points. Ties
    are assigned their average rank.
    """
    return backtest.rank_correlation(with_form(read_history(spark, data_dir)))


def form_window_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the baseline's error over a grid of window sizes for points and minutes.

    Returns one row per ``form_window`` and ``minutes_window``. The default baseline uses 3 and 5.
    """
    return backtest.window_sweep(read_history(spark, data_dir))


def top_pick_backtest(
    spark: SparkSession, data_dir: str, count: int = TOP_PLAYERS
) -> DataFrame:
    """Compare the baseline's top picks with the optimal picks for each league and gameweek.

    Players are ranked by the baseline from their last match before the gameweek. ``picked_points``
    totals the points of the top ``count``, and ``best_points`` those of the ``count`` highest scorers.
    """
    return backtest.top_pick_returns(
        *read_tables(spark, data_dir, HISTORY_TABLE, "teams"), count
    )


def forecast_vs_actuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare baseline predictions from the stored history with actuals from a later crawl.

    Returns one row per player whose latest summary has points for the match following their last
    stored match.
    """
    summaries = read_usable(spark, data_dir, SUMMARY_LOG)
    return backtest.against_next_results(read_history(spark, data_dir), summaries)
