"""Player form features. Windows count matches, not gameweeks, and include the current match."""

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from formcast.functions.match import (
    is_appearance,
    baseline_points,
    flag,
    points_per_90,
    started,
)
from formcast.operators.keyed import get_slice_rows, top_n_per_group
from formcast.operators.timeline import Timeline
from formcast.schemas import MATCH_ORDER

TARGET = "target_next_points"
FORM_COLUMNS = (
    "last_points",
    "form_last3",
    "form_last5",
    "minutes_last5",
    "starts_last5",
    "goals_last3",
    "goals_last5",
    "assists_last3",
    "assists_last5",
)
# Source columns for the form features, and the maximum row offset any of them reads.
FORM_MEASURES = ("total_points", "minutes", "goals_scored", "assists")
FORM_LOOKBACK = 4
# Decay factors: the fraction of its weight a value retains after each subsequent match.
POINTS_DECAY = 1 / 2
MINUTES_DECAY = 2 / 3
# Base-2 exponents of the maximum weight and of the cutoff below which weights are negligible.
_LARGEST_WEIGHT, _NEGLIGIBLE_WEIGHT = 600, -96


def last_rows(window: WindowSpec, n_rows: int) -> WindowSpec:
    """Return a window frame covering the current row and the preceding ``n_rows - 1`` rows."""
    return window.rowsBetween(1 - n_rows, Window.currentRow)


def _rolling_column_specs() -> (
    dict[str, tuple[Callable[[Column], Column], Column, int]]
):
    """Map each rolling column to its (aggregate function, input column, window size in matches)."""
    points, minutes, goals, assists = map(F.col, FORM_MEASURES)
    return {
        "form_last3": (F.avg, points, 3),
        "form_last5": (F.avg, points, 5),
        "minutes_last5": (F.avg, minutes, 5),
        "starts_last5": (F.sum, flag(started()), 5),
        "goals_last3": (F.sum, goals, 3),
        "goals_last5": (F.sum, goals, 5),
        "assists_last3": (F.sum, assists, 3),
        "assists_last5": (F.sum, assists, 5),
    }


def form_columns(window: WindowSpec) -> dict[str, Column]:
    """Return columns for lagged points, rolling aggregates, and next-match points and gameweek."""
    rolling = {
        name: aggregate(value).over(last_rows(window, window_size))
        for name, (aggregate, value, window_size) in _rolling_column_specs().items()
    }
    return {
        "last_points": F.lag("total_points").over(window),
        **rolling,
        TARGET: F.lead("total_points").over(window),
        "next_gameweek": F.lead("gameweek").over(window),
    }


def build_form_timeline(history: DataFrame, probe: DataFrame | None = None) -> Timeline:
    """Build a timeline with the form columns. Further per-player windows can reuse its shuffle."""
    return Timeline.of_matches(history, probe=probe).nearby(form_columns, FORM_LOOKBACK)


def with_form(history: DataFrame) -> DataFrame:
    """Add the form columns, the per-match metrics and the baseline ``expected_points``."""
    return with_match_metrics(build_form_timeline(history).rows)


def get_latest_form(history: DataFrame) -> DataFrame:
    """Return each player's latest row, however old, with form, flags and ``expected_points``.

    Form depends on at most five matches, so each task shuffles at most five rows per player.
    """
    newest_first = [F.desc(name) for name in MATCH_ORDER]
    recent = top_n_per_group(
        history, ["player_id"], newest_first, FORM_LOOKBACK + 1, "_age"
    )
    recency_rank = F.col("_age")
    player_window = Window.partitionBy("player_id")
    form_exprs = {
        "last_points": F.max(F.when(recency_rank == 2, F.col("total_points"))).over(
            player_window
        )
    }
    for name, (aggregate, value, window_size) in _rolling_column_specs().items():
        form_exprs[name] = aggregate(F.when(recency_rank <= window_size, value)).over(
            player_window
        )
    return with_match_metrics(
        recent.withColumns(form_exprs).filter(recency_rank == 1).drop("_age")
    )


def with_match_metrics(form: DataFrame) -> DataFrame:
    """Add per-match flags, ``points_per_90`` and ``expected_points``. Requires the form columns."""
    return form.withColumns(
        {
            "start_flag": flag(started()),
            "appearances": flag(is_appearance()),
            "points_per_90": points_per_90(),
            "expected_points": baseline_points(),
        }
    )


def with_weighted_form(
    history: DataFrame,
    points_decay: float = POINTS_DECAY,
    minutes_decay: float = MINUTES_DECAY,
) -> DataFrame:
    """Add exponentially weighted moving averages (EWMA) of each player's points and minutes.

    The averages cover the player's full history to date. Decaying old weights is equivalent to
    growing new ones, so each average is a ratio of two running sums. Slice length is capped so
    that the growing weights do not overflow a double.
    """
    if not (0 < points_decay < 1 and 0 < minutes_decay < 1):
        raise ValueError("Decays must lie strictly between 0 and 1.")
    ewma_specs = {
        "weighted_points": (F.col("total_points"), points_decay),
        "weighted_minutes": (F.col("minutes"), minutes_decay),
    }
    max_slice_rows = math.ceil(
        _LARGEST_WEIGHT / -math.log2(min(points_decay, minutes_decay))
    )
    slice_rows = min(max_slice_rows, get_slice_rows(history.sparkSession))
    timeline = Timeline.of_matches(history, slice_rows=slice_rows)
    for name, (value, decay) in ewma_specs.items():
        timeline = _with_ewma(timeline, name, value, decay)
    # A null value decays all weights equally, so forward-fill the previous average.
    ordered_values = {
        n: F.when(F.col(n).isNotNull(), F.struct(*MATCH_ORDER, n)) for n in ewma_specs
    }
    return timeline.to_date(ordered_values, F.max).rows.withColumns(
        {n: F.col(n)[n] for n in ewma_specs}
    )


def _with_ewma(
    timeline: Timeline, output_col: str, value: Column, decay: float
) -> Timeline:
    def build_ewma_column(window: WindowSpec) -> dict[str, Column]:
        weight = F.when(
            value.isNotNull(), F.pow(1 / decay, F.row_number().over(window))
        )
        cumulative_window = window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        ewma = F.sum(value * weight).over(cumulative_window) / F.sum(weight).over(
            cumulative_window
        )
        return {output_col: F.when(value.isNotNull(), ewma)}

    return timeline.nearby(
        build_ewma_column, reach=math.ceil(_NEGLIGIBLE_WEIGHT / math.log2(decay))
    )


def compute_start_streaks(history: DataFrame) -> DataFrame:
    """Compute each player's start count, streak count, and longest and current start streaks."""
    is_start = flag(started()) == 1
    streak_start = F.struct("_starts", "gameweek")
    matches = (
        Timeline.of_matches(history)
        .nearby(
            lambda window: {
                "_opens": is_start & ~F.lag(is_start, 1, False).over(window),
                "_latest": F.lead(F.lit(False), 1, True).over(window),
            },
            reach=1,
        )
        .to_date({"_starts": flag(is_start)})
        .to_date({"_opening": F.when(F.col("_opens"), streak_start)}, F.max)
        .rows
    )
    streak_length = F.when(is_start, F.col("_starts") - F.col("_opening._starts") + 1)
    longest_first = F.when(is_start, F.struct(-streak_length, "_opening._starts"))
    return matches.groupBy("player_id").agg(
        F.max("_starts").alias("n_starts"),
        F.count_if("_opens").alias("n_streaks"),
        F.coalesce(F.max(streak_length), F.lit(0)).alias("longest_streak"),
        F.min_by("_opening.gameweek", longest_first).alias("longest_from_gameweek"),
        F.coalesce(F.max(F.when(F.col("_latest"), streak_length)), F.lit(0)).alias(
            "current_streak"
        ),
    )
