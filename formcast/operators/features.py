"""Feature engineering: historical matches for training and upcoming matches for scoring."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formcast.functions.match import (
    PREMIUM_PRICE,
    home_avg,
    position_flags,
    premium_tag,
    price,
)
from formcast.operators.form import (
    TARGET,
    build_form_timeline,
    get_latest_form,
    with_match_metrics,
)
from formcast.operators.keyed import join_lookup
from formcast.operators.schedule import (
    HORIZON,
    get_upcoming_sides,
    expand_to_upcoming_gameweeks,
    get_next_opponents,
)
from formcast.operators.season import SEASON_RATES, summarise_season, with_season_rates
from formcast.operators.strength import (
    TeamStrengths,
    fill_unknown_strengths,
    strengths_before_gameweek,
)
from formcast.sources.workspace import checkpoint

# The 27 model features, in the order of the design matrix.
FEATURES = (
    "last_points",
    "form_last3",
    "form_last5",
    "minutes_last5",
    "starts_last5",
    "goals_last3",
    "goals_last5",
    "assists_last3",
    "assists_last5",
    "season_avg",
    "home_avg",
    "opp_def_strength",
    "opp_att_strength",
    "was_home",
    "minutes",
    "goals_scored",
    "assists",
    "is_gk",
    "is_def",
    "is_mid",
    "is_fwd",
    "points_per_90",
    "season_points_total",
    "season_points_per_appearance",
    "season_goal_rate",
    "season_assist_rate",
    "premium_tag",
)


def prices(players: DataFrame) -> DataFrame:
    """Return the current price (``now_cost``, in tenths) for each ``player_id``."""
    return players.selectExpr("id AS player_id", "now_cost")


def with_cost(df: DataFrame, players: DataFrame) -> DataFrame:
    """Add ``now_cost`` in tenths, or null for players missing from ``players``."""
    return df.join(prices(players), "player_id", "left")


def build_latest_player_features(history: DataFrame) -> DataFrame:
    """Return each player's latest row with their form and season features.

    ``history`` is read twice, but only recent matches and season aggregates are shuffled.
    """
    season_stats = summarise_season(history).select(
        "player_id", *SEASON_RATES, "home_mean"
    )
    latest = get_latest_form(history).join(season_stats, "player_id")
    return latest.withColumn("home_avg", home_avg(F.col("home_mean")))


def with_role_flags(
    df: DataFrame, premium_threshold: float = PREMIUM_PRICE
) -> DataFrame:
    """Add the position flags and premium tag. Expects ``now_cost`` in tenths."""
    return df.withColumns(
        {**position_flags(), "premium_tag": premium_tag(premium_threshold)}
    )


def build_features(
    history: DataFrame,
    players: DataFrame,
    strengths: TeamStrengths | None = None,
    premium_threshold: float = PREMIUM_PRICE,
) -> DataFrame:
    """Add the 27 features and the target (next-match points) to every history row.

    Season rates and opponent strengths use the full history, including later matches. Pass
    ``strengths`` to reuse team ratings already computed from this history. They are joined while
    the rows are still narrow; the windows and price join then share one shuffle by player.
    """
    with_strengths = (strengths or TeamStrengths.of(history)).attach_filled(history)
    timeline = build_form_timeline(with_strengths, probe=history).joined(
        prices(players)
    )
    return with_role_flags(
        with_match_metrics(with_season_rates(timeline)), premium_threshold
    )


def build_point_in_time_features(history: DataFrame) -> DataFrame:
    """Build features as of the end of each match, excluding the current price."""
    with_strengths = join_lookup(
        history, strengths_before_gameweek(history), ["opponent_team", "gameweek"]
    )
    features = with_season_rates(
        build_form_timeline(with_strengths, probe=history), to_date=True
    )
    return with_match_metrics(features).withColumns(position_flags())


def is_complete(label: str = TARGET) -> Column:
    """Return a predicate that is true when all features and the label are non-null."""
    return F.expr(" AND ".join(f"{name} IS NOT NULL" for name in (*FEATURES, label)))


def as_doubles(columns: Sequence[str] = FEATURES) -> list[str]:
    """Return SQL expressions that cast the given columns to double."""
    return [f"DOUBLE({name}) AS {name}" for name in columns]


def fill_missing_with_zero(
    df: DataFrame, columns: Sequence[str] = FEATURES
) -> DataFrame:
    """Cast the feature columns to double and fill nulls with 0 for scoring."""
    return df.selectExpr(
        *[
            f"coalesce(DOUBLE({c}), 0D) AS {c}" if c in columns else c
            for c in df.columns
        ]
    )


def with_next_fixture(
    latest: DataFrame, fixtures: DataFrame, strengths: TeamStrengths
) -> DataFrame:
    """Set venue, opponent and opponent strengths from the team's next fixture (null if none)."""
    opponents = get_next_opponents(fixtures).select(
        "team_id", "opponent_team", "was_home"
    )
    return strengths.attach(
        join_lookup(latest.drop("opponent_team", "was_home"), opponents, "team_id")
    )


def build_next_match_features(
    history: DataFrame,
    players: DataFrame,
    fixtures: DataFrame,
    strengths: TeamStrengths | None = None,
    premium_threshold: float = PREMIUM_PRICE,
) -> DataFrame:
    """Return each player's latest features with the venue and opponent of their next fixture.

    Players with no upcoming fixture default to an away match against an average opponent.
    ``now_cost`` is returned in whole units.
    """
    latest = with_cost(build_latest_player_features(history), players)
    with_flags = with_role_flags(latest, premium_threshold).withColumn(
        "now_cost", price()
    )
    with_fixture = with_next_fixture(
        with_flags, fixtures, strengths or TeamStrengths.of(history)
    )
    return fill_missing_with_zero(fill_unknown_strengths(checkpoint(with_fixture)))


def build_upcoming_match_features(
    history: DataFrame,
    players: DataFrame,
    fixtures: DataFrame,
    strengths: TeamStrengths,
    horizon: int = HORIZON,
    premium_threshold: float = PREMIUM_PRICE,
) -> DataFrame:
    """Return each player's latest features, one row per fixture in the next ``horizon`` gameweeks.

    ``home_avg`` depends on the fixture's venue, and missing strengths are imputed as in training.
    A ``gameweek`` without a fixture produces one row with a null ``opponent_team``.
    """
    latest = with_role_flags(
        with_cost(build_latest_player_features(history), players), premium_threshold
    )
    player_gameweeks = expand_to_upcoming_gameweeks(
        latest.drop("opponent_team", "was_home"), fixtures, horizon
    )
    sides = strengths.attach_filled(get_upcoming_sides(fixtures, horizon))
    matches = join_lookup(player_gameweeks, sides, ["team_id", "gameweek"])
    return matches.withColumn("home_avg", home_avg(F.col("home_mean")))
