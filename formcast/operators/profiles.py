"""Season profiles: four standardised features used to compare and cluster players."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formcast.operators.season import summarise_season
from formcast.schemas import MATCH_ORDER
from formcast.sources.workspace import checkpoint

PROFILE = (
    "season_points_per_appearance",
    "season_goal_rate",
    "season_assist_rate",
    "mean_minutes",
)


def build_season_profiles(history: DataFrame) -> DataFrame:
    """Return the latest ``position`` and the profile of each player with at least one appearance.

    Features are standardised to z-scores across these players; constant features are set to 0.
    """
    raw_profiles = checkpoint(
        summarise_season(
            history,
            F.avg("minutes").alias("mean_minutes"),
            F.max_by("position", F.struct(*MATCH_ORDER)).alias("position"),
        )
        .filter("n_appearances > 0")
        .select("player_id", "position", *PROFILE)
    )
    feature_stats = raw_profiles.selectExpr(
        *[f"(avg({c}), IF(min({c}) < max({c}), stddev_pop({c}), 0))" for c in PROFILE]
    ).first()
    return raw_profiles.withColumns(
        {
            name: (F.col(name) - mean) / stddev if stddev else F.lit(0.0)
            for name, (mean, stddev) in zip(PROFILE, feature_stats)
        }
    )


def distance(left: str, right: str) -> str:
    """Return a SQL expression for the Euclidean distance between two profile structs."""
    differences = [f"({left}.{name} - {right}.{name})" for name in PROFILE]
    return f"sqrt({' + '.join(f'{d} * {d}' for d in differences)})"
