"""Column expressions for game rules: starts, positions, prices and the form baseline."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Match length, minimum minutes to count as a start, and the premium price threshold.
MATCH_MINUTES = 90
START_MINUTES = 60
PREMIUM_PRICE = 11
# Position codes used in the source data.
POSITIONS = {1: "gk", 2: "def", 3: "mid", 4: "fwd"}


def flag(condition: Column) -> Column:
    """Return 1 if the condition is true, or 0 if it is false or null."""
    return F.when(condition, 1).otherwise(0)


def started() -> Column:
    """Return whether the player played enough minutes to count as a start."""
    return F.col("minutes") >= START_MINUTES


def is_appearance() -> Column:
    """Return whether the player played any minutes."""
    return F.col("minutes") > 0


def position_flags() -> dict[str, Column]:
    """One-hot encode the position. An unknown code produces all zeros."""
    position = F.col("position")
    return {f"is_{name}": flag(position == code) for code, name in POSITIONS.items()}


def position_group() -> Column:
    """Map the position code to its label, or ``other`` if the code is unknown."""
    when_clauses = " ".join(
        f"WHEN {code} THEN '{name.upper()}'" for code, name in POSITIONS.items()
    )
    return F.expr(f"CASE position {when_clauses} ELSE 'other' END")


def premium_tag(threshold: float = PREMIUM_PRICE) -> Column:
    """Return 1 if ``now_cost`` is at least ``threshold``, otherwise 0.

    ``now_cost`` is in tenths, so the default tags nearly every player who has a price. Pass 110
    to tag those who cost eleven whole units or more.
    """
    return flag(F.col("now_cost") >= threshold)


def price() -> Column:
    """Convert ``now_cost`` from tenths to whole units."""
    return F.col("now_cost") / 10.0


def points_per_90() -> Column:
    """Return points per 90 minutes, or 0 if minutes is zero or either input is null."""
    rate = F.try_divide(F.col("total_points") * float(MATCH_MINUTES), "minutes")
    return F.coalesce(rate, F.lit(0.0))


def home_avg(home_mean: Column) -> Column:
    """Return the player's mean home points for home matches; 0 otherwise or if the mean is null."""
    return F.coalesce(F.when(F.col("was_home"), home_mean), F.lit(0.0))


def baseline_points(
    form_col: str = "form_last3", minutes_col: str = "minutes_last5"
) -> Column:
    """Scale recent mean points by the recent fraction of minutes played (1 if null)."""
    scaled = F.col(form_col) * F.col(minutes_col) / MATCH_MINUTES
    # Negative form times zero minutes gives -0.0; adding zero normalizes it to 0.0.
    return F.coalesce(scaled, form_col) + 0.0


def round_for_comparison(value: Column | str, decimals: int = 6) -> Column:
    """Round the value so that floating-point error doesn't break ties."""
    return F.round(value, decimals)
