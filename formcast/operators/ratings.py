"""Ratings adjusted for opponent strength.

Both models first aggregate the history to one row per (team or player, opponent) pair, then
iterate over those pairs on the cluster. Only the few scalars that control the iteration are
collected to the driver.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from formcast.operators.keyed import find_skewed_keys, join_lookup
from formcast.sources.workspace import cached, checkpoint

GOAL_SWEEPS = 20
# Ridge penalty: shrinks each effect towards 0 as if it had this many extra rows at the global mean.
SHRINKAGE = 5.0
# Maximum absolute difference between a fitted effect and the exact solution.
TOLERANCE = 2e-5
_MAX_STEPS = 500
_SWEEPS_PER_CHECKPOINT = 4


class _SkewAwareGroupSums:
    """Adds sums grouped by ``key`` to every pair.

    Uses a window, which needs only one shuffle. If any key is too skewed for a window, falls back
    to aggregating the sums and joining them back.
    """

    def __init__(self, pairs: DataFrame, key: str):
        self.key = key
        self.fits_window = find_skewed_keys(pairs, key).isEmpty()

    def add(self, df: DataFrame, **exprs: str) -> DataFrame:
        sums = {name: F.sum(F.expr(expr)) for name, expr in exprs.items()}
        if self.fits_window:
            window = Window.partitionBy(self.key)
            return df.withColumns(
                {name: total.over(window) for name, total in sums.items()}
            )
        df = checkpoint(df)
        totals = df.groupBy(self.key).agg(
            *[total.alias(name) for name, total in sums.items()]
        )
        return join_lookup(df.drop(*exprs), totals, self.key)


def fit_goal_ratings(history: DataFrame, n_sweeps: int = GOAL_SWEEPS) -> DataFrame:
    """Fit each team's multipliers on average goals scored (``attack``) and conceded (``leak``).

    Each sweep sets ``attack`` to goals scored divided by goals expected given the opponents'
    ``leak``, then updates ``leak`` the same way. Add-one smoothing of the numerator and
    denominator keeps teams with little data near 1.
    """
    pairs = checkpoint(
        history.filter(
            "team_id IS NOT NULL AND opponent_team IS NOT NULL AND goals_scored >= 0"
        )
        .groupBy("team_id", "opponent_team")
        .agg(F.count("*").alias("n"), F.sum("goals_scored").alias("goals"))
    )
    mean_goals = pairs.selectExpr("sum(goals) / sum(n)").first()[0] or 0.0
    by_team = _SkewAwareGroupSums(pairs, "team_id")
    by_opponent = _SkewAwareGroupSums(pairs, "opponent_team")
    ratings = pairs.withColumns(
        {"average": F.col("n") * mean_goals, "attack": F.lit(1.0), "leak": F.lit(1.0)}
    )
    ratings = by_team.add(
        by_opponent.add(ratings, goals_against="goals"), goals_for="goals"
    )
    for sweep in range(1, n_sweeps + 1):
        ratings = by_team.add(ratings, expected="average * leak")
        ratings = ratings.withColumn(
            "attack", F.expr("(1 + goals_for) / (1 + expected)")
        )
        ratings = by_opponent.add(ratings, expected="average * attack")
        ratings = ratings.withColumn(
            "leak", F.expr("(1 + goals_against) / (1 + expected)")
        )
        if sweep % _SWEEPS_PER_CHECKPOINT == 0:
            ratings = checkpoint(ratings)
    unpivoted = ratings.selectExpr("""stack(2,
            team_id, goals_for, 0L, attack, NULL,
            opponent_team, 0L, goals_against, NULL, leak
        ) AS (team_id, goals_for, goals_against, attack, leak)""")
    return unpivoted.groupBy("team_id").agg(
        *[F.max(name).alias(name) for name in ("goals_for", "goals_against")],
        *[
            F.coalesce(F.max(name), F.lit(1.0)).alias(name)
            for name in ("attack", "leak")
        ],
    )


def fit_adjusted_ratings(
    history: DataFrame, shrinkage: float = SHRINKAGE, tolerance: float = TOLERANCE
) -> DataFrame:
    """Fit a ridge regression of points with one effect per player and one per opponent.

    Given the opponent effects, each player effect is a shrunken mean. Substituting it leaves a
    much smaller linear system in the opponent effects, solved without materialising its matrix.
    """
    pair_totals = checkpoint(
        history.dropna(subset=["total_points", "opponent_team"])
        .groupBy("player_id", "opponent_team")
        .agg(F.count("*").alias("n"), F.sum("total_points").alias("points"))
    )
    mean_points = pair_totals.selectExpr("sum(points) / sum(n)").first()[0] or 0.0
    by_player = _SkewAwareGroupSums(pair_totals, "player_id")
    n = F.col("n")
    points = F.col("points")
    share = F.col("share")
    weighted_pairs = by_player.add(
        pair_totals, player_rows="n", player_points="points"
    ).withColumn("share", n / (F.col("player_rows") + shrinkage))
    with cached(weighted_pairs) as pairs:
        player_residual = F.col("player_points") - mean_points * F.col("player_rows")
        system = checkpoint(
            pairs.groupBy("opponent_team").agg(
                F.sum(n).alias("n_rows"),
                F.sum(points).alias("points"),
                F.sum(points - mean_points * n - share * player_residual).alias(
                    "residual"
                ),
                (F.sum(n - share * n) + shrinkage).alias("diagonal"),
                (F.sum(share) * shrinkage + shrinkage).alias("row_sum"),
            )
        )
        n_opponents = system.count()

        def join_to_pairs(vector: DataFrame, value_col: str) -> DataFrame:
            lookup = vector.select("opponent_team", value_col)
            return join_lookup(pairs, lookup, "opponent_team", table_rows=n_opponents)

        def apply_matrix(state: DataFrame) -> DataFrame:
            player_correction = (
                by_player.add(join_to_pairs(state, "guess"), met="n * guess")
                .groupBy("opponent_team")
                .agg(F.sum(share * F.col("met")).alias("absorbed"))
            )
            product = (F.col("n_rows") + shrinkage) * F.col("guess") - F.col("absorbed")
            joined = state.join(player_correction, "opponent_team")
            return joined.withColumn("product", product).drop("absorbed")

        opponent_effects = _solve_conjugate_gradient(system, apply_matrix, tolerance)
        residual_sum = F.sum(points - n * (mean_points + F.col("effect")))
        player_effects = checkpoint(
            join_to_pairs(opponent_effects, "effect")
            .groupBy("player_id")
            .agg(
                F.sum(n).alias("n_rows"),
                F.sum(points).alias("points"),
                (residual_sum / (F.sum(n) + shrinkage)).alias("effect"),
            )
        )

    def to_ratings(effects: DataFrame, entity_kind: str, key: str) -> DataFrame:
        return effects.select(
            F.lit(entity_kind).alias("entity_kind"),
            F.col(key).alias("entity_id"),
            "n_rows",
            (points / F.col("n_rows")).alias("raw_mean"),
            (F.col("effect") + mean_points).alias("rating"),
        )

    return to_ratings(player_effects, "player", "player_id").union(
        to_ratings(opponent_effects, "opponent", "opponent_team")
    )


def _solve_conjugate_gradient(
    system: DataFrame, apply_matrix: Callable[[DataFrame], DataFrame], tolerance: float
) -> DataFrame:
    """Solve for ``effect`` with Chronopoulos-Gear conjugate gradient (one reduction per step).

    ``system`` holds the right-hand side in ``residual``. ``apply_matrix`` multiplies the matrix by
    ``guess`` and adds the result as ``product``. The matrix's inverse is non-negative, so the
    error in any effect is bounded by the largest ratio of an absolute residual to its ``row_sum``.
    """
    state = system.withColumns(
        dict.fromkeys(("effect", "direction", "image"), F.lit(0.0))
    )
    previous = None
    for _ in range(_MAX_STEPS):
        state = checkpoint(
            apply_matrix(state.withColumn("guess", F.expr("residual / diagonal")))
        )
        error_bound, gamma, delta = state.selectExpr(
            "max(abs(residual) / row_sum)",
            "sum(residual * guess)",
            "sum(product * guess)",
        ).first()
        if error_bound is None or error_bound <= tolerance:
            return state
        beta, alpha = 0.0, gamma / delta
        if previous:
            previous_gamma, previous_alpha = previous
            beta = gamma / previous_gamma
            alpha = gamma / (delta - beta * gamma / previous_alpha)
        previous = gamma, alpha
        direction = F.col("guess") + beta * F.col("direction")
        matrix_times_direction = F.col("product") + beta * F.col("image")
        state = state.withColumns(
            {
                "direction": direction,
                "image": matrix_times_direction,
                "effect": F.col("effect") + alpha * direction,
                "residual": F.col("residual") - alpha * matrix_times_direction,
            }
        )
    raise ArithmeticError(f"The ratings did not settle within {_MAX_STEPS} steps.")
