"""Train/test splits and backtest folds."""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from formcast.schemas import MATCH_KEY

TRAIN, TEST = "train", "test"
SEED = 42
TEST_SHARE = 0.25
# A backtest starts after gameweek FIRST_CUTOFF and skips gameweeks with under MIN_TEST_ROWS rows.
FIRST_CUTOFF = 8
MIN_TEST_ROWS = 30


def with_split(
    df: DataFrame, test_share: float = TEST_SHARE, seed: int = SEED
) -> DataFrame:
    """Add ``split`` from a hash of the row's key, so it is deterministic across runs and clusters."""
    digest = F.md5(F.concat_ws(":", F.lit(seed), *MATCH_KEY))
    # Compare hex strings directly: they sort in numeric order, and parsing them is slow.
    max_test_hash = f"{min(math.ceil(test_share * 16**8), 16**8) - 1:08x}"
    is_test = F.substring(digest, 1, 8) <= max_test_hash
    return df.withColumn("split", F.when(is_test, TEST).otherwise(TRAIN))


def in_split(name: str) -> Column:
    """Return whether a row belongs to the named split."""
    return F.col("split") == name


def sum_prior_periods(column: str) -> Column:
    """Sum ``column`` over all earlier periods. Expects one row per ``period``."""
    return F.sum(column).over(
        Window.orderBy("period").rowsBetween(Window.unboundedPreceding, -1)
    )


def build_expanding_folds(
    periods: DataFrame,
    first_cutoff: int = FIRST_CUTOFF,
    min_test_rows: int = MIN_TEST_ROWS,
) -> DataFrame:
    """Build backtest folds from the ``n_rows`` and ``n_test`` of each gameweek (``period``).

    Each fold trains on all periods up to its ``cutoff`` and is tested on the next one.
    """
    folds = periods.withColumns(
        {
            "cutoff": F.try_subtract("period", F.lit(1)),
            "n_train": sum_prior_periods("n_rows"),
        }
    )
    return folds.filter(
        f"cutoff >= {first_cutoff} AND n_test >= {min_test_rows} AND n_train > 0"
    )


def describe_folds(df: DataFrame) -> DataFrame:
    """Return the gameweek folds with mean points and the number of players unseen in training."""
    is_debut = F.col("period") == F.min("period").over(Window.partitionBy("player_id"))
    periods = (
        df.groupBy("player_id", F.col("gameweek").alias("period"))
        .agg(F.count("*").alias("n_rows"), F.sum("total_points").alias("points"))
        .withColumn("is_debut", is_debut)
        .groupBy("period")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.sum("points").alias("points"),
            F.count_if("is_debut").alias("n_new_players"),
        )
        .withColumns(
            {
                "n_test": F.col("n_rows"),
                "train_mean_points": sum_prior_periods("points")
                / sum_prior_periods("n_rows"),
                "test_mean_points": F.col("points") / F.col("n_rows"),
            }
        )
    )
    return build_expanding_folds(periods)
