"""Predict the probability that a player starts their next match."""

from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from formcast.functions.match import is_appearance, flag, position_flags, started
from formcast.models.split import SEED, TEST, TRAIN, in_split
from formcast.models.vectors import training_set, with_vector
from formcast.operators.form import last_rows
from formcast.operators.timeline import Timeline
from formcast.schemas import MATCH_KEY
from formcast.sources.workspace import checkpoint

# Number of most recent gameweeks held out for testing.
TEST_GAMEWEEKS = 4
START_FEATURES = (
    "is_gk",
    "is_def",
    "is_mid",
    "is_fwd",
    "minutes_now",
    "minutes_last2",
    "minutes_last3",
    "minutes_last5",
    "start_share_last5",
    "start_share",
    "starts_per_appearance",
    "matches",
)


def _recent_minutes(window: WindowSpec) -> dict[str, Column]:
    return {
        **{
            f"minutes_last{n}": F.avg("minutes").over(last_rows(window, n))
            for n in (2, 3, 5)
        },
        "start_share_last5": F.avg(flag(started())).over(last_rows(window, 5)),
        "starts_next": F.lead(started().cast("int")).over(window),
        "next_gameweek": F.lead("gameweek").over(window),
    }


def build_start_examples(
    history: DataFrame, test_gameweeks: int = TEST_GAMEWEEKS
) -> DataFrame:
    """Return each match with playing time to date, the ``starts_next`` label and a temporal split."""
    counts = {
        "matches": F.lit(1),
        "starts": flag(started()),
        "appearances": flag(is_appearance()),
    }
    features_df = (
        Timeline.of_matches(history)
        .nearby(_recent_minutes, reach=4)
        .to_date(counts)
        .rows
    )
    train_cutoff = history.agg(
        F.max("gameweek").cast("bigint") - test_gameweeks
    ).scalar()
    split = (
        F.when(F.isnull("starts_next"), "score")
        .when(F.col("next_gameweek") <= train_cutoff, TRAIN)
        .otherwise(TEST)
    )
    return features_df.withColumns(
        {
            **position_flags(),
            "minutes_now": F.coalesce("minutes", "minutes_last3"),
            # Smooth by adding half a start, so that a first match doesn't give a rate of 0 or 1.
            "start_share": F.expr("(starts + 0.5D) / (matches + 1)"),
            "starts_per_appearance": F.expr("(starts + 0.5D) / (appearances + 1)"),
            "split": split,
        }
    ).select(*MATCH_KEY, "split", "starts_next", *START_FEATURES)


def predict_start_probabilities(
    history: DataFrame, test_gameweeks: int = TEST_GAMEWEEKS
) -> DataFrame:
    """Return the examples with ``start_chance``, which is 0.5 if there is no training data.

    Each leaf of the regression forest holds a start rate, so the forest's mean is a probability.
    """
    examples = checkpoint(build_start_examples(history, test_gameweeks))
    train_df = examples.filter(in_split(TRAIN))
    n_train = train_df.count()
    if not n_train:
        return examples.withColumn("start_chance", F.lit(0.5))
    estimator = RandomForestRegressor(
        numTrees=12,
        maxDepth=7,
        minInstancesPerNode=50,
        featureSubsetStrategy="0.6",
        predictionCol="start_chance",
        seed=SEED,
    )
    with training_set(train_df, n_train, START_FEATURES, "starts_next") as vector_df:
        return (
            estimator.fit(vector_df)
            .transform(with_vector(examples, START_FEATURES))
            .drop("features")
        )
