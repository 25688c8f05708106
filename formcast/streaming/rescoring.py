"""Streaming inference that updates the forecast from live results using a fixed model."""

from functools import cache

from pyspark.sql import DataFrame, SparkSession

from formcast.functions.match import position_flags
from formcast.models.boosting import BoostingConfig
from formcast.models.holdout import Holdout
from formcast.models.points import PointsModel
from formcast.models.preparation import PreprocessingConfig
from formcast.operators.features import (
    build_latest_player_features,
    build_next_match_features,
)
from formcast.operators.keyed import semi_join
from formcast.operators.merges import apply_updates
from formcast.operators.strength import OPPONENT_STRENGTHS, TeamStrengths
from formcast.schemas import MATCH_KEY, MATCH_STATE_SCHEMA, MATCH_VALUE_COLUMNS
from formcast.sources.folders import join_path, is_published
from formcast.sources.tables import HISTORY_TABLE, read_tables, table_path, write_table
from formcast.sources.workspace import checkpoint
from formcast.streaming.matches import FEED_TABLE, LatestMatchTable
from formcast.streaming.runner import TriggerConfig, StreamJob

_OUTLOOK = "outlook"


def stream_forecast_updates(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
    settings: BoostingConfig = BoostingConfig(),
    preparation: PreprocessingConfig = PreprocessingConfig(),
) -> DataFrame:
    """Rescore the players whose results change, without retraining.

    The model and each player's static features (next opponent, venue, position and premium tag)
    are built from the input tables. Both are saved before the first batch, along with the history
    bucketed by player, and are reused on restart.
    """
    job = StreamJob(spark, "forecast_updates", data_dir, output_dir, pace)
    history, players, fixtures = read_tables(
        spark, data_dir, HISTORY_TABLE, "players", "fixtures"
    )
    model_dir = join_path(job.folder, "points_model")
    features_dir = table_path(job.folder, _OUTLOOK)
    get_strengths = cache(lambda: TeamStrengths.of(history))
    if not is_published(spark, model_dir):
        Holdout.of(history, players, get_strengths(), preparation).fit(settings).save(
            spark, model_dir
        )
    model = PointsModel.load(spark, model_dir)
    if not is_published(spark, features_dir):
        static_columns = (
            "was_home",
            *OPPONENT_STRENGTHS,
            *position_flags(),
            "premium_tag",
        )
        threshold = model.preparation.premium_threshold
        features = build_next_match_features(
            history, players, fixtures, get_strengths(), threshold
        )
        write_table(features.select("player_id", *static_columns), job.folder, _OUTLOOK)
    history_table = job.table(
        "history",
        f"player_id BIGINT, match_seq BIGINT, {MATCH_STATE_SCHEMA}",
        *MATCH_KEY,
    )
    if not history_table.exists():
        history_table.replace(history)
    static_features = spark.read.parquet(features_dir)
    matches = LatestMatchTable(job, MATCH_VALUE_COLUMNS)
    predictions = job.table(
        "predictions",
        "player_id BIGINT, match_seq BIGINT, form_last3 DOUBLE, predicted_points DOUBLE",
        "player_id",
    )

    def process_batch(updates: DataFrame, batch_id: int) -> None:
        changes = matches.apply(updates, batch_id)
        player_history = semi_join(
            history_table.read(near=changes), changes.select("player_id")
        )
        merged = checkpoint(apply_updates(player_history, matches.of_players(changes)))
        latest_features = build_latest_player_features(merged)
        predictions.upsert(
            model.predict(
                latest_features.drop("was_home").join(static_features, "player_id")
            ),
            batch_id,
        )

    job.run(job.read(FEED_TABLE), process_batch)
    return predictions.read()
