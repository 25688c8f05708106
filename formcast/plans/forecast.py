"""Weekly forecast jobs, run from stored tables or end to end from raw responses."""

import hashlib
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formcast.models.boosting import BoostingConfig
from formcast.models.holdout import Holdout
from formcast.models.inspection import explain_predictions
from formcast.models.points import PointsModel
from formcast.models.preparation import PreprocessingConfig
from formcast.operators.features import (
    build_upcoming_match_features,
    build_next_match_features,
)
from formcast.operators.schedule import HORIZON
from formcast.operators.strength import TeamStrengths
from formcast.plans.ingest import load_fixtures, store_history, store_players
from formcast.plans.reports import announce_gameweek, publish_ranking
from formcast.plans.training import MODEL
from formcast.plans.upkeep import merge_all
from formcast.schemas import PREDICTION_COLUMN, RESPONSE_KEY_COLUMNS
from formcast.sources.folders import join_path, is_published
from formcast.sources.tables import (
    HISTORY_TABLE,
    read_table,
    read_tables,
    table_path,
    write_table,
)
from formcast.sources.workspace import materialize, resolve_output_folder

log = logging.getLogger(__name__)

STAGES = "stages"


def forecast_next_gameweek(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: BoostingConfig = BoostingConfig(),
    model_dir: str | None = None,
    preparation: PreprocessingConfig = PreprocessingConfig(),
) -> DataFrame:
    """Train the model, predict each player's points for their next fixture, and rank the players.

    Returns one row per player in the history, including delisted players and those whose team has
    no fixture. ``forecast_rank`` is the 1-based rank by ``predicted_points``, with ties broken by
    id. Name, position and team come from the latest match, and ``now_cost`` is in whole units.

    If ``model_dir`` is set, uses that saved model and its preprocessing config instead of training.
    Writes ``predictions.csv`` in rank order, and logs the gameweek, the holdout error and the top
    players. Raises ``NoUpcomingFixtures`` if the season is over, and ``NoTrainingDataError`` if it
    is too early in the season to train.
    """
    model, features = prepare_scoring_inputs(
        spark, data_dir, settings, model_dir, preparation
    )
    output_dir = resolve_output_folder(spark, output_dir)
    return publish_ranking(
        model.predict(features), F.col(PREDICTION_COLUMN), output_dir
    )


def forecast_explanations(
    spark: SparkSession,
    data_dir: str,
    settings: BoostingConfig = BoostingConfig(),
    model_dir: str | None = None,
    preparation: PreprocessingConfig = PreprocessingConfig(),
) -> DataFrame:
    """Break down each player's forecast into per-feature contributions.

    Returns one row per player and ``feature``, with the model input in ``feature_value``.
    ``base_points`` plus a player's 27 contributions equals their ``predicted_points``.
    """
    return explain_predictions(
        *prepare_scoring_inputs(spark, data_dir, settings, model_dir, preparation)
    )


def multi_gameweek_forecast(
    spark: SparkSession,
    data_dir: str,
    settings: BoostingConfig = BoostingConfig(),
    model_dir: str | None = None,
    horizon: int = HORIZON,
    preparation: PreprocessingConfig = PreprocessingConfig(),
) -> DataFrame:
    """Predict each player's points per upcoming gameweek, summed over its fixtures.

    Unlike ``forecast_next_gameweek``, which scores exactly one match per player, this counts both
    matches of a double gameweek and returns 0 for a blank one, so use it for transfer planning.
    Assumes that current form stays constant over the horizon.
    """
    history, players, fixtures = read_tables(
        spark, data_dir, HISTORY_TABLE, "players", "fixtures"
    )
    announce_gameweek(fixtures)
    model, strengths = _get_model_and_strengths(
        history, players, settings, model_dir, preparation
    )
    threshold = model.preparation.premium_threshold
    features = build_upcoming_match_features(
        history, players, fixtures, strengths, horizon, threshold
    )
    points = F.when(F.isnotnull("opponent_team"), F.col(PREDICTION_COLUMN)).otherwise(
        0.0
    )
    return (
        model.predict(features)
        .groupBy("player_id", "gameweek")
        .agg(
            F.count("opponent_team").alias("n_fixtures"),
            F.sum(points).alias(PREDICTION_COLUMN),
        )
    )


def forecast_from_responses(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: BoostingConfig = BoostingConfig(),
    preparation: PreprocessingConfig = PreprocessingConfig(),
) -> DataFrame:
    """Run the weekly pipeline end to end, from raw responses to published predictions.

    Produces the same output as ``forecast_next_gameweek``. Fixtures, players, history and model are
    each checkpointed under ``stages``, alongside the quarantined responses. A rerun with the same
    responses and settings resumes after the last completed stage.
    """
    output_dir = resolve_output_folder(spark, output_dir)
    stages_dir = join_path(
        output_dir, STAGES, _compute_fingerprint(spark, data_dir, settings, preparation)
    )

    if not _is_stage_complete(spark, table_path(stages_dir, "fixtures")):
        load_fixtures(spark, data_dir, stages_dir)
    fixtures = _with_global_fixture_order(
        spark.read.parquet(table_path(stages_dir, "fixtures"))
    )
    announce_gameweek(fixtures)

    if not _is_stage_complete(spark, table_path(stages_dir, "players")):
        store_players(spark, data_dir, stages_dir)
    players = read_table(spark, stages_dir, "players")

    if not _is_stage_complete(spark, table_path(stages_dir, HISTORY_TABLE)):
        # Later stages read the history several times, so persist it to avoid reparsing the CSV.
        exported_history = store_history(players, data_dir, stages_dir)
        write_table(
            exported_history.dropna(subset=["gameweek"]), stages_dir, HISTORY_TABLE
        )
    history = read_table(spark, stages_dir, HISTORY_TABLE)

    strengths = TeamStrengths.of(history)
    model_dir = join_path(stages_dir, MODEL)
    if not _is_stage_complete(spark, model_dir):
        _fit(Holdout.of(history, players, strengths, preparation), settings).save(
            spark, model_dir
        )
    model = PointsModel.load(spark, model_dir)

    features = build_next_match_features(history, players, fixtures, strengths)
    return publish_ranking(
        model.predict(features), F.col(PREDICTION_COLUMN), output_dir
    )


def forecast_after_merge(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: BoostingConfig = BoostingConfig(),
    preparation: PreprocessingConfig = PreprocessingConfig(),
) -> DataFrame:
    """Merge new player lists, crawl results and feed records into the stored tables, then forecast.

    The feed takes precedence over the crawl, and listed players' matches are updated with their
    current name, position and team. The merge is idempotent and writes its tables to the output
    folder for other jobs to read. Fixtures come from the latest schedules.

    Output and exceptions match ``forecast_next_gameweek``. To help verify the merge, the result
    also includes each player's ``n_matches``, next opponent, form and season points.
    """
    output_dir = resolve_output_folder(spark, output_dir)
    fixtures = _with_global_fixture_order(load_fixtures(spark, data_dir, output_dir))
    announce_gameweek(fixtures)
    merge_all(spark, data_dir, output_dir)

    history, players = map(
        materialize, read_tables(spark, output_dir, HISTORY_TABLE, "players")
    )
    model, features = _build_scoring_inputs(
        history, players, fixtures, settings, None, preparation
    )
    ranked = publish_ranking(
        model.predict(features), F.col(PREDICTION_COLUMN), output_dir
    )
    match_counts = history.groupBy("player_id").agg(F.count("*").alias("n_matches"))
    inputs = features.select(
        "player_id", "opponent_team", "form_last3", "season_points_total"
    )
    diagnostics = match_counts.join(inputs, "player_id")
    return ranked.join(diagnostics, "player_id").select(
        *ranked.columns, *diagnostics.columns[1:]
    )


def prepare_scoring_inputs(
    spark: SparkSession,
    data_dir: str,
    settings: BoostingConfig,
    model_dir: str | None,
    preparation: PreprocessingConfig,
) -> tuple[PointsModel, DataFrame]:
    """Return the model, loaded from ``model_dir`` or newly trained, and each player's features."""
    history, players, fixtures = read_tables(
        spark, data_dir, HISTORY_TABLE, "players", "fixtures"
    )
    announce_gameweek(fixtures)
    return _build_scoring_inputs(
        history, players, fixtures, settings, model_dir, preparation
    )


def _build_scoring_inputs(
    history: DataFrame,
    players: DataFrame,
    fixtures: DataFrame,
    settings: BoostingConfig,
    model_dir: str | None,
    preparation: PreprocessingConfig,
) -> tuple[PointsModel, DataFrame]:
    model, strengths = _get_model_and_strengths(
        history, players, settings, model_dir, preparation
    )
    threshold = model.preparation.premium_threshold
    return model, build_next_match_features(
        history, players, fixtures, strengths, threshold
    )


def _get_model_and_strengths(
    history: DataFrame,
    players: DataFrame,
    settings: BoostingConfig,
    model_dir: str | None,
    preparation: PreprocessingConfig,
) -> tuple[PointsModel, TeamStrengths]:
    strengths = TeamStrengths.of(history)
    if model_dir:
        return PointsModel.load(history.sparkSession, model_dir), strengths
    return (
        _fit(Holdout.of(history, players, strengths, preparation), settings),
        strengths,
    )


def _with_global_fixture_order(fixtures: DataFrame) -> DataFrame:
    """Drop fixtures with a missing team and make ``fixture_seq`` a sort key across leagues."""
    sort_key = F.struct("league_id", "fixture_seq")
    return fixtures.dropna(subset=["team_h", "team_a"]).withColumn(
        "fixture_seq", sort_key
    )


def _fit(holdout: Holdout, settings: BoostingConfig) -> PointsModel:
    model = holdout.fit(settings)
    holdout.report_error(model)
    return model


def _is_stage_complete(spark: SparkSession, stage: str) -> bool:
    """Return whether a previous run completed this stage."""
    if is_complete := is_published(spark, stage):
        log.info("Keeping %s from an earlier run", stage)
    return is_complete


def _compute_fingerprint(
    spark: SparkSession, data_dir: str, *settings: BoostingConfig | PreprocessingConfig
) -> str:
    """Hash the settings and response metadata without reading any response bodies."""
    table_checksums = [
        read_table(spark, data_dir, name)
        .selectExpr(
            "count(*)", "sum(CAST(xxhash64(fetch_id, fetched_at) AS DECIMAL(38)))"
        )
        .first()
        for name in RESPONSE_KEY_COLUMNS
    ]
    hash_input = repr((settings, *map(tuple, table_checksums)))
    return hashlib.sha256(hash_input.encode()).hexdigest()[:16]
