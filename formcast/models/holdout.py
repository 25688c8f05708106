"""Standard points model pipeline: build features, drop incomplete rows, split and fit."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formcast.functions.match import premium_tag
from formcast.functions.metrics import mae
from formcast.models.boosting import BoostingConfig
from formcast.models.points import FitSpec, NoTrainingDataError, PointsModel, fit_models
from formcast.models.preparation import PreprocessingConfig
from formcast.models.split import TEST, TRAIN, in_split, with_split
from formcast.operators.features import FEATURES, build_features, with_role_flags
from formcast.operators.form import TARGET, with_match_metrics
from formcast.operators.strength import TeamStrengths
from formcast.schemas import MATCH_KEY, PREDICTION_COLUMN
from formcast.sources.workspace import materialize

log = logging.getLogger(__name__)

_CONTEXT_COLUMNS = (
    "position",
    "team_id",
    "gameweek",
    "total_points",
    "expected_points",
    "now_cost",
)
_STORED_COLUMNS = (*MATCH_KEY, *_CONTEXT_COLUMNS, *FEATURES, TARGET)
# Recomputing these from other columns in the row is cheaper than writing and reading them.
_FLAG_COLUMNS = ("is_gk", "is_def", "is_mid", "is_fwd", "premium_tag")
_DERIVED_COLUMNS = (*_FLAG_COLUMNS, "points_per_90", "expected_points")


@dataclass(frozen=True)
class Holdout:
    """The feature table, materialized once because every fit and evaluation reads it.

    Each row includes its ``split`` and its number of null features, ``n_filled``.
    """

    features: DataFrame
    preparation: PreprocessingConfig = PreprocessingConfig()

    @classmethod
    def of(
        cls,
        history_df: DataFrame,
        players_df: DataFrame,
        strengths: TeamStrengths | None = None,
        preparation: PreprocessingConfig = PreprocessingConfig(),
    ) -> Holdout:
        """Build and materialize match history features, reusing team ``strengths`` if given."""
        null_count = F.expr(" + ".join(f"INT({name} IS NULL)" for name in FEATURES))
        features_df = build_features(
            history_df, players_df, strengths, preparation.premium_threshold
        )
        selected_df = features_df.select(*_STORED_COLUMNS, null_count.alias("n_filled"))
        selected_df = with_split(
            selected_df, preparation.test_share, preparation.split_seed
        )
        stored_df = materialize(selected_df.drop(*_DERIVED_COLUMNS), "orc")
        stored_df = with_role_flags(
            with_match_metrics(stored_df), preparation.premium_threshold
        )
        return cls(stored_df.select(selected_df.columns), preparation)

    @staticmethod
    def is_complete(label_col: str = TARGET) -> Column:
        """Check that all features and the label are non-null, without reading feature columns."""
        return (F.col("n_filled") == 0) & F.col(label_col).isNotNull()

    @property
    def rows(self) -> DataFrame:
        """Rows with no nulls in the features or the target (the next match's points)."""
        return self.features.filter(self.is_complete())

    @property
    def train(self) -> DataFrame:
        """Complete rows in the training split (75% by default)."""
        return self.rows.filter(in_split(TRAIN))

    @property
    def test(self) -> DataFrame:
        """Complete rows in the test split."""
        return self.rows.filter(in_split(TEST))

    def with_threshold(self, premium_threshold: float) -> Holdout:
        """Recompute ``premium_tag`` for a new price threshold, keeping the same rows and split."""
        retagged_df = self.features.withColumn(
            "premium_tag", premium_tag(premium_threshold)
        )
        return Holdout(
            retagged_df, replace(self.preparation, premium_threshold=premium_threshold)
        )

    def wanted_fit(self, settings: BoostingConfig = BoostingConfig()) -> FitSpec:
        """Return the points model's fit spec on ``features``, for batching with other fits."""
        return FitSpec(self.is_complete() & in_split(TRAIN), settings)

    def fit(self, settings: BoostingConfig = BoostingConfig()) -> PointsModel:
        """Fit the points model on the training split. Raises ``NoTrainingDataError`` if empty."""
        return replace(
            PointsModel.fit(self.train, settings), preparation=self.preparation
        )

    def fit_if_possible(
        self, settings: BoostingConfig = BoostingConfig()
    ) -> PointsModel | None:
        """Fit the points model on the training split, or return None if it is empty."""
        (model,) = self.fit_together([self.wanted_fit(settings)])
        return model

    def fit_together(self, specs: Sequence[FitSpec]) -> list[PointsModel | None]:
        """Fit one model per spec on ``features``, with None for specs without training rows."""
        models = fit_models(self.features, specs)
        return [
            model and replace(model, preparation=self.preparation) for model in models
        ]

    def fit_thresholds(
        self, thresholds: Sequence[float], settings: BoostingConfig = BoostingConfig()
    ) -> list[PointsModel]:
        """Fit one model per premium threshold in shared passes. Otherwise behaves like ``fit``."""
        tags = {
            f"premium_tag_{n}": premium_tag(value) for n, value in enumerate(thresholds)
        }
        tag_index = FEATURES.index("premium_tag")
        features = (*FEATURES[:tag_index], *tags, *FEATURES[tag_index + 1 :])
        specs = [
            FitSpec(F.lit(True), settings, ignored=tags.keys() - {tag}) for tag in tags
        ]
        models = fit_models(self.train.withColumns(tags), specs, features)
        if not all(models):
            raise NoTrainingDataError("There are no complete rows to train on.")
        return [
            PointsModel(
                model.trees,
                FEATURES,
                replace(self.preparation, premium_threshold=value),
            )
            for model, value in zip(models, thresholds)
        ]

    def report_error(self, model: PointsModel) -> float | None:
        """Log and return the model's mean absolute error on the test rows."""
        error = model.predict(self.test).agg(mae(TARGET, PREDICTION_COLUMN)).first()[0]
        log.info("Mean absolute error on the holdout: %s", error)
        return error
