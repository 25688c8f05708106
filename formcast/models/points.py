"""The points model: distributed training, scoring and persistence of boosted trees."""

from __future__ import annotations

import operator
from collections.abc import Collection, Mapping, Sequence
from contextlib import closing
from dataclasses import astuple, dataclass, replace
from functools import reduce
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from formcast.models.boosting import BoostingConfig, fit_boosted_trees
from formcast.models.passes import ClusterRows
from formcast.models.preparation import PreprocessingConfig
from formcast.models.trees import Trees
from formcast.models.vectors import float_array, to_columns
from formcast.operators.features import FEATURES
from formcast.operators.form import TARGET
from formcast.schemas import MATCH_KEY, PREDICTION_COLUMN
from formcast.sources.folders import publishing
from formcast.sources.workspace import create_small_dataframe

# Maximum number of models trained in shared passes. Each caches its residuals during training.
FITS_TOGETHER = 16
_SAVED_MODEL_SCHEMA = """feature_order ARRAY<STRING>, premium_threshold DOUBLE, test_share DOUBLE,
    split_seed BIGINT, base DOUBLE, features ARRAY<ARRAY<INT>>,
    thresholds ARRAY<ARRAY<FLOAT>>, values ARRAY<ARRAY<DOUBLE>>, gains ARRAY<ARRAY<DOUBLE>>"""


class NoTrainingDataError(RuntimeError):
    """Raised when there are no complete rows to train on."""


@dataclass(frozen=True)
class FitSpec:
    """The row filter, hyperparameters and label column of one model to train.

    ``ignored`` lists the features of the shared feature set that this model excludes.
    """

    where: Column
    settings: BoostingConfig = BoostingConfig()
    label: str = TARGET
    ignored: Collection[str] = ()


def example_columns(
    specs: Sequence[FitSpec], features: Sequence[str] = FEATURES
) -> list[Column]:
    """Build the training columns: feature ``values``, ``labels`` and ``draw``.

    ``labels`` has one entry per spec, which is null if the spec filters the row out. ``draw`` is a
    hash of the row's key that determines which trees sample the row.
    """
    labels = (F.when(spec.where, F.col(spec.label).cast("double")) for spec in specs)
    return [
        float_array(features).alias("values"),
        F.array(*labels).alias("labels"),
        F.xxhash64(*MATCH_KEY).alias("draw"),
    ]


@dataclass(frozen=True)
class PointsModel:
    """A fitted tree ensemble with its feature order and preprocessing config."""

    trees: Trees
    features: Sequence[str]
    preparation: PreprocessingConfig = PreprocessingConfig()

    @staticmethod
    def fit(
        df: DataFrame,
        settings: BoostingConfig = BoostingConfig(),
        features: Sequence[str] = FEATURES,
        label: str = TARGET,
    ) -> PointsModel:
        """Train on ``df`` to predict ``label``. Raises ``NoTrainingDataError`` if no row has one."""
        (model,) = fit_models(df, [FitSpec(F.lit(True), settings, label)], features)
        if model is None:
            raise NoTrainingDataError("There are no complete rows to train on.")
        return model

    def first(self, n_trees: int) -> PointsModel:
        """Return the model truncated to its first ``n_trees`` trees."""
        return replace(self, trees=self.trees.first(n_trees))

    def prediction(self) -> Column:
        """Return a column of the model's predictions. Null features are treated as 0."""
        trees = self.trees

        def predict(arrays: pa.Array) -> pa.Array:
            return pa.array(trees.predict(to_columns(arrays)))

        return F.arrow_udf(predict, "double")(float_array(self.features))

    def predictions_after(self, tree_counts: Sequence[int]) -> Column:
        """Return an array column of staged predictions, one for each of ``tree_counts``."""
        trees = self.trees

        def predict(arrays: pa.Array) -> pa.Array:
            predictions = trees.predict_after(to_columns(arrays), tree_counts)
            offsets = np.arange(len(arrays) + 1) * len(tree_counts)
            return pa.ListArray.from_arrays(offsets, predictions.T.ravel())

        return F.arrow_udf(predict, "array<double>")(float_array(self.features))

    def predict(self, df: DataFrame) -> DataFrame:
        """Add the ``predicted_points`` column."""
        return df.withColumn(PREDICTION_COLUMN, self.prediction())

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the trees, feature order and preprocessing config as a single Parquet row."""
        base, *arrays = self.trees
        lists = [array.tolist() for array in arrays]
        row = (list(self.features), *astuple(self.preparation), base, *lists)
        with publishing(spark, path) as staging:
            create_small_dataframe(spark, [row], _SAVED_MODEL_SCHEMA).write.parquet(
                staging
            )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> PointsModel:
        """Load a model written by ``save``. Missing preprocessing settings use their defaults."""
        row = spark.read.schema(_SAVED_MODEL_SCHEMA).parquet(str(path)).first()
        arrays = row.features, row.thresholds, row["values"], row.gains
        trees = Trees(row.base, *map(np.array, arrays, (int, np.float32, float, float)))
        overrides = {
            name: row[name]
            for name in vars(PreprocessingConfig())
            if row[name] is not None
        }
        return cls(trees, tuple(row.feature_order), PreprocessingConfig(**overrides))


def fit_models(
    df: DataFrame, specs: Sequence[FitSpec], features: Sequence[str] = FEATURES
) -> list[PointsModel | None]:
    """Train one model per spec, returning None for a spec with no training rows.

    ``df`` should be materialized. The models share one copy of the data and the passes over it,
    but each is identical to the model that training it alone would produce.
    """
    batches = batched(specs, FITS_TOGETHER)
    return [model for batch in batches for model in _fit_jointly(df, batch, features)]


def predict_if_fitted(model: PointsModel | None, df: DataFrame) -> DataFrame:
    """Add ``predicted_points`` to ``df``. The result is empty if ``model`` is None."""
    if model is None:
        return df.limit(0).withColumn(PREDICTION_COLUMN, F.lit(None).cast("double"))
    return model.predict(df)


def predict_by_key(key: Column, models: Mapping[int, PointsModel]) -> Column:
    """Score each row with the model for its ``key``, returning null if there is no such model.

    The key must not be null, and all models must have the same features.
    """
    if not models:
        return F.lit(None).cast("double")
    trees = {value: model.trees for value, model in models.items()}
    (features,) = {model.features for model in models.values()}

    def predict(keys: pa.Array, arrays: pa.Array) -> pa.Array:
        columns = to_columns(arrays)
        predictions = np.full(len(keys), np.nan)
        for value in trees.keys() & keys.unique().to_pylist():
            key_mask = keys.to_numpy() == value
            predictions[key_mask] = trees[value].predict(
                columns.compress(key_mask, axis=1)
            )
        return pa.array(predictions, mask=np.isnan(predictions))

    return F.arrow_udf(predict, "double")(key, float_array(features))


def _fit_jointly(
    df: DataFrame, specs: Sequence[FitSpec], features: Sequence[str]
) -> list[PointsModel | None]:
    train_df = df.filter(
        reduce(operator.or_, (spec.where & F.isnotnull(spec.label) for spec in specs))
    )
    if not (n_rows := train_df.count()):
        return [None] * len(specs)
    examples = train_df.select(example_columns(specs, features))
    settings = {i: spec.settings for i, spec in enumerate(specs)}
    ignored = {
        (i, features.index(name))
        for i, spec in enumerate(specs)
        for name in spec.ignored
    }
    with closing(ClusterRows(examples, n_rows, len(specs))) as blocks:
        ensembles = fit_boosted_trees(blocks, settings, ignored=ignored)
    models = {
        i: _build_model_without_features(specs[i].ignored, trees, features)
        for i, trees in ensembles.items()
    }
    return [models.get(i) for i in range(len(specs))]


def _build_model_without_features(
    ignored: Collection[str], trees: Trees, features: Sequence[str]
) -> PointsModel:
    new_indices = np.cumsum([name not in ignored for name in features]) - 1
    selected_features = tuple(name for name in features if name not in ignored)
    return PointsModel(
        trees._replace(features=new_indices[trees.features]), selected_features
    )
