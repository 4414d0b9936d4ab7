"""Gradient-boosted tree model for the fill rate, with distributed training and scoring in MLlib.

MLlib supports logistic loss only for classification. Each fill rate y is therefore expanded into two rows: a positive
with weight y and a negative with weight 1 - y. Their weighted loss equals the cross-entropy on the fractional label.
"""

import uuid
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass
from typing import Self

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressionModel, GBTRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, coalesce, col, count, explode, lit, when

from sitecast.catalogue.registry import Artifact, Registry
from sitecast.datasets.assembly import LABEL
from sitecast.datasets.snapshots import Snapshot
from sitecast.errors import NoDataError, VersionError
from sitecast.features.views import FeatureSet
from sitecast.functions import metrics
from sitecast.session import cache_capacity

SCORE = "predicted_fill_rate"

LOGISTIC, SQUARED = "logistic", "squared"
LOSSES = (LOGISTIC, SQUARED)

# MLlib does not accept nulls. A sentinel far below any real value lets trees split missing values into their own branch.
_MISSING_SENTINEL = -1e9

# MLlib caches about 300 bytes per training row with 20 features. The remainder is headroom for running tasks.
_CACHE_BYTES_PER_ROW = 500


@dataclass(frozen=True)
class BoostingParams:
    """Gradient boosting hyperparameters. Training makes one pass over the data per level of each tree."""

    trees: int = 10
    max_depth: int = 5
    learning_rate: float = 0.25
    min_rows_per_leaf: int = 20
    seed: int = 42
    loss: str = SQUARED

    def __post_init__(self) -> None:
        if self.loss not in LOSSES:
            raise ValueError(
                f"The loss must be one of {', '.join(LOSSES)}, not {self.loss}"
            )


DEFAULT_BOOSTING_PARAMS = BoostingParams()


@dataclass(frozen=True)
class FillRateModel:
    """A trained tree ensemble with its ordered input schema and the name of its feature set."""

    feature_set_name: str
    input_types: Mapping[str, str]
    mean_label: float
    boosting: BoostingParams
    ensemble: GBTRegressionModel | GBTClassificationModel

    @property
    def features(self) -> list[str]:
        return list(self.input_types)

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        feature_set: FeatureSet,
        params: BoostingParams = DEFAULT_BOOSTING_PARAMS,
    ) -> Self:
        """Train on all rows of ``df``. It is scanned several times, so it should be materialised first."""
        row_count, mean_label = df.agg(count("*"), avg(LABEL)).first()
        if not row_count:
            raise NoDataError("There are no labelled rows to train on")
        assembled = _with_vector(df, feature_set.features)
        common_kwargs = {
            "featuresCol": "_features",
            "maxIter": params.trees,
            "maxDepth": params.max_depth,
            "stepSize": params.learning_rate,
            "seed": params.seed,
        }
        if params.loss == LOGISTIC:
            classifier = GBTClassifier(
                weightCol="weight",
                minInstancesPerNode=2 * params.min_rows_per_leaf,
                **common_kwargs,
            )
            classifier.setPredictionCol("").setRawPredictionCol("").setProbabilityCol(
                "_chances"
            )
            ensemble = classifier.fit(_as_weighted_classes(assembled))
        else:
            regressor = GBTRegressor(
                labelCol=LABEL,
                minInstancesPerNode=params.min_rows_per_leaf,
                **common_kwargs,
            )
            ensemble = regressor.setPredictionCol(SCORE).fit(assembled)
        return cls(
            feature_set.name,
            dict(df.select(*feature_set.features).dtypes),
            mean_label,
            params,
            ensemble,
        )

    @classmethod
    def load(cls, registry: Registry, artifact: Artifact) -> Self:
        manifest = registry.require(artifact)
        params = BoostingParams(**manifest["boosting"])
        model_class = (
            GBTClassificationModel if params.loss == LOGISTIC else GBTRegressionModel
        )
        ensemble = model_class.load(
            f"{registry.folder(artifact)}/{manifest['ensemble']}"
        )
        input_types = {
            name: manifest["input_types"][name] for name in manifest["features"]
        }
        return cls(
            manifest["feature_set"],
            input_types,
            manifest["mean_label"],
            params,
            ensemble,
        )

    def save(
        self,
        registry: Registry,
        artifact: Artifact,
        dataset: Snapshot | None = None,
        **metadata: object,
    ) -> None:
        """Save the model as a new version, with optional metadata such as metrics.

        The training dataset is recorded as lineage and determines the feature view versions used for scoring.
        View definitions and input types are also recorded so that scoring can detect changes to either.
        """
        if registry.manifest(artifact) is not None:
            raise VersionError(f"The {artifact} exists already")
        # Use a unique directory per attempt to avoid colliding with an earlier partial write.
        ensemble_dir = f"ensemble-{uuid.uuid4().hex}"
        with registry.writing(
            artifact,
            [dataset.artifact] if dataset else [],
            views=dict(dataset.view_versions) if dataset else {},
            view_definitions=dict(dataset.view_definitions) if dataset else {},
            history_id=registry.warehouse.history_id,
            ensemble=ensemble_dir,
            feature_set=self.feature_set_name,
            features=self.features,
            input_types=self.input_types,
            mean_label=self.mean_label,
            boosting=asdict(self.boosting),
            **metadata,
        ) as folder:
            self.ensemble.save(f"{folder}/{ensemble_dir}")

    def score(self, df: DataFrame) -> DataFrame:
        """Add a non-null ``predicted_fill_rate`` column, clipped to [0, 1]."""
        scored = self.ensemble.transform(_with_vector(df, self.features))
        prediction = (
            vector_to_array(col("_chances"))[1]
            if self.boosting.loss == LOGISTIC
            else col(SCORE)
        )
        return scored.select(*df.columns, metrics.clip_to_unit(prediction).alias(SCORE))

    def measure(self, df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
        """Compute regression metrics on labelled rows, plus the baseline MSE of predicting the mean training label."""
        label = col(LABEL)
        return (
            self.score(df)
            .groupBy(*by)
            .agg(
                *metrics.regression_metric_columns(col(SCORE) - label, label),
                metrics.mean_squared(self.mean_label - label).alias("baseline_mse"),
            )
        )


def max_concurrent_fits(
    spark: SparkSession, row_count: int, param_sets: Sequence[BoostingParams]
) -> int:
    """Return how many models can train concurrently, each on up to ``row_count`` rows with one of ``param_sets``.

    Small fits leave most cores idle and benefit from concurrency. Large fits would evict each other's cached rows
    and then reread them from disk for every level of every tree.
    """
    cached_rows = row_count * (
        2 if any(params.loss == LOGISTIC for params in param_sets) else 1
    )
    return max(cache_capacity(spark) // max(cached_rows * _CACHE_BYTES_PER_ROW, 1), 1)


def _as_weighted_classes(df: DataFrame) -> DataFrame:
    rate = metrics.clip_to_unit(col(LABEL))
    exploded = df.withColumn("label", explode(lit([0.0, 1.0])))
    return exploded.select(
        "_features",
        "label",
        when(col("label") == 1, rate).otherwise(1 - rate).alias("weight"),
    )


def _with_vector(df: DataFrame, features: Sequence[str]) -> DataFrame:
    input_cols = {
        f"_{name}": coalesce(col(name).cast("double"), lit(_MISSING_SENTINEL))
        for name in features
    }
    return VectorAssembler(inputCols=list(input_cols), outputCol="_features").transform(
        df.withColumns(input_cols)
    )
