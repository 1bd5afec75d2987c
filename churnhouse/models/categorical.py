"""Generalised linear models over categorical string columns.

Rows with identical features are aggregated into one weighted row before training, so the optimiser iterates over the
distinct combinations, whose number barely grows with the data. A trained model is a small, interpretable table of
coefficients, and it scores rows with a native column expression.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    concat,
    desc,
    isnotnull,
    lit,
    pmod,
    when,
    xxhash64,
)

from churnhouse.functions.text import map_values
from churnhouse.scratch import checkpoint

# Free text has unbounded cardinality. The most frequent values get their own coefficient, and the rest are hashed into
# per-feature buckets. This bounds the model size while still training on every value.
_MAX_CATEGORIES = 1000
_NUM_HASH_BUCKETS = 32
# Ridge strength, expressed as a number of zero-effect pseudo-observations. Prevents overfitting on small tables.
_PRIOR_ROWS = 200
_MIN_RIDGE = 1e-8
_TOLERANCE = 1e-3
_BUCKET_PREFIX = "(shared slot) "
_INTERCEPT = "(intercept)"
_MODEL_SCHEMA = "feature string, value string, effect double"


@dataclass(frozen=True)
class CategoricalModel:
    """An intercept and, for each feature, a coefficient per category or hash bucket. Nulls contribute nothing."""

    intercept: float
    effects: Mapping[str, Mapping[str, float]]

    @classmethod
    def fit(
        cls, family: str, combinations: DataFrame, features: Sequence[str]
    ) -> "CategoricalModel":
        """Fit a `gaussian` or `binomial` model to combinations of `features`, each with a mean `label` and a `weight`.

        Empty input gives a model that always predicts 0.
        """
        combinations = checkpoint(combinations)
        total_weight = combinations.agg(F.sum("weight")).first()[0]
        if total_weight is None:
            return cls(0.0, {})
        feature_values = combinations.unpivot(
            "weight", list(features), "feature", "value"
        ).dropna()
        category_weights = feature_values.groupBy("feature", "value").agg(
            F.sum("weight").alias("weight")
        )
        top_categories = [
            row[:2]
            for row in category_weights.orderBy(
                desc("weight"), "feature", "value"
            ).take(_MAX_CATEGORIES)
        ]
        buckets = [
            (name, f"{_BUCKET_PREFIX}{bucket}")
            for name in features
            for bucket in range(_NUM_HASH_BUCKETS)
        ]
        terms = (
            top_categories + buckets
            if len(top_categories) == _MAX_CATEGORIES
            else top_categories
        )

        def build_term(name: str) -> Column:
            is_top_category = col(name).isin(
                [value for feature, value in top_categories if feature == name]
            )
            return concat(
                lit(f"{name}="),
                when(is_top_category, col(name)).otherwise(_hash_bucket(name)),
            )

        # The estimator needs at least one feature, even if all values are null.
        encoder = CountVectorizerModel.from_vocabulary(
            [*map("=".join, terms)] or [""], "terms", "features"
        )
        encoded = encoder.transform(
            combinations.withColumn(
                "terms", array_compact(array(*map(build_term, features)))
            )
        )
        reg_param = max(_PRIOR_ROWS / total_weight, _MIN_RIDGE)
        estimator = GeneralizedLinearRegression(
            family=family, weightCol="weight", regParam=reg_param, tol=_TOLERANCE
        )
        model = estimator.fit(checkpoint(encoded.select("features", "label", "weight")))
        rows = [
            (*term, float(effect))
            for term, effect in zip(terms, model.coefficients.toArray())
        ]
        return cls._from_rows([(_INTERCEPT, "", model.intercept), *rows])

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "CategoricalModel":
        """Load a saved model."""
        return cls._from_rows(
            spark.read.schema(_MODEL_SCHEMA).parquet(folder).collect()
        )

    def save(self, spark: SparkSession, folder: str) -> None:
        """Write the model to a new folder, as a Parquet table of `feature`, `value` and `effect`."""
        effects = {_INTERCEPT: {"": self.intercept}, **self.effects}
        rows = [
            {"feature": feature, "value": value, "effect": effect}
            for feature, effects_by_value in effects.items()
            for value, effect in effects_by_value.items()
        ]
        spark.createDataFrame(pa.Table.from_pylist(rows)).coalesce(1).write.parquet(
            folder
        )

    def prediction(self) -> Column:
        """Return the linear predictor: the intercept plus the row's coefficients (log-odds for a binomial model)."""
        effects = (
            coalesce(
                map_values(name, effects_by_value),
                map_values(_hash_bucket(name), effects_by_value),
                lit(0.0),
            )
            for name, effects_by_value in self.effects.items()
        )
        return sum(effects, lit(self.intercept))

    @classmethod
    def _from_rows(cls, rows: Sequence[tuple[str, str, float]]) -> "CategoricalModel":
        effects: dict[str, dict[str, float]] = {}
        for feature, value, effect in sorted(rows):
            effects.setdefault(feature, {})[value] = effect
        return cls(effects.pop(_INTERCEPT)[""], effects)


def _hash_bucket(feature: str) -> Column:
    bucket = concat(
        lit(_BUCKET_PREFIX), pmod(xxhash64(feature), lit(_NUM_HASH_BUCKETS))
    )
    return when(isnotnull(feature), bucket)
