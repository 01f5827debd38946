"""Linear models over named feature columns, fitted with Spark ML and persisted in the warehouse."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import (
    GeneralizedLinearRegression,
    GeneralizedLinearRegressionModel,
)
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_repeat, col, exp, explode, lit

from epiloom.sources.warehouse import MissingTable, Warehouse

# A small ridge penalty on standardized features keeps the fit stable when they are collinear.
L2_PENALTY = 1e-3

# An iterative fit has converged once no coefficient changes by more than this.
TOLERANCE = 1e-2


@dataclass(frozen=True)
class LinearModel:
    """A fitted model and the names of its feature columns, which must not contain nulls."""

    features: tuple[str, ...]
    fitted: GeneralizedLinearRegressionModel

    def score(self) -> Column:
        """Return the intercept plus the weighted features as a native Spark expression."""
        terms = zip(self.features, self.fitted.coefficients.toArray().tolist())
        return sum(
            (col(name) * coef for name, coef in terms), lit(self.fitted.intercept)
        )

    def probability(self) -> Column:
        """Convert a classifier's log-odds score to a probability."""
        return 1 / (1 + exp(-self.score()))

    def save(self, warehouse: Warehouse, name: str) -> None:
        """Save the model as the current version under `name`."""
        versions = warehouse.versions(name)
        version = versions.next_name()
        self.fitted.save(versions.folder(version))
        versions.publish(version, features=self.features)

    @classmethod
    def load(cls, warehouse: Warehouse, name: str) -> "LinearModel":
        """Load the latest model saved under `name`."""
        versions = warehouse.versions(name)
        marker = versions.current()
        if marker is None:
            raise MissingTable(f"no model {name} has been saved under {warehouse.root}")
        fitted = GeneralizedLinearRegressionModel.load(versions.folder(marker["name"]))
        return cls(tuple(marker["features"]), fitted)


def fit_regression(
    df: DataFrame, features: Sequence[str], label: Column, weight: Column | float = 1.0
) -> LinearModel:
    """Fit weighted least squares in one pass. Empty input yields a model that predicts 0."""
    return _fit(
        "gaussian",
        features,
        _build_training_examples(df, features, label, weight, (-1.0, 1.0)),
    )


def fit_classifier(
    df: DataFrame, features: Sequence[str], label: Column, weight: Column | float = 1.0
) -> LinearModel:
    """Fit logistic regression on a boolean label in a few passes. Empty input yields p = 0.5."""
    return _fit(
        "binomial",
        features,
        _build_training_examples(df, features, label, weight, (0.0, 1.0)),
    )


def _fit(family: str, features: Sequence[str], examples: DataFrame) -> LinearModel:
    estimator = GeneralizedLinearRegression(
        family=family, regParam=L2_PENALTY, tol=TOLERANCE, weightCol="weight"
    )
    return LinearModel(tuple(features), estimator.fit(examples))


def _build_training_examples(
    df: DataFrame,
    features: Sequence[str],
    label: Column,
    weight: Column | float,
    dummy_labels: Sequence[float],
) -> DataFrame:
    # Two low-weight dummy rows with distinct labels let a fit succeed on empty or single-label data.
    dummy_rows = df.sparkSession.range(1, numPartitions=1).select(
        array_repeat(lit(0.0), len(features)),
        explode(lit(list(dummy_labels))),
        lit(1e-3),
    )
    values = array(*features).cast("array<double>").alias("values")
    label = label.cast("double").alias("label")
    weight = lit(weight).alias("weight")
    examples = df.select(values, label, weight)
    return examples.union(dummy_rows).withColumn(
        "features", array_to_vector(col("values"))
    )
