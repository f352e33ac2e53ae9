"""Regularized regressions that can be fitted on any number of examples, including zero."""

from collections.abc import Mapping

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

# The label that corresponds to a linear predictor of zero.
_NEUTRAL_LABELS = {"gaussian": 0.0, "binomial": 0.5}


def fit_with_prior(
    examples: DataFrame,
    features: Mapping[str, Column],
    label: Column,
    prior: float,
    family: str = "gaussian",
    weight: Column | None = None,
) -> Column:
    """Fit a GLM with an intercept and return its linear predictor: a value if ``gaussian``, log odds if ``binomial``.

    Each coefficient is shrunk towards zero by one pseudo-observation of weight ``prior``. Small
    training sets therefore give a conservative model, while large ones outweigh the prior.
    """
    features = {**features, "_constant": lit(1.0)}
    observations = examples.select(
        *(feature.cast("double").alias(name) for name, feature in features.items()),
        label.cast("double").alias("_label"),
        (lit(1) if weight is None else weight).cast("double").alias("_weight"),
    )
    pseudo_observations = examples.sparkSession.range(
        len(features), numPartitions=1
    ).select(
        *((col("id") == i).cast("double") for i in range(len(features))),
        lit(_NEUTRAL_LABELS[family]),
        lit(float(prior)),
    )
    training_df = VectorAssembler(
        inputCols=list(features), outputCol="features"
    ).transform(observations.union(pseudo_observations))
    estimator = GeneralizedLinearRegression(
        family=family,
        labelCol="_label",
        weightCol="_weight",
        fitIntercept=False,
        tol=1e-4,
    )
    return sum(
        feature * float(coef)
        for feature, coef in zip(
            features.values(), estimator.fit(training_df).coefficients
        )
    )
