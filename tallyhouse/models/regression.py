"""Generalised linear models, fitted with MLlib and returned as column expressions."""

from collections.abc import Sequence

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, exp, least, lit

# The ridge (L2) penalty is equivalent to this many examples, so it only matters for rare features.
PRIOR_EXAMPLES = 10
# Round coefficients so that models are reproducible regardless of floating-point summation order.
COEFFICIENT_DIGITS = 6
MAX_EXPONENT = 50.0

_INVERSE_LINKS = {
    "binomial": lambda score: 1 / (1 + exp(-score)),
    "poisson": lambda score: exp(least(score, lit(MAX_EXPONENT))),
}


def fit(
    examples: DataFrame, features: Sequence[str], label: Column, family: str
) -> Column:
    """Fit a GLM and return an expression predicting ``label`` from non-null numeric ``features``.

    ``family`` is 'binomial' for probabilities or 'poisson' for counts. The IRLS solver needs only a
    few passes. Falls back to the label mean if the label or all features are constant.
    """
    examples = examples.select(*features, label.cast("double").alias("label"))
    variation_exprs = (f"min({name}) < max({name})" for name in ("label", *features))
    count, mean, label_varies, *feature_varies = examples.selectExpr(
        "count(*)", "avg(label)", *variation_exprs
    ).first()
    input_cols = [name for name, varies in zip(features, feature_varies) if varies]
    if not (label_varies and input_cols):
        return lit(mean or 0.0)

    vectors = VectorAssembler(inputCols=input_cols, outputCol="features").transform(
        examples
    )
    model = GeneralizedLinearRegression(
        family=family, regParam=PRIOR_EXAMPLES / count
    ).fit(vectors)
    intercept, *weights = (
        round(float(value), COEFFICIENT_DIGITS)
        for value in (model.intercept, *model.coefficients)
    )
    score = sum(
        (col(name) * weight for name, weight in zip(input_cols, weights)),
        lit(intercept),
    )
    return _INVERSE_LINKS[family](score)
