"""Linear and logistic regression regularized toward a prior, fitted with Spark aggregations.

The prior has the weight of a fixed number of examples, so the same method works for any amount of
data: it returns the prior when there are no examples, and each example updates the estimate.
"""

from collections.abc import Mapping

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

_MAX_ITERATIONS = 100
_MAX_LOGISTIC_STEP = 2.0
_CONVERGENCE_TOLERANCE = 1e-7


def fit_regression(
    examples: DataFrame,
    prior: Mapping[str, float],
    *,
    logistic: bool,
    prior_examples: float = 0.5,
) -> Column:
    """Fit a weighted regression using Newton's method and return the prediction expression.

    ``examples`` must have ``label`` and ``weight`` columns. ``prior`` maps each feature's SQL
    expression to its prior coefficient.
    """
    features = list(prior)
    prior_mean = np.array(list(prior.values()))
    products = [f"({left}) * ({right})" for left in features for right in features]
    squared_norm = " + ".join(f"({name}) * ({name})" for name in features)
    derivative = "fitted * (1 - fitted)" if logistic else "1D"

    def predict(coefficients: np.ndarray) -> Column:
        linear = " + ".join(
            f"({name}) * {value:.17e}" for name, value in zip(features, coefficients)
        )
        return expr(f"1 / (1 + exp(-({linear})))" if logistic else linear)

    def build_sums_sql(terms: list[str], factor: str) -> str:
        return f"array({', '.join(f'coalesce(sum(weight * {factor} * {t}), 0D)' for t in terms)})"

    coefficients = prior_mean
    for _ in range(_MAX_ITERATIONS):
        gradient, hessian, feature_scale = (
            examples.withColumn("fitted", predict(coefficients))
            .selectExpr(
                build_sums_sql(features, "(fitted - label)"),
                build_sums_sql(products, derivative),
                f"coalesce(avg(weight * ({squared_norm})), 1D)",
            )
            .first()
        )
        penalty = prior_examples * feature_scale / len(features) * np.eye(len(features))
        step = np.linalg.solve(
            np.reshape(hessian, penalty.shape) + penalty,
            gradient + penalty @ (coefficients - prior_mean),
        )
        step_norm = np.linalg.norm(step)
        if not logistic or step_norm < _CONVERGENCE_TOLERANCE:
            return predict(coefficients - step)
        coefficients = coefficients - step * min(1.0, _MAX_LOGISTIC_STEP / step_norm)
    raise ArithmeticError(f"the regression did not settle in {_MAX_ITERATIONS} steps")
