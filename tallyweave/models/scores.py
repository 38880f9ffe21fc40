"""Linear regression for predicting a course score from the scores of other courses."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LOWEST, HIGHEST = 0.0, 100.0


def fit_score_model(
    training: DataFrame, feature_cols: Sequence[str], target_col: str
) -> Column:
    """Regress ``target_col`` on ``feature_cols`` by least squares and return the prediction as a column expression.

    A single aggregation computes the means and covariances, from which the coefficients are solved on the driver.
    Constant and collinear features are supported. With no training rows, the prediction is the midpoint of the
    score range.
    """
    columns = [*feature_cols, target_col]
    means, covariances = (
        training.dropna(subset=columns)
        .agg(
            F.array(*map(F.avg, columns)),
            F.array(*(F.covar_pop(x, y) for x in feature_cols for y in columns)),
        )
        .first()
    )
    if means[0] is None:
        return F.lit((LOWEST + HIGHEST) / 2)
    cov_matrix = np.reshape(covariances, (len(feature_cols), len(columns)))
    coefs = np.linalg.lstsq(cov_matrix[:, :-1], cov_matrix[:, -1], rcond=1e-9)[
        0
    ].tolist()
    prediction = means[-1] + sum(
        (F.col(name) - mean) * coef
        for name, mean, coef in zip(feature_cols, means, coefs)
    )
    return F.least(F.greatest(prediction, F.lit(LOWEST)), F.lit(HIGHEST))
