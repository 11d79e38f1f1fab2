"""Principal component analysis (PCA) of standardized columns."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statloom.functions.sql import quoted, sql_double
from statloom.models.moments import table_moments


def principal_components(
    df: DataFrame, columns: Sequence[str], num_components: int = 2
) -> DataFrame:
    """Standardize ``columns`` and add the top principal component scores as ``pc1``, ``pc2``, etc.

    Constant columns contribute 0. Each component's sign is chosen so that its largest-magnitude
    loading is positive.
    """
    moments = table_moments(df, columns)
    covariance = moments.products / max(moments.n - 1, 1)
    stddev = np.sqrt(np.diag(covariance))
    scale = 1 / np.where(stddev > 0, stddev, np.inf)
    _, eigenvectors = np.linalg.eigh(covariance * np.outer(scale, scale))
    centred = [
        f"({quoted(x)} - {sql_double(mean)})" for x, mean in zip(columns, moments.means)
    ]
    components = {}
    for i, eigenvector in enumerate(eigenvectors.T[::-1][:num_components], start=1):
        loadings = (
            eigenvector * np.sign(eigenvector[np.abs(eigenvector).argmax()]) * scale
        )
        terms = (
            f"{x} * {sql_double(loading)}" for x, loading in zip(centred, loadings)
        )
        components[f"pc{i}"] = F.expr(" + ".join(terms))
    return df.withColumns(components)
