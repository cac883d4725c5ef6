"""Principal component analysis (PCA) of standardized features."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

from caudal.models.scaling import ScaledFeatures


@dataclass(frozen=True)
class PrincipalComponents:
    """Unit eigenvectors of the population covariance matrix, in descending order of variance."""

    features: list[str]
    variances: list[float]
    loadings: list[list[float]]

    def coordinate(self, component: int) -> Column:
        """Project a point onto the zero-based `component`. Standardized points are already centred."""
        weights = zip(self.features, self.loadings[component])
        return sum(F.col(name) * weight for name, weight in weights)


def fit_pca(points: ScaledFeatures) -> PrincipalComponents:
    """Fit PCA in one aggregation, making each component's largest-magnitude loading positive."""
    features = points.features
    cov_row = points.rows.agg(
        *[F.covar_pop(a, b) for a in features for b in features]
    ).first()
    covariance = np.array([value or 0.0 for value in cov_row]).reshape(
        len(features), len(features)
    )
    variances, eigenvectors = np.linalg.eigh(covariance)
    loadings = [
        vector * np.sign(max(vector, key=abs)) for vector in eigenvectors.T[::-1]
    ]
    return PrincipalComponents(
        features, np.maximum(variances[::-1], 0).tolist(), np.array(loadings).tolist()
    )
