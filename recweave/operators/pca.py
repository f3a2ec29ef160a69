"""Principal components of feature vectors with Spark ML.

Features are centred on their means (no scaling), the covariance is
aggregated across the cluster (only the d x d matrix reaches the driver) and
rows are projected on the leading components. Component signs are arbitrary.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def pca_projection(vectors: DataFrame, id_col: str, k: int = 2, vec: str = "features") -> tuple[DataFrame, list[float]]:
    """Projection of centred vectors on the first k components and the explained-variance ratios.

    Returns ``(id_col, pc1..pck)`` and the cumulative explained-variance
    ratios of the first 1..k components.
    """
    from pyspark.ml.feature import PCA, StandardScaler
    from pyspark.ml.functions import array_to_vector, vector_to_array

    v = vectors.select(id_col, array_to_vector(F.col(vec).cast("array<double>")).alias("_x"))
    scaler = StandardScaler(inputCol="_x", outputCol="_c", withMean=True, withStd=False).fit(v)
    centred = scaler.transform(v)
    model = PCA(k=k, inputCol="_c", outputCol="_p").fit(centred)
    ratios = [float(x) for x in model.explainedVariance.toArray()]
    cumulative = [sum(ratios[: i + 1]) for i in range(len(ratios))]
    out = model.transform(centred).select(id_col, vector_to_array("_p").alias("_p"))
    return out.select(id_col, *[F.col("_p")[i].alias(f"pc{i + 1}") for i in range(k)]), cumulative


def explained_variance_report(cumulative: list[float], spark) -> DataFrame:
    """One row per component count with the cumulative explained-variance ratio."""
    rows = [(i + 1, float(r)) for i, r in enumerate(cumulative)]
    return spark.createDataFrame(rows, "components int, explained_ratio double")
