"""Principal components of a day-level feature table.

The covariance is accumulated by MLlib's distributed ``PCA`` fit; only the
d x d result and its eigenvectors reach the driver, which is model-sized
state. Scores are then plain column arithmetic with the loadings as
literals, so scoring stays inside generated code.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.ml.feature import PCA, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Components:
    """Fitted components: column means, unit loadings (d x k) and variance ratios."""

    features: tuple[str, ...]
    means: np.ndarray
    loadings: np.ndarray
    ratios: np.ndarray

    def score(self, j: int) -> Column:
        """Score on component ``j`` (0-based): centred features times the loadings."""
        terms = [(F.col(c) - float(m)) * float(w)
                 for c, m, w in zip(self.features, self.means, self.loadings[:, j])]
        out = terms[0]
        for t in terms[1:]:
            out = out + t
        return out

    def scores(self, df: DataFrame, ids: Sequence[str], k: int | None = None,
               prefix: str = "pc_") -> DataFrame:
        """``ids`` and one score column per component, named ``pc_1``, ``pc_2``, ..."""
        k = self.loadings.shape[1] if k is None else k
        return df.select(*ids, *[self.score(j).alias(f"{prefix}{j + 1}") for j in range(k)])


def fit_components(df: DataFrame, cols: Sequence[str], k: int | None = None) -> Components:
    """Fit principal components of ``cols`` from their sample covariance.

    Components are ordered by variance; each is signed so that its
    largest-magnitude loading is positive, which makes them reproducible.
    ``ratios`` covers every component, so their sum is 1.
    """
    cols = tuple(cols)
    d = len(cols)
    means_row = df.agg(*[F.avg(c).alias(c) for c in cols]).first()
    means = np.array([means_row[c] for c in cols], dtype=float)
    centred = df.select(*[(F.col(c) - float(m)).alias(c) for c, m in zip(cols, means)])
    vectors = VectorAssembler(inputCols=list(cols), outputCol="v").transform(centred)
    model = PCA(k=d, inputCol="v", outputCol="p").fit(vectors.select("v"))
    pc = np.array(model.pc.toArray(), dtype=float)
    ratios = np.array(model.explainedVariance.toArray(), dtype=float)
    for j in range(pc.shape[1]):
        i = int(np.argmax(np.abs(pc[:, j])))
        if pc[i, j] < 0:
            pc[:, j] = -pc[:, j]
    k = d if k is None else k
    return Components(cols, means, pc[:, :k], ratios)


def loadings_table(spark, comps: Components, k: int) -> DataFrame:
    """Long table ``(feature, component, loading)`` for the first ``k`` components."""
    rows = [(f, j + 1, float(comps.loadings[i, j]))
            for i, f in enumerate(comps.features) for j in range(k)]
    return spark.createDataFrame(rows, "feature string, component int, loading double")


def variance_table(spark, comps: Components) -> DataFrame:
    """``(component, ratio, cumulative)`` for every component."""
    ratios = comps.ratios
    cum = np.cumsum(ratios)
    rows = [(j + 1, float(r), float(c)) for j, (r, c) in enumerate(zip(ratios, cum))]
    return spark.createDataFrame(rows, "component int, ratio double, cumulative double")
