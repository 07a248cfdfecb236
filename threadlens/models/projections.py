"""Projections of the standardised features: PCA, Fisher LDA and approximate kernel PCA.

Second moments are computed where the rows live: every task reduces its rows to per-class
counts, sums and cross-product matrices (d x d for d features) with NumPy, and one
grouped aggregate adds those partial results, so only O(d^2) numbers per class reach the
driver, however many rows there are. The small eigen- or linear-algebra problem is solved
on the driver and the resulting axes are applied to every row as column expressions.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.ml.feature import PCA, StandardScaler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadlens.models.kernel import Nystroem


def moments(df: DataFrame, cols: list[str], group: str | None = None) -> dict:
    """Per group value (or one group ``None``): n, the column sums and the matrix of
    cross-product sums, from per-task partials added by one aggregate."""
    d = len(cols)
    key = group

    def partial(batches):
        acc: dict = {}
        for pdf in batches:
            groups = pdf.groupby(pdf[key]) if key else [(None, pdf)]
            for g, part in groups:
                x = part[cols].to_numpy(dtype=float)
                n, s, xx = acc.get(g, (0, np.zeros(d), np.zeros((d, d))))
                acc[g] = (n + len(x), s + x.sum(axis=0), xx + x.T @ x)
        for g, (n, s, xx) in acc.items():
            v = np.concatenate([[float(n)], s, xx.ravel()])
            yield pd.DataFrame({"g": [None if g is None else str(g)], "v": [v.tolist()]})

    schema = "g string, v array<double>"
    parts = df.select(*([key] if key else []), *cols).mapInPandas(partial, schema)
    # Position 0 holds n, then d sums, then the d x d cross products (row-major).
    entries = parts.select("g", F.posexplode("v").alias("i", "value"))
    summed = entries.groupBy("g", "i").agg(F.sum("value").alias("value"))
    collected: dict = {}
    for row in summed.collect():
        collected.setdefault(row["g"], np.zeros(1 + d + d * d))[row["i"]] = row["value"]
    out = {}
    for g, v in collected.items():
        out[g] = (int(round(v[0])), v[1:1 + d], v[1 + d:].reshape(d, d))
    return out


def dot(weights: np.ndarray, cols: list[str]) -> Column:
    """sum_i w_i * col_i as one column expression."""
    expr = F.lit(0.0)
    for w, c in zip(weights, cols):
        if w != 0.0:
            expr = expr + F.lit(float(w)) * F.col(c)
    return expr


def principal_axes(train: DataFrame, cols: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Mean, unit eigenvectors (columns, by eigenvalue descending) and explained-variance
    ratios of the population covariance of ``cols`` over ``train``."""
    (n, s, xx), = moments(train, cols).values()
    mean = s / n
    cov = xx / n - np.outer(mean, mean)
    values, vectors = np.linalg.eigh((cov + cov.T) / 2.0)
    order = np.argsort(values)[::-1]
    values, vectors = np.maximum(values[order], 0.0), vectors[:, order]
    total = values.sum()
    ratio = values / total if total > 0 else np.zeros_like(values)
    return mean, vectors, ratio


def explained_variance(train: DataFrame, cols: list[str]) -> list[tuple[int, float, float, float]]:
    """Per principal component, by variance descending: (component, variance, share of
    the total, cumulative share)."""
    (n, s, xx), = moments(train, cols).values()
    mean = s / n
    cov = xx / n - np.outer(mean, mean)
    values = np.sort(np.maximum(np.linalg.eigvalsh((cov + cov.T) / 2.0), 0.0))[::-1]
    total = values.sum()
    shares = values / total if total > 0 else np.zeros_like(values)
    cumulative = np.cumsum(shares)
    return [(i + 1, float(v), float(r), float(c)) for i, (v, r, c) in enumerate(zip(values, shares, cumulative))]


def pca_projection(scaled: DataFrame, cols: list[str], k: int = 2, keep: list[str] | None = None) -> DataFrame:
    """``keep`` columns plus pc1..pck for every row; axes fitted on the train rows."""
    keep = keep or ["comment_id", "split", "misinformation"]
    mean, vectors, _ = principal_axes(scaled.where(F.col("split") == "train"), cols)
    centred = [F.col(c) - F.lit(float(m)) for c, m in zip(cols, mean)]
    pcs = []
    for j in range(k):
        expr = F.lit(0.0)
        for w, c in zip(vectors[:, j], centred):
            if w != 0.0:
                expr = expr + F.lit(float(w)) * c
        pcs.append(expr.alias(f"pc{j + 1}"))
    return scaled.select(*keep, *pcs)


def fisher_axis(train: DataFrame, cols: list[str], label: str = "misinformation") -> np.ndarray:
    """Unit Fisher discriminant axis: pinv(Sw) (m1 - m0), Sw the within-class scatter."""
    per_class = moments(train, cols, label)
    if set(per_class) != {"0", "1"}:
        raise ValueError("both label classes are needed on the training rows")
    means, scatter = {}, np.zeros((len(cols), len(cols)))
    for g, (n, s, xx) in per_class.items():
        m = s / n
        means[g] = m
        scatter += xx - n * np.outer(m, m)
    w = np.linalg.pinv(scatter) @ (means["1"] - means["0"])
    norm = np.linalg.norm(w)
    return w / norm if norm > 0 else w


def lda_projection(scaled: DataFrame, cols: list[str], keep: list[str] | None = None) -> DataFrame:
    keep = keep or ["comment_id", "split", "misinformation"]
    w = fisher_axis(scaled.where(F.col("split") == "train"), cols)
    return scaled.select(*keep, dot(w, cols).alias("ld1"))


def kernel_pca_projection(assembled: DataFrame, k: int = 3, gamma: float = 0.04,
                          landmarks: int = 200, keep: list[str] | None = None) -> DataFrame:
    """Approximate RBF kernel PCA: Nystroem features from train-row landmarks, centred by
    the train mean, then the top ``k`` principal components fitted on train rows
    (MLlib ``PCA``, whose covariance is a distributed tree aggregate)."""
    keep = keep or ["comment_id", "split", "misinformation"]
    train = assembled.where(F.col("split") == "train")
    mapper = Nystroem(inputCol="features", outputCol="kernel_features", gamma=gamma,
                      numLandmarks=landmarks).fit(train)
    mapped = mapper.transform(assembled)
    centre = StandardScaler(inputCol="kernel_features", outputCol="centred", withMean=True,
                            withStd=False).fit(mapped.where(F.col("split") == "train"))
    centred = centre.transform(mapped)
    dims = min(k, mapper.dimension)
    pca = PCA(k=dims, inputCol="centred", outputCol="kpc").fit(centred.where(F.col("split") == "train"))
    projected = pca.transform(centred).withColumn("kpc", vector_to_array("kpc"))
    comps = [F.col("kpc")[j].alias(f"kpc{j + 1}") if j < dims else F.lit(0.0).alias(f"kpc{j + 1}")
             for j in range(k)]
    return projected.select(*keep, *comps)
