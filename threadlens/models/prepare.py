"""Model preparation: weak labels, the feature matrix, splits, folds and standardisation.

Splits and folds come from a hash of the comment id, so a comment's split never depends
on other rows, row order or partitioning, and needs no shuffle.

Standardisation uses the mean and the *population* standard deviation of the training
rows; a feature constant on the training rows maps to 0. The statistics are one
aggregate (two numbers per feature reach the driver) and are baked into a
``SQLTransformer``, so a saved pipeline carries its own scaling.
"""

from __future__ import annotations

from pyspark.ml.feature import SQLTransformer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadlens.functions.core import hash_bucket
from threadlens.operators.dataset import weak_labels
from threadlens.schemas import MODEL_FEATURES

LABEL = "misinformation"
ID_COLUMNS = ["comment_id", "post_id"]
TEST, TRAIN = "test", "train"
HASH_RANGE = 4294967296.0  # 2^32: hash_bucket values fall in [0, 2^32)


class NullFeatureError(ValueError):
    """A model feature other than the email flag is NULL."""


def keyed_hash(key: str, comment_id: Column | str = "comment_id") -> Column:
    """The hash bucket of ``key + ':' + comment_id``."""
    cid = F.col(comment_id) if isinstance(comment_id, str) else comment_id
    return hash_bucket(F.concat(F.lit(f"{key}:"), cid))


def split_column(seed: str = "0", test_every: int = 5) -> Column:
    """'test' for one comment in ``test_every`` (by hash), else 'train'."""
    return F.when(F.pmod(keyed_hash(seed), F.lit(test_every)) == 0, F.lit(TEST)).otherwise(F.lit(TRAIN))


def fold_column(folds: int = 10, key: str = "f") -> Column:
    """Cross-validation fold of a row, 0 .. folds-1, by hash."""
    return F.pmod(keyed_hash(key), F.lit(folds)).cast("int")


def unit_hash(key: str) -> Column:
    """A value in [0, 1) from the hash of ``key + ':' + comment_id``."""
    return keyed_hash(key) / F.lit(HASH_RANGE)


def feature_matrix(dataset: DataFrame, low: int = -10, high: int = 30,
                   features: list[str] | None = None) -> DataFrame:
    """Labelled rows: ids, the model features as doubles (booleans 1/0, a NULL email flag
    0) and the label. ``score`` is never a feature."""
    labelled = weak_labels(dataset, low, high)
    return labelled.select(*ID_COLUMNS, *feature_columns(features), F.col(LABEL).cast("int").alias(LABEL))


def unlabelled_matrix(dataset: DataFrame, low: int = -10, high: int = 30,
                      features: list[str] | None = None) -> DataFrame:
    """Ids and model features of the rows that ``feature_matrix`` leaves out: those with a
    hidden score or one from ``low`` to ``high``."""
    unlabelled = dataset.where(F.coalesce(F.col("score").between(low, high), F.lit(True)))
    return unlabelled.select(*ID_COLUMNS, *feature_columns(features))


def feature_columns(features: list[str] | None = None) -> list[Column]:
    """The model features as doubles (booleans 1/0, a NULL email flag 0)."""
    features = features or MODEL_FEATURES
    cols = []
    for name in features:
        value = F.col(name).cast("double")
        if name == "user_email_verified":
            value = F.coalesce(value, F.lit(0.0))
        cols.append(value.alias(name))
    return cols


def check_features(matrix: DataFrame, features: list[str] | None = None) -> DataFrame:
    """Fail when any feature is NULL; one aggregate over the matrix."""
    features = features or MODEL_FEATURES
    counts = matrix.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in features]).first()
    bad = {c: counts[c] for c in features if counts[c]}
    if bad:
        raise NullFeatureError(f"NULL model features: {bad}")
    return matrix


def with_split(matrix: DataFrame, seed: str = "0") -> DataFrame:
    return matrix.withColumn("split", split_column(seed))


def scaling_stats(train: DataFrame, features: list[str] | None = None) -> dict[str, tuple[float, float]]:
    """Per feature: mean and population standard deviation over ``train``."""
    features = features or MODEL_FEATURES
    aggs = []
    for c in features:
        aggs += [F.avg(c).alias(f"m_{c}"), F.stddev_pop(c).alias(f"s_{c}")]
    row = train.agg(F.count(F.lit(1)).alias("n"), *aggs).first()
    if not row["n"]:
        raise ValueError("no training rows to standardise with")
    return {c: (float(row[f"m_{c}"]), float(row[f"s_{c}"] or 0.0)) for c in features}


def _lit(v: float) -> str:
    return f"{v!r}D"


def z_sql(name: str, mean: float, std: float) -> str:
    """SQL for the z-score of one feature; 0 when the feature is constant."""
    if std == 0.0:
        return f"0.0D AS z_{name}"
    return f"(`{name}` - {_lit(mean)}) / {_lit(std)} AS z_{name}"


def z_columns(features: list[str] | None = None) -> list[str]:
    return [f"z_{c}" for c in (features or MODEL_FEATURES)]


def scaler(stats: dict[str, tuple[float, float]]) -> SQLTransformer:
    """A pipeline stage adding ``z_<feature>`` columns with the given statistics."""
    exprs = ",\n  ".join(z_sql(c, m, s) for c, (m, s) in stats.items())
    return SQLTransformer(statement=f"SELECT *,\n  {exprs}\nFROM __THIS__")


def standardize(matrix: DataFrame, stats: dict[str, tuple[float, float]]) -> DataFrame:
    """``matrix`` with ``z_<feature>`` columns added."""
    return scaler(stats).transform(matrix)


def long_form(scaled: DataFrame, features: list[str] | None = None) -> DataFrame:
    """One row per (comment, feature): split, raw value and z."""
    features = features or MODEL_FEATURES
    entries = F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).alias("raw"),
                                 F.col(f"z_{c}").alias("z")) for c in features])
    return scaled.select("comment_id", "split", F.inline(entries)).select(
        "comment_id", "feature", "split", "raw", "z")
