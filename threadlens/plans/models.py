"""Modelling jobs: the labelled feature matrix, preparation, training, prediction,
tuning, projections and evaluation.

Every job starts from the written dataset (``plans.dataset.dataset_rows``), keeps the
labelled rows, assigns the hash split and materialises that small table once, since the
fits read it many times. Fitted pipelines are saved under the shared folder, in a
location derived from the input folder, so a later job (``predict_saved_model``) finds
the model that training saved for the same inputs.
"""

from __future__ import annotations

import hashlib

from pyspark.ml import PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadlens.models import classifiers as clf
from threadlens.models import projections as proj
from threadlens.models import tuning
from threadlens.models.prepare import (LABEL, TRAIN, check_features, feature_matrix as to_matrix,
                                       long_form, scaling_stats, standardize as add_z, unlabelled_matrix,
                                       with_split, z_columns)
from threadlens.models.profanity import fit_profanity, predict_profanity, rated_rows
from threadlens.operators import evaluation as ev
from threadlens.operators.common import materialize
from threadlens.plans.dataset import DATASET_CTES, dataset_rows
from threadlens.plans.ingest import comment_table
from threadlens.schemas import MODEL_FEATURES
from threadlens.session import path_exists, qualified_path, work_path
from threadlens.sources import ForumTables


def labelled(spark: SparkSession, base: str, dataset: DataFrame | None = None) -> DataFrame:
    """The checked feature matrix with its split column, materialised."""
    dataset = dataset_rows(spark, base) if dataset is None else dataset
    matrix = check_features(to_matrix(dataset))
    return materialize(with_split(matrix))


def scaled(spark: SparkSession, base: str) -> DataFrame:
    """Labelled rows with train-standardised ``z_`` columns."""
    rows = labelled(spark, base)
    return add_z(rows, scaling_stats(rows.where(F.col("split") == TRAIN)))


def model_path(spark: SparkSession, base: str, name: str) -> str:
    """Where the pipeline fitted on ``base`` is saved."""
    key = hashlib.md5(qualified_path(spark, base).encode("utf-8")).hexdigest()[:16]
    return work_path(spark, "models", key, name)


def _train(spark: SparkSession, base: str, name: str, rows: DataFrame | None = None) -> DataFrame:
    rows = labelled(spark, base) if rows is None else rows
    model = clf.fit(clf.train_rows(rows), name)
    model.write().overwrite().save(model_path(spark, base, name))
    return clf.predict(model, rows, name)


# ------------------------------------------------------------------------------ jobs

def feature_matrix(spark: SparkSession, base: str) -> DataFrame:
    """Labelled comments with the 42 model features as doubles."""
    return labelled(spark, base).drop("split")


def train_test_split(spark: SparkSession, base: str) -> DataFrame:
    """The hash-based train or test split of every labelled comment."""
    return labelled(spark, base).select("comment_id", LABEL, "split")


def class_balance(spark: SparkSession, base: str) -> DataFrame:
    """Labelled rows per split and class."""
    return ev.class_balance(labelled(spark, base))


def standardize(spark: SparkSession, base: str) -> DataFrame:
    """Raw and standardised value of every feature of every labelled comment."""
    return long_form(scaled(spark, base))


def rank_comments(spark: SparkSession, base: str) -> DataFrame:
    """Labelled comments ranked by score, lowest first."""
    dataset = dataset_rows(spark, base)
    scores = dataset.select("comment_id", "score")
    rows = labelled(spark, base, dataset).select("comment_id", LABEL).join(scores, "comment_id")
    return ev.rank_comments(rows)


def train_random_forest(spark: SparkSession, base: str) -> DataFrame:
    """Train, save and apply the random forest."""
    return _train(spark, base, clf.RANDOM_FOREST)


def train_boosted_trees(spark: SparkSession, base: str) -> DataFrame:
    """Train, save and apply the boosted trees."""
    return _train(spark, base, clf.BOOSTED_TREES)


def train_kernel_svm(spark: SparkSession, base: str) -> DataFrame:
    """Train, save and apply the kernel SVM."""
    return _train(spark, base, clf.KERNEL_SVM)


def predict_saved_model(spark: SparkSession, base: str, name: str = clf.RANDOM_FOREST) -> DataFrame:
    """Predictions of the pipeline saved by training on the same inputs (trained and
    saved first when no saved model exists)."""
    return clf.predict(_saved(spark, base, name), labelled(spark, base), name)


def _saved(spark: SparkSession, base: str, name: str) -> PipelineModel:
    path = model_path(spark, base, name)
    if not path_exists(spark, path):
        _train(spark, base, name)
    return PipelineModel.load(path)


def score_unlabelled_comments(spark: SparkSession, base: str, name: str = clf.BOOSTED_TREES) -> DataFrame:
    """Class and probability, by the saved model, of the comments whose votes give no label.
    The scored comments are written to the shared folder and read back."""
    rows = check_features(materialize(unlabelled_matrix(dataset_rows(spark, base))))
    path = work_path(spark, "scored_comments", unique=True)
    clf.score(_saved(spark, base, name), rows).write.parquet(path)
    return spark.read.parquet(path)


def review_queue(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    """For every post, the ``k`` unlabelled comments most likely to be misinformation."""
    listed = ev.top_per_post(score_unlabelled_comments(spark, base), k)
    texts = dataset_rows(spark, base).select("comment_id", "author", "body")
    return listed.join(texts, "comment_id").select("post_id", "rank", "comment_id", "probability", "author", "body")


def learned_profanity(spark: SparkSession, base: str) -> DataFrame:
    """Learn from rated texts what makes a text offensive, save the model, and apply it to
    the rated texts and to every comment."""
    tables = ForumTables(spark, base)
    rated = materialize(rated_rows(tables.rated_texts))
    path = model_path(spark, base, "profanity")
    fit_profanity(rated.where(F.col("split") == TRAIN)).write().overwrite().save(path)
    comments = comment_table(tables).select(F.col("comment_id").alias("id"), "body", F.lit(None).cast("string").alias("split"),
                                            F.lit(None).cast("int").alias("label"))
    texts = rated.withColumn("source", F.lit("rated")).unionByName(comments.withColumn("source", F.lit("comment")))
    return predict_profanity(PipelineModel.load(path), texts).select("source", "id", "split", "label", "prediction")


def credibility_models(spark: SparkSession, base: str) -> DataFrame:
    """Train the three classifiers on the train rows, save them, predict every labelled
    comment, and write predictions, confusion matrices and error rates."""
    rows = labelled(spark, base)
    predictions = None
    for name in clf.MODEL_NAMES:
        part = _train(spark, base, name, rows)
        predictions = part if predictions is None else predictions.unionByName(part)
    out = work_path(spark, "evaluation", unique=True)
    predictions.write.mode("overwrite").partitionBy("model").parquet(f"{out}/predictions")
    written = spark.read.parquet(f"{out}/predictions").select(
        "model", "split", "comment_id", "label", "prediction", "probability")
    ev.confusion_matrix(written).write.mode("overwrite").parquet(f"{out}/confusion_matrix")
    ev.error_rates(written).write.mode("overwrite").parquet(f"{out}/error_rates")
    return written


def cross_validate(spark: SparkSession, base: str) -> DataFrame:
    """Mean and spread of 10-fold accuracy of each classifier."""
    rows = labelled(spark, base)
    return tuning.cross_validate(spark, clf.train_rows(rows))


def grid_search(spark: SparkSession, base: str, grid: dict | None = None) -> DataFrame:
    """Candidates of each classifier ranked by 10-fold accuracy; by default the whole search
    space of ``tuning.default_grid``, which takes hours on a small cluster."""
    rows = labelled(spark, base)
    return tuning.grid_search(spark, clf.train_rows(rows), grid)


def feature_importances(spark: SparkSession, base: str) -> DataFrame:
    """Importance of each feature in the boosted trees, highest first."""
    rows = labelled(spark, base)
    model = clf.fit(clf.train_rows(rows), clf.BOOSTED_TREES)
    model.write().overwrite().save(model_path(spark, base, clf.BOOSTED_TREES))
    pairs = clf.feature_importances(model)
    ranked = sorted(pairs, key=lambda p: (-p[1], p[0]))
    data = [(f, v, i + 1) for i, (f, v) in enumerate(ranked)]
    return spark.createDataFrame(data, "feature string, importance double, rank bigint")


def pca_projection(spark: SparkSession, base: str) -> DataFrame:
    """First two principal coordinates of every labelled comment."""
    return proj.pca_projection(scaled(spark, base), z_columns())


def explained_variance(spark: SparkSession, base: str) -> DataFrame:
    """Variance of each principal component of the standardised training features, its
    share of the total and the cumulative share, to choose how many components to keep."""
    rows = scaled(spark, base)
    data = proj.explained_variance(rows.where(F.col("split") == TRAIN), z_columns())
    return spark.createDataFrame(
        data, "component bigint, variance double, share double, cumulative_share double")


def lda_projection(spark: SparkSession, base: str) -> DataFrame:
    """Fisher discriminant coordinate of every labelled comment."""
    return proj.lda_projection(scaled(spark, base), z_columns())


def kernel_pca_projection(spark: SparkSession, base: str) -> DataFrame:
    """Three approximate RBF kernel principal coordinates of every labelled comment."""
    assembled = VectorAssembler(inputCols=z_columns(), outputCol="features").transform(scaled(spark, base))
    return proj.kernel_pca_projection(assembled)


# ------------------------------------------------------------------ reference SQL (DuckDB)

def _md5_bucket(expr: str) -> str:
    return f"('0x' || substr(md5({expr}), 1, 8))::BIGINT"


def _feature_sql() -> str:
    parts = []
    for c in MODEL_FEATURES:
        if c == "user_email_verified":
            parts.append(f"coalesce(CAST({c} AS DOUBLE), 0) AS {c}")
        else:
            parts.append(f"CAST({c} AS DOUBLE) AS {c}")
    return ", ".join(parts)


LABELLED_CTES = DATASET_CTES + f""",
matrix AS (
  SELECT comment_id, post_id, {_feature_sql()},
         CAST(CASE WHEN score < -10 THEN 1 ELSE 0 END AS INTEGER) AS misinformation,
         CASE WHEN {_md5_bucket("'0:' || comment_id")} % 5 = 0 THEN 'test' ELSE 'train' END AS split
  FROM dataset WHERE score < -10 OR score > 30)
"""

FEATURE_MATRIX_SQL = f"WITH {LABELLED_CTES} SELECT * EXCLUDE (split) FROM matrix"

TRAIN_TEST_SPLIT_SQL = f"WITH {LABELLED_CTES} SELECT comment_id, misinformation, split FROM matrix"

CLASS_BALANCE_SQL = (f"WITH {LABELLED_CTES} SELECT split, misinformation, count(*) AS rows "
                     "FROM matrix GROUP BY split, misinformation")


def _standardize_sql() -> str:
    stats = ", ".join(f"avg({c}) AS m_{c}, stddev_pop({c}) AS s_{c}" for c in MODEL_FEATURES)
    rows = " UNION ALL ".join(
        f"SELECT comment_id, '{c}' AS feature, split, {c} AS raw, "
        f"CASE WHEN s_{c} = 0 THEN 0.0 ELSE ({c} - m_{c}) / s_{c} END AS z FROM matrix, zstats"
        for c in MODEL_FEATURES)
    return (f"WITH {LABELLED_CTES}, zstats AS (SELECT {stats} FROM matrix WHERE split = 'train') "
            f"{rows}")


STANDARDIZE_SQL = _standardize_sql()

RANK_COMMENTS_SQL = f"""WITH {LABELLED_CTES}
SELECT m.comment_id, d.score, m.misinformation,
       row_number() OVER (ORDER BY d.score, m.comment_id) AS position
FROM matrix m JOIN dataset d ON d.comment_id = m.comment_id
"""


def cap_baselines(spark: SparkSession, base: str) -> DataFrame:
    """Random and perfect lines of the cumulative accuracy profile."""
    rows = labelled(spark, base).select("split", F.col(LABEL).alias("label"))
    return ev.cap_baselines(rows)


CAP_BASELINES_SQL = f"""WITH {LABELLED_CTES},
t AS (SELECT count(*)::DOUBLE AS n, coalesce(sum(misinformation), 0)::DOUBLE AS p
      FROM matrix WHERE split = 'test')
SELECT DISTINCT ON (line, x) line, x, y FROM (
  SELECT 'random' AS line, 0.0::DOUBLE AS x, 0.0::DOUBLE AS y FROM t
  UNION ALL SELECT 'random', n, p FROM t
  UNION ALL SELECT 'perfect', 0.0, 0.0 FROM t
  UNION ALL SELECT 'perfect', p, p FROM t
  UNION ALL SELECT 'perfect', n, p FROM t)
"""
