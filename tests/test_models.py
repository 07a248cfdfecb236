import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_same
from threadlens.models import prepare, projections
from threadlens.plans import models as jobs

CASES = [
    ("feature_matrix", jobs.feature_matrix, jobs.FEATURE_MATRIX_SQL),
    ("train_test_split", jobs.train_test_split, jobs.TRAIN_TEST_SPLIT_SQL),
    ("class_balance", jobs.class_balance, jobs.CLASS_BALANCE_SQL),
    ("standardize", jobs.standardize, jobs.STANDARDIZE_SQL),
    ("rank_comments", jobs.rank_comments, jobs.RANK_COMMENTS_SQL),
    ("cap_baselines", jobs.cap_baselines, jobs.CAP_BASELINES_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql_on_odd_rows(spark, odd_dir, name, job, sql):
    assert_same(job(spark, odd_dir), odd_dir, sql)


def _planted(spark, n=240, d=3, seed=7):
    """Made-up feature rows for the test: class 1 has a shifted first feature."""
    rng = np.random.default_rng(seed)
    rows = []
    for i in range(n):
        label = i % 2
        x = rng.normal(size=d)
        x[0] += 3.0 * label
        rows.append((f"c{i:04d}", "p1", *[float(v) for v in x], label))
    cols = [f"f{j}" for j in range(d)]
    schema = "comment_id string, post_id string, " + ", ".join(f"{c} double" for c in cols) + ", misinformation int"
    df = spark.createDataFrame(rows, schema).withColumn("split", prepare.split_column())
    return df, cols


def test_split_does_not_depend_on_other_rows(spark):
    df, _ = _planted(spark)
    full = {r.comment_id: r.split for r in df.select("comment_id", "split").collect()}
    part = df.where(F.col("comment_id") < "c0050").repartition(3).select("comment_id", "split").collect()
    assert all(full[r.comment_id] == r.split for r in part)
    share = sum(1 for v in full.values() if v == "test") / len(full)
    assert 0.05 < share < 0.4


def test_null_feature_fails_but_null_email_flag_is_zero(spark):
    rows = spark.createDataFrame([("a", None), ("b", 1.0)], "comment_id string, golds double")
    with pytest.raises(prepare.NullFeatureError):
        prepare.check_features(rows, ["golds"])
    flags = spark.createDataFrame([("a", None), ("b", True), ("c", False)], "comment_id string, user_email_verified boolean")
    matrix = flags.select("comment_id", *prepare.feature_columns(["user_email_verified"]))
    assert dict(prepare.check_features(matrix, ["user_email_verified"]).collect()) == {"a": 0.0, "b": 1.0, "c": 0.0}


def test_standardisation_uses_population_deviation_and_zero_for_constants(spark):
    df = spark.createDataFrame([(1.0, 5.0), (3.0, 5.0)], "a double, b double")
    stats = prepare.scaling_stats(df, ["a", "b"])
    assert stats["a"] == (2.0, 1.0) and stats["b"] == (5.0, 0.0)
    z = prepare.standardize(df, stats).select("z_a", "z_b").collect()
    assert sorted(r.z_a for r in z) == [-1.0, 1.0] and all(r.z_b == 0.0 for r in z)


def test_pca_and_fisher_axes_match_numpy(spark):
    df, cols = _planted(spark, n=200, d=4)
    x = np.array(df.select(*cols).collect(), dtype=float)
    y = np.array([r.misinformation for r in df.select("misinformation").collect()])
    _, vectors, ratio = projections.principal_axes(df, cols)
    values, expected = np.linalg.eigh(np.cov(x.T, bias=True))
    top = expected[:, np.argmax(values)]
    assert abs(abs(float(vectors[:, 0] @ top)) - 1.0) < 1e-8
    assert abs(ratio.sum() - 1.0) < 1e-9
    shares = projections.explained_variance(df, cols)
    assert [c for c, *_ in shares] == [1, 2, 3, 4]
    assert np.allclose([v for _, v, _, _ in shares], np.sort(values)[::-1], atol=1e-9)
    assert abs(shares[-1][3] - 1.0) < 1e-9
    w = projections.fisher_axis(df, cols)
    m0, m1 = x[y == 0].mean(axis=0), x[y == 1].mean(axis=0)
    sw = sum((x[y == c] - x[y == c].mean(axis=0)).T @ (x[y == c] - x[y == c].mean(axis=0)) for c in (0, 1))
    ref = np.linalg.pinv(sw) @ (m1 - m0)
    assert np.allclose(w, ref / np.linalg.norm(ref), atol=1e-8)


def test_saved_forest_predicts_as_training_did(spark, odd_dir):
    trained = {r.comment_id: (r.prediction, r.probability)
               for r in jobs.train_random_forest(spark, odd_dir).collect()}
    loaded = {r.comment_id: (r.prediction, r.probability)
              for r in jobs.predict_saved_model(spark, odd_dir).collect()}
    assert trained == loaded and trained
