import pytest

from tests.oracle import assert_same
from threadlens.operators import dataset as ops
from threadlens.plans import dataset as jobs

CASES = [
    ("build_dataset", jobs.build_dataset, jobs.BUILD_DATASET_SQL),
    ("comment_delay", jobs.comment_delay, jobs.COMMENT_DELAY_SQL),
    ("account_age", jobs.account_age, jobs.ACCOUNT_AGE_SQL),
    ("comment_features", jobs.comment_features, jobs.COMMENT_FEATURES_SQL),
    ("missing_users", jobs.missing_users, jobs.MISSING_USERS_SQL),
    ("drop_missing_users", jobs.drop_missing_users, jobs.DROP_MISSING_USERS_SQL),
    ("join_comment_user", jobs.join_comment_user, jobs.JOIN_COMMENT_USER_SQL),
    ("check_merge", jobs.check_merge, jobs.CHECK_MERGE_SQL),
    ("weak_labels", jobs.weak_labels, jobs.WEAK_LABELS_SQL),
    ("post_label_summary", jobs.post_label_summary, jobs.POST_LABEL_SUMMARY_SQL),
    ("attach_user_features", jobs.attach_user_features, jobs.ATTACH_USER_FEATURES_SQL),
    ("attach_comment_features", jobs.attach_comment_features, jobs.ATTACH_COMMENT_FEATURES_SQL),
    ("combine_datasets", jobs.combine_datasets, jobs.COMBINE_DATASETS_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql_on_odd_rows(spark, odd_dir, name, job, sql):
    assert_same(job(spark, odd_dir), odd_dir, sql)


@pytest.mark.parametrize("name,job,sql", CASES[:1], ids=[c[0] for c in CASES[:1]])
def test_matches_sql_at_scale(spark, sf001, name, job, sql):
    assert_same(job(spark, sf001), sf001, sql)


def test_merge_check_fails_on_duplicated_rows(spark):
    left = spark.createDataFrame([("a", 1), ("b", 2)], "author string, x int")
    right = spark.createDataFrame([("a", 1), ("a", 2), ("b", 3)], "author string, y int")
    report = ops.MergeReport()
    with pytest.raises(ops.MergeError):
        report.check("stage", left, left.join(right, "author", "left"))


def test_merge_check_fails_on_duplicated_columns(spark):
    left = spark.createDataFrame([("a", 1)], "author string, x int")
    right = spark.createDataFrame([("a", 1)], "author string, x int")
    report = ops.MergeReport()
    with pytest.raises(ops.MergeError):
        report.check("stage", left, left.join(right, "author", "left"))
    lenient = ops.MergeReport()
    lenient.check("stage", left, left.join(right, "author", "left"), strict=False)
    assert lenient.stages == [("stage", 1, 1, ["x"])]


def test_join_check_counts_from_keys_match_the_join(spark):
    # Made-up rows for the test: a repeated key on the right, NULL keys on both sides.
    left = spark.createDataFrame([("a", 1), ("b", 2), (None, 3), ("c", 4)], "author string, x int")
    right = spark.createDataFrame([("a", 1), ("a", 2), ("b", 3), (None, 4)], "author string, y int")
    for how in ("left", "inner"):
        report = ops.MergeReport()
        joined = report.check_join("stage", left, right, "author", how, strict=False)
        _, before, after, dupes = report.stages[0]
        assert (before, after, dupes) == (4, joined.count(), [])
    with pytest.raises(ops.MergeError):
        ops.MergeReport().check_join("stage", left, right, "author", "left")
    unique = right.dropDuplicates(["author"])
    ops.MergeReport().check_join("stage", left, unique, "author", "left")


def test_dataset_of_one_numeric_post_keeps_text_ids(spark, tmp_path):
    # Made-up rows: one post whose id looks like a number, one comment, one author.
    from threadlens.plans.dataset import build_dataset
    from threadlens.schemas import RAW

    rows = {"posts": [("100000", "op", 100.0)], "comment_ids": [("100000", "c1")],
            "archive_comments": [("c1", "t3_100000", "ann", "some text", 200)],
            "live_comments": [("c1", "some text", "False", 0, 50, False, "t3_100000", 110.0)],
            "profiles": [("ann", 5, 6, True, 50.0)]}
    for name, schema in RAW.items():
        spark.createDataFrame(rows.get(name, []), schema).write.parquet(f"{tmp_path}/{name}.parquet")
    setting = "spark.sql.sources.partitionColumnTypeInference.enabled"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "true")
    try:
        data = build_dataset(spark, str(tmp_path))
        assert dict(data.dtypes)["post_id"] == "string" and [r.post_id for r in data.collect()] == ["100000"]
    finally:
        spark.conf.set(setting, before)


def test_a_doubled_join_row_fails_the_build(spark):
    import pytest

    from threadlens.operators.dataset import MergeError, MergeReport

    left = spark.createDataFrame([("p", "a")], "post_id string, author string")
    ages = spark.createDataFrame([("p", "a", 1), ("p", "a", 1)], "post_id string, author string, age int")
    with pytest.raises(MergeError):
        MergeReport().check_join("account_ages", left, ages, ["post_id", "author"])


def test_stored_paths_do_not_depend_on_the_working_folder(spark, tmp_path, monkeypatch):
    from threadlens.session import qualified_path

    monkeypatch.chdir(tmp_path)
    assert qualified_path(spark, "s3a://bucket/forum") == "s3a://bucket/forum"
    assert qualified_path(spark, "/data/forum") == "file:/data/forum"
