import pytest

from tests.oracle import assert_same
from threadlens.operators import history as ops
from threadlens.plans import history as jobs

CASES = [
    ("build_users", jobs.build_users, jobs.BUILD_USERS_SQL),
    ("post_history", jobs.post_history, jobs.POST_HISTORY_SQL),
    ("comment_history", jobs.comment_history, jobs.COMMENT_HISTORY_SQL),
    ("fold_map_keys", jobs.fold_map_keys, jobs.FOLD_MAP_KEYS_SQL),
    ("load_categories", jobs.load_categories, jobs.LOAD_CATEGORIES_SQL),
    ("load_allowlist", jobs.load_allowlist, jobs.LOAD_ALLOWLIST_SQL),
    ("category_totals", jobs.category_totals, jobs.CATEGORY_TOTALS_SQL),
    ("user_features", jobs.user_features, jobs.USER_FEATURES_SQL),
    ("partisan_features", jobs.partisan_features, jobs.PARTISAN_FEATURES_SQL),
    ("subreddit_features", jobs.subreddit_features, jobs.SUBREDDIT_FEATURES_SQL),
    ("unique_post_subreddits", jobs.unique_post_subreddits, jobs.UNIQUE_POST_SUBREDDITS_SQL),
    ("unique_comment_subreddits", jobs.unique_comment_subreddits, jobs.UNIQUE_COMMENT_SUBREDDITS_SQL),
    ("load_post_frames", jobs.load_post_frames, jobs.LOAD_POST_FRAMES_SQL),
    ("user_profiles", jobs.user_profiles, jobs.USER_PROFILES_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql_on_odd_rows(spark, odd_dir, name, job, sql):
    assert_same(job(spark, odd_dir), odd_dir, sql)


@pytest.mark.parametrize("name,job,sql", [CASES[0], CASES[7]], ids=["build_users", "user_features"])
def test_matches_sql_at_scale(spark, sf001, name, job, sql):
    assert_same(job(spark, sf001), sf001, sql)


def _activity(spark, rows):
    return spark.createDataFrame(
        rows, "item_id string, author string, kind string, subreddit string, score bigint, "
              "score_hidden boolean, created_utc double")


def test_hand_derived_history(spark):
    # One author; categories: left is Lefty, right is Righty listed twice.
    activity = _activity(spark, [
        ("t1_1", "ann", "comment", "politics", 10, False, 1.0),
        ("t1_2", "ann", "comment", "politics", 7, True, 1.0),
        ("t1_2", "ann", "comment", "politics", 7, True, 1.0),
        ("t1_3", "ann", "comment", "LEFTY", -3, False, 1.0),
        ("t3_4", "ann", "post", "Righty", 5, False, 1.0),
        ("t3_5", "ann", "post", "cats", 100, False, 1.0),
    ])
    categories = spark.createDataFrame(
        [("left_leaning", "Lefty"), ("right_leaning", "Righty"), ("right_leaning", "righty ")],
        "category string, subreddit string")
    authors = spark.createDataFrame([("ann",), ("bob",)], "author string")
    feats = {r.author: r for r in ops.user_features(authors, activity, categories).collect()}
    ann = feats["ann"]
    assert (ann.politics_subreddit_comment_count, ann.politics_subreddit_comment_karma) == (2, 10)
    assert (ann.left_subreddit_comment_count, ann.left_subreddit_comment_karma) == (1, -3)
    assert (ann.right_subreddit_post_count, ann.right_subreddit_post_karma) == (2, 10)
    others = [c for c in feats["ann"].asDict() if c.endswith(("count", "karma"))
              and not c.startswith(("politics_subreddit_comment", "left_subreddit_comment",
                                    "right_subreddit_post"))]
    assert len(others) == 14 and all(ann[c] == 0 for c in others)
    assert all(v == 0 for k, v in feats["bob"].asDict().items() if k != "author")
    once = {r.author: r for r in ops.user_features(authors, activity, categories, distinct=True).collect()}
    assert (once["ann"].right_subreddit_post_count, once["ann"].right_subreddit_post_karma) == (1, 5)


def test_fold_is_case_invariant(spark):
    rows = [("a", "u", "comment", "News", 3, False, 1.0), ("b", "u", "comment", "news", 4, False, 1.0)]
    upper = [(i, a, k, s.upper(), sc, h, t) for i, a, k, s, sc, h, t in rows]
    a = ops.fold_map_keys(_activity(spark, rows)).collect()
    b = ops.fold_map_keys(_activity(spark, upper)).collect()
    assert a == b and a[0].comment_count == 2 and a[0].comment_karma == 7
