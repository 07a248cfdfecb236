"""Threads in reading order, refreshed comments and the trained profanity model."""

import datetime as dt
from collections import Counter

import pytest
from threadlens.operators import threads
from threadlens.plans import models


def test_reading_order_by_hand(spark):
    rows = [("top", "t3_p", 0), ("late", "t1_top", 9), ("early", "t1_top", 1), ("tieb", "t1_early", 5), ("tiea", "t1_early", 5),
            ("deep", "t1_tieb", 2), ("c1", "t1_c2", 3), ("c2", "t1_c1", 4), ("c3", "t1_c1", 1), ("lost", "t1_none", 1), ("under", "t1_lost", 2)]
    comments = spark.createDataFrame([(i, "p", "ann", parent, dt.datetime(2020, 1, 1, 0, 0, at)) for i, parent, at in rows],
                                     "comment_id string, post_id string, author string, parent_id string, comment_created_utc timestamp_ntz")
    chosen = spark.createDataFrame([("top",), ("top",), ("early",), ("c1",), ("lost",), ("deep",), ("unknown",)], "comment_id string")
    found = {}
    for r in sorted(threads.threads_below(comments, chosen).collect(), key=lambda r: r.position):
        found.setdefault(r.chosen_id, []).append((r.comment_id, r.distance))
        assert r.position == len(found[r.chosen_id])
    below = [("tiea", 1), ("tieb", 1), ("deep", 2)]
    assert found == {"top": [("early", 1), *[(i, d + 1) for i, d in below], ("late", 1)], "early": below,
                     "c1": [("c3", 1), ("c2", 1)], "lost": [("under", 1)]}


def test_comments_of_chosen_posts_are_not_dealt_by_post(spark, odd_dir):
    from threadlens.operators import storage
    from threadlens.sources import ForumTables

    setting = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "-1")
    try:
        tables = ForumTables(spark, odd_dir)
        plan = storage.load_post_rows(tables.comment_ids, tables.posts)._jdf.queryExecution().executedPlan().toString()
        assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
    finally:
        spark.conf.set(setting, before)


def test_profanity_model_beats_the_commoner_label(spark, sf001):
    rows = models.learned_profanity(spark, sf001).collect()
    rated = [r for r in rows if r.source == "rated"]
    commoner = Counter(r.label for r in rated if r.split == "train").most_common(1)[0][0]
    test = [r for r in rated if r.split == "test"]
    right, base = (sum(p == r.label for r, p in zip(test, guesses)) for guesses in
                   ([r.prediction for r in test], [commoner] * len(test)))
    print(f"{right} of {len(test)} right, {base} by the commoner label")
    assert right > base and all(r.label is None and r.split is None for r in rows if r.source == "comment")
