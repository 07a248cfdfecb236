"""Point-in-time history, saved replies, cited sites and communities' members."""

import json

import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_same
from threadlens.operators import history, text
from threadlens.plans import history as history_jobs
from threadlens.plans import ingest as ingest_jobs
from threadlens.sources import replies

CASES = {
    "user_features_before_post": (history_jobs.user_features_before_post, history_jobs.USER_FEATURES_BEFORE_POST_SQL),
    "community_misinformation": (history_jobs.community_misinformation, history_jobs.COMMUNITY_MISINFORMATION_SQL),
    "import_archive_replies": (ingest_jobs.import_archive_replies, ingest_jobs.IMPORT_ARCHIVE_REPLIES_SQL),
    "cited_sources": (ingest_jobs.cited_sources, ingest_jobs.CITED_SOURCES_SQL),
}


@pytest.mark.parametrize("name", CASES)
@pytest.mark.parametrize("size", ["odd_dir", "sf001"])
def test_matches_sql(spark, request, name, size):
    base = request.getfixturevalue(size)
    job, sql = CASES[name]
    assert_same(job(spark, base), base, sql)


ITEMS = ("item_id string, author string, kind string, subreddit string, score bigint, score_hidden boolean, "
         "created_utc double")


@pytest.mark.parametrize("slice_seconds", [history.SLICE_SECONDS, 60, 1])
def test_history_before_posts_by_hand(spark, monkeypatch, slice_seconds):
    monkeypatch.setattr(history, "SLICE_SECONDS", slice_seconds)
    activity = spark.createDataFrame([
        ("t3_1", "ann", "post", "News", 5, False, 10.0),
        ("t1_2", "ann", "comment", "politics ", 7, False, 99.5),
        ("t1_2", "ann", "comment", "politics ", 7, False, 99.5),  # listed twice
        ("t1_3", "ann", "comment", "news", 100, False, 100.0),  # the very moment of the first post
        ("t1_4", "ann", "comment", "Lefty", -4, False, 150.0),
        ("t1_5", "ann", "comment", "lefty", 9, True, 151.0),
        ("t1_6", "ann", "comment", "news", 1, False, 250.0),  # after both posts
        ("t1_7", "eve", "comment", "news", 1, False, 1.0),  # of no interest
    ], ITEMS)
    posts = spark.createDataFrame([("p1", 100.0), ("p2", 200.0), ("p3", 5.0)], "post_id string, created_utc double")
    authors = spark.createDataFrame([("p1", "ann"), ("p2", "ann"), ("p2", "ann"), ("p3", "ann"), ("p1", "bob"), ("gone", "ann")],
                                    "post_id string, author string")
    categories = spark.createDataFrame([("left_leaning", "LEFTY"), ("left_leaning", "lefty")], "category string, subreddit string")
    found = {(r.post_id, r.author): {k: v for k, v in r.asDict().items() if v != 0 and k not in ("post_id", "author")}
             for r in history.history_before_posts(authors, posts, activity, categories).collect()}
    first = {"user_total_post_count": 1, "user_total_comment_count": 1, "news_subreddit_post_count": 1,
             "news_subreddit_post_karma": 5, "politics_subreddit_comment_count": 1, "politics_subreddit_comment_karma": 7}
    second = first | {"user_total_comment_count": 4, "news_subreddit_comment_count": 1, "news_subreddit_comment_karma": 100,
                      "left_subreddit_comment_count": 4, "left_subreddit_comment_karma": -8}
    assert found == {("p1", "ann"): first, ("p2", "ann"): second, ("p3", "ann"): {}, ("p1", "bob"): {}}


def test_replies_by_hand(spark):
    # Replies made up for this test, some of them damaged.
    good = {"id": "a", "link_id": "t3_p", "author": "Ann", "body": "Line\né \"x\"", "edited": False, "Id": "no"}
    whole = json.dumps({"meta": {"data": 1}, "data": [good, {"link_id": "t3_p", "id": "b", "author": "", "body": None}]}, indent=1)
    texts = {
        "whole": whole, "spaced": f" \n{whole}\t", "cut": whole[:-20], "twice": whole + whole, "listed": f"{whole},{whole}",
        "tail": whole + "]x", "tail2": whole + "}x", "null": None, "empty": "", "none": '{"data": []}', "missing": '{"Data": []}',
        "no list": '{"data": {"id": "a", "link_id": "b"}}', "json null": '{"data": null}', "array": f"[{whole}]",
        "lacking": json.dumps({"data": [{"id": "c"}, {"link_id": "t3_p"}, {"id": None, "link_id": "x"}, 5, good]}),
    }
    rows = spark.createDataFrame([(k, 7, v) for k, v in texts.items()], "reply_id string, retrieved_utc bigint, reply string")
    parsed = replies.parse_replies(rows).cache()
    both = [("a", "t3_p", "Ann", "Line\né \"x\""), ("b", "t3_p", "", None)]
    usable = [(r.reply_id, (r.id, r.link_id, r.author, r.body)) for r in parsed.where("reason is null").collect()]
    assert sorted(usable) == sorted([("whole", c) for c in both] + [("spaced", c) for c in both] + [("lacking", both[0])])
    rejected = {(r.reply_id, r.reason) for r in replies.rejects(parsed).collect()}
    broken = {(k, "not a complete JSON text") for k in ("cut", "twice", "listed", "tail", "tail2", "empty")}
    assert rejected == broken | {("null", "no reply"), ("missing", "no data list"), ("no list", "no data list"), ("array", "no data list"),
                                 ("json null", "no data list"), ("lacking", "no id"), ("lacking", "no link_id")}
    assert replies.archived_copies(parsed).columns == ["id", "link_id", "author", "body", "retrieved_utc"]


def test_cited_sources_by_hand(spark):
    bodies = [("see (HTTPS://www.Example.org:80/a) and http://example.org?x", -11), ('"http://example.org."', 31),
              ("http://http://bücher.de/ https://", None), ("xhttp://www./ http://..", 5), (None, 40), ("no link", -50)]
    comments = spark.createDataFrame(bodies, "body string, score bigint")
    found = {tuple(r) for r in text.cited_sources(comments).collect()}
    assert found == {("example.org", 2, 1, 1), ("http", 1, 0, 0), ("bücher.de", 1, 0, 0), ("www", 1, 0, 0)}


def test_community_misinformation_by_hand(spark):
    comments = spark.createDataFrame([("ann", -11), ("ann", -10), ("ann", 31), ("bob", 99), ("eve", -99), (None, -99)],
                                     "author string, score bigint")
    authors = spark.createDataFrame([("ann",), ("bob",)], "author string")
    items = [("ann", "Cats"), ("ann", "cats "), ("bob", "cats"), ("bob", "dogs"), ("eve", "dogs"), ("eve", "birds")]
    activity = spark.createDataFrame(items, "author string, subreddit string")
    found = history.community_misinformation(comments, authors, activity)
    assert {tuple(r) for r in found.collect()} == {("cats", 2, 1, 2), ("dogs", 1, 0, 1)}


def test_named_communities_need_no_categories(spark, odd_dir, monkeypatch):
    from threadlens.sources import ForumTables

    monkeypatch.setattr(ForumTables, "categories", property(lambda tables: pytest.fail("read categories")))
    assert history_jobs.subreddit_features(spark, odd_dir).where(F.col("author").isNull()).count() == 0
