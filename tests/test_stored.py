"""Stored datasets, and models applied to comments without a label."""

import os
import re
import shutil
import time

import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_same
from threadlens.operators.dataset import attach_history_maps
from threadlens.plans import dataset, models, text
from threadlens.schemas import DATASET, DATASET_ROWS, HISTORY_MAPS, USERS


@pytest.fixture(scope="module")
def base(spark, odd_dir, tmp_path_factory):
    """A copy of the tables that tests may change, with its dataset stored."""
    folder = tmp_path_factory.mktemp("forum")
    for name in os.listdir(odd_dir):
        source = os.path.join(odd_dir, name)
        (shutil.copytree if os.path.isdir(source) else shutil.copyfile)(source, folder / name)
    assert dataset.build_dataset(spark, str(folder)).schema == DATASET
    return str(folder)


def test_load_stored_posts_matches_sql(spark, base):
    assert_same(dataset.load_stored_posts(spark, base), base, dataset.LOAD_STORED_POSTS_SQL)


def test_history_maps_are_stored_once_per_author(spark, base):
    folder = dataset._stored(spark, base)
    assert not {*HISTORY_MAPS} & {*spark.read.parquet(f"{folder}/dataset").columns}
    assert {*HISTORY_MAPS} < {*spark.read.parquet(f"{folder}/users").columns}


def test_a_build_leaves_no_shuffle_files(spark, odd_dir):
    def shuffles():
        disk = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
        return {*re.findall(r"shuffle_\d+_\d+_\d+\.data", disk.getAllFiles().mkString(" "))}

    setting = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before, kept = shuffles(), spark.conf.get(setting)
    dataset._build(spark, odd_dir)
    until = time.monotonic() + 10  # files are removed in the background
    while shuffles() - before and time.monotonic() < until:
        time.sleep(0.1)
    assert not shuffles() - before
    assert spark.conf.get(setting) == kept


def test_every_comment_of_a_busy_author_gets_the_maps(spark):
    # Made-up rows: one author with many comments, one with a single comment, one with none.
    row = dict.fromkeys(DATASET_ROWS.fieldNames())
    comments = [row | {"comment_id": f"c{k}", "author": "busy" if k else "calm"} for k in range(12)]
    users = [dict.fromkeys(USERS.fieldNames()) | {"author": name} | dict.fromkeys(HISTORY_MAPS, {name: 1}) for name in ("busy", "calm", "mute")]
    whole = attach_history_maps(spark.createDataFrame(comments, DATASET_ROWS), spark.createDataFrame(users, USERS), together=3)
    assert whole.columns == DATASET.fieldNames()
    assert sorted((r.comment_id, *r.subreddit_post_karma) for r in whole.collect()) == sorted((r["comment_id"], r["author"]) for r in comments)


def test_only_chosen_partitions_are_read(spark, base):
    plan = dataset.load_stored_posts(spark, base)._jdf.queryExecution().toString()
    assert "PartitionFilters: [isnotnull(post_id" in plan and "dynamicpruning" in plan


def test_stored_rows_outlive_changed_tables(spark, base, monkeypatch):
    posts = spark.read.parquet(f"{base}/posts.parquet").select("post_id")
    ids = posts.limit(3).union(posts.limit(1)).union(spark.createDataFrame([("no such post",)], "post_id string"))
    before = [sorted(map(str, part.collect())) for part in dataset.stored_posts(spark, base, ids)]
    assert all(before)
    assert dataset.dataset_table(spark, base).inputFiles()  # stored already, so nothing is built
    live = f"{base}/live_comments.parquet"
    changed = spark.createDataFrame(spark.read.parquet(live).withColumn("score", F.lit(7).cast("bigint")).toPandas(),
                                    spark.read.parquet(live).schema)
    os.rename(live, f"{base}/old.parquet")
    changed.write.parquet(live)
    try:
        assert [sorted(map(str, part.collect())) for part in dataset.stored_posts(spark, base, ids)] == before
        built = []
        monkeypatch.setattr(dataset, "build_dataset", lambda *args: built.append(args))
        dataset.dataset_table(spark, base)
        assert built  # the tables differ from those of the stored dataset
    finally:
        os.rename(live, f"{base}/changed.parquet")
        os.rename(f"{base}/old.parquet", live)


@pytest.mark.parametrize("job,needs", [(text.sentiment, "lexicon"), (text.profanity, "profane_terms"),
                                       (text.spelling_errors, "word_list allowlist")])
def test_text_jobs_read_only_their_tables(spark, odd_dir, tmp_path, job, needs):
    for name in ["posts", "comment_ids", "archive_comments", "live_comments", *needs.split()]:
        os.symlink(os.path.join(odd_dir, f"{name}.parquet"), tmp_path / f"{name}.parquet")
    assert sorted(map(str, job(spark, str(tmp_path)).collect())) == sorted(map(str, job(spark, odd_dir).collect()))
