"""Streaming maintenance of the user table from author history arriving as files.

The pipeline is: file stream of ``activity`` (explicit schema) -> semi-join to the
authors of the user table (a static table) -> ``dropDuplicates('item_id')`` (the state
store remembers every item seen, so a copy arriving in a later batch is not counted
again) -> streaming aggregation per (author, kind, community) in update mode, which emits
the current totals of only the keys a batch changed.

Each micro-batch upserts those totals into a long-form history table and rebuilds the
user rows of the authors it touched. Both tables are partitioned by a hash bucket of the
author, and a batch rewrites only the buckets it touched (dynamic partition overwrite),
reading their current rows first. A replayed batch writes the same buckets with the same
rows, and the checkpointed state makes a restart resume where it stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from threadlens.functions.core import hash_bucket
from threadlens.operators.common import materialize
from threadlens.operators.history import COMMENT, POST, item_karma, user_authors
from threadlens.operators.storage import spread_by
from threadlens.schemas import RAW, USER_COLUMNS
from threadlens.session import path_exists

HISTORY_SCHEMA = "bucket int, author string, kind string, community string, n bigint, karma bigint"
HISTORY_COLUMNS = ["bucket", "author", "kind", "community", "n", "karma"]


def author_bucket(buckets: int):
    return F.pmod(hash_bucket("author"), F.lit(buckets)).cast("int")



def _read(spark: SparkSession, path: str, schema: str) -> DataFrame:
    if path_exists(spark, path):
        return spark.read.schema(schema).parquet(path)
    return spark.createDataFrame([], schema)


def users_from_history(authors: DataFrame, history: DataFrame) -> DataFrame:
    """User rows (plus their bucket) from profile fields and long-form history totals."""
    def count_map(kind: str, value: str):
        entry = F.when(F.col("kind") == kind, F.struct(F.col("community"), F.col(value)))
        return F.map_from_entries(F.collect_list(entry))

    maps = history.groupBy("author").agg(
        count_map(COMMENT, "n").alias("subreddit_comment_count"),
        count_map(COMMENT, "karma").alias("subreddit_comment_karma"),
        count_map(POST, "n").alias("subreddit_post_count"),
        count_map(POST, "karma").alias("subreddit_post_karma"),
        F.sum(F.when(F.col("kind") == COMMENT, F.col("n"))).alias("user_total_comment_count"),
        F.sum(F.when(F.col("kind") == POST, F.col("n"))).alias("user_total_post_count"))
    empty = F.create_map().cast("map<string,bigint>")
    zero = F.lit(0).cast("bigint")
    joined = authors.join(maps, "author", "left")
    fill = {c: F.coalesce(F.col(c), empty) for c in
            ["subreddit_comment_count", "subreddit_comment_karma", "subreddit_post_count",
             "subreddit_post_karma"]}
    fill.update({c: F.coalesce(F.col(c), zero) for c in ["user_total_comment_count", "user_total_post_count"]})
    return joined.withColumns(fill).select("bucket", *USER_COLUMNS)


def _write_buckets(df: DataFrame, path: str) -> None:
    (spread_by(df, "bucket", "author").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("bucket").parquet(path))


def read_users(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).select(*USER_COLUMNS)


def stream_user_history(spark: SparkSession, activity_dir: str, comments: DataFrame,
                        profiles: DataFrame, path: str, checkpoint: str, buckets: int = 64,
                        max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start maintaining the user table at ``path`` (with its long-form history at
    ``path + '_history'``) from activity files in ``activity_dir``."""
    history_path = path + "_history"
    authors = materialize(user_authors(comments, profiles).withColumn("bucket", author_bucket(buckets)))
    if not path_exists(spark, path):
        empty_history = spark.createDataFrame([], HISTORY_SCHEMA)
        _write_buckets(materialize(users_from_history(authors, empty_history)), path)

    reader = spark.readStream.schema(RAW["activity"])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    items = (reader.parquet(activity_dir)
             .join(authors.select("author"), "author", "left_semi")
             .dropDuplicates(["item_id"]))
    totals = items.select("author", "kind", F.col("subreddit").alias("community"),
                          item_karma().alias("karma")) \
        .groupBy("author", "kind", "community").agg(F.count(F.lit(1)).alias("n"),
                                                    F.sum("karma").alias("karma"))

    def apply(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        changed = materialize(batch.withColumn("bucket", author_bucket(buckets)))
        if changed.limit(1).count() == 0:
            return
        touched = changed.select("bucket").distinct()
        current = _read(session, history_path, HISTORY_SCHEMA).join(touched, "bucket", "left_semi")
        kept = current.join(changed.select("author", "kind", "community"),
                            ["author", "kind", "community"], "left_anti")
        history = materialize(kept.unionByName(changed.select(*HISTORY_COLUMNS)))
        _write_buckets(history, history_path)
        rebuilt = users_from_history(authors.join(touched, "bucket", "left_semi"), history)
        _write_buckets(materialize(rebuilt), path)

    return (totals.writeStream.outputMode("update").foreachBatch(apply)
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
