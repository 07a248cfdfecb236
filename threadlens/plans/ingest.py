"""Ingest jobs: from a snapshot folder to the reconciled comment table and its views.

Each job takes a Spark session and the folder holding the raw tables and returns a
DataFrame. The ``*_SQL`` constants state the same results in plain SQL over the raw
tables (DuckDB dialect); the test suite runs both and compares.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from threadlens.operators import ingest as ops
from threadlens.operators import storage
from threadlens.operators import text as text_ops
from threadlens.operators.common import materialize
from threadlens.schemas import COMMENTS
from threadlens.session import work_path
from threadlens.sources import ForumTables, replies


def comment_table(tables: ForumTables) -> DataFrame:
    """The reconciled 12-column comment table of a snapshot (lazy)."""
    return ops.build_comments(tables.comment_ids, tables.archive_comments, tables.live_comments,
                              tables.posts)


def build_comments(spark: SparkSession, base: str) -> DataFrame:
    """Build the comment table, check its key, write it partitioned by post into the
    shared folder and return it as read back."""
    tables = ForumTables(spark, base)
    comments = comment_table(tables)
    path = work_path(spark, "comment_table", unique=True)
    storage.write_partitioned(comments, path)
    written = storage.read_with_schema(spark, path, COMMENTS)
    storage.assert_unique(written, "comment_id", "comment table")
    return written


def drop_unrecoverable(spark: SparkSession, base: str) -> DataFrame:
    """Archived copies whose text survived (not NULL, not marked removed)."""
    return ops.drop_unrecoverable(ForumTables(spark, base).archive_comments)


def moderation_flags(spark: SparkSession, base: str) -> DataFrame:
    """Per live comment: removed by moderators and deleted by its author."""
    return ops.moderation_flags(ForumTables(spark, base).live_comments)


def normalize_live_fields(spark: SparkSession, base: str) -> DataFrame:
    """Typed live fields: edited flag, golds, masked score and creation time."""
    return ops.normalize_live_fields(ForumTables(spark, base).live_comments)


def dedupe_archive(spark: SparkSession, base: str) -> DataFrame:
    """One archived copy per comment id, the latest capture, with the copy count."""
    return ops.dedupe_archive(ForumTables(spark, base).archive_comments)


def reconcile_comments(spark: SparkSession, base: str) -> DataFrame:
    """Latest recoverable archived copy of each comment joined to its live copy."""
    tables = ForumTables(spark, base)
    return ops.reconcile_comments(tables.archive_comments, tables.live_comments)


def is_submitter(spark: SparkSession, base: str) -> DataFrame:
    """Per comment: whether its author also wrote the post."""
    return comment_table(ForumTables(spark, base)).select("comment_id", "post_id", "is_submitter")


def hidden_scores(spark: SparkSession, base: str) -> DataFrame:
    """Comments whose score is hidden."""
    return ops.hidden_scores(comment_table(ForumTables(spark, base)))


def valid_authors(spark: SparkSession, base: str) -> DataFrame:
    """Distinct non-empty comment authors worth a profile lookup."""
    return ops.valid_authors(comment_table(ForumTables(spark, base)))


def top_level_comments(spark: SparkSession, base: str) -> DataFrame:
    """Comments replying directly to their own post."""
    return (ops.top_level_comments(comment_table(ForumTables(spark, base)))
            .select("comment_id", "post_id", "author", "score"))


def strip_id_prefix(spark: SparkSession, base: str) -> DataFrame:
    """Per live comment: the bare parent id and whether the parent is a post."""
    return ops.strip_prefix_report(ForumTables(spark, base).live_comments)


def epoch_to_timestamp(spark: SparkSession, base: str) -> DataFrame:
    """Creation times of posts and accounts as UTC timestamps."""
    from pyspark.sql import functions as F

    from threadlens.functions import epoch_to_timestamp as to_ts
    tables = ForumTables(spark, base)
    posts = tables.posts.select(F.lit("post").alias("kind"), F.col("post_id").alias("id"),
                                to_ts("created_utc").alias("ts"))
    accounts = tables.profiles.select(F.lit("account").alias("kind"), F.col("name").alias("id"),
                                      to_ts("created_utc").alias("ts"))
    return posts.unionByName(accounts)


def scan_archive_comments(spark: SparkSession, base: str) -> DataFrame:
    """Archived comments of the posts in the posts table."""
    tables = ForumTables(spark, base)
    return ops.scan_archive_comments(tables.archive_comments, tables.posts)


def scan_live_snapshots(spark: SparkSession, base: str) -> DataFrame:
    """The live snapshot of every listed comment, read with its declared schema."""
    tables = ForumTables(spark, base)
    return ops.live_snapshot(tables.live_comments, tables.comment_ids)


def import_archive_replies(spark: SparkSession, base: str) -> DataFrame:
    """Turn saved JSON replies into archived comment copies. Writes them in the form of the
    archive table, and unusable replies and comments with their reason, to the shared folder."""
    parsed = materialize(replies.parse_replies(ForumTables(spark, base).archive_replies))
    folder = work_path(spark, "archive_replies", unique=True)
    storage.write_table(replies.archived_copies(parsed), f"{folder}/archive_comments.parquet")
    storage.write_table(replies.rejects(parsed), f"{folder}/rejects.parquet")
    return parsed.where("reason is null").select("reply_id", *replies.COMMENT_FIELDS, "retrieved_utc")


def cited_sources(spark: SparkSession, base: str) -> DataFrame:
    """Web sites that comments link to, and how many misinformation and credible comments
    cite each."""
    return text_ops.cited_sources(comment_table(ForumTables(spark, base)))


def archive_coverage(spark: SparkSession, base: str) -> DataFrame:
    """Per post: listed comment ids and how many have no archived copy."""
    tables = ForumTables(spark, base)
    return ops.archive_coverage(tables.comment_ids, tables.archive_comments)


# ------------------------------------------------------------------ reference SQL (DuckDB)

# Bare id of a fullname: second '_'-separated field, or the value itself without '_'.
def _strip(col: str) -> str:
    return f"(CASE WHEN strpos({col}, '_') > 0 THEN split_part({col}, '_', 2) ELSE {col} END)"


def _epoch_ts(col: str) -> str:
    return f"make_timestamp(CAST(trunc({col} * 1000000) AS BIGINT))"


# The reconciled comment table as a chain of CTEs ending in `comments`.
COMMENT_TABLE_CTES = f"""
listing AS (SELECT DISTINCT id, post_id FROM comment_ids),
copies AS (
  SELECT a.id, l.post_id, a.author, a.body,
         row_number() OVER (PARTITION BY a.id ORDER BY a.retrieved_utc DESC) AS rn
  FROM archive_comments a JOIN listing l
    ON a.id = l.id AND {_strip('a.link_id')} = l.post_id),
chosen AS (
  SELECT * FROM copies
  WHERE rn = 1 AND body IS NOT NULL AND strpos(lower(body), 'removed') = 0),
comments AS (
  SELECT NULLIF(c.author, '') AS author, c.body,
         {_epoch_ts('v.created_utc')} AS comment_created_utc,
         strpos(lower(v.body), 'deleted') > 0 AS comment_deleted,
         c.id AS comment_id,
         strpos(lower(v.body), 'removed') > 0 AS comment_removed_by_mods,
         coalesce(lower(trim(v.edited)) <> 'false', false) AS edited,
         v.gilded AS golds,
         coalesce(lower(NULLIF(c.author, '')) = lower(p.author)
                  AND c.author <> '[deleted]' AND p.author <> '[deleted]', false) AS is_submitter,
         v.parent_id, c.post_id,
         CASE WHEN v.score_hidden THEN NULL ELSE v.score END AS score
  FROM chosen c JOIN live_comments v ON c.id = v.id
  LEFT JOIN posts p ON p.post_id = c.post_id)
"""

BUILD_COMMENTS_SQL = f"WITH {COMMENT_TABLE_CTES} SELECT * FROM comments"

DROP_UNRECOVERABLE_SQL = """
SELECT * FROM archive_comments
WHERE body IS NOT NULL AND strpos(lower(body), 'removed') = 0
"""

MODERATION_FLAGS_SQL = """
SELECT id, strpos(lower(body), 'removed') > 0 AS comment_removed_by_mods,
       strpos(lower(body), 'deleted') > 0 AS comment_deleted
FROM live_comments
"""

NORMALIZE_LIVE_FIELDS_SQL = f"""
SELECT id, coalesce(lower(trim(edited)) <> 'false', false) AS edited, gilded AS golds,
       CASE WHEN score_hidden THEN NULL ELSE score END AS score,
       {_epoch_ts('created_utc')} AS comment_created_utc
FROM live_comments
"""

DEDUPE_ARCHIVE_SQL = """
SELECT id, link_id, author, body, retrieved_utc, copies FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY retrieved_utc DESC) AS rn,
         count(*) OVER (PARTITION BY id) AS copies
  FROM archive_comments) WHERE rn = 1
"""

RECONCILE_COMMENTS_SQL = f"""
WITH latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY retrieved_utc DESC) AS rn
    FROM archive_comments) WHERE rn = 1),
kept AS (SELECT * FROM latest WHERE body IS NOT NULL AND strpos(lower(body), 'removed') = 0)
SELECT k.id AS comment_id, {_strip('k.link_id')} AS post_id, NULLIF(k.author, '') AS author,
       k.body, v.body AS live_body, v.parent_id, v.gilded,
       CASE WHEN v.score_hidden THEN NULL ELSE v.score END AS score
FROM kept k JOIN live_comments v ON k.id = v.id
"""

IS_SUBMITTER_SQL = f"WITH {COMMENT_TABLE_CTES} SELECT comment_id, post_id, is_submitter FROM comments"

HIDDEN_SCORES_SQL = (f"WITH {COMMENT_TABLE_CTES} "
                     "SELECT comment_id, post_id, author FROM comments WHERE score IS NULL")

VALID_AUTHORS_SQL = (f"WITH {COMMENT_TABLE_CTES} "
                     "SELECT DISTINCT author FROM comments WHERE author IS NOT NULL AND author <> ''")

TOP_LEVEL_COMMENTS_SQL = (f"WITH {COMMENT_TABLE_CTES} "
                          "SELECT comment_id, post_id, author, score FROM comments "
                          "WHERE parent_id = 't3_' || post_id")

STRIP_ID_PREFIX_SQL = f"""
SELECT id, {_strip('parent_id')} AS parent_key, starts_with(parent_id, 't3_') AS parent_is_post
FROM live_comments
"""

EPOCH_TO_TIMESTAMP_SQL = f"""
SELECT 'post' AS kind, post_id AS id, {_epoch_ts('created_utc')} AS ts FROM posts
UNION ALL
SELECT 'account' AS kind, name AS id, {_epoch_ts('created_utc')} AS ts FROM profiles
"""

SCAN_ARCHIVE_COMMENTS_SQL = f"""
SELECT a.*, {_strip('a.link_id')} AS post_id FROM archive_comments a
WHERE {_strip('a.link_id')} IN (SELECT post_id FROM posts)
"""

SCAN_LIVE_SNAPSHOTS_SQL = """
SELECT * FROM live_comments WHERE id IN (SELECT id FROM comment_ids)
"""

IMPORT_ARCHIVE_REPLIES_SQL = """
WITH listed AS (
  SELECT reply_id, retrieved_utc, unnest(json_extract(reply, '$.data[*]')) AS o
  FROM archive_replies WHERE json_valid(reply)),
objects AS (
  SELECT reply_id, o->>'$.id' AS id, o->>'$.link_id' AS link_id, o->>'$.author' AS author,
         o->>'$.body' AS body, retrieved_utc FROM listed)
SELECT * FROM objects WHERE id IS NOT NULL AND link_id IS NOT NULL
"""

CITED_SOURCES_SQL = f"""WITH {COMMENT_TABLE_CTES},
links AS (
  SELECT comment_id, score, unnest(regexp_extract_all(body, '(?i)https?://([\\pL\\p{{Nd}}.-]+)', 1)) AS host
  FROM comments),
named AS (
  SELECT DISTINCT comment_id, score, regexp_replace(trim(lower(host), '.'), '^www[.]', '') AS source FROM links)
SELECT source, count(*) AS comments, count(*) FILTER (WHERE score < -10) AS misinformation,
       count(*) FILTER (WHERE score > 30) AS credible
FROM named WHERE source <> '' GROUP BY source
"""

ARCHIVE_COVERAGE_SQL = """
WITH listed AS (SELECT DISTINCT post_id, id FROM comment_ids)
SELECT post_id, count(*) AS listed,
       count(*) FILTER (WHERE id NOT IN (SELECT id FROM archive_comments WHERE id IS NOT NULL)) AS missing
FROM listed GROUP BY post_id
"""
