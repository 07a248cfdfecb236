"""Reply-tree jobs over the reconciled comment table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadlens.operators import influence
from threadlens.operators import threads as ops
from threadlens.operators.common import materialize
from threadlens.plans.ingest import COMMENT_TABLE_CTES, comment_table
from threadlens.sources import ForumTables


def _nodes(spark: SparkSession, base: str):
    # Stored first: the tree walk and the statistics both start from it.
    comments = materialize(comment_table(ForumTables(spark, base)))
    return comments, ops.tree_nodes(comments)


def comment_roots(spark: SparkSession, base: str) -> DataFrame:
    """Root comment and depth of every comment (NULL for orphans)."""
    _, nodes = _nodes(spark, base)
    return ops.comment_roots(ops.resolve_roots(nodes))


def replies_to(spark: SparkSession, base: str) -> DataFrame:
    """Direct (parent, reply) pairs within each post."""
    _, nodes = _nodes(spark, base)
    return ops.replies_to(nodes)


def thread_descendants(spark: SparkSession, base: str) -> DataFrame:
    """Every (ancestor, descendant, distance) pair of the reply trees."""
    _, nodes = _nodes(spark, base)
    return ops.ancestor_pairs(nodes)


def read_threads(spark: SparkSession, base: str) -> DataFrame:
    """The discussion below every comment that moderators removed, in reading order."""
    comments = materialize(comment_table(ForumTables(spark, base)))
    below = ops.threads_below(comments, comments.where("comment_removed_by_mods"))
    return below.join(comments.select("comment_id", "author", "body"), "comment_id").select(
        "chosen_id", "comment_id", "distance", "position", "author", "body")


def author_influence(spark: SparkSession, base: str) -> DataFrame:
    """Influence of every author who wrote or drew a reply, beside the replies they drew and
    the misinformation (comments voted below -10) they posted."""
    comments, nodes = _nodes(spark, base)
    posted = (comments.where(F.col("score") < -10)
              .groupBy("author").agg(F.count("*").alias("misinformation")))
    ranked = influence.influence(influence.counted_replies(nodes))
    return ranked.join(posted, "author", "left").select(
        "author", "influence", "replies", F.coalesce("misinformation", F.lit(0)).alias("misinformation"))


def network_features(spark: SparkSession, base: str) -> DataFrame:
    """The six reply-network columns of every top-level comment."""
    comments, nodes = _nodes(spark, base)
    return ops.network_features(comments, ops.resolve_roots(nodes))


def _network_column(spark: SparkSession, base: str, column: str) -> DataFrame:
    return network_features(spark, base).select("comment_id", column)


def thread_reply_count(spark: SparkSession, base: str) -> DataFrame:
    """Direct replies of each top-level comment."""
    return _network_column(spark, base, "network_comment_thread_top_level_count")


def thread_max_depth(spark: SparkSession, base: str) -> DataFrame:
    """Deepest reply level under each top-level comment."""
    return _network_column(spark, base, "network_comment_thread_max_depth")


def thread_size(spark: SparkSession, base: str) -> DataFrame:
    """Comments in the thread under each top-level comment."""
    return _network_column(spark, base, "network_comment_thread_size")


def author_thread_count(spark: SparkSession, base: str) -> DataFrame:
    """Replies in each top-level comment's thread written by its own author."""
    return _network_column(spark, base, "network_user_thread_comment_count")


def author_total_count(spark: SparkSession, base: str) -> DataFrame:
    """Per post and author: all comments, orphans included."""
    comments = comment_table(ForumTables(spark, base))
    return ops.author_post_counts(comments).select("post_id", "author", "network_user_total_comment_count")


def author_top_level_count(spark: SparkSession, base: str) -> DataFrame:
    """Per post and author: top-level and total comments."""
    comments = comment_table(ForumTables(spark, base))
    return ops.author_post_counts(comments)


# ------------------------------------------------------------------ reference SQL (DuckDB)

# Tree nodes and a recursive walk down from every top-level comment.
TREE_CTES = COMMENT_TABLE_CTES + """,
nodes AS (
  SELECT comment_id, post_id, author, coalesce(parent_id = 't3_' || post_id, false) AS is_top,
         CASE WHEN starts_with(parent_id, 't1_') THEN substr(parent_id, 4) ELSE parent_id END AS pkey
  FROM comments),
edges AS (
  SELECT n.comment_id, n.post_id, n.author, p.comment_id AS parent_comment_id
  FROM nodes n JOIN nodes p ON p.comment_id = n.pkey AND p.post_id = n.post_id
  WHERE NOT n.is_top),
walk AS (
  WITH RECURSIVE w(comment_id, post_id, root_id, root_author, depth) AS (
    SELECT comment_id, post_id, comment_id, author, 0 FROM nodes WHERE is_top
    UNION ALL
    SELECT e.comment_id, e.post_id, w.root_id, w.root_author, w.depth + 1
    FROM w JOIN edges e ON e.parent_comment_id = w.comment_id AND e.post_id = w.post_id)
  SELECT * FROM w),
stats AS (
  SELECT w.root_id AS comment_id,
         count(*) FILTER (WHERE w.depth = 1) AS network_comment_thread_top_level_count,
         max(w.depth) AS network_comment_thread_max_depth,
         count(*) FILTER (WHERE w.depth > 0) AS network_comment_thread_size,
         count(*) FILTER (WHERE w.depth > 0 AND n.author = w.root_author) AS network_user_thread_comment_count
  FROM walk w JOIN nodes n ON n.comment_id = w.comment_id GROUP BY w.root_id),
author_counts AS (
  SELECT post_id, author,
         count(*) FILTER (WHERE is_top) AS network_user_top_level_comment_count,
         count(*) AS network_user_total_comment_count
  FROM nodes WHERE author IS NOT NULL GROUP BY post_id, author),
network AS (
  SELECT n.comment_id, n.post_id,
         coalesce(a.network_user_top_level_comment_count, 0) AS network_user_top_level_comment_count,
         coalesce(s.network_user_thread_comment_count, 0) AS network_user_thread_comment_count,
         coalesce(a.network_user_total_comment_count, 0) AS network_user_total_comment_count,
         coalesce(s.network_comment_thread_top_level_count, 0) AS network_comment_thread_top_level_count,
         coalesce(s.network_comment_thread_max_depth, 0) AS network_comment_thread_max_depth,
         coalesce(s.network_comment_thread_size, 0) AS network_comment_thread_size
  FROM nodes n LEFT JOIN stats s ON s.comment_id = n.comment_id
  LEFT JOIN author_counts a ON a.post_id = n.post_id AND a.author = n.author
  WHERE n.is_top)
"""

# The same chain without the comment-table CTEs, for composing larger queries.
TREE_PART = TREE_CTES.removeprefix(COMMENT_TABLE_CTES)

# Counted replies between authors; the influence itself is the solution of a linear system.
AUTHOR_REPLIES_SQL = f"""WITH {TREE_CTES}
SELECT e.author, p.author AS answered, count(*) AS replies
FROM edges e JOIN nodes p ON p.comment_id = e.parent_comment_id AND p.post_id = e.post_id
WHERE e.author <> p.author AND e.author <> '[deleted]' AND p.author <> '[deleted]'
GROUP BY e.author, p.author
"""

COMMENT_ROOTS_SQL = f"""WITH {TREE_CTES}
SELECT n.comment_id, n.post_id, w.root_id, w.depth::BIGINT AS depth
FROM nodes n LEFT JOIN walk w ON w.comment_id = n.comment_id
"""

REPLIES_TO_SQL = f"WITH {TREE_CTES} SELECT parent_comment_id, comment_id, post_id FROM edges"

# Walk up from every comment; a cycle is cut by the node-count bound, keeping the
# shortest distance per pair.
THREAD_DESCENDANTS_SQL = f"""WITH {TREE_CTES},
up AS (
  WITH RECURSIVE u(descendant_id, ancestor_id, distance) AS (
    SELECT comment_id, parent_comment_id, 1 FROM edges
    UNION ALL
    SELECT u.descendant_id, e.parent_comment_id, u.distance + 1
    FROM u JOIN edges e ON e.comment_id = u.ancestor_id
    WHERE u.distance < (SELECT count(*) FROM nodes))
  SELECT * FROM u)
SELECT ancestor_id, descendant_id, min(distance)::BIGINT AS distance
FROM up WHERE ancestor_id <> descendant_id GROUP BY ancestor_id, descendant_id
"""

NETWORK_FEATURES_SQL = f"WITH {TREE_CTES} SELECT * FROM network"

THREAD_REPLY_COUNT_SQL = (f"WITH {TREE_CTES} "
                          "SELECT comment_id, network_comment_thread_top_level_count FROM network")
THREAD_MAX_DEPTH_SQL = (f"WITH {TREE_CTES} "
                        "SELECT comment_id, network_comment_thread_max_depth FROM network")
THREAD_SIZE_SQL = f"WITH {TREE_CTES} SELECT comment_id, network_comment_thread_size FROM network"
AUTHOR_THREAD_COUNT_SQL = (f"WITH {TREE_CTES} "
                           "SELECT comment_id, network_user_thread_comment_count FROM network")
AUTHOR_TOP_LEVEL_COUNT_SQL = f"WITH {TREE_CTES} SELECT * FROM author_counts"
AUTHOR_TOTAL_COUNT_SQL = (f"WITH {TREE_CTES} "
                          "SELECT post_id, author, network_user_total_comment_count FROM author_counts")

READ_THREADS_SQL = f"""WITH {TREE_CTES},
steps AS (
  SELECT e.comment_id, e.post_id, e.parent_comment_id, {{'at': c.comment_created_utc, 'id': c.comment_id}} AS step
  FROM edges e JOIN comments c ON c.comment_id = e.comment_id),
down AS (
  WITH RECURSIVE d(chosen_id, comment_id, distance, path) AS (
    SELECT c.comment_id, s.comment_id, 1, [s.step]
    FROM comments c JOIN steps s ON s.parent_comment_id = c.comment_id WHERE c.comment_removed_by_mods
    UNION ALL
    SELECT d.chosen_id, s.comment_id, d.distance + 1, list_append(d.path, s.step)
    FROM d JOIN steps s ON s.parent_comment_id = d.comment_id WHERE s.comment_id <> d.chosen_id)
  SELECT * FROM d WHERE comment_id <> chosen_id)
SELECT d.chosen_id, d.comment_id, d.distance::BIGINT AS distance,
       row_number() OVER (PARTITION BY d.chosen_id ORDER BY d.path) AS position, c.author, c.body
FROM down d JOIN comments c ON c.comment_id = d.comment_id
"""
