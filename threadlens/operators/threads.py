"""Reply trees: parents, roots, depths, ancestor pairs and thread statistics.

A comment is top-level when its ``parent_id`` is ``t3_`` + its own post id. Otherwise its
parent is the comment of the same post whose id is ``parent_id`` without the ``t1_``
prefix (exact match, so ids that merely contain one another never match). A comment
whose chain of parents reaches a missing comment, or runs into a cycle, has no root: it
is an orphan.

Roots are resolved for all comments at once by pointer doubling: every comment keeps a
pointer up the tree and the distance to it, and each round replaces the pointer by the
pointer's pointer, so a thread of depth d is resolved in about log2(d) rounds no matter
how many threads or posts there are. Each round is one distributed join on the pointer.
Only the rows still open are carried to the next round and checkpointed to the shared
folder (finished rows stay in the checkpoint where they were first written, so each row
is written about once in total); lineage stays short and a lost executor only recomputes
one round. No post or thread is ever gathered into one task.

Ancestor pairs use the same doubling on lists: each comment carries the first 2^k
ancestors of its chain and appends the list of the last one, so the total work is
proportional to the number of pairs produced.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadlens.operators.common import BROADCAST_ROW_LIMIT
from threadlens.operators.evaluation import ordered_running_sum
from threadlens.operators.ingest import top_level_mask
from threadlens.session import checkpoint_dir

OPEN, DONE, ORPHAN, CYCLIC = 0, 1, 2, 3


def _parent_key(parent_id: str = "parent_id"):
    """``parent_id`` without its ``t1_`` prefix (unchanged when it has none)."""
    c = F.col(parent_id)
    return F.when(c.startswith("t1_"), F.substring(c, 4, 1 << 30)).otherwise(c)


def tree_nodes(comments: DataFrame, *carry: str) -> DataFrame:
    """One row per comment: ids, author, whether it is top-level and, for a reply, the id
    of its parent when that parent is a comment of the same post (else NULL). ``carry`` names
    further columns to keep."""
    base = comments.select("comment_id", "post_id", "author", *carry, top_level_mask().alias("is_top"),
                           _parent_key().alias("parent_key"))
    present = comments.select(F.col("comment_id").alias("parent_key"), "post_id",
                              F.lit(True).alias("parent_present"))
    linked = base.join(present, ["parent_key", "post_id"], "left")
    parent = F.when(~F.col("is_top") & F.col("parent_present").isNotNull(), F.col("parent_key"))
    return linked.select("comment_id", "post_id", "author", *carry, "is_top", parent.alias("parent_comment_id"))


def replies_to(nodes: DataFrame) -> DataFrame:
    """Direct (parent, child) pairs within a post."""
    return (nodes.where(F.col("parent_comment_id").isNotNull())
            .select("parent_comment_id", "comment_id", "post_id"))


def _max_rounds(nodes: DataFrame) -> int:
    n = max(nodes.count(), 1)
    return int(math.ceil(math.log2(n))) + 2


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def _cut(df: DataFrame) -> DataFrame:
    """Materialise an iteration's state to the shared checkpoint folder."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def _few(active: DataFrame, rows: int) -> DataFrame:
    """The rows to follow, broadcast while they are few: all others then stay where they are."""
    return F.broadcast(active) if rows <= BROADCAST_ROW_LIMIT // 10 else active


def resolve_roots(nodes: DataFrame) -> DataFrame:
    """Root and depth of every comment by pointer doubling.

    Output: comment_id, post_id, author, root_id, root_author, depth; root_id and depth
    are NULL for orphans (a missing ancestor or a cycle). Law: roots + their descendants
    + orphans = all comments.
    """
    rounds = _max_rounds(nodes)
    state = nodes.select(
        F.col("comment_id").alias("node"), "post_id", "author",
        F.when(F.col("is_top"), F.col("comment_id")).otherwise(F.col("parent_comment_id")).alias("ptr"),
        F.when(F.col("is_top"), F.lit(0)).otherwise(F.lit(1)).cast("bigint").alias("dist"),
        F.when(F.col("is_top"), F.col("comment_id")).alias("root"),
        F.when(F.col("is_top"), F.col("author")).alias("root_author"),
        F.when(F.col("is_top"), F.lit(DONE))
         .when(F.col("parent_comment_id").isNotNull(), F.lit(OPEN))
         .otherwise(F.lit(ORPHAN)).alias("status"))
    state = _cut(state)
    finished, active = [state.where(F.col("status") != OPEN)], state.where(F.col("status") == OPEN)
    for _ in range(rounds):
        if active.limit(1).count() == 0:
            break
        current = _union([*finished, active])
        target = current.select(F.col("node").alias("t_node"), F.col("ptr").alias("t_ptr"),
                                F.col("dist").alias("t_dist"), F.col("root").alias("t_root"),
                                F.col("root_author").alias("t_root_author"),
                                F.col("status").alias("t_status"))
        opened = active.join(target, F.col("ptr") == F.col("t_node"), "left")
        t_status = F.coalesce(F.col("t_status"), F.lit(ORPHAN))
        stepped = _cut(opened.select(
            "node", "post_id", "author",
            F.when(t_status == OPEN, F.col("t_ptr")).alias("ptr"),
            (F.col("dist") + F.col("t_dist")).alias("dist"),
            F.when(t_status == DONE, F.col("t_root")).alias("root"),
            F.when(t_status == DONE, F.col("t_root_author")).alias("root_author"),
            t_status.alias("status")))
        finished.append(stepped.where(F.col("status") != OPEN))
        active = stepped.where(F.col("status") == OPEN)
    state = _union([*finished, active])
    # Comments still open after enough rounds to cover any chain lead into a cycle.
    done = F.col("status") == DONE
    return state.select(
        F.col("node").alias("comment_id"), "post_id", "author",
        F.when(done, F.col("root")).alias("root_id"),
        F.when(done, F.col("root_author")).alias("root_author"),
        F.when(done, F.col("dist")).alias("depth"))


def comment_roots(roots: DataFrame) -> DataFrame:
    return roots.select("comment_id", "post_id", "root_id", "depth")


def ancestor_pairs(nodes: DataFrame) -> DataFrame:
    """Every (ancestor, descendant, distance >= 1) pair along parent chains, by doubling
    ancestor lists. Chains stop at a top-level comment or a missing parent; a chain that
    runs into a cycle lists each distinct ancestor once at its first (shortest)
    distance, and a comment is never its own descendant."""
    rounds = _max_rounds(nodes) + 1
    has_parent = F.col("parent_comment_id").isNotNull()
    state = nodes.select(
        F.col("comment_id").alias("node"),
        F.when(has_parent, F.array(F.col("parent_comment_id")))
         .otherwise(F.array().cast("array<string>")).alias("anc"),
        F.col("parent_comment_id").alias("ptr"),
        F.when(has_parent, F.lit(OPEN)).otherwise(F.lit(DONE)).alias("status"))
    state = _cut(state)
    finished, active = [state.where(F.col("status") != OPEN)], state.where(F.col("status") == OPEN)
    for _ in range(rounds):
        if active.limit(1).count() == 0:
            break
        current = _union([*finished, active])
        target = current.select(F.col("node").alias("t_node"), F.col("anc").alias("t_anc"),
                                F.col("ptr").alias("t_ptr"), F.col("status").alias("t_status"))
        opened = active.join(target, F.col("ptr") == F.col("t_node"), "left")
        grown = F.concat(F.col("anc"), F.coalesce(F.col("t_anc"), F.array().cast("array<string>")))
        repeats = (F.size(F.array_distinct(grown)) < F.size(grown)) | F.array_contains(grown, F.col("node"))
        t_status = F.coalesce(F.col("t_status"), F.lit(DONE))
        stepped = _cut(opened.select(
            "node", grown.alias("anc"), F.col("t_ptr").alias("ptr"),
            F.when(repeats | (t_status == CYCLIC), F.lit(CYCLIC))
             .when(t_status == DONE, F.lit(DONE)).otherwise(F.lit(OPEN)).alias("status")))
        finished.append(stepped.where(F.col("status") != OPEN))
        active = stepped.where(F.col("status") == OPEN)
    state = _union([*finished, active])
    # A list with repeats holds every distinct ancestor before its first repeat, at
    # positions equal to their distances; array_distinct keeps first occurrences.
    lists = state.select("node", F.array_distinct("anc").alias("anc"))
    pairs = lists.select("node", F.posexplode("anc").alias("pos", "ancestor_id"))
    return pairs.where(F.col("ancestor_id") != F.col("node")).select(
        "ancestor_id", F.col("node").alias("descendant_id"),
        (F.col("pos") + 1).cast("bigint").alias("distance"))


def threads_below(comments: DataFrame, chosen: DataFrame) -> DataFrame:
    """Every comment below each chosen one (``comment_id``), with its ``distance`` and its
    ``position`` in reading order: a comment's replies follow it before its next sibling, and
    siblings go by time, then id.

    The search starts from the chosen comments and takes all their replies in each round, so
    other threads are only looked at, never followed. A comment's place is the path that leads
    to it, and sorting the paths gives the reading order; the sort is spread over all tasks
    even for a single huge thread. A chosen comment in a cycle of parents is not below itself.
    """
    step = F.struct(F.col("comment_created_utc").alias("at"), F.col("comment_id").alias("id"))
    nodes = tree_nodes(comments, "comment_created_utc").where(F.col("parent_comment_id").isNotNull())
    replies = _cut(nodes.select(F.col("parent_comment_id").alias("parent"), F.col("comment_id").alias("reply"), step.alias("step")))
    frontier = (comments.select("comment_id").join(chosen.select("comment_id").distinct(), "comment_id", "left_semi")
                .select(F.col("comment_id").alias("chosen_id"), "comment_id", F.lit(0).cast("bigint").alias("distance"),
                        F.array().cast("array<struct<at: timestamp_ntz, id: string>>").alias("path")))
    levels = [_cut(frontier)]
    while rows := levels[-1].count():
        levels.append(_cut(
            _few(levels[-1], rows).join(replies, F.col("comment_id") == F.col("parent")).where(F.col("reply") != F.col("chosen_id"))
            .select("chosen_id", F.col("reply").alias("comment_id"), F.col("distance") + 1, F.concat("path", F.array("step")))
            .toDF("chosen_id", "comment_id", "distance", "path")))
    placed = ordered_running_sum(_union(levels).where("distance > 0"), ["chosen_id"], [F.col("path")], F.lit(0), "position")
    return placed.select("chosen_id", "comment_id", "distance", "position")


def thread_stats(roots: DataFrame) -> DataFrame:
    """Per root: direct replies, deepest level, thread size (root excluded) and replies
    written by the root's own author. A hash aggregate with partial aggregation, so a
    huge thread is pre-aggregated in every map task before its one shuffle row."""
    resolved = roots.where(F.col("root_id").isNotNull())
    return resolved.groupBy(F.col("root_id").alias("comment_id")).agg(
        F.count_if(F.col("depth") == 1).alias("network_comment_thread_top_level_count"),
        F.max("depth").alias("network_comment_thread_max_depth"),
        F.count_if(F.col("depth") > 0).alias("network_comment_thread_size"),
        F.count_if((F.col("depth") > 0) & (F.col("author") == F.col("root_author")))
         .alias("network_user_thread_comment_count"))


def author_post_counts(comments: DataFrame) -> DataFrame:
    """Per (post, author): the author's top-level comments and all comments in the post,
    orphans included. NULL authors have no row."""
    return (comments.where(F.col("author").isNotNull())
            .groupBy("post_id", "author").agg(
                F.count_if(top_level_mask()).alias("network_user_top_level_comment_count"),
                F.count(F.lit(1)).alias("network_user_total_comment_count")))


def network_features(comments: DataFrame, roots: DataFrame) -> DataFrame:
    """The six reply-network columns per top-level comment."""
    top = comments.where(top_level_mask()).select("comment_id", "post_id", "author")
    stats = thread_stats(roots)
    counts = author_post_counts(comments)
    joined = top.join(stats, "comment_id", "left").join(counts, ["post_id", "author"], "left")
    zero = F.lit(0).cast("bigint")
    return joined.select(
        "comment_id", "post_id",
        F.coalesce("network_user_top_level_comment_count", zero).alias("network_user_top_level_comment_count"),
        F.coalesce("network_user_thread_comment_count", zero).alias("network_user_thread_comment_count"),
        F.coalesce("network_user_total_comment_count", zero).alias("network_user_total_comment_count"),
        F.coalesce("network_comment_thread_top_level_count", zero).alias("network_comment_thread_top_level_count"),
        F.coalesce("network_comment_thread_max_depth", zero).alias("network_comment_thread_max_depth"),
        F.coalesce("network_comment_thread_size", zero).alias("network_comment_thread_size"))
