"""Who steers a discussion: authors ranked by the replies they draw."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadlens.operators.common import materialize

ROUNDS_PER_STEP = 4  # rounds planned together; their result is written once


def _known(author: str):
    return F.col(author).isNotNull() & (F.col(author) != "[deleted]")


def counted_replies(nodes: DataFrame) -> DataFrame:
    """``author``, ``answered`` and ``replies``: how often one author replied to another.

    ``nodes`` are those of ``threads.tree_nodes``. Replies to oneself and replies by or to
    authors who are unknown do not count.
    """
    known = nodes.where(_known("author"))
    parents = known.select(F.col("comment_id").alias("parent_comment_id"), "post_id", F.col("author").alias("answered"))
    return (known.join(parents, ["parent_comment_id", "post_id"])
            .where("author <> answered").groupBy("author", "answered").agg(F.count("*").alias("replies")))


def influence(replies: DataFrame, damping: float = 0.85, tolerance: float = 5e-4) -> DataFrame:
    """``author``, ``influence`` and ``replies`` received, for everyone in ``replies``.

    Every author passes ``damping`` of their influence on to those they replied to, by number
    of replies; who replied to nobody passes it to all alike. That last part and the rest are
    the same for everyone, so it is enough to solve y = 1 + damping * (what y passes on) and to
    scale y to a sum of 1. Starting from 1, y only grows, and once no value grows by more
    than ``tolerance`` in a round, none is further than that share from the exact solution.
    An empty table gives an empty result.
    """
    replies = materialize(replies)
    written = replies.groupBy("author").agg(F.sum("replies").alias("written"))
    links = materialize(replies.join(written, "author")
                        .select("author", "answered", (damping * F.col("replies") / F.col("written")).alias("share")))
    received = replies.groupBy(F.col("answered").alias("author")).agg(F.sum("replies").alias("replies"))
    silent = replies.select("author").distinct().join(received, "author", "left_anti").withColumn("replies", F.lit(0))
    authors = materialize(received.unionByName(silent).withColumn("y", F.lit(1.0)))
    growth = None
    while growth is None or growth > tolerance:
        step = authors
        for _ in range(ROUNDS_PER_STEP):
            passed = (links.join(step.select("author", "y"), "author")
                      .groupBy(F.col("answered").alias("author")).agg(F.sum(F.col("share") * F.col("y")).alias("passed")))
            step = step.select("author", "replies", F.col("y").alias("before")).join(passed, "author", "left").select(
                "author", "replies", (1 + F.coalesce("passed", F.lit(0.0))).alias("y"), "before")
        step = materialize(step)
        growth = step.agg(F.max(F.col("y") - F.col("before"))).first()[0] or 0.0
        authors = step.drop("before")
    total = authors.agg(F.sum("y")).first()[0] or 1.0
    return authors.select("author", (F.col("y") / total).alias("influence"), "replies")
