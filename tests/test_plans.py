"""Physical plans of the main jobs: no Cartesian products, no nested-loop joins and no
row-at-a-time Python UDFs over the fact tables."""

import pytest

from threadlens.operators import threads as tree_ops
from threadlens.operators.ingest import top_level_comments
from threadlens.plans.history import user_table
from threadlens.plans.ingest import comment_table
from threadlens.plans.text import text_table
from threadlens.sources import ForumTables

FORBIDDEN = ["CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _jobs(tables):
    comments = comment_table(tables)
    return {
        "comments": comments,
        "users": user_table(tables, comments),
        "text": text_table(tables, top_level_comments(comments)),
        "nodes": tree_ops.tree_nodes(comments),
        "author_counts": tree_ops.author_post_counts(comments),
    }


@pytest.mark.parametrize("name", ["comments", "users", "text", "nodes", "author_counts"])
def test_plan_shape(spark, sf0001, name):
    plan = _plan(_jobs(ForumTables(spark, sf0001))[name])
    for node in FORBIDDEN:
        assert node not in plan, f"{name} plan contains {node}"


def test_scans_read_only_needed_columns(spark, sf0001):
    plan = _jobs(ForumTables(spark, sf0001))["author_counts"]._jdf.queryExecution().executedPlan().toString()
    # The capture time picks the archived copy; awards and edit state are never read.
    assert "retrieved_utc" in plan
    assert "gilded" not in plan and "edited" not in plan
