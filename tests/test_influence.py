import numpy as np
import pytest

from tests.oracle import duck
from threadlens.operators import influence as ops
from threadlens.plans import threads as jobs


def exact(replies):
    """The exact solution by a dense linear system, from {(author, answered): replies}."""
    names = sorted({name for pair in replies for name in pair})
    at, n = {name: k for k, name in enumerate(names)}, len(names)
    passed = np.zeros((n, n))
    for (author, answered), count in replies.items():
        passed[at[answered], at[author]] += count
    written = passed.sum(axis=0)
    passed = np.where(written > 0, passed / np.where(written > 0, written, 1), 1 / n)
    return dict(zip(names, np.linalg.solve(np.eye(n) - 0.85 * passed, np.full(n, 0.15 / n))))


@pytest.mark.parametrize("size", ["odd_dir", "sf0001"])
def test_influence_equals_the_exact_solution(spark, request, size):
    base = request.getfixturevalue(size)
    replies = {(a, b): n for a, b, n in duck(base).execute(jobs.AUTHOR_REPLIES_SQL).fetchall()}
    found = {r.author: r for r in jobs.author_influence(spark, base).collect()}
    wanted = exact(replies)
    assert found.keys() == wanted.keys()
    for author, row in found.items():
        assert row.influence == pytest.approx(wanted[author], rel=1e-3)
        assert row.replies == sum(n for (_, b), n in replies.items() if b == author)
    assert sum(r.influence for r in found.values()) == pytest.approx(1)


def test_counted_replies_by_hand(spark):
    # Made-up comments: ann answers herself once, and one reply goes to a deleted author.
    rows = [("1", "p", "ann", None), ("2", "p", "bob", "1"), ("3", "p", "bob", "1"), ("4", "p", "ann", "1"),
            ("5", "p", "[deleted]", "1"), ("6", "p", "cat", "5"), ("7", "p", "Ann", "2"), ("8", "p", None, "2"), ("9", "p", "dan", "8")]
    nodes = spark.createDataFrame(rows, "comment_id string, post_id string, author string, parent_comment_id string")
    replies = ops.counted_replies(nodes)
    assert sorted(map(tuple, replies.collect())) == [("Ann", "bob", 1), ("bob", "ann", 2)]
    found = {r.author: (r.influence, r.replies) for r in ops.influence(replies).collect()}
    # Ann: y = 1, bob: 1.85, ann: 1 + 0.85 * 1.85 = 2.5725; together 5.4225.
    assert {a: r for a, (_, r) in found.items()} == {"Ann": 0, "bob": 1, "ann": 2}
    assert found["ann"][0] == pytest.approx(2.5725 / 5.4225, rel=1e-3)


def test_two_who_only_answer_each_other(spark):
    pairs = spark.createDataFrame([("a", "b", 3), ("b", "a", 1), ("c", "a", 1)], "author string, answered string, replies long")
    found = {r.author: r.influence for r in ops.influence(pairs).collect()}
    assert found == pytest.approx(exact({("a", "b"): 3, ("b", "a"): 1, ("c", "a"): 1}), rel=1e-3)


def test_nobody_replied(spark):
    assert ops.influence(spark.createDataFrame([], "author string, answered string, replies long")).count() == 0
