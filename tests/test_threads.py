import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_same
from threadlens.operators import threads as ops
from threadlens.plans import threads as jobs

CASES = [
    ("comment_roots", jobs.comment_roots, jobs.COMMENT_ROOTS_SQL),
    ("replies_to", jobs.replies_to, jobs.REPLIES_TO_SQL),
    ("thread_descendants", jobs.thread_descendants, jobs.THREAD_DESCENDANTS_SQL),
    ("network_features", jobs.network_features, jobs.NETWORK_FEATURES_SQL),
    ("thread_reply_count", jobs.thread_reply_count, jobs.THREAD_REPLY_COUNT_SQL),
    ("thread_max_depth", jobs.thread_max_depth, jobs.THREAD_MAX_DEPTH_SQL),
    ("thread_size", jobs.thread_size, jobs.THREAD_SIZE_SQL),
    ("author_thread_count", jobs.author_thread_count, jobs.AUTHOR_THREAD_COUNT_SQL),
    ("author_top_level_count", jobs.author_top_level_count, jobs.AUTHOR_TOP_LEVEL_COUNT_SQL),
    ("author_total_count", jobs.author_total_count, jobs.AUTHOR_TOTAL_COUNT_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql_on_odd_rows(spark, odd_dir, name, job, sql):
    assert_same(job(spark, odd_dir), odd_dir, sql)


@pytest.mark.parametrize("name,job,sql", CASES[:4], ids=[c[0] for c in CASES[:4]])
def test_matches_sql_at_scale(spark, sf001, name, job, sql):
    assert_same(job(spark, sf001), sf001, sql)


def _comments(spark, rows):
    """Hand-made comment rows: (comment_id, post_id, author, parent_id)."""
    return spark.createDataFrame(rows, "comment_id string, post_id string, author string, parent_id string")


def _tree_rows():
    # Three threads of post p1, an author without profile and an orphan (parent zz absent).
    return [
        ("a1", "p1", "ann", "t3_p1"), ("a2", "p1", "bob", "t1_a1"), ("a3", "p1", "ann", "t1_a2"),
        ("a4", "p1", "cy", "t1_a1"), ("a5", "p1", "bob", "t1_a4"),
        ("b1", "p1", "bob", "t3_p1"), ("b2", "p1", "ann", "t1_b1"), ("b3", "p1", "cy", "t1_b2"),
        ("c1", "p1", "ann", "t3_p1"), ("d1", "p1", "gone", "t3_p1"), ("x1", "p1", "ann", "t1_zz"),
        # Second post: ids that contain one another must not match; a cycle of two.
        ("ab", "p2", "ann", "t3_p2"), ("abc", "p2", "bob", "t1_ab"), ("q1", "p2", "cy", "t1_q2"),
        ("q2", "p2", "cy", "t1_q1"), ("r1", "p2", "cy", "t1_q1"),
        # A reply pointing at a comment of another post is an orphan.
        ("y1", "p2", "cy", "t1_a1"),
    ]


def test_hand_derived_network_features(spark):
    comments = _comments(spark, _tree_rows())
    nodes = ops.tree_nodes(comments)
    feats = {r.comment_id: r for r in ops.network_features(comments, ops.resolve_roots(nodes)).collect()}
    expect = {  # replies, depth, size, author-in-thread, author top-level, author total
        "a1": (2, 2, 4, 1, 2, 5), "b1": (1, 2, 2, 0, 1, 3), "c1": (0, 0, 0, 0, 2, 5),
        "d1": (0, 0, 0, 0, 1, 1), "ab": (1, 1, 1, 0, 1, 1),
    }
    for cid, (rep, depth, size, own, top, total) in expect.items():
        r = feats[cid]
        assert (r.network_comment_thread_top_level_count, r.network_comment_thread_max_depth,
                r.network_comment_thread_size, r.network_user_thread_comment_count,
                r.network_user_top_level_comment_count, r.network_user_total_comment_count) == \
            (rep, depth, size, own, top, total), cid
    assert set(feats) == {"a1", "b1", "c1", "d1", "ab"}


def test_roots_cover_every_comment(spark):
    comments = _comments(spark, _tree_rows())
    roots = {r.comment_id: (r.root_id, r.depth)
             for r in ops.resolve_roots(ops.tree_nodes(comments)).collect()}
    assert len(roots) == len(_tree_rows())
    assert roots["a3"] == ("a1", 2) and roots["a5"] == ("a1", 2) and roots["b3"] == ("b1", 2)
    assert roots["abc"] == ("ab", 1)
    for orphan in ("x1", "q1", "q2", "r1", "y1"):
        assert roots[orphan] == (None, None), orphan


def test_deep_chain_and_cycle_pairs(spark):
    depth = 150
    rows = [("n0", "p", "u", "t3_p")] + [(f"n{i}", "p", "u", f"t1_n{i - 1}") for i in range(1, depth + 1)]
    rows += [("q1", "p", "u", "t1_q2"), ("q2", "p", "u", "t1_q1"), ("r1", "p", "u", "t1_q1")]
    nodes = ops.tree_nodes(_comments(spark, rows))
    roots = {r.comment_id: (r.root_id, r.depth) for r in ops.resolve_roots(nodes).collect()}
    assert roots[f"n{depth}"] == ("n0", depth)
    pairs = ops.ancestor_pairs(nodes)
    got = {(r.ancestor_id, r.descendant_id): r.distance for r in pairs.collect()}
    assert len([k for k in got if k[1].startswith("n")]) == depth * (depth + 1) // 2
    assert got[("n0", f"n{depth}")] == depth
    assert got[("q2", "q1")] == 1 and got[("q1", "q2")] == 1
    assert got[("q1", "r1")] == 1 and got[("q2", "r1")] == 2
    assert ("q1", "q1") not in got


def test_empty_table(spark):
    comments = _comments(spark, [])
    nodes = ops.tree_nodes(comments)
    assert ops.resolve_roots(nodes).count() == 0
    assert ops.ancestor_pairs(nodes).count() == 0
    assert ops.network_features(comments, ops.resolve_roots(nodes)).count() == 0


def test_result_independent_of_partitioning(spark):
    comments = _comments(spark, _tree_rows())
    a = ops.resolve_roots(ops.tree_nodes(comments)).orderBy("comment_id").collect()
    b = ops.resolve_roots(ops.tree_nodes(comments.repartition(7, F.rand(3)))).orderBy("comment_id").collect()
    assert a == b


def _random_forest(seed: int, n: int = 160):
    """Made-up reply rows for the test: random parents, missing parents, cycles, ids that
    repeat across posts, and one long chain."""
    import random
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        post = rnd.choice(["p1", "p2"])
        cid = f"c{i}"
        roll = rnd.random()
        if roll < 0.25 or i == 0:
            parent = f"t3_{post}"
        elif roll < 0.30:
            parent = f"t1_gone{i}"
        elif roll < 0.33:
            parent = f"t3_other"
        else:
            parent = f"t1_c{rnd.randrange(n)}"
        rows.append((cid, post, rnd.choice(["ann", "bob", None]), parent))
    rows.append(("x1", "p3", "cy", "t1_x2"))
    rows.append(("x2", "p3", "cy", "t1_x1"))
    rows.append(("d0", "p4", "dee", "t3_p4"))
    rows += [(f"d{k}", "p4", "dee", f"t1_d{k - 1}") for k in range(1, 300)]
    return rows


def _walk(rows):
    """Roots, depths and ancestor pairs by following parents one step at a time."""
    by_key = {(cid, post): (parent, post) for cid, post, _, parent in rows}
    roots, pairs = {}, {}
    for cid, post, _, parent in rows:
        seen, node, dist, root = {cid}, (cid, post), 0, None
        while True:
            p, post_ = by_key[node]
            if p == f"t3_{post_}":
                root = node[0]
                break
            key = (p[3:] if p.startswith("t1_") else p, post_)
            if key not in by_key or key[0] in seen:
                break
            seen.add(key[0])
            dist += 1
            pairs.setdefault((key[0], cid), dist)
            node = key
        roots[cid] = (root, dist if root is not None else None)
    return roots, pairs


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_random_forests_match_a_plain_walk(spark, seed):
    rows = _random_forest(seed)
    roots, pairs = _walk(rows)
    for parts in (1, 5):
        comments = _comments(spark, rows).repartition(parts)
        nodes = ops.tree_nodes(comments)
        got = {r.comment_id: (r.root_id, r.depth) for r in ops.resolve_roots(nodes).collect()}
        assert got == roots
        got_pairs = {(r.ancestor_id, r.descendant_id): r.distance
                     for r in ops.ancestor_pairs(nodes).collect()}
        assert got_pairs == pairs
    orphans = sum(1 for root, _ in roots.values() if root is None)
    assert orphans + sum(1 for root, _ in roots.values() if root is not None) == len(rows)
    assert max(d for _, d in roots.values() if d is not None) == 299
