"""Dataset jobs: the 59-column feature dataset and the tables around its assembly.

``assemble`` is the shared core: it materialises the comment table and the user table
once (each is read by many branches), resolves reply trees, computes text, timing and
community features, and joins them into one row per top-level comment whose author has
a user row. The single-purpose jobs below reuse the same steps.
"""

from __future__ import annotations

import hashlib
import time
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadlens.operators import dataset as ops
from threadlens.operators import storage
from threadlens.operators import threads as tree_ops
from threadlens.operators.common import materialize
from threadlens.operators.history import history_by_community, user_authors
from threadlens.operators.history import user_features as community_features
from threadlens.operators.ingest import top_level_comments
from threadlens.plans.history import USER_FEATURES_CTE, USER_PART, user_table
from threadlens.plans.ingest import COMMENT_TABLE_CTES, comment_table
from threadlens.plans.text import TEXT_PART, text_table
from threadlens.plans.threads import TREE_PART
from threadlens.schemas import COMMENT_COLUMNS, COMMENTS, DATASET_ROWS, NETWORK_COLUMNS, TEXT_COLUMNS, USERS
from threadlens.session import folder_state, path_exists, qualified_path, shuffles_removed, subfolders, work_path
from threadlens.sources import ForumTables


@dataclass
class Assembly:
    """The intermediate tables of one dataset build."""
    tables: ForumTables
    comments: DataFrame
    users: DataFrame
    top: DataFrame
    comment_feats: DataFrame
    user_feats: DataFrame
    ages: DataFrame
    report: ops.MergeReport
    dataset: DataFrame


def comment_side(tables: ForumTables, comments: DataFrame) -> DataFrame:
    """The 16 comment-side columns for every top-level comment of ``comments``."""
    top = top_level_comments(comments)
    roots = tree_ops.resolve_roots(tree_ops.tree_nodes(comments))
    network = tree_ops.network_features(comments, roots)
    text = text_table(tables, top)
    delay = ops.comment_delay(top, tables.posts)
    return ops.comment_features(top, network, text, delay)


def assemble(spark: SparkSession, base: str, strict: bool = True) -> Assembly:
    """Build every piece of the dataset and join them, checking each join."""
    tables = ForumTables(spark, base)
    comments = materialize(comment_table(tables))
    # One pass over the history serves both the user maps and the community features.
    authors = user_authors(comments, tables.profiles).select("author")
    history = materialize(history_by_community(tables.activity).join(authors, "author", "left_semi"))
    users = materialize(user_table(tables, comments, history))
    top = top_level_comments(comments)
    comment_feats = materialize(comment_side(tables, comments))
    user_feats = materialize(community_features(users.select("author"), tables.activity, tables.categories,
                                                history=history))
    ages = ops.account_age(comments, tables.posts, tables.profiles)
    report = ops.MergeReport()
    dataset = ops.build_dataset(comments, users, user_feats, comment_feats, ages, report, strict)
    return Assembly(tables, comments, users, top, comment_feats, user_feats, ages, report, dataset)


INPUTS = ["posts", "comment_ids", "archive_comments", "live_comments", "profiles", "activity", "categories",
          "allowlist", "word_list", "lexicon", "profane_terms"]


def _store_home(spark: SparkSession, base: str) -> str:
    return work_path(spark, "datasets", hashlib.md5(qualified_path(spark, base).encode()).hexdigest()[:16])


def _input_state(spark: SparkSession, base: str) -> str:
    states = [folder_state(spark, f"{base.rstrip('/')}/{name}.parquet") for name in INPUTS]
    return hashlib.md5("|".join(states).encode()).hexdigest()[:16]


def _stored(spark: SparkSession, base: str, state: str = "") -> str | None:
    """Folder of the newest complete build from the tables at ``base``, if there is one;
    given their ``state``, only of one built from them as they are now."""
    home = _store_home(spark, base)
    builds = [f"{home}/{name}" for name in subfolders(spark, home) if name.endswith(state)]
    return next((path for path in reversed(builds) if path_exists(spark, f"{path}/users/_SUCCESS")), None)


def _build(spark: SparkSession, base: str) -> str:
    """Build and store the dataset, partitioned by post, with the comment and user tables it
    was made from; returns their folder. History maps are stored with the users only: repeated
    for every comment, they would outgrow all other data."""
    state = _input_state(spark, base)
    path = f"{_store_home(spark, base)}/{time.time_ns():020d}-{uuid.uuid4().hex[:8]}-{state}"
    with shuffles_removed(spark):
        built = assemble(spark, base)
        storage.write_partitioned(built.comments, f"{path}/comments")
        storage.write_partitioned(built.dataset, f"{path}/dataset")
        storage.write_table(built.users, f"{path}/users")  # last: its mark of success stands for all three
        storage.assert_unique(_stored_rows(spark, path), "comment_id", "dataset")
    return path


def _stored_rows(spark: SparkSession, path: str) -> DataFrame:
    return storage.read_with_schema(spark, f"{path}/dataset", DATASET_ROWS)


def _whole(spark: SparkSession, path: str, rows: DataFrame) -> DataFrame:
    """Dataset rows from the build at ``path`` with their authors' history maps."""
    return ops.attach_history_maps(rows, storage.read_with_schema(spark, f"{path}/users", USERS))


def build_dataset(spark: SparkSession, base: str) -> DataFrame:
    """The 59-column feature dataset. It is stored partitioned by post, with the comment and
    user tables it was made from, and read back."""
    path = _build(spark, base)
    return _whole(spark, path, _stored_rows(spark, path))


def dataset_table(spark: SparkSession, base: str) -> DataFrame:
    """The stored dataset of the tables at ``base``; built first if there is none, or if the
    tables have changed since."""
    path = _stored(spark, base, _input_state(spark, base))
    return _whole(spark, path, _stored_rows(spark, path)) if path else build_dataset(spark, base)


def _current(spark: SparkSession, base: str) -> str:
    return _stored(spark, base, _input_state(spark, base)) or _build(spark, base)


def dataset_rows(spark: SparkSession, base: str) -> DataFrame:
    """``dataset_table`` without the history maps, for jobs that do not need them."""
    return _stored_rows(spark, _current(spark, base))


def stored_posts(spark: SparkSession, base: str, chosen: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Dataset rows, comments and user rows of the chosen posts (``post_id``), as last stored,
    whatever has happened to the raw tables since. Only the partitions of these posts are
    read. Ids match exactly; repeated and unknown ones change nothing."""
    path = _stored(spark, base) or _build(spark, base)
    dataset, comments = (storage.load_post_rows(storage.read_with_schema(spark, f"{path}/{name}", schema), chosen)
                         for name, schema in (("dataset", DATASET_ROWS), ("comments", COMMENTS)))
    users = storage.read_with_schema(spark, f"{path}/users", USERS).join(comments.select("author"), "author", "left_semi")
    return _whole(spark, path, dataset), comments.select(*COMMENT_COLUMNS), users


def load_stored_posts(spark: SparkSession, base: str, before_utc: float = 1561939200.0) -> DataFrame:
    """The stored dataset rows of posts created before a time (by default July 2019)."""
    chosen = ForumTables(spark, base).posts.where(F.col("created_utc") < F.lit(before_utc))
    return stored_posts(spark, base, chosen)[0]


def check_merge(spark: SparkSession, base: str) -> DataFrame:
    """One row per checked join: rows before and after and duplicated column names. The
    strict check raises on a changed count or a duplicated name."""
    built = assemble(spark, base, strict=True)
    return built.report.to_frame(spark)


def comment_delay(spark: SparkSession, base: str) -> DataFrame:
    """Seconds from each post's creation to each of its comments."""
    tables = ForumTables(spark, base)
    return ops.comment_delay(comment_table(tables), tables.posts)


def account_age(spark: SparkSession, base: str) -> DataFrame:
    """Per post and author: account age in seconds when the post was created."""
    tables = ForumTables(spark, base)
    return ops.account_age(comment_table(tables), tables.posts, tables.profiles)


def comment_features(spark: SparkSession, base: str) -> DataFrame:
    """The 16 comment-side feature columns of every top-level comment."""
    tables = ForumTables(spark, base)
    comments = materialize(comment_table(tables))
    return comment_side(tables, comments)


def _comments_and_users(spark: SparkSession, base: str) -> tuple[DataFrame, DataFrame]:
    tables = ForumTables(spark, base)
    comments = materialize(comment_table(tables))
    return comments, user_table(tables, comments)


def missing_users(spark: SparkSession, base: str) -> DataFrame:
    """Authors of top-level comments without a user row."""
    comments, users = _comments_and_users(spark, base)
    return ops.missing_users(comments, users)


def drop_missing_users(spark: SparkSession, base: str) -> DataFrame:
    """Top-level comments whose author has a user row."""
    comments, users = _comments_and_users(spark, base)
    return ops.drop_missing_users(comments, users)


def join_comment_user(spark: SparkSession, base: str) -> DataFrame:
    """Kept top-level comments with their author's user row."""
    comments, users = _comments_and_users(spark, base)
    return ops.join_comment_user(ops.drop_missing_users(comments, users), users)


def attach_user_features(spark: SparkSession, base: str) -> DataFrame:
    """Every user row with its author's 20 community features (a checked many-to-one join)."""
    tables = ForumTables(spark, base)
    comments = materialize(comment_table(tables))
    users = materialize(user_table(tables, comments))
    feats = community_features(users.select("author"), tables.activity, tables.categories)
    return ops.MergeReport().check_join("users_features", users, feats, "author")


def attach_comment_features(spark: SparkSession, base: str) -> DataFrame:
    """Every top-level comment with its 16 comment-side features (a checked join)."""
    tables = ForumTables(spark, base)
    comments = materialize(comment_table(tables))
    top = top_level_comments(comments)
    feats = comment_side(tables, comments)
    joined = ops.MergeReport().check_join("comments_features", top, feats, "comment_id")
    return joined.select(*COMMENT_COLUMNS, *[c for c in joined.columns if c not in COMMENT_COLUMNS])


def weak_labels(spark: SparkSession, base: str) -> DataFrame:
    """Dataset comments labelled by vote score."""
    return ops.weak_labels(dataset_rows(spark, base)).select(
        "comment_id", "post_id", "score", "misinformation")


def combine_datasets(spark: SparkSession, base: str) -> DataFrame:
    """The training table stacked from its two classes: heavily downvoted comments
    (label 1) and well upvoted ones (label 0), all 59 columns plus the label."""
    path = _current(spark, base)
    labelled = ops.weak_labels(_stored_rows(spark, path))
    return _whole(spark, path, ops.combine_datasets(labelled.where(F.col("misinformation") == 1),
                                                    labelled.where(F.col("misinformation") == 0)))


def post_label_summary(spark: SparkSession, base: str) -> DataFrame:
    """Per post: comments, top-level comments, dataset rows by class and hidden scores."""
    tables = ForumTables(spark, base)
    dataset = dataset_rows(spark, base)
    comments = comment_table(tables)
    return ops.post_label_summary(comments, dataset)


# ------------------------------------------------------------------ reference SQL (DuckDB)

def _cols(alias: str, names: list[str]) -> str:
    return ", ".join(f"{alias}.{n}" for n in names)


DATASET_CTES = (COMMENT_TABLE_CTES + TREE_PART + USER_PART + USER_FEATURES_CTE + TEXT_PART + f""",
delay AS (
  SELECT c.comment_id,
         epoch_us(c.comment_created_utc) / 1000000.0 - p.created_utc AS post_comment_timedelta_seconds
  FROM comments c LEFT JOIN posts p ON p.post_id = c.post_id),
ages AS (
  SELECT DISTINCT c.post_id, c.author, p.created_utc - r.created_utc AS user_account_age_seconds
  FROM comments c JOIN posts p ON p.post_id = c.post_id JOIN profiles r ON r.name = c.author),
top AS (SELECT * FROM comments WHERE parent_id = 't3_' || post_id),
comment_side AS (
  SELECT t.comment_id, {_cols('n', NETWORK_COLUMNS)}, {_cols('x', TEXT_COLUMNS)},
         d.post_comment_timedelta_seconds
  FROM top t LEFT JOIN network n ON n.comment_id = t.comment_id
  LEFT JOIN text_all x ON x.comment_id = t.comment_id
  LEFT JOIN delay d ON d.comment_id = t.comment_id),
dataset AS (
  SELECT {_cols('t', COMMENT_COLUMNS)},
         u.* EXCLUDE (author),
         s.* EXCLUDE (comment_id, post_comment_timedelta_seconds),
         s.post_comment_timedelta_seconds, a.user_account_age_seconds,
         f.* EXCLUDE (author)
  FROM top t JOIN users u ON u.author = t.author
  JOIN comment_side s ON s.comment_id = t.comment_id
  JOIN features f ON f.author = t.author
  LEFT JOIN ages a ON a.post_id = t.post_id AND a.author = t.author)
""")

BUILD_DATASET_SQL = f"WITH {DATASET_CTES} SELECT * FROM dataset"

COMMENT_DELAY_SQL = f"WITH {DATASET_CTES} SELECT * FROM delay"

ACCOUNT_AGE_SQL = f"WITH {DATASET_CTES} SELECT * FROM ages"

COMMENT_FEATURES_SQL = f"WITH {DATASET_CTES} SELECT * FROM comment_side"

MISSING_USERS_SQL = f"""WITH {DATASET_CTES}
SELECT author, count(*) AS comments FROM top
WHERE author IS NOT NULL AND author <> '' AND author NOT IN (SELECT author FROM users)
GROUP BY author
"""

DROP_MISSING_USERS_SQL = f"""WITH {DATASET_CTES}
SELECT * FROM top WHERE author IN (SELECT author FROM users)
"""

JOIN_COMMENT_USER_SQL = f"""WITH {DATASET_CTES}
SELECT t.*, u.* EXCLUDE (author) FROM top t JOIN users u ON u.author = t.author
"""

CHECK_MERGE_SQL = f"""WITH {DATASET_CTES}
SELECT 'users_features' AS stage, (SELECT count(*) FROM users) AS rows_before,
       (SELECT count(*) FROM users u LEFT JOIN features f ON f.author = u.author) AS rows_after,
       []::VARCHAR[] AS duplicate_columns
UNION ALL
SELECT 'comments_features', (SELECT count(*) FROM top),
       (SELECT count(*) FROM top t LEFT JOIN comment_side s ON s.comment_id = t.comment_id), []::VARCHAR[]
UNION ALL
SELECT 'comments_users', (SELECT count(*) FROM top WHERE author IN (SELECT author FROM users)),
       (SELECT count(*) FROM top t JOIN users u ON u.author = t.author), []::VARCHAR[]
"""

ATTACH_USER_FEATURES_SQL = f"""WITH {DATASET_CTES}
SELECT u.*, f.* EXCLUDE (author) FROM users u LEFT JOIN features f ON f.author = u.author
"""

ATTACH_COMMENT_FEATURES_SQL = f"""WITH {DATASET_CTES}
SELECT t.*, s.* EXCLUDE (comment_id) FROM top t LEFT JOIN comment_side s ON s.comment_id = t.comment_id
"""

WEAK_LABELS_SQL = f"""WITH {DATASET_CTES}
SELECT comment_id, post_id, score,
       CAST(CASE WHEN score < -10 THEN 1 ELSE 0 END AS INTEGER) AS misinformation
FROM dataset WHERE score < -10 OR score > 30
"""

COMBINE_DATASETS_SQL = f"""WITH {DATASET_CTES}
SELECT *, 1::INTEGER AS misinformation FROM dataset WHERE score < -10
UNION ALL
SELECT *, 0::INTEGER AS misinformation FROM dataset WHERE score > 30
"""

POST_LABEL_SUMMARY_SQL = f"""WITH {DATASET_CTES},
per_data AS (
  SELECT post_id, count(*) AS in_dataset, count(*) FILTER (WHERE score < -10) AS label_1,
         count(*) FILTER (WHERE score > 30) AS label_0
  FROM dataset GROUP BY post_id)
SELECT c.post_id, count(*) AS comments,
       count(*) FILTER (WHERE c.parent_id = 't3_' || c.post_id) AS top_level,
       coalesce(any_value(d.in_dataset), 0) AS in_dataset,
       coalesce(any_value(d.label_1), 0) AS label_1,
       coalesce(any_value(d.label_0), 0) AS label_0,
       count(*) FILTER (WHERE c.score IS NULL) AS hidden
FROM comments c LEFT JOIN per_data d ON d.post_id = c.post_id
GROUP BY c.post_id
"""

LOAD_STORED_POSTS_SQL = f"""{BUILD_DATASET_SQL}
WHERE post_id IN (SELECT post_id FROM posts WHERE created_utc < 1561939200)
"""
