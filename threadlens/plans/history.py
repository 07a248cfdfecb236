"""Author-history jobs: user table, history summaries and community features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadlens.operators import history as ops
from threadlens.operators import storage
from threadlens.operators.common import materialize
from threadlens.plans.ingest import COMMENT_TABLE_CTES, _epoch_ts, comment_table
from threadlens.schemas import CATEGORY_PREFIXES, COMMUNITY_COLUMNS, USERS
from threadlens.session import work_path
from threadlens.sources import ForumTables


def user_table(tables: ForumTables, comments: DataFrame | None = None,
               history: DataFrame | None = None) -> DataFrame:
    """The 11-column user table for the authors of a snapshot's comment table (lazy)."""
    comments = comment_table(tables) if comments is None else comments
    return ops.build_users(comments, tables.profiles, tables.activity, history)


def build_users(spark: SparkSession, base: str) -> DataFrame:
    """Build the user table, write it to the shared folder, check its key and return it
    as read back."""
    users = user_table(ForumTables(spark, base))
    path = work_path(spark, "user_table", unique=True)
    storage.write_table(users, path)
    written = storage.read_with_schema(spark, path, USERS)
    storage.assert_unique(written, "author", "user table")
    return written


def user_profiles(spark: SparkSession, base: str) -> DataFrame:
    """Profile fields of every comment author that has a profile; other authors (failed
    lookups) give no row."""
    tables = ForumTables(spark, base)
    return ops.user_authors(comment_table(tables), tables.profiles)


def post_history(spark: SparkSession, base: str) -> DataFrame:
    """Per author and community as written: posts and their summed score."""
    return ops.post_history(ForumTables(spark, base).activity)


def comment_history(spark: SparkSession, base: str) -> DataFrame:
    """Per author and community as written: comments and the karma they earned."""
    return ops.comment_history(ForumTables(spark, base).activity)


def fold_map_keys(spark: SparkSession, base: str) -> DataFrame:
    """Per author and community, spellings differing in letter case summed."""
    return ops.fold_map_keys(ForumTables(spark, base).activity)


def load_categories(spark: SparkSession, base: str) -> DataFrame:
    """Normalised (category, community) pairs with how often each is listed."""
    return ops.load_categories(ForumTables(spark, base).categories)


def load_allowlist(spark: SparkSession, base: str) -> DataFrame:
    """Distinct known-spelling stems, blanks removed."""
    return ops.load_allowlist(ForumTables(spark, base).allowlist)


def _user_authors(tables: ForumTables) -> DataFrame:
    return ops.user_authors(comment_table(tables), tables.profiles).select("author")


def category_totals(spark: SparkSession, base: str) -> DataFrame:
    """Per author and political category: post and comment counts and karma."""
    tables = ForumTables(spark, base)
    return ops.category_totals(_user_authors(tables), tables.activity, tables.categories)


def user_features(spark: SparkSession, base: str) -> DataFrame:
    """The 20 community feature columns of every user."""
    tables = ForumTables(spark, base)
    return ops.user_features(_user_authors(tables), tables.activity, tables.categories)


def partisan_features(spark: SparkSession, base: str) -> DataFrame:
    """The 12 partisan community columns of every user."""
    return user_features(spark, base).select("author", *COMMUNITY_COLUMNS[:12])


def subreddit_features(spark: SparkSession, base: str) -> DataFrame:
    """The 8 columns for the communities politics and news of every user."""
    tables = ForumTables(spark, base)
    authors = materialize(_user_authors(tables))
    totals = ops.community_totals(tables.activity, authors, ops.named_communities(spark))
    return ops.community_columns_of(authors, totals, COMMUNITY_COLUMNS[12:])


def user_features_before_post(spark: SparkSession, base: str) -> DataFrame:
    """Per post and commenting author: history counts and community features as they stood
    when the post was created, so that a model learns nothing from later activity."""
    tables = ForumTables(spark, base)
    comments = materialize(comment_table(tables).select("post_id", "author"))
    authors = comments.join(ops.user_authors(comments, tables.profiles).select("author"), "author", "left_semi")
    return ops.history_before_posts(authors, tables.posts, tables.activity, tables.categories).select(
        "post_id", "author", "user_total_post_count", "user_total_comment_count", *COMMUNITY_COLUMNS)


def community_misinformation(spark: SparkSession, base: str) -> DataFrame:
    """Per community: how much misinformation and how many credible comments its members post."""
    tables = ForumTables(spark, base)
    comments = materialize(comment_table(tables).select("author", "score"))
    return ops.community_misinformation(comments, ops.user_authors(comments, tables.profiles), tables.activity)


def unique_post_subreddits(spark: SparkSession, base: str) -> DataFrame:
    """Every community key of the users' post maps, with its user count."""
    return ops.unique_map_keys(user_table(ForumTables(spark, base)), "subreddit_post_count")


def unique_comment_subreddits(spark: SparkSession, base: str) -> DataFrame:
    """Every community key of the users' comment maps, with its user count."""
    return ops.unique_map_keys(user_table(ForumTables(spark, base)), "subreddit_comment_count")


def load_post_frames(spark: SparkSession, base: str, before_utc: float = 1561939200.0) -> DataFrame:
    """User rows of the authors of the chosen posts (default: posts created in the first
    half of 2019), each once, with how many comments they wrote in those posts."""
    tables = ForumTables(spark, base)
    comments = comment_table(tables)
    chosen = tables.posts.where(F.col("created_utc") < F.lit(before_utc)).select("post_id")
    rows = storage.load_post_rows(comments, chosen)
    counts = rows.where(F.col("author").isNotNull()).groupBy("author").agg(
        F.count(F.lit(1)).alias("n_comments"))
    return user_table(tables, comments).join(counts, "author")


# ------------------------------------------------------------------ reference SQL (DuckDB)

_KARMA = "CASE WHEN kind = 'comment' AND score_hidden THEN 0 ELSE score END"
_CATEGORY = " ".join(f"WHEN '{k}' THEN '{v}'" for k, v in CATEGORY_PREFIXES.items())

HISTORY_CTES = f"""
items AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY item_id) AS rn FROM activity) WHERE rn = 1),
hist AS (SELECT author, kind, subreddit, count(*) AS n, sum({_KARMA})::BIGINT AS karma
         FROM items GROUP BY author, kind, subreddit),
hist_norm AS (SELECT author, kind, lower(trim(subreddit)) AS community, count(*) AS n,
                     sum({_KARMA})::BIGINT AS karma
              FROM items GROUP BY author, kind, lower(trim(subreddit))),
cats AS (SELECT category, community, count(*) AS listed FROM (
           SELECT CASE category {_CATEGORY} END AS category, lower(trim(subreddit)) AS community
           FROM categories) WHERE category IS NOT NULL GROUP BY category, community),
feature_groups AS (SELECT * FROM cats UNION ALL SELECT 'politics', 'politics', 1
                   UNION ALL SELECT 'news', 'news', 1)
"""

USER_CTES = COMMENT_TABLE_CTES + "," + HISTORY_CTES + f""",
authors AS (SELECT DISTINCT author FROM comments WHERE author IS NOT NULL AND author <> ''),
uauthors AS (
  SELECT a.author, p.comment_karma AS user_total_comment_karma, p.link_karma AS user_total_post_karma,
         p.has_verified_email AS user_email_verified,
         {_epoch_ts('p.created_utc')} AS user_account_creation_utc
  FROM authors a JOIN profiles p ON p.name = a.author),
maps AS (
  SELECT author,
    map_from_entries(list({{'k': subreddit, 'v': n}}) FILTER (WHERE kind = 'comment')) AS scc,
    map_from_entries(list({{'k': subreddit, 'v': karma}}) FILTER (WHERE kind = 'comment')) AS sck,
    map_from_entries(list({{'k': subreddit, 'v': n}}) FILTER (WHERE kind = 'post')) AS spc,
    map_from_entries(list({{'k': subreddit, 'v': karma}}) FILTER (WHERE kind = 'post')) AS spk,
    sum(n) FILTER (WHERE kind = 'comment') AS tcc, sum(n) FILTER (WHERE kind = 'post') AS tpc
  FROM hist WHERE author IN (SELECT author FROM uauthors) GROUP BY author),
users AS (
  SELECT u.author,
    coalesce(m.scc, MAP {{}})::MAP(VARCHAR, BIGINT) AS subreddit_comment_count,
    coalesce(m.sck, MAP {{}})::MAP(VARCHAR, BIGINT) AS subreddit_comment_karma,
    coalesce(m.spc, MAP {{}})::MAP(VARCHAR, BIGINT) AS subreddit_post_count,
    coalesce(m.spk, MAP {{}})::MAP(VARCHAR, BIGINT) AS subreddit_post_karma,
    u.user_account_creation_utc, u.user_email_verified,
    coalesce(m.tcc, 0)::BIGINT AS user_total_comment_count, u.user_total_comment_karma,
    coalesce(m.tpc, 0)::BIGINT AS user_total_post_count, u.user_total_post_karma
  FROM uauthors u LEFT JOIN maps m ON m.author = u.author),
group_totals AS (
  SELECT h.author, g.category, h.kind, sum(h.n * g.listed)::BIGINT AS n,
         sum(h.karma * g.listed)::BIGINT AS karma
  FROM hist_norm h JOIN feature_groups g ON g.community = h.community
  WHERE h.author IN (SELECT author FROM users)
  GROUP BY h.author, g.category, h.kind)
"""

# The same chain without the comment-table CTEs, for composing larger queries.
USER_PART = USER_CTES.removeprefix(COMMENT_TABLE_CTES)


def _feature_select() -> str:
    parts = []
    for col in COMMUNITY_COLUMNS:
        prefix, rest = col.split("_subreddit_")
        kind, measure = rest.split("_")
        value = "n" if measure == "count" else "karma"
        parts.append(f"coalesce(sum({value}) FILTER (WHERE category = '{prefix}' AND kind = '{kind}'), 0)"
                     f"::BIGINT AS {col}")
    return ",\n  ".join(parts)


USER_FEATURES_CTE = f""",
features AS (
  SELECT u.author,
  {_feature_select()}
  FROM users u LEFT JOIN group_totals t ON t.author = u.author GROUP BY u.author)
"""

BUILD_USERS_SQL = f"WITH {USER_CTES} SELECT * FROM users"

POST_HISTORY_SQL = f"""WITH {HISTORY_CTES}
SELECT author, subreddit, n AS post_count, karma AS post_karma FROM hist WHERE kind = 'post'
"""

COMMENT_HISTORY_SQL = f"""WITH {HISTORY_CTES}
SELECT author, subreddit, n AS comment_count, karma AS comment_karma FROM hist WHERE kind = 'comment'
"""

FOLD_MAP_KEYS_SQL = f"""WITH {HISTORY_CTES}
SELECT author, lower(subreddit) AS community,
  coalesce(sum(n) FILTER (WHERE kind = 'post'), 0)::BIGINT AS post_count,
  coalesce(sum(karma) FILTER (WHERE kind = 'post'), 0)::BIGINT AS post_karma,
  coalesce(sum(n) FILTER (WHERE kind = 'comment'), 0)::BIGINT AS comment_count,
  coalesce(sum(karma) FILTER (WHERE kind = 'comment'), 0)::BIGINT AS comment_karma
FROM hist GROUP BY author, lower(subreddit)
"""

LOAD_CATEGORIES_SQL = f"WITH {HISTORY_CTES} SELECT category, community, listed FROM cats"

USER_PROFILES_SQL = f"WITH {USER_CTES} SELECT * FROM uauthors"

LOAD_ALLOWLIST_SQL = "SELECT DISTINCT trim(stem) AS stem FROM allowlist WHERE trim(stem) <> ''"

CATEGORY_TOTALS_SQL = f"""WITH {USER_CTES}
SELECT u.author, c.category,
  coalesce(sum(t.n) FILTER (WHERE t.kind = 'post'), 0)::BIGINT AS post_count,
  coalesce(sum(t.karma) FILTER (WHERE t.kind = 'post'), 0)::BIGINT AS post_karma,
  coalesce(sum(t.n) FILTER (WHERE t.kind = 'comment'), 0)::BIGINT AS comment_count,
  coalesce(sum(t.karma) FILTER (WHERE t.kind = 'comment'), 0)::BIGINT AS comment_karma
FROM users u CROSS JOIN (VALUES ('left'), ('right'), ('center')) c(category)
LEFT JOIN group_totals t ON t.author = u.author AND t.category = c.category
GROUP BY u.author, c.category
"""

USER_FEATURES_SQL = f"WITH {USER_CTES}{USER_FEATURES_CTE} SELECT * FROM features"
PARTISAN_FEATURES_SQL = (f"WITH {USER_CTES}{USER_FEATURES_CTE} SELECT author, "
                         + ", ".join(COMMUNITY_COLUMNS[:12]) + " FROM features")
SUBREDDIT_FEATURES_SQL = (f"WITH {USER_CTES}{USER_FEATURES_CTE} SELECT author, "
                          + ", ".join(COMMUNITY_COLUMNS[12:]) + " FROM features")

UNIQUE_POST_SUBREDDITS_SQL = f"""WITH {USER_CTES}
SELECT k AS subreddit, count(DISTINCT author) AS users
FROM (SELECT author, unnest(map_keys(subreddit_post_count)) AS k FROM users) GROUP BY k
"""

UNIQUE_COMMENT_SUBREDDITS_SQL = f"""WITH {USER_CTES}
SELECT k AS subreddit, count(DISTINCT author) AS users
FROM (SELECT author, unnest(map_keys(subreddit_comment_count)) AS k FROM users) GROUP BY k
"""

LOAD_POST_FRAMES_SQL = f"""WITH {USER_CTES},
counts AS (
  SELECT author, count(*) AS n_comments FROM comments
  WHERE author IS NOT NULL AND post_id IN (SELECT post_id FROM posts WHERE created_utc < 1561939200)
  GROUP BY author)
SELECT u.*, c.n_comments FROM users u JOIN counts c ON c.author = u.author
"""

# Pairs each item with every later post of its author, which only a small table allows.
USER_FEATURES_BEFORE_POST_SQL = f"""WITH {USER_CTES},
pairs AS (
  SELECT DISTINCT c.post_id, c.author, p.created_utc AS at
  FROM comments c JOIN posts p ON p.post_id = c.post_id WHERE c.author IN (SELECT name FROM profiles)),
earlier AS (
  SELECT p.post_id, i.author, i.kind, lower(trim(i.subreddit)) AS community,
         CASE WHEN i.kind = 'comment' AND i.score_hidden THEN 0 ELSE i.score END AS karma
  FROM pairs p JOIN items i ON i.author = p.author AND i.created_utc < p.at),
counts AS (
  SELECT post_id, author, count(*) FILTER (WHERE kind = 'post') AS posts,
         count(*) FILTER (WHERE kind = 'comment') AS comments FROM earlier GROUP BY post_id, author),
before AS (
  SELECT e.post_id, e.author, g.category, e.kind, sum(g.listed) AS n, sum(g.listed * e.karma) AS karma
  FROM earlier e JOIN feature_groups g ON g.community = e.community GROUP BY ALL)
SELECT p.post_id, p.author, coalesce(any_value(c.posts), 0)::BIGINT AS user_total_post_count,
       coalesce(any_value(c.comments), 0)::BIGINT AS user_total_comment_count,
  {_feature_select()}
FROM pairs p LEFT JOIN counts c ON c.post_id = p.post_id AND c.author = p.author
LEFT JOIN before b ON b.post_id = p.post_id AND b.author = p.author
GROUP BY p.post_id, p.author
"""

COMMUNITY_MISINFORMATION_SQL = f"""WITH {USER_CTES},
written AS (
  SELECT author, count(*) FILTER (WHERE score < -10) AS bad, count(*) FILTER (WHERE score > 30) AS good
  FROM comments WHERE (score < -10 OR score > 30) AND author IN (SELECT author FROM users) GROUP BY author),
members AS (SELECT DISTINCT author, lower(trim(subreddit)) AS community FROM activity)
SELECT community, count(*) AS authors, sum(bad)::BIGINT AS misinformation, sum(good)::BIGINT AS credible
FROM members JOIN written USING (author) GROUP BY community
"""
