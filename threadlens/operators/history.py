"""Author history: per-community counts and karma, the user table and community features.

The ``activity`` table lists authors' past posts and comments; overlapping listings
repeat rows, so every item is counted once. History is reduced in two hash aggregates:
first to one row per item (spread by item id, so an account holding a large share of
all rows never lands in one task), then to one row per (author, kind, community) with
map-side partial aggregation. Everything downstream (maps, category totals, features)
works on that small long-form table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from threadlens.functions.core import epoch_to_timestamp, simple_lower, strip_ws
from threadlens.operators.common import bounded_broadcast, materialize
from threadlens.operators.ingest import valid_authors
from threadlens.schemas import CATEGORY_PREFIXES, COMMUNITY_COLUMNS, NAMED_COMMUNITIES, USER_COLUMNS

POST, COMMENT = "post", "comment"


def item_karma() -> Column:
    """Score an item contributes: a hidden comment score adds 0; posts add their score."""
    hidden_comment = (F.col("kind") == COMMENT) & F.coalesce(F.col("score_hidden"), F.lit(False))
    return F.when(hidden_comment, F.lit(0).cast("bigint")).otherwise(F.col("score"))


def unique_items(activity: DataFrame, as_of: Column | None = None) -> DataFrame:
    """Each history item once. Rows of the same item id are copies, so a distinct over
    the item's columns keeps one row per item; it is a hash aggregate on the keys with
    map-side partial de-duplication, spread by the item (not the author), so an account
    holding a large share of all rows is not sent to one task. ``as_of`` optionally keeps
    only items created before a time, to exclude activity after a post."""
    items = activity if as_of is None else activity.where(F.col("created_utc") < as_of)
    return items.select("item_id", "author", "kind", "subreddit", "score", "score_hidden").distinct()


def history_by_community(activity: DataFrame, community: Column | None = None) -> DataFrame:
    """(author, kind, community, count, karma) with the community exactly as written
    unless another expression is given."""
    community = F.col("subreddit") if community is None else community
    items = unique_items(activity).select("author", "kind", community.alias("community"),
                                          item_karma().alias("karma"))
    return items.groupBy("author", "kind", "community").agg(
        F.count(F.lit(1)).alias("n"), F.sum("karma").alias("karma"))


def post_history(activity: DataFrame) -> DataFrame:
    """Per (author, community as written): number of posts and their summed score."""
    h = history_by_community(activity).where(F.col("kind") == POST)
    return h.select("author", F.col("community").alias("subreddit"),
                    F.col("n").alias("post_count"), F.col("karma").alias("post_karma"))


def comment_history(activity: DataFrame) -> DataFrame:
    """Per (author, community as written): number of comments (hidden ones included) and
    karma, where a hidden score adds 0."""
    h = history_by_community(activity).where(F.col("kind") == COMMENT)
    return h.select("author", F.col("community").alias("subreddit"),
                    F.col("n").alias("comment_count"), F.col("karma").alias("comment_karma"))


def _measures(h: DataFrame, keys: list[str]) -> DataFrame:
    """Pivot kind into the four measures (absent kinds give 0)."""
    zero = F.lit(0).cast("bigint")

    def pick(kind: str, col: str) -> Column:
        return F.coalesce(F.sum(F.when(F.col("kind") == kind, F.col(col))), zero)

    return h.groupBy(*keys).agg(pick(POST, "n").alias("post_count"),
                                pick(POST, "karma").alias("post_karma"),
                                pick(COMMENT, "n").alias("comment_count"),
                                pick(COMMENT, "karma").alias("comment_karma"))


def fold_map_keys(activity: DataFrame) -> DataFrame:
    """Per (author, community in simple lower case): all spellings of a community summed.
    (Summing, rather than letting one spelling overwrite another, is what makes the result
    independent of letter case.)"""
    h = history_by_community(activity, simple_lower(F.col("subreddit")))
    return _measures(h, ["author", "community"])


def normalized_community(c: Column) -> Column:
    """Community name for matching: trimmed and lower-cased."""
    return simple_lower(strip_ws(c))


def load_categories(categories: DataFrame, distinct: bool = False) -> DataFrame:
    """(category prefix, community, listed): category names mapped to the feature prefixes
    left, right and center; ``listed`` keeps how often a pair is listed (a community
    listed twice counts twice) unless ``distinct`` is set."""
    mapping = F.create_map(*[F.lit(x) for kv in CATEGORY_PREFIXES.items() for x in kv])
    pairs = categories.select(F.element_at(mapping, F.col("category")).alias("category"),
                              normalized_community(F.col("subreddit")).alias("community"))
    pairs = pairs.where(F.col("category").isNotNull() & F.col("community").isNotNull())
    listed = pairs.groupBy("category", "community").agg(F.count(F.lit(1)).alias("listed"))
    return listed.withColumn("listed", F.lit(1).cast("bigint")) if distinct else listed


def load_allowlist(allowlist: DataFrame) -> DataFrame:
    """Distinct known-spelling stems, trimmed; blank stems are dropped (a blank stem would
    otherwise excuse every word)."""
    stems = allowlist.select(strip_ws(F.col("stem")).alias("stem"))
    return stems.where(F.col("stem").isNotNull() & (F.col("stem") != "")).distinct()


def user_authors(comments: DataFrame, profiles: DataFrame) -> DataFrame:
    """Authors of the comment table that have a profile (exact, case-sensitive), with the
    profile fields of the user table."""
    authors = valid_authors(comments)
    prof = profiles.select(
        F.col("name").alias("author"),
        F.col("comment_karma").alias("user_total_comment_karma"),
        F.col("link_karma").alias("user_total_post_karma"),
        F.col("has_verified_email").alias("user_email_verified"),
        epoch_to_timestamp("created_utc").alias("user_account_creation_utc"))
    return authors.join(prof, "author")


def _count_map(kind: str, value: str) -> Column:
    entry = F.when(F.col("kind") == kind, F.struct(F.col("community"), F.col(value)))
    return F.map_from_entries(F.collect_list(entry))


def build_users(comments: DataFrame, profiles: DataFrame, activity: DataFrame,
                history: DataFrame | None = None) -> DataFrame:
    """The 11-column user table: one row per comment author with a profile.

    Maps are keyed by the community exactly as written; karma totals come from the
    profile, count totals from the history listing, so karma need not equal the map sum.
    ``history`` is an already computed ``history_by_community(activity)``, to share one
    pass over the activity table between several uses.
    """
    authors = user_authors(comments, profiles)
    h = history_by_community(activity) if history is None else history
    h = h.join(authors.select("author"), "author", "left_semi")
    maps = h.groupBy("author").agg(
        _count_map(COMMENT, "n").alias("subreddit_comment_count"),
        _count_map(COMMENT, "karma").alias("subreddit_comment_karma"),
        _count_map(POST, "n").alias("subreddit_post_count"),
        _count_map(POST, "karma").alias("subreddit_post_karma"),
        F.sum(F.when(F.col("kind") == COMMENT, F.col("n"))).alias("user_total_comment_count"),
        F.sum(F.when(F.col("kind") == POST, F.col("n"))).alias("user_total_post_count"))
    users = authors.join(maps, "author", "left")
    empty = F.create_map().cast("map<string,bigint>")
    zero = F.lit(0).cast("bigint")
    fill = {c: F.coalesce(F.col(c), empty) for c in
            ["subreddit_comment_count", "subreddit_comment_karma", "subreddit_post_count",
             "subreddit_post_karma"]}
    fill.update({c: F.coalesce(F.col(c), zero) for c in
                 ["user_total_comment_count", "user_total_post_count"]})
    return users.withColumns(fill).select(*USER_COLUMNS)


def unique_map_keys(users: DataFrame, map_col: str) -> DataFrame:
    """Distinct keys of a history map over all users (case-sensitive), with how many users
    have each."""
    keys = users.select("author", F.explode(F.map_keys(F.col(map_col))).alias("subreddit"))
    return keys.groupBy("subreddit").agg(F.count_distinct("author").alias("users"))


def feature_communities(categories: DataFrame, distinct: bool = False) -> DataFrame:
    """(prefix, community, listed) for all 20 community features: the three political
    categories plus one single-member group per named community."""
    return load_categories(categories, distinct).unionByName(named_communities(categories.sparkSession))


def named_communities(spark: SparkSession) -> DataFrame:
    """Each named community as a group of its own, in the form of ``load_categories``."""
    return spark.createDataFrame([(name, name, 1) for name in NAMED_COMMUNITIES],
                                 "category string, community string, listed bigint")


def community_totals(activity: DataFrame, authors: DataFrame, communities: DataFrame,
                     history: DataFrame | None = None) -> DataFrame:
    """Long form (author, prefix, four measures) of the authors' history in each feature
    community group; each matching item counts once per listing of its community. The
    history is reduced before it meets the authors, so a heavy account is already one row
    per community when it is joined. With ``history`` (per community as written) the
    names are normalised and the spellings summed, with no new pass over ``activity``."""
    if history is None:
        h = history_by_community(activity, normalized_community(F.col("subreddit")))
    else:
        h = history.groupBy("author", "kind", normalized_community(F.col("community")).alias("community")) \
            .agg(F.sum("n").alias("n"), F.sum("karma").alias("karma"))
    h = h.join(authors.select("author"), "author", "left_semi")
    matched = h.join(bounded_broadcast(communities), "community")
    weighted = matched.select("author", "category", "kind",
                              (F.col("n") * F.col("listed")).alias("n"),
                              (F.col("karma") * F.col("listed")).alias("karma"))
    return _measures(weighted, ["author", "category"])


def category_totals(authors: DataFrame, activity: DataFrame, categories: DataFrame,
                    distinct: bool = False) -> DataFrame:
    """Exactly three rows (left, right, center) per author: post and comment counts and
    karma in that category's communities; 0 when none."""
    totals = community_totals(activity, authors, load_categories(categories, distinct))
    grid = authors.select("author", F.explode(F.array(*[F.lit(p) for p in CATEGORY_PREFIXES.values()]))
                          .alias("category"))
    zero = F.lit(0).cast("bigint")
    joined = grid.join(totals, ["author", "category"], "left")
    return joined.select("author", "category",
                         *[F.coalesce(c, zero).alias(c) for c in
                           ["post_count", "post_karma", "comment_count", "comment_karma"]])


def user_features(authors: DataFrame, activity: DataFrame, categories: DataFrame,
                  distinct: bool = False, history: DataFrame | None = None) -> DataFrame:
    """The 20 community columns per author (12 partisan, 8 named-community); 0 for no
    history. One aggregate over the long form computes all of them."""
    totals = community_totals(activity, authors, feature_communities(categories, distinct), history)
    return community_columns_of(authors, totals, COMMUNITY_COLUMNS)


def community_columns_of(authors: DataFrame, totals: DataFrame, columns: list[str]) -> DataFrame:
    """``community_totals`` with one column per group and measure, 0 where there is none."""
    aggs = []
    for col in columns:
        prefix, rest = col.split("_subreddit_")
        kind, measure = rest.split("_")
        source = f"{kind}_{measure}"
        aggs.append(F.sum(F.when(F.col("category") == prefix, F.col(source))).alias(col))
    wide = totals.groupBy("author").agg(*aggs)
    zero = F.lit(0).cast("bigint")
    joined = authors.select("author").join(wide, "author", "left")
    return joined.select("author", *[F.coalesce(c, zero).alias(c) for c in columns])


# ----------------------------------------------------------------- history at a point in time

SLICE_SECONDS = 30 * 86_400


def _community_weights(categories: DataFrame) -> DataFrame:
    """One row per community that counts towards a feature: how often each group lists it."""
    groups = [*CATEGORY_PREFIXES.values(), *NAMED_COMMUNITIES]
    return feature_communities(categories).groupBy("community").agg(
        *[F.coalesce(F.sum(F.when(F.col("category") == g, F.col("listed"))), F.lit(0)).alias(f"in_{g}") for g in groups])


def _item_measures() -> dict[str, Column]:
    """What one history item adds to each total and community column."""
    is_kind = {kind: (F.col("kind") == kind).cast("bigint") for kind in (POST, COMMENT)}
    measures = {f"user_total_{kind}_count": is_kind[kind] for kind in (POST, COMMENT)}
    for column in COMMUNITY_COLUMNS:
        group, rest = column.split("_subreddit_")
        kind, measure = rest.split("_")
        value = is_kind[kind] * F.coalesce(F.col(f"in_{group}"), F.lit(0))
        measures[column] = value * item_karma() if measure == "karma" else value
    return measures


def history_before_posts(authors: DataFrame, posts: DataFrame, activity: DataFrame,
                         categories: DataFrame) -> DataFrame:
    """The two count totals and 20 community columns of each (post, author) of ``authors``,
    from history items created before the post; 0 where there are none.

    An author's time is cut into slices. Whole slices are totalled once, with partial
    aggregation, and a running sum over these totals gives what came before each slice.
    Within the slice of a post, and only there, items are put in order. So the work grows
    with items plus posts, never with their product, and an account that holds a large share
    of all items is spread over as many tasks as it has slices.
    """
    measures = _item_measures()
    names = list(measures)

    def sliced(created: str) -> Column:
        return F.floor(F.col(created) / SLICE_SECONDS).alias("slice")

    wanted = materialize(authors.select("post_id", "author").distinct()
                         .join(posts.select("post_id", F.col("created_utc").alias("at")), "post_id")
                         .select("author", "post_id", "at", sliced("at")))
    items = activity.select("item_id", "author", "kind", "subreddit", "score", "score_hidden", "created_utc").distinct()
    items = (items.join(wanted.select("author").distinct(), "author", "left_semi")
             .withColumn("community", normalized_community(F.col("subreddit")))
             .join(bounded_broadcast(_community_weights(categories)), "community", "left")
             .select("author", F.col("created_utc").alias("at"), sliced("created_utc"),
                     *[value.alias(name) for name, value in measures.items()]))
    items = materialize(items)

    nothing = [F.lit(0).cast("bigint").alias(name) for name in names]
    slices = (items.select("author", "slice", *names).unionByName(wanted.select("author", "slice", *nothing))
              .groupBy("author", "slice").agg(*[F.sum(name).alias(name) for name in names]))
    before = Window.partitionBy("author").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    earlier = slices.select("author", "slice", *[F.sum(name).over(before).alias(f"before_{name}") for name in names])

    same_slice = items.join(wanted.select("author", "slice").distinct(), ["author", "slice"], "left_semi")
    events = (wanted.select("author", "slice", "at", "post_id", *nothing)
              .unionByName(same_slice.withColumn("post_id", F.lit(None).cast("string"))))
    # At equal times posts come first, so that an item of the same moment does not count.
    so_far = (Window.partitionBy("author", "slice").orderBy("at", F.col("post_id").isNull())
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    within = (events.select("author", "slice", "post_id", *[F.sum(name).over(so_far).alias(name) for name in names])
              .where(F.col("post_id").isNotNull()))
    return within.join(earlier, ["author", "slice"]).select(
        "post_id", "author",
        *[(F.col(name) + F.coalesce(F.col(f"before_{name}"), F.lit(0))).alias(name) for name in names])


# ------------------------------------------------------------------- communities' members

def community_misinformation(comments: DataFrame, authors: DataFrame, activity: DataFrame,
                             low: int = -10, high: int = 30) -> DataFrame:
    """Per community: members who wrote labelled comments, and how many of each kind these
    wrote anywhere (score below ``low``: misinformation, above ``high``: credible).

    An author is a member wherever ``activity`` has an item of theirs. Comments are first
    reduced to one row per author, and memberships to one row per author and community, so
    an author with much of either adds one row per community.
    """
    written = (comments.where((F.col("score") < low) | (F.col("score") > high))
               .groupBy("author").agg(F.count_if(F.col("score") < low).alias("misinformation"),
                                      F.count_if(F.col("score") > high).alias("credible"))
               .join(authors.select("author"), "author", "left_semi"))
    members = activity.select("author", normalized_community(F.col("subreddit")).alias("community")).distinct()
    return members.join(written, "author").groupBy("community").agg(
        F.count(F.lit(1)).alias("authors"), F.sum("misinformation").alias("misinformation"),
        F.sum("credible").alias("credible"))
