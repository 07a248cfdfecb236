"""Ingest: reconcile archived and live copies of comments into the comment table.

The archive captured each comment soon after posting, so it keeps text that was later
removed or deleted; the live copy carries the current state (score, awards, parent,
edit state, moderation). A comment's row takes its text and author from the archive
and everything else from the live side.

Partitioning: the listing, the archive and the live copies all meet on the comment id.
The listing is de-duplicated by id and the archive is reduced to one copy per id right
after the join, so one hash partitioning on ``id`` serves the join, the reduction and
the join to the live side; only the join to ``posts`` repartitions (and is a broadcast
join when the posts table is small enough by Spark's own size check).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadlens.functions.core import epoch_to_timestamp, simple_lower, strip_id_prefix, strip_ws
from threadlens.schemas import COMMENT_COLUMNS

DELETED_AUTHOR = "[deleted]"


# ---------------------------------------------------------------------------- predicates

def is_unrecoverable(body: Column, match: str = "substring", drop_deleted: bool = False) -> Column:
    """True when an archived body cannot be used: NULL, or marked removed.

    ``match='substring'`` (default) treats any body whose lower case contains
    ``removed`` as removed, so prose such as "was Removed" is dropped too;
    ``match='marker'`` only drops the exact ``[removed]`` marker. ``drop_deleted`` also
    drops deleted bodies, which are kept by default.
    """
    low = simple_lower(body)
    if match == "substring":
        bad = low.contains("removed")
        if drop_deleted:
            bad = bad | low.contains("deleted")
    elif match == "marker":
        bad = body == "[removed]"
        if drop_deleted:
            bad = bad | (body == "[deleted]")
    else:
        raise ValueError(f"unknown match mode {match!r}")
    return body.isNull() | bad


def removed_flag(body: Column) -> Column:
    """Removed by moderators: the lower-cased live body contains ``removed``."""
    return F.coalesce(simple_lower(body).contains("removed"), F.lit(False))


def deleted_flag(body: Column) -> Column:
    """Deleted by the author: the lower-cased live body contains ``deleted``."""
    return F.coalesce(simple_lower(body).contains("deleted"), F.lit(False))


def edited_flag(edited: Column) -> Column:
    """The raw ``edited`` field is the literal False or an edit epoch; NULL means not
    edited. Comparison ignores case and surrounding white space."""
    return F.coalesce(simple_lower(strip_ws(edited)) != F.lit("false"), F.lit(False))


def masked_score(score: Column, hidden: Column) -> Column:
    """The score, or NULL when the forum hides it (a hidden score is meaningless)."""
    return F.when(F.coalesce(hidden, F.lit(False)), F.lit(None).cast("bigint")).otherwise(score)


def blank_to_null(c: Column) -> Column:
    return F.when(c == F.lit(""), F.lit(None).cast("string")).otherwise(c)


# ----------------------------------------------------------------------------- operators

def drop_unrecoverable(archive: DataFrame, match: str = "substring",
                       drop_deleted: bool = False) -> DataFrame:
    """Archived copies whose text survived: body not NULL and not marked removed.
    Repeats are kept; columns as given."""
    return archive.where(~is_unrecoverable(F.col("body"), match, drop_deleted))


def moderation_flags(live: DataFrame) -> DataFrame:
    """Per live comment: removed by moderators / deleted by its author, from its text."""
    return live.select("id",
                       removed_flag(F.col("body")).alias("comment_removed_by_mods"),
                       deleted_flag(F.col("body")).alias("comment_deleted"))


def normalize_live_fields(live: DataFrame) -> DataFrame:
    """Typed live fields: edited flag, golds (awards), masked score and creation time."""
    return live.select("id",
                       edited_flag(F.col("edited")).alias("edited"),
                       F.col("gilded").alias("golds"),
                       masked_score(F.col("score"), F.col("score_hidden")).alias("score"),
                       epoch_to_timestamp("created_utc").alias("comment_created_utc"))


def dedupe_archive(archive: DataFrame) -> DataFrame:
    """One row per comment id: the most recently captured copy, plus ``copies``, the
    number of rows the id had. A hash aggregate with map-side partial aggregation, so a
    comment captured many times never moves all its copies to one task."""
    agg = archive.groupBy("id").agg(
        F.max_by(F.struct("link_id", "author", "body", "retrieved_utc"), "retrieved_utc").alias("c"),
        F.count(F.lit(1)).alias("copies"))
    return agg.select("id", "c.link_id", "c.author", "c.body", "c.retrieved_utc", "copies")


def scan_archive_comments(archive: DataFrame, posts: DataFrame) -> DataFrame:
    """Archived comments of the wanted posts, repeats included, with ``post_id``."""
    wanted = posts.select("post_id").distinct()
    return (archive.withColumn("post_id", strip_id_prefix("link_id"))
            .join(wanted, "post_id", "left_semi")
            .select("id", "link_id", "author", "body", "retrieved_utc", "post_id"))


def listed_comments(comment_ids: DataFrame) -> DataFrame:
    """One row per listed comment id with its post. A listing can repeat a pair; rows of
    the same id are copies, so a distinct over (id, post_id) is one row per id. It is a
    hash aggregate on the grouping keys alone (no per-row aggregate buffers), with
    map-side partial de-duplication."""
    return comment_ids.select("id", "post_id").where(F.col("id").isNotNull()).distinct()


def chosen_archive_copies(comment_ids: DataFrame, archive: DataFrame) -> DataFrame:
    """For each listed comment, its archived copy of the listed post with the latest
    capture time (unrecoverable ones included; the caller decides)."""
    listing = listed_comments(comment_ids)
    copies = archive.select("id", strip_id_prefix("link_id").alias("copy_post"), "author", "body",
                            "retrieved_utc")
    matched = copies.join(listing, "id").where(F.col("copy_post") == F.col("post_id"))
    chosen = matched.groupBy("id", "post_id").agg(
        F.max_by(F.struct("author", "body"), "retrieved_utc").alias("c"))
    return chosen.select("id", "post_id", "c.author", "c.body")


def _live_state(live: DataFrame) -> DataFrame:
    return live.select(
        "id", "parent_id",
        F.col("gilded").alias("golds"),
        masked_score(F.col("score"), F.col("score_hidden")).alias("score"),
        epoch_to_timestamp("created_utc").alias("comment_created_utc"),
        edited_flag(F.col("edited")).alias("edited"),
        removed_flag(F.col("body")).alias("comment_removed_by_mods"),
        deleted_flag(F.col("body")).alias("comment_deleted"))


def submitter_flag(comment_author: Column, post_author: Column) -> Column:
    """The comment author wrote the post: equal ignoring case; false when either side is
    NULL or the deleted-account placeholder."""
    same = simple_lower(comment_author) == simple_lower(post_author)
    valid = (comment_author != F.lit(DELETED_AUTHOR)) & (post_author != F.lit(DELETED_AUTHOR))
    return F.coalesce(same & valid, F.lit(False))


def refresh_comments(comments: DataFrame, rechecks: DataFrame) -> DataFrame:
    """The comment table with votes, awards, edit state and moderation flags from the newest
    later look at each comment (by time, then ``recheck_id``). Text, author, parent and
    creation time stay as stored, so removed text survives. Comments without a look do not
    change, and looks at comments that are not in the table add none."""
    state = F.struct(
        masked_score(F.col("score"), F.col("score_hidden")).alias("score"), F.col("gilded").alias("golds"),
        edited_flag(F.col("edited")).alias("edited"), removed_flag(F.col("body")).alias("comment_removed_by_mods"),
        deleted_flag(F.col("body")).alias("comment_deleted"))
    newest = rechecks.groupBy(F.col("id").alias("comment_id")).agg(
        F.max_by(state, F.struct("retrieved_utc", "recheck_id")).alias("look"))
    changed = newest.schema["look"].dataType.fieldNames()
    return comments.join(newest, "comment_id", "left").select(*[
        F.when(F.col("look").isNotNull(), F.col(f"look.{c}")).otherwise(F.col(c)).alias(c) if c in changed else F.col(c)
        for c in COMMENT_COLUMNS])


def attach_submitter(comments: DataFrame, posts: DataFrame) -> DataFrame:
    """Add ``is_submitter`` by a left join to the post's author (posts are unique)."""
    post_authors = posts.select("post_id", F.col("author").alias("post_author"))
    return (comments.join(post_authors, "post_id", "left")
            .withColumn("is_submitter", submitter_flag(F.col("author"), F.col("post_author")))
            .drop("post_author"))


def reconcile_copies(chosen: DataFrame, live: DataFrame, match: str = "substring",
                     drop_deleted: bool = False) -> DataFrame:
    """Recoverable chosen copies joined to their live state (inner join on the id).
    Output: comment columns except ``is_submitter``."""
    kept = chosen.where(~is_unrecoverable(F.col("body"), match, drop_deleted))
    joined = kept.join(_live_state(live), "id")
    return joined.select(
        blank_to_null(F.col("author")).alias("author"), "body", "comment_created_utc",
        "comment_deleted", F.col("id").alias("comment_id"), "comment_removed_by_mods", "edited",
        "golds", "parent_id", "post_id", "score")


def build_comments(comment_ids: DataFrame, archive: DataFrame, live: DataFrame, posts: DataFrame,
                   match: str = "substring", drop_deleted: bool = False) -> DataFrame:
    """The 12-column comment table, one row per recoverable listed comment.

    A listed comment's copy is its latest archived copy of the listed post. It is dropped
    when that copy is unrecoverable (a later unrecoverable re-capture drops it too), or
    when there is no copy or no live row.
    """
    chosen = chosen_archive_copies(comment_ids, archive)
    comments = reconcile_copies(chosen, live, match, drop_deleted)
    return attach_submitter(comments, posts).select(*COMMENT_COLUMNS)


def reconcile_comments(archive: DataFrame, live: DataFrame) -> DataFrame:
    """Each archived comment's latest copy, if recoverable, joined with its live copy:
    text and author from the archive, parent, awards and score from the live side."""
    latest = dedupe_archive(archive)
    kept = latest.where(~is_unrecoverable(F.col("body")))
    live_side = live.select("id", F.col("body").alias("live_body"), "parent_id", "gilded",
                            masked_score(F.col("score"), F.col("score_hidden")).alias("score"))
    return kept.join(live_side, "id").select(
        F.col("id").alias("comment_id"), strip_id_prefix("link_id").alias("post_id"),
        blank_to_null(F.col("author")).alias("author"), "body", "live_body", "parent_id",
        "gilded", "score")


def live_snapshot(live: DataFrame, comment_ids: DataFrame) -> DataFrame:
    """Live rows of the listed comments, columns as stored (a semi join on the id)."""
    return live.join(comment_ids.select("id"), "id", "left_semi")


def archive_coverage(comment_ids: DataFrame, archive: DataFrame) -> DataFrame:
    """Per listed post: distinct listed ids and how many of them have no archive record
    (of any post). A left join on the id against the archive's distinct ids."""
    listed = comment_ids.select("post_id", "id").distinct()
    archived = archive.select("id").distinct().withColumn("found", F.lit(True))
    joined = listed.join(archived, "id", "left")
    return joined.groupBy("post_id").agg(
        F.count(F.lit(1)).alias("listed"),
        F.count_if(F.col("found").isNull()).alias("missing"))


def top_level_mask(parent_id: Column | None = None, post_id: Column | None = None) -> Column:
    """A comment is top-level when its parent is exactly ``t3_`` + its own post id."""
    parent_id = F.col("parent_id") if parent_id is None else parent_id
    post_id = F.col("post_id") if post_id is None else post_id
    return F.coalesce(parent_id == F.concat(F.lit("t3_"), post_id), F.lit(False))


def top_level_comments(comments: DataFrame) -> DataFrame:
    """Comments replying directly to their own post (a marker of another post does not
    count)."""
    return comments.where(top_level_mask())


def hidden_scores(comments: DataFrame) -> DataFrame:
    """Comments whose score is hidden."""
    return comments.where(F.col("score").isNull()).select("comment_id", "post_id", "author")


def valid_authors(comments: DataFrame) -> DataFrame:
    """Distinct authors worth a profile lookup: not NULL, not empty; case-sensitive. The
    deleted-account placeholder is kept (it simply finds no profile)."""
    return (comments.where(F.col("author").isNotNull() & (F.col("author") != ""))
            .select("author").distinct())


def parent_key(parent_id: Column | str = "parent_id") -> Column:
    """The id part of a parent fullname (see ``strip_id_prefix``)."""
    return strip_id_prefix(parent_id)


def strip_prefix_report(live: DataFrame) -> DataFrame:
    """Per live comment: the bare parent id and whether the parent is a post."""
    return live.select("id", parent_key("parent_id").alias("parent_key"),
                       F.coalesce(F.col("parent_id").startswith("t3_"), F.lit(False)).alias("parent_is_post"))
