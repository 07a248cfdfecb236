"""Assemble the 59-column feature dataset: one row per top-level comment whose author has
a user row.

Every join here is many-to-one on a key that is unique on the right side (comment id
or author), so a prolific author never multiplies rows; the merge check verifies this
and that no column name is duplicated. A heavily commenting author is a hot key on the
left side only, which AQE's skew-join handling splits.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadlens.operators.ingest import top_level_mask
from threadlens.schemas import COMMENT_COLUMNS, DATASET_COLUMNS, DATASET_ROWS, HISTORY_MAPS, USER_COLUMNS

# So many comments of one author share a copy of the author's history maps.
COMMENTS_PER_COPY = 2_000
_EPOCH = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def epoch_seconds(ts: Column) -> Column:
    """A timestamp without zone back to epoch seconds (fractions kept)."""
    return F.timestamp_diff("MICROSECOND", F.expr(_EPOCH), ts) / F.lit(1_000_000.0)


def comment_delay(comments: DataFrame, posts: DataFrame) -> DataFrame:
    """Seconds from the post's creation to each comment; negative for a comment dated
    before its post, NULL when the post is unknown."""
    post_times = posts.select("post_id", F.col("created_utc").alias("post_created"))
    return comments.join(post_times, "post_id", "left").select(
        "comment_id",
        (epoch_seconds(F.col("comment_created_utc")) - F.col("post_created"))
        .alias("post_comment_timedelta_seconds"))


def account_age(comments: DataFrame, posts: DataFrame, profiles: DataFrame) -> DataFrame:
    """Per (post, author) with a profile and a known post: account age in seconds when
    the post was created (negative when the account is newer)."""
    pairs = comments.where(F.col("author").isNotNull()).select("post_id", "author").distinct()
    post_times = posts.select("post_id", F.col("created_utc").alias("post_created"))
    accounts = profiles.select(F.col("name").alias("author"), F.col("created_utc").alias("account_created"))
    return (pairs.join(post_times, "post_id").join(accounts, "author")
            .select("post_id", "author",
                    (F.col("post_created") - F.col("account_created")).alias("user_account_age_seconds")))


def comment_features(top_level: DataFrame, network: DataFrame, text: DataFrame,
                     delay: DataFrame) -> DataFrame:
    """The 16 comment-side columns per top-level comment (network, text, delay)."""
    net = network.drop("post_id")
    joined = top_level.select("comment_id").join(net, "comment_id", "left") \
        .join(text, "comment_id", "left").join(delay, "comment_id", "left")
    return joined


def missing_users(comments: DataFrame, users: DataFrame) -> DataFrame:
    """Authors of top-level comments with no user row, with their top-level comment count."""
    top = comments.where(top_level_mask() & F.col("author").isNotNull() & (F.col("author") != ""))
    lacking = top.join(users.select("author"), "author", "left_anti")
    return lacking.groupBy("author").agg(F.count(F.lit(1)).alias("comments"))


def drop_missing_users(comments: DataFrame, users: DataFrame) -> DataFrame:
    """Top-level comments whose author has a user row (case-sensitive); NULL authors drop."""
    top = comments.where(top_level_mask())
    return top.join(users.select("author"), "author", "left_semi").select(*COMMENT_COLUMNS)


def join_comment_user(kept: DataFrame, users: DataFrame) -> DataFrame:
    """Each kept comment with its author's user row, exactly once (many-to-one)."""
    return kept.join(users, "author").select(*COMMENT_COLUMNS, *USER_COLUMNS[1:])


# ------------------------------------------------------------------------- merge checks

class MergeError(ValueError):
    """A dataset join changed the row count or duplicated a column name."""


@dataclass
class MergeReport:
    """Row counts and duplicated column names of each checked join."""
    stages: list[tuple[str, int, int, list[str]]] = field(default_factory=list)

    def check(self, stage: str, left: DataFrame, joined: DataFrame, strict: bool = True) -> DataFrame:
        before, after = left.count(), joined.count()
        seen, dupes = set(), set()
        for name in joined.columns:
            (dupes if name in seen else seen).add(name)
        self.stages.append((stage, before, after, sorted(dupes)))
        if strict and (before != after or dupes):
            raise MergeError(f"{stage}: {before} rows before, {after} after, duplicated {sorted(dupes)}")
        return joined

    def check_join(self, stage: str, left: DataFrame, right: DataFrame, on: list[str] | str,
                   how: str = "left", strict: bool = True) -> DataFrame:
        """Join ``left`` to ``right`` and check it without running the wide join.

        The row count of an equi-join is fixed by the rows per key on each side: a left
        row whose key has m >= 1 matches gives m rows; with no match (NULL keys never
        match) it gives 1 row in a left join and 0 in an inner join. So the counts come
        from two aggregates over the key columns alone, joined and summed in one job,
        and duplicated column names come from the joined schema."""
        if how not in ("left", "inner"):
            raise ValueError(f"unsupported join {how!r}")
        on = [on] if isinstance(on, str) else on
        joined = left.join(right, on, how)
        lc = left.groupBy(*on).agg(F.count(F.lit(1)).alias("_l"))
        rc = right.groupBy(*on).agg(F.count(F.lit(1)).alias("_r"))
        unmatched = F.lit(1 if how == "left" else 0)
        totals = lc.join(rc, on, "left").agg(
            F.coalesce(F.sum("_l"), F.lit(0)).alias("before"),
            F.coalesce(F.sum(F.col("_l") * F.coalesce(F.col("_r"), unmatched)), F.lit(0)).alias("after")).first()
        before, after = int(totals["before"]), int(totals["after"])
        seen, dupes = set(), set()
        for name in joined.columns:
            (dupes if name in seen else seen).add(name)
        self.stages.append((stage, before, after, sorted(dupes)))
        if strict and (before != after or dupes):
            raise MergeError(f"{stage}: {before} rows before, {after} after, duplicated {sorted(dupes)}")
        return joined

    def to_frame(self, spark) -> DataFrame:
        return spark.createDataFrame(
            self.stages, "stage string, rows_before bigint, rows_after bigint, duplicate_columns array<string>")


def build_dataset(comments: DataFrame, users: DataFrame, user_feats: DataFrame,
                  comment_feats: DataFrame, ages: DataFrame, report: MergeReport | None = None,
                  strict: bool = True) -> DataFrame:
    """The dataset without its authors' history maps (see ``attach_history_maps``). Each of
    the joins is checked for a changed row count or a duplicated column name (failing in
    strict mode); the checks aggregate the join keys only, so the wide joins run once, when
    the dataset is produced."""
    report = report if report is not None else MergeReport()
    users = users.drop(*HISTORY_MAPS)
    top = comments.where(top_level_mask())
    users_full = report.check_join("users_features", users, user_feats, "author", "left", strict)
    comments_full = report.check_join("comments_features", top, comment_feats, "comment_id", "left", strict)
    kept = drop_missing_users(comments, users)
    kept_full = comments_full.join(kept.select("comment_id"), "comment_id", "left_semi")
    with_users = report.check_join("comments_users", kept_full, users_full, "author", "inner", strict)
    dataset = MergeReport().check_join("account_ages", with_users, ages, ["post_id", "author"], "left", strict)
    return dataset.select(*DATASET_ROWS.fieldNames())


def attach_history_maps(dataset: DataFrame, users: DataFrame, together: int = COMMENTS_PER_COPY) -> DataFrame:
    """Dataset rows with the four history maps of their author, so with all 59 columns.

    The maps of a busy author are far larger than a comment, and the same for each of the
    author's comments. They therefore move once per ``together`` comments, not once per
    comment, and an author with more comments than that is spread over several tasks.
    """
    busy = (dataset.groupBy("author").count().where(F.col("count") > together)
            .select("author", F.ceil(F.col("count") / together).alias("copies")))
    copies = F.coalesce("copies", F.lit(1).cast("bigint"))
    rows = (dataset.join(F.broadcast(busy), "author", "left")
            .withColumn("copy", F.pmod(F.xxhash64("comment_id"), copies)))
    maps = (users.select("author", *HISTORY_MAPS).join(F.broadcast(busy), "author", "left")
            .select("author", *HISTORY_MAPS, F.explode(F.sequence(F.lit(0).cast("bigint"), copies - 1)).alias("copy")))
    others = [c for c in dataset.columns if c not in DATASET_COLUMNS]
    return rows.join(maps.hint("merge"), ["author", "copy"]).select(*DATASET_COLUMNS, *others)


def weak_labels(dataset: DataFrame, low: int = -10, high: int = 30) -> DataFrame:
    """Label by vote score: 1 (misinformation) below ``low``, 0 above ``high``; other and
    hidden scores are left out. A proxy for how readers voted, not a fact check."""
    label = (F.when(F.col("score") < low, F.lit(1))
             .when(F.col("score") > high, F.lit(0)).cast("int"))
    return dataset.withColumn("misinformation", label).where(F.col("misinformation").isNotNull())


def combine_datasets(*frames: DataFrame) -> DataFrame:
    """Stack datasets with the same columns (label classes, or several posts' datasets),
    matching columns by name."""
    combined = frames[0]
    for frame in frames[1:]:
        combined = combined.unionByName(frame)
    return combined


def post_label_summary(comments: DataFrame, dataset: DataFrame, low: int = -10,
                       high: int = 30) -> DataFrame:
    """Per post: comments, top-level comments, dataset rows, rows per label class and
    hidden scores, to judge coverage."""
    per_comment = comments.groupBy("post_id").agg(
        F.count(F.lit(1)).alias("comments"),
        F.count_if(top_level_mask()).alias("top_level"),
        F.count_if(F.col("score").isNull()).alias("hidden"))
    per_data = dataset.groupBy("post_id").agg(
        F.count(F.lit(1)).alias("in_dataset"),
        F.count_if(F.col("score") < low).alias("label_1"),
        F.count_if(F.col("score") > high).alias("label_0"))
    zero = F.lit(0).cast("bigint")
    joined = per_comment.join(per_data, "post_id", "left")
    return joined.select("post_id", "comments", "top_level",
                         F.coalesce("in_dataset", zero).alias("in_dataset"),
                         F.coalesce("label_1", zero).alias("label_1"),
                         F.coalesce("label_0", zero).alias("label_0"), "hidden")
