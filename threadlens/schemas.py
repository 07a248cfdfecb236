"""Explicit schemas of the raw inputs, the resource tables and the derived tables.

Raw tables are always read with these schemas, never with inference, so a change in a
source file fails loudly instead of silently retyping a column.
"""

from __future__ import annotations

from pyspark.sql.types import (ArrayType, BooleanType, DoubleType, IntegerType, LongType,
                               MapType, StringType, StructField, StructType,
                               TimestampNTZType)


def _struct(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


S, L, D, B, I, TS = StringType(), LongType(), DoubleType(), BooleanType(), IntegerType(), TimestampNTZType()
COUNT_MAP = MapType(StringType(), LongType(), True)

RAW = {
    "posts": _struct(("post_id", S), ("author", S), ("created_utc", D)),
    "comment_ids": _struct(("post_id", S), ("id", S)),
    "archive_comments": _struct(("id", S), ("link_id", S), ("author", S), ("body", S),
                                ("retrieved_utc", L)),
    "archive_replies": _struct(("reply_id", S), ("retrieved_utc", L), ("reply", S)),
    "live_comments": _struct(("id", S), ("body", S), ("edited", S), ("gilded", L), ("score", L),
                             ("score_hidden", B), ("parent_id", S), ("created_utc", D)),
    "live_rechecks": _struct(("recheck_id", L), ("id", S), ("retrieved_utc", L), ("body", S), ("edited", S),
                             ("gilded", L), ("score", L), ("score_hidden", B)),
    "rated_texts": _struct(("text_id", L), ("body", S), ("offensive", B)),
    "profiles": _struct(("name", S), ("comment_karma", L), ("link_karma", L),
                        ("has_verified_email", B), ("created_utc", D)),
    "activity": _struct(("item_id", S), ("author", S), ("kind", S), ("subreddit", S), ("score", L),
                        ("score_hidden", B), ("created_utc", D)),
    "categories": _struct(("category", S), ("subreddit", S)),
    "allowlist": _struct(("stem", S)),
    "word_list": _struct(("word", S)),
    "lexicon": _struct(("word", S), ("polarity", D), ("subjectivity", D), ("intensity", D),
                       ("negator", B)),
    "profane_terms": _struct(("word", S)),
}

COMMENT_COLUMNS = ["author", "body", "comment_created_utc", "comment_deleted", "comment_id",
                   "comment_removed_by_mods", "edited", "golds", "is_submitter", "parent_id",
                   "post_id", "score"]

COMMENTS = _struct(("author", S), ("body", S), ("comment_created_utc", TS), ("comment_deleted", B),
                   ("comment_id", S), ("comment_removed_by_mods", B), ("edited", B), ("golds", L),
                   ("is_submitter", B), ("parent_id", S), ("post_id", S), ("score", L))

USER_COLUMNS = ["author", "subreddit_comment_count", "subreddit_comment_karma",
                "subreddit_post_count", "subreddit_post_karma", "user_account_creation_utc",
                "user_email_verified", "user_total_comment_count", "user_total_comment_karma",
                "user_total_post_count", "user_total_post_karma"]

USERS = _struct(("author", S), ("subreddit_comment_count", COUNT_MAP),
                ("subreddit_comment_karma", COUNT_MAP), ("subreddit_post_count", COUNT_MAP),
                ("subreddit_post_karma", COUNT_MAP), ("user_account_creation_utc", TS),
                ("user_email_verified", B), ("user_total_comment_count", L),
                ("user_total_comment_karma", L), ("user_total_post_count", L),
                ("user_total_post_karma", L))

_FEATURE_TYPES = {"comment_text_polarity": D, "comment_text_subjectivity": D, "comment_text_profanity": I,
                  "comment_has_citation": B, "comment_has_user_ref": B,
                  "meta_comment_spelling_errors": ArrayType(S), "post_comment_timedelta_seconds": D,
                  "user_account_age_seconds": D}

PREDICTIONS = _struct(("model", S), ("split", S), ("comment_id", S), ("label", I),
                      ("prediction", I), ("probability", D))

NETWORK_COLUMNS = ["network_user_top_level_comment_count", "network_user_thread_comment_count",
                   "network_user_total_comment_count", "network_comment_thread_top_level_count",
                   "network_comment_thread_max_depth", "network_comment_thread_size"]

TEXT_COLUMNS = ["comment_text_polarity", "comment_text_subjectivity", "comment_text_profanity",
                "comment_spelling_error_count", "comment_url_refer_count", "comment_has_citation",
                "comment_has_user_ref", "comment_char_count", "meta_comment_spelling_errors"]

CATEGORY_PREFIXES = {"left_leaning": "left", "right_leaning": "right", "centrist": "center"}
NAMED_COMMUNITIES = ["politics", "news"]


def community_columns() -> list[str]:
    """The 20 community history columns, partisan first, in dataset order."""
    cols = []
    for prefix in [*CATEGORY_PREFIXES.values(), *NAMED_COMMUNITIES]:
        for kind in ("post", "comment"):
            for measure in ("count", "karma"):
                cols.append(f"{prefix}_subreddit_{kind}_{measure}")
    return cols


COMMUNITY_COLUMNS = community_columns()

# The 42 model features, in model order. score is never a feature: it defines the label.
MODEL_FEATURES = (["golds"] + NETWORK_COLUMNS + TEXT_COLUMNS[:-1]
                  + ["post_comment_timedelta_seconds", "user_account_age_seconds",
                     "user_total_comment_count", "user_total_comment_karma",
                     "user_total_post_count", "user_total_post_karma", "user_email_verified"]
                  + COMMUNITY_COLUMNS)

DATASET_COLUMNS = (COMMENT_COLUMNS + USER_COLUMNS[1:] + NETWORK_COLUMNS + TEXT_COLUMNS
                   + ["post_comment_timedelta_seconds", "user_account_age_seconds"]
                   + COMMUNITY_COLUMNS)

_KNOWN = {f.name: f.dataType for f in [*COMMENTS.fields, *USERS.fields]} | _FEATURE_TYPES
DATASET = _struct(*[(name, _KNOWN.get(name, L)) for name in DATASET_COLUMNS])

# The per-community maps of the user table, and the dataset without them.
HISTORY_MAPS = [f.name for f in USERS.fields if f.dataType == COUNT_MAP]
DATASET_ROWS = StructType([f for f in DATASET.fields if f.name not in HISTORY_MAPS])

assert len(MODEL_FEATURES) == 42
assert len(DATASET_COLUMNS) == 59
