"""Read the archive's saved JSON replies.

A reply is the text of an object whose ``data`` field lists comment objects. Texts are
parsed as a whole before anything is taken from them, so a reply that breaks off midway
gives no comments, and every reply or object that cannot be used keeps the reason.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

COMMENT_FIELDS = ["id", "link_id", "author", "body"]


def parse_replies(replies: DataFrame) -> DataFrame:
    """One row per listed comment object, and one per unusable reply.

    ``reason`` is NULL for a usable comment. Otherwise it says what is wrong: with the reply
    (``no reply``, ``not a complete JSON text``, ``no data list``; then all comment fields
    are NULL and ``object`` is too) or with the object (``no id``, ``no link_id``). ``object``
    holds the comment object's JSON where the object is at fault. A usable reply with an
    empty list gives no row.
    """
    # Parsers stop after the first value. Inside an array, and inside an object, whatever
    # else follows it in the text is an error in at least one of the two.
    listed = F.try_parse_json(F.concat(F.lit("["), "reply", F.lit("]")))
    named = F.try_parse_json(F.concat(F.lit('{"reply":'), "reply", F.lit("}")))
    parsed = replies.select("reply_id", "retrieved_utc", "reply", listed.alias("listed"), named.alias("named"))
    single = F.col("named").isNotNull() & F.try_variant_get("listed", "$[0]", "variant").isNotNull() \
        & F.try_variant_get("listed", "$[1]", "variant").isNull()
    data = F.try_variant_get("named", "$.reply.data", "array<variant>")
    reason = (F.when(F.col("reply").isNull(), "no reply").when(~F.coalesce(single, F.lit(False)), "not a complete JSON text")
              .when(data.isNull(), "no data list"))
    checked = parsed.select("reply_id", "retrieved_utc", reason.alias("fault"), data.alias("data"))
    unusable = F.when(F.col("fault").isNotNull(), F.array(F.lit(None).cast("variant"))).otherwise(F.col("data"))
    objects = checked.select("reply_id", "retrieved_utc", "fault", F.explode(unusable).alias("o"))
    fields = objects.select(
        "reply_id", "retrieved_utc", "fault", "o",
        *[F.try_variant_get("o", f"$.{name}", "string").alias(name) for name in COMMENT_FIELDS])
    reason = F.coalesce("fault", F.when(F.col("id").isNull(), "no id").when(F.col("link_id").isNull(), "no link_id"))
    return fields.select("reply_id", *COMMENT_FIELDS, "retrieved_utc", reason.alias("reason"),
                         F.when(F.col("fault").isNull() & reason.isNotNull(), F.to_json("o")).alias("object"))


def archived_copies(parsed: DataFrame) -> DataFrame:
    """Usable comments in the form of the ``archive_comments`` table."""
    return parsed.where("reason is null").select(*COMMENT_FIELDS, "retrieved_utc")


def rejects(parsed: DataFrame) -> DataFrame:
    """Unusable replies and comment objects, with the reason."""
    return parsed.where("reason is not null").select("reply_id", "retrieved_utc", "reason", "object")
