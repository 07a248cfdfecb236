"""Read the raw tables of a forum snapshot with explicit schemas.

A snapshot folder holds one table per name (``posts``, ``comment_ids``,
``archive_comments``, ``live_comments``, ``profiles``, ``activity`` and the resource
tables). Parquet is the default; JSON-lines dumps, the form archives are usually
delivered in, are read with the same schemas.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from threadlens.schemas import RAW


def read_table(spark: SparkSession, base: str, name: str, fmt: str = "parquet") -> DataFrame:
    """One raw table, read with its declared schema (no inference)."""
    schema = RAW[name]
    reader = spark.read.schema(schema)
    if fmt == "parquet":
        return reader.parquet(f"{base.rstrip('/')}/{name}.parquet")
    if fmt == "json":
        return reader.json(f"{base.rstrip('/')}/{name}.json")
    raise ValueError(f"unsupported format {fmt!r}")


class ForumTables:
    """Lazily loaded raw tables of one snapshot folder.

    Each table is read once per instance; the plan built from it is lazy, so only the
    columns and rows a job needs are scanned (column pruning and filter pushdown happen
    at the Parquet scan).
    """

    def __init__(self, spark: SparkSession, base: str, fmt: str = "parquet"):
        self.spark = spark
        self.base = base
        self.fmt = fmt

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.base, name, self.fmt)

    @cached_property
    def posts(self) -> DataFrame:
        return self.table("posts")

    @cached_property
    def comment_ids(self) -> DataFrame:
        return self.table("comment_ids")

    @cached_property
    def archive_comments(self) -> DataFrame:
        return self.table("archive_comments")

    @cached_property
    def archive_replies(self) -> DataFrame:
        return self.table("archive_replies")

    @cached_property
    def live_comments(self) -> DataFrame:
        return self.table("live_comments")

    @cached_property
    def live_rechecks(self) -> DataFrame:
        return self.table("live_rechecks")

    @cached_property
    def rated_texts(self) -> DataFrame:
        return self.table("rated_texts")

    @cached_property
    def profiles(self) -> DataFrame:
        return self.table("profiles")

    @cached_property
    def activity(self) -> DataFrame:
        return self.table("activity")

    @cached_property
    def categories(self) -> DataFrame:
        return self.table("categories")

    @cached_property
    def allowlist(self) -> DataFrame:
        return self.table("allowlist")

    @cached_property
    def word_list(self) -> DataFrame:
        return self.table("word_list")

    @cached_property
    def lexicon(self) -> DataFrame:
        return self.table("lexicon")

    @cached_property
    def profane_terms(self) -> DataFrame:
        return self.table("profane_terms")
