"""Persisting and loading the comment, user and dataset tables.

Comment and dataset tables are written partitioned by ``post_id`` with dynamic partition
overwrite: writing a set of posts replaces exactly those posts' partitions and leaves
the others alone, so re-running a post never leaves two copies. Reads always use the
declared schema, so partition values such as ``100000`` stay strings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from threadlens.operators.common import bounded_broadcast


class DuplicateKeyError(ValueError):
    """A table that must be keyed by a column holds a repeated key."""


def assert_unique(df: DataFrame, key: list[str] | str, what: str = "table") -> None:
    """Fail when ``key`` repeats. One aggregate job; when the frame is already
    partitioned by the key (as the comment and user tables are) it adds no shuffle."""
    key = [key] if isinstance(key, str) else key
    repeated = df.groupBy(*key).count().where(F.col("count") > 1).limit(1).collect()
    if repeated:
        values = {k: repeated[0][k] for k in key}
        raise DuplicateKeyError(f"{what}: key {values} occurs {repeated[0]['count']} times")


def spread_by(df: DataFrame, partition_col: str = "post_id", tie: str = "comment_id") -> DataFrame:
    """Range-partition rows by (partition column, unique id) before a partitioned write.
    Ranges come from a sample of the keys, so a post holding a large share of all rows is
    split across several tasks (each writing its own file of it), while small posts share
    a task and each task writes few files."""
    cols = [partition_col] + ([tie] if tie in df.columns else [])
    return df.repartitionByRange(*cols)


def write_partitioned(df: DataFrame, path: str, partition_col: str = "post_id") -> None:
    """Write ``df`` partitioned by ``partition_col``, replacing only the partitions present
    in ``df``."""
    (spread_by(df, partition_col)
       .write.mode("overwrite")
       .option("partitionOverwriteMode", "dynamic")
       .partitionBy(partition_col)
       .parquet(path))


def write_table(df: DataFrame, path: str) -> None:
    """Write an unpartitioned table, replacing it."""
    df.write.mode("overwrite").parquet(path)


def read_with_schema(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a written table back with its declared schema and column order."""
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


def load_post_rows(table: DataFrame, post_ids: DataFrame) -> DataFrame:
    """Rows of a post-partitioned table that belong to the chosen posts. The set of posts is
    broadcast, so that only matching partitions are read and their rows stay where they are;
    dealt by post, a post with very many comments would fill one task."""
    return table.join(bounded_broadcast(post_ids.select("post_id").distinct()), "post_id", "left_semi")
