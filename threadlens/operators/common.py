"""Small plan helpers shared by operators."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Resource tables (word lists, lexicons, category lists) are broadcast to every task when
# they have at most this many rows; larger ones are joined by shuffle instead.
BROADCAST_ROW_LIMIT = 2_000_000


def within_rows(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> bool:
    """Whether ``df`` has at most ``max_rows`` rows (counting at most ``max_rows + 1``)."""
    return df.limit(max_rows + 1).count() <= max_rows


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """``df`` with a broadcast hint when its row count is within ``max_rows``, else
    unchanged so Spark plans a shuffle join."""
    return F.broadcast(df) if within_rows(df, max_rows) else df


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and continue from the written copy.
    Used where one expensive table feeds several branches of a job: each branch reads
    the files instead of recomputing the joins behind them, and a lost executor only
    re-reads them."""
    from threadlens.session import checkpoint_dir
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
