"""Id, case, time and hashing expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_EPOCH = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_id_prefix(c: Column | str) -> Column:
    """A fullname such as ``t3_abc`` to its bare id: the second ``_``-separated field,
    or the input itself when it has no ``_`` (``split_part`` alone would give '')."""
    c = _col(c)
    return F.when(c.contains("_"), F.split_part(c, F.lit("_"), F.lit(2))).otherwise(c)


def simple_lower(c: Column | str) -> Column:
    """Lower case by Unicode simple case mapping.

    Spark's ``lower`` follows full case mapping, which differs from the simple mapping
    in exactly two places: capital I with dot (U+0130) becomes two code points, and a
    word-final capital sigma becomes the final form. Mapping those two characters first
    makes the result equal to the per-code-point simple mapping.
    """
    return F.lower(F.translate(_col(c), "Σİ", "σi"))


def strip_ws(c: Column | str) -> Column:
    """Remove surrounding white space (any Unicode white space, not only blanks)."""
    return F.regexp_replace(_col(c), r"(?U)^\s+|\s+$", "")


def epoch_to_timestamp(c: Column | str) -> Column:
    """Epoch seconds (possibly fractional) to a UTC timestamp without zone, microsecond
    precision. Pure arithmetic, so the session time zone does not matter."""
    micros = (_col(c) * F.lit(1_000_000)).cast("bigint")
    return F.timestamp_add("MICROSECOND", micros, F.expr(_EPOCH))


def hash_bucket(c: Column | str) -> Column:
    """The integer given by the first 8 hex digits of the MD5 of the UTF-8 bytes of ``c``
    (0 to 2^32 - 1). Deterministic per value, so splits and folds built on it do not
    depend on row order or partitioning."""
    return F.conv(F.substring(F.md5(_col(c)), 1, 8), 16, 10).cast("bigint")
