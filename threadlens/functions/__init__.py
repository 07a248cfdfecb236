"""Column expressions shared across operators. All are built-in Spark expressions, so
they run inside whole-stage code generation and never call into Python."""

from threadlens.functions.core import (epoch_to_timestamp, hash_bucket, simple_lower,
                                       strip_id_prefix, strip_ws)

__all__ = ["epoch_to_timestamp", "hash_bucket", "simple_lower", "strip_id_prefix", "strip_ws"]
