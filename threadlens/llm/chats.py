"""Chat transcripts from logged conversations, without snapshots of longer ones.

Chat logs often hold a conversation several times, once after every turn. Each turn gets
a hash of everything said up to it; a conversation whose last hash also occurs in the
middle of another one is a snapshot of it and goes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadlens.operators.common import materialize

PART_TURNS = 256


def _prefix_hashes(turns: DataFrame) -> DataFrame:
    """For every turn its ``position`` in the conversation and the hash of all turns before
    it (``b1``, ``b2``) and up to it (``p1``, ``p2``).

    Turn hashes contain the position and are joined by XOR, so a running hash can be
    continued from block to block: a conversation of any length is spread over many tasks.
    """
    run = "over (partition by conv_id order by part rows between unbounded preceding and 1 preceding)"
    counts = turns.groupBy("conv_id", "part").agg(F.count("*").alias("n"))
    counts = counts.select("conv_id", "part", F.expr(f"coalesce(sum(n) {run}, 0)").alias("before"))
    inside = turns.select("conv_id", "part", "said", F.expr(
        "row_number() over (partition by conv_id, part order by turn, said)").alias("row"))
    placed = materialize(inside.join(counts, ["conv_id", "part"]).withColumn("position", F.expr("before + row"))
                         .select("conv_id", "part", "position", F.xxhash64("position", "said").alias("h1"),
                                 F.xxhash64("said", "position", F.lit("turn")).alias("h2")))
    sums = placed.groupBy("conv_id", "part").agg(F.bit_xor("h1").alias("s1"), F.bit_xor("h2").alias("s2"))
    sums = sums.select("conv_id", "part", F.expr(f"coalesce(bit_xor(s1) {run}, 0L)").alias("s1"),
                       F.expr(f"coalesce(bit_xor(s2) {run}, 0L)").alias("s2"))
    here = "over (partition by conv_id, part order by position rows between unbounded preceding and current row)"
    return (placed.join(sums, ["conv_id", "part"])
            .select("conv_id", "position", "h1", "h2", F.expr(f"s1 ^ bit_xor(h1) {here}").alias("p1"),
                    F.expr(f"s2 ^ bit_xor(h2) {here}").alias("p2"))
            .select("conv_id", "position", "p1", "p2", F.expr("p1 ^ h1").alias("b1"), F.expr("p2 ^ h2").alias("b2")))


def maximal_conversations(turns: DataFrame) -> DataFrame:
    """``conv_id`` and ``n_turns`` of the conversations that no longer one begins with; of
    equal ones, the smallest ``conv_id``. See :func:`render_chats` for odd rows."""
    said = turns.where("conv_id is not null").select(
        "conv_id", "turn", F.expr(f"coalesce(floor(turn / {PART_TURNS}), 0)").alias("part"),
        F.sha2(F.concat_ws("\x00", F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))), 256).alias("said"))
    hashes = materialize(_prefix_hashes(said.distinct()))
    whole = (hashes.groupBy("conv_id").agg(F.max(F.struct("position", "p1", "p2")).alias("last"))
             .groupBy("last").agg(F.min("conv_id").alias("conv_id")).select("conv_id", "last.*"))
    continued = (hashes.where("position > 1")
                 .select((F.col("position") - 1).alias("position"), F.col("b1").alias("p1"), F.col("b2").alias("p2"))
                 .distinct())
    return (whole.join(continued, ["position", "p1", "p2"], "left_anti")
            .select("conv_id", F.col("position").alias("n_turns")))


def render_chats(turns: DataFrame) -> DataFrame:
    """One chat transcript for each conversation that is no snapshot of a longer one.

    Reads ``conv_id``, ``turn``, ``role`` and ``text``. Returns ``conv_id``, ``n_turns``,
    ``part`` and ``chat``. Turns are written in order, each between ``<|im_start|>`` with the
    role and ``<|im_end|>``; the opening of such a mark inside a text is broken up, so that
    no text can end its own turn. The part of a transcript is the turn number divided by
    256: ordinary conversations have one part, endless ones stay spread over many rows.

    Repeated rows count once. Turns with the same number are ordered by what they say. A
    null role or text counts as empty, turns without a number come first, and rows without
    ``conv_id`` are left out. An empty table gives an empty result.
    """
    kept = maximal_conversations(turns)
    safe = lambda c: F.replace(F.coalesce(c, F.lit("")), F.lit("<|"), F.lit("< |"))
    line = F.concat(F.lit("<|im_start|>"), safe(F.col("role")), F.lit("\n"), safe(F.col("text")),
                    F.lit("<|im_end|>\n"))
    lines = turns.select("conv_id", "turn", F.expr(f"coalesce(floor(turn / {PART_TURNS}), 0)").alias("part"),
                         line.alias("line"))
    return (lines.join(kept, "conv_id").groupBy("conv_id", "n_turns", "part")
            .agg(F.array_sort(F.collect_set(F.struct("turn", "line"))).alias("lines"))
            .select("conv_id", "n_turns", "part", F.array_join("lines.line", "").alias("chat")))
