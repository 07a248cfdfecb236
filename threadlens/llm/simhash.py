"""Near-duplicate documents by SimHash fingerprints.

A document's 64-bit fingerprint takes the majority of each bit over the hashes of its
word shingles. Fingerprints a few bits apart are found through a coarser picture of them:
the number of set bits in each of 16 segments. Two fingerprints never differ in fewer bits
than the Manhattan distance of these counts, so only neighbours on the grid of counts can
be near, and only those are compared bit by bit.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadlens.llm.batches import each_text
from threadlens.llm.components import connected_components
from threadlens.operators.common import materialize

SEGMENTS = 16
SEGMENT_BITS = 4


def text_fingerprint(text: bytes, shingle_words: int = 3, seed: int = 42) -> int:
    """The fingerprint of one UTF-8 text; 0 for a text without words."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    if len(words) <= shingle_words:
        return xxhash.xxh64_intdigest(joined, seed)
    gaps = np.flatnonzero(np.frombuffer(joined, np.uint8) == 32)
    starts = [0, *(gaps[:len(words) - shingle_words] + 1).tolist()]
    ends = [*gaps[shingle_words - 1:].tolist(), len(joined)]
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[s:e], seed) for s, e in zip(starts, ends)),
                         np.uint64, len(starts))
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        part = hashes[at:at + (1 << 16)].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.uint64)[0])


def fingerprint(text: Column, shingle_words: int = 3, seed: int = 42) -> Column:
    """Fingerprint column (a long) of a text column; a null counts as an empty text."""

    @F.arrow_udf("long")
    def of_texts(texts: pa.Array) -> pa.Array:
        found = [text_fingerprint(t, shingle_words, seed) for t in each_text(texts)]
        return pa.array(np.array(found, np.uint64).view(np.int64))

    return of_texts(text)


def near_fingerprints(prints: DataFrame, max_distance: int = 2) -> DataFrame:
    """Links between fingerprints that differ in at most ``max_distance`` (0 to 2) bits.

    ``prints`` has one row per different ``fingerprint`` with its ``node`` (a long).
    Returns links ``a``, ``b`` between nodes. Not every near pair gets its own link, but
    any two near fingerprints are linked, directly or through a third.

    Two fingerprints at most two bits apart share a middle: a value at most one bit from
    both. A fingerprint therefore enters the grid cell of its own segment counts and the
    cells one step away, 33 at most. Only cells with two different fingerprints go on;
    there each entry names its exact middles, and equal middles confirm the distance. The
    work is linear in the number of fingerprints, whatever the size of a group.
    """
    if max_distance not in (0, 1, 2):
        raise ValueError("max_distance must be 0, 1 or 2")
    if max_distance == 0:
        return prints.select(F.col("node").alias("a"), F.col("node").alias("b")).limit(0)
    ones = [f"bit_count(shiftrightunsigned(fingerprint, {SEGMENT_BITS * s}) & 15L)"
            for s in range(SEGMENTS)]
    counts = " | ".join(f"shiftleft(cast({c} as bigint), {SEGMENT_BITS * s})"
                        for s, c in enumerate(ones))
    steps = ["named_struct('cell', counts, 'segment', -1, 'up', false)"]
    for s in range(SEGMENTS):
        count = f"(shiftrightunsigned(counts, {SEGMENT_BITS * s}) & 15L)"
        step = 1 << SEGMENT_BITS * s
        steps.append(f"if({count} < 4, named_struct('cell', counts + {step}L, 'segment', {s}, 'up', true), null)")
        steps.append(f"if({count} > 0, named_struct('cell', counts - {step}L, 'segment', {s}, 'up', false), null)")
    entries = (prints.where("node is not null").select("node", "fingerprint", F.expr(counts).alias("counts"))
               .select("node", "fingerprint", F.explode(F.expr(f"array({', '.join(steps)})")).alias("e"))
               .where("e is not null").select("node", "fingerprint", "e.*"))
    shared = (entries.groupBy("cell").agg(F.min("node").alias("low"), F.max("node").alias("high"))
              .where("low < high").select("cell"))
    # Spark's estimate of the entries' size misses that each fingerprint has up to 33. Without
    # the hints it would collect all of them on the driver to broadcast them.
    flips = ", ".join(f"if(((shiftrightunsigned(fingerprint, 4 * segment + {b}) & 1L) = 0) = up, "
                      f"fingerprint ^ shiftleft(1L, 4 * segment + {b}), null)"
                      for b in range(SEGMENT_BITS))
    middles = materialize(
        entries.join(shared.hint("merge"), "cell")
        .select("node", (F.col("segment") < 0).alias("own"),
                F.explode(F.expr(f"if(segment < 0, array(fingerprint), array({flips}))")).alias("middle"))
        .where("middle is not null"))
    own = F.min(F.when(F.col("own"), F.col("node")))
    hubs = (middles.groupBy("middle")
            .agg((F.min("node") if max_distance == 2 else own).alias("hub"),
                 F.min("node").alias("low"), F.max("node").alias("high"))
            .where("low < high and hub is not null").select("middle", "hub"))
    return (middles.join(hubs.hint("merge"), "middle").where("node <> hub")
            .select(F.col("node").alias("a"), F.col("hub").alias("b")))


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_distance: int = 2) -> DataFrame:
    """Fingerprint and duplicate group of every document.

    Reads ``doc_id`` and ``text``; other columns are ignored. Returns one row per input
    row: ``doc_id``, ``fingerprint`` (long) and ``component_id``, the smallest ``doc_id``
    that can be reached over links between fingerprints at most ``max_distance`` bits
    apart, the document's own included.

    A null or empty text has fingerprint 0 and is linked like any other. Repeated rows
    give repeated results. Rows without ``doc_id`` get the component of their fingerprint,
    or null if no identified document shares it; they link no others. An empty table gives
    an empty result.
    """
    prints = materialize(docs.select("doc_id", fingerprint(F.col("text"), shingle_words).alias("fingerprint")))
    different = prints.groupBy("fingerprint").agg(F.min("doc_id").cast("long").alias("node"))
    labels = connected_components(near_fingerprints(different, max_distance))
    groups = (different.join(labels, "node", "left")
              .select("fingerprint", F.coalesce("component", "node").alias("component_id")))
    return prints.join(groups, "fingerprint").select("doc_id", "fingerprint", "component_id")
