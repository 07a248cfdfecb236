"""Removal of passages that occur earlier in the corpus, byte for byte.

A byte goes if it lies in a string of ``length`` bytes that also starts earlier: in a
document with a smaller id, or further up in the same one. This is what sorting all
suffixes of the corpus would find, and the search refines buckets of suffixes as such a
sort does: suffixes that begin with the same q-gram share a bucket, and identifiers of
twice the length come from a suffix's own identifier and the one that many bytes further
on, again and again. Equal identifiers then mean equal strings.

Suffixes are handled in blocks: neighbouring ones whose first ``length`` bytes have their
smallest q-gram at the same place. That q-gram is the block's bucket. No string occurs
twice in a block, equal strings always meet in one bucket, and most buckets hold a single block, which is settled at once. Only blocks that
share a bucket but differ, at the ends of a repeated passage, are refined suffix by suffix.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from threadlens.llm.batches import each_text, free_memory, free_name, frugal, mix, slices, text_bytes
from threadlens.operators.common import materialize

GRAM = 16
MAX_BLOCK = 120  # suffixes in a block, so that two longs can mark each of them
_BYTES = mix(np.arange(1, 257, dtype=np.uint64))


def _refine(first: np.ndarray, later: np.ndarray) -> np.ndarray:
    """Identifiers of longer strings from those of their two parts."""
    joined = first * np.uint64(0xD6E8FEB86659FD93) + later
    joined ^= joined >> np.uint64(32)
    joined *= np.uint64(0x9E3779B97F4A7C15)
    return joined ^ (joined >> np.uint64(29))


def _doubled(values: np.ndarray, have: int, want: int, join) -> np.ndarray:
    """Extend a value per window of ``have`` items to windows of ``want`` items."""
    while have < want:
        step = min(have, want - have)
        values = join(values[:len(values) - step], values[step:])
        have += step
    return values


def suffix_blocks(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Row, start in the row's text, number of suffixes, bucket and identifier of every
    block of the texts in ``data``. The number is negative for blocks that repeat an earlier
    one of the same text."""
    if len(data) < length:
        return tuple(np.zeros(0, np.int64) for _ in range(5))
    grams = _doubled(_BYTES[data], 1, GRAM, _refine)
    strings = _doubled(grams, GRAM, length, _refine)
    buckets = _doubled(grams, 1, length - GRAM + 1, np.minimum)
    whole = np.zeros(len(strings) + 1, bool)
    first = np.zeros(len(strings), bool)
    for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        if end - start >= length:
            whole[start:end - length + 1] = True
            first[start] = True
    first[1:] |= (buckets[1:] != buckets[:-1]) | (grams[:len(first) - 1] == buckets[:-1]) | ~whole[:len(first) - 1]
    starts = np.flatnonzero(first & whole[:-1])
    if not len(starts):
        return tuple(np.zeros(0, np.int64) for _ in range(5))
    breaks = np.flatnonzero(~whole)
    ends = np.minimum(np.append(starts[1:], len(strings)), breaks[np.searchsorted(breaks, starts)])
    pieces = -(-(ends - starts) // MAX_BLOCK)
    within = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    starts, ends = np.repeat(starts, pieces) + within * MAX_BLOCK, np.repeat(ends, pieces)
    sizes = np.minimum(ends - starts, MAX_BLOCK)
    middle = strings[starts + sizes // 2]
    names = _refine(_refine(strings[starts], middle), strings[starts + sizes - 1]) + sizes.astype(np.uint64)
    rows = np.searchsorted(offsets, starts, side="right") - 1
    # A block that repeats an earlier one of its own text is settled here. It gets a bucket
    # of its own, so that one endlessly repeated line does not fill a bucket.
    _, kept = np.unique(mix(names + mix(rows.astype(np.uint64))), return_index=True)
    repeated = np.ones(len(rows), bool)
    repeated[kept] = False
    buckets = np.where(repeated, mix(names + starts.astype(np.uint64)), buckets[starts])
    return rows, starts - offsets[rows], np.where(repeated, -sizes, sizes), buckets.view(np.int64), names.view(np.int64)


def _blocks(docs: DataFrame, length: int) -> DataFrame:
    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_bytes(batch.column("text"))
            for first, last in slices(offsets):
                rows, *found = suffix_blocks(data[offsets[first]:offsets[last]],
                                             offsets[first:last + 1] - offsets[first], length)
                start, size, bucket, name = found
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").take(pa.array(rows + first)), pa.array(start * 256 + size + 128),
                     pa.array(bucket), pa.array(name)], ["doc_id", "place", "bucket", "name"])

    ids = docs.where("doc_id is not null").select(F.col("doc_id").cast("long"), "text")
    return ids.mapInArrow(frugal(of_batches), "doc_id long, place long, bucket long, name long")


@F.arrow_udf(T.BinaryType())
def _packed(texts: pa.Array) -> pa.Array:
    """Compressed texts, since the two joins with all texts move most of the data."""
    pack = zstandard.ZstdCompressor(level=1).compress
    return pa.array([pack(t) for t in each_text(texts)], pa.binary())


_OPEN = "bucket long, start long, size long"


def _contents(packed: Column, blocks: Column, length: int) -> Column:
    """The bytes of each block's strings, with the block."""

    @F.arrow_udf(f"array<struct<{_OPEN}, content binary>>".replace(" long", ": long").replace(" binary", ": binary"))
    def of_rows(packed: pa.Array, blocks: pa.Array) -> pa.Array:
        unpack, contents = zstandard.ZstdDecompressor().decompress, []
        flat = blocks.flatten()
        starts, sizes = flat.field("start").to_pylist(), flat.field("size").to_pylist()
        counts = pc.list_value_length(blocks).to_pylist()
        at = 0
        for data, count in zip(packed, counts):
            text = unpack(data.as_py())
            contents += [text[s:s + n + length - 1] for s, n in zip(starts[at:at + count], sizes[at:at + count])]
            at += count
        free_memory()
        fields = [flat.field("bucket"), flat.field("start"), flat.field("size"), pa.array(contents, pa.binary())]
        return pa.ListArray.from_arrays(pa.array(np.cumsum([0, *counts]), pa.int32()),
                                        pa.StructArray.from_arrays(fields, ["bucket", "start", "size", "content"]))

    return of_rows(packed, blocks)


def _removed(starts: np.ndarray, masks: np.ndarray, length: int, size: int) -> np.ndarray:
    """Bytes of a text of ``size`` bytes that the marked suffixes cover."""
    bits = np.unpackbits(np.ascontiguousarray(masks).view(np.uint8).reshape(-1, 16), axis=1, bitorder="little")
    block, bit = np.nonzero(bits)
    bit = np.where(bit >= 64, bit - 4, bit)  # 60 suffixes in each long
    marked = np.unique(starts[block] + bit)
    marked = marked[marked + length <= size]
    steps = np.zeros(size + 1, np.int64)
    np.add.at(steps, marked, 1)
    np.add.at(steps, marked + length, -1)
    return np.cumsum(steps[:-1]) > 0


def _cut(packed: Column, marks: Column, length: int) -> Column:
    """Struct of the bytes that stay and the number of runs removed."""

    @F.arrow_udf("kept binary, n_spans long")
    def of_rows(packed: pa.Array, marks: pa.Array) -> pa.Array:
        unpack, kept, spans = zstandard.ZstdDecompressor().decompress, [], []
        for text, own in zip(packed, marks):
            data = np.frombuffer(unpack(text.as_py()), np.uint8)
            if own.is_valid and len(data):
                fields = own.values
                low, high, start = (fields.field(k).to_numpy(zero_copy_only=False) for k in ("low", "high", "start"))
                gone = _removed(start, np.stack([low, high], axis=1), length, len(data))
                spans.append(int(gone[0]) + int(np.count_nonzero(gone[1:] & ~gone[:-1])))
                data = data[~gone]
            else:
                spans.append(0)
            kept.append(data.tobytes())
        free_memory()
        return pa.StructArray.from_arrays([pa.array(kept, pa.binary()), pa.array(spans, pa.int64())],
                                          ["kept", "n_spans"])

    # A filter on the result would otherwise move below it, and every text would be cut twice.
    return of_rows.asNondeterministic()(packed, marks)


_HALF = 60
_MARKS = [f"bit_or(if(again and at between {low} and {low + _HALF - 1}, shiftleft(1L, cast(at - {low} as int)), 0L))"
          for low in (0, _HALF)]


def repeated_suffixes(docs: DataFrame, length: int = 100) -> DataFrame:
    """``doc_id`` and ``marks``: its suffixes whose first ``length`` bytes start earlier,
    as blocks with their start and one bit per suffix. Documents without any are absent."""
    blocks = _blocks(docs, length).repartition("bucket")
    again = ("place % 256 < 128 or rank() over (partition by bucket, name order by doc_id, div(place, 256)) > 1")
    blocks = materialize(
        blocks.select("*", F.expr(again).alias("again"),
                      F.expr("min(name) over (partition by bucket) < max(name) over (partition by bucket)").alias("mixed"))
        .where("again or mixed")
        .selectExpr("doc_id", "div(place, 256) as start", "abs(place % 256 - 128) as size", "bucket", "again"))
    open_blocks = (blocks.where("not again").groupBy("doc_id")
                   .agg(F.collect_list(F.struct("bucket", "start", "size")).alias("blocks")))
    contents = (docs.select(F.col("doc_id").cast("long"), _packed("text").alias("packed")).join(open_blocks, "doc_id")
                .select("doc_id", F.inline(_contents(F.col("packed"), F.col("blocks"), length))))
    suffixes = (contents.repartition("bucket")
                .select("doc_id", "bucket", "start", "content", F.explode(F.expr("sequence(0L, size - 1)")).alias("at"))
                .select("doc_id", "bucket", "start", "at",
                        F.expr(f"xxhash64(substring(content, cast(at + 1 as int), {length}))").alias("name")))
    settled = (suffixes.withColumn("again", F.expr("rank() over (partition by bucket, name order by doc_id, start + at) > 1"))
               .groupBy("bucket", "doc_id", "start").agg(F.expr(_MARKS[0]).alias("low"), F.expr(_MARKS[1]).alias("high"))
               .where("low <> 0 or high <> 0").select("doc_id", "start", "low", "high"))
    full = lambda skip: F.expr(f"shiftleft(1L, cast(greatest(0, least({_HALF}, size - {skip})) as int)) - 1")
    known = blocks.where("again").select("doc_id", "start", full(0).alias("low"), full(_HALF).alias("high"))
    return (known.union(settled).groupBy("doc_id")
            .agg(F.collect_list(F.struct("start", "low", "high")).alias("marks")))


def remove_repeats(docs: DataFrame, length: int = 100, kept: str = "kept", n_spans: str = "n_spans") -> DataFrame:
    """``docs`` without ``text``, but with what stays of it, as UTF-8 bytes in the binary
    column ``kept``, and the number of separate runs of bytes removed.

    ``doc_id`` says which document comes first. A null text counts as empty. Rows without
    ``doc_id`` are left whole and nothing is removed because of them. Rows that repeat a
    ``doc_id`` count as one document, so a repeated row removes nothing from its twin; if
    their texts differ, each is cut where any of them repeats an earlier one. Other columns
    are carried along. An empty table gives an empty result.
    """
    marks = repeated_suffixes(docs, length)
    packed, marked, cut = (free_name(docs, name) for name in ("packed", "marks", "cut"))
    marks = marks.select(F.col("doc_id").alias(f"{marked}_id"), F.col("marks").alias(marked))
    return (docs.withColumn(packed, _packed("text")).drop("text")
            .join(marks, F.col("doc_id") == F.col(f"{marked}_id"), "left")
            .withColumn(cut, _cut(F.col(packed), F.col(marked), length))
            .withColumns({kept: F.col(cut)["kept"], n_spans: F.col(cut)["n_spans"]})
            .drop(packed, marked, f"{marked}_id", cut))
