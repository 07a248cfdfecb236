"""Quality selection by importance resampling.

Two simple generative models describe text by how often it uses each hashed word and word
pair: one fitted on good documents, one on the raw corpus. A document's importance is the
likelihood of its n-grams under the first model over that under the second. Adding Gumbel
noise to the logarithm of the importance and keeping the top ``k`` draws a sample without
replacement in proportion to importance.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadlens.llm.batches import SPACES, frugal, mix, slices, text_bytes, word_hashes
from threadlens.operators.common import materialize

BUCKETS = 10_000
TARGET_ROWS = 20_000
_TABLE = np.arange(256, dtype=np.uint8)
_TABLE[0] = 1
_TABLE[list(SPACES)] = 0


def _ngram_buckets(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bucket of every word and word pair, and the row that each belongs to."""
    words, ends = word_hashes(data, offsets, _TABLE)
    rows = np.repeat(np.arange(len(offsets) - 1), np.diff(ends))
    pairs = mix(words[:-1] * np.uint64(0x9E3779B97F4A7C15) + words[1:])
    same = rows[:-1] == rows[1:]
    hashes = np.concatenate([words, pairs[same]])
    return (hashes % np.uint64(BUCKETS)).astype(np.int64), np.concatenate([rows, rows[:-1][same]])


def fit_log_ratios(docs: DataFrame, good: DataFrame, target_rows: int = TARGET_ROWS) -> np.ndarray:
    """Logarithm of target over raw frequency for each n-gram bucket.

    The raw model counts all of ``docs``. The target model counts those whose ``doc_id`` is in
    ``good``, at most ``target_rows`` of them, drawn by hash.
    """
    good = good.select("doc_id").where("doc_id is not null").distinct()
    good = good.orderBy(F.xxhash64("doc_id"), "doc_id").limit(target_rows).withColumn("target", F.lit(True))

    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        raw, target = np.zeros(BUCKETS, np.int64), np.zeros(BUCKETS, np.int64)
        for batch in batches:
            data, offsets = text_bytes(batch.column("text"))
            chosen = batch.column("target").is_valid().to_numpy(zero_copy_only=False)
            for first, last in slices(offsets):
                found, rows = _ngram_buckets(data[offsets[first]:offsets[last]],
                                             offsets[first:last + 1] - offsets[first])
                raw += np.bincount(found, minlength=BUCKETS)
                target += np.bincount(found[chosen[first:last][rows]], minlength=BUCKETS)
        yield pa.RecordBatch.from_pydict({"bucket": np.arange(BUCKETS), "raw": raw, "target": target})

    totals = (docs.select("doc_id", "text").join(F.broadcast(good), "doc_id", "left").select("text", "target")
              .mapInArrow(frugal(counts), "bucket long, raw long, target long")
              .groupBy("bucket").agg(F.sum("raw"), F.sum("target")).collect())  # one row per bucket
    table = np.ones((BUCKETS, 2))
    for bucket, raw, target in totals:
        table[bucket] += raw, target
    raw, target = (table / table.sum(axis=0)).T
    return np.log(target) - np.log(raw)


def log_importance(text: Column, ratios: np.ndarray) -> Column:
    """Log importance of each text; 0 for one without words."""

    @F.arrow_udf("double")
    def of_texts(texts: pa.Array) -> pa.Array:
        data, offsets = text_bytes(texts)
        parts = [np.zeros(0)]
        for first, last in slices(offsets):
            found, rows = _ngram_buckets(data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first])
            parts.append(np.bincount(rows, weights=ratios[found], minlength=last - first))
        return pa.array(np.concatenate(parts))

    return of_texts(text)


def mark_top(rows: DataFrame, k: int, score: str, tie: str, mark: str) -> DataFrame:
    """``rows`` with the boolean ``mark``: true for the ``k`` rows with the highest ``score``,
    equal ones by smallest ``tie``. Rows equal in both are all in or all out.

    The limit is found by counting rows in ever finer ranges of the score, so neither a
    sort of all rows nor more than a few thousand counts are needed.
    """
    def cut(part: DataFrame, column: Column, k: int) -> tuple[int | None, int]:
        """The value at which the ``k`` largest end, and how many larger rows there are."""
        above, low = 0, None
        for shift in (48, 32, 16, 0):
            value = F.shiftright(column, shift)
            inside = part if low is None else part.where(F.shiftright(column, shift + 16) == low)
            counts = sorted(inside.groupBy(value.alias("v")).agg(F.count("*").alias("n")).collect(), reverse=True)
            for low, n in counts:
                if above + n >= k:
                    break
                above += n
            else:
                return None, above
        return low, above

    if k <= 0:
        return rows.withColumn(mark, F.lit(False))
    ranked = F.round(F.col(score) * 1e6).cast("long")  # scores are compared to six decimals
    limit, above = cut(rows, ranked, k)
    if limit is None:
        return rows.withColumn(mark, F.lit(True))
    last, _ = cut(rows.where((ranked == limit) & F.col(tie).isNotNull()), -F.col(tie).cast("long"), k - above)
    tied = F.lit(True) if last is None else F.coalesce(-F.col(tie).cast("long") >= last, F.lit(False))
    return rows.withColumn(mark, (ranked > limit) | ((ranked == limit) & tied))


def resample(docs: DataFrame, good: DataFrame, share: float, seed: int = 7,
             target_rows: int = TARGET_ROWS) -> DataFrame:
    """Draw ``share`` of the documents in proportion to their importance.

    Returns ``doc_id``, ``log_importance``, ``score`` with the noise, and ``kept``, for
    every row of ``docs``. ``good`` lists the
    ``doc_id`` of good documents. A null or empty text has log importance 0. Repeated rows
    get equal results. Other columns are ignored; an empty table gives an empty result.
    """
    ratios = fit_log_ratios(docs, good, target_rows)
    uniform = (F.shiftrightunsigned(F.xxhash64("doc_id", F.lit(seed)), 12) + 0.5) / float(1 << 52)
    rows = materialize(docs.select("doc_id", log_importance(F.col("text"), ratios).alias("log_importance"),
                                   (-F.log(-F.log(uniform))).alias("noise")))
    rows = rows.select("doc_id", "log_importance", (F.col("log_importance") + F.col("noise")).alias("score"))
    return mark_top(rows, round(share * rows.count()), "score", "doc_id", "kept")
