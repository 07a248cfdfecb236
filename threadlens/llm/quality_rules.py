"""Quality rules: fixed limits first, then robust outliers per language and source.

Each document is described by a few text statistics. Within a language and source, the
minimum-covariance-determinant method estimates how ordinary documents vary: it keeps
re-estimating centre and covariance from the rows that lie closest to the last estimate,
so that junk cannot stretch the estimate to cover itself. Documents far outside, by
Mahalanobis distance, are rejected.
"""

from __future__ import annotations

from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from threadlens.llm.batches import SPACES, each_text, free_name
from threadlens.operators.common import bounded_broadcast, materialize, within_rows

SYMBOLS = b"#*$%&|<>"
_NOT_FIRST_BYTES = bytes(range(0x80, 0xC0))
_UPPER = bytes(range(ord("A"), ord("Z") + 1))
_NOT_UPPER = bytes(sorted(set(range(256)) - set(_UPPER)))
_NOT_SYMBOLS = bytes(sorted(set(range(256)) - set(SYMBOLS)))
WINDOW = 5

STATISTICS = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, "
              "n_repeat_words long, n_lines long, n_upper long")

# The transformed statistics and the least spread assumed for each, so that a statistic
# that is constant among ordinary documents does not condemn a tiny departure.
FEATURES = {
    "ln(1 + s.n_words)": 0.5,
    "ln((1 + s.word_chars) / (1 + s.n_words))": 0.08,
    "sqrt(s.n_symbols / (1 + s.word_chars))": 0.03,
    "sqrt(s.n_upper / (1 + s.word_chars))": 0.08,
    "sqrt(s.n_dup_lines / (1 + s.n_lines))": 0.15,
    "sqrt(s.n_repeat_words / (1 + s.n_words))": 0.12,
}


def _repeat_words(words: list[bytes]) -> int:
    """Words inside a window of five that occurs at least twice in the text."""
    count = len(words) - WINDOW + 1
    if count < 2:
        return 0
    hashes = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    keys = np.zeros(count, np.uint64)
    for k in range(WINDOW):
        keys = keys * np.uint64(0x9E3779B97F4A7C15) + hashes[k:k + count]
    ordered = np.sort(keys)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(twice):
        return 0
    again = np.isin(keys, twice)
    covered = np.zeros(len(words), bool)
    for k in range(WINDOW):
        covered[k:k + count] |= again
    return int(covered.sum())


def text_statistics(text: bytes) -> tuple[int, ...]:
    """The statistics of one UTF-8 text, in the order of ``STATISTICS``."""
    words = text.split()
    seen: set[bytes] = set()
    lines = repeated = 0
    for line in text.split(b"\n"):
        if line.strip(SPACES):
            lines += 1
            repeated += line in seen
            seen.add(line)
    return (len(words), len(text.translate(None, SPACES + _NOT_FIRST_BYTES)),
            len(text.translate(None, _NOT_SYMBOLS)), repeated, _repeat_words(words), lines,
            len(text.translate(None, _NOT_UPPER)))


def statistics(text: Column) -> Column:
    """Struct of text statistics; a null text counts as empty."""

    @F.arrow_udf(STATISTICS)
    def of_texts(texts: pa.Array) -> pa.Array:
        rows = [text_statistics(t) for t in each_text(texts)]
        columns = np.array(rows, np.int64).reshape(-1, 7).T
        names = [part.split()[0] for part in STATISTICS.split(", ")]
        return pa.StructArray.from_arrays([pa.array(c) for c in columns], names)

    return of_texts(text)


def base_failed(s: Column) -> Column:
    """Fewer than ten words, or over a fifth of the words in repeated windows."""
    return (s["n_words"] < 10) | (100 * s["n_repeat_words"] > 20 * s["n_words"])


def _chi_square(share: float, size: int) -> float:
    """Quantile of the chi-square distribution (Wilson and Hilferty's approximation)."""
    z = NormalDist().inv_cdf(share)
    return size * (1 - 2 / (9 * size) + z * (2 / (9 * size)) ** 0.5) ** 3


def _features(statistics_column: str) -> list[Column]:
    return [F.expr(e.replace("s.", f"`{statistics_column}`.")).cast("double") for e in FEATURES]


@F.arrow_udf(T.ArrayType(T.DoubleType()))
def _precision(moments: pa.Array) -> pa.Array:
    """Inverse covariance, row by row, from a count, sums and sums of products."""
    size = len(FEATURES)
    floor = np.diag(np.square(list(FEATURES.values())))
    rows = []
    for row in moments.to_pylist():
        count, sums = max(row[0], 1.0), np.array(row[1:1 + size])
        products = np.zeros((size, size))
        products[np.triu_indices(size)] = row[1 + size:]
        products += np.triu(products, 1).T
        centre = sums / count
        rows.append(np.linalg.inv(products / count - np.outer(centre, centre) + floor).ravel())
    return pa.array(rows, pa.list_(pa.float64()))


def _distance(x: list[Column], centre: Column, precision: Column) -> Column:
    """Squared Mahalanobis distance."""
    size = len(x)
    away = [x[i] - centre[i] for i in range(size)]
    total = F.lit(0.0)
    for i in range(size):
        for j in range(i, size):
            total = total + away[i] * away[j] * precision[i * size + j] * (1.0 if i == j else 2.0)
    return F.greatest(total, F.lit(0.0))


def fit_outlier_model(rows: DataFrame, support: float = 0.6, steps: int = 4,
                      min_rows: int = 100) -> DataFrame:
    """Centre, inverse covariance and distance scale for each ``lang`` and ``source``.

    ``rows`` has ``lang``, ``source`` and the struct ``s`` of statistics; all rows count.
    ``support`` is the share of closest rows an estimate rests on. Sources with fewer than
    ``min_rows`` rows in a language are estimated together, per language. A null language or
    source is a value of its own, repeated rows count each time, and an empty table gives an
    empty model.

    Nothing is gathered per group: the estimates are broadcast (if their number allows), and
    sums and a histogram of distances are aggregated on the map side, so a source that holds
    a third of all rows costs no single task more.
    """
    size = len(FEATURES)
    sources = rows.groupBy("lang", "source").agg(F.count("*").alias("n"))
    sources = materialize(sources.select(
        "lang", "source", F.xxhash64("lang", F.when(F.col("n") >= min_rows, F.struct("source")),
                                     F.col("n") >= min_rows).alias("pool")))
    small = F.broadcast if within_rows(sources) else (lambda table: table)
    same = lambda a, b: a["lang"].eqNullSafe(b["lang"]) & a["source"].eqNullSafe(b["source"])
    x = materialize(rows.join(small(sources), same(rows, sources))
                    .select("pool", *[f.alias(f"x{i}") for i, f in enumerate(_features("s"))]))
    xs = [F.col(f"x{i}") for i in range(size)]
    quartiles = x.groupBy("pool").agg(*[F.percentile_approx(c, [0.25, 0.5, 0.75], 1000).alias(f"q{i}")
                                        for i, c in enumerate(xs)])
    spread = [F.pow((F.col(f"q{i}")[2] - F.col(f"q{i}")[0]) / 1.349, 2) + floor ** 2
              for i, floor in enumerate(FEATURES.values())]
    model = quartiles.select(
        "pool", F.array(*[F.col(f"q{i}")[1] for i in range(size)]).alias("centre"),
        F.array(*[(1 / spread[i]) if i == j else F.lit(0.0) for i in range(size) for j in range(size)])
        .alias("precision"))
    for step in range(steps + 1):
        model = materialize(model)
        away = (x.join(small(model), "pool")
                .withColumn("bin", F.floor(16 * F.log(_distance(xs, F.col("centre"), F.col("precision")) + 1e-3))))
        bins = away.groupBy("pool", "bin").agg(F.count("*").alias("n"))
        edges = (bins.withColumn("below", F.expr("sum(n) over (partition by pool order by bin)"))
                 .withColumn("all", F.expr("sum(n) over (partition by pool)"))
                 .where(F.col("below") >= support * F.col("all"))
                 .groupBy("pool").agg(F.min("bin").alias("edge")))
        if step == steps:
            break
        products = [xs[i] * xs[j] for i in range(size) for j in range(i, size)]
        sums = (away.join(small(edges), "pool").where("bin <= edge").groupBy("pool")
                .agg(F.count("*").cast("double").alias("m0"),
                     *[F.sum(c).alias(f"m{i + 1}") for i, c in enumerate([*xs, *products])]))
        moments = F.array(*[F.col(f"m{i}") for i in range(1 + size + len(products))])
        model = sums.select("pool", F.array(*[F.col(f"m{i + 1}") / F.col("m0") for i in range(size)])
                            .alias("centre"), _precision(moments).alias("precision"))
    scale = F.greatest(F.exp((F.col("edge") + 1) / 16) / _chi_square(support, size), F.lit(1.0))
    return (sources.join(model.join(edges, "pool"), "pool")
            .select("lang", "source", "centre", "precision", scale.alias("scale")))


def judge(rows: DataFrame, model: DataFrame, statistics_column: str, verdict: str,
          confidence: float = 1 - 1e-9) -> DataFrame:
    """``rows`` with the boolean column ``verdict``: passes the fixed limits and lies within
    the distance that an ordinary document exceeds with probability ``1 - confidence``. A row
    whose language and source the model lacks is judged by the fixed limits alone. Repeated
    rows get equal verdicts, and other columns are carried along."""
    size = len(FEATURES)
    lang, source, estimate = (free_name(rows, name) for name in ("model_lang", "model_source", "estimate"))
    model = bounded_broadcast(model.select(
        F.col("lang").alias(lang), F.col("source").alias(source), F.struct("centre", "precision", "scale").alias(estimate)))
    s = F.col(statistics_column)
    near = (_distance(_features(statistics_column), F.col(f"{estimate}.centre"), F.col(f"{estimate}.precision"))
            / F.col(f"{estimate}.scale")
            <= _chi_square(confidence, size))
    joined = rows.join(model, rows["lang"].eqNullSafe(F.col(lang)) & rows["source"].eqNullSafe(F.col(source)), "left")
    return joined.withColumn(verdict, ~base_failed(s) & F.coalesce(near, F.lit(True))).drop(lang, source, estimate)
