"""Connected components of a link table, by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadlens.operators.common import materialize


def _signature(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first())


def connected_components(links: DataFrame) -> DataFrame:
    """Label every linked node with the smallest node it can reach.

    ``links`` has two long columns ``a`` and ``b``; order and repeats do not matter, rows
    with a null or a link to itself are ignored. Returns ``node`` and ``component`` for
    each node that has a link and is not the smallest of its component.

    Each round points all neighbours of a node to its smallest neighbour, first the
    larger ones and then the smaller ones, so long chains shrink quickly. Minima are
    aggregated before they are joined back, and a hub with very many links is a skewed
    join side, which Spark splits. Rounds are checkpointed to the shared folder.
    """
    links = materialize(
        links.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
        .distinct())
    before = _signature(links)
    while before[0]:
        both = links.union(links.select("v", "u"))
        low = both.groupBy("u").agg(F.least("u", F.min("v")).alias("low"))
        links = (both.join(low, "u").where("v > u")
                 .select(F.col("v").alias("u"), F.col("low").alias("v")).distinct())
        low = links.groupBy("u").agg(F.min("v").alias("low"))
        links = materialize(
            links.join(low, "u")
            .select(F.explode(F.array(F.struct("u", F.col("low").alias("v")),
                                      F.struct(F.col("v").alias("u"), F.col("low").alias("v"))))
                    .alias("link")).select("link.u", "link.v").where("u <> v").distinct())
        after = _signature(links)
        if after == before:
            break
        before = after
    return links.select(F.col("u").alias("node"), F.col("v").alias("component"))
