"""Corpus jobs: each applies one operator to the whole tables of a folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadlens.llm import (centroids, chats, contamination, importance, packing, phrases, pieces,
                            quality_rules, repeated_passages, simhash, url_rules, warc)
from threadlens.llm.batches import short_batches
from threadlens.operators.common import materialize
from threadlens.session import work_path


def _table(spark: SparkSession, base: str, name: str) -> DataFrame:
    short_batches(spark)
    return spark.read.parquet(f"{base}/{name}.parquet")


def near_duplicate_documents(spark: SparkSession, base: str) -> DataFrame:
    """Fingerprint of every document and the smallest id among its near duplicates."""
    found = simhash.near_duplicates(_table(spark, base, "documents"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
                        "component_id")


def quality_verdicts(spark: SparkSession, base: str) -> DataFrame:
    """Text statistics of every document and whether the quality rules keep it."""
    docs = _table(spark, base, "documents")
    rows = materialize(docs.select("doc_id", "lang", "source", quality_rules.statistics(F.col("text")).alias("s")))
    judged = quality_rules.judge(rows, quality_rules.fit_outlier_model(rows), "s", "kept")
    return judged.select("doc_id", "s.n_words", "s.word_chars", "s.n_symbols", "s.n_dup_lines",
                         "s.n_repeat_words", quality_rules.base_failed(F.col("s")).alias("base_failed"), "kept")


def repeated_passage_removal(spark: SparkSession, base: str) -> DataFrame:
    """What is left of every document once passages that occur earlier are removed."""
    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    docs = _table(spark, base, "documents").select("doc_id", "text", n_bytes.alias("n_bytes"))
    cut = repeated_passages.remove_repeats(docs)
    return cut.select("doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
                      "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def url_verdicts(spark: SparkSession, base: str) -> DataFrame:
    """Whether each page's URL may be used, and the rule that says so."""
    return url_rules.judge_urls(_table(spark, base, "pages"))


def chat_transcripts(spark: SparkSession, base: str) -> DataFrame:
    """A transcript of every conversation that is no snapshot of a longer one."""
    return chats.render_chats(_table(spark, base, "conversations"))


def archived_pages(spark: SparkSession, base: str) -> DataFrame:
    """Every page as read back from web archives written with equal payloads stored once."""
    folder = work_path(spark, "archives", unique=True)
    return warc.archive_and_read(spark, _table(spark, base, "pages"), folder)


def importance_sample(spark: SparkSession, base: str) -> DataFrame:
    """The documents that importance resampling keeps: as large a share as is good among the
    labelled ones."""
    labels = _table(spark, base, "labels")
    good = F.col("quality") == 1
    share = labels.agg(F.avg(good.cast("int"))).first()[0] or 0.0
    return importance.resample(_table(spark, base, "documents"), labels.where(good), share)


def benchmark_leaks(spark: SparkSession, base: str) -> DataFrame:
    """Benchmark items that documents contain, literally or paraphrased."""
    return contamination.contaminated(_table(spark, base, "documents"), _table(spark, base, "benchmark"))


def tokenizer_model(folder: str | None = None, name: str = "piece_bpe_32k.model") -> pieces.Vocabulary:
    """The piece model in ``folder``, by default the one that TOKENIZER_DIR names."""
    return pieces.Vocabulary.load(os.path.join(folder or os.environ["TOKENIZER_DIR"], name))


def encoded_documents(spark: SparkSession, base: str) -> DataFrame:
    """Piece ids of every document, and whether decoding them gives the text back."""
    return encode_documents(_table(spark, base, "documents"))


def encode_documents(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_tokens``, ``ids`` and ``restored`` for every row of ``docs``."""
    model = tokenizer_model()
    rows = docs.select("doc_id", "text", pieces.encode(F.col("text"), model).alias("ids"))
    return rows.select("doc_id", F.size("ids").alias("n_tokens"), "ids",
                       pieces.decode(F.col("ids"), model).eqNullSafe(F.col("text")).alias("restored"))


def word_tokenizer(folder: str | None = None, name: str = "word_bpe_49k.json") -> str:
    """The word tokenizer's JSON in ``folder``, by default the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def packed_documents(spark: SparkSession, base: str) -> DataFrame:
    """Every document's place in training sequences of 2048 tokens, with a checksum of each
    piece's ids."""
    pieces_ = packing.pack(_table(spark, base, "documents"), word_tokenizer())
    return pieces_.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                          "sequence_id", "offset")


def vector_clusters(spark: SparkSession, base: str) -> DataFrame:
    """The cluster of every embedding, its distance from the centroid, and how closely the
    cluster and all clusters together lie around their centroids."""
    assigned, summary = centroids.cluster(_table(spark, base, "embeddings"))
    total = summary.agg(F.sum("inertia")).first()[0] or 0
    shown = summary.select(
        "cluster", F.col("inertia").alias("cluster_inertia"), F.lit(total).cast("bigint").alias("inertia"),
        F.sha2(F.array_join(F.col("centroid").cast("array<string>"), ","), 256).alias("centroid_sha256"))
    return assigned.join(F.broadcast(shown), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def collocations(spark: SparkSession, base: str) -> DataFrame:
    """The phrases of each language whose words belong together most."""
    return phrases.collocations(_table(spark, base, "documents"))
