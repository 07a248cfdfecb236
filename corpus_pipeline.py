"""Prepare a document table for language-model training, stage by stage.

Every stage takes (spark, docs, folder of tables) and returns the documents that remain,
with the columns of ``documents``; the last returns token ids. ``run`` writes each result to
the shared folder as Parquet and reads it again, so a lost executor never costs more than
the stage at hand.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadlens.llm import contamination, quality_rules, repeated_passages, simhash
from threadlens.llm.batches import free_name, short_batches
from threadlens.llm.queries import encode_documents
from threadlens.operators.common import materialize
from threadlens.session import work_path


def quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    short_batches(spark)
    measured = quality_rules.statistics(F.col("text"))
    model = quality_rules.fit_outlier_model(materialize(docs.select("lang", "source", measured.alias("s"))))
    s, kept = free_name(docs, "statistics"), free_name(docs, "kept")
    return quality_rules.judge(docs.withColumn(s, measured), model, s, kept).where(kept).select(docs.columns)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near duplicates."""
    short_batches(spark)
    groups = simhash.near_duplicates(docs)
    return docs.join(groups.where("doc_id <> component_id").select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def repeated_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the passages that occur earlier. A character goes if any of its
    bytes does, and a document if nothing but spaces is left of it."""
    short_batches(spark)
    kept, spans = free_name(docs, "kept"), free_name(docs, "n_spans")
    cut = repeated_passages.remove_repeats(docs, kept=kept, n_spans=spans)
    whole = F.col(kept).cast("string")
    valid = F.replace(F.make_valid_utf8(whole), F.lit("\ufffd"), F.lit(""))
    return (cut.withColumn("text", F.when(F.col(spans) > 0, valid).otherwise(whole))
            .where(f"`{spans}` = 0 or trim(text) <> ''")
            .withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns))


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that contain no item of the benchmark."""
    short_batches(spark)
    leaks = contamination.contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return docs.join(leaks.select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Piece ids of every document that remains."""
    short_batches(spark)
    return encode_documents(docs)


STAGES = [
    ("quality rules", quality),
    ("SimHash near-dedup", near_duplicates),
    ("suffix-array dedup", repeated_text),
    ("benchmark decontamination", decontamination),
    ("SentencePiece encoding and decoding", tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` of ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = work_path(spark, "corpus", unique=True)
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
