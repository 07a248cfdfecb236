"""A trained profanity model: what makes a text offensive, learnt from rated texts.

Texts become sparse vectors of the different words they contain, by hash, and a logistic
regression weighs them. So offensive words that no list knows count as well, and ordinary
ones count against. The fitted pipeline is plain MLlib and can be saved like the others.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadlens.functions import text as T
from threadlens.functions.core import hash_bucket
from threadlens.models.prepare import TEST, TRAIN


def split_by_text(body: Column, test_every: int = 5) -> Column:
    """'test' for one different text in ``test_every``, else 'train'; equal texts share a split."""
    return F.when(hash_bucket(F.concat(F.lit("0:"), body)) % test_every == 0, TEST).otherwise(TRAIN)


def rated_rows(rated: DataFrame) -> DataFrame:
    """Texts with an agreed rating: ``id``, ``body``, ``split`` and ``label`` (1 if offensive)."""
    usable = rated.where(F.col("body").isNotNull() & F.col("offensive").isNotNull())
    return usable.select(F.col("text_id").cast("string").alias("id"), "body",
                         split_by_text(F.col("body")).alias("split"), F.col("offensive").cast("int").alias("label"))


def _worded(rows: DataFrame) -> DataFrame:
    return rows.withColumn("words", T.words(T.body_or_empty()))


def fit_profanity(train: DataFrame, buckets: int = 1 << 16, penalty: float = 1e-4) -> PipelineModel:
    """Fit the model on ``body`` and ``label``. Its size follows ``buckets``, not the texts."""
    return Pipeline(stages=[
        HashingTF(inputCol="words", outputCol="word_vector", numFeatures=buckets, binary=True),
        LogisticRegression(featuresCol="word_vector", labelCol="label", regParam=penalty, maxIter=100, standardization=False),
    ]).fit(_worded(train))


def predict_profanity(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """``rows`` with ``prediction``: 1 if the text is offensive, else 0. Letter case and links
    make no difference."""
    scored = model.transform(_worded(rows)).withColumn("prediction", F.col("prediction").cast("int"))
    return scored.drop("words", "word_vector", "rawPrediction", "probability")
