"""threadlens: comment-credibility analytics for threaded discussion forums on Spark.

The library turns raw forum data (archived and live copies of comments, posts, author
profiles and author histories) into a per-comment feature dataset, labels comments by
their vote score, and trains and evaluates classifiers on the result. Every step is a
``DataFrame -> DataFrame`` function or an MLlib pipeline, so one run handles any number
of posts at once.

Layout:

- ``sources``: readers for the raw tables (explicit schemas) and the resource tables.
- ``functions``: column expressions shared by many operators (ids, time, text).
- ``operators``: the building blocks (ingest, reply trees, history, text, dataset,
  preparation, evaluation).
- ``models``: MLlib training, tuning and projections.
- ``streaming``: incremental and streaming ingest.
- ``plans``: end-to-end jobs that read a folder of tables and return a DataFrame.
"""

__version__ = "0.1.0"
