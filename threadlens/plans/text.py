"""Text-feature jobs over the reconciled comment table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from threadlens.functions.text import URL_PATTERN
from threadlens.operators import text as ops
from threadlens.operators.common import materialize
from threadlens.operators.ingest import top_level_comments
from threadlens.plans.ingest import COMMENT_TABLE_CTES, comment_table
from threadlens.sources import ForumTables


def text_table(tables: ForumTables, comments: DataFrame) -> DataFrame:
    """The nine text columns for the given comments (lazy)."""
    return ops.text_features(comments, tables.word_list, tables.lexicon, tables.profane_terms,
                             tables.allowlist)


def _bodies(tables: ForumTables) -> DataFrame:
    """The comments' texts, reconciled once for all that read them."""
    return materialize(comment_table(tables).select("comment_id", "body"))


def text_features(spark: SparkSession, base: str) -> DataFrame:
    """The nine text columns of every top-level comment."""
    tables = ForumTables(spark, base)
    return text_table(tables, materialize(top_level_comments(comment_table(tables)).select("comment_id", "body")))


def _basic(spark: SparkSession, base: str, column: str) -> DataFrame:
    return ops.basic_text_columns(comment_table(ForumTables(spark, base))).select("comment_id", column)


def char_count(spark: SparkSession, base: str) -> DataFrame:
    """Length of each comment in characters."""
    return _basic(spark, base, "comment_char_count")


def has_citation(spark: SparkSession, base: str) -> DataFrame:
    """Whether each comment quotes, marked by '>'."""
    return _basic(spark, base, "comment_has_citation")


def has_user_ref(spark: SparkSession, base: str) -> DataFrame:
    """Whether each comment mentions a user (' u/')."""
    return _basic(spark, base, "comment_has_user_ref")


def url_count(spark: SparkSession, base: str) -> DataFrame:
    """Number of link tokens in each comment."""
    return _basic(spark, base, "comment_url_refer_count")


def remove_urls(spark: SparkSession, base: str) -> DataFrame:
    """Each comment lower-cased with its link tokens removed."""
    return ops.clean_text(comment_table(ForumTables(spark, base)))


def word_tokens(spark: SparkSession, base: str) -> DataFrame:
    """The words of each comment with their positions."""
    return ops.word_tokens(comment_table(ForumTables(spark, base)))


def spelling_errors(spark: SparkSession, base: str) -> DataFrame:
    """Per comment: misspelled words, counted with repeats and listed in order."""
    tables = ForumTables(spark, base)
    found = ops.word_features(_bodies(tables), word_list=tables.word_list, allowlist=tables.allowlist)
    return found.select("comment_id", "comment_spelling_error_count", "meta_comment_spelling_errors")


def sentiment(spark: SparkSession, base: str) -> DataFrame:
    """Per comment: lexicon polarity and subjectivity."""
    tables = ForumTables(spark, base)
    found = ops.word_features(_bodies(tables), lexicon=tables.lexicon)
    return found.select("comment_id", "comment_text_polarity", "comment_text_subjectivity")


def profanity(spark: SparkSession, base: str) -> DataFrame:
    """Per comment: 1 when it contains an offensive word, else 0."""
    tables = ForumTables(spark, base)
    found = ops.word_features(_bodies(tables), profane_terms=tables.profane_terms)
    return found.select("comment_id", "comment_text_profanity")


# ------------------------------------------------------------------ reference SQL (DuckDB)

TEXT_CTES = COMMENT_TABLE_CTES + rf""",
texts AS (SELECT comment_id, post_id, parent_id, coalesce(body, '') AS body FROM comments),
cleaned AS (
  SELECT comment_id, body,
         array_to_string(list_filter(string_split(lower(body), ' '),
                                     lambda p: NOT regexp_matches(p, '{URL_PATTERN}')), ' ') AS clean_text
  FROM texts),
toks AS (SELECT comment_id, regexp_extract_all(clean_text, '\pL+') AS w FROM cleaned),
words AS (
  SELECT comment_id, pos, w[pos] AS word,
         CASE WHEN pos > 1 THEN w[pos - 1] END AS prev1,
         CASE WHEN pos > 2 THEN w[pos - 2] END AS prev2
  FROM (SELECT comment_id, w, generate_subscripts(w, 1) AS pos FROM toks)),
stems AS (SELECT DISTINCT trim(stem) AS stem FROM allowlist WHERE trim(stem) <> ''),
lex AS (SELECT word, polarity, subjectivity, intensity, negator,
               NOT negator AND intensity <> 1 AS intensifier FROM lexicon),
errors AS (
  SELECT comment_id, pos, word FROM words t
  WHERE word NOT IN (SELECT word FROM word_list)
    AND NOT EXISTS (SELECT 1 FROM stems s WHERE contains(t.word, s.stem))),
spelling AS (
  SELECT t.comment_id, count(e.word) AS comment_spelling_error_count,
         coalesce(list(e.word ORDER BY e.pos) FILTER (WHERE e.word IS NOT NULL), []) AS meta_comment_spelling_errors
  FROM texts t LEFT JOIN errors e ON e.comment_id = t.comment_id GROUP BY t.comment_id),
scored AS (
  SELECT t.comment_id,
    greatest(-1, least(1, l.polarity * (CASE WHEN m1.intensifier THEN m1.intensity ELSE 1 END)
      * (CASE WHEN (CASE WHEN m1.intensifier THEN coalesce(m2.negator, false)
                         ELSE coalesce(m1.negator, false) END) THEN -0.5 ELSE 1 END))) AS p,
    greatest(0, least(1, l.subjectivity * (CASE WHEN m1.intensifier THEN m1.intensity ELSE 1 END))) AS s
  FROM words t JOIN lex l ON l.word = t.word AND NOT l.negator AND NOT l.intensifier
  LEFT JOIN lex m1 ON m1.word = t.prev1 AND (m1.negator OR m1.intensifier)
  LEFT JOIN lex m2 ON m2.word = t.prev2 AND (m2.negator OR m2.intensifier)),
sentiment AS (
  SELECT t.comment_id,
         coalesce(avg(s.p), 0)::DOUBLE AS comment_text_polarity,
         coalesce(avg(s.s), 0)::DOUBLE AS comment_text_subjectivity
  FROM texts t LEFT JOIN scored s ON s.comment_id = t.comment_id GROUP BY t.comment_id),
profanity AS (
  SELECT t.comment_id,
         CAST(count(w.word) FILTER (WHERE w.word IN (SELECT word FROM profane_terms)) > 0 AS INTEGER)
           AS comment_text_profanity
  FROM texts t LEFT JOIN words w ON w.comment_id = t.comment_id GROUP BY t.comment_id),
basic AS (
  SELECT comment_id,
         len(list_filter(string_split(body, ' '), lambda p: regexp_matches(p, '{URL_PATTERN}')))::BIGINT
           AS comment_url_refer_count,
         contains(body, '>') AS comment_has_citation,
         contains(body, ' u/') AS comment_has_user_ref,
         length(body)::BIGINT AS comment_char_count
  FROM texts),
text_all AS (
  SELECT b.comment_id, s.comment_text_polarity, s.comment_text_subjectivity, p.comment_text_profanity,
         e.comment_spelling_error_count, b.comment_url_refer_count, b.comment_has_citation,
         b.comment_has_user_ref, b.comment_char_count, e.meta_comment_spelling_errors
  FROM basic b JOIN sentiment s USING (comment_id) JOIN profanity p USING (comment_id)
  JOIN spelling e USING (comment_id))
"""

# The same chain without the comment-table CTEs, for composing larger queries.
TEXT_PART = TEXT_CTES.removeprefix(COMMENT_TABLE_CTES)

TEXT_FEATURES_SQL = f"""WITH {TEXT_CTES}
SELECT a.* FROM text_all a JOIN texts t USING (comment_id) WHERE t.parent_id = 't3_' || t.post_id
"""

CHAR_COUNT_SQL = f"WITH {TEXT_CTES} SELECT comment_id, comment_char_count FROM basic"
HAS_CITATION_SQL = f"WITH {TEXT_CTES} SELECT comment_id, comment_has_citation FROM basic"
HAS_USER_REF_SQL = f"WITH {TEXT_CTES} SELECT comment_id, comment_has_user_ref FROM basic"
URL_COUNT_SQL = f"WITH {TEXT_CTES} SELECT comment_id, comment_url_refer_count FROM basic"
REMOVE_URLS_SQL = f"WITH {TEXT_CTES} SELECT comment_id, clean_text FROM cleaned"
WORD_TOKENS_SQL = f"WITH {TEXT_CTES} SELECT comment_id, (pos - 1)::BIGINT AS position, word FROM words"
SPELLING_ERRORS_SQL = f"WITH {TEXT_CTES} SELECT * FROM spelling"
SENTIMENT_SQL = f"WITH {TEXT_CTES} SELECT * FROM sentiment"
PROFANITY_SQL = f"WITH {TEXT_CTES} SELECT * FROM profanity"
