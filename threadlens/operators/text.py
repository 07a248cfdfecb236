"""Text features: links, quoting, mentions, length, spelling, sentiment and profanity.

Word-level features share one pass: the words of every comment are exploded with their
position and the two words before them, looked up in one word table built from the
dictionary, the sentiment lexicon and the profane-term list (broadcast to every task
once its row count is checked), and aggregated back per comment. Every token
of a comment is produced in the same task as the comment, so map-side partial
aggregation reduces each comment to one row before the single shuffle; no token row
crosses the network.

Sentiment rule: a lexicon entry marked ``negator`` is a negator; one with intensity
other than 1 is an intensifier; all other entries are scored words. Each occurrence of a
scored word takes its polarity p and subjectivity s; an intensifier just before it
multiplies both by its intensity; a negator just before it (or before that intensifier)
multiplies p by -0.5; p is clamped to [-1, 1] and s to [0, 1]. The comment's values are
the means over occurrences, 0 when there are none.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadlens.functions import text as T
from threadlens.functions.core import simple_lower
from threadlens.operators.common import bounded_broadcast, materialize, within_rows
from threadlens.operators.history import load_allowlist
from threadlens.schemas import RAW

def basic_text_columns(comments: DataFrame) -> DataFrame:
    """Per comment: link count, citation, user mention and character count."""
    body = T.body_or_empty()
    return comments.select(
        "comment_id",
        T.url_count(body).alias("comment_url_refer_count"),
        T.has_citation(body).alias("comment_has_citation"),
        T.has_user_ref(body).alias("comment_has_user_ref"),
        T.char_count(body).alias("comment_char_count"))


# A link's host is looked at without being consumed, since another link may begin in it.
LINK_HOST = r"(?i)https?://(?=([\p{L}\p{Nd}.-]+))"


def cited_sources(comments: DataFrame, low: int = -10, high: int = 30) -> DataFrame:
    """Per linked web site: comments that link to it, and those of them with a score below
    ``low`` and above ``high``. A comment counts once for a site however often it links there.

    Hosts are found beside their comment; only (site, score) pairs are aggregated, partly
    before they move, and never the texts. Letter case, outer dots and one leading ``www.``
    do not tell sites apart."""
    hosts = F.array_distinct(F.transform(
        F.regexp_extract_all("body", F.lit(LINK_HOST), F.lit(1)),
        lambda host: F.regexp_replace(F.btrim(simple_lower(host), F.lit(".")), r"^www\.", "")))
    cited = comments.select("score", F.explode(hosts).alias("source")).where("source <> ''")
    return cited.groupBy("source").agg(
        F.count(F.lit(1)).alias("comments"), F.count_if(F.col("score") < low).alias("misinformation"),
        F.count_if(F.col("score") > high).alias("credible"))


def clean_text(comments: DataFrame) -> DataFrame:
    """Per comment: lower-cased text with link pieces removed."""
    return comments.select("comment_id", T.remove_urls(T.body_or_empty()).alias("clean_text"))


def word_tokens(comments: DataFrame) -> DataFrame:
    """One row per word: comment_id, 0-based position and word."""
    words = comments.select("comment_id", T.words(T.body_or_empty()).alias("w"))
    return words.select("comment_id", F.posexplode("w").alias("position", "word")) \
        .withColumn("position", F.col("position").cast("bigint"))


def excused_words(words: DataFrame, allowlist: DataFrame) -> DataFrame:
    """The different values of ``word`` that contain a known-spelling stem. Every part of a
    word that is as long as some stem is joined to the stems, so their number does not
    matter; only their different lengths reach the plan."""
    stems = load_allowlist(allowlist)
    lengths = [r.n for r in stems.select(F.length("stem").alias("n")).distinct().collect()]
    if not lengths:
        return words.select("word").limit(0)
    parts = F.transform(F.array(*map(F.lit, sorted(lengths))), lambda n: F.transform(
        F.sequence(F.lit(1), F.greatest(F.length("word") - n + 1, F.lit(1))), lambda i: F.substring(F.col("word"), i, n)))
    return (words.select("word", F.explode(F.flatten(parts)).alias("stem"))
            .join(stems, "stem", "left_semi").select("word").distinct())


def word_table(word_list: DataFrame, lexicon: DataFrame, profane_terms: DataFrame) -> DataFrame:
    """One row per known word: dictionary membership, profanity and lexicon role."""
    dictionary = word_list.select("word", F.lit(True).alias("in_dict")).distinct()
    profane = profane_terms.select("word", F.lit(True).alias("profane")).distinct()
    lex = lexicon.select(
        "word", "polarity", "subjectivity", "intensity",
        F.coalesce("negator", F.lit(False)).alias("negator"),
        (~F.coalesce("negator", F.lit(False)) & (F.col("intensity") != 1.0)).alias("intensifier"))
    lex = lex.withColumn("scored", ~F.col("negator") & ~F.col("intensifier"))
    return (dictionary.join(profane, "word", "full").join(lex, "word", "full")
            .select("word",
                    F.coalesce("in_dict", F.lit(False)).alias("in_dict"),
                    F.coalesce("profane", F.lit(False)).alias("profane"),
                    F.coalesce("negator", F.lit(False)).alias("negator"),
                    F.coalesce("intensifier", F.lit(False)).alias("intensifier"),
                    F.coalesce("scored", F.lit(False)).alias("scored"),
                    "polarity", "subjectivity", "intensity"))


def _tokens_in_context(comments: DataFrame, carry: list[str]) -> DataFrame:
    """Every word with its position and the two words before it; a comment without
    words keeps one row with NULL word so it still reaches the aggregate."""
    words = comments.select("comment_id", *carry, T.words(T.body_or_empty()).alias("w"))
    exploded = words.select("comment_id", *carry, "w", F.posexplode_outer("w").alias("pos", "word"))
    return exploded.select(
        "comment_id", *carry, "pos", "word",
        F.when(F.col("pos") >= 1, F.element_at("w", F.col("pos"))).alias("prev1"),
        F.when(F.col("pos") >= 2, F.element_at("w", F.col("pos") - 1)).alias("prev2"))


def word_features(comments: DataFrame, word_list: DataFrame | None = None, lexicon: DataFrame | None = None,
                  profane_terms: DataFrame | None = None, allowlist: DataFrame | None = None,
                  carry: list[str] | None = None) -> DataFrame:
    """Per comment: polarity, subjectivity, profanity, spelling-error count and the
    ordered list of misspelled words (repeats kept). ``carry`` names per-comment columns
    passed through unchanged. A word table left out counts as empty; without a dictionary no
    word is looked up for spelling, and what the result says of it means nothing.

    ``comments`` is read twice, so it should be a stored table."""
    carry = carry or []
    spelled = word_list is not None
    word_list, lexicon, profane_terms, allowlist = (
        comments.sparkSession.createDataFrame([], RAW[name]) if table is None else table
        for name, table in (("word_list", word_list), ("lexicon", lexicon), ("profane_terms", profane_terms),
                            ("allowlist", allowlist)))
    # The word table is built once (it feeds three joins) and broadcast after its row
    # count is checked; the modifier tables are subsets of it.
    words = materialize(word_table(word_list, lexicon, profane_terms))
    hint = F.broadcast if within_rows(words) else (lambda df: df)
    info = hint(words)
    modifiers = words.where(F.col("negator") | F.col("intensifier")).select(
        "word", "negator", "intensifier", "intensity")
    m1 = hint(modifiers.select(
        F.col("word").alias("prev1"), F.col("negator").alias("p1_neg"),
        F.col("intensifier").alias("p1_int"), F.col("intensity").alias("p1_intensity")))
    m2 = hint(modifiers.select(F.col("word").alias("prev2"), F.col("negator").alias("p2_neg")))
    spoken = comments.select(F.explode(T.words(T.body_or_empty())).alias("word")).distinct()
    unknown = spoken.join(words.where("in_dict"), "word", "left_anti")
    excused = excused_words(unknown, allowlist) if spelled else words.select("word").limit(0)
    excused = materialize(excused.withColumn("excused", F.lit(True)))
    tokens = (_tokens_in_context(comments, carry)
              .join(info, "word", "left")
              .join(bounded_broadcast(excused), "word", "left")
              .join(m1, "prev1", "left")
              .join(m2, "prev2", "left"))

    p1_int = F.coalesce("p1_int", F.lit(False))
    factor = F.when(p1_int, F.col("p1_intensity")).otherwise(F.lit(1.0))
    negated = F.when(p1_int, F.coalesce("p2_neg", F.lit(False))).otherwise(F.coalesce("p1_neg", F.lit(False)))
    pol = F.col("polarity") * factor * F.when(negated, F.lit(-0.5)).otherwise(F.lit(1.0))
    subj = F.col("subjectivity") * factor
    scored = F.coalesce("scored", F.lit(False))
    pol = F.when(scored, F.greatest(F.lit(-1.0), F.least(F.lit(1.0), pol)))
    subj = F.when(scored, F.greatest(F.lit(0.0), F.least(F.lit(1.0), subj)))
    error = (F.col("word").isNotNull() & ~F.coalesce("in_dict", F.lit(False))
             & F.col("excused").isNull())

    agg = tokens.groupBy("comment_id").agg(
        *[F.first(c).alias(c) for c in carry],
        F.coalesce(F.avg(pol), F.lit(0.0)).alias("comment_text_polarity"),
        F.coalesce(F.avg(subj), F.lit(0.0)).alias("comment_text_subjectivity"),
        F.coalesce(F.max(F.coalesce("profane", F.lit(False)).cast("int")), F.lit(0)).alias("comment_text_profanity"),
        F.count_if(error).alias("comment_spelling_error_count"),
        F.sort_array(F.collect_list(F.when(error, F.struct("pos", "word")))).alias("errs"))
    return agg.select("comment_id", *carry, "comment_text_polarity", "comment_text_subjectivity",
                      "comment_text_profanity", "comment_spelling_error_count",
                      F.transform("errs", lambda e: e["word"]).alias("meta_comment_spelling_errors"))


def text_features(comments: DataFrame, word_list: DataFrame, lexicon: DataFrame,
                  profane_terms: DataFrame, allowlist: DataFrame) -> DataFrame:
    """The nine text columns per comment, in one pass over the comments."""
    body = T.body_or_empty()
    basic = comments.select(
        "comment_id", "body",
        T.url_count(body).alias("comment_url_refer_count"),
        T.has_citation(body).alias("comment_has_citation"),
        T.has_user_ref(body).alias("comment_has_user_ref"),
        T.char_count(body).alias("comment_char_count"))
    carry = ["comment_url_refer_count", "comment_has_citation", "comment_has_user_ref",
             "comment_char_count"]
    words = word_features(basic, word_list, lexicon, profane_terms, allowlist, carry)
    return words.select(
        "comment_id", "comment_text_polarity", "comment_text_subjectivity", "comment_text_profanity",
        "comment_spelling_error_count", "comment_url_refer_count", "comment_has_citation",
        "comment_has_user_ref", "comment_char_count", "meta_comment_spelling_errors")
