import pytest

from tests.oracle import assert_same
from threadlens.operators import text as ops
from threadlens.plans import text as jobs

CASES = [
    ("text_features", jobs.text_features, jobs.TEXT_FEATURES_SQL),
    ("char_count", jobs.char_count, jobs.CHAR_COUNT_SQL),
    ("has_citation", jobs.has_citation, jobs.HAS_CITATION_SQL),
    ("has_user_ref", jobs.has_user_ref, jobs.HAS_USER_REF_SQL),
    ("url_count", jobs.url_count, jobs.URL_COUNT_SQL),
    ("remove_urls", jobs.remove_urls, jobs.REMOVE_URLS_SQL),
    ("word_tokens", jobs.word_tokens, jobs.WORD_TOKENS_SQL),
    ("spelling_errors", jobs.spelling_errors, jobs.SPELLING_ERRORS_SQL),
    ("sentiment", jobs.sentiment, jobs.SENTIMENT_SQL),
    ("profanity", jobs.profanity, jobs.PROFANITY_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql_on_odd_rows(spark, odd_dir, name, job, sql):
    assert_same(job(spark, odd_dir), odd_dir, sql)


@pytest.mark.parametrize("name,job,sql", CASES[:1], ids=["text_features"])
def test_matches_sql_at_scale(spark, sf001, name, job, sql):
    assert_same(job(spark, sf001), sf001, sql)


BODIES = [
    ("see https://a.b and http://c.d", 2, False, False, 30),
    ("http://a.b\nhttp://c.d", 1, False, False, 21),
    ("[x](https://a.b)", 1, False, False, 16),
    ("HTTP://A.B", 0, False, False, 10),
    ("http://-a", 0, False, False, 9),
    ("u/bob hi", 0, False, False, 8),
    ("hi u/bob", 0, False, True, 8),
    ("hi /u/bob", 0, False, False, 9),
    ("a > b", 0, True, False, 5),
    ("&gt; quote", 0, False, False, 10),
    ("a\U0001F600", 0, False, False, 2),
    ("", 0, False, False, 0),
    (None, 0, False, False, 0),
]


def test_hand_derived_basic_columns(spark):
    rows = [(f"c{i}", b) for i, (b, *_rest) in enumerate(BODIES)]
    df = spark.createDataFrame(rows, "comment_id string, body string")
    got = {r.comment_id: r for r in ops.basic_text_columns(df).collect()}
    for i, (_body, urls, cite, ref, chars) in enumerate(BODIES):
        r = got[f"c{i}"]
        assert (r.comment_url_refer_count, r.comment_has_citation, r.comment_has_user_ref,
                r.comment_char_count) == (urls, cite, ref, chars), BODIES[i]


def _resources(spark, words, stems, lexicon=(), profane=()):
    return (spark.createDataFrame([(w,) for w in words], "word string"),
            spark.createDataFrame(list(lexicon), "word string, polarity double, subjectivity double, "
                                                 "intensity double, negator boolean"),
            spark.createDataFrame([(w,) for w in profane], "word string"),
            spark.createDataFrame([(s,) for s in stems], "stem string"))


def test_spelling_counts_repeats_in_order(spark):
    word_list, lexicon, profane, allow = _resources(spark, ["the", "cat", "don", "t"], ["barr", "", " "])
    df = spark.createDataFrame([("c1", "The catt don't embarras catt HTTP://X.Y")], "comment_id string, body string")
    r = ops.word_features(df, word_list, lexicon, profane, allow).collect()[0]
    assert r.comment_spelling_error_count == 2
    assert r.meta_comment_spelling_errors == ["catt", "catt"]


def test_sentiment_negation_and_intensifiers(spark):
    lexicon = [("good", 0.5, 0.6, 1.0, False), ("bad", -0.8, 0.9, 1.0, False),
               ("not", 0.0, 0.0, 1.0, True), ("very", 0.0, 0.3, 1.5, False)]
    word_list, lex, profane, allow = _resources(spark, [], [], lexicon, ["darn"])
    df = spark.createDataFrame(
        [("plain", "good"), ("neg", "not good"), ("int", "very good"), ("negint", "not very good"),
         ("clamp", "very very bad"), ("none", "nothing here"), ("swear", "oh darn")],
        "comment_id string, body string")
    got = {r.comment_id: r for r in ops.word_features(df, word_list, lex, profane, allow).collect()}
    assert got["plain"].comment_text_polarity == pytest.approx(0.5)
    assert got["neg"].comment_text_polarity == pytest.approx(-0.25)
    assert got["int"].comment_text_polarity == pytest.approx(0.75)
    assert got["int"].comment_text_subjectivity == pytest.approx(0.9)
    assert got["negint"].comment_text_polarity == pytest.approx(-0.375)
    assert got["clamp"].comment_text_polarity == pytest.approx(-1.0)
    assert got["clamp"].comment_text_subjectivity == pytest.approx(1.0)
    assert got["none"].comment_text_polarity == 0.0 and got["none"].comment_text_subjectivity == 0.0
    assert got["swear"].comment_text_profanity == 1 and got["plain"].comment_text_profanity == 0
