"""Packing, clustering and phrase mining against plain versions over small tables."""

import hashlib
import math
import os
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from threadlens.llm import centroids, packing, phrases, queries

DOCS = "doc_id bigint, text string, lang string, length int, start int"


# ------------------------------------------------------------------------------- packing

@pytest.fixture(scope="module")
def model():
    return queries.word_tokenizer()


def plain_ids(model, text):
    from tokenizers import Tokenizer
    return Tokenizer.from_str(model).encode(text or "", add_special_tokens=False).ids + [1]


# Invented texts: odd white space, accents, signs, a special token's name, one very long word.
ODD_TEXTS = ["Don't  stop\tme, I'M   22% sure...", "Été naïf — é ΣΑΣ ß", "a <|endoftext|> b", "", None, " \n ",
             "x" * 3000, "one two " * 4000, "one two " * 4000, "日本語 text 1²3 !!?a", "\x1c tail\x85end ."]


def test_word_tokenizer_equals_whole_texts(model):
    tokenizer = packing.WordTokenizer(model)
    for text in filter(None, ODD_TEXTS):
        ids, ends = tokenizer.encode([text.encode(), b"again"])
        assert ids[:ends[0]].tolist() == plain_ids(model, text)[:-1]
        assert len(ends) == 2


@pytest.mark.parametrize("group", [1 << 20, 5000])
def test_packing_keeps_every_token_without_padding(spark, model, monkeypatch, group):
    monkeypatch.setattr(packing, "GROUP", group)
    rows = [(i if i != 3 else None, text, "en", 0, 0) for i, text in enumerate(ODD_TEXTS)]
    pieces = packing.pack(spark.createDataFrame(rows, DOCS).coalesce(2), model, limit=512).collect()
    found, places = defaultdict(list), defaultdict(list)
    for p in pieces:
        found[p.doc_id].append((p.start, np.frombuffer(p.ids, "<u4").tolist()))
        places[p.sequence_id].append((p.offset, p.length))
        assert p.length * 4 == len(p.ids) and p.doc_tokens == len(plain_ids(model, ODD_TEXTS[3 if p.doc_id is None else p.doc_id]))
    for doc_id, text, *_ in rows:
        ids = []
        for start, part in sorted(found[doc_id]):
            assert start == len(ids)
            ids += part
        assert ids == plain_ids(model, text)
    for parts in places.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 512 and end & (end - 1) == 0


def test_plan_balances_cost():
    lengths = [int(x) for x in np.random.default_rng(1).integers(10, 1500, 400)]
    cost = Counter()
    for document, start, length, sequence, offset in packing.plan(lengths, 2048, 1024):
        cost[sequence] += packing.attention_cost(length, 1024)
    whole = sorted(cost.values())[-(sum(lengths) // 2048):]
    assert max(whole) < 1.2 * sum(whole) / len(whole)


def test_packing_an_empty_table(spark, model):
    assert packing.pack(spark.createDataFrame([], DOCS), model).count() == 0


# ---------------------------------------------------------------------------- clustering

def plain_clusters(rows, k, rounds, size):
    kept = [(i, [math.floor(256 * float(x)) for x in v]) for i, v in rows
            if v is not None and len(v) == size and all(x is not None and math.isfinite(x) for x in v)]
    middle = [v for _, v in sorted(kept, key=lambda r: hashlib.sha256(f"2:{r[0]}".encode()).hexdigest())[:k]]
    for last in range(rounds + 1):
        near = [min((sum((a - b) ** 2 for a, b in zip(v, c)), j) for j, c in enumerate(middle)) for _, v in kept]
        for j in range(len(middle) if last < rounds else 0):
            own = [v for (_, v), (_, at) in zip(kept, near) if at == j]
            if own:
                middle[j] = [sum(x) // len(own) for x in zip(*own)]
    return sorted((i, j, d) for (i, _), (d, j) in zip(kept, near)), middle


@pytest.mark.parametrize("k", [1, 4, 30])
def test_clusters_equal_plain_version(spark, k):
    random = np.random.default_rng(k)
    # Coarse values, so that many distances tie; a few vectors repeat or can't be used.
    rows = [(i, (random.integers(-3, 4, 6) / 256).tolist()) for i in range(300)]
    rows += [(i, rows[0][1]) for i in range(300, 320)]
    rows += [(400, None), (401, [0.5] * 5), (402, [0.5] * 5 + [None]), (403, [float("nan")] * 6), (404, [float("inf")] * 6), (405, [])]
    df = spark.createDataFrame([(i, v, 1.0) for i, v in rows], "vec_id bigint, embedding array<float>, distance double")
    assigned, summary = centroids.cluster(df, k=k, rounds=3, size=6)
    expected, middle = plain_clusters(rows, k, 3, 6)
    assert sorted(map(tuple, assigned.collect())) == expected
    totals = {r.cluster: r for r in summary.collect()}
    assert [totals[j].centroid for j in range(k)] == middle
    assert sum(r.inertia for r in totals.values()) == sum(d for *_, d in expected)


def test_clusters_of_few_or_no_vectors(spark):
    few = spark.createDataFrame([(None, [1.0, 2.0]), (7, [1.0, 2.0])], "vec_id bigint, embedding array<double>")
    assigned, summary = centroids.cluster(few, k=5, size=2)
    assert [(r.cluster, r.distance) for r in assigned.collect()] == [(0, 0), (0, 0)] and summary.count() == 2
    assigned, summary = centroids.cluster(few.limit(0), k=5, size=2)
    assert assigned.count() == 0 and summary.count() == 0


# ------------------------------------------------------------------------------- phrases

def plain_collocations(rows, least, per_language, absorbed):
    found, n = defaultdict(Counter), Counter()
    for text, lang in rows:
        lang = "und" if lang is None else lang
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\x0a-\x0d]", lowered):
            words = re.findall("[^\x20\x09]+", piece)
            n[lang] += len(words)
            for size in range(1, 6):
                found[lang].update(zip(*[words[i:] for i in range(size)]))
    result = []
    for lang, counts in found.items():
        frequent = {p: a for p, a in counts.items() if len(p) > 1 and a >= least}
        scored = []
        for p, a in frequent.items():
            if any(len(q) > len(p) and 100 * b >= absorbed * a and any(q[i:i + len(p)] == p for i in range(len(q)))
                   for q, b in frequent.items()):
                continue
            score, _, left, right = min((1000 * a * n[lang] // (counts[p[:k]] * counts[p[k:]]), k, counts[p[:k]], counts[p[k:]])
                                        for k in range(1, len(p)))
            scored.append((-score, -a, " ".join(p).encode(), left, right))
        result += [(lang, rank, p.decode(), -a, left, right, n[lang], -score)
                   for rank, (score, a, p, left, right) in enumerate(sorted(scored)[:per_language], 1)]
    return sorted(result)


@pytest.mark.parametrize("absorbed", [100, 60])
def test_collocations_equal_plain_version(spark, monkeypatch, absorbed):
    monkeypatch.setattr(phrases, "SHARD_WORDS", 500)  # so that many transducers are united
    monkeypatch.setattr(phrases, "FAN_IN", 2)
    random = np.random.default_rng(3)
    words = ["the", "New", "york", "ÄRGER", "ärger", "of", "a\x00b", "—", "x" * 500]
    texts = [" ".join(random.choice(words, 60, p=[.3, .2, .15, .1, .05, .1, .04, .03, .03])) for _ in range(80)]
    texts += ["New York, new\tyork.\nnew york!", "  ", "", None, "the the the the the the the"] * 3
    rows = [(text, ["en", "de", None, "und", ""][i % 5]) for i, text in enumerate(texts)]
    docs = spark.createDataFrame([(i, t, l, 1, 2) for i, (t, l) in enumerate(rows)],
                                 "doc_id int, text string, lang string, n int, a int").repartition(3)
    found = phrases.collocations(docs, least=5, per_language=40, absorbed=absorbed)
    assert sorted(map(tuple, found.collect())) == plain_collocations(rows, 5, 40, absorbed)


def test_collocations_of_an_empty_table(spark):
    assert phrases.collocations(spark.createDataFrame([], DOCS)).count() == 0


def test_transducers_share_states_and_add_up():
    first = phrases.CountTransducer.build([(("a", "x"), 2), (("b", "x"), 2), (("b", "y"), 1)])
    second = phrases.CountTransducer.build([(("a",), 4), (("b", "x"), 3)])
    assert len(first.states) == 5  # "x" leads to one state from "a" and "b"
    both = phrases.united([first, second])
    assert dict(both.items()) == {("a",): 4, ("a", "x"): 2, ("b", "x"): 5, ("b", "y"): 1}
    wanted = phrases.CountTransducer.build([(("a", "x"), 1), (("b",), 1), (("b", "x"), 1), (("c",), 1)])
    assert dict(both.composed(wanted)) == {("a", "x"): 2, ("b", "x"): 5}


def test_queries_run_on_odd_rows(spark, odd_dir):
    packed = queries.packed_documents(spark, odd_dir).groupBy("doc_id", "doc_tokens").sum("length").collect()
    assert all(r.doc_tokens == r["sum(length)"] for r in packed)
    assert len(packed) == spark.read.parquet(os.path.join(odd_dir, "documents.parquet")).select("doc_id").distinct().count()
    assert queries.vector_clusters(spark, odd_dir).columns == [
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"]
