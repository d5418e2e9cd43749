import math
import random
import re
from collections import Counter

from strata.llm import search
from tests.llm.rows import ODD_TEXTS, documents, sentence

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms_of(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute_force(docs, queries, top=10):
    """docs and queries as (id, text); scores every document for every query."""
    counted = [(i, Counter(terms_of(t))) for i, t in docs]
    n_docs = sum(bool(c) for _, c in counted)
    n_terms = sum(c.total() for _, c in counted)
    held = Counter(t for _, c in counted for t in c)
    answers = []
    for item, text in queries:
        scored = []
        for doc, counts in counted:
            length = 10 + 90 * counts.total() * n_docs // max(1, n_terms)
            score = sum(
                math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held[t] + 1)))
                * (10**9 * counts[t] // (1000 * counts[t] + 8 * length))
                for t in set(terms_of(text))
            )
            if score > 0:
                scored.append((-score, doc is None, doc))
        scored.sort(key=lambda s: (s[0], s[1], s[2] or 0))
        answers += [(item, rank, s[2], -s[0]) for rank, s in enumerate(scored[:top], 1)]
    return answers


def ranked(spark, docs, queries, **options):
    docs = spark.createDataFrame(docs, "doc_id long, text string").selectExpr("*", "1 as score", "2 as terms")
    queries = spark.createDataFrame(queries, "item_id long, text string")
    return [tuple(r) for r in search.rank_documents(docs.repartition(3), queries, **options).collect()]


def in_order(rows):
    return sorted(rows, key=lambda r: (r[0], r[1]))


def test_equals_scoring_every_document(spark):
    rng = random.Random(5)
    texts = [sentence(i % 400, rng.randint(1, 200)) for i in range(1500)]
    docs = [*enumerate(texts), (None, texts[7]), (None, "ba NE-tir"), (7, texts[7])]
    queries = [(i, " ".join(rng.sample(rng.choice(texts).split() * 2, 2)) + " ba " + sentence(i, 20)) for i in range(30)]
    assert in_order(ranked(spark, docs, queries)) == brute_force(docs, queries)


def test_blocks_out_of_reach_are_skipped(spark, monkeypatch):
    # Small shares, so that a task searches many of them; one word is in every text.
    monkeypatch.setattr(search, "_SHARE_CELLS", 2000)
    docs = [(i, f"the {sentence(i % 50, 12)}") for i in range(600)]
    queries = [(i, docs[i * 11][1]) for i in range(20)]
    assert in_order(ranked(spark, docs, queries, top=3)) == brute_force(docs, queries, 3)


def test_several_passes_and_odd_rows(spark, monkeypatch):
    monkeypatch.setattr(search, "PASS_TERMS", 5)
    docs = [*enumerate(ODD_TEXTS), (50, "Été été ÉTÉ 1_a"), (51, "kK K")]
    queries = [(1, "one TWO words"), (2, None), (3, "!?"), (4, "x é 1 a"), (5, "same text same"), (6, "k été"), (6, "none such")]
    assert in_order(ranked(spark, docs, queries)) == brute_force(docs, queries)
    assert ranked(spark, [], queries) == [] == ranked(spark, docs, [])
    assert search.rank_documents(documents(spark, ["a b", "b"]), spark.createDataFrame([(1, "b")], "item_id long, text string")).count() == 2
