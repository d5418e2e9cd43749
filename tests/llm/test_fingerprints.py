from pyspark.sql import functions as F

from strata.llm.fingerprints import GRAM_WORDS, WINDOW, likeness, winnow
from tests.llm.rows import ODD_TEXTS, documents, sentence


def plain(hashes):
    """Positions of the least hash of each window, rightmost on ties."""
    if not hashes:
        return []
    windows = [range(i, i + WINDOW) for i in range(max(1, len(hashes) - WINDOW + 1))]
    return sorted({min((j for j in w if j < len(hashes)), key=lambda j: (hashes[j], -j)) for w in windows})


def test_positions_equal_plain_winnowing(spark):
    texts = [*ODD_TEXTS, "a b c d a b c d a b c d a b", sentence(3, 200)]
    docs = documents(spark, texts, fingerprint="int")
    every = {r.doc_id: [x.hash for x in r.f] for r in winnow(docs, into="f", window=1).collect()}
    repeats = {r.doc_id: r.n for r in docs.select("doc_id", F.size(F.filter(F.split(F.coalesce("text", F.lit("")), r"\s+"), lambda w: w != "")).alias("n")).collect()}
    for r in winnow(docs).collect():
        hashes = every[r.doc_id]
        grams = min(1, repeats[r.doc_id]) if repeats[r.doc_id] < GRAM_WORDS else repeats[r.doc_id] - GRAM_WORDS + 1
        assert len(hashes) == grams
        assert [x.position for x in r.fingerprint] == plain(hashes)
        assert [x.hash for x in r.fingerprint] == [hashes[p] for p in plain(hashes)]


def test_a_shared_passage_leaves_a_shared_hash(spark):
    passage = sentence(11, GRAM_WORDS + WINDOW - 1)
    texts = [f"{sentence(i, i)} {passage} {sentence(i + 50, 9)}" for i in range(1, 30)]
    prints = [{x.hash for x in r.fingerprint} for r in winnow(documents(spark, texts)).collect()]
    assert all(a & b for a in prints for b in prints)


def test_likeness(spark):
    texts = ["", " ", sentence(1, 50), sentence(1, 50), sentence(2, 50)]
    f = {r.doc_id: r.fingerprint for r in winnow(documents(spark, texts)).collect()}
    pairs = spark.createDataFrame([(f[0], f[1]), (f[2], f[3]), (f[2], f[4]), (f[0], f[2])], winnow(documents(spark, [])).selectExpr("fingerprint a", "fingerprint b").schema)
    assert [r.n for r in pairs.select(likeness(F.col("a.hash"), F.col("b.hash")).alias("n")).collect()] == [1.0, 1.0, 0.0, 0.0]
    assert winnow(documents(spark, [])).count() == 0
