import math

import pytest
from pyspark.sql import functions as F

from strata.llm import mixing
from tests.llm.rows import ODD_TEXTS, documents


def test_counts_invert_the_poisson_distribution(spark):
    for rate in (0.2, 1.0, 7.5):
        u = mixing.hashed_uniform(3, F.lit(1), F.col("id"))
        rows = spark.range(300).select(u.alias("u"), mixing.poisson_count(F.lit(rate), 3, F.col("id")).alias("k")).collect()
        for r in rows:
            below = [sum(math.exp(-rate) * rate**i / math.factorial(i) for i in range(k + 1)) for k in (r.k - 1, r.k)]
            assert below[0] - 1e-12 <= r.u < below[1] + 1e-12


def test_large_rates_keep_their_mean_and_spread(spark):
    rows = spark.range(400).select(mixing.poisson_count(F.lit(2000.0), 3, F.col("id")).alias("k"))
    mean, spread = rows.agg(F.avg("k"), F.stddev("k")).first()
    assert abs(mean - 2000) < 10 and 38 < spread < 52


def test_sources_reach_their_target_shares(spark):
    docs = spark.range(20000).selectExpr("id as doc_id", "if(id % 10 < 8, 'big', if(id % 10 = 8, 'small', null)) as source", "id as _mix_n")
    mixed = mixing.mix_sources(docs, weights={"big": 1, "small": 3})
    counts = {r.source: r["count"] for r in mixed.groupBy("source").count().collect()}
    assert set(counts) == {"big", "small"}
    assert counts["small"] / counts["big"] == pytest.approx(3, rel=0.1)
    assert sum(counts.values()) == pytest.approx(20000, rel=0.05)
    equal = {r.source: r["count"] for r in mixing.mix_sources(docs).groupBy("source").count().collect()}
    assert all(n == pytest.approx(20000 / 3, rel=0.06) for n in equal.values()) and None in equal


def test_reruns_agree_and_equal_rows_draw_equal_counts(spark):
    docs = documents(spark, ODD_TEXTS * 20, rate="int").repartition(5)
    first, second = (sorted(map(str, mixing.mix_sources(d).collect())) for d in (docs, docs.coalesce(2)))
    assert first == second
    assert mixing.mix_sources(docs).columns == docs.columns
    twice = mixing.mix_sources(docs.unionAll(docs)).groupBy("doc_id").count().collect()
    assert all(r["count"] % 2 == 0 for r in twice)
    assert mixing.mix_sources(documents(spark, [])).count() == 0


def test_rows_without_ids_of_their_own_draw_for_themselves(spark):
    for doc_id in ("null", "7"):
        docs = spark.range(5000).selectExpr(f"cast({doc_id} as long) as doc_id", "'a' as source", "string(id) as text", "map(1, id) as extra")
        mixed = mixing.mix_sources(docs)
        assert mixed.count() == pytest.approx(5000, rel=0.06)
        assert mixed.select("text").distinct().count() == pytest.approx(5000 * (1 - math.exp(-1)), rel=0.06)
