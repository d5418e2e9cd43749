"""Generic operators against brute-force versions on small rows the tests build."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from strata.operators.keys import assign_dense_keys
from strata.operators.latest import latest_arrival_first, latest_per_key
from strata.operators.quality import exact_duplicates, profile_nulls, split_by_rules
from strata.operators.ranking import rank_with_totals
from strata.operators.scd import type1_merge

T0 = dt.datetime(2024, 1, 1)


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(
    ids=st.lists(st.text(alphabet="AB ab-01", min_size=0, max_size=6), min_size=0, max_size=40, unique=True),
    start=st.integers(min_value=0, max_value=1000),
    partitions=st.integers(min_value=1, max_value=7),
)
def test_dense_keys_equal_row_number(spark, ids, start, partitions):
    df = spark.createDataFrame([(i,) for i in ids], "id string")
    keyed = assign_dense_keys(df, "id", "key", start, partitions=partitions)
    got = {r["id"]: r["key"] for r in keyed.collect()}
    expected = {i: start + n + 1 for n, i in enumerate(sorted(ids, key=lambda s: s.encode()))}
    assert got == expected


ROW = st.tuples(
    st.sampled_from(["k1", "k2", "k3"]),
    st.one_of(st.none(), st.sampled_from(["a", "b", "c"])),
    st.integers(min_value=0, max_value=5),
    st.sampled_from(["f1", "f2"]),
)


def _frame(spark, rows):
    data = [(k, v, T0 + dt.timedelta(days=d), f) for k, v, d, f in rows]
    return spark.createDataFrame(data, "key string, value string, _file_time timestamp, _file_name string")


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(rows=st.lists(ROW, min_size=1, max_size=25), cut=st.integers(min_value=0, max_value=25))
def test_type1_merge_does_not_depend_on_batching(spark, rows, cut):
    whole = _frame(spark, rows)
    expected = latest_per_key(whole, ["key"], latest_arrival_first(whole, ["key"]))
    first, second = rows[:cut], rows[cut:]
    stored = type1_merge(None, _frame(spark, first), ["key"], [], ["value"]) if first else None
    merged = type1_merge(stored, _frame(spark, second), ["key"], [], ["value"]) if second else stored
    replayed = type1_merge(merged, _frame(spark, second), ["key"], [], ["value"]) if second else merged
    want = sorted(tuple(r) for r in expected.select("key", "value", "_file_time").collect())
    for got in (merged, replayed):
        assert sorted(tuple(r) for r in got.select("key", "value", "_file_time").collect()) == want


def test_sequence_beats_arrival_and_null_sequence_is_lowest(spark):
    rows = [
        ("c1", dt.date(2024, 3, 10), T0),
        ("c1", dt.date(2024, 3, 1), T0 + dt.timedelta(days=1)),
        ("c1", None, T0 + dt.timedelta(days=2)),
        ("c2", None, T0),
        ("c2", None, T0 + dt.timedelta(days=1)),
    ]
    df = spark.createDataFrame(
        [(k, d, t, "f") for k, d, t in rows],
        "key string, day date, _file_time timestamp, _file_name string",
    )
    out = {r["key"]: r for r in type1_merge(None, df, ["key"], [F.col("day")]).collect()}
    assert out["c1"]["day"] == dt.date(2024, 3, 10)
    assert out["c2"]["_file_time"] == T0 + dt.timedelta(days=1)


def test_quality_operators_on_odd_rows(spark):
    # Made-up rows with nulls, empty strings and exact repeats.
    rows = [("a", "x"), ("a", "x"), (None, "y"), ("", None), (None, None), (None, None)]
    df = spark.createDataFrame(rows, "k string, v string")
    nulls = {r["column_name"]: r["null_count"] for r in profile_nulls(df, "t").collect()}
    assert nulls == {"k": 3, "v": 3}
    dup = exact_duplicates(df).first()
    assert (dup["duplicate_groups"], dup["surplus_rows"]) == (2, 2)
    passed, failed = split_by_rules(df, {"rule1": "k IS NOT NULL"})
    assert passed.count() == 3
    assert {tuple(r["_failed_rules"]) for r in failed.collect()} == {("rule1",)}


def test_ranks_and_running_totals_equal_a_plain_loop(spark):
    values = {i: (i * 37) % 11 for i in range(200)}
    df = spark.createDataFrame(list(values.items()), "id long, n long").repartition(7)
    out = rank_with_totals(df, [F.desc("n"), F.asc("id")], "n").orderBy("rank").collect()
    expected, before = [], 0
    for rank, (i, n) in enumerate(sorted(values.items(), key=lambda x: (-x[1], x[0])), start=1):
        expected.append((i, n, rank, before, sum(values.values())))
        before += n
    assert [tuple(r) for r in out] == expected
    assert rank_with_totals(df.limit(0), [F.asc("id")], "n").count() == 0
