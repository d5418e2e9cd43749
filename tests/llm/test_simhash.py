import contextlib
import io
import random

import numpy as np
import xxhash
from pyspark.sql import functions as F

from strata.llm import simhash
from strata.llm.components import connected_components
from tests.llm.rows import ODD_TEXTS, documents, sentence


def plain_fingerprint(text):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").encode().split()
    runs = [b" ".join(words[i : i + 3]) for i in range(len(words) - 2)] or ([b" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(r, 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups(ids, linked):
    label = {i: i for i in ids}
    while True:
        new = {i: min(label[j] for j in ids if i == j or linked(i, j)) for i in ids}
        if new == label:
            return label
        label = new


def test_components_equal_all_pairs_comparison(spark):
    base = [sentence(i, 60) for i in range(8)]
    edited = [" ".join(b.split()[:-k]) for b in base for k in (1, 2, 3)]
    texts = [*ODD_TEXTS, *base, *edited, "", "ÉCOLE Zoo"]
    rows = simhash.near_duplicates(documents(spark, texts, fingerprint="int", anchor="int")).collect()
    prints = {i: plain_fingerprint(t) for i, t in enumerate(texts)}
    assert {r.doc_id: r.fingerprint % (1 << 64) for r in rows} == prints
    expected = groups(list(prints), lambda i, j: (prints[i] ^ prints[j]).bit_count() <= 2)
    assert {r.doc_id: r.component_id for r in rows} == expected


def test_every_near_pair_meets_at_an_anchor(spark):
    rng = random.Random(5)
    values = [rng.getrandbits(64) for _ in range(150)]
    for v in values[:100]:
        values += [v ^ 1 << rng.randrange(64), v ^ 1 << rng.randrange(64) ^ 1 << rng.randrange(64)]
    values = sorted(set(values))
    signed = np.array(values, np.uint64).view(np.int64).tolist()
    found = simhash.near_fingerprints(spark.createDataFrame([(v,) for v in signed], "fingerprint long"))
    expected = {
        tuple(sorted((signed[i], signed[j])))
        for i in range(len(values)) for j in range(i) if (values[i] ^ values[j]).bit_count() <= 2
    }
    assert {(r.a, r.b) for r in found.collect()} == expected


def test_components_of_random_links(spark):
    rng = random.Random(1)
    links = [(rng.randrange(300), rng.randrange(300)) for _ in range(220)] + [(i, i + 1) for i in range(400, 460)]
    links += [(5, 5), (None, 3), links[0]]
    table = spark.createDataFrame(links, "a long, b long")
    whole, shared = ({r.node: r.component for r in connected_components(table, share_links=n).collect()} for n in (1000, 40))
    pairs = {(a, b) for a, b in links if a is not None} | {(b, a) for a, b in links if a is not None}
    label = groups(sorted({x for p in pairs for x in p}), lambda i, j: (i, j) in pairs)
    assert whole == shared == {i: c for i, c in label.items() if i != c}


def test_nulls_repeats_and_no_rows(spark):
    docs = documents(spark, ["a b c d", None]).unionAll(documents(spark, ["a b c d"]))
    docs = docs.unionAll(spark.createDataFrame([(None, "a b c d", None, None, None)], docs.schema))
    rows = simhash.near_duplicates(docs).collect()
    assert sorted(str(r.doc_id) for r in rows) == ["0", "0", "1", "None"]
    assert {r.component_id for r in rows if r.doc_id != 1} == {0}
    assert simhash.near_duplicates(documents(spark, [])).count() == 0


def test_visits_to_anchors_are_not_broadcast(spark):
    few = spark.range(20).select(F.xxhash64("id").alias("fingerprint"))
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        simhash.near_fingerprints(few).explain()
    assert "SortMergeJoin" in out.getvalue() and "Broadcast" not in out.getvalue()
