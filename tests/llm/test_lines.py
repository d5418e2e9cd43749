import random

import numpy as np
import pyarrow as pa

from strata.llm import lines
from tests.llm.rows import ODD_TEXTS, documents, sentence


def jaccard(a, b):
    """Similarity of the sets of runs of four characters."""
    a, b = a.decode(), b.decode()
    x, y = ({t[i : i + 4] for i in range(len(t) - 3)} for t in (a, b))
    return len(x & y) / len(x | y) if x and y else float(a == b)


def brute_force(texts):
    """Which line numbers go from each text, comparing every line with every other."""
    found = [(i, n, lines.normal_line(x)) for i, t in enumerate(texts) for n, x in enumerate((t or "").encode().split(b"\n"))]
    found = [f for f in found if f[2]]
    group = list(range(len(found)))

    def top(i):
        while group[i] != i:
            i = group[i]
        return i

    for i in range(len(found)):
        for j in range(i):
            if found[i][2] == found[j][2] or jaccard(found[i][2], found[j][2]) >= 0.8:
                a, b = sorted((top(i), top(j)))
                group[b] = a
    gone = [[] for _ in texts]
    for i, (doc, number, _) in enumerate(found):
        if top(i) != i:
            gone[doc].append(number)
    return gone


def groups_of(links):
    """The least node each of 60 nodes can reach."""
    least = list(range(60))
    for _ in range(60):
        for a, b in links:
            least[a] = least[b] = min(least[a], least[b])
    return least


def test_removed_lines_equal_all_pairs_comparison(spark, tmp_path):
    rng = random.Random(9)
    pool = [sentence(i, rng.randint(12, 30)) for i in range(40)]
    texts = list(ODD_TEXTS)
    for _ in range(50):
        own = []
        for line in rng.choices(pool, k=rng.randint(1, 5)):
            words = line.split()
            if rng.random() < 0.4:
                words[rng.randrange(len(words))] = "zz"
            own.append(" ".join(words).upper() if rng.random() < 0.2 else " ".join(words))
        texts.append("\n".join([*own, "", sentence(rng.randrange(10**6, 10**7), 10)]))
    path = str(tmp_path / "docs")
    documents(spark, texts, removed_lines="int", row="int", gone="int").write.parquet(path)
    docs = spark.read.parquet(path)
    out = {r.doc_id: r for r in lines.dedup_lines(docs).collect()}
    expected = brute_force(texts)
    assert {i: r.removed_lines for i, r in out.items()} == dict(enumerate(expected))
    for i, text in enumerate(texts):
        left = None if text is None else "\n".join(x for n, x in enumerate(text.split("\n")) if n not in expected[i])
        assert out[i].text == left


def test_estimated_signatures_find_lines_at_the_limit():
    rng = random.Random(4)
    met = total = 0
    for i in range(300):
        words = sentence(i, 40).split()
        other = list(words)
        for _ in range(2):
            other[rng.randrange(len(other))] = "qq"
        a, b = " ".join(words).encode(), " ".join(other).encode()
        if 0.8 <= jaccard(a, b) < 0.9:
            bands = lines.band_hashes(lines.signatures([a, b])[0])
            total += 1
            met += bool((bands[0] == bands[1]).any())
    assert total > 50 and met / total > 0.97


def test_near_copies_are_found_among_hundreds_of_lines_of_one_template(spark, tmp_path):
    rng = random.Random(3)
    frame = sentence(5, 40)
    # Lines with one word of their own are alike; those with nine are like no other.
    texts = [
        " ".join([frame, *("".join(rng.choices("bcdfghjkmp", k=6)) for _ in range(1 if i % 80 == 7 else 9))])
        for i in range(400)
    ]
    path = str(tmp_path / "docs")
    documents(spark, texts).write.parquet(path)
    out = {r.doc_id: r.removed_lines for r in lines.dedup_lines(spark.read.parquet(path)).collect()}
    assert out == {i: [0] if i % 80 == 7 and i > 7 else [] for i in range(400)}


def test_texts_to_compare_grow_with_the_lines_of_a_template_not_with_their_pairs(spark, tmp_path, monkeypatch):
    rng = random.Random(6)
    frame = sentence(5, 40)
    texts = [" ".join([frame, *("".join(rng.choices("bcdfghjkmp", k=6)) for _ in range(8))]) for _ in range(400)]
    path = str(tmp_path / "docs")
    documents(spark, texts).write.parquet(path)
    alike, rows = lines._alike, []

    def counted(wanted, *others):
        rows.append(wanted.count())
        return alike(wanted, *others)

    monkeypatch.setattr(lines, "_alike", counted)
    assert all(r.removed_lines == [] for r in lines.dedup_lines(spark.read.parquet(path)).collect())
    assert 400 < max(rows) <= 400 * lines.BANDS


def test_hosts_and_guests_of_a_bucket_are_tied_as_by_comparing_all():
    rng = random.Random(4)
    frame = sentence(8, 20).split()
    texts = [" ".join([*frame[: 12 + i % 9], str(rng.randrange(4)) * 9]).encode() for i in range(60)]
    for hosts in (1, 2, 25, 60):
        rows = [(1, 0, i >= hosts, i, i // 2 * 2, text) for i, text in enumerate(texts)]
        names = ["block", "share", "guest", "key", "of", "line"]
        table = pa.table({c: list(v) for c, v in zip(names, zip(*rows))})
        found = [(r["a"], r["b"]) for out in lines._compare(0.8)(iter(table.to_batches(7))) for r in out.to_pylist()]
        assert all(jaccard(texts[a], texts[b]) >= 0.8 for a, b in found)
        tied = [(i, i // 2 * 2) for i in range(60)]
        pairs = [(a, b) for a in range(hosts) for b in range(60) if jaccard(texts[a], texts[b]) >= 0.8]
        assert groups_of(found + tied) == groups_of(pairs + tied)


def test_short_lines_with_one_edit_are_near_copies(spark):
    pairs = [
        ("annual report of the company, page 17 of 240, all rights reserved",
         "annual report of the company, page 18 of 240, all rights reserved"),
        ("годовой отчёт компании, страница 17 из 240, все права защищены",
         "годовой отчёт компании, страница 18 из 240, все права защищены"),
    ]
    docs = documents(spark, [line for pair in pairs for line in pair] + ["é", "è", "éé"]).coalesce(1)
    rows = {r.doc_id: r.removed_lines for r in lines.dedup_lines(docs).collect()}
    assert rows == {0: [], 1: [0], 2: [], 3: [0], 4: [], 5: [], 6: []}


def test_repeated_rows_null_ids_and_no_rows(spark):
    line = sentence(1, 20)
    docs = documents(spark, [line]).unionAll(documents(spark, [line, f"{line}\nmore of it"]))
    docs = docs.coalesce(1)
    rows = lines.dedup_lines(docs).collect()
    assert sorted((r.doc_id, r.text) for r in rows) == [(0, ""), (0, line), (1, "more of it")]
    assert lines.dedup_lines(documents(spark, [])).count() == 0


def test_normal_lines_and_similarities_equal_plain_versions():
    rng = random.Random(8)
    texts = ["".join(rng.choices("aB é\n\t", k=rng.randint(0, 12))).encode() for _ in range(500)]
    for text in texts:
        assert lines.normal_lines(text) == [lines.normal_line(x) for x in text.split(b"\n")]
    a = ["".join(rng.choices("abé", k=rng.randint(4, 30))).encode() for _ in range(300)]
    b = ["".join(rng.choices("abé", k=rng.randint(4, 30))).encode() for _ in range(300)]
    assert lines.similarities(a, b).tolist() == [jaccard(x, y) for x, y in zip(a, b)]


def test_all_pairs_of_a_bucket_meet_or_are_left_to_the_join():
    rng = random.Random(2)
    texts = [" ".join(sentence(i % 7, 30).split()[: 28 + i % 3]).encode() for i in range(60)]
    signature, filled = lines.signatures(texts)
    first, second = lines.sketches(signature)
    buckets = {b: sorted(rng.sample(range(60), n)) for b, n in enumerate([1, 2, 9, 10, 3, 40, 1, 60, 5])}
    rows = [(b, k, filled[k], first[k], second[k]) for b, keys in buckets.items() for k in keys for _ in range(1 + k % 2)]
    table = pa.table({c: np.array(v, np.int64) for c, v in zip(lines._ROW, zip(*rows))})
    expected = {(b, x, y) for b, keys in buckets.items() for i, y in enumerate(keys) for x in keys[max(0, i - 8) : i]
                if jaccard(texts[x], texts[y]) >= 0.8}
    for size in (1, 7, 1000):
        out = [r for batch in lines._meetings(0.8)(iter(table.to_batches(size))) for r in batch.to_pylist()]
        assert {(r["bucket"], r["a"], r["key"]) for r in out if r["a"] is not None} == expected
        left = sorted((r["bucket"], r["key"]) for r in out if r["a"] is None)
        assert left == [(b, k) for b, keys in buckets.items() if len(keys) > 9 for k in keys]
