import random

import numpy as np

from strata.llm import passages
from strata.llm.suffixes import suffix_array
from tests.llm.rows import ODD_TEXTS, documents, sentence


def test_suffixes_are_in_plain_order():
    rng = np.random.default_rng(1)
    for _ in range(300):
        text = np.append(rng.integers(1, rng.integers(2, 6), rng.integers(0, 40)), 0).astype(np.uint8)
        data = text.tobytes()
        assert suffix_array(text).tolist() == sorted(range(len(data)), key=lambda i: data[i:])


def brute_force(rows):
    """Marked bytes of each text: (id, text) rows, every string against every smaller document."""
    first = {}
    for doc, text in rows:
        for i in range(len(text) - 49):
            first[text[i : i + 50]] = min(doc, first.get(text[i : i + 50], doc))
    marks = []
    for doc, text in rows:
        mark = [False] * len(text)
        for i in range(len(text) - 49):
            if first[text[i : i + 50]] < doc:
                mark[i : i + 50] = [True] * 50
        marks.append(mark)
    return marks


def test_marked_bytes_equal_plain_comparison(spark, tmp_path):
    rng = random.Random(3)
    pool = [sentence(i, rng.randint(5, 40)) for i in range(12)] + ["ab" * 60, "é" * 70, "x" * 130]
    texts = list(ODD_TEXTS)
    for i in range(70):
        parts = rng.choices(pool, k=rng.randint(1, 4)) + [sentence(1000 + i, 12)]
        texts.append(" ".join(p[rng.randrange(9) :] for p in parts))
    path = str(tmp_path / "docs")
    documents(spark, texts, repeats="int", row="int").write.parquet(path)
    out = passages.mark_repeats(spark.read.parquet(path))
    rows = out.select("doc_id", "text", "repeats", passages.without_repeats(out["text"], out["repeats"]).alias("kept")).collect()
    rows.sort(key=lambda r: r.doc_id)
    data = [(i, (t or "").encode()) for i, t in enumerate(texts)]
    for r, (_, text), mark in zip(rows, data, brute_force(data), strict=True):
        spans = np.flatnonzero(np.diff(np.array([0, *mark, 0], int))).reshape(-1, 2).tolist()
        assert [[s.start, s.end] for s in r.repeats] == spans
        assert bytes(r.kept) == bytes(b for b, m in zip(text, mark) if not m)


def test_equal_ids_null_ids_and_no_rows(spark):
    text = sentence(5, 40)
    docs = documents(spark, [text]).unionAll(documents(spark, [text, text])).coalesce(1)
    assert sorted((r.doc_id, len(r.repeats)) for r in passages.mark_repeats(docs).collect()) == [(0, 0), (0, 0), (1, 1)]
    null_id = docs.selectExpr("cast(null as long) doc_id", "text").limit(1).unionAll(docs.select("doc_id", "text")).coalesce(1)
    assert sorted((str(r.doc_id), len(r.repeats)) for r in passages.mark_repeats(null_id).collect()) == [("0", 1), ("0", 1), ("1", 1), ("None", 0)]
    assert passages.mark_repeats(documents(spark, [])).count() == 0


def test_equal_strings_have_equal_anchors_whatever_the_blocks(monkeypatch):
    text = (sentence(1, 300) + "aaaa" * 40 + sentence(1, 300)).encode()

    def anchor_of_each():
        found = {}
        for offset, anchors, _, starts, ends in passages.anchored_strings(text):
            for anchor, a, b in zip(anchors.tolist(), starts.tolist(), ends.tolist()):
                found.update(dict.fromkeys(range(offset + a, offset + b), anchor))
        return found

    whole = anchor_of_each()
    monkeypatch.setattr(passages, "_BLOCK_BYTES", 97)
    assert anchor_of_each() == whole and list(whole) == list(range(len(text) - 49))
    by_string = {}
    for i, anchor in whole.items():
        assert by_string.setdefault(text[i : i + 50], anchor) == anchor
