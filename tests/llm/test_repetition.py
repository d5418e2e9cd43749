import random
import re

from strata.llm import repetition
from tests.llm.rows import ODD_TEXTS, documents, sentence


def plain(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    n = len(words)

    def inside(size):
        seen, marks = {}, [False] * n
        for i in range(n - size + 1):
            seen.setdefault(tuple(words[i : i + size]), []).append(i)
        for places in seen.values():
            for i in places if len(places) > 1 else []:
                marks[i : i + size] = [True] * size
        return sum(marks)

    longest = next((k for k in range(n, 0, -1) if inside(k)), 0) if n < 400 else None
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (n, sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), inside(5), inside(10), longest)


def test_counts_equal_comparison_of_all_windows(spark):
    rng = random.Random(2)
    texts = list(ODD_TEXTS)
    for i in range(60):
        words = rng.choices(["a", "b", "C", "c#", "é"], k=rng.randint(0, 90))
        texts.append("".join(w + rng.choice([" ", " ", "\n", "\t"]) for w in words))
    passage = sentence(4, 30)
    texts += [f"{passage} {sentence(5, 60)} {passage}", "word " * 50]
    rows = repetition.judge_repetition(documents(spark, texts, n_words="string")).collect()
    for r in rows:
        expected = plain(texts[r.doc_id])
        got = (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.n_passage_words)
        assert got == expected[:6]
        assert expected[6] in (None, r.longest_repeat)
        assert r.base_failed == (r.n_words < 10 or 100 * r.n_repeat_words > 20 * r.n_words)


def test_verdicts(spark):
    passage = sentence(7, 120)
    texts = [sentence(8, 300), f"{passage} {sentence(9, 2000)} {passage}", None, "short text"]
    kept = {r.doc_id: (r.base_failed, r.kept) for r in repetition.judge_repetition(documents(spark, texts)).collect()}
    assert kept == {0: (False, True), 1: (False, False), 2: (True, False), 3: (True, False)}
    assert repetition.judge_repetition(documents(spark, [])).count() == 0
