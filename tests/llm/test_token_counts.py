import os
import random

from pyspark.sql import functions as F
from tokenizers import Tokenizer

from strata.llm.token_counts import PrefixCounter, longest_prefix, prefix_tokens, tokens_in
from tests.llm.rows import ODD_TEXTS, documents

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
TOKENIZER = Tokenizer.from_file(FILE)


def expected(text):
    return len(TOKENIZER.encode(text, add_special_tokens=False).ids)


def test_every_prefix_counts_as_if_it_was_encoded_alone():
    rng = random.Random(3)
    bits = [
        "a", "Be", "'s", "'re", "'ll", " lo", "'", "  ", " ", "\n", "\t", "\r\n", "1", "22", "é", "　", "...",
        "=====", "<|endoftext|>", "<|", "\0", "日本", "\x1c", "\x85", "the", "tion", "՘", "😀", "࢏",
    ]
    counter = PrefixCounter(FILE)
    for _ in range(1000):
        text = "".join(rng.choices(bits, k=rng.randint(0, 9)))
        assert counter.count(text).tolist() == [expected(text[:n]) for n in range(len(text) + 1)], repr(text)


def test_whole_texts_and_budgets(spark):
    texts = [*ODD_TEXTS, "a" * 50_000, "end <|endoftext|> of"]
    docs = documents(spark, texts, prefix_tokens="string").select("doc_id", "text", prefix_tokens("text", FILE).alias("n"))
    rows = docs.select(
        "doc_id", tokens_in("n").alias("all"), tokens_in("n", 3).alias("three"),
        F.substring("text", 1, longest_prefix("n", 5)).alias("short"), F.size("n").alias("size"),
    ).collect()
    assert len(rows) == len(texts)
    for row in rows:
        text = texts[row.doc_id] or ""
        assert row["all"] == expected(text) and row.size == len(text) + 1
        assert row.three == (expected(text[:3]) if len(text) >= 3 else None)
        fits = [n for n in range(min(len(text), 2000) + 1) if expected(text[:n]) <= 5]
        assert (row.short or "") == text[: fits[-1]]
    assert documents(spark, []).select(prefix_tokens("text", FILE)).count() == 0
