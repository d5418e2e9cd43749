"""Small document tables that the tests build; all texts are made up."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def sentence(seed: int, words: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(["ba", "ne", "tir", "lo", "qu", "é", "sam"], k=rng.randint(1, 4))) for _ in range(words))


def documents(spark, texts, **columns):
    """A documents table of the given texts; ``columns`` adds columns by name and type."""
    rows = [(i, t, "en", f"s{i % 2}", len(t or "")) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, SCHEMA)
    for name in columns:
        docs = docs.selectExpr("*", f"cast(7 as {columns[name]}) as {name}")
    return docs


ODD_TEXTS = [None, "", " \n\t ", "one", "two words", "Two  words", "same text twice here", "same text twice here",
             "é" * 300, "x " * 3000, sentence(1, 4000)]
