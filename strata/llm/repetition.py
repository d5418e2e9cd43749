"""Quality rules on repetition inside a text, from suffix arrays over its words.

Texts are taken a group at a time. The suffixes of all their words are sorted by rank doubling,
with the text as part of the first rank, so that no repeat crosses texts; the longest common
prefixes of neighbours then give, for every word, the longest passage that starts there and
occurs again in the same text. Their union is the repeated part of the text. A text fails when
too large a share of it, or too long a single passage, is repetition.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WINDOW_WORDS = 5
# A text of fewer words, or with a larger percentage of words in repeated windows, fails at once.
LEAST_WORDS = 10
MOST_REPEATED_PERCENT = 20
# Limits on passages of at least PASSAGE_WORDS words that a text repeats.
PASSAGE_WORDS = 10
MOST_PASSAGE_SHARE = 0.15
MOST_PASSAGE_WORDS = 100

_SYMBOLS = [bytes([c]) for c in b"#*$%&|<>"]
_GROUP_WORDS = 400_000
_COUNTS = (
    "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
    "n_passage_words", "longest_repeat",
)


def longest_repeats(tokens: np.ndarray, text_of: np.ndarray) -> np.ndarray:
    """For each token, how many tokens from there on also occur elsewhere in the same text.

    ``text_of`` numbers the texts in rising order, one number per token.
    """
    n = len(tokens)
    if n == 0:
        return np.zeros(0, np.int64)
    _, rank = np.unique(text_of * (int(tokens.max()) + 1) + tokens, return_inverse=True)
    ends = np.searchsorted(text_of, text_of, side="right")
    levels, step = [rank], 1
    # Ranks leave gaps (a group's rank is the place of its first member), so a refined group
    # keeps its place among the others and only tied suffixes need sorting again.
    first = np.concatenate([[0], np.cumsum(np.bincount(rank))[:-1]])
    rank = first[rank]
    levels[0] = rank
    tied = np.flatnonzero(np.bincount(rank, minlength=n)[rank] > 1)
    while len(tied):
        ahead = tied + step
        inside = ahead < ends[tied]
        second = np.where(inside, rank[np.minimum(ahead, n - 1)] + 1, 0)
        order = np.lexsort((second, rank[tied]))
        tied, second = tied[order], second[order]
        lead = rank[tied]
        group_start = np.flatnonzero(np.concatenate([[True], lead[1:] != lead[:-1]]))
        place = np.arange(len(tied)) - np.repeat(
            group_start, np.diff(np.append(group_start, len(tied)))
        )
        new = np.concatenate([[True], (lead[1:] != lead[:-1]) | (second[1:] != second[:-1])])
        rank = rank.copy()
        heads = np.flatnonzero(new)
        sizes = np.diff(np.append(heads, len(tied)))
        rank[tied] = np.repeat((lead + place)[heads], sizes)
        levels.append(rank)
        tied = tied[np.repeat(sizes > 1, sizes)]
        step *= 2
    order = np.argsort(rank, kind="stable")
    a, b = order[:-1].copy(), order[1:].copy()
    common = np.zeros(n - 1, np.int64)
    for level in range(len(levels) - 1, -1, -1):
        ranks, size = levels[level], 1 << level
        open_ = (a < n) & (b < n)
        same = np.flatnonzero(open_)
        same = same[ranks[a[same]] == ranks[b[same]]]
        common[same] += size
        a[same] += size
        b[same] += size
    longest = np.zeros(n, np.int64)
    longest[order[:-1]] = common
    longest[order[1:]] = np.maximum(longest[order[1:]], common)
    return longest


def covered(longest: np.ndarray, least: int) -> np.ndarray:
    """Which tokens lie in a repeated passage of at least ``least`` tokens."""
    starts = np.flatnonzero(longest >= least)
    change = np.zeros(len(longest) + 1, np.int64)
    np.add.at(change, starts, 1)
    np.add.at(change, starts + longest[starts], -1)
    return np.cumsum(change[:-1]) > 0


def count_repetition(
    texts: list[bytes], window_words: int = WINDOW_WORDS, passage_words: int = PASSAGE_WORDS
) -> list[np.ndarray]:
    """The columns ``_COUNTS`` of a group of texts, one array each."""
    ids: dict[bytes, int] = {}
    words = [t.split() for t in texts]
    n_words = np.array([len(w) for w in words], np.int64)
    tokens = np.array([ids.setdefault(w, len(ids)) for own in words for w in own], np.int64)
    text_of = np.repeat(np.arange(len(texts)), n_words)
    longest = longest_repeats(tokens, text_of)

    def per_text(marks: np.ndarray) -> np.ndarray:
        return np.bincount(text_of, marks, minlength=len(texts)).astype(np.int64)

    most = np.zeros(len(texts), np.int64)
    np.maximum.at(most, text_of, longest)
    lines = [[x for x in t.split(b"\n") if x.strip()] for t in texts]
    return [
        n_words,
        np.array([len(b"".join(w).decode("utf-8", "replace")) for w in words], np.int64),
        np.array([sum(t.count(s) for s in _SYMBOLS) for t in texts], np.int64),
        np.array([len(x) - len(set(x)) for x in lines], np.int64),
        per_text(covered(longest, window_words)),
        per_text(covered(longest, passage_words)),
        most,
    ]


def judge_repetition(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    most_passage_share: float = MOST_PASSAGE_SHARE,
    most_passage_words: int = MOST_PASSAGE_WORDS,
) -> DataFrame:
    """One row per row of ``docs``: doc_id, the counts, base_failed and kept.

    ``n_repeat_words`` counts the words inside five-word windows that occur again,
    ``n_passage_words`` those inside longer repeated passages, ``longest_repeat`` the words of the
    longest one. A null or empty text has no words and fails; repeated rows and null ids get their
    own rows; an empty table gives none.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = np.array([len(t.as_buffer() or b"") if t.is_valid else 0 for t in batch.column(1)])
            group = np.cumsum(sizes) // (6 * _GROUP_WORDS)
            cuts = [0, *(np.flatnonzero(np.diff(group)) + 1), batch.num_rows]
            for start, end in zip(cuts, cuts[1:]):
                if end > start:
                    part = batch.slice(start, end - start)
                    counts = count_repetition([t or b"" for t in part.column(1).to_pylist()])
                    yield pa.RecordBatch.from_arrays(
                        [part.column(0), *map(pa.array, counts)], names=["doc_id", *_COUNTS]
                    )

    source = docs.select(
        F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).cast("binary").alias("text")
    )
    counted = source.mapInArrow(scan, "doc_id long, " + ", ".join(f"{c} long" for c in _COUNTS))
    failed = (F.col("n_words") < LEAST_WORDS) | (
        100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words")
    )
    clean = (F.col("n_passage_words") <= most_passage_share * F.col("n_words")) & (
        F.col("longest_repeat") <= most_passage_words
    )
    return counted.withColumn("base_failed", failed).withColumn("kept", ~F.col("base_failed") & clean)
