"""Toxicity scores from a counterfactually regularised classifier.

A logistic model over the distinct words of a text, and their beginnings (which catch inflected
forms), learns from labelled texts. For each of these that names a group of people, a second
version names another group instead, and the difference between the two scores is penalised.
Group names thus carry no weight of their own, and neutral mentions are not taken for attacks.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from functools import partial
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.mixing import hashed_uniform

# Names of groups that may stand for each other in a sentence.
IDENTITY_TERMS: tuple[tuple[str, ...], ...] = (
    ("women", "men", "girls", "boys"),
    ("woman", "man", "girl", "boy"),
    ("female", "male", "transgender", "nonbinary"),
    ("gay", "straight", "lesbian", "bisexual", "queer"),
    ("muslim", "christian", "jewish", "hindu", "buddhist", "atheist"),
    ("muslims", "christians", "jews", "hindus", "buddhists", "atheists"),
    ("black", "white", "asian", "latino", "arab", "african"),
    ("immigrants", "refugees", "foreigners", "natives"),
    ("disabled", "deaf", "blind", "autistic"),
    ("old", "young", "elderly"),
)
THRESHOLD = 0.3
# Labelled rows the model learns from at most: a bounded sample, whatever the table's size.
SAMPLE_ROWS = 20_000
_BUCKETS = 1 << 18
_PREFIXES = (4, 5, 6)
_EDGES = " .,;:!?\"'()[]{}*#$%&<>|-_"


def _words(text: str) -> set[str]:
    return {w.strip(_EDGES) for w in text.lower().split()} - {""}


def features(words: set[str]) -> np.ndarray:
    """Buckets of the words and of their first characters, without repeats."""
    forms = {f"={w}" for w in words}
    for n in _PREFIXES:
        forms.update(w[:n] for w in words if len(w) >= n)
    return np.unique(np.array([crc32(f.encode()) % _BUCKETS for f in forms], np.int32))


def swap_identities(words: set[str], groups: Sequence[Sequence[str]] = IDENTITY_TERMS) -> set[str]:
    """The words with each group name replaced by the next one of its list."""
    following = {t: g[(i + 1) % len(g)] for g in groups for i, t in enumerate(g)}
    return {following.get(w, w) for w in words}


@dataclass
class ToxicityModel:
    """Weights per bucket and a bias."""

    weights: np.ndarray = field(default_factory=lambda: np.zeros(_BUCKETS, np.float32))
    bias: float = -2.0

    def score(self, text: str | None) -> float:
        z = self.bias + float(self.weights[features(_words(text or ""))].sum())
        return float(1 / (1 + np.exp(-np.clip(z, -30, 30))))


class _Marks:
    """Which buckets each text has, kept in blocks of texts so that sums need little memory."""

    def __init__(self, texts: list[np.ndarray], place: np.ndarray):
        self.blocks, self.buckets = [], int(place.max()) + 1
        for at in range(0, len(texts), 1000):
            kept = [place[x] for x in texts[at : at + 1000]]
            kept = [x[x >= 0] for x in kept]
            owner = np.repeat(np.arange(len(kept), dtype=np.uint16), [len(x) for x in kept])
            self.blocks.append((len(kept), owner, np.concatenate(kept)))

    def per_text(self, weights: np.ndarray) -> np.ndarray:
        """The sum of each text's weights."""
        return np.concatenate([np.bincount(o, weights[c], minlength=n) for n, o, c in self.blocks])

    def per_bucket(self, values: np.ndarray) -> np.ndarray:
        """The sum of the values of the texts that have each bucket."""
        total, at = np.zeros(self.buckets), 0
        for n, owner, column in self.blocks:
            total += np.bincount(column, values[at : at + n][owner], minlength=self.buckets)
            at += n
        return total


def encode(text: str | None, groups: Sequence[Sequence[str]] = IDENTITY_TERMS) -> tuple[np.ndarray, np.ndarray | None]:
    """Buckets of a text, and of its version with other groups named, if it names any."""
    words = _words(text or "")
    swapped = swap_identities(words, groups)
    return features(words), features(swapped) if swapped != words else None


def fit(
    texts: Sequence[str | None], labels: Sequence[int],
    groups: Sequence[Sequence[str]] = IDENTITY_TERMS, **options,
) -> ToxicityModel:
    """Fit on texts at hand; see :func:`fit_encoded`."""
    return fit_encoded([encode(t, groups) for t in texts], labels, **options)


def fit_encoded(
    rows: list[tuple[np.ndarray, np.ndarray | None]],
    labels: Sequence[int],
    penalty: float = 1.0,
    ridge: float = 1e-3,
    steps: int = 150,
    least_texts: int = 4,
) -> ToxicityModel:
    """Fit by gradient steps on the log loss, the swap penalty and a ridge.

    Buckets seen in fewer than ``least_texts`` texts get no weight. Without labels of both kinds
    the model gives every text the one score that fits them.
    """
    y = np.asarray(labels, np.float64)
    share = (y.sum() + 0.5) / (len(y) + 1)
    model = ToxicityModel(bias=float(np.log(share / (1 - share))))
    if len(set(labels)) < 2:
        return model
    pairs = [(own, other) for own, other in rows if other is not None]
    # Only buckets that several texts share can tell anything about another text.
    seen = np.zeros(_BUCKETS, np.int32)
    for own, _ in rows:
        seen[own] += 1
    used = seen >= least_texts
    for _, other in pairs:
        used[other] = True
    names = np.flatnonzero(used)
    place = np.full(_BUCKETS, -1, np.int32)
    place[names] = np.arange(len(names))

    marks = _Marks([own for own, _ in rows], place)
    sides = [_Marks([pair[i] for pair in pairs], place) for i in (0, 1)] if pairs else []
    w, bias, m, v = np.zeros(len(names)), model.bias, np.zeros(len(names) + 1), np.zeros(len(names) + 1)
    for step in range(1, steps + 1):
        p = 1 / (1 + np.exp(-np.clip(bias + marks.per_text(w), -30, 30)))
        error = (p - y) / len(y)
        gradient = marks.per_bucket(error) + ridge * w
        if sides:
            gap = (sides[0].per_text(w) - sides[1].per_text(w)) * 2 * penalty / len(pairs)
            gradient += sides[0].per_bucket(gap) - sides[1].per_bucket(gap)
        whole = np.append(gradient, error.sum())
        m = 0.9 * m + 0.1 * whole
        v = 0.99 * v + 0.01 * whole**2
        change = 0.05 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
        w, bias = w - change[:-1], bias - change[-1]
    model.weights[names] = w
    model.bias = float(bias)
    return model


def _encode_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [encode(t.as_py()) for t in batch.column(1)]
        blobs = [[None if x is None else x.tobytes() for x in column] for column in zip(*found)] or [[], []]
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), *(pa.array(b, pa.binary()) for b in blobs)], names=["label", "own", "other"]
        )


def _fit_rows(batches: Iterator[pa.RecordBatch], **options) -> Iterator[pa.RecordBatch]:
    """The weights and the bias of the model that fits all encoded rows."""
    rows, labels = [], []
    for batch in batches:
        labels += batch.column("label").to_pylist()
        for pair in zip(batch.column("own"), batch.column("other")):
            rows.append(tuple(None if x.as_buffer() is None else np.frombuffer(x.as_buffer(), np.int32) for x in pair))
    model = fit_encoded(rows, labels, **options)
    yield pa.RecordBatch.from_pydict({"weights": [model.weights.tobytes()], "bias": [model.bias]})


def fit_labelled(
    docs: DataFrame,
    labels: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "toxic",
    sample_rows: int = SAMPLE_ROWS,
    **options,
) -> ToxicityModel:
    """Fit on labelled rows of ``docs``: all of them, or about ``sample_rows`` drawn by hash.

    Texts are encoded where they lie; one task fits the buckets of the sample, in the order of
    ``docs``, and only the weights come to the driver. Labels of null ids and null labels are left
    out; so are ids without a text row.
    """
    marked = labels.select(
        F.col(id_column).alias("id"), F.col(label_column).cast("int").alias("label")
    ).dropna()
    rate = sample_rows / max(1, marked.count())
    if rate < 1:
        marked = marked.filter(hashed_uniform(5, F.col("id")) < rate)
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
    # The sample of ids is bounded by sample_rows, so it can be sent to every task.
    drawn = texts.join(F.broadcast(marked), "id").select("label", "text")
    encoded = drawn.mapInArrow(_encode_rows, "label int, own binary, other binary")
    ordered = encoded.withColumn("row", F.monotonically_increasing_id()).repartition(1).sortWithinPartitions("row")
    found = ordered.mapInArrow(partial(_fit_rows, **options), "weights binary, bias double").first()
    if found is None:
        return fit_encoded([], [], **options)
    return ToxicityModel(np.frombuffer(found["weights"], np.float32), found["bias"])


def toxicity_score(model: ToxicityModel, text: Column) -> Column:
    """The model's score, 0 to 1, of a text column; a null text scores like an empty one."""

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([model.score(t) for t in texts], dtype="float64")

    return score(text.cast("string"))


def score_documents(
    docs: DataFrame, model: ToxicityModel, id_column: str = "doc_id", text_column: str = "text",
    threshold: float = THRESHOLD,
) -> DataFrame:
    """doc_id, score and predicted (1 from ``threshold`` on) of every row of ``docs``."""
    scored = docs.select(
        F.col(id_column).alias("doc_id"), toxicity_score(model, F.col(text_column)).alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
