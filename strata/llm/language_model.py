"""Language-model scores of whole texts.

The counts of all words come from every training text. The most frequent words are tokens of a
gated recurrent network; all others share classes by their last letters, and within a class a
word's probability follows from its count, with one place left for words never seen. The network
learns from all training texts, in tasks that start from common weights and whose results are
averaged; then every text is scored from its first word to its end in one state.
"""

from __future__ import annotations

import pickle
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm import recurrent
from strata.llm.mixing import hashed_uniform
from strata.session import ensure_checkpoint_dir

END = 0  # the token after each text
SHAPE = recurrent.Shape(words=1024, words_per_class=32, rare_classes=64)
# Words whose counts are sent to every task; those of the others are joined.
KNOWN_WORDS = 65_536
# Tokens that one task learns from.
TASK_TOKENS = 1_000_000
_SLICE = 500


def words_of(text: bytes | None) -> list[bytes]:
    """Words between ASCII white space, A-Z as a-z."""
    return (text or b"").lower().split()


def rare_class(word: bytes) -> int:
    """The class of a word that is not frequent: by its last letters."""
    return crc32(word.strip(b".,;:!?")[-3:]) % SHAPE.rare_classes


def _key(word: bytes) -> int:
    value = xxhash.xxh3_64_intdigest(word)
    return value - (1 << 64) if value >> 63 else value


def count_words(texts: DataFrame) -> DataFrame:
    """key, class and n of every distinct word of ``texts`` (column ``text``, binary)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: Counter[bytes] = Counter()
            for text in batch.column(0):
                found.update(words_of(text.as_py()))
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([_key(w) for w in found], pa.int64()),
                    pa.array([rare_class(w) for w in found], pa.int32()),
                    pa.array(list(found.values()), pa.int64()),
                ],
                names=["key", "class", "n"],
            )

    rows = texts.select("text").mapInArrow(count, "key long, class int, n long")
    return rows.groupBy("key").agg(F.first("class").alias("class"), F.sum("n").alias("n"))


@dataclass
class Vocabulary:
    """Counts of the commonest words and the sums that all probabilities need."""

    places: dict[int, int]  # key to place by falling count; place i < words - 1 is token i + 1
    counts: np.ndarray
    texts: int
    tokens: int
    types: int
    class_mass: np.ndarray  # sum of n + 1 over a class's words, and 1 for unseen ones

    def encode(self, words: list[list[bytes]]) -> tuple[list[np.ndarray], list[np.ndarray], list[np.ndarray]]:
        """Per text: tokens with the end, place of each word (-1: count unknown), and keys."""
        seen: dict[bytes, int] = {}
        own = [np.array([seen.setdefault(w, len(seen)) for w in ws], np.int64) for ws in words]
        keys = np.array([_key(w) for w in seen], np.int64)
        place = np.array([self.places.get(k, -1) for k in keys.tolist()], np.int64)
        rare = np.array([rare_class(w) for w in seen], np.int64) + SHAPE.words
        token = np.where((place >= 0) & (place < SHAPE.words - 1), place + 1, rare)
        return [np.append(token[o], END) for o in own], [place[o] for o in own], [keys[o] for o in own]


def build_vocabulary(counts: DataFrame, texts: int) -> Vocabulary:
    """Sums over all counts, and the ``KNOWN_WORDS`` commonest words."""
    masses = counts.groupBy("class").agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("types")).collect()
    common = counts.orderBy(F.desc("n"), "key").limit(KNOWN_WORDS).collect()
    mass = np.ones(SHAPE.rare_classes)
    for row in masses:
        mass[row["class"]] += row.n + row.types
    for row in common[: SHAPE.words - 1]:
        mass[row["class"]] -= row.n + 1
    return Vocabulary(
        {row.key: i for i, row in enumerate(common)}, np.array([row.n for row in common], np.float64), texts,
        sum(r.n for r in masses) + texts, sum(r.types for r in masses) + (texts > 0), mass,
    )


def train_network(texts: DataFrame, vocabulary: Vocabulary) -> recurrent.Weights:
    """Weights learnt from all ``texts`` (columns ``id`` and ``text``)."""
    spark = texts.sparkSession
    tasks = max(1, round(vocabulary.tokens / TASK_TOKENS))
    shared = spark.sparkContext.broadcast(vocabulary)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, _SLICE):
                part = batch.slice(at, _SLICE)
                tokens, _, _ = shared.value.encode([words_of(t) for t in part.column(1).to_pylist()])
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array([t.astype(np.int32).tobytes() for t in tokens], pa.binary())],
                    names=["task", "tokens"],
                )

    task = F.floor(hashed_uniform(12, F.col("id")) * tasks).alias("task")
    pool = texts.select(task, "text").mapInArrow(encode, "task long, tokens binary").checkpoint()

    def learn(weights: recurrent.Weights, rate: float, part: Column) -> recurrent.Weights:
        start = spark.sparkContext.broadcast(weights)

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            own = [np.frombuffer(t.as_py(), np.int32) for batch in batches for t in batch.column(0)]
            if own:
                found = recurrent.train(start.value, SHAPE, own, END, rate)
                yield _packed(found, sum(map(len, own)))

        rows = pool.filter(part).repartition(tasks, "task").select("tokens").mapInArrow(run, _PACKED)
        # Averages of averages, so the driver gets a few sets of weights however many tasks ran.
        rows = rows.repartition(8).mapInArrow(_average, _PACKED).collect()
        sets = [(pickle.loads(r.weights), r.n) for r in rows]
        n = sum(size for _, size in sets)
        return {k: sum(w[k] * np.float32(size / n) for w, size in sets) for k in weights} if n else weights

    frequent = np.zeros(SHAPE.words)
    frequent[0] = vocabulary.texts
    known = vocabulary.counts[: SHAPE.words - 1]
    frequent[1 : 1 + len(known)] = known
    share_of = np.concatenate([np.add.reduceat(frequent, range(0, SHAPE.words, SHAPE.words_per_class)), vocabulary.class_mass])
    weights = recurrent.new_weights(SHAPE, share_of / max(1.0, share_of.sum()))
    weights = learn(weights, 0.01, F.col("task") == 0)
    return learn(weights, 0.005, F.lit(True)) if tasks > 1 else weights


_PACKED = "weights binary, n long"


def _packed(weights: recurrent.Weights, n: int) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([pickle.dumps(weights)], pa.binary()), pa.array([n], pa.int64())], names=["weights", "n"])


def _average(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    mean, total = {}, 0
    for batch in batches:
        for blob, n in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            total += n
            for k, v in pickle.loads(blob).items():
                mean[k] = mean.get(k, 0) + (v - mean.get(k, 0)) * np.float32(n / total)
    if total:
        yield _packed(mean, total)


_ROWS = (
    "row long, key long, times long, doc_id long, n_tokens long, n_known long, base double, score double"
)


def score_texts(
    docs: DataFrame, training: Column, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """One row per row of ``docs``: doc_id, n_tokens, n_known, train_tokens, base_score and score.

    ``training`` says which rows to learn from. ``score`` is the log10 probability of the whole
    text and its end; ``base_score`` that of a word-count model with one added to each count, and
    ``n_known`` the tokens seen in training. A null or empty text is its end alone. Null ids and
    repeated rows are scored like others. Without training rows all words count as unseen, and an
    empty table gives no rows.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    source = docs.select(
        F.col(id_column).cast("long").alias("id"), F.col(text_column).cast("binary").alias("text"),
        F.coalesce(training, F.lit(False)).alias("learn"),
    )
    learnt = source.filter("learn")
    counts = count_words(learnt).checkpoint()
    vocabulary = build_vocabulary(counts, learnt.count())
    shared = spark.sparkContext.broadcast((vocabulary, train_network(learnt.select("id", "text"), vocabulary)))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, weights = shared.value
        log_count = np.append(np.log10(words.counts + 1), 0.0)  # the last is for place -1
        log_mass = np.log10(words.class_mass)
        for batch in batches:
            texts: list[np.ndarray] = []
            head: list[tuple] = []
            for at in range(0, batch.num_rows, _SLICE):
                part = batch.slice(at, _SLICE)
                rows, ids = part.column(0).to_pylist(), part.column(1).to_pylist()
                tokens, places, keys = words.encode([words_of(t) for t in part.column(2).to_pylist()])
                texts += tokens
                far_rows, far_keys, far_times = [], [], []
                for row, doc_id, token, place, key in zip(rows, ids, tokens, places, keys):
                    rare = token >= SHAPE.words
                    inner = log_count[place[rare[:-1]]].sum() - log_mass[token[rare] - SHAPE.words].sum()
                    head.append((
                        row, doc_id, len(token), int((place >= 0).sum()) + (words.texts > 0),
                        log_count[place].sum() + np.log10(words.texts + 1), inner,
                    ))
                    far, times = np.unique(key[place < 0], return_counts=True)
                    far_rows.append(np.full(len(far), row))
                    far_keys.append(far)
                    far_times.append(times)
                yield _joined(np.concatenate(far_rows), np.concatenate(far_keys), np.concatenate(far_times))
            found = recurrent.score(weights, SHAPE, texts, END) / np.log(10)
            columns = [list(c) for c in zip(*head)] or [[]] * 6
            row = pa.array(columns[0], pa.int64())
            yield pa.RecordBatch.from_arrays(
                [
                    row, row, pa.array(np.zeros(len(found), np.int64)), pa.array(columns[1], pa.int64()),
                    pa.array(columns[2], pa.int64()), pa.array(columns[3], pa.int64()),
                    pa.array(columns[4], pa.float64()), pa.array(np.array(columns[5], np.float64) + found),
                ],
                names=_NAMES,
            )

    rows = source.select(F.monotonically_increasing_id().alias("row"), "id", "text").mapInArrow(score, _ROWS)
    # A word whose count the tasks did not have brings it from the table of all counts.
    counted = counts.select(F.col("key").alias("of"), F.col("n").alias("c"))
    joined = rows.join(counted, (F.col("key") == F.col("of")) & (F.col("times") > 0), "left")
    far = F.sum(F.col("times") * F.log10(F.coalesce("c", F.lit(0)) + 1))
    whole = joined.groupBy("row").agg(
        F.max("doc_id").alias("doc_id"), F.max("n_tokens").alias("n_tokens"),
        (F.sum("n_known") + F.sum(F.when(F.col("c").isNotNull(), F.col("times")).otherwise(0))).alias("n_known"),
        (F.sum("base") + far).alias("base"), (F.sum("score") + far).alias("score"),
    )
    every = float(np.log10(vocabulary.tokens + vocabulary.types + 1))
    return whole.select(
        "doc_id", "n_tokens", "n_known", F.lit(vocabulary.tokens).cast("long").alias("train_tokens"),
        (F.col("base") - F.col("n_tokens") * every).alias("base_score"), "score",
    )


_NAMES = [c.split()[0] for c in _ROWS.split(", ")]


def _joined(rows: np.ndarray, keys: np.ndarray, times: np.ndarray) -> pa.RecordBatch:
    n = len(rows)
    columns = [pa.array(c.astype(np.int64)) for c in (rows, keys, times)]
    nothing = [pa.nulls(n, pa.int64())] * 3 + [pa.nulls(n, pa.float64())] * 2
    return pa.RecordBatch.from_arrays(columns + nothing, names=_NAMES)
