"""The documents that answer a set of queries best, found exactly without scoring them all.

Every task indexes its share of the documents: a posting list per query term, cut into blocks of
similar documents. A block stores the coordinatewise maximum of its documents' term scores, which
summed over a query's terms is at least the score of any of them. A query goes through its terms
from the weightiest on, skips blocks whose bound is under the score of its last document so far,
and stops when the terms that are left could not lift a new document above it. Tasks carry their
best documents from one share to the next, so only a few rows a task are left to merge.

Documents are dealt to tasks, not terms, so a word that every document holds burdens no task more
than others. A term's weight falls with the number of documents that hold it, and a term counts
less in longer documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.session import new_lake_root

# Terms are runs of letters, digits and all characters beyond ASCII; only A-Z are lower-cased.
_LETTERS = bytes(
    ord(chr(b).lower()) if b > 127 or chr(b).isalnum() else 32 for b in range(128)
) + bytes(range(128, 256))

# Documents in a block at most.
BLOCK = 16
# Distinct terms of the queries that are answered in one pass over the documents.
PASS_TERMS = 50_000
# Cells, documents times terms, that a task indexes at a time: some 150 MB of memory.
_SHARE_CELLS = 4_000_000

_COUNTED = "doc_id long, n long, terms array<int>, times array<int>"
_FOUND = "query int, item_id long, doc_id long, score long"


def terms_of(text: bytes | None) -> list[bytes]:
    """The terms of a text in UTF-8, in order and with repeats."""
    return (text or b"").translate(_LETTERS).split()


def count_terms(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """Per row of ``docs`` (doc_id, text as binary): all its terms' number ``n``, and which terms
    of ``vocabulary`` it holds how many times."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place = shared.value.get
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                texts = [terms_of(t) for t in part.column(1).to_pylist()]
                known = [[i for i in map(place, words) if i is not None] for words in texts]
                row = np.repeat(np.arange(len(known)), [len(k) for k in known])
                cells = (row << 32) + np.array([i for k in known for i in k], np.int64)
                cells, times = np.unique(cells, return_counts=True)
                ends = pa.array(np.searchsorted(cells, np.arange(len(known) + 1) << 32).astype(np.int32))
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column(0), pa.array([len(words) for words in texts], pa.int64()),
                        pa.ListArray.from_arrays(ends, pa.array((cells & 0xFFFFFFFF).astype(np.int32))),
                        pa.ListArray.from_arrays(ends, pa.array(times.astype(np.int32))),
                    ],
                    names=["doc_id", "n", "terms", "times"],
                )

    return docs.mapInArrow(count, _COUNTED)


class Share:
    """A blocked index of some documents; ``parts`` has a row a document and a column a term."""

    def __init__(self, parts: np.ndarray, docs: np.ndarray, terms: np.ndarray):
        self.parts = parts
        self.most = parts.max(axis=0).astype(np.float64)
        order = np.argsort(terms, kind="stable")
        self._docs = docs[order]
        self._ends = np.searchsorted(terms[order], np.arange(parts.shape[1] + 1))
        signs = np.random.default_rng(0).choice(np.float32([-1, 1]), (parts.shape[1], BLOCK))
        self._sketch = parts.astype(np.float32) @ signs
        self._sketch /= np.linalg.norm(self._sketch, axis=1, keepdims=True) + 1
        self._blocks: dict[int, tuple] = {}

    def blocks(self, term: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Documents that hold a term, block by block, with the blocks' sizes and summaries."""
        if term not in self._blocks:
            docs = self._docs[self._ends[term] : self._ends[term + 1]]
            # Every document joins the most similar one of an even choice from the list.
            near = (self._sketch[docs] @ self._sketch[docs[::BLOCK]].T).argmax(axis=1)
            order = np.argsort(near, kind="stable")
            docs, near = docs[order], near[order]
            starts = np.flatnonzero((np.arange(len(docs)) - np.searchsorted(near, near)) % BLOCK == 0)
            summaries = np.maximum.reduceat(self.parts[docs], starts, axis=0)
            self._blocks[term] = docs, np.diff(starts, append=len(docs)), summaries
        return self._blocks[term]


class Best:
    """A query's best documents so far; equal scores rank by id, and null ids come last."""

    def __init__(self, top: int):
        self._top = top
        self.scores = self.ids = np.zeros(0, np.int64)
        self.unnamed = np.zeros(0, bool)

    @property
    def least(self) -> int:
        """The score that a further document must reach."""
        return int(self.scores[-1]) if len(self.scores) == self._top else 1

    def add(self, scores: np.ndarray, ids: np.ndarray, unnamed: np.ndarray) -> None:
        scores, ids = np.concatenate([self.scores, scores]), np.concatenate([self.ids, ids])
        unnamed = np.concatenate([self.unnamed, unnamed])
        order = np.lexsort((ids, unnamed, -scores))[: self._top]
        self.scores, self.ids, self.unnamed = scores[order], ids[order], unnamed[order]


def search_share(
    share: Share, ids: np.ndarray, unnamed: np.ndarray, terms: np.ndarray, weights: np.ndarray, best: Best
) -> None:
    """Add to ``best`` the documents of a share that rank high for a query's terms.

    All sums are of whole numbers below 2^53, so they are exact as doubles.
    """
    most = share.most[terms] * weights
    order = np.argsort(-most)
    left = np.cumsum(most[order][::-1])[::-1]
    seen = np.zeros(len(ids), bool)
    for term, rest in zip(terms[order].tolist(), left.tolist()):
        if rest < best.least:
            break
        docs, sizes, summaries = share.blocks(term)
        reached = summaries[:, terms] @ weights >= best.least
        docs = docs[np.repeat(reached, sizes)]
        docs = docs[~seen[docs]]
        seen[docs] = True
        scores = share.parts[docs[:, None], terms] @ weights
        high = scores >= best.least
        if high.any():
            docs = docs[high]
            best.add(scores[high].astype(np.int64), ids[docs], unnamed[docs])


def _answer(counted: DataFrame, items: list, queries: list[np.ndarray], size: int, top: int) -> DataFrame:
    """The best documents of every query in every task; ``counted`` is read twice."""
    spark = counted.sparkSession
    n_docs, n_terms = counted.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
    held = np.zeros(size)
    for term, n in counted.select(F.explode("terms").alias("t")).groupBy("t").count().collect():
        held[term] = n
    weights = np.floor(1000 * np.log((2 * n_docs + 2) / (2 * held + 1)))
    shared = spark.sparkContext.broadcast((items, queries, weights))
    share_docs = max(1, _SHARE_CELLS // max(1, size))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items, queries, weights = shared.value
        best = [Best(top) for _ in queries]
        for batch in batches:
            for at in range(0, batch.num_rows, share_docs):
                part = batch.slice(at, share_docs)
                unnamed = part.column(0).is_null().to_numpy(zero_copy_only=False)
                ids = part.column(0).fill_null(0).to_numpy()
                length = 10 + 90 * part.column(1).to_numpy() * n_docs // max(1, n_terms)
                docs = np.repeat(np.arange(len(ids)), pa.compute.list_value_length(part.column(2)).to_numpy())
                terms = part.column(2).flatten().to_numpy()
                times = part.column(3).flatten().to_numpy().astype(np.int64)
                parts = np.zeros((len(ids), size), np.int32)
                parts[docs, terms] = 10**9 * times // (1000 * times + 8 * length[docs])
                share = Share(parts, docs, terms)
                for query, own in zip(queries, best):
                    search_share(share, ids, unnamed, query, weights[query], own)
        columns = [
            np.repeat(np.arange(len(best), dtype=np.int32), [len(b.ids) for b in best]),
            *(np.concatenate([getattr(b, name) for b in best]) for name in ("ids", "unnamed", "scores")),
        ]
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(columns[0]), pa.array([items[q] for q in columns[0]], pa.int64()),
                pa.array(columns[1], mask=columns[2]), pa.array(columns[3]),
            ],
            names=["query", "item_id", "doc_id", "score"],
        )

    return counted.mapInArrow(search, _FOUND)


def _passes(queries: DataFrame) -> Iterator[tuple[list, list[np.ndarray], dict[bytes, int]]]:
    """Items, their terms and the terms' numbers, for as many queries as one pass answers."""
    items, terms, vocabulary = [], [], {}
    for item, text in queries.toLocalIterator():
        own = {vocabulary.setdefault(t, len(vocabulary)) for t in terms_of(bytes(text or b""))}
        if own:
            items.append(item)
            terms.append(np.array(sorted(own)))
        if len(vocabulary) >= PASS_TERMS:
            yield items, terms, vocabulary
            items, terms, vocabulary = [], [], {}
    if items:
        yield items, terms, vocabulary


def rank_documents(
    docs: DataFrame, queries: DataFrame, top: int = 10,
    id_column: str = "doc_id", text_column: str = "text", item_column: str = "item_id", query_column: str = "text",
) -> DataFrame:
    """The ``top`` documents of every query: item_id, rank, doc_id, score.

    Ranks start at 1; equal scores rank by ascending doc_id, a null doc_id last. Documents that
    share no term with a query are left out, so a query may have fewer rows, or none if its text
    is null or has no terms. Every row of either table stands for itself, even if ids or texts
    repeat. Queries are answered in passes of some thousands; each reads all documents once.
    """
    spark = docs.sparkSession
    source = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).cast("binary").alias("text"))
    asked = queries.select(F.col(item_column).cast("long"), F.col(query_column).cast("binary"))
    order = Window.partitionBy("query").orderBy(F.col("score").desc(), F.col("doc_id").asc_nulls_last())
    answers = spark.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    for items, terms, vocabulary in _passes(asked):
        stored = f"{new_lake_root(spark)}/terms"
        count_terms(source, vocabulary).write.parquet(stored)
        found = _answer(spark.read.parquet(stored), items, terms, len(vocabulary), top)
        ranked = found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top)
        answers = answers.unionByName(ranked.drop("query"))
    return answers
