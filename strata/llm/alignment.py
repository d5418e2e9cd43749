"""Which tokens of two tokenizers stand for the same stretch of a text.

The tokens of both tokenizers are byte ranges of one text. Where a token of each ends at the same
byte, the text can be cut, and the tokens between two cuts form a group. Groups are found by
pointer jumping over whole batches of texts: every token points to the overlapping token that
reaches farthest to the right, and replacing each pointer by that of its target until nothing
changes leads every token to the last one of its group, in as many steps as the logarithm of the
longest group.

The two tokens that end a group are linked. How often two vocabulary entries are linked in all
texts tells which entry of one tokenizer answers to an entry of the other.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from strata.llm.packing import ByteTokenizer
from strata.llm.vocabularies import piece_tokens, ranked_tokens

# A link is the first tokenizer's id times this, plus the second one's.
LINK_BASE = 1 << 32

# Bytes of text aligned together, some 50 MB of memory.
_SHARE_BYTES = 400_000

_ALIGNED = "doc_id long, n_a long, n_b long, n_groups long, groups string, links array<long>"


@dataclass
class Alignment:
    """Tokens of several texts one after the other, with the group that each belongs to."""

    group_a: np.ndarray
    group_b: np.ndarray
    last_a: np.ndarray
    last_b: np.ndarray


def align(lengths_a: np.ndarray, lengths_b: np.ndarray) -> Alignment:
    """Group the tokens of two tokenizers, given their lengths in bytes over the same texts."""
    ends_a, ends_b = np.cumsum(lengths_a), np.cumsum(lengths_b)
    n = len(ends_a)
    own = np.arange(n)
    # The other tokenizer's token that holds a token's last byte reaches at least as far.
    over_a, over_b = np.searchsorted(ends_b, ends_a), np.searchsorted(ends_a, ends_b)
    target = np.concatenate([np.where(ends_b[over_a] > ends_a, n + over_a, own), over_b])
    while not np.array_equal(farther := target[target], target):
        target = farther
    last_a = np.flatnonzero(target[:n] == own)
    group = np.searchsorted(last_a, target)
    return Alignment(group[:n], group[n:], last_a, over_a[last_a])


class TokenizerPair:
    """Encodes texts by a byte-level BPE rank file and a SentencePiece model."""

    def __init__(self, ranks_file: str, piece_file: str):
        self._encode_a = ByteTokenizer(ranks_file).encode
        model = SentencePieceProcessor(model_file=piece_file)
        self._encode_b = model.encode
        tokens_a, self._tokens_b = ranked_tokens(ranks_file), piece_tokens(model)
        self._bytes_a = np.array([len(t) for t in tokens_a])
        self._bytes_b = np.array([len(t) for t in self._tokens_b])
        # How ids are written inside a group and at the end of its first and second half.
        ids_a, ids_b = range(len(tokens_a)), range(len(self._tokens_b))
        self._written = [f"{i}{end}" for ids, ends in ((ids_a, ",|"), (ids_b, ",;")) for end in ends for i in ids]

    def align_texts(self, texts: list[str | None]) -> list[pa.Array]:
        """Columns n_a, n_b, n_groups, groups and links of some texts."""
        all_a, all_b = [], []
        pieces = self._encode_b([t or "" for t in texts], num_threads=1)
        for text, b in zip(texts, pieces):
            # The second tokenizer may rewrite characters; then its tokens are not this text's.
            same = text and b"".join(map(self._tokens_b.__getitem__, b)) == f" {text}".encode()
            all_a.append(self._encode_a(f" {text}") if same else np.zeros(0, np.int32))
            all_b.append(np.array(b if same else [], np.int32))
        n_a, n_b = np.array([len(x) for x in all_a]), np.array([len(x) for x in all_b])
        a, b = np.concatenate(all_a), np.concatenate(all_b)
        found = align(self._bytes_a[a], self._bytes_b[b])

        # A group's tokens are written side by side, those of the first tokenizer first.
        size_a, size_b = len(self._bytes_a), len(self._bytes_b)
        before = np.concatenate([[0], found.last_b + 1])[:-1]
        written = np.empty(len(a) + len(b), np.int64)
        at_a, at_b = np.arange(len(a)) + before[found.group_a], np.arange(len(b)) + found.last_a[found.group_b] + 1
        written[at_a] = a
        written[at_b] = b + 2 * size_a
        written[at_a[found.last_a]] += size_a
        written[at_b[found.last_b]] += size_b
        codes = written.tolist()
        tokens = np.concatenate([[0], np.cumsum(n_a + n_b)]).tolist()
        groups = ["".join(map(self._written.__getitem__, codes[s:e]))[:-1] for s, e in pairwise(tokens)]

        cuts = np.searchsorted(found.last_a, np.concatenate([[0], np.cumsum(n_a)]))
        links = a[found.last_a].astype(np.int64) * LINK_BASE + b[found.last_b]
        return [
            pa.array(n_a), pa.array(n_b), pa.array(np.diff(cuts)), pa.array(groups, pa.string()),
            pa.ListArray.from_arrays(pa.array(cuts.astype(np.int32)), pa.array(links)),
        ]


@cache
def tokenizers_of(ranks_file: str, piece_file: str) -> TokenizerPair:
    """This worker's tokenizers for two files."""
    return TokenizerPair(ranks_file, piece_file)


def _shares(sizes: list[int]) -> Iterator[tuple[int, int]]:
    """Cut a batch into runs of rows with about ``_SHARE_BYTES`` of text."""
    start, total = 0, 0
    for i, size in enumerate(sizes):
        total += size
        if total >= _SHARE_BYTES:
            yield start, i + 1
            start, total = i + 1, 0
    if start < len(sizes):
        yield start, len(sizes)


def align_tokens(
    docs: DataFrame, ranks_file: str, piece_file: str, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """One row per row of ``docs``: doc_id, n_a, n_b, n_groups, groups, links.

    ``n_a`` and ``n_b`` count the tokens of a space and the text. ``groups`` lists token ids as
    ``a1,a2|b1;a3|b2,b3``, and ``links`` the linked ids of every group (see ``LINK_BASE``). Names of
    control tokens are plain text. Texts that are null or empty, or that the second tokenizer
    rewrites, have no tokens: zeros, an empty text and no links. Null and repeated ids are kept
    like others, and an empty table gives no rows. Both files must lie under the same path on
    every executor.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizers = tokenizers_of(ranks_file, piece_file)
        names = [c.split()[0] for c in _ALIGNED.split(", ")]
        for batch in batches:
            sizes = pa.compute.binary_length(batch.column(1)).fill_null(0).to_pylist()
            for start, end in _shares(sizes):
                part = batch.slice(start, end - start)
                columns = tokenizers.align_texts(part.column(1).to_pylist())
                yield pa.RecordBatch.from_arrays([part.column(0), *columns], names=names)

    source = docs.select(
        F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).cast("string").alias("text")
    )
    return source.mapInArrow(run, _ALIGNED)


def count_links(aligned: DataFrame) -> DataFrame:
    """How often two ids are linked in all texts: link, n, is_best.

    ``is_best`` marks the links that no other link of the same second id outnumbers. One of two
    linked tokens ends with the other, so there are fewer links than bytes in both vocabularies.
    """
    counts = aligned.select(F.explode("links").alias("link")).groupBy("link").agg(F.count(F.lit(1)).alias("n"))
    most = F.max("n").over(Window.partitionBy(F.col("link") % LINK_BASE))
    return counts.withColumn("is_best", F.col("n") == most)


def rate_links(aligned: DataFrame) -> DataFrame:
    """``aligned`` with n_best, its links that are the most frequent of their second id, and
    count_sum, how often its links occur in all texts together.

    ``aligned`` is read twice and should be a stored table.
    """
    counts = count_links(aligned).orderBy("link").toPandas()
    shared = aligned.sparkSession.sparkContext.broadcast(
        (counts["link"].to_numpy(np.int64), counts["n"].to_numpy(np.int64), counts["is_best"].to_numpy(bool))
    )

    @F.arrow_udf("struct<n_best: long, count_sum: long>")
    def rate(links: pa.Array) -> pa.Array:
        known, n, is_best = shared.value
        at = np.searchsorted(known, links.flatten().to_numpy())
        ends = np.cumsum([0, *pa.compute.list_value_length(links).to_pylist()])
        sums = [np.diff(np.concatenate([[0], np.cumsum(x[at], dtype=np.int64)])[ends]) for x in (is_best, n)]
        return pa.StructArray.from_arrays([pa.array(s) for s in sums], names=["n_best", "count_sum"])

    return aligned.withColumn("_rated", rate("links")).select(
        *aligned.columns, F.col("_rated.n_best").alias("n_best"), F.col("_rated.count_sum").alias("count_sum")
    )
