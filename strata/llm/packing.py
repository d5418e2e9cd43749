"""Packing by power-of-two decomposition.

A document's token ids, closed by an end id, are cut into pieces whose lengths are powers of two:
full-length pieces first, then one piece for each bit of what is left. Every piece is a sequence
of its own, so no sequence crosses documents and none needs padding; sequences of equal length
share a bucket (``length``), from which a trainer draws whole batches.
"""

from __future__ import annotations

import re
from base64 import b64decode
from collections.abc import Iterator, Mapping
from functools import cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tiktoken import Encoding

MAX_LENGTH = 1024
END_ID = 0
# How the vocabulary's authors split text into words before merging bytes.
SPLIT_PATTERN = (
    r"'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"
)
_SPACE = r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]"
# A run of white space, less its last character if a word follows, which may belong to that word.
_LONG_GAP = re.compile(rf"{_SPACE}{{1000,}}(?:\Z|(?={_SPACE}))")

_PIECES = "doc_id long, start long, length long, doc_tokens long, input_ids array<int>"


class ByteTokenizer:
    """Encodes texts by a file of byte-level BPE ranks.

    ``control`` gives ids to names of control tokens, which are otherwise plain text.
    """

    def __init__(self, ranks_file: str, control: Mapping[str, int] | None = None):
        with open(ranks_file, "rb") as lines:
            ranks = {b64decode(token): int(rank) for token, rank in (line.split() for line in lines)}
        encoding = Encoding(
            "ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=dict(control or {})
        )
        self._encode = partial(encoding.encode, allowed_special="all") if control else encoding.encode_ordinary

    def encode(self, text: str) -> np.ndarray:
        ids: list[int] = []
        at = 0
        # The pattern recurses over white space, so very long runs of it are encoded by themselves.
        for gap in _LONG_GAP.finditer(text):
            ids += self._encode(text[at : gap.start()])
            ids += self._encode(gap.group())
            at = gap.end()
        ids += self._encode(text[at:] if at else text)
        return np.array(ids, np.int32)


@cache
def tokenizer_of(path: str, control: tuple[tuple[str, int], ...] = ()) -> ByteTokenizer:
    """This worker's tokenizer for a file and control tokens."""
    return ByteTokenizer(path, dict(control))


def binary_lengths(n: int, longest: int = MAX_LENGTH) -> list[int]:
    """The piece lengths of ``n`` tokens: as many ``longest`` as fit, then falling powers of two."""
    rest = n % longest
    bits = [1 << b for b in range(longest.bit_length() - 1, -1, -1) if rest >> b & 1]
    return [longest] * (n // longest) + bits


def pack_documents(
    docs: DataFrame,
    ranks_file: str,
    id_column: str = "doc_id",
    text_column: str = "text",
    max_length: int = MAX_LENGTH,
    end_id: int = END_ID,
    control: Mapping[str, int] | None = None,
) -> DataFrame:
    """One row per sequence: doc_id, start, length, doc_tokens, input_ids, sequence_id, offset.

    ``start`` counts the document's ids before the piece, ``doc_tokens`` all its ids with the end
    id, ``offset`` is the piece's place in its sequence and always 0. ``max_length`` must be a
    power of two. An empty or null text is one piece that holds the end id alone. Rows with a
    null or repeated doc_id are packed like any others; an empty table gives no rows. Names of
    control tokens inside texts are plain text, unless ``control`` gives them ids.
    ``ranks_file`` holds a byte-level BPE vocabulary, a base64 token and its id to a line, and lies
    under the same path on every executor.
    """
    if max_length & (max_length - 1):
        raise ValueError("max_length must be a power of two")
    named = tuple((control or {}).items())

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = tokenizer_of(ranks_file, named)
        for batch in batches:
            # A few hundred documents at a time, so that memory follows one group of texts.
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                doc_ids, starts, lengths, totals, ids = [], [], [], [], []
                for doc_id, text in zip(part.column(0).to_pylist(), part.column(1).to_pylist()):
                    own = np.append(tokenizer.encode(text or ""), np.int32(end_id))
                    start = 0
                    for length in binary_lengths(len(own), max_length):
                        doc_ids.append(doc_id)
                        starts.append(start)
                        lengths.append(length)
                        totals.append(len(own))
                        start += length
                    ids.append(own)
                offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(doc_ids, pa.int64()),
                        pa.array(starts, pa.int64()),
                        pa.array(lengths, pa.int64()),
                        pa.array(totals, pa.int64()),
                        pa.ListArray.from_arrays(
                            pa.array(offsets), pa.array(np.concatenate(ids).astype(np.int32))
                        ),
                    ],
                    names=["doc_id", "start", "length", "doc_tokens", "input_ids"],
                )

    source = docs.select(
        F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).cast("string").alias("text")
    )
    return source.mapInArrow(pack, _PIECES).select(
        "*",
        F.monotonically_increasing_id().alias("sequence_id"),
        F.lit(0).cast("long").alias("offset"),
    )


def write_buckets(sequences: DataFrame, path: str) -> None:
    """Write sequences to one folder per length, from which batches of equal length are read."""
    sequences.write.partitionBy("length").parquet(path)
