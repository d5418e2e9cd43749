"""Near-duplicate documents by SimHash, compared around the anchors of a covering code.

A 64-bit fingerprint takes the majority of each bit over the hashes of a text's word shingles.
Texts link when their fingerprints differ in few bits. To find the links without comparing all
pairs, the words of a covering code serve as anchors: every fingerprint lies within the code's
covering radius of one anchor, its home, and is also sent to every anchor within that radius plus
the allowed distance. Two fingerprints within the distance then meet at the home of either, where
they are compared bit by bit, so no link is missed.

The code joins two perfect binary Golay codes (23 bits, radius 3) and a Hamming code (15 bits,
radius 1). Its 2**35 anchors keep the groups small for very many documents, while a fingerprint
visits only about 150 of them at distance 2.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from itertools import combinations, product

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.components import connected_components
from strata.session import ensure_checkpoint_dir

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
HASH_SEED = 42

# Generator polynomial of the binary Golay code: x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
_GOLAY = 0b110001110101


def simhash(text: bytes | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The fingerprint of a UTF-8 text, A-Z read as a-z; zero for a text without words."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    if len(words) < shingle_words:
        shingles = [b" ".join(words)]
    else:
        shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words))))
    digest = xxhash.xxh64_digest
    hashes = np.frombuffer(b"".join([digest(s, HASH_SEED) for s in shingles]), np.uint8)
    n, ones = len(hashes) // 8, np.zeros(64, np.int64)
    for at in range(0, len(hashes), 8 << 14):
        bits = np.unpackbits(hashes[at : at + (8 << 14)]).reshape(-1, 64)
        ones += bits.sum(axis=0, dtype=np.int32)
    return int.from_bytes(np.packbits(2 * ones > n).tobytes(), "big")


def _signed(values: np.ndarray) -> pa.Array:
    return pa.array(values.astype(np.uint64).view(np.int64))


def fingerprint_documents(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
    shingle_words: int = SHINGLE_WORDS,
) -> DataFrame:
    """doc_id and fingerprint (the 64 bits as a signed long) of every row."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [simhash(t.as_py(), shingle_words) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), _signed(np.array(found, np.uint64))], names=["doc_id", "fingerprint"]
            )

    source = docs.select(
        F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).cast("binary").alias("text")
    )
    return source.mapInArrow(scan, "doc_id long, fingerprint long")


def _golay_syndrome(word: int) -> int:
    for bit in range(22, 10, -1):
        if word >> bit & 1:
            word ^= _GOLAY << (bit - 11)
    return word


@cache
def _blocks(distance: int) -> list[tuple[int, int, np.ndarray, list[list[list[np.ndarray]]]]]:
    """Per code: its first bit, its length, the syndrome of each bit, and for each syndrome the
    flips that lead to codewords, by how far beyond the radius those lie (0 to ``distance``)."""
    found = []
    for first, length, radius, columns in (
        (0, 23, 3, [_golay_syndrome(1 << b) for b in range(23)]),
        (23, 23, 3, [_golay_syndrome(1 << b) for b in range(23)]),
        (46, 15, 1, list(range(1, 16))),
    ):
        syndromes = 1 << max(columns).bit_length()
        table: list = [[[] for _ in range(distance + 1)] for _ in range(syndromes)]
        for weight in range(radius + distance + 1):
            for bits in combinations(range(length), weight):
                syndrome, flips = 0, 0
                for b in bits:
                    syndrome ^= columns[b]
                    flips |= 1 << (first + b)
                table[syndrome][max(0, weight - radius)].append(flips)
        found.append((first, length, np.array(columns), [[np.array(x, np.uint64) for x in row] for row in table]))
    return found


def _syndromes(values: np.ndarray, first: int, length: int, columns: np.ndarray) -> np.ndarray:
    out = np.zeros(len(values), np.int64)
    for bit in range(length):
        out ^= np.where(values >> np.uint64(first + bit) & np.uint64(1), columns[bit], 0)
    return out


_CODED_BITS = np.uint64((1 << 61) - 1)


def anchors_near(values: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """For each fingerprint its home anchor, and all anchors within reach: (place, anchor)."""
    blocks = _blocks(distance)
    rows = [
        [table[s] for s in _syndromes(values, first, length, columns)]
        for first, length, columns, table in blocks
    ]
    shares = [x for x in product(range(distance + 1), repeat=len(blocks)) if sum(x) <= distance]
    out = []
    for value, *options in zip(values & _CODED_BITS, *rows):
        flips = []
        for share in shares:
            some = options[0][share[0]]
            for block, extra in zip(options[1:], share[1:]):
                some = (some[:, None] | block[extra][None, :]).ravel()
            flips.append(some)
        out.append(value ^ np.concatenate(flips))
    return np.repeat(np.arange(len(values)), [len(x) for x in out]), np.concatenate(out) if out else values


def near_fingerprints(fingerprints: DataFrame, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Pairs (a, b), a < b, of distinct fingerprints that differ in at most ``max_distance`` bits.

    ``fingerprints`` has one long column ``fingerprint`` without repeats.
    """

    def scan(distance: int):
        def near(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                values = batch.column(0).to_numpy(zero_copy_only=False).view(np.uint64)
                for at in range(0, len(values), 2000):
                    part = values[at : at + 2000]
                    places, anchors = anchors_near(part, distance)
                    yield pa.RecordBatch.from_arrays(
                        [_signed(anchors), _signed(part[places])], names=["anchor", "fingerprint"]
                    )

        return near

    schema = "anchor long, fingerprint long"
    homes = fingerprints.mapInArrow(scan(0), schema).select("anchor", F.col("fingerprint").alias("a"))
    visits = fingerprints.mapInArrow(scan(max_distance), schema).select(
        "anchor", F.col("fingerprint").alias("b")
    )
    close = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_distance
    # Spark takes the visits to be as few as the fingerprints, and would broadcast them.
    return homes.join(visits.hint("merge"), "anchor").filter((F.col("a") < F.col("b")) & close).select("a", "b")


def near_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """One row per row of ``docs``: doc_id, fingerprint (long) and component_id.

    ``component_id`` is the smallest doc_id reachable over links of at most ``max_distance`` bits.
    Texts without words, null ones included, have fingerprint 0 and link like any others. A null
    doc_id keeps its row and never is a component_id unless its component has no other. Repeated
    rows stay repeated. An empty table gives no rows.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    marked = fingerprint_documents(docs, id_column, text_column, shingle_words).checkpoint()
    # Equal fingerprints are one node, so a group of copies weighs no more than one document.
    nodes = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("least"))
    links = near_fingerprints(nodes.select("fingerprint"), max_distance)
    parts = connected_components(links)
    placed = nodes.join(parts, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "least", F.coalesce("component", "fingerprint").alias("component")
    )
    least = placed.groupBy("component").agg(F.min("least").alias("component_id"))
    names = placed.join(least, "component").select("fingerprint", "component_id")
    return marked.join(names, "fingerprint").select("doc_id", "fingerprint", "component_id")


def hex_fingerprint(column: str = "fingerprint"):
    """A fingerprint as 16 lowercase hex digits."""
    return F.lower(F.lpad(F.hex(F.col(column)), 16, "0"))
