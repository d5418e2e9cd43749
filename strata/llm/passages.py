"""Passages that documents share, found exactly with suffix arrays.

Every string of ``LENGTH`` bytes has one anchor: the run of ``ANCHOR_BYTES`` bytes in it with the
least hash. Equal strings have equal anchors, so a string can only repeat in another document if
its anchor does. Anchors are counted over all documents; what surrounds those that more than one
document holds is dealt out by anchor into shards, where the anchor's hash stands for its bytes. The suffixes of each shard are sorted by
induction, and neighbours whose common prefix reaches ``LENGTH`` bytes are the same string, which
stays in the document with the smallest id and is cut from all others.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.bitmaps import BITS, collect_bitmap, is_set, maybe_in
from strata.llm.suffixes import repeats_predecessor, suffix_array
from strata.session import ensure_checkpoint_dir

LENGTH = 50
ANCHOR_BYTES = 24
MOST_BITS = 1 << 30  # 128 MB; a fuller bitmap lets more strings through to be compared
_SHARD_BYTES = 1_500_000
_BLOCK_BYTES = 4_000_000  # long texts are read in blocks of so many strings
_PLACE_BITS = np.uint64(23)
_MIX = np.uint64(0x9E3779B97F4A7C15)
_AROUND = LENGTH - ANCHOR_BYTES  # bytes that a string has besides its anchor
_SIGN_BYTES = 10  # an anchor's hash, seven bits to a byte
_NO_ID = -(1 << 63)  # stands for a null id, which counts as smaller than all others


def _anchor_hashes(text: np.ndarray) -> np.ndarray:
    """A hash of the ``ANCHOR_BYTES`` bytes from each place."""
    words = np.ndarray((len(text) - 7,), np.uint64, text, strides=(1,)).copy()
    n = len(text) - ANCHOR_BYTES + 1
    out = np.zeros(n, np.uint64)
    for offset in (0, 8, 16, ANCHOR_BYTES - 8):
        out = (out ^ words[offset : offset + n]) * _MIX
        out ^= out >> np.uint64(29)
    return out


def anchored_strings(text: bytes) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Per block of a text: its offset, and for each group of neighbouring strings that share an
    anchor the anchor's hash and place, the first string's place and the place after the last one's."""
    for offset in range(0, len(text) - LENGTH + 1, _BLOCK_BYTES):
        block = np.frombuffer(text, np.uint8)[offset : offset + _BLOCK_BYTES + LENGTH - 1]
        hashes = _anchor_hashes(block)
        least = (hashes >> _PLACE_BITS << _PLACE_BITS) | np.arange(len(hashes), dtype=np.uint64)
        reach, window = 1, LENGTH - ANCHOR_BYTES + 1
        while reach < window:
            by = min(reach, window - reach)
            least = np.minimum(least[:-by], least[by:])
            reach += by
        starts = np.flatnonzero(np.concatenate([[True], least[1:] != least[:-1]]))
        places = (least[starts] & np.uint64((1 << 23) - 1)).astype(np.int64)
        yield offset, hashes[places].view(np.int64), places, starts, np.append(starts[1:], len(least))


def _anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, 500):
            part = batch.slice(at, 500)
            found, ids = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
            for doc, text in zip(part.column(1).to_pylist(), part.column(2).to_pylist()):
                for _, anchors, *_ in anchored_strings(text or b""):
                    found.append(np.unique(anchors))
                    ids.append(np.full(len(found[-1]), doc))
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate(found)), pa.array(np.concatenate(ids))], names=["anchor", "doc"]
            )


def _sign(anchor: int) -> bytes:
    return bytes(anchor >> shift & 127 for shift in range(0, 7 * _SIGN_BYTES, 7))


class _Shard:
    """Stretches of text around common anchors, each distinct one kept once.

    A stretch is what lies to the left and right of its anchor, with the anchor's sign between.
    """

    def __init__(self) -> None:
        self.texts: list[bytes] = []
        self.docs: list[int] = []
        self.places: list[list[tuple[int, int]]] = []
        self.size = 0

    def add_group(self, anchor: int, group: dict[tuple[bytes, bytes], tuple[int, list]]) -> None:
        """Add the stretches around one anchor, but for those that no other can share a string with.

        A string has at least half of its other bytes on one side of the anchor.
        """
        half = _AROUND // 2
        near = Counter(left[-half:] for left, _ in group if len(left) >= half)
        near.update(right[:half] + b"\0" for _, right in group if len(right) >= half)
        sign = _sign(anchor)
        for (left, right), (doc, places) in group.items():
            if near[left[-half:]] > 1 or near[right[:half] + b"\0"] > 1:
                self.texts.append(left + sign + right)
                self.docs.append(doc)
                self.places.append(places)
                self.size += len(self.texts[-1]) + 1

    def repeats(self) -> Iterator[tuple[int, int, int]]:
        """(row, start, end) of every stretch whose strings also lie in a smaller document."""
        if not self.texts:
            return
        lengths = np.array([len(t) for t in self.texts])
        begins = np.cumsum(lengths + 1) - lengths - 1
        # UTF-8 has no byte above 244, so 255 parts the stretches; moved up by two, it becomes 1.
        text = np.frombuffer(b"\xff".join(self.texts) + b"\xff", np.uint8) + np.uint8(2)
        text[-1] = 0
        order = suffix_array(text)
        owner = np.repeat(np.arange(len(lengths)), lengths + 1)
        own = owner[order]
        length = _AROUND + _SIGN_BYTES
        inside = order + length <= (begins + lengths)[own]
        order, own = order[inside], own[inside]
        heads = np.flatnonzero(~repeats_predecessor(text, order, length))
        docs = np.array(self.docs)[own]
        least = np.repeat(np.minimum.reduceat(docs, heads), np.diff(np.append(heads, len(docs))))
        cut = np.sort(order[least < docs])
        if not len(cut):
            return
        first = np.flatnonzero(np.concatenate([[True], np.diff(cut) > 1]))
        ends = cut[np.append(first[1:], len(cut)) - 1]
        for start, end, i in zip(cut[first].tolist(), ends.tolist(), owner[cut[first]].tolist()):
            for row, place in self.places[i]:
                yield row, place + start - int(begins[i]), place + end - int(begins[i]) + LENGTH


_SPANS = "row long, start long, end long"


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repeated stretches among strings that come sorted by anchor and document."""
    shard, anchor = _Shard(), None
    # Of the current anchor: its stretches, with the first document and all places of that one.
    group: dict[tuple[bytes, bytes], tuple[int, list[tuple[int, int]]]] = {}

    def spans(found: list[tuple[int, int, int]]) -> pa.RecordBatch:
        columns = [list(c) for c in zip(*found)] or [[]] * 3
        return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=["row", "start", "end"])

    for batch in batches:
        known = []
        for own, doc, row, start, left, right in zip(*(c.to_pylist() for c in batch.columns)):
            if own != anchor:
                if len(group) > 1:
                    shard.add_group(anchor, group)
                anchor, group = own, {}
                if shard.size > _SHARD_BYTES:
                    yield spans(list(shard.repeats()))
                    shard = _Shard()
            first, places = group.setdefault((left, right), (doc, []))
            if first < doc:
                known.append((row, start, start + len(left) + ANCHOR_BYTES + len(right)))
            else:
                places.append((row, start))
        yield spans(known)
    if len(group) > 1:
        shard.add_group(anchor, group)
    yield spans(list(shard.repeats()))


def merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Spans (start, end) with those that touch or overlap made one."""
    out: list[list[int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1][1] = max(out[-1][1], end)
        else:
            out.append([start, end])
    return [(a, b) for a, b in out]


def _merge_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
    for batch in batches:
        found = [
            [{"start": a, "end": b} for a, b in merged([(s["start"], s["end"]) for s in spans])]
            for spans in batch.column(1).to_pylist()
        ]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, kind)], names=["row", "spans"])


def mark_repeats(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``docs`` with ``repeats``: the byte spans (start, end) that smaller documents also hold.

    A byte is marked if a string of ``LENGTH`` bytes over it also starts in a document with a
    smaller id. Null ids count as smallest; rows of equal id do not mark each other. Null and short
    texts have no spans. ``docs`` must give the same rows in the same order whenever it is read, as
    a stored table does. An existing column ``repeats`` is replaced. An empty table gives no rows.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    columns = [c for c in docs.columns if c != "repeats"]
    numbered = docs.select(
        F.monotonically_increasing_id().alias("row"), F.struct(*[F.col(f"`{c}`") for c in columns]).alias("doc")
    )
    texts = numbered.select(
        "row", F.coalesce(F.col("doc")[id_column].cast("long"), F.lit(_NO_ID)).alias("doc"),
        F.col("doc")[text_column].cast("binary").alias("text"),
    )
    counted = texts.mapInArrow(_anchors, "anchor long, doc long").groupBy("anchor")
    common = counted.agg(F.min("doc").alias("a"), F.max("doc").alias("b")).filter("a < b").select("anchor").checkpoint()
    bits = min(MOST_BITS, max(BITS, 1 << (32 * common.count()).bit_length()))
    bitmap = spark.sparkContext.broadcast(
        collect_bitmap(common, F.col("anchor").bitwiseAND(F.lit(bits - 1)), bits)
    )

    def candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 200):
                found: list[tuple] = []
                for row, doc, text in zip(*(c.to_pylist() for c in batch.slice(at, 200).columns)):
                    for offset, anchors, places, starts, ends in anchored_strings(text or b""):
                        shared = is_set(bitmap.value, anchors & (bits - 1))
                        places, starts, ends = ((x[shared] + offset).tolist() for x in (places, starts, ends))
                        found += [
                            (anchor, doc, row, a, text[a:p], text[p + ANCHOR_BYTES : b + LENGTH - 1])
                            for anchor, p, a, b in zip(anchors[shared].tolist(), places, starts, ends)
                        ]
                lists = [list(c) for c in zip(*found)] or [[]] * 6
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, pa.int64()) for c in lists[:4]] + [pa.array(c, pa.binary()) for c in lists[4:]],
                    names=["anchor", "doc", "row", "start", "left", "right"],
                )

    strings = texts.mapInArrow(
        candidates, "anchor long, doc long, row long, start long, left binary, right binary"
    )
    dealt = strings.repartition("anchor").sortWithinPartitions("anchor", "doc", "row", "start")
    spans = dealt.mapInArrow(_compare, _SPANS).groupBy("row").agg(F.collect_list(F.struct("start", "end")).alias("spans"))
    spans = spans.mapInArrow(_merge_spans, "row long, spans array<struct<start:long,end:long>>").checkpoint()
    # Documents without repeats pass by the join.
    marked = numbered.withColumn("touched", maybe_in(spans, "row")(F.col("row")))
    nothing = F.array().cast("array<struct<start:long,end:long>>")
    touched = marked.filter("touched").join(spans, "row", "left").select("doc", F.coalesce("spans", nothing).alias("repeats"))
    return touched.unionByName(marked.filter("not touched").select("doc", nothing.alias("repeats"))).select(
        *[F.col("doc")[c].alias(c) for c in columns], "repeats"
    )


def without_repeats(text: Column, repeats: Column) -> Column:
    """The bytes of a text outside its repeated spans; a null text has none."""
    binary = F.coalesce(text.cast("binary"), F.lit(b""))

    @F.pandas_udf("binary")
    def cut(texts: pd.Series, spans: pd.Series) -> pd.Series:
        out = []
        for own, gone in zip(texts, spans):
            at, parts = 0, []
            for s in gone:
                parts.append(own[at : s["start"]])
                at = s["end"]
            out.append(b"".join([*parts, own[at:]]))
        return pd.Series(out)

    return F.when(F.size(repeats) == 0, binary).otherwise(cut(binary, repeats))
