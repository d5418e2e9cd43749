"""Removal of lines that repeat, exactly or nearly, across and within documents.

Lines are compared by their sets of character shingles. MinHash signatures, cut into bands, bring
lines that are probably alike into common buckets; the exact Jaccard similarity of each pair found
there decides whether they link; and of every connected group of lines one occurrence stays, the
first by document and line.

Exact copies are one line from the start, so a line that fills a third of the corpus costs no
more than any other. Most lines that share a bucket do so by chance; sketches of 120 bits, made from
the signatures, rule nearly all of those out before any text is moved. Every line is first compared
with one that it resembles, which ties most groups together, and then every pair that is still
apart. So a group is found however many other lines share its buckets. The text of a line travels to
the buckets in which it still has something to compare, not to every other line it resembles.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import batched, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.bitmaps import BITS, collect_bitmap, is_set, maybe_in
from strata.llm.components import connected_components
from strata.session import ensure_checkpoint_dir

SIMILARITY = 0.8
# Characters in a shingle. Longer ones tell short lines with one edit apart; with shorter ones all
# long lines of a language are alike.
SHINGLE = 4
BANDS = 12
BAND_ROWS = 5
# Lines that a task remembers, so as to hand on fewer repeats, before it starts anew.
REMEMBERED_LINES = 300_000
# Lines of one bucket that a task compares with all others of it.
SHARE_LINES = 500
# Lines before it in a bucket that a line meets while the bucket is read. Larger buckets are joined.
NEAR_LINES = 8
# Texts of one bucket that a task keeps, to compare the others of it with them.
SHARE_TEXTS = 1000

_EMPTY = np.uint64(2**64 - 1)
_MIX = np.uint64(0x9E3779B97F4A7C15)
# A shingle's part of the numbers in ``shingle_sets``.
_LOW = np.uint64(2**48 - 1)
# A line in one of its buckets: places of its signature that are its own, and its sketch.
_ROW = ["bucket", "key", "filled", "s0", "s1"]
# A text without any of these, or a space at its ends, has normal lines but for upper case.
_GAPS = (b"  ", b" \n", b"\n ", b"\t", b"\r", b"\v", b"\f")


def normal_line(line: bytes) -> bytes:
    """The line with A-Z as a-z and single spaces between its words."""
    return b" ".join(line.lower().split())


def normal_lines(text: bytes) -> list[bytes]:
    """The normal form of every line of ``text``."""
    text = text.lower()
    lines = text.split(b"\n")
    if text[:1] == b" " or text[-1:] == b" " or any(gap in text for gap in _GAPS):
        return [normal_line(line) for line in lines]
    return lines


def line_key(line: bytes) -> int:
    """A normal line's 64-bit hash, as a signed number."""
    value = xxhash.xxh3_64_intdigest(line)
    return value - (1 << 64) if value >> 63 else value


def _points(text: bytes) -> np.ndarray:
    """The characters of ``text`` as numbers; bytes that are not UTF-8 count as one each."""
    wide = text.decode("utf-8", "surrogateescape").encode("utf-32-le", "surrogatepass")
    return np.frombuffer(wide, np.uint32).astype(np.uint64)


def _runs(points: np.ndarray) -> np.ndarray:
    """One 64-bit number for the ``SHINGLE`` characters that start at each place."""
    n = max(0, len(points) - SHINGLE + 1)
    values = points[:n].copy()
    for i in range(1, SHINGLE):
        values *= _MIX
        values += points[i : n + i]
    return values


def _line_runs(lines: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Shingle numbers of many lines in a row, how many each line has (with those that cross into
    the next line), and where those that cross are. Every line has at least one shingle."""
    points = _points(b"\n".join(lines) + b"\n" * SHINGLE)
    values = _runs(points)
    ends = np.flatnonzero(points == ord("\n"))[: len(lines)]
    cross = (ends[:, None] - np.arange(SHINGLE)).ravel()
    return values, np.diff(ends, prepend=-1), cross


def shingle_sets(lines: list[bytes]) -> np.ndarray:
    """The distinct shingles of up to 65,536 lines, sorted: the line's place in the upper 16 bits,
    48 bits of the shingle's hash below."""
    values, lengths, cross = _line_runs(lines)
    values = (values * _MIX) >> np.uint64(16)
    values |= np.repeat(np.arange(len(lines), dtype=np.uint64) << np.uint64(48), lengths)
    values = np.delete(values, cross)
    values.sort()
    return values[np.append(True, values[1:] != values[:-1])]


def similarities(a: list[bytes], b: list[bytes]) -> np.ndarray:
    """Exact similarity of the shingle sets of each pair of lines, all of at least one shingle."""
    both = np.concatenate([shingle_sets(a), shingle_sets(b)])
    both.sort(kind="stable")
    total = np.bincount((both >> np.uint64(48)).astype(np.int64), minlength=len(a))
    twice = both[1:][both[1:] == both[:-1]]
    shared = np.bincount((twice >> np.uint64(48)).astype(np.int64), minlength=len(a))
    return shared / (total - shared)


def signatures(lines: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """A MinHash signature for each line, all of at least one shingle, and how much of it is its own.

    One permutation is dealt over all signature places; a place that no shingle falls into takes
    over the next filled one to its right, marked by the distance.
    """
    places = BANDS * BAND_ROWS
    values, lengths, cross = _line_runs(lines)
    mixed = (values ^ (values >> np.uint64(29))) * _MIX
    mixed = (mixed ^ (mixed >> np.uint64(32))) * _MIX
    place = ((mixed >> np.uint64(44)) * np.uint64(places) >> np.uint64(20)).astype(np.int64)
    place += np.repeat(np.arange(len(lines)) * places, lengths)
    mixed &= np.uint64(2**40 - 1)
    mixed[cross] = _EMPTY
    signature = np.full(len(lines) * places, _EMPTY)
    np.minimum.at(signature, place, mixed)
    signature = signature.reshape(-1, places)
    filled = (signature != _EMPTY).sum(axis=1)
    open_rows = np.flatnonzero((signature == _EMPTY).any(axis=1))
    while len(open_rows):
        part = signature[open_rows]
        taken = np.roll(part, -1, axis=1)
        taken = np.where(taken == _EMPTY, _EMPTY, taken + np.uint64(1 << 41))
        part = np.where(part == _EMPTY, taken, part)
        signature[open_rows] = part
        open_rows = open_rows[(part == _EMPTY).any(axis=1)]
    return signature, filled


def band_hashes(signature: np.ndarray) -> np.ndarray:
    """One row of ``BANDS`` bucket numbers for each signature."""
    bands = np.zeros((len(signature), BANDS), np.uint64)
    for row in range(BAND_ROWS):
        bands = (bands ^ signature[:, row::BAND_ROWS]) * _MIX
        bands ^= bands >> np.uint64(31)
    return bands + np.arange(BANDS, dtype=np.uint64)[None, :] * _MIX


def sketches(signature: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Two bits of every place of the signatures, one in each of two numbers."""
    wide = np.zeros((2, len(signature), 64), np.uint8)
    for bit in range(2):
        wide[bit, :, : signature.shape[1]] = (signature >> np.uint64(bit)) & np.uint64(1)
    first, second = np.packbits(wide, axis=2).view(np.int64)[..., 0]
    return first, second


def most_differing(similarity: float) -> tuple[float, float]:
    """(x, y): the sketches of lines of this similarity differ in over x + y / sqrt(n) places, n of
    which are their own, in less than one case in ten thousand."""
    places, chance = BANDS * BAND_ROWS, (1 - similarity) * 3 / 4
    return places * chance, 4 * places * (chance * (1 - chance)) ** 0.5


def _each_line(batch: pa.RecordBatch) -> Iterator[tuple[int, int | None, int, bytes]]:
    """(row, doc_id, number, normal line) of every line with a word."""
    for row, doc_id, text in zip(*(batch.column(i).to_pylist() for i in range(3))):
        for number, line in enumerate(normal_lines(text or b"")):
            if line:
                yield row, doc_id, number, line


def _longs(*columns: list[int | None], names: list[str]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=names)


def _slices(batches: Iterator[pa.RecordBatch], rows: int = 500) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            yield batch.slice(at, rows)


def _occurrences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in _slices(batches):
        found = [(row, doc, number, line_key(line)) for row, doc, number, line in _each_line(batch)]
        yield _longs(*(list(c) for c in zip(*found)) if found else ([],) * 4, names=["row", "doc", "line", "key"])


def _new_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[dict[int, bytes]]:
    """Lines by key, a few documents at a time, without most of those that came before."""
    known: set[int] = set()
    for batch in _slices(batches, 50):
        lines = {line_key(line): line for *_, line in _each_line(batch)}
        new = {key: line for key, line in lines.items() if key not in known}
        if len(known) > REMEMBERED_LINES:
            known.clear()
        known.update(new)
        yield new


def _buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(key, s0, s1, packed) of every line in each of its buckets; ``packed`` is the bucket, cut to
    40 bits, before the 8 bits of ``filled``. These rows are most of what is shuffled."""
    for new in _new_lines(batches):
        new = {k: x for k, x in new.items() if len(x.decode("utf-8", "surrogateescape")) >= SHINGLE}
        if new:
            signature, filled = signatures(list(new.values()))
            per_line = np.fromiter(new, np.int64, len(new)), *sketches(signature)
            packed = band_hashes(signature) >> np.uint64(24) << np.uint64(8) | filled.astype(np.uint64)[:, None]
            yield pa.RecordBatch.from_arrays(
                [*(pa.array(np.repeat(c, BANDS)) for c in per_line), pa.array(packed.ravel().view(np.int64))],
                names=["key", "s0", "s1", "packed"],
            )


def _meetings(similarity: float) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Of bucket rows sorted by bucket and key: the pairs (a, key) of lines that resemble each other
    and lie at most ``NEAR_LINES`` apart, and, without ``a``, all rows of buckets with further pairs.
    ``place`` is how many lines of the bucket come before ``key``."""
    base, spread = most_differing(similarity)

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, seen = np.zeros((0, len(_ROW)), np.int64), 0
        for batch in batches:
            known = len(rows)
            rows = np.concatenate([rows, np.column_stack([c.to_numpy() for c in batch.columns])])
            # Lines that several tasks have read come repeatedly.
            fresh = np.append(True, (rows[1:, :2] != rows[:-1, :2]).any(axis=1)) if len(rows) else np.zeros(0, bool)
            fresh[:known] = True
            rows = rows[fresh]
            at = np.arange(known, len(rows))
            if not len(at):
                continue
            new = rows[at, 0] != rows[at - 1, 0]
            new[0] |= known == 0
            starts = np.maximum.accumulate(np.where(new, at, -1))
            place = np.where(starts < 0, at - known + seen, at - starts)
            found = []
            for apart in range(1, NEAR_LINES + 1):
                x = at[place >= apart]
                y = x - apart
                differing = np.bitwise_count(((rows[x, 3] ^ rows[y, 3]) | (rows[x, 4] ^ rows[y, 4])).view(np.uint64))
                alike = differing <= base + spread / np.sqrt(np.minimum(rows[x, 2], rows[y, 2]))
                found.append(np.column_stack([rows[y[alike], 1], differing[alike], place[place >= apart][alike], rows[x[alike]]]))
            ninth = at[place == NEAR_LINES + 1]
            large = np.concatenate([at[place > NEAR_LINES], (ninth[:, None] - np.arange(1, NEAR_LINES + 2)).ravel()])
            pairs = np.concatenate(found)
            columns = np.concatenate([pairs[:, 3:], rows[large]]).T
            a, differing, places = np.concatenate([pairs[:, :3], np.zeros((len(large), 3), np.int64)]).T.copy()
            yield pa.RecordBatch.from_arrays(
                [pa.array(a, mask=np.arange(len(a)) >= len(pairs)), pa.array(differing), pa.array(places),
                 *(pa.array(np.ascontiguousarray(c)) for c in columns)],
                names=["a", "differing", "place", *_ROW],
            )
            seen, rows = place[-1] + 1, rows[-NEAR_LINES - 1 :]

    return meet


def _lines_of(texts: DataFrame, keys: DataFrame) -> DataFrame:
    """(key, line) of all lines whose key is in ``keys``, and of few others; some come repeatedly."""
    bitmap = collect_bitmap(keys, F.col("key").bitwiseAND(F.lit(BITS - 1)))
    shared = texts.sparkSession.sparkContext.broadcast(bitmap)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for new in _new_lines(batches):
            found = np.fromiter(new, np.int64, len(new))
            wanted = pa.array(is_set(shared.value, found & (BITS - 1)))
            lines = pa.array(list(new.values()), pa.binary())
            yield pa.RecordBatch.from_arrays([pa.array(found), lines], names=["key", "line"]).filter(wanted)

    return texts.mapInArrow(read, "key long, line binary")


class _Hosts:
    """Lines (key, of, line) of one bucket, kept by a task to compare others with them. Lines with
    the same ``of`` are tied already."""

    def __init__(self, rows: list[tuple[int, int, bytes]], similarity: float) -> None:
        self.rows, self.similarity = rows, similarity
        sets = shingle_sets([line for *_, line in rows])
        self.known, self.shingles = np.unique(sets & _LOW, return_inverse=True)
        self.starts = np.searchsorted(sets, np.arange(len(rows), dtype=np.uint64) << np.uint64(48))
        self.sizes = np.diff(self.starts, append=len(sets))
        self.groups = np.array([of for _, of, _ in rows])

    def ties(self, rows: Iterable[tuple[int, int, bytes]]) -> Iterator[tuple[int, int]]:
        """Links that tie each row to all hosts of at least the similarity, one for each group."""
        held = np.zeros(len(self.known), np.int32)
        for part in batched(rows, SHARE_TEXTS):
            sets = shingle_sets([line for *_, line in part])
            ends = np.searchsorted(sets, np.arange(1, len(part), dtype=np.uint64) << np.uint64(48))
            for (key, of, _), own in zip(part, np.split(sets & _LOW, ends)):
                apart = self.groups != of
                if not apart.any():
                    continue
                at = np.minimum(np.searchsorted(self.known, own), len(self.known) - 1)
                at = at[self.known[at] == own]
                held[at] = 1
                shared = np.add.reduceat(held[self.shingles], self.starts)
                held[at] = 0
                alike = np.flatnonzero(apart & (shared / (self.sizes + len(own) - shared) >= self.similarity))
                found, first = np.unique(self.groups[alike], return_index=True)
                yield from ((self.rows[host][0], key) for host in alike[first])
                self.groups[np.isin(self.groups, found)] = of


def _compare(similarity: float) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Of rows (block, share, guest, key, of, line), sorted: links (a, b) that tie all lines of at
    least this similarity of which one is a host, and both are in the same share of a block."""

    def pairs(rows: Iterator[tuple]) -> Iterator[tuple[int, int, bytes, bytes]]:
        """(a, b, line of a, line of b); links that are sure have no lines."""
        for _, share in groupby(rows, itemgetter(0, 1)):
            hosts = None
            for guest, part in groupby(share, itemgetter(2)):
                lines = (row[3:] for row in part)
                if not guest:
                    lines = list(lines)
                    hosts = _Hosts(lines, similarity) if len(lines) > 1 else lines[0]
                if isinstance(hosts, _Hosts):
                    yield from ((a, b, b"", b"") for a, b in hosts.ties(lines))
                elif guest and hosts:
                    yield from ((hosts[0], key, hosts[2], line) for key, _, line in lines)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in _slices(batches, 1000) for row in zip(*(c.to_pylist() for c in batch.columns)))
        for part in batched(pairs(rows), 1000):
            a, b, *lines = (list(c) for c in zip(*part))
            alike = np.array([not line for line in lines[0]])
            if not alike.all():
                alike[~alike] = similarities(*([x for x in c if x] for c in lines)) >= similarity
            yield _longs(a, b, names=["a", "b"]).filter(pa.array(alike))

    return compare


def _pair_blocks(pairs: DataFrame) -> DataFrame:
    """Blocks in which ``a`` is the host of every ``b`` it is paired with."""
    def rows(key: str, guest: bool) -> DataFrame:
        return pairs.select(
            F.col("a").alias("block"), F.lit(0).cast("long").alias("share"), F.lit(guest).alias("guest"),
            F.col(key).alias("key"), F.col(key).alias("of"),
        )

    return rows("b", True).union(rows("a", False).distinct())


def _alike(blocks: DataFrame, texts: DataFrame, similarity: float) -> DataFrame:
    """Links (a, b) that tie the lines of each block that have at least this similarity."""
    blocks = blocks.checkpoint()
    # Lines that several tasks have read count once, or each would meet all rows that want it.
    return (
        _lines_of(texts, blocks).dropDuplicates(["key"]).join(blocks, "key")
        .select("block", "share", "guest", "key", "of", "line")
        .repartition("block", "share").sortWithinPartitions("block", "share", "guest", "key")
        .mapInArrow(_compare(similarity), "a long, b long")
    )


def _resemble(x: str, y: str, similarity: float) -> Column:
    """Whether the sketches of two rows are those of lines that may be alike."""
    base, spread = most_differing(similarity)
    first, second = (F.col(f"{x}.{w}").bitwiseXOR(F.col(f"{y}.{w}")) for w in ("s0", "s1"))
    own = F.least(F.col(f"{x}.filled"), F.col(f"{y}.filled"))
    return F.bit_count(first.bitwiseOR(second)) <= F.lit(base) + F.lit(spread) / F.sqrt(own)


def _blocks_apart(met: DataFrame, groups: DataFrame, similarity: float) -> DataFrame:
    """Blocks in which all lines meet that share a bucket, belong to different groups and resemble
    each other."""
    owned = met.join(groups.withColumnRenamed("node", "key"), "key", "left").withColumn("of", F.coalesce("component", "key"))
    # Lines further down in their bucket meet the others of it below.
    near = owned.filter((F.col("a").isNotNull()) & (F.col("place") <= NEAR_LINES)).select("a", F.col("key").alias("b"), "of").distinct()
    near = near.join(groups.withColumnRenamed("node", "a"), "a", "left").filter(F.coalesce("component", "a") != F.col("of"))
    rows = owned.filter("a is null").drop("a", "differing", "place", "component")
    mixed = (
        rows.groupBy("bucket").agg(F.min("of").alias("low"), F.max("of").alias("high"), F.count(F.lit(1)).alias("n"))
        .filter("low <> high").select("bucket", F.ceil(F.col("n") / SHARE_LINES).alias("shares"))
    )
    rows = rows.join(mixed, "bucket").checkpoint()
    # A large bucket is dealt over many tasks: each has a share of its lines and meets all of them.
    left = rows.withColumn("share", F.pmod(F.xxhash64("key"), "shares")).drop("shares")
    right = rows.withColumn("share", F.explode(F.sequence(F.lit(0).cast("long"), F.col("shares") - 1))).drop("shares")
    resembling = right.alias("y").join(
        left.alias("x"),
        (F.col("x.bucket") == F.col("y.bucket")) & (F.col("x.share") == F.col("y.share"))
        & (F.col("x.of") != F.col("y.of")) & _resemble("x", "y", similarity),
        "left_semi",
    )
    far = resembling.select("bucket", "key", "of").distinct().checkpoint()
    shares = far.groupBy("bucket").agg(F.ceil(F.count(F.lit(1)) / SHARE_TEXTS).alias("shares"))
    # A line is a host in its own share and a guest in those after it, so each pair meets once.
    far = far.join(shares, "bucket").withColumn("own", F.pmod(F.xxhash64("key"), "shares"))
    far = far.withColumn("share", F.explode(F.sequence("own", F.col("shares") - 1)))
    far = far.select(F.col("bucket").alias("block"), "share", (F.col("share") != F.col("own")).alias("guest"), "key", "of")
    return _pair_blocks(near.select("a", "b").distinct().checkpoint()).union(far)


def similar_lines(texts: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """Links (a, b) of keys of distinct lines that tie all groups of lines that are alike;
    ``texts`` is (row, doc, text)."""
    row = ", ".join(f"{c} long" for c in _ROW)
    bucket, filled = F.shiftright("packed", 8), F.col("packed").bitwiseAND(F.lit(255))
    met = (
        texts.mapInArrow(_buckets, "key long, s0 long, s1 long, packed long").repartition(bucket)
        .select(bucket.alias("bucket"), "key", filled.alias("filled"), "s0", "s1").sortWithinPartitions("bucket", "key")
        .mapInArrow(_meetings(similarity), f"a long, differing long, place long, {row}").checkpoint()
    )
    # The least line that is probably alike: so large groups hang together after one comparison a line.
    probably = F.when(F.col("differing") <= most_differing(similarity)[0], F.col("a"))
    first = met.filter("a is not null").groupBy(F.col("key").alias("b")).agg(F.coalesce(F.min(probably), F.min("a")).alias("a"))
    groups = connected_components(_alike(_pair_blocks(first.select("a", "b").checkpoint()), texts, similarity))
    apart = _blocks_apart(met, groups, similarity)
    return groups.toDF("a", "b").union(_alike(apart, texts, similarity))


def dedup_lines(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    similarity: float = SIMILARITY,
) -> DataFrame:
    """``docs`` without repeated lines, and with ``removed_lines``, the numbers of those taken out.

    ``docs`` must give the same rows in the same order whenever it is read, as a stored table does.
    Case and spacing do not tell lines apart; lines without a word always stay, and so does every
    null text. Null ids come first, and repeated rows count as documents of their own, of which
    the first keeps its lines. A column that is already called ``removed_lines`` is replaced.
    An empty table gives no rows.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    columns = [c for c in docs.columns if c != "removed_lines"]
    numbered = docs.select(
        F.monotonically_increasing_id().alias("row"), F.struct(*[F.col(f"`{c}`") for c in columns]).alias("doc")
    )
    texts = numbered.select(
        "row", F.col("doc")[id_column].cast("long").alias("doc"), F.col("doc")[text_column].cast("binary").alias("text")
    )
    seen = texts.mapInArrow(_occurrences, "row long, doc long, line long, key long").checkpoint()
    parts = connected_components(similar_lines(texts, similarity))
    kinds = seen.groupBy("key").agg(
        F.min(F.struct("doc", "row", "line")).alias("first"), F.count(F.lit(1)).alias("n")
    )
    kinds = kinds.join(parts.withColumnRenamed("node", "key"), "key", "left").withColumn(
        "component", F.coalesce("component", "key")
    )
    groups = kinds.groupBy("component").agg(F.min("first").alias("stays"), F.sum("n").alias("n")).filter("n > 1")
    repeated = kinds.select("key", "component").join(groups, "component").select("key", "stays")
    gone = (
        seen.join(repeated, "key")
        .filter((F.col("row") != F.col("stays.row")) | (F.col("line") != F.col("stays.line")))
        .groupBy("row").agg(F.collect_list(F.col("line").cast("int")).alias("gone")).checkpoint()
    )
    # Documents that lose nothing pass by the join.
    may_lose = maybe_in(gone, "row")(F.col("row"))
    marked = numbered.withColumn("touched", may_lose)
    touched = marked.filter("touched").join(gone, "row", "left").select("doc", F.sort_array("gone").alias("gone"))
    whole = marked.filter("not touched").select("doc", F.lit(None).cast("array<int>").alias("gone"))
    out = touched.unionByName(whole)
    left = F.array_join(
        F.filter(
            F.split(F.col("doc")[text_column], "\n"), lambda line, i: ~F.array_contains("gone", i)
        ),
        "\n",
    )
    text = F.when(F.col("gone").isNull(), F.col("doc")[text_column]).otherwise(left)
    return out.select(
        *[text.alias(c) if c == text_column else F.col("doc")[c].alias(c) for c in columns],
        F.coalesce("gone", F.array().cast("array<int>")).alias("removed_lines"),
    )
