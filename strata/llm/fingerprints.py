"""Document fingerprints by winnowing, in DataFrame functions only.

A text becomes the hashes of its words, then of every run of ``gram_words`` words, each built
from the run one word shorter. Of every ``window`` consecutive runs the one with the least hash
is kept, the rightmost on ties, with its position. Two texts that share a passage of at least
``gram_words + window - 1`` words therefore keep at least one common hash from it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

GRAM_WORDS = 3
WINDOW = 4

# A key holds the hash above the position counted down from here, so that the least key is the
# least hash and, on ties, the rightmost place.
_PLACES = (1 << 31) - 1


def _shifted(values: Column, by: int) -> Column:
    return F.slice(values, F.lit(by + 1), F.greatest(F.size(values) - by, F.lit(0)))


def winnow(
    docs: DataFrame,
    text_column: str = "text",
    into: str = "fingerprint",
    gram_words: int = GRAM_WORDS,
    window: int = WINDOW,
) -> DataFrame:
    """``docs`` with a column ``into``: array of (hash int, position int), by position.

    ``position`` is the number of words before the run. A text shorter than one run has one entry
    for all its words, one shorter than a full window the least of its runs. A null or blank text
    has an empty array. An existing column of the name ``into`` is replaced.
    """
    words = F.filter(F.split(F.coalesce(text_column, F.lit("")), r"[\x20\x09-\x0D]+"), lambda w: w != "")
    hashed = "_winnow_hashes"
    out = docs.withColumn(hashed, F.transform(words, lambda w: F.hash(w)))
    for n in range(1, gram_words):
        # Texts of n words or fewer stop growing here and stand for themselves.
        longer = F.zip_with(
            F.slice(hashed, F.lit(1), F.greatest(F.size(hashed) - 1, F.lit(0))),
            _shifted(F.col(hashed), 1),
            lambda a, b: F.hash(a, b),
        )
        out = out.withColumn(hashed, F.when(F.size(hashed) > 1, longer).otherwise(F.col(hashed)))
    out = out.withColumn(
        hashed,
        F.transform(hashed, lambda h, i: F.shiftleft(h.cast("long"), 31) + (F.lit(_PLACES) - i)),
    )
    reach = 1
    while reach < window:
        by = min(reach, window - reach)
        least = F.zip_with(
            F.slice(hashed, F.lit(1), F.greatest(F.size(hashed) - by, F.lit(0))),
            _shifted(F.col(hashed), by),
            lambda a, b: F.least(a, b),
        )
        shortest = F.array(F.array_min(hashed))
        out = out.withColumn(
            hashed,
            F.when(F.size(hashed) > by, least).when(F.size(hashed) > 0, shortest).otherwise(F.col(hashed)),
        )
        reach += by
    kept = F.transform(
        F.array_distinct(hashed),
        lambda k: F.struct(
            F.shiftright(k, 31).cast("int").alias("hash"),
            (F.lit(_PLACES) - k.bitwiseAND(F.lit(_PLACES))).cast("int").alias("position"),
        ),
    )
    return out.withColumn(into, kept).drop(hashed)


def likeness(a: Column, b: Column) -> Column:
    """Shared share of the distinct hashes of two fingerprints, given as arrays of hashes, 0 to 1.

    Two empty ones are alike.
    """
    x, y = F.array_distinct(a), F.array_distinct(b)
    shared = F.size(F.array_intersect(x, y))
    every = F.size(x) + F.size(y) - shared
    return F.when(every == 0, F.lit(1.0)).otherwise(shared / every)
